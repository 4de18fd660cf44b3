"""Suffix arrays by induced sorting, with whole buckets handled at once in numpy."""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end of the text is smallest."""
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)  # ends of runs of one byte
    rises = np.append(text[last[:-1]] < text[last[:-1] + 1], False)
    return np.repeat(rises, np.diff(np.append(-1, last)))


def _deal(into: np.ndarray, free: np.ndarray, found: np.ndarray, symbols: np.ndarray, step: int) -> None:
    """Put suffixes, in order, into the next free places of their first byte's bucket."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=256)
    nth = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    into[free[symbols[order]] + step * nth] = found[order]
    free += step * counts


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost smaller ones.

    Larger suffixes are induced from left to right, smaller ones from right to left. Each byte's
    bucket is worked off in pieces: what a piece adds to its own bucket forms the next piece.
    """
    ends = np.cumsum(np.bincount(text, minlength=256))
    starts = np.append(0, ends[:-1])
    out = np.full(len(text), -1, np.int64)
    seeded = np.split(seeds[np.argsort(text[seeds], kind="stable")], np.cumsum(np.bincount(text[seeds], minlength=256))[:-1])

    free = starts.copy()
    _deal(out, free, np.array([len(text) - 1]), text[-1:], 1)
    for c in np.flatnonzero(ends > starts):
        at = starts[c]
        while at < free[c]:
            piece = out[at : free[c]]
            at = free[c]
            before = piece[piece > 0] - 1
            before = before[~smaller[before]]
            _deal(out, free, before, text[before], 1)
        before = seeded[c][seeded[c] > 0] - 1
        _deal(out, free, before, text[before], 1)
    larger_end = free

    free = ends - 1
    for c in np.flatnonzero(ends > starts)[::-1]:
        at = ends[c] - 1
        while at > free[c]:
            piece = out[free[c] + 1 : at + 1][::-1]
            at = free[c]
            before = piece[piece > 0] - 1
            before = before[smaller[before]]
            _deal(out, free, before, text[before], -1)
        piece = out[starts[c] : larger_end[c]][::-1]
        before = piece[piece > 0] - 1
        before = before[smaller[before]]
        _deal(out, free, before, text[before], -1)
    return out


def _rank(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names, by their first ``depth`` names or more."""
    ranks, reach = names, 1
    while True:
        after = np.zeros(len(ranks), np.int64)
        after[:-reach] = ranks[reach:] + 1
        key = ranks * (len(ranks) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        ranks = np.empty_like(fresh)
        ranks[order] = fresh
        reach *= 2
        if reach >= min(depth, len(ranks)) or fresh[-1] == len(fresh) - 1:
            return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a byte array in the order of their suffixes, as told by ``depth`` bytes or more."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(left) > 1:
        # Sort the substrings between leftmost smaller positions, name them, sort the string of names.
        is_left = np.zeros(len(text), bool)
        is_left[left] = True
        order = induce(text, smaller, left)
        order = order[is_left[order]]
        end = np.append(left[1:] + 1, len(text))
        size = np.zeros(len(text), np.int64)
        size[left] = end - left
        a, b = order[:-1], order[1:]
        same = size[a] == size[b]
        step, open_ = 0, np.flatnonzero(same)
        while len(open_):
            equal = text[a[open_] + step] == text[b[open_] + step]
            same[open_[~equal]] = False
            step += 1
            open_ = open_[equal & (size[a[open_]] > step)]
        names = np.empty(len(text), np.int64)
        names[order] = np.append(0, np.cumsum(~same))
        left = left[_rank(names[left], depth)]
    return induce(text, smaller, left)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes, up to ``limit``, that each position shares with the one before it in ``order``.

    The lengths stand in the order of the positions in the text. Every position must have ``limit``
    bytes after it. Lengths below ``limit`` are rounded down to a multiple of 4.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.sort(order)
    out = np.zeros(len(at), np.int64)
    if len(text) < 4:
        return out
    fours = np.ndarray(len(text) - 3, np.dtype("<u4"), np.ascontiguousarray(text), strides=(1,))
    open_ = np.flatnonzero(before[at] >= 0)
    for step in [*range(0, limit - 3, 4), *([limit - 4] if limit % 4 else [])]:
        open_ = open_[fours[at[open_] + step] == fours[before[at[open_]] + step]]
        out[open_] = step + 4
    return out
