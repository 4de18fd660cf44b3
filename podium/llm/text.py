"""Byte-level text helpers for Arrow tasks: blocks of rows, words and their hashes.

All of them work on the UTF-8 bytes of many texts at once, so a task spends its time in numpy
instead of on one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of texts gone through at once where nothing depends on it. The arrays of a block take many times its
#: size, and each of an executor's workers has its own.
SMALL_BLOCK = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of a block: byte range, 64-bit hash and the row each belongs to, in text order."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray


def row_blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a block hold about ``max_bytes`` (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float))
        block = (np.cumsum(sizes) // max_bytes).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the offset at which each row starts."""
    raw = pc.fill_null(column, "").cast(pa.large_binary())
    raw = pa.concat_arrays([raw]) if raw.offset == 0 else pa.array(raw.to_pylist(), pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[: len(raw) + 1]
    data = raw.buffers()[2]
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash multiplier and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(buf: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``range_hash`` reads any substring's hash from it."""
    up, _ = powers(max(len(buf), 1))
    out = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[buf] * up[: len(buf)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every byte range, equal for equal bytes wherever they stand."""
    _, down = powers(len(prefix))
    return (prefix[end] - prefix[start]) * down[start]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_edges(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space, within its row."""
    solid = ~WHITE[buf]
    first = np.zeros(len(buf) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(buf) else solid
    after = np.concatenate([solid[1:], [False]]) if len(buf) else solid
    start = np.flatnonzero(solid & (~before | first[:-1]))
    end = np.flatnonzero(solid & (~after | first[1:])) + 1
    return start, end


def words(buf: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of every row of an (already lower-cased) block."""
    start, end = word_edges(buf, offsets)
    return Words(start, end, mix(range_hash(prefix_hashes(buf), start, end)), np.searchsorted(offsets, start, "right") - 1)
