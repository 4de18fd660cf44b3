"""Wavelet matrix: a token sequence as succinct bit planes, in one compressed block of bytes.

The first plane holds the highest bit of every token. Tokens are then reordered, those with a 0 before
those with a 1, and the next plane holds the next bit in the new order, down to the lowest. Counting
the ones before a position (rank) follows a token down the planes, finding the n-th one (select) follows it
back up, so single tokens, counts and places of a token are read without decoding the sequence.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_MAGIC = b"WVM1"


class BitPlane:
    """Bits in words of 64, with the number of ones before each word."""

    def __init__(self, packed: bytes, n: int):
        self.n = n
        self.packed = np.frombuffer(packed, np.uint8)
        self.words = self.packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.n, bitorder="little").astype(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        inside = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        word = at >> 6
        rest = np.bitwise_count(np.append(self.words, np.uint64(0))[word] & inside)
        return self.before[word] + rest

    def select(self, nth: np.ndarray, one: bool) -> np.ndarray:
        """Position of the ``nth`` (from 0) one, or zero."""
        before = self.before if one else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(before, nth, "right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == one
        return word * 64 + (np.cumsum(bits, 1) == (nth - before[word] + 1)[:, None]).argmax(1)


class WaveletMatrix:
    """Tokens of up to ``bits`` bits, looked up in their bit planes."""

    def __init__(self, planes: list[BitPlane], n: int):
        self.planes, self.n = planes, n
        self.zeros = [n - int(p.before[-1]) for p in planes]

    def __len__(self) -> int:
        return self.n

    def access(self, at: np.ndarray) -> np.ndarray:
        """Tokens at the given positions."""
        at = np.asarray(at, np.int64)
        out = np.zeros(len(at), np.uint32)
        for plane, zeros in zip(self.planes, self.zeros):
            one, ones = plane.get(at), plane.rank(at)
            out = out << np.uint32(1) | one
            at = np.where(one, zeros + ones, at - ones)
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` lie below the last plane."""
        span = np.array([0, end if token >> len(self.planes) == 0 else 0])
        for k, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            ones = plane.rank(span)
            span = zeros + ones if token >> (len(self.planes) - 1 - k) & 1 else span - ones
        return int(span[0]), int(span[1])

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before position ``end`` (anywhere, if not given)."""
        a, b = self._range(token, self.n if end is None else end)
        return b - a

    def occurrences(self, token: int) -> np.ndarray:
        """Positions of a token, ascending."""
        a, b = self._range(token, self.n)
        at = np.arange(a, b)
        for k in range(len(self.planes)):
            one = bool(token >> k & 1)
            at = self.planes[-1 - k].select(at - (self.zeros[-1 - k] if one else 0), one) if len(at) else at
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for k, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits, moved = plane.bits(), out
            moved[zeros:] |= kind(1 << k)
            out = np.empty_like(moved)
            out[np.flatnonzero(~bits)] = moved[:zeros]
            out[np.flatnonzero(bits)] = moved[zeros:]
        return out.astype(np.uint32)


def pack(tokens: np.ndarray) -> bytes:
    """Tokens (below 2**32) as one compressed block that ``unpack`` reads."""
    tokens = np.asarray(tokens, np.uint32)
    bits = max(1, int(tokens.max(initial=0)).bit_length())
    tokens = tokens.astype(np.uint16) if bits <= 16 else tokens
    out = [_MAGIC, struct.pack("<BQ", bits, len(tokens))]
    for level in range(bits - 1, -1, -1):
        one = (tokens >> tokens.dtype.type(level)) & tokens.dtype.type(1) == 1
        plane = np.packbits(one, bitorder="little").tobytes()
        plane += bytes(-len(plane) % 8)
        small = pa.compress(plane, "zstd", asbytes=True)
        out += [struct.pack("<QQ", len(plane), len(small)), small]
        tokens = tokens.take(np.concatenate([np.flatnonzero(~one), np.flatnonzero(one)]))
    return b"".join(out)


def unpack(data: bytes) -> WaveletMatrix:
    """The tokens that ``pack`` wrote."""
    if data[:4] != _MAGIC:
        raise ValueError("not a packed token sequence")
    bits, n = struct.unpack_from("<BQ", data, 4)
    planes, at = [], 4 + 9
    for _ in range(bits):
        size, small = struct.unpack_from("<QQ", data, at)
        at += 16
        planes.append(BitPlane(pa.decompress(data[at : at + small], size, "zstd", asbytes=True), n))
        at += small
    return WaveletMatrix(planes, n)
