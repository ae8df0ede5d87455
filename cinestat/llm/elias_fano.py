"""Elias-Fano coding: a non-decreasing list of integers in near-minimal space."""

from __future__ import annotations

import struct

import numpy as np

#: Bits of the upper half that one entry of the select directory covers.
BLOCK_BITS = 512


class EliasFano:
    """``n`` integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

    The low bits of every value are stored as they are. The rest is a bit vector
    in which value ``i`` sets bit ``i + (value >> low)``. ``select`` finds a single
    value without decoding the others.
    """

    def __init__(self, n: int, low: int, lower: np.ndarray, upper: np.ndarray):
        self.n, self.low, self.lower, self.upper = n, low, lower, upper
        ones = np.bitwise_count(np.pad(upper, (0, -len(upper) % (BLOCK_BITS // 8))))
        #: Ones before each block.
        self.before = np.concatenate(([0], np.cumsum(ones.reshape(-1, BLOCK_BITS // 8).sum(1, dtype=np.int64))))

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low = max((top // n).bit_length() - 1, 0) if n else 0
        bits = (values[:, None] >> np.arange(low)) & 1
        upper = np.zeros(n + (top >> low) + 1, np.uint8)
        upper[(values >> low) + np.arange(n)] = 1
        return cls(n, low, np.packbits(bits.astype(np.uint8).ravel()), np.packbits(upper))

    def to_bytes(self) -> bytes:
        return struct.pack("<QBQ", self.n, self.low, len(self.lower)) + self.lower.tobytes() + self.upper.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low, size = struct.unpack_from("<QBQ", data)
        body = np.frombuffer(data, np.uint8, offset=17)
        return cls(n, low, body[:size], body[size:])

    def _low_part(self, first: int, count: int) -> np.ndarray:
        start = first * self.low
        bits = np.unpackbits(self.lower[start // 8 : (start + count * self.low + 7) // 8])
        bits = bits[start % 8 :][: count * self.low].reshape(count, self.low)
        return bits.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value ``i``: a search of the directory, then of one block."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        width = BLOCK_BITS // 8
        ones = np.flatnonzero(np.unpackbits(self.upper[block * width : (block + 1) * width]))
        high = block * BLOCK_BITS + int(ones[i - self.before[block]]) - i
        return (high << self.low) + int(self._low_part(i, 1)[0])

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.upper)) - np.arange(self.n)
        return (high << self.low) + self._low_part(0, self.n)
