"""Elias-Fano encoding of sorted non-negative integers (Vigna, "Quasi-succinct indices", 2013).

For `n` values up to `u`, the low `log2(u / n)` bits of each are stored verbatim. The high parts are
unary-coded in at most `3 * n` bits. The position of every 256th set bit is sampled, so a select
query for the i-th set bit retrieves the i-th value without decoding the others.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

SAMPLE_EVERY = 256

# Value count, low-part width in bits, and size of the high-bit array in bytes.
_HEADER = struct.Struct("<III")


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers below 2**64 as header, samples, low bits and high bits."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the numbers must be in ascending order")
    width = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width]
    set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(
        len(values)
    )
    high_bits = np.zeros(set_positions.max(initial=0) + 1, np.uint8)
    high_bits[set_positions] = 1
    lows, highs = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (low_bits, high_bits)
    )
    samples = set_positions[::SAMPLE_EVERY].astype("<u4").tobytes()
    return _HEADER.pack(len(values), width, len(highs)) + samples + lows + highs


class EliasFano(Sequence[int]):
    """Random-access view of a sequence packed by `encode`."""

    def __init__(self, packed: bytes):
        self._count, self._width, high_bytes = _HEADER.unpack_from(packed)
        self._samples = np.frombuffer(
            packed, "<u4", -(-self._count // SAMPLE_EVERY), _HEADER.size
        )
        self._lows = packed[_HEADER.size + self._samples.nbytes : -high_bytes]
        self._highs = np.frombuffer(packed[-high_bytes:], np.uint8)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        byte, bit = divmod(index * self._width, 8)
        low = int.from_bytes(self._lows[byte : byte + 9], "little") >> bit
        return (self._select(index) - index) << self._width | low & (
            (1 << self._width) - 1
        )

    def _select(self, index: int) -> int:
        """Return the position of the `index`-th set bit, scanning between the adjacent samples."""
        sample, offset = divmod(index, SAMPLE_EVERY)
        start, *next_sample = self._samples[sample : sample + 2].tolist()
        last_byte = next_sample[0] // 8 if next_sample else len(self._highs)
        bits = np.unpackbits(self._highs[start // 8 : last_byte + 1], bitorder="little")
        return start + int(bits[start % 8 :].view(bool).nonzero()[0][offset])
