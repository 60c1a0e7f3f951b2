"""Compact integer encodings: fixed-width bit packing and Golomb coding, least significant bit first."""

from __future__ import annotations

import numpy as np


def min_bit_width(count: int) -> int:
    """Return the number of bits needed to represent ``count`` distinct values, with a minimum of one."""
    return max(1, (count - 1).bit_length())


def unsigned_type(width: int) -> np.dtype:
    """Return the smallest little-endian unsigned dtype with at least ``width`` bits."""
    return np.min_scalar_type((1 << width) - 1).newbyteorder("<")


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack each value into ``width`` bits, with no padding between values."""
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << width:
        raise ValueError(f"A value does not fit into {width} bits")
    fields = values.astype(unsigned_type(width))
    if width == fields.itemsize * 8:
        return fields.tobytes()
    bits = np.unpackbits(
        fields.view(np.uint8).reshape(-1, fields.itemsize),
        axis=1,
        count=width,
        bitorder="little",
    )
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` values beginning at index ``start``, reading only the bytes that contain them."""
    dtype = unsigned_type(width)
    byte_offset, bit_offset = divmod(start * width, 8)
    data = np.frombuffer(packed, np.uint8)[
        byte_offset : byte_offset + (bit_offset + count * width + 7) // 8
    ]
    if width == dtype.itemsize * 8:
        return data.view(dtype)
    bits = np.zeros((count, dtype.itemsize * 8), np.uint8)
    bits[:, :width] = np.unpackbits(data, bitorder="little")[
        bit_offset : bit_offset + count * width
    ].reshape(count, width)
    return np.packbits(bits, bitorder="little").view(dtype)


def golomb_encode(sorted_values: np.ndarray) -> bytes:
    """Golomb-encode the deltas between sorted non-negative integers.

    The divisor is the mean delta rounded down to a power of two. The first byte holds the remainder bit width,
    followed by all remainders and then all quotients in unary. Storing them separately allows vectorized decoding.
    """
    deltas = np.diff(sorted_values, prepend=0)
    width = max(1, (int(sorted_values[-1]) // len(deltas)).bit_length() - 1)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    unary = np.zeros(stop_positions[-1] + 1, bool)
    unary[stop_positions] = True
    remainders = pack_bits(deltas & ((1 << width) - 1), width)
    return bytes([width]) + remainders + np.packbits(unary, bitorder="little").tobytes()


def golomb_decode(coded: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` integers encoded by :func:`golomb_encode`."""
    width = coded[0]
    remainders = unpack_bits(coded[1:], width, 0, count).astype(np.int64)
    unary = np.unpackbits(
        np.frombuffer(coded, np.uint8, offset=1 + (count * width + 7) // 8),
        bitorder="little",
    )
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    return np.cumsum((quotients << width) | remainders)
