"""Tests for fixed-width bit packing and Golomb coding."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripdemand.llm.bit_codes import (
    min_bit_width,
    golomb_decode,
    golomb_encode,
    pack_bits,
    unpack_bits,
)


def test_min_bit_width_is_smallest_that_fits_all_ids():
    assert [
        min_bit_width(count) for count in (1, 2, 3, 256, 257, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 8, 9, 15, 16, 17]


def test_pack_bits_writes_least_significant_bit_first():
    assert pack_bits(np.array([0b101, 0b011, 0b111]), 3) == bytes([0b11011101, 0b1])


@settings(deadline=None, database=None)
@given(st.integers(1, 63), st.data())
def test_bit_packing_round_trips_any_slice(width, data):
    values = data.draw(st.lists(st.integers(0, 2**width - 1)))
    start = data.draw(st.integers(0, len(values)))
    count = data.draw(st.integers(0, len(values) - start))
    packed = pack_bits(np.array(values, np.int64), width)
    assert len(packed) == (len(values) * width + 7) // 8
    assert (
        unpack_bits(packed, width, start, count).tolist()
        == values[start : start + count]
    )


@pytest.mark.parametrize("value", [8, -1])
def test_pack_bits_rejects_out_of_range_values(value):
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([value]), 3)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**50), min_size=1))
def test_golomb_coding_round_trips(numbers):
    assert golomb_decode(
        golomb_encode(np.sort(numbers)), len(numbers)
    ).tolist() == sorted(numbers)


def test_fingerprints_with_ten_spare_bits_compress_below_twelve_bits_each():
    fingerprints = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb_encode(fingerprints)) / len(fingerprints) < 12
