"""Tests that Arrow table serialization is compact and lossless."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.parcels import decode, encode

HASHES = np.random.default_rng(1).integers(0, 1 << 64, 10_000, np.uint64)


@pytest.mark.parametrize(
    "keys",
    [HASHES, np.sort(HASHES), [0, 1, 2**64 - 1], [3, None, 5, 7], [7, 7], [7], []],
)
def test_hashes_round_trip(keys):
    table = pa.table({"key": pa.array(keys, pa.uint64())})
    assert decode(pa.py_buffer(encode(table))) == table


def test_sorted_shard_hashes_encode_to_about_six_bytes_each():
    assert len(encode(pa.table({"key": np.sort(HASHES) // 64}))) < 6.3 * len(HASHES)
