"""Tests for publishing and training on wide tables with thousands of features."""

from copy import copy

import pytest
from riskloom.operators.packed import PackedTable


def test_unpack_preserves_null_features_and_rows_with_null_arrays(spark):
    rows = [(1, [1.0, None, 3.0]), (2, None)]
    unpacked_df = PackedTable(
        spark.createDataFrame(rows, "id int, features array<float>"), list("abc")
    ).unpack()
    assert unpacked_df.collect() == [(1, 1.0, None, 3.0), (2, None, None, None)]
