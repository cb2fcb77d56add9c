"""Test that compact feature storage preserves the values in the feature matrix."""

import numpy as np
from riskloom.operators.packed import PackedTable


def test_sort_clusters_rows_by_null_pattern(spark):
    features_expr = (
        "array(if(id % 3 = 0, NULL, id), if(id % 5 = 0, NULL, id)) AS features"
    )
    table = PackedTable(
        spark.range(0, 120, 1, 1).selectExpr("id", "id % 2 AS split", features_expr),
        ["a", "b"],
    )
    sorted_rows = table.sorted_by_gaps("split").frame.collect()
    null_patterns = [
        (row.split, row.features[1] is None, row.features[0] is None)
        for row in sorted_rows
    ]
    assert null_patterns == sorted(null_patterns)
    assert sorted(sorted_rows) == table.frame.collect()
