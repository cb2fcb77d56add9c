"""Helpers for checking Spark results against independent references: DuckDB SQL and brute-force implementations."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding due to summation order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            tolerance = 1e-6 if field.type == pa.float32() else 1e-9
            actual_col, expected_col = (
                column.drop_null().to_numpy() for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                1e-9,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted by the given columns (by default, the first column)."""
    return [tuple(row) for row in df.orderBy(*order_by or df.columns[:1]).collect()]


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(sql, folder))


def pairwise_auc(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC by brute force, as the fraction of (positive, negative) pairs ranked correctly."""
    labels, scores = np.asarray(labels, dtype=float), np.asarray(scores, dtype=float)
    positives, negatives = (
        scores[(labels == label) & ~np.isnan(scores)] for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2
