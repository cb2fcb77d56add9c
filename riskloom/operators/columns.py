"""Operators that select, rename and cast columns by name.

Feature tables have thousands of columns, so each operator is a single projection built from SQL strings: creating a
`Column` object costs several JVM calls.
"""

from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.names import filter_names, exclude_dropped_names, quoted

SPLIT = "split"
LABELLED = "train"
UNLABELLED = "test"


def require_columns(
    available: Collection[str], required: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing all required columns that are missing, if any."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def get_numeric_columns(df: DataFrame, other_than: Collection[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in other_than
    ]


def get_string_columns(df: DataFrame, other_than: Collection[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in other_than
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def select_matching(
    df: DataFrame,
    include: Sequence[str],
    exclude: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the `keep` columns, then those whose name contains any of `include` and none of `exclude`."""
    matching_cols = [
        name for name in filter_names(df.columns, include, exclude) if name not in keep
    ]
    return df.selectExpr(*map(quoted, [*keep, *matching_cols]))


def prefix_columns(
    df: DataFrame, prefix: str, other_than: Collection[str] = ()
) -> DataFrame:
    return df.toDF(
        *(name if name in other_than else prefix + name for name in df.columns)
    )


def prune_columns(
    df: DataFrame, drop_list: Iterable[str], keep: Collection[str] = ()
) -> DataFrame:
    """Drop the listed columns, except those in `keep`. Unknown names are ignored."""
    retained_cols = {*keep, *exclude_dropped_names(df.columns, drop_list)}
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name in retained_cols)
    )


def cast_features_to_float(
    df: DataFrame, other_than: Collection[str] = ()
) -> DataFrame:
    """Cast features to 32-bit floats. Exclude key columns: a float represents integers exactly only up to 2^24."""
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in other_than
                else f"float({quoted(name)}) AS {quoted(name)}"
            )
            for name in df.columns
        )
    )


def split_by_label(label_col: str) -> Column:
    """Return 'train' for labelled rows and 'test' for unlabelled rows."""
    return when(isnotnull(label_col), LABELLED).otherwise(UNLABELLED)


def build_model_table(
    df: DataFrame,
    key: str,
    label_col: str,
    include: Sequence[str],
    exclude: Sequence[str] = (),
    prefix: str = "",
    drop_list: Iterable[str] = (),
) -> DataFrame:
    """Select the key, label and `split`, then the matching columns as prefixed floats, excluding `drop_list`."""
    base_cols = (key, label_col)
    selected_df = prefix_columns(
        select_matching(df, include, exclude, keep=base_cols),
        prefix,
        other_than=base_cols,
    )
    float_df = cast_features_to_float(
        prune_columns(selected_df, drop_list, keep=base_cols), other_than=base_cols
    )
    return float_df.select(
        *base_cols,
        split_by_label(label_col).alias(SPLIT),
        *map(quoted, float_df.columns[len(base_cols) :]),
    )
