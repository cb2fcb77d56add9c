"""The share of each entity's rows in each category, in long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, expr

from riskloom.operators.encoding import CATEGORY_KEYS, NULL_CATEGORY, unpivot_categories
from riskloom.operators.joins import broadcast_or_salted_join
from riskloom.runtime import checkpoint, create_small_dataframe


def compute_observed_shares(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the `share` of each group's total rows for every `column_name` and non-null `value` observed in it."""
    counts_df = (
        unpivot_categories(df, columns, keys)
        .groupBy(*keys, *CATEGORY_KEYS)
        .agg(count("*").alias("_rows"))
    )
    totals_df = df.groupBy(*keys).agg(count("*").alias("_all_rows"))
    return counts_df.join(totals_df, list(keys)).select(
        *keys, *CATEGORY_KEYS, expr("_rows / _all_rows AS share")
    )


def compute_indicator_shares(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the `share`, possibly 0, per entity and `indicator`, named `<column>_<value>` using the raw value.

    Every entity gets a row for each value in `df`, plus `<column>_nan` for nulls. There is no cardinality limit.
    """
    filled_df = df.fillna(NULL_CATEGORY, list(columns))
    observed_df = checkpoint(compute_observed_shares(filled_df, [key], columns))
    null_categories_df = create_small_dataframe(
        df.sparkSession,
        [(c, NULL_CATEGORY) for c in columns],
        "column_name string, value string",
    )
    vocabulary_df = (
        observed_df.select(*CATEGORY_KEYS).union(null_categories_df).distinct()
    )
    all_pairs_df = broadcast_or_salted_join(
        observed_df.select(key, "column_name").distinct(),
        vocabulary_df,
        ["column_name"],
        "inner",
        key,
    )
    shares_df = all_pairs_df.join(observed_df, [key, *CATEGORY_KEYS], "left").fillna(
        0.0, "share"
    )
    return shares_df.select(
        key, concat_ws("_", *CATEGORY_KEYS).alias("indicator"), "share"
    )
