"""Divergence between two populations' distributions of a numeric value, for any number of groups at once.

Comparing past and new applicants gives the population stability index (PSI). Comparing repaid and defaulted loans
gives the information value (IV), where each bin's log ratio is its weight of evidence (WoE).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, lit, log

from riskloom.operators.ordered import accumulate_grouped_sums
from riskloom.runtime import checkpoint

VALUE, IS_BASE = "value", "is_base"
MISSING_BIN = 0


def compute_binned_divergence(
    df: DataFrame, by: Sequence[str], bin_count: int = 10
) -> DataFrame:
    """Return `min_value`, `max_value`, the `base` and `other` counts, `log_ratio` and `divergence` per group and `bin`.

    `df` must have a numeric `value` and a boolean `is_base`; rows with a null `is_base` are dropped. Bins are exact
    quantiles of the base population, numbered from 1. Ties are binned together by midrank, so some bins may be absent.
    Null values go in bin 0. `log_ratio` compares the bin's share of the base population with its share of the other,
    with additive smoothing of 0.5 to keep it finite. `divergence` is the group total, repeated in each of its bins.
    """
    if bin_count < 1:
        raise ValueError("There must be at least one bin")
    bins_df = (
        _count_and_bin_values(df, by, bin_count)
        .groupBy(*by, "bin")
        .agg(
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
            F.sum("base").alias("base"),
            F.sum("other").alias("other"),
        )
    )
    window = Window.partitionBy(*by)
    base_share, other_share = (
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(window)
        for name in ("base", "other")
    )
    ratios_df = bins_df.withColumns(
        {"log_ratio": log(base_share / other_share), "_gap": base_share - other_share}
    )
    return ratios_df.withColumn(
        "divergence", F.sum(col("_gap") * col("log_ratio")).over(window)
    ).drop("_gap")


def _count_and_bin_values(
    df: DataFrame, by: Sequence[str], bin_count: int
) -> DataFrame:
    """Count both populations per distinct value and assign each value a bin. `df` is scanned once and never joined."""
    count_exprs = count_if(IS_BASE).alias("base"), count_if(~col(IS_BASE)).alias(
        "other"
    )
    counts_df = checkpoint(
        df.where(isnotnull(IS_BASE)).groupBy(*by, VALUE).agg(*count_exprs)
    )
    cumulative_df = accumulate_grouped_sums(
        counts_df.where(isnotnull(VALUE)), by, VALUE, ["base"]
    )
    bin_index_sql = (
        f"({bin_count} * (2 * base_through - base)) DIV greatest(2 * base_total, 1)"
    )
    binned_df = cumulative_df.select(
        *counts_df.columns, expr(f"int(least({bin_index_sql} + 1, {bin_count})) AS bin")
    )
    return binned_df.unionByName(
        counts_df.where(isnull(VALUE)).withColumn("bin", lit(MISSING_BIN))
    )
