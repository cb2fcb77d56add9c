"""Exact percentile ranks, rank blending and stratified folds, without single-partition sorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, lit, xxhash64

from riskloom.operators.joins import salted_join
from riskloom.operators.ordered import accumulate_grouped_sums, add_row_numbers
from riskloom.operators.skew import SaltingPlan
from riskloom.runtime import checkpoint

PCT_RANK, FOLD = "pct_rank", "fold"


def percentile_rank(
    df: DataFrame, row_id: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `pct_rank`: the score's ascending rank, averaged over ties, divided by the number of non-null scores.

    Rows are ranked within groups of the `by` columns, which must be non-null. Null scores get a null rank. Ranks are
    computed per distinct score and added back with a salted join, so frequent scores do not cause skew.
    `df` is scanned twice: once to count the scores and once for the join.
    """
    keys = [*by, score_col]
    counts_df = checkpoint(df.groupBy(*keys).agg(count("*").alias("n")))
    totals_df = accumulate_grouped_sums(
        counts_df.where(isnotnull(score_col)), by, score_col, ["n"]
    )
    ranks_df = totals_df.selectExpr(
        *keys, f"(n_through - (n - 1) / 2) / n_total AS {PCT_RANK}"
    )
    return salted_join(
        df, ranks_df, keys, "left", row_id, SaltingPlan(counts_df, keys, counted="n")
    )


def rank_blend(
    scores_df: DataFrame, row_id: str, score_col: str, scorer_col: str
) -> DataFrame:
    """Blend scores on different scales, returning `score_count` and `blend` (the mean percentile rank) per `row_id`.

    `scores_df` must have one row per `row_id` and `scorer_col`.
    """
    ranked_df = percentile_rank(scores_df, row_id, score_col, by=[scorer_col])
    return ranked_df.groupBy(row_id).agg(
        count(PCT_RANK).cast("int").alias("score_count"), avg(PCT_RANK).alias("blend")
    )


def stratified_folds(
    df: DataFrame, row_id: str, label_col: str, fold_count: int, seed: int
) -> DataFrame:
    """Add a 1-based `fold` by ordering each class by a seeded hash of the ID and assigning folds round-robin.

    Within a class, fold sizes differ by at most one. The result depends only on the seed, the IDs and the labels.
    """
    if fold_count < 2:
        raise ValueError("Cross-validation needs at least two folds")
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed).cast("long"), row_id))
    numbered_df = add_row_numbers(hashed_df, [label_col], ["_draw", row_id], "_turn")
    return numbered_df.withColumn(
        FOLD, ((col("_turn") - 1) % fold_count + 1).cast("int")
    ).drop("_draw", "_turn")
