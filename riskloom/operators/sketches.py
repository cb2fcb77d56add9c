"""Approximate ranks, ROC metrics and distinct counts with known error and shuffle sizes independent of the row count.

The rank and ROC operators bin scores at approximate quantiles. Each quantile gets its own bin, so frequent ties
are counted exactly and only the small bins between quantiles contribute error.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.arrays import literal_array
from riskloom.operators.ranking import PCT_RANK

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def approx_distinct(column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the distinct count of an integer or string column."""
    return hll_sketch_estimate(hll_sketch_agg(column, _DISTINCT_SKETCH_BITS))


def _approx_quantiles(
    df: DataFrame, score_cols: Sequence[str], max_gap: float
) -> list[np.ndarray]:
    """Return evenly spaced quantiles per score, with a fraction of rows below `max_gap` between adjacent ones."""
    num_quantiles = math.ceil(4 / max_gap)
    probabilities = ((np.arange(num_quantiles) + 0.5) / num_quantiles).tolist()
    return [
        np.array(quantiles)
        for quantiles in df.approxQuantile(list(score_cols), probabilities, max_gap / 4)
    ]


def _compute_bin_edges(quantiles: np.ndarray) -> np.ndarray:
    # Always include zero as an edge, because Bucketizer needs two bins even when there are no scores.
    return (
        np.unique(
            [-math.inf, 0.0, *quantiles, *np.nextafter(quantiles, math.inf), math.inf]
        )
        + 0.0
    )


def _with_bins(
    df: DataFrame, score_cols: Sequence[str], bin_edges: Sequence[np.ndarray]
) -> DataFrame:
    """Add `<score>_bin`, the index of the left-closed bin containing the score. It is meaningless for null scores."""
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    filled_scores = {f"{name}_known": zeroifnull(name) + 0.0 for name in score_cols}
    splits = [edges.tolist() for edges in bin_edges]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(filled_scores),
        outputCols=[f"{name}_bin" for name in score_cols],
    )
    return bucketizer.transform(df.withColumns(filled_scores)).drop(*filled_scores)


def approx_percentile_rank(
    df: DataFrame, score_col: str, max_error: float = 0.005
) -> DataFrame:
    """Add a `pct_rank` within `max_error` of the exact rank, without a shuffle. It is non-decreasing in the score."""
    (quantiles,) = _approx_quantiles(df, [score_col], max_error)
    bin_edges = _compute_bin_edges(quantiles)
    doubled_midranks = np.searchsorted(quantiles, bin_edges, "left") + np.searchsorted(
        quantiles, bin_edges, "right"
    )
    bin_ranks = literal_array(
        (doubled_midranks / max(2 * len(quantiles), 1)).tolist(), "array<double>"
    )
    rank = when(
        isnotnull(score_col), get(bin_ranks, col(f"{score_col}_bin").cast("int"))
    )
    return _with_bins(df, [score_col], [bin_edges]).select(
        *df.columns, rank.alias(PCT_RANK)
    )


def _count_labels_by_bin(
    df: DataFrame, score_cols: Sequence[str], label_col: str, max_gap: float
) -> DataFrame:
    """Count positives and negatives per `score_name` and bin, with cumulative sums from the highest bin down.

    Any bin with mixed scores holds less than the fraction `max_gap` of the negatives. Each score has fewer than
    8 / max_gap + 4 bins, so the window partitions are small."""
    labelled_df = df.where(isnotnull(label_col))
    bin_edges = [
        _compute_bin_edges(q)
        for q in _approx_quantiles(
            labelled_df.where(col(label_col) == 0), score_cols, max_gap
        )
    ]
    score_structs = [
        struct(
            lit(name).alias("score_name"),
            col(f"{name}_bin").alias("bin"),
            col(name).alias("score"),
        )
        for name in score_cols
    ]
    bin_counts_df = (
        _with_bins(labelled_df, score_cols, bin_edges)
        .select(label_col, inline(array(*score_structs)))
        .where(isnotnull("score"))
        .groupBy("score_name", "bin")
        .agg(
            F.sum(label_col).alias("pos"),
            expr(f"sum(1 - {label_col}) AS neg"),
            expr("min(score) < max(score) AS mixed"),
        )
    )
    score_window = Window.partitionBy("score_name")
    return bin_counts_df.select(
        "*",
        *(
            F.sum(name).over(score_window.orderBy(desc("bin"))).alias(f"{name}_through")
            for name in ("pos", "neg")
        ),
        *(
            F.sum(name).over(score_window).alias(f"{name}_total")
            for name in ("pos", "neg")
        ),
    )


def approx_auc(
    df: DataFrame, score_cols: Sequence[str], label_col: str, max_width: float = 0.01
) -> DataFrame:
    """Estimate `auc` per non-empty `score_name` as the midpoint of bounds that are at most `max_width` apart.

    Only pairs within a bin of mixed scores have an unknown order. They count as discordant in the lower bound,
    `auc_low`, and as concordant in the upper bound, `auc_high`.
    """
    pair_count_sql = "double(sum(pos)) * sum(neg)"
    return (
        _count_labels_by_bin(df, score_cols, label_col, max_width)
        .groupBy("score_name")
        .agg(
            expr("sum(pos) AS positives"),
            expr("sum(neg) AS negatives"),
            expr(
                f"try_divide(sum(neg * (pos_through - pos / 2)), {pair_count_sql}) AS auc"
            ),
            expr(
                f"try_divide(sum(neg * (pos_through - if(mixed, pos, pos / 2))), {pair_count_sql}) AS auc_low"
            ),
            expr(
                f"try_divide(sum(neg * (pos_through - if(mixed, 0, pos / 2))), {pair_count_sql}) AS auc_high"
            ),
        )
    )


def approx_roc_curve(
    df: DataFrame, score_col: str, label_col: str, steps: int = 100
) -> DataFrame:
    """Return the approximate ROC curve as the `tpr` at each `fpr` = `point` / `steps`.

    The exact curve reaches the same `tpr` less than one step away. `tpr` is null in every row if a class is absent.
    """
    segments_df = _count_labels_by_bin(df, [score_col], label_col, 1 / steps).where(
        "neg > 0 AND pos_total > 0"
    )
    # Each bin is a linear segment of the curve, used to interpolate the points in (start, end].
    tpr_df = (
        segments_df.selectExpr("*", "neg_through - neg AS start")
        .selectExpr(
            "*",
            f"explode(sequence({steps} * start DIV neg_total, {steps} * neg_through DIV neg_total)) point",
        )
        .where(f"point * neg_total > {steps} * start OR start = 0")
        .selectExpr(
            "point",
            f"""CASE point WHEN 0 THEN 0D WHEN {steps} THEN 1D
                ELSE (pos_through - pos + pos * ((point * neg_total - {steps} * start) / ({steps} * neg))) / pos_total
                END AS tpr""",
        )
    )
    points_df = df.sparkSession.range(0, steps + 1, numPartitions=1).toDF("point")
    return points_df.join(tpr_df, "point", "left").selectExpr(
        "int(point) AS point", f"point / {steps} AS fpr", "tpr"
    )
