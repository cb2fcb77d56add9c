"""Exact ranking metrics and curves, for any number of groups at once.

All metrics derive from one table of positive and negative counts per distinct score, accumulated in descending score
order. Scores are never binned, and tied rows share a threshold. Inputs must have a numeric `score` and a 0/1 `label`;
rows where either is null are dropped.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from riskloom.operators.joins import broadcast_or_salted_join
from riskloom.operators.ordered import accumulate_grouped_sums
from riskloom.operators.ranking import FOLD
from riskloom.runtime import checkpoint

SCORE, LABEL = "score", "label"
METRICS = ("auc", "average_precision")
# Fold number reserved for metrics pooled over all rows.
POOLED_FOLD = 0

# Use doubles because pair counts can overflow a bigint. Each negative counts the higher-scored positives plus half
# of the tied ones.
_AUC_SQL = "try_divide(sum(neg * (pos_through - pos / 2)), double(sum(pos)) * sum(neg))"
_AVERAGE_PRECISION_SQL = (
    "try_divide(sum(pos * (pos_through / (pos_through + neg_through))), sum(pos))"
)


def with_pooled_fold(scored_df: DataFrame) -> DataFrame:
    """Duplicate every row into fold 0, so that per-fold and pooled metrics are computed in one pass."""
    return scored_df.withColumn(FOLD, explode(array(FOLD, lit(POOLED_FOLD))))


def _count_by_threshold(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `pos` and `neg` counts and running totals per distinct score, with its descending rank `step_through`."""
    valid_df = scored_df.where(f"{SCORE} IS NOT NULL AND {LABEL} IS NOT NULL")
    classes_df = valid_df.selectExpr(
        *by, f"-double({SCORE}) AS _descent", f"{LABEL} AS pos", f"1 - {LABEL} AS neg"
    )
    counts_df = checkpoint(
        classes_df.groupBy(*by, "_descent").agg(
            F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
        )
    )
    cumulative_df = accumulate_grouped_sums(
        counts_df.withColumn("step", lit(1)), by, "_descent", ["pos", "neg", "step"]
    )
    return cumulative_df.selectExpr("*", "0D - _descent AS threshold")


def ranking_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count`, `positives`, `negatives`, `distinct_count`, `auc` and `average_precision` per group.

    AUC counts ties as half and is null if a class is absent. Average precision is the step-wise area under the
    precision-recall curve, and is null if there are no positives.
    """
    return (
        _count_by_threshold(scored_df, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(pos + neg) AS row_count"),
            F.expr("sum(pos) AS positives"),
            F.expr("sum(neg) AS negatives"),
            F.expr("count(1) AS distinct_count"),
            F.expr(f"{_AUC_SQL} AS auc"),
            F.expr(f"{_AVERAGE_PRECISION_SQL} AS average_precision"),
        )
    )


def compute_auc_intervals(
    scored_df: DataFrame, by: Sequence[str] = (), level: float = 0.95
) -> DataFrame:
    """Compute `positives`, `negatives`, `auc`, `std_error` and the confidence bounds `auc_low` and `auc_high` per group.

    The standard error uses DeLong's method: each class contributes the variance of its rows' fractions of concordant
    pairs, divided by the class size. The fractions come from cumulative counts, so pairs are never materialized.
    The error and bounds are null unless each class has at least two rows.
    """
    sums_df = (
        _count_by_threshold(scored_df, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(pos) AS positives"),
            F.expr("sum(neg) AS negatives"),
            F.expr(f"{_AUC_SQL} AS auc"),
            F.expr(
                "sum(pos * pow(try_divide(neg_total - neg_through + neg / 2, neg_total), 2)) AS _positives_squared"
            ),
            F.expr(
                "sum(neg * pow(try_divide(pos_through - pos / 2, pos_total), 2)) AS _negatives_squared"
            ),
        )
    )
    count_cols = ("positives", "negatives")
    auc = col("auc")
    variances = {
        name: greatest(try_divide(f"_{name}_squared", name) - auc * auc, lit(0.0))
        for name in count_cols
    }
    std_error = sqrt(
        sum(try_divide(variance, col(name) - 1) for name, variance in variances.items())
    )
    margin = NormalDist().inv_cdf((1 + level) / 2) * std_error
    interval_exprs = {
        "std_error": std_error,
        "auc_low": greatest(auc - margin, lit(0.0)),
        "auc_high": least(auc + margin, lit(1.0)),
    }
    guarded_exprs = (
        when(least(*count_cols) > 1, expr).alias(name)
        for name, expr in interval_exprs.items()
    )
    return sums_df.select(*by, *count_cols, "auc", *guarded_exprs)


def _compute_curve_points(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return true and false positive counts per `point`. The first threshold also emits point 0, the origin."""
    point_sql = "struct(step_through AS point, threshold, pos_through AS hits, neg_through AS false_alarms)"
    origin_sql = (
        "struct(0L AS point, double(NULL) AS threshold, 0L AS hits, 0L AS false_alarms)"
    )
    points_expr = F.expr(
        f"inline(if(step_through = 1, array({origin_sql}, {point_sql}), array({point_sql})))"
    )
    return thresholds_df.select(*by, "pos_total", "neg_total", points_expr)


def roc_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve per group: each `point` with its `threshold`, `fpr` and `tpr`, plus the group's `auc`."""
    thresholds_df = _count_by_threshold(scored_df, by)
    rates = [
        F.expr("try_divide(false_alarms, neg_total) AS fpr"),
        F.expr("try_divide(hits, pos_total) AS tpr"),
    ]
    points_df = _compute_curve_points(thresholds_df, by).select(
        *by, "point", "threshold", *rates
    )
    return broadcast_or_salted_join(
        points_df,
        thresholds_df.groupBy(*by).agg(F.expr(f"{_AUC_SQL} AS auc")),
        by,
        "left",
        "point",
    )


def precision_recall_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the precision-recall curve per group: each `point` with its `threshold`, `precision` and `recall`."""
    precision = F.expr(
        "coalesce(try_divide(hits, hits + false_alarms), 1D) AS precision"
    )
    recall = F.expr("try_divide(hits, pos_total) AS recall")
    points_df = _compute_curve_points(_count_by_threshold(scored_df, by), by)
    return points_df.select(*by, "point", "threshold", precision, recall)


def summarize_folds(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `pooled` value and the fold count, mean and population standard deviation per group and `metric`."""
    values_df = metrics_df.unpivot([*by, FOLD], METRICS, "metric", "value")
    fold_value = when(col(FOLD) != POOLED_FOLD, col("value"))
    return values_df.groupBy(*by, "metric").agg(
        F.max(when(col(FOLD) == POOLED_FOLD, col("value"))).alias("pooled"),
        count(fold_value).cast("int").alias("fold_count"),
        avg(fold_value).alias("fold_mean"),
        stddev_pop(fold_value).alias("fold_std"),
    )


def compute_risk_deciles(scored_df: DataFrame) -> DataFrame:
    """Compute the default rate and cumulative capture rate per `decile` of the average score rank.

    Tied scores share a decile, and decile 10 is the riskiest.
    """
    ranked_df = _count_by_threshold(scored_df, []).selectExpr(
        "*",
        "pos_total + neg_total AS n",
        "2 * (pos_total + neg_total - pos_through - neg_through) + pos + neg + 1 AS twice_rank",
    )
    return ranked_df.groupBy(
        F.expr("int((5 * twice_rank + n - 1) DIV n) AS decile")
    ).agg(
        F.expr("sum(pos + neg) AS row_count"),
        F.expr("sum(pos) AS defaults"),
        F.expr("sum(pos) / sum(pos + neg) AS default_rate"),
        F.expr("min(threshold) AS min_score"),
        F.expr("max(threshold) AS max_score"),
        F.expr("try_divide(max(pos_through), max(pos_total)) AS captured_share"),
    )
