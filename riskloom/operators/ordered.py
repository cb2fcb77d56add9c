"""Skew-tolerant row numbers, lag values and running totals within groups of any size.

A regular window sorts each group in one task, which fails when one applicant accounts for a third of a history table
or when the window is unpartitioned. These operators detect oversized groups by sampling and range-partition them by
sort order. Windows run per range, and one summary row per range propagates counts, sums and last values across range
boundaries. Sampling only determines the boundaries, so results are always exact.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lag,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from riskloom.functions.arrays import literal_array
from riskloom.operators.skew import SAMPLES_PER_CHUNK, isin_bigint, sample_chunks
from riskloom.runtime import checkpoint

_PLACE = "_place"
_RANGE = "_range"
_IS_CUT = "_is_cut"


class _RangePartitioner:
    """Splits a DataFrame's oversized groups into ranges by sort order.

    A row's sort key is the hash of its group followed by its order columns. The range boundaries (`cuts`) are sampled
    sort keys embedded as literals, so range assignment is deterministic across task retries.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._group = xxhash64(lit(0), *keys)
        self._place = struct(self._group.alias("_group"), *order)
        sort_keys_df = df.select(self._group.alias("_group"), *order)
        self._place_type = sort_keys_df.schema
        groups = (
            list(group)
            for _, group in groupby(
                sorted(sample_chunks(sort_keys_df)), key=itemgetter(0)
            )
        )
        self.cuts = sorted(
            {
                boundary
                for group in groups
                for boundary in group[SAMPLES_PER_CHUNK::SAMPLES_PER_CHUNK]
            }
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Flag the rows of split groups and assign them range IDs, which increase with the sort order."""
        df = df.withColumns({_PLACE: self._place, _RANGE: lit(0)})
        # Binary search over the boundaries, unrolled into one projection per level.
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = [
                boundary.asDict()
                for boundary in self.cuts[2**level - 1 :: 2 ** (level + 1)]
            ]
            pivot = get(literal_array(pivots, ArrayType(self._place_type)), _RANGE)
            df = df.withColumn(
                _RANGE, col(_RANGE) * 2 + when(pivot <= col(_PLACE), 1).otherwise(0)
            )
        is_split = isin_bigint(
            f"{_PLACE}._group", {boundary[0] for boundary in self.cuts}
        )
        return df.withColumns(
            {_IS_CUT: is_split, _RANGE: when(is_split, col(_RANGE)).otherwise(-1)}
        ).drop(_PLACE)

    def deal(self, ranged_df: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition the rows so that `within` windows run without another shuffle."""
        # Without boundaries the range ID is a constant, which Spark removes from the window's partitioning.
        return ranged_df.repartition(
            num_partitions, *self._keys, *([_RANGE] if self.cuts else [])
        )

    def within(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _RANGE)

    def across(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _IS_CUT).orderBy(_RANGE)

    def summarise(
        self, ranged_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate split groups to one row per range, giving at most two rows per boundary."""
        return (
            ranged_df.where(_IS_CUT)
            .groupBy(*self._keys, _IS_CUT, _RANGE)
            .agg(*aggregates)
        )

    def carry(
        self,
        ranged_df: DataFrame,
        summaries_df: DataFrame,
        carry_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Evaluate `carry_exprs` on the range summaries and join the results to each row. Unsplit groups get nulls."""
        key_aliases = {name: f"_on_{i}" for i, name in enumerate([*self._keys, _RANGE])}
        carry_df = summaries_df.withColumns(carry_exprs).select(
            *(col(name).alias(key_aliases[name]) for name in key_aliases), *carry_exprs
        )
        join_conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        return ranged_df.join(broadcast(carry_df), join_conditions, "left").drop(
            *key_aliases.values()
        )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    preceding: Mapping[str, str] | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Number the rows of each group from 1, in the bigint column `output_col`.

    The `order` columns sort ascending. They must be non-null numbers or strings, and jointly unique within a group.
    `preceding` maps new column names to the source columns to lag by one row.
    `tasks` is the number of sort partitions. If it is 1, the session's setting is used instead.
    `df` is scanned several times, so checkpoint it first if it is expensive to compute.
    """
    preceding = preceding or {}
    partitioner = _RangePartitioner(df, keys, order)
    ranged_df = partitioner.label(df)
    range_window = partitioner.within().orderBy(*order)
    summary_window = partitioner.across()
    lag_struct = struct(
        *(col(source).alias(name) for name, source in preceding.items())
    )

    local_exprs = {output_col: F.row_number().over(range_window).cast("long")}
    aggregates = [count("*").alias("_rows")]
    carry_exprs = {"_rows_before": F.sum("_rows").over(summary_window) - col("_rows")}
    adjusted_exprs = {output_col: col(output_col) + zeroifnull("_rows_before")}
    if preceding:
        local_exprs["_preceding"] = lag(lag_struct).over(range_window)
        aggregates.append(max_by(lag_struct, struct(*order)).alias("_last"))
        carry_exprs["_last_before"] = lag("_last").over(summary_window)
        adjusted_exprs["_preceding"] = coalesce("_preceding", "_last_before")

    numbered_df = (
        partitioner.deal(ranged_df, tasks) if tasks > 1 else ranged_df
    ).withColumns(local_exprs)
    if partitioner.cuts:
        numbered_df = partitioner.carry(
            numbered_df, partitioner.summarise(ranged_df, aggregates), carry_exprs
        ).withColumns(adjusted_exprs)
    numbered_df = numbered_df.select(
        "*", *(col("_preceding")[name].alias(name) for name in preceding)
    )
    return numbered_df.drop("_preceding", *carry_exprs, _RANGE, _IS_CUT)


def compute_running_totals(
    df: DataFrame, keys: Sequence[str], order: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum non-null amounts per group and distinct `order` value, and compute running totals in ascending order.

    Each amount yields three columns: `<name>` (the sum at that value), `<name>_through` (the inclusive running total)
    and `<name>_total` (the group total). Ties are pre-aggregated before the shuffle, so frequent values cause no skew.
    `df` is scanned once: everything else derives from the sums, which are checkpointed to the shared directory.
    """
    sums_df = checkpoint(
        df.groupBy(*keys, order).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
    )
    return accumulate_grouped_sums(sums_df, keys, order, list(amounts))


def accumulate_grouped_sums(
    sums_df: DataFrame, keys: Sequence[str], order: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Like `compute_running_totals`, for a materialized table that already has one row per group and `order` value."""
    partitioner = _RangePartitioner(sums_df, keys, [order])
    ranged_df = partitioner.label(sums_df)
    range_window = partitioner.within().orderBy(order)
    summary_window = partitioner.across()
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)

    local_exprs = {}
    carry_exprs = {}
    adjusted_exprs = {}
    for name in amount_cols:
        running_col = f"{name}_through"
        total_col = f"{name}_total"
        sum_expr = F.sum(name)
        local_exprs |= {
            running_col: sum_expr.over(range_window),
            total_col: sum_expr.over(range_window.rowsBetween(*unbounded)),
        }
        carry_exprs[f"_{name}_before"] = sum_expr.over(summary_window) - col(name)
        carry_exprs[f"_{total_col}"] = sum_expr.over(
            summary_window.rowsBetween(*unbounded)
        )
        adjusted_exprs |= {
            running_col: col(running_col) + zeroifnull(f"_{name}_before"),
            total_col: coalesce(f"_{total_col}", total_col),
        }

    totals_df = ranged_df.withColumns(local_exprs)
    if partitioner.cuts:
        summaries_df = partitioner.summarise(
            ranged_df, [F.sum(name).alias(name) for name in amount_cols]
        )
        totals_df = partitioner.carry(totals_df, summaries_df, carry_exprs).withColumns(
            adjusted_exprs
        )
    return totals_df.drop(*carry_exprs, _RANGE, _IS_CUT)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the int column `output_col`.

    Range partitioning is unnecessary: for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each map task
    emits only its own top `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)
