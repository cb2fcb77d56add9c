"""Aggregate an entity's history over named, possibly overlapping slices of its rows.

A block has hundreds of features: statistics x measures x slices. One aggregate expression per feature would make the
plan too wide for whole-stage code generation and evaluate every slice for every row. Instead, each row is exploded
into only the slices it belongs to, and its measures are split into small groups called lanes. A single narrow
aggregation by entity, slice and lane then computes everything, two to three times faster. All statistics support
map-side aggregation, so a heavily skewed entity is not a bottleneck.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    try_element_at,
)

from riskloom.functions.arrays import gather, literal_array, extract_elements
from riskloom.functions.names import quoted
from riskloom.operators.packed import FEATURES, PackedTable

SLICE = "slice"
MEASURE = "measure"
ROW_COUNT = "row_count"
ALL_ROWS_CONDITION = "true"

# Maps each measure to the statistics to compute for it.
AggregationSpec = Mapping[str, Sequence[str]]

# Every statistic except size ignores nulls. With no values, the sum and the counts are 0 and the others are null.
_AGGREGATES = {
    "size": "count({row})",
    "count": "count({value})",
    "nunique": "count(DISTINCT {value})",
    "sum": "coalesce(sum({value}), 0D)",
    "min": "min({value})",
    "max": "max({value})",
    "mean": "try_divide(sum({value}), count({value}))",
    "std": "sqrt(var_samp({value}))",
    "var": "var_samp({value})",
    "first": "min_by({value}, if({value} IS NULL, NULL, {order}))",
    "last": "max_by({value}, if({value} IS NULL, NULL, {order}))",
}
_ZERO_DEFAULT_STATISTICS = ("size", "count", "nunique", "sum")
# Infinite inputs can make these undefined, in which case the result is null rather than NaN.
_ARITHMETIC_STATISTICS = ("sum", "mean", "std", "var")

_SLICE_NO = "_slice_no"
_LANE = "_lane"
_MEMBERSHIP = "_membership"
# Measures of each kind per lane. Their combined aggregation buffers stay below Spark's limit of 100 fields.
_LANE_WIDTHS = {"distinct": 4, "general": 4, "additive": 12}
# Approximate aggregation memory per measure and slice, and per value in a distinct count.
_MEASURE_BYTES, _DISTINCT_VALUE_BYTES = 96, 128


class Feature(NamedTuple):
    """One column of a wide table: a statistic of a measure over a slice."""

    name: str
    slice: str
    measure: str
    statistic: str


def build_features(
    template: str, slices: Iterable[str], spec: AggregationSpec
) -> list[Feature]:
    """Build a feature per slice and statistic in the spec, named by a template with {slice}, {measure}, {statistic}."""
    return [
        Feature(
            template.format(slice=name, measure=measure, statistic=statistic),
            name,
            measure,
            statistic,
        )
        for name in slices
        for measure, statistic in _flatten_spec(spec)
    ]


def build_aggregation_spec(features: Iterable[Feature]) -> AggregationSpec:
    """Return the statistics that the features require for each measure."""
    spec: dict[str, list[str]] = {}
    for feature in features:
        spec.setdefault(feature.measure, []).append(feature.statistic)
    return spec


def _flatten_spec(spec: AggregationSpec) -> list[tuple[str, str]]:
    return [
        (measure, statistic)
        for measure, statistics in spec.items()
        for statistic in statistics
    ]


def _statistic_column(measure: str, statistic: str) -> str:
    return quoted(f"{measure}_{statistic}")


def _finalize_statistic_sql(value_sql: str, statistic: str) -> str:
    filled_sql = (
        f"coalesce({value_sql}, 0)"
        if statistic in _ZERO_DEFAULT_STATISTICS
        else value_sql
    )
    return (
        f"nanvl({filled_sql}, NULL)"
        if statistic in _ARITHMETIC_STATISTICS
        else filled_sql
    )


def _double_array_sql(exprs: Iterable[str]) -> str:
    return f"array({', '.join(f'double({expr})' for expr in exprs)})"


class _LaneLayout:
    """The assignment of a spec's measures to lanes. A slot is a column that holds a different measure in each lane.

    Attributes:
        count: The number of lanes.
        slots: The measures in each slot, indexed by lane.
        spec: The statistics required for each slot.
        homes: The (slot, lane) position of each measure.
    """

    def __init__(self, spec: AggregationSpec, count: int | None = None):
        measures_by_kind: dict[str, list[str]] = {}
        for measure, statistics in spec.items():
            measures_by_kind.setdefault(self._kind(statistics), []).append(measure)
        self.count = count or max(
            math.ceil(len(measures) / _LANE_WIDTHS[kind])
            for kind, measures in measures_by_kind.items()
        )
        batches = [
            group[i : i + self.count]
            for group in measures_by_kind.values()
            for i in range(0, len(group), self.count)
        ]
        self.slots = {f"_slot{i}": measures for i, measures in enumerate(batches)}
        self.spec = {
            slot: sorted({s for m in measures for s in spec[m]})
            for slot, measures in self.slots.items()
        }
        self.homes = {
            m: (slot, lane)
            for slot, measures in self.slots.items()
            for lane, m in enumerate(measures)
        }

    @staticmethod
    def _kind(statistics: Sequence[str]) -> str:
        if "nunique" in statistics:
            return "distinct"
        return (
            "additive"
            if {"size", "count", "sum", "mean"}.issuperset(statistics)
            else "general"
        )

    def pack(self) -> list[Column]:
        """Return one array column per slot, indexed by lane."""
        return [
            F.expr(_double_array_sql(map(quoted, measures))).alias(slot)
            for slot, measures in self.slots.items()
        ]

    def repeat(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_LANE, explode(sequence(lit(0), lit(self.count - 1))))

    def deal(self, packed_df: DataFrame) -> DataFrame:
        """Explode each packed row into one row per lane, with that lane's measures in the slot columns."""
        return self.repeat(packed_df).withColumns(
            {slot: get(slot, _LANE) for slot in self.slots}
        )


@dataclass(frozen=True)
class SliceConfig:
    """Defines the slices of a history table and aggregates over them.

    Attributes:
        key: The entity column. Rows with a null key are excluded.
        slices: Maps each slice name to a SQL condition. At most 63 slices are supported.
        order: The ordering column for `first` and `last`. It must be unique within an entity.
        keep_empty: Whether to treat a slice with no rows as one with no values, for entities with at least one row.
            Otherwise the slice has no result row, and all its features are null in wide or packed output.
    """

    key: str
    slices: Mapping[str, str]
    order: str | None = None
    keep_empty: bool = False

    def tag(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `slice` that it belongs to."""
        return self._named(
            self._per_slice(df.withColumn(_MEMBERSHIP, self._membership()))
        )

    def summarise(self, df: DataFrame, spec: AggregationSpec) -> DataFrame:
        """Aggregate a small spec by entity and `slice` into `row_count` and `<measure>_<statistic>` columns."""
        layout = _LaneLayout(spec, count=1)
        stat_exprs = (
            f"{_statistic_column(layout.homes[m][0], s)} AS {_statistic_column(m, s)}"
            for m, s in _flatten_spec(spec)
        )
        return self._named(self._summarise(df, layout)).selectExpr(
            self.key, SLICE, ROW_COUNT, *stat_exprs
        )

    def long(
        self, df: DataFrame, measures: Sequence[str], statistics: Sequence[str]
    ) -> DataFrame:
        """Return one row per entity, `slice` and `measure`, with `row_count` and `value_<statistic>` columns."""
        layout = _LaneLayout(dict.fromkeys(measures, statistics))
        slot_index = explode(sequence(lit(0), lit(len(layout.slots) - 1)))
        measure = get(
            literal_array(list(measures), "array<string>"),
            col("_at") * layout.count + col(_LANE),
        )

        def build_value_sql(statistic: str) -> str:
            cases = " ".join(
                f"WHEN {i} THEN {_statistic_column(slot, statistic)}"
                for i, slot in enumerate(layout.slots)
            )
            return f"CASE _at {cases} END AS value_{statistic}"

        return (
            self._named(self._summarise(df, layout))
            .withColumn("_at", slot_index)
            .withColumn(MEASURE, measure)
            .where(isnotnull(MEASURE))
            .selectExpr(
                self.key, SLICE, MEASURE, ROW_COUNT, *map(build_value_sql, statistics)
            )
        )

    def packed(self, df: DataFrame, features: Sequence[Feature]) -> PackedTable:
        """Return one packed row per entity for any number of features, computing only the required measures."""
        layout = _LaneLayout(build_aggregation_spec(features))
        slot_stats = _flatten_spec(layout.spec)
        slice_names = list(self.slices)

        # A cell holds the statistics of one slice and lane, so cells per entity are bounded regardless of row count.
        cell_sql = f"({_SLICE_NO} * {layout.count} + {_LANE}, {_double_array_sql(_statistic_column(*pair) for pair in slot_stats)})"
        defaults = [
            0 if self.keep_empty and statistic in _ZERO_DEFAULT_STATISTICS else None
            for _, statistic in slot_stats
        ]
        empty_cell = literal_array(defaults, "array<double>")
        cell_indices = sequence(lit(0), lit(len(slice_names) * layout.count - 1))
        grid = extract_elements(
            "cells",
            cell_indices,
            lambda cells, i: coalesce(try_element_at(cells, i), empty_cell),
        )

        def get_grid_index(feature: Feature) -> int:
            slot, lane = layout.homes[feature.measure]
            cell_index = slice_names.index(feature.slice) * layout.count + lane
            return cell_index * len(slot_stats) + slot_stats.index(
                (slot, feature.statistic)
            )

        packed_df = (
            replace(self, keep_empty=False)
            ._summarise(df, layout)
            .selectExpr(self.key, f"{cell_sql} AS cell")
            .groupBy(self.key)
            .agg(map_from_entries(collect_list("cell")).alias("cells"))
            .select(self.key, flatten(grid).alias("grid"))
            .select(
                self.key,
                gather("grid", list(map(get_grid_index, features))).alias(FEATURES),
            )
        )
        return PackedTable(packed_df, [feature.name for feature in features])

    def wide(self, df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        """Return one row per entity and one column per feature in a single shuffle. Suits up to a few dozen features."""
        return (
            df.where(isnotnull(self.key))
            .groupBy(self.key)
            .agg(*map(self.aggregate, features))
        )

    def aggregate(self, feature: Feature) -> Column:
        """Return the feature as one conditional aggregate over an entity's rows, for batch or streaming queries."""
        condition = self.slices[feature.slice]
        value_sql = f"if({condition}, double({quoted(feature.measure)}), NULL)"
        agg_sql = self._formula(
            feature.statistic, value_sql, row=f"if({condition}, 1, NULL)"
        )
        if (
            feature.statistic in _ZERO_DEFAULT_STATISTICS
            and not self.keep_empty
            and condition != ALL_ROWS_CONDITION
        ):
            agg_sql = f"if(count_if({condition}) > 0, {agg_sql}, NULL)"
        if feature.statistic in _ARITHMETIC_STATISTICS:
            agg_sql = f"nanvl({agg_sql}, NULL)"
        return F.expr(f"{agg_sql} AS {quoted(feature.name)}")

    def held_bytes(self, spec: AggregationSpec) -> tuple[int, int]:
        """Estimate the bytes of memory used per entity by the spec's statistics, and per row by its distinct counts."""
        num_distinct_measures = sum(
            "nunique" in statistics for statistics in spec.values()
        )
        return (
            len(self.slices) * len(spec) * _MEASURE_BYTES,
            num_distinct_measures * _DISTINCT_VALUE_BYTES,
        )

    def _formula(self, statistic: str, value: str, row: str = "1") -> str:
        if self.order is None and statistic in ("first", "last"):
            raise ValueError(f"The statistic {statistic} needs an order column")
        return _AGGREGATES[statistic].format(value=value, row=row, order=self.order)

    def _summarise(self, df: DataFrame, layout: _LaneLayout) -> DataFrame:
        """Compute `row_count` and each slot's statistics per entity, slice index and lane."""
        id_cols = [self.key, self.order] if self.order else [self.key]
        keyed_df = df.where(isnotnull(self.key))
        membership_df = keyed_df.select(
            *id_cols, self._membership().alias(_MEMBERSHIP), *layout.pack()
        )
        group_cols = [self.key, _SLICE_NO, _LANE]
        slot_stats = _flatten_spec(layout.spec)
        # Spark plans a single distinct count efficiently. With several, it would duplicate every row for each one.
        distinct_stats = [pair for pair in slot_stats if pair[1] == "nunique"]
        separate_stats = distinct_stats if len(distinct_stats) > 1 else []

        agg_exprs = [f"count(1) AS {ROW_COUNT}"]
        agg_exprs += [
            f"{self._formula(s, slot)} AS {_statistic_column(slot, s)}"
            for slot, s in slot_stats
            if (slot, s) not in separate_stats
        ]
        summary_df = (
            layout.deal(self._per_slice(membership_df))
            .groupBy(group_cols)
            .agg(*map(F.expr, agg_exprs))
        )
        if separate_stats:
            distinct_counts_df = self._distinct_counts(
                layout.deal(membership_df), [slot for slot, _ in separate_stats]
            )
            summary_df = summary_df.join(distinct_counts_df, group_cols, "left")
        if self.keep_empty:
            empty_slices_df = membership_df.groupBy(self.key).agg(
                F.expr(f"~bit_or({_MEMBERSHIP}) AS {_MEMBERSHIP}")
            )
            summary_df = summary_df.unionByName(
                layout.repeat(self._per_slice(empty_slices_df)),
                allowMissingColumns=True,
            )
        stat_exprs = (
            f"{_finalize_statistic_sql(_statistic_column(slot, s), s)} AS {_statistic_column(slot, s)}"
            for slot, s in slot_stats
        )
        return summary_df.selectExpr(
            *group_cols, f"zeroifnull({ROW_COUNT}) AS {ROW_COUNT}", *stat_exprs
        )

    def _distinct_counts(self, lanes_df: DataFrame, slots: Sequence[str]) -> DataFrame:
        """Compute exact distinct counts. Each value is shuffled once, by its own hash, however many slices contain it."""
        distinct_df = (
            lanes_df.select(
                self.key,
                _LANE,
                _MEMBERSHIP,
                posexplode(array(*slots)).alias("_at", "_value"),
            )
            .where(isnotnull("_value"))
            .groupBy(self.key, _LANE, "_at", "_value")
            .agg(bit_or(_MEMBERSHIP).alias(_MEMBERSHIP))
        )
        count_exprs = [
            F.expr(f"count_if(_at = {i}) AS {_statistic_column(slot, 'nunique')}")
            for i, slot in enumerate(slots)
        ]
        return (
            self._per_slice(distinct_df)
            .groupBy(self.key, _SLICE_NO, _LANE)
            .agg(*count_exprs)
        )

    def _membership(self) -> Column:
        """Return a bitmask of the slices that a row belongs to."""
        return F.expr(
            " | ".join(
                f"if({condition}, {1 << bit}L, 0L)"
                for bit, condition in enumerate(self.slices.values())
            )
        )

    def _per_slice(self, membership_df: DataFrame) -> DataFrame:
        """Explode each row into one row per bit set in its membership bitmask."""
        exploded_df = membership_df.withColumn(
            _SLICE_NO, F.expr(f"explode(sequence(0, {len(self.slices) - 1}))")
        )
        return exploded_df.where(f"getbit({_MEMBERSHIP}, {_SLICE_NO}) = 1").drop(
            _MEMBERSHIP
        )

    def _named(self, df: DataFrame) -> DataFrame:
        slice_names = literal_array(list(self.slices), "array<string>")
        return df.withColumn(SLICE, get(slice_names, _SLICE_NO)).drop(_SLICE_NO)
