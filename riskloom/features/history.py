"""Shared aggregation logic for the history feature blocks."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from riskloom.features.catalogue import MatrixColumn
from riskloom.functions.names import make_unique_feature_names
from riskloom.operators.encoding import Indicator
from riskloom.operators.packed import PackedTable
from riskloom.operators.skew import aggregate_skewed_by_key
from riskloom.operators.slices import (
    Feature,
    SliceConfig,
    AggregationSpec,
    build_aggregation_spec,
)

# Statistics computed for each measure unless its block overrides them.
DEFAULT_STATISTICS = ("max", "mean", "sum", "std")
# Up to this many features, one aggregate expression per feature is the cheapest plan.
_FEW_FEATURES_THRESHOLD = 24
# Approximate memory per row used by the sorts for windows partitioned by applicant.
_WINDOW_ROW_BYTES = 256


def build_share_spec(indicators: Iterable[Indicator]) -> AggregationSpec:
    """Build a spec that averages each indicator, giving the share of rows in its category."""
    return {indicator.name: ("mean",) for indicator in indicators}


@dataclass(frozen=True)
class HistoryBlock:
    """A history table's rows, their measures, and the features aggregated from them for the feature matrix.

    `source` is the table that `rows` derives from; it is cheaper to scan when detecting skewed keys.
    `measure` adds the derived measures after the rows have been partitioned by applicant. If it relies on that
    partitioning, `measure_large` adds the same measures for applicants with any number of rows.
    """

    source: DataFrame
    rows: DataFrame
    slicing: SliceConfig
    features: Sequence[Feature] = ()
    indicators: Sequence[Indicator] = ()
    measure: Callable[[DataFrame], DataFrame] = lambda df: df
    measure_large: Callable[[DataFrame], DataFrame] | None = None

    def columns(self, block_name: str) -> list[MatrixColumn]:
        """Return the metadata for each feature produced by `packed`."""
        names = make_unique_feature_names(feature.name for feature in self.features)
        categories = {
            indicator.name: (indicator.column, indicator.value)
            for indicator in self.indicators
        }
        return [
            MatrixColumn(
                name,
                block_name,
                *categories.get(measure, (measure, None)),
                slice_name,
                statistic
            )
            for name, (_, slice_name, measure, statistic) in zip(names, self.features)
        ]

    def restricted_to(self, applicants: DataFrame) -> "HistoryBlock":
        """Return the block filtered to the given applicants, keeping the encodings fitted on the full history."""
        key = self.slicing.key
        return replace(
            self, rows=self.rows.join(applicants.select(key), key, "left_semi")
        )

    def measured(self) -> "HistoryBlock":
        """Return a copy of the block with all measures added to `rows`."""
        rows = (self.measure_large or self.measure)(self.rows)
        return HistoryBlock(
            self.source, rows, self.slicing, self.features, self.indicators
        )

    def packed(
        self, name_filter: Callable[[str], bool] | None = None, buckets: int = 1
    ) -> PackedTable:
        """Aggregate to one row per applicant in the history, with all features or only those matching `name_filter`.

        The result is partitioned for writing to the given number of hash `buckets`.
        """
        names = make_unique_feature_names(feature.name for feature in self.features)
        features = [
            feature._replace(name=name) for feature, name in zip(self.features, names)
        ]
        selected_features = [
            feature
            for feature in features
            if not name_filter or name_filter(feature.name)
        ]
        if len(selected_features) <= _FEW_FEATURES_THRESHOLD:
            return PackedTable.pack(
                self.slicing.wide(self.measured().rows, selected_features),
                [self.slicing.key],
            )
        packed_df = self._per_applicant(
            lambda df: self.slicing.packed(df, selected_features).frame,
            build_aggregation_spec(selected_features),
            buckets,
        )
        return PackedTable(packed_df, [feature.name for feature in selected_features])

    def long(self, measures: Iterable[str], statistics: Sequence[str]) -> DataFrame:
        """Aggregate to long format: one row per applicant, slice and measure, with the same statistics for each."""
        spec = dict.fromkeys(measures, statistics)
        aggregate = partial(
            self.slicing.long, measures=list(spec), statistics=statistics
        )
        # Add the measures up front: this plan reads its input in several branches, each of which would recompute them.
        return self.measured()._per_applicant(aggregate, spec)

    def wide(self) -> DataFrame:
        """Aggregate to wide format: one row per applicant in the history and one column per feature."""
        return self.packed().unpack()

    def _per_applicant(
        self,
        aggregate: Callable[[DataFrame], DataFrame],
        spec: AggregationSpec,
        buckets: int = 1,
    ) -> DataFrame:
        key_bytes, row_bytes = self.slicing.held_bytes(spec)
        sizing_args = (
            key_bytes,
            row_bytes + (_WINDOW_ROW_BYTES if self.measure_large else 0),
            buckets,
        )
        return aggregate_skewed_by_key(
            self.rows,
            self.slicing.key,
            aggregate,
            self.source,
            *sizing_args,
            self.measure,
            self.measure_large
        )
