"""Very wide numeric tables, stored as one array per row.

Spark generates code for, and copies, every column of a row in every operator. With thousands of columns, that overhead
far exceeds the actual computation. An array passes through joins and shuffles as one block of bytes, so features stay
packed until they are published.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    transform,
    when,
    zip_with,
)

from riskloom.functions.arithmetic import OnZero, ratio
from riskloom.functions.arrays import gather, literal_array, extract_elements
from riskloom.functions.names import quoted
from riskloom.operators.columns import get_numeric_columns, require_columns
from riskloom.operators.joins import attach
from riskloom.runtime import estimate_tasks_for_bytes

FEATURES = "features"

_CELL_BYTES = 8
# Adjacent features tend to be null together, so sampling a few dozen captures a row's null pattern.
_GAP_PROBES = 64


def estimate_tasks_for_width(df: DataFrame, num_features: int) -> int:
    """Count the rows and estimate the tasks needed to sort them in memory with `num_features` features each."""
    return estimate_tasks_for_bytes(
        df.sparkSession, df.count() * num_features * _CELL_BYTES
    )


class RatioFeature(NamedTuple):
    """A feature that divides one feature by another."""

    name: str
    numerator: str
    denominator: str


@dataclass(frozen=True)
class PackedTable:
    """A table with its features packed into one array column.

    `frame` has a few scalar columns, such as a key and a label, and the `features` array. `names` lists the feature
    names in array order.
    """

    frame: DataFrame
    names: list[str]

    @classmethod
    def pack(cls, df: DataFrame, scalar_cols: Sequence[str]) -> "PackedTable":
        """Keep the `scalar_cols` present in `df`, and pack all other numeric columns into an array of doubles."""
        names = get_numeric_columns(df, other_than=scalar_cols)
        features_sql = f"CAST(array({', '.join(map(quoted, names))}) AS array<double>) AS {FEATURES}"
        return cls(
            df.selectExpr(
                *(name for name in scalar_cols if name in df.columns), features_sql
            ),
            names,
        )

    def unpack(self) -> DataFrame:
        """Return the scalar columns followed by one column per feature."""
        # Spark re-reads a bare column on every reference, but evaluates a common subexpression only once per row.
        feature_exprs = (
            f"get(coalesce({FEATURES}, array()), {i}) AS {quoted(name)}"
            for i, name in enumerate(self.names)
        )
        return self.frame.selectExpr(*self.frame.drop(FEATURES).columns, *feature_exprs)

    def where(self, condition: Column) -> "PackedTable":
        return PackedTable(self.frame.where(condition), self.names)

    def places(self, names: Iterable[str]) -> list[int]:
        """Return the array indices of the named features. Raises ValueError for unknown names."""
        names, index_by_name = list(names), {
            name: i for i, name in enumerate(self.names)
        }
        require_columns(index_by_name, names, "The feature table")
        return [index_by_name[name] for name in names]

    def select(self, names: Iterable[str]) -> "PackedTable":
        """Select the named features, in the given order."""
        names = list(names)
        return (
            self
            if names == self.names
            else self._with(gather(FEATURES, self.places(names)), names)
        )

    def narrow(self) -> "PackedTable":
        """Cast the features to 32-bit floats."""
        return self._with(col(FEATURES).cast("array<float>"), self.names)

    def rounded(self, other_than: Collection[str] = ()) -> "PackedTable":
        """Round features not in `other_than` to 32-bit precision for better compression, keeping them as doubles."""
        exact_mask = literal_array(
            [name in other_than for name in self.names], "array<boolean>"
        )
        rounded_features = zip_with(
            FEATURES,
            exact_mask,
            lambda x, is_exact: when(is_exact, x).otherwise(x.cast("float")),
        )
        return self._with(rounded_features, self.names)

    def sorted_by_gaps(self, *leading_cols: str) -> "PackedTable":
        """Sort each partition by `leading_cols` and then by the features' null pattern.

        This produces long runs of nulls in each feature, which compress very well in columnar files.
        """
        sample_indices = range(len(self.names))[
            :: -(len(self.names) // _GAP_PROBES + 1)
        ]
        keyed_df = self.frame.withColumn(
            "_gaps", transform(gather(FEATURES, sample_indices), isnull)
        )
        return PackedTable(
            keyed_df.sortWithinPartitions(*leading_cols, "_gaps").drop("_gaps"),
            self.names,
        )

    def attach(
        self, key: str, others: Sequence["PackedTable"], tasks: int | None = None
    ) -> "PackedTable":
        """Left join tables with at most one row per key and append their features. Unmatched keys get nulls.

        By default, `tasks` is estimated from the result size. Successive joins with the same value shuffle only once.
        """
        names = [name for table in (self, *others) for name in table.names]
        tasks = tasks or estimate_tasks_for_width(self.frame, len(names))
        tables_by_alias = {f"_side_{i}": table for i, table in enumerate(others)}
        # Rename after repartitioning: a join directly over two shuffles would use the session's partition count.
        right_dfs = (
            t.frame.repartition(tasks, key).select(key, col(FEATURES).alias(alias))
            for alias, t in tables_by_alias.items()
        )
        joined_df = attach(self.frame.repartition(tasks, key), key, right_dfs)
        arrays = (
            coalesce(alias, array_repeat(lit(None), len(table.names)))
            for alias, table in tables_by_alias.items()
        )
        return PackedTable(
            joined_df.withColumn(FEATURES, concat(FEATURES, *arrays)).drop(
                *tables_by_alias
            ),
            names,
        )

    def ratios(
        self, ratios: Sequence[RatioFeature], on_zero: OnZero = "null"
    ) -> "PackedTable":
        """Replace the features with the given ratios."""
        return self._with(self._quotients(ratios, on_zero), [r.name for r in ratios])

    def with_ratios(
        self, ratios: Sequence[RatioFeature], on_zero: OnZero = "null"
    ) -> "PackedTable":
        """Append the given ratios to the features."""
        names = [*self.names, *(r.name for r in ratios)]
        return self._with(concat(FEATURES, self._quotients(ratios, on_zero)), names)

    def _quotients(self, ratios: Sequence[RatioFeature], on_zero: OnZero) -> Column:
        index_pairs = zip(
            self.places(r.numerator for r in ratios),
            self.places(r.denominator for r in ratios),
        )
        indices = literal_array(
            [{"top": a, "bottom": b} for a, b in index_pairs],
            "array<struct<top: int, bottom: int>>",
        )
        return extract_elements(
            FEATURES,
            indices,
            lambda values, idx: ratio(values[idx.top], values[idx.bottom], on_zero),
        )

    def _with(self, features: Column, names: list[str]) -> "PackedTable":
        return PackedTable(self.frame.withColumn(FEATURES, features), names)
