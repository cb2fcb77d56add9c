"""Joins that avoid row fan-out, check a table's size before broadcasting it, and handle skewed keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from riskloom.functions.names import quoted
from riskloom.operators.skew import SALT_COLUMN, SaltingPlan
from riskloom.runtime import checkpoint

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
_MAP_ENTRY_BYTES = 64


def attach(left_df: DataFrame, key: str, right_dfs: Iterable[DataFrame]) -> DataFrame:
    """Left join tables that have at most one row per key. Unmatched keys get nulls."""
    for right_df in right_dfs:
        left_df = left_df.join(right_df, key, "left")
    return left_df


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: str,
    salting_plan: SaltingPlan | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `left_df` to a `right_df` of any size that is unique on the join keys.

    Only hot keys are salted, and only their rows in `right_df` are replicated. Pass a `salting_plan` to avoid sampling
    `left_df` for them. The left columns come first. If given, `tasks` is the minimum number of join tasks.
    """
    # Salts derive from a hash of the join keys, which is type-sensitive, so the key types must match.
    right_df = right_df.withColumns(
        {key: col(quoted(key)).cast(left_df.schema[key].dataType) for key in on}
    )
    salting_plan = salting_plan or SaltingPlan(left_df, on)
    salted_df, replicated_df = salting_plan.split(left_df, row_id), salting_plan.copy(
        right_df
    )
    if tasks:
        salted_df, replicated_df = (
            df.repartition(tasks, *map(quoted, on), SALT_COLUMN)
            for df in (salted_df, replicated_df)
        )
    return _restore_column_order(
        left_df,
        salted_df.join(replicated_df, [*on, SALT_COLUMN], how).drop(SALT_COLUMN),
    )


def broadcast_or_salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    tasks: int | None = None,
) -> DataFrame:
    """Checkpoint `right_df`, then broadcast it if it fits in `broadcast_bytes`, or fall back to `salted_join`."""
    right_df = checkpoint(right_df)
    if _estimate_size_bytes(right_df) > broadcast_bytes:
        return salted_join(left_df, right_df, on, how, row_id, tasks=tasks)
    return _restore_column_order(
        left_df, left_df.join(broadcast(right_df), list(on), how)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the rows whose key occurs in `keys_df`, using a left semi join."""
    return broadcast_or_salted_join(
        df, keys_df.select(key).distinct(), [key], "left_semi", row_id
    )


def _restore_column_order(left_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*left_df.columns, *joined_df.columns]))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size in a join's hash table of a DataFrame with numeric, string and numeric map columns."""
    size_sql_by_type = {
        "string": "zeroifnull(octet_length({}))",
        "map": f"size({{}}) * {_MAP_ENTRY_BYTES}",
    }
    size_exprs = (
        size_sql_by_type.get(field.dataType.typeName(), "8").format(quoted(field.name))
        for field in df.schema
    )
    return df.selectExpr(
        f"zeroifnull(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}))"
    ).first()[0]


class CategoryLookup:
    """A lookup table of fitted encodings, keyed by category value.

    `encodings_df` has one row per `column_name`, `value` and `measure`, with a double `figure`. It is materialized
    once and its size is estimated. Up to `broadcast_bytes` it is broadcast; above that the join is salted, because
    categorical columns are usually skewed towards a few values.
    """

    def __init__(self, encodings_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        measure_map = map_from_entries(collect_list(struct("measure", "figure")))
        self._table = checkpoint(
            encodings_df.groupBy("column_name", "value").agg(
                measure_map.alias("_figures")
            )
        )
        self._is_small = _estimate_size_bytes(self._table) <= broadcast_bytes

    def figures(self) -> DataFrame:
        """Return the encodings in their input format, without recomputing them."""
        return self._table.select(
            "column_name", "value", explode("_figures").alias("measure", "figure")
        )

    def values(self) -> DataFrame:
        """Return the distinct (`column_name`, `value`) pairs."""
        return self._table.select("column_name", "value")

    def attach(
        self, df: DataFrame, outputs: Mapping[str, tuple[str, str]], row_id: str
    ) -> DataFrame:
        """Add the `outputs`, which map new column names to (category column, measure). Null or unseen values give null."""
        result_df = df
        for column in dict.fromkeys(
            category_col for category_col, _ in outputs.values()
        ):
            output_exprs = [
                try_element_at("_figures", lit(measure)).alias(name)
                for name, (category_col, measure) in outputs.items()
                if category_col == column
            ]
            lookup_df = self._table.where(col("column_name") == column).select(
                col("value").alias(column), *output_exprs
            )
            if self._is_small:
                result_df = result_df.join(broadcast(lookup_df), column, "left")
            else:
                result_df = salted_join(
                    result_df,
                    lookup_df,
                    [column],
                    "left",
                    row_id,
                    SaltingPlan(df, [column]),
                )
        return result_df.selectExpr(*map(quoted, [*df.columns, *outputs]))
