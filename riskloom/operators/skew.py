"""Detect skewed keys that are too large for one task and distribute their rows across tasks."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.functions.names import quoted
from riskloom.runtime import get_shuffle_parallelism, estimate_tasks_for_bytes

SALT_COLUMN = "_salt"

# A chunk is the number of rows of one key that a task may receive: a small fraction of the average rows per task.
SAMPLES_PER_CHUNK = 16
_CHUNKS_PER_TASK = 4
_MIN_CHUNK_ROWS = 500
# Caps the sample size, and therefore the size of everything derived from the sample and broadcast.
_MAX_CHUNKS = 32_768
# Rows that are not kept in memory still take time to process, so they also count towards the task size.
_MIN_ROW_BYTES = 64


def _get_rows_per_chunk(df: DataFrame, row_count: int) -> float:
    return max(
        row_count
        / min(_CHUNKS_PER_TASK * get_shuffle_parallelism(df.sparkSession), _MAX_CHUNKS),
        _MIN_CHUNK_ROWS,
    )


def sample_chunks(df: DataFrame) -> list[Row]:
    """Collect about `SAMPLES_PER_CHUNK` rows per chunk of a narrow DataFrame, or none if it fits in one chunk."""
    row_count = df.count()
    if row_count <= _MIN_CHUNK_ROWS:
        return []
    return df.sample(
        SAMPLES_PER_CHUNK / _get_rows_per_chunk(df, row_count), seed=0
    ).collect()


def isin_bigint(sql_expr: str, values: Iterable[int]) -> Column:
    """Test whether a bigint SQL expression is in `values`. Unlike `isin`, this makes a single JVM call."""
    values_sql = ", ".join(f"{value}L" for value in sorted(values))
    return expr(f"{sql_expr} IN ({values_sql})" if values_sql else "false")


class SaltingPlan:
    """The number of salts for each key of a DataFrame: one per chunk of its rows, so most keys are not split.

    Key sizes are estimated from a sample, or read from the column `counted` if the DataFrame already has a row count
    per key. Salted joins and aggregations return the same rows regardless of the number of salts.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], counted: str | None = None):
        key_hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
        if counted:
            chunk_size = _get_rows_per_chunk(df, df.agg(F.sum(counted)).first()[0] or 0)
            key_counts = (
                df.where(col(counted) > chunk_size)
                .selectExpr(key_hash_sql, counted)
                .collect()
            )
        else:
            chunk_size = SAMPLES_PER_CHUNK
            key_counts = Counter(
                row[0] for row in sample_chunks(df.selectExpr(key_hash_sql))
            ).most_common()
        salt_counts = {
            key: math.ceil(count / chunk_size)
            for key, count in key_counts
            if count > chunk_size
        }
        self.is_large = isin_bigint(key_hash_sql, salt_counts)
        self.has_large = bool(salt_counts)
        self._ways = lit(1)
        if salt_counts:
            entries_sql = ", ".join(
                f"{key}L, {count}" for key, count in salt_counts.items()
            )
            self._ways = when(
                self.is_large, expr(f"map({entries_sql})[{key_hash_sql}]")
            ).otherwise(1)

    def split(self, df: DataFrame, row_id_col: str) -> DataFrame:
        """Assign each row one of its key's salts. The salt is a hash of the row id, so task retries reproduce it."""
        return df.withColumn(
            SALT_COLUMN, pmod(xxhash64(row_id_col), self._ways).cast("int")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), self._ways - 1)))


def aggregate_skewed_by_key(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys_df: DataFrame | None = None,
    key_bytes: int = 0,
    row_bytes: int = 0,
    num_buckets: int = 1,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    enrich_skewed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute `aggregate(enrich(df))` for an aggregation by key whose partial results are much wider than its input.

    Non-skewed keys have too few rows to benefit from map-side aggregation. Their rows are shuffled once, and all later
    steps run within those partitions. Skewed keys are partially aggregated before the shuffle, so no task receives all
    the rows of one. `keys_df` is a cheaper DataFrame with the same keys, used to detect the skewed ones.

    `enrich` runs after the repartition, so the columns it adds are never shuffled and it may use windows partitioned
    by the key. In that case skewed keys need `enrich_skewed`, which adds the same columns without moving all the rows
    of a key to one task.

    The aggregation uses about `key_bytes` of memory per key and `row_bytes` per row. The task count is chosen so that
    this fits in memory, so a larger table produces more tasks rather than larger ones. The count is a multiple of
    `num_buckets`, so that all non-skewed keys in a task belong to the same hash bucket.
    """
    key_source_df = df if keys_df is None else keys_df
    salting = SaltingPlan(key_source_df, [key])
    key_count, row_count = key_source_df.agg(
        approx_count_distinct(key), F.count("*")
    ).first()
    num_tasks = estimate_tasks_for_bytes(
        df.sparkSession,
        key_count * key_bytes + row_count * max(row_bytes, _MIN_ROW_BYTES),
    )
    num_tasks = num_buckets * math.ceil(num_tasks / num_buckets)
    # Spark skips the second shuffle unless `enrich` has changed the partitioning.
    non_skewed_df = aggregate(
        enrich(df.where(~salting.is_large).repartition(num_tasks, key)).repartition(
            num_tasks, key
        )
    )
    if not salting.has_large:
        return non_skewed_df
    return non_skewed_df.unionByName(
        aggregate((enrich_skewed or enrich)(df.where(salting.is_large)))
    )
