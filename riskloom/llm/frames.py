"""DataFrame helpers shared by the corpus operators for reading document columns and selecting rows to keep."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    xxhash64,
)

from riskloom.llm.texts import CHUNK_BYTES, get_chunk_slices

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def identity() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("identity")


def variant(row: Column) -> Column:
    """Hash all fields of the struct `row` except `text`, as a tiebreaker for rows with the same text."""
    return xxhash64(to_json(row.dropFields("text")))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work, but only if there are fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies `func` to each batch of texts in size-limited chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk_slice])
                for chunk_slice in get_chunk_slices(texts, chunk_bytes)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


def select_one_row_per_identity(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `documents` for each `identity` in `keys_df`, with its columns unchanged."""
    wrapped_df = documents.select(struct("*").alias("row"), identity())
    deduplicated_df = get_first_row_per_key(wrapped_df, "identity")
    return deduplicated_df.join(
        keys_df.select("identity"), "identity", "left_semi"
    ).select("row.*")


def get_first_row_per_key(
    wrapped_df: DataFrame, key: str, *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Each map task emits only its own first row per key, so skewed keys are safe.

    Ties are broken by a hash of the non-text fields of the struct `row`, which makes the result deterministic.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, variant(col("row")))
    )
    return wrapped_df.withColumn("place", row_number).where("place = 1").drop("place")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each job in this context ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
