"""Shuffle a corpus in waves, limiting disk usage to one copy of the corpus plus the shuffle files of one wave.

Between steps, rows are staged as Parquet in the shared directory, partitioned by `part`. Each wave processes a subset
of the partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.runtime import new_scratch_path

PARTS = 8
FULL_HASH_RANGE = range(1 << 64)

# Tuned for a small number of rows that can each be megabytes in size.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def split_hash_ranges(num_waves: int) -> list[range]:
    """Split the 64-bit hash space into equal ranges.

    The ranges align with the shard boundaries of any `Exchange` whose shard count is a multiple of `num_waves`.
    """
    bounds = [
        ((wave << 32) + num_waves - 1) // num_waves << 32
        for wave in range(num_waves + 1)
    ]
    return list(map(range, bounds, bounds[1:]))


class ScratchTables:
    """Named Parquet tables in a dedicated scratch directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "waves")

    def append(self, name: str, df: DataFrame, by: str = "address") -> None:
        """Append `df` to a table, partitioned by the SQL expression `by` modulo `PARTS`."""
        partitioned_df = df.withColumn("part", expr(by) % PARTS)
        partitioned_df.write.options(**_WRITE_OPTIONS).parquet(
            f"{self._folder}/{name}", mode="append", partitionBy="part"
        )

    def read(
        self, name: str, schema: str, partitions: Sequence[int] = range(PARTS)
    ) -> DataFrame:
        df = self._spark.read.schema(f"{schema}, part int").parquet(
            f"{self._folder}/{name}"
        )
        return df.where(col("part").isin(*partitions)).drop("part")

    def release(self, name: str, partitions: Sequence[int] = range(PARTS)) -> None:
        """Delete partitions that will not be read again."""
        for partition in partitions:
            self._remove(f"{self._folder}/{name}/part={partition}")

    def close(self) -> None:
        self._remove(self._folder)

    def _remove(self, directory: str) -> None:
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(directory)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
