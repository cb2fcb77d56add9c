"""Parquet tables with atomic replace, append and upsert operations.

Each write goes to a new subdirectory and is committed by a numbered marker file that lists the table's parts. Nothing is
overwritten or deleted, so readers always see a consistent snapshot and interrupted writes are ignored.
Only one writer per table is supported at a time.

The cost of a batch depends on its size, not on the table's history: directories of earlier writes are not listed, a table
never has more than `MAX_PARTS` parts, and reads can be pruned to the hash buckets that the batch touches.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from riskloom.functions.names import quoted
from riskloom.sources.files import Location

_log = logging.getLogger(__name__)

MAX_PARTS = 8

_LABEL_PATTERN = re.compile(r"\w[\w.-]*", re.ASCII)
_BUCKET_COLUMN = "_bucket"
# Target bucket size. A part's bucket count is rounded up to a power of two.
_BUCKET_BYTES = 32 << 20
_MAX_BUCKETS = 1 << 16


class _TablePart(NamedTuple):
    folder: str
    size: int
    buckets: int


class _TableSnapshot(NamedTuple):
    """Contents of a commit marker: the version number and label, and the table's schema and parts (oldest first)."""

    number: int = 0
    label: str | None = None
    schema: dict | None = None
    parts: Sequence[_TablePart] = ()


def fingerprint(*inputs: object) -> str:
    """Hash the inputs of a computation into a label that identifies its result."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def _validate_label(label: str) -> str:
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"A label may hold ASCII letters, digits, '_', '.' and '-' only: {label!r}"
        )
    return label


def _new_part_name(version: int) -> str:
    return f"{version:08d}-rows-{uuid.uuid4().hex[:8]}"


class StoredTable:
    """A versioned Parquet table at `path`. Supports upserts if it has a `key`, and appends otherwise.

    Large parts are hash-bucketed on `bucket_by` (by default the first key column), whose value must never change
    for a given key. Alternatively, `partition_by` writes one subdirectory per value, for replace-only tables.
    `options` are passed to the Parquet writer.

    A write can have a label, such as a delivery name or batch ID. Appending or upserting with a label that has
    already been committed is a no-op, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        bucket_by: str | None = None,
        partition_by: str | None = None,
        **options: str,
    ):
        self._spark = spark
        self._location = Location(spark, path)
        self._key = list(key)
        self._bucket_by = bucket_by or next(iter(key), None)
        self._partition_by = partition_by
        self._write_options = options
        self._last_seen = _TableSnapshot()

    def exists(self) -> bool:
        return self._state().number > 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label was ever committed, even if its data has since been deleted."""
        return self._receipt(label).exists() or self._state().label == label

    def is_current(self, label: str) -> bool:
        """Return whether the table contains exactly the data written with this label."""
        snapshot = self._state()
        return snapshot.label == label and len(snapshot.parts) == 1

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot.

        If `near` is given, scan only the buckets of its `bucket_by` values. The result is a superset of the matching rows.
        """
        snapshot = self._state()
        if not snapshot.number:
            raise FileNotFoundError(f"No finished table at {self._location.path}")
        bucket_ids = None
        max_buckets = max(part.buckets for part in snapshot.parts)
        if near is not None and max_buckets > 1:
            bucket_ids = [
                row[0]
                for row in near.select(self._bucket(max_buckets)).distinct().collect()
            ]
        return self._merged(
            snapshot.parts, StructType.fromJson(snapshot.schema), bucket_ids
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with `df` and return the rows read back from storage."""
        return self._write(df, label, kept=())

    def reuse_or_build(
        self, label: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table if it is current for `label`; otherwise replace it with the result of `build_fn`."""
        return (
            self.read() if self.is_current(label) else self.replace(build_fn(), label)
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return them read back from storage. On a replay, return `df` unchanged."""
        if self._key:
            raise ValueError("A table with a key takes upserts")
        return self._add(df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert one full row per key and return those rows as `append` does. Only the upserted rows are written."""
        if not self._key:
            raise ValueError("A table without a key takes appends")
        return self._add(df, label)

    def superseded(self) -> list[str]:
        """List unreferenced part directories, which a retention job can delete once readers of older snapshots finish."""
        snapshot = self._state()
        unreferenced = set(self._location.glob("[0-9]*-rows-*")) - {
            part.folder for part in snapshot.parts
        }
        return [
            f"{self._location.path}/{folder}"
            for folder in sorted(unreferenced)
            if int(folder[:8]) <= snapshot.number
        ]

    def _marker(self, version: int) -> Location:
        return self._location / f"{version:08d}.json"

    def _receipt(self, label: str) -> Location:
        """Return the file that records `label` as committed once its marker is no longer the latest."""
        return self._location / f"labels/{_validate_label(label)}"

    def _state(self) -> _TableSnapshot:
        """Return the latest snapshot. Markers are numbered consecutively, so an exponential search finds it."""
        version, step = self._last_seen.number, 1
        while self._marker(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._marker(version + step).exists()
        if version > self._last_seen.number:
            snapshot = _TableSnapshot(**json.loads(self._marker(version).read_text()))
            self._last_seen = snapshot._replace(
                parts=[_TablePart(*part) for part in snapshot.parts]
            )
        return self._last_seen

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(col(self._bucket_by).cast("string")), lit(buckets)).alias(
            _BUCKET_COLUMN
        )

    def _scan(
        self,
        parts: Sequence[_TablePart],
        schema: StructType,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        paths = []
        for part in parts:
            folder = self._location / part.folder
            if buckets is None or part.buckets == 1:
                paths.append(folder.path)
            else:
                bucket_dirs = {
                    f"{_BUCKET_COLUMN}={bucket % part.buckets}" for bucket in buckets
                }
                paths += [
                    f"{folder.path}/{name}"
                    for name in bucket_dirs
                    if (folder / name).exists()
                ]
        is_bucketed = any(part.buckets > 1 for part in parts)
        return self._spark.read.load(
            paths, "parquet", schema, recursiveFileLookup=is_bucketed
        )

    def _merged(
        self,
        parts: Sequence[_TablePart],
        schema: StructType,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read and merge `parts`. If the table has a key, keep only the latest row per key."""
        if len(parts) == 1 or not self._key:
            return self._scan(parts, schema, buckets)
        updates_df = self._scan(parts[1:], schema, buckets)
        if len(parts) > 2:
            recency_rank = row_number().over(
                Window.partitionBy(*self._key).orderBy(desc("_file"))
            )
            ranked_df = updates_df.withColumn(
                "_file", col("_metadata.file_path")
            ).withColumn("_age", recency_rank)
            updates_df = ranked_df.where("_age = 1").drop("_file", "_age")
        return updates_df.unionByName(
            self._scan(parts[:1], schema, buckets).join(
                updates_df, self._key, "left_anti"
            )
        )

    def _add(self, df: DataFrame, label: str | None) -> DataFrame:
        if label and self.has(label):
            return df
        parts = self._state().parts
        if len(parts) >= MAX_PARTS:
            self._compact()
        return self._write(
            df,
            label,
            self._state().parts,
            expected_size=parts[-1].size if len(parts) > 1 else 0,
        )

    def _compact(self) -> None:
        """Compact the newest parts. An older part is included only once the newer ones total at least half its size."""
        snapshot = self._state()
        parts, start = snapshot.parts, len(snapshot.parts) - 2
        while start and parts[start - 1].size <= 2 * sum(
            part.size for part in parts[start:]
        ):
            start -= 1
        merged_df = self._merged(parts[start:], StructType.fromJson(snapshot.schema))
        self._write(
            merged_df,
            None,
            parts[:start],
            expected_size=sum(part.size for part in parts[start:]),
        )

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        kept: Sequence[_TablePart],
        expected_size: int = 0,
    ) -> DataFrame:
        """Write and commit a new part after the `kept` parts. An unexpectedly large part is rewritten with buckets."""
        previous = self._state()
        label = label and _validate_label(label)
        if previous.label and not self._receipt(previous.label).exists():
            self._receipt(previous.label).write_text(str(previous.number))
        part = self._new_part(df, previous.number + 1, expected_size)
        if part.buckets == 1 < self._bucket_count(part.size):
            part = self._new_part(
                self._scan([part], df.schema), previous.number + 1, part.size
            )
        snapshot = _TableSnapshot(
            previous.number + 1, label, df.schema.jsonValue(), [*kept, part]
        )
        self._marker(snapshot.number).write_text(json.dumps(snapshot._asdict()))
        self._last_seen = snapshot
        _log.info("Wrote %s/%s", self._location.path, part.folder)
        return self._scan([part], df.schema)

    def _bucket_count(self, size: int) -> int:
        return (
            min(1 << (size // _BUCKET_BYTES).bit_length(), _MAX_BUCKETS)
            if self._bucket_by
            else 1
        )

    def _new_part(self, df: DataFrame, version: int, expected_size: int) -> _TablePart:
        name = _new_part_name(version)
        num_buckets = self._bucket_count(expected_size)
        folder = self._location / name
        partition_by = self._partition_by
        if num_buckets > 1:
            df = df.select("*", self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            partition_by = _BUCKET_COLUMN
        df.write.options(**self._write_options).parquet(
            folder.path, partitionBy=partition_by
        )
        return _TablePart(name, folder.size(), num_buckets)


class BucketedTable(StoredTable):
    """A replace-only table written with Spark's `bucketBy`.

    Tables with the same number of `buckets` join on `join_key` without a shuffle. Each task writes one file per bucket it
    has rows for, so the input should be partitioned by the join key into a multiple of `buckets` partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        join_key: str,
        buckets: int,
        **options: str,
    ):
        super().__init__(spark, path, **options)
        self._join_key = join_key
        self._buckets = buckets

    def _new_part(self, df: DataFrame, version: int, expected_size: int) -> _TablePart:
        name = _new_part_name(version)
        folder = self._location / name
        writer = df.write.bucketBy(self._buckets, self._join_key)
        with self._catalog_name() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=folder.qualified(), **self._write_options
            )
        return _TablePart(name, folder.size(), self._buckets)

    def _scan(
        self,
        parts: Sequence[_TablePart],
        schema: StructType,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        [part] = parts
        if part.buckets == 1:
            return super()._scan(parts, schema)
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        bucket_spec = (
            f"CLUSTERED BY ({quoted(self._join_key)}) INTO {part.buckets} BUCKETS"
        )
        escaped_path = re.sub(
            r"['\\]", r"\\\g<0>", (self._location / part.folder).qualified()
        )
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
            )
            cols_with_metadata = (
                col(quoted(field.name)).alias(field.name, metadata=field.metadata)
                for field in schema
            )
            return self._spark.table(table_name).select(*cols_with_metadata)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
        table_name = f"riskloom_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
