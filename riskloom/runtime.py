"""SparkSession setup, the shared checkpoint directory and concurrent job submission."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming aggregations keep one state row per applicant, which is too much to store on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Blocks and boosting iterations repeat the same stages, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_JOBS = 16
# Minimum data size that justifies a separate task, and maximum in-memory size per task.
_MIN_TASK_BYTES = 8 << 20
_MAX_TASK_BYTES = 192 << 20
# Sort memory per numeric field, and fixed overhead per row.
_FIELD_BYTES, _SORTED_ROW_BYTES = 8, 128
_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory removed at process exit.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or checkpoint_dir
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="riskloom-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        folder = folder.rstrip("/")
        if checkpoint_dir is None or folder.rpartition("://")[2] not in checkpoint_dir:
            sc.setCheckpointDir(folder)
        return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Uses Arrow so that downstream jobs need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's target number of tasks for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_tasks_for_bytes(spark: SparkSession, memory_bytes: int) -> int:
    """Estimate the number of tasks for a stage from its total in-memory size.

    Spark sizes tasks by compressed input bytes, which can be 100 times smaller than the in-memory size.
    """
    min_tasks = min(
        spark.sparkContext.defaultParallelism, memory_bytes // _MIN_TASK_BYTES + 1
    )
    return max(math.ceil(memory_bytes / _MAX_TASK_BYTES), min_tasks)


def estimate_sort_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort a numeric DataFrame in memory. Triggers a count."""
    return estimate_tasks_for_bytes(
        df.sparkSession,
        df.count() * (len(df.columns) * _FIELD_BYTES + _SORTED_ROW_BYTES),
    )


def ensure_min_partitions(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition by `row_id` if `df` has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(row_id) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs on up to `max_workers` threads and return their results in input order."""
    with_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(with_thread_properties(job)) for job in jobs]
        return [future.result() for future in futures]
