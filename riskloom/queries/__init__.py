"""Built-in queries: functions that take a SparkSession and a source folder and return a DataFrame.

Queries that write data use a new folder under `spark.checkpoint.dir`. To choose the location, pass `output` where
supported, or call the underlying job directly. If a query can be expressed in SQL, `sql/<query>.sql` holds the
DuckDB equivalent, and tests compare the two results.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import new_scratch_path
from riskloom.sources.stored import StoredTable


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in this package's modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_expected_sql() -> dict[str, str]:
    """Return the reference SQL statements, keyed by query name."""
    sql_files = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def write_and_reload(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write `df` to `<output>/<name>`, or to a new scratch path by default, and return the reloaded table."""
    spark = df.sparkSession
    return StoredTable(
        spark, f"{output}/{name}" if output else new_scratch_path(spark, name)
    ).replace(df)
