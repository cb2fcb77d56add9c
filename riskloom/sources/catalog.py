"""Catalog of source tables stored as Parquet or as CSV with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from riskloom.functions.names import quoted
from riskloom.sources.csv_files import read_csv
from riskloom.sources.files import Location
from riskloom.sources.schemas import OUTCOME_TABLES, SCHEMAS, resolve_schema
from riskloom.sources.stored import StoredTable

# Alternative file names for the outcome tables. Note that P0S is spelled with the digit zero.
_OUTCOME_FILES = {
    "inst_outcomes": "INS_TARGET.csv",
    "cc_outcomes": "CC_TARGET.csv",
    "pos_outcomes": "P0S_TARGET.csv",
}
# Cap the micro-batch size so that little work is lost if a stream stops while processing a backlog.
_BATCH_BYTES = 256 << 30
# A column missing from a file reads as null unless it has a default. This sentinel default lets us detect such files.
_MISSING_COLUMN_SENTINEL = -2_147_480_917


class SourceCatalog:
    """Loads tables from `folder`, where each is a file or directory named `<table>.parquet` or `<table>.csv`.

    A `StoredTable` named `<table>`, as written by a CSV load, is also supported. `multiline` is passed to `read_csv`.
    Keyword arguments override individual table paths, e.g. `SourceCatalog(spark, folder, test_main=path)`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        multiline: bool | None = None,
        **paths: str,
    ):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._multiline = multiline
        self._paths = paths
        self._frames: dict[str, DataFrame] = {}

    def has(self, table: str) -> bool:
        return self._locate(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read a table with lowercase column names, declared types and NaN as null. Undeclared columns are kept.

        Raises if the table or a required column is missing, except that a missing outcome table reads as empty.
        """
        if table not in self._frames:
            self._frames[table] = self._load(table)
        return self._frames[table]

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing and new files of a Parquet table. The query fails if a file is missing a column."""
        location = self._require(table)
        if (
            location.path.endswith(".csv")
            or StoredTable(self.spark, location.path).exists()
        ):
            raise ValueError(
                f"Only plain Parquet files can be streamed, not {location.path}"
            )
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": _BATCH_BYTES}
        )
        if not location.is_folder() or location.glob("[^_.]*"):
            _conform_to_schema(
                self.spark.read.parquet(location.path), SCHEMAS[table], location.path
            )
        fields = [
            StructField(
                f.name,
                f.dataType,
                metadata={"EXISTS_DEFAULT": _missing_sentinel_sql(f)},
            )
            for f in SCHEMAS[table]
        ]
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        path = (
            location.path
            if location.is_folder()
            else f"{location.path[:-1]}[{location.path[-1]}]"
        )
        stream_df = (
            self.spark.readStream.schema(StructType(fields))
            .options(**rate_limit)
            .parquet(path)
        )
        return _conform_to_schema(
            stream_df.selectExpr(*map(_fail_if_missing_sql, fields)),
            SCHEMAS[table],
            path,
        )

    def refresh(self, table: str) -> tuple | None:
        """Reload and validate the table, and return a version token that changes whenever its content does."""
        location = self._locate(table)
        version = location and (location.path, location.version())
        self._frames[table] = self._load(table)
        return version

    def _locate(self, table: str) -> Location | None:
        if table in self._paths:
            paths = [self._paths[table]]
        else:
            names = (
                f"{table}.parquet",
                f"{table}.csv",
                _OUTCOME_FILES.get(table),
                table,
            )
            paths = [f"{self._folder}/{name}" for name in names if name]
        return next(
            filter(Location.exists, (Location(self.spark, path) for path in paths)),
            None,
        )

    def _require(self, table: str) -> Location:
        location = self._locate(table)
        if location is None:
            raise FileNotFoundError(
                f"Source table {table} is missing from {self._paths.get(table, self._folder)}"
            )
        return location

    def _load(self, table: str) -> DataFrame:
        schema = SCHEMAS.get(table, StructType())
        if table in OUTCOME_TABLES and not self.has(table):
            return (
                self.spark.range(0)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        path = self._require(table).path
        if path.endswith(".csv"):
            return read_csv(self.spark, path, schema, self._multiline)
        stored_table = StoredTable(self.spark, path)
        is_stored = not path.endswith(".parquet") and stored_table.exists()
        return _conform_to_schema(
            stored_table.read() if is_stored else self.spark.read.parquet(path),
            schema,
            path,
        )


def _missing_sentinel_sql(field: StructField) -> str:
    return f"CAST({_MISSING_COLUMN_SENTINEL} AS {field.dataType.simpleString()})"


def _fail_if_missing_sql(field: StructField) -> str:
    error_expr = f"raise_error(_metadata.file_path || ' lacks the column {field.name}')"
    return f"if({field.name} = {_missing_sentinel_sql(field)}, {error_expr}, {field.name}) AS {field.name}"


def _conform_to_schema(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    declared_types = {
        field.name: field.dataType
        for field in resolve_schema([c.lower() for c in df.columns], schema, path)
    }

    def build_select_expr(field: StructField) -> str:
        name = field.name.lower()
        expr = quoted(field.name)
        if isinstance(field.dataType, FloatType | DoubleType):
            expr = f"nanvl({expr}, CAST(NULL AS {field.dataType.simpleString()}))"
        if declared_types.get(name, field.dataType) != field.dataType:
            expr = f"CAST({expr} AS {declared_types[name].simpleString()})"
        return f"{expr} AS {quoted(name)}"

    return df.selectExpr(*map(build_select_expr, df.schema))
