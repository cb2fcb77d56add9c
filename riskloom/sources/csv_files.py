"""Read CSV files with a header row against a declared schema, and write CSV that round-trips unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from riskloom.functions.arithmetic import nan_to_null
from riskloom.functions.names import quoted
from riskloom.functions.text import MISSING_TOKENS
from riskloom.operators.ordered import add_row_numbers
from riskloom.runtime import checkpoint
from riskloom.sources.schemas import ROW_NO, resolve_schema

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the total number of fields per output file.
_FIELDS_PER_PART = 8_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with uppercase headers to a new directory. Nulls are written as empty fields."""
    renamed_df = df.toDF(*(name.upper() for name in df.columns))
    renamed_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_FIELDS_PER_PART // len(df.columns)
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool | None = None
) -> DataFrame:
    """Read a CSV file or directory, matching its header to `schema` by name, ignoring order and case.

    Missing-value tokens become null, and an unparseable number fails the job. Columns not in the schema are
    kept, as doubles if all their values are numeric and as strings otherwise. If the schema has `row_no` and the
    header does not, rows are numbered in file order.

    `multiline` allows line breaks inside quoted fields, at the cost of reading each file in a single task. By
    default it is auto-detected by scanning for lines with unbalanced quotes.
    """
    if multiline is None:
        multiline = (
            not spark.read.text(path)
            .where(regexp_count("value", lit('"')) % 2 == 1)
            .isEmpty()
        )
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    ).csv(path)
    header = [name.lower() for name in raw_df.columns]
    schema = resolve_schema([*header, ROW_NO], schema, path)
    string_df = raw_df.toDF(*header)
    if ROW_NO in schema.names and ROW_NO not in header:
        string_df = _add_row_numbers(string_df)
    string_df = string_df.replace(list(MISSING_TOKENS), None)
    column_types = {field.name: field.dataType for field in schema}
    column_types |= _infer_types(
        string_df, [name for name in header if name not in column_types]
    )
    return string_df.select(
        *(
            _cast_column(name, data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def _add_row_numbers(df: DataFrame) -> DataFrame:
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_line": monotonically_increasing_id(),
    }
    # Checkpoint because CSV parsing is expensive and row numbering scans its input more than once.
    checkpointed_df = checkpoint(df.withColumns(position_cols))
    numbered_df = add_row_numbers(
        checkpointed_df, [], list(position_cols), ROW_NO
    ).drop(*position_cols)
    return numbered_df.withColumn(ROW_NO, col(ROW_NO).cast("string"))


def _infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    if not columns:
        return {}
    non_numeric_counts = df.selectExpr(
        *(f"count({c}) - count(try_cast({c} AS double))" for c in map(quoted, columns))
    ).first()
    return {
        name: StringType() if count else DoubleType()
        for name, count in zip(columns, non_numeric_counts)
    }


def _cast_column(name: str, data_type: DataType) -> Column:
    raw_col = col(quoted(name))
    if isinstance(data_type, StringType):
        return raw_col
    parse_error = when(
        raw_col.isNotNull(),
        raise_error(concat(lit(f"Unreadable number in column {name}: "), raw_col)),
    )
    if isinstance(data_type, IntegralType):
        # Exports often format integer columns that contain nulls as floats, e.g. 3.0.
        without_fraction = regexp_replace(raw_col, r"\.0*\z", "").try_cast(data_type)
        return coalesce(raw_col.try_cast(data_type), without_fraction, parse_error)
    return nan_to_null(coalesce(raw_col.try_cast(data_type), parse_error))
