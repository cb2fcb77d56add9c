"""Strict parsing of delivered CSV lines, one record per line.

`from_csv` is lenient: it accepts unclosed quotes and padded numbers. Deliveries must be validated exactly as
received, so lines are checked against the quoting rules first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from riskloom.functions.text import blank_missing, parse_double, parse_integer

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def parse_lines(
    lines_df: DataFrame, line_column: str, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Parse each line into typed columns, adding a `verdict` status and, for bad lines, the first error as `reason`.

    Empty lines and headers are skipped. A line is bad if it has malformed quoting, the wrong field count, an
    unparseable or out-of-range number, or a null `required` field. Parsed values are only valid for good lines.
    """
    line = col(line_column)
    fields = col("_fields")
    raw_cols = {field.name: get(fields, index) for index, field in enumerate(schema)}
    typed_cols = {
        field.name: _parse_number(raw_cols[field.name], field.dataType)
        for field in schema
    }
    numeric_names = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    error_reason = coalesce(
        when(fields.isNull(), "unclosed or misplaced quote"),
        when(
            size(fields) != len(schema),
            format_string(f"%d fields instead of {len(schema)}", size(fields)),
        ),
        *(
            when(
                raw_cols[name].isNotNull() & isnull(name),
                f"unreadable number in {name}",
            )
            for name in numeric_names
        ),
        *(when(isnull(name), f"missing {name}") for name in required),
    )
    is_skipped = (line == "") | line.startswith(schema.names[0].upper())
    return (
        lines_df.withColumn("_fields", _split_fields(line))
        .withColumns(typed_cols)
        .withColumn("reason", when(~is_skipped, error_reason))
        .withColumn(
            "verdict",
            when(is_skipped, SKIPPED).when(isnull("reason"), GOOD).otherwise(BAD),
        )
        .drop("_fields")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields with missing values set to null. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )
    return transform(fields, blank_missing)


def _unquote(piece: Column) -> Column:
    inner_text = piece.substr(lit(2), length(piece) - 2)
    return when(
        piece.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(piece)


def _parse_number(raw_col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return raw_col
    return (
        parse_integer(raw_col, data_type)
        if isinstance(data_type, IntegralType)
        else parse_double(raw_col)
    )
