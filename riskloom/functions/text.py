"""Parse typed values from raw string columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

# Tokens treated as missing values. 'XNA' is not one of them.
MISSING_TOKENS = ("", "NA", "N/A", "null", "None", "NaN")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"


def blank_missing(text: Column) -> Column:
    """Replace missing-value tokens with null and leave other values unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign. Returns null for any other input or if the value overflows the type."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number. Returns null for any other input.

    A plain cast would also accept surrounding whitespace, `Infinity`, `1d` and hexadecimal floats.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
