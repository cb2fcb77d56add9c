"""Element-wise arithmetic that represents missing values only as null.

Operands are cast to double, so nothing overflows or throws, whether ANSI mode is on or off.
"""

import math
from functools import reduce
from operator import sub
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    nanvl,
    trim,
    try_divide,
    when,
)

from riskloom.functions.names import quoted
from riskloom.functions.text import parse_double

Operand = Column | str
OnZero = Literal["null", "inf"]


def as_double(operand: Operand) -> Column:
    """Cast a column, given as a Column or by name, to double."""
    return (col(quoted(operand)) if isinstance(operand, str) else operand).cast(
        "double"
    )


def nan_to_null(value: Operand) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(as_double(value), lit(None))


def ratio(numerator: Operand, denominator: Operand, on_zero: OnZero = "null") -> Column:
    """Divide two columns. Division by zero returns null, or infinity with the numerator's sign if `on_zero="inf"`.

    In both modes, 0 / 0 and inf / inf are null.
    """
    dividend = as_double(numerator)
    divisor = as_double(denominator)
    quotient = try_divide(dividend, divisor)
    if on_zero == "null":
        return quotient
    if on_zero == "inf":
        return when((divisor == 0) & (dividend != 0), dividend * math.inf).otherwise(
            nan_to_null(quotient)
        )
    raise ValueError(f"on_zero must be 'null' or 'inf', not {on_zero!r}")


def smoothed_ratio(
    numerator: Operand, denominator: Operand, on_zero: OnZero = "null"
) -> Column:
    """Divide by the denominator plus one, for counts and amounts that are often zero."""
    return ratio(numerator, as_double(denominator) + 1, on_zero)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Parse and divide two raw string columns without raising an error.

    Returns 0 if either is missing or unparseable or the divisor is zero, and otherwise null if either is NaN.
    """
    dividend = _parse_number(numerator)
    divisor = _parse_number(denominator)
    return nan_to_null(coalesce(try_divide(dividend, divisor), lit(0.0)))


def _parse_number(text: Column) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[nN][aA][nN]\z"), math.nan).otherwise(
        parse_double(trimmed)
    )


def difference(first: Operand, *others: Operand) -> Column:
    """Subtract all other operands from `first`. Returns null if any operand is null."""
    return reduce(sub, map(as_double, others), as_double(first))


def product(left: Operand, right: Operand) -> Column:
    """Multiply two columns. Returns null if either is null."""
    return as_double(left) * as_double(right)


def positive_part(value: Operand) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(as_double(value), lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def days_to_years(days: Operand) -> Column:
    """Convert a negative day offset to whole years elapsed."""
    return (as_double(days) / -365).cast("int")
