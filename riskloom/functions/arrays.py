"""Helpers for building array column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, get, lit, size, transform, when
from pyspark.sql.types import ArrayType


def literal_array(values: list, array_type: ArrayType | str) -> Column:
    """Build an array literal of numbers, strings or dicts from one JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(values)), array_type)


def extract_elements(
    column: str, keys: Column, getter: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `getter(column, key)` for each index or key in `keys`. The column holds arrays or maps."""
    # Referencing the column twice stops the optimizer from inlining it into the lambda and re-evaluating it per key.
    return when(
        size(column) >= 0, transform(keys, lambda key: getter(col(column), key))
    )


def gather(array_column: str, indices: Sequence[int]) -> Column:
    """Select the elements of an array column at the given zero-based indices."""
    return extract_elements(
        array_column, literal_array(list(indices), "array<int>"), get
    )
