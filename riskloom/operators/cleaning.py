"""Declarative cleaning rules, shared by the cleaning job and its audit so that the two stay consistent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import eq, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

DROP, BLANK = "drop", "blank"


@dataclass(frozen=True)
class CleaningRule:
    """A rule that drops the row or nullifies the column where `compare(column, value)` is true. Nulls never match."""

    column: str
    action: str
    compare: Callable[[Column, str | float], Column]
    value: str | float

    def matches(self) -> Column:
        return self.compare(col(self.column), self.value)


def drop_if_equal(column: str, value: str | float) -> CleaningRule:
    return CleaningRule(column, DROP, eq, value)


def nullify_if_equal(column: str, placeholder: str | float) -> CleaningRule:
    return CleaningRule(column, BLANK, eq, placeholder)


def nullify_if_below(column: str, lower_bound: float) -> CleaningRule:
    return CleaningRule(column, BLANK, lt, lower_bound)


def apply_cleaning_rules(df: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    """Apply the rules in order."""
    for rule in rules:
        if rule.action == DROP:
            df = df.where(isnull(rule.column) | ~rule.matches())
        else:
            df = df.withColumn(rule.column, when(~rule.matches(), col(rule.column)))
    return df


def audit_cleaning_rules(df: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    """Return one row per rule with the total, null and matching row counts of the raw input, using a single scan."""
    rule_counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.action).alias("action"),
            count("*").alias("row_count"),
            count_if(isnull(rule.column)).alias("null_count"),
            count_if(rule.matches()).alias("match_count"),
        )
        for rule in rules
    ]
    return df.agg(array(*rule_counts).alias("rules")).select(inline("rules"))
