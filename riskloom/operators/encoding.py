"""Categorical encoders. Fitting produces a table that can be persisted, so training and scoring share one schema.

All columns are fitted in one pass over (`column_name`, `value`) rows. Strings are matched exactly.
"""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    translate,
    when,
    zeroifnull,
)

from riskloom.functions.names import (
    clean_name_column,
    make_unique_feature_names,
    quoted,
)
from riskloom.operators.joins import CategoryLookup, broadcast_or_salted_join
from riskloom.operators.ordered import add_row_numbers, compute_running_totals
from riskloom.runtime import checkpoint, create_small_dataframe

CATEGORY_KEYS = ("column_name", "value")
SORTED_CODE = "sorted_code"
FIRST_SEEN_CODE = "first_seen_code"
# Placeholder for nulls when they are treated as a separate category.
NULL_CATEGORY = "nan"
# Code assigned to null or unseen values.
UNKNOWN_CODE = -1


class Indicator(NamedTuple):
    """A 0/1 column `name` that is 1 when `column` equals `value`, or is null and `takes_nulls` is set."""

    name: str
    column: str
    value: str
    takes_nulls: bool = False

    def expression(self) -> Column:
        return coalesce(
            col(quoted(self.column)) == self.value, lit(self.takes_nulls)
        ).cast("int")


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and non-null category, with the `keep` columns, `column_name` and `value`."""
    return df.unpivot(
        list(keep), [quoted(name) for name in columns], *CATEGORY_KEYS
    ).where(isnotnull("value"))


def vocabulary(
    values_df: DataFrame, order: Sequence[str], keys: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Count the output of `unpivot_categories` and assign each column's distinct values two zero-based codes.

    `sorted_code` follows code point order, and `first_seen_code` follows first occurrence when sorted by `order`.
    """
    *leading_cols, last_col = order
    # The row-level aggregation takes the minimum of a scalar column so that it remains a hash aggregate.
    counts_df = values_df.groupBy(*keys, "value", *leading_cols).agg(
        count("*").alias("row_count"), F.min(last_col).alias(last_col)
    )
    if leading_cols:
        merge_exprs = (
            F.sum("row_count").alias("row_count"),
            F.min(struct(*order)).alias("_first"),
        )
        counts_df = (
            counts_df.groupBy(*keys, "value")
            .agg(*merge_exprs)
            .select(*keys, "value", "row_count", "_first.*")
        )
    codes_df = checkpoint(counts_df)
    for code_col, sort_cols in ((SORTED_CODE, ["value"]), (FIRST_SEEN_CODE, order)):
        codes_df = add_row_numbers(codes_df, keys, sort_cols, code_col).withColumn(
            code_col, (col(code_col) - 1).cast("int")
        )
    return codes_df.select(*keys, "value", "row_count", SORTED_CODE, FIRST_SEEN_CODE)


def fit_codes(df: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the sorted and first-seen codes of every value, in `CategoryLookup` format."""
    code_exprs = [
        col(code_col).cast("double").alias(code_col)
        for code_col in (SORTED_CODE, FIRST_SEEN_CODE)
    ]
    return vocabulary(unpivot_categories(df, columns, order), order).unpivot(
        CATEGORY_KEYS, code_exprs, "measure", "figure"
    )


def build_codes_from_list(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Build codes in `CategoryLookup` format from each value's list index, as an alternative to fitting them."""
    rows = [
        (column, value, FIRST_SEEN_CODE, float(code))
        for code, value in enumerate(values)
    ]
    return create_small_dataframe(
        spark, rows, "column_name string, value string, measure string, figure double"
    )


def factorize(
    df: DataFrame, code_lookup: CategoryLookup, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Add `<column>_code` with the first-seen code, or -1 for a null or unseen value."""
    outputs = {f"{column}_code": (column, FIRST_SEEN_CODE) for column in columns}
    encoded_df = code_lookup.attach(df, outputs, row_id)
    return encoded_df.withColumns(
        {name: coalesce(col(name).cast("int"), lit(UNKNOWN_CODE)) for name in outputs}
    )


def fit_means(
    df: DataFrame, columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `value_count` and `mean_value` per category value and `measure`, ignoring nulls."""
    return _fit_aggregates(
        df, columns, {name: avg(name) for name in measures}, "mean_value"
    )


def fit_approx_medians(
    df: DataFrame,
    columns: Sequence[str],
    measures: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `fit_medians` with mergeable sketches, in one scan and a shuffle independent of the row count."""
    medians = {
        name: percentile_approx(name, 0.5, round(1 / rank_error)) for name in measures
    }
    return _fit_aggregates(df, columns, medians, "median_value")


def _fit_aggregates(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: dict[str, Column],
    output_col: str,
) -> DataFrame:
    stat_structs = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            agg_expr.cast("double").alias(output_col),
        )
        for name, agg_expr in aggregates.items()
    ]
    fitted_df = (
        unpivot_categories(df, columns, list(aggregates))
        .groupBy(*CATEGORY_KEYS)
        .agg(array(*stat_structs).alias("_all"))
    )
    return fitted_df.select(*CATEGORY_KEYS, inline("_all"))


def fit_medians(
    df: DataFrame, columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `value_count` and the exact `median_value` per category value and `measure`, ignoring nulls.

    The built-in median holds all of a group's values in one task, so this derives it from cumulative counts instead.
    """
    keys = [*CATEGORY_KEYS, "measure"]
    amounts_df = unpivot_categories(df, columns, measures).unpivot(
        CATEGORY_KEYS, measures, "measure", "amount"
    )
    # Keep null amounts as zero-weight rows so that all-null groups still appear in the output.
    amounts_df = amounts_df.select(
        *keys, isnotnull("amount").alias("known"), zeroifnull("amount").alias("amount")
    )
    counts_df = compute_running_totals(
        amounts_df, keys, "amount", {"n": col("known").cast("long")}
    )
    is_middle_value = expr(
        "n > 0 AND 2 * n_through >= n_total AND 2 * (n_through - n) <= n_total"
    )
    return counts_df.groupBy(*keys).agg(
        F.sum("n").alias("value_count"),
        avg(when(is_middle_value, col("amount"))).alias("median_value"),
    )


def to_lookup_format(fitted_df: DataFrame) -> DataFrame:
    """Convert fitted means or medians to `CategoryLookup` format."""
    return fitted_df.select(
        *CATEGORY_KEYS, "measure", col(fitted_df.columns[-1]).alias("figure")
    )


def fit_indicators(
    df: DataFrame,
    columns: Sequence[str],
    reserved_names: Iterable[str] = (),
    null_category: bool = False,
    limit: int | None = None,
) -> list[Indicator]:
    """Build indicators for the values that occur in `df`; see `build_indicators`."""
    if not columns:
        return []
    values_df = unpivot_categories(df, columns).distinct()
    return build_indicators(
        values_df, columns, [*df.columns, *reserved_names], null_category, limit
    )


def build_indicators(
    values_df: DataFrame,
    columns: Sequence[str],
    reserved_names: Iterable[str] = (),
    null_category: bool = False,
    limit: int | None = None,
) -> list[Indicator]:
    """Build one `<column>_<value>` indicator per row of `values_df`, ordered by column and then by code point.

    With `null_category`, each column also gets a `<column>_nan` indicator, even if it has no nulls. Names are
    sanitized, unique and distinct from `reserved_names`. Every value becomes a column, so callers may set a `limit`
    above which a ValueError is raised. `one_hot_encode_sparse` adds no indicator columns and handles any cardinality.
    """
    values_df = values_df.where(col("column_name").isin(*columns)).select(
        *CATEGORY_KEYS
    )
    rows = values_df.collect() if limit is None else values_df.take(limit + 1)
    if limit is not None and len(rows) > limit:
        raise ValueError(
            f"{', '.join(columns)} hold over {limit} values; use codes or mean encodings"
        )
    specs = []
    for column in columns:
        categories = sorted(row.value for row in rows if row.column_name == column)
        if null_category:
            categories = [
                *(category for category in categories if category != NULL_CATEGORY),
                NULL_CATEGORY,
            ]
        specs += [
            (column, category, null_category and category == NULL_CATEGORY)
            for category in categories
        ]
    names = make_unique_feature_names(
        (f"{column}_{category}" for column, category, _ in specs), reserved_names
    )
    return [Indicator(name, *spec) for name, spec in zip(names, specs)]


def one_hot_encode(df: DataFrame, indicators: Iterable[Indicator]) -> DataFrame:
    """Add the indicator columns. Values not seen during fitting are encoded as all zeros."""
    return df.select(
        "*", *(indicator.expression().alias(indicator.name) for indicator in indicators)
    )


def one_hot_encode_sparse(
    df: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return a sparse one-hot encoding: the `column_name`, `value` and `position` of each nonzero entry per `row_id`.

    Positions are zero-based and follow the order of `build_indicators`. The vocabulary is joined as a DataFrame
    instead of being collected.
    """
    values_df = unpivot_categories(df, columns, [row_id])
    distinct_df = checkpoint(values_df.select(*CATEGORY_KEYS).distinct())
    indexed_df = distinct_df.withColumn(
        "_column", array_position(lit(list(columns)), col("column_name"))
    )
    numbered_df = add_row_numbers(indexed_df, [], ["_column", "value"], "_number")
    positions_df = numbered_df.select(
        *CATEGORY_KEYS, (col("_number") - 1).cast("int").alias("position")
    )
    return broadcast_or_salted_join(
        values_df, positions_df, CATEGORY_KEYS, "inner", row_id
    )


def find_name_collisions(raw_names_df: DataFrame) -> DataFrame:
    """Return each distinct `raw_name`, its `clean_name` and whether that `collides` with another, ignoring ASCII case."""
    names_df = (
        raw_names_df.select("raw_name")
        .distinct()
        .withColumn("clean_name", clean_name_column(col("raw_name")))
    )
    names_df = names_df.withColumn(
        "_folded", translate("clean_name", ascii_uppercase, ascii_lowercase)
    )
    collisions_df = names_df.groupBy("_folded").agg((count("*") > 1).alias("collides"))
    return names_df.join(collisions_df, "_folded").drop("_folded")
