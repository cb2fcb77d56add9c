"""Data quality checks to run on the source tables before a feature build."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from riskloom.features import applicants, balances, credits, prior
from riskloom.functions.names import quoted
from riskloom.operators.cleaning import audit_cleaning_rules
from riskloom.operators.columns import union_by_name
from riskloom.operators.joins import attach
from riskloom.operators.sketches import approx_distinct
from riskloom.runtime import create_small_dataframe
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_ID,
    HISTORY_TABLES,
    LOAN_ID,
    SCHEMAS,
    get_id_columns,
)

# The parent tables that each id column references.
_PARENT_TABLES = {
    APPLICANT_ID: APPLICATION_TABLES,
    CREDIT_ID: ("credit_history",),
    LOAN_ID: ("prior_apps",),
}
_LOAN_TABLES = {
    "prior_rows": "prior_apps",
    "pos_rows": "pos_balance",
    "inst_rows": "inst_records",
    "card_rows": "cc_balance",
}


def _union_with_source_name(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union the DataFrames, adding the name of each as the first column."""
    return union_by_name(
        df.select(lit(name).alias(name_col), "*") for name, df in dfs.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute load reconciliation metrics per table and column: row and null counts, min, max and total text length."""

    def profile_table(df: DataFrame) -> DataFrame:
        column_profiles = []
        for field in df.schema:
            column = quoted(field.name)
            if isinstance(field.dataType, StringType):
                min_sql = "NULL"
                max_sql = "NULL"
                length_sql = f"coalesce(sum(length({column})), 0)"
            else:
                min_sql = f"min({column})"
                max_sql = f"max({column})"
                length_sql = "NULL"
            metrics = expr(
                f"""struct(count(1) AS row_count, count(1) - count({column}) AS null_count,
                    double({min_sql}) AS min_value, double({max_sql}) AS max_value, bigint({length_sql}) AS text_length)"""
            )
            column_profiles.append(
                struct(lit(field.name).alias("column_name"), metrics.alias("figures"))
            )
        return (
            df.agg(array(*column_profiles).alias("all"))
            .select(inline("all"))
            .select("column_name", "figures.*")
        )

    return _union_with_source_name(
        {name: profile_table(df) for name, df in tables.items()}, "table_name"
    )


def cleaning_audit(sources: SourceCatalog) -> DataFrame:
    """Count the raw rows that each cleaning rule would drop or set to null."""
    audits = {
        "applicants": audit_cleaning_rules(
            applicants.load_applications(sources), applicants.CLEANING_RULES
        ),
        "credit_history": audit_cleaning_rules(
            sources.read("credit_history"), credits.RULES
        ),
        "prior_apps": audit_cleaning_rules(sources.read("prior_apps"), prior.RULES),
        "cc_balance": audit_cleaning_rules(
            sources.read("cc_balance"), balances.CARD_CLEANING_RULES
        ),
    }
    return _union_with_source_name(audits, "source_name")


def check_key_integrity(sources: SourceCatalog) -> DataFrame:
    """Report orphans, the maximum rows per key and duplicate rows for each foreign key of the history tables."""
    foreign_keys = {
        table: [
            key for key in get_id_columns(table) if table not in _PARENT_TABLES[key]
        ]
        for table in HISTORY_TABLES
    }

    def count_row_occurrences(table: str) -> DataFrame:
        content_df = sources.read(table).drop(SCHEMAS[table].names[0])
        occurrences_df = content_df.groupBy(*map(quoted, content_df.columns)).agg(
            count("*").alias("_copies")
        )
        return occurrences_df.unpivot(
            "_copies", foreign_keys[table], "key_column", "key"
        )

    key_counts_df = (
        _union_with_source_name(
            {table: count_row_occurrences(table) for table in foreign_keys},
            "table_name",
        )
        .groupBy("table_name", "key_column", "key")
        .agg(F.sum("_copies").alias("rows"), F.sum(col("_copies") - 1).alias("repeats"))
    )
    parent_keys_df = union_by_name(
        sources.read(table).select(
            lit(key).alias("key_column"),
            col(key).alias("key"),
            lit(True).alias("known"),
        )
        for key, tables in _PARENT_TABLES.items()
        for table in tables
    )
    metrics_df = (
        key_counts_df.join(parent_keys_df, ["key_column", "key"], "left")
        .groupBy("table_name", "key_column")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("key_count"),
            count_if(isnull("known")).alias("orphan_keys"),
            F.sum(when(isnull("known"), col("rows"))).alias("orphan_rows"),
            F.max("rows").alias("largest_key_rows"),
            F.sum("repeats").alias("repeated_rows"),
        )
    )
    table_key_pairs = [
        (table, key) for table in foreign_keys for key in foreign_keys[table]
    ]
    foreign_keys_df = create_small_dataframe(
        sources.spark, table_key_pairs, "table_name string, key_column string"
    )
    return foreign_keys_df.join(metrics_df, foreign_keys_df.columns, "left").fillna(0)


def estimate_key_cardinality(sources: SourceCatalog) -> DataFrame:
    """Return the exact `row_count` and a `key_estimate` per history table and id column.

    Each table is scanned once, with only a negligible shuffle."""

    def estimate_for_table(table: str) -> DataFrame:
        keys = get_id_columns(table)
        totals_df = sources.read(table).agg(
            count("*").alias("row_count"), *(approx_distinct(k).alias(k) for k in keys)
        )
        return totals_df.unpivot("row_count", keys, "key_column", "key_estimate")

    estimates_df = _union_with_source_name(
        {table: estimate_for_table(table) for table in HISTORY_TABLES}, "table_name"
    )
    return estimates_df.select("table_name", "key_column", "row_count", "key_estimate")


def compute_history_coverage(sources: SourceCatalog) -> DataFrame:
    """Count each applicant's rows per history table and their distinct loans. Counts are null where there are none."""
    monthly_counts_df = (
        sources.read("credit_history_monthly")
        .groupBy(CREDIT_ID)
        .agg(count("*").alias("months"))
    )
    credit_counts_df = (
        attach(sources.read("credit_history"), CREDIT_ID, [monthly_counts_df])
        .groupBy(APPLICANT_ID)
        .agg(count("*").alias("credit_rows"), F.sum("months").alias("monthly_rows"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in _LOAN_TABLES]
    loan_rows_df = union_by_name(
        sources.read(table).select(APPLICANT_ID, LOAN_ID, lit(1).alias(name))
        for name, table in _LOAN_TABLES.items()
    )
    loan_counts_df = (
        loan_rows_df.groupBy(APPLICANT_ID, LOAN_ID)
        .agg(*sum_exprs)
        .groupBy(APPLICANT_ID)
        .agg(*sum_exprs, count("*").alias("loan_count"))
    )
    source_count = sum(
        isnotnull(name).cast("int")
        for name in ("credit_rows", "monthly_rows", *_LOAN_TABLES)
    )
    applicant_ids_df = applicants.load_clean_applicants(sources).select(APPLICANT_ID)
    return attach(
        applicant_ids_df, APPLICANT_ID, [credit_counts_df, loan_counts_df]
    ).withColumn("source_count", source_count)
