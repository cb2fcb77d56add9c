"""Delinquency roll rates and curves for the lender's own loans, computed from monthly balances.

Both reports use aggregations that support map-side combining. Loan histories are never sorted or self-joined, so
the reports tolerate skew on the loan key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, product, when

from riskloom.operators.columns import union_by_name
from riskloom.sources.catalog import SourceCatalog

PRODUCTS = {"loan": "pos_balance", "card": "cc_balance"}
# Delinquency states, keyed by their inclusive upper bound in days past due.
DELINQUENCY_STATES = {0: "current", 30: "late_1_30", 60: "late_31_60", 90: "late_61_90"}
WORST_DELINQUENCY_STATE = "late_over_90"


def get_monthly_balances(sources: SourceCatalog) -> DataFrame:
    """Return `product`, `loan`, `month` and `days_late` for each monthly balance, dropping rows with nulls."""
    columns = (
        "sk_id_prev AS loan",
        "bigint(months_balance) AS month",
        "sk_dpd AS days_late",
    )
    dfs = (
        sources.read(table).selectExpr(f"'{name}' AS product", *columns)
        for name, table in PRODUCTS.items()
    )
    return union_by_name(dfs).dropna()


def compute_roll_rates(balances: DataFrame) -> DataFrame:
    """Count month-to-month transitions (`loan_months`) per `product`, `from_state` and `to_state`.

    `share` is the fraction of the product's transitions from `from_state`. If a loan has several records for a month,
    the most delinquent is used. Months with no record in the following month are excluded.
    """
    # Each record is both the start of its own month's transition and the end of the previous month's.
    stack_expr = "stack(2, month, days_late, NULL, month - 1, NULL, days_late) AS (step, opening, closing)"
    grouped = balances.selectExpr("product", "loan", stack_expr).groupBy(
        "product", "loan", "step"
    )
    transitions = grouped.agg(
        _state(F.max("opening")).alias("from_state"),
        _state(F.max("closing")).alias("to_state"),
    )
    counts = (
        transitions.dropna()
        .groupBy("product", "from_state", "to_state")
        .agg(count("*").alias("loan_months"))
    )
    from_state_total = F.sum("loan_months").over(
        Window.partitionBy("product", "from_state")
    )
    return counts.withColumn("share", col("loan_months") / from_state_total)


def arrears_curves(balances: DataFrame, dpd_threshold: int = 30) -> DataFrame:
    """Compute cumulative delinquency curves: `at_risk`, `fell_late` and `late_share` per `product` and `months_on_book`.

    A loan is observed from its first record until it exceeds `dpd_threshold` days past due, or is censored at its last
    record. There is one row per age with an event or censoring. `late_share` is the Kaplan-Meier estimate, so recent
    loans do not bias it downward. Window functions run only on these aggregated rows, at most one per month of age.
    """
    first_late_month = F.min(when(col("days_late") > dpd_threshold, col("month")))
    loans = balances.groupBy("product", "loan").agg(
        (coalesce(first_late_month, F.max("month")) - F.min("month")).alias(
            "months_on_book"
        ),
        first_late_month.alias("late"),
    )
    counts_by_age = loans.groupBy("product", "months_on_book").agg(
        count("*").alias("leaving"), count("late").alias("fell_late")
    )
    product_window = Window.partitionBy("product")
    at_risk = (
        F.sum("leaving")
        .over(product_window.orderBy(desc("months_on_book")))
        .alias("at_risk")
    )
    survival = product(1 - col("fell_late") / col("at_risk")).over(
        product_window.orderBy("months_on_book")
    )
    return counts_by_age.select(
        "product", "months_on_book", at_risk, "fell_late"
    ).withColumn("late_share", 1 - survival)


def _state(days_late: Column) -> Column:
    cases = (
        when(days_late <= max_days, name)
        for max_days, name in DELINQUENCY_STATES.items()
    )
    return coalesce(*cases, when(days_late.isNotNull(), WORST_DELINQUENCY_STATE))
