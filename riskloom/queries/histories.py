"""Targeted queries on the history tables: recency rankings, ratios, trends and per-loan summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, to_date, zeroifnull

from riskloom.features import applicants, cross_table, instalments, prior, recent_loans
from riskloom.functions.arithmetic import nan_to_null, ratio, smoothed_ratio
from riskloom.functions.periods import build_lookback_filters
from riskloom.operators.joins import attach
from riskloom.operators.packed import PackedTable
from riskloom.operators.slices import ALL_ROWS_CONDITION, SliceConfig, build_features
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, ROW_NO

# Reference date for the customer spend lookback windows.
_SPEND_AS_OF = date(2001, 8, 1)


def latest_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's ten most recent payments, ranked by recency."""
    payments = instalments.measured(
        instalments.get_latest_payments(
            SourceCatalog(spark, folder).read("inst_records")
        )
    )
    columns = (
        APPLICANT_ID,
        instalments.POSITION,
        ROW_NO,
        LOAN_ID,
        "days_instalment",
        "amt_payment",
    )
    return payments.selectExpr(*columns, "dpd_bool AS days_late")


def payment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's position in the applicant's history and its change relative to the next newer payment."""
    return instalments.with_payment_changes(
        SourceCatalog(spark, folder).read("inst_records")
    ).select(
        ROW_NO,
        APPLICANT_ID,
        instalments.POSITION,
        col(instalments.PAYMENT_CHANGE).alias("payment_change"),
        col(instalments.SAME_LOAN_CHANGE).alias("same_loan_change"),
    )


def loan_recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each applicant's loans by their latest due date."""
    return recent_loans.ranked_loans(SourceCatalog(spark, folder).read("inst_records"))


def loan_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Join each prior application with aggregates of its payments and monthly loan and card balances."""
    sources = SourceCatalog(spark, folder)

    def aggregate_balances(table: str, prefix: str) -> DataFrame:
        agg_exprs = (
            count("*").alias(f"{prefix}_months"),
            F.max("sk_dpd").alias(f"{prefix}_dpd_max"),
        )
        return sources.read(table).groupBy(LOAN_ID).agg(*agg_exprs)

    payments = (
        instalments.measured(sources.read("inst_records"))
        .groupBy(LOAN_ID)
        .agg(
            count("*").alias("payment_count"),
            zeroifnull(F.sum("amt_payment")).alias("paid_sum"),
            avg("dpd_bool").alias("days_late_mean"),
        )
    )
    aggregates = [
        payments,
        aggregate_balances("pos_balance", "pos"),
        aggregate_balances("cc_balance", "card"),
    ]
    return attach(sources.read("prior_apps"), LOAN_ID, aggregates).select(
        LOAN_ID,
        APPLICANT_ID,
        "payment_count",
        "paid_sum",
        "days_late_mean",
        smoothed_ratio("paid_sum", "amt_credit").alias("paid_to_credit"),
        "pos_months",
        "card_months",
        "pos_dpd_max",
        "card_dpd_max",
    )


def family_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Divide the main history aggregates by the current application's annuity, price, credit, annuity rate and hour."""
    sources = SourceCatalog(spark, folder)
    statistics = ("max", "mean", "sum")
    prior_spec = dict.fromkeys(
        ["amt_annuity", "amt_goods_price", "amt_credit", "annuity_credit_perc"],
        statistics,
    )
    prior_spec["hour_appr_process_start"] = ("mean", "sum")
    credit_spec = dict.fromkeys(
        ["amt_annuity", "amt_credit_sum", "amt_credit_sum_debt"], statistics
    )
    histories = {
        "prev": (prior.cleaned(sources.read("prior_apps")), prior_spec),
        "bureau": (sources.read("credit_history"), credit_spec),
        "cc": (sources.read("cc_balance"), {"amt_credit_limit_actual": statistics}),
    }
    slice_config = SliceConfig(
        APPLICANT_ID, dict.fromkeys(histories, ALL_ROWS_CONDITION)
    )
    aggregates = [
        PackedTable.pack(
            slice_config.wide(
                df, build_features("{slice}_{measure}_{statistic}", [name], spec)
            ),
            [APPLICANT_ID],
        )
        for name, (df, spec) in histories.items()
    ]
    joined = cross_table.own_values(applicants.load_clean_applicants(sources)).attach(
        APPLICANT_ID, aggregates
    )
    return joined.ratios(
        cross_table.family_ratios(joined.names, template="{column}_perc")
    ).unpack()


def trend_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute nine ratios of short-term to longer-term aggregates, to detect changes in applicant behaviour."""
    sources = SourceCatalog(spark, folder)
    spine = PackedTable.pack(
        applicants.load_clean_applicants(sources).select(APPLICANT_ID), [APPLICANT_ID]
    )
    return (
        spine.attach(APPLICANT_ID, cross_table.trend_inputs(sources))
        .ratios(cross_table.TRENDS)
        .unpack()
    )


def ratios_with_infinity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate debt-to-credit ratios per applicant. Division by zero gives infinity, which `finite_mean` excludes."""
    operands = ("amt_credit_sum_debt", "amt_credit_sum")
    raw_ratio = ratio(*operands, on_zero="inf")
    finite_ratio = ratio(*operands)
    return (
        SourceCatalog(spark, folder)
        .read("credit_history")
        .groupBy(APPLICANT_ID)
        .agg(
            F.max(raw_ratio).alias("ratio_max"),
            F.min(raw_ratio).alias("ratio_min"),
            nan_to_null(avg(raw_ratio)).alias("ratio_mean"),
            avg(finite_ratio).alias("finite_mean"),
            (count(raw_ratio) - count(finite_ratio)).alias("infinite_count"),
        )
    )


def customer_spend_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Apply lookback windows and trend ratios to dated orders, comparing each customer's recent and total spend."""
    sources = SourceCatalog(spark, folder)
    orders = sources.read("orders").select(
        col("o_custkey").alias("c_custkey"),
        datediff(to_date("o_orderdate"), lit(_SPEND_AS_OF)).alias("day"),
        nan_to_null("o_totalprice").alias("price"),
    )
    slice_config = SliceConfig(
        "c_custkey", {**build_lookback_filters("day"), "all": ALL_ROWS_CONDITION}
    )
    features = [
        *build_features("orders_{slice}", slice_config.slices, {"price": ("size",)}),
        *build_features("spend_{slice}", slice_config.slices, {"price": ("sum",)}),
    ]
    spend_df = attach(
        sources.read("customer").select("c_custkey"),
        "c_custkey",
        [slice_config.wide(orders, features)],
    )
    window_pairs = (("30day", "365day"), ("120day", "all"))
    return spend_df.withColumns(
        {
            f"spend_{a}_to_{b}": ratio(f"spend_{a}", f"spend_{b}")
            for a, b in window_pairs
        }
    )
