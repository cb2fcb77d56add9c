"""Instalment payment features: days past due, underpayment and changes between consecutive payments.

Each applicant's payments, across all loans, are ordered newest first: by due day descending with nulls last, and
then by source row number.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lit, row_number, when

from riskloom.features.history import DEFAULT_STATISTICS, HistoryBlock, build_share_spec
from riskloom.features.options import FeatureOptions
from riskloom.functions.arithmetic import (
    OnZero,
    difference,
    positive_part,
    product,
    ratio,
)
from riskloom.functions.periods import build_lookback_filters
from riskloom.operators import encoding
from riskloom.operators.columns import get_string_columns
from riskloom.operators.ordered import top_n_per_group, add_row_numbers
from riskloom.operators.slices import (
    ALL_ROWS_CONDITION,
    Feature,
    SliceConfig,
    AggregationSpec,
    build_features,
)
from riskloom.runtime import checkpoint, estimate_sort_tasks
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, ROW_NO

POSITION = "position"
LATEST_COUNTS = (3, 10)

LOOKBACK_FILTERS = build_lookback_filters("days_instalment")
LATEST_FILTERS = {f"{count}times": f"{POSITION} <= {count}" for count in LATEST_COUNTS}
SLICING = SliceConfig(
    APPLICANT_ID,
    {"all": ALL_ROWS_CONDITION, **LOOKBACK_FILTERS, **LATEST_FILTERS},
    order=POSITION,
)

SPEC = {
    "num_instalment_version": ("nunique", "size"),
    **dict.fromkeys(
        ["amt_instalment", "amt_payment", "dpd"], ("min", *DEFAULT_STATISTICS)
    ),
    **dict.fromkeys(
        ["days_entry_payment", "amt_payment_dpd_perc", "payment_diff_dpd_product"],
        DEFAULT_STATISTICS,
    ),
    **dict.fromkeys(["payment_perc", "payment_diff"], ("min", "max", "mean", "std")),
    "dpd_bool": (*DEFAULT_STATISTICS, "first", "last"),
}
SAME_LOAN_CHANGE = "ins_diff_prev_amt_payment"
PAYMENT_CHANGE = "ins_diff_curr_amt_payment"
# Payment changes are aggregated over the full history only.
CHANGE_SPEC = dict.fromkeys([SAME_LOAN_CHANGE, PAYMENT_CHANGE], ("min", "max", "std"))

_AGE = "_age"
_LAG_COLUMNS = {"_newer_amount": "amt_payment", "_newer_loan": LOAN_ID}


def _with_age(payments: DataFrame) -> DataFrame:
    return payments.withColumn(_AGE, coalesce(-col("days_instalment"), lit(math.inf)))


def measured(payments: DataFrame, on_zero: OnZero = "null") -> DataFrame:
    """Add the per-payment measures. `dpd` is days past due; `dpd_bool` is `dpd` clipped at zero, not a boolean."""
    days_past_due = difference("days_entry_payment", "days_instalment")
    shortfall = difference("amt_instalment", "amt_payment")
    return payments.withColumns(
        {
            "dpd": days_past_due,
            "dpd_bool": positive_part(days_past_due),
            "payment_diff": shortfall,
            "payment_perc": ratio("amt_instalment", "amt_payment", on_zero),
            "amt_payment_dpd_perc": ratio("amt_payment", days_past_due, on_zero),
            "payment_diff_dpd_product": product(shortfall, days_past_due) / 30,
        }
    )


def get_latest_payments(payments: DataFrame, n: int = max(LATEST_COUNTS)) -> DataFrame:
    """Return each applicant's latest `n` payments with their `position`. Much cheaper than sorting the full history."""
    return top_n_per_group(
        _with_age(payments), [APPLICANT_ID], [_AGE, ROW_NO], n, POSITION
    ).drop(_AGE)


def with_payment_changes(payments: DataFrame) -> DataFrame:
    """Add each payment's `position` and its change in amount from the next newer payment, overall and within a loan.

    The same-loan change is set only when both adjacent payments belong to one loan, so it is null where loans
    interleave.
    """
    ranked_df = add_row_numbers(
        _with_age(payments),
        [APPLICANT_ID],
        [_AGE, ROW_NO],
        POSITION,
        _LAG_COLUMNS,
        estimate_sort_tasks(payments),
    )
    return _compute_changes(ranked_df)


def _with_changes_prepartitioned(payments: DataFrame) -> DataFrame:
    """Apply the equivalent of `with_payment_changes` to input that is already partitioned by applicant."""
    window = Window.partitionBy(APPLICANT_ID).orderBy(_AGE, ROW_NO)
    lag_columns = {
        name: lag(source).over(window) for name, source in _LAG_COLUMNS.items()
    }
    position = row_number().over(window).cast("long")
    return _compute_changes(
        _with_age(payments).withColumns({POSITION: position, **lag_columns})
    )


def _compute_changes(ranked_df: DataFrame) -> DataFrame:
    change = difference("amt_payment", "_newer_amount")
    change_columns = {
        PAYMENT_CHANGE: change,
        SAME_LOAN_CHANGE: when(col(LOAN_ID) == col("_newer_loan"), change),
    }
    return ranked_df.withColumns(change_columns).drop(_AGE, *_LAG_COLUMNS)


def summarize_payments(payments: DataFrame, features: list[Feature]) -> DataFrame:
    """Aggregate a small set of features per applicant without sorting the full history.

    First, last and payment change features are not supported.
    """
    latest_features = [
        feature for feature in features if feature.slice in LATEST_FILTERS
    ]
    result = SLICING.wide(
        measured(payments),
        [feature for feature in features if feature not in latest_features],
    )
    return (
        result.join(
            SLICING.wide(measured(get_latest_payments(payments)), latest_features),
            APPLICANT_ID,
        )
        if latest_features
        else result
    )


def get_matrix_features(spec: AggregationSpec = SPEC) -> list[Feature]:
    """Return the instalment features of the feature matrix for the given aggregation spec."""
    return [
        *build_features("instal_{measure}_{statistic}", ["all"], spec),
        Feature("instal_count", "all", "num_instalment_version", "size"),
        *build_features(
            "instal_{slice}_{measure}_{statistic}",
            [*LOOKBACK_FILTERS, *LATEST_FILTERS],
            spec,
        ),
        *build_features("{measure}_{statistic}", ["all"], CHANGE_SPEC),
    ]


def block(
    sources: SourceCatalog, options: FeatureOptions = FeatureOptions()
) -> HistoryBlock:
    payments = sources.read("inst_records")
    indicators = options.indicators(
        payments, get_string_columns(payments), null_category=True
    )

    def add_measures(df: DataFrame) -> DataFrame:
        return encoding.one_hot_encode(
            measured(_with_changes_prepartitioned(df), options.on_zero), indicators
        )

    def add_measures_large(df: DataFrame) -> DataFrame:
        # An aggregation may read its input in several plan branches, so sort once and checkpoint to shared storage.
        return encoding.one_hot_encode(
            measured(checkpoint(with_payment_changes(df)), options.on_zero), indicators
        )

    features = get_matrix_features({**SPEC, **build_share_spec(indicators)})
    return HistoryBlock(
        payments,
        payments,
        SLICING,
        features,
        indicators,
        add_measures,
        add_measures_large,
    )
