"""Feature blocks for monthly balance statements: point-of-sale (POS) and cash loans, and credit cards."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.history import DEFAULT_STATISTICS, HistoryBlock, build_share_spec
from riskloom.features.options import FeatureOptions
from riskloom.functions.arithmetic import OnZero, as_double, difference, ratio
from riskloom.functions.periods import build_age_bucket_filters
from riskloom.operators import encoding
from riskloom.operators.cleaning import nullify_if_below, apply_cleaning_rules
from riskloom.operators.columns import get_string_columns
from riskloom.operators.slices import (
    ALL_ROWS_CONDITION,
    Feature,
    SliceConfig,
    AggregationSpec,
    build_features,
)
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, ROW_NO, SCHEMAS

BUCKETS = build_age_bucket_filters("months_balance")
SLICING = SliceConfig(
    APPLICANT_ID,
    {"total": ALL_ROWS_CONDITION, **BUCKETS},
    order=ROW_NO,
    keep_empty=True,
)

LOAN_SPEC = {
    "months_balance": ("max", "mean"),
    **dict.fromkeys(["sk_dpd", "sk_dpd_def"], DEFAULT_STATISTICS),
    "sk_dpd_diff": ("max", "mean", "sum", "first", "last"),
    **dict.fromkeys(
        ["cnt_instalment", "cnt_instalment_future"], ("std", "mean", "max", "min")
    ),
}

CARD_CLEANING_RULES = (
    nullify_if_below("amt_drawings_atm_current", 0),
    nullify_if_below("amt_drawings_current", 0),
)

# Card ratios as (numerator, denominator). Rates are also summed across months; proportions are not.
_CARD_RATES = {
    "amt_payment_min_regularity_perc": (
        "amt_inst_min_regularity",
        "amt_payment_current",
    ),
    "drawing_perc": ("amt_drawings_current", "cnt_drawings_current"),
    **{
        f"drawings_{channel}_perc": (
            f"amt_drawings_{channel}_current",
            f"cnt_drawings_{channel}_current",
        )
        for channel in ("atm", "other", "pos")
    },
    "payment_instalment_perc": (
        "amt_payment_total_current",
        "cnt_instalment_mature_cum",
    ),
}
_CARD_PROPORTIONS = {
    "amt_drawings_atm_per": ("amt_drawings_atm_current", "amt_drawings_current"),
    "cnt_drawings_atm_per": ("cnt_drawings_atm_current", "cnt_drawings_current"),
    "amt_drawings_pos_current_per": (
        "amt_drawings_pos_current",
        "cnt_drawings_atm_current",
    ),
    "cnt_drawings_pos_avg": ("amt_drawings_pos_current", "cnt_drawings_pos_current"),
    "amt_recivable_per": ("amt_recivable", "amt_total_receivable"),
}
_NON_MEASURE_COLUMNS = (ROW_NO, APPLICANT_ID, LOAN_ID, "cnt_drawings_atm_current")
CARD_SPEC = {
    **dict.fromkeys(
        [
            name
            for name in SCHEMAS["cc_balance"].names
            if name not in _NON_MEASURE_COLUMNS
        ],
        DEFAULT_STATISTICS,
    ),
    **dict.fromkeys(_CARD_RATES, DEFAULT_STATISTICS),
    **dict.fromkeys(
        [*_CARD_PROPORTIONS, "amt_recivable_balance"], ("max", "mean", "std")
    ),
    **dict.fromkeys(
        ["amt_credit_limit_actual", "amt_payment_min_regularity_perc", "drawing_perc"],
        ("min", "max", "mean", "sum"),
    ),
    "months_balance": ("min", "max"),
    "amt_drawings_atm_current": ("max", "mean", "sum"),
    "sk_dpd_diff": ("max", "mean", "sum", "first"),
}


def with_monthly_measures(statements: DataFrame) -> DataFrame:
    """Convert `months_balance` to an age in months and add `sk_dpd_diff`, the days past due on small debts only."""
    return statements.withColumns(
        {
            "months_balance": F.abs(as_double("months_balance")),
            "sk_dpd_diff": difference("sk_dpd", "sk_dpd_def"),
        }
    )


def measured_cards(statements: DataFrame, on_zero: OnZero = "null") -> DataFrame:
    """Clean the card statements and add their derived measures."""
    derived_columns = {
        name: ratio(*operands, on_zero)
        for name, operands in (_CARD_RATES | _CARD_PROPORTIONS).items()
    }
    derived_columns["amt_recivable_balance"] = difference(
        "amt_recivable", "amt_receivable_principal"
    )
    return with_monthly_measures(
        apply_cleaning_rules(statements, CARD_CLEANING_RULES)
    ).withColumns(derived_columns)


def get_loan_features(spec: AggregationSpec = LOAN_SPEC) -> list[Feature]:
    """Return the POS and cash loan feature definitions for the given aggregation spec."""
    return [
        *build_features("pos_{measure}_{statistic}_{slice}", BUCKETS, spec),
        *build_features("pos_total_{measure}_{statistic}", ["total"], spec),
        Feature("pos_count", "total", "months_balance", "size"),
    ]


def loan_block(
    sources: SourceCatalog, options: FeatureOptions = FeatureOptions()
) -> HistoryBlock:
    statements = sources.read("pos_balance")
    status_indicators = options.indicators(
        statements, get_string_columns(statements), null_category=True
    )

    def add_measures(df: DataFrame) -> DataFrame:
        return encoding.one_hot_encode(with_monthly_measures(df), status_indicators)

    features = get_loan_features({**LOAN_SPEC, **build_share_spec(status_indicators)})
    return HistoryBlock(
        statements, statements, SLICING, features, status_indicators, add_measures
    )


def card_block(
    sources: SourceCatalog, options: FeatureOptions = FeatureOptions()
) -> HistoryBlock:
    features = [
        *build_features("cc_pivot_{measure}_{statistic}_{slice}", BUCKETS, CARD_SPEC),
        *build_features("cc_total_{measure}_{statistic}", ["total"], CARD_SPEC),
        Feature("cc_count", "total", "months_balance", "size"),
    ]
    statements = sources.read("cc_balance")
    add_measures = partial(measured_cards, on_zero=options.on_zero)
    return HistoryBlock(statements, statements, SLICING, features, measure=add_measures)
