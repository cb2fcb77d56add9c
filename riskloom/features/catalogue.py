"""Metadata for the feature matrix columns, and the aliases that drop lists can use to refer to them."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

PREFIX = "application_"

APPLICANT_BLOCK = "applicant_features"
CREDIT_BLOCK = "external_credit_features"
PRIOR_APPLICATION_BLOCK = "prior_application_features"
LOAN_BALANCE_BLOCK = "pos_balance_features"
INSTALMENT_BLOCK = "instalment_features"
CARD_BLOCK = "card_features"
CROSS_TABLE_BLOCK = "cross_table_features"
RECENT_LOAN_BLOCK = "recent_loan_features"

# Aliases that existing drop lists use for the derived applicant columns, without the prefix.
_APPLICANT_ALIASES = {
    "age_years": "DAYS_BIRTH",
    "amt_annuity_over_amt_credit": "ANNUITY_CREDIT_PERC",
    "amt_annuity_over_amt_income_total": "ANNUITY_INCOME_PERC",
    "amt_credit_over1_cnt_children": "CREDIT_PER_CHILD",
    "amt_credit_over_amt_goods_price": "CREDIT_GOODS_PERC",
    "amt_credit_over_cnt_fam_members": "CREDIT_PER_PERSON",
    "amt_goods_price_times_ext_mean": "EXT1_AMT_GOODS_PRICE",
    "amt_income_total_over_amt_credit": "INCOME_CREDIT_PERC",
    "amt_income_total_over_cnt_fam_members": "INCOME_PER_PERSON",
    "amt_income_total_times_ext_mean": "EXT1_AMT_INCOME_TOTAL",
    "amt_req_credit_bureau_year_over_days_birth": "AMT_REQ_CREDIT_YEAR_TO_BIRTH_PERC",
    "amt_req_credit_bureau_year_over_days_employed": "AMT_REQ_CREDIT_YEAR_TO_EMPLOY_PERC",
    "basementarea_avg_over_cnt_fam_members": "BASEMENTAREA_FAM_PERC",
    "car_to_birth": "CAR_TO_BIRTH_PERC",
    "cnt_children_over_cnt_fam_members": "CHILDREN_FAM_PERC",
    "cnt_children_times_region_population_relative": "REGION_POPULATION_CNT_CHILDREN_MUL",
    "cnt_children_times_region_rating_client": "CHILDREN_REGION_RATING_MUL",
    "cnt_children_times_region_rating_client_w_city": "CHILDREN_REGION_RATING_CLIENT_W_CITY_MUL",
    "cnt_fam_members_times_region_population_relative": "REGION_POPULATION_CNT_FAM_MEMBERS_MUL",
    "cnt_fam_members_times_region_rating_client": "FAMILY_REGION_RATING_MUL",
    "cnt_fam_members_times_region_rating_client_w_city": "FAMILY_REGION_RATING_CLIENT_W_CITY_MUL",
    "days_employed_over_days_birth": "DAYS_EMPLOYED_AGE",
    "days_id_publish_over_days_birth": "DAYS_ID_PUBLISH_BIRTH_PERC",
    "days_id_publish_over_days_employed": "DAYS_ID_PUBLISH_TO_EMPLOYED_PERC",
    "days_last_phone_change_over_days_employed": "PHONE_TO_BIRTH_PERC",
    "days_registration_over_days_birth": "DAYS_REG_TO_BIRTH_PERC",
    "days_registration_over_days_employed": "DAYS_REGISTRATION_EMPLOYED_PERC",
    "def_30_cnt_social_circle_over_days_employed": "DEF_30_SC_TO_EMPLOY_PERC",
    "def_30_cnt_social_circle_over_def_60_cnt_social_circle": "DEF_30B60_PERC",
    "ext_max": "EXT_SOURCES_MAX",
    "ext_mean": "EXT_SOURCES_MEAN",
    "ext_mean_over1_amt_annuity": "EXT_SOURCES_MEAN_ANNUITY_PERC",
    "ext_mean_over1_amt_credit": "EXT_SOURCES_MEAN_CREDIT_PERC",
    "ext_mean_over1_days_birth": "EXT_SOURCES_MEAN_BIRTH_PERC",
    "ext_min": "EXT_SOURCES_MIN",
    "ext_min_over_ext_max": "EXT_SOURCES_PERC",
    "ext_nulls": "EXT_SOURCES_NULL_NUM",
    "ext_std": "SCORES_STD",
    "livingarea_avg_over_nonlivingarea_avg": "LIVINGAREA_PERC",
    "obs_30_cnt_social_circle_over_days_birth": "OBS_30_SC_TO_BIRTH_PERC",
    "obs_30_cnt_social_circle_over_obs_60_cnt_social_circle": "OBS_30B60_PERC",
    "own_car_age_over_days_employed": "CAR_TO_EMPLOY_PERC",
    **{
        f"{flag_group}_{statistic}": f"NEW_{flag_group}_IND_{statistic[:4]}"
        for flag_group in ("doc", "live")
        for statistic in ("kurt", "mean", "nulls", "skew", "std")
    },
}
# Aliases that existing drop lists use for the trend ratios.
_TREND_ALIASES = {
    "future_2mon_to_4mon": "POS_CNT_INSTALMENT_FUTURE_1MON3MON_PERC",
    "future_4mon_to_12mon": "POS_CNT_INSTALMENT_FUTURE_3MON12MON_PERC",
    "late_120day_to_365day": "INSTAL_DPD_BOOL_120d365DAY_PERC",
    "dpd_max_120day_to_365day": "INSTAL_DPD_120d365_PERC",
    "dpd_max_120day_to_all": "INSTAL_DPD_120dALL_PERC",
    "dpd_max_30day_to_365day": "INSTAL_DPD_30d365_PERC",
    "dpd_max_30day_to_120day": "INSTAL_DPD_30d120_PERC",
    "dpd_max_30day_to_all": "INSTAL_DPD_30dALL_PERC",
    "pay_day_std_3_to_10": "INSTAL_ENTRY_PAYMENT_3T10_PERC",
}
# Marks the position of the category value in an alias.
_VALUE_PLACEHOLDER = "\0"


class MatrixColumn(NamedTuple):
    """Metadata for one column of the feature matrix.

    Attributes:
        name: Column name, with any category value sanitized and made unique.
        block: Feature block that produces the column.
        measure: Underlying measure: the categorical column for an indicator or share, the numerator for a family ratio.
        value: For an indicator or share, the raw category value from the source.
        slice: For a history feature, the subset of rows that is aggregated with `statistic`.
    """

    name: str
    block: str
    measure: str
    value: str | None = None
    slice: str | None = None
    statistic: str | None = None

    @property
    def label(self) -> str:
        """The feature's name within its block, using the raw category value."""
        if self.block == CROSS_TABLE_BLOCK:
            return self.name
        if self.value is not None:
            return "_".join(
                part
                for part in (self.slice, self.measure, self.value)
                if part is not None
            )
        if self.slice is None:
            return self.measure
        if self.name.endswith("_count"):
            return f"{self.slice}_count"
        return f"{self.slice}_{self.measure}_{self.statistic}"


def resolve_drop_list(
    entries: Iterable[str], columns: Sequence[MatrixColumn]
) -> dict[str, list[str]]:
    """Map each distinct drop list entry to the columns it matches by name or alias.

    Category values are matched case-sensitively; the rest of the name is case-insensitive.
    """
    columns_by_name = {column.name: column for column in columns}
    alias_index = defaultdict(list)
    for column in columns:
        prefix, _, suffix = _get_column_alias(column, columns_by_name).partition(
            _VALUE_PLACEHOLDER
        )
        # Aliases of the loan balance bucket columns are fully uppercase, including the category value.
        is_uppercase = column.block == LOAN_BALANCE_BLOCK and column.slice != "total"
        value = (column.value or "").upper() if is_uppercase else column.value or ""
        alias_index[f"{prefix}{value}{suffix}".casefold()].append(
            (column.name, len(prefix), value)
        )
        if column.value is None:
            alias_index[column.name.casefold()].append((column.name, 0, ""))

    def find_matches(entry: str) -> list[str]:
        return sorted(
            {
                name
                for name, offset, value in alias_index[entry.casefold()]
                if entry.startswith(value, offset)
            }
        )

    return {
        entry: [entry] if entry in columns_by_name else find_matches(entry)
        for entry in entries
    }


def _get_column_alias(
    column: MatrixColumn, columns_by_name: dict[str, MatrixColumn]
) -> str:
    name, block, measure, value, slice_name, statistic = column
    if block == CROSS_TABLE_BLOCK:
        return _TREND_ALIASES.get(name) or _get_column_alias(
            columns_by_name[measure], columns_by_name
        ) + name.removeprefix(measure)
    if value is not None:
        measure = f"{measure}_{_VALUE_PLACEHOLDER}"
    if block == APPLICANT_BLOCK:
        default_alias = "_".join(
            reversed(measure.removesuffix("_code").split("_median_by_"))
        )
        return PREFIX + _APPLICANT_ALIASES.get(measure, default_alias)
    aliases_by_block = {
        CREDIT_BLOCK: f"bureau_{measure}{statistic}" if slice_name == "all" else name,
        PRIOR_APPLICATION_BLOCK: f"{slice_name}_{measure}_{statistic}",
        LOAN_BALANCE_BLOCK: (
            f"pos_total{measure}_{statistic}"
            if slice_name == "total"
            else f"pos_{measure}_{statistic}_{slice_name}"
        ),
        INSTALMENT_BLOCK: (
            f"instal_{measure}_{statistic}"
            if slice_name == "all"
            else f"instal_{slice_name}_{measure}_{statistic}"
        ),
    }
    return name if name.endswith("_count") else aliases_by_block.get(block, name)
