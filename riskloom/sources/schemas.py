"""Schema definitions for the source tables."""

from collections.abc import Collection

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskloom.operators.columns import require_columns

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ROW_NO = "row_no"
TARGET = "target"

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


_APPLICATION_COLUMNS = (
    (
        _TEXT,
        "name_contract_type code_gender flag_own_car flag_own_realty name_family_status",
    ),
    (_TEXT, "name_education_type name_income_type occupation_type organization_type"),
    (
        _INT,
        "days_birth cnt_children region_rating_client region_rating_client_w_city hour_appr_process_start",
    ),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (_DOUBLE, "days_employed days_last_phone_change days_registration days_id_publish"),
    (_DOUBLE, "ext_source_1 ext_source_2 ext_source_3 cnt_fam_members"),
    (
        _DOUBLE,
        "obs_30_cnt_social_circle obs_60_cnt_social_circle def_30_cnt_social_circle def_60_cnt_social_circle",
    ),
    (_DOUBLE, "amt_req_credit_bureau_hour amt_req_credit_bureau_year own_car_age"),
    (
        _DOUBLE,
        "region_population_relative basementarea_avg livingarea_avg nonlivingarea_avg",
    ),
    (_INT, "flag_mobil flag_emp_phone flag_cont_mobile flag_home_phone flag_email"),
    (_INT, " ".join(f"flag_document_{number}" for number in range(2, 22))),
)

SCHEMAS = {
    "train_main": _build_schema(
        (_LONG, APPLICANT_ID), (_INT, TARGET), *_APPLICATION_COLUMNS
    ),
    "test_main": _build_schema((_LONG, APPLICANT_ID), *_APPLICATION_COLUMNS),
    "credit_history": _build_schema(
        (_LONG, "sk_id_bureau sk_id_curr"),
        (_INT, "days_credit credit_day_overdue cnt_credit_prolong"),
        (_DOUBLE, "days_credit_enddate days_credit_update days_enddate_fact"),
        (
            _DOUBLE,
            "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue",
        ),
        (_DOUBLE, "amt_credit_max_overdue amt_annuity"),
        (_TEXT, "credit_active credit_currency credit_type"),
    ),
    "credit_history_monthly": _build_schema(
        (_LONG, "row_no sk_id_bureau"), (_INT, "months_balance"), (_TEXT, "status")
    ),
    "prior_apps": _build_schema(
        (_LONG, "sk_id_prev sk_id_curr"),
        (_INT, "days_decision hour_appr_process_start"),
        (
            _DOUBLE,
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        ),
        (_DOUBLE, "rate_down_payment cnt_payment"),
        (
            _DOUBLE,
            "days_first_drawing days_first_due days_last_due_1st_version days_last_due days_termination",
        ),
        (
            _TEXT,
            "name_contract_status code_reject_reason name_cash_loan_purpose name_goods_category",
        ),
        (_TEXT, "product_combination flag_last_appl_per_contract"),
    ),
    "pos_balance": _build_schema(
        (_LONG, "row_no sk_id_curr sk_id_prev"),
        (_INT, "months_balance sk_dpd sk_dpd_def"),
        (_DOUBLE, "cnt_instalment cnt_instalment_future"),
        (_TEXT, "name_contract_status"),
    ),
    "inst_records": _build_schema(
        (_LONG, "row_no sk_id_curr sk_id_prev"),
        (_INT, "num_instalment_version num_instalment_number"),
        (_DOUBLE, "days_instalment days_entry_payment amt_instalment amt_payment"),
    ),
    "cc_balance": _build_schema(
        (_LONG, "row_no sk_id_curr sk_id_prev"),
        (_INT, "months_balance sk_dpd sk_dpd_def"),
        (
            _DOUBLE,
            "amt_balance amt_credit_limit_actual amt_receivable_principal amt_recivable amt_total_receivable",
        ),
        (
            _DOUBLE,
            "amt_drawings_current amt_drawings_atm_current amt_drawings_pos_current amt_drawings_other_current",
        ),
        (
            _DOUBLE,
            "amt_inst_min_regularity amt_payment_current amt_payment_total_current",
        ),
        (
            _DOUBLE,
            "cnt_drawings_current cnt_drawings_atm_current cnt_drawings_pos_current cnt_drawings_other_current",
        ),
        (_DOUBLE, "cnt_instalment_mature_cum"),
    ),
    "inst_outcomes": _build_schema((_LONG, LOAN_ID), (_DOUBLE, "dpd_bool")),
    "cc_outcomes": _build_schema((_LONG, LOAN_ID), (_DOUBLE, "sk_dpd_diff")),
    "pos_outcomes": _build_schema((_LONG, LOAN_ID), (_DOUBLE, "pos_target")),
    "credit_csv_lines": _build_schema((_LONG, ROW_NO), (_TEXT, "file_name csv_line")),
}

APPLICATION_TABLES = ("train_main", "test_main")
HISTORY_TABLES = (
    "credit_history",
    "credit_history_monthly",
    "prior_apps",
    "pos_balance",
    "inst_records",
    "cc_balance",
)
REQUIRED_TABLES = APPLICATION_TABLES + HISTORY_TABLES
OUTCOME_TABLES = ("inst_outcomes", "cc_outcomes", "pos_outcomes")

# No feature references these by name. They only contribute to statistics over the flag columns that are present.
_OPTIONAL_COLUMNS = ("flag_home_phone", "flag_email")


def resolve_schema(
    source_columns: Collection[str], schema: StructType, path: str
) -> StructType:
    """Return the subset of `schema` present in the source. Raises if a required column is missing."""
    require_columns(
        source_columns,
        [name for name in schema.names if name not in _OPTIONAL_COLUMNS],
        path,
    )
    return StructType([field for field in schema if field.name in source_columns])


def get_id_columns(table: str) -> list[str]:
    """Return the applicant, credit and loan ID columns in the table's schema."""
    return [
        name
        for name in SCHEMAS[table].names
        if name in (APPLICANT_ID, CREDIT_ID, LOAN_ID)
    ]
