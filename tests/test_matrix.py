"""Tests for the feature matrix and its reports, using hand-computed values for one synthetic applicant."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.features import catalogue
from riskloom.features.catalogue import MatrixColumn, resolve_drop_list
from tests import tables

APPLICATION = {
    "target": 1,
    "days_birth": -3700,
    "days_employed": 0.0,
    "own_car_age": 4.0,
    "amt_credit": 200.0,
    "amt_annuity": 50.0,
    "amt_goods_price": 0.0,
    "hour_appr_process_start": 10,
    "ext_source_1": 0.2,
    "ext_source_2": 0.6,
}
ROWS = {
    "train_main": [APPLICATION],
    "test_main": [],
    "credit_history": [
        {
            "credit_active": "Active",
            "days_credit": -30,
            "amt_credit_sum": 100.0,
            "amt_credit_sum_debt": 20.0,
        },
        {
            "credit_active": "Closed",
            "days_credit": -29,
            "amt_credit_sum": 0.0,
            "amt_credit_sum_debt": -5.0,
        },
    ],
    "credit_history_monthly": [
        {"months_balance": -1, "status": "late"},
        {"months_balance": -2, "status": "current"},
    ],
    "prior_apps": [
        {
            "name_contract_status": "Approved",
            "amt_annuity": 10.0,
            "amt_credit": 99.0,
            "hour_appr_process_start": 15,
        },
        {
            "name_contract_status": "Refused",
            "amt_annuity": 30.0,
            "amt_credit": 59.0,
            "amt_goods_price": 7.0,
        },
    ],
    "pos_balance": [
        {
            "months_balance": -2,
            "cnt_instalment_future": 3.0,
            "name_contract_status": "a,b",
        },
        {"months_balance": -3, "cnt_instalment_future": 4.0},
    ],
    "inst_records": [
        {
            "days_instalment": -10.0,
            "days_entry_payment": -10.0,
            "amt_instalment": 8.0,
            "amt_payment": 4.0,
        },
        {
            "days_instalment": -40.0,
            "days_entry_payment": -40.0,
            "amt_instalment": 8.0,
            "amt_payment": -1.0,
        },
        {
            "days_instalment": -70.0,
            "days_entry_payment": -67.0,
            "amt_instalment": 8.0,
            "amt_payment": 0.0,
        },
        {
            "sk_id_prev": 2,
            "days_instalment": -200.0,
            "days_entry_payment": -188.0,
            "amt_payment": 6.0,
        },
    ],
    "cc_balance": [
        {
            "months_balance": -5,
            "amt_inst_min_regularity": 0.0,
            "amt_payment_current": 0.0,
        },
        {
            "amt_credit_limit_actual": 600.0,
            "amt_inst_min_regularity": 3.0,
            "amt_payment_current": 12.0,
        },
    ],
}
EXPECTED_FEATURES = {
    "application_age_years": 10,
    "application_ext_mean": 0.4,
    "application_own_car_age_over_days_employed": math.inf,
    "bureau_active_amt_credit_sum_debt_sum": 20,
    "bureau_30day_amt_credit_sum_debt_sum": -5,
    "bureau_mean_status_2mon_mean": 0.5,
    "prev_amt_annuity_first": 10,
    "prev_name_contract_status_Refused_mean": 0.5,
    "pos_sk_dpd_sum_12mon": 0,
    "instal_3times_dpd_mean": 1,
    "ins_diff_prev_amt_payment_max": 1,
    "ins_diff_curr_amt_payment_max": 6,
    "cc_pivot_amt_payment_min_regularity_perc_mean_12mon": None,
    "ins_top_1_prev_amt_payment_sum": 3,
    "ins_top_2_prev_instalment_paid_late_in_days_max": 12,
    "ins_top_3_prev_amt_payment_sum": None,
    "prev_amt_annuity_mean_application_amt_annuity_perc": 20 / 50,
    "refused_amt_goods_price_max_application_amt_goods_price_perc": math.inf,
    "cc_total_amt_credit_limit_actual_max_application_amt_credit_perc": 600 / 200,
    "approved_hour_appr_process_start_max_application_hour_appr_process_start_perc": 15
    / 10,
    "future_2mon_to_4mon": 3 / 4,
}


def test_drop_list_matches_aliases_case_insensitively_and_category_values_exactly():
    ratio_suffix = "_application_amt_credit_perc"
    columns_by_alias = {
        "application_KIND_a,b": MatrixColumn(
            "application_kind_a_b", catalogue.APPLICANT_BLOCK, "kind", "a,b"
        ),
        "application_KIND_a_b": MatrixColumn(
            "application_kind_a_b__2", catalogue.APPLICANT_BLOCK, "kind", "a_b"
        ),
        "application_CODE_GENDER": MatrixColumn(
            "application_gender", catalogue.APPLICANT_BLOCK, "code_gender_code"
        ),
        "application_NEW_DOC_IND_NULL": MatrixColumn(
            "application_doc_nulls", catalogue.APPLICANT_BLOCK, "doc_nulls"
        ),
        "BUREAU_KIND_Car loanmean": MatrixColumn(
            "car", catalogue.CREDIT_BLOCK, "kind", "Car loan", "all", "mean"
        ),
        "BUREAU_DEBTmax": MatrixColumn(
            "debt", catalogue.CREDIT_BLOCK, "debt", None, "all", "max"
        ),
        f"BUREAU_DEBTmax{ratio_suffix.upper()}": MatrixColumn(
            f"debt{ratio_suffix}", catalogue.CROSS_TABLE_BLOCK, "debt"
        ),
        "POS_STATE_OPEN_MEAN_2MON": MatrixColumn(
            "open", catalogue.LOAN_BALANCE_BLOCK, "state", "Open", "2mon", "mean"
        ),
    }
    columns = list(columns_by_alias.values())
    assert resolve_drop_list(columns_by_alias, columns) == {
        alias: [column.name] for alias, column in columns_by_alias.items()
    }
    assert resolve_drop_list([column.name for column in columns], columns) == {
        column.name: [column.name] for column in columns
    }
    assert not any(
        resolve_drop_list(
            ["application_KIND_A,B", "application_KIND_a:b", "BUREAU_DEBTstd"], columns
        ).values()
    )
