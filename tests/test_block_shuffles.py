"""Test that feature blocks shuffle rows for non-skewed applicants once, before derived columns are added."""

import re

import numpy as np
import pyarrow as pa
import pytest

from riskloom.features import balances, instalments
from riskloom.sources.catalog import SourceCatalog
from tests import tables
from tests.comparison import assert_same_rows


def make_small_history_sources(spark, folder, name, **columns):
    table = tables.awkward()[name].slice(0, 400)
    for column, values in {"sk_id_curr": np.arange(400) // 20, **columns}.items():
        table = table.set_column(
            table.column_names.index(column),
            column,
            pa.array(values, table[column].type),
        )
    return SourceCatalog(spark, tables.write({name: table}, folder))


@pytest.mark.parametrize(
    ("define", "table"),
    [
        (instalments.block, "inst_records"),
        (balances.loan_block, "pos_balance"),
        (balances.card_block, "cc_balance"),
    ],
)
def test_only_source_columns_are_shuffled(spark, tmp_path, capsys, define, table):
    sources = make_small_history_sources(spark, tmp_path, table)
    define(sources).packed(buckets=2).frame.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "FileScan" in pre_shuffle_plan and not re.search(
        "Join|Window", pre_shuffle_plan
    )
    assert set(re.findall(r"(\w+)#\d", pre_shuffle_plan)) <= set(
        sources.read(table).columns
    )


@pytest.mark.parametrize("define", [instalments.block])
def test_regular_and_skewed_key_paths_compute_same_measures(spark, tmp_path, define):
    rng = np.random.default_rng(3)
    loan_ids = rng.choice([None, *range(8)], 400).tolist()
    days = rng.choice([None, *range(-9, 1)], 400).tolist()
    block = define(
        make_small_history_sources(
            spark, tmp_path, "inst_records", sk_id_prev=loan_ids, days_instalment=days
        )
    )
    expected_df = block.measure_large(block.rows)
    assert_same_rows(
        block.measure(block.rows).select(expected_df.columns).toArrow(),
        expected_df.toArrow(),
    )
