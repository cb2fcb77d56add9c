"""End-to-end tests from CSV sources to the published ranking, including recovery from a mid-run failure."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.plans.dataset import build_dataset
from riskloom.queries import blocks, get_expected_sql
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, OUTCOME_TABLES, REQUIRED_TABLES
from tests.comparison import pairwise_auc, run_sql
from tests.stops import stopped_before

DROPPED_COLUMN = "refused_amt_credit_max"
SPLITS = ("split=train", "split=test")


def list_output_files(folder: Path) -> set[Path]:
    return {
        path
        for pattern in ("0*.json", "fold-*", "submission_*")
        for path in folder.rglob(pattern)
    }


def read_table(folder: Path, partition: str = "") -> pd.DataFrame:
    return pd.read_parquet(max(folder.glob(f"*-rows-*/{partition}")))


@pytest.fixture(scope="module")
def job(spark, sample_folder, tmp_path_factory):
    """Export the sources as CSV without row numbers and return the folder and the CLI arguments to score them."""
    folder = tmp_path_factory.mktemp("job")
    for name in REQUIRED_TABLES + OUTCOME_TABLES:
        table = pq.read_table(f"{sample_folder}/{name}.parquet")
        table = table.sort_by(table.column_names[0]).select(
            [c for c in table.column_names if c != "row_no"]
        )
        pyarrow.csv.write_csv(
            table.rename_columns([c.upper() for c in table.column_names]),
            folder / f"{name}.csv",
        )
    (folder / "drop.txt").write_text(
        f"{DROPPED_COLUMN.upper()}\nno_such_column\ntarget\n"
    )
    options = [
        "--drop-list",
        f"{folder}/drop.txt",
        *"--preset quick --patience 10 --folds 3 --seed 7".split(),
    ]
    return folder, ["score", str(folder), f"{folder}/output", *options]


@pytest.fixture(scope="module")
def output(job):
    folder, command = job
    with stopped_before("blocks/cc_balance"):
        cli.main(command)
    cli.main(command)
    return folder / "output"


@pytest.fixture(scope="module")
def matrix(output):
    return (
        pd.concat(read_table(output / "matrix", split) for split in SPLITS)
        .set_index(APPLICANT_ID)
        .sort_index()
    )


@pytest.fixture(scope="module")
def stated(sample_folder):
    return lambda name: run_sql(get_expected_sql()[name], sample_folder).to_pandas()


def test_rerun_skips_completed_steps(job, output):
    assert len(list_output_files(output / "blocks")) == 7
    existing_files = list_output_files(output)
    cli.main(job[1])
    assert list_output_files(output) == existing_files


def test_train_and_test_matrices_share_float_feature_schema(output):
    train, test = (
        pq.read_schema(max(output.glob(f"matrix/*/{split}/*.parquet")))
        for split in SPLITS
    )
    assert train.equals(test)
    assert train.names[:2] == [APPLICANT_ID, "target"] and set(
        map(str, train.types[2:])
    ) == {"float"}
    assert len({name.lower() for name in train.names}) == len(train.names)
    train, test = (read_table(output / "matrix", split) for split in SPLITS)
    assert train.target.notna().all() and test.target.isna().all()


def test_matrix_has_expected_feature_count(matrix, stated):
    cardinalities = (
        stated("category_vocabulary").groupby(["source_name", "column_name"]).size()
    )
    category_widths = {
        "application": cardinalities["applicants"]
        .drop(["code_gender", "flag_own_car", "flag_own_realty"])
        .sum(),
        "bureau": (cardinalities["credit_history"].drop("credit_currency") + 1).sum(),
        "prior": cardinalities["prior_apps"].sum(),
        "pos": (cardinalities["pos_balance"].sum() + 1) * 7,
    }
    fixed_widths = dict(
        application=99,
        bureau=570,
        prior=924,
        pos=162,
        repayment=308,
        cards=834,
        cross=561,
        recent=97,
    )
    assert len(matrix.columns.drop("target")) == sum(fixed_widths.values()) + sum(
        category_widths.values()
    ) - len([DROPPED_COLUMN])


def test_publishes_ranking_and_reports(output, matrix):
    (run_folder,) = output.glob("run-*")
    (submission_path,) = run_folder.glob("submission_*_seed_7.csv")
    scores = pd.concat(map(pd.read_csv, submission_path.glob("*.csv")))
    assert sorted(scores.SK_ID_CURR) == list(matrix.index[matrix.target.isna()])
    assert scores.TARGET.mean() == pytest.approx((len(scores) + 1) / (2 * len(scores)))

    predictions = read_table(run_folder / "predictions")
    auc = pairwise_auc(predictions.target, predictions.prediction)
    assert auc > pairwise_auc(matrix.target, matrix.application_ext_source_2) - 0.03
    assert submission_path.name.split("_")[1] == str(round(auc, 6)).replace(".", "")
    for report in ("metrics", "roc_curve"):
        auc_by_fold = read_table(run_folder / report).groupby("fold").auc.first()
        assert list(auc_by_fold.index) == [0, 1, 2, 3] and auc_by_fold[
            0
        ] == pytest.approx(auc)
    assert len(read_table(run_folder / "top_features")) == 50 * 3
    summary = read_table(run_folder / "metric_summary").set_index("metric").loc["auc"]
    assert (summary.pooled, summary.fold_std) == pytest.approx(
        (auc, auc_by_fold[1:].std(ddof=0))
    )


def test_changed_source_rebuilds_only_its_block_and_the_matrix(spark, job, output):
    sources = SourceCatalog(spark, job[0])
    cards_path = job[0] / "cc_balance.csv"
    assert sources.read("cc_balance").count() > 0
    cards_path.write_text(cards_path.read_text().splitlines()[0] + "\n")
    existing_files = list_output_files(output)
    dataset = build_dataset(sources, output)
    assert {path.parts[-2] for path in list_output_files(output) - existing_files} == {
        "cc_balance",
        "matrix",
    }
    assert dataset.select("cc_count").dropna().count() == 0
