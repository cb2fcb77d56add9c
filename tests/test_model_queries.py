"""Tests for the training queries on over 10,000 applicants, with the external score as the baseline.

Training on full feature blocks takes minutes at that size, so those tests use the small dataset by default.
Run with `-m slow` to use the large dataset.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.features import applicants
from riskloom.model.settings import QUICK_PRESET
from riskloom.plans.scorecard import Scorecard
from riskloom.queries import streams
from riskloom.runtime import get_shared_folder
from riskloom.sources.catalog import SourceCatalog
from tests.comparison import assert_same_rows, pairwise_auc


def load_applicants(folder):
    tables = [
        pd.read_parquet(f"{folder}/{name}.parquet")
        for name in ("train_main", "test_main")
    ]
    return (
        pd.concat(tables)
        .query("code_gender != 'XNA'")
        .set_index("sk_id_curr")
        .sort_index()
    )


@pytest.fixture(scope="module")
def population(large_folder):
    return load_applicants(large_folder)


@pytest.fixture(
    params=["sample_folder", pytest.param("large_folder", marks=pytest.mark.slow)]
)
def wide(request):
    """Return the data folder, its applicants and the baseline AUC.

    The baseline is relaxed for the small dataset, which has only about 120 defaults to train on.
    """
    folder = request.getfixturevalue(request.param)
    applicants_pdf = load_applicants(folder)
    return (
        folder,
        applicants_pdf,
        pairwise_auc(applicants_pdf.target, applicants_pdf.ext_source_2)
        - (0.06 if len(applicants_pdf) < 10_000 else 0),
    )


@pytest.fixture(scope="module")
def yardstick(population):
    return pairwise_auc(population.target, population.ext_source_2)


def test_stream_applicant_scoring(spark, large_folder, population):
    result = (
        streams.stream_applicant_scoring(spark, large_folder)
        .toPandas()
        .set_index("sk_id_curr")
    )
    assert result.eval("0 <= prediction_min <= prediction <= prediction_max <= 1").all()
    assert (
        result.index.is_unique and result.prediction.corr(population.ext_source_2) > 0.3
    )


def test_saved_scorecard_scores_rows_independently(
    spark, awkward_folder, large_folder, tmp_path
):
    Scorecard.train(
        SourceCatalog(spark, awkward_folder), tmp_path, QUICK_PRESET, fold_count=2
    )
    scorecard = Scorecard.load(spark, tmp_path)
    unseen_df = SourceCatalog(spark, large_folder).read("test_main")
    subset_filter = "sk_id_curr % 9 = 0"
    actual_df = scorecard.predict(unseen_df.where(subset_filter))
    expected_df = scorecard.rank(unseen_df).where(subset_filter).drop("pct_rank")
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    with pytest.raises(ValueError, match="lacks the columns flag_document_7"):
        scorecard.predict(unseen_df.drop("flag_document_7"))
