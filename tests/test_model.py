"""Tests for model training, using holdout accuracy on a synthetic signal and hand-computed values."""

import re
import threading
import time
from copy import copy
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from riskloom.model.settings import PRESETS, resolve_settings
from tests.comparison import rows

SIGNAL_COLUMNS = ["level", "gap_ x_"]
NOISE_COLUMNS = [f"noise_{i}" for i in range(30)]


def get_split_conditions(model):
    """Return the split conditions for each tree in the model."""
    return [re.findall(r"If .*", tree.toDebugString) for tree in model.trees.trees]


@pytest.fixture(scope="module")
def table():
    """Synthetic data where risk increases with `level` and when `gap: x]` is missing. Other features have no signal."""
    rng, row_count = np.random.default_rng(11), 3000
    level = rng.normal(size=row_count)
    is_missing = rng.random(row_count) < 0.3
    return pd.DataFrame(
        {
            "sk_id_curr": np.arange(row_count),
            "target": (
                rng.logistic(size=row_count) < 2 * level + 2 * is_missing - 2
            ).astype("int32"),
            **{name: rng.normal(size=row_count) for name in NOISE_COLUMNS},
            "level": level,
            "gap: x]": np.where(is_missing, np.nan, rng.normal(size=row_count)),
            "unbounded": rng.choice([np.inf, -np.inf, 1e300, 0.0], row_count),
            "constant": 1.0,
            "absent": np.nan,
        }
    )


@pytest.fixture(scope="module")
def frame(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table))


def test_resolves_presets_by_index():
    assert [resolve_settings(index).learning_rate for index in range(3)] == [
        0.01,
        0.015,
        0.02,
    ]
    assert all(2**preset.depth <= preset.max_leaves for preset in PRESETS)
    with pytest.raises(ValueError, match="numbered 0 to 2"):
        resolve_settings(3)
