"""Tests that the payment window's partition count scales with input size, keeping task size bounded."""

import pytest

from riskloom import runtime
from riskloom.features import instalments


@pytest.mark.parametrize("owner", ["id DIV 3", "greatest(id, 2000)"])
def test_payment_changes_partition_count_follows_task_size_limit(
    spark, monkeypatch, owner
):
    value_exprs = "double(id % 7) AS days_instalment", "id / 2 AS amt_payment"
    payments_df = spark.range(3000).selectExpr(
        "id AS row_no", f"{owner} AS sk_id_curr", "id % 2 AS sk_id_prev", *value_exprs
    )
    expected = sorted(instalments.with_payment_changes(payments_df).collect())
    monkeypatch.setattr(runtime, "_MAX_TASK_BYTES", 24_000)
    result_df = instalments.with_payment_changes(payments_df)
    assert result_df.rdd.getNumPartitions() == 21
    assert sorted(result_df.collect()) == expected
