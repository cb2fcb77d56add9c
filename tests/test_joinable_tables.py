"""Tests for shuffle-free joins between bucketed feature tables."""

import pytest

from riskloom.operators.packed import PackedTable
from riskloom.sources.stored import BucketedTable, StoredTable


def block(spark, step):
    return (
        spark.range(0, 60, step)
        .selectExpr("id", f"array(id / {step}) AS features")
        .withMetadata("id", {"a": "b"})
    )


@pytest.mark.parametrize(("buckets", "shuffles"), [(3, 0), (2, 1), (1, 1)])
def test_join_avoids_shuffle_when_bucket_counts_match(
    spark, tmp_path, capsys, buckets, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def create_bucketed_table(step, num_buckets):
        BucketedTable(
            session, f"{tmp_path}/lender's {step}", "id", num_buckets
        ).replace(block(session, step))
        return PackedTable(
            BucketedTable(session, f"{tmp_path}/lender's {step}", "id", 3).read(),
            [f"by_{step}"],
        )

    joined_df = (
        create_bucketed_table(1, 3)
        .attach("id", [create_bucketed_table(2, buckets)], tasks=3)
        .frame
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert sorted(joined_df.collect()) == [
        (i, [i, None if i % 2 else i / 2]) for i in range(60)
    ]
    assert joined_df.schema["id"].metadata == {"a": "b"}
    assert not session.catalog.listTables(pattern="riskloom_*")


def test_bucketed_table_reads_unbucketed_data(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(block(spark, 1))
    assert BucketedTable(spark, tmp_path, "id", 3).read().count() == 60
