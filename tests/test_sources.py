"""Tests for the source catalog, CSV I/O, stored tables and the shared checkpoint folder."""

import math
import os
import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from riskloom import runtime
from riskloom.runtime import create_small_dataframe
from riskloom.sources import stored
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.files import Location
from riskloom.sources.stored import StoredTable
from tests import tables
from tests.comparison import rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_csv_round_trip(spark, tmp_path):
    texts = [
        "XNA",
        " padded ",
        'say "x", twice',
        "back\\slash",
        "#hash",
        "two\nlines",
        "é😀",
        " ",
        None,
    ]
    values = [(2**63 - 1 - i, 0.1 + 0.2 * i, text) for i, text in enumerate(texts)]
    df = create_small_dataframe(spark, values, "id bigint, x double, text string")
    write_csv(df, f"{tmp_path}/t.csv")
    assert rows(
        read_csv(spark, f"{tmp_path}/t.csv", df.schema, multiline=True)
    ) == sorted(values)
    assert rows(read_csv(spark, f"{tmp_path}/t.csv", df.schema)) == sorted(values)


def test_read_csv_handles_null_tokens_extra_columns_and_integer_casts(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'MORE,X,ID,NOTE\n1.5,NA,1.0,XNA\nN/A,"",2,None\n3,7,3,4\n'
    )
    df = read_csv(spark, f"{tmp_path}/t.csv", StructType.fromDDL("id int, x double"))
    assert df.dtypes == [
        ("id", "int"),
        ("x", "double"),
        ("more", "double"),
        ("note", "string"),
    ]
    assert rows(df) == [(1, None, 1.5, "XNA"), (2, None, None, None), (3, 7, 3, "4")]


def test_csv_row_numbers_follow_file_order_across_splits(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    for part in range(2):
        lines = "".join(f"{part * 2000 + line}\n" for line in range(1, 2001))
        (tmp_path / "t.csv" / f"part-{part}.csv").write_text(f"ID\n{lines}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    df = read_csv(
        session, f"{tmp_path}/t.csv", StructType.fromDDL("row_no bigint, id int")
    )
    assert rows(df) == [(row_no, row_no) for row_no in range(1, 4001)]


def test_read_csv_raises_on_missing_columns_and_malformed_numbers(spark, tmp_path):
    (tmp_path / "t.csv").write_text("ID,X\n1,12 500\n")
    with pytest.raises(ValueError, match="lacks the columns y"):
        read_csv(spark, f"{tmp_path}/t.csv", StructType.fromDDL("id int, y double"))
    with pytest.raises(SPARK_EXCEPTIONS, match="Unreadable number in column x: 12 500"):
        read_csv(
            spark, f"{tmp_path}/t.csv", StructType.fromDDL("id int, x double")
        ).collect()


def test_only_outcome_tables_are_optional(spark, tmp_path):
    (tmp_path / "P0S_TARGET.csv").write_text("SK_ID_PREV,POS_TARGET\n7,1\n")
    (tmp_path / "inst_outcomes.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    spark.range(1).write.parquet(f"{tmp_path}/prior_apps.parquet")
    catalog = SourceCatalog(spark, tmp_path)
    assert rows(catalog.read("pos_outcomes")) == [(7, 1)]
    assert catalog.read("cc_outcomes").dtypes == [
        ("sk_id_prev", "bigint"),
        ("sk_dpd_diff", "double"),
    ]
    assert catalog.read("cc_outcomes").count() == 0
    with pytest.raises(SPARK_EXCEPTIONS):
        catalog.read("inst_outcomes")
    with pytest.raises(FileNotFoundError, match="train_main"):
        catalog.read("train_main")
    with pytest.raises(ValueError, match="lacks the columns sk_id_prev, sk_id_curr"):
        catalog.read("prior_apps")


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3), "first")
    with pytest.raises(SPARK_EXCEPTIONS):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id"),
            "second",
        )
    assert table.is_current("first") and table.read().count() == 3
    assert table.reuse_or_build("second", lambda: spark.range(5)).count() == 5
    assert table.reuse_or_build("second", pytest.fail).count() == 5
    assert Path(table.superseded()[0]).name.startswith("00000001-")


def test_upserts_are_idempotent_after_compaction_and_cleanup(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["id"])
    expected = {}
    for batch_id in range(20):
        expected[batch_id % 7] = batch_id
        table.upsert(
            create_small_dataframe(
                spark, [(batch_id, batch_id % 7)], "batch int, id int"
            ),
            f"batch-{batch_id}",
        )
    assert len(table.superseded()) > 12
    for folder in table.superseded():
        shutil.rmtree(folder)
    table = StoredTable(spark, tmp_path, key=["id"])
    for batch_id in range(20):
        table.upsert(
            create_small_dataframe(spark, [(-1, batch_id % 7)], "batch int, id int"),
            f"batch-{batch_id}",
        )
    assert rows(table.read(), "id") == [
        (batch_id, key) for key, batch_id in expected.items()
    ]


def test_listing_and_read_costs_stay_bounded_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "glob", pytest.fail)
    table = StoredTable(spark, tmp_path)
    folder_counts = []
    for batch_id in range(100):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert max(folder_counts[20:]) <= max(folder_counts[:20]) == stored.MAX_PARTS
    assert rows(table.read()) == list(zip(range(100)))


def test_read_prunes_buckets_and_compaction_skips_large_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_BUCKET_BYTES", 20_000)
    table = StoredTable(spark, tmp_path, key=["id"])
    base_files = set(
        table.replace(
            spark.range(20_000).selectExpr("id", "xxhash64(id) AS x")
        ).inputFiles()
    )
    for batch_id in range(10):
        table.upsert(create_small_dataframe(spark, [(7, batch_id)], "id long, x long"))
    pruned_df = table.read(near=spark.range(7, 8))
    assert rows(pruned_df.where("id = 7")) == [(7, 9)]
    assert len(base_files & set(pruned_df.inputFiles())) == 1 and len(base_files) >= 8
    assert (
        base_files <= set(table.read().inputFiles()) and table.read().count() == 20_000
    )


def test_same_size_file_edit_changes_source_version(spark, tmp_path):
    part_file = tmp_path / "cc_outcomes.csv" / "part.csv"
    part_file.parent.mkdir()
    part_file.write_text("SK_ID_PREV,SK_DPD_DIFF\n7,1\n")
    catalog = SourceCatalog(spark, tmp_path)
    initial_version = catalog.refresh("cc_outcomes")
    assert catalog.refresh("cc_outcomes") == initial_version
    part_file.write_text("SK_ID_PREV,SK_DPD_DIFF\n7,2\n")
    os.utime(part_file, (0, part_file.stat().st_mtime + 2))
    assert catalog.refresh("cc_outcomes") != initial_version


def test_parquet_nan_is_read_as_null(spark, tmp_path):
    outcomes = pa.table(
        {
            "sk_id_prev": [1, 2],
            "sk_dpd_diff": [math.nan, 1.5],
            "more": pa.array([2, math.nan], "f4"),
        }
    )
    catalog = SourceCatalog(spark, tables.write({"cc_outcomes": outcomes}, tmp_path))
    assert rows(catalog.read("cc_outcomes")) == [(1, None, 2), (2, 1.5, None)]


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="A label may hold"):
        StoredTable(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_checkpoint_writes_to_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.SHARED_FOLDER_CONFIG_KEY, str(tmp_path))
    assert runtime.checkpoint(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def mock_session_without_shared_folder(master):
    return Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_session_requires_shared_folder_config(master):
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_CONFIG_KEY):
        runtime.get_shared_folder(mock_session_without_shared_folder(master))


def test_local_session_creates_default_shared_folder():
    session = mock_session_without_shared_folder("local[2]")
    folder = runtime.get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_write_csv_splits_large_partition_into_bounded_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.csv_files._FIELDS_PER_PART", 50)
    df = spark.range(0, 100, 1, 1).selectExpr(
        "id", "concat('two', char(10 + id % 2 * 3), 'lines') AS text"
    )
    write_csv(df, f"{tmp_path}/t.csv")
    assert len(list(tmp_path.glob("t.csv/part-*"))) == 4
    assert rows(read_csv(spark, f"{tmp_path}/t.csv", df.schema)) == rows(df)
