import duckdb
import pytest
from pyspark.sql.functions import expr, lit

from riskloom.llm import queries
from riskloom.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitter_groups,
)
from tests.llm import corpus


def test_query_matches_sql_without_python_udfs(spark, corpus_folder, capsys):
    groups_df = queries.exact_duplicate_groups(spark, corpus_folder)
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_folder}/documents.parquet").create_view(
        "documents"
    )
    assert sorted(map(tuple, groups_df.collect())) == sorted(
        connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    )
    groups_df.explain()
    assert not any(
        node in capsys.readouterr().out for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    ("operator", "rows"), [(exact_duplicates, 10), (drop_exact_duplicates, 2)]
)
def test_digests_are_never_collected_or_sent_to_python_workers(
    spark, monkeypatch, stored_plans, operator, rows
):
    documents = corpus.documents(spark, ["a"] * 9 + ["b"])
    for method in ("collect", "toArrow", "toPandas", "toLocalIterator", "rdd"):
        monkeypatch.setattr(type(documents), method, None)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    assert operator(documents, counters=2).count() == rows
    assert not any(
        node in plan for plan in stored_plans for node in ("Python", "Arrow", "Pandas")
    )


def test_finds_heavy_hitters_with_exact_counts_and_keep_ids(spark):
    digest = expr(
        "CASE WHEN id % 3 = 1 THEN 'third' WHEN id % 10 = 2 THEN 'tenth' ELSE string(id) END"
    )
    digests_df = (
        spark.range(30_000)
        .select("id", lit(5), digest)
        .toDF("doc_id", "n_chars", "text_sha256")
    )
    assert sorted(map(tuple, find_heavy_hitter_groups(digests_df, 20).collect())) == [
        ("tenth", 2, 5, 2000),
        ("third", 1, 5, 10_000),
    ]


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_deduplicates_heavy_hitters_and_small_groups_consistently(spark, counters):
    texts = ["a b"] * 30 + [
        "a  b",
        "\ta b",
        "a\xa0b",
        "c",
        "c",
        None,
        "",
        " ",
        "long " * 200_000,
        "long" * 200_000,
    ]
    documents = corpus.documents(spark, texts)
    rows = corpus.collect_by_id(exact_duplicates(documents, counters))
    assert [rows[doc_id].keep_id for doc_id in range(29, 40)] == [
        30,
        30,
        30,
        32,
        33,
        33,
        37,
        37,
        37,
        38,
        38,
    ]
    assert rows[0].group_size == 32
    deduplicated_df = drop_exact_duplicates(documents, counters)
    assert deduplicated_df.columns == documents.columns
    assert (
        set(corpus.collect_by_id(deduplicated_df))
        == {doc_id for doc_id in rows if rows[doc_id].kept}
        == {30, 32, 33, 37, 38}
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    documents = corpus.documents(spark, ["a", "a", "a", "b"], doc_id=[7, 7, None, None])
    actual = [
        (row.doc_id, row.keep_id, row.group_size, row.kept)
        for row in exact_duplicates(documents).collect()
    ]
    assert sorted(actual, key=str) == [
        (7, 7, 3, True),
        (7, 7, 3, True),
        (None, 7, 3, False),
        (None, None, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(documents).select("text", "doc_id")
    assert sorted(deduplicated_df.collect()) == [("a", 7), ("b", None)]
