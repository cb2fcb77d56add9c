from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from riskloom.llm import queries
from tests.llm import corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [corpus.prose(seed, 200) for seed in range(59)] + [
        corpus.prose(59, 20_000)
    ]
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1],
        clean_texts[59] + " lo",
        "spam " * 50,
        *corpus.EDGE_CASE_TEXTS,
    ]
    ids = [*range(58), None, 59, 0, *range(61, len(texts))]
    sources = [["a", "b", None][i % 3] for i in range(len(texts))]
    docs = input_docs = corpus.documents(
        spark, texts, doc_id=ids, source=sources, lang=[None] * len(texts)
    )
    id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert id_counts[:3] == [
        Counter(ids[:63]),
        Counter([*ids[:60], 62]),
        Counter(ids[:60]),
    ]
    assert (
        set(id_counts[3]) <= set(id_counts[2]) and 1 < max(id_counts[3].values()) <= 3
    )
    assert id_counts[4] == id_counts[3] and all(
        row.round_trip for row in docs.collect()
    )


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    calls = []

    def flaky_stage(spark, docs, folder):
        calls.append(docs.first().text)
        if len(calls) == 2:
            raise InterruptedError
        return docs.selectExpr("text || '+' AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    input_folder = corpus.write(tmp_path, documents=corpus.table(["a"]))
    output_folder = str(tmp_path / "out")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, input_folder, output_folder)
    assert corpus_pipeline.run(spark, input_folder, output_folder).collect() == [
        ("a++",)
    ]
    corpus.write(tmp_path, documents=corpus.table(["new"]))
    assert corpus_pipeline.run(spark, input_folder, output_folder).collect() == [
        ("new++",)
    ]
    assert calls == ["a", "a+", "a+", "new", "new+"]


def test_stage_output_is_written_as_plain_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, docs, folder: docs.select("text"))],
    )
    corpus_pipeline.run(
        spark,
        corpus.write(tmp_path, documents=corpus.table(["a"])),
        str(tmp_path / "out"),
    )
    [output_path] = (tmp_path / "out/only").iterdir()
    assert spark.read.parquet(str(output_path)).collect() == [("a",)]


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.source_mix,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.quality_scores,
        queries.piece_ids,
        queries.exact_duplicate_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    pages = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ).empty_table()
    labels = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()
    assert (
        query(
            spark,
            corpus.write(
                tmp_path, documents=corpus.table([]), pages=pages, labels=labels
            ),
        ).collect()
        == []
    )
