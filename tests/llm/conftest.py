import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def corpus_folder(sample_folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The sample documents and labels, plus edge-case documents and a chain of near-duplicates."""
    extra_texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.prose(0, length) for length in range(300, 340)),
    ]
    extra_docs = corpus.table(
        extra_texts,
        doc_id=range(-len(extra_texts), 0),
        lang=[None] * len(extra_texts),
        source=[None] * len(extra_texts),
    )
    sample_docs = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=extra_docs.column_names
    ).cast(corpus.SCHEMA)
    labels = pq.read_table(f"{sample_folder}/labels.parquet")
    return corpus.write(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.concat_tables([sample_docs, extra_docs]),
        labels=labels,
    )


@pytest.fixture(scope="session")
def texts(corpus_folder: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in corpus.read(corpus_folder)}
