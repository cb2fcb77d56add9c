"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "É É\x0bé\x0c😀 a\xa0b c",
    "\x00 \x00",
    "a\na\n a\n \n \n",
]
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """row identity place key size count rate copies kept keep_id group_size text_sha256 fingerprint language
origin weight spans cut score statistics n_words base_failed ids secrets""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    tokens = []
    for _ in range(num_words):
        word = "".join(
            syllable_list[int(digit)] for digit in str(int(3000 ** rng.random()))
        )
        is_sentence_start = not tokens or tokens[-1].endswith(".")
        tokens.append(
            (word.title() if is_sentence_start else word)
            + rng.choices(["", ",", "."], [85, 6, 9])[0]
        )
    return " ".join(tokens)


def table(texts: list, **columns: list) -> pa.Table:
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    return pa.table(
        {name: list(values) for name, values in (defaults | columns).items()}, SCHEMA
    )


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and extra columns that expose name collisions."""
    return spark.createDataFrame(table(texts, **columns)).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    )


def write(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
