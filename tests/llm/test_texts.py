from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.parcels import MESSAGE_SCHEMA, Exchange
from riskloom.llm.texts import TokenizedTexts, hash_strings, get_chunk_slices
from tests.llm import corpus


def test_hash_strings_matches_xxhash_across_lengths():
    strings = [np.random.default_rng(length).bytes(length) for length in range(100)]
    assert hash_strings(pa.array(strings)).tolist() == [
        xxhash.xxh64_intdigest(string, 42) for string in strings
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZé😀\x00\x1c\xa0 \t\n\x0b\x0c\r")))
def test_tokenizer_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], lower=True
    )
    expected = [corpus.words(corpus.ascii_lower(text)) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.data.tobytes().decode() == "".join(
        f"{word} " for text in expected for word in text
    )


def test_chunks_cover_all_texts_with_bounded_size():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fghij", "k"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in get_chunk_slices(texts, 5)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 5 for chunk in chunks)


@pytest.mark.parametrize("fan_out", [3, 512])
def test_exchange_routes_records_to_shards_within_fan_out_limit(spark, fan_out):
    exchange = Exchange(23, fan_out)

    def send(batches):
        for batch in batches:
            messages = exchange.pack(pa.table(batch), batch["id"].to_numpy() % 23)
            assert len(messages) <= fan_out
            yield messages

    def add_shard_column(inbox):
        for table in inbox.read():
            yield from table.append_column(
                "shard", [[inbox.shard] * len(table)]
            ).to_batches()

    received_df = exchange.receive(
        spark.range(500).mapInArrow(send, MESSAGE_SCHEMA),
        add_shard_column,
        "id long, shard long",
    )
    assert Counter(map(tuple, received_df.collect())) == Counter(
        (record_id, record_id % 23) for record_id in range(500)
    )
