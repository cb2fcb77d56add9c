from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.hashing import distinct
from riskloom.llm.parcels import Exchange
from riskloom.llm.texts import CodedTexts, TokenizedTexts
from riskloom.llm.waves import ScratchTables, split_hash_ranges
from riskloom.runtime import get_shared_folder
from tests.llm import corpus


@pytest.mark.parametrize(
    "texts",
    [[*corpus.EDGE_CASE_TEXTS, "  a b  ", "a", "b\x1cc\x85"], [None], ["", " "], ["x"]],
)
def test_coded_texts_round_trip_and_match_token_hashes(texts):
    texts = pa.array(texts, pa.string())
    encoded = CodedTexts.of(texts)
    tokenized = TokenizedTexts(texts)
    assert encoded.decoded() == texts
    assert encoded.counts.tolist() == tokenized.counts.tolist()
    assert encoded.hashes().tolist() == tokenized.hashes().tolist()


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
def test_distinct_separates_hashes_differing_only_in_low_bits(size):
    high_bits, low_bits = np.random.default_rng(0).integers(0, 16, (2, size), np.uint64)
    hashes = high_bits << np.uint64(60) | low_bits
    for actual, expected in zip(
        distinct(hashes), np.unique(hashes, return_index=True, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("waves", [1, 2, 3, 7])
def test_hash_ranges_cover_hash_space_and_align_with_shards(waves):
    ranges = split_hash_ranges(waves)
    assert [0, *(hash_range.stop for hash_range in ranges)] == [
        *(hash_range.start for hash_range in ranges),
        1 << 64,
    ]
    bounds = np.array(
        [[hash_range[0], hash_range[-1]] for hash_range in ranges], np.uint64
    )
    assert Exchange(5 * waves).shard_of(bounds).tolist() == [
        [5 * wave, 5 * wave + 4] for wave in range(waves)
    ]


def test_scratch_tables_delete_only_their_own_files(spark):
    shared_folder = Path(get_shared_folder(spark))
    existing_paths = set(shared_folder.iterdir())
    with closing(ScratchTables(spark)) as tables:
        tables.append("numbers", spark.range(10), by="id")
        tables.release("numbers", [0, 1])
        assert sorted(
            row.id for row in tables.read("numbers", "id long", range(4)).collect()
        ) == [2, 3]
    assert set(shared_folder.iterdir()) == existing_paths
