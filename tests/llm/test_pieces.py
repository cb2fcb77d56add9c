import random
import struct

from sentencepiece import SentencePieceProcessor

from riskloom.llm import queries
from riskloom.llm.pieces import PieceModel, decode, encode
from riskloom.runtime import create_small_dataframe
from tests.llm import corpus


def build_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a unigram model by manually serializing a synthetic vocabulary as a SentencePiece protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )
    return PieceModel(pieces + encode_field(3, encode_field(1, b"identity")))


def assert_matches_sentencepiece(spark, model, texts):
    reference = SentencePieceProcessor(model_proto=model.proto)
    encoded_df = encode(corpus.documents(spark, texts), model, check="intact")
    rows = corpus.collect_by_id(decode(encoded_df, model, output="decoded"))
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "")
        assert rows[doc_id].ids == ids
        assert (rows[doc_id].decoded, rows[doc_id].intact) == (
            reference.decode(ids),
            reference.decode(ids) == (text or ""),
        )


def test_query_matches_sentencepiece_ids_and_round_trips(spark, corpus_folder, texts):
    reference = SentencePieceProcessor(model_proto=PieceModel.load().proto)
    expected = {
        doc_id: (doc_id, ids, len(ids), True)
        for doc_id, text in texts.items()
        for ids in [reference.encode(text or "")]
    }
    assert corpus.collect_by_id(queries.piece_ids(spark, corpus_folder)) == expected


def test_bpe_merges_handle_whitespace_repeats_rare_characters_and_long_words(spark):
    rng = random.Random(0)
    alphabets = ["ab ", " \r\n;{", "the rsinga", "=-_*. ", "0159,", "é😀梦𓀀▁ "]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for alphabet in alphabets * 40
    ]
    texts += [
        *(" " * count + "x" for count in range(40)),
        "<s> <0x41> </s>",
        "ab" * 50_000,
        corpus.prose(0, 200_000),
    ]
    assert_matches_sentencepiece(
        spark, PieceModel.load(), texts + corpus.EDGE_CASE_TEXTS
    )


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "cab",
        "bca",
        "▁cb",
    ]
    model = build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    assert_matches_sentencepiece(
        spark, model, ["".join(rng.choices("aabbcc x", k=60)) for _ in range(100)]
    )


def test_decodes_edge_case_ids_and_encodes_duplicate_rows(spark):
    model = PieceModel.load()
    ids_df = create_small_dataframe(
        spark,
        zip([None, [], [1, None, 2], [3 + 0xFF], [10**6], [-1]]),
        "ids array<int>",
    )
    assert [row.text.strip() for row in decode(ids_df, model).collect()] == [
        "",
        "",
        "",
        "�",
        "⁇",
        "⁇",
    ]
    first, second = encode(
        corpus.documents(spark, ["a", "a"], doc_id=[None, None]), model
    ).collect()
    assert first == second
