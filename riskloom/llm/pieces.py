"""SentencePiece encoding and decoding that produces the same ids as the model itself.

Each task splits its texts into words at the model's space marker. It deduplicates and sorts the words, segments them
with a shared-prefix Viterbi search, and concatenates the ids of the words in each text. The SentencePiece library is
only used to read the model file and normalise texts.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from riskloom.llm.frames import ensure_parallelism, text
from riskloom.llm.lattice import SharedPrefixViterbi
from riskloom.llm.texts import (
    SPACE,
    from_utf8_buffers,
    get_chunk_slices,
    to_utf8_buffers,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_SPACE_MARKER = "▁"
# Larger chunks have a higher share of duplicate words, and longer shared prefixes among the distinct ones.
_CHUNK_BYTES = 20 << 20
_OUTPUT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model, unigram or BPE."""

    proto: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model file on the driver. Defaults to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        model = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )
        if len(model.proto) > MAX_MODEL_BYTES:
            raise ValueError("The model is too large to send to every executor")
        return model


def encode(
    documents: DataFrame,
    model: PieceModel,
    output: str = "ids",
    check: str | None = None,
) -> DataFrame:
    """Add an `output` column with the piece ids of each full text, without BOS or EOS tokens.

    `check` names an optional column that flags whether the ids round-trip to the original text. They do unless the
    model normalises the text or lacks byte fallback, or the text contains U+2581, which every model treats as a space.
    Existing columns with these names are replaced. Other columns and duplicate rows are preserved. A null or empty
    text yields no ids.
    """
    broadcast_proto = documents.sparkSession.sparkContext.broadcast(model.proto)

    @arrow_udf("struct<ids: array<int>, intact: boolean>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_proto.value)
        for texts in batches:
            for chunk in (
                texts[rows] for rows in get_chunk_slices(texts, _CHUNK_BYTES)
            ):
                for rows, ids in codec.encode(chunk):
                    round_trips = (
                        pc.equal(codec.decode(ids), chunk[rows])
                        if check
                        else pa.nulls(len(ids), pa.bool_())
                    )
                    yield pa.StructArray.from_arrays(
                        [ids, round_trips], ["ids", "intact"]
                    )

    result = encode_udf(text())
    return ensure_parallelism(documents).withColumns(
        {output: result["ids"], **({check: result["intact"]} if check else {})}
    )


def decode(
    encoded_df: DataFrame,
    model: PieceModel,
    ids: Column | str = "ids",
    output: str = "text",
) -> DataFrame:
    """Add or replace an `output` column with the text decoded from an array of piece ids.

    A null array decodes to the empty string. Null ids and control pieces are skipped, out-of-vocabulary ids decode to
    the model's unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_proto = encoded_df.sparkSession.sparkContext.broadcast(model.proto)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(broadcast_proto.value).decode, batches)

    return encoded_df.withColumn(output, decode_udf(ids))


class _Codec:
    """Per-task encoder and decoder for a model. The space marker is represented internally as a plain space."""

    def __init__(self, proto: bytes):
        self._processor = model = SentencePieceProcessor(model_proto=proto)
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        all_ids = list(range(model.get_piece_size()))
        getters = (
            model.id_to_piece,
            model.get_score,
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        for piece_id, piece, score, is_byte, *special_flags in zip(
            all_ids, *(getter(all_ids) for getter in getters)
        ):
            if is_byte:
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif any(special_flags):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                piece = piece.replace(_SPACE_MARKER, " ")
                self._ids[piece], scores[piece] = piece_id, score
                surfaces.append(piece.encode())
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError(
                "Models with pieces that reach across words are not supported"
            )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_mark = model.normalize("a").startswith(_SPACE_MARKER)
        # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._search = SharedPrefixViterbi(scores, self._ids_of, is_bpe)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode the texts, yielding a row slice and its piece ids for each output batch."""
        batch_slices = get_chunk_slices(texts, _OUTPUT_BATCH_SIZE)
        batch_offsets, words = zip(
            *(self._marked_words(texts[rows]) for rows in batch_slices)
        )
        word_counts = [len(batch) for batch in words]
        words = pc.dictionary_encode(pa.concat_arrays(words))
        sort_indices = pc.sort_indices(words.dictionary)
        distinct_words = words.dictionary.take(sort_indices)
        segmented = self._search.walk(
            word
            for rows in get_chunk_slices(distinct_words)
            for word in distinct_words[rows].to_numpy(False)
        )
        ids = pa.ListArray.from_arrays(*segmented).take(
            np.argsort(sort_indices.to_numpy())
        )
        for rows, text_offsets, indices in zip(
            batch_slices,
            batch_offsets,
            np.split(words.indices.to_numpy(), np.cumsum(word_counts)),
        ):
            ids_by_word = ids.take(indices)
            offsets = ids_by_word.offsets.to_numpy()[text_offsets]
            flat_ids = ids_by_word.values.to_numpy()
            # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
            unk_positions = np.flatnonzero(flat_ids == self._processor.unk_id())
            repeated_unks = np.setdiff1d(
                unk_positions[1:][np.diff(unk_positions) == 1], offsets
            )
            yield rows, pa.ListArray.from_arrays(
                offsets - np.searchsorted(repeated_unks, offsets),
                np.delete(flat_ids, repeated_unks),
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        data, offsets = to_utf8_buffers(
            self._surfaces.take(
                pc.if_else(in_vocab, flat_ids, self._processor.unk_id())
            )
        )
        ends = offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())].tolist()
        prefix = " " if self._adds_mark else ""
        texts = (
            str(data[start:end].data, "utf-8", "replace")
            for start, end in pairwise([0, *ends])
        )
        return pa.array([text.removeprefix(prefix) for text in texts], pa.string())

    def _marked_words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Normalise and split the texts. Return their offsets into the words, and the words with leading spaces."""
        normalized = [
            self._processor.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_utf8_buffers(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return np.searchsorted(word_offsets, offsets), from_utf8_buffers(
            data, word_offsets
        ).view(pa.string())

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self._byte_ids
            else [self._processor.unk_id()]
        )
