"""Near-duplicate detection by SimHash, with candidates pruned by the pigeonring principle (Qin and Xiao, 2018).

Two fingerprints match if their Hamming distance is at most d. Their bits are split into a ring of d + 1 segments, each
with a budget of d / (d + 1) differing bits. Every matching pair has a starting segment from which each chain of
consecutive segments stays within budget: no differing bits in the first segment, at most one in the first two, at most
two in the first three, and so on.

The first two segments of the chain form the bucket key. Within a bucket, pairs are filtered on the longer chains before
the full Hamming distance is computed. Tasks emit spanning forests rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from riskloom.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from riskloom.llm.frames import (
    identity,
    select_one_row_per_identity,
    make_text_udf,
    ensure_parallelism,
    text,
)
from riskloom.llm.hashing import xxh64
from riskloom.llm.texts import TokenizedTexts
from riskloom.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 1024

_BITS = 64
# A chain's second segment may differ in one bit, so it is split into this many parts and each bucket key masks one out.
_PARTS = 4
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def fingerprint(texts: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of each text as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, with A-Z lowercased and
    duplicate shingles counted. A text with fewer than `shingle_words` words forms a single shingle. Null texts and
    texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(texts)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component) for each row.

    Texts without words all have fingerprint zero and are matched like any other. Duplicate rows get the same result.
    `component_id` is null only if every id in the component is null. Empty input returns no rows.
    """
    components_df = _assign_components(documents, shingle_words, max_distance)
    return components_df.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest id, with its columns unchanged."""
    return select_one_row_per_identity(
        documents,
        _assign_components(documents, shingle_words, max_distance).where(
            "identity = leader"
        ),
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within `max_distance`.

    The input must have distinct `fingerprint` values. Buckets larger than `tile_size` are split into slices, and each
    pair of slices is compared in its own tile, which keeps tasks small without missing any pair.
    """
    if not 1 <= max_distance < _BITS // _PARTS:
        raise ValueError(f"max_distance must be from 1 to {_BITS // _PARTS - 1}")
    segments = _segment_bit_positions(max_distance)
    bucket_keys = [
        struct(
            lit(start * _PARTS + part).alias("probe"),
            col("fingerprint").bitwiseAND(mask).alias("key"),
        )
        for start, (first, second) in enumerate(pairwise([*segments, segments[0]]))
        for part, mask in enumerate(
            _build_bitmask([*first, *second]) & ~_build_bitmask(bits)
            for bits in np.array_split(second, _PARTS)
        )
    ]
    keyed_df = fingerprints.select("fingerprint", inline(array(*bucket_keys)))
    slice_counts = keyed_df.groupBy("probe", "key").agg(
        ceil(count("*") / tile_size).cast("int").alias("slices")
    )
    sliced_df = keyed_df.join(
        checkpoint(slice_counts.where("slices > 1")), ["probe", "key"], "left"
    ).fillna(1, "slices")
    slice_id = pmod(F.hash("fingerprint"), "slices").alias("own")
    slice_pairs = sliced_df.select(
        "*", slice_id, explode(sequence(lit(0), col("slices") - 1)).alias("other")
    )
    tile_id = xxhash64("probe", "key", least("own", "other"), greatest("own", "other"))
    tiles_df = slice_pairs.select(
        tile_id.alias("tile"),
        expr(f"tinyint(probe div {_PARTS}) AS start"),
        "fingerprint",
    )
    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_df.mapInArrow(
        partial(_iter_tile_edges, max_distance=max_distance), EDGE_SCHEMA
    )


def find_pairs_within_budget(
    differences: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of the XORed fingerprint pairs whose chains from the given start all stay within budget."""
    masks = np.array(
        [_build_bitmask(bits) for bits in _segment_bit_positions(max_distance)]
    ).view(np.uint64)
    candidates = np.arange(len(differences))
    distances = np.zeros(len(differences), np.int64)
    for length in range(1, len(masks)):
        distances += np.bitwise_count(
            differences[candidates]
            & masks[(starts[candidates] + length - 1) % len(masks)]
        )
        within_budget = distances * len(masks) <= length * max_distance
        candidates = candidates[within_budget]
        distances = distances[within_budget]
    return candidates


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity` and `fingerprint`, with the identity of its component's representative as `leader`."""
    texts = ensure_parallelism(documents.select(identity(), text()))
    fingerprints = checkpoint(
        texts.select(
            "identity", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("identity.doc_id"), "identity")
    distinct_df = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(build_hamming_edges(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    # The joins below have skewed keys. Spark splits skewed partitions only if both sides come directly from a shuffle.
    members = checkpoint(
        distinct_df.join(roots, "fingerprint", "left").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )
    representatives = checkpoint(
        members.groupBy("root").agg(F.min("first")["identity"].alias("leader"))
    )
    return fingerprints.join(
        members.join(representatives, "root").select("fingerprint", "leader"),
        "fingerprint",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    positions = np.arange(shingle_counts.sum()) - np.repeat(
        np.cumsum(shingle_counts) - shingle_counts, shingle_counts
    )
    starts = positions + np.repeat(words.first[:-1], shingle_counts)
    hashes = xxh64(
        words.data,
        words.bounds[starts],
        words.bounds[starts + np.repeat(widths, shingle_counts)] - 1,
    )

    # Each byte of a 64-bit sum counts one bit position over a run of up to 255 hashes, so eight sums cover all 64 bits.
    run_starts = np.flatnonzero(positions % 255 == 0)
    sums = [
        np.add.reduceat(hashes >> np.uint64(bit) & _BYTE_LSB_MASK, run_starts)
        for bit in range(8)
    ]
    run_bit_counts = np.stack(
        [total.astype("<u8").view(np.uint8) for total in sums], axis=1
    ).reshape(-1, _BITS)
    bit_counts = np.zeros((len(texts), _BITS), np.int64)
    bit_counts[shingle_counts > 0] = np.add.reduceat(
        run_bit_counts, np.flatnonzero(positions[run_starts] == 0), dtype=np.int64
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _segment_bit_positions(max_distance: int) -> list[np.ndarray]:
    """Return the bit positions of each segment."""
    return np.array_split(np.arange(_BITS), max_distance + 1)


def _build_bitmask(bits) -> int:
    """Return a signed long with only the given bits set."""
    unsigned = sum(1 << int(bit) for bit in bits)
    return unsigned - (unsigned >> (_BITS - 1) << _BITS)


def _iter_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each tile. A batch's last tile is buffered because it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [batch[last_tile_start:]]
        yield _find_batch_edges(batch[:last_tile_start], max_distance)
    yield from (_find_batch_edges(batch, max_distance) for batch in pending)


def _find_batch_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find edges by comparing each row with those at offsets 1, 2, 3... in the same tile, vectorized across tiles."""
    tile_ids, starts, fingerprints = (column.to_numpy() for column in batch.columns)
    left = right = fingerprints[:0]
    rows = np.arange(len(tile_ids))
    for offset in range(1, len(tile_ids)):
        rows = rows[rows + offset < len(tile_ids)]
        rows = rows[tile_ids[rows] == tile_ids[rows + offset]]
        if not len(rows):
            break
        differences = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        candidates = find_pairs_within_budget(differences, starts[rows], max_distance)
        matched = rows[
            candidates[np.bitwise_count(differences[candidates]) <= max_distance]
        ]
        left, right = np.concatenate([left, fingerprints[matched]]), np.concatenate(
            [right, fingerprints[matched + offset]]
        )
        if len(left) > 8 * len(tile_ids):
            left, right = (
                column.to_numpy() for column in contract_to_stars(left, right).columns
            )
    return contract_to_stars(left, right)
