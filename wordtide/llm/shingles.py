"""Hashed word shingle sets, and a lossless prefilter for sets that cannot be similar to any other."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit

from wordtide import settings
from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    pack_binary,
    python_strings,
    sorted_distinct,
    split_words,
    is_run_start,
    unpack_binary,
)
from wordtide.llm.blocks import (
    MEGABYTE,
    apply_text_udf,
    to_struct_array,
    text_blocks,
    sort_texts_by_hash,
)

# Small enough that a 16-bit index can address every text in a block that contains words.
_BLOCK_BYTES = 4 * MEGABYTE
_SHARED_POSITIONS_SCHEMA = "block binary, owners binary, places binary"

# Sentinel fingerprint for a shingle that is already known to be shared.
_SHARED = 0


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share to reach the similarity threshold."""
    return call_function(
        "div",
        size * threshold.numerator + threshold.denominator - 1,
        lit(threshold.denominator),
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct shingles of a text as 64-bit hashes."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        offsets = pa.array(
            lengths_to_offsets([len(shingles) for shingles in sets]), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    return apply_text_udf(text, compute_shingles, "array<bigint>", _BLOCK_BYTES)


def set_summary(text: Column | str, width: int) -> Column:
    """Return the ``size`` of a text's shingle set and the ``high`` and ``low`` halves of the set's 128-bit hash."""

    def compute_summary(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        high, low = _digests(sets)
        return to_struct_array(
            size=[len(shingles) for shingles in sets], high=high, low=low
        )

    return apply_text_udf(
        text, compute_summary, "size bigint, high bigint, low bigint", _BLOCK_BYTES
    )


def estimate_shared_shingles(
    texts: DataFrame, width: int, num_shingles: int
) -> DataFrame:
    """Return an upper bound on each set's number of shingles ``shared`` with other sets, keyed by ``high``.

    This is the only step that shuffles every shingle (about ``num_shingles``), so each is packed into six
    bytes: a fingerprint within a bounded-size bucket, and the position of its set in its block. Each bucket
    returns the positions for its shared shingles. Hash collisions can only cause false positives.
    """
    num_buckets = settings.tasks_for(texts.sparkSession, num_shingles)

    def emit_postings(batches):
        for block_index, (block, _) in enumerate(text_blocks(batches, _BLOCK_BYTES)):
            sets = {
                shingles.tobytes(): shingles
                for shingles in _shingle_sets(block, width)
                if len(shingles)
            }
            if sets:
                yield _build_postings(
                    list(sets.values()),
                    num_buckets,
                    TaskContext.get().partitionId() << 32 | block_index,
                )

    postings = sort_texts_by_hash(texts, "text").mapInArrow(
        emit_postings, f"bucket int, fingerprints binary, {_SHARED_POSITIONS_SCHEMA}"
    )
    shared_positions = (
        postings.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_positions, _SHARED_POSITIONS_SCHEMA)
    )
    counts = shared_positions.groupBy("block").applyInArrow(
        _count_shared_positions, "high bigint, shared bigint"
    )
    return counts.groupBy("high").agg(F.max("shared").alias("shared"))


def _build_postings(
    sets: list[np.ndarray], num_buckets: int, seed: int
) -> pa.RecordBatch:
    """Pack a block's shingles into one row per bucket. The first row's ``owners`` maps positions to set hashes.

    A shingle is shared once two sets contain it. Further occurrences are marked as shared and bucketed
    by set hash instead, so a shingle that appears in most texts does not cause skew.
    """
    hashes = np.concatenate(sets)
    set_hashes = _digests(sets)[0]
    positions = np.repeat(
        np.arange(len(sets), dtype=np.uint16), [len(shingles) for shingles in sets]
    )
    bucket = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    fingerprints = hashes.astype(np.uint32)
    hash_order = np.argsort(hashes)
    hashes = hashes[hash_order]
    known_shared = hash_order[2:][hashes[2:] == hashes[:-2]]
    fingerprints[known_shared], bucket[known_shared] = (
        _SHARED,
        (set_hashes % num_buckets)[positions[known_shared]],
    )

    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(bucket[order]))
    offsets = np.append(bucket_starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket[order[bucket_starts]].astype(np.int32),
            "fingerprints": pack_binary(fingerprints[order], offsets),
            "block": pa.repeat(
                xxhash.xxh3_128_digest(set_hashes.tobytes(), seed), len(bucket_starts)
            ),
            "owners": [set_hashes.tobytes()] + [b""] * (len(bucket_starts) - 1),
            "places": pack_binary(positions[order], offsets),
        }
    )


def _filter_shared_positions(postings: pa.Table) -> pa.Table:
    """Return one bucket's rows, keeping only positions whose fingerprint is duplicated or marked as shared."""
    keys = unpack_binary(postings["fingerprints"], np.uint32).astype(np.uint64) << 32
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    fingerprints = (keys >> 32).astype(np.uint32)
    is_first = is_run_start(fingerprints)
    shared_indices = np.sort(
        keys[~(is_first & np.roll(is_first, -1)) | (fingerprints == _SHARED)].astype(
            np.uint32
        )
    )
    offsets = np.searchsorted(
        shared_indices,
        lengths_to_offsets(pc.binary_length(postings["places"]).to_numpy() // 2),
    )
    positions = pack_binary(
        unpack_binary(postings["places"], np.uint16)[shared_indices], offsets
    )
    return postings.select(["block", "owners"]).append_column("places", positions)


def _count_shared_positions(shared_positions: pa.Table) -> pa.Table:
    set_hashes = unpack_binary(shared_positions["owners"], np.int64)
    shared_counts = np.bincount(
        unpack_binary(shared_positions["places"], np.uint16), minlength=len(set_hashes)
    )
    return pa.table({"high": set_hashes, "shared": shared_counts}).filter(
        shared_counts > 0
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    dict_encoded = words.values.dictionary_encode()
    word_bytes = map(str.encode, python_strings(dict_encoded.dictionary))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        dict_encoded.indices.to_numpy()
    ]
    return [
        _hash_shingles(word_hashes, width)
        for word_hashes in np.split(hashes, words.offsets.to_numpy()[1:-1])
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted distinct hashes of all ``width``-word shingles. A shorter non-empty input is one shingle."""
    width = max(1, min(width, len(word_hashes)))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + len(hashes)]
    return sorted_distinct(hashes)


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T
    )
