"""Pack tokenized documents into training sequences with online, bounded-space bin packing."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from wordtide.functions.hashes import hash_bucket
from wordtide.functions.numbers import total
from wordtide.llm.blocks import text_blocks, sanitize_text
from wordtide.llm.tokenizer import BLOCK_BYTES, broadcast_encoder
from wordtide.sources.scratch import materialize_with_metrics

_ID_BYTES = 4
_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "token_ids",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = ", ".join(
    f"`{name}` {'binary' if name == 'token_ids' else 'bigint'}"
    for name in _PIECE_COLUMNS
)
_PIECES_PER_BATCH = 1024

# A sequence id is a partition or merge group id followed by a counter of this many bits.
# The upper half of the counter's range is reserved for merge groups.
_COUNTER_BITS = 33
_SEQUENCES_PER_MERGE = 256


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


class _BestFitPacker:
    """Best-fit bin packer that keeps its open windows (bins) sorted by remaining capacity, then creation order."""

    def __init__(self, capacity: int, most_open: float):
        self._capacity = capacity
        self._most_open = most_open
        self._ages = count()
        self._open: list[tuple[int, int, list[_Piece]]] = []

    def fill(self, pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        """Add each piece to the best-fitting window, yielding windows as they fill up or are evicted."""
        for piece in pieces:
            best_index = bisect_left(self._open, (piece.length,))
            if best_index < len(self._open):
                remaining, window_id, window = self._open.pop(best_index)
            else:
                if len(self._open) >= self._most_open and piece.length < self._capacity:
                    yield self._open.pop(0)[2]
                remaining = self._capacity
                window_id = next(self._ages)
                window = []
            window.append(piece)
            if piece.length == remaining:
                yield window
            else:
                insort(self._open, (remaining - piece.length, window_id, window))

    def leftovers(self) -> list[list[_Piece]]:
        """Return the windows that are still open."""
        return [window for *_, window in self._open]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 256,
    doc_id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, assigning each token to exactly one sequence.

    Each document is tokenized, terminated with ``end_id``, and split only if it exceeds ``capacity``.
    Each task keeps up to ``open_windows`` sequences open, adds each piece to the best-fitting one, and
    evicts the fullest when the piece fits in none. The leftovers of all tasks are then hashed into groups
    of about 256 sequences and repacked with best-fit decreasing. Only the leftovers are shuffled.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian uint32), ``sequence_id`` and its ``offset`` in that sequence.
    Which pieces share a sequence depends on the input partitioning.

    A null or empty text is encoded as just ``end_id``. Rows with duplicate or null ids are all packed.
    Ties between equally full windows go to the oldest. Empty input produces no pieces, and other columns
    are ignored.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches):
        for texts, rows in text_blocks(batches, BLOCK_BYTES):
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), get_encoder().ids(texts)
            ):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    chunk = ids[start : start + capacity]
                    yield _Piece(doc_id, start, len(chunk), len(ids), chunk.tobytes())

    def pack_partition(batches):
        packer = _BestFitPacker(capacity, open_windows)
        first_id = TaskContext.get().partitionId() << _COUNTER_BITS
        yield from _to_record_batches(
            _iter_piece_rows(packer.fill(tokenize_and_split(batches)), first_id)
        )
        yield from _to_record_batches(
            (*piece, first_id, None)
            for window in packer.leftovers()
            for piece in window
        )

    def repack_leftovers(key, group):
        group = group.sort_by(
            [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("token_ids", "ascending"),
            ]
        )
        pieces = map(_Piece, *(group[name].to_pylist() for name in _Piece._fields))
        packer = _BestFitPacker(capacity, math.inf)
        windows = [*packer.fill(pieces), *packer.leftovers()]
        first_id = (key[0].as_py() << _COUNTER_BITS) + (1 << (_COUNTER_BITS - 1))
        return pa.Table.from_batches(
            _to_record_batches(_iter_piece_rows(windows, first_id))
        )

    texts = docs.select(
        col(doc_id_col).cast("bigint").alias("doc_id"), sanitize_text(text)
    )
    is_leftover = col("offset").isNull()
    pieces, metrics = materialize_with_metrics(
        texts.mapInArrow(pack_partition, _PIECE_SCHEMA),
        tokens=total("length", where=is_leftover),
    )
    num_groups = 1 + metrics["tokens"] // (capacity * _SEQUENCES_PER_MERGE)
    leftovers = pieces.filter(is_leftover).withColumn(
        "merge", hash_bucket("sequence_id", "doc_id", slots=num_groups)
    )
    return pieces.filter(~is_leftover).unionByName(
        leftovers.groupBy("merge").applyInArrow(repack_leftovers, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens`` and ``token_ids`` for a data loader.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("parts"),
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length))
    return sequences.select(
        "sequence_id", "n_tokens", concat(token_ids, padding).alias("token_ids")
    )


def _iter_piece_rows(windows: Iterable[list[_Piece]], first_id: int) -> Iterator[tuple]:
    """Yield one row per piece of the closed windows, with its sequence id and offset."""
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for piece in window:
            yield (*piece, sequence_id, offset)
            offset += piece.length


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: pa.binary() if name == "token_ids" else pa.int64()
            for name in _PIECE_COLUMNS
        }
    )
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)
