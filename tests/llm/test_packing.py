"""Tests for sequence packing, verified by reconstructing the original documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import create_df, collect_sorted_rows
from wordtide.llm import queries
from wordtide.llm.packing import (
    _Piece,
    _BestFitPacker,
    assemble_sequences,
    pack_documents,
)
from wordtide.llm.tokenizer import tokenizer_file


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    reference = Tokenizer.from_file(path)
    return lambda text: np.array(
        [*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        pieces.select("sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_each_token_once_and_merges_partial_sequences(spark, path, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(i % 60, i) for i in range(400))]
    pieces = pack_documents(
        create_documents(spark, texts).repartition(35),
        path,
        end_id=1,
        capacity=64,
        open_windows=4,
    )
    rebuilt = defaultdict(bytes)
    for doc_id, start, length, doc_tokens, token_ids, *_ in collect_sorted_rows(pieces):
        assert (4 * start, 4 * length, doc_tokens) == (
            len(rebuilt[doc_id]),
            len(token_ids),
            len(ids_of(texts[doc_id])),
        )
        rebuilt[doc_id] += token_ids
    assert rebuilt == {
        doc_id: ids_of(text).tobytes() for doc_id, text in enumerate(texts)
    }

    lengths = sequence_lengths(pieces)
    assert max(lengths) == 64 and np.mean(lengths) > 0.95 * 64


def test_executor_loss_does_not_drop_or_duplicate_pieces(spark, path, losing_executor):
    docs = create_documents(
        spark, [generate_text(i % 40, i) for i in range(200)]
    ).repartition(3)
    pieces = pack_documents(docs, path, end_id=1, capacity=64, open_windows=4)
    assert collect_sorted_rows(losing_executor(pieces)) == collect_sorted_rows(pieces)


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = _BestFitPacker(capacity=10, most_open=2)
    emitted = packer.fill(
        _Piece(0, 0, length, length, b"") for length in (6, 7, 2, 10, 5, 4)
    )
    assert [[piece.length for piece in window] for window in emitted] == [
        [10],
        [7, 2],
        [6, 4],
    ]
    assert [[piece.length for piece in window] for window in packer.leftovers()] == [
        [5]
    ]


def test_packs_all_rows_with_duplicate_or_null_ids(spark, tmp_path, ids_of):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, None),
        (2, "a " * 2047),
        (3, "a " * 5000),
    ]
    pieces = queries.packed_pieces(
        spark,
        write_tables(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 2048)
    ]
    assert Counter(row[:5] for row in collect_sorted_rows(pieces)) == Counter(expected)
    assert len(sequence_lengths(pieces)) == 4


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    parts = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [8, 9])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in parts
    ]
    pieces = create_df(
        spark,
        "sequence_id bigint, offset bigint, length bigint, token_ids binary",
        rows,
    )
    actual = [
        (*row[:2], np.frombuffer(row[2], "<u4").tolist())
        for row in collect_sorted_rows(assemble_sequences(pieces, 5, 300))
    ]
    assert actual == [(0, 3, [5, 6, 7, 300, 300]), (1, 2, [8, 9])]


def test_handles_empty_input_and_conflicting_columns(spark, path):
    assert (
        collect_sorted_rows(pack_documents(create_documents(spark, []), path, end_id=1))
        == []
    )
    docs = with_conflicting_columns(
        create_documents(spark, ["a"]), "offset", "sequence_id", "merge"
    )
    assert collect_sorted_rows(
        pack_documents(docs, path, end_id=1).select("length", "offset")
    ) == [(2, 0)]
