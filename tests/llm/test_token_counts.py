"""Tests for token counting against the reference tokenizer library run on unsplit texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_rows
from wordtide.llm import queries, tokenizer
from wordtide.llm.arrays import even_slices
from wordtide.llm.token_counts import count_tokens
from wordtide.llm.tokenizer import Encoder, tokenizer_file

FRAGMENTS = [
    *" \n\t\r.,。，'aZ7é中-_\u00a0\u0085\u0301\u2028\x1cΣİ😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def encoders(request):
    path = tokenizer_file(request.param)
    return Encoder(Path(path).read_bytes(), ".json"), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_splitting_preserves_token_ids(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.cuts_are_safe
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == expected
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


def test_splitting_is_safe_after_any_character(encoders):
    encoder, reference = encoders
    text = "".join(
        f"a{chr(codepoint)}. {chr(codepoint)} \n"
        for codepoint in range(0x10100)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert (
        encoder.ids(pa.array([text]))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    encoder, reference = encoders
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2000)
    for seed in range(4):
        text = generate_text(400, seed)
        assert (
            encoder.ids(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_batches_are_balanced_by_bytes_and_cover_each_item_once():
    sizes = np.array([1] * 50 + [500] + [10] * 30)
    slices = list(even_slices(sizes, 100))
    assert [item for batch in slices for item in range(len(sizes))[batch]] == list(
        range(len(sizes))
    )
    assert all(sizes[batch].sum() - sizes[batch].max() <= 100 for batch in slices)
    assert list(even_slices(sizes[:0], 100)) == []


def test_counts_all_tokens_in_edge_case_long_and_duplicate_documents(spark, tmp_path):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(3000, 0), " a" * 1024, " a" * 1025]
        ),
        (None, "no id"),
        (3, "word"),
    ]
    reference = Tokenizer.from_file(tokenizer_file(queries.COUNTING_TOKENIZER))
    counts = [
        (doc_id, len((text or "").encode()), len(reference.encode(text or "").ids))
        for doc_id, text in rows
    ]
    data_dir = write_tables(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    actual = collect_sorted_rows(queries.document_token_counts(spark, data_dir))
    assert sorted(actual, key=str) == sorted(
        [(*row, row[2] > 1024) for row in counts], key=str
    )


def test_counts_tokens_in_text_exceeding_block_size(spark):
    token_counts = count_tokens(
        create_documents(spark, ["a", " word" * 600_000]),
        tokenizer_file(queries.COUNTING_TOKENIZER),
    )
    assert collect_sorted_rows(token_counts.select("n_tokens")) == [(1,), (600_000,)]


def test_encodes_whole_texts_when_splitting_is_unsafe(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in EDGE_CASE_TEXTS]
        )
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            count_tokens(create_documents(spark, EDGE_CASE_TEXTS), path)
        )
    ] == expected


def test_handles_empty_input_and_conflicting_columns(spark):
    path = tokenizer_file(queries.COUNTING_TOKENIZER)
    assert collect_sorted_rows(count_tokens(create_documents(spark, []), path)) == []
    token_counts = count_tokens(
        with_conflicting_columns(create_documents(spark, ["a b"]), "n_tokens"), path
    )
    assert collect_sorted_rows(token_counts) == [(0, "a b", 2, "clash", 3)]
