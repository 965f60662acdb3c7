"""Tests for language model scoring: the unigram baseline against its formula, and context-mixing predictions."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
    write_tables,
)
from tests.support import create_df, collect_sorted_rows
from wordtide import settings
from wordtide.llm import queries
from wordtide.llm.bit_mixer import ContextBitCounts, Mixer
from wordtide.llm.context_mixing import score_texts, train_context_model
from wordtide.llm.unigram import unigram_scores


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(
        create_documents(spark, [generate_text(300, seed) for seed in range(200)]),
        table_bits=18,
    )


def reference_unigram_scores(texts, train_mask):
    """Yield (token count, known token count, total training tokens, smoothed log10 probability) for each text."""
    counts = Counter(
        token
        for text, is_train in zip(texts, train_mask)
        if is_train
        for token in [*words_of(text), None]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*words_of(text), None]]
        yield len(freqs), np.count_nonzero(freqs), counts.total(), sum(
            math.log10((count + 0.5) / denominator) for count in freqs
        )


def encode_ngram(context: bytes, byte: int) -> int:
    return int.from_bytes(context[-4:].rjust(4, b"\xff") + bytes([byte]), "little")


def extract_ngrams(text: str | None) -> list[int]:
    encoded = " ".join(words_of(text)).encode() + b"\xff"
    return [encode_ngram(encoded[:i], byte) for i, byte in enumerate(encoded)]


def build_local_scorer(model):
    """Collect the model's counts to the driver and return a function that maps n-grams to code lengths."""
    ngrams, counts = np.array(collect_sorted_rows(model.counts)).T
    counters = [
        ContextBitCounts(ngrams, counts, order, 4) for order in model.mixer.orders
    ]
    return lambda query_ngrams: model.mixer.code_lengths(
        np.array(query_ngrams), counters
    )


def bits_per_byte(spark, model, texts):
    return [
        row[-1]
        for row in collect_sorted_rows(
            score_texts(create_documents(spark, texts), model)
        )
    ]


@pytest.mark.parametrize("common_words", [0, 20, 10_000])
def test_unigram_scores_match_reference_for_any_broadcast_size(
    large_cluster, common_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "hot " * 3000,
        *(generate_text(50, seed) for seed in range(40)),
    ]
    docs = with_conflicting_columns(
        create_documents(large_cluster, texts), "number", "word", "common", "base_score"
    )
    scored = unigram_scores(docs, col("doc_id") % 3 > 0, common_words)
    actual = collect_sorted_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    )
    expected = list(reference_unigram_scores(texts, [i % 3 for i in range(len(texts))]))
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=1e-11)


def test_only_training_documents_are_counted(spark, tmp_path):
    rows = [*((i, f"both only{i}") for i in range(20)), (3, "both only3"), (None, None)]
    train_mask = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1
        for doc_id, _ in rows
    ]
    data_dir = write_tables(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    scores = reference_unigram_scores([text for _, text in rows], train_mask)
    expected = [
        (doc_id, not is_train, *stats[:3], round(stats[3], 8))
        for (doc_id, _), is_train, stats in zip(rows, train_mask, scores)
    ]
    actual = collect_sorted_rows(queries.language_model_scores(spark, data_dir))
    assert Counter((*row[:5], round(row[5], 8)) for row in actual) == Counter(expected)
    assert all(-100 < row[6] < 0 for row in actual)


@pytest.mark.parametrize("context", [b"", b"ba ce", b"never seen"])
def test_next_byte_probabilities_sum_to_one(model, context):
    lengths = build_local_scorer(model)(
        [encode_ngram(context, byte) for byte in range(256)]
    )
    assert (2**-lengths).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("order", [0, 1, 4])
def test_counts_next_bits_per_context(order):
    def context_key(ngram, n_bits):
        return (ngram & 0xFFFFFFFF) >> 8 * (4 - order), ngram >> 40 - n_bits

    train_counts = Counter(extract_ngrams(generate_text(200, 0) + "é 中文"))
    query_ngrams = extract_ngrams(generate_text(5, 1) + "è 中")
    actual = ContextBitCounts(
        np.array(list(train_counts)), np.array(list(train_counts.values())), order, 4
    ).of(np.array(query_ngrams))
    for bit in range(8):
        bit_counts = Counter(
            (context_key(ngram, bit), ngram >> 39 - bit & 1)
            for ngram in train_counts.elements()
        )
        assert actual[bit].tolist() == [
            [bit_counts[context_key(ngram, bit), value] for value in (0, 1)]
            for ngram in query_ngrams
        ]


def test_ngram_counts_are_exact_when_task_tables_overflow(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(100, seed) for seed in range(20)),
    ]
    model = train_context_model(
        create_documents(spark, texts).repartition(5), table_bits=8
    )
    expected = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    assert (
        dict(collect_sorted_rows(model.counts)) == expected
        and model.size == len(expected) > 2**8
    )


@pytest.mark.parametrize("common_grams", [0, 300, 1_000_000])
def test_score_is_sum_of_byte_log_probabilities(large_cluster, model, common_grams):
    large_cluster.conf.set(settings.ROWS_PER_TASK, "2000")
    model = replace(
        model,
        counts=create_df(
            large_cluster,
            "gram bigint, count bigint",
            collect_sorted_rows(model.counts),
        ),
    )
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(200, -1)]
    code_lengths = build_local_scorer(model)
    scored = collect_sorted_rows(
        score_texts(create_documents(large_cluster, texts), model, common_grams)
    )
    for text, (*_, score, per_byte) in zip(texts, scored, strict=True):
        bits = code_lengths(extract_ngrams(text))
        assert (score, per_byte) == pytest.approx(
            (-bits.sum() * math.log10(2), bits.mean()), rel=1e-5
        )


def test_text_spanning_multiple_windows_is_fully_scored(spark, model):
    scored = score_texts(
        create_documents(spark, ["bace " * repeats for repeats in (10, 11, 1_000_010)]),
        model,
    )
    score_10, score_11, score_long = [
        score for _, score in collect_sorted_rows(scored.select("doc_id", "score"))
    ]
    assert score_long == pytest.approx(
        score_10 + 1_000_000 * (score_11 - score_10), rel=1e-5
    )


def test_unseen_text_needs_fewer_bits_than_shuffled_text(spark, model):
    text = generate_text(2000, 999)
    original_bpb, shuffled_bpb = bits_per_byte(
        spark, model, [text, "".join(random.Random(0).sample(text, len(text)))]
    )
    assert original_bpb < 2.3 and shuffled_bpb > 2 * original_bpb


def test_trained_mixer_outperforms_uniform_weights(spark, model):
    uniform_model = replace(model, mixer=Mixer.untrained(model.mixer.orders))
    texts = [generate_text(2000, 999)]
    assert (
        bits_per_byte(spark, model, texts)[0]
        < bits_per_byte(spark, uniform_model, texts)[0]
    )


def test_training_is_independent_of_row_order_within_partition(spark):
    docs = create_documents(
        spark, [generate_text(50, seed) for seed in range(50)]
    ).repartition(1)
    by_id, by_text = (
        train_context_model(docs.sortWithinPartitions(sort_key), table_bits=12)
        for sort_key in ("doc_id", "text")
    )
    assert (by_id.mixer.weights == by_text.mixer.weights).all() and collect_sorted_rows(
        by_id.counts
    ) == collect_sorted_rows(by_text.counts)


def test_untrained_model_scores_eight_bits_per_byte(spark, tmp_path):
    untrained = train_context_model(create_documents(spark, []), table_bits=8)
    scored = score_texts(
        with_conflicting_columns(create_documents(spark, ["abc"]), "score"), untrained
    )
    assert collect_sorted_rows(scored) == [
        (0, "abc", pytest.approx(-32 * math.log10(2)), "clash", pytest.approx(8))
    ]
    assert (
        collect_sorted_rows(
            queries.language_model_scores(spark, write_tables(tmp_path, documents=[]))
        )
        == []
    )
