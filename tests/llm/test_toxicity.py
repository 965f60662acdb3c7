"""Tests for the toxicity classifier on held-out texts. The insults are made-up words."""

import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import create_df, collect_sorted_rows
from wordtide.llm import queries
from wordtide.llm.char_ngrams import NgramExtractor
from wordtide.llm.toxicity import join_labels, score_toxicity, train_toxicity
from wordtide.sources.tables import read_table

INSULTS = ["zworkhead", "Blixtoid", "QUAXXY"]
EXAMPLES_SCHEMA = "text string, label int"


def example(number):
    is_toxic = number % 4 == 0
    return (
        f"{generate_text(30, number)}{INSULTS[number % 3] * is_toxic} {generate_text(number % 50, -number)}",
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [*map(example, range(300)), (None, 0), ("zworkhead", None)],
        )
    )


def generate_varied_text(num_words, seed, vocab_size=6000):
    """Generate text with rare synthetic words from a large vocabulary, repeated to mimic word burstiness."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words // 20))
    rare_words = (
        random.Random(word_id).choices(string.ascii_lowercase, k=8)
        for word_id in word_ids
    )
    return "".join(
        f"{''.join(word)} " * 2 + generate_text(18, rng.random()) for word in rare_words
    )


@pytest.fixture(scope="module")
def noisy_model(spark):
    """Train on noisy data: a few clean examples contain the insult, and some benign words occur only in toxic ones."""

    def make_text(i):
        return generate_varied_text(300, i) + "zworkhead " * (
            3 if i % 8 == 0 else i % 100 == 1
        )

    return train_toxicity(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [(make_text(i), int(i % 8 == 0)) for i in range(800)],
        )
    )


def predict_toxic(docs_df, model):
    return [
        score >= 0.5
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model).select("doc_id", "score")
        )
    ]


def test_ngrams_respect_text_boundaries_and_cover_all_windows():
    texts = ["Ab\tc", "", generate_text(20_000, 0), "ab c", "AB¿C"]
    rows, slots = NgramExtractor((2, 3)).find(pa.array(texts))
    assert (
        slots[rows == 0].tolist()
        == slots[rows == 3].tolist()
        == slots[rows == 4].tolist()
    )
    padded = re.sub(r"[\n,.]", " ", f"   {texts[2]}  ")
    distinct_ngrams = {
        padded[start : start + n] for n in (2, 3) for start in range(len(padded) - 2)
    }
    assert len(distinct_ngrams) - 2 <= (rows == 2).sum() <= len(distinct_ngrams)


def test_classifies_unseen_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1100)))
    assert predict_toxic(create_documents(spark, texts), model) == list(
        map(bool, labels)
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean_text = generate_text(100_000, 1)
    assert predict_toxic(
        create_documents(spark, [clean_text, f"{clean_text} zworkhead la"]), model
    ) == [False, True]


def test_repeated_toxic_text_is_still_classified_as_toxic(spark, noisy_model):
    toxic_text = f"{generate_text(100, 1)}zworkhead zworkhead zworkhead "
    assert (
        predict_toxic(
            create_documents(
                spark, [toxic_text * repeats for repeats in (1, 500, 2000, 8000)]
            ),
            noisy_model,
        )
        == [True] * 4
    )


def test_detects_toxic_passage_in_clean_text(spark, noisy_model):
    clean_text = generate_text(200_000, 1)
    texts = [
        f"{clean_text[:pos]} zworkhead zworkhead zworkhead {clean_text[pos:]}"
        for pos in (0, 1010, 2030, 500_000, len(clean_text))
    ]
    assert predict_toxic(
        create_documents(spark, [clean_text, *texts]), noisy_model
    ) == [False] + [True] * len(texts)


def test_spurious_matches_do_not_accumulate_in_long_varied_texts(spark):
    # Toxic texts draw heavily on 100 words that are rare in clean texts.
    examples = [
        (generate_varied_text(300, i, 6000 if i % 8 else 100), int(i % 8 == 0))
        for i in range(800)
    ]
    clean_texts = [
        generate_varied_text(num_words, -num_words)
        for num_words in (50_000, 100_000, 170_000)
    ]
    toxic_texts = [text + generate_varied_text(300, 1000, 100) for text in clean_texts]
    model = train_toxicity(create_df(spark, EXAMPLES_SCHEMA, examples))
    assert (
        predict_toxic(create_documents(spark, clean_texts + toxic_texts), model)
        == [False] * 3 + [True] * 3
    )


def test_evidence_accumulates_across_distant_passages(spark):
    def make_text(i):
        return generate_text(400, i) + " ".join(
            INSULTS if i % 2 else [INSULTS[i % 3]] * (i % 100 == 0)
        )

    model = train_toxicity(
        create_df(spark, EXAMPLES_SCHEMA, [(make_text(i), i % 2) for i in range(600)])
    )
    passages = [
        f"{generate_text(500, 1000 + i)}{insult} " for i, insult in enumerate(INSULTS)
    ]
    assert predict_toxic(
        create_documents(spark, [*passages, "".join(passages)]), model
    ) == [False, False, False, True]


def test_benign_word_raises_score_when_repeated(spark):
    def make_text(i):
        return f"{generate_text(20, i)}{'snorp! ' * (1 + 2 * (i % 2))}{generate_text(20, -i)}"

    model = train_toxicity(
        create_df(spark, EXAMPLES_SCHEMA, [(make_text(i), i % 2) for i in range(200)])
    )
    text_with_repeats = " snorp ".join(generate_text(10, seed) for seed in range(4))
    single_score, repeated_score = (
        row[2]
        for row in collect_sorted_rows(
            score_toxicity(
                create_documents(spark, [make_text(1000), text_with_repeats]), model
            )
        )
    )
    assert single_score < min(repeated_score / 2, 0.5)


def test_edge_case_texts_are_non_toxic_and_conflicting_columns_pass_through(
    spark, model
):
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_documents(spark, EDGE_CASE_TEXTS), "score", "label"
        ),
        model,
    )
    scores = [row[2] for row in collect_sorted_rows(scored_df)]
    assert scored_df.columns == ["doc_id", "text", "score", "label", "odd.name"]
    assert all(0 < score < 0.5 for score in scores) and scores[0] == scores[1]
    assert predict_toxic(create_documents(spark, []), model) == []


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_empty_or_single_class_training_set_gives_constant_predictions(
    spark, labels, is_toxic
):
    model = train_toxicity(
        create_df(spark, EXAMPLES_SCHEMA, [("some text", label) for label in labels])
    )
    assert (
        predict_toxic(create_documents(spark, ["some text", None]), model)
        == [is_toxic] * 2
    )


def test_join_labels_handles_duplicate_and_missing_labels(large_cluster):
    docs_df = create_df(
        large_cluster,
        "doc_id bigint, text string",
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")],
    )
    labels_df = create_df(
        large_cluster,
        "doc_id bigint, toxic int",
        [(1, 0), (1, 1), (2, None), (None, 1), (9, 1)],
    )
    assert collect_sorted_rows(
        join_labels(
            with_conflicting_columns(docs_df, "label", "toxic"), labels_df, "toxic"
        )
    ) == [("a", 1), ("a", 1)]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(60)]
    docs = [
        (doc_id, "zworkhead " * 3 if held_out else "fine", None, None, None)
        for doc_id, held_out in enumerate(is_held_out)
    ]
    labels = [(doc_id, 1, int(held_out)) for doc_id, held_out in enumerate(is_held_out)]
    actual = collect_sorted_rows(
        queries.toxicity_scores(
            spark, write_tables(tmp_path, documents=docs, labels=labels)
        )
    )
    assert [(held_out, predicted) for _, held_out, _, predicted in actual] == [
        (held_out, 0) for held_out in is_held_out
    ]


def test_held_out_sample_has_high_auc_and_few_false_positives(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    labels, predicted, scores = np.array(
        collect_sorted_rows(
            scored_df.filter("held_out").select("toxic", "predicted", "score")
        )
    ).T
    assert (scores[labels == 1][:, None] > scores[labels == 0]).mean() > 0.85
    assert Counter(predicted[labels == 0])[1] <= 0.03 * len(labels)
