"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import itertools
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import create_df, collect_sorted_rows
from wordtide.llm import queries
from wordtide.llm.crf import Crf
from wordtide.llm.pii import detect_pii, mask_pii, train_tagger
from wordtide.llm.pii_examples import generate_training_examples
from wordtide.llm.pii_patterns import pattern_spans

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_training_examples(spark))


def reference_spans(text):
    """Find email, IP, card and phone spans using the reference regexes and validators."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+-_ (é0", "a@b.c", "1.2.3", ".255", "256", "4111 1111", "+49 30 1"]
        )
    ).map("".join)
)
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == reference_spans(text)


def test_long_non_matching_input_takes_linear_time():
    assert pattern_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    crf = Crf(
        rng.standard_normal((6, 3)).astype("f4"),
        rng.standard_normal((3, 3)).astype("f4"),
    )
    crf.transitions[0, 2] = -np.inf
    features = rng.integers(0, 6, (2, lengths.sum()))
    best_states, marginals = [], []
    for scores in np.split(crf.scores(features), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        prev_states = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(
            (
                scores[np.arange(len(scores)), paths]
                + crf.transitions[prev_states, paths]
            ).sum(axis=1)
        )
        best_states.extend(paths[weights.argmax()])
        marginals.extend(
            np.bincount(states, weights) / weights.sum() for states in paths.T
        )
    assert crf.decode(features, lengths).tolist() == best_states
    np.testing.assert_allclose(
        crf.expectations(features, lengths)[0], marginals, atol=1e-5
    )


def test_tagger_detects_spans_in_unseen_examples(spark, tagger):
    rows = generate_training_examples(spark, lines=500, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row["spans"]}
    actual = {
        (i, *span)
        for i, spans in enumerate(tagger.tag([row["text"] for row in rows]))
        for span in spans
    }
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


def test_masks_pattern_matches_and_tagger_spans(spark, tagger):
    masked_by_text = {
        "😀 write to jo.doe@mail.example.org, please": "😀 write to [EMAIL], please",
        "ask Dr. Ysolde Quarn or call (202) 555-0142 today": "ask Dr. [NAME] or call [PHONE] today",
        "she lives at 12 Larkspur Avenue now\nuse password=9f8e7d6c5b4a39 there": (
            "she lives at [ADDRESS] now\nuse password=[SECRET] there"
        ),
        "from 10.0.0.1@mail.example.org on": "from [EMAIL] on",
        "Released under the Example License, Version 2.0.": "Released under the Example License, Version 2.0.",
    }
    docs = with_conflicting_columns(
        create_documents(spark, [*masked_by_text, *EDGE_CASE_TEXTS]), "spans"
    )
    actual = collect_sorted_rows(mask_pii(docs, tagger))
    assert [row[1:] for row in actual] == [
        (text, "clash", "clash")
        for text in [*masked_by_text.values(), *EDGE_CASE_TEXTS]
    ]


def test_detects_span_at_end_of_long_text(spark, tagger):
    prefix = generate_text(250_000, 0)
    ((*_, spans),) = collect_sorted_rows(
        detect_pii(create_documents(spark, [f"{prefix}ask Mrs. Ysolde Quarn"]), tagger)
    )
    assert [tuple(span.values()) for span in spans] == [
        ("name", len(prefix) + 9, len(prefix) + 21, False)
    ]


def test_report_includes_pattern_match_counts_and_digest(spark, tmp_path):
    text = "é +1 (202) 555-0142 or 4111-1111-1111-1111 or 192.0.2.1 or a@b.example or Mr. Odo Quarn or not"
    rows = [(1, text), (1, text), (2, ""), (None, None)]
    data_dir = write_tables(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    base_spans = ",".join(":".join(map(str, span)) for span in reference_spans(text))
    with_pii = (
        1,
        1,
        1,
        1,
        sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},name:{text.index('Odo')}:{text.index(' or not')}",
    )
    without_pii = (0, 0, 0, 0, sha256().hexdigest(), "")
    assert collect_sorted_rows(queries.personal_data_spans(spark, data_dir)) == [
        (1, *with_pii)
    ] * 2 + [(2, *without_pii), (None, *without_pii)]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, {"kind": None, "start": 0, "end": 1}])]]
)
def test_tagger_without_valid_training_examples_returns_no_spans(spark, rows):
    tagger = train_tagger(create_df(spark, LABELLED_SCHEMA, rows))
    assert tagger.tag(["Mr. Odo Quarn", ""]) == [[], []] and tagger.tag([" "]) == [[]]
    assert collect_sorted_rows(detect_pii(create_documents(spark, []), tagger)) == []


def test_rejects_training_data_exceeding_max_characters(spark):
    with pytest.raises(ValueError, match="max_characters"):
        train_tagger(
            create_df(spark, LABELLED_SCHEMA, [("a long text", [])]), max_characters=5
        )
