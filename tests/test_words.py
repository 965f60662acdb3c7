"""Tests for text tokenization and normalization."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, plain_words, collect_sorted_rows
from wordtide.functions.text import has_words, is_normalized_word, unicode_words, words
from wordtide.operators.counting import count_words, most_frequent
from wordtide.operators.tokens import posting_rows, term_rows, token_table

# Input text -> normalized tokens in order, including empty tokens.
SPLIT_CASES = {
    " a b": ["", "a", "b"],
    "a b ": ["a", "b", ""],
    "": [""],
    "  \t\n": ["", ""],
    None: [],
    'U.S. state-of-the-art, it\'s -- "the"': ["us", "stateoftheart", "its", "", "the"],
    "_x_ 3.5% AP:asia": ["_x_", "35", "apasia"],
    "a\x0bb\x0cc\rd": ["a", "b", "c", "d"],
    "a\N{NO-BREAK SPACE}b a\N{EM SPACE}b a\x1cb a\x85b": ["ab", "ab", "ab", "ab"],
    "Café ÉTÉ naïve 中国 straße": ["caf", "t", "nave", "", "strae"],
    "\N{KELVIN SIGN}elvin İstanbul": ["kelvin", "istanbul"],
    "&lt;b&gt;the&lt;/b&gt; #39;s": ["ltbgttheltbgt", "39s"],
}


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "id int, text string", enumerate(texts)).select(
        "id", expression.alias("value")
    )
    return [row.value for row in sorted(df.collect())]


@pytest.fixture(scope="module")
def noise():
    """Generate random texts from characters that the tokenizer treats specially."""
    rng = random.Random(0)
    alphabet = [
        *"aZ9_.-'  \t\n\x0b\x0c\r\x1c\x85\xa0éİΣ中😀\N{KELVIN SIGN}",
        "the",
        "THE",
        "asia",
        " the ",
    ]
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(1000)
    ] + [None]


def test_token_table_preserves_positions_raw_forms_and_empty_tokens(spark):
    tokens_df = token_table(
        create_df(spark, "id int, description string", enumerate(SPLIT_CASES)),
        keep=["id"],
    )
    expected = [
        (row_id, position, word, word == "the")
        for row_id, tokens in enumerate(SPLIT_CASES.values())
        for position, word in enumerate(tokens)
    ]
    assert collect_sorted_rows(tokens_df.drop("raw_token")) == expected
    assert collect_sorted_rows(tokens_df.filter("word = 'us'").select("raw_token")) == [
        ("U.S.",)
    ]


def test_words_excludes_empty_tokens(spark):
    assert evaluate_expression(spark, words("text"), SPLIT_CASES) == [
        [word for word in tokens if word] for tokens in SPLIT_CASES.values()
    ]


def test_whole_text_normalization_matches_per_token_normalization(spark, noise):
    assert evaluate_expression(spark, words("text"), noise) == [
        plain_words(text) for text in noise
    ]
    assert evaluate_expression(spark, has_words("text"), noise[:-1]) == [
        bool(plain_words(text)) for text in noise[:-1]
    ]


@pytest.mark.parametrize(
    "targets",
    [
        [],
        ["the"],
        ["a", "az", "the", "theasia"],
        ["The", " the", "t.e", "a|z", ""],
        ["the", *ascii_lowercase],
    ],
    ids=["none", "one", "prefixes", "unclean", "many"],
)
def test_targets_match_whole_words_and_are_not_normalized(spark, noise, targets):
    expected = [
        [word for word in plain_words(text) if word in targets] for text in noise
    ]
    assert evaluate_expression(spark, words("text", among=targets), noise) == expected


def test_count_words_omits_missing_targets(spark):
    texts_df = create_df(spark, "description string", [("The the THE",), (None,)])
    assert collect_sorted_rows(
        count_words(texts_df, targets=["the", "The", "asia"])
    ) == [("the", 3)]


def test_count_words_supports_custom_text_column_and_grouping(spark):
    texts_df = create_df(
        spark, "lang string, body string", [("en", "a b a"), (None, "b"), ("fr", "")]
    )
    assert collect_sorted_rows(count_words(texts_df, "body", by=["lang"])) == [
        ("en", "a", 2),
        ("en", "b", 1),
        (None, "b", 1),
    ]


def test_most_frequent_breaks_ties_lexicographically(spark):
    counts_df = create_df(
        spark,
        "word string, count bigint",
        [("b", 2), ("a", 2), ("_", 2), ("z", 3), ("c", 1)],
    )
    assert collect_sorted_rows(most_frequent(counts_df, 3)) == [
        (1, "z", 3),
        (2, "_", 2),
        (3, "a", 2),
    ]


def test_is_normalized_word(spark):
    values = ["a_1", "", "A", "a b", "a\n", "é", None]
    assert (
        evaluate_expression(spark, is_normalized_word(col("text")), values)
        == [True] + [False] * 6
    )


def test_unicode_words_keep_accents_and_split_on_any_whitespace(spark):
    texts = ["L'ÉTÉ\N{NO-BREAK SPACE}中国 3½ -- x\N{COMBINING ACUTE ACCENT}"]
    assert evaluate_expression(spark, unicode_words("text"), texts) == [
        ["lété", "中国", "3", "x\N{COMBINING ACUTE ACCENT}"]
    ]


def test_long_text_is_not_truncated(spark):
    expected = [f"w{i % 40_000}" for i in range(100_000)]
    texts_df = create_df(spark, "description string", [(" ".join(expected),)])
    assert dict(
        collect_sorted_rows(term_rows(texts_df).select("word", "count"))
    ) == Counter(expected)
    assert collect_sorted_rows(posting_rows(texts_df).filter("word = 'w19999'")) == [
        ("w19999", 3, [19_999, 59_999, 99_999])
    ]
