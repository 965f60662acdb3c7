"""Tests for reports against Python references or hand-computed results, including ties and boundary values."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import odd_tables
from tests.support import utc_timestamp, plain_words, collect_sorted_rows
from wordtide.plans.catalog import REPORTS

DELIVERIES = odd_tables.ROWS["news_articles"]
ARTICLES = {row[0]: plain_words(row[6]) for row in DELIVERIES}
STOP_WORDS = {word for (word,) in odd_tables.ROWS["stop_words"]}


@pytest.fixture
def report(spark, odd_dir, tmp_path):
    """Return a function that collects a report's sorted rows, using the edge-case tables unless others are given."""

    def run_report(name, **tables):
        return collect_sorted_rows(
            REPORTS[name](
                spark, odd_tables.write(tmp_path, tables) if tables else odd_dir
            )
        )

    return run_report


def assert_rows(actual, expected):
    assert expected and actual == [pytest.approx(row) for row in expected]


def count_words_by(key_fn):
    """Count words in all deliveries, grouped by ``key_fn(source, published, label)``. Rows keyed ``...`` are excluded."""
    counts = defaultdict(Counter)
    for _, source, published, _, label, _, text in DELIVERIES:
        counts[key_fn(source, published, label)].update(plain_words(text))
    return {
        group: word_counts for group, word_counts in counts.items() if group is not ...
    }


def articles(*rows):
    """Build article rows from (label, description) tuples, all with the same publication and arrival time."""
    noon = utc_timestamp("2025-01-01 12:00")
    return [
        (article_id, 1, noon, noon, label, None, text)
        for article_id, (label, text) in enumerate(rows)
    ]


def test_collocations(report):
    bigram_counts = Counter(
        pair for row in DELIVERIES for pair in pairwise(plain_words(row[6]))
    )
    left_counts, right_counts = (
        Counter(pair[position] for pair in bigram_counts.elements())
        for position in (0, 1)
    )
    lifts = {
        pair: count
        * bigram_counts.total()
        / (left_counts[pair[0]] * right_counts[pair[1]])
        for pair, count in bigram_counts.items()
    }
    expected = [
        (*pair, bigram_counts[pair], math.log2(lift))
        for pair, lift in lifts.items()
        if bigram_counts[pair] >= 5 and lift >= 8
    ]
    assert_rows(report("collocations"), sorted(expected))


def test_collocation_thresholds_are_inclusive(report):
    texts = (
        ["just enough"] * 5 + ["too rare"] * 4 + ["too common"] * 6 + ["far off"] * 25
    )
    actual = report(
        "collocations", news_articles=articles(*((1, text) for text in texts))
    )
    assert_rows(actual, [("just", "enough", 5, 3)])


def test_trending_words(report):
    daily_counts = count_words_by(
        lambda _, published, __: published.date() if published else ...
    )
    expected = []
    for day in sorted(
        day for day in daily_counts if day >= min(daily_counts) + timedelta(7)
    ):
        prior_counts = sum(
            (daily_counts.get(day - timedelta(lag), Counter()) for lag in range(1, 8)),
            Counter(),
        )
        ranked_words = sorted(
            (-count / (prior_counts[word] + 1), word)
            for word, count in daily_counts[day].items()
            if count >= 3
        )
        for rank, (neg_score, word) in enumerate(ranked_words[:10], 1):
            expected.append(
                (
                    day,
                    rank,
                    word,
                    daily_counts[day][word],
                    prior_counts[word],
                    -neg_score,
                )
            )
    assert_rows(report("trending_words"), expected)


def test_weekly_word_drift(report):
    def get_label_and_week(_, published, label):
        return (
            ...
            if None in (published, label)
            else (label, published.date() - timedelta(published.weekday()))
        )

    def kl_divergence_to_mixture(p_counts, q_counts):
        probabilities = (
            (count / p_counts.total(), q_counts[word] / q_counts.total())
            for word, count in p_counts.items()
        )
        return sum(p * math.log2(2 * p / (p + q)) for p, q in probabilities)

    weekly_counts = count_words_by(get_label_and_week)
    expected = []
    for (label, week), current in sorted(weekly_counts.items()):
        if current and (previous := weekly_counts.get((label, week - timedelta(7)))):
            js_divergence = (
                kl_divergence_to_mixture(current, previous)
                + kl_divergence_to_mixture(previous, current)
            ) / 2
            expected.append(
                (
                    label,
                    week,
                    js_divergence,
                    len(current.keys() - previous),
                    len(previous.keys() - current),
                )
            )
    assert_rows(report("weekly_word_drift"), expected)


def test_zipf_fit(report):
    expected = []
    for source, word_counts in sorted(
        count_words_by(lambda source, *_: source).items(),
        key=lambda item: item[0] or math.inf,
    ):
        if len(set(word_counts.values())) > 1:
            log_ranks = np.log(np.arange(1, len(word_counts) + 1))
            log_counts = np.log(sorted(word_counts.values(), reverse=True))
            slope, intercept = np.polyfit(log_ranks, log_counts, 1)
            expected.append(
                (
                    source,
                    len(word_counts),
                    -slope,
                    intercept,
                    np.corrcoef(log_ranks, log_counts)[0, 1] ** 2,
                )
            )
    assert_rows(report("zipf_fit"), expected)


def test_target_article_search(report):
    documents = {article_id: words for article_id, words in ARTICLES.items() if words}
    bm25_scores = Counter()
    mean_length = np.mean([len(words) for words in documents.values()])
    for target in ("president", "the", "asia"):
        term_freqs = {
            article_id: words.count(target)
            for article_id, words in documents.items()
            if target in words
        }
        idf = math.log(
            1 + (len(documents) - len(term_freqs) + 0.5) / (len(term_freqs) + 0.5)
        )
        for article_id, tf in term_freqs.items():
            length_norm = 1.2 * (0.25 + 0.75 * len(documents[article_id]) / mean_length)
            bm25_scores[article_id] += idf * 2.2 * tf / (tf + length_norm)
    top_articles = sorted(
        bm25_scores.items(), key=lambda item: (-round(item[1], 9), item[0])
    )[:100]
    assert_rows(
        report("target_article_search"),
        [(rank, *item) for rank, item in enumerate(top_articles, 1)],
    )


def test_label_distinctive_words(report):
    counts_by_label = count_words_by(
        lambda _, __, label: ... if label is None else label
    )
    expected = []
    corpus_counts = sum(counts_by_label.values(), Counter())
    for label, label_counts in sorted(counts_by_label.items()):
        other_counts, scores = corpus_counts - label_counts, {}
        for word in label_counts:
            relative_freq = corpus_counts[word] / corpus_counts.total()
            if (
                label_counts[word] * other_counts.total()
                > other_counts[word] * label_counts.total()
            ):
                observed_and_expected = [
                    (counts[word], counts.total() * relative_freq)
                    for counts in (label_counts, other_counts)
                    if counts[word]
                ]
                scores[word] = 2 * sum(
                    count * math.log(count / expected_count)
                    for count, expected_count in observed_and_expected
                )
        top_words = sorted(scores, key=lambda word: (-round(scores[word], 6), word))[
            :25
        ]
        expected += [
            (label, rank, word, label_counts[word], scores[word])
            for rank, word in enumerate(top_words, 1)
        ]
    assert_rows(report("label_distinctive_words"), expected)


def test_frequent_word_sets(report):
    transactions = [sorted(set(words) - STOP_WORDS) for words in ARTICLES.values()]
    support_counts = Counter(
        itemset
        for words in transactions
        for size in (2, 3, 4)
        for itemset in combinations(words, size)
    )
    assert {4, 5} <= set(support_counts.values())
    expected = [
        (" ".join(itemset), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 5
    ]
    assert_rows(report("frequent_word_sets"), sorted(expected))


def test_min_support_is_one_in_200_articles_including_empty_articles(report):
    rows = articles(*[(1, "a b")] * 6, *[(1, "c d")] * 5, *[(1, None)] * 1189)
    assert report("frequent_word_sets", news_articles=rows, stop_words=[]) == [
        ("a b", 2, 6)
    ]


def test_watchlist_phrase_counts(report):
    expected = set()
    for list_id, term in odd_tables.ROWS["watch_terms"]:
        if len(phrase := plain_words(term)) >= 2:
            positions = (
                (row[0], start)
                for row in DELIVERIES
                for start in range(len(ARTICLES[row[0]]))
            )
            matches = [
                article_id
                for article_id, start in positions
                if ARTICLES[article_id][start : start + len(phrase)] == phrase
            ]
            expected.add((list_id, " ".join(phrase), len(matches), len(set(matches))))
    assert_rows(report("watchlist_phrase_counts"), sorted(expected))


def test_digest_returns_ten_latest_articles_with_all_matched_terms(report):
    rows = articles(
        (1, "rare"), *[(1, "Common common")] * 10, (1, "rare common"), (1, "other")
    )
    terms = [
        (1, "common"),
        (1, "rare"),
        (1, "rare"),
        (2, "rare"),
        (2, "Common"),
        (3, None),
    ]
    actual = report(
        "watchlist_daily_digest", news_articles=rows + rows[-2:], watch_terms=terms
    )
    assert [(row[0], *row[2:4], *row[5:]) for row in actual] == [
        (1, 1, 11, ["common", "rare"], 2),
        *[(1, rank, 12 - rank, ["common"], 2) for rank in range(2, 11)],
        (2, 1, 11, ["rare"], 1),
        (2, 2, 0, ["rare"], 1),
    ]


def test_hidden_target_mentions(report):
    rows = articles((1, "AP:Asia ap:asia (Asia) Asian the-the president's"), (1, None))
    expected = [
        ("asia", "apasia", 2),
        ("president", "presidents", 1),
        ("the", "thethe", 2),
    ]
    assert report("hidden_target_mentions", news_articles=rows) == expected


def test_redelivered_lines(report):
    day = date(2025, 2, 1)
    two_word_line = '{"description": "two words"}'
    files = {
        "first": [two_word_line, two_word_line, "{", " "],
        "retry": [two_word_line, "{", " ", '{"description": "new"}'],
    }
    lines = [
        (day, name, line) for name, file_lines in files.items() for line in file_lines
    ]
    actual = report(
        "redelivered_lines",
        news_lines=[(line_id, *row) for line_id, row in enumerate(lines)],
    )
    assert actual == [(day, "first", 3, 1, 4, 2), (day, "retry", 3, 2, 3, 2)]


def test_stop_word_suggestion_thresholds_are_inclusive(report):
    label1_rows = [(1, "even uneven rare listed own")] + [(1, None)] * 99
    label2_rows = (
        [(2, "rare uneven")] + [(2, "even uneven listed")] * 4 + [(2, None)] * 195
    )
    actual = report(
        "stop_word_suggestions",
        news_articles=articles(*label1_rows, *label2_rows),
        stop_words=[("listed",)],
    )
    assert_rows(actual, [("even", 0.01, 0.02)])


def test_volume_check_does_not_flag_exactly_half_or_double_the_median(report):
    volumes = [49, 50, 100, 200, 201]
    stored_rows = [
        (1, f"word_count_all_2025010{day}.parquet", "a", volume)
        for day, volume in enumerate(volumes, 1)
    ]
    expected = [(volume, 100, volume in (49, 201)) for volume in volumes]
    assert [
        row[2:] for row in report("stored_volume_check", stored_counts=stored_rows)
    ] == expected


def test_arrival_completeness(report):
    arrivals = {
        "2024-12-31 23:00": "early",
        "2025-01-01 23:59": "in time",
        "2025-01-02": "late",
        "2025-01-09": None,
    }
    rows = [
        (
            1,
            1,
            utc_timestamp("2025-01-01 01:00"),
            utc_timestamp(received),
            1,
            None,
            text,
        )
        for received, text in arrivals.items()
    ]
    actual = report("arrival_completeness", news_articles=rows)
    assert [row[1:] for row in actual] == [(0, 3, 0.75), (1, 1, 1), (8, 0, 1)]
