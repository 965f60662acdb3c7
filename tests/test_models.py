"""Model tests using brute-force references on the edge-case tables and topic recovery on synthetic articles."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tests.odd_tables import ROWS
from tests.support import create_df, plain_words, collect_sorted_rows
from wordtide import settings
from wordtide.models import clusters, naive_bayes, themes, word_vectors
from wordtide.models.features import Features
from wordtide.operators.neighbours import WordIndex
from wordtide.plans import models
from wordtide.sources.tables import read_articles, read_table

TOPICS = ["sport", "trade", "space"]


@pytest.fixture(scope="module")
def topical(spark):
    """Return synthetic articles that mix topic-prefixed words, such as 'sport3', with common words."""
    rng = random.Random(0)

    def generate_text(topic):
        return " ".join(
            rng.choice([topic] * 4 + ["common"]) + str(rng.randrange(12))
            for _ in range(20)
        )

    rows = [
        (article_id, generate_text(TOPICS[article_id % 3])) for article_id in range(900)
    ]
    return create_df(spark, "article_id bigint, description string", rows)


def empty_stop_words_df(spark):
    return create_df(spark, "word string", [])


def unit_vectors(texts, stop_words):
    """Return L2-normalised count vectors by article ID, using non-stop words found in at least five articles."""
    counts = {
        article_id: Counter(plain_words(text)) for article_id, text in texts.items()
    }
    doc_freq = Counter(word for words in counts.values() for word in words)
    vocabulary = [
        word
        for word, count in doc_freq.items()
        if count >= 5 and word not in stop_words
    ]
    vectors = {
        article_id: np.array([words[word] for word in vocabulary])
        for article_id, words in counts.items()
    }
    return {
        article_id: vector / np.linalg.norm(vector)
        for article_id, vector in vectors.items()
        if vector.any()
    }


def assert_clusters_converged(assignments, vectors, used):
    assert [row[0] for row in assignments] == sorted(vectors)
    vectors_by_cluster = defaultdict(list)
    for article_id, cluster, _ in assignments:
        vectors_by_cluster[cluster].append(vectors[article_id])
    centroids = {
        cluster: np.mean(members, axis=0)
        for cluster, members in vectors_by_cluster.items()
    }
    assert len(centroids) == used and set(centroids) <= set(range(8))
    vector_cluster_pairs = {
        (tuple(vectors[article_id].round(9)), cluster)
        for article_id, cluster, _ in assignments
    }
    assert len(vector_cluster_pairs) == len(
        {tuple(vector.round(9)) for vector in vectors.values()}
    )

    num_misassigned = 0
    for article_id, cluster, distance in assignments:
        distances = {
            cluster_id: np.linalg.norm(vectors[article_id] - centroid)
            for cluster_id, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-6)
        num_misassigned += min(distances.values()) < distances[cluster] - 1e-9
    assert num_misassigned <= 0.02 * len(assignments)


def test_clustering_converges(spark, odd_dir):
    vectors = unit_vectors(
        {row[0]: row[-1] for row in ROWS["news_articles"]},
        {word for (word,) in ROWS["stop_words"]},
    )
    assert_clusters_converged(
        collect_sorted_rows(models.article_clusters(spark, odd_dir)), vectors, used=8
    )


def test_clustering_converges_with_few_articles_per_block(large_cluster):
    texts = {i: f"{'abcdefghi'[i % 9]} {'x ' * (i % 9 == 0)}" for i in range(90)}
    articles_df = create_df(
        large_cluster, "article_id bigint, description string", texts.items()
    )
    assignments_df = clusters.cluster_articles(
        Features(articles_df, empty_stop_words_df(large_cluster))
    )
    assert_clusters_converged(
        collect_sorted_rows(assignments_df), unit_vectors(texts, set()), used=8
    )


def test_centroids_weight_duplicate_texts_by_frequency(large_cluster):
    rng = random.Random(0)
    texts = dict(
        enumerate(
            ["a b c"] * 60
            + [" ".join(rng.choices("abcdefghijkl", k=4)) for _ in range(120)]
        )
    )
    articles_df = create_df(
        large_cluster, "article_id bigint, description string", texts.items()
    )
    assignments_df = clusters.cluster_articles(
        Features(articles_df, empty_stop_words_df(large_cluster))
    )
    assert_clusters_converged(
        collect_sorted_rows(assignments_df), unit_vectors(texts, set()), used=8
    )


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark):
    texts = dict(enumerate(["a b", "a a b b", "c", "rare"] * 4 + ["a b", "c", None]))
    articles_df = create_df(
        spark, "article_id bigint, description string", texts.items()
    )
    assignments_df = clusters.cluster_articles(
        Features(articles_df, empty_stop_words_df(spark))
    )
    assert_clusters_converged(
        collect_sorted_rows(assignments_df), unit_vectors(texts, set()), used=2
    )


def test_texts_with_proportional_word_counts_share_a_cluster(spark):
    texts = dict(
        enumerate(
            text * repeats
            for text in ("a b b c c c ", "d e ")
            for repeats in range(1, 40)
        )
    )
    articles_df = create_df(
        spark, "article_id bigint, description string", texts.items()
    )
    assignments_df = clusters.cluster_articles(
        Features(articles_df, empty_stop_words_df(spark))
    )
    assert_clusters_converged(
        collect_sorted_rows(assignments_df), unit_vectors(texts, set()), used=2
    )


def test_naive_bayes_matches_reference_on_chronological_80_20_split(
    spark, odd_dir, tmp_path
):
    labelled_by_id = {
        row[0]: row for row in ROWS["news_articles"] if row[4] in (1, 2, 3, 4)
    }
    sorted_rows = sorted(labelled_by_id.values(), key=lambda row: (row[3], row[0]))
    train_rows = sorted_rows[: len(sorted_rows) * 4 // 5]
    test_rows = sorted_rows[len(sorted_rows) * 4 // 5 :]
    label_counts = Counter(row[4] for row in train_rows)
    word_counts = defaultdict(Counter)
    for row in train_rows:
        word_counts[row[4]].update(plain_words(row[-1]))
    vocabulary = set().union(*word_counts.values())

    def predict(text):
        def compute_log_score(label):
            denominator = word_counts[label].total() + len(vocabulary)
            known_words = [word for word in plain_words(text) if word in vocabulary]
            return math.log(label_counts[label]) + sum(
                math.log((word_counts[label][word] + 1) / denominator)
                for word in known_words
            )

        return max(sorted(label_counts), key=compute_log_score)

    expected = sorted((row[0], row[4], predict(row[-1])) for row in test_rows)
    evaluation = naive_bayes.evaluate_on_latest(
        read_table(spark, odd_dir, "news_articles"), tmp_path / "model"
    )
    assert collect_sorted_rows(evaluation.predictions) == expected
    assert evaluation.confusion == Counter(row[1:] for row in expected)
    assert (
        evaluation.accuracy
        == sum(row[1] == row[2] for row in expected) / len(expected)
        > 0.8
    )


def test_classifier_beats_majority_class_baseline_on_sample(spark, medium_dir):
    predictions = collect_sorted_rows(
        models.label_classifier_holdout(spark, medium_dir)
    )
    baseline_accuracy = max(
        Counter(label for _, label, _ in predictions).values()
    ) / len(predictions)
    assert (
        np.mean([label == predicted for _, label, predicted in predictions])
        > baseline_accuracy + 0.3
    )


@pytest.mark.parametrize("rows_per_task", [2_000_000, 40_000])
def test_topic_model_recovers_topics_with_single_or_multiple_blocks(
    large_cluster, topical, rows_per_task
):
    large_cluster.conf.set(settings.ROWS_PER_TASK, rows_per_task)
    articles_df = large_cluster.createDataFrame(topical.toArrow())
    model = themes.learn_topics(
        Features(articles_df, empty_stop_words_df(large_cluster)), themes=3, top=10
    )
    model_df = model.as_one_table()
    topics_by_theme = defaultdict(set)
    for theme, word in collect_sorted_rows(
        model_df.filter("kind = 'theme_word'").select("theme", "word")
    ):
        topics_by_theme[theme].add(word.rstrip("0123456789"))
    assert sorted(map(sorted, topics_by_theme.values())) == [
        [topic] for topic in sorted(TOPICS)
    ]

    weights_by_article = model_df.filter("kind = 'article_theme'").groupBy("article_id")
    actual = collect_sorted_rows(
        weights_by_article.agg(
            max_by("theme", "weight").alias("theme"), F.sum("weight").alias("total")
        )
    )
    assert [topics_by_theme[theme] for _, theme, _ in actual] == [
        {TOPICS[article_id % 3]} for article_id in range(900)
    ]
    assert [total for *_, total in actual] == pytest.approx([1] * 900)


def test_unsupervised_topics_align_with_sample_labels(spark, medium_dir):
    topic_weights_df = models.topic_model(spark, medium_dir).filter(
        "kind = 'article_theme'"
    )
    dominant_topics_df = topic_weights_df.groupBy("article_id").agg(
        max_by("theme", "weight").alias("theme")
    )
    labelled_df = (
        read_articles(spark, medium_dir)
        .filter("label BETWEEN 1 AND 4")
        .join(dominant_topics_df, "article_id")
    )
    contingency = np.array(
        collect_sorted_rows(labelled_df.crosstab("theme", "label").drop("theme_label"))
    )
    assert (
        contingency.max(axis=1).sum() / contingency.sum()
        > contingency.sum(axis=0).max() / contingency.sum() + 0.25
    )


def test_topic_model_row_counts_on_edge_case_articles(spark, odd_dir):
    features = Features(
        read_articles(spark, odd_dir), read_table(spark, odd_dir, "stop_words")
    )
    model = themes.learn_topics(features, steps=(3,))
    assert model.top_words.count() == 8 * 15
    assert model.mixes.count() == 8 * features.articles.count()


def test_suggestions_match_watch_term_topic_and_exclude_existing_terms(spark, topical):
    terms = [
        (1, "sport0"),
        (1, "sport0"),
        (1, "sport1"),
        (2, "trade0"),
        (2, "Space0"),
        (2, "unseen"),
        (3, None),
    ]
    no_context_df = create_df(
        spark, topical.schema.toDDL(), [(-1, None), (-2, "alone")]
    )
    vectors_df = word_vectors.learn_word_vectors(topical.union(no_context_df))
    actual = collect_sorted_rows(
        word_vectors.suggest_words(
            vectors_df, create_df(spark, "list_id bigint, term string", terms), size=5
        )
    )

    assert {row[:2] for row in actual} == {(1, "sport0"), (1, "sport1"), (2, "trade0")}
    for list_id, word, _, suggestion, similarity in actual:
        assert (
            suggestion[:5] == word[:5]
            and (list_id, suggestion) not in terms
            and 0 < similarity <= 1
        )


def test_embeddings_separate_topics_when_frequent_words_exceed_row_limit(
    large_cluster, topical
):
    large_cluster.conf.set(settings.ROWS_PER_TASK, 20_000)
    words, _, vectors = zip(
        *collect_sorted_rows(
            word_vectors.learn_word_vectors(
                large_cluster.createDataFrame(topical.toArrow())
            )
        )
    )
    nearest_indices = np.argsort(-np.array(vectors) @ np.array(vectors).T)[:, 1]
    assert all(
        word[:5] == words[neighbour_idx][:5]
        for word, neighbour_idx in zip(words, nearest_indices)
        if word[:5] in TOPICS
    )


def random_unit_vectors(count):
    vectors = np.random.default_rng(0).standard_normal((count, 6)).astype("f4")
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_vectors_df(spark, vectors):
    rows = [(str(i), 1, list(vector)) for i, vector in enumerate(vectors)]
    return create_df(spark, "word string, contexts bigint, vector array<float>", rows)


def test_suggests_ten_new_words_when_nearest_neighbours_are_already_listed(spark):
    vectors = random_unit_vectors(200)
    ranked_words = [str(i) for i in np.argsort(-vectors @ vectors[0])]
    terms = [
        (1, "0"),
        *[(2, word) for word in ranked_words[:11]],
        *[(3, word) for word in ranked_words[:100]],
    ]
    suggestions_df = word_vectors.suggest_words(
        create_vectors_df(spark, vectors),
        create_df(spark, "list_id bigint, term string", terms),
    )
    assert suggestions_df.count() == 10 * len(terms)
    suggested_words = [
        row[3] for row in collect_sorted_rows(suggestions_df.filter("word = '0'"))
    ]
    assert (
        suggested_words
        == ranked_words[1:11] + ranked_words[11:21] + ranked_words[100:110]
    )


@pytest.mark.parametrize("equal", [0, 1000])
def test_word_index_has_high_recall_with_and_without_duplicate_vectors(spark, equal):
    vectors = random_unit_vectors(3000)
    vectors[:equal] = vectors[0]
    vectors_df = create_vectors_df(spark, vectors)
    similarities = vectors @ vectors.T
    actual = collect_sorted_rows(
        WordIndex(vectors_df, bucket_size=64).nearest(
            vectors_df.select("word"), depth=3
        )
    )
    top3_thresholds = np.sort(similarities)[:, -4]
    assert len(actual) == 3 * len(vectors)
    assert all(
        abs(similarity - similarities[int(word), int(neighbour)]) < 1e-6
        for word, neighbour, similarity in actual
    )
    assert (
        np.mean(
            [
                similarity > top3_thresholds[int(word)] - 1e-6
                for word, _, similarity in actual
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("words", [1000, 8000])
def test_comparisons_scale_linearly_with_vocabulary_size(spark, words):
    vectors = random_unit_vectors(words)
    vectors[: words // 3] = vectors[0]
    bucket_sizes_df = (
        WordIndex(create_vectors_df(spark, vectors), tables=4, bucket_size=50)
        .buckets()
        .groupBy("bucket")
        .count()
    )
    assert (
        sum(size * size for _, size in collect_sorted_rows(bucket_sizes_df))
        == 4 * 50 * words
    )
