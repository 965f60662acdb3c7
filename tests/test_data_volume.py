"""Tests that expensive steps limit shuffle volume and intermediate storage without changing their results."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, count

from tests.support import utc_timestamp, create_df, collect_sorted_rows
from wordtide import settings
from wordtide.jobs import digests
from wordtide.models import clusters, themes
from wordtide.models.block_matrix import Block
from wordtide.models.context_matrix import ContextMatrix
from wordtide.models.features import Features
from wordtide.operators import keywords
from wordtide.operators.neighbours import WordIndex
from wordtide.operators.skew import Lookup, with_group_totals
from wordtide.sources.scratch import WorkingTable


def generate_articles(spark, num_articles, vocabulary):
    """Generate synthetic articles of up to 12 words such as 'w07', returning their word ID lists and a DataFrame."""
    rng = random.Random(0)
    texts = [
        rng.choices(range(vocabulary), k=rng.randint(0, 12))
        for _ in range(num_articles)
    ]
    rows = [
        (article_id, " ".join(f"w{word_id:02}" for word_id in text))
        for article_id, text in enumerate(texts)
    ]
    return texts, create_df(spark, "article_id bigint, description string", rows)


def test_pairs_counted_once_in_packed_blocks_yield_full_context_matrix(large_cluster):
    large_cluster.conf.set(settings.ROWS_PER_TASK, 400)
    texts, articles_df = generate_articles(large_cluster, 80, vocabulary=12)
    counts = np.zeros((12, 12))
    for text in texts:
        for pos, word_id in enumerate(text):
            np.add.at(counts[word_id], text[pos + 1 : pos + 5], 1)
    counts += counts.T
    marginals = counts.sum(axis=0)
    expected = np.log(
        np.maximum(
            counts * (marginals**0.75).sum() / marginals**0.75 / marginals[:, None], 1
        )
    )

    matrix = ContextMatrix(articles_df, window=4)
    one_hot = array(
        *[(col("word") == f"w{word_id:02}").cast("double") for word_id in range(12)]
    )
    product_df = matrix.by_word(
        matrix.vocabulary.select("key", one_hot.alias("weights")), np.eye(12)
    )
    _, totals, actual = zip(
        *collect_sorted_rows(
            product_df.join(matrix.vocabulary, "key").select(
                "word", "contexts", "weights"
            )
        )
    )
    assert list(totals) == marginals.tolist()
    assert np.array(actual) == pytest.approx(expected, abs=1e-6)


def test_single_word_search_shuffles_only_vectors_in_its_buckets(spark):
    points = np.random.default_rng(0).standard_normal((1000, 6)).tolist()
    vectors_df = create_df(
        spark,
        "word string, vector array<float>",
        [(str(i), vector) for i, vector in enumerate(points)],
    )
    index = WordIndex(vectors_df, tables=4, bucket_size=50)
    assert (
        index.buckets(words=create_df(spark, "word string", [("7",)])).count() == 4 * 50
    )


def test_working_table_replace_deletes_previous_files(spark):
    table = WorkingTable(spark)
    previous_files = [
        Path(urlparse(file).path) for file in table.replace(spark.range(5)).inputFiles()
    ]
    assert collect_sorted_rows(table.replace(spark.range(2))) == [(0,), (1,)]
    assert previous_files and not any(file.exists() for file in previous_files)


def test_clustering_joins_weights_once_per_task_not_per_block_or_term(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(settings.ROWS_PER_TASK, 1000)
    features = Features(
        generate_articles(session, 600, vocabulary=20)[1],
        create_df(session, "word string", []),
    )
    join_input_counts, original_join = [], Lookup.join

    def spy_join(lookup, rows, spread_by):
        if lookup.keys == ["feature"]:
            join_input_counts.append(rows.count())
        return original_join(lookup, rows, spread_by)

    monkeypatch.setattr(Lookup, "join", spy_join)
    assert (
        clusters.cluster_articles(features, clusters=2, tolerance=1).count()
        == features.articles.count()
    )
    assert max(join_input_counts) <= 20 * spark.sparkContext.defaultParallelism


def test_watchlists_with_shared_words_do_not_duplicate_postings(spark, monkeypatch):
    rows = [
        (i, utc_timestamp("2025-01-06 10:30"), f"title {i}", "b a b") for i in range(30)
    ]
    articles_df = create_df(
        spark,
        "article_id bigint, received_at timestamp, title string, description string",
        rows,
    )
    terms_df = create_df(
        spark,
        "list_id bigint, term string",
        [(list_id, word) for list_id in range(200) for word in "ab"],
    )
    joined_dfs, original_join = [], digests.split_join

    def spy_join(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(digests, "split_join", spy_join)
    actual = collect_sorted_rows(
        digests.daily_digests(articles_df, terms_df).drop("day")
    )
    expected_digest = [
        (rank, 30 - rank, f"title {30 - rank}", ["a", "b"], 3) for rank in range(1, 11)
    ]
    assert actual == [
        (list_id, *row) for list_id in range(200) for row in expected_digest
    ]
    assert [df.count() for df in joined_dfs] == [2]


def test_topic_inference_looks_up_probabilities_once_across_iterations(monkeypatch):
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 3, (40, 15)).astype(float)
    word_probs = rng.random((4, 15))
    counts = counts[np.argsort(np.count_nonzero(counts, axis=1))]
    expected = np.ones((4, 40))
    for _ in range(8):
        expected = (
            expected * (word_probs @ (counts / (expected.T @ word_probs)).T) + 0.5
        )

    lookups, original_bands = [], Block.bands
    monkeypatch.setattr(
        Block,
        "bands",
        lambda block, values: lookups.append(values) or original_bands(block, values),
    )
    rows = pa.table({"row": np.arange(40)})
    lengths = np.count_nonzero(counts, axis=1)
    block = Block(rows, lengths, counts.nonzero()[1], counts[counts > 0], word_probs)
    assert themes.infer_topic_mixtures(block, word_probs) == pytest.approx(
        expected / expected.sum(axis=0)
    )
    assert len(lookups) == 1


def test_only_rare_keys_are_shuffled_when_lookup_is_too_large_to_broadcast(
    large_cluster, monkeypatch
):
    large_cluster.conf.set(settings.BROADCAST_BYTES, 4000)
    keys = ["hot"] * 4000 + [None] * 2000 + [f"key{i}" for i in range(3000)]
    shuffled_row_counts = []
    original_split = Lookup.split

    def spy_split(lookup, rows, spread_by):
        shuffled_row_counts.append(rows.count())
        return original_split(lookup, rows, spread_by)

    monkeypatch.setattr(Lookup, "split", spy_split)
    df = create_df(large_cluster, "id int, key string", enumerate(keys))
    actual = collect_sorted_rows(
        with_group_totals(df, ["key"], spread_by="id", size=count("*"))
    )
    assert actual == [
        (i, key, {"hot": 4000, None: 2000}.get(key, 1)) for i, key in enumerate(keys)
    ]
    assert shuffled_row_counts == [3000]


def test_ranks_only_keyword_candidates_including_ties(spark, monkeypatch):
    articles_df = create_df(
        spark,
        "article_id bigint, description string",
        [(1, "x y z c b a a"), (2, "x y z d e")],
    )
    ranked_row_counts = []
    original_top = keywords.top_per_group
    monkeypatch.setattr(
        keywords,
        "top_per_group",
        lambda df, *args: ranked_row_counts.append(df.count())
        or original_top(df, *args),
    )
    actual = collect_sorted_rows(keywords.article_keywords(articles_df, size=2))
    assert [row[:3] for row in actual] == [
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 1, "d"),
        (2, 2, "e"),
    ]
    assert ranked_row_counts == [5]
