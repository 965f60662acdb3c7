"""Daily digests that show watchlist owners the articles matching their terms."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, desc, struct, unix_micros

from wordtide import settings
from wordtide.functions.dates import utc_date
from wordtide.functions.hashes import hash_bucket
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import skew_safe_left_join, prefilter_by_keys, split_join
from wordtide.operators.tokens import term_rows
from wordtide.operators.watchlists import watched_words
from wordtide.sources.dated import DatedTable
from wordtide.sources.scratch import materialize, materialize_with_metrics

_SCHEMA = "list_id bigint, rank int, article_id bigint, title string, matched_words array<string>, mentions bigint"
_CHOSEN = "list_id {}, day date, rank int, article_id {}, matched_words array<string>, mentions bigint"

# Estimated join fan-out: postings per watched word in each watchlist bucket, assuming a year of full digests.
_POSTINGS_PER_WORD = 4000


def daily_digests(
    articles: DataFrame, watch_terms: DataFrame, size: int = 10
) -> DataFrame:
    """Return the latest ``size`` distinct matching articles for each watchlist and UTC arrival ``day``.

    An article matches if it contains any watchlist word. Each row includes the article's ``rank``,
    ``title``, all ``matched_words`` from the watchlist and their total ``mentions``.

    An article in a watchlist's top N is also in the top N for each watchlist word it contains, so
    postings are limited to the top N per word and day before the join. They are shuffled once per
    bucket of watchlists rather than once per watchlist, and each bucket emits only its final digests.
    """
    spark = articles.sparkSession
    latest_first = [desc("received_at"), desc("article_id")]
    watchlist_words, metrics = materialize_with_metrics(
        watched_words(watch_terms), terms=count("*")
    )
    postings = term_rows(articles, keep=["article_id", "received_at"]).withColumn(
        "day", utc_date("received_at")
    )
    postings = top_per_group(
        prefilter_by_keys(postings, watchlist_words, ["word"]),
        ["word", "day"],
        latest_first,
        size,
    )
    posting = struct(
        unix_micros("received_at").alias("received_at"), "article_id", "count"
    )
    postings = postings.groupBy("word", "day").agg(
        collect_list(posting).alias("postings")
    )

    num_buckets = max(
        1, math.ceil(metrics["terms"] * size / settings.rows_per_task(spark))
    )
    watchlists_by_word = watchlist_words.groupBy(
        hash_bucket("list_id", slots=num_buckets).alias("block"), "word"
    )
    watchlists_by_word = watchlists_by_word.agg(
        collect_list(struct("list_id"))["list_id"].alias("lists")
    )
    candidates = split_join(
        watchlists_by_word, postings, ["word"], "block", fan_out=_POSTINGS_PER_WORD
    )
    candidates = candidates.repartition(
        settings.shuffle_partitions(spark), "block", "day"
    ).groupBy("block", "day")
    schema = _CHOSEN.format(
        dict(watchlist_words.dtypes)["list_id"], dict(articles.dtypes)["article_id"]
    )
    top_articles = materialize(
        candidates.applyInArrow(
            lambda words: _get_latest_per_watchlist(words, size), schema
        )
    )
    digests = skew_safe_left_join(
        top_articles,
        articles.select("article_id", "title"),
        ["article_id"],
        spread_by="list_id",
    )
    return digests.select(
        "list_id", "day", "rank", "article_id", "title", "matched_words", "mentions"
    )


def publish_digests(
    articles: DataFrame, watch_terms: DataFrame, path: str
) -> DataFrame:
    """Write digests partitioned by day, overwriting only days with new digests, and read the table back."""
    digests = daily_digests(articles, watch_terms)
    table = DatedTable(articles.sparkSession, path, _SCHEMA, "day")
    table.publish(digests.hint("rebalance", "day"))
    return table.read().select(digests.columns)


def _get_latest_per_watchlist(words: pa.Table, size: int) -> pa.Table:
    """Build one day's digests, without titles, from each ``word``, its ``postings`` and the ``lists`` containing it."""
    words = words.sort_by("word")
    postings_by_word = words["postings"].combine_chunks()
    watchlists_by_word = words["lists"].combine_chunks()
    postings = pa.RecordBatch.from_struct_array(postings_by_word.flatten())
    latest_first = pc.sort_indices(
        postings, [("received_at", "descending"), ("article_id", "descending")]
    )
    article_ids = postings["article_id"].take(latest_first).dictionary_encode("encode")
    recency_ranks = article_ids.indices.to_numpy()[np.argsort(latest_first.to_numpy())]
    list_ids = watchlists_by_word.flatten().dictionary_encode("encode")
    word_indices = watchlists_by_word.value_parent_indices().to_numpy()

    # Join each watchlist to the postings of its words. A stable sort preserves word order within each match.
    posting_counts = postings_by_word.value_lengths().to_numpy()[word_indices]
    end_offsets = postings_by_word.offsets.to_numpy()[1:][word_indices]
    posting_indices = np.arange(posting_counts.sum()) + np.repeat(
        end_offsets - np.cumsum(posting_counts), posting_counts
    )
    match_keys = (
        np.repeat(list_ids.indices.to_numpy().astype(np.int64), posting_counts)
        * len(recency_ranks)
        + recency_ranks[posting_indices]
    )
    posting_indices = posting_indices[np.argsort(match_keys, kind="stable")]
    unique_keys, words_per_match = np.unique(match_keys, return_counts=True)
    list_indices, article_indices = np.divmod(unique_keys, len(recency_ranks))
    ranks = np.arange(1, len(list_indices) + 1) - np.searchsorted(
        list_indices, list_indices
    )

    top_n_mask = ranks <= size
    posting_indices = posting_indices[np.repeat(top_n_mask, words_per_match)]
    offsets = np.append(0, np.cumsum(words_per_match[top_n_mask]))
    matched_words = (
        words["word"]
        .combine_chunks()
        .take(postings_by_word.value_parent_indices().take(posting_indices))
    )
    return pa.table(
        {
            "list_id": list_ids.dictionary.take(list_indices[top_n_mask]),
            "day": pa.repeat(words["day"][0], len(offsets) - 1),
            "rank": ranks[top_n_mask].astype(np.int32),
            "article_id": article_ids.dictionary.take(article_indices[top_n_mask]),
            "matched_words": pa.ListArray.from_arrays(offsets, matched_words),
            "mentions": np.add.reduceat(
                postings["count"].to_numpy()[posting_indices], offsets[:-1]
            ),
        }
    )
