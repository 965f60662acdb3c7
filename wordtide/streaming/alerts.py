"""Streaming jobs for mention sessions, watchlist alerts and revision alerts."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    lit,
    map_from_entries,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from wordtide.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    period_start,
    utc_date,
)
from wordtide.functions.ranges import id_range, time_range
from wordtide.functions.text import TARGET_WORDS, target_counts, words
from wordtide.jobs.revisions import CORRECT, RETRACT
from wordtide.operators.counting import COUNTS_SCHEMA
from wordtide.operators.milestones import milestone_days, milestone_moments
from wordtide.operators.sessions import SESSION_KEY, session_changes, session_fragments
from wordtide.operators.skew import prefilter_by_keys, split_join
from wordtide.operators.tokens import word_rows
from wordtide.operators.watchlists import watched_words
from wordtide.sources.day_log import DayLog
from wordtide.sources.keyed import KeyedTable
from wordtide.sources.scratch import cached
from wordtide.sources.timeline import Timeline
from wordtide.streaming.job import StreamJob, deduplicate_stream


class MentionSessions(StreamJob):
    """Sessionize mentions by source and target word from a stream of articles.

    The sessions table is the only state. A late article can extend a session or merge two, which
    Spark's session windows allow only until a watermark closes them. Each batch looks back only as far
    as its earliest article and upserts only the sessions that changed.
    """

    schema = "source_id bigint, word string, first_at timestamp, last_at timestamp, records bigint, count bigint"
    keys = (*SESSION_KEY, "first_at")
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, targets: Sequence[str] = TARGET_WORDS
    ):
        super().__init__(spark, folder)
        self._targets = targets

    def ranged_by(self) -> Column:
        return time_range("first_at")

    def transform(self, articles_df: DataFrame) -> DataFrame:
        return articles_df.select("source_id", "published_at", "description")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(session_fragments(batch_df, self._targets)) as fragments_df:
            (min_micros,) = fragments_df.agg(unix_micros(F.min("first_at"))).first()
            if min_micros is not None:
                recent_df = self.read().filter(
                    col("last_at")
                    >= timestamp_micros(lit(min_micros - MICROS_PER_HOUR))
                )
                self.table.upsert(
                    session_changes(recent_df, fragments_df), str(batch_id)
                )

    def read(self) -> DataFrame:
        return self.table.read().filter(col("records") > 0)


class WatchlistAlerts(StreamJob):
    """Emit an alert per watchlist whenever a watched word's count reaches 10, 100, 1,000 and so on.

    ``reached_at`` is based on ``received_at``, not processing order: an article that is processed late
    moves subsequent alerts earlier. A word added to the watchlists later is counted from that point on.

    Each batch updates the total and daily counts of the words it contains. These identify the days with
    threshold crossings that the batch may have affected, and only those days are read from the mention log.
    """

    schema = "list_id bigint, word string, threshold bigint, reached_at timestamp"
    keys = ("list_id", "word", "threshold")
    output_mode = "append"
    lookup_tables = ("watch_terms",)

    def __init__(self, spark: SparkSession, folder: str, watch_terms: DataFrame):
        super().__init__(spark, folder)
        self._watch_terms = watch_terms
        self._mentions = DayLog(
            spark, f"{folder}/mentions", f"{COUNTS_SCHEMA}, received_at timestamp"
        )
        daily_schema = f"{COUNTS_SCHEMA}, midnight timestamp"
        self._daily = KeyedTable(
            spark,
            f"{folder}/daily",
            daily_schema,
            ["word", "midnight"],
            time_range("midnight"),
        )
        self._totals = KeyedTable(spark, f"{folder}/totals", COUNTS_SCHEMA, ["word"])

    def transform(self, articles_df: DataFrame) -> DataFrame:
        dedup_df = deduplicate_stream(
            articles_df.select("article_id", "received_at", "description"), "article_id"
        )
        return prefilter_by_keys(
            word_rows(dedup_df, keep=["received_at"]),
            watched_words(self._watch_terms),
            ["word"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = str(batch_id)
        counts_df = batch_df.groupBy("word", "received_at").count()
        days = self._mentions.add(
            counts_df.withColumn("day", utc_date("received_at")), batch
        )
        if not days:
            return
        log_df = self._mentions.read(days, batch).withColumn(
            "midnight", period_start("received_at", MICROS_PER_DAY)
        )
        with cached(
            log_df.groupBy("word", "midnight").agg(F.sum("count").alias("count")),
            on_disk=True,
        ) as delta_df:
            (min_range,) = delta_df.agg(F.min(time_range("midnight"))).first()
            ranges = range(min_range, sys.maxsize)
            self._daily.upsert(
                _increment_counts(
                    self._daily.read(ranges), delta_df, ["word", "midnight"]
                ),
                batch,
            )
            self._totals.upsert(
                _increment_counts(self._totals.read(), delta_df, ["word"]), batch
            )

            daily_df = self._daily.read(ranges).join(
                delta_df.groupBy("word").agg(F.min("midnight").alias("first")), "word"
            )
            self._update_alerts(daily_df.filter(col("midnight") >= col("first")), batch)

    def _update_alerts(self, daily_df: DataFrame, batch: str) -> None:
        """Upsert alerts for the thresholds crossed on the affected days in ``daily_df``."""
        with cached(milestone_days(daily_df, self._totals.read())) as milestones_df:
            (crossing_days,) = milestones_df.agg(
                collect_set(utc_date(timestamp_micros("start")))
            ).first()
            with milestone_moments(
                self._mentions.read(crossing_days), milestones_df
            ) as crossings_df:
                self.table.upsert(
                    split_join(
                        watched_words(self._watch_terms),
                        crossings_df,
                        ["word"],
                        "list_id",
                    ),
                    batch,
                )


def _increment_counts(
    counts_df: DataFrame, delta_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the incremented ``count`` for each key in ``delta_df``."""
    joined_df = (
        delta_df.groupBy(keys)
        .agg(F.sum("count").alias("added"))
        .join(counts_df, keys, "left")
    )
    return joined_df.withColumn("count", zeroifnull("count") + col("added"))


class RevisionAlerts(StreamJob):
    """Alert on revisions that change a target word's count within 48 hours of the article's arrival.

    Joins an article stream with a revision stream; either side of a match may arrive first. Both are
    reduced to their target counts and stored in a ``Timeline``. Unlike a stream-stream join without a
    watermark, this keeps no rows in memory and spreads heavily revised articles across tasks to limit skew.
    """

    schema = "revision_id bigint, word string, article_id bigint, old_count bigint, new_count bigint"
    keys = ("revision_id", "word")
    output_mode = "append"
    feed_tables = ("news_articles", "article_revisions")

    _REACH = 48 * MICROS_PER_HOUR
    _EVENTS = "article_id bigint, revision_id bigint, at timestamp, counts array<struct<word:string,count:bigint>>"

    def __init__(
        self, spark: SparkSession, folder: str, targets: Sequence[str] = TARGET_WORDS
    ):
        super().__init__(spark, folder)
        self._targets = targets
        self._events = Timeline(spark, f"{folder}/events", self._EVENTS, "at")

    def ranged_by(self) -> Column:
        return id_range("revision_id")

    def transform(self, articles_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        def to_events(stream_df: DataFrame, key: str, time_column: str) -> DataFrame:
            words_df = stream_df.withColumn(
                "words", words("description", among=self._targets)
            )
            counts = target_counts("words", self._targets).alias("counts")
            return deduplicate_stream(
                words_df.select(
                    *{key, "article_id"}, col(time_column).alias("at"), counts
                ),
                key,
            )

        change_kind = col("change_kind")
        new_text = when(change_kind == CORRECT, col("description"))
        changes_df = revisions_df.filter(change_kind.isin(CORRECT, RETRACT)).withColumn(
            "description", new_text
        )
        return to_events(articles_df, "article_id", "received_at").unionByName(
            to_events(changes_df, "revision_id", "revised_at"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_micros = self._events.add(batch_df, batch_id)
        if min_micros is None:
            return
        recent_df = self._events.since(min_micros - self._REACH)
        is_new = col("batch") == batch_id
        articles_df = recent_df.filter(col("revision_id").isNull())
        revisions_df = recent_df.dropna(subset="revision_id")
        alerts_df = self._changes(revisions_df.filter(is_new), articles_df).union(
            self._changes(revisions_df.filter(~is_new), articles_df.filter(is_new))
        )
        self.table.upsert(alerts_df, str(batch_id))

    def _changes(self, revisions_df: DataFrame, articles_df: DataFrame) -> DataFrame:
        base_df = articles_df.select(
            "article_id",
            col("at").alias("received_at"),
            col("counts").alias("original"),
        )
        joined_df = split_join(
            revisions_df, base_df, ["article_id"], spread_by="revision_id"
        )
        in_window_df = joined_df.filter(
            F.abs(unix_micros("at") - unix_micros("received_at")) <= self._REACH
        )
        counts_df = in_window_df.select(
            "revision_id",
            "article_id",
            "original",
            inline("counts").alias("word", "new_count"),
        )
        comparison_df = counts_df.withColumn(
            "old_count", try_element_at(map_from_entries("original"), "word")
        )
        return comparison_df.filter(col("old_count") != col("new_count"))
