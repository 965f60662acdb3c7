"""Apply corrections and retractions to stored articles and published word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from wordtide.functions.numbers import total
from wordtide.functions.ranges import IDS_PER_RANGE, id_range
from wordtide.operators.counting import COUNTS_SCHEMA
from wordtide.operators.ranking import top_per_group
from wordtide.operators.tokens import word_rows
from wordtide.sources.keyed import KeyedTable
from wordtide.sources.scratch import materialize

# Supported change kinds; revisions of any other kind are ignored.
CORRECT, RETRACT = "correct", "retract"

_ARTICLE_COLUMNS = ["article_id", "label", "title", "description"]
_REVISION_TYPES = {
    "revision_id": "bigint",
    "revised_at": "timestamp",
    "change_kind": "string",
}
_STORE_SCHEMA = (
    "article_id bigint, label bigint, title string, description string, "
    "revision_id bigint, revised_at timestamp, change_kind string"
)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest correction or retraction per article, breaking ties by highest ``revision_id``."""
    applicable = revisions.filter(col("change_kind").isin(CORRECT, RETRACT))
    return top_per_group(
        applicable, ["article_id"], [desc("revised_at"), desc("revision_id")], 1
    ).drop("rank")


class ArticleStore:
    """A keyed table holding the current version of each article.

    The table is range-partitioned by id; ``ids_per_range`` must not change after the first write. A merge
    reads only the affected partitions and writes only the changed articles. Retracted articles are kept
    as tombstones so that an older, late-arriving correction cannot restore them.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = IDS_PER_RANGE
    ):
        self._table = KeyedTable(
            spark,
            path,
            _STORE_SCHEMA,
            ["article_id"],
            id_range("article_id", ids_per_range),
        )

    def unknown(self, articles: DataFrame) -> DataFrame:
        """Return the articles not yet in the store, deduplicated by ``article_id``."""
        deduplicated = articles.select(*_ARTICLE_COLUMNS).dropDuplicates(["article_id"])
        return deduplicated.join(
            self._table.read_around(articles), "article_id", "left_anti"
        )

    def pending(self, revisions: DataFrame) -> DataFrame:
        """Return each article's latest revision, unless it or a newer one has already been applied."""
        version = struct("revised_at", "revision_id")
        revised = self._table.read_around(revisions).dropna(subset="revision_id")
        applied = revised.select("article_id", version.alias("applied"))
        candidates = get_latest_revisions(revisions).join(applied, "article_id", "left")
        return candidates.filter(
            col("applied").isNull() | (version > col("applied"))
        ).drop("applied")

    def add(self, articles: DataFrame, batch: str) -> None:
        """Insert new articles; ``articles`` may contain duplicates."""
        null_revision_cols = {
            name: lit(None).cast(data_type)
            for name, data_type in _REVISION_TYPES.items()
        }
        self._table.upsert(
            self.unknown(articles).withColumns(null_revision_cols), batch
        )

    def merge(self, revisions: DataFrame, batch: str) -> None:
        """Upsert the pending revisions, soft-deleting retracted articles."""
        self._table.upsert(self.pending(revisions), batch)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return the non-retracted articles with their last applied ``revision_id``.

        If ``around`` is given, read only the partitions covering its ``article_id`` values.
        """
        stored = (
            self._table.read() if around is None else self._table.read_around(around)
        )
        return stored.filter(~col("change_kind").eqNullSafe(RETRACT)).select(
            *_ARTICLE_COLUMNS, "revision_id"
        )


class IncrementalWordCounts:
    """A word count table that is updated incrementally, without recounting unchanged articles."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, COUNTS_SCHEMA, ["word"])

    def add(self, articles: DataFrame, batch: str) -> None:
        """Add the word counts of previously uncounted articles; ``articles`` may contain duplicates."""
        added = word_rows(articles.dropDuplicates(["article_id"])).withColumn(
            "count", lit(1)
        )
        self._table.replace(
            self.read()
            .unionByName(added)
            .groupBy("word")
            .agg(F.sum("count").alias("count")),
            batch,
        )

    def adjust(
        self, articles: DataFrame, revisions: DataFrame, batch: str
    ) -> DataFrame:
        """Apply the count deltas from ``revisions``; ``articles`` must hold the currently counted texts.

        Words whose count drops to 0 are deleted. Returns ``old_count``, ``new_count`` and ``delta`` for
        each changed word. Replaying a batch is a no-op.
        """
        latest = get_latest_revisions(revisions.filter(lit(not self._table.has(batch))))
        superseded = articles.dropDuplicates(["article_id"]).join(
            latest, "article_id", "left_semi"
        )
        deltas = superseded.select("description", lit(-1).alias("delta")).union(
            latest.filter(col("change_kind") == CORRECT).select("description", lit(1))
        )
        by_word = (
            self.read()
            .unionByName(word_rows(deltas, keep=["delta"]), allowMissingColumns=True)
            .groupBy("word")
        )
        merged = materialize(
            by_word.agg(
                total("count").alias("old_count"), total("delta").alias("delta")
            )
        )

        new_count = col("old_count") + col("delta")
        self._table.replace(
            merged.filter(new_count > 0).select("word", new_count.alias("count")), batch
        )
        return merged.filter(col("delta") != 0).select(
            "word", "old_count", new_count.alias("new_count"), "delta"
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read()


class CurrentSnapshot:
    """The current ``articles`` and their word ``counts``, kept in sync across batches."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.articles = ArticleStore(spark, f"{base_dir}/articles")
        self.counts = IncrementalWordCounts(spark, f"{base_dir}/counts")

    def update(
        self, articles: DataFrame, revisions: DataFrame, batch: str
    ) -> DataFrame:
        """Ingest a batch of articles and revisions; return the counts changed by the revisions.

        Each step updates the counts first, because they depend on the store's state before the write.
        After an interruption, retry the same batch before any other; completed steps are skipped.
        """
        articles_batch = f"articles-{batch}"
        revisions_batch = f"revisions-{batch}"
        self.counts.add(self.articles.unknown(articles), articles_batch)
        self.articles.add(articles, articles_batch)
        changed = self.counts.adjust(
            self.articles.read(around=revisions),
            self.articles.pending(revisions),
            revisions_batch,
        )
        self.articles.merge(revisions, revisions_batch)
        return changed
