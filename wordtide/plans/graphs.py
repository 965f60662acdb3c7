"""Reports based on word graphs."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import spelling, word_graph
from wordtide.plans.counts import word_count_all
from wordtide.plans.sql import ARTICLES, STOP_WORDS, trigrams_sql
from wordtide.sources.tables import read_articles, read_deliveries, read_table


def _edges_sql(table: str) -> str:
    return f"""(
        SELECT word, neighbour, count(*) AS weight FROM (
            SELECT unnest([a, b]) AS word, unnest([b, a]) AS neighbour FROM {trigrams_sql(table)}
            WHERE a <> b AND a NOT IN {STOP_WORDS} AND b NOT IN {STOP_WORDS}
        ) GROUP BY ALL
    )"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by PageRank on the co-occurrence graph, as an alternative to raw counts."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return word_graph.rank_words(
        word_graph.build_word_edges(read_deliveries(spark, data_dir), stop_words)
    )


WORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY word) AS part, count(DISTINCT word) OVER () AS words
    FROM {_edges_sql("news_articles")}
), scores(word, links, score, step) AS (
    SELECT word, count(*), 1 / words, 0 FROM edges GROUP BY word, words
    UNION ALL
    SELECT neighbour, count(*), 0.15 / words + 0.85 * sum(score * part), step + 1
    FROM scores JOIN edges USING (word) WHERE step < 20 GROUP BY neighbour, words, step
)
SELECT word, links, score FROM scores WHERE step = 20
"""


def target_association_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand a target list by traversing the co-occurrence graph from 'president' and 'asia'."""
    stop_words = read_table(spark, data_dir, "stop_words")
    edges = word_graph.build_word_edges(
        read_articles(spark, data_dir), stop_words, min_weight=2
    )
    return word_graph.association_hops(edges, ["president", "asia"])


TARGET_ASSOCIATION_HOPS_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED (SELECT * FROM {_edges_sql(ARTICLES)} WHERE weight >= 2),
reached(target, word, hops, via) USING KEY (target, word) AS (
    SELECT target, target, 0, target FROM (VALUES ('president'), ('asia')) targets(target)
    UNION ALL
    SELECT front.target, neighbour, front.hops + 1, min(front.word)
    FROM reached front JOIN edges ON edges.word = front.word
    ANTI JOIN recurring.reached seen ON seen.target = front.target AND seen.word = neighbour
    GROUP BY front.target, neighbour, front.hops
)
SELECT * FROM reached WHERE hops > 0
"""


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group words that differ by typos and sum their counts under the most frequent spelling."""
    return spelling.variant_groups(word_count_all(spark, data_dir))
