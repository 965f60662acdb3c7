"""Clustering of spelling variants by edit distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
)

from wordtide.functions.hashes import digest
from wordtide.operators.components import connected_components
from wordtide.operators.skew import with_group_totals
from wordtide.sources.scratch import materialize
from wordtide.sources.tables import repartition_small_scan


def variant_groups(counts: DataFrame, min_length: int = 7) -> DataFrame:
    """Group words transitively connected by single-character edits, with the most frequent as ``main_word``.

    Only words of at least ``min_length`` letters, all a-z, are considered. Words without variants are omitted.
    """
    eligible = counts.filter(
        (length("word") >= min_length) & ~col("word").rlike("[^a-z]")
    )
    vocabulary = materialize(eligible.withColumn("node", monotonically_increasing_id()))
    members = materialize(
        vocabulary.join(
            connected_components(_one_edit_edges(repartition_small_scan(vocabulary))),
            "node",
        )
    )
    groups = with_group_totals(
        members,
        ["component"],
        spread_by="node",
        main_word=F.min(struct(-col("count"), "word"))["word"],
        group_size=count("*"),
        group_count=F.sum("count"),
    )
    return groups.select("word", "count", "main_word", "group_size", "group_count")


def _one_edit_edges(vocabulary: DataFrame) -> DataFrame:
    """Build enough edges to connect all words at edit distance 1, without enumerating every pair.

    Each ``stem`` is a word with the letter at position ``gap`` deleted; gap 0 means no deletion. Words
    with the same stem and gap differ by a substitution, and a word equal to the stem differs from the
    others by an insertion. Each word is linked to one representative per stem and gap. At most 26 words
    share a stem and gap. Stems are shuffled as digests, so shuffle size is linear in word length.
    """
    # Binary values are sliced by offset, whereas a string would be scanned character by character for every deletion.
    word_bytes = col("word").cast("binary")
    delete_pos = col("gap")
    deletions = vocabulary.withColumn("gap", explode(sequence(lit(0), length("word"))))
    stem = concat(
        substring(word_bytes, 1, delete_pos - 1),
        substring(word_bytes, delete_pos + 1, length(word_bytes)),
    )
    stem_hashes = deletions.select("node", "gap", digest(stem).alias("stem")).select(
        "node", "gap", "stem.*"
    )

    exact_match_node = F.min(when(delete_pos == 0, col("node"))).over(
        Window.partitionBy("high", "low")
    )
    substitution_node = F.min("node").over(Window.partitionBy("high", "low", "gap"))
    candidates = stem_hashes.withColumn("whole_word", exact_match_node)
    edges = candidates.select(
        col("node").alias("a"), coalesce("whole_word", substitution_node).alias("b")
    )
    return edges.filter(col("a") != col("b"))
