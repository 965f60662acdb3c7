"""Cluster near-duplicate documents by exact word shingle similarity, without materializing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from wordtide.functions.hashes import digest, hash_bucket
from wordtide.functions.numbers import total
from wordtide.llm.set_join import join_similar_sets
from wordtide.llm.shingles import (
    min_overlap,
    set_summary,
    estimate_shared_shingles,
    shingle_set,
)
from wordtide.operators.components import connected_components
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import (
    MAX_SLOT_ENTRIES,
    Lookup,
    prefilter_by_keys,
    with_group_totals,
)
from wordtide.sources.scratch import materialize, materialize_with_metrics

_SET_HASH_COLUMNS = ["high", "low"]


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    subset_size: int = 2,
    boundary: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Each text becomes a set of ``shingle_size``-word shingles, with A-Z lowercased; shorter texts form one
    shingle. Two rows match if their Jaccard similarity is at least ``threshold``. ``n_links`` counts a
    row's matches, and ``component_id`` is the smallest ID in its connected component, including its own.

    Identical sets are deduplicated before the join. A prefilter drops sets with too many unique shingles
    to match any other, and ``join_similar_sets`` compares the rest using ``subset_size`` and ``boundary``.
    The only approximation is that shingles are compared by 64-bit hash.

    Null or blank texts have an empty set and match nothing. Duplicate rows are all returned and match each
    other. Rows with a null ID match normally, and a component containing only such rows has a null ID.
    Empty input returns no rows, and other columns are ignored. ``docs`` is scanned three times.
    """
    grouped = _assign_similarity_groups(
        docs, threshold, shingle_size, subset_size, boundary, id_col, text_col
    )
    return grouped.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each ``similarity_groups`` component, preserving all columns.

    If several rows in a component share that ID, only one is kept. Null or blank texts match nothing and are
    all kept. A bounded-size broadcast filter lets most unmatched rows skip the shuffle.
    """
    grouped = _assign_similarity_groups(
        docs, threshold, shingle_size, 2, None, id_col, text_col
    ).filter(col("n_links") > 0)
    is_first = col("doc_id").eqNullSafe(col("component_id")).alias("is_first")
    matched = materialize(grouped.select("identity", "component", is_first).distinct())
    representatives = (
        matched.filter("is_first")
        .groupBy("component")
        .agg(F.min("identity").alias("identity"))
    )
    keep_flags = matched.join(
        representatives.select("identity", lit(True).alias("stays")), "identity", "left"
    )

    rows = docs.select(
        struct("*").alias("row"), _row_fingerprint(col(id_col), col(text_col))
    )
    bucket = hash_bucket("identity", slots=MAX_SLOT_ENTRIES)
    matched_buckets = broadcast(matched.select(bucket.alias("slot")).distinct())
    is_candidate = (bucket == col("slot")) & col("row")[text_col].rlike(
        r"[^\x20\x09-\x0D]"
    )
    candidates = top_per_group(
        rows.join(matched_buckets, is_candidate, "left_semi"),
        ["identity"],
        [col("identity")],
        1,
    )
    candidates = candidates.join(keep_flags, "identity", "left").filter(
        col("component").isNull() | col("stays")
    )
    return (
        rows.join(matched_buckets, is_candidate, "left_anti")
        .select("row.*")
        .union(candidates.select("row.*"))
    )


def _row_fingerprint(doc_id: Column, text: Column) -> Column:
    """Return a hash that identifies a row by its ID and text."""
    return digest(struct(doc_id.cast("bigint"), doc_id.isNull(), text)).alias(
        "identity"
    )


def _assign_similarity_groups(
    docs: DataFrame,
    threshold: float,
    shingle_size: int,
    subset_size: int,
    boundary: int | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity``, ``size``, ``component``, ``component_id`` and ``n_links``."""
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1 or shingle_size < 1 or subset_size < 1:
        raise ValueError(
            "threshold must be a share above 0, and width and subset_size positive"
        )
    texts = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        col(text_col).alias("text"),
        _row_fingerprint(col(id_col), col(text_col)),
    )
    doc_summaries = materialize(
        texts.withColumn("set", set_summary("text", shingle_size)).select(
            "doc_id", "identity", "set.*"
        )
    )
    sets = doc_summaries.groupBy(*_SET_HASH_COLUMNS, "size").agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.min("identity").alias("identity"),
    )
    sets, metrics = materialize_with_metrics(
        sets.withColumn("node", monotonically_increasing_id()), size=total("size")
    )

    candidates = sets.join(
        estimate_shared_shingles(texts, shingle_size, metrics["size"]), "high"
    )
    candidates = candidates.filter(
        col("shared") >= min_overlap(col("size"), min_similarity)
    )
    candidates = materialize(candidates.select("identity", "node", "size", "copies"))
    candidate_texts = prefilter_by_keys(
        texts.drop("doc_id"), candidates, ["identity"]
    ).dropDuplicates(["identity"])
    candidates = candidate_texts.join(candidates, "identity").withColumn(
        "elements", shingle_set("text", shingle_size)
    )
    # Two Python UDFs in one stage would double the Python workers, which live until the application ends.
    links = join_similar_sets(
        materialize(candidates.drop("identity", "text")),
        min_similarity,
        subset_size,
        boundary,
    )

    rows = Lookup(_with_components(sets, links), _SET_HASH_COLUMNS, "copies").join(
        doc_summaries, spread_by="identity"
    )
    has_words = col("size") > 0
    return rows.withColumns(
        {
            "component_id": when(has_words, col("component_id")).otherwise(
                col("doc_id")
            ),
            "n_links": when(has_words, col("copies") - 1 + col("links")).otherwise(0),
        }
    )


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``copies``, ``links`` (matching rows in other sets), ``component`` and ``component_id``."""
    edges = links.filter(col("node") != col("root")).select(
        col("node").alias("a"), col("root").alias("b")
    )
    components = connected_components(edges).join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    components = materialize(components.join(sets.select("node", "first_id"), "node"))
    components = with_group_totals(
        components, ["component"], "node", component_id=F.min("first_id")
    ).drop("first_id")
    return sets.join(components, "node", "left").select(
        *_SET_HASH_COLUMNS,
        "copies",
        coalesce("links", lit(0)).alias("links"),
        coalesce("component", "node").alias("component"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
