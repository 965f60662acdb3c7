"""Exact, size-aware Jaccard set similarity join.

Candidates are generated from fixed-size subsets for small sets and from posting lists for large sets,
with a cost-based size boundary. See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018). Both paths use prefix filtering: similar sets must share some of their rarest elements.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide import settings
from wordtide.functions.hashes import digest, hash_bucket
from wordtide.llm.arrays import even_slices, run_indices, is_run_start
from wordtide.llm.shingles import min_overlap
from wordtide.operators.skew import Lookup, with_group_totals
from wordtide.sources.scratch import materialize

# Approximate cost of shuffling one signature, relative to scanning one posting list entry within a task.
_SIGNATURE_COST = 1000.0

_POSTING_LIST_SCHEMA = "holders bigint, members array<struct<node: bigint, size: bigint, copies: bigint>>, elements array<bigint>"
_BLOCK_ELEMENTS = 1 << 20
_TILE_SETS = 1024
_LISTS_PER_BATCH = 1024


def join_similar_sets(
    sets: DataFrame, threshold: Fraction, subset_size: int, boundary: int | None = None
) -> DataFrame:
    """Self-join distinct, non-empty ``sets`` (``node``, ``size``, ``copies``, ``elements``) on Jaccard similarity.

    Returns rows of ``node``, ``root`` and ``links``. A node's ``links`` sum to the total copies of all sets
    similar to it, and the node-to-root edges have the same connected components as the similarity graph.
    The full list of pairs is never materialized: sets are compared in bounded-size tiles, and each tile pair
    emits one row per matched set. Equivalent sets (``twins``), which have the same size and differ only in
    elements found in no other set, are compared through a single representative.

    Sets with at most ``boundary`` elements are treated as small. The boundary affects only performance and
    defaults to the value with the lowest estimated cost.
    """
    all_profiles = materialize(_build_profiles(sets, threshold))
    profiles = all_profiles.groupBy("size", "needed", "lists").agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("twins"),
    )
    profiles = materialize(profiles)
    if boundary is None:
        boundary = choose_size_boundary(profiles, subset_size)
    assignments = _assign_tile_pairs(
        _signatures(profiles, threshold, subset_size, boundary)
    )
    candidates = assignments.join(profiles, "node").select(
        "low", "high", "tile", "node", "size", "copies", "lists.list", "lists.weight"
    )
    num_partitions = settings.shuffle_partitions(sets.sparkSession)
    tile_pairs = candidates.repartition(num_partitions, "low", "high").groupBy(
        "low", "high"
    )
    links = tile_pairs.applyInArrow(
        lambda rows: _compare_tiles(rows, threshold),
        "node bigint, root bigint, links bigint",
    )
    links = materialize(links)
    return links.union(_twin_links(all_profiles, profiles, links, threshold))


def choose_size_boundary(profiles: DataFrame, subset_size: int) -> int:
    """Return the size that minimizes the cost of enumerating subsets up to it and scanning posting lists above it.

    Costs are aggregated into four buckets per doubling of set size, so only about a hundred rows are collected.
    """
    prefix_length = F.size(_prefix_elements(subset_size)).cast("double")
    num_subsets = reduce(
        mul, [prefix_length - i for i in range(subset_size)]
    ) / math.factorial(subset_size)
    scan_cost = aggregate(
        _prefix_lists(),
        lit(0.0),
        lambda acc, entry: acc + _SIGNATURE_COST + entry["length"],
    )
    buckets = profiles.groupBy(ceil(4 * log2("size")))
    buckets = buckets.agg(
        F.max("size").alias("size"),
        F.sum(_SIGNATURE_COST * num_subsets - scan_cost).alias("extra"),
    )
    sizes, cost_deltas = zip(
        (0, 0.0), *sorted(buckets.select("size", "extra").collect())
    )
    return sizes[int(np.argmin(np.cumsum(cost_deltas)))]


def _build_profiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Represent each set by the posting ``lists`` it shares with other sets, shortest first.

    Elements that occur in exactly the same sets, such as the shingles of one passage, are merged into one
    ``list`` whose ``weight`` is their count. A list's ``slack`` is the total weight from that list onward
    minus the ``needed`` overlap. Sets with fewer than ``needed`` shared elements are dropped.
    """
    block_lists = materialize(
        sets.withColumn("mark", xxhash64("node")).mapInArrow(
            _group_by_posting_list, _POSTING_LIST_SCHEMA
        )
    )
    postings = block_lists.select(
        "holders",
        F.size("members").alias("count"),
        explode("elements").alias("element"),
    )
    # Each element has at most one row per block, regardless of how many sets contain it.
    element_window = Window.partitionBy("element")
    length = F.sum("count").over(element_window)
    list_id = bit_xor("holders").over(element_window)
    lists = postings.select("holders", length.alias("length"), list_id.alias("list"))
    lists = (
        lists.filter(col("length") > 1)
        .groupBy("holders", "length", "list")
        .agg(F.count("*").alias("weight"))
    )

    suffix_window = Window.partitionBy("node").orderBy(desc("length"), desc("list"))
    entries = (
        lists.join(block_lists.drop("elements"), "holders")
        .select("length", "list", "weight", inline("members"))
        .withColumn("needed", min_overlap(col("size"), threshold))
        .withColumn("slack", F.sum("weight").over(suffix_window) - col("needed"))
    )
    lists = sort_array(collect_list(struct("length", "list", "weight", "slack"))).alias(
        "lists"
    )
    return (
        entries.groupBy("node", "size", "copies", "needed")
        .agg(lists)
        .filter(col("lists")[0]["slack"] >= 0)
    )


def _group_by_posting_list(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each block's ``elements`` by the sets containing them (``members``), keyed by a hash of those sets."""
    for batch in batches:
        for block in even_slices(
            batch["elements"].value_lengths().to_numpy(), _BLOCK_ELEMENTS
        ):
            sets = batch[block]
            elements = sets["elements"].flatten().to_numpy()
            order = np.argsort(elements)
            elements = elements[order]
            rows = run_indices(sets["elements"].value_lengths())[order]
            element_starts = np.flatnonzero(is_run_start(elements))
            list_hashes = np.bitwise_xor.reduceat(
                sets["mark"].to_numpy()[rows], element_starts
            )

            order = np.argsort(list_hashes)
            group_starts = np.flatnonzero(is_run_start(list_hashes[order]))
            member_rows = _to_list_array(rows, element_starts).take(order[group_starts])
            members = (
                sets.select(["node", "size", "copies"])
                .take(member_rows.values)
                .to_struct_array()
            )
            yield pa.record_batch(
                {
                    "holders": list_hashes[order[group_starts]],
                    "members": pa.ListArray.from_arrays(member_rows.offsets, members),
                    "elements": _to_list_array(
                        elements[element_starts[order]], group_starts
                    ),
                }
            )


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)


def _prefix_lists() -> Column:
    """Return the prefix of a set's posting lists that must include the first list shared with any similar set."""
    return F.filter("lists", lambda entry: entry["slack"] >= 0)


def _prefix_elements(subset_size: int) -> Column:
    """Return the prefix of a set that must include the first ``subset_size`` elements shared with any similar set.

    Sets whose minimum overlap is below ``subset_size`` are padded with a sentinel element common to all sets.
    """

    def repeat_clamped(value: Column, count: Column) -> Column:
        return array_repeat(
            value, greatest(least(count, lit(subset_size)), lit(0)).cast("int")
        )

    prefix = transform(
        "lists",
        lambda entry: repeat_clamped(
            entry["list"], least(entry["weight"], entry["slack"] + subset_size)
        ),
    )
    return concat(
        flatten(prefix),
        repeat_clamped(lit(0).cast("bigint"), subset_size - col("needed")),
    )


def _subset_hashes(elements: Column, size: int) -> Column:
    """Hash every combination of ``size`` elements, preserving element order."""
    if size == 1:
        return elements

    def hash_subsets_from(first: Column, index: Column) -> Column:
        suffix = F.slice(elements, index + 2, F.size(elements))
        return transform(
            _subset_hashes(suffix, size - 1),
            lambda suffix_hash: xxhash64(first, suffix_hash),
        )

    return flatten(transform(elements, hash_subsets_from))


def _signatures(
    profiles: DataFrame, threshold: Fraction, subset_size: int, boundary: int
) -> DataFrame:
    """Generate signatures per ``node`` so that any two similar sets share one that at least one of them probes.

    The ``seeks`` column marks the probe side. Small sets probe for each other by subset hash. Large sets
    probe their rarest posting lists, which also index the small sets that are large enough to match them.
    """
    profiles = profiles.withColumn("entries", F.size("lists"))
    is_large = col("size") > boundary
    small_sets = profiles.filter(~is_large).withColumn(
        "rarest", _prefix_elements(subset_size)
    )
    subset_hash = explode(array_distinct(_subset_hashes(col("rarest"), subset_size)))
    indexed_sets = profiles.filter(col("size") >= math.ceil((boundary + 1) * threshold))
    return small_sets.select(
        "node", "entries", subset_hash.alias("signature"), lit(True).alias("seeks")
    ).union(
        indexed_sets.select(
            "node", "entries", explode(_prefix_lists()["list"]), is_large
        )
    )


def _assign_tile_pairs(signatures: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``tile`` once per tile pair (``low``, ``high``) in which it has a candidate.

    Sets are grouped by their most frequent signature, and each group is split into bounded-size tiles. Any
    two sets are therefore compared in at most one tile pair, regardless of how many signatures they share.
    """
    frequencies = signatures.groupBy("signature").agg(
        F.count("*").alias("crowd"), F.max("seeks").alias("sought")
    )
    frequencies = Lookup(
        frequencies.filter((col("crowd") > 1) & col("sought")), ["signature"], "crowd"
    )
    entries_per_tile = max(1, settings.rows_per_task(signatures.sparkSession) // 4)
    sets = frequencies.join(signatures, spread_by="node").groupBy("node")
    sets = sets.agg(
        F.max(struct("crowd", "signature"))["signature"].alias("anchor"),
        greatest(F.max("entries") / entries_per_tile, lit(1 / _TILE_SETS)).alias(
            "share"
        ),
        collect_list(struct("signature", "seeks")).alias("signatures"),
    )
    sets = with_group_totals(
        materialize(sets), ["anchor"], "node", tiles=ceil(F.sum("share"))
    )
    tile = xxhash64("anchor", hash_bucket("node", slots=col("tiles"))).alias("tile")

    tile_index = sets.select("node", tile, inline("signatures")).groupBy(
        "signature", "tile"
    )
    tile_index = tile_index.agg(
        collect_list("node").alias("nodes"), F.max("seeks").alias("seeks")
    )
    other_tiles = tile_index.select(
        "signature", col("tile").alias("host"), col("seeks").alias("host_seeks")
    )
    has_candidate = (col("tile") != col("host")) | (F.size("nodes") > 1)
    tile_pairs = tile_index.join(other_tiles, "signature").filter(
        (col("seeks") | col("host_seeks")) & has_candidate
    )
    tile_pairs = tile_pairs.groupBy("tile", "host").agg(
        array_distinct(flatten(collect_list("nodes"))).alias("nodes")
    )
    return tile_pairs.select(
        least("tile", "host").alias("low"),
        greatest("tile", "host").alias("high"),
        "tile",
        explode("nodes").alias("node"),
    )


def _twin_links(
    all_profiles: DataFrame,
    representatives: DataFrame,
    links: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the links among sets with identical profiles, plus those they inherit from their representative."""
    profile_hash = digest(struct("size", "lists")).alias("profile")
    overlap = col("lists")[0]["slack"] + col("needed")
    are_linked = (
        overlap * threshold.denominator
        >= (2 * col("size") - overlap) * threshold.numerator
    )
    groups = representatives.filter(col("twins") > 1).select(
        profile_hash,
        "twins",
        "node",
        col("copies").alias("all_copies"),
        are_linked.alias("are_linked"),
    )
    groups = groups.join(
        links.groupBy("node").agg(F.sum("links").alias("outer")), "node", "left"
    )
    groups = Lookup(groups.withColumnRenamed("node", "root"), ["profile"], "twins")

    internal_links = when(
        col("are_linked"), col("all_copies") - col("copies")
    ).otherwise(0)
    external_links = when(col("node") != col("root"), zeroifnull("outer")).otherwise(0)
    members = groups.join(
        all_profiles.select(profile_hash, "node", "copies"), spread_by="node"
    )
    return members.select(
        "node", "root", (internal_links + external_links).alias("links")
    ).filter(col("links") > 0)


def _compare_tiles(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Link similar sets across two tiles or within one, returning each linked set's component root and link count."""
    tiles, nodes, sizes, copies = (
        rows[name].to_numpy() for name in ("tile", "node", "size", "copies")
    )
    left = np.flatnonzero(tiles == tiles.min())
    right = np.flatnonzero(tiles == tiles.max())
    overlaps = _intersection_sizes(rows.take(left), rows.take(right))
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_similar = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if tiles.min() == tiles.max() else is_similar
    )
    src, dst = left[src], right[dst]

    links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "links": links.astype(np.int64)}
    ).filter(links > 0)


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute the pairwise intersection sizes between the left and right sets.

    Each posting list adds its weight to every pair of sets it contains. Lists are processed in batches,
    with one matrix multiplication per batch.
    """
    sides = [side["list"].combine_chunks() for side in (left, right)]
    shared_ids = np.intersect1d(*(lists.flatten().to_numpy() for lists in sides))
    weights = left["weight"].combine_chunks().flatten().to_numpy()
    entries = []
    for lists, values in zip(sides, (weights, np.ones(len(sides[1].flatten())))):
        ids = lists.flatten().to_numpy()
        columns = np.searchsorted(shared_ids, ids)
        batch_ids = np.where(
            shared_ids.take(columns, mode="clip") == ids,
            columns // _LISTS_PER_BATCH,
            -1,
        )
        entries.append(
            (
                len(lists),
                run_indices(lists.value_lengths()),
                columns % _LISTS_PER_BATCH,
                batch_ids,
                values,
            )
        )

    overlaps = np.zeros((len(left), len(right)))
    for batch_id in range(math.ceil(len(shared_ids) / _LISTS_PER_BATCH)):
        matrices = []
        for num_sets, rows, columns, batch_ids, values in entries:
            matrices.append(
                np.zeros((num_sets, min(len(shared_ids), _LISTS_PER_BATCH)))
            )
            in_batch = batch_ids == batch_id
            matrices[-1][rows[in_batch], columns[in_batch]] = values[in_batch]
        overlaps += matrices[0] @ matrices[1].T
    return overlaps.astype(np.int64)
