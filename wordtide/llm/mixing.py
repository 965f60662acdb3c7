"""Mix data sources according to target weights, with a cap on epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wordtide.functions.numbers import total
from wordtide.operators.ranking import with_running_totals
from wordtide.operators.skew import Lookup
from wordtide.sources.scratch import materialize_with_metrics


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def cyclic_weights(
    df: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling ``pattern`` over sources in code point order, nulls last."""
    sources = df.select(col(source_col).alias("source")).distinct()
    numbered = with_running_totals(sources, [asc_nulls_last("source")], number=lit(1))
    weights = array(*[lit(float(weight)) for weight in pattern])
    return numbered.select(
        "source", weights[(col("number") - 1) % len(pattern)].alias("weight")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by ``weight``, capped at ``max_epochs * source_size``.

    Excess from capped sources is redistributed to the others by weight until no new source reaches its
    cap. If all are capped, the remaining budget is unused. Each iteration runs one aggregation over
    ``sources``, which should be materialized and may have any number of rows.
    """
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    prev_num_capped = None
    while True:
        is_capped = col("weight") * level >= cap
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            total(when(is_capped, cap)),
            total(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def plan_mixture(
    df: DataFrame,
    weights: DataFrame,
    size: Column | str,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's number of ``copies`` in the mixture, plus its source's ``source_size`` and ``target``.

    ``water_fill`` allocates a budget of ``scale`` times the total size using ``weights``, a table of
    ``source`` and ``weight``. Each row gets one copy per full epoch in its source's target. The fractional
    epoch is filled by sampling rows in order of a seeded hash of ``key``, until the target is met to within
    half a row. The result is independent of partitioning. Only hashes and sizes are sorted, using
    balanced range partitions that split large sources.

    A null source is its own group. Null or negative sizes and weights, and missing weights, count as 0.
    Multiple weights for a source are summed. Rows with the same source and key are sampled as one unit.
    Empty input returns no rows. Other columns pass through, but the three output columns are overwritten.
    """
    if scale < 0 or max_epochs < 0:
        raise ValueError("scale and max_epochs must not be negative")
    hashed_rows = df.select(
        struct("*").alias("row"),
        col(source_col).alias("source"),
        _sampling_hash(seed, key),
    )
    sizes = df.select(
        col(source_col).alias("source"),
        _sampling_hash(seed, key),
        greatest(size, lit(0)).alias("size"),
    )
    sampling_units = sizes.groupBy("source", "draw").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    sampling_units = with_running_totals(
        sampling_units, [col("source"), col("draw")], end=col("size")
    )

    sources, metrics = materialize_with_metrics(
        _weighted_sources(sampling_units, weights), size=total("source_size")
    )
    sources = water_fill(sources, scale * metrics["size"], max_epochs)
    sources = sources.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )

    remainder = col("target") - col("epochs") * col("source_size")
    midpoint = col("end") - col("start") - col("size") / 2
    plan = (
        Lookup(sources, ["source"], "source_rows")
        .join(sampling_units, spread_by="draw")
        .groupBy("source", "source_rows", "source_size", "target", "epochs")
        .agg(F.max(when(midpoint < remainder, col("draw"))).alias("last_draw"))
    )
    copies = col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
    )
    planned = Lookup(plan, ["source"], "source_rows").join(
        hashed_rows, spread_by="draw"
    )
    return planned.select(row.withField("copies", copies).alias("row")).select("row.*")


def expand_mixture(planned: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mixture`` into one row per copy, with a one-based ``epoch``."""
    return planned.withColumn(
        "epoch", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )


def _sampling_hash(seed: int, key: Sequence[str]) -> Column:
    return xxhash64(lit(seed), *key).alias("draw")


def _weighted_sources(sampling_units: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's size, row count, weight and ``start`` offset in the running size total."""
    sources = sampling_units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum("rows").alias("source_rows"),
        F.min(col("end") - col("size")).alias("start"),
    )
    weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(
        weights, col("source").eqNullSafe(col("weighted")), "left"
    ).drop("weighted")
    return sources.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
