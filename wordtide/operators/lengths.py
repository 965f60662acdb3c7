"""Text length statistics, in words, by topic or source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from wordtide.functions.numbers import total
from wordtide.functions.text import length_in_words


def length_profile(texts: DataFrame, group_col: str) -> DataFrame:
    """Summarize each group's words per text: mean, exact median, exact 95th percentile and maximum."""
    lengths = _length_histogram(texts, group_col).groupBy(group_col)
    return lengths.agg(
        F.sum("count").alias("records"),
        total("count", where=col("length") == 0).alias("wordless"),
        (F.sum(col("length") * col("count")) / F.sum("count")).alias("mean_words"),
        _length_at_percentile(lit(50)).alias("median_words"),
        _length_at_percentile(lit(95)).alias("p95_words"),
        F.max("length").alias("max_words"),
    )


def length_percentiles(
    texts: DataFrame, group_col: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each group's ``words`` per text at each ``percentile``, along with its number of ``records``."""
    lengths = _length_histogram(texts, group_col).withColumn(
        "percentile", explode(lit(list(percentiles)))
    )
    return lengths.groupBy(group_col, "percentile", "records").agg(
        _length_at_percentile(col("percentile")).alias("words")
    )


def _length_histogram(texts: DataFrame, group_col: str) -> DataFrame:
    """Return each group's text ``count`` per ``length``, with the cumulative count ``so_far`` and total ``records``.

    Text length has low cardinality, so this histogram is exact yet smaller than a quantile sketch,
    and no group's input rows are ever sorted.
    """
    histogram = texts.groupBy(
        group_col, length_in_words("description").alias("length")
    ).count()
    window = Window.partitionBy(group_col)
    return histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("length")),
            "records": F.sum("count").over(window),
        }
    )


def _length_at_percentile(percentile: Column) -> Column:
    return F.min(
        when(100 * col("so_far") >= percentile * col("records"), col("length"))
    )
