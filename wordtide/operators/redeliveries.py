"""Metrics for how much redelivered lines, such as those in retry files, inflate the counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from wordtide.functions.hashes import digest
from wordtide.functions.numbers import total
from wordtide.functions.text import length_in_words
from wordtide.sources.json_lines import parse_descriptions
from wordtide.sources.scratch import materialize


def redelivered_share(lines: DataFrame) -> DataFrame:
    """Count each delivered file's ``records`` and ``tokens``, and how many come from duplicates of earlier lines.

    Lines are ordered by ``line_id``. They are compared by digest, so no text is shuffled, and
    duplicates are combined map-side.
    """
    file_cols = ["delivery_date", "file_name"]
    records = parse_descriptions(lines.withColumn("digest", digest("raw_line")))
    records = materialize(
        records.select(
            "digest",
            "line_id",
            *file_cols,
            length_in_words("description").alias("tokens")
        )
    )
    first_deliveries = records.groupBy("digest").agg(
        F.min(struct("line_id", *file_cols, "tokens")).alias("first")
    )

    # Duplicates per file = all records (+1 each) minus first deliveries (-1 each).
    increments = records.select(*file_cols, "tokens", lit(1).alias("sign"))
    decrements = first_deliveries.select("first.*").select(
        *file_cols, "tokens", lit(-1).alias("sign")
    )
    is_record = col("sign") > 0
    by_file = increments.union(decrements).groupBy(*file_cols)
    return by_file.agg(
        count_if(is_record).alias("records"),
        F.sum("sign").alias("repeated_records"),
        total("tokens", where=is_record).alias("tokens"),
        F.sum(col("sign") * col("tokens")).alias("repeated_tokens"),
    )
