"""Select the most frequent rows of an unbounded table, capped to a size that can be broadcast."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log


def filter_most_frequent(df: DataFrame, max_rows: int) -> DataFrame:
    """Keep at most ``max_rows`` rows with the highest ``uses``, using a base-1.1 log histogram to avoid a sort."""
    bucket = floor(log(1.1, "uses"))
    min_bucket, cumulative_rows = math.inf, 0
    for bucket_id, row_count in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows <= max_rows:
            min_bucket = bucket_id
    return df.filter(bucket >= min_bucket)
