"""Range partitioning expressions for mutable tables, so that each batch touches only a few partitions."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, unix_micros

from wordtide.functions.dates import MICROS_PER_DAY, floor_to

IDS_PER_RANGE = 1 << 26
DAYS_PER_RANGE = 16

# Range numbers wrap around to cap the partition count when IDs are spread over the full 64-bit space.
_ID_RANGES = 1024


def id_range(key_col: str, ids_per_range: int = IDS_PER_RANGE) -> Column:
    """Return the partition number of the ID range containing the key."""
    return pmod(call_function("div", col(key_col), lit(ids_per_range)), lit(_ID_RANGES))


def time_range(timestamp: Column | str) -> Column:
    """Return the partition number of the date range containing the timestamp, counted from the Unix epoch."""
    interval_micros = DAYS_PER_RANGE * MICROS_PER_DAY
    return call_function(
        "div", floor_to(unix_micros(timestamp), interval_micros), lit(interval_micros)
    )
