"""Hash expressions used to avoid shuffling or broadcasting large values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, struct, xxhash64


def digest(value: Column | str) -> Column:
    """Return a struct of two 64-bit hashes, ``high`` and ``low``, making accidental collisions negligible."""
    return struct(
        xxhash64(lit(0), value).alias("high"), xxhash64(lit(1), value).alias("low")
    )


def hash_bucket(*values: Column | str, slots: Column | int) -> Column:
    """Hash the values to a bucket ID in ``[0, slots)``."""
    return pmod(xxhash64(*values), lit(slots))
