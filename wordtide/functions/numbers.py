"""Arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow when both exceed about three billion."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def desc_rounded(score_col: str, decimals: int = 9) -> Column:
    """Return a descending sort expression that treats scores equal to ``decimals`` places as ties.

    Uses floating-point arithmetic because Spark's ``round`` converts every value through a decimal string.
    """
    return rint(col(score_col) * 10.0**decimals).desc()
