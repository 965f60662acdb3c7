"""Small constant DataFrames, built in the JVM to avoid starting Python workers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from wordtide.functions.text import word_array


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(lit(False))


def word_table(spark: SparkSession, words: Iterable[str]) -> DataFrame:
    """Return a DataFrame of the distinct words in a single ``word`` column."""
    return spark.range(1, numPartitions=1).select(
        explode(word_array(words)).alias("word")
    )
