"""Schema inference over JSON lines, implemented as an aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    map_keys,
    map_values,
    reverse,
    when,
)

from wordtide.functions.json import infer_json_type, parse_skeleton
from wordtide.functions.numbers import total
from wordtide.sources.json_lines import with_parsed_record


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return one row per top-level key of the valid lines, to surface new, rare and mixed-type fields.

    ``data_type`` is the narrowest type that fits all of the key's values, falling back to ``string``.
    ``records`` counts the objects that have the key and ``null_values`` those where it is null.
    ``mixed`` flags keys whose values have more than one JSON type. Unlike Spark's own inference, this
    treats keys as case-sensitive.
    """
    is_valid = col("record").isNotNull()
    objects = with_parsed_record(lines, "description").select(
        when(is_valid, parse_skeleton(col("raw_line"), "map<string,string>")).alias(
            "entries"
        )
    )
    # Reverse the entries so that a duplicate key resolves to its last value.
    reversed_entries = objects.select(
        reverse(map_keys("entries")).alias("keys"),
        reverse(map_values("entries")).alias("values"),
    )
    fields = reversed_entries.select(
        "*", explode(array_distinct("keys")).alias("field")
    )
    value = element_at("values", array_position("keys", col("field")).cast("int"))
    values = fields.select("field", value.alias("value"))
    type_counts = values.groupBy(
        "field", infer_json_type(col("value")).alias("kind")
    ).count()

    value_type = col("kind")
    json_type = when(value_type.isin("bigint", "double"), "number").otherwise(
        value_type
    )
    is_mixed = coalesce(F.min(json_type) != F.max(json_type), lit(False))
    widest_type = when(bool_or(value_type == "double"), "double").otherwise(
        F.max(value_type)
    )
    return type_counts.groupBy("field").agg(
        coalesce(when(~is_mixed, widest_type), lit("string")).alias("data_type"),
        total("count").alias("records"),
        total("count", where=value_type.isNull()).alias("null_values"),
        is_mixed.alias("mixed"),
    )
