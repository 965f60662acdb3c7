"""Track the input schema of each daily run to detect schema drift, such as renamed fields or type changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    map_filter,
    map_keys,
    octet_length,
    sort_array,
    when,
    zeroifnull,
)

from wordtide.functions.json import is_blank, skeleton
from wordtide.functions.numbers import total
from wordtide.operators.json_types import infer_field_types, format_struct_type
from wordtide.sources.json_lines import (
    delivery_dates,
    read_daily_lines,
    with_parsed_record,
)
from wordtide.sources.scratch import materialize_with_metrics


def schema_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``records`` count and ``input_schema`` for each delivery date (``run_date``).

    The full schema is inferred from the valid lines. ``added``, ``removed`` and ``retyped`` list the
    top-level keys that changed since the previous run, and are empty for the first run. All dates are
    read in a single pass.
    """
    lines = with_parsed_record(
        read_daily_lines(spark, input_dir).filter(~is_blank(col("raw_line"))),
        "description",
    )
    skeleton_col = when(col("record").isNotNull(), skeleton(col("raw_line")))
    skeletons = lines.groupBy(
        col("delivery_date").alias("group"), skeleton_col.alias("skeleton")
    ).count()
    skeletons, metrics = materialize_with_metrics(
        skeletons, size=total(octet_length("skeleton"))
    )

    schemas = dict.fromkeys(delivery_dates(spark, input_dir), {}) | infer_field_types(
        skeletons.dropna(), metrics["size"]
    )
    runs = spark.createDataFrame(
        [(day, fields, format_struct_type(fields)) for day, fields in schemas.items()],
        "run_date date, fields map<string,string>, input_schema string",
    )
    record_counts = skeletons.groupBy(col("group").alias("run_date")).agg(
        F.sum("count").alias("records")
    )
    current = col("fields")
    previous = col("before")
    runs = runs.withColumn(
        "before", coalesce(lag(current).over(Window.orderBy("run_date")), current)
    )
    return runs.join(record_counts, "run_date", "left").select(
        "run_date",
        zeroifnull("records").alias("records"),
        "input_schema",
        _keys(map_filter(current, lambda key, _: previous[key].isNull())).alias(
            "added"
        ),
        _keys(map_filter(previous, lambda key, _: current[key].isNull())).alias(
            "removed"
        ),
        _keys(
            map_filter(current, lambda key, data_type: previous[key] != data_type)
        ).alias("retyped"),
    )


def _keys(fields: Column) -> Column:
    return sort_array(map_keys(fields))
