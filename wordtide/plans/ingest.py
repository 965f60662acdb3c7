"""Data quality reports on raw input lines and text normalization."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.jobs.ingest import validate_lines
from wordtide.operators import cleaning_audit
from wordtide.operators.json_schema import infer_fields
from wordtide.operators.redeliveries import redelivered_share
from wordtide.plans.sql import (
    TARGETS,
    clean_token_sql,
    lowercase_sql,
    raw_tokens_sql,
    words_sql,
)
from wordtide.sources.scratch import create_scratch_folder
from wordtide.sources.tables import read_deliveries, read_table, repartition_small_scan

PARSED_LINES = r"""(
    SELECT *, NOT regexp_matches(raw_line, '[^ \t]') AS blank,
           CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS record,
           json_extract_string(record, '$.description') AS description
    FROM news_lines
)"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON schema from all input lines, exposing new, rare and mixed-type fields."""
    return infer_fields(
        repartition_small_scan(read_table(spark, data_dir, "news_lines"))
    )


JSON_SCHEMA_INFERENCE_SQL = f"""
WITH fields AS (SELECT record, unnest(list_distinct(json_keys(record))) AS field FROM {PARSED_LINES}),
kinds AS (
    SELECT field, json_type(record, '$."' || field || '"') AS written,
           CASE written WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
                WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
    FROM fields
)
SELECT field,
       CASE WHEN count(DISTINCT kind) <> 1 THEN 'string' WHEN min(kind) <> 'number' THEN min(kind)
            WHEN bool_or(written = 'DOUBLE') THEN 'double' ELSE 'bigint' END AS data_type,
       count(*) AS records, count(*) - count(kind) AS null_values, count(DISTINCT kind) > 1 AS mixed
FROM kinds GROUP BY field
"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid input lines and return the quarantined ones with their rejection reason."""
    lines = repartition_small_scan(read_table(spark, data_dir, "news_lines"))
    validation_result = validate_lines(
        lines, f"{create_scratch_folder(spark, 'output')}/lines"
    )
    return validation_result.quarantined.select("line_id", "file_name", "reason")


INGEST_QUARANTINE_SQL = f"""
SELECT line_id, file_name,
       CASE WHEN blank THEN 'blank' WHEN record IS NULL THEN 'malformed' WHEN description IS NULL THEN 'no_description'
            WHEN json_type(record, '$.description') <> 'VARCHAR' THEN 'not_text'
            WHEN len({words_sql("description")}) = 0 THEN 'no_words' END AS reason
FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

_PIECES = f"(SELECT source_id, unnest({raw_tokens_sql('description')}) AS piece FROM news_articles)"


def cleaning_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collisions where distinct raw tokens normalize to the same word."""
    return cleaning_audit.cleaning_collisions(read_deliveries(spark, data_dir))


CLEANING_COLLISIONS_SQL = f"""
SELECT word, sum(n)::BIGINT AS count, count(*) AS forms, first(piece ORDER BY n DESC, piece) AS top_form,
       max(n) AS top_form_count, coalesce(max(n) FILTER (piece = word), 0) AS unchanged_count
FROM (SELECT piece, {clean_token_sql("piece")} AS word, count(*) AS n FROM {_PIECES} GROUP BY piece)
WHERE word <> '' GROUP BY word HAVING forms >= 2
"""


def tokenizer_loss_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that normalization drops, concatenates or corrupts, per source."""
    return cleaning_audit.cleaning_loss(read_deliveries(spark, data_dir), "source_id")


TOKENIZER_LOSS_BY_SOURCE_SQL = rf"""
SELECT source_id, count(piece) AS pieces, count(*) FILTER ({clean_token_sql("piece")} = '') AS emptied,
       count(*) FILTER (regexp_matches({lowercase_sql("piece")}, '[a-z0-9_][^a-z0-9_]+[a-z0-9_]')) AS glued,
       count(*) FILTER (regexp_matches(piece, '[^\x00-\x7F]')) AS non_ascii,
       count(*) FILTER (regexp_matches(piece, '&[A-Za-z]+;|#[0-9]+;')) AS entities
FROM (SELECT * FROM {_PIECES} WHERE piece <> '' UNION ALL SELECT source_id, NULL FROM news_articles)
GROUP BY source_id
"""


def hidden_target_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target mentions that are missed because normalization concatenates them with adjacent text."""
    return cleaning_audit.find_missed_targets(read_deliveries(spark, data_dir))


HIDDEN_TARGET_MENTIONS_SQL = rf"""
SELECT target, counted_as, count(*) AS count
FROM (
    SELECT unnest(regexp_extract_all({lowercase_sql("piece")}, '[\pL\pM\p{{Nd}}_]+')) AS target,
           {clean_token_sql("piece")} AS counted_as
    FROM {_PIECES}
)
WHERE target IN {TARGETS} AND target <> counted_as GROUP BY ALL
"""


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and tokens in each input file that duplicate an earlier line."""
    return redelivered_share(
        repartition_small_scan(read_table(spark, data_dir, "news_lines"))
    )


REDELIVERED_LINES_SQL = f"""
SELECT delivery_date, file_name, count(*) AS records, count(*) FILTER (again) AS repeated_records,
       sum(length)::BIGINT AS tokens, coalesce(sum(length) FILTER (again), 0)::BIGINT AS repeated_tokens
FROM (
    SELECT *, len({words_sql("description")}) AS length, line_id > min(line_id) OVER (PARTITION BY raw_line) AS again
    FROM {PARSED_LINES} WHERE NOT blank
)
GROUP BY delivery_date, file_name
"""
