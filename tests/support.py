"""Shared test helpers: input builders, table assertions, DuckDB access and a pure-Python reference tokenizer."""

import json
import re
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide import settings


def plain_words(text: str | None) -> list[str]:
    """Tokenize per the spec: split on ASCII whitespace, lowercase, keep only [a-z0-9_] and drop empty tokens."""
    tokens = re.split(r"[\t-\r ]+", text or "")
    return [
        word
        for word in (re.sub(r"[^a-z0-9_]", "", token.lower()) for token in tokens)
        if word
    ]


def utc_timestamp(text: str) -> datetime:
    """A UTC instant from text such as '2025-01-06 10:30'."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, registering each Parquet table in the directory as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def large_cluster_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-table code paths: broadcast joins are disabled and hot keys are split."""
    session = spark.newSession()
    session.conf.set(settings.ROWS_PER_TASK, "40")
    session.conf.set(settings.BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_lines(path: Path, *lines: str | dict) -> Path:
    """Write a JSON Lines file, serializing dicts and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = [
        line if isinstance(line, str) else json.dumps(line) for line in lines
    ]
    path.write_text("".join(f"{line}\n" for line in serialized_lines), encoding="utf-8")
    return path


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails any job evaluating these rows, simulating a cluster shutdown."""
    return df.where(assert_true(rand() < 0, "stopped").isNull())


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow with UTC timestamps and canonical list types, sorted by the non-float scalar columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        )

    table = pa.table(
        [column.cast(normalize_type(column.type)) for column in table.columns],
        names=table.column_names,
    )
    sort_columns = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and not field.type.num_fields
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by the non-float scalar columns with nulls last."""
    return list(
        zip(*[column.to_pylist() for column in _normalize_table(table).columns])
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"found {actual.schema}, expected {expected.schema}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"found {actual.take([mismatch_index]).to_pylist()}, expected {expected.take([mismatch_index]).to_pylist()}"
            )
