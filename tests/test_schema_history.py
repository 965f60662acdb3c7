"""Tests for the inferred input schema of each daily run. All input is synthetic; some is intentionally malformed."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows, write_lines
from wordtide.jobs.schema_history import schema_history

# JSON key -> (values on separate lines, expected merged type).
JOINT_TYPES = {
    "Case": (["true", "null"], "boolean"),
    "case": (["-9223372036854775808", "9223372036854775807", "-0", "10"], "bigint"),
    "deep": (
        ['{"b": [{"c": 1}], "a": null}', '{"b": [{"c": 2.5, "d": []}, null]}'],
        None,
    ),
    "empty": (["{}"], "struct<>"),
    "exponent": (["1", "20e0", "-10.25E-3"], "double"),
    "huge": (["1", "9223372036854775808", "9" * 5000], "double"),
    "mixed": (["[1]", '{"a": 1}'], "string"),
    "nested": (["[[1], []]", "[]"], "array<array<bigint>>"),
    "null": (["null"], "string"),
    "quoted": (['"1"', '"a \\": 2.5"'], "string"),
    "unequal": (['[1, "a"]'], "array<string>"),
}
NESTED_TYPE = "struct<a:string,b:array<struct<c:double,d:array<string>>>>"


@pytest.mark.parametrize("session", ["spark", "large_cluster"])
def test_schema_merges_types_across_valid_lines(request, tmp_path, session):
    lines = [
        f'{{"{key}": {value}}}'
        for key, (values, _) in JOINT_TYPES.items()
        for value in values
    ]
    edge_case_line = (
        '{"twice": "a", "twice": 1, "\\u00e9 1.50": 1, "😀": 1, "\\uffff": 1}'
    )
    write_lines(
        tmp_path / "delivery_date=2025-02-01/a.jsonl",
        *lines,
        edge_case_line,
        '{"cut": 1',
        '[{"listed": 1}]',
        " ",
    )

    fields = [
        f"{key}:{data_type or NESTED_TYPE}"
        for key, (_, data_type) in JOINT_TYPES.items()
    ]
    fields = [
        *fields[:-1],
        "twice:bigint",
        fields[-1],
        "é 1.50:bigint",
        "\uffff:bigint",
        "😀:bigint",
    ]
    actual = collect_sorted_rows(
        schema_history(request.getfixturevalue(session), tmp_path)
    )
    assert actual == [
        (date(2025, 2, 1), len(lines) + 3, f"struct<{','.join(fields)}>", [], [], [])
    ]


def test_schema_is_compared_with_previous_run(spark, tmp_path):
    lines_by_day = {
        1: [{"a": 1, "b": {"x": 1}, "c": 1}] * 2,
        4: [{"a": 2, "b": {"y": 1}, "C": 1}],
        5: [""],
        6: [{"a": None}],
    }
    for day, lines in lines_by_day.items():
        write_lines(tmp_path / f"delivery_date=2025-02-0{day}/a.jsonl", *lines)
    assert [
        row[1:] for row in collect_sorted_rows(schema_history(spark, tmp_path))
    ] == [
        (2, "struct<a:bigint,b:struct<x:bigint>,c:bigint>", [], [], []),
        (1, "struct<C:bigint,a:bigint,b:struct<y:bigint>>", ["C"], ["c"], ["b"]),
        (0, "struct<>", [], ["C", "a", "b"], []),
        (1, "struct<a:string>", ["a"], [], []),
    ]


def test_history_is_empty_without_deliveries(spark, tmp_path):
    assert collect_sorted_rows(schema_history(spark, tmp_path)) == []
