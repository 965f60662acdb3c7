"""Tests for JSON Lines parsing and ingestion, using synthetic and often deliberately malformed input."""

import json
from datetime import date

import pytest

from tests.support import create_df, collect_sorted_rows, write_lines
from wordtide.jobs.ingest import load_deliveries, validate_lines
from wordtide.operators.json_schema import infer_fields
from wordtide.sources.json_lines import (
    parse_descriptions,
    read_daily_lines,
    parse_typed_records,
)
from wordtide.sources.tables import read_table

MALFORMED = [
    "not json",
    '{"description": "cut o',
    '{"description": "a "quote" inside"}',
    "{'description': 'single quotes'}",
    '{description: "bare key"}',
    '{"description": "comma",}',
    '{"description": "first"} trailing',
    '{"description": "first"}{"description": "second"}',
    '{"description": "first"},{"description": "second"}',
    '{"description": "closes too much"}]',
    '{"description":"x"},{"_wordtide_end_of_line":""}]',
    '{"description": "a", 1.5: "number as key"}',
    '{"description": 1.5.5}',
    '{"description": 1.}',
    '{"description": -01.5}',
    '[{"description": "in an array"}]',
    '{"description": "raw\ttab"}',
    '{"description": "bad \\x escape"}',
    '{"description": "a", "other": "bad \\x escape"}',
    '{"description": "a", "label": NaN}',
    '{"description": "a", "label": 01}',
    '"text"',
    '""',
    "7",
    "null",
]


def create_lines_df(spark, lines):
    return create_df(spark, "line_id int, raw_line string", enumerate(lines))


def test_lines_other_than_a_single_json_object_are_malformed(spark):
    records_df = parse_descriptions(create_lines_df(spark, MALFORMED))
    assert collect_sorted_rows(records_df) == [
        (line_id, None, True) for line_id in range(len(MALFORMED))
    ]


def test_blank_lines_are_skipped(spark):
    assert collect_sorted_rows(
        parse_descriptions(create_lines_df(spark, ["", " \t ", "\x0c"]))
    ) == [(2, None, True)]


def test_description_uses_last_top_level_value_with_exact_key_match(spark):
    expected = {
        '  {"description" : "a\\tb \\u00e9 \\ud83d\\ude00"}\t': "a\tb é 😀",
        '{"description": "first", "description": "last"}': "last",
        '{"description": "first", "description": null}': None,
        '{"Description": "other case"}': None,
        '{"meta": {"description": "nested"}}': None,
        '{"descr\\u0069ption": "escaped key"}': "escaped key",
        '{"description": [ "the", 2 ]}': '["the",2]',
        '{"description": { "a" : true }}': '{"a":true}',
        '{"description": 3.5}': "3.5",
        '{"description":["the😀","😀"]}': '["the😀","😀"]',
        '{"description": {"😀\\"": "\\\\uD83D\\n"}}': '{"😀\\"":"\\\\uD83D\\n"}',
        '{"description": "[\\"\\\\uD83D\\\\uDE00\\"] 1.50"}': '["\\uD83D\\uDE00"] 1.50',
        '{"description":12345678.9}': "12345678.9",
        '{"description":1e400}': "1e400",
        '{"a": -7, "description": [1.50, -0, {"2.0": 2E+0}, "3.0"]}': '[1.50,-0,{"2.0":2E+0},"3.0"]',
        f'{{"other": {"9" * 1100}, "description": "beside a long number"}}': "beside a long number",
        "{}": None,
    }
    actual = collect_sorted_rows(parse_descriptions(create_lines_df(spark, expected)))
    assert actual == [
        (line_id, text, False) for line_id, text in enumerate(expected.values())
    ]


def test_label_must_be_a_64_bit_integer_literal(spark):
    labels = [
        "2",
        "-9223372036854775808",
        "null",
        '"2"',
        "2.0",
        "2e0",
        "9223372036854775808",
        "true",
        "[2]",
        '""',
    ]
    records_df = parse_typed_records(
        create_lines_df(
            spark, [f'{{"title": "a\\":\\\\", "label": {label}}}' for label in labels]
        )
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            records_df.select("line_id", "label", "bad_label")
        )
    ]
    assert actual == [(2, False), (-(2**63), False), (None, False)] + [(None, True)] * 7


def test_parsed_sample_lines_match_python_json_parser(spark, medium_dir):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_python(line):
        try:
            record = json.loads(line, parse_constant=reject_constant)
            value = record.get("description")
        except (ValueError, AttributeError):
            return None, True
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if value is None or isinstance(value, str) else compact_json, False

    lines_df = read_table(spark, medium_dir, "news_lines").select("line_id", "raw_line")
    expected = [
        (line_id, *parse_with_python(line))
        for line_id, line in collect_sorted_rows(lines_df)
        if line.strip(" \t")
    ]
    assert collect_sorted_rows(parse_descriptions(lines_df)) == expected


def test_schema_inference_reports_sparse_mixed_type_and_case_variant_fields(spark):
    lines = [
        '{"a": 1, "A": "x", "big": 1, "none": null, "list": [], "twice": "x", "twice": true}',
        '{"a": 2.5, "big": 99999999999999999999, "list": [1], "object": {"inner": 1}, "mixed": 1}',
        '{"a": null, "mixed": "1", "": 3, "big": -' + "9" * 1100 + "}",
        '{"cut": 1',
    ]
    assert collect_sorted_rows(infer_fields(create_lines_df(spark, lines))) == [
        ("", "bigint", 1, 0, False),
        ("A", "string", 1, 0, False),
        ("a", "double", 3, 1, False),
        ("big", "double", 3, 0, False),
        ("list", "array", 2, 0, False),
        ("mixed", "string", 2, 0, True),
        ("none", "string", 1, 1, False),
        ("object", "struct", 1, 0, False),
        ("twice", "boolean", 1, 0, False),
    ]


def test_reader_handles_special_file_names_bom_and_invalid_utf8(spark, tmp_path):
    file = write_lines(tmp_path / "delivery_date=2025-02-01/a+b 100%.jsonl")
    file.write_bytes(b'\xef\xbb\xbf{"description": "a\xffb"}')
    actual = collect_sorted_rows(parse_descriptions(read_daily_lines(spark, tmp_path)))
    assert actual == [
        (date(2025, 2, 1), file.name, "a\N{REPLACEMENT CHARACTER}b", False)
    ]


def test_reader_accepts_empty_landing_directory_but_rejects_unpartitioned_files(
    spark, tmp_path
):
    assert collect_sorted_rows(read_daily_lines(spark, tmp_path)) == []
    write_lines(tmp_path / "undated.jsonl", {"description": "a"})
    with pytest.raises(Exception, match="delivery_date"):
        read_daily_lines(spark, tmp_path)


def test_load_preserves_corrupt_records_and_overwrites_reloaded_partitions(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    table_dir = tmp_path / "table"
    valid_record = {"title": "T", "description": "a", "label": 1}
    bad_label = '{"description": "b", "label": "z"}'
    write_lines(
        landing_dir / "delivery_date=2025-02-01/a.jsonl",
        valid_record,
        valid_record,
        "",
        "not json",
        bad_label,
    )
    write_lines(landing_dir / "delivery_date=2025-02-02/a.jsonl", valid_record)
    day1, day2 = date(2025, 2, 1), date(2025, 2, 2)
    corrupt_rows = [
        (day1, None, "b", None, bad_label),
        (day1, None, None, None, "not json"),
    ]
    day1_rows = [(day1, "T", "a", 1, None)] * 2 + corrupt_rows
    assert collect_sorted_rows(load_deliveries(spark, landing_dir, table_dir)) == [
        *day1_rows,
        (day2, "T", "a", 1, None),
    ]

    write_lines(landing_dir / "delivery_date=2025-02-02/a.jsonl", " ")
    assert (
        collect_sorted_rows(load_deliveries(spark, landing_dir, table_dir)) == day1_rows
    )


def test_every_line_is_accepted_or_quarantined_with_first_failure_reason(
    spark, tmp_path
):
    reason_by_line = {
        " \t": "blank",
        "[]": "malformed",
        '{"Description": "a"}': "no_description",
        '{"description": "a", "description": 7}': "not_text",
        '{"description": "-- 中国"}': "no_words",
    }
    result = validate_lines(
        create_lines_df(spark, [*reason_by_line, '{"description": "7", "label": "z"}']),
        tmp_path / "lines",
    )
    assert collect_sorted_rows(result.quarantined) == [
        (line_id, *row) for line_id, row in enumerate(reason_by_line.items())
    ]
    assert collect_sorted_rows(result.accepted) == [(5, None, "7", None)]


def test_validation_fails_if_output_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        validate_lines(create_lines_df(spark, ["{}"]), tmp_path)
