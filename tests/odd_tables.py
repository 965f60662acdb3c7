"""Small test tables covering the edge cases the library must handle.

All data is synthetic, including the deliberately malformed lines, texts and files.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table, utc_timestamp
from wordtide.sources import tables

SCHEMAS = {
    **tables.SCHEMAS,
    "stored_counts": "dataset_id bigint, file_name string, word string, count bigint",
    "documents": "doc_id bigint, text string, lang string",
    "conversations": "conv_id bigint, text string",
    "pages": "page_id bigint, html string",
    "benchmark": "item_id bigint, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "-- ... !!",
    " The PRESIDENT of the U.S. visits Asia. ",
    "us US U.S. u.s us, AP:Asia president's asia-pacific the-the",
    "a\N{NO-BREAK SPACE}b a\N{EM SPACE}b a\x0bb a\x0cb a\rb a\x1cb the\N{NO-BREAK SPACE}asia",
    "Café ÉTÉ naïve cafe\N{COMBINING ACUTE ACCENT} 中国 straße \N{KELVIN SIGN}elvin İstanbul asia中国",
    "&lt;b&gt;the&lt;/b&gt; #39;s _x_ 3.5%",
    "the the the the the the the the the the the the",
    "election elections elektion electionss selection " + "z" * 80 + " " + "z" * 81,
]

_TOPICS = {
    1: ["president", "prime minister", "election", "treaty", "talks", "asia"],
    2: ["cup final", "coach", "team", "season", "league", "goal"],
    3: ["interest rates", "shares", "profit", "bank", "market", "asia"],
    4: ["software", "mobile phone", "network", "space", "research", "launch"],
}
_FILLERS = ["the", "The", "of", "a", "and", "said", "today,", "new"]
_START = utc_timestamp("2024-12-22 00:00")


def _generate_text(rng: random.Random, topic: int) -> str:
    rare_word = f"name{rng.randrange(150)}"
    return " ".join(
        rng.sample(
            [*rng.choices(_TOPICS[topic], k=3), *rng.choices(_FILLERS, k=4), rare_word],
            8,
        )
    )


def _generate_articles() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for i in range(240):
        topic = i % 4 + 1
        # Day 9 has no articles, and many articles are published exactly one hour apart.
        day = rng.choice([day for day in range(22) if day != 9])
        published_at = _START + timedelta(
            days=day, minutes=rng.choice([0, 60, 120, 121, 1439])
        )
        delay = rng.choice(
            [timedelta(hours=hours) for hours in (-3, 0, 0.1, 0.5, 24, 24.001, 200)]
        )
        rows.append(
            (
                i - 5,
                rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
                None if i % 17 == 0 else published_at,
                published_at + delay,
                rng.choice([*[topic] * 12, None, 0]),
                rng.choice(
                    [None, _generate_text(rng, topic), _generate_text(rng, topic)]
                ),
                (
                    EDGE_CASE_TEXTS[i // 10]
                    if i % 10 == 0 and i < 10 * len(EDGE_CASE_TEXTS)
                    else _generate_text(rng, topic)
                ),
            )
        )
    duplicate_text_rows = [(2**62 + i, *rows[3][1:]) for i in range(45)]
    null_text_group = [
        (
            1000,
            7,
            _START + timedelta(days=30),
            _START + timedelta(days=30),
            99,
            None,
            None,
        )
    ]
    replayed_rows = [rows[1]] * 100 + rng.sample(rows, 15)
    all_rows = rows + duplicate_text_rows + null_text_group + replayed_rows
    return rng.sample(all_rows, len(all_rows))


def _generate_revisions(articles: list[tuple]) -> list[tuple]:
    rng = random.Random(2)
    arrivals = sorted({(row[0], row[3]) for row in articles})
    revised_articles = (
        rng.choices(arrivals[:60], k=70)
        + [arrivals[1]] * 45
        + [(5000, _START), (5001, _START)] * 2
    )
    rows = []
    for revision_id, (article_id, received_at) in enumerate(revised_articles):
        revision_type = rng.choice(
            ["correct", "correct", "correct", "retract", "note", "Correct", None]
        )
        revised_at = received_at + timedelta(
            hours=rng.choice([-49, -48, 0, 1, 1, 48, 48.001, 300])
        )
        text = rng.choice(
            [
                None,
                _generate_text(rng, 1),
                _generate_text(rng, 2),
                _generate_text(rng, 3),
            ]
        )
        rows.append(
            (
                revision_id,
                article_id,
                revised_at,
                revision_type,
                rng.choice([None, 2]),
                "Corrected",
                text,
            )
        )
    all_rows = rows + rows[:10]
    return rng.sample(all_rows, len(all_rows))


def _generate_lines() -> list[tuple]:
    rng = random.Random(3)
    invalid_lines = [
        "",
        " \t",
        "not json",
        '{"description": "cut o',
        '{"description": "a "quote""}',
        "[1]",
        "7",
        "null",
    ]
    edge_case_records = [
        {},
        {"Description": "the other spelling", "extra": None},
        {"description": ["the", 2], "label": "3"},
        {"description": {"text": "asia"}, "label": 2.5, "extra": [1]},
        {
            "description": 7,
            "title": True,
            "label": None,
            "meta": {"description": "nested"},
        },
        *[{"description": text, "label": 1} for text in EDGE_CASE_TEXTS],
    ]
    valid_records = [
        {"title": "News", "description": _generate_text(rng, topic), "label": topic}
        for topic in [1, 2, 3, 4] * 10
    ]
    valid_lines = [json.dumps(record) for record in valid_records]
    edge_case_lines = [json.dumps(record) for record in edge_case_records]
    files = {
        (1, "a.jsonl"): valid_lines[:19] + invalid_lines[2:3],
        (1, "b.jsonl"): invalid_lines + edge_case_lines,
        (2, "a.jsonl"): invalid_lines,
        (3, "blank.jsonl"): invalid_lines[:2],
        (4, "a.jsonl"): valid_lines[19:],
        (6, "retry.jsonl"): valid_lines[:1] * 50 + valid_lines[15:25],
    }
    rows = [
        (date(2025, 2, day), file_name, line)
        for (day, file_name), lines in files.items()
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_stored_counts() -> list[tuple]:
    rng = random.Random(4)
    valid_rows = [("the", 9), ("president", 4), ("asia", 4)]
    invalid_rows = [
        ("the", 2),
        ("the", 2),
        ("The", 1),
        ("", 3),
        (None, 5),
        ("asia", 0),
        ("bank", -2),
        ("president", None),
    ]

    def generate_word_counts() -> list[tuple]:
        return [(f"word{i}", rng.randint(1, 6)) for i in rng.sample(range(70), 50)]

    files = {
        (1, "word_count_20241230.parquet"): valid_rows,
        (1, "word_count_all_20241230.parquet"): valid_rows + generate_word_counts(),
        (1, "word_count_all_20241231.parquet"): invalid_rows + generate_word_counts(),
        (1, "word_count_20250102.parquet"): valid_rows[:2],
        (1, "word_count_all_20250102.parquet"): valid_rows
        + generate_word_counts()
        + [("the", 1)] * 60,
        (1, "temp_word_count_all_20250101/part-0.parquet"): valid_rows,
        (1, "temp_word_count_all_20250101/part-1.parquet"): valid_rows,
        (2, "word_count_all_20241230.parquet"): [(None, None)],
        (2, "word_count_all_20250101.parquet"): valid_rows + generate_word_counts(),
        (2, "word_count_all_20250101.parquet.bak"): valid_rows,
        (2, "word_count_20250230.parquet"): valid_rows,
        (2, "temp_word_count_20241231/part-0.parquet"): invalid_rows,
        (3, "notes.parquet"): valid_rows,
    }
    return [(*file_key, *row) for file_key, rows in files.items() for row in rows]


def _watch_terms() -> list[tuple]:
    terms = [
        "the",
        "the",
        "The",
        " asia",
        "asia",
        "coach",
        "unseen",
        "Unseen",
        None,
        "",
        "!!",
        "the\n",
        "name7",
    ]
    phrases = [
        "Prime Minister",
        "prime  minister!",
        "the the",
        "the the the",
        "never seen here",
        "of the u.s.",
    ]
    shared_term_rows = [
        (list_id, term) for list_id in range(10, 60) for term in ("the", "cup final")
    ]
    return (
        [(1, term) for term in terms + phrases]
        + [(2, "president"), (3, None)]
        + shared_term_rows
    )


_ARTICLES = _generate_articles()
_SOURCES = [
    (1, "Wire", "north"),
    (2, "Post", "north"),
    (3, None, None),
    (4, "Sun", "unknown"),
    (5, "Idle", ""),
]

ROWS = {
    "news_articles": _ARTICLES,
    "article_revisions": _generate_revisions(_ARTICLES),
    "news_lines": _generate_lines(),
    "stored_counts": _generate_stored_counts(),
    "watch_terms": _watch_terms(),
    "news_sources": _SOURCES,
    "stop_words": [("the",), ("the",), ("of",), ("A",), (" and",), ("",), (None,)],
    "documents": [
        (doc_id, text, ["en", "fr", None][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    "conversations": [(1, text) for text in EDGE_CASE_TEXTS],
    "pages": [(1, "<p>The <b>end</b></p>"), (2, None)],
    "benchmark": [(1, "")],
}


def add_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as two Parquet part files and return the data directory."""
    for table_name, rows in rows_by_table.items():
        add_file(data_dir, table_name, rows[::2])
        add_file(data_dir, table_name, rows[1::2])
    return str(data_dir)
