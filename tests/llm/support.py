"""Small corpora and pure-Python reference implementations for the corpus operator tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "  Spaces   at\tboth\n\nENDS.  ",
    "It's 3.5%, isn't it?... (Yes.)",
    "Café ÉCOLE İstanbul ΟΔΟΣ, e\u0301. no\u00a0break\u2003 wide\u0085 next\x1c end",
    "中文。没有空格，也行 😀😀 👩\u200d👩\u200d👧",
    "a <|endoftext|> b<|endoftext|><|startoftext|>.",
    "\x00 nul\x00\x00",
    "x" * 5000,
]


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words of one to three syllables, with occasional punctuation."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu la me ni po ru sa te vi".split()
    separators = [" "] * 10 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's, plus one whose name needs quoting."""
    return df.select("*", *[lit("clash").alias(name) for name in (*names, "odd.name")])


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table's rows as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet")
    return str(data_dir)
