"""Turn raw documents into packed training sequences: filter, deduplicate, mask PII, mix and pack.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where TABLES contains ``documents`` and ``labels``.
Every stage except the last preserves the columns of its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from wordtide.llm import queries
from wordtide.llm.blocks import prepare_documents
from wordtide.llm.mixing import cyclic_weights, plan_mixture, expand_mixture, word_count
from wordtide.llm.near_duplicates import drop_near_duplicates
from wordtide.llm.packing import pack_documents
from wordtide.llm.pii import mask_pii, train_tagger
from wordtide.llm.pii_examples import generate_training_examples
from wordtide.llm.tokenizer import tokenizer_file
from wordtide.llm.toxicity import join_labels, score_toxicity, train_toxicity
from wordtide.sources.scratch import materialize
from wordtide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Keep all if no label is toxic."""
    docs = prepare_documents(docs)
    labels = read_table(spark, sf_dir, "labels").filter(
        ~queries.in_fold(queries.TOXICITY_TEST_FOLD)
    )
    model = train_toxicity(join_labels(docs, labels, "toxic"))
    return (
        score_toxicity(_wrap_documents(docs, "text"), model)
        .filter(col("score") < queries.TOXICITY_THRESHOLD)
        .select("document.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. Documents with no words are kept."""
    return drop_near_duplicates(prepare_documents(docs))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed. No rows are dropped."""
    masked = mask_pii(
        _wrap_documents(prepare_documents(docs), "text"),
        train_tagger(generate_training_examples(spark)),
    )
    n_chars = when(col("text") != col("document.text"), length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return masked.select(document.alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to each source's target share of words. Repeated documents keep their ID."""
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    wrapped_docs = _wrap_documents(prepare_documents(docs), "doc_id", "source", "text")
    plan = plan_mixture(
        wrapped_docs,
        weights,
        word_count("text"),
        queries.MIX_SCALE,
        queries.MAX_EPOCHS,
        key=("doc_id", "text"),
    )
    return expand_mixture(plan).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its pieces into sequences. Return the pieces with their token IDs and a checksum."""
    tokenizer_path = tokenizer_file(queries.PACKING_TOKENIZER)
    pieces = pack_documents(
        prepare_documents(docs), tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", deduplicate),
    ("pii", mask),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operator output cannot overwrite the input."""
    return docs.select(struct("*").alias("document"), *columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.tables
    ).write.parquet(options.output)
