"""Queries that run the operators with production parameters on a directory of tables, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from wordtide.llm.approximate_search import nearest_neighbours
from wordtide.llm.blocks import prepare_documents
from wordtide.llm.context_mixing import (
    add_partial_scores,
    finalize_scores,
    train_context_model,
)
from wordtide.llm.exact_search import top_inner_products
from wordtide.llm.mixing import cyclic_weights, plan_mixture, word_count
from wordtide.llm.near_duplicates import similarity_groups
from wordtide.llm.packing import pack_documents
from wordtide.llm.pii import detect_pii, train_tagger
from wordtide.llm.pii_examples import generate_training_examples
from wordtide.llm.pii_patterns import PATTERN_KINDS
from wordtide.llm.token_counts import count_tokens
from wordtide.llm.tokenizer import tokenizer_file
from wordtide.llm.toxicity import join_labels, score_toxicity, train_toxicity
from wordtide.llm.unigram import unigram_scores
from wordtide.sources.scratch import materialize
from wordtide.sources.tables import read_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.5

# The fold (one of five) that is held out from each model's training data.
TOXICITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1


def in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold`` (0-4), by the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mixture, including repeats."""
    sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    weights = cyclic_weights(sizes, SOURCE_WEIGHTS)
    mixture = plan_mixture(
        sizes, weights, "size", MIX_SCALE, MAX_EPOCHS, key=("doc_id", "size")
    )
    sampled_words = col("copies") * col("size")
    return mixture.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out fold's labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))
    scored = score_toxicity(docs, train_toxicity(join_labels(docs, labels, "toxic")))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a context-mixing model and a unigram baseline."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", in_fold(LANGUAGE_TEST_FOLD).alias("held_out"), "text"
    )
    is_training = ~col("held_out")
    model = train_context_model(docs.filter(is_training))
    # The baseline drops the text column, so both scores share a single pass and no text is materialized.
    scored = finalize_scores(
        unigram_scores(add_partial_scores(docs, model), is_training), model
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_file(PACKING_TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-5 inner product search for every 50th embedding, with vectors quantized to steps of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.steps, other.steps)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id AND len(asking.steps) = len(other.steps)
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per PII pattern, a digest of the matches, and all pattern and tagger spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    regex_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detect_pii(
        _read_documents(spark, data_dir),
        train_tagger(generate_training_examples(spark)),
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(serialize_spans(regex_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of every 100th embedding by hashing, with their exact distances."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose five-word shingles have Jaccard similarity >= 0.75."""
    return similarity_groups(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_documents(read_table(spark, data_dir, "documents"))
