"""A toxicity filter: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, log1p, octet_length, when
from pyspark.sql.types import StructType

from wordtide.functions.numbers import total
from wordtide.llm.arrays import lengths_to_offsets
from wordtide.llm.blocks import (
    MEGABYTE,
    apply_text_udf,
    to_struct_array,
    text_blocks,
    sanitize_text,
)
from wordtide.llm.char_ngrams import HASH_BITS, NgramExtractor
from wordtide.operators.skew import Lookup
from wordtide.sources.scratch import materialize_with_metrics

_BLOCK_BYTES = MEGABYTE // 4

# Cap each n-gram's count per text so that one repetitive text does not carry the weight of many.
_MAX_COUNT_PER_TEXT = 3

# Maximum passage length in characters (about a page). Consecutive passages overlap by half.
_PASSAGE_CHARS = 2048

# Safety factor on the expected log-odds from chance matches: n-grams co-occur within words, and words are bursty.
_CHANCE_MARGIN = 2

# About one in 15,000 n-grams reaches this G statistic by chance.
_SIGNIFICANCE_THRESHOLD = 16.0
_MIN_FEATURES = 128


@dataclass(frozen=True)
class ScaledNgrams:
    """The n-gram features of ``finder``, with their log-count ``ratios`` and occurrences per byte of clean text.

    They were selected for being rare in the clean examples, so ``unseen_rate`` is added for unseen clean text.
    """

    finder: NgramExtractor
    ratios: np.ndarray
    clean_rates: np.ndarray
    unseen_rate: float

    def values(
        self, rows: np.ndarray, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate occurrences in texts of ``sizes`` bytes by row and feature, as capped count times ratio.

        Each value is discounted by the probability that clean text also contains the n-gram within the span
        covered by the capped count. At constant n-gram density, the value is thus independent of text length.
        """
        pairs, counts = np.unique(rows << HASH_BITS | features, return_counts=True)
        rows = pairs >> HASH_BITS
        features = pairs & ((1 << HASH_BITS) - 1)
        capped_counts = np.minimum(counts, _MAX_COUNT_PER_TEXT)
        expected_counts = (
            self.clean_rates[features] * sizes[rows] * capped_counts / counts
        )
        return (
            rows,
            features,
            capped_counts * self.ratios[features] * np.exp(-expected_counts),
        )

    def clean_values(self, size: float) -> np.ndarray:
        """Approximate each feature's expected value in ``size`` bytes of clean text, assuming Poisson counts."""
        expected_counts = self.clean_rates * size
        mean = (self.clean_rates + self.unseen_rate) * size
        low_counts = np.arange(_MAX_COUNT_PER_TEXT)
        pmf = np.array(
            [
                np.exp(-mean) * mean**count / math.factorial(count)
                for count in low_counts
            ]
        )
        # Approximate the tail (counts at or above the cap) by its conditional mean.
        tail_prob = np.maximum(1 - pmf.sum(axis=0), np.finfo(float).eps)
        tail_mean = np.maximum(
            (mean - low_counts @ pmf) / tail_prob, _MAX_COUNT_PER_TEXT
        )
        tail_value = (
            tail_prob
            * _MAX_COUNT_PER_TEXT
            * np.exp(-expected_counts * _MAX_COUNT_PER_TEXT / tail_mean)
        )
        return self.ratios * (low_counts @ pmf * np.exp(-expected_counts) + tail_value)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are ``bias`` plus the dot product of the ``ngrams`` values and ``weights``."""

    ngrams: ScaledNgrams
    weights: np.ndarray
    bias: float

    def log_odds(
        self, rows: np.ndarray, features: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds of texts of ``sizes`` bytes, given the row and feature index of every occurrence."""
        rows, features, values = self.ngrams.values(rows, features, sizes)
        return self.bias + np.bincount(
            rows, values * self.weights[features], len(sizes)
        )


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Return the ``text`` and maximum ``label`` of each labeled document. Null ids and labels are dropped."""
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    ).dropna()
    labels = labels.groupBy("id").agg(
        F.max("label").alias("label"), F.count("*").alias("rows")
    )
    texts = docs.select(col(id_col).alias("id"), "text").dropna(subset="id")
    return (
        Lookup(labels, ["id"], "rows")
        .join(texts, spread_by="text")
        .select("text", "label")
    )


def train_toxicity(
    examples: DataFrame,
    orders: tuple[int, ...] = (4, 5, 6),
    max_features: int = 8192,
    l2_penalty: float = 5.0,
) -> ToxicityModel:
    """Train a model on all rows of ``text`` and ``label``, where 0 is clean and anything else is toxic.

    The first pass counts the n-grams of the given ``orders`` per class. Up to ``max_features`` n-grams
    that are significantly more frequent in toxic texts are selected. Those that indicate clean text are
    excluded, so harmless words cannot offset toxic ones. The second pass scales each n-gram's count in a
    text by its log-count ratio and fits the regression, regularized by ``l2_penalty``.

    Null labels are dropped, null texts are treated as empty, duplicate rows are counted separately, and
    other columns are ignored. If either class is missing, the model scores every text with the smoothed
    fraction of toxic examples, which is below 0.5 if there are no examples at all.
    """
    examples = examples.select(
        sanitize_text("text"),
        (col("label").cast("int") != 0).cast("int").alias("label"),
    )
    examples, metrics = materialize_with_metrics(
        examples.dropna(subset="label"),
        size=F.count("*"),
        toxic=total("label"),
        bytes=total(octet_length("text")),
        clean_bytes=total(octet_length("text"), where=col("label") == 0),
    )
    num_toxic = metrics["toxic"]
    num_clean = metrics["size"] - metrics["toxic"]

    selected = (
        _log_count_ratios(examples, orders)
        .orderBy(desc("evidence"), "slot")
        .limit(max_features)
        .toArrow()
    )
    selected = selected.slice(
        0,
        max(
            _MIN_FEATURES,
            (selected["evidence"].to_numpy() >= _SIGNIFICANCE_THRESHOLD).sum(),
        ),
    )
    rates = _clean_rates(selected, metrics["clean_bytes"], metrics["bytes"])
    extractor = NgramExtractor(orders, selected["slot"].to_numpy())
    ngrams = ScaledNgrams(
        extractor,
        selected["ratio"].to_numpy(),
        rates,
        1 / max(metrics["clean_bytes"], 1),
    )
    if not len(selected):
        return ToxicityModel(
            ngrams, np.empty(0), math.log((num_toxic + 0.5) / (num_clean + 1))
        )

    regression = LogisticRegression(
        regParam=l2_penalty / metrics["size"],
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    fitted = regression.fit(_scaled_features(examples, ngrams))
    return ToxicityModel(ngrams, fitted.coefficients.toArray(), fitted.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, without a shuffle.

    Each text is scored both in full and in overlapping passages that cover it. The maximum is used, so
    harmless text cannot dilute a toxic passage. The full-text score is corrected by the baseline for
    clean text of the same length, so chance matches do not accumulate.

    The score depends only on the text. A null text is scored as an empty one, and empty input gives
    empty output. An existing ``score`` column is overwritten; other columns pass through.
    """
    size_grid, corrections = _length_corrections(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, features, relative_positions = model.ngrams.finder.locate(texts)
        sizes = pc.binary_length(texts).to_numpy()
        text_log_odds = model.log_odds(rows, features, sizes) - np.interp(
            sizes, size_grid, corrections
        )
        log_odds = np.maximum(
            text_log_odds,
            _max_passage_log_odds(model, texts, rows, features, relative_positions),
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return docs.withColumn(
        "score", apply_text_udf(text_col, score_batch, "double", _BLOCK_BYTES)
    )


def _length_corrections(model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Return a grid of sizes up to the maximum text size, and the log-odds clean text may gain over one passage."""
    sizes = np.geomspace(_PASSAGE_CHARS, 2**31, 81)
    expected = np.array(
        [model.ngrams.clean_values(size) @ model.weights for size in sizes]
    )
    return sizes, _CHANCE_MARGIN * np.maximum(expected - expected[0], 0)


def _max_passage_log_odds(
    model: ToxicityModel,
    texts: pa.Array,
    rows: np.ndarray,
    features: np.ndarray,
    relative_positions: np.ndarray,
) -> np.ndarray:
    """Return each text's maximum passage log-odds, where a passage is two adjacent equal-sized chunks."""
    num_chunks = np.maximum(
        2, np.ceil(pc.utf8_length(texts).to_numpy() / (_PASSAGE_CHARS / 2))
    ).astype(np.int64)
    passage_offsets = lengths_to_offsets(num_chunks - 1)[:-1]
    chunk = (relative_positions * num_chunks[rows]).astype(np.int64)
    passage = passage_offsets[rows] + chunk
    starts_passage = chunk < num_chunks[rows] - 1
    ends_passage = chunk > 0
    log_odds = model.log_odds(
        np.concatenate([passage[starts_passage], passage[ends_passage] - 1]),
        np.concatenate([features[starts_passage], features[ends_passage]]),
        np.repeat(pc.binary_length(texts).to_numpy() / num_chunks * 2, num_chunks - 1),
    )
    return np.maximum.reduceat(log_odds, passage_offsets)


def _log_count_ratios(examples: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Return the counts, ``ratio`` and ``evidence`` (G statistic) of each ``slot`` overrepresented in toxic texts."""
    extractor = NgramExtractor(orders)

    def count_ngrams(batches):
        counts = np.zeros(2 << HASH_BITS, np.int32)
        for texts, block in text_blocks(batches, _BLOCK_BYTES):
            rows, slots = extractor.find(texts, _MAX_COUNT_PER_TEXT)
            np.add.at(counts, 2 * slots + block["label"].to_numpy()[rows], np.int32(1))
        seen = np.flatnonzero(counts[0::2] | counts[1::2])
        yield pa.record_batch(
            {"slot": seen, "clean": counts[2 * seen], "toxic": counts[2 * seen + 1]}
        )

    counts = examples.mapInArrow(
        count_ngrams, "slot bigint, clean int, toxic int"
    ).groupBy("slot")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts, totals = materialize_with_metrics(
        counts, clean=total("clean"), toxic=total("toxic")
    )
    class_fractions = {
        name: value / max(sum(totals.values()), 1) for name, value in totals.items()
    }

    def expected_count(name: str) -> Column:
        return (col("clean") + col("toxic")) * class_fractions[name]

    def g_test_term(name: str) -> Column:
        return when(
            col(name) > 0, 2 * col(name) * log(col(name) / expected_count(name))
        ).otherwise(0)

    ratio = log1p(col("toxic") / class_fractions["toxic"]) - log1p(
        col("clean") / class_fractions["clean"]
    )
    toxic_slots = counts.filter(col("toxic") > expected_count("toxic"))
    g_statistic = g_test_term("toxic") + g_test_term("clean")
    return toxic_slots.select(
        "slot", "clean", "toxic", ratio.alias("ratio"), g_statistic.alias("evidence")
    )


def _clean_rates(
    ngram_stats: pa.Table, clean_bytes: int, total_bytes: int
) -> np.ndarray:
    """Return each n-gram's rate per byte of clean text, or the pooled rate if classes don't differ significantly."""
    clean, toxic, g_statistic = (
        ngram_stats[name].to_numpy() for name in ("clean", "toxic", "evidence")
    )
    return np.where(
        g_statistic >= _SIGNIFICANCE_THRESHOLD,
        clean / max(clean_bytes, 1),
        (clean + toxic) / max(total_bytes, 1),
    )


def _scaled_features(examples: DataFrame, ngrams: ScaledNgrams) -> DataFrame:
    """Return each example's ``label`` and sparse ``features`` vector."""

    def vectorize(batches):
        for texts, block in text_blocks(batches, _BLOCK_BYTES):
            rows, features, _ = ngrams.finder.locate(texts)
            rows, features, values = ngrams.values(
                rows, features, pc.binary_length(texts).to_numpy()
            )
            offsets = pa.array(
                lengths_to_offsets(np.bincount(rows, minlength=len(texts))), pa.int32()
            )
            vectors = to_struct_array(
                type=np.zeros(len(texts), np.int8),
                size=np.full(len(texts), len(ngrams.ratios), np.int32),
                indices=pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
                values=pa.ListArray.from_arrays(offsets, values),
            )
            yield pa.record_batch({"label": block["label"], "features": vectors})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )
