"""Topic classification using multinomial naive Bayes with add-one (Laplace) smoothing.

The model is a table with one row per word. Training and prediction use aggregations and joins, so the
model never has to fit on one machine.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    asc,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from wordtide.functions.numbers import total
from wordtide.functions.text import words
from wordtide.operators.groups import TOPIC_LABELS
from wordtide.operators.ranking import with_running_totals
from wordtide.operators.skew import skew_safe_left_join
from wordtide.sources.files import read_parquet
from wordtide.sources.frames import empty_table
from wordtide.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Sentinel token appended to each training article, so its row in the model holds the article counts.
_ARTICLE_MARKER = "#article"
_PREDICTION_SCHEMA = "article_id bigint, predicted_label bigint, probability double"


def train(
    articles: DataFrame, model_dir: str, labels: Sequence[int] = TOPIC_LABELS
) -> None:
    """Count word occurrences per label and write them to ``model_dir``, which must not already exist."""
    tokens = array_append(words("description"), _ARTICLE_MARKER)
    rows = articles.filter(col("label").isin(*labels)).select(
        "label", explode(tokens).alias("word")
    )
    counts = [
        count_if(col("label") == label).alias(f"label_{label}")
        for label in sorted(set(labels))
    ]
    rows.groupBy("word").agg(*counts).write.parquet(str(model_dir))


class Classifier:
    """Naive Bayes article classifier loaded from a saved model."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._counts = read_parquet(spark, model_dir)
        label_cols = [name for name in self._counts.columns if name != "word"]
        is_marker = col("word") == _ARTICLE_MARKER
        sums = [
            struct(total(name, where=is_marker), total(name, where=~is_marker))
            for name in label_cols
        ]
        self._vocabulary, *label_totals = self._counts.agg(
            count_if(~is_marker), *sums
        ).first()
        self._trained = {
            name: totals
            for name, totals in zip(label_cols, label_totals)
            if totals[0] > 0
        }

    def predict(self, articles: DataFrame) -> DataFrame:
        """Return each article's ``predicted_label`` and ``probability``, or no rows if there was no training data.

        ``articles`` must be deduplicated. Out-of-vocabulary words are ignored, and ties go to the
        smallest label.
        """
        if not self._trained:
            return empty_table(
                articles.sparkSession, StructType.fromDDL(_PREDICTION_SCHEMA)
            )
        tokens = articles.select(
            "article_id", explode_outer(words("description")).alias("word")
        )
        terms = materialize(tokens.groupBy("article_id", "word").count())
        terms = skew_safe_left_join(
            terms, self._counts, ["word"], spread_by="article_id"
        )

        log_weights = {}
        for name, (num_articles, num_tokens) in self._trained.items():
            log_likelihood = F.log(
                (col(name) + 1) / max(num_tokens + self._vocabulary, 1)
            )
            log_weights[name] = math.log(num_articles) + total(
                col("count") * log_likelihood
            )
        scores = terms.groupBy("article_id").agg(
            *[value.alias(name) for name, value in log_weights.items()]
        )

        # Subtract the maximum log weight before exponentiating to avoid underflow on long articles.
        max_log_weight = array_max(array(*log_weights))
        weights = {
            int(name.partition("_")[2]): exp(col(name) - max_log_weight)
            for name in log_weights
        }
        probabilities = {
            label: weight / sum(weights.values()) for label, weight in weights.items()
        }
        candidates = [
            struct(-F.round(value, 9), lit(label).cast("long"), value).cast(
                "struct<order:double,predicted_label:bigint,probability:double>"
            )
            for label, value in probabilities.items()
        ]
        best = scores.select("article_id", array_min(array(*candidates)).alias("best"))
        return best.select("article_id", "best.predicted_label", "best.probability")


class Evaluation(NamedTuple):
    """Evaluation results on held-out articles; ``confusion`` maps (label, predicted label) to a count."""

    predictions: DataFrame
    accuracy: float | None
    confusion: dict[tuple[int, int], int]


def evaluate_on_latest(
    articles: DataFrame,
    model_dir: str,
    labels: Sequence[int] = TOPIC_LABELS,
    train_percent: int = 80,
) -> Evaluation:
    """Split labelled articles by arrival time, train and save a model on the earliest, and evaluate on the rest.

    ``articles`` may contain duplicates.
    """
    labelled = articles.filter(col("label").isin(*labels))
    arrivals = labelled.select(
        unix_micros("received_at").alias("micros"), "article_id"
    ).distinct()
    arrivals, metrics = materialize_with_metrics(arrivals, articles=F.count("*"))
    ranked = with_running_totals(
        arrivals, [asc("micros"), asc("article_id")], place=lit(1)
    )
    first_test_row = ranked.filter(
        col("place") == metrics["articles"] * train_percent // 100 + 1
    ).first()

    is_test = lit(True)
    if first_test_row:
        received = col("received_at")
        cutoff = timestamp_micros(lit(first_test_row.micros))
        is_test = (received > cutoff) | (
            (received == cutoff) & (col("article_id") >= first_test_row.article_id)
        )
    train(labelled.filter(~is_test).dropDuplicates(["article_id"]), model_dir, labels)

    test_df = labelled.filter(is_test).dropDuplicates(["article_id"])
    predicted = Classifier(articles.sparkSession, model_dir).predict(test_df)
    predictions = test_df.join(predicted, "article_id", "left").select(
        "article_id", "label", "predicted_label"
    )
    predictions = materialize(predictions.fillna({"predicted_label": min(labels)}))

    confusion_rows = predictions.groupBy("label", "predicted_label").count().collect()
    confusion = {
        (label, predicted_label): count
        for label, predicted_label, count in sorted(confusion_rows)
    }
    num_correct = sum(
        count
        for (label, predicted_label), count in confusion.items()
        if label == predicted_label
    )
    accuracy = num_correct / sum(confusion.values()) if confusion else None
    log.info(
        "Accuracy %s; articles per (label, predicted label): %s", accuracy, confusion
    )
    return Evaluation(predictions, accuracy, confusion)
