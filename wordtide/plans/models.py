"""Reports that train and apply models on article descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.models import clusters, naive_bayes, themes, word_vectors
from wordtide.models.features import Features
from wordtide.operators.groups import TOPIC_LABELS
from wordtide.plans.sql import ARTICLE_TOKENS, ARTICLES
from wordtide.sources.scratch import create_scratch_folder
from wordtide.sources.tables import read_articles, read_table


def _features(spark: SparkSession, data_dir: str) -> Features:
    return Features(
        read_articles(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def label_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid topic labels with a naive Bayes model trained on the labelled articles."""
    articles = read_table(spark, data_dir, "news_articles")
    model_dir = f"{create_scratch_folder(spark, 'output')}/model"
    naive_bayes.train(articles.dropDuplicates(["article_id"]), model_dir)
    unlabelled = articles.filter(
        col("label").isNull() | ~col("label").isin(*TOPIC_LABELS)
    )
    return naive_bayes.Classifier(spark, model_dir).predict(
        unlabelled.dropDuplicates(["article_id"])
    )


LABEL_NAIVE_BAYES_SQL = f"""
WITH tokens AS {ARTICLE_TOKENS},
seen AS (SELECT label, word, count(*) AS n FROM tokens WHERE label BETWEEN 1 AND 4 GROUP BY ALL),
topics AS (
    SELECT label, count(*) AS articles,
           (SELECT coalesce(sum(n), 0) FROM seen WHERE seen.label = trained.label)
               + (SELECT count(DISTINCT word) FROM seen) AS divisor
    FROM {ARTICLES} trained WHERE label BETWEEN 1 AND 4 GROUP BY label
), known AS (
    SELECT article_id, word FROM (SELECT article_id FROM {ARTICLES} WHERE coalesce(label, 0) NOT BETWEEN 1 AND 4)
    LEFT JOIN (SELECT article_id, word FROM tokens WHERE word IN (SELECT word FROM seen)) USING (article_id)
), weights AS (
    SELECT article_id, label,
           ln(articles) + coalesce(sum(ln((coalesce(n, 0) + 1) / divisor)) FILTER (word IS NOT NULL), 0) AS weight
    FROM (SELECT * FROM known, topics) LEFT JOIN seen USING (label, word) GROUP BY article_id, label, articles
), chances AS (
    SELECT article_id, label, scaled / sum(scaled) OVER (PARTITION BY article_id) AS probability
    FROM (SELECT *, exp(weight - max(weight) OVER (PARTITION BY article_id)) AS scaled FROM weights)
)
SELECT article_id, label AS predicted_label, probability FROM chances
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY round(probability, 9) DESC, label) = 1
"""


def label_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a topic classifier, then evaluate it on a holdout of the latest 20% of articles."""
    articles = read_table(spark, data_dir, "news_articles")
    return naive_bayes.evaluate_on_latest(
        articles, f"{create_scratch_folder(spark, 'output')}/model"
    ).predictions


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the articles into eight clusters by their text features, without using labels."""
    return clusters.cluster_articles(_features(spark, data_dir))


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model and return each topic's top words and each article's topic distribution."""
    return themes.learn_topics(_features(spark, data_dir)).as_one_table()


def word_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word embeddings and suggest each watchlist term's nearest neighbours that are not yet on its list."""
    vectors = word_vectors.learn_word_vectors(read_articles(spark, data_dir))
    return word_vectors.suggest_words(
        vectors, read_table(spark, data_dir, "watch_terms")
    )
