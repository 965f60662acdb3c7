"""Per-article keyword extraction with TF-IDF."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, count_if, log

from wordtide.functions.numbers import desc_rounded
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import with_group_totals
from wordtide.operators.tokens import term_rows
from wordtide.sources.scratch import materialize_with_metrics

_DECIMALS = 9


def article_keywords(articles: DataFrame, size: int = 5) -> DataFrame:
    """Return each article's top ``size`` words by TF-IDF ``score``; ``articles`` must have one row per article."""
    terms = term_rows(articles, keep=["article_id"])
    terms, metrics = materialize_with_metrics(
        terms, articles=count_if(col("term") == 0)
    )
    with_doc_freq = with_group_totals(
        terms, ["word"], spread_by="article_id", articles=count("*")
    )
    scored = with_doc_freq.withColumn(
        "score", col("count") * log(metrics["articles"] / col("articles"))
    )
    scored = scored.select("article_id", "word", "count", "score")
    candidates = scored.mapInArrow(partial(_prune_to_top_k, size), scored.schema)
    ranked = top_per_group(
        candidates,
        ["article_id"],
        [desc_rounded("score", _DECIMALS), asc("word")],
        size,
    )
    return ranked.select("article_id", "rank", "word", "count", "score")


def _prune_to_top_k(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep each article's top ``size`` words per batch, including ties, so that no task sorts all its terms."""
    for batch in batches:
        article_idx = batch["article_id"].dictionary_encode("encode").indices.to_numpy()
        scores = np.rint(batch["score"].to_numpy() * 10.0**_DECIMALS)
        lengths = np.bincount(article_idx)
        cutoff_idx = np.lexsort((-scores, article_idx))[
            np.cumsum(lengths) - lengths + np.minimum(lengths, size) - 1
        ]
        yield batch.filter(scores >= scores[cutoff_idx][article_idx])
