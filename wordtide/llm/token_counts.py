"""Per-document token counts for a given tokenizer."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from wordtide.llm.blocks import apply_text_udf
from wordtide.llm.tokenizer import BLOCK_BYTES, broadcast_encoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, without a shuffle.

    An Arrow UDF splits the texts at safe boundaries, encodes the segments in batches of similar byte
    size, and returns only lengths. Nothing is truncated and no BOS or EOS token is added. Special token
    strings inside a text are counted according to the tokenizer library's default behavior.

    A null or empty text has 0 bytes and 0 tokens. Duplicate rows are counted separately, and empty input
    gives empty output. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; others pass through.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    n_tokens = apply_text_udf(
        text_col,
        lambda texts: pa.array(get_encoder().lengths(texts)),
        "bigint",
        BLOCK_BYTES,
    )
    n_bytes = coalesce(octet_length(text_col), lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
