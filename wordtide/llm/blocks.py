"""Pass texts to Python in blocks of similar byte size, so that task memory does not grow with row count."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, xxhash64

from wordtide.llm.arrays import even_slices
from wordtide.sources.tables import repartition_small_scan

MEGABYTE = 1 << 20

# Per-row overhead added to the text size; caps the row count of a block of empty texts.
ROW_BYTES = 64

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Repartition a small scan across the available cores and limit Arrow batches to 8 MB.

    Spark's default of 64 MB is costly because the JVM and Python hold several copies of each batch. The
    limit persists for the session and does not override an explicitly configured value.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "8m"))
    return repartition_small_scan(docs)


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit(""))).alias("text")


def sort_texts_by_hash(docs: DataFrame, text_col: str) -> DataFrame:
    """Return the sanitized texts, sorted by hash within each partition.

    Row order after a shuffle is nondeterministic. When a task is retried, some of its earlier output may
    already have been consumed, so order-dependent processing must see the same order on every attempt.
    """
    return docs.select(sanitize_text(text_col)).sortWithinPartitions(xxhash64("text"))


def text_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Return slices of about ``block_bytes`` each, without splitting any text."""
    return even_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, block_bytes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Split ``mapInArrow`` batches by the size of their ``text`` column; yield each block's texts and rows."""
    for batch in batches:
        for block in text_slices(batch["text"], block_bytes):
            yield batch["text"][block].cast(pa.string()), batch[block]
        release_memory()


def apply_text_udf(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int,
) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF. It must return one ``return_type`` value per text."""

    @arrow_udf(return_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[block].cast(pa.string()))
            for block in text_slices(texts, block_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return process_blocks(sanitize_text(text_col))


def to_struct_array(**fields) -> pa.StructArray:
    """Combine named arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across stages and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
