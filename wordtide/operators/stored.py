"""Validation and reconciliation of date-stamped result files.

The input has one row per stored record: ``dataset_id``, ``file_name``, ``word`` and ``count``.
``word_count_YYYYMMDD.parquet`` is the result of mode ``targets`` and ``word_count_all_YYYYMMDD.parquet``
is the result of mode ``all``. Files with other names or invalid dates are not treated as results.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    regexp_extract,
    sequence,
    stack,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from wordtide.functions.dates import month_start
from wordtide.functions.numbers import total
from wordtide.functions.text import TARGET_WORDS, is_normalized_word, word_array
from wordtide.operators.quality import require_count_schema
from wordtide.operators.skew import Lookup, with_group_totals
from wordtide.sources.scratch import materialize

# File name patterns for completed results and for temporary files left by interrupted runs. Year 0 is invalid.
_RESULT_NAME_PATTERN = r"\Aword_count_(?:all_)?(?!0000)[0-9]{8}\.parquet\z"
_TEMP_NAME_PATTERN = r"\Atemp_([^/]+)/"
_ALL_WORDS_PREFIX = "word_count_all_"

RUN_KEY = ["dataset_id", "run_date"]


def with_run_metadata(stored: DataFrame) -> DataFrame:
    """Add ``mode`` and ``run_date`` parsed from the file name; ``run_date`` is null for non-result files."""
    file_name = col("file_name")
    date_suffix = substring_index(file_name, "_", -1)
    # This runs on every row, and a cast is much cheaper than parsing with a date format.
    run_date = concat_ws(
        "-",
        date_suffix.substr(1, 4),
        date_suffix.substr(5, 2),
        date_suffix.substr(7, 2),
    ).try_cast("date")
    mode = when(file_name.startswith(_ALL_WORDS_PREFIX), "all").otherwise("targets")
    return stored.withColumns(
        {
            "mode": mode,
            "run_date": when(file_name.rlike(_RESULT_NAME_PATTERN), run_date),
        }
    )


def _select_result_rows(stored: DataFrame) -> DataFrame:
    """Select the rows of all result files.

    Rows with a null word or no positive count are kept with a count of 0, to record that their file exists.
    """
    is_valid = col("word").isNotNull() & (col("count") > 0)
    rows = with_run_metadata(stored).filter(col("run_date").isNotNull())
    return rows.withColumn(
        "count", when(is_valid, col("count").cast("long")).otherwise(0)
    )


def _all_words_results(stored: DataFrame) -> DataFrame:
    return _select_result_rows(
        stored.filter(col("file_name").startswith(_ALL_WORDS_PREFIX))
    ).select(*RUN_KEY, "word", "count")


def all_words_counts(stored: DataFrame) -> DataFrame:
    """Return the valid rows of the all-words results: ``dataset_id``, ``run_date``, ``word`` and ``count``."""
    return _all_words_results(
        stored.filter(col("word").isNotNull() & (col("count") > 0))
    )


def _aggregate_per_target(
    rows: DataFrame, keys: list[str], targets: Sequence[str], **agg_fns
) -> DataFrame:
    """Return one row per group and target. Each of ``agg_fns`` builds an aggregate from a ``word == target`` predicate."""
    targets = list(dict.fromkeys(targets))
    arrays = [
        array(*[agg_fn(col("word") == target) for target in targets]).alias(name)
        for name, agg_fn in agg_fns.items()
    ]
    aggregated = rows.groupBy(*keys).agg(*arrays)
    return aggregated.select(
        *keys, inline(arrays_zip(word_array(targets).alias("word"), *agg_fns))
    )


def target_presence(
    stored: DataFrame, targets: Sequence[str] = TARGET_WORDS
) -> DataFrame:
    """Flag whether each target is ``present`` in each result, regardless of its count."""
    return _aggregate_per_target(
        _select_result_rows(stored),
        [*RUN_KEY, "mode"],
        targets,
        present=lambda is_target: count_if(is_target) > 0,
    )


def reconcile_modes(
    stored: DataFrame, targets: Sequence[str] = TARGET_WORDS
) -> DataFrame:
    """Check that each target's count is ``consistent`` across both modes of each run, treating missing counts as 0."""
    counts = _aggregate_per_target(
        _select_result_rows(stored),
        RUN_KEY,
        targets,
        target_count=lambda is_target: total(
            "count", where=is_target & (col("mode") == "targets")
        ),
        all_count=lambda is_target: total(
            "count", where=is_target & (col("mode") == "all")
        ),
    )
    return counts.withColumn("consistent", col("target_count") == col("all_count"))


def look_up_word(stored: DataFrame, word: str) -> DataFrame:
    """Return a word's ``count`` and ``rank`` in each all-words result, along with that result's ``total``.

    The rank is computed by counting the more frequent words, which avoids a sort.
    """
    word_count = total("count", where=col("word") == word)
    rows = with_group_totals(
        _all_words_results(stored), RUN_KEY, spread_by="word", own=word_count
    )
    counts = rows.groupBy(*RUN_KEY, "own", "word").agg(F.sum("count").alias("count"))
    runs = counts.groupBy(*RUN_KEY, "own").agg(
        count_if(col("count") > col("own")).alias("ahead"),
        F.sum("count").alias("total"),
    )
    rank = when(col("own") > 0, col("ahead") + 1)
    return runs.select(*RUN_KEY, col("own").alias("count"), rank.alias("rank"), "total")


def validate_files(stored: DataFrame) -> DataFrame:
    """Report ``bad_words``, ``bad_counts``, ``repeated_words`` and a ``valid`` flag per file, regardless of its name."""
    require_count_schema(stored)
    per_word = stored.groupBy("dataset_id", "file_name", "word").agg(
        count("*").alias("rows"), count_if(zeroifnull("count") < 1).alias("bad_counts")
    )
    per_file = per_word.groupBy("dataset_id", "file_name").agg(
        total("rows").alias("row_count"),
        total("rows", where=~is_normalized_word(col("word"))).alias("bad_words"),
        total("bad_counts").alias("bad_counts"),
        count_if(col("word").isNotNull() & (col("rows") > 1)).alias("repeated_words"),
    )
    return per_file.withColumn(
        "valid", greatest("bad_words", "bad_counts", "repeated_words") == 0
    )


def missing_results(stored: DataFrame) -> DataFrame:
    """Find the missing results per dataset and mode, between the earliest and latest run dates of all datasets.

    ``stopped`` is true if a run started writing the result and left its temporary directory behind.
    """
    files = materialize(stored.select("dataset_id", "file_name").distinct())
    join_keys = [*RUN_KEY, "mode"]
    results = with_run_metadata(files).filter(col("run_date").isNotNull())
    final_name = concat(
        regexp_extract("file_name", _TEMP_NAME_PATTERN, 1), lit(".parquet")
    )
    incomplete = with_run_metadata(files.withColumn("file_name", final_name).distinct())
    incomplete = incomplete.select(*join_keys, lit(True).alias("stopped"))

    date_range = results.agg(sequence(F.min("run_date"), F.max("run_date"))).scalar()
    datasets = files.select("dataset_id").distinct().withColumn("calendar", date_range)
    expected = datasets.select("dataset_id", explode("calendar").alias("run_date"))
    expected = expected.withColumn("mode", explode(lit(["targets", "all"])))
    return (
        expected.join(results, join_keys, "left_anti")
        .join(incomplete, join_keys, "left")
        .fillna({"stopped": False})
    )


def run_volumes(stored: DataFrame, max_ratio: int = 2) -> DataFrame:
    """Compare the total ``tokens`` of each all-words result with its dataset's median, ``typical_tokens``.

    This catches runs on partial or duplicated input, which pass every other check. A run is flagged
    ``unusual`` if it differs from the median by more than a factor of ``max_ratio`` in either direction.
    """
    runs = (
        _all_words_results(stored).groupBy(*RUN_KEY).agg(F.sum("count").alias("tokens"))
    )
    with_median = runs.withColumn(
        "typical_tokens", median("tokens").over(Window.partitionBy("dataset_id"))
    )
    volume_cols = ["tokens", "typical_tokens"]
    return with_median.withColumn(
        "unusual", greatest(*volume_cols) > max_ratio * least(*volume_cols)
    )


def diff_runs(stored: DataFrame) -> DataFrame:
    """Return the words that are ``new``, ``gone`` or ``changed`` since a dataset's previous all-words result."""
    rows = _all_words_results(stored)
    run_window = Window.partitionBy("dataset_id").orderBy("run_date")
    runs = rows.groupBy(*RUN_KEY).agg(count("*").alias("rows"))
    runs = runs.withColumns(
        {
            "earlier": lag("run_date").over(run_window),
            "later": lead("run_date").over(run_window),
        }
    )

    # Emit each row twice: once to compare with the previous run and once with the next.
    zero = lit(0).cast("long")
    stacked = stack(
        lit(2), "earlier", "run_date", zero, "count", "run_date", "later", "count", zero
    )
    with_adjacent_runs = Lookup(runs, RUN_KEY, "rows").join(rows, spread_by="word")
    comparisons = with_adjacent_runs.select(
        "dataset_id",
        "word",
        stacked.alias("previous_date", "run_date", "previous_count", "count"),
    )
    counts = (
        comparisons.dropna()
        .groupBy(*RUN_KEY, "word", "previous_date")
        .agg(
            F.sum("previous_count").alias("previous_count"),
            F.sum("count").alias("count"),
        )
    )
    status = (
        when(col("previous_count") == 0, "new")
        .when(col("count") == 0, "gone")
        .otherwise("changed")
    )
    return counts.filter(col("previous_count") != col("count")).withColumn(
        "status", status
    )


def result_months(stored: DataFrame) -> list[date]:
    """Return the start date of each month that has an all-words result, even one with no valid rows."""
    return sorted(
        _all_words_results(stored).agg(collect_set(month_start("run_date"))).first()[0]
    )


def monthly_counts(stored: DataFrame) -> DataFrame:
    """Aggregate each word per ``month`` across datasets: its ``count``, number of ``days`` seen and ``peak_date``."""
    daily = (
        all_words_counts(stored)
        .groupBy("run_date", "word")
        .agg(F.sum("count").alias("count"))
    )
    return daily.groupBy(month_start("run_date").alias("month"), "word").agg(
        F.sum("count").alias("count"),
        count("*").alias("days"),
        F.min(struct(-col("count"), "run_date"))["run_date"].alias("peak_date"),
    )
