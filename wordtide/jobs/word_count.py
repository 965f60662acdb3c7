"""Daily job that reads JSON Lines files and publishes verified word counts, partitioned by run date.

Mode ``targets`` publishes ``<output>/word_count/run_date=...`` and mode ``all`` publishes
``<output>/word_count_all/run_date=...``. Mode ``both`` publishes and reconciles the two. Every
mode scans the input once, computing the run metrics and input schema from the same pass.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    struct,
    substr,
    when,
)

from wordtide.functions.json import is_blank, skeleton
from wordtide.functions.numbers import total
from wordtide.functions.text import TARGET_WORDS, words
from wordtide.operators.counting import COUNTS_SCHEMA
from wordtide.operators.json_types import infer_field_types, format_struct_type
from wordtide.operators.quality import ResultError, reconcile, require_count_schema
from wordtide.sources.dated import DatedTable
from wordtide.sources.json_lines import read_lines, with_parsed_record
from wordtide.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Output table name for each mode.
RESULT_NAMES = {"targets": "word_count", "all": "word_count_all"}
MODES = (*RESULT_NAMES, "both")

# Marker token emitted once per record, with the JSON skeleton appended if valid. Never occurs in a real word.
_RECORD = "#"


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a word count run.

    ``single_file`` writes the all-words result as one file, which limits the write to a single task.
    The target result is always one file.
    """

    input_path: str
    output_dir: str
    run_date: date = field(default_factory=date.today)
    targets: Sequence[str] = TARGET_WORDS
    single_file: bool = False

    def __post_init__(self):
        if isinstance(self.targets, str) or not all(
            isinstance(target, str) for target in self.targets
        ):
            raise ValueError(f"targets must be a list of words, not {self.targets!r}")


@dataclass(frozen=True)
class RunReport:
    """Metrics for one published result. ``records`` includes malformed lines but excludes blank ones.

    ``input_schema`` is the full merged schema of the valid lines, so renamed fields show up in it.
    """

    mode: str
    path: str
    input_schema: str
    records: int
    malformed: int
    tokens: int
    distinct_words: int


def result_table(spark: SparkSession, output_dir: str, mode: str) -> DatedTable:
    """Return a mode's output table, covering all run dates."""
    return DatedTable(spark, f"{output_dir}/{RESULT_NAMES[mode]}", COUNTS_SCHEMA)


def read_result(
    spark: SparkSession, output_dir: str, mode: str, run_date: date
) -> DataFrame:
    """Read the published ``word`` and ``count`` columns for one mode and run date."""
    return result_table(spark, output_dir, mode).read([run_date]).drop("run_date")


def run(spark: SparkSession, mode: str, config: JobConfig) -> list[RunReport]:
    """Compute, publish and verify the word counts; return one report per published result.

    A rerun overwrites only the run date's partition, even if the new result is empty.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; use one of {', '.join(MODES)}")
    counts = _tally(
        read_lines(spark, config.input_path),
        config.targets if mode == "targets" else None,
    )
    is_marker = col("word").startswith(_RECORD)
    mode_filters = {
        "targets": ~is_marker & col("word").isin(*config.targets),
        "all": ~is_marker,
    }
    counts, metrics = materialize_with_metrics(
        counts,
        records=total("count", where=is_marker),
        malformed=total("count", where=col("word") == _RECORD),
        mark_bytes=total(octet_length("word"), where=is_marker),
        **{
            name: array(total("count", where=cond), count_if(cond))
            for name, cond in mode_filters.items()
        },
    )
    input_stats = (
        _infer_input_schema(counts.filter(is_marker), metrics["mark_bytes"]),
        metrics["records"],
        metrics["malformed"],
    )

    reports = []
    for name in RESULT_NAMES if mode == "both" else [mode]:
        path = result_table(spark, config.output_dir, name).path_of(config.run_date)
        reports.append(RunReport(name, path, *input_stats, *metrics[name]))
        _publish(counts.filter(mode_filters[name]), config, reports[-1])
    if mode == "both":
        check_mode_consistency(spark, config)
    return reports


def check_mode_consistency(spark: SparkSession, config: JobConfig) -> list[str]:
    """Reconcile the run date's two results and return the missing targets; raise ``ResultError`` on a mismatch."""
    results = [
        read_result(spark, config.output_dir, mode, config.run_date)
        for mode in ("targets", "all")
    ]
    per_target = reconcile(*results, config.targets).collect()
    mismatches = [row for row in per_target if not row.consistent]
    if mismatches:
        raise ResultError(f"The two modes disagree on {config.run_date}: {mismatches}")
    missing = sorted(row.word for row in per_target if row.target_count == 0)
    if missing:
        log.warning(
            "Targets missing from the results of %s: %s",
            config.run_date,
            ", ".join(missing),
        )
    return missing


def report_table(spark: SparkSession, reports: Sequence[RunReport]) -> DataFrame:
    """Return the run metrics as a DataFrame with one row per mode."""
    metric_names = ("records", "malformed", "tokens", "distinct_words")
    rows = [
        struct(
            lit(report.mode).alias("mode"),
            *[
                lit(getattr(report, name)).cast("long").alias(name)
                for name in metric_names
            ],
        )
        for report in reports
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def _tally(lines: DataFrame, targets: Sequence[str] | None) -> DataFrame:
    """Count words, records and JSON skeletons in a single aggregation.

    An accumulator on the scan would double-count records when tasks are retried after executor loss.
    Aggregating marker tokens through the shuffle keeps the counts exact.
    """
    records = with_parsed_record(
        lines.filter(~is_blank(col("raw_line"))), "description"
    )
    marker = concat_ws(
        "", lit(_RECORD), when(col("record").isNotNull(), skeleton(col("raw_line")))
    )
    tokens = records.select(
        explode(array_append(words("record.description", among=targets), marker)).alias(
            "word"
        )
    )
    return tokens.groupBy("word").count()


def _infer_input_schema(markers: DataFrame, size: int) -> str:
    skeletons = markers.select(
        lit(0).alias("group"), substr("word", lit(len(_RECORD) + 1)).alias("skeleton")
    )
    return format_struct_type(
        infer_field_types(skeletons.filter(col("skeleton") != ""), size).get(0, {})
    )


def _publish(counts: DataFrame, config: JobConfig, report: RunReport) -> None:
    if report.mode == "targets" or config.single_file:
        counts = counts.repartition(1)
    table = result_table(counts.sparkSession, config.output_dir, report.mode)
    dated = counts.withColumn("run_date", lit(config.run_date))
    table.publish(
        dated, [config.run_date], verify=lambda written: _verify(written, report)
    )
    log.info("Published %s", report)


def _verify(written: DataFrame, report: RunReport) -> None:
    require_count_schema(written)
    distinct_words, tokens = written.agg(count("*"), total("count")).first()
    if (distinct_words, tokens) != (report.distinct_words, report.tokens):
        raise ResultError(
            f"Read back {distinct_words} words and {tokens} occurrences, but counted {report}"
        )
