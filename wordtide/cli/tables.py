"""Commands that read a directory of Parquet tables."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from wordtide.cli.command import Action, add_choice, add_command
from wordtide.jobs.index import InvertedIndex
from wordtide.jobs.restatement import DailyCounts
from wordtide.jobs.revisions import CurrentSnapshot
from wordtide.jobs.totals import RunningTotals
from wordtide.plans.catalog import REPORTS
from wordtide.sources.result_files import read_result_files
from wordtide.sources.tables import read_articles, read_deliveries, read_table
from wordtide.streaming.alerts import MentionSessions, RevisionAlerts, WatchlistAlerts
from wordtide.streaming.counts import (
    HourlyTargets,
    IngestMonitor,
    ReplaySafeCount,
    SlidingTopWords,
)

STREAM_JOBS = {
    "word-count": ReplaySafeCount,
    "hourly-targets": HourlyTargets,
    "top-words": SlidingTopWords,
    "sessions": MentionSessions,
    "watchlist-alerts": WatchlistAlerts,
    "revision-alerts": RevisionAlerts,
    "ingest-monitor": IngestMonitor,
}


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report and preview its first rows or write the full result."""
    result = REPORTS[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in the input tables, resuming where it last stopped."""
    job = STREAM_JOBS[args.name].on_tables(spark, args.tables, args.output)
    sources = job.feeds_in(args.tables)
    if args.interval:
        job.start(*sources, interval=args.interval)
        spark.streams.awaitAnyTermination()
    else:
        print(f"{job.folder} holds {job.catch_up(*sources).count()} rows")


def accumulate(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of articles into the running word totals exactly once."""
    totals = RunningTotals(spark, args.output)
    if args.start_from:
        totals.start_from(read_result_files(spark, dict(enumerate(args.start_from))))
    totals.merge(read_deliveries(spark, args.tables), args.batch)
    print(f"The totals hold {totals.read().count()} words")


def revise(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of articles, corrections and retractions to the current snapshot and its word counts."""
    articles, revisions = (
        read_table(spark, args.tables, name)
        for name in ("news_articles", "article_revisions")
    )
    changed_counts = CurrentSnapshot(spark, args.output).update(
        articles, revisions, args.batch
    )
    print(f"The revisions changed the counts of {changed_counts.count()} words")


def close(spark: SparkSession, args: Namespace) -> None:
    """Publish word counts by publication date for articles that arrived on time."""
    days = DailyCounts(spark, args.output).publish_on_time(
        read_deliveries(spark, args.tables)
    )
    print(f"Published {len(days)} days")


def restate(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of late-arriving articles into the daily counts exactly once."""
    days = DailyCounts(spark, args.output).restate(
        read_deliveries(spark, args.tables), args.batch
    )
    print(f"Restated {len(days)} days")


def index(spark: SparkSession, args: Namespace) -> None:
    """Build an inverted index mapping each word to its articles and positions."""
    InvertedIndex(spark, args.output).build(read_articles(spark, args.tables))


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up word counts in an inverted index without rescanning the text."""
    InvertedIndex(spark, args.index).count(args.words).orderBy("word").show(
        len(args.words), truncate=False
    )


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    add_choice(_add_table_command(subparsers, report, needs_output=False), REPORTS)

    parser = _add_table_command(subparsers, follow)
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    add_choice(parser, STREAM_JOBS)

    batch_help = "name of the batch, such as 2025-02; a name that was applied before changes nothing"
    parser = _add_table_command(subparsers, accumulate)
    parser.add_argument("--batch", required=True, help=batch_help)
    parser.add_argument(
        "--start-from", nargs="+", help="folders of daily results to add first, once"
    )
    for action in (revise, restate):
        _add_table_command(subparsers, action).add_argument(
            "--batch", required=True, help=batch_help
        )

    for action in (close, index):
        _add_table_command(subparsers, action)

    parser = add_command(subparsers, lookup)
    parser.add_argument("words", nargs="+", metavar="WORD")
    parser.add_argument(
        "--index", required=True, help="output folder of the index command"
    )


def _add_table_command(
    subparsers, action: Action, needs_output: bool = True
) -> ArgumentParser:
    parser = add_command(subparsers, action)
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet")
    parser.add_argument("--output", required=needs_output, help="output folder")
    return parser
