"""Command-line interface for the jobs and reports. Spark configuration comes from ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wordtide.cli import deliveries, results, tables
from wordtide.operators.quality import ResultError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="wordtide", description="Word frequencies of news text."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (deliveries, results, tables):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)
    # Disable the Spark UI; scheduled jobs can be inspected in the history server via their event logs.
    builder = SparkSession.builder.appName(f"wordtide {args.command}").config(
        "spark.ui.enabled", "false"
    )
    try:
        args.action(SparkSession.getActiveSession() or builder.getOrCreate(), args)
    except (AnalysisException, FileNotFoundError, ResultError) as error:
        raise SystemExit(f"wordtide {args.command}: {error}") from error
