"""Commands that read the results of earlier runs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from wordtide.cli.command import Action, add_command
from wordtide.functions.text import TARGET_WORDS
from wordtide.jobs import archive
from wordtide.sources.result_files import read_result_files


def check(spark: SparkSession, args: Namespace) -> None:
    """Validate stored results and fail if any are invalid, missing or inconsistent."""
    checks = archive.validate_stored_results(
        _read_stored_results(spark, args), args.targets
    )
    failed_checks = {
        name: violations
        for name, violations in checks.items()
        if not violations.isEmpty()
    }
    for name, violations in failed_checks.items():
        print(f"Found {name}:")
        violations.show(truncate=False)
    if failed_checks:
        raise SystemExit(f"The results have problems: {', '.join(failed_checks)}")
    print("The results are in order")


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate date-stamped result files into a single table."""
    print(
        f"The table holds {archive.migrate(_read_stored_results(spark, args), args.output).count()} counts"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Roll up daily all-words results into one result per month."""
    print(
        f"The table holds {archive.compact_months(_read_stored_results(spark, args), args.output).count()} counts"
    )


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    _add_result_command(subparsers, check).add_argument(
        "--targets", nargs="+", default=TARGET_WORDS
    )
    for action in (migrate, compact):
        _add_result_command(subparsers, action).add_argument(
            "--output", required=True, help="output folder"
        )


def _add_result_command(subparsers, action: Action) -> ArgumentParser:
    parser = add_command(subparsers, action)
    parser.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="folders of results, numbered as datasets from 0",
    )
    return parser


def _read_stored_results(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_result_files(spark, dict(enumerate(args.input)))
