"""Commands that read delivered JSON Lines files."""

import json
from argparse import ArgumentParser, Namespace
from dataclasses import asdict, fields
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat, desc, size

from wordtide.cli.command import Action, add_command
from wordtide.functions.text import TARGET_WORDS
from wordtide.jobs import backfill as backfill_job
from wordtide.jobs import word_count
from wordtide.jobs.ingest import load_deliveries, validate_lines
from wordtide.jobs.schema_history import schema_history
from wordtide.operators.counting import most_frequent
from wordtide.sources.json_lines import read_daily_lines, stream_daily_lines
from wordtide.sources.scratch import write_table
from wordtide.streaming.counts import FileWordCount, IngestMonitor


def count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in JSON Lines files and publish the result for the run date."""
    config = _job_config(args)
    for report in word_count.run(spark, args.mode, config):
        print(json.dumps(asdict(report)))
        if args.preview:
            result = word_count.read_result(
                spark, config.output_dir, report.mode, config.run_date
            )
            most_frequent(result).show(truncate=False)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill results for delivery dates that have none."""
    days = backfill_job.backfill(
        spark, args.input, args.output, args.mode, args.targets, args.until
    )
    print(f"Published {len(days)} days")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the deliveries into a table of typed records."""
    print(
        f"The table holds {load_deliveries(spark, args.input, args.output).count()} records"
    )


def screen(spark: SparkSession, args: Namespace) -> None:
    """Validate input lines and quarantine those without countable words, recording the reason."""
    validation = validate_lines(read_daily_lines(spark, args.input), args.output)
    validation.quarantined.groupBy("reason").count().orderBy("reason").show()


def schemas(spark: SparkSession, args: Namespace) -> None:
    """Write the input schema for each delivery date and show any schema drift."""
    history = write_table(schema_history(spark, args.input), args.output)
    changes = history.filter(size(concat("added", "removed", "retyped")) > 0)
    changes.drop("input_schema").orderBy(desc("run_date")).show(truncate=False)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update word counts and per-file metrics as files arrive."""
    lines = stream_daily_lines(spark, args.input)
    for job in (
        FileWordCount(spark, f"{args.output}/word_count"),
        IngestMonitor(spark, f"{args.output}/files"),
    ):
        if args.interval:
            job.start(lines, interval=args.interval)
        else:
            print(f"{job.folder} holds {job.catch_up(lines).count()} rows")
    if args.interval:
        spark.streams.awaitAnyTermination()


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    parser = add_command(subparsers, count)
    parser.add_argument("mode", choices=word_count.MODES)
    parser.add_argument(
        "--config",
        help="JSON or YAML file with input_path and other settings; options override it",
    )
    parser.add_argument("--input", dest="input_path", help="file, pattern or folder")
    parser.add_argument("--output", dest="output_dir", help="output folder")
    parser.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    parser.add_argument(
        "--targets", nargs="+", help=f"default: {' '.join(TARGET_WORDS)}"
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        default=None,
        help="write all words as one file",
    )
    parser.add_argument(
        "--preview", action="store_true", help="show the 20 most frequent words"
    )

    parser = _add_delivery_command(subparsers, backfill)
    parser.add_argument("--mode", choices=word_count.RESULT_NAMES, default="all")
    parser.add_argument("--targets", nargs="+", default=TARGET_WORDS)
    parser.add_argument("--until", type=date.fromisoformat, help="last day to publish")

    _add_delivery_command(subparsers, load)
    _add_delivery_command(subparsers, screen)
    _add_delivery_command(subparsers, schemas)

    parser = _add_delivery_command(subparsers, watch)
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )


def _add_delivery_command(subparsers, action: Action) -> ArgumentParser:
    parser = add_command(subparsers, action)
    parser.add_argument(
        "--input", required=True, help="folder of delivery_date=YYYY-MM-DD folders"
    )
    parser.add_argument("--output", required=True, help="output folder")
    return parser


def _job_config(args: Namespace) -> word_count.JobConfig:
    cli_options = {
        field.name: getattr(args, field.name) for field in fields(word_count.JobConfig)
    }
    settings = _read_settings(args.config) if args.config else {}
    settings.update(
        {name: value for name, value in cli_options.items() if value is not None}
    )
    if not {"input_path", "output_dir"} <= settings.keys() <= cli_options.keys():
        raise SystemExit(
            f"Give input_path and output_dir, and no settings other than {', '.join(cli_options)}"
        )
    if isinstance(settings.get("run_date"), str):
        settings["run_date"] = date.fromisoformat(settings["run_date"])
    return word_count.JobConfig(**settings)


def _read_settings(path: str) -> dict:
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise SystemExit(
            "Reading YAML needs PyYAML; install it or use a .json file"
        ) from error
    return yaml.safe_load(text) or {}
