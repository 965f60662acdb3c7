"""Helpers for registering functions as CLI subcommands."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

Action = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, action: Action) -> ArgumentParser:
    """Register ``action`` as a subcommand of the same name, using its docstring as the help text."""
    parser = subparsers.add_parser(
        action.__name__, help=action.__doc__, description=action.__doc__
    )
    parser.set_defaults(action=action)
    return parser


def add_choice(parser: ArgumentParser, choices: Mapping[str, object]) -> None:
    """Add the positional argument ``name`` and list each choice in the help with the first line of its docstring."""
    parser.add_argument("name", choices=choices, metavar="NAME")
    choices_help = "\n".join(
        f"  {name}: {choice.__doc__.splitlines()[0]}"
        for name, choice in choices.items()
    )
    parser.epilog = f"names:\n{choices_help}".replace("``", "")
    parser.formatter_class = RawDescriptionHelpFormatter
