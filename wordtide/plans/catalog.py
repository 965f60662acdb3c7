"""Registry of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import (
    archive,
    counts,
    estimates,
    graphs,
    groups,
    ingest,
    models,
    revisions,
    streams,
    targets,
    trends,
    vocabulary,
)

_MODULES = (
    counts,
    ingest,
    targets,
    vocabulary,
    groups,
    trends,
    archive,
    revisions,
    streams,
    estimates,
    graphs,
    models,
)

# Every public function defined in these modules is registered as a report, described by its docstring.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
