"""Look up the predefined queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "records",
    "links",
    "commits",
    "collection",
    "streams",
    "upkeep",
    "reports",
    "hunk_sizes",
    "fixes",
    "predictions",
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
