"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from botsieve.plans import blocklist, detection, feeds, models, rings, rules, traffic


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (detection, feeds, traffic, blocklist, rules, rings, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
