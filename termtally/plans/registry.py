"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from termtally.plans import (
    audits,
    comparisons,
    counts,
    estimates,
    migration,
    phrases,
    reports,
    requests,
    saved_counts,
    search,
    streams,
    text,
    tuning,
    updates,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    text,
    counts,
    saved_counts,
    migration,
    requests,
    updates,
    streams,
    audits,
    tuning,
    comparisons,
    vocabulary,
    phrases,
    search,
    estimates,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
