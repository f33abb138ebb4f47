"""Catalog of the predefined queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.plans import (
    collection,
    corpus,
    exports,
    models,
    reports,
    scoring,
    steps,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            collection,
            corpus,
            exports,
            models,
            reports,
            scoring,
            steps,
            streams,
        )
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
