"""Spark session configuration and the two size thresholds used to select a join strategy."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.pillarwatch.broadcastBytes"
WORD_LIST_ENTRIES_KEY = "spark.pillarwatch.wordListEntries"

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache size of 100, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application has one session, so a per-session class loader would only slow code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("pillarwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=_SESSION_OPTIONS | (options or {})).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Override SQL options for the actions in a block and restore them on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_word_list_limit(spark: SparkSession) -> int:
    """Return the maximum number of entries for matching a term list or dictionary without a join."""
    return int(spark.conf.get(WORD_LIST_ENTRIES_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
