"""Scratch storage for intermediate results that must survive executor loss.

Data is stored under ``spark.checkpoint.dir``, which must point to shared storage on a cluster.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.settings import session_options
from pillarwatch.sources import filesystem

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("scratch tables")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Use for corpus-sized data and iterative jobs: storage is compact, downstream steps benefit from
    column pruning, and the optimizer sees the actual size instead of an ever-growing estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with session_options(spark, _SHUFFLE_CLEANUP_OPTIONS):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[table] = path
    _job_scratch_tables.get([]).append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = filesystem.resolve(table.sparkSession, path)
            fs.delete(hadoop_path, True)


def replace_materialized(old_table: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``df``, then delete the previous iteration's ``old_table``."""
    new_table = materialize(df)
    discard(old_table)
    return new_table


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """Delete all tables materialized in the block once it succeeds. Use for jobs that persist results elsewhere."""
    tables: list[DataFrame] = []
    token = _job_scratch_tables.set(tables)
    try:
        yield
    finally:
        _job_scratch_tables.reset(token)
    discard(*tables)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, which is faster than :func:`materialize` for small aggregates."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="pillarwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
