"""Parquet tables with atomic commits.

Each write goes to its own directory, ``commit=<number>-<append|replace>-<name>``, and becomes visible
once Spark writes its ``_SUCCESS`` marker. Commits are never modified or deleted, so an interrupted job
loses no data. A ``replace`` supersedes earlier commits starting at the number in its name, or all of
them if it is unnamed. Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillarwatch.operators.dedup import latest_per_key
from pillarwatch.sources import filesystem

_COMMIT_NAME_PATTERN = r"[A-Za-z0-9_.-]*"
_COMMIT_PATTERN = re.compile(
    rf"commit=(?P<number>[0-9]+)-(?P<kind>append|replace)-(?P<name>{_COMMIT_NAME_PATTERN})"
)


class StoredTable:
    """A table that supports atomic appends and overwrites. It reads as empty before its first write.

    Files are sorted by ``sort_by`` so that filters on those columns can skip most Parquet pages. Compaction
    limits a read to at most ``compact_after`` directories, regardless of the number of appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't change the returned DataFrame."""
        return self._rows(self._live_commits())

    def append(self, df: DataFrame, commit_name: str = "") -> DataFrame:
        """Append rows and return them as stored. Named appends are idempotent: each name is written only once."""
        commit = self._commit_named(commit_name) or self._write(
            df, "append", commit_name
        )
        self._compact()
        return self._rows([commit])

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the new contents."""
        return self._rows([self._write(df, "replace", "")])

    def replace_and_count(self, df: DataFrame) -> int:
        """Like :meth:`replace`, but return the number of rows written, without listing or rereading the new files."""
        observation = Observation()
        self._write(df.observe(observation, F.count("*").alias("rows")), "replace", "")
        return observation.get["rows"]

    def exists(self) -> bool:
        """Return whether the table has any successful commit."""
        return bool(self._live_commits())

    def holds(self, commit_name: str) -> bool:
        """Return whether an append with this name has been committed."""
        return self._commit_named(commit_name) is not None

    def _compact(self) -> None:
        """Merge the newest commits until the next spans more than their total, so old rows are rarely rewritten."""
        commits, merge_count = self._live_commits(), 2
        if len(commits) > self.compact_after:
            spans = [
                int(commit["number"]) - _get_first_covered_commit(commit) + 1
                for commit in commits
            ]
            while merge_count < len(commits) and spans[merge_count] <= sum(
                spans[:merge_count]
            ):
                merge_count += 1
            self._write(
                self._rows(commits[:merge_count]),
                "replace",
                str(_get_first_covered_commit(commits[merge_count - 1])),
            )

    def _write(self, df: DataFrame, kind: str, name: str) -> re.Match:
        if not re.fullmatch(_COMMIT_NAME_PATTERN, name):
            raise ValueError(
                f"a write's name may hold letters, digits and _.- only: {name!r}"
            )
        commits = self._newest_first()
        commit_dir = f"commit={int(commits[0]['number']) + 1 if commits else 1:010d}-{kind}-{name}"
        sorted_df = df.sortWithinPartitions(self.sort_by) if self.sort_by else df
        writer = sorted_df.select(self.columns).write.partitionBy(self.partition_by)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{commit_dir}")
        return _COMMIT_PATTERN.fullmatch(commit_dir)

    def _rows(self, commits: list[re.Match]) -> DataFrame:
        return self._scan(commits).select(self.columns)

    def _scan(self, commits: list[re.Match]) -> DataFrame:
        schema = f"{self.schema}, commit string"
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        commit_paths = [f"{self.path}/{commit.string}" for commit in commits]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_paths)
        )

    def _live_commits(self) -> list[re.Match]:
        live_commits, first_covered = [], math.inf
        for commit in self._newest_first():
            if int(commit["number"]) < first_covered and self._succeeded(commit):
                live_commits.append(commit)
                first_covered = _get_first_covered_commit(commit)
        return live_commits

    def _commit_named(self, name: str) -> re.Match | None:
        matches = (
            c
            for c in (self._newest_first() if name else ())
            if (c["kind"], c["name"]) == ("append", name)
        )
        return next(filter(self._succeeded, matches), None)

    def _newest_first(self) -> list[re.Match]:
        names = reversed(filesystem.children(self.spark, self.path))
        return [commit for name in names if (commit := _COMMIT_PATTERN.fullmatch(name))]

    def _succeeded(self, commit: re.Match) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{commit.string}/_SUCCESS")


def _get_first_covered_commit(commit: re.Match) -> int:
    return int(commit["number"] if commit["kind"] == "append" else commit["name"] or 1)


class KeyedTable(StoredTable):
    """A table sorted and deduplicated by key, keeping the highest ``version`` (by default, the latest commit)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str = "commit",
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema, sort_by=keys, compact_after=compact_after)
        self.keys, self.version = list(keys), version

    def upsert(self, df: DataFrame, commit_name: str = "") -> DataFrame:
        """Upsert rows, which must be unique by key, and return them. Other keys are unaffected."""
        return self.append(df, commit_name)

    def _rows(self, commits: list[re.Match]) -> DataFrame:
        df = self._scan(commits)
        return (
            latest_per_key(df, self.keys, self.version) if len(commits) > 1 else df
        ).select(self.columns)
