"""Marker files that let a restarted job skip completed steps."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from pillarwatch.sources import filesystem

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage = stage


class ProgressTracker:
    """Track a job's completed steps. Steps must be idempotent, as the job may stop before writing a marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self) -> set[str]:
        return set(filesystem.children(self.spark, self.folder))

    def mark(self, step: str) -> None:
        filesystem.touch(self.spark, f"{self.folder}/{step}")

    def run(self, stage: str, action: Callable[[], object]) -> None:
        """Run a stage and mark it as finished, skipping it if it is already marked."""
        if stage in self.finished():
            log.info("stage %s is already finished", stage)
            return
        try:
            action()
        except Exception as error:
            raise StageFailed(stage, error) from error
        self.mark(stage)
