"""Distribute the package to executors that don't have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pillarwatch.sources import filesystem
from pillarwatch.sources.scratch import new_scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-sources.zip"


def ship_library(spark: SparkSession) -> None:
    """Add the package to the executors' Python path, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(file.endswith(_ARCHIVE) for file in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
