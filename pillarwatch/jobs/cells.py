"""Key-value cell tables for published scores and bulk-loaded ratings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs.scoring import history_scores
from pillarwatch.operators.cells import (
    CELL_KEY,
    cells_to_wide_rows,
    fetch_cells,
    latest_score_cells,
    has_cell_key,
    ratings_to_cells,
    scores_to_cells,
)
from pillarwatch.operators.dedup import latest_per_key
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.scores import SCORE_KEY, has_valid_month, with_time
from pillarwatch.schemas import TABLE_SCHEMAS
from pillarwatch.sources.csv_deliveries import read_rating_files
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.scratch import freeing_scratch, materialize
from pillarwatch.sources.stored import KeyedTable, StoredTable


def score_cells(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of published score cells, sorted by row key so that lookups scan less data."""
    schema = (
        "corp string, row_key string, family string, qualifier string, value bigint"
    )
    return StoredTable(spark, f"{output}/score_cells", schema)


def rating_cells(spark: SparkSession, output: str) -> KeyedTable:
    """Return the ratings table, which keeps the highest ``write_id`` per cell regardless of load order."""
    schema = (
        "row_key string, family string, qualifier string, value string, write_id bigint"
    )
    return KeyedTable(
        spark, f"{output}/rating_cells", schema, CELL_KEY, version="write_id"
    )


def rejected_ratings(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of ratings rejected for a missing cell key."""
    return KeyedTable(
        spark,
        f"{output}/rejected_ratings",
        TABLE_SCHEMAS["rating_writes"],
        ["write_id"],
    )


class _MirroredCellTable(KeyedTable):
    """Cell table that merges per score row, since each row's six cells are written together."""

    def read(self) -> DataFrame:
        commits = self._live_commits()
        merged_by_cell = self._rows(commits)
        if len(commits) < 2:
            return merged_by_cell
        # A score row without a year or month yields cells with a null key, which cannot be traced back to it.
        keyed_cells = latest_score_cells(
            self._scan(commits).where("row_key IS NOT NULL"), self.version
        )
        return keyed_cells.unionByName(merged_by_cell.where("row_key IS NULL"))


def mirrored_cells(
    spark: SparkSession, output: str, for_lookup: bool = False
) -> KeyedTable:
    """Return the score log's cell table, which keeps the highest ``row_id`` regardless of arrival order.

    ``for_lookup`` reads the same cells but merges each individually. This shuffles more on a full
    scan, but lets a filter on ``row_key`` skip most data pages.
    """
    schema = "corp string, row_key string, family string, qualifier string, value bigint, row_id bigint"
    table_cls = KeyedTable if for_lookup else _MirroredCellTable
    return table_cls(
        spark, f"{output}/cells", schema, ["row_key", "corp"], version="row_id"
    )


def rejected_scores_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of score rows rejected by :func:`mirror_scores`, each with its ``reason``."""
    return StoredTable(
        spark,
        f"{output}/quarantine",
        f"{TABLE_SCHEMAS['score_history']}, reason string",
    )


# Tables available for serving, as name -> (table factory, version column).
CELL_TABLES = {
    "scores": (partial(mirrored_cells, for_lookup=True), "row_id"),
    "ratings": (rating_cells, "write_id"),
    "published": (score_cells, None),
}


def publish_score_cells(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    year: int,
    metrics: Sequence[str],
    models: ModelStore,
    model_name: str,
    output: str,
) -> DataFrame:
    """Score a year with a saved model, overwrite all of the companies' cells and return the table."""
    model = models.load(model_name)
    scores = history_scores(articles, terms, companies, MonthRange.of_year(year), model)
    return replace_score_cells(scores_to_cells(scores, metrics), companies, output)


def replace_score_cells(
    cells: DataFrame, companies: DataFrame, output: str
) -> DataFrame:
    """Replace all stored cells of the given companies with ``cells`` and return the table."""
    table = score_cells(cells.sparkSession, output)
    unaffected_cells = table.read().join(companies, "corp", "left_anti")
    return table.replace(cells.unionByName(unaffected_cells).orderBy("row_key"))


def mirror_scores(
    history: DataFrame, companies: DataFrame, output: str, name: str = ""
) -> None:
    """Upsert each score log row as six cells. Passing a ``name`` makes the load idempotent."""
    spark = history.sparkSession
    reason = F.when(F.col("slug").isNull(), "unregistered company").when(
        ~has_valid_month(), "impossible month"
    )
    validated = join_lookup(
        history, companies.select("corp", "slug"), ["corp"], "left"
    ).withColumn("reason", reason)
    rejected_scores_table(spark, output).append(
        validated.where("reason IS NOT NULL"), name
    )
    latest = latest_per_key(
        validated.where("reason IS NULL"), [*SCORE_KEY, "slug"], "row_id"
    )
    mirrored_cells(spark, output).upsert(
        scores_to_cells(with_time(latest), keep=["row_id"]), name
    )


def load_ratings(writes: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of ratings into the cell table and return the full stored table."""
    spark = writes.sparkSession
    rejected_ratings(spark, output).upsert(writes.where(~has_cell_key()))
    table = rating_cells(spark, output)
    table.upsert(latest_per_key(ratings_to_cells(writes), CELL_KEY, "write_id"))
    return table.read()


@freeing_scratch()
def load_rating_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Run :func:`load_ratings` on CSV files, assigning write IDs higher than all existing ones."""
    stored, rejected = (
        table(spark, output).read().select("write_id")
        for table in (rating_cells, rejected_ratings)
    )
    max_write_id = stored.union(rejected).agg(F.max("write_id")).first()[0] or 0
    return load_ratings(
        materialize(read_rating_files(spark, path, after=max_write_id)), output
    )


def fetch_stored_cells(
    spark: SparkSession,
    output: str,
    cell_table: str,
    row_keys: Sequence[str] | DataFrame,
) -> DataFrame:
    """Look up row keys in one of the :data:`CELL_TABLES` and return one row per cell, with a string ``value``.

    ``version`` identifies the write that produced the cell, or is null for an unversioned table. When
    companies share a slug, the highest version is kept, with ties broken by the highest value.
    """
    table_factory, version = CELL_TABLES[cell_table]
    cells = fetch_cells(table_factory(spark, output).read(), row_keys)
    latest = F.max(
        F.struct(
            (F.col(version) if version else F.lit(None).cast("bigint")).alias(
                "version"
            ),
            "value",
        )
    )
    latest_cells = cells.groupBy(*CELL_KEY).agg(latest.alias("latest"))
    value = F.col("latest.value").cast("string").alias("value")
    return latest_cells.select(
        F.lit(cell_table).alias("cell_table"), *CELL_KEY, value, "latest.version"
    )


def look_up_ratings(
    spark: SparkSession, output: str, row_keys: Sequence[str]
) -> DataFrame:
    """Return one wide row for each requested row key found in the ratings table."""
    return cells_to_wide_rows(fetch_cells(rating_cells(spark, output).read(), row_keys))
