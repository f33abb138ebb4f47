"""Load delivered article and score CSV records into typed tables, and maintain the article archive."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions.text import fingerprint, encode_folder_name
from pillarwatch.operators.cleaning import with_summary
from pillarwatch.operators.dedup import first_per_key
from pillarwatch.operators.records import (
    ARTICLE_LAYOUTS,
    is_header,
    parse_article_records,
    parse_score_records,
)
from pillarwatch.schemas import (
    ARTICLE_COLUMNS_DDL,
    ARTICLE_FIELDS,
    COUNTER_COLUMNS_DDL,
    COUNTERS,
)
from pillarwatch.settings import get_shuffle_partitions
from pillarwatch.sources.scratch import freeing_scratch, materialize
from pillarwatch.sources.stored import StoredTable

log = logging.getLogger(__name__)


def quarantine_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of records rejected by the last load into ``output``, with their location, text and reason."""
    schema = "record_id bigint, file_name string, record_no int, record_text string, reason string"
    return StoredTable(spark, f"{output}/quarantine", schema)


def loaded_articles_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of valid article records, partitioned by layout and ``company`` (ASCII-encoded ``corp``)."""
    schema = f"record_id bigint, layout string, corp string, {ARTICLE_COLUMNS_DDL}, status string, company string"
    return StoredTable(
        spark, f"{output}/articles", schema, partition_by=["layout", "company"]
    )


def loaded_scores_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of consolidated score records."""
    schema = f"slug string, year int, month int, layout string, {COUNTER_COLUMNS_DDL}, copies bigint"
    return StoredTable(spark, f"{output}/scores", schema)


def quarantine_records(parsed: DataFrame, output: str) -> DataFrame:
    """Overwrite the quarantine table with the records that have a rejection ``reason`` and return them."""
    return quarantine_table(parsed.sparkSession, output).replace(
        parsed.where("reason IS NOT NULL")
    )


def load_article_records(records: DataFrame, output: str) -> DataFrame:
    """Load the raw and noun records, quarantine the malformed ones, and return all with a status.

    Raises ``RuntimeError`` if the loaded, quarantined and header counts do not sum to the input count.
    """
    table = loaded_articles_table(records.sparkSession, output)
    parsed = materialize(parse_article_records(records))
    # Range partitioning keeps a small company in one file and spreads a large one across many tasks.
    num_partitions = get_shuffle_partitions(records.sparkSession)
    valid = parsed.where("reason IS NULL").repartitionByRange(
        num_partitions, "layout", "corp", "record_id"
    )
    loaded = table.replace_and_count(
        valid.withColumn("company", encode_folder_name("corp"))
    )
    quarantined = quarantine_records(parsed, output).count()

    article_records = records.where(F.col("layout").isin(*ARTICLE_LAYOUTS))
    delivered, headers = article_records.agg(
        F.count("*"), F.count_if(is_header())
    ).first()
    load_summary = f"{delivered} records: {loaded} loaded, {quarantined} quarantined, {headers} headers"
    if loaded + quarantined + headers != delivered:
        raise RuntimeError(f"the load does not add up; {load_summary}")
    log.info(load_summary)
    return parsed.select("record_id", "layout", "corp", *ARTICLE_FIELDS, "status")


@freeing_scratch()
def load_score_records(records: DataFrame, output: str) -> DataFrame:
    """Consolidate the three score file layouts, keeping the latest valid record per slug and month."""
    parsed = materialize(parse_score_records(records))
    quarantine_records(parsed, output)
    latest_values = [
        F.max_by(name, "record_id").alias(name) for name in ("layout", *COUNTERS)
    ]
    grouped = parsed.where("reason IS NULL").groupBy("slug", "year", "month")
    scores = grouped.agg(*latest_values, F.count("*").alias("copies"))
    return loaded_scores_table(records.sparkSession, output).replace(scores)


class DeliveryReport(NamedTuple):
    """Row counts for a delivery. A row counts as inserted if its summary is new for its company."""

    name: str
    inserted: int
    skipped: int


class ArticleArchive:
    """Articles deduplicated by company and summary, keeping the lowest ``article_id`` and a ``copies`` count.

    A merge deduplicates only within the delivery and reads only the archive's fingerprints.
    Duplicates across deliveries are resolved on read, or permanently by :meth:`compact`.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"article_id bigint, corp string, {ARTICLE_COLUMNS_DDL}, copies bigint, fingerprint binary"
        self._table = StoredTable(spark, path, schema)

    def merge(self, delivery: DataFrame, name: str) -> DeliveryReport:
        """Merge a delivery into the archive. Merging again under the same name is a no-op."""
        inserted = 0
        if not self._table.holds(name):
            existing_fingerprints = self._table.read().select("fingerprint")
            articles = with_summary(delivery).select(
                "article_id", "corp", *ARTICLE_FIELDS
            )
            fingerprinted = articles.withColumns(
                {"copies": F.lit(1), "fingerprint": fingerprint("corp", "summary")}
            )
            stored = self._table.append(
                _deduplicate_by_fingerprint(fingerprinted), name
            )
            inserted = stored.join(
                existing_fingerprints, "fingerprint", "left_anti"
            ).count()
        report = DeliveryReport(name, inserted, delivery.count() - inserted)
        log.info("delivery %s: %d rows inserted, %d skipped", *report)
        return report

    def read(self) -> DataFrame:
        return _deduplicate_by_fingerprint(self._table.read()).drop("fingerprint")

    def compact(self) -> None:
        self._table.replace(_deduplicate_by_fingerprint(self._table.read()))


def _deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["fingerprint"], ["article_id"], copies=F.sum("copies"))
