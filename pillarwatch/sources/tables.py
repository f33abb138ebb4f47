"""Input tables stored at ``<folder>/<name>.parquet``, as either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.schemas import TABLE_SCHEMAS

# Processing these tables is CPU-bound per row, whereas Spark sizes input splits by bytes.
_TEXT_TABLES = {
    "search_pages",
    "raw_articles",
    "noun_articles",
    "labelled_articles",
    "csv_records",
}


class Tables:
    """Reads input tables by name with their declared schemas: ``Tables(spark, folder)["companies"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read the table without repartitioning."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table, repartitioning text tables that have too few partitions to use the available cores."""
        df = self.scan(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        if name in _TEXT_TABLES and df.rdd.getNumPartitions() * 2 <= parallelism:
            return df.repartition(parallelism)
        return df
