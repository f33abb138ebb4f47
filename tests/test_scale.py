"""Tests for the physical plan properties needed to scale to large and skewed data."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs import cells, chains, deliveries, ingest
from pillarwatch.jobs.scoring import history_scores
from pillarwatch.operators import cleaning, pages
from pillarwatch.operators.features import with_buckets
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.plans import collection, corpus, models, reports, steps
from pillarwatch.settings import session_options
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.tables import Tables
from tests.examples import FIRST, GOOD_NEWS, article, page


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, folder) -> Tables:
    return Tables(spark, folder)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_text_is_tokenized_and_hashed_once_in_scan_stage(tables, plan):
    month_df = cleaning.filter_by_months(
        tables.scan("noun_articles"), MonthRange("202111", "202111")
    )
    plan_text = plan(
        with_buckets(
            Lexicon(tables["esg_terms"]).with_hits(cleaning.tokenized(month_df, "corp"))
        )
    )
    assert plan_text.count("regexp_extract_all(") == plan_text.count("md5(") == 1
    assert "Python" not in plan_text and "Exchange" not in plan_text
    assert "GreaterThanOrEqual(time,202111)" in plan_text
    assert "ReadSchema: struct<corp:string,time:string,summary:string>" in plan_text


def test_backfill_reads_each_summary_once(spark, tables, model):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    articles = tables.scan("noun_articles")
    instrumented_df = articles.mapInArrow(count_rows, articles.schema)
    history_scores(
        instrumented_df,
        tables["esg_terms"],
        tables["companies"],
        MonthRange.of_year(2021),
        model,
    ).collect()
    assert rows_read.value == articles.count()


def test_page_filter_is_pushed_down_and_pages_are_parsed_once(tables, plan):
    parsed_df = pages.parse_pages(
        pages.filter_pages_by_months(
            tables.scan("search_pages"), MonthRange("202111", "202111")
        )
    )
    plan_text = plan(cleaning.complete(pages.explode_items(parsed_df)))
    assert plan_text.count("extract_items(") == 1
    assert "GreaterThanOrEqual(ds,2021.11.01)" in plan_text


def test_partial_deduplication_and_top_n_run_before_shuffle(spark, folder, plan):
    assert "partial_min(" in plan(steps.dedup_summary(spark, folder))
    assert "row_number(), 50, Partial" in plan(corpus.lexicon_candidates(spark, folder))


@pytest.mark.parametrize(
    "query",
    [
        collection.search_request_plan,
        steps.month_spine,
        models.evaluate_model_job,
        reports.score_history_gaps,
        reports.grade_separation,
        corpus.term_yearly_trend,
    ],
)
def test_grid_and_comparison_queries_avoid_cross_joins(spark, folder, plan, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(query(spark, folder)))


def test_non_broadcast_lookup_join_spreads_skewed_key_across_partitions(
    spark, nothing_fits, fixed_partitions
):
    facts = spark.range(10_000).withColumn(
        "key", F.when(F.col("id") < 9_000, 0).otherwise(F.col("id"))
    )
    joined_df = join_lookup(
        facts, spark.range(10_000).select(F.col("id").alias("key")), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 5_000


def test_spark_job_count_does_not_grow_with_months_or_companies(
    spark, frame, terms, model, fixed_partitions
):
    def count_jobs(companies: int, months: MonthRange) -> int:
        names = [f"c{n}" for n in range(companies)]
        articles = frame(
            "noun_articles",
            [
                article(0, corp, time, GOOD_NEWS)
                for corp in names
                for time in months.keys
            ],
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{companies} companies"
        )
        history_scores(
            articles,
            terms,
            frame("companies", [(corp, corp, True) for corp in names]),
            months,
            model,
        ).count()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{companies} companies"
            )
        )

    assert (
        0
        < count_jobs(30, MonthRange("201501", "202110"))
        == count_jobs(2, MonthRange("201501", "201503"))
    )


def test_load_runs_no_tasks_to_list_or_reread_company_partitions(
    spark, frame, fixed_partitions, tmp_path
):
    def count_tasks(companies: int) -> int:
        records = frame(
            "csv_records",
            [(n, n, "nouns", f"c{n % companies}.csv", n, "t,n,h,s") for n in range(80)],
        )
        job_group = f"load of {companies}"
        output_dir = tmp_path / str(companies)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        deliveries.load_article_records(records, str(output_dir))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (
            len(list(output_dir.glob("articles/*/layout=nouns/company=*"))) == companies
        )
        tracker = spark.sparkContext.statusTracker()
        stages = [
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        ]
        return sum(tracker.getStageInfo(stage).numTasks for stage in stages)

    assert 0 < count_tasks(80) == count_tasks(2)


@pytest.fixture
def mirrored_twice(frame, companies, tmp_path) -> str:
    """Mirror two loads of scores for the same twelve months and return the output directory."""
    for load in range(2):
        score_rows = [
            (12 * load + month, FIRST, 2021, month, 1, 2, 3, 4, 5, 6)
            for month in range(1, 13)
        ]
        cells.mirror_scores(
            frame("score_history", score_rows), companies, str(tmp_path)
        )
    return str(tmp_path)


def _count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by a non-adaptive physical plan."""
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        _count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_reading_mirrored_cells_shuffles_one_row_per_six_cells(
    spark, mirrored_twice, fixed_partitions
):
    cells_df = cells.mirrored_cells(spark, mirrored_twice).read()
    assert len(cells_df.collect()) == 6 * 12
    assert (
        12
        <= _count_shuffled_rows(cells_df._jdf.queryExecution().executedPlan())
        <= 2 * 12
    )


def test_fetching_mirrored_cells_pushes_down_row_key_filter(
    spark, mirrored_twice, plan
):
    cells_df = cells.fetch_stored_cells(
        spark, mirrored_twice, "scores", ["ganaSG202103"]
    )
    assert "EqualTo(row_key,ganaSG202103)" in plan(cells_df)
    assert [(row.value, row.version) for row in cells_df.collect()] == [("3", 15)]


@pytest.fixture
def quiet_month(frame) -> tuple[DataFrame, DataFrame]:
    """Return search pages for a single company and a registry of 60 companies."""
    registry = frame("companies", [(f"c{n}", f"c{n}", True) for n in range(60)])
    return frame("search_pages", [page(1, "c0", "2021.11.01", 1, "ab")]), registry


def _count_files_per_task(folder: Path) -> list[int]:
    partition_tasks = {
        (file.parent, file.name[: len("part-00000")]) for file in folder.rglob("*.csv")
    }
    return list(
        Counter(
            task
            for partition_dir, task in partition_tasks
            if partition_dir.name != "corp=c0"
        ).values()
    )


def test_ingest_distributes_writes_for_companies_without_news(
    quiet_month, nothing_fits, tmp_path
):
    ingest.ingest_month(*quiet_month, date(2021, 12, 2), str(tmp_path))
    files_per_task = _count_files_per_task(tmp_path / "files")
    assert sum(files_per_task) == 59 and max(files_per_task) < 30


def test_refresh_distributes_file_writes_across_tasks(
    quiet_month, dictionary, terms, model, nothing_fits, tmp_path
):
    pages_df, registry = quiet_month
    store = ModelStore(pages_df.sparkSession, str(tmp_path / "models"))
    store.save("example", model)
    chains.refresh_month(
        pages_df,
        dictionary,
        terms,
        registry,
        date(2021, 12, 2),
        store,
        "example",
        str(tmp_path),
    )
    for output_dir in ("runs/202111-1/raw/files", "monthly"):
        files_per_task = _count_files_per_task(tmp_path / output_dir)
        assert sum(files_per_task) >= 59 and max(files_per_task) < 30


def test_write_parallelism_scales_with_company_count(
    spark, frame, dictionary, terms, models, tmp_path
):
    names = [f"firm{n}" for n in range(800)]
    registry = frame("companies", [(corp, corp, True) for corp in names])
    pages_df = frame(
        "search_pages",
        [page(n, corp, "2021.11.01", 1, "ab") for n, corp in enumerate(names[::2])],
    )
    with session_options(spark, {"spark.sql.shuffle.partitions": "1"}):
        chains.refresh_month(
            pages_df,
            dictionary,
            terms,
            registry,
            date(2021, 12, 2),
            models,
            "example",
            str(tmp_path),
        )
    for output_dir, partition_count in {
        "runs/202111-1/raw/files": 800,
        "runs/202111-1/nouns/files": 400,
        "monthly": 800,
    }.items():
        files = list((tmp_path / output_dir).rglob("*.csv"))
        assert len({file.parent for file in files}) == partition_count
        # Files written by the same task share a file name.
        assert max(Counter(file.name for file in files).values()) < 300
