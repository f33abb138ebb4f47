"""Tests comparing queries over stored pages with a brute-force reference implementation."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
import pytest

from pillarwatch.plans import (
    collection,
    scoring,
    scoring_sql,
    shared_sql,
    steps,
    streams,
)
from tests import brute_force
from tests.comparison import assert_rows, assert_same_result, connect_duckdb


@pytest.fixture(scope="module")
def pages(folder):
    return brute_force.read_pages(folder)


@pytest.fixture(scope="module")
def slugs(database):
    return dict(
        database.sql("SELECT corp, slug FROM companies WHERE active").fetchall()
    )


def test_item_extraction_matches_reference(spark, folder, pages):
    rows = brute_force.build_item_rows(pages)
    assert_rows(
        collection.result_page_items(spark, folder), [row[:2] + row[4:] for row in rows]
    )
    assert_rows(steps.extract_articles(spark, folder), rows)
    assert_rows(
        steps.complete_items(spark, folder), [row for row in rows if None not in row]
    )
    texts = [
        (*row[:2], name, text)
        for row in rows
        for name, text in zip(("news", "title", "summary"), row[4:])
    ]
    assert_rows(
        steps.element_text(spark, folder), [row for row in texts if None not in row]
    )


def test_pagination_cutoff_matches_reference(spark, folder, pages):
    expected = [
        (
            page["page_id"],
            page["run_id"],
            page["corp"],
            page["ds"],
            page["start"],
            len(page["items"]),
        )
        for page in pages
        if page["counts"]
    ]
    assert_rows(steps.pagination_cutoff(spark, folder), expected)


def test_history_ingest_matches_reference(spark, folder, pages):
    assert_rows(
        collection.ingest_history_job(spark, folder),
        brute_force.get_expected_articles(pages, "201501", "202110"),
    )


def test_monthly_ingest_matches_reference(spark, folder, pages, slugs):
    rows = brute_force.get_expected_articles(pages, "202111", "202111")
    expected = [(*row[:3], slugs[row[2]], *row[3:]) for row in rows if row[2] in slugs]
    assert_rows(collection.ingest_monthly_job(spark, folder), expected)


def test_streaming_ingest_matches_monthly_ingest_for_all_months(spark, folder, pages):
    months = {page["time"] for page in pages}
    expected = [
        row
        for month in months
        for row in brute_force.get_expected_articles(pages, month, month)
    ]
    assert_rows(streams.stream_page_ingest(spark, folder), expected)


def test_crawl_resume_offsets_match_reference(spark, folder, pages):
    expected = []
    for search_key, search_pages in brute_force.group_by_search(pages).items():
        end_offset = search_pages[0]["end"]
        nonempty_offsets = {page["start"] for page in search_pages if page["items"]}
        next_offset = next(
            start for start in count(1, 10) if start not in nonempty_offsets
        )
        pages_after_end = sum(
            end_offset is not None and page["start"] > end_offset
            for page in search_pages
        )
        expected.append(
            (
                *search_key,
                len(search_pages),
                end_offset,
                pages_after_end,
                None if end_offset and next_offset > end_offset else next_offset,
            )
        )
    assert_rows(collection.crawl_resume_plan(spark, folder), expected)


def test_crawl_health_matches_reference(spark, folder, pages):
    metrics_by_hour = defaultdict(list)
    for page in pages:
        has_response, items = page["html"] is not None, page["items"]
        metrics = (
            1,
            not has_response,
            has_response and not items,
            len(items),
            sum(None in item for item in items),
        )
        metrics_by_hour[
            page["fetched_at"].replace(minute=0, second=0, microsecond=0)
        ].append(metrics)
    expected = [
        (hour, *map(sum, zip(*metrics))) for hour, metrics in metrics_by_hour.items()
    ]
    assert_rows(streams.stream_crawl_health(spark, folder), expected)


def _with_collected_news(folder, rows):
    """Return a DuckDB connection with ``noun_articles`` replaced by ``rows`` after noun extraction."""
    database = connect_duckdb(folder)
    columns = ("article_id", "corp", "time", "news", "title", "summary")
    database.register(
        "ingested",
        pa.Table.from_pylist(
            [dict(zip(columns, (n, *row[2:]))) for n, row in enumerate(rows)]
        ),
    )
    nouns_sql = shared_sql.with_nouns("ingested", "article_id")
    database.execute(
        "CREATE OR REPLACE VIEW noun_articles AS SELECT article_id, corp, time, nullif(news, '') AS news, "
        f"nullif(title, '') AS title, noun_text AS summary, TIMESTAMP '2015-01-01' AS arrived_at FROM {nouns_sql}"
    )
    return database


def test_history_rebuild_matches_backfill_of_ingested_articles(spark, folder, pages):
    with _with_collected_news(
        folder, brute_force.get_expected_articles(pages, "201501", "202110")
    ) as database:
        assert_same_result(
            scoring.history_rebuild_job(spark, folder),
            database,
            scoring_sql.ESG_MONTHLY_COUNTS,
        )


def test_monthly_refresh_matches_scheduled_run_on_ingested_articles(
    spark, folder, pages
):
    first_run_sql = f"SELECT * EXCLUDE (run_date) FROM ({scoring_sql.SCHEDULED_RUNS_JOB}) WHERE run_date = '2021-12-02'"
    with _with_collected_news(
        folder, brute_force.get_expected_articles(pages, "202111", "202111")
    ) as database:
        assert_same_result(
            scoring.monthly_refresh_job(spark, folder), database, first_run_sql
        )
