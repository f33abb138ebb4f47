"""Tests for streaming queries with restarts, late-arriving data and replayed micro-batches."""

from pathlib import Path

import pytest

from pillarwatch.jobs import cells
from pillarwatch.sources.tables import Tables
from pillarwatch.streaming import articles, scores
from pillarwatch.streaming.arrivals import (
    read_file_stream,
    replay_as_stream,
    start_stream,
)
from pillarwatch.streaming.increments import get_month_log
from tests.comparison import assert_rows
from tests.examples import (
    BAD_NEWS,
    FIRST,
    GOOD_NEWS,
    INACTIVE,
    SECOND,
    article,
    page,
    utc,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, frame, tmp_path):
    """Return a factory for functions that append one file to the landing directory and rerun a stream over it."""

    def make_ingest(table_name: str, start_query):
        def run_query() -> None:
            start_query(
                read_file_stream(spark, str(tmp_path / "landing"), table_name)
            ).awaitTermination()

        def ingest(*rows: tuple, simulate_crash: bool = False) -> None:
            frame(table_name, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
            run_query()
            if simulate_crash:
                # Simulate a crash after the batch is written but before it is committed to the checkpoint.
                commits_dir = tmp_path / "output" / "checkpoint" / "commits"
                last_batch_id = max(
                    int(path.name)
                    for path in commits_dir.iterdir()
                    if path.name.isdigit()
                )
                for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                    (commits_dir / file_name).unlink(missing_ok=True)
                run_query()

        return ingest

    return make_ingest


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, frame, tmp_path, output, files
):
    writes_df = frame("rating_writes", [(n,) for n in range(600)])
    writes_df.repartition(files).write.parquet(f"{tmp_path}/rating_writes.parquet")
    batches = []
    stream_df = replay_as_stream(
        Tables(spark, str(tmp_path)), "rating_writes", "write_id"
    )
    start_stream(
        stream_df, lambda batch_df, _: batches.append(batch_df.collect()), output, None
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(row.write_id for batch in batches for row in batch) == list(
        range(600)
    )


def test_compaction_bounds_directories_read_and_batch_replay_is_idempotent(
    spark, frame, tmp_path, output
):
    writes_df = frame("rating_writes", [(n,) for n in range(50)])
    writes_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/landing"
    )
    month_log = get_month_log(spark, f"{output}/log", "time bigint")
    dir_counts = []

    def append_twice(batch_df, batch_name: str) -> None:
        for _ in range(2):
            month_log.append(batch_df.selectExpr("write_id AS time"), batch_name)
        dir_counts.append(
            len({Path(file_path).parent for file_path in month_log.read().inputFiles()})
        )

    stream_df = read_file_stream(
        spark, f"{tmp_path}/landing", "rating_writes", files_per_batch=1
    )
    start_stream(stream_df, append_twice, output, None).awaitTermination()
    append_twice(writes_df, "batch-0")
    assert len(dir_counts) == 51 and max(dir_counts) == month_log.compact_after
    assert_rows(month_log.read(), [(n,) for n in range(50)])


def test_late_article_updates_sentiment_only_for_affected_month(
    spark, feed, terms, models, output
):
    ingest = feed(
        "noun_articles",
        lambda df: scores.start_monthly_scores(df, terms, models, "example", output),
    )
    table = scores.monthly_scores(spark, output)
    unchanged_row = (SECOND, "202101", 1, 3, 0, 0, 0, 0, 0)
    ingest(
        article(1, FIRST, "202101", BAD_NEWS), article(2, SECOND, "202101", GOOD_NEWS)
    )
    assert_rows(table.read(), [(FIRST, "202101", 1, 1, 0, 1, 0, 3, 0), unchanged_row])
    ingest(
        article(3, FIRST, "202101", GOOD_NEWS),
        article(4, FIRST, "2021-01", GOOD_NEWS),
        simulate_crash=True,
    )
    assert_rows(table.read(), [(FIRST, "202101", 2, 3, 1, 0, 1, 0, 3), unchanged_row])
    assert (
        spark.read.parquet(table.path).count() == 3
    ), "the untouched month was written once"


def test_running_scores_count_each_row_once(
    spark, feed, terms, models, output, either_strategy
):
    ingest = feed(
        "noun_articles",
        lambda df: scores.start_running_scores(df, terms, models, "example", output),
    )
    ingest(article(1, FIRST, "202101", BAD_NEWS))
    assert_rows(
        scores.running_scores(spark, output).read(),
        [(FIRST, 2021, 1, 0, 0, 1, 0, 1, 0, 3)],
    )
    ingest(
        article(2, FIRST, "202112", GOOD_NEWS),
        article(3, FIRST, "202105", " "),
        simulate_crash=True,
    )
    assert_rows(
        scores.running_scores(spark, output).read(),
        [(FIRST, 2021, 3, 2, 3, 1, 0, 1, 0, 3)],
    )


def test_alert_fires_once_in_batch_that_reaches_threshold(
    spark, feed, terms, companies, models, output
):
    def start_query(df):
        return scores.start_negative_alerts(
            df, terms, companies, models, "example", output, threshold=6
        )

    ingest = feed("noun_articles", start_query)
    alert_log = scores.get_alert_log(spark, output)
    negative_articles = [
        article(1, corp, "202101", BAD_NEWS) for corp in (FIRST, INACTIVE)
    ]
    ingest(*negative_articles)
    assert_rows(alert_log.read(), [])
    ingest(*negative_articles, simulate_crash=True)
    ingest(*negative_articles)
    assert_rows(alert_log.read(), [(FIRST, "202101", "G", "gana", 6)])


def test_late_row_with_lower_id_does_not_overwrite_cells(
    spark, feed, companies, output
):
    ingest = feed(
        "score_history", lambda df: scores.start_score_cells(df, companies, output)
    )
    ingest(
        (5, FIRST, 2021, 3, 0, 0, 0, 0, 0, 0), (6, "nobody", 2021, 3, 1, 1, 1, 1, 1, 1)
    )
    ingest(
        (4, FIRST, 2021, 3, 9, 9, 9, 9, 9, 9),
        (7, FIRST, 2021, 13, 1, 1, 1, 1, 1, 1),
        simulate_crash=True,
    )
    assert_rows(
        cells.mirrored_cells(spark, output).read().select("value", "row_id"),
        [(0, 5)] * 6,
    )
    rejected_df = (
        cells.rejected_scores_table(spark, output).read().select("row_id", "reason")
    )
    assert_rows(rejected_df, [(6, "unregistered company"), (7, "impossible month")])


def test_late_end_page_retracts_articles_and_promotes_their_duplicates(
    spark, feed, output
):
    def read_current_articles():
        return articles.read_page_articles(spark, output).select("summary", "page_id")

    ingest = feed("search_pages", lambda df: articles.start_page_ingest(df, output))
    second_half_page = page(2, FIRST, "2021.01.16", 1, "bc")
    ingest(
        page(1, FIRST, "2021.01.01", 21, "ab"),
        second_half_page,
        page(3, SECOND, "2021.01.01", 21, "de"),
    )
    assert_rows(
        read_current_articles(), [("a", 1), ("b", 1), ("c", 2), ("d", 3), ("e", 3)]
    )
    ingest(page(4, FIRST, "2021.01.01", 11, "z"), second_half_page, simulate_crash=True)
    assert_rows(read_current_articles(), [("b", 2), ("c", 2), ("d", 3), ("e", 3)])


def test_summaries_are_deduplicated_across_restarts(spark, feed, dictionary, output):
    ingest = feed(
        "raw_articles", lambda df: articles.start_preprocessing(df, dictionary, output)
    )
    ingest(article(5, FIRST, "202101", "환경을"), article(6, FIRST, None, "환경을"))
    ingest(
        article(1, FIRST, "202101", "환경을"),
        article(2, FIRST, "x", "환경을"),
        article(3, FIRST, "x", ""),
        simulate_crash=True,
    )
    result_df = (
        articles.noun_articles(spark, output).read().select("article_id", "nouns")
    )
    assert_rows(result_df, [(5, " 환경"), (2, " 환경"), (3, None)])


def test_duplicate_page_is_counted_once_across_batches(spark, feed, output):
    ingest = feed("search_pages", lambda df: articles.start_crawl_health(df, output))
    page_contents = {1: ["a", None], 2: None, 3: []}
    pages = [
        page(
            n,
            FIRST,
            "2021.01.01",
            1,
            page_contents[n],
            fetched_at=utc(2021, 2, 1, 7, n * 19),
        )
        for n in page_contents
    ]
    ingest(pages[0], pages[0], pages[1])
    ingest(pages[0], pages[2], simulate_crash=True)
    assert_rows(
        articles.get_crawl_health_table(spark, output).read(),
        [(utc(2021, 2, 1, 7), 3, 1, 1, 2, 1)],
    )
