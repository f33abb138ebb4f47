"""Tests for batch job outputs, idempotency and failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs import (
    catch_up,
    cells,
    chains,
    deliveries,
    ingest,
    preprocess,
    published,
    scoring,
    training,
)
from pillarwatch.jobs.progress import StageFailed
from pillarwatch.schemas import ARTICLE_FIELDS, COUNTER_COLUMNS_DDL, COUNTERS
from pillarwatch.sources import csv_files
from pillarwatch.sources.csv_deliveries import read_labelled_files
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.stored import KeyedTable
from tests.comparison import assert_rows, collect_sorted_rows
from tests.examples import (
    BAD_NEWS,
    FIRST,
    GOOD_NEWS,
    INACTIVE,
    SECOND,
    article,
    company_folder,
    read_csv_rows,
    page,
    utc,
)

RUN_DATE = date(2021, 12, 2)
COMBINED_COUNTS = (3, 1, 0, 1, 0, 3)
ZERO_COUNTS = (0,) * 6


@pytest.fixture(scope="module")
def news(frame):
    """One positive and one negative article per month for the first company, in November and December 2021."""
    month_texts = [
        (time, text) for time in ("202111", "202112") for text in (GOOD_NEWS, BAD_NEWS)
    ]
    return frame(
        "noun_articles",
        [article(n, FIRST, time, text) for n, (time, text) in enumerate(month_texts)],
    )


def _fail_on_read(df):
    return df.where(F.raise_error("this input must not be read").isNull())


def test_monthly_ingest_overwrites_file_for_company_without_articles(
    frame, companies, tmp_path
):
    pages = [
        page(1, FIRST, "2021.11.01", 1, "ab"),
        page(2, SECOND, "2021.12.16", 1, [' a, "b" ', ' a, "b" ']),
    ]
    pages_df = frame("search_pages", [*pages, page(3, INACTIVE, "2021.12.16", 1, "ab")])
    ingest.ingest_month(pages_df, companies, RUN_DATE, str(tmp_path))
    assert len(read_csv_rows(company_folder(tmp_path / "files", FIRST))) > 2

    ingest.ingest_month(pages_df, companies, date(2022, 1, 31), str(tmp_path))
    header = list(ARTICLE_FIELDS)
    assert read_csv_rows(company_folder(tmp_path / "files", FIRST)) == [header]
    december = ["202112", "publisher", "title", ' a, "b" ']
    assert read_csv_rows(company_folder(tmp_path / "files", SECOND)) == [
        header,
        december,
    ]
    assert not company_folder(tmp_path / "files", INACTIVE).exists()


def test_history_ingest_rerun_overwrites_all_files(spark, frame, tmp_path):
    pages = frame(
        "search_pages",
        [page(1, FIRST, "2015.01.01", 1, "ab"), page(2, SECOND, "2015.02.16", 1, "cd")],
    )
    for months in (MonthRange("201501", "201502"), MonthRange("201502", "201503")):
        ingest.ingest_history(pages, months, str(tmp_path))
    ingested = csv_files.read_raw_files(spark, f"{tmp_path}/files")
    assert_rows(ingested.select("corp", "summary"), [(SECOND, "c"), (SECOND, "d")])


def test_preprocess_labels_writes_usable_training_data(
    spark, frame, dictionary, tmp_path
):
    texts = [
        "header",
        "1,p,t,환경을 개선했다,1",
        '1,p,t,"갑질이, 갑질을",0',
        '1,p,t,"unclosed,0',
        "1,p,t",
    ]
    records = frame(
        "csv_records",
        [(n, 1, "labels", "labels_1.csv", n, text) for n, text in enumerate(texts, 1)],
    )
    for _ in range(2):
        preprocess.preprocess_labels(records, dictionary, str(tmp_path))
    quarantined = (
        deliveries.quarantine_table(spark, str(tmp_path))
        .read()
        .select("file_name", "record_no", "reason")
    )
    assert_rows(
        quarantined,
        [
            ("labels_1.csv", 4, "misplaced quote"),
            ("labels_1.csv", 5, "wrong number of fields"),
        ],
    )

    labelled = read_labelled_files(spark, f"{tmp_path}/files")
    store = ModelStore(spark, f"{tmp_path}/models")
    training.train_model(labelled, store, "sheets")
    assert_rows(training.evaluate_model(labelled, store, "sheets"), [(2, 2, 2, 1.0)])


def test_evaluation_returns_null_accuracy_without_valid_rows(frame, models):
    invalid_df = frame(
        "labelled_articles",
        [(1, "1", "p", "t", "환경", "x"), (2, "1", None, "t", "환경", "1")],
    )
    assert_rows(
        training.evaluate_model(invalid_df, models, "example"), [(0, 0, 0, None)]
    )


def test_overlapping_backfills_keep_months_unique_and_sorted(
    spark, labelled, news, terms, companies, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/models")
    for months in (MonthRange("202112", "202201"), MonthRange("202110", "202112")):
        result = scoring.backfill(
            labelled, news, terms, companies, months, store, "new", str(tmp_path)
        )
    assert result.count() == 9
    series = [
        ("2021", "10", *ZERO_COUNTS),
        ("2021", "11", *COMBINED_COUNTS),
        ("2021", "12", *COMBINED_COUNTS),
        ("2022", "01", *ZERO_COUNTS),
    ]
    assert read_csv_rows(tmp_path / "series" / "slug=gana") == [
        [FIRST, *map(str, row)] for row in series
    ]


def test_monthly_runs_preserve_earlier_months_without_duplicates(
    spark, news, terms, companies, models, tmp_path
):
    same_slug_companies = companies.withColumn("slug", F.lit("shared"))
    for run_date, names in [
        (RUN_DATE, None),
        (date(2022, 1, 2), [FIRST]),
        (date(2021, 12, 9), [SECOND]),
    ]:
        scoring.score_month(
            news,
            terms,
            same_slug_companies,
            run_date,
            models,
            "example",
            str(tmp_path),
            names,
        )
    expected = [
        (FIRST, "2021", "11", *COMBINED_COUNTS),
        (FIRST, "2021", "12", *COMBINED_COUNTS),
        (SECOND, "2021", "11", *ZERO_COUNTS),
    ]
    assert_rows(
        csv_files.read_published_files(
            spark, f"{tmp_path}/monthly/slug=shared", header=True
        ),
        expected,
    )
    assert_rows(
        scoring.score_table(spark, str(tmp_path)).read().drop("slug", "articles"),
        expected,
    )


def test_backfill_and_monthly_run_write_one_file_per_company(
    spark, labelled, news, terms, companies, tmp_path
):
    models = ModelStore(spark, str(tmp_path / "models"))
    output = str(tmp_path)
    scoring.backfill(
        labelled,
        news,
        terms,
        companies,
        MonthRange("202110", "202110"),
        models,
        "example",
        output,
    )
    scoring.score_month(news, terms, companies, RUN_DATE, models, "example", output)
    for pattern, expected in (("series/slug=*/*", 3), ("monthly/slug=*/time=*/*", 2)):
        assert [file.suffix for file in tmp_path.glob(pattern)] == [".csv"] * expected


def test_single_company_backfill_preserves_other_companies(
    spark, labelled, news, terms, companies, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/models")
    months = MonthRange("202111", "202111")
    articles = news.union(news.withColumn("corp", F.lit(SECOND)))
    scoring.backfill(
        labelled, articles, terms, companies, months, store, "new", str(tmp_path)
    )
    files_before = sorted((tmp_path / "series" / "slug=dara").iterdir())
    result = scoring.backfill(
        labelled,
        news.limit(0),
        terms,
        companies,
        months,
        store,
        "new",
        str(tmp_path),
        [FIRST],
    )

    assert_rows(result.select("corp"), [(FIRST,)])
    stored = scoring.score_table(spark, str(tmp_path)).read().select("corp", *COUNTERS)
    assert_rows(
        stored,
        [(FIRST, *ZERO_COUNTS), (SECOND, *COMBINED_COUNTS), (INACTIVE, *ZERO_COUNTS)],
    )
    assert sorted((tmp_path / "series" / "slug=dara").iterdir()) == files_before


def test_monthly_run_preserves_csv_only_months(
    spark, news, terms, companies, models, tmp_path
):
    folder = tmp_path / "monthly" / "slug=gana"
    folder.mkdir(parents=True)
    (folder / "old.csv").write_text(
        f"corp,year,month,eg,eb,sg,sb,gg,gb\n{FIRST},2021,10,1,2,3,4,5,6\n", "utf-8"
    )
    scoring.score_month(
        news, terms, companies, RUN_DATE, models, "example", str(tmp_path)
    )
    expected = [
        (FIRST, "2021", "10", 1, 2, 3, 4, 5, 6),
        (FIRST, "2021", "11", *COMBINED_COUNTS),
    ]
    assert_rows(
        csv_files.read_published_files(spark, str(folder), header=True), expected
    )


def test_refresh_after_backfill_returns_only_active_companies(
    frame, news, dictionary, terms, companies, model, models, tmp_path
):
    november = MonthRange("202111", "202111")
    output = str(tmp_path)
    scoring.publish_series(
        scoring.history_scores(news, terms, companies, november, model), output
    )
    pages = frame("search_pages", [page(1, INACTIVE, "2021.11.01", 1, "ab")])
    result = chains.refresh_month(
        pages, dictionary, terms, companies, RUN_DATE, models, "example", output
    )
    assert_rows(
        result.select("corp", *COUNTERS),
        [(FIRST, *ZERO_COUNTS), (SECOND, *ZERO_COUNTS)],
    )


def test_monthly_runs_filter_companies_before_processing(
    frame, news, terms, companies, models, tmp_path, monkeypatch
):
    captured_dfs = []

    def spy_on(module, name: str) -> None:
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args: captured_dfs.append(df) or original(df, *args),
        )

    spy_on(scoring, "score_articles")
    spy_on(ingest, "parse_pages")
    articles = news.union(news.withColumn("corp", F.lit(SECOND)))
    scoring.score_month(
        articles,
        terms,
        companies,
        RUN_DATE,
        models,
        "example",
        f"{tmp_path}/scores",
        [FIRST],
    )
    pages = frame(
        "search_pages",
        [
            page(n, corp, "2021.11.01", 1, "ab")
            for n, corp in enumerate([FIRST, INACTIVE])
        ],
    )
    ingest.ingest_month(pages, companies, RUN_DATE, f"{tmp_path}/articles")
    assert [
        collect_sorted_rows(df.select("corp").distinct()) for df in captured_dfs
    ] == [[(FIRST,)]] * 2


def test_rejects_unregistered_company(
    labelled, news, terms, companies, models, tmp_path
):
    months = MonthRange.of_year(2021)
    with pytest.raises(LookupError, match="nobody"):
        scoring.backfill(
            labelled,
            news,
            terms,
            companies,
            months,
            models,
            "unsaved",
            str(tmp_path),
            ["nobody"],
        )
    with pytest.raises(LookupError, match="nobody"):
        scoring.score_month(
            news,
            terms,
            companies,
            RUN_DATE,
            models,
            "example",
            str(tmp_path),
            [FIRST, "nobody"],
        )


def test_job_cleans_up_temporary_tables(spark, news, models, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/table-*"))
    assert (
        scoring.classify_and_store(news, models, "example", str(tmp_path)).count() == 4
    )
    assert set(checkpoint_dir.glob("*/table-*")) == before


def test_job_fails_on_prediction_count_mismatch(news, models, tmp_path, monkeypatch):
    classify = scoring.classify
    monkeypatch.setattr(
        scoring, "classify", lambda *args: classify(*args).where("article_id > 0")
    )
    with pytest.raises(RuntimeError, match="4 articles went in, but 3"):
        scoring.classify_and_store(news, models, "example", str(tmp_path))


def test_monthly_schedule_uses_same_day_clamped_to_month_end():
    runs = catch_up.build_monthly_schedule(
        datetime(2021, 12, 31, 5), utc(2022, 3, 31, 4)
    )
    assert runs == {
        "202111": utc(2021, 12, 31, 5),
        "202112": utc(2022, 1, 31, 5),
        "202201": utc(2022, 2, 28, 5),
    }


def test_catch_up_skips_completed_runs_and_restates_only_months_with_late_data(
    spark, frame, terms, companies, models, tmp_path
):
    start = utc(2021, 12, 2, 5, 23)
    end = utc(2022, 1, 2, 5, 23)
    rows = [
        article(1, FIRST, "202111", BAD_NEWS, start),
        article(2, FIRST, "202111", GOOD_NEWS, end),
    ]
    rows += [
        article(3, FIRST, "202112", BAD_NEWS, end),
        article(4, FIRST, "202112", GOOD_NEWS, end),
    ]

    def run(job, articles, until):
        return job(
            articles, terms, companies, start, until, models, "example", str(tmp_path)
        )

    def read_scores():
        scores = catch_up.run_scores(spark, str(tmp_path)).read()
        return scores.where(F.col("corp") == FIRST).select(
            "month", "articles", *COUNTERS
        )

    all_articles = frame("noun_articles", rows)
    run(catch_up.catch_up, all_articles, start)
    run(catch_up.catch_up, frame("noun_articles", rows[2:]), end)
    assert run(catch_up.catch_up, _fail_on_read(all_articles), end).count() == 4
    # The negative article is the only one in its month, so its weights are zero and the prior makes it positive.
    assert_rows(
        read_scores(), [("11", 1, 1, 0, 1, 0, 3, 0), ("12", 2, *COMBINED_COUNTS)]
    )

    assert_rows(
        run(catch_up.restate_late_months, all_articles, end),
        [(FIRST, "202111", 1, 1, 1, *COMBINED_COUNTS)],
    )
    assert_rows(
        read_scores(), [("11", 2, *COMBINED_COUNTS), ("12", 2, *COMBINED_COUNTS)]
    )


def test_refresh_reports_and_resumes_from_failed_stage(
    frame, dictionary, terms, companies, models, tmp_path
):
    pages = frame(
        "search_pages",
        [
            page(
                1,
                FIRST,
                "2021.11.01",
                1,
                ["환경이 환경을 개선", "갑질의 갑질과 기준", "없다"],
            )
        ],
    )

    def refresh(stored_pages, nouns):
        return chains.refresh_month(
            stored_pages,
            nouns,
            terms,
            companies,
            RUN_DATE,
            models,
            "example",
            str(tmp_path),
        )

    with pytest.raises(StageFailed, match="'preprocess'"):
        refresh(pages, _fail_on_read(dictionary))
    assert not (tmp_path / "scores").exists()

    expected = [
        (FIRST, "gana", "2021", "11", 2, *COMBINED_COUNTS),
        (SECOND, "dara", "2021", "11", 0, *ZERO_COUNTS),
    ]
    assert_rows(refresh(_fail_on_read(pages), dictionary), expected)
    assert_rows(refresh(_fail_on_read(pages), _fail_on_read(dictionary)), expected)
    noun_rows = read_csv_rows(tmp_path / "runs" / "202111-1" / "nouns")
    assert sorted(row[-1] for row in noun_rows) == ["", f" {BAD_NEWS}", f" {GOOD_NEWS}"]


def test_publishing_replaces_all_existing_cells_for_company(
    news, terms, companies, models, tmp_path
):
    cells.publish_score_cells(
        news, terms, companies, 2020, ["EG", "EB"], models, "example", str(tmp_path)
    )
    first_company = companies.where(F.col("corp") == FIRST)
    table = cells.publish_score_cells(
        news, terms, first_company, 2021, ["GB"], models, "example", str(tmp_path)
    )
    assert_rows(
        table.groupBy("corp").count(), [(FIRST, 12), (SECOND, 24), (INACTIVE, 24)]
    )
    assert_rows(
        table.where("value > 0").select("row_key", "value"),
        [("ganaGB202111", 3), ("ganaGB202112", 3)],
    )


def test_rating_loads_are_order_independent_and_idempotent(spark, frame, tmp_path):
    older_batch = [
        (1, "1", "10", "4.0"),
        (2, "33", "10", "2.0"),
        (3, None, "10", "1.0"),
    ]
    newer_batch = [
        (4, "1", "10", "5.0"),
        (5, "1", "2", "3.0"),
        (6, "1", "2", None),
        (7, "01", "2", "1"),
    ]
    for batch in (newer_batch, older_batch, older_batch):
        cells.load_ratings(frame("rating_writes", batch), str(tmp_path))
    expected = [
        ("1", "rating", 2, ["10", "2"], ["5.0", None]),
        ("33", "rating", 1, ["10"], ["2.0"]),
    ]
    assert_rows(
        cells.look_up_ratings(spark, str(tmp_path), ["1", "33", "unknown"]), expected
    )
    assert_rows(
        cells.rejected_ratings(spark, str(tmp_path)).read(), [(3, None, "10", "1.0")]
    )


def test_archive_merge_keeps_lowest_id_and_is_idempotent(spark, frame, tmp_path):
    duplicates = [article(5, FIRST, "1", "a"), article(6, FIRST, "2", "a")]
    first = frame("raw_articles", [*duplicates, article(7, FIRST, "1", None)])
    second = frame(
        "raw_articles", [article(1, FIRST, "3", "a"), article(8, SECOND, "1", "a")]
    )
    archive = deliveries.ArticleArchive(spark, str(tmp_path))
    reports = [
        archive.merge(first, "one"),
        archive.merge(second, "two"),
        archive.merge(first, "one"),
    ]
    assert reports == [("one", 1, 2), ("two", 1, 1), ("one", 0, 3)]
    before = collect_sorted_rows(archive.read())
    assert [(row[0], row[2], row[-1]) for row in before] == [(1, "3", 3), (8, "1", 1)]
    archive.compact()
    archive.merge(second, "two")
    assert_rows(archive.read(), before)


def test_loads_quarantine_invalid_records_with_reason(spark, frame, tmp_path):
    scores = ["2021,3,1,1,1,1,1,1", "2021,03,2,2,2,2,2,2"]
    scores += ["21,3,1,1,1,1,1,1", "2021,13,1,1,1,1,1,1", "2021,3,1,1,1,1,1,"]
    rows = [
        (n, 1, "draft", "abc_res.csv", n, text)
        for n, text in enumerate(["header", *scores], 1)
    ]
    rows += [
        (10 + n, 2, "raw", "raw_x.csv", n, text)
        for n, text in enumerate(["header", "1,p,,s", 'a"b'], 1)
    ]
    records = frame("csv_records", rows)
    output = str(tmp_path)
    quarantine = deliveries.quarantine_table(spark, output)

    for _ in range(2):
        deliveries.load_score_records(records, output)
    assert_rows(
        deliveries.loaded_scores_table(spark, output).read(),
        [("abc", 2021, 3, "draft", *[2] * 6, 2)],
    )
    assert_rows(
        quarantine.read().select("reason"),
        [("bad year",), ("bad month",), ("bad counter",)],
    )

    deliveries.load_article_records(records, output)
    loaded = deliveries.loaded_articles_table(spark, output).read()
    assert_rows(loaded, [(12, "raw", "x", "1", "p", None, "s", "incomplete", "x")])
    assert_rows(quarantine.read().select("record_text"), [('a"b',)])


def test_article_load_reconciles_counts_for_edge_cases_and_empty_input(
    spark, frame, tmp_path, caplog
):
    # Synthetic edge cases: a duplicate record, one with a null file name, and two with null or empty text.
    valid = [(1, 1, "nouns", "x.csv", 1, "t,n,h,s")] * 2 + [
        (2, 2, "nouns", None, 1, "t,n,h,")
    ]
    malformed = [(3, 1, "nouns", "x.csv", 2, None), (4, 1, "nouns", "x.csv", 3, "")]
    header = (5, 3, "raw", "raw_x.csv", 1, "time,news,title,summary")
    output = str(tmp_path)

    def load_and_check(rows: list[tuple], expected_log: str):
        with caplog.at_level("INFO", deliveries.log.name):
            deliveries.load_article_records(frame("csv_records", rows), output)
        assert caplog.messages[-1] == expected_log
        return (
            deliveries.loaded_articles_table(spark, output)
            .read()
            .select("record_id", "company", "status")
        )

    stored = load_and_check(
        [*valid, *malformed, header], "6 records: 3 loaded, 2 quarantined, 1 headers"
    )
    assert_rows(stored, [(1, "x", "ok"), (1, "x", "ok"), (2, None, "incomplete")])
    assert_rows(
        load_and_check(malformed, "2 records: 0 loaded, 2 quarantined, 0 headers"), []
    )
    assert_rows(load_and_check([], "0 records: 0 loaded, 0 quarantined, 0 headers"), [])
    with pytest.raises(RuntimeError, match="does not add up; 4 records: 3 loaded"):
        deliveries.load_article_records(
            frame("csv_records", [*valid, (6, 3, "raw", "raw_x.csv", None, "")]), output
        )


def test_mirror_scores_matches_per_cell_upsert_on_edge_cases(spark, frame, tmp_path):
    slugs = [
        ("a", "aEG2021"),
        ("a", "a-"),
        ("twin", "a-"),
        ("twin", "a-"),
        ("blank", ""),
        (None, "가\n9"),
    ]
    registry = frame("companies", slugs)
    output = str(tmp_path)
    table = cells.mirrored_cells(spark, output)
    reference_table = KeyedTable(
        spark, table.path, table.schema, table.keys, table.version
    )
    duplicate = (5, "twin", 2021, 1, *COMBINED_COUNTS)
    first_batch = [
        (1, "a", 2021, 1, *COMBINED_COUNTS),
        (2, "blank", -7, 2, *COMBINED_COUNTS),
        (30, None, 12345, 3, *COMBINED_COUNTS),
        duplicate,
        duplicate,
    ]
    first_batch += [
        (4, "a", None, 1, *COMBINED_COUNTS),
        (None, "a", 2021, 5, *COMBINED_COUNTS),
        (None, "a", 2021, 6, *COMBINED_COUNTS),
    ]
    second_batch = [
        (11, "a", 2021, 1, None, *ZERO_COUNTS[1:]),
        (13, None, 12345, 3, *ZERO_COUNTS),
        duplicate,
    ]
    second_batch += [
        (14, "a", 2021, None, *ZERO_COUNTS),
        (None, "blank", -7, 2, *ZERO_COUNTS),
    ]

    def mirror_and_check(rows: list[tuple], expected_count: int) -> None:
        cells.mirror_scores(frame("score_history", rows), registry, output)
        stored = collect_sorted_rows(table.read())
        assert len(stored) == expected_count and stored == collect_sorted_rows(
            reference_table.read()
        )

    mirror_and_check([], 0)
    mirror_and_check([], 0)
    mirror_and_check(first_batch, 55)
    mirror_and_check(second_batch, 55)
    reference_table.replace(reference_table.read())
    mirror_and_check([(20, "a", 2021, 5, *ZERO_COUNTS)], 55)


def test_merge_scores_reports_each_action_and_is_idempotent(spark, frame, tmp_path):
    corp_months = [("a", 10), ("a", 11), ("b", 11), ("b", 13)]
    history_rows = [
        (n, corp, 2021, month, *COMBINED_COUNTS)
        for n, (corp, month) in enumerate(corp_months)
    ]
    history = frame("score_history", history_rows)
    output = str(tmp_path)
    updates = [
        ("a", "2021", "11", *ZERO_COUNTS),
        ("b", "2021", "11", *COMBINED_COUNTS),
        ("c", "2021", "11", *COMBINED_COUNTS),
    ]
    scores = frame(
        f"corp string, year string, month string, {COUNTER_COLUMNS_DDL}", updates
    )

    published.store_current_scores(history, output)
    merged, rerun = (
        collect_sorted_rows(published.merge_scores(scores, output)) for _ in range(2)
    )
    assert [(row[3], row[-1]) for row in merged] == [
        (3, "kept"),
        (0, "updated"),
        (3, "unchanged"),
        (3, "inserted"),
    ]
    assert rerun == [merged[0], *((*row[:-1], "unchanged") for row in merged[1:])]

    published.compact_history(history, output)
    assert_rows(
        published.impossible_months(spark, output).read().select("corp", "month"),
        [("b", 13)],
    )
