"""End-to-end CLI tests, from CSV input to reports."""

from datetime import date

import pytest

from pillarwatch import cli
from pillarwatch.jobs.catch_up import run_scores
from pillarwatch.jobs.delivered_scores import unmatched_files
from pillarwatch.jobs.deliveries import quarantine_table
from pillarwatch.schemas import COUNTERS
from pillarwatch.streaming.scores import monthly_scores, running_scores
from tests.comparison import assert_rows
from tests.examples import (
    BAD_NEWS,
    FIRST,
    GOOD_NEWS,
    LABELLED,
    SECOND,
    article,
    read_csv_rows,
    write_lines,
)


@pytest.fixture
def command(spark, tmp_path, companies, terms, dictionary, labelled):
    tables = {
        "companies": companies,
        "esg_terms": terms,
        "noun_dictionary": dictionary,
        "labelled_articles": labelled,
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return lambda line: cli.run(
        spark, cli.parse_args(f"--tables @ {line}".replace("@", str(tmp_path)).split())
    )


def test_builds_dated_report_from_raw_csv(spark, command, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = [
        "time,news,title,summary",
        "202111,p,t,환경이 환경을 개선",
        '202111,p,t,"갑질의,\n갑질과 기준"',
    ]
    (tmp_path / "raw" / f"raw_{FIRST}.csv").write_text(
        "\n".join(lines), encoding="utf-8-sig"
    )

    command("train --models @/models")
    command("preprocess --raw-csv @/raw --output @/nouns")
    command(
        "score-month --run-date 2021-12-02 --noun-csv @/nouns/files --models @/models --output @/results"
    )
    command("report --score-csv @/results/monthly --save @/report")
    november = date(2021, 11, 1)
    expected = [
        (FIRST, november, 3, 1, 0, 1, 0, 3),
        (SECOND, november, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/report"), expected)
    assert spark.table("published_scores").count() == 2


def test_backfill_trains_and_scores_from_csv_with_headers(command, tmp_path):
    labels = ["time,news,title,summary,label", *(",".join(row[1:]) for row in LABELLED)]
    (tmp_path / "labels.csv").write_text("\n".join(labels), encoding="utf-8")
    (tmp_path / "nouns").mkdir()
    lines = [
        "time,news,title,summary",
        f"202101,p,t, {GOOD_NEWS}",
        f"202101,,, {BAD_NEWS}",
    ]
    (tmp_path / "nouns" / f"{SECOND}.csv").write_text(
        "\n".join(lines), encoding="utf-8"
    )

    input_args = "--labelled-csv @/labels.csv --noun-csv @/nouns --noun-header"
    command(
        f"backfill --months 202101 202101 {input_args} --models @/models --output @/results"
    )
    assert read_csv_rows(tmp_path / "results" / "series" / "slug=dara") == [
        [SECOND, "2021", "01", *"310103"]
    ]


def test_builds_graded_trend_from_slug_named_files_without_score_history(
    spark, frame, command, tmp_path
):
    frame("agency_grades", [(FIRST, 2021, "excellent")]).write.parquet(
        f"{tmp_path}/agency_grades.parquet"
    )
    write_lines(
        tmp_path / "labels.csv",
        "label,summary",
        *(f"{row[5]},{row[4]}" for row in LABELLED),
    )
    october, november = (
        [f"{time},p,t, {text}" for text in (GOOD_NEWS, BAD_NEWS)]
        for time in ("202110", "202111")
    )
    write_lines(
        tmp_path / "nouns" / "pre_gana.csv",
        "time,news,title,summary",
        *october,
        encoding="utf-8-sig",
    )
    write_lines(tmp_path / "nouns" / "gana.csv", *november)

    common_args = "--noun-csv @/nouns --models @/models --output @/results"
    command(
        f"backfill --months 202110 202110 --labelled-csv @/labels.csv {common_args}"
    )
    command(f"score-month --run-date 2021-12-02 {common_args}")
    command("trend --results @/results --save @/trend")
    command("rank --results @/results/series --save @/ranks")
    command("compare-grades --year 2021 --results @/results --save @/grades")

    trend, ranks, grades = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("trend", "ranks", "grades")
    )
    months = [
        (FIRST, "month", date(2021, month, 1), 1, 3, 1, 0, 1, 0, 3, None)
        for month in (10, 11)
    ]
    assert_rows(
        trend.where("eg > 0"),
        [*months, (FIRST, "year", date(2021, 1, 1), 2, 6, 2, 0, 2, 0, 6, "excellent")],
    )
    assert_rows(
        ranks.where("pillar = 'E'").select("corp", "good_share", "share_rank"),
        [(FIRST, 0.75, 1)],
    )
    assert_rows(grades.select("grade", "companies", "eg"), [("excellent", 1, 6)])


def test_scores_deliveries_and_reports_unmatched_files_and_malformed_records(
    spark, command, tmp_path
):
    write_lines(
        tmp_path / "labels" / "sheet.csv",
        "summary,label",
        *(",".join(row[4:]) for row in LABELLED),
        "cut off",
    )
    header = "time,news,title,summary"
    write_lines(
        tmp_path / "news" / f"raw_{FIRST}.csv",
        header,
        "202101,p,t,환경이 환경을 개선",
        '202101,p,t,"open',
    )
    write_lines(tmp_path / "news" / "pre_gana.csv", header, f"202101,p,t, {BAD_NEWS}")
    write_lines(tmp_path / "news" / "nobody.csv", f"202101,p,t, {BAD_NEWS}")
    for _ in range(2):
        command(
            "score-deliveries --labelled-csv @/labels --article-csv @/news --models @/models --output @/results"
        )

    assert read_csv_rows(tmp_path / "results" / "series") == [
        [FIRST, "2021", "01", *"310103"]
    ]
    assert_rows(
        unmatched_files(spark, f"{tmp_path}/results").read(), [("nobody.csv", 1)]
    )
    quarantined = (
        quarantine_table(spark, f"{tmp_path}/results")
        .read()
        .select("file_name", "record_text")
    )
    assert_rows(
        quarantined,
        [("sheet.csv", "cut off"), (f"raw_{FIRST}.csv", '202101,p,t,"open')],
    )


def test_predictions_are_partitioned_and_published_cells_can_be_fetched(
    spark, frame, command, tmp_path
):
    news = [
        article(1, SECOND, "202101", GOOD_NEWS),
        article(2, SECOND, "202101", BAD_NEWS),
    ]
    frame("noun_articles", news).write.parquet(f"{tmp_path}/noun_articles.parquet")
    command(
        f"backfill --months 202101 202101 --companies {SECOND} --models @/models --output @/results"
    )
    command("classify --models @/models --output @/verdicts")
    command("publish-cells --year 2021 --metrics EG --models @/models --output @/cells")
    command(
        "fetch --cell-table published --keys daraEG202101 daraEB202101 --output @/cells --save @/fetched"
    )

    assert [
        folder.name for folder in (tmp_path / "results" / "series").glob("slug=*")
    ] == ["slug=dara"]
    stored = {
        f.name: spark.read.parquet(str(f)).first().article_id
        for f in tmp_path.glob("verdicts/**/prediction=*")
    }
    assert stored == {"prediction=1": 1, "prediction=0": 2}
    expected = [("published", "daraEG202101", "EG_frequency", "202101", "3", None)]
    assert_rows(spark.read.parquet(f"{tmp_path}/fetched"), expected)


@pytest.mark.parametrize(
    "line, table",
    [
        ("stream-monthly-scores --landing @/noun_articles.parquet", monthly_scores),
        ("stream-running-scores --landing @/noun_articles.parquet", running_scores),
        ("catch-up --runs 2021-12-02T05:23Z 2021-12-03T00:00Z", run_scores),
    ],
    ids=["stream-monthly-scores", "stream-running-scores", "catch-up"],
)
def test_streaming_and_catch_up_produce_same_counts(
    spark, frame, command, tmp_path, line, table
):
    news = [
        article(1, FIRST, "202111", GOOD_NEWS),
        article(2, FIRST, "202111", BAD_NEWS),
    ]
    frame("noun_articles", news).write.parquet(f"{tmp_path}/noun_articles.parquet")
    command("train --models @/models")
    command(f"{line} --models @/models --output @/results")
    scores = table(spark, f"{tmp_path}/results").read()
    assert_rows(
        scores.where("eg > 0").select("corp", *COUNTERS), [(FIRST, 3, 1, 0, 1, 0, 3)]
    )


@pytest.mark.parametrize(
    "lines",
    [
        ["ingest-history --months 202101 202110"],
        ["ingest-month --run-date 2021-12-02"],
        ["preprocess-labels"],
        ["load-ratings", "look-up --keys 1"],
        ["mirror-scores", "fetch --cell-table scores --keys unknown"],
        ["load-articles"],
        ["load-scores"],
        ["archive --delivery first"],
        ["compact-scores"],
        ["adopt-scores"],
    ],
    ids=lambda lines: lines[0].split()[0],
)
def test_command_writes_parquet_output_for_sample_tables(
    spark, folder, tmp_path, lines
):
    for line in lines:
        cli.run(
            spark,
            cli.parse_args(
                ["--tables", folder, *line.split(), "--output", str(tmp_path)]
            ),
        )
    assert any(tmp_path.rglob("*.parquet"))


def test_prints_predefined_query_result(command, capsys):
    command("query label_audit")
    assert capsys.readouterr().out.count("ok|") == 5


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "no_such_query"])
    assert "yearly_trend" in capsys.readouterr().err
