"""Tests for stored tables, CSV I/O, model persistence and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pillarwatch.operators.sentiment import train
from pillarwatch.schemas import COUNTER_COLUMNS_DDL
from pillarwatch.sources import csv_files, scratch
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.stored import KeyedTable, StoredTable
from tests.comparison import assert_rows
from tests.examples import read_csv_rows, write_lines
from tests.odd_rows import SPECIAL_CHARS_CORP

_KEY_VALUE_SCHEMA = "key string, value int"
_ARTICLE_SCHEMA = "corp string, time string, news string, title string, summary string"


def test_named_append_is_idempotent(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), _KEY_VALUE_SCHEMA)
    assert_rows(table.read(), [])
    table.append(frame(_KEY_VALUE_SCHEMA, [("a", 1)]), "first")
    assert_rows(table.append(frame(_KEY_VALUE_SCHEMA, [("a", 2)]), "first"), [("a", 1)])
    table.append(frame(_KEY_VALUE_SCHEMA, [("a", 1)]))
    assert_rows(table.read(), [("a", 1), ("a", 1)])
    with pytest.raises(ValueError, match="name"):
        table.append(table.read(), "../elsewhere")


def test_failed_write_is_not_visible_and_can_be_retried(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path), _KEY_VALUE_SCHEMA, partition_by=["key"])
    snapshot_df = table.replace(frame(_KEY_VALUE_SCHEMA, [("01", 1)]))
    with pytest.raises(Exception, match="executor lost"):
        table.append(
            snapshot_df.withColumn("value", F.raise_error("executor lost").cast("int")),
            "load",
        )
    # Simulate a crash between task commit and job commit: data files without a _SUCCESS marker.
    uncommitted_writer = snapshot_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.partitionBy("key").parquet(
        f"{tmp_path}/commit=0000000007-replace-"
    )
    assert_rows(table.read(), [("01", 1)])

    table.append(frame(_KEY_VALUE_SCHEMA, [("b", 2)]), "load")
    table.replace(table.read().where("value = 2"))
    assert_rows(table.read(), [("b", 2)])
    assert_rows(snapshot_df, [("01", 1)])


def test_upserts_preserve_other_keys_across_compaction(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), _KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2), ("c", 2)], [("c", None)], [("a", 0)]]
    ):
        table.upsert(frame(_KEY_VALUE_SCHEMA, rows), f"batch-{batch_id}")
    table.upsert(frame(_KEY_VALUE_SCHEMA, [("a", 2), ("c", 2)]), "batch-1")
    assert_rows(table.read(), [("a", 0), ("b", 1), ("c", None)])
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("header", [True, False])
def test_article_files_round_trip(spark, frame, tmp_path, header):
    texts = [
        "a\rb",
        "a\r\nb\n",
        ' "quoted", ',
        '"',
        "back\\slash\\",
        '\\"',
        "#not a comment",
        " ",
        "null",
        "환경",
    ]
    corps = [SPECIAL_CHARS_CORP, "007", "", "_hidden", "2021-01-01"]
    rows = [(corp, text, text, None, text) for corp in corps for text in texts] + [
        ("007", None, None, None, None)
    ]
    articles_df = frame(_ARTICLE_SCHEMA, rows).withColumn(
        "n", F.monotonically_increasing_id()
    )
    csv_files.write_article_files(
        articles_df, str(tmp_path), ["n"], header, frame("corp string", [("quiet",)])
    )
    assert all(directory.name.isascii() for directory in tmp_path.iterdir())
    assert_rows(csv_files.read_article_files(spark, str(tmp_path), header), rows)
    assert_rows(
        csv_files.list_companies_with_files(spark, str(tmp_path)),
        [(corp,) for corp in corps + ["quiet"] * header],
    )


def test_write_overwrites_only_target_company_partitions(spark, frame, tmp_path):
    def write_articles(rows, companies_df=None):
        csv_files.write_article_files(
            frame(_ARTICLE_SCHEMA, rows), str(tmp_path), ["time"], False, companies_df
        )

    write_articles([(corp, "1", "p", "t", "old") for corp in "abc"])
    write_articles(
        [("a", "1", "p", "t", " new")], frame("corp string", [("a",), ("b",)])
    )
    assert [
        [row[-1] for row in read_csv_rows(tmp_path / f"corp={corp}")] for corp in "abc"
    ] == [[" new"], [], ["old"]]


def test_skewed_company_is_written_by_multiple_tasks_in_sort_order(frame, tmp_path):
    rows = [("large", f"{n:03d}", "p", "t", "s") for n in range(400)] + [
        ("small", "0", "p", "t", "s")
    ]
    csv_files.write_article_files(
        frame(_ARTICLE_SCHEMA, rows[::-1]), str(tmp_path), ["time"], header=False
    )
    assert len(list((tmp_path / "corp=large").glob("*.csv"))) > 2
    assert read_csv_rows(tmp_path / "corp=large") == [
        list(row[1:]) for row in rows[:-1]
    ]


def test_many_small_score_files_are_listed_and_read_by_few_tasks(
    spark, frame, tmp_path
):
    rows = [(f"c{n}", "2021", "11", n, 0, 0, 0, 0, 0) for n in range(100)]
    scores_df = frame(
        f"corp string, year string, month string, {COUNTER_COLUMNS_DDL}", rows
    ).withColumn("slug", F.col("corp"))
    for _ in range(2):
        csv_files.append_score_files(scores_df, str(tmp_path))

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "score files")
    published_df = csv_files.read_published_files(spark, str(tmp_path), header=True)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("score files")
    (listing_stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert (
        tracker.getStageInfo(listing_stage_id).numTasks
        == published_df.rdd.getNumPartitions()
        == 4
    )
    assert_rows(published_df, rows * 2)


def test_company_is_parsed_from_raw_file_name(spark, tmp_path):
    content = 'time,news,title,summary\r\n202101,,"a, ""b""","line\nbreak"\r\n'
    (tmp_path / "raw_A+B 가%.csv").write_text(content, encoding="utf-8-sig", newline="")
    expected = [("A+B 가%", "202101", None, 'a, "b"', "line\nbreak")]
    assert_rows(csv_files.read_raw_files(spark, str(tmp_path)), expected)
    assert_rows(
        csv_files.list_companies_with_files(spark, str(tmp_path), csv_files.RAW_PREFIX),
        [("A+B 가%",)],
    )


@pytest.mark.parametrize(
    "record, complaint",
    [
        ("1,p,t,s,extra", "MALFORMED"),
        ("1,p", "MALFORMED"),
        ('1,p,t,"open', "x.csv has an unclosed quote"),
    ],
)
def test_read_fails_on_malformed_article_record(spark, tmp_path, record, complaint):
    write_lines(tmp_path / "x.csv", "1,p,t,s", record, "2,p,t,s", "3,p,t,s")
    with pytest.raises(Exception, match=complaint):
        csv_files.read_article_files(spark, str(tmp_path), header=False).select(
            "time"
        ).collect()


def test_saved_model_round_trips_exactly_and_can_be_overwritten(
    spark, labelled, model, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(LookupError, match="no model named 'mine'"):
        store.load("mine")
    for saved_model in (model, train(labelled, width=7, smoothing=0.5)):
        store.save("mine", saved_model)
        loaded_model = store.load("mine")
        for name, values in vars(saved_model).items():
            np.testing.assert_array_equal(getattr(loaded_model, name), values)


def test_scratch_tables_are_written_under_checkpoint_dir(spark, frame):
    [file_path, *_] = scratch.materialize(
        frame(_KEY_VALUE_SCHEMA, [("a", 1)])
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_only_superseded_scratch_tables_are_deleted(spark, frame, tmp_path):
    frame(_KEY_VALUE_SCHEMA, [("a", 1)]).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = scratch.replace_materialized(source_df, source_df)
    scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
    assert scratch_dir.exists()
    assert_rows(
        scratch.replace_materialized(scratch_df, scratch_df).union(source_df),
        [("a", 1)] * 2,
    )
    assert not scratch_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )
