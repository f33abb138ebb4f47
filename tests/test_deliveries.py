"""Tests for each delivery layout using hand-written CSV files. The malformed records are deliberately synthetic."""

import os

import pytest

from pillarwatch.jobs import cells
from pillarwatch.jobs.results import read_results
from pillarwatch.operators.companies import match_companies
from pillarwatch.sources import csv_deliveries
from tests.comparison import assert_rows
from tests.examples import FIRST, SECOND, write_lines

COUNTER_HEADER = "eg,eb,sg,sb,gg,gb"


def test_each_label_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "label,summary,note,title,news,time",
        "1, 환경,x,t,p,01",
        encoding="utf-8-sig",
    )
    write_lines(tmp_path / "b.csv", "summary,label", '"a,\r\n""b""",0', "", end="\r\n")
    write_lines(tmp_path / "more" / "c.csv", "label,summary", "", "1,c")
    write_lines(tmp_path / "empty.csv")
    expected = [
        ("01", "p", "t", " 환경", "1"),
        (None, None, None, 'a,\r\n"b"', "0"),
        (None, None, None, "c", "1"),
    ]
    assert_rows(csv_deliveries.read_labelled_files(spark, str(tmp_path)), expected)


def test_malformed_record_is_reported_without_affecting_other_records(spark, tmp_path):
    write_lines(
        tmp_path / "sheet.csv",
        "summary,label",
        '"open,1',
        "sound,0",
        "a,1,extra",
        '"quoted",1',
    )
    write_lines(tmp_path / "unlabelled.csv", "summary", "text")
    records = csv_deliveries.read_label_sheets(spark, str(tmp_path)).select(
        "record_no", "summary", "reason"
    )
    malformed = [
        (2, None, "misplaced quote"),
        (4, None, "wrong number of fields"),
        (2, None, "no column label"),
    ]
    assert_rows(records, [(3, "sound", None), (5, "quoted", None), *malformed])
    with pytest.raises(Exception, match="sheet.csv, record 2: misplaced quote"):
        csv_deliveries.read_labelled_files(spark, str(tmp_path / "sheet.csv")).count()


def test_reads_score_files_with_mixed_layouts(spark, companies, tmp_path):
    nested_dir = tmp_path / "2021" / "gana_res.csv"
    write_lines(
        nested_dir / "part-0.csv",
        f"corp,year,month,{COUNTER_HEADER}",
        f"{FIRST},2021,03,1,2,3,4,5,6",
    )
    write_lines(
        nested_dir / "part-1.csv",
        *[f"year,month,{COUNTER_HEADER}", "2021,04,11,12,13,14,15,16"] * 2,
    )
    write_lines(
        nested_dir / "part-2.csv", f"{COUNTER_HEADER},month,year", "9,9,9,9,9,9,3,2021"
    )
    os.utime(nested_dir / "part-2.csv", (0, 0))
    write_lines(nested_dir / "_SUCCESS")
    write_lines(
        tmp_path / "dara_res.csv", "0,2015,01,9,9,9,9,9,9", "0,2015,1,1,1,1,1,1,1"
    )
    write_lines(tmp_path / "gone_res.csv", "2015,02,2,2,2,2,2,2")
    write_lines(
        tmp_path / "series" / "slug=x" / "part-0.csv", "007,2016,05,3,3,3,3,3,3"
    )
    expected = [
        (FIRST, 2021, 3, 1, 2, 3, 4, 5, 6),
        (FIRST, 2021, 4, 11, 12, 13, 14, 15, 16),
        (SECOND, 2015, 1, *[1] * 6),
        ("gone", 2015, 2, *[2] * 6),
        ("007", 2016, 5, *[3] * 6),
    ]
    assert_rows(read_results(spark, str(tmp_path), companies), expected)


def test_truncated_score_record_raises_on_read(spark, tmp_path):
    write_lines(
        tmp_path / "gana_res.csv", f"year,month,{COUNTER_HEADER}", "2021,04,11,12"
    )
    with pytest.raises(Exception, match="record 2: wrong number of fields"):
        csv_deliveries.read_score_files(spark, str(tmp_path)).collect()


def test_file_name_matches_exact_company_name_then_unique_slug(frame):
    registry = frame(
        "companies", [("A", "a"), ("a", "z"), ("B", "b"), ("B2", "b"), ("C", "c")]
    )
    files = frame(
        "corp string, file string",
        [(name,) * 2 for name in ("A", "a", "pre_a", "b", "c", "pre_c", "pre_C")],
    )
    matched = [
        ("A", "A", "a"),
        ("a", "a", "z"),
        ("A", "pre_a", "a"),
        ("C", "c", "c"),
        ("C", "pre_c", "c"),
    ]
    assert_rows(
        match_companies(files, registry),
        [*matched, ("b", "b", None), ("pre_C", "pre_C", None)],
    )


def test_ratings_are_upserted_in_load_file_and_record_order(spark, tmp_path):
    header = "user,item,rating,when"
    output = str(tmp_path / "cells")
    write_lines(
        tmp_path / "one" / "a.csv",
        header,
        "1,10,1.0,x",
        "1,10,2.0,x",
        "1,11,1.0,x",
        "1,12,1.0,x",
        ",1,5.0,x",
    )
    write_lines(tmp_path / "one" / "b.csv", header, "1,11,3.0,x")
    write_lines(tmp_path / "two" / "a.csv", header, "1,12,,x")
    for batch in ("one", "two"):
        cells.load_rating_files(spark, str(tmp_path / batch), output)
    fetched = cells.fetch_stored_cells(spark, output, "ratings", ["1", "1", "01"])
    assert_rows(
        fetched.select("qualifier", "value"),
        [("10", "2.0"), ("11", "3.0"), ("12", None)],
    )
    assert cells.rejected_ratings(spark, output).read().count() == 1
