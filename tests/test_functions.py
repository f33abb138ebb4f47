"""Tests for column expressions, covering edge cases and parity with plain Python implementations."""

import csv
import hashlib
import io
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pillarwatch.functions import periods, text
from pillarwatch.functions.csv_fields import split_record
from pillarwatch.functions.markup import (
    ITEM_FIELDS,
    PageLayout,
    find_items,
    extract_page_items,
)
from pillarwatch.functions.vectors import densify, vector_literal
from tests import brute_force
from tests.examples import item, build_results_html


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a helper that evaluates an expression over column ``x``, preserving input order."""

    def evaluate_expression(expression, inputs, data_type="string") -> list:
        return (
            frame(f"x {data_type}", [(value,) for value in inputs])
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def test_tokenize_matches_python_whitespace_splitting(evaluate):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x3100 or chr(code).isspace()
    ]
    sample = "x".join(
        [*characters, "\N{ZERO WIDTH NO-BREAK SPACE}", "\N{GRINNING FACE}"]
    )
    assert evaluate(text.tokenize("x"), [sample, " a  B", "", None]) == [
        sample.split(),
        ["a", "B"],
        [],
        None,
    ]


def test_join_tokens_prefixes_each_token_with_space(evaluate):
    assert evaluate(text.join_tokens("x"), [["a", "b"], [], None], "array<string>") == [
        " a b",
        None,
        None,
    ]


def test_hash_bucket_matches_python_md5(evaluate):
    words = ["환경", "경영", "", "CO2", "\N{GRINNING FACE}"]
    expected = [
        int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 100 for word in words
    ]
    assert evaluate(text.hash_bucket("x", 100), words) == expected
    assert expected[:2] == [60, 60]


def test_fingerprint_avoids_concatenation_collisions(frame):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        ("-", None),
        (None, None),
        ("1:a", ""),
    ]
    assert frame("a string, b string", pairs * 2).select(
        text.fingerprint("a", "b")
    ).distinct().count() == len(pairs)


def test_token_filter_handles_special_characters(evaluate):
    words = ["it's", "a\\b", "${x}", "') OR true --", "환경"]
    assert evaluate(
        text.filter_tokens_in_list("x", words),
        [[*words, "other", "환경"]],
        "array<string>",
    ) == [[*words, "환경"]]
    assert evaluate(text.filter_tokens_in_list("x", []), [words], "array<string>") == [
        []
    ]


def test_label_parsing(evaluate):
    valid_cases = {"1": 1, "0": 0, " 1 ": 1, "1.0": 1, "0.99": 0}
    cases = valid_cases | dict.fromkeys(
        ["x", "", "2", "-1", "11", "01", "0/1", "1\n", "1e0", None]
    )
    assert evaluate(text.label_value("x"), cases) == list(cases.values())


def test_month_key_validation(evaluate):
    cases = {"202111": True, "000001": True} | dict.fromkeys(
        ["202113", "202100", " 202111", "202111\n", "2021"], False
    )
    assert evaluate(periods.is_month_key("x"), cases) == list(cases.values())


def test_previous_month(evaluate):
    cases = {date(2022, 1, 1): "202112", date(2020, 3, 31): "202002"}
    assert [periods.previous_month(day) for day in cases] == list(cases.values())
    assert evaluate(periods.previous_month_key(F.col("x")), cases, "date") == list(
        cases.values()
    )


def test_month_range_crosses_year_boundaries():
    assert periods.MonthRange("202011", "202102").keys == [
        "202011",
        "202012",
        "202101",
        "202102",
    ]
    assert len(periods.MonthRange("201501", "202110").keys) == 82


@pytest.mark.parametrize(
    "first, last", [("202113", "202201"), ("2021", "202201"), ("202202", "202201")]
)
def test_rejects_invalid_month_range(first, last):
    with pytest.raises(ValueError):
        periods.MonthRange(first, last)


def test_month_start_is_null_for_invalid_year_or_month(frame):
    df = frame(
        "y int, m int", [(2021, 3), (2021, 13), (2021, 0), (999, 1), (10_000, 1)]
    )
    starts = df.select(periods.month_start(F.col("y"), F.col("m"))).collect()
    assert [row[0] for row in starts] == [date(2021, 3, 1), None, None, None, None]


def test_split_record_enforces_strict_quoting(evaluate):
    valid_cases = {
        'a,"b, ""c""\n",, d\\,""': ["a", 'b, "c"\n', None, " d\\", None],
        "": [None],
        '""""': ['"'],
    }
    cases = valid_cases | dict.fromkeys(
        ['"open', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""']
    )
    assert evaluate(split_record("x"), cases) == list(cases.values())


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text('a,"\n\r\\ 가'), min_size=1), min_size=10))
def test_split_record_round_trips_csv_writer_output(evaluate, records):
    def to_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [[field or None for field in fields] for fields in records]
    assert evaluate(split_record("x"), map(to_csv_record, records)) == expected


def test_vector_literal_and_densify(evaluate):
    values = [0.1 + 0.2, -1e-300, 3.0]
    assert evaluate(vector_literal(values), [""]) == [values]
    sparse = [[{"bucket": 1, "value": 2.0}, {"bucket": 4, "value": 3.0}], []]
    assert evaluate(
        densify(F.col("x")), sparse, "array<struct<bucket: int, value: double>>"
    ) == [[0, 2, 0, 0, 3], []]


def _found(page: str) -> list[tuple]:
    return [
        tuple(map(parsed_item.get, ITEM_FIELDS)) for parsed_item in find_items(page)
    ]


def test_incomplete_item_does_not_affect_later_items():
    page = """<ul class="list_news">
      <li><a class="info press">가나일보</a><a class="info">other</a>
          <a class="news_tit">A &amp; B</a><a class="api_txt_lines x"><mark>환경</mark>을 개선 </a></li>
      <li><a class="info">다라신문</a><a class="news_tit">no summary</a></li>
      <LI><A title='a>b' CLASS='info'>마바</A><a class=news_tit></a><a class="api_txt_lines">갑<!-- x -->질<br>&amp;lt;</a>
          <ul><li>nested, not an item</li></ul></LI></ul>"""
    assert _found(page) == [
        ("가나일보", "A & B", "환경을 개선 "),
        ("다라신문", "no summary", None),
        ("마바", "", "갑질&lt;"),
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<!-- {build_results_html(item('x'))} -->",
        f"<SCRIPT>let list = '{build_results_html(item('x'))}';</script>",
        f'<ul class="list_news_tabs">{item("x")}</ul>',
        f'<ul class="LIST_NEWS" data-class="list_news">{item("x")}</ul>',
        f'<ol class="list_news">{item("x")}</ol>',
        build_results_html(f"<div>{item('x')}</div>"),
    ],
)
def test_ignores_markup_that_only_resembles_result_items(page):
    assert _found(page) == []


def test_unclosed_elements_are_closed_at_end_of_parent_or_page():
    page = '<ul class="list_news"><li><a class="info">a<b>b</li>c<li><a class="news_tit">1 < 2'
    assert _found(page) == [("ab", None, None), (None, "1 < 2", None)]


def test_parses_pathological_markup_in_linear_time():
    page = (
        '<ul class="list_news"><li><a class="info">x'
        + "<b>" * 50_000
        + "</i>" * 50_000
        + '<a x="' * 50_000
    )
    assert _found(page) == [("x", None, None)]


_FRAGMENTS = [
    *(
        '<ul class="list_news">',
        "<ul>",
        "<li>",
        "<div>",
        "<b>",
        "<br>",
        "</ul>",
        "</li>",
        "</div>",
        "</a>",
        "</b>",
    ),
    *(
        '<a class="info">',
        "<A CLASS='news_tit info' x='>'>",
        "<a class=api_txt_lines>",
        '<a class="info_more">',
    ),
    *("<!-- <li> -->", "<script>'<li>'</script>", "글", " ", "&amp;", "&#34;"),
    *("<div/>", "<li />", '<a class="info"/>', "<a class=info/>", "<!-->", "<!--->"),
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_FRAGMENTS), min_size=10, max_size=60))
def test_find_items_matches_tree_parser_on_malformed_html(fragments):
    page = '<ul class="list_news"><li>' + "".join(fragments)
    assert _found(page) == brute_force.parse_page_items(page)


def test_extract_page_items_handles_custom_layout_and_null_page(evaluate):
    layout = PageLayout(results="hits", title="headline")
    actual = evaluate(
        extract_page_items("x", layout),
        ['<ul class="hits"><li><a class="headline">t</a>', None],
    )
    assert actual == [[{"news": None, "title": "t", "summary": None}], []]
