"""Edge-case test rows for every input table. All rows are synthetic and deliberately corrupted."""

from tests.examples import article, item, page, build_results_html, utc

SPECIAL_CHARS_CORP = 'a/b=%20+"c", *~\'\N{GRINNING FACE} '
TWIN, OTHER_TWIN = "007", "_twin"
QUOTED_TERM = "it's\\${x}"
_SPACES = "\t\x1c\x85\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
_RUN_START = utc(2021, 12, 2, 5, 23)

_ARTICLES = [
    article(
        1,
        SPECIAL_CHARS_CORP,
        "202111",
        f" 환경 {QUOTED_TERM}{_SPACES}환경 기준 ",
        _RUN_START,
    ),
    article(
        2,
        SPECIAL_CHARS_CORP,
        "202111",
        "기준을 \N{GRINNING FACE}x CO2 co2",
        utc(2021, 12, 2, 5, 23, 0, 1),
    ),
    article(3, SPECIAL_CHARS_CORP, "202111\n", "환경\N{ZERO WIDTH SPACE} (환경)"),
    article(4, SPECIAL_CHARS_CORP, "201503", 'say "환경",\r\n환경오염이\\'),
    article(5, TWIN, "201503", ""),
    article(6, TWIN, "201503", _SPACES),
    article(7, TWIN, None, None),
    article(8, TWIN, "201513", "환경"),
    article(9, TWIN, "２０１５０３", "환경"),
    article(10, TWIN, "000101", "기준"),
    article(11, TWIN, "202201", "환경 기준", utc(2023, 1, 1)),
    article(12, OTHER_TWIN, "201503", "환경 기준"),
    article(13, "unregistered", "202112", "환경 기준"),
    article(14, "", "201601", "환경 " * 3000 + "기준"),
    article(15, "tokenless", "199901", " "),
    (16, OTHER_TWIN, "202111", "", "", "기준 CO2", _RUN_START),
    (17, OTHER_TWIN, "202111", None, None, "기준 CO2", _RUN_START),
]


def _score(row_id: int, corp: str, year: int, month: int, *counters: int) -> tuple:
    return row_id, corp, year, month, *(counters or [0] * 6), utc(2022, 1, 1)


def _make_csv_record(
    record_id: int, layout: str, file_name: str, text: str, record_no: int = 2
) -> tuple:
    return record_id, 1, layout, file_name, record_no, text


EDGE_CASE_ROWS = {
    "companies": [
        (SPECIAL_CHARS_CORP, "odd", True),
        (TWIN, "twin", True),
        (OTHER_TWIN, "twin", True),
        ("", "blank", False),
    ],
    "esg_terms": [
        ("환경", "E"),
        ("환경", "E"),
        ("기준", "E"),
        ("기준", "G"),
        ("CO2", "S"),
        (QUOTED_TERM, "S"),
        ("", "G"),
    ],
    "noun_dictionary": [
        ("환경",),
        ("환경오염",),
        ("기준",),
        ("기준",),
        ("",),
        ("\N{GRINNING FACE}",),
        (QUOTED_TERM,),
    ],
    "search_pages": [
        page(
            1,
            SPECIAL_CHARS_CORP,
            "2021.11.16",
            1,
            ["환경 &amp;lt; 기준", ' 기준, "x"\n', None, ""],
        ),
        page(
            1,
            SPECIAL_CHARS_CORP,
            "2021.11.16",
            1,
            ["환경 &amp;lt; 기준", ' 기준, "x"\n', None, ""],
        ),
        page(2, SPECIAL_CHARS_CORP, "2021.11.16", 21, [None]),
        page(3, SPECIAL_CHARS_CORP, "2021.11.16", 21, ["환경 at the end", "환경 too"]),
        page(4, SPECIAL_CHARS_CORP, "2021.11.01", 11, ["", "환경"], run_id=2),
        page(5, TWIN, "2015.02.16", 1, None, fetched_at=utc(1969, 12, 31, 23, 59, 59)),
        page(6, TWIN, "2015.02.16", 11, []),
        page(7, TWIN, "2015.02.16", 21, ["환경을", "환경이"]),
        (
            *page(8, TWIN, "2021.11.01", 1, [])[:-1],
            build_results_html(item("환경", news=""), item("기준", title="")),
        ),
    ],
    "raw_articles": _ARTICLES,
    "noun_articles": _ARTICLES,
    "labelled_articles": [
        (1, "201501", "p", "t", "환경 기준", " 1.50 "),
        (2, "201501", None, "t", "환경 기준", "0.9"),
        (3, "201501", "p", "t", "", "0"),
        (4, "201501", "p", "t", None, "1"),
        (5, "201501", "p", "t", None, "0"),
        (6, "201501", "p", "t", "환경", "1\n"),
        (7, "201501", "p", "t", "환경", "\t1"),
        (8, "201501", "p", "t", "환경", "01"),
    ],
    "csv_records": [
        _make_csv_record(1, "raw", "raw_raw_x.csv.csv", '201501,"",""""," a\n,b\\"'),
        _make_csv_record(2, "nouns", "raw_y.csv", ",,,", record_no=1),
        _make_csv_record(3, "nouns", "y.csv", 'a,b,c,"d"\n'),
        _make_csv_record(4, "nouns", "y.csv", 'a,b,c,d"e'),
        _make_csv_record(5, "nouns", "y.csv", 'a,b,c,"' + '""x' * 20_000 + '"'),
        _make_csv_record(6, "labels", "labels_9.csv", '201501,p,t,"환경을, 기준",x'),
        _make_csv_record(7, "labels", "labels_9.csv", ""),
        _make_csv_record(
            8, "monthly", "odd_res.csv", ',2020,"3",1,2,3,4,5,999999999999999999'
        ),
        _make_csv_record(9, "draft", "odd_res.csv", "2020,03,0,0,0,0,0,007"),
        _make_csv_record(
            10,
            "history",
            "odd_res.csv",
            "0,2020,3,1,2,3,4,5,9999999999999999999",
            record_no=1,
        ),
        _make_csv_record(11, "draft", "odd_res.csv", "2020,4,1,2,3,4,5,6\n"),
    ],
    "score_history": [
        _score(1, SPECIAL_CHARS_CORP, 2021, 11, 1, 2, 3, 4, 5, 6),
        _score(2, SPECIAL_CHARS_CORP, 2021, 11),
        _score(3, TWIN, 2021, 0, 1, 1, 1, 1, 1, 1),
        _score(4, TWIN, 2014, 12),
        _score(5, TWIN, 2021, 3, 2, 4, 0, 0, 1, 0),
        _score(6, OTHER_TWIN, 2021, 3, 1, 2, 0, 0, 5, 0),
        _score(7, OTHER_TWIN, 2019, 3, 1, 2, 0, 0, 5, 2**40),
    ],
    "agency_grades": [
        (TWIN, 2021, "not_excellent"),
        (TWIN, 2021, "excellent"),
        (OTHER_TWIN, 2021, "not_excellent"),
        (OTHER_TWIN, 2021, "Excellent"),
        (SPECIAL_CHARS_CORP, 2021, "excellent"),
        (None, None, "excellent"),
    ],
    "rating_writes": [
        (1, "1", "", "4.0"),
        (2, "1", "", None),
        (3, "", "1", "n/a"),
        (4, None, "1", "1.0"),
    ],
}
