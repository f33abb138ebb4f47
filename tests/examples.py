"""Example data small enough to verify by hand. All companies and articles are fictional."""

import csv
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import quote

GOOD_NEWS = "환경 환경 개선"  # Lexicon hits: E=3
BAD_NEWS = "갑질 갑질 기준"  # Lexicon hits: E=1, S=1, G=3

LABELLED = [
    (1, "202101", "p", "t", GOOD_NEWS, "1"),
    (2, "202101", "p", "t", "환경 개선", "1"),
    (3, "202101", "p", "t", "환경 기준", "1"),
    (4, "202101", "p", "t", BAD_NEWS, "0"),
    (5, "202101", "p", "t", "환경 갑질", "0"),
]
TERMS = [
    ("환경", "E"),
    ("개선", "E"),
    ("기준", "E"),
    ("기준", "S"),
    ("갑질", "G"),
    ("기준", "G"),
    ("기준", "G"),
]
NOUNS = [("환경",), ("환경오염",), ("개선",), ("기준",), ("갑질",), ("환경",), ("",)]
COMPANIES = [
    ("가나 & Co", "gana", True),
    ("다라", "dara", True),
    ("마바", "maba", False),
]
FIRST, SECOND, INACTIVE = (corp for corp, _, _ in COMPANIES)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def article(
    article_id: int, corp: str, time: str | None, summary: str | None, arrived_at=None
) -> tuple:
    return (
        article_id,
        corp,
        time,
        "publisher",
        "title",
        summary,
        arrived_at or utc(2015, 1, 1),
    )


def item(summary: str | None, news: str = "publisher", title: str = "title") -> str:
    summary_html = "" if summary is None else f'<a class="api_txt_lines">{summary}</a>'
    return f'<li><a class="info">{news}</a><a class="news_tit">{title}</a>{summary_html}</li>'


def build_results_html(*items: str) -> str:
    return f'<html><body><ul class="list_news">{"".join(items)}</ul></body></html>'


def page(
    page_id: int,
    corp: str,
    ds: str,
    start: int,
    summaries,
    run_id: int = 1,
    fetched_at=None,
) -> tuple:
    """Build a page row with one item per summary, or with null HTML (no response) if ``summaries`` is None."""
    html = None if summaries is None else build_results_html(*map(item, summaries))
    de = ds[:8] + ("15" if ds.endswith("01") else "31")
    return page_id, run_id, corp, ds, de, start, fetched_at or utc(2021, 12, 1), html


def company_folder(base_dir: Path, corp: str) -> Path:
    return base_dir / f"corp={quote(corp).replace('%', '~')}"


def write_lines(
    path: Path, *lines: str, end: str = "\n", encoding: str = "utf-8"
) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(end.join(lines), encoding=encoding, newline="")


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Read the rows of all CSV files under a folder, in path order, using Python's ``csv`` module."""
    rows = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += filter(None, csv.reader(csv_file))
    return rows
