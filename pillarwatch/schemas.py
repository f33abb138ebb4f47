"""Input table schemas and shared column groups."""

PILLARS = ("E", "S", "G")

# Counter names are the pillar followed by g (good) for positive news or b (bad) for negative news.
COUNTERS = ("eg", "eb", "sg", "sb", "gg", "gb")
POSITIVE_COUNTER_BY_PILLAR = {"E": "eg", "S": "sg", "G": "gg"}
NEGATIVE_COUNTER_BY_PILLAR = {"E": "eb", "S": "sb", "G": "gb"}
HIT_COLUMN_BY_PILLAR = {"E": "e_hits", "S": "s_hits", "G": "g_hits"}

# An article's month (yyyyMM), publisher, title and text, in CSV column order.
ARTICLE_FIELDS = ("time", "news", "title", "summary")

# File name prefixes for incoming article files with a header: raw text and extracted nouns, respectively.
RAW_PREFIX, NOUN_PREFIX = "raw_", "pre_"

ARTICLE_COLUMNS_DDL = ", ".join(f"{name} string" for name in ARTICLE_FIELDS)
COUNTER_COLUMNS_DDL = ", ".join(f"{name} bigint" for name in COUNTERS)

_ARTICLE_TABLE_SCHEMA = (
    f"article_id bigint, corp string, {ARTICLE_COLUMNS_DDL}, arrived_at timestamp"
)

TABLE_SCHEMAS = {
    "companies": "corp string, slug string, active boolean",
    "esg_terms": "term string, pillar string",
    "noun_dictionary": "noun string",
    "search_pages": (
        "page_id bigint, run_id bigint, corp string, ds string, de string, start int, "
        "fetched_at timestamp, html string"
    ),
    "raw_articles": _ARTICLE_TABLE_SCHEMA,
    "noun_articles": _ARTICLE_TABLE_SCHEMA,
    "labelled_articles": f"article_id bigint, {ARTICLE_COLUMNS_DDL}, label string",
    "csv_records": (
        "record_id bigint, file_id bigint, layout string, file_name string, record_no int, "
        "record_text string"
    ),
    "score_history": (
        f"row_id bigint, corp string, year int, month int, {COUNTER_COLUMNS_DDL}, written_at timestamp"
    ),
    "agency_grades": "corp string, year int, grade string",
    "rating_writes": "write_id bigint, user_id string, item_id string, rating string",
}
