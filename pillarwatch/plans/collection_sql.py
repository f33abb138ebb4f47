"""DuckDB reference queries for :mod:`pillarwatch.plans.collection`, except those that need HTML parsing."""

from pillarwatch.plans import shared_sql as sql

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_RECORDS_CTE = f"""
records AS (
    SELECT *, CASE WHEN regexp_full_match(record_text, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN [
        nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM csv_records WHERE record_no != 1 OR layout IN ('nouns', 'history'))"""

REQUEST_URL = (
    f"'https://search.example/news?query=' || {sql.url_encode('corp')}"
    " || '&ds=' || ds || '&de=' || de || '&start=' || start"
)

SEARCH_REQUEST_PLAN = f"""
SELECT *, {REQUEST_URL} AS url FROM (
    SELECT corp, time, concat_ws('.', year, month, first_day) AS ds,
           concat_ws('.', year, month, last_day) AS de, start
    FROM companies, {sql.months("2015-01", "2021-10")},
         (VALUES ('01', '15'), ('16', '31')) AS halves(first_day, last_day),
         (VALUES (1), (11), (21)) AS offsets(start)
    WHERE active)"""

MISSING_SEARCHES = f"""
FROM ({SEARCH_REQUEST_PLAN}) ANTI JOIN (SELECT corp, ds FROM search_pages WHERE html IS NOT NULL) USING (corp, ds)
WHERE start = 1"""

PREPROCESS_ARTICLES_JOB = f"""
SELECT article_id, corp, time, news, title, noun_text AS summary
FROM {sql.with_nouns("raw_articles", "article_id")}"""

PREPROCESS_LABELS_JOB = f"""
WITH {_RECORDS_CTE},
sheets AS (
    SELECT record_id, fields[1] AS time, fields[2] AS news, fields[3] AS title, fields[4] AS summary,
           fields[5] AS label
    FROM records WHERE layout = 'labels' AND len(fields) = 5)
SELECT record_id, time, news, title, noun_text AS summary, label FROM {sql.with_nouns("sheets", "record_id")}"""

ARTICLE_FILES_LOAD = f"""
WITH {_RECORDS_CTE}
SELECT record_id, layout, file_name[if(layout = 'raw', 5, 1):-5] AS corp,
       four[1] AS time, four[2] AS news, four[3] AS title, four[4] AS summary,
       CASE WHEN four IS NULL THEN 'malformed' WHEN list_count(four) < 4 THEN 'incomplete' ELSE 'ok' END AS status
FROM (SELECT *, if(len(fields) = 4, fields, NULL) AS four FROM records WHERE layout IN ('raw', 'nouns'))"""

SCORE_FILES_LOAD = f"""
WITH {_RECORDS_CTE},
valid AS (
    SELECT *, if(layout = 'draft', fields, fields[2:]) AS v FROM records
    WHERE layout IN ('monthly', 'draft', 'history') AND len(v) = 8 AND list_count(v) = 8
      AND regexp_full_match(v[1], '[0-9]{{4}}')
      AND regexp_full_match(v[2], '[0-9]{{1,2}}') AND try_cast(v[2] AS INT) BETWEEN 1 AND 12
      AND list_bool_and([regexp_full_match(counter, '[0-9]{{1,18}}') FOR counter IN v[3:]]))
SELECT file_name[:-9] AS slug, v[1]::INT AS year, v[2]::INT AS month, layout,
       v[3]::BIGINT AS eg, v[4]::BIGINT AS eb, v[5]::BIGINT AS sg,
       v[6]::BIGINT AS sb, v[7]::BIGINT AS gg, v[8]::BIGINT AS gb,
       count(*) OVER same_month AS copies
FROM valid WINDOW same_month AS (PARTITION BY slug, year, month)
QUALIFY record_id = max(record_id) OVER same_month"""

ARTICLE_ARCHIVE_MERGE = """
SELECT article_id, corp, time, news, title, summary, count(*) OVER same_text AS copies
FROM raw_articles WHERE summary IS NOT NULL WINDOW same_text AS (PARTITION BY corp, summary)
QUALIFY article_id = min(article_id) OVER same_text"""
