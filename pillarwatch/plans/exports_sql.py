"""DuckDB reference queries for :mod:`pillarwatch.plans.exports`."""

from pillarwatch.plans import shared_sql as sql
from pillarwatch.plans.collection_sql import (
    ARTICLE_ARCHIVE_MERGE,
    PREPROCESS_ARTICLES_JOB,
)
from pillarwatch.plans.scoring_sql import MONTHLY_SCORES_JOB
from pillarwatch.plans.steps_sql import SCORE_ROWS

# Empty strings are read back from CSV as null.
CSV_ARTICLE_COLUMNS = "nullif(COLUMNS('^(time|news|title|summary)$'), '')"

CSV_SINK_RAW = f"SELECT corp, {CSV_ARTICLE_COLUMNS} FROM ({ARTICLE_ARCHIVE_MERGE})"
CSV_SINK_PREPROCESSED = (
    f"SELECT corp, {CSV_ARTICLE_COLUMNS} FROM ({PREPROCESS_ARTICLES_JOB})"
)
CSV_SINK_APPEND = CSV_SINK_HISTORY = (
    f"SELECT * FROM ({SCORE_ROWS}) SEMI JOIN companies USING (corp)"
)

APPEND_SCORES = f"""
SELECT corp, year, month, {sql.COUNTERS} FROM score_history
UNION ALL SELECT corp, year::INT, month::INT, {sql.COUNTERS} FROM ({MONTHLY_SCORES_JOB})"""

MODEL_LOAD = f"WITH {sql.scored_articles_cte(corpus=None)} SELECT article_id, prediction FROM classified"

SQL_VIEW = f"""
WITH {sql.CURRENT_SCORES_CTE}
SELECT corp, min(year) AS first_year, max(year) AS last_year, count(DISTINCT number) AS months,
       sum(good)::BIGINT AS good, sum(bad)::BIGINT AS bad
FROM pillar_scores GROUP BY ALL"""

SCORE_LOG_CELLS = f"""
WITH {sql.CURRENT_SCORES_CTE}, registered AS (FROM current_scores JOIN companies USING (corp))
FROM {sql.cells("registered")}"""
