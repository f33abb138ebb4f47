"""DuckDB SQL equivalents of the queries in :mod:`pillarwatch.plans.steps`."""

from pillarwatch.plans import shared_sql as sql
from pillarwatch.plans.collection_sql import REQUEST_URL
from pillarwatch.plans.scoring_sql import ESG_MONTHLY_COUNTS

_ARTICLES = "SELECT * EXCLUDE (arrived_at) FROM noun_articles"
_FEATURES = f"used AS (FROM noun_articles WHERE summary IS NOT NULL), {sql.features('used', 'corp')}"

HALF_MONTH_WINDOWS = f"""
SELECT DISTINCT corp, time, concat_ws('.', time[1:4], time[5:6], unnest(['01', '16'])) AS ds,
       concat_ws('.', time[1:4], time[5:6], unnest(['15', '31'])) AS de
FROM raw_articles WHERE {sql.VALID_TIME}"""

SEARCH_URL = f"SELECT DISTINCT page_id, {REQUEST_URL} AS url FROM search_pages"

DEDUP_SUMMARY = """
SELECT * EXCLUDE (arrived_at) FROM raw_articles WHERE summary IS NOT NULL
QUALIFY article_id = min(article_id) OVER (PARTITION BY corp, time, summary)"""

EXTRACT_NOUNS = (
    f"SELECT article_id, nouns FROM {sql.with_nouns('raw_articles', 'article_id')}"
)

DROP_NULL_SUMMARY = f"{_ARTICLES} WHERE summary IS NOT NULL"
DROP_INCOMPLETE_ROWS = f"{_ARTICLES} WHERE {sql.REQUIRED_FIELDS_NOT_NULL}"
MONTH_FILTER = f"{_ARTICLES} WHERE time = '202111'"
PERIOD_FILTER = f"{_ARTICLES} SEMI JOIN {sql.months('2015-01', '2021-10')} USING (time)"
YEAR_FILTER = f"{_ARTICLES} WHERE starts_with(time, '2021')"

PREVIOUS_MONTHS = """
SELECT article_id, time, strftime(make_timestamp(epoch_us(arrived_at)) - INTERVAL 1 MONTH, '%Y%m') AS covered_month
FROM noun_articles"""

COMPANY_LOOKUP = "SELECT article_id, corp, slug FROM noun_articles JOIN companies USING (corp) WHERE active"

CAST_LABEL = (
    f"SELECT article_id, label, {sql.LABEL_VALUE} AS label_value FROM labelled_articles"
)
PROJECT_COLUMNS = (
    f"WITH {sql.TRAINING_CTE} SELECT article_id, label, summary FROM training"
)

TOKENIZE_SUMMARIES = (
    f"SELECT article_id, {sql.tokens('summary')} AS tokens FROM ({DROP_NULL_SUMMARY})"
)

JOINED_TOKENS = f"""
SELECT article_id, CASE WHEN len(tokens) > 0 THEN ' ' || array_to_string(tokens, ' ') END AS summary
FROM ({TOKENIZE_SUMMARIES})"""

EXPLODE_TOKENS = (
    f"SELECT article_id, token FROM {sql.explode_tokens_subquery('noun_articles')}"
)

LEXICON_FILTER = f"""
SELECT article_id, [token FOR token IN tokens IF list_contains(listed, token)] AS terms
FROM (SELECT *, (SELECT list(term) FROM esg_terms) AS listed FROM ({TOKENIZE_SUMMARIES}))"""

LEXICON_JOIN = f"""
SELECT corp, pillar, term, count(*) AS hits
FROM {sql.explode_tokens_subquery("noun_articles")} JOIN (SELECT DISTINCT * FROM esg_terms) ON token = term GROUP BY ALL"""

HASHING_TF = f"WITH {_FEATURES} SELECT article_id, bucket, tf FROM used_tf"
IDF_FIT = (
    f"WITH {_FEATURES} SELECT DISTINCT corpus AS corp, bucket, idf FROM used_features"
)

TRAINING_SET = f"""
WITH {sql.MODEL_CTE} SELECT article_id, label, bucket, weight FROM training JOIN training_features USING (article_id)"""

ATTACH_PREDICTIONS = f"""
WITH {sql.MODEL_CTE}, {sql.predictions_cte("outcomes", "training", "training_features")}
SELECT article_id, label, prediction FROM outcomes"""

POLARITY_SPLIT = f"""
WITH {sql.scored_articles_cte()}
SELECT corp, count(*) FILTER (prediction = 1) AS positive, count(*) FILTER (prediction = 0) AS negative
FROM classified GROUP BY ALL"""

PILLAR_MONTHLY_COUNTS = f"SELECT corp, year || month AS time, eg AS good, eb AS bad FROM ({ESG_MONTHLY_COUNTS})"

MONTH_KEYS = f"WITH {sql.CURRENT_SCORES_CTE} SELECT corp, time, {sql.COUNTERS} FROM current_scores"
SCORE_ROWS = f"SELECT corp, time[1:4] AS year, time[5:6] AS month, {sql.COUNTERS} FROM ({MONTH_KEYS})"

MONTH_SPINE = f"""
SELECT corp, slug, time, coalesce(COLUMNS('^[esg][gb]$'), 0)
FROM (FROM companies, {sql.months("2015-01", "2021-10")}) LEFT JOIN ({MONTH_KEYS}) USING (corp, time)"""

CHRONOLOGICAL_ORDER = f"""
WITH {sql.CURRENT_SCORES_CTE} SELECT corp, year, month, {sql.COUNTERS} FROM current_scores ORDER BY corp, year, month"""
