"""DuckDB SQL for the results of :mod:`pillarwatch.plans.streams` that do not depend on micro-batch boundaries."""

from pillarwatch.plans import shared_sql as sql

STREAM_MONTHLY_SCORES = f"""
WITH {sql.scored_articles_cte(f"{sql.REQUIRED_FIELDS_NOT_NULL} AND {sql.VALID_TIME}", "[corp, time]")}
SELECT corp, time, count(*) AS articles, {sql.COUNTERS_FROM_HITS} FROM scored GROUP BY ALL"""

STREAM_RUNNING_SCORES = f"""
WITH {sql.scored_articles_cte(sql.VALID_TIME, corpus=None)}
SELECT corp, {sql.YEAR} AS year, count(*) AS articles, sum(prediction)::BIGINT AS positive, {sql.COUNTERS_FROM_HITS}
FROM scored GROUP BY ALL"""

STREAM_SCORE_CELLS = f"""
WITH accepted AS (
    SELECT *, year || lpad(month::TEXT, 2, '0') AS time FROM score_history JOIN companies USING (corp)
    WHERE month BETWEEN 1 AND 12)
FROM {sql.cells("accepted", keep=", row_id")} QUALIFY row_id = max(row_id) OVER (PARTITION BY corp, row_key)"""

# The set of alerts is deterministic. The count that triggers each one can range from 10 to this total.
FINAL_ALERT_TOTALS = f"""
WITH {sql.scored_articles_cte(sql.VALID_TIME, corpus=None)}
SELECT corp, time, pillar, slug, sum(hits)::BIGINT AS total FROM (
    SELECT *, unnest(['E', 'S', 'G']) AS pillar, unnest([e_hits, s_hits, g_hits]) AS hits
    FROM scored JOIN companies USING (corp) WHERE active AND prediction = 0)
GROUP BY ALL HAVING total >= 10"""

# Excludes the article ID, which depends on which duplicate is read first.
DISTINCT_NOUN_ARTICLES = f"""
SELECT DISTINCT corp, time, summary, noun_text AS nouns FROM {sql.with_nouns("raw_articles", "article_id")}
WHERE time IS NOT NULL AND summary IS NOT NULL"""
