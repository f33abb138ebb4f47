"""DuckDB SQL reference queries for :mod:`pillarwatch.plans.scoring`."""

from pillarwatch.plans import collection_sql
from pillarwatch.plans import shared_sql as sql

_RUN_START = (
    "(try_strptime(time, '%Y%m') + INTERVAL '1 month 1 day 5 hours 23 minutes')"
)
_ON_TIME = f"epoch_us(arrived_at) <= epoch_us({_RUN_START})"
_IN_SCHEDULED_RUNS = f"{sql.REQUIRED_FIELDS_NOT_NULL} AND time IN (SELECT time FROM {sql.months('2021-11', '2022-12')})"

ESG_MONTHLY_COUNTS = f"""
WITH {sql.scored_articles_cte()}
SELECT corp, year, month, count(prediction) AS articles, {sql.COUNTERS_FROM_HITS}
FROM (FROM companies, {sql.months("2015-01", "2021-10")}) LEFT JOIN scored USING (corp, time)
GROUP BY ALL"""

BACKFILL_SCORES_JOB = f"SELECT * EXCLUDE (articles) FROM ({ESG_MONTHLY_COUNTS})"

MONTHLY_SCORES_JOB = f"""
WITH {sql.scored_articles_cte(f"{sql.REQUIRED_FIELDS_NOT_NULL} AND time = '202111'")}
SELECT corp, slug, '2021' AS year, '11' AS month, {sql.COUNTERS_FROM_HITS}
FROM companies LEFT JOIN scored USING (corp) WHERE active GROUP BY ALL"""

COMPANY_BACKFILL_JOB = f"""
WITH {sql.CURRENT_SCORES_CTE},
whole AS (
    SELECT corp FROM current_scores WHERE number BETWEEN 2015 * 12 AND 2021 * 12 + 9 GROUP BY ALL HAVING count(*) = 82),
fresh AS (
    SELECT * REPLACE (year::INT AS year, month::INT AS month) FROM ({BACKFILL_SCORES_JOB})
    WHERE corp IN (SELECT corp FROM companies WHERE active EXCEPT FROM whole))
SELECT *, true AS backfilled FROM fresh
UNION ALL SELECT corp, year, month, {sql.COUNTERS}, false
FROM current_scores ANTI JOIN fresh USING (corp, year, month)"""

RESULTS_REPORT_JOB = f"""
WITH stored AS (FROM ({BACKFILL_SCORES_JOB}) UNION ALL BY NAME FROM ({MONTHLY_SCORES_JOB})),
graded AS (
    SELECT corp, year::TEXT AS year, min(grade) AS grade FROM agency_grades
    WHERE grade IN ('excellent', 'not_excellent') GROUP BY ALL)
SELECT corp, if(month IS NULL, 'year', 'month') AS period,
       make_date(year::INT, coalesce(month::INT, 1), 1) AS period_start, count(*)::INT AS months, {sql.COUNTER_SUMS},
       if(month IS NULL, min(grade), NULL) AS grade
FROM stored LEFT JOIN graded USING (corp, year) GROUP BY GROUPING SETS ((corp, year, month), (corp, year))"""

DELIVERED_FILES_SCORES_JOB = f"""
WITH labelled_articles AS (SELECT *, record_id AS article_id FROM ({collection_sql.PREPROCESS_LABELS_JOB})),
delivered AS (FROM ({collection_sql.ARTICLE_FILES_LOAD}) WHERE status != 'malformed'),
noun_articles AS (
    SELECT record_id AS article_id, time, if(layout = 'raw', noun_text, summary) AS summary, coalesce(
        (SELECT corp FROM companies WHERE corp = filed.corp),
        (SELECT if(count(*) = 1, min(corp), NULL) FROM companies WHERE filed.corp IN (slug, 'pre_' || slug))) AS corp
    FROM {sql.with_nouns("delivered", "record_id")} AS filed),
{sql.scored_articles_cte()}
SELECT corp, slug, time, count(*) AS articles, {sql.COUNTERS_FROM_HITS}
FROM scored JOIN companies USING (corp) WHERE {sql.VALID_TIME} GROUP BY ALL"""

YEAR_PILLAR_SCORES = f"""
WITH {sql.scored_articles_cte("starts_with(time, '2021')")}
SELECT corp, time, unnest(['E', 'S', 'G']) AS pillar, unnest([eg, sg, gg]) AS good, unnest([eb, sb, gb]) AS bad
FROM (
    SELECT corp, time, {sql.COUNTERS_FROM_HITS}
    FROM (FROM companies, {sql.months("2021-01", "2021-12")}) LEFT JOIN scored USING (corp, time)
    GROUP BY ALL)"""

CLASSIFY_ARTICLES = f"""
WITH {sql.scored_articles_cte()}
SELECT article_id, corp, time, score_negative, score_positive, prediction FROM classified"""

TFIDF_FEATURES = f"""
WITH used AS (FROM noun_articles WHERE summary IS NOT NULL), {sql.features("used", "corp")}
SELECT article_id, bucket, tf, idf, weight FROM used_features"""

LEXICON_HITS = f"""
SELECT article_id, coalesce(len({sql.tokens("summary")}), 0) AS tokens, e_hits, s_hits, g_hits
FROM {sql.with_hits("noun_articles")}"""

SCHEDULED_RUNS_JOB = f"""
WITH {sql.scored_articles_cte(f"{_IN_SCHEDULED_RUNS} AND {_ON_TIME}", "[corp, time]")}
SELECT corp, {_RUN_START}::DATE AS run_date, year, month, count(prediction) AS articles, {sql.COUNTERS_FROM_HITS}
FROM (FROM companies, {sql.months("2021-11", "2022-12")} WHERE active) LEFT JOIN scored USING (corp, time)
GROUP BY ALL"""

LATE_ARTICLE_RESTATEMENT = f"""
WITH {sql.scored_articles_cte(f"{_IN_SCHEDULED_RUNS} AND corp IN (SELECT corp FROM companies WHERE active)", "[corp, time]")},
punctual AS (FROM used WHERE {_ON_TIME}),
{sql.features("punctual", "[corp, time]")}, {sql.predictions_cte("first_run", "punctual", "punctual_features")}
SELECT corp, time, count(earlier) AS on_time, count(*) - count(earlier) AS late,
       count(*) FILTER (earlier != prediction) AS flipped, {sql.COUNTERS_FROM_HITS}
FROM scored LEFT JOIN (SELECT article_id, prediction AS earlier FROM first_run) USING (article_id)
GROUP BY corp, time HAVING late > 0"""

SCORE_CELLS_JOB = f"""
WITH scores AS (
    SELECT *, year || month AS time FROM ({ESG_MONTHLY_COUNTS}) JOIN companies USING (corp) WHERE year = '2015')
FROM {sql.cells("scores")} WHERE family IN ('EG_frequency', 'EB_frequency')"""

SCORE_TABLE_MERGE = f"""
WITH {sql.CURRENT_SCORES_CTE},
kept AS (SELECT corp, year, month, struct_pack({sql.COUNTERS}) AS earlier FROM current_scores),
run AS (
    SELECT corp, year::INT AS year, month::INT AS month, struct_pack({sql.COUNTERS}) AS later
    FROM ({MONTHLY_SCORES_JOB}))
SELECT corp, year, month, unnest(coalesce(later, earlier)),
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'kept'
            WHEN earlier = later THEN 'unchanged' ELSE 'updated' END AS action
FROM kept FULL JOIN run USING (corp, year, month)"""
