"""DuckDB SQL reference queries for :mod:`pillarwatch.plans.reports`."""

from pillarwatch.plans import shared_sql as sql
from pillarwatch.plans import streams_sql

_SHARES = ", ".join(f"{p}g / nullif({p}g + {p}b, 0) AS {p}_share" for p in "esg")
_YEARLY_SHARES_CTE = f"""{sql.CURRENT_SCORES_CTE},
shares AS (
    SELECT year, pillar, corp, sum(good)::BIGINT AS good, sum(bad)::BIGINT AS bad,
           sum(good) / sum(good + bad) AS good_share
    FROM pillar_scores GROUP BY ALL HAVING sum(good + bad) > 0),
grades AS (
    SELECT corp, year, min(grade) AS grade FROM agency_grades
    WHERE grade IN ('excellent', 'not_excellent') GROUP BY ALL)"""

SCORE_REPORT_JOB = f"""
SELECT row_id, corp,
       CASE WHEN month BETWEEN 1 AND 12 AND year BETWEEN 1000 AND 9999
            THEN make_date(year, month, 1) END AS month_start, {sql.COUNTERS}
FROM score_history"""

SCORE_HISTORY_COMPACT = f"""
WITH {sql.CURRENT_SCORES_CTE}
SELECT corp, year, month, row_number() OVER (PARTITION BY corp ORDER BY number)::INT AS month_no,
       {sql.COUNTERS}, copies, revised
FROM current_scores JOIN (
    SELECT corp, year, month, count(*) AS copies, count(DISTINCT [{sql.COUNTERS}]) > 1 AS revised
    FROM score_history GROUP BY ALL
) USING (corp, year, month)"""

SCORE_HISTORY_GAPS = f"""
WITH wanted AS (
    SELECT corp, year::INT AS year, month::INT AS month FROM companies, {sql.months("2015-01", "2022-12")}
    WHERE active),
missing AS (
    SELECT corp, make_date(year, month, 1) AS day,
           year * 12 + month - row_number() OVER (PARTITION BY corp ORDER BY year, month) AS run
    FROM wanted ANTI JOIN score_history USING (corp, year, month))
SELECT corp, min(day) AS first_month, max(day) AS last_month, count(*)::INT AS months
FROM missing GROUP BY corp, run"""

COUNTER_SERIES = f"""
WITH {sql.CURRENT_SCORES_CTE}, calendar AS (SELECT time FROM {sql.months("2015-01", "2021-10")})
SELECT corp, metric, list(coalesce(value, 0) ORDER BY time) AS series FROM (
    SELECT corp, time, unnest(['eg', 'eb', 'sg', 'sb', 'gg', 'gb']) AS metric, unnest([{sql.COUNTERS}]) AS value
    FROM (FROM (SELECT DISTINCT corp FROM current_scores JOIN calendar USING (time)), calendar)
    LEFT JOIN current_scores USING (corp, time))
GROUP BY ALL"""

YEARLY_TREND = f"""
WITH {sql.CURRENT_SCORES_CTE}
SELECT corp, year, count(*)::INT AS months, {sql.COUNTER_SUMS} FROM current_scores GROUP BY ALL"""

COMPANY_RANKING = f"""
WITH {_YEARLY_SHARES_CTE},
ranks AS (
    SELECT *, rank() OVER (PARTITION BY year, pillar ORDER BY good_share DESC) AS share_rank,
           count(*) OVER (PARTITION BY year, pillar) AS ranked
    FROM shares)
FROM ranks LEFT JOIN (
    SELECT year + 1 AS year, pillar, corp, share_rank AS previous_rank FROM ranks
) USING (year, pillar, corp)"""

ROLLING_GOOD_SHARE = f"""
WITH {sql.CURRENT_SCORES_CTE}
SELECT corp, year, month, months, {_SHARES} FROM (
    SELECT own.corp, own.year, own.month, count(*)::INT AS months, {sql.COUNTER_SUMS}
    FROM (SELECT corp, year, month, number FROM current_scores) AS own
    JOIN current_scores AS past ON own.corp = past.corp AND own.number - past.number BETWEEN 0 AND 11
    GROUP BY ALL)"""

NEGATIVE_SPIKES = f"""
WITH {sql.CURRENT_SCORES_CTE}
SELECT own.corp, own.year, own.month, own.pillar, own.bad, count(*)::INT AS baseline_months,
       avg(past.bad) AS baseline_mean
FROM pillar_scores AS own JOIN pillar_scores AS past
  ON own.corp = past.corp AND own.pillar = past.pillar AND own.number - past.number BETWEEN 1 AND 12
GROUP BY own.corp, own.year, own.month, own.pillar, own.bad
HAVING count(*) >= 6 AND own.bad >= 10 AND own.bad * count(*) > 3 * sum(past.bad)"""

CONTROVERSY_EPISODES = f"""
WITH {sql.CURRENT_SCORES_CTE}
SELECT corp, pillar, min(time) AS first_time, max(time) AS last_time, count(*)::INT AS months,
       sum(good)::BIGINT AS good, sum(bad)::BIGINT AS bad
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY corp, pillar ORDER BY number) AS run
    FROM pillar_scores WHERE bad > good)
GROUP BY corp, pillar, run HAVING count(*) >= 3"""

MARKET_INDEX = f"""
WITH {sql.CURRENT_SCORES_CTE}
SELECT year, month, pillar, count(own_share) AS companies, sum(good)::BIGINT AS good, sum(bad)::BIGINT AS bad,
       sum(good) / nullif(sum(good + bad), 0) AS pooled_share,
       avg(own_share) AS mean_share, median(own_share) AS median_share
FROM (SELECT *, good / nullif(good + bad, 0) AS own_share FROM pillar_scores) GROUP BY ALL"""

GRADE_COMPARISON = f"""
WITH {_YEARLY_SHARES_CTE}
SELECT *, {_SHARES} FROM (
    SELECT grade, count(DISTINCT corp) AS companies, {sql.COUNTER_SUMS}
    FROM current_scores JOIN grades USING (corp, year) WHERE year = 2021 GROUP BY ALL)"""

GRADE_SEPARATION = f"""
WITH {_YEARLY_SHARES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY year, pillar ORDER BY good_share)
              + (count(*) OVER (PARTITION BY year, pillar, good_share) - 1) / 2 AS middle_rank
    FROM shares JOIN grades USING (corp, year))
SELECT year, pillar, count(*) FILTER (grade = 'excellent') AS excellent,
       count(*) FILTER (grade = 'not_excellent') AS not_excellent,
       (sum(middle_rank) FILTER (grade = 'excellent') - excellent * (excellent + 1) / 2)
       / nullif(excellent * not_excellent, 0) AS auc
FROM ranked GROUP BY year, pillar"""

RATINGS_LOAD_JOB = """
SELECT user_id AS row_key, 'rating' AS family, item_id AS qualifier, rating AS value, write_id
FROM rating_writes WHERE user_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY write_id = max(write_id) OVER (PARTITION BY user_id, item_id)"""

CELLS_LOOKUP = f"""
SELECT row_key, family, count(*) AS cells, list(qualifier ORDER BY qualifier) AS qualifiers,
       list(value ORDER BY qualifier) AS cell_values
FROM ({RATINGS_LOAD_JOB}) WHERE row_key IN ('1', '33', 'no such key') GROUP BY ALL"""

FETCH_CELLS = f"""
SELECT 'scores' AS cell_table, row_key, family, qualifier, arg_max(value, row_id)::TEXT AS value, max(row_id) AS version
FROM ({streams_sql.STREAM_SCORE_CELLS})
WHERE row_key IN (SELECT slug || unnest(['EG', 'EB', 'SG', 'SB', 'GG', 'GB']) || '202111' FROM companies WHERE active)
GROUP BY row_key, family, qualifier
UNION ALL SELECT 'ratings', * FROM ({RATINGS_LOAD_JOB}) WHERE row_key IN ('1', '33', 'no such key')"""
