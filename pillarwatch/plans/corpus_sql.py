"""DuckDB reference queries for the :mod:`pillarwatch.plans.corpus` queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

from pillarwatch.plans import shared_sql as sql

_LEXICON_ENTRIES = "(SELECT DISTINCT pillar, term FROM esg_terms)"
_TOKENS = sql.explode_tokens_subquery("noun_articles")


def _mentions_company(company_col: str) -> str:
    name, title, text = (
        f"translate({x}, '{ascii_uppercase}', '{ascii_lowercase}')"
        for x in (company_col, "title", "text")
    )
    return f"{company_col} != '' AND (contains({title}, {name}) OR contains({text}, {name}))"


def _propagation_step(step: int) -> str:
    score_exprs = ", ".join(
        f"0.85 * coalesce(sum(weight * {p}_score), 0) / sum(weight) AS {p}_score"
        for p in "esg"
    )
    return f"""
scores_{step} AS (
    SELECT edges.token, sum(weight)::BIGINT AS degree, {score_exprs}
    FROM edges LEFT JOIN (FROM seeds UNION ALL BY NAME FROM scores_{step - 1}) AS known ON known.token = neighbour
    GROUP BY ALL)"""


ARTICLE_ROW_COUNTS = f"""
SELECT corp, slug, count(article_id) AS articles, count(summary) AS with_summary,
       count(*) FILTER ({sql.REQUIRED_FIELDS_NOT_NULL}) AS complete,
       count(*) FILTER (len({sql.tokens("summary")}) = 0) AS tokenless,
       count(article_id) FILTER (time IS NULL OR NOT {sql.VALID_TIME}) AS bad_time
FROM noun_articles FULL JOIN companies USING (corp) GROUP BY ALL"""

ARRIVAL_DELAYS = f"""
WITH delays AS (
    SELECT time, greatest(
        make_timestamp(epoch_us(arrived_at))::DATE - last_day(make_date(time[1:4]::INT, time[5:6]::INT, 1)), 0
    )::INT AS days
    FROM noun_articles WHERE {sql.VALID_TIME})
SELECT DISTINCT time, days, count(*) OVER (PARTITION BY time, days) AS articles,
       cume_dist() OVER (PARTITION BY time ORDER BY days) AS share_seen
FROM delays"""

REPEAT_INFLATION = f"""
WITH reduced AS (
    SELECT article_id, corp, noun_text AS summary,
           row_number() OVER (PARTITION BY corp, time, raw.summary) = 1 AS first_in_month,
           row_number() OVER (PARTITION BY corp, raw.summary) = 1 AS first_ever
    FROM {sql.with_nouns("raw_articles", "article_id")} AS raw WHERE raw.summary IS NOT NULL)
SELECT corp, count(*) AS articles_all, count(*) FILTER (first_in_month) AS articles_monthly,
       count(*) FILTER (first_ever) AS articles_history, sum(hits)::BIGINT AS hits_all,
       (sum(hits) FILTER (first_in_month))::BIGINT AS hits_monthly,
       (sum(hits) FILTER (first_ever))::BIGINT AS hits_history
FROM (SELECT *, e_hits + s_hits + g_hits AS hits FROM {sql.with_hits("reduced")}) GROUP BY ALL"""

SEARCH_RELEVANCE = f"""
WITH reduced AS (
    SELECT article_id, corp, title, raw.summary AS text, noun_text AS summary
    FROM {sql.with_nouns("raw_articles", "article_id")} AS raw WHERE raw.summary IS NOT NULL),
judged AS (
    SELECT *, CASE WHEN {_mentions_company("corp")} THEN 'own'
                   WHEN EXISTS (FROM companies WHERE {_mentions_company("companies.corp")}) THEN 'other'
                   ELSE 'none' END AS relevance
    FROM {sql.with_hits("reduced")})
SELECT corp, relevance, count(*) AS articles,
       sum(e_hits)::BIGINT AS e_hits, sum(s_hits)::BIGINT AS s_hits, sum(g_hits)::BIGINT AS g_hits
FROM judged GROUP BY ALL"""

LEADING_TERMS = f"""
WITH {sql.scored_articles_cte()},
counts AS (
    SELECT corp, {sql.YEAR} AS year, pillar, if(prediction = 1, 'good', 'bad') AS polarity, term, count(*) AS hits
    FROM {sql.explode_tokens_subquery("classified")} JOIN {_LEXICON_ENTRIES} ON token = term WHERE {sql.VALID_TIME} GROUP BY ALL)
SELECT corp, year, pillar, polarity, row_number() OVER (counter ORDER BY hits DESC, term)::INT AS term_rank,
       term, hits, hits / sum(hits) OVER counter AS share
FROM counts WINDOW counter AS (PARTITION BY corp, year, pillar, polarity) QUALIFY term_rank <= 5"""

NEGATIVE_EVIDENCE_ARTICLES = f"""
WITH {sql.scored_articles_cte()},
originals AS (
    SELECT *, {sql.YEAR} AS year FROM scored WHERE prediction = 0 AND {sql.VALID_TIME}
    QUALIFY article_id = min(article_id) OVER (PARTITION BY corp, year, summary))
SELECT corp, year, pillar,
       row_number() OVER (PARTITION BY corp, year, pillar ORDER BY hits DESC, article_id)::INT AS article_rank,
       article_id, news, title, hits
FROM (SELECT *, unnest(['E', 'S', 'G']) AS pillar, unnest([e_hits, s_hits, g_hits]) AS hits FROM originals)
WHERE hits > 0 QUALIFY article_rank <= 3"""

PUBLISHER_TONE = f"""
WITH {sql.scored_articles_cte()}
SELECT coalesce(news, '') AS news, count(*) AS articles, count(DISTINCT corp) AS companies,
       avg(prediction) AS positive_share, {sql.COUNTERS_FROM_HITS}
FROM scored GROUP BY ALL"""

GOOD_SHARE_ERRORS = f"""
WITH {sql.scored_articles_cte()},
mentions AS (
    SELECT corp, {sql.YEAR} AS year, prediction, unnest(['E', 'S', 'G']) AS pillar,
           unnest([e_hits, s_hits, g_hits]) AS hits
    FROM scored WHERE {sql.VALID_TIME}),
shares AS (
    SELECT *, sum(hits * prediction) OVER same / sum(hits) OVER same AS share FROM mentions WHERE hits > 0
    WINDOW same AS (PARTITION BY corp, year, pillar))
SELECT corp, year, pillar, count(*) AS articles, sum(hits)::BIGINT AS hits, max(share) AS good_share,
       stddev_samp(hits * (prediction - share)) / avg(hits) / sqrt(count(*)) AS standard_error
FROM shares GROUP BY corp, year, pillar"""

IDF_SCOPE_FLIPS = f"""
WITH {sql.scored_articles_cte(sql.REQUIRED_FIELDS_NOT_NULL)}, monthly AS (FROM used), {sql.features("monthly", "[corp, time]")},
{sql.training_idf_features_cte("used")},
{sql.predictions_cte("by_month", "used", "monthly_features")}, {sql.predictions_cte("by_training", "used", "used_frozen")}
SELECT own.corp, count(*) AS articles, sum(own.prediction)::BIGINT AS positive_company,
       sum(by_month.prediction)::BIGINT AS positive_month, sum(by_training.prediction)::BIGINT AS positive_training,
       count(*) FILTER (by_month.prediction != own.prediction) AS flips_month,
       count(*) FILTER (by_training.prediction != own.prediction) AS flips_training
FROM classified AS own JOIN by_month USING (article_id) JOIN by_training USING (article_id) GROUP BY ALL"""

LEXICON_REVISION_RESCORE = f"""
WITH {sql.scored_articles_cte()},
entries AS (SELECT *, count(*) OVER (PARTITION BY term) > 1 AS struck FROM {_LEXICON_ENTRIES}),
hits AS (
    SELECT corp, time, prediction, struck, (pillar = 'E' AND NOT struck)::INT AS e_hits,
           (pillar = 'S' AND NOT struck)::INT AS s_hits, (pillar = 'G' AND NOT struck)::INT AS g_hits
    FROM {sql.explode_tokens_subquery("classified")} JOIN entries ON token = term)
SELECT corp, year, month, {sql.COUNTERS_FROM_HITS}, count(*) FILTER (struck) AS removed
FROM hits JOIN companies USING (corp) JOIN {sql.months("2015-01", "2021-10")} USING (time)
GROUP BY corp, year, month HAVING removed > 0"""

LEXICON_COVERAGE = f"""
SELECT pillar, term, (SELECT count(DISTINCT pillar) FROM esg_terms WHERE term = entry.term)::INT AS pillars,
       term IN (SELECT noun FROM noun_dictionary) AS in_dictionary,
       count(token) AS occurrences, count(DISTINCT article_id) AS articles, count(DISTINCT corp) AS companies
FROM {_LEXICON_ENTRIES} AS entry LEFT JOIN {_TOKENS} ON token = term GROUP BY pillar, term"""

LEXICON_CANDIDATES = f"""
WITH counted AS {sql.with_hits("noun_articles")},
holders AS (
    SELECT DISTINCT article_id, token, unnest(['E', 'S', 'G']) AS pillar, unnest([e_hits, s_hits, g_hits]) AS hits
    FROM {sql.explode_tokens_subquery("counted")} WHERE token NOT IN (SELECT term FROM esg_terms)),
candidates AS (
    SELECT pillar, token, count(*) AS articles, count(*) FILTER (hits >= 2) AS together,
           together / (articles + 20) AS affinity
    FROM holders GROUP BY pillar, token HAVING together > 0)
SELECT pillar, row_number() OVER (PARTITION BY pillar ORDER BY affinity DESC, token)::INT AS candidate_rank,
       token, articles, together, affinity
FROM candidates QUALIFY candidate_rank <= 50"""

LEXICON_PROPAGATION = f"""
WITH adjacent AS (
    SELECT unnest(words[:-2]) AS a, unnest(words[2:]) AS b
    FROM (SELECT {sql.tokens("summary")} AS words FROM noun_articles) WHERE len(words) > 1),
edges AS (
    SELECT a AS token, b AS neighbour, count(*) AS weight FROM (FROM adjacent UNION ALL SELECT b, a FROM adjacent)
    WHERE a != b AND a NOT IN (SELECT term FROM esg_terms) GROUP BY ALL),
seeds AS (
    SELECT term AS token, max(pillar = 'E')::DOUBLE AS e_score, max(pillar = 'S')::DOUBLE AS s_score,
           max(pillar = 'G')::DOUBLE AS g_score
    FROM esg_terms GROUP BY ALL),
scores_0 AS (FROM seeds WHERE false), {", ".join(_propagation_step(step) for step in range(1, 9))}
FROM scores_8"""

TERM_COOCCURRENCE = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS holders
    FROM (SELECT DISTINCT article_id, token FROM {_TOKENS} WHERE token IN (SELECT term FROM esg_terms)))
SELECT a.token AS term_a, b.token AS term_b, count(*) AS together,
       (SELECT count(summary) FROM noun_articles) * count(*) / (max(a.holders) * max(b.holders)) AS lift
FROM held AS a JOIN held AS b ON a.article_id = b.article_id AND a.token < b.token GROUP BY term_a, term_b"""

TERM_YEARLY_TREND = f"""
WITH uses AS (SELECT {sql.YEAR} AS year, token AS term FROM {_TOKENS} WHERE {sql.VALID_TIME}),
rates AS (
    SELECT term, year, coalesce(n, 0) AS occurrences, 1e6 * occurrences / total AS per_million
    FROM (FROM (SELECT DISTINCT term FROM esg_terms), (SELECT year, count(*) AS total FROM uses GROUP BY ALL))
    LEFT JOIN (SELECT term, year, count(*) AS n FROM uses GROUP BY ALL) USING (term, year))
SELECT term, year, occurrences, per_million, per_million / nullif(earlier, 0) AS growth
FROM rates LEFT JOIN (SELECT term, year + 1 AS year, per_million AS earlier FROM rates) USING (term, year)"""

DICTIONARY_MISSES = f"""
WITH words AS (
    SELECT token AS summary, token AS id, count(*) AS occurrences, count(DISTINCT article_id) AS articles
    FROM {sql.explode_tokens_subquery("raw_articles")} GROUP BY token)
SELECT summary AS word, occurrences, articles,
       EXISTS (FROM esg_terms WHERE term != '' AND contains(summary, term)) AS holds_term
FROM {sql.with_nouns("words", "id")} WHERE nouns = []"""

_STORY_COMPANIES_CTE = "holders AS (SELECT DISTINCT title, summary, corp FROM raw_articles WHERE title != '' AND summary != '')"

SHARED_STORY_PAIRS = f"""
WITH {_STORY_COMPANIES_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY corp) AS stories FROM holders)
SELECT a.corp AS corp_a, b.corp AS corp_b, count(*) AS shared,
       count(*) / (max(a.stories) + max(b.stories) - count(*)) AS overlap
FROM sized AS a JOIN sized AS b USING (title, summary) WHERE a.corp < b.corp GROUP BY corp_a, corp_b"""

COMPANY_SHARED_STORIES = f"""
WITH {_STORY_COMPANIES_CTE}, sized AS (SELECT corp, count(*) OVER (PARTITION BY title, summary) AS audience FROM holders)
SELECT corp, count(audience) AS stories, count(*) FILTER (audience > 1) AS shared,
       shared / nullif(stories, 0) AS shared_share
FROM (SELECT DISTINCT corp FROM raw_articles) LEFT JOIN sized USING (corp) GROUP BY corp"""

COMPANY_STORY_GROUPS = f"""
WITH RECURSIVE {_STORY_COMPANIES_CTE},
links AS (SELECT DISTINCT a.corp AS near, b.corp AS far FROM holders AS a JOIN holders AS b USING (title, summary)),
reached AS (
    SELECT corp, corp AS member FROM raw_articles
    UNION SELECT corp, far FROM reached JOIN links ON member = near)
SELECT corp, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY ALL"""
