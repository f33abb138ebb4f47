"""DuckDB SQL fragments shared by the reference queries.

The SQL favours readability over performance and shares no code with the Spark implementation, so each
validates the other. It expects the input tables to be registered as views with the same names.
"""

VALID_TIME = "regexp_full_match(time, '[0-9]{4}(0[1-9]|1[0-2])')"
YEAR = "try_cast(time[1:4] AS INT)"
REQUIRED_FIELDS_NOT_NULL = "time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary IS NOT NULL"
LABEL_VALUE = (
    r"CASE WHEN regexp_full_match(trim(label, ' '), '[01](\.[0-9]+)?') "
    "THEN trim(label, ' ')[1]::INT END"
)
COUNTERS = "eg, eb, sg, sb, gg, gb"
COUNTER_SUMS = ", ".join(
    f"sum({name})::BIGINT AS {name}" for name in COUNTERS.split(", ")
)
COUNTERS_FROM_HITS = ", ".join(
    f"coalesce(sum({pillar}_hits) FILTER (prediction = {label}), 0)::BIGINT AS {pillar}{suffix}"
    for pillar in "esg"
    for label, suffix in ((1, "g"), (0, "b"))
)


def tokens(text: str) -> str:
    """Build an expression that splits ``text`` on whitespace into a list of tokens."""
    whitespace = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
    return f"regexp_extract_all({text}, '[^{whitespace}]+')"


def bucket(text: str, num_buckets: int | str = 100) -> str:
    """Build an expression that assigns ``text`` to a hash bucket."""
    return f"(('0x' || md5({text})[1:8])::BIGINT % {num_buckets})::INT"


def explode_tokens_subquery(table: str) -> str:
    """Build a subquery with one row per token occurrence in the summaries of ``table``."""
    return f"(SELECT *, unnest({tokens('summary')}) AS token FROM {table})"


def months(start_month: str, end_month: str) -> str:
    """Build a subquery with ``time``, ``year`` and ``month`` for each month in an inclusive yyyy-MM range."""
    return f"""(
        SELECT strftime(day, '%Y%m') AS time, strftime(day, '%Y') AS year, strftime(day, '%m') AS month
        FROM generate_series(DATE '{start_month}-01', DATE '{end_month}-01', INTERVAL 1 MONTH) AS days(day))"""


def features(table: str, corpus: str, num_buckets: int | str = 100) -> str:
    """Build the ``<table>_features`` CTE with TF, IDF and weight per article and bucket."""
    return f"""
{table}_tf AS (
    SELECT article_id, {corpus} AS corpus, {bucket("token", num_buckets)} AS bucket, count(*) AS tf
    FROM {explode_tokens_subquery(table)} GROUP BY ALL),
{table}_features AS (
    SELECT *, ln((documents + 1) / (count(*) OVER (PARTITION BY corpus, bucket) + 1)) AS idf,
           tf * idf AS weight
    FROM {table}_tf
    JOIN (SELECT {corpus} AS corpus, count(*) AS documents FROM {table} GROUP BY ALL) USING (corpus))"""


def fit_model_cte(
    name: str, labels: str, weights: str, num_buckets: int = 100, smoothing: float = 1
) -> str:
    """Build the CTE ``name``, which fits a naive Bayes model on article labels and per-bucket weights."""
    return f"""
{name} AS (
    SELECT label::INT AS label, bucket::INT AS bucket,
           ln((coalesce(k, 0) + {smoothing}) / ((SELECT count(*) FROM {labels}) + 2 * {smoothing})) AS log_prior,
           ln((coalesce(w, 0) + {smoothing})
              / (sum(coalesce(w, 0)) OVER (PARTITION BY label) + {num_buckets} * {smoothing})) AS log_likelihood
    FROM (SELECT range // {num_buckets} AS label, range % {num_buckets} AS bucket FROM range(2 * {num_buckets}))
    LEFT JOIN (SELECT label, count(*) AS k FROM {labels} GROUP BY ALL) USING (label)
    LEFT JOIN (
        SELECT label, bucket, sum(weight) AS w FROM {labels} JOIN {weights} USING (article_id) GROUP BY ALL
    ) USING (label, bucket))"""


def predictions_cte(name: str, table: str, weights: str, model: str = "model") -> str:
    """Build the CTE ``name``, which adds both class scores and the prediction to ``table``."""

    def score_expr(label: int) -> str:
        prior = f"(SELECT max(log_prior) FROM {model} WHERE label = {label})"
        return f"{prior} + coalesce(evidence_{label}, 0)"

    return f"""
{name} AS (
    SELECT {table}.*, {score_expr(0)} AS score_negative, {score_expr(1)} AS score_positive,
           (round(({score_expr(1)}) - ({score_expr(0)}), 9) > 0)::INT AS prediction
    FROM {table} LEFT JOIN (
        SELECT article_id,
               sum(weight * log_likelihood) FILTER (label = 0) AS evidence_0,
               sum(weight * log_likelihood) FILTER (label = 1) AS evidence_1
        FROM {weights} JOIN {model} USING (bucket) GROUP BY ALL
    ) USING (article_id))"""


def training_idf_features_cte(table: str) -> str:
    """Build the ``<table>_frozen`` CTE of weights using the training IDF. Requires :data:`MODEL_CTE`."""
    return f"""
{table}_frozen AS (
    SELECT article_id, bucket, sum(idf) AS weight
    FROM (SELECT article_id, {bucket("token")} AS bucket FROM {explode_tokens_subquery(table)})
    JOIN training_idf USING (bucket) GROUP BY ALL)"""


def with_hits(table: str) -> str:
    """Build a subquery that adds per-pillar lexicon hit counts to ``table``."""
    hit_columns = ", ".join(
        f"coalesce({pillar}, 0) AS {pillar}_hits" for pillar in "esg"
    )
    count_columns = ", ".join(
        f"count(*) FILTER (pillar = '{p.upper()}') AS {p}" for p in "esg"
    )
    return f"""(
    SELECT {table}.*, {hit_columns} FROM {table} LEFT JOIN (
        SELECT article_id, {count_columns}
        FROM {explode_tokens_subquery(table)} JOIN (SELECT DISTINCT * FROM esg_terms) ON token = term GROUP BY ALL
    ) USING (article_id))"""


TRAINING_CTE = f"""
training AS (
    SELECT * REPLACE ({LABEL_VALUE} AS label) FROM labelled_articles
    WHERE summary IS NOT NULL AND {LABEL_VALUE} IS NOT NULL)"""

MODEL_CTE = f"""{TRAINING_CTE}, {features("training", "0")}, {fit_model_cte("model", "training", "training_features")},
training_idf AS (
    SELECT range::INT AS bucket, ln(((SELECT count(*) FROM training) + 1) / (count(tf) + 1)) AS idf
    FROM range(100) LEFT JOIN training_tf ON range = training_tf.bucket GROUP BY range)"""


def scored_articles_cte(condition: str = "true", corpus: str | None = "corp") -> str:
    """Build the ``scored`` CTE of noun articles with lexicon hits and predictions.

    Uses the training IDF when ``corpus`` is None.
    """
    weights_cte = (
        features("used", corpus) if corpus else training_idf_features_cte("used")
    )
    return f"""{MODEL_CTE},
used AS (SELECT * FROM noun_articles WHERE summary IS NOT NULL AND {condition}),
{weights_cte}, {predictions_cte("classified", "used", "used_features" if corpus else "used_frozen")},
scored AS {with_hits("classified")}"""


def with_nouns(table: str, key: str) -> str:
    """Build a subquery that adds the ``nouns`` list and its serialized form ``noun_text`` to ``table``."""
    return f"""(
    SELECT {table}.*, coalesce(found, []) AS nouns, ' ' || array_to_string(found, ' ') AS noun_text
    FROM {table} LEFT JOIN (
        SELECT {key}, list(noun ORDER BY place) AS found FROM (
            SELECT {key}, place, arg_max(noun, length(noun)) AS noun FROM (
                SELECT {key}, place, left(word, unnest(generate_series(1, length(word)))) AS noun
                FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
                      FROM (SELECT {key}, {tokens("summary")} AS words FROM {table})))
            WHERE noun IN (SELECT noun FROM noun_dictionary) GROUP BY ALL)
        GROUP BY ALL
    ) USING ({key}))"""


def url_encode(text: str) -> str:
    """Build an expression that URL-encodes ``text`` as a query parameter value."""
    return f"replace(replace(replace(url_encode({text}), '%20', '+'), '%2A', '*'), '~', '%7E')"


CURRENT_SCORES_CTE = f"""
current_scores AS (
    SELECT corp, year, month, {COUNTERS}, year::BIGINT * 12 + month - 1 AS number,
           year || lpad(month::TEXT, 2, '0') AS time
    FROM score_history WHERE month BETWEEN 1 AND 12
    QUALIFY row_id = max(row_id) OVER (PARTITION BY corp, year, month)),
pillar_scores AS (
    SELECT corp, year, month, number, time, unnest(['E', 'S', 'G']) AS pillar,
           unnest([eg, sg, gg]) AS good, unnest([eb, sb, gb]) AS bad
    FROM current_scores)"""


def cells(table: str, keep: str = "") -> str:
    """Build a subquery that unpivots each score row into six cells. Requires ``slug`` and ``time`` columns."""
    return f"""(
    SELECT corp, slug || metric || time AS row_key, metric || '_frequency' AS family,
           time AS qualifier, value {keep}
    FROM (SELECT *, unnest(['EG', 'EB', 'SG', 'SB', 'GG', 'GB']) AS metric,
                 unnest([{COUNTERS}]) AS value FROM {table}))"""
