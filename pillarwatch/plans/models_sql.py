"""DuckDB SQL reference queries for :mod:`pillarwatch.plans.models`."""

from pillarwatch.plans import shared_sql as sql


def _holdout_evaluation(
    train_filter: str, test_filter: str, num_buckets: int = 100, smoothing: float = 1
) -> str:
    """Build a one-row metrics subquery for a model trained and tested on two subsets of ``training``."""
    return f"""(
WITH learnt AS (FROM training WHERE {train_filter}), tested AS (FROM training WHERE {test_filter}),
{sql.features("learnt", "0", num_buckets)}, {sql.features("tested", "0", num_buckets)},
{sql.fit_model_cte("model", "learnt", "learnt_features", num_buckets, smoothing)},
{sql.predictions_cte("outcomes", "tested", "tested_features")}
SELECT (SELECT count(*) FROM learnt) AS trained, (SELECT count(DISTINCT label) FROM learnt) AS labels,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) AS tested, tp + tn AS correct, correct / nullif(count(*), 0) AS accuracy
FROM outcomes)"""


def _cross_validation(num_buckets: int = 100, smoothing: float = 1) -> str:
    fold = sql.bucket("summary", 5)
    return " UNION ALL ".join(
        f"SELECT {n} AS fold, {num_buckets} AS width, {smoothing}::DOUBLE AS smoothing, * "
        f"FROM {_holdout_evaluation(f'{fold} != {n}', f'{fold} = {n}', num_buckets, smoothing)}"
        for n in range(5)
    )


def _self_training_step(step: int) -> str:
    margin = "score_positive - score_negative"
    return f"""
{sql.predictions_cte(f"judged_{step}", "pool", "pool_frozen", f"model_{step - 1}")},
adopted_{step} AS (SELECT article_id, ({margin} > 0)::INT AS label FROM judged_{step} WHERE abs({margin}) > 2),
labels_{step} AS (SELECT article_id::TEXT AS article_id, label FROM training UNION ALL FROM adopted_{step}),
{sql.fit_model_cte(f"model_{step}", f"labels_{step}", "all_weights")}"""


SENTIMENT_MODEL_TRAIN = f"""
WITH {sql.MODEL_CTE}
SELECT label, bucket, idf, log_prior, log_likelihood FROM model JOIN training_idf USING (bucket)"""

EVALUATE_MODEL_JOB = f"""
WITH {sql.TRAINING_CTE}
SELECT tested AS labelled, tested AS predicted, correct, accuracy FROM {_holdout_evaluation("true", sql.REQUIRED_FIELDS_NOT_NULL)}"""

LABEL_AUDIT = f"""
SELECT article_id, label_value,
       CASE WHEN label_value IS NULL THEN 'bad_label'
            WHEN summary IS NULL THEN 'no_summary'
            WHEN count(DISTINCT label_value) OVER (PARTITION BY summary) = 2 THEN 'conflict'
            WHEN NOT ({sql.REQUIRED_FIELDS_NOT_NULL}) THEN 'incomplete' ELSE 'ok' END AS status
FROM (SELECT *, {sql.LABEL_VALUE} AS label_value FROM labelled_articles)"""

LABEL_PREVIEW = f"""
SELECT article_id, row_number() OVER (ORDER BY article_id)::INT AS row_no, {sql.LABEL_VALUE} AS label_value
FROM labelled_articles WHERE summary IS NOT NULL QUALIFY row_no <= 1002"""

MODEL_CROSS_VALIDATION = f"WITH {sql.TRAINING_CTE} SELECT fold, trained, tp, fp, tn, fn, accuracy FROM ({_cross_validation()})"

_GRID_RESULTS = " UNION ALL ".join(
    _cross_validation(num_buckets, smoothing)
    for num_buckets in (100, 1000, 10000)
    for smoothing in (0.1, 1, 10)
)
MODEL_GRID_SEARCH = f"""
WITH {sql.TRAINING_CTE}
SELECT *, correct / tested AS accuracy, row_number() OVER (ORDER BY correct DESC, width, smoothing) = 1 AS best
FROM (
    SELECT width, smoothing, sum(tested)::BIGINT AS tested, sum(correct)::BIGINT AS correct
    FROM ({_GRID_RESULTS}) GROUP BY ALL)"""

# Returns the backtest row, if any, for the year bound to $1.
BACKTEST_OF_YEAR = f"""
WITH {sql.TRAINING_CTE}
SELECT $1 AS year, trained, tested, correct, accuracy
FROM {_holdout_evaluation(f"{sql.VALID_TIME} AND {sql.YEAR} < $1", f"{sql.VALID_TIME} AND {sql.YEAR} = $1")}
WHERE labels = 2 AND tested > 0"""

BUCKET_EXPLANATIONS = f"""
WITH {sql.MODEL_CTE},
counts AS (SELECT token, {sql.bucket("token")} AS bucket, count(*) AS n FROM {sql.explode_tokens_subquery("training")} GROUP BY ALL),
ratios AS (SELECT bucket, exp(sum(if(label = 1, 1, -1) * log_likelihood)) AS likelihood_ratio FROM model GROUP BY ALL)
SELECT bucket, count(token) AS tokens, coalesce(sum(n), 0)::BIGINT AS occurrences,
       first(token ORDER BY n DESC, token) AS top_token, max(n) / sum(n) AS top_share, likelihood_ratio
FROM ratios LEFT JOIN counts USING (bucket) GROUP BY bucket, likelihood_ratio"""

TERM_SENTIMENT_WEIGHTS = f"""
WITH {sql.TRAINING_CTE}
SELECT *, ((positive + 1) / (sum(positive) OVER () + count(*) OVER ()))
          / ((negative + 1) / (sum(negative) OVER () + count(*) OVER ())) AS likelihood_ratio,
       token IN (SELECT term FROM esg_terms) AS is_term
FROM (
    SELECT token, count(*) FILTER (label = 1) AS positive, count(*) FILTER (label = 0) AS negative
    FROM {sql.explode_tokens_subquery("training")} GROUP BY ALL)"""

VOCABULARY_DRIFT = f"""
WITH {sql.TRAINING_CTE}
SELECT {sql.YEAR} AS year, count(DISTINCT token) AS tokens, count(DISTINCT token) FILTER (unseen) AS unseen_tokens,
       count(*) AS occurrences, avg(unseen::INT) AS unseen_share
FROM (
    SELECT *, token NOT IN (SELECT token FROM {sql.explode_tokens_subquery("training")}) AS unseen
    FROM {sql.explode_tokens_subquery("noun_articles")} WHERE {sql.VALID_TIME})
GROUP BY ALL"""

SELF_TRAINED_MODEL = f"""
WITH {sql.MODEL_CTE}, model_0 AS (FROM model),
pool AS (SELECT 'unlabelled ' || article_id AS article_id, summary FROM noun_articles WHERE summary IS NOT NULL),
{sql.training_idf_features_cte("pool")},
all_weights AS (
    SELECT article_id::TEXT AS article_id, bucket, weight FROM training_features UNION ALL FROM pool_frozen),
{", ".join(_self_training_step(step) for step in (1, 2, 3))}
SELECT label, bucket, (SELECT count(*) FROM adopted_3 WHERE label = model_3.label) AS adopted,
       log_prior, log_likelihood
FROM model_3"""
