"""Streaming jobs that compute counters and alerts from noun articles and mirror scores to cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pillarwatch.jobs.cells import mirror_scores
from pillarwatch.operators.cleaning import complete, dated, tokenized, with_summary
from pillarwatch.operators.features import with_buckets, with_idf
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.scores import (
    counter_sums,
    monthly_counters,
    select_companies,
)
from pillarwatch.operators.sentiment import (
    PER_COMPANY_MONTH,
    POSITIVE,
    SentimentModel,
    classify_frozen,
)
from pillarwatch.schemas import (
    NEGATIVE_COUNTER_BY_PILLAR,
    COUNTER_COLUMNS_DDL,
    HIT_COLUMN_BY_PILLAR,
    PILLARS,
)
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.stored import KeyedTable, StoredTable
from pillarwatch.streaming.arrivals import start_aggregate_stream, start_stream
from pillarwatch.streaming.increments import get_month_log, build_company_month_filter

_ALERT_KEY = ["corp", "time", "pillar"]
_TOKEN_SALT_BUCKETS = 64


def monthly_scores(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`start_monthly_scores`."""
    schema = f"corp string, time string, articles bigint, {COUNTER_COLUMNS_DDL}"
    return KeyedTable(spark, f"{output}/scores", schema, PER_COMPANY_MONTH)


def start_monthly_scores(
    articles: DataFrame,
    terms: DataFrame,
    models: ModelStore,
    model_name: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counters per company-month that match a monthly batch run over the data received so far.

    A late article changes its month's IDF and can flip earlier predictions, so counts are not
    additive. Hashed features and lexicon hits are computed once, on arrival; each batch then
    rescores the affected company-months from those stored features.
    """
    spark = articles.sparkSession
    model = models.load(model_name)
    lexicon = Lexicon(terms)
    hit_columns_ddl = ", ".join(
        f"{name} bigint" for name in HIT_COLUMN_BY_PILLAR.values()
    )
    schema = f"corp string, time string, {hit_columns_ddl}, buckets array<int>"
    features_table = get_month_log(spark, f"{output}/features", schema)

    def upsert_scores(batch_df: DataFrame, commit_name: str) -> None:
        hits_df = lexicon.with_hits(tokenized(batch_df, *PER_COMPANY_MONTH))
        added_df = features_table.append(
            with_buckets(hits_df, model.width), commit_name
        )
        weighted_df = with_idf(
            features_table.read().transform(build_company_month_filter(added_df)),
            PER_COMPANY_MONTH,
        )
        scored_df = weighted_df.withColumn("prediction", model.prediction("idf"))
        monthly_scores(spark, output).upsert(monthly_counters(scored_df), commit_name)

    return start_stream(complete(dated(articles)), upsert_scores, output, interval)


def running_scores(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`start_running_scores`."""
    schema = f"corp string, year int, articles bigint, positive bigint, {COUNTER_COLUMNS_DDL}"
    return KeyedTable(spark, f"{output}/scores", schema, ["corp", "year"])


def start_running_scores(
    articles: DataFrame,
    terms: DataFrame,
    models: ModelStore,
    model_name: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running yearly counters. They never decrease, as the frozen training IDF keeps predictions fixed."""
    totals_df = _aggregate_with_training_idf(
        articles, terms, models.load(model_name), "year"
    )
    table = running_scores(articles.sparkSession, output)
    return start_aggregate_stream(totals_df, table.upsert, output, interval)


def get_alert_log(spark: SparkSession, output: str) -> StoredTable:
    """Return the log that :func:`start_negative_alerts` appends to."""
    schema = (
        "corp string, time string, pillar string, slug string, hits_at_alert bigint"
    )
    return StoredTable(spark, f"{output}/alerts", schema)


def start_negative_alerts(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    models: ModelStore,
    model_name: str,
    output: str,
    threshold: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Log one alert per active company, month and pillar when its negative hit count reaches ``threshold``."""
    totals_df = _aggregate_with_training_idf(
        articles, terms, models.load(model_name), "time"
    )
    active_companies_df = select_companies(companies).select("corp", "slug")
    alert_log = get_alert_log(articles.sparkSession, output)

    def append_alerts(updated_df: DataFrame, commit_name: str) -> None:
        negative_cols = [
            F.col(NEGATIVE_COUNTER_BY_PILLAR[pillar]).alias(pillar)
            for pillar in PILLARS
        ]
        pillar_hits_df = updated_df.unpivot(
            ["corp", "time"], negative_cols, "pillar", "hits_at_alert"
        )
        alerts_df = pillar_hits_df.where(F.col("hits_at_alert") >= threshold).join(
            active_companies_df, "corp"
        )
        alert_log.append(
            alerts_df.join(alert_log.read(), _ALERT_KEY, "left_anti"), commit_name
        )

    return start_aggregate_stream(totals_df, append_alerts, output, interval)


def _aggregate_with_training_idf(
    articles: DataFrame, terms: DataFrame, model: SentimentModel, period_col: str
) -> DataFrame:
    """Build a streaming aggregation of article and hit counts, with one state row per company and period."""
    scored_df = classify_frozen(
        tokenized(with_summary(dated(articles)), "corp", period_col), model
    )
    lexicon = Lexicon(terms)
    hits_df = (
        lexicon.with_hits(scored_df).withColumn("at", F.lit(0))
        if lexicon.fits_tasks
        else _join_token_hits(scored_df, lexicon)
    )
    is_first_row = F.col("at") == 0
    return hits_df.groupBy("corp", period_col).agg(
        F.count_if(is_first_row).alias("articles"),
        F.count_if(is_first_row & (F.col("prediction") == POSITIVE)).alias("positive"),
        *counter_sums(),
    )


def _join_token_hits(scored_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Join exploded tokens (position ``at``) to the lexicon. Skew can't be measured on a stream, so all are salted."""
    hashed_df = scored_df.withColumn("draw", F.xxhash64("tokens"))
    tokens_df = hashed_df.select(
        "*", F.posexplode_outer("tokens").alias("at", "term")
    ).drop("tokens")
    salted_df = tokens_df.withColumn(
        "salt",
        F.pmod(
            F.hash("draw", "at", F.spark_partition_id()), F.lit(_TOKEN_SALT_BUCKETS)
        ),
    )
    salted_lexicon_df = lexicon.memberships().withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_TOKEN_SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_lexicon_df, ["term", "salt"], "left").fillna(0)


def start_score_cells(
    history: DataFrame, companies: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update :func:`pillarwatch.jobs.cells.mirrored_cells` as score rows are appended."""
    return start_stream(
        history,
        lambda df, name: mirror_scores(df, companies, output, name),
        output,
        interval,
    )
