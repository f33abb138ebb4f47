"""Data quality audits for input articles and labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarwatch.functions.periods import is_month_key, utc_date
from pillarwatch.functions.text import fingerprint, has_token, label_value
from pillarwatch.operators.cleaning import dated, is_complete, with_summary
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.schemas import HIT_COLUMN_BY_PILLAR


def count_articles_by_company(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """Count each company's articles, in total and by the validity checks that the jobs apply.

    Unregistered companies have a null ``slug``; registered companies without articles have zero counts.
    """
    counts = articles.groupBy("corp").agg(
        F.count("*").alias("articles"),
        F.count("summary").alias("with_summary"),
        F.count_if(is_complete()).alias("complete"),
        F.count_if(~has_token("summary")).alias("tokenless"),
        (F.count("*") - F.count_if(is_month_key("time"))).alias("bad_time"),
    )
    return companies.select("corp", "slug").join(counts, "corp", "full").fillna(0)


def compute_arrival_delays(articles: DataFrame) -> DataFrame:
    """Compute each month's article count and cumulative share by arrival delay.

    ``days`` is the number of UTC days after month end, so 1 is the first day of the next month.
    Earlier arrivals have a delay of 0.
    """
    month_end = F.last_day(
        F.make_date("year", F.substring("time", 5, 2).try_cast("int"), F.lit(1))
    )
    delay_days = F.greatest(
        F.datediff(utc_date("arrived_at"), month_end), F.lit(0)
    ).alias("days")
    month_window = Window.partitionBy("time")
    cum_share = F.sum("articles").over(month_window.orderBy("days")) / F.sum(
        "articles"
    ).over(month_window)
    return (
        dated(articles)
        .groupBy("time", delay_days)
        .agg(F.count("*").alias("articles"))
        .withColumn("share_seen", cum_share)
    )


def audit_labels(labelled: DataFrame) -> DataFrame:
    """Return each row's ``label_value`` and ``status``: the first failed validation check, or ``ok``.

    A ``conflict`` means the same summary has both positive and negative labels.
    """
    labels = labelled.select(
        "article_id",
        label_value("label").alias("label_value"),
        F.when(F.col("summary").isNotNull(), fingerprint("summary")).alias("text"),
        is_complete().alias("complete"),
    )
    conflicts = labels.groupBy("text").agg(
        (F.min("label_value") < F.max("label_value")).alias("conflict")
    )
    status = (
        F.when(F.col("label_value").isNull(), "bad_label")
        .when(F.col("text").isNull(), "no_summary")
        .when(F.col("conflict"), "conflict")
        .when(~F.col("complete"), "incomplete")
        .otherwise("ok")
    )
    flagged_labels = join_lookup(labels, conflicts.where("conflict"), ["text"], "left")
    return flagged_labels.select("article_id", "label_value", status.alias("status"))


def preview_labels(labelled: DataFrame, count: int) -> DataFrame:
    """Return the labels of the first ``count`` rows with a summary, numbered from 1 by ``article_id``."""
    labels = with_summary(labelled).select(
        "article_id", label_value("label").alias("label_value")
    )
    row_no = F.row_number().over(Window.orderBy("article_id")).alias("row_no")
    return (
        labels.orderBy("article_id")
        .limit(count)
        .select("article_id", row_no, "label_value")
    )


def measure_duplicate_inflation(
    articles: DataFrame, dictionary: NounDictionary, lexicon: Lexicon
) -> DataFrame:
    """Count each company's raw articles and hits before and after deduplicating by summary.

    The scopes are ``all`` (no deduplication), ``monthly`` (within a month) and ``history`` (across months).
    """
    summaries = with_summary(articles).select("corp", "time", "summary")
    article_hits = lexicon.with_hits(
        dictionary.with_nouns(summaries, "summary").withColumnRenamed("nouns", "tokens")
    )
    hits = sum(map(F.col, HIT_COLUMN_BY_PILLAR.values())).alias("hits")
    summary_counts = (
        article_hits.select("corp", "time", fingerprint("summary").alias("text"), hits)
        .groupBy("corp", "text", "hits", "time")
        .count()
        .groupBy("corp", "text", "hits")
        .agg(
            F.sum("count").alias("all"),
            F.count("*").alias("monthly"),
            F.lit(1).alias("history"),
        )
    )
    scopes = ("all", "monthly", "history")
    return summary_counts.groupBy("corp").agg(
        *(F.sum(scope).alias(f"articles_{scope}") for scope in scopes),
        *(
            F.sum(F.col(scope) * F.col("hits")).alias(f"hits_{scope}")
            for scope in scopes
        ),
    )
