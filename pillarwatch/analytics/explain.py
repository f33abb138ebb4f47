"""Break down score counters by term, article and publisher, and measure sensitivity to scoring choices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.functions.text import fingerprint
from pillarwatch.operators.cleaning import (
    complete,
    dated,
    filter_by_months,
    tokenized,
    with_summary,
)
from pillarwatch.operators.dedup import first_per_key
from pillarwatch.operators.features import corpus_idf, with_buckets, with_idf
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.lexicon import Lexicon, unpivot_pillar_hits
from pillarwatch.operators.ranking import top_per_group
from pillarwatch.operators.scores import (
    SCORE_KEY,
    counter_sums,
    score_articles,
    sum_columns,
    with_year_and_month,
)
from pillarwatch.operators.sentiment import (
    NEGATIVE,
    PER_COMPANY,
    PER_COMPANY_MONTH,
    POSITIVE,
    SentimentModel,
    classify,
)
from pillarwatch.schemas import COUNTERS, HIT_COLUMN_BY_PILLAR
from pillarwatch.sources.scratch import materialize


def get_top_terms(
    articles: DataFrame, model: SentimentModel, lexicon: Lexicon, count: int = 5
) -> DataFrame:
    """Return the top terms by hits per company, year, pillar and polarity, with their share of the group's hits."""
    article_terms = lexicon.with_terms(
        tokenized(with_summary(articles), "corp", "time")
    )
    classified = dated(classify(article_terms, model, PER_COMPANY))
    polarity = (
        F.when(F.col("prediction") == POSITIVE, "good")
        .otherwise("bad")
        .alias("polarity")
    )
    occurrences = classified.select("corp", "year", polarity, "terms").withColumn(
        "term", F.explode("terms")
    )
    counts = occurrences.groupBy("corp", "year", "polarity", "term").agg(
        F.count("*").alias("hits")
    )
    # Each window partition has at most one row per term, regardless of the company's article count.
    group_keys = ["corp", "year", "pillar", "polarity"]
    share = F.col("hits") / F.sum("hits").over(Window.partitionBy(*group_keys))
    term_shares = lexicon.with_pillars(counts).withColumn("share", share)
    top_terms = top_per_group(
        term_shares, group_keys, [F.desc("hits"), "term"], count, "term_rank"
    )
    return top_terms.select(*group_keys, "term_rank", "term", "hits", "share")


def get_top_negative_articles(
    articles: DataFrame, model: SentimentModel, lexicon: Lexicon, count: int = 3
) -> DataFrame:
    """Return the top negative articles by hits per company, year and pillar, deduplicated by summary."""
    fingerprinted = articles.withColumn("text", fingerprint("summary"))
    display_columns = ["article_id", "news", "title"]
    scored = score_articles(
        fingerprinted,
        model,
        lexicon,
        PER_COMPANY,
        ["corp", "time", "text", *display_columns],
    )
    negatives = dated(scored).where(
        (F.greatest(*HIT_COLUMN_BY_PILLAR.values()) > 0)
        & (F.col("prediction") == NEGATIVE)
    )
    dedup_keys = ["corp", "year", "text"]
    deduplicated = first_per_key(
        negatives.select(*dedup_keys, *display_columns, *HIT_COLUMN_BY_PILLAR.values()),
        dedup_keys,
        ["article_id"],
    )
    group_keys = ["corp", "year", "pillar"]
    order_by = [F.desc("hits"), "article_id"]
    top_articles = top_per_group(
        unpivot_pillar_hits(deduplicated), group_keys, order_by, count, "article_rank"
    )
    return top_articles.select(*group_keys, "article_rank", *display_columns, "hits")


def compute_publisher_sentiment(
    articles: DataFrame, model: SentimentModel, lexicon: Lexicon
) -> DataFrame:
    """Compute each publisher's article and company counts, positive share and six counter totals."""
    scored = score_articles(
        articles.fillna({"news": ""}), model, lexicon, PER_COMPANY, ["corp", "news"]
    )
    by_company = scored.groupBy("news", "corp").agg(
        F.count("*").alias("articles"),
        F.sum("prediction").alias("positive"),
        *counter_sums(),
    )
    return by_company.groupBy("news").agg(
        F.sum("articles").alias("articles"),
        F.count("*").alias("companies"),
        (F.sum("positive") / F.sum("articles")).alias("positive_share"),
        *sum_columns(*COUNTERS),
    )


def compute_share_standard_errors(
    articles: DataFrame, model: SentimentModel, lexicon: Lexicon
) -> DataFrame:
    """Compute ``good_share`` and its ``standard_error`` per company, year and pillar.

    All hits in an article share its prediction, so the independent sampling units are articles, not
    hits. The standard error is that of a ratio estimator, computed from aggregate sums. It is null
    for groups with a single article.
    """
    pillar_hits = unpivot_pillar_hits(
        dated(score_articles(articles, model, lexicon, PER_COMPANY))
    )
    positive_hits = F.col("hits") * F.col("prediction")
    negative_hits = F.col("hits") * (1 - F.col("prediction"))
    count = F.count("*")
    share = F.sum(positive_hits) / F.sum("hits")
    squared_residuals = (1 - share) ** 2 * F.sum(
        positive_hits**2
    ) + share**2 * F.sum(negative_hits**2)
    std_error = F.sqrt(squared_residuals * F.try_divide(count, count - 1)) / F.sum(
        "hits"
    )
    return pillar_hits.groupBy("corp", "year", "pillar").agg(
        count.alias("articles"),
        *sum_columns("hits"),
        share.alias("good_share"),
        std_error.alias("standard_error"),
    )


def compare_idf_scopes(articles: DataFrame, model: SentimentModel) -> DataFrame:
    """Count each company's backfill predictions that would change with monthly or frozen training IDF.

    The three variants differ only in the corpus used to fit the IDF.
    """
    hashed = materialize(
        with_buckets(tokenized(complete(articles), *PER_COMPANY_MONTH), model.width)
    )
    monthly_idf = corpus_idf(hashed, PER_COMPANY_MONTH).withColumnRenamed(
        "idf", "month_idf"
    )
    predictions = join_lookup(
        with_idf(hashed, PER_COMPANY), monthly_idf, PER_COMPANY_MONTH
    ).select(
        "corp",
        model.prediction("idf").alias("company"),
        model.prediction("month_idf").alias("month"),
        model.prediction().alias("training"),
    )
    other_scopes = ("month", "training")
    return predictions.groupBy("corp").agg(
        F.count("*").alias("articles"),
        *(
            F.sum(scope).alias(f"positive_{scope}")
            for scope in ("company", *other_scopes)
        ),
        *(
            F.count_if(F.col(scope) != F.col("company")).alias(f"flips_{scope}")
            for scope in other_scopes
        ),
    )


def rescore_with_revised_lexicon(
    classified: DataFrame,
    old_lexicon: Lexicon,
    revised_lexicon: Lexicon,
    companies: DataFrame,
    months: MonthRange,
) -> DataFrame:
    """Return updated counters for the company-months that change under the revised lexicon.

    ``classified`` contains stored articles with ``summary`` and ``prediction``, neither of which depends
    on the lexicon. ``removed`` is the net decrease in hits, and is negative for a net increase.
    """
    article_tokens = tokenized(
        filter_by_months(classified, months), "corp", "time", "prediction"
    )
    old_hits = old_lexicon.with_hits(article_tokens).withColumnsRenamed(
        {name: f"old_{name}" for name in HIT_COLUMN_BY_PILLAR.values()}
    )
    counts = (
        revised_lexicon.with_hits(old_hits)
        .groupBy("corp", "time")
        .agg(*counter_sums(), *counter_sums("old_"))
    )
    diffs = [F.col(f"old_{name}") - F.col(name) for name in COUNTERS]
    changed = counts.where(F.greatest(*(diff != 0 for diff in diffs))).join(
        companies, "corp", "left_semi"
    )
    return with_year_and_month(changed).select(
        *SCORE_KEY, *COUNTERS, sum(diffs).alias("removed")
    )
