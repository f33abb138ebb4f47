"""Predefined queries that expose individual job steps, for inspecting how each one transforms the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions import periods, text
from pillarwatch.functions.markup import ITEM_FIELDS
from pillarwatch.jobs import scoring
from pillarwatch.operators import cleaning, features, pages, scores, sentiment
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.plans.collection import SEARCH_ENDPOINT
from pillarwatch.plans.standard import HISTORY, REPORT_YEAR, RUN_DATE
from pillarwatch.schemas import ARTICLE_FIELDS, COUNTERS
from pillarwatch.sources.scratch import materialize
from pillarwatch.sources.tables import Tables


def _read_noun_articles(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).scan("noun_articles").drop("arrived_at")


def _tokenized(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return cleaning.tokenized(
        cleaning.with_summary(Tables(spark, folder)["noun_articles"]), *keep
    )


def _train_model(spark: SparkSession, folder: str) -> sentiment.SentimentModel:
    return sentiment.train(Tables(spark, folder)["labelled_articles"])


def half_month_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two search windows for each company-month that has collected articles."""
    company_months = (
        cleaning.dated(Tables(spark, folder).scan("raw_articles"))
        .select("corp", "time")
        .distinct()
    )
    return company_months.select("corp", "time", F.inline(periods.half_months("time")))


def search_url(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the request URL for each stored page."""
    requests = (
        Tables(spark, folder)
        .scan("search_pages")
        .select("page_id", "corp", "ds", "de", "start")
    )
    return requests.distinct().select(
        "page_id", pages.request_url(SEARCH_ENDPOINT).alias("url")
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one article per result item, attributed to the company and month of the search."""
    items = pages.explode_items(
        pages.parse_pages(Tables(spark, folder)["search_pages"])
    )
    return items.select("page_id", "item_no", "corp", *ARTICLE_FIELDS).distinct()


def element_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded text of every publisher, title and summary element in the pages."""
    items = pages.extract_all_items(Tables(spark, folder)["search_pages"])
    return items.unpivot(
        ["page_id", "item_no"], list(ITEM_FIELDS), "element", "text"
    ).dropna()


def complete_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result items that have a publisher, title and summary."""
    return cleaning.complete(extract_articles(spark, folder))


def pagination_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages before each search's pagination cutoff, with their item counts."""
    parsed_pages = materialize(pages.parse_pages(Tables(spark, folder)["search_pages"]))
    filtered_pages = pages.filter_before_search_end(parsed_pages)
    return filtered_pages.select(
        "page_id", *pages.SEARCH_KEY, "start", F.size("items").alias("items")
    ).distinct()


def dedup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw articles by summary within each company and month."""
    raw_articles = Tables(spark, folder).scan("raw_articles").drop("arrived_at")
    return cleaning.deduplicate_articles(
        raw_articles, scope=["corp", "time"], order=["article_id"]
    )


def extract_nouns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract an array of dictionary nouns from each raw summary."""
    tables = Tables(spark, folder)
    nouns_df = NounDictionary(tables["noun_dictionary"]).with_nouns(
        tables["raw_articles"], "summary"
    )
    return nouns_df.select("article_id", "nouns")


def drop_null_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Drop articles with a null summary, as a backfill does."""
    return cleaning.with_summary(_read_noun_articles(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop articles with a missing required field, as monthly runs do."""
    return cleaning.complete(_read_noun_articles(spark, folder))


def month_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter articles to the month before the run date."""
    return cleaning.filter_by_months(
        _read_noun_articles(spark, folder), periods.MonthRange.before(RUN_DATE)
    )


def period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter articles to the historical period."""
    return cleaning.filter_by_months(_read_noun_articles(spark, folder), HISTORY)


def year_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter articles to those used when scoring only the report year."""
    return cleaning.of_year(_read_noun_articles(spark, folder), REPORT_YEAR)


def previous_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's ``time`` and the month covered by a run on its UTC arrival date."""
    covered_month = periods.previous_month_key(periods.utc_date("arrived_at")).alias(
        "covered_month"
    )
    return (
        Tables(spark, folder)
        .scan("noun_articles")
        .select("article_id", "time", covered_month)
    )


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join articles to active companies, adding the slug that their output is stored under."""
    active_companies = scores.select_companies(
        Tables(spark, folder)["companies"]
    ).select("corp", "slug")
    return join_lookup(
        _read_noun_articles(spark, folder).select("article_id", "corp"),
        active_companies,
        ["corp"],
    )


def cast_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed value of each manual label."""
    labelled_df = Tables(spark, folder).scan("labelled_articles")
    return labelled_df.select(
        "article_id", "label", text.label_value("label").alias("label_value")
    )


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the labels and summaries used for training."""
    labelled_df = Tables(spark, folder).scan("labelled_articles")
    return cleaning.select_training_rows(labelled_df).select(
        "article_id", "label", "summary"
    )


def tokenize_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Split each summary into an array of tokens."""
    return _tokenized(spark, folder, "article_id")


def joined_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Format each summary as it is stored in files, with exactly one space before every token."""
    tokenized_df = _tokenized(spark, folder, "article_id")
    return tokenized_df.select(
        "article_id", text.join_tokens("tokens").alias("summary")
    )


def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token occurrence."""
    return cleaning.token_rows(Tables(spark, folder)["noun_articles"], "article_id")


def lexicon_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexicon terms in each summary, preserving order and duplicates."""
    lexicon = Lexicon(Tables(spark, folder)["esg_terms"])
    return lexicon.with_terms(_tokenized(spark, folder, "article_id")).select(
        "article_id", "terms"
    )


def lexicon_join(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits per company and term, with one row for each pillar that the term belongs to."""
    lexicon = Lexicon(Tables(spark, folder)["esg_terms"])
    term_counts = lexicon.term_counts(_tokenized(spark, folder, "corp"), "corp")
    return lexicon.with_pillars(term_counts).select("corp", "pillar", "term", "hits")


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute term frequencies per article and hash bucket."""
    return features.term_frequencies(
        features.with_buckets(_tokenized(spark, folder, "article_id"))
    )


def idf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's IDF for every hash bucket that occurs in its articles."""
    return features.idf_rows(
        features.with_buckets(_tokenized(spark, folder, "corp")), ["corp"]
    )


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF features and labels of the training articles."""
    training_df = cleaning.select_training_rows(
        Tables(spark, folder)["labelled_articles"]
    )
    hashed_df = materialize(
        features.with_buckets(cleaning.tokenized(training_df, "article_id", "label"))
    )
    return features.tfidf_rows(hashed_df, sentiment.ALL_TOGETHER).select(
        "article_id", "label", "bucket", "weight"
    )


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and the model's prediction for each training article."""
    training_df = cleaning.select_training_rows(
        Tables(spark, folder)["labelled_articles"]
    )
    tokenized_df = cleaning.tokenized(training_df, "article_id", "label")
    predictions = sentiment.classify(
        tokenized_df, _train_model(spark, folder), sentiment.ALL_TOGETHER
    )
    return predictions.select("article_id", "label", "prediction")


def polarity_split(spark: SparkSession, folder: str) -> DataFrame:
    """Count positive and negative articles per company."""
    predictions = sentiment.classify(
        _tokenized(spark, folder, "corp"),
        _train_model(spark, folder),
        sentiment.PER_COMPANY,
    )
    return predictions.groupBy("corp").agg(
        F.count_if(F.col("prediction") == sentiment.POSITIVE).alias("positive"),
        F.count_if(F.col("prediction") == sentiment.NEGATIVE).alias("negative"),
    )


def pillar_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the historical period using only the environmental terms."""
    tables = Tables(spark, folder)
    terms = tables["esg_terms"].where(F.col("pillar") == "E")
    model = _train_model(spark, folder)
    scores_df = scoring.history_scores(
        tables["noun_articles"], terms, tables["companies"], HISTORY, model
    )
    return scores_df.select(
        "corp", "time", F.col("eg").alias("good"), F.col("eb").alias("bad")
    )


def month_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current scores with their ``yyyyMM`` month keys."""
    scores_df = scores.current_scores(Tables(spark, folder)["score_history"])
    return scores.with_time(scores_df).select("corp", "time", *COUNTERS)


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current scores in the score file format, with a four-digit year and a two-digit month."""
    return scores.with_year_and_month(month_keys(spark, folder)).select(
        *scores.SCORE_KEY, *COUNTERS
    )


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered companies' current scores for every historical month, filling gaps with zeros."""
    filled_df = scores.fill_months(
        month_keys(spark, folder), Tables(spark, folder)["companies"], HISTORY
    )
    return filled_df.select("corp", "slug", "time", *COUNTERS)


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current scores sorted by company, year and month."""
    return scores.current_scores(Tables(spark, folder)["score_history"]).orderBy(
        *scores.SCORE_KEY
    )
