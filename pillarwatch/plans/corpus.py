"""Predefined queries that audit and analyse the news corpus and the lexicon."""

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.analytics import (
    audits,
    explain,
    peers,
    publishers,
    relevance,
    sketches,
    stories,
    vocabulary,
)
from pillarwatch.jobs.scoring import classify_and_store
from pillarwatch.learning import embeddings, topics
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.sentiment import SentimentModel, train
from pillarwatch.plans.standard import HISTORY, MODEL_NAME, create_trained_model_store
from pillarwatch.sources.scratch import new_scratch_path
from pillarwatch.sources.tables import Tables


def _load_news_and_lexicon(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Lexicon]:
    tables = Tables(spark, folder)
    return tables["noun_articles"], Lexicon(tables["esg_terms"])


def _load_raw_news_and_word_lists(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, NounDictionary, Lexicon]:
    tables = Tables(spark, folder)
    return (
        tables["raw_articles"],
        NounDictionary(tables["noun_dictionary"]),
        Lexicon(tables["esg_terms"]),
    )


def _train_model(spark: SparkSession, folder: str) -> SentimentModel:
    return train(Tables(spark, folder)["labelled_articles"])


def article_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each company's input rows and the rows that the scoring jobs retain."""
    tables = Tables(spark, folder)
    return audits.count_articles_by_company(
        tables.scan("noun_articles"), tables["companies"]
    )


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of each month's articles received, by days after month end."""
    return audits.compute_arrival_delays(Tables(spark, folder).scan("noun_articles"))


def repeat_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate summaries inflate each company's term counts."""
    return audits.measure_duplicate_inflation(
        *_load_raw_news_and_word_lists(spark, folder)
    )


def search_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each company's term counts by whether the article names it, only other companies, or none."""
    return relevance.measure_search_relevance(
        *_load_raw_news_and_word_lists(spark, folder),
        Tables(spark, folder)["companies"]
    )


def leading_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five terms per company, year, pillar and polarity."""
    articles_df, lexicon = _load_news_and_lexicon(spark, folder)
    return explain.get_top_terms(articles_df, _train_model(spark, folder), lexicon)


def negative_evidence_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three negative articles with the most term hits per company, year and pillar."""
    articles_df, lexicon = _load_news_and_lexicon(spark, folder)
    return explain.get_top_negative_articles(
        articles_df, _train_model(spark, folder), lexicon
    )


def publisher_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each publisher's sentiment and its contribution to the score counters."""
    articles_df, lexicon = _load_news_and_lexicon(spark, folder)
    return explain.compute_publisher_sentiment(
        articles_df, _train_model(spark, folder), lexicon
    )


def publisher_adjusted_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's share of positive news, adjusted for publisher bias."""
    return publishers.compute_adjusted_sentiment(
        Tables(spark, folder)["noun_articles"], _train_model(spark, folder)
    )


def good_share_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard error of the positive share per company, year and pillar."""
    articles_df, lexicon = _load_news_and_lexicon(spark, folder)
    return explain.compute_share_standard_errors(
        articles_df, _train_model(spark, folder), lexicon
    )


def idf_scope_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Count the predictions that differ between backfill, monthly and frozen-IDF scoring."""
    return explain.compare_idf_scopes(
        Tables(spark, folder)["noun_articles"], _train_model(spark, folder)
    )


def lexicon_revision_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the historical months affected by removing terms shared between pillars."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "classified")
    classified_df = classify_and_store(
        tables["noun_articles"],
        create_trained_model_store(tables),
        MODEL_NAME,
        output_path,
    )
    lexicon = Lexicon(tables["esg_terms"])
    return explain.rescore_with_revised_lexicon(
        classified_df,
        lexicon,
        lexicon.without_shared_terms(),
        tables["companies"],
        HISTORY,
    )


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each term's usage and whether it is unused, shared or missing from the dictionary."""
    dictionary = NounDictionary(Tables(spark, folder)["noun_dictionary"])
    return vocabulary.compute_lexicon_coverage(
        *_load_news_and_lexicon(spark, folder), dictionary
    )


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 candidate terms per pillar."""
    return vocabulary.find_candidate_terms(*_load_news_and_lexicon(spark, folder))


def lexicon_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate pillar scores from lexicon terms to other tokens over the token adjacency graph."""
    return vocabulary.propagate_pillars(*_load_news_and_lexicon(spark, folder))


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often pairs of terms co-occur in an article."""
    return vocabulary.compute_term_cooccurrence(*_load_news_and_lexicon(spark, folder))


def term_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's yearly frequency and year-over-year growth."""
    return vocabulary.compute_yearly_term_trends(*_load_news_and_lexicon(spark, folder))


def dictionary_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the out-of-vocabulary words that noun extraction drops."""
    return vocabulary.find_out_of_vocabulary_words(
        *_load_raw_news_and_word_lists(spark, folder)
    )


def term_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each term's ten nearest neighbours using word embeddings trained on all summaries."""
    articles_df, lexicon = _load_news_and_lexicon(spark, folder)
    return embeddings.find_term_neighbours(
        embeddings.train_word_vectors(articles_df), lexicon
    )


def negative_news_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract topics from negative news, with each company's topic distribution."""
    return topics.extract_negative_topics(
        Tables(spark, folder)["noun_articles"], _train_model(spark, folder)
    )


def shared_story_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies whose scores are based on the same stories."""
    return stories.find_shared_story_pairs(Tables(spark, folder)["raw_articles"])


def company_shared_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number and proportion of each company's stories shared with other companies."""
    return stories.compute_shared_story_ratios(Tables(spark, folder)["raw_articles"])


def company_story_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies into connected components linked by shared stories."""
    return stories.group_companies_by_shared_stories(
        Tables(spark, folder)["raw_articles"]
    )


def approx_company_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct publishers, summaries and tokens per company."""
    return sketches.estimate_distinct_counts(Tables(spark, folder)["noun_articles"])


def approx_frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's most frequent tokens with approximate counts."""
    return sketches.estimate_frequent_tokens(Tables(spark, folder)["noun_articles"])


def approx_hit_density_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of per-article term density for each pillar."""
    return sketches.estimate_hit_density_quantiles(
        *_load_news_and_lexicon(spark, folder)
    )


def company_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's five nearest peers by term profile similarity."""
    return peers.nearest_peers(
        peers.term_profiles(*_load_news_and_lexicon(spark, folder))
    )
