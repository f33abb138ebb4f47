"""Check each built-in query against its reference SQL, if any, on tables with edge-case rows."""

import importlib

import pytest

from pillarwatch.plans import corpus, models, scoring, steps, streams, streams_sql
from pillarwatch.plans.catalog import discover_queries
from tests.comparison import assert_rows, assert_same_result


def _get_reference_sql(query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_REFERENCE_SQL = [
    query for query in discover_queries().values() if _get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, database, query):
    assert_same_result(query(spark, folder), database, _get_reference_sql(query))


@pytest.mark.parametrize(
    "query",
    [
        scoring.esg_monthly_counts,
        corpus.dictionary_misses,
        corpus.lexicon_propagation,
        corpus.search_relevance,
        models.model_cross_validation,
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, folder, database, nothing_fits, query
):
    assert_same_result(query(spark, folder), database, _get_reference_sql(query))


def test_scores_are_sorted_chronologically(spark, folder):
    sort_keys = [row[:3] for row in steps.chronological_order(spark, folder).collect()]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) > 100


def test_alerts_fire_once_with_hits_between_threshold_and_final_total(
    spark, folder, database
):
    final_totals = {
        row[:-1]: row[-1]
        for row in database.sql(streams_sql.FINAL_ALERT_TOTALS).fetchall()
    }
    alerts_df = streams.stream_negative_alerts(spark, folder)
    assert final_totals
    assert_rows(alerts_df.drop("hits_at_alert"), final_totals)
    assert all(
        10 <= alert.hits_at_alert <= final_totals[alert[:-1]]
        for alert in alerts_df.collect()
    )


def test_streamed_noun_articles_are_deduplicated_and_keep_a_source_id(
    spark, folder, database
):
    result_df = streams.stream_preprocess_articles(spark, folder)
    assert_same_result(
        result_df.drop("article_id"), database, streams_sql.DISTINCT_NOUN_ARTICLES
    )
    source_rows = set(
        database.sql(
            "SELECT corp, time, summary, article_id FROM raw_articles"
        ).fetchall()
    )
    assert {tuple(row) for row in result_df.drop("nouns").collect()} <= source_rows
