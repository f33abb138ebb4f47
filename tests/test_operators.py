"""Unit tests for the operators, based on the worked example."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs.scoring import history_scores
from pillarwatch.operators import cleaning, features, joins, pages, ranking, sentiment
from pillarwatch.operators.cells import scores_to_cells
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.schemas import COUNTER_COLUMNS_DDL, COUNTERS
from pillarwatch.sources.tables import Tables
from tests.comparison import assert_rows, collect_sorted_rows
from tests.examples import BAD_NEWS, FIRST, GOOD_NEWS, SECOND, article, page


@pytest.fixture(scope="module")
def news(frame):
    rows = [
        article(1, FIRST, "202101", GOOD_NEWS),
        article(2, FIRST, "202101", BAD_NEWS),
        article(3, FIRST, "202102", GOOD_NEWS),
        article(4, FIRST, "202103", "환경 기준"),
        article(5, FIRST, "202103", None),
        article(6, FIRST, "202111", "환경 갑질"),
    ]
    return cleaning.deduplicate_articles(
        frame("noun_articles", rows), ["corp"], ["article_id"]
    )


def _compute_margins(articles, model, corpus_keys) -> dict[int, float]:
    classified_df = sentiment.classify(
        cleaning.tokenized(articles, "article_id", *corpus_keys), model, corpus_keys
    )
    return {
        row.article_id: row.score_positive - row.score_negative
        for row in classified_df.collect()
    }


def test_model_matches_worked_example(labelled, model):
    assert model.log_prior == pytest.approx([-0.847298, -0.559616], abs=1e-6)
    expected = {1: 1.030692, 2: 0.961109, 3: 0.358250, 4: -1.268595, 5: -0.421366}
    assert _compute_margins(labelled, model, sentiment.ALL_TOGETHER) == pytest.approx(
        expected, abs=1e-6
    )


def test_prediction_depends_on_idf_corpus(news, model):
    expected = {1: 1.256246, 2: -0.859241, 4: 0.373571, 6: -0.200980}
    assert _compute_margins(news, model, sentiment.PER_COMPANY) == pytest.approx(
        expected, abs=1e-6
    )
    monthly_margins = _compute_margins(news, model, sentiment.PER_COMPANY_MONTH)
    assert monthly_margins[2] == pytest.approx(-0.622682, abs=1e-6)
    assert monthly_margins[6] == pytest.approx(
        model.bias
    ), "an article alone in its corpus is judged by the priors"


def test_counters_match_worked_example(news, terms, companies, model):
    scores = history_scores(
        news, terms, companies, MonthRange("202101", "202103"), model
    )
    expected = [
        ("01", 3, 1, 0, 1, 0, 3),
        ("02", 0, 0, 0, 0, 0, 0),
        ("03", 2, 0, 1, 0, 1, 0),
    ]
    assert_rows(
        scores.where(F.col("corp") == FIRST).select("month", *COUNTERS), expected
    )
    assert scores.count() == 9


def test_scores_are_partition_independent_and_pillar_totals_are_model_independent(
    spark, folder, model
):
    tables = Tables(spark, folder)
    articles = tables["noun_articles"]
    trained_model = sentiment.train(tables["labelled_articles"])

    def compute_scores(df, classifier):
        return history_scores(
            df,
            tables["esg_terms"],
            tables["companies"],
            MonthRange.of_year(2021),
            classifier,
        )

    scores = compute_scores(articles.coalesce(1), trained_model)
    total_exprs = ("corp", "time", "eg + eb", "sg + sb", "gg + gb")
    assert_rows(
        compute_scores(articles.repartition(7, "title"), trained_model),
        collect_sorted_rows(scores),
    )
    assert_rows(
        compute_scores(articles, model).selectExpr(*total_exprs),
        collect_sorted_rows(scores.selectExpr(*total_exprs)),
    )


def test_wide_model_applies_idf_to_all_buckets(labelled):
    wide_model = sentiment.train(labelled, width=10_000)
    hashed_df = features.with_buckets(
        cleaning.tokenized(labelled, "article_id"), wide_model.width
    )
    training_idf_margins = dict(
        hashed_df.select("article_id", wide_model.margin()).collect()
    )
    refitted_idf_margins = _compute_margins(
        labelled.withColumn("corp", F.col("news")), wide_model, sentiment.PER_COMPANY
    )
    assert refitted_idf_margins == pytest.approx(training_idf_margins)


def test_tied_scores_predict_negative(frame):
    margins = frame("margin double", [(0.0,), (4e-10,), (6e-10,), (-1.0,)])
    assert [
        row[0]
        for row in margins.select(sentiment.predict_label(F.col("margin"))).collect()
    ] == [0, 0, 1, 0]


@pytest.mark.parametrize("condition", ["label = '1'", "false"])
def test_training_requires_both_labels(labelled, condition):
    with pytest.raises(ValueError, match="both labels"):
        sentiment.train(labelled.where(condition))


def test_model_matches_mllib_on_same_buckets(spark, folder):
    labelled = Tables(spark, folder)["labelled_articles"]
    tokens = cleaning.tokenized(
        cleaning.select_training_rows(labelled), "article_id", "label"
    )
    counts = F.expr(
        "transform(sequence(0, 99), n -> double(size(filter(buckets, b -> b = n))))"
    )
    vectors = features.with_buckets(tokens).withColumn("tf", array_to_vector(counts))
    mllib_model = Pipeline(
        stages=[IDF(inputCol="tf", outputCol="features"), NaiveBayes()]
    ).fit(vectors)
    model = sentiment.train(labelled)

    np.testing.assert_allclose(model.idf, mllib_model.stages[0].idf.toArray())
    np.testing.assert_allclose(model.log_prior, mllib_model.stages[1].pi.toArray())
    np.testing.assert_allclose(
        model.log_likelihood, mllib_model.stages[1].theta.toArray()
    )
    expected = mllib_model.transform(vectors).select(
        "article_id", F.col("prediction").cast("int")
    )
    assert_rows(
        sentiment.classify_frozen(tokens, model).select("article_id", "prediction"),
        collect_sorted_rows(expected),
    )


def test_hits_count_all_exact_matches_per_pillar(frame, terms, either_strategy):
    texts = [GOOD_NEWS, BAD_NEWS, "환경을 기준, 갑질\N{ZERO WIDTH SPACE}", "", None]
    tokenized_df = cleaning.tokenized(
        frame("n int, summary string", list(enumerate(texts)) * 2), "n"
    )
    lexicon = Lexicon(terms)
    expected = [
        (0, 3, 0, 0, GOOD_NEWS.split()),
        (1, 1, 1, 3, BAD_NEWS.split()),
        *((n, 0, 0, 0, []) for n in (2, 3, 4)),
    ]
    assert_rows(
        lexicon.with_terms(lexicon.with_hits(tokenized_df)).drop("tokens"), expected * 2
    )


def test_noun_extraction_uses_longest_prefix_match(frame, dictionary, either_strategy):
    cases = {
        " 환경을 환경오염이\n매우 환경 ": " 환경 환경오염 환경",
        "(환경) 환": None,
        "": None,
        None: None,
    }
    nouns_df = NounDictionary(dictionary).reduce_summaries(
        frame("n int, summary string", list(enumerate(cases)))
    )
    assert_rows(nouns_df, enumerate(cases.values()))


def test_noun_extraction_is_idempotent(spark, folder):
    tables = Tables(spark, folder)
    dictionary = NounDictionary(tables["noun_dictionary"])
    nouns_df = dictionary.reduce_summaries(tables["raw_articles"])
    assert_rows(dictionary.reduce_summaries(nouns_df), collect_sorted_rows(nouns_df))


def test_single_item_page_ends_pagination_only_for_its_search(frame):
    page_sizes = {1: 10, 11: 0, 21: 4, 31: 1, 41: 10}
    rows = [
        page(start, FIRST, "2021.11.01", start, ["x"] * size)
        for start, size in page_sizes.items()
    ]
    rows += [
        page(50, FIRST, "2021.11.01", 41, "ab", run_id=2),
        page(60, SECOND, "2021.11.01", 41, "ab"),
    ]
    filtered_df = pages.filter_before_search_end(
        pages.parse_pages(frame("search_pages", rows))
    )
    assert_rows(filtered_df.select("page_id"), [(1,), (11,), (21,), (50,), (60,)])


def test_plan_requests_builds_encoded_paginated_urls(frame):
    company = frame("corp string", [("A&가 *~",)])
    requests_df = pages.plan_requests(
        company, MonthRange("202002", "202002"), 2, "https://x.example"
    )
    assert requests_df.count() == 4
    assert (
        collect_sorted_rows(requests_df)[-1][-1]
        == "https://x.example?query=A%26%EA%B0%80+*%7E&ds=2020.02.16&de=2020.02.31&start=11"
    )


def test_scores_to_cells_selects_and_validates_metrics(frame):
    scores = frame(
        f"corp string, slug string, time string, {COUNTER_COLUMNS_DDL}",
        [("c", "abc", "201501", *range(6))],
    )
    assert_rows(
        scores_to_cells(scores, ["GB"]),
        [("c", "abcGB201501", "GB_frequency", "201501", 5)],
    )
    with pytest.raises(ValueError, match="metrics"):
        scores_to_cells(scores, ["XX"])


@pytest.mark.parametrize("how, unmatched", [("inner", []), ("left", [("lost", None)])])
def test_lookup_join_preserves_duplicates_and_is_null_safe(
    frame, either_strategy, how, unmatched
):
    facts = frame("key string", [("hot",)] * 50 + [("cold",), (None,), ("lost",)])
    lookup = frame(
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
    )
    expected = [("hot", 1), ("hot", 2)] * 50 + [("cold", 3), (None, 4)] + unmatched
    assert_rows(joins.join_lookup(facts, lookup, ["key"], how), expected)


def test_measure_size_bytes_reflects_value_sizes(frame):
    df = frame(
        "a string, b array<double>, c array<string>",
        [("가" * 100, [0.0] * 10, ["xy"]), (None, None, None)],
    )
    assert joins.measure_size_bytes(df) == (308 + 88 + 18) + 24
    assert joins.measure_size_bytes(df.limit(0)) == 0


def test_share_distribution_counts_across_and_within_buckets(frame):
    shares = [0.0, 0.5, 0.5, 0.5 + 1e-9, 1.0]
    df = frame("g int, share double", [(1, share) for share in shares] + [(2, 0.7)])
    distribution = ranking.share_distribution(df, ["g"], "share", n=F.count("*"))
    expected = [(1, 1, 0, 5), (1, 2, 1, 5), (1, 1, 3, 5), (1, 1, 4, 5), (2, 1, 0, 1)]
    assert_rows(distribution.select("g", "n", "n_below", "n_total"), expected)
