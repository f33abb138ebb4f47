"""Edge-case tests for the reports, with hand-computed expected values."""

import pytest

from pillarwatch.analytics import (
    audits,
    explain,
    grades,
    history,
    relevance,
    stories,
    vocabulary,
)
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.schemas import COUNTER_COLUMNS_DDL
from tests.comparison import assert_rows
from tests.examples import BAD_NEWS, GOOD_NEWS, article


@pytest.fixture
def scores(frame):
    """Build current scores from ``(corp, year, month, good, bad)`` of the environmental pillar."""
    return lambda rows: frame(
        f"corp string, year int, month int, {COUNTER_COLUMNS_DDL}",
        [(*r, 0, 0, 0, 0) for r in rows],
    )


@pytest.fixture
def news(frame):
    """Build one company's articles from ``(time, summary)`` tuples, with IDs starting at 1."""
    return lambda *rows: frame(
        "noun_articles", [article(n, "a", *row) for n, row in enumerate(rows, 1)]
    )


def test_spike_requires_more_than_three_times_the_mean(scores):
    baseline = [
        (corp, 2020, month, 0, 4)
        for corp in ("at", "over", "young")
        for month in range(7, 13)
    ][:-1]
    peaks = [
        ("at", 2021, 1, 0, 12),
        ("over", 2021, 1, 0, 13),
        ("young", 2021, 1, 0, 99),
    ]
    assert_rows(
        history.detect_negative_spikes(scores(baseline + peaks)),
        [("over", 2021, 1, "E", 13, 6, 4.0)],
    )


def test_tied_companies_share_rank_and_next_rank_is_skipped(scores):
    rows = [
        ("a", 2021, 1, 3, 1),
        ("b", 2021, 1, 6, 2),
        ("c", 2021, 1, 1, 1),
        ("mute", 2021, 1, 0, 0),
    ]
    ranking = history.rank_companies(
        scores([*rows, ("c", 2020, 1, 1, 0), ("a", 2019, 1, 1, 0)])
    )
    ranks = ranking.where("year = 2021").select(
        "corp", "share_rank", "ranked", "previous_rank"
    )
    assert_rows(ranks, [("a", 1, 3, None), ("b", 1, 3, None), ("c", 3, 3, 1)])


def test_median_averages_middle_values_for_even_count(scores):
    counts = [(0, 4), (1, 3), (1, 1), (6, 0), (0, 0)]
    index = history.compute_market_index(
        scores([(f"c{n}", 2021, 1, *pair) for n, pair in enumerate(counts)])
    )
    assert_rows(
        index.where("pillar = 'E'"), [(2021, 1, "E", 4, 8, 8, 0.5, 0.4375, 0.375)]
    )


def test_episode_spans_year_boundary_but_ends_at_missing_or_tied_month(scores):
    months = [
        (2020, 11, 2),
        (2020, 12, 2),
        (2021, 1, 2),
        (2021, 2, 1),
        (2021, 3, 2),
        (2021, 4, 2),
        (2021, 6, 2),
    ]
    episodes = history.find_controversy_episodes(
        scores([("a", year, month, 1, bad) for year, month, bad in months])
    )
    assert_rows(episodes, [("a", "E", "202011", "202101", 3, 3, 6)])


def test_grade_auc_counts_ties_as_half(frame, scores):
    companies = [
        ("a", 3, "excellent"),
        ("b", 1, "excellent"),
        ("c", 1, "not_excellent"),
        ("d", 0, "not_excellent"),
    ]
    grade_rows = [(corp, 2021, grade) for corp, _, grade in companies]
    grades_df = frame("agency_grades", [*grade_rows, ("a", 2021, "not_excellent")])
    auc_df = grades.compute_grade_auc(
        scores([(corp, 2021, 1, good, 1) for corp, good, _ in companies]), grades_df
    )
    assert_rows(auc_df, [(2021, "E", 2, 2, 3.5 / 4)])


def test_shared_story_is_counted_once_per_company(frame):
    rows = [
        ("a", "t", "s"),
        ("a", "t", "s"),
        ("b", "t", "s"),
        ("c", "t", "s"),
        ("a", "t", "s "),
        ("d", "", "s"),
    ]
    ratios = stories.compute_shared_story_ratios(
        frame("corp string, title string, summary string", rows)
    )
    assert_rows(
        ratios,
        [("a", 2, 1, 0.5), ("b", 1, 1, 1.0), ("c", 1, 1, 1.0), ("d", 0, 0, None)],
    )


def test_company_name_matches_substrings_but_not_across_title_and_summary(
    frame, dictionary, terms, either_strategy
):
    rows = [
        ("Ab", None, "xaBy 환경을"),
        ("Ab", "Éc", "갑질"),
        ("Ab", "a", "b éc"),
        ("Ab", "ab", None),
        ("", "t", ""),
    ]
    articles = frame(
        "corp string, title string, summary string", [*rows, ("new", "NEWS", "ab")]
    )
    registry = frame("companies", [("Ab",), ("ÉC",), ("",)])
    result = relevance.measure_search_relevance(
        articles, NounDictionary(dictionary), Lexicon(terms), registry
    )
    expected = [
        ("Ab", "own", 1, 1, 0, 0),
        ("Ab", "other", 1, 0, 0, 1),
        ("Ab", "none", 1, 0, 0, 0),
    ]
    assert_rows(
        result, [*expected, ("", "none", 1, 0, 0, 0), ("new", "own", 1, 0, 0, 0)]
    )


def test_top_terms_and_negative_articles_are_ranked_by_hits(news, model, terms):
    articles = news(
        *[("202101", GOOD_NEWS)] * 3,
        ("202101", "갑질 기준 기준 갑질 기준 기준"),
        *[("202102", BAD_NEWS)] * 2,
    )
    top_terms = explain.get_top_terms(articles, model, Lexicon(terms), count=1).where(
        "pillar = 'G' OR polarity = 'good'"
    )
    # Both negative G terms have six hits, so the tie is broken by term sort order.
    assert_rows(
        top_terms.drop("corp", "year"),
        [("E", "good", 1, "환경", 6, 2 / 3), ("G", "bad", 1, "갑질", 6, 0.5)],
    )
    top_articles = explain.get_top_negative_articles(
        articles, model, Lexicon(terms)
    ).where("pillar = 'G'")
    assert_rows(
        top_articles.select("article_rank", "article_id", "hits"),
        [(1, 4, 6), (2, 5, 3)],
    )


def test_share_standard_error_is_null_for_single_article(news, model, terms):
    standard_errors = explain.compute_share_standard_errors(
        news(("202101", GOOD_NEWS), ("202112", BAD_NEWS)), model, Lexicon(terms)
    )
    expected = [
        ("E", 2, 4, 0.75, 0.375),
        ("S", 1, 1, 0.0, None),
        ("G", 1, 3, 0.0, None),
    ]
    assert_rows(standard_errors.drop("corp", "year"), expected)


def test_lift_includes_articles_without_terms_and_deduplicates_pairs(news, terms):
    articles = news(
        *(("202101", text) for text in ("환경 개선 환경", "환경", "other", "", None))
    )
    assert_rows(
        vocabulary.compute_term_cooccurrence(articles, Lexicon(terms)),
        [("개선", "환경", 1, 2.0)],
    )


def test_term_growth_requires_occurrence_in_previous_calendar_year(news, terms):
    articles = news(
        ("201701", "환경"),
        ("201901", "x"),
        ("202001", "환경 x x x"),
        ("202101", "환경 x"),
        ("2021", "x"),
    )
    trend = vocabulary.compute_yearly_term_trends(articles, Lexicon(terms)).where(
        "term = '환경'"
    )
    expected = [
        (2017, 1e6, None),
        (2019, 0.0, None),
        (2020, 25e4, None),
        (2021, 5e5, 2.0),
    ]
    assert_rows(trend.select("year", "per_million", "growth"), expected)


def test_duplicate_inflation_compares_raw_text_within_and_across_months(
    news, dictionary, terms
):
    articles = news(
        ("202101", "기준을"),
        ("202101", "기준을"),
        ("202102", "기준을"),
        ("202102", "기준이"),
        ("202102", None),
    )
    inflation = audits.measure_duplicate_inflation(
        articles, NounDictionary(dictionary), Lexicon(terms)
    )
    assert_rows(inflation, [("a", 4, 3, 2, 12, 9, 6)])


def test_label_audit_reports_first_failed_check(frame):
    rows = [
        ("t", "s", "1"),
        (None, "s", " 0"),
        (None, None, "x"),
        ("t", None, "1"),
        (None, "u", "1"),
        ("t", "u", "1"),
    ]
    audit = audits.audit_labels(
        frame("labelled_articles", [(n, "1", "p", *row) for n, row in enumerate(rows)])
    )
    expected = ["conflict", "conflict", "bad_label", "no_summary", "incomplete", "ok"]
    assert_rows(audit.select("article_id", "status"), enumerate(expected))
