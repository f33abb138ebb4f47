"""Tests for the trained models, using held-out data and synthetic corpora with a known structure."""

import random
import unicodedata

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pillarwatch.learning import (
    embeddings,
    grading,
    logistic,
    morphology,
    topics,
    validation,
)
from pillarwatch.learning.self_training import self_train
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.sentiment import train
from pillarwatch.plans import (
    collection,
    collection_sql,
    corpus,
    models,
    models_sql,
    reports,
    reports_sql,
    shared_sql,
)
from pillarwatch.schemas import COUNTER_COLUMNS_DDL
from pillarwatch.settings import BROADCAST_BYTES_KEY, session_options
from pillarwatch.sources.models import ModelStore
from tests.comparison import assert_rows, collect_sorted_rows
from tests.examples import BAD_NEWS, GOOD_NEWS, article

THEMES = {
    "spill": [f"oil{n}" for n in range(12)],
    "fraud": [f"bank{n}" for n in range(12)],
}


@pytest.fixture(scope="module")
def themed(frame):
    """Articles sampled from one theme's vocabulary per company, plus a few with no tokens."""
    rng = random.Random(7)
    texts = [
        (corp, " ".join(rng.sample(words, 6)))
        for corp, words in THEMES.items()
        for _ in range(150)
    ]
    texts += [("spill", ""), ("fraud", None), ("silent", " ")]
    return frame(
        "noun_articles",
        [article(n, corp, "202001", text) for n, (corp, text) in enumerate(texts)],
    )


def test_backtest_matches_retraining_on_prior_years(spark, folder, database):
    years = database.sql(
        f"SELECT DISTINCT {shared_sql.YEAR} FROM labelled_articles WHERE {shared_sql.VALID_TIME}"
    )
    expected = []
    for year in years.fetchall():
        expected += database.execute(models_sql.BACKTEST_OF_YEAR, year).fetchall()
    assert len(expected) > 3
    assert_rows(models.model_yearly_backtest(spark, folder), expected)


def test_cross_validation_includes_empty_folds(frame):
    labelled_df = frame(
        "labelled_articles",
        [(n, None, None, None, "same text", str(n % 2)) for n in range(4)],
    )
    folds = validation.cross_validate(labelled_df).collect()
    assert sorted(row.trained for row in folds) == [0, 4, 4, 4, 4]
    assert [row.accuracy for row in folds if row.trained] == [None] * 4


def test_grid_search_saves_best_model(spark, frame, tmp_path):
    # The two words collide with 1 hash bucket but not with 100.
    texts = [
        (f"{word} {word} filler{n}", label)
        for n in range(30)
        for word, label in (("up", "1"), ("down", "0"))
    ]
    labelled_df = frame(
        "labelled_articles",
        [(n, None, None, None, *text) for n, text in enumerate(texts)],
    )
    store = ModelStore(spark, str(tmp_path))
    best_df = validation.search_grid(
        labelled_df, [1, 100], [1.0], store, "tuned"
    ).where("best")
    assert_rows(best_df.select("width", "smoothing"), [(100, 1.0)])
    assert (
        store.load("tuned").log_likelihood
        == train(labelled_df, 100, 1.0).log_likelihood
    ).all()


def test_self_training_pseudo_labels_only_above_confidence_threshold(
    spark, frame, labelled, model, tmp_path
):
    texts = [
        GOOD_NEWS,
        " ".join([GOOD_NEWS] * 20),
        " ".join([BAD_NEWS] * 20),
        " ".join([BAD_NEWS] * 30),
        "",
        None,
    ]
    articles = frame(
        "noun_articles",
        [article(n, "c", "202001", text) for n, text in enumerate(texts)],
    )
    result = self_train(
        labelled,
        articles,
        ModelStore(spark, str(tmp_path)),
        "adapted",
        iterations=1,
        confidence=5.0,
    )
    assert result.adopted == [2, 1]
    assert (
        result.model.bias == pytest.approx(0) and (result.model.idf == model.idf).all()
    )


def test_logistic_model_outperforms_hashed_baseline_on_held_out_articles(
    spark, larger_folder, larger_database
):
    baseline_sql = f"SELECT tp + fp + tn + fn, accuracy FROM ({models_sql.MODEL_CROSS_VALIDATION}) WHERE fold = 0"
    [(test_count, baseline_accuracy)] = larger_database.sql(baseline_sql).fetchall()
    rows = models.stronger_sentiment_model(spark, larger_folder).collect()
    assert len(rows) == test_count
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    assert (
        sum(row.label == row.prediction for row in rows) / test_count
        > baseline_accuracy + 0.05
    )


def test_logistic_training_requires_both_labels(labelled, tmp_path):
    with pytest.raises(ValueError, match="both labels"):
        logistic.train_logistic(labelled.where("label = '1'"), str(tmp_path / "model"))


def test_logistic_training_raises_when_not_converged(labelled, tmp_path, monkeypatch):
    monkeypatch.setattr(logistic, "_ITERATION_LIMIT", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        logistic.train_logistic(labelled, str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


def test_grade_prediction_auc_is_comparable_to_best_pillar(
    spark, larger_folder, larger_database
):
    best_auc_sql = (
        f"SELECT max(auc) FROM ({reports_sql.GRADE_SEPARATION}) WHERE year = 2021"
    )
    [(best_auc,)] = larger_database.sql(best_auc_sql).fetchall()
    rows = reports.grade_prediction(spark, larger_folder).collect()
    pos_probs, neg_probs = (
        [row.probability for row in rows if row.grade == grade]
        for grade in ("excellent", "not_excellent")
    )
    auc = sum((a > b) + (a == b) / 2 for a in pos_probs for b in neg_probs) / (
        len(pos_probs) * len(neg_probs)
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert auc >= best_auc - (0.05 if len(pos_probs) + len(neg_probs) >= 200 else 0.25)


@pytest.mark.parametrize("past_years", [[], [2019, 2020]])
def test_grade_prediction_does_not_leak_future_data(spark, frame, past_years):
    # Use an Observation, as a scoring job does, to make the session non-serializable.
    spark.range(1).observe(Observation(), F.count("*")).collect()

    def predict_probabilities(flip_labels: bool) -> list[float]:
        years = [*past_years, 2021, *([2022] if flip_labels else [])]
        scores = [
            (f"c{n}", year, 1, n, 9 - n, n, 9 - n, 0, 0)
            for n in range(10)
            for year in years
        ]
        labels = [
            (f"c{n}", year, (n > 4) != (flip_labels and year >= 2021))
            for n in range(10)
            for year in years
        ]
        grades = [
            (corp, year, "excellent" if is_excellent else "not_excellent")
            for corp, year, is_excellent in labels
        ]
        scores_df = frame(
            f"corp string, year int, month int, {COUNTER_COLUMNS_DDL}", scores
        )
        return [
            row[2]
            for row in collect_sorted_rows(
                grading.predict_grades(scores_df, frame("agency_grades", grades), 2021)
            )
        ]

    baseline = predict_probabilities(flip_labels=False)
    assert baseline == sorted(baseline) and baseline[0] < 0.5 < baseline[-1]
    assert predict_probabilities(flip_labels=True) == pytest.approx(baseline)


def test_topic_model_recovers_synthetic_themes(themed):
    rows = topics.compute_topic_mix(themed, topics=2).collect()
    for corp, words in THEMES.items():
        minor, dominant = sorted(
            (row for row in rows if row.corp == corp), key=lambda row: row.share
        )
        assert dominant.share > 0.8 and dominant.share + minor.share == pytest.approx(1)
        assert dominant.articles == 150 and set(dominant.keywords.split()) <= set(words)
    assert [(row.articles, row.share) for row in rows if row.corp == "silent"] == [
        (0, 0.5),
        (0, 0.5),
    ]


def test_topic_model_recovers_low_frequency_theme_in_large_vocabulary(frame):
    rng = random.Random(7)
    boilerplate = " ".join(f"common{n}" for n in range(5000))
    texts = [("loud", boilerplate)] * 30 + [
        ("spill", " ".join(rng.sample(THEMES["spill"], 6))) for _ in range(20)
    ]
    articles = frame(
        "noun_articles",
        [article(n, corp, "202001", text) for n, (corp, text) in enumerate(texts)],
    )
    (dominant,) = (
        topics.compute_topic_mix(articles, topics=2)
        .where("corp = 'spill' AND articles > 0")
        .collect()
    )
    assert (
        dominant.articles == 20
        and len(set(dominant.keywords.split()) & set(THEMES["spill"])) == 8
    )


def test_every_cooccurring_term_has_nearest_neighbours(frame, themed):
    rare_df = frame(
        "noun_articles",
        [
            article(1, "c", "202001", "once oil3"),
            article(2, "c", "202001", "alone alone"),
        ],
    )
    lexicon = Lexicon(
        frame(
            "esg_terms", [(term, "E") for term in ("oil0", "once", "alone", "unused")]
        )
    )
    neighbours = embeddings.find_term_neighbours(
        embeddings.train_word_vectors(themed.union(rare_df), dimensions=4), lexicon
    )
    assert_rows(neighbours.groupBy("term").count(), [("oil0", 10), ("once", 10)])


def test_vocabulary_over_broadcast_limit_shuffles_one_partial_sum_per_rare_token(
    spark, frame, monkeypatch
):
    rng = random.Random(7)
    original_multiply = embeddings._multiply
    partial_sum_counts = []
    texts = [
        [*rng.sample(THEMES["spill"], 3), f"rare{n}", *rng.sample(THEMES["fraud"], 3)]
        for n in range(400)
    ]
    articles = frame(
        "noun_articles",
        [article(n, "c", "202001", " ".join(text)) for n, text in enumerate(texts)],
    )
    expected = dict(embeddings.train_word_vectors(articles, dimensions=4).collect())

    def multiply_spy(matrix, axes):
        partial_sum_counts.append(
            matrix.select("token", F.spark_partition_id())
            .distinct()
            .where("token LIKE 'rare%'")
            .count()
        )
        return original_multiply(matrix, axes)

    monkeypatch.setattr(embeddings, "_multiply", multiply_spy)
    with session_options(
        spark, {BROADCAST_BYTES_KEY: "10000", "spark.sql.adaptive.enabled": "false"}
    ):
        vectors = dict(embeddings.train_word_vectors(articles, dimensions=4).collect())
    assert partial_sum_counts == [len(texts)] * 3
    assert vectors == {
        token: pytest.approx(vector, abs=1e-9) for token, vector in expected.items()
    }


def test_nearest_neighbours_belong_to_same_theme(frame, themed):
    lexicon = Lexicon(
        frame(
            "esg_terms", [("oil0", "E"), ("oil1", "E"), ("bank0", "G"), ("unused", "S")]
        )
    )
    rows = embeddings.find_term_neighbours(
        embeddings.train_word_vectors(themed, dimensions=4), lexicon, count=11
    ).collect()
    for term, theme in (("oil0", "spill"), ("oil1", "spill"), ("bank0", "fraud")):
        assert {row.token for row in rows if row.term == term} == set(THEMES[theme]) - {
            term
        }
    assert {row.token for row in rows if row.is_term} == {"oil0", "oil1"}
    assert len(rows) == 33


def test_every_company_with_negative_news_has_complete_topic_distribution(
    spark, folder, database
):
    expected_sql = f"WITH {shared_sql.scored_articles_cte()} SELECT DISTINCT corp, 8, 1.0::DOUBLE FROM classified WHERE prediction = 0"
    topic_totals = (
        corpus.negative_news_topics(spark, folder)
        .groupBy("corp")
        .agg(F.count("keywords"), F.sum("share"))
    )
    assert_rows(topic_totals, database.sql(expected_sql).fetchall())


def test_unsupervised_embeddings_cluster_terms_by_pillar(
    spark, larger_folder, larger_database
):
    pillars = dict(
        larger_database.sql(
            "SELECT term, list(pillar) FROM esg_terms GROUP BY term"
        ).fetchall()
    )
    rows = corpus.term_embedding_neighbours(spark, larger_folder).collect()
    cooccurring_sql = f"{shared_sql.explode_tokens_subquery('noun_articles')} WHERE list_unique({shared_sql.tokens('summary')}) > 1"
    cooccurring_tokens = {
        token
        for (token,) in larger_database.sql(
            f"SELECT DISTINCT token FROM {cooccurring_sql}"
        ).fetchall()
    }
    assert {row.term for row in rows} == cooccurring_tokens & pillars.keys()
    pairs = [row for row in rows if row.is_term]
    same_pillar_count = sum(
        bool(set(pillars[row.term]) & set(pillars[row.token])) for row in pairs
    )
    assert (
        same_pillar_count > 2 / 3 * len(pairs) > 100
    ), "chance alone would give a third"


def test_morphology_splits_compounds_and_finds_out_of_vocabulary_nouns(frame):
    known_nouns = ["환경", "오염", "기준", "개선", "노동", "R&D"]
    training_texts = [f"{noun} {noun}을 {noun}에서" for noun in known_nouns] + [
        "깨끗했다 조용했다 심각했다"
    ] * 2
    cases = {
        "환경오염을 심각했다": " 환경 오염",
        '"기준에서, 노동·개선 (R&D을) 1,200억': " 기준 노동 개선 R&D",
        "탄소중립을 탄소중립 탄소중립기준에서": " 탄소중립 탄소중립 탄소중립 기준",
        "미세먼지에서 개선했다": " 미세먼지 개선",
        unicodedata.normalize("NFD", "환경을")
        + " 기\N{ZERO WIDTH SPACE}준": " 환경 기준",
        "... 조용했다": None,
        "": None,
        None: None,
    }
    articles = frame(
        "raw_articles",
        [
            article(n, "c", "202001", text)
            for n, text in enumerate([*cases, *training_texts])
        ],
    )
    dictionary = NounDictionary(
        frame("noun_dictionary", [(noun,) for noun in known_nouns])
    )
    result = collect_sorted_rows(
        morphology.analyse_summaries(articles, dictionary).select(
            "article_id", "summary"
        )
    )
    assert [summary for _, summary in result[: len(cases)]] == list(cases.values())


def test_morphology_does_not_limit_suffix_count_or_word_length(frame):
    known_nouns = ["환경", "오염", "기준"]
    syllables = [chr(ord("나") + n) for n in range(300)]
    guessed_noun, learnt_noun = "쿠" * 40, "투" * 50
    cases = {
        f"{noun}{suffix}": f" {noun}"
        for noun in [*known_nouns, "미세먼지"]
        for suffix in syllables
    }
    cases |= {
        f"{stem}{suffix}요 " * 2: None
        for stem in ("깨끗", "조용", "심각")
        for suffix in syllables
    }
    cases |= {
        guessed_noun: f" {guessed_noun}",
        f"{learnt_noun} {learnt_noun}나 {learnt_noun}환경": f" {learnt_noun} {learnt_noun} {learnt_noun} 환경",
    }
    articles = frame(
        "raw_articles",
        [article(n, "c", "202001", text) for n, text in enumerate(cases)],
    )
    dictionary = NounDictionary(
        frame("noun_dictionary", [(noun,) for noun in known_nouns])
    )
    result = morphology.analyse_summaries(articles, dictionary).select(
        "article_id", "summary"
    )
    assert_rows(result, enumerate(cases.values()))


def test_morphology_retains_dictionary_matches_and_finds_more_nouns(
    spark, larger_folder, larger_database
):
    def to_article_noun_pairs(summaries: dict) -> set[tuple]:
        return {
            (article_id, noun)
            for article_id, text in summaries.items()
            for noun in (text or "").split()
        }

    baseline_sql = (
        f"SELECT article_id, summary FROM ({collection_sql.PREPROCESS_ARTICLES_JOB})"
    )
    baseline = dict(larger_database.sql(baseline_sql).fetchall())
    analysed = dict(
        collect_sorted_rows(
            collection.morphological_nouns(spark, larger_folder).select(
                "article_id", "summary"
            )
        )
    )
    assert analysed.keys() == baseline.keys()
    baseline_pairs = to_article_noun_pairs(baseline)
    analysed_pairs = to_article_noun_pairs(analysed)
    assert len(baseline_pairs & analysed_pairs) > 0.98 * len(baseline_pairs)
    assert len(analysed_pairs) > 1.05 * len(baseline_pairs)
