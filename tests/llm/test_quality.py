import random
import zlib

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from pillarwatch.llm import queries
from pillarwatch.llm.lasso import fit_lasso
from pillarwatch.llm.quality import (
    Condition,
    RuleEnsemble,
    remove_low_quality,
    score_quality,
    train_quality_model,
)
from pillarwatch.llm.text_statistics import STATISTICS, text_statistics
from tests.llm import corpora
from tests.llm.brute_force import collect_by_id

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy(spark, larger_folder):
    labels = corpora.given(larger_folder, "labels", value="quality")
    rows = queries.quality_classifier(spark, larger_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_sparse_model_detects_low_quality_despite_edge_case_rows(frame, untidy):
    rng = random.Random(1)
    clean_texts = [
        corpora.generate_text(rng, rng.randint(20, 90)) + "." for _ in range(60)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    low_quality_texts = [
        text.upper().replace(" ", "!! ") for text in clean_texts[:15]
    ] + ["buy " * count for count in range(20, 35)]
    texts = dict(
        enumerate(
            [
                *clean_texts,
                *low_quality_texts,
                corpora.generate_text(rng, 100_000),
                *corpora.EDGE_CASE_TEXTS,
            ]
        )
    )
    labels = [(n, int(n < 60)) for n in range(0, 90, 2)] + [
        (0, 1),
        (1, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(
        untidy(texts), frame(LABEL_SCHEMA, labels), penalty=0.01
    )
    scores = collect_by_id(score_quality(untidy(texts), model), "score")
    assert 0 < len(model.weights) < 40
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for (score,) in scores.values()
    )
    assert [scores[n][0] > 0.5 for n in range(90)] == [True] * 60 + [False] * 30


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (2, 0)], 1 / 2)]
)
def test_uninformative_training_data_yields_smoothed_class_prior(
    frame, documents, labels, score
):
    docs_df = documents({1: "same", 2: "same"})
    model = train_quality_model(docs_df, frame(LABEL_SCHEMA, labels))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 2)
    assert score_quality(documents({}), model).collect() == []


def test_lasso_matches_mllib(frame):
    rng = np.random.default_rng(2)
    features = rng.random((300, 8)) < 0.4
    counts = rng.integers(1, 5, 300)
    labels = (
        features @ [3, -2, 1, 0, 0, 0, 0, 0] + rng.logistic(size=300) > 0.5
    ).astype(int)
    rows = list(zip(features.astype(float).tolist(), labels.tolist(), counts.tolist()))
    train_df = frame("holds array<double>, label int, count int", rows).withColumn(
        "features", array_to_vector("holds")
    )
    mllib_model = LogisticRegression(
        weightCol="count", regParam=0.02, elasticNetParam=1.0, standardization=False
    ).fit(train_df)
    intercept, weights = fit_lasso(features, labels, counts, 0.02)
    assert [intercept, *weights] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=0.01
    )
    assert 0 < np.count_nonzero(weights) < 6


def test_rule_applies_only_when_all_conditions_hold(documents):
    model = RuleEnsemble(
        0.0, {(Condition("digit_share", "<=", 0.0), Condition("words", ">", 1.0)): 50.0}
    )
    scores = collect_by_id(
        score_quality(documents({1: "a b", 2: "a", 3: "a 1"}), model), "score"
    )
    assert scores == {1: (1.0,), 2: (0.5,), 3: (0.5,)}


def test_removes_low_quality_rows_in_single_scan(frame):
    model = RuleEnsemble(
        -9.0,
        {
            (Condition("words", ">", 1.0),): 9.0,
            (Condition("digit_share", ">", 0.0),): -9.0,
        },
    )
    rows = [
        (1, "a b", "0", None),
        (1, "a b", "0", None),
        (2, "a", "7", "x"),
        (3, None, "7", "x"),
        (4, "a 1", "7", "x"),
    ]
    docs_df = frame("doc_id bigint, text string, words string, row string", rows)
    filtered_df = remove_low_quality(docs_df, model, 0.5)
    assert corpora.is_one_pass(filtered_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.collect() == rows[:2]


def test_text_statistics_match_hand_computed_values(documents):
    rows = collect_by_id(
        text_statistics(documents({1: "Go go go.\n\n #1 word\nGo go go.", 2: ""})),
        *STATISTICS,
    )
    assert set(rows[2]) == {0}
    assert dict(zip(STATISTICS, rows[1])) == {
        "words": 8,
        "word_length": 20 / 8,
        "words_per_line": 8 / 3,
        "upper_case_share": 2 / 20,
        "digit_share": 1 / 20,
        "punctuation_share": 2 / 20,
        "symbol_share": 1 / 20,
        "short_word_share": 7 / 8,
        "long_word_share": 0,
        "symbol_word_share": 1 / 8,
        "top_word_share": 1 / 8,
        "repeated_word_share": 3 / 8,
        "repeated_trigram_share": 1 / 6,
        "repeated_line_share": 1 / 3,
        "sentence_line_share": 2 / 3,
    }
