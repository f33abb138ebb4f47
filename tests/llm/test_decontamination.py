import random

import pyarrow as pa
import pytest

from pillarwatch.llm import decontamination
from pillarwatch.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from pillarwatch.settings import BROADCAST_BYTES_KEY, session_options
from tests.llm import brute_force, corpora
from tests.llm.brute_force import collect_by_id

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "limit", ["100000000", "4000"], ids=["one broadcast", "several"]
)
def test_contamination_matches_brute_force(spark, frame, untidy, documents, limit):
    rng = random.Random(1)
    long_item_words = corpora.words(rng, 40)
    null_id_text = corpora.generate_text(rng, 20)
    items = [
        (9, " ".join(long_item_words)),
        (10, " ".join(long_item_words[5:25])),
        (9, " ".join(long_item_words)),
        (None, null_id_text),
    ]
    items += [(2, "Short-Item É"), (3, None), (4, "?!"), (5, "ONE")]
    excerpts = [
        ", ".join(long_item_words[:size]).title() for size in (12, 13, 14, 40)
    ] + [" ".join(long_item_words[3:30]), null_id_text]
    generated_texts = [
        f"{corpora.generate_text(rng, size)} {excerpt}."
        for excerpt in excerpts
        for size in (0, 247, 248)
    ]
    generated_texts += [
        "short item É; SHORT_item É",
        "short item é",
        "short",
        "item É",
        f"{corpora.generate_text(rng, 60_000)} {null_id_text}",
    ]
    texts = corpora.assign_random_ids(rng, [*generated_texts, *corpora.EDGE_CASE_TEXTS])
    with session_options(spark, {BROADCAST_BYTES_KEY: limit}):
        result = find_contamination(untidy(texts), frame(BENCHMARK_SCHEMA, items))
        clean_df = remove_contaminated_documents(
            documents(texts), frame(BENCHMARK_SCHEMA, items)
        )
    expected = brute_force.measure_contamination(texts, items)
    assert (
        collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert collect_by_id(clean_df).keys() == {
        doc_id for doc_id, (*_, contaminated) in expected.items() if not contaminated
    }


def test_hash_collision_is_not_a_match():
    batch = pa.record_batch({"doc_id": [1], "item_id": ["7"], "text": ["red fox"]})
    (ngram,) = next(decontamination._extract_item_ngrams(13, [batch])).to_pylist()
    colliding_ngrams = decontamination._NgramSet([(2, ngram["hash"], b"blue cat", "7")])
    assert colliding_ngrams.hits(batch["text"])["spans"].to_pylist() == [[]]


def test_removes_contaminated_spans_or_documents(frame, documents):
    benchmark_df = frame(BENCHMARK_SCHEMA, [(1, "red fox")])
    docs_df = documents(
        {
            1: "É: RED, fox! And a red fox",
            2: "red fox " + "w " * 38,
            3: "red fox " + "w " * 39,
            4: None,
        }
    )
    cleaned_texts = collect_by_id(
        remove_contaminated_spans(docs_df, benchmark_df), "text"
    )
    assert cleaned_texts == {
        1: ("É: ! And a ",),
        2: (" " + "w " * 38,),
        3: (" " + "w " * 39,),
        4: ("",),
    }
    assert collect_by_id(
        remove_contaminated_documents(docs_df, benchmark_df)
    ).keys() == {3, 4}


def test_removes_contaminated_documents_in_single_scan(frame):
    rows = [
        (1, "red fox", "a", "b"),
        (2, "blue cat", "c", None),
        (3, None, "e", "f"),
        (None, "no id", "g", "h"),
    ]
    docs_df = frame("doc_id bigint, text string, row string, spans string", rows)
    clean_df = remove_contaminated_documents(
        docs_df, frame(BENCHMARK_SCHEMA, [(1, "red fox")])
    )
    assert corpora.is_one_pass(clean_df)
    assert (
        clean_df.columns == docs_df.columns and sorted(clean_df.collect()) == rows[1:3]
    )


def test_rows_with_same_id_are_kept_or_dropped_together(frame):
    docs_df = frame(
        "doc_id bigint, text string",
        [(1, "red fox"), (1, "blue cat"), (2, "owl"), (2, "owl")],
    )
    assert (
        remove_contaminated_documents(
            docs_df, frame(BENCHMARK_SCHEMA, [(1, "red fox")])
        ).collect()
        == [(2, "owl")] * 2
    )


def test_raises_when_broadcast_is_disabled(frame, documents, nothing_fits):
    with pytest.raises(ValueError, match="must be positive"):
        find_contamination(documents({1: "a b"}), frame(BENCHMARK_SCHEMA, [(1, "a b")]))


def test_empty_tables(frame, documents):
    assert collect_by_id(
        find_contamination(documents({1: "a b"}), frame(BENCHMARK_SCHEMA, [])),
        "n_words",
        "n_hit",
    ) == {1: (2, 0)}
    assert (
        find_contamination(
            documents({}), frame(BENCHMARK_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
