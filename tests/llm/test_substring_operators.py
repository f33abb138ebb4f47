"""Compare word-level and byte-level substring deduplication with brute-force implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pillarwatch.llm.buckets import BucketPartitioner
from pillarwatch.llm.prefix_doubling import find_tied_suffixes
from pillarwatch.llm.substring_dedup import remove_repeated_passages
from pillarwatch.llm.suffix_dedup import remove_repeated_strings
from tests.llm import brute_force, corpora
from tests.llm.brute_force import collect_by_id

PASSAGE_COLUMNS = ("n_words", "n_removed", "spans", "text")
SUBSTRING_COLUMNS = ("n_bytes", "n_removed", "spans", "kept")


def test_passage_dedup_matches_brute_force(untidy):
    texts = corpora.generate_corpus_with_duplicates(1)
    expected = brute_force.remove_duplicate_passages(texts, 50)
    assert (
        collect_by_id(remove_repeated_passages(untidy(texts)), *PASSAGE_COLUMNS)
        == expected
    )


def test_prefix_doubling_from_unigrams_with_small_vocabulary(documents):
    rng = random.Random(2)
    texts = corpora.assign_random_ids(
        rng, [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(80)]
    )
    result = remove_repeated_passages(documents(texts), window=7, first_length=1)
    assert collect_by_id(
        result, *PASSAGE_COLUMNS
    ) == brute_force.remove_duplicate_passages(texts, 7)


def test_window_is_not_duplicate_when_halves_repeat_separately(documents):
    words = corpora.words(random.Random(3), 50)
    texts = {
        1: " ".join([*words[:49], "x"]),
        2: " ".join(["y", *words[1:]]),
        3: " ".join(words),
    }
    assert collect_by_id(remove_repeated_passages(documents(texts)), "text") == {
        k: (text,) for k, text in texts.items()
    }


def test_substring_dedup_matches_brute_force(untidy):
    texts = corpora.generate_corpus_with_duplicates(4)
    assert collect_by_id(
        remove_repeated_strings(untidy(texts)), *SUBSTRING_COLUMNS
    ) == brute_force.remove_duplicate_substrings(texts, 200)


@pytest.mark.parametrize(
    "length, alphabet", [(2, [chr(code) for code in range(33, 250)]), (14, "ab")]
)
def test_removes_short_duplicate_substrings_from_random_text(
    documents, length, alphabet
):
    rng = random.Random(5)
    texts = corpora.assign_random_ids(
        rng, ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(60)]
    )
    result = remove_repeated_strings(documents(texts), length)
    assert collect_by_id(
        result, *SUBSTRING_COLUMNS
    ) == brute_force.remove_duplicate_substrings(texts, length)


def test_removes_long_duplicates_across_passage_boundaries(documents):
    long_text = corpora.generate_text(random.Random(7), 40_000)
    n_bytes = len(long_text.encode())
    texts = {1: f"<{long_text}>", 2: f"[[{long_text}]]", 3: f"({'a' * 10**6})"}
    expected = {
        1: ([(1, n_bytes + 1)], b"<>"),
        2: ([(2, n_bytes + 2)], b"[[]]"),
        3: ([(1, 10**6 + 1)], b"()"),
    }
    assert (
        collect_by_id(remove_repeated_strings(documents(texts)), "spans", "kept")
        == expected
    )


def test_prefix_doubling_finds_tied_suffixes_across_blocks(frame):
    rng = random.Random(6)
    duplicate_text = corpora.generate_text(rng, 400).encode()
    unique_text = corpora.generate_text(rng, 400).encode()
    rows = [
        (0, 1, duplicate_text),
        (1, 2, duplicate_text),
        (1, 3, duplicate_text),
        (2, 4, unique_text),
    ]
    ties = find_tied_suffixes(
        frame("block bigint, id bigint, text binary", rows), 200
    ).collect()
    first_counts, duplicate_counts = (
        [sum(len(t[column]) for t in ties if t.block == n) for n in range(3)]
        for column in (1, 2)
    )
    assert first_counts[0] > len(duplicate_text) / 50 and first_counts[1:] == [0, 0]
    assert duplicate_counts == [0, 2 * first_counts[0], 0]


@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, remove_repeated_strings]
)
@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_corpus_without_text(documents, operator, texts):
    assert collect_by_id(
        operator(documents(texts)), "n_removed", "spans"
    ) == dict.fromkeys(texts, (0, []))


def test_multi_stage_shuffle_routes_records_to_correct_bucket(spark):
    partitioner = BucketPartitioner.sized(spark, 0, {"value": "bigint"}, fan_out=2)
    assert partitioner.width == 4

    def pack_records(batches):
        return partitioner.pack(
            pa.table({"value": batch["id"], "route": batch["id"]}) for batch in batches
        )

    def unpack_bucket_values(batches):
        return (
            pa.record_batch({"values": [np.sort(bucket["value"])]})
            for bucket in partitioner.unpack(batches)
        )

    packed_df = spark.range(100).mapInArrow(pack_records, partitioner.schema)
    result = (
        partitioner.shuffle(packed_df)
        .mapInArrow(unpack_bucket_values, "values array<bigint>")
        .collect()
    )
    assert sorted(row["values"] for row in result) == [
        list(range(n, 100, partitioner.count)) for n in range(partitioner.count)
    ]
