"""Compare near-duplicate detection for texts and embeddings with brute-force implementations."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from pillarwatch.llm import jaccard_join
from pillarwatch.llm.cap_filters import CapFilters, ProductCode
from pillarwatch.llm.embedding_dedup import find_near_duplicate_vectors
from pillarwatch.llm.jaccard_join import find_similar_documents
from pillarwatch.llm.lsh_forest import LSHForest
from tests.llm import brute_force, corpora
from tests.llm.brute_force import collect_by_id

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, id string, ball string"


def test_similar_documents_match_brute_force(untidy):
    rng = random.Random(1)
    cluster_text = corpora.generate_text(rng, 150)
    passage = corpora.generate_text(rng, 80)
    long_text = corpora.generate_text(rng, 30_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        *[cluster_text] * 9,
        cluster_text.replace(" ", "\n"),
        long_text,
        corpora.replace_random_words(rng, long_text, 300),
    ]
    texts += [
        corpora.replace_random_words(rng, cluster_text, rng.randint(1, 4))
        for _ in range(90)
    ]
    texts += [
        f"{passage} {corpora.generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    dense_cluster_text = corpora.generate_text(rng, 400)
    texts += [
        corpora.replace_random_words(rng, dense_cluster_text, rng.choice([1, 1, 1, 8]))
        for _ in range(70)
    ] * 2
    texts += ["la " * count for count in range(1, 9)]
    chain_text = corpora.generate_text(rng, 200)
    texts += [
        chain_text := corpora.replace_random_words(rng, chain_text, 3)
        for _ in range(12)
    ]
    for unique_words in ([f"w{pair}x{n}" for n in range(105)] for pair in range(40)):
        # Sharing 80 of 100 shingles is exactly at the Jaccard threshold; 80 of 101 is just below it.
        texts += [" ".join(unique_words[:size]) for size in (84, 104, 105)]
    texts = corpora.assign_random_ids(rng, texts)
    result = collect_by_id(
        find_similar_documents(untidy(texts), slice_rows=8),
        "n_links",
        "class_id",
        "kept",
    )
    assert result == brute_force.summarize_components(
        list(texts), brute_force.find_similar_pairs(texts)
    )


def test_counts_near_duplicate_cluster_without_pairwise_comparison(
    documents, monkeypatch
):
    rng = random.Random(2)
    original_tile_links = jaccard_join.tile_links
    tile_counts = []
    base_text = corpora.generate_text(rng, 110)

    def spy_tile_links(tiles, comparison):
        tile_counts.append(tiles.count())
        return original_tile_links(tiles, comparison)

    monkeypatch.setattr(jaccard_join, "tile_links", spy_tile_links)
    result = find_similar_documents(
        documents(
            {n: corpora.replace_random_words(rng, base_text, 1) for n in range(300)}
        ),
        slice_rows=8,
    )
    assert set(collect_by_id(result, "n_links", "class_id").values()) == {(299, 0)}
    assert tile_counts == [0]


def test_shortens_prefixes_until_target_recall_is_reached():
    assert [
        LSHForest(0.8, recall, 1).prefix_lengths()[-1]
        for recall in (0.9, 0.999, 0.99999)
    ] == [8, 6, 5]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(0.05, 0.99999, 1).prefix_lengths()


def generate_vector_with_similarity(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return (
        cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ) * rng.uniform(0.1, 9)


def test_near_duplicate_vectors_match_brute_force(frame):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((300, 64)))
    vectors += [
        generate_vector_with_similarity(rng, vector, cosine)
        for vector in vectors[:100]
        for cosine in (0.9001, 0.8999)
    ]
    vectors += [
        generate_vector_with_similarity(rng, vectors[100], rng.uniform(0.93, 1))
        for _ in range(150)
    ] + [vectors[100]] * 150
    chain_vector = vectors[101]
    vectors += [
        chain_vector := generate_vector_with_similarity(rng, chain_vector, 0.92)
        for _ in range(12)
    ]
    embeddings = np.float32(vectors).astype(float)
    ids = rng.permutation(len(embeddings)).tolist()
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    edges = [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
    ]

    base_vector = embeddings[0].tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [None, *base_vector[1:]],
        [np.nan, *base_vector[1:]],
        [np.inf, *base_vector[1:]],
    ] * 2 + [base_vector[:63]]
    high_dim_rows = [(-20, base_vector * 9), (-21, base_vector * 9)]
    rows = [
        *zip(ids, embeddings.tolist()),
        *zip(range(-len(edge_cases), 0), edge_cases),
        *high_dim_rows,
    ]
    result = find_near_duplicate_vectors(
        frame(EMBEDDING_SCHEMA, [*rows, *rows[:9], (None, base_vector)]).repartition(3),
        slice_rows=40,
    )
    expected = brute_force.summarize_components(
        [vec_id for vec_id, _ in rows], [*edges, (-20, -21)]
    )
    assert collect_by_id(result, "n_links", "component_id", "kept") == expected


def test_list_decoding_finds_all_directions_above_threshold():
    code = ProductCode(blocks=3, words=6, height=3.0)
    scores = np.random.default_rng(3).standard_normal((6, 3, 50), np.float32)
    expected = {
        (column, direction)
        for column in range(50)
        for direction, codewords in enumerate(product(range(6), repeat=3))
        if scores[codewords, range(3), column].sum() >= 3.0
    }
    assert expected and set(zip(*code.decode(scores))) == expected


@pytest.mark.parametrize("dimensions", [3, 64, 700])
def test_cap_filters_for_large_table_have_high_recall_at_threshold(dimensions):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((1500, dimensions)) + 1
    vectors = np.vstack(
        [
            base_vectors,
            [
                generate_vector_with_similarity(rng, vector, 0.9)
                for vector in base_vectors
            ],
        ]
    )
    row_indices, filter_ids = CapFilters(100_000, 0.9, 0.99).passed(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    pair_filter_counts = Counter(
        zip((row_indices % len(base_vectors)).tolist(), filter_ids.tolist())
    )
    assert len(
        {pair for (pair, _), count in pair_filter_counts.items() if count == 2}
    ) >= 0.98 * len(base_vectors)


def test_empty_tables(frame, documents):
    assert find_similar_documents(documents({})).collect() == []
    assert find_near_duplicate_vectors(frame(EMBEDDING_SCHEMA, [])).collect() == []
