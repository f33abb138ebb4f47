"""Tests that compare sketches, search algorithms and solvers with exact results."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from pillarwatch.analytics import clusters, publishers, sketches, stories
from pillarwatch.operators.graph import connected_components
from pillarwatch.plans import corpus, reports
from pillarwatch.plans import shared_sql as sql
from pillarwatch.schemas import COUNTER_COLUMNS_DDL
from tests.comparison import assert_rows, collect_sorted_rows, connect_duckdb
from tests.examples import article

_ARTICLES_WITH_YEAR_SQL = f"(SELECT *, time[1:4] AS year FROM noun_articles WHERE summary IS NOT NULL AND {sql.VALID_TIME})"
_SCORE_SCHEMA = f"corp string, {COUNTER_COLUMNS_DDL}"


def test_approx_reach_is_close_to_exact_counts(spark, folder, database):
    exact = database.sql(
        f"""SELECT corp, coalesce(year, 'all'), count(*), count(DISTINCT news), count(DISTINCT summary),
                   list_unique(flatten(list({sql.tokens("summary")})))
            FROM {_ARTICLES_WITH_YEAR_SQL} GROUP BY corp, ROLLUP (year)"""
    ).fetchall()
    estimated = collect_sorted_rows(corpus.approx_company_reach(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in sorted(exact)]
    for actual, expected in zip(estimated, sorted(exact)):
        assert all(
            abs(a - b) <= max(0.05 * b, min(b, 2))
            for a, b in zip(actual[3:], expected[3:])
        )


def test_approx_frequent_tokens_are_within_error_bounds(spark, folder, database):
    counts_sql = f"SELECT year::INT, token, count(*), sum(count(*)) OVER (PARTITION BY year) FROM {sql.explode_tokens_subquery(_ARTICLES_WITH_YEAR_SQL)}"
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(corpus.approx_frequent_tokens(spark, folder))
    }
    for year, token, occurrences, total in database.sql(
        f"{counts_sql} GROUP BY year, token"
    ).fetchall():
        if (year, token) in estimated:
            estimate, year_tokens = estimated.pop((year, token))
            assert year_tokens == total
            assert (
                occurrences >= 0.001 * total
                and abs(estimate - occurrences) <= 0.0005 * total
            )
        else:
            assert occurrences < 0.002 * total
    assert not estimated


def test_finds_frequent_tokens_when_vocabulary_exceeds_sketch_size(frame):
    texts = [
        " ".join(f"rare{n}_{k}" for k in range(499)) + " common" for n in range(200)
    ]
    articles = frame(
        "noun_articles",
        [article(n, "c", "202001", text) for n, text in enumerate(texts)],
    )
    [(_, token, occurrences, total)] = collect_sorted_rows(
        sketches.estimate_frequent_tokens(articles)
    )
    assert (token, total) == ("common", 100_000) and abs(occurrences - 200) <= 50


def test_density_quantiles_are_within_rank_error_bounds(spark, folder, database):
    exact = database.sql(f"""WITH dated AS {_ARTICLES_WITH_YEAR_SQL}
            SELECT year::INT, pillar, list_sort(list(hits / len({sql.tokens("summary")})))
            FROM (SELECT *, unnest(['E', 'S', 'G']) AS pillar, unnest([e_hits, s_hits, g_hits]) AS hits
                  FROM {sql.with_hits("dated")})
            WHERE hits > 0 GROUP BY ALL ORDER BY 1, 2""").fetchall()
    estimated = collect_sorted_rows(corpus.approx_hit_density_quantiles(spark, folder))
    assert [row[:3] for row in estimated] == [
        (year, pillar, len(values)) for year, pillar, values in exact
    ]
    for (_, _, n, *quantiles), (_, _, values) in zip(estimated, exact):
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in values[
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )


def _assert_approximate_neighbors(
    result, profiles: dict[str, dict], k: int = 5
) -> None:
    """Check each company's peer count, ranks and cosine similarities, and that at least 90% of peers are true top-k."""
    names = list(profiles)
    terms = sorted({term for profile in profiles.values() for term in profile})
    matrix = np.array(
        [[profiles[name].get(term, 0) for term in terms] for name in names], dtype=float
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    peers, in_top_k = defaultdict(list), []
    for row in sorted(result.collect(), key=lambda row: row.peer_rank):
        peers[row.corp].append(row)
    for name, row in zip(names, matrix @ matrix.T):
        cosines = {peer: value for peer, value in zip(names, row) if peer != name}
        top_k, similarities = sorted(cosines.values(), reverse=True)[:k], [
            row.similarity for row in peers[name]
        ]
        assert [row.peer_rank for row in peers[name]] == list(range(1, len(top_k) + 1))
        assert len({row.peer for row in peers[name]}) == len(top_k)
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [cosines[row.peer] for row in peers[name]], abs=1e-7
        )
        in_top_k += [value >= top_k[-1] - 1e-6 for value in similarities]
    assert sum(in_top_k) >= 0.9 * len(in_top_k)


def _generate_profiles(frame, num_companies: int):
    """Return term profiles as a dict keyed by company and as a normalized DataFrame. A third are identical."""
    rng = random.Random(num_companies)
    profiles = {
        f"c{n}": (
            {1: 1, 2: 1}
            if n % 3 == 0
            else {term: rng.randint(1, 9) for term in rng.sample(range(12), 3)}
        )
        for n in range(num_companies)
    }
    rows = [
        (name, list(p), [hits / math.hypot(*p.values()) for hits in p.values()])
        for name, p in profiles.items()
    ]
    return profiles, frame(
        "corp string, terms array<bigint>, weights array<double>", rows
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_company_peers_meet_recall_threshold(spark, sample_tables, scale):
    profiles = defaultdict(dict)
    folder = f"{sample_tables}/{scale}"
    esg_tokens_sql = f"FROM {sql.explode_tokens_subquery('noun_articles')} WHERE token IN (SELECT term FROM esg_terms)"
    with connect_duckdb(folder) as database:
        for corp, term, hits in database.sql(
            f"SELECT corp, token, count(*) {esg_tokens_sql} GROUP BY ALL"
        ).fetchall():
            profiles[corp][term] = hits
    _assert_approximate_neighbors(corpus.company_peers(spark, folder), profiles)


def _fit_reference_ridge(rows: list[tuple], penalty: float) -> list[tuple]:
    corps, corp_index = np.unique([row[0] for row in rows], return_inverse=True)
    _, publisher_index = np.unique([row[1] for row in rows], return_inverse=True)
    outcome = np.array([row[2] for row in rows], dtype=float)
    design = np.hstack(
        [np.eye(index.max() + 1)[index] for index in (corp_index, publisher_index)]
    )
    gram = design.T @ design + penalty * np.eye(design.shape[1])
    effects = np.linalg.solve(gram, design.T @ (outcome - outcome.mean()))
    return [
        (
            str(corp),
            int((corp_index == n).sum()),
            outcome[corp_index == n].mean(),
            outcome.mean() + effects[n],
        )
        for n, corp in enumerate(corps)
    ]


def test_adjusted_tone_matches_exact_ridge_solution(spark, folder, database):
    query = f"WITH {sql.scored_articles_cte()} SELECT corp, news, prediction FROM classified WHERE news IS NOT NULL"
    expected = _fit_reference_ridge(database.sql(query).fetchall(), 10.0)
    assert_rows(corpus.publisher_adjusted_tone(spark, folder), expected, tolerance=1e-7)


@pytest.mark.parametrize(
    "rows",
    [
        [("a", "p", 1), ("b", "p", 1)],
        [("a", "p", 1)] * 3000 + [("b", "q", 0)] * 2000 + [("b", "p", 1), ("c", "", 0)],
    ],
    ids=["no variance", "nearly separate markets"],
)
def test_publisher_adjustment_converges_on_edge_cases(frame, rows):
    predictions = frame("corp string, news string, prediction int", rows)
    assert_rows(
        publishers.adjust_for_publishers(predictions, 10.0),
        _fit_reference_ridge(rows, 10.0),
        tolerance=1e-7,
    )


def test_clustering_converges_and_is_deterministic(spark, folder, database):
    result = reports.company_profile_clusters(spark, folder)
    shares_sql = ", ".join(
        f"sum(good + bad) FILTER (pillar = '{p}') / sum(good + bad)" for p in "ESG"
    )
    query = f"WITH {sql.CURRENT_SCORES_CTE} SELECT corp, {shares_sql} FROM pillar_scores GROUP BY corp HAVING sum(good + bad) > 0"
    assert_rows(result.drop("cluster"), database.sql(query).fetchall())

    rows = collect_sorted_rows(result)
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(rows)), labels] <= distances.min(axis=1) + 0.005
    ).all()
    assert collect_sorted_rows(reports.company_profile_clusters(spark, folder)) == rows


@pytest.mark.parametrize("points", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_points(frame, points):
    rows = [
        (f"c{n}-{k}", k * (n + 1), 0, k, 0, 0, k)
        for n in range(points)
        for k in (1, 2, 7)
    ]
    result = clusters.cluster_company_profiles(
        frame(_SCORE_SCHEMA, [*rows, ("silent", 0, 0, 0, 0, 0, 0)])
    ).collect()
    assert len(result) == len(rows)
    assert {row.cluster for row in result} == set(range(points))
    assert len({(row.e_mix, row.cluster) for row in result}) == points


def test_connected_components_on_shuffled_path_and_star_graphs(frame):
    path = random.Random(1).sample(range(1000, 1060), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(40)), (500, 500)]
    expected = [(node, 1000) for node in path if node != 1000] + [
        (node, 0) for node in [*range(1, 40), 99]
    ]
    assert_rows(connected_components(frame("a int, b int", edges)), expected)


def test_shared_story_pairs_are_not_duplicated_across_blocks(frame):
    corps_by_story = {
        "wire 1": range(12),
        "wire 2": range(12),
        "local": range(3),
        "own": [0],
    }
    rows = [
        article(0, f"c{corp:02d}", "202001", text)
        for text, corps in corps_by_story.items()
        for corp in corps
    ]
    texts = {
        corp: {text for text, corps in corps_by_story.items() if corp in corps}
        for corp in range(12)
    }
    expected = [
        (
            f"c{a:02d}",
            f"c{b:02d}",
            len(texts[a] & texts[b]),
            len(texts[a] & texts[b]) / len(texts[a] | texts[b]),
        )
        for b in range(12)
        for a in range(b)
    ]
    assert_rows(
        stories.find_shared_story_pairs(frame("raw_articles", rows * 2), block_size=4),
        expected,
    )
