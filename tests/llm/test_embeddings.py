"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import math
from itertools import islice, product

import numpy as np
import pytest

from tests.llm.corpus import (
    LARGE_GRAPH_CONF,
    EMBEDDING_SCHEMA,
    compute_component_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, collect_records, settings
from touchloom.llm.cap_filters import CapFilters
from touchloom.llm.embedding_dedup import near_duplicate_vectors
from touchloom.llm.multi_index import CentroidGrid, build_index
from touchloom.llm.neighbours import calibrate, search
from touchloom.llm.vectors import normalize_rows

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def embeddings(spark, rows):
    df = make_df(spark, list(rows), EMBEDDING_SCHEMA).repartition(3, "vec_id")
    return with_conflicting_columns(
        df, "vector", "cell", "score", "rank", "component_id"
    )


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = {
            id_: float(np.cumsum(vectors[query_id] * vector)[-1])
            for id_, vector in vectors.items()
        }
        top_k = sorted(set(vectors) - {query_id}, key=lambda id_: (-scores[id_], id_))[
            :k
        ]
        neighbours += [
            (query_id, rank, id_, scores[id_]) for rank, id_ in enumerate(top_k, 1)
        ]
    return neighbours


def test_list_decoding_matches_brute_force():
    rng = np.random.default_rng(1)
    codewords = normalize_rows(rng.normal(size=(2, 3, 9, 12))) / 2
    unit_vectors = normalize_rows(rng.normal(size=(50, 12)))
    filter_ids, offsets = CapFilters(codewords, 0.5, np.empty(0), 0).passed(
        unit_vectors
    )
    directions = np.array(
        [sum(words) for code in codewords for words in product(*code)]
    )
    expected = [
        np.flatnonzero(directions @ vector >= 0.5).tolist() for vector in unit_vectors
    ]
    assert [sorted(ids) for ids in np.split(filter_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(("count", "width"), [(50_000, 64), (5_000_000, 384)])
def test_filter_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    count, width
):
    filters = CapFilters.design(count, width, cosine=0.9, recall=0.999, seed=0)
    base, orthogonal = normalize_rows(
        np.random.default_rng(2).laplace(size=(2, 1000, width))
    )
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )

    def compute_collision_rate(others: np.ndarray) -> float:
        filter_lists = (
            np.split(ids, offsets[1:-1])
            for ids, offsets in map(filters.passed, (base, others))
        )
        return np.mean([not set(a).isdisjoint(b) for a, b in zip(*filter_lists)])

    assert compute_collision_rate(0.9 * base + math.sqrt(0.19) * orthogonal) > 0.99
    assert compute_collision_rate(orthogonal) < 0.15


@pytest.mark.parametrize(("block_rows", "values"), [(1024, {}), (40, LARGE_GRAPH_CONF)])
def test_edge_counts_and_components_match_brute_force(spark, block_rows, values):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=24)
    angles = np.arange(10)[:, None] * 0.3
    vector_groups = [
        rng.normal(size=(60, 24)),
        centre + rng.normal(size=(70, 24)) * rng.uniform(0.02, 0.12, (70, 1)),
        np.tile(centre, (30, 1)) * rng.choice([1, 2, 1e200, 1e-200], (30, 1)),
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
    ]
    vectors = rng.permutation(np.concatenate(vector_groups))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]
    with settings(
        spark, values | {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}
    ):
        df = embeddings(spark, enumerate(vectors.tolist()))
        assert to_multiset(
            near_duplicate_vectors(df, block_rows=block_rows)
        ) == to_multiset(expected)


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    base, orthogonal = normalize_rows(
        np.random.default_rng(7).normal(size=(2, 1000, 64))
    )
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.resize([0.9001, 0.8999], (1000, 1))
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000}):
        result_df = near_duplicate_vectors(
            embeddings(spark, enumerate(vectors.tolist()))
        )
        degree_counts = to_multiset(result_df.selectExpr("vec_id % 2 = 0", "n_links"))
    assert degree_counts[True, 1] >= 990
    assert degree_counts[False, 0] == 1000


def test_invalid_vectors_never_match_and_threshold_is_exact(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (None, [1.0]),
        (20, [1.0]),
        (20, [1.0]),
        (20, None),
    ]
    rows += [(21, [0.900001, math.sqrt(0.19)]), (22, [0.899999, -math.sqrt(0.19)])]
    expected = [(n, 0, n, True) for n in (*range(12), 22)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert to_multiset(near_duplicate_vectors(embeddings(spark, rows))) == to_multiset(
        expected
    )


def test_traverse_orders_cells_by_summed_distance():
    rng = np.random.default_rng(4)
    grid = CentroidGrid(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = -(grid.first @ query[:3])[:, None] - grid.second @ query[3:]
    assert (
        list(islice(grid.traverse(query), 99))
        == np.argsort(distances, axis=None).tolist()
    )


def test_exhaustive_search_matches_brute_force_with_ties_and_skew(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(300, 7)) * rng.uniform(0.1, 3, (300, 1))
    matrix[::3] = matrix[0] * 5
    df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(df, cell_rows=8, shard_rows=32)
    assert max(to_multiset(index.entries, "shard").values()) < 60
    result_df = search(
        index, df.filter("vec_id % 10 = 0"), k=6, entries=300, block_queries=8
    )
    expected = brute_force_knn(dict(enumerate(matrix)), range(0, 300, 10), 6)
    assert sorted(tuple(row.values()) for row in collect_records(result_df)) == expected


def test_partial_scan_achieves_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(40, 16))[np.arange(3000) % 39] + rng.normal(
        0, 0.2, (3000, 16)
    )
    df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(df, cell_rows=2, max_sample=1500)
    queries = df.filter("vec_id % 50 = 0")
    calibration = calibrate(index, queries, k=10)
    actual = to_multiset(
        search(index, queries, 10, calibration.entries), "query_id", "vec_id"
    )
    ground_truth = brute_force_knn(dict(enumerate(matrix)), range(0, 3000, 50), 10)
    recall = np.mean(
        [(query_id, id_) in actual for query_id, _, id_, _ in ground_truth]
    )
    assert index.entries.count() == 3000 > 5 * calibration.entries
    assert 0.96 <= recall == pytest.approx(calibration.recall)


def test_search_ignores_invalid_vectors(spark):
    valid_vectors = {
        10: np.array([1.0, 0]),
        11: np.array([-2.0, 1]),
        12: np.array([3.0, 4]),
    }
    rows = [*enumerate(INVALID_VECTORS), (None, [9.0]), (10, [1.0]), (10, [1.0])]
    rows = embeddings(spark, [*rows, (11, [-2.0, 1.0]), (12, [3.0, 4.0])])
    index = build_index(rows)
    result_df = search(index, rows, k=5, entries=calibrate(index, rows, k=5).entries)
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(valid_vectors, valid_vectors, 5)
    )

    empty_index = build_index(rows.filter("vec_id < 10"))
    assert search(
        empty_index, rows, k=5, entries=calibrate(empty_index, rows, k=5).entries
    ).isEmpty()
