"""Vector operators against brute-force versions, over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from matchform.llm.metric_tree import top_k_inner_products
from matchform.llm.vector_dedup import near_duplicate_vectors, passes_needed

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def points() -> dict[int, list[float]]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    near = [c + 0.1 * rng.normal(size=16) for c in centres for _ in range(12)] + [centres[0]] * 30
    return {i: np.float32(v).tolist() for i, v in enumerate(near)}


@pytest.fixture(scope="module")
def vectors(spark, points):
    odd = [None, [], [None, 1.0], [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v, 0) for i, v in [*points.items(), *enumerate(odd, 1000)]]
    return spark.createDataFrame(rows, SCHEMA)


def test_top_k_is_exact_with_ties(vectors, points):
    got = top_k_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), page_size=16, block_rows=100).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in points.items()}
    want = set()
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_near_duplicates_and_their_links(vectors, points):
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors, window=64).collect()}
    units = np.array(list(points.values()))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    links = linked.sum(axis=1) - 1
    assert all(got[i].n_links <= n for i, n in enumerate(links))
    assert sum(got[i].n_links for i in points) >= 0.9 * links.sum()
    assert all(got[i].component_id == min(np.flatnonzero(linked[i])) or got[i].n_links for i in points)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1005))


def test_empty_tables_give_empty_results(vectors):
    none = vectors.limit(0)
    assert near_duplicate_vectors(none).count() == 0
    assert top_k_inner_products(none, none).count() == 0
    assert top_k_inner_products(none, vectors).count() == 0


def test_links_do_not_depend_on_the_size_of_blocks(vectors, monkeypatch):
    found = []
    for windows in (1, 1000):
        monkeypatch.setattr("matchform.llm.vector_dedup.BLOCK_WINDOWS", windows)
        found.append(sorted(map(tuple, near_duplicate_vectors(vectors, passes=4, window=20).collect())))
    assert found[0] == found[1]


def test_groups_larger_than_a_window_keep_all_links(spark):
    rng = np.random.default_rng(8)
    centres = np.repeat(rng.normal(size=(2, 16)), [500, 300], axis=0)
    points = np.float32(np.concatenate([centres + 0.2 * rng.normal(size=centres.shape), rng.normal(size=(200, 16))]))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(points)], SCHEMA)
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(table, window=8).collect()}
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert all(got[i] <= n for i, n in enumerate(links))
    assert sum(got.values()) >= 0.99 * links.sum()


def test_larger_tables_get_more_passes():
    assert passes_needed(2_000, 512, 0.9) < 16 < passes_needed(4_000_000, 512, 0.9) < passes_needed(1 << 30, 512, 0.9)
