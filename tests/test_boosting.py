"""Joint boosting: splits against a search over all of them, and fits that do not depend on the layout."""

from __future__ import annotations

import math

import numpy as np
import pytest

from matchform.plans import boosting
from matchform.plans.boosting import BoostedParams


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    found = []
    for i in range(600):
        x = [float(rng.normal()), float(rng.integers(0, 3)), 1.0]
        label = int(np.searchsorted([-0.5, 0.5], x[0] + 0.3 * (x[1] - 1)))
        found.append((i, x, label))
    return spark.createDataFrame(found, "match_id long, features array<double>, label_index int")


def test_a_split_is_the_best_of_all(spark):
    rng = np.random.default_rng(1)
    sums = np.stack([rng.normal(size=(4, 6)), rng.uniform(0, 3, (4, 6))])
    # Every feature adds up to the same whole.
    sums[:, :, -1] += sums[:, :1].sum(axis=2) - sums.sum(axis=2)
    sums[1] = np.abs(sums[1])
    params = BoostedParams()
    allowed = np.array([True, True, False, True])
    gain, feature, at, left, right = boosting._choose_split(sums, allowed, params)
    tried = []
    for f in np.flatnonzero(allowed):
        for b in range(5):
            sides = sums[:, f, : b + 1].sum(axis=1), sums[:, f, b + 1 :].sum(axis=1)
            if min(s[1] for s in sides) >= params.min_child_weight:
                whole = sums[:, f].sum(axis=1)
                worth = [s[0] ** 2 / (s[1] + params.penalty) for s in (*sides, whole)]
                tried.append((worth[0] + worth[1] - worth[2], f, b))
    best = max(tried)
    assert math.isclose(gain, best[0]) and (feature, at) == best[1:]
    assert np.allclose(left + right, sums[:, feature].sum(axis=1))


def test_the_fit_does_not_depend_on_the_layout(spark, rows, monkeypatch):
    params = BoostedParams(rounds=4)
    one = boosting.fit_boosted_trees(rows, 3, 3, params)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    many = boosting.fit_boosted_trees(rows.orderBy("label_index"), 3, 3, params)
    assert np.array_equal(one.trees.feature, many.trees.feature)
    assert np.allclose(one.trees.value, many.trees.value)


def test_classes_share_one_model(spark, rows):
    model = boosting.fit_boosted_trees(rows, 3, 3, BoostedParams(rounds=15, step_size=0.3))
    scored = rows.select("label_index", model.probabilities("features").alias("p")).collect()
    assert all(math.isclose(sum(r["p"]), 1.0, abs_tol=1e-12) for r in scored)
    assert np.mean([int(np.argmax(r["p"])) == r["label_index"] for r in scored]) > 0.95
    gains = model.mean_gains(3)
    assert math.isclose(sum(gains), 1.0) and gains[0] > gains[1] > gains[2] == 0


def test_mean_gain_counts_each_split_once():
    trees = boosting.Trees.empty(2, 2)
    trees.feature[0, :3], trees.gain[0, :3] = [0, 1, 1], [6.0, 1.0, 3.0]
    trees.feature[1, 0], trees.gain[1, 0] = 0, 2.0
    assert np.allclose(boosting.BoostedTrees(trees, 2).mean_gains(3), [4 / 6, 2 / 6, 0])


def test_a_missing_class_and_a_single_row(spark, rows):
    few = rows.filter("label_index < 2")
    model = boosting.fit_boosted_trees(few, 3, 3, BoostedParams(rounds=10, step_size=0.3))
    assert all(r["p"][2] < 0.2 for r in few.select(model.probabilities("features").alias("p")).collect())
    alone = boosting.fit_boosted_trees(rows.limit(1), 3, 3, BoostedParams(rounds=2))
    assert (alone.trees.feature == -1).all()


def test_splits_chosen_from_many_blocks_are_those_of_one(spark, rows):
    params = BoostedParams()
    limits = boosting.bin_limits(rows, 3, params.max_bins)
    bins, allowed = max(map(len, limits)) + 1, np.ones((3, 3), dtype=bool)
    trees, roots = boosting.Trees.empty(3, 2), [(tree, 0) for tree in range(3)]

    def splits(partitions):
        blocks = boosting._blocks(rows.repartition(partitions, "match_id"), limits, 3)
        return boosting._best_splits(blocks, trees, roots, bins, 1, allowed, params)

    one, many = splits(1), splits(5)
    assert sorted(one) == sorted(many) == [0, 1, 2]
    for node, (gain, feature, at, *_) in one.items():
        assert many[node][1:3] == (feature, at) and many[node][0] == gain
