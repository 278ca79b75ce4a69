"""The distributed random forest: large nodes split across tasks, the rest grown in parts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.plans import forest


@pytest.fixture(scope="module")
def corners(spark):
    """4,000 rows in four corners of a square: three classes, which no single split can tell apart."""
    x, y = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000
    label = F.when((x > 0.5) & (y > 0.5), 2).when((x > 0.5) | (y > 0.5), 1).otherwise(0)
    rows = spark.range(4000).select(F.col("id").alias("match_id"), F.array(x, y, F.lit(0.0)).alias("features"), label.alias("label_index"))
    return rows.localCheckpoint()


def probabilities(model, rows):
    return {r["match_id"]: tuple(r["p"]) for r in model.with_probabilities(rows, "p").collect()}


def test_nodes_too_large_for_one_task_are_split_first(spark, corners, monkeypatch):
    monkeypatch.setattr(forest, "PART_ROWS", 500)
    settings = forest.ForestParams(num_trees=6, feature_subset="2")
    model = forest.fit_random_forest(corners, 3, 3, settings)
    roots = model.parts.groupBy("tree").count().collect()
    assert len(roots) == 6 and all(r["count"] > 4 for r in roots)
    found = probabilities(model, corners)
    assert len(found) == 4000
    right = sum(int(np.argmax(found[r["match_id"]])) == r["label_index"] for r in corners.collect())
    assert right > 3800
    assert all(abs(sum(p) - 1) < 1e-9 for p in found.values())
    gains = model.importances()
    assert gains[2] == 0 and min(gains[:2]) > 0
    # Neither the order of the rows nor their partitions matter.
    again = forest.fit_random_forest(corners.orderBy(F.desc("match_id")).repartition(3), 3, 3, settings)
    assert probabilities(again, corners) == found


def test_large_nodes_that_nothing_can_split_become_leaves(spark, monkeypatch):
    monkeypatch.setattr(forest, "PART_ROWS", 50)
    rows = spark.range(400).select(F.col("id").alias("match_id"), F.array(F.lit(1.0)).alias("features"), (F.col("id") % 2).cast("int").alias("label_index"))
    found = set(probabilities(forest.fit_random_forest(rows, 1, 3, forest.ForestParams(num_trees=3)), rows).values())
    assert len(found) == 1
    away, draw, home = found.pop()
    assert abs(away - draw) < 0.2 and home == 0


@pytest.mark.parametrize("rows,nodes", [(4, 1), (5, 3)])
def test_a_node_needs_five_rows_to_be_split(rows, nodes):
    table = np.array([[i // 2, i // 2 % 2, 1] for i in range(rows)], dtype=np.uint8)
    grown, _ = forest._grow_part(table, 3, 8, 1, None, np.random.default_rng(1), forest.ForestParams())
    assert len(grown.feature) == nodes


def test_depth_has_no_limit_unless_one_is_set():
    # Classes alternate along one feature, so that only single steps tell them apart.
    table = np.repeat(np.array([[i, i % 2, 3] for i in range(200)], dtype=np.uint8), 2, axis=0)
    whole, _ = forest._grow_part(table, 2, 256, 1, None, np.random.default_rng(1), forest.ForestParams())
    assert set(whole.shares.max(axis=1)) == {1.0}
    flat, _ = forest._grow_part(table, 2, 256, 1, 2, np.random.default_rng(1), forest.ForestParams())
    assert len(flat.feature) <= 7


def random_part(rows):
    """Six features that say nothing about the class, so that nodes are split until few rows are left."""
    rng = np.random.default_rng(7)
    return np.column_stack([rng.integers(32, size=(rows, 6)), rng.integers(3, size=rows), rng.integers(1, 4, size=rows)]).astype(np.uint8)


def test_sums_over_bins_do_not_outgrow_the_rows(monkeypatch):
    made, add_up = [], forest._class_sums
    monkeypatch.setattr(forest, "_class_sums", lambda *args: made.append(np.prod(args[-1])) or add_up(*args))
    forest._grow_part(random_part(6000), 3, 32, 4, None, np.random.default_rng(1), forest.ForestParams())
    assert max(made) < 5 * 6000


@pytest.mark.parametrize("least", [2, 10])
def test_small_nodes_get_the_same_splits_from_sorted_rows(monkeypatch, least):
    settings = forest.ForestParams(min_instances_per_node=least)
    grown = []
    for limit in (0, 1 << 30):
        monkeypatch.setattr(forest, "SMALL_NODE_ROWS", limit)
        grown.append(forest._grow_part(random_part(3000), 3, 32, 4, None, np.random.default_rng(1), settings))
    (summed, gains), (by_rows, same_gains) = grown
    assert summed.pack() == by_rows.pack() and gains.tolist() == same_gains.tolist()
    assert len(summed.feature) > 100


@pytest.mark.parametrize("least", [1, 3])
def test_splits_from_sorted_rows_equal_those_from_sums(least):
    rng = np.random.default_rng(3)
    near, slot = rng.integers(8, size=(4, 900)).astype(np.uint8), rng.integers(60, size=900)
    label, weight = rng.integers(3, size=900).astype(np.uint8), rng.integers(1, 4, size=900).astype(np.uint8)
    sums = forest._class_sums(near, label, weight, slot, (3, 60, 4, 8))
    assert sums[1, 7, 2, 5] == weight[(label == 1) & (slot == 7) & (near[2] == 5)].sum()
    by_rows = forest._sorted_splits(near, label, weight, slot, sums[:, :, 0].sum(axis=2).T, 8, least)
    assert all(np.array_equal(a, b) for a, b in zip(by_rows, forest._best_splits(sums, least)))


def test_rows_of_one_partition_are_scored_by_many_tasks(spark, corners, monkeypatch):
    model = forest.fit_random_forest(corners, 3, 3, forest.ForestParams(num_trees=3))
    stored, store = {}, forest.materialize
    monkeypatch.setattr(forest, "materialize", lambda df, label: stored.setdefault(label, store(df, label)))
    found = probabilities(model, corners.coalesce(1))
    parts = stored["rows-to-score"].groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 1 and len(found) == 4000
