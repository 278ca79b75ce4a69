"""Gradient-boosted trees for several classes at once, grown over distributed rows.

Each round fits one regression tree per class to the gradients of the softmax loss,
so all classes share one model and its probabilities sum to 1.  Feature values are
put into quantile bins once.  For each level of a round's trees, every partition adds up
gradients by node, feature and bin.  Each node's sums meet in one task, which picks its
split; the splits alone reach the Spark driver.

Rows live in blocks of arrays, one for each partition, together with their scores
so far.  Blocks are renewed each round from the ones before and checkpointed at
intervals, so a lost executor costs a few rounds of its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.session import scratch_root

ROWS_PER_BLOCK = 1 << 18
CHECKPOINT_ROUNDS = 50
SUM_UNIT = 2.0**-30


@dataclass
class BoostedParams:
    rounds: int = 400
    max_depth: int = 6
    step_size: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    max_bins: int = 64
    # Least sum of second derivatives in a child, and the penalty on leaf values.
    min_child_weight: float = 1.0
    penalty: float = 1.0
    seed: int = 42


@dataclass
class Trees:
    """Trees of one depth as arrays; the children of node i are 2i + 1 and 2i + 2.

    ``feature`` is -1 at leaves.  A row goes right if its value is over ``limit``, which
    is the same as its bin being over ``split``.
    """

    feature: np.ndarray
    split: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def empty(cls, count: int, depth: int) -> Trees:
        shape = (count, (2 << depth) - 1)
        return cls(np.full(shape, -1, np.int16), np.zeros(shape, np.int16), *(np.zeros(shape) for _ in range(3)))

    def leaves(self, tree: int, values: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The node of one tree that each row of ``values`` ends in."""
        feature, limit = self.feature[tree], limits[tree]
        node, rows = np.zeros(len(values), dtype=np.int64), np.arange(len(values))
        while True:
            rows = rows[feature[node[rows]] >= 0]
            if not len(rows):
                return node
            here = node[rows]
            node[rows] = 2 * here + 1 + (values[rows, feature[here]] > limit[here])


@dataclass
class _Block:
    """Rows of one partition: bins, class, a number for sampling, and scores by class."""

    bins: np.ndarray
    label: np.ndarray
    number: np.ndarray
    scores: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads whole numbers evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bin_limits(rows: DataFrame, features: int, max_bins: int) -> list[np.ndarray]:
    """Quantiles of each feature: the limits between its bins."""
    shares = [i / max_bins for i in range(1, max_bins)]
    found = rows.agg(*[F.percentile_approx(F.get("features", F.lit(i)), shares).alias(str(i)) for i in range(features)])
    return [np.unique(np.array(limits, dtype=np.float64)) for limits in found.first()]


def _blocks(rows: DataFrame, limits: list[np.ndarray], classes: int) -> RDD:
    """The rows as one block for each partition."""

    def put_in_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
            bins = [np.searchsorted(limit, column).astype(np.uint8) for limit, column in zip(limits, values.T)]
            arrays = [np.stack(bins, axis=1), batch["label_index"].to_numpy().astype(np.int8), batch["match_id"].to_numpy()]
            yield pa.RecordBatch.from_pydict({name: [a.tobytes()] for name, a in zip(("bins", "label", "number"), arrays)})

    def merge(parts: Iterator) -> Iterator[_Block]:
        found = [(r["bins"], r["label"], r["number"]) for r in parts]
        if found:
            bins, label, number = (b"".join(column) for column in zip(*found))
            label = np.frombuffer(label, dtype=np.int8)
            yield _Block(
                np.frombuffer(bins, dtype=np.uint8).reshape(len(label), -1),
                label,
                mixed(np.frombuffer(number, dtype=np.int64).astype(np.uint64)),
                np.zeros((len(label), classes)),
            )

    return rows.mapInArrow(put_in_bins, "bins binary, label binary, number binary").rdd.mapPartitions(merge)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _gradient_sums(block: _Block, trees: Trees, open_nodes: list[tuple[int, int]], bins: int, salt: int, share: float) -> np.ndarray:
    """First and second derivatives of the loss, summed by open node, feature and bin."""
    drawn = mixed(block.number ^ np.uint64(salt)) < np.uint64(int(share * (1 << 64 - 1)) * 2)
    rows = np.flatnonzero(drawn)
    held, sure = block.bins[rows], _probabilities(block.scores[rows])
    features = held.shape[1]
    sums = np.zeros((2, len(open_nodes), features, bins))
    for tree in {tree for tree, _ in open_nodes}:
        place = np.full(trees.feature.shape[1], -1)
        for i, (of_tree, node) in enumerate(open_nodes):
            if of_tree == tree:
                place[node] = i
        slot = place[trees.leaves(tree, held, trees.split)]
        inside = np.flatnonzero(slot >= 0)
        p = sure[inside, tree]
        slopes = p - (block.label[rows[inside]] == tree)
        cells = (slot[inside, None] * features + np.arange(features)) * bins + held[inside]
        for i, exact in enumerate((slopes, 2 * p * (1 - p))):
            # Multiples of one unit add up to the same number in any order.
            weights = np.round(exact / SUM_UNIT) * SUM_UNIT
            sums[i] += np.bincount(cells.ravel(), np.repeat(weights, features), sums[i].size).reshape(sums[i].shape)
    return sums


def _choose_split(sums: np.ndarray, allowed: np.ndarray, params: BoostedParams) -> tuple[float, int, int, np.ndarray, np.ndarray]:
    """Gain, feature and bin of the best split of a node, and both children's derivatives."""
    left = np.cumsum(sums, axis=2)[:, :, :-1]
    whole = sums.sum(axis=2)[:, :, None]
    right = whole - left
    worth = lambda s: s[0] ** 2 / (s[1] + params.penalty)
    gain = worth(left) + worth(right) - worth(whole)
    gain[(left[1] < params.min_child_weight) | (right[1] < params.min_child_weight) | ~allowed[:, None]] = -np.inf
    feature, at = np.unravel_index(gain.argmax(), gain.shape)
    return float(gain[feature, at]), int(feature), int(at), left[:, feature, at], right[:, feature, at]


def _best_splits(
    blocks: RDD, trees: Trees, open_nodes: list[tuple[int, int]], bins: int, salt: int, allowed: np.ndarray, params: BoostedParams
) -> dict[int, tuple]:
    """The best split of each open node, chosen where its sums meet: only splits reach the Spark driver."""

    def node_sums(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
        sums = _gradient_sums(block, trees, open_nodes, bins, salt, params.row_share)
        return ((i, sums[:, i]) for i in range(len(open_nodes)))

    found = blocks.flatMap(node_sums)
    if blocks.getNumPartitions() > 1:
        found = found.reduceByKey(np.add, min(blocks.getNumPartitions(), len(open_nodes)))
    return dict(found.map(lambda kv: (kv[0], _choose_split(kv[1], allowed[open_nodes[kv[0]][0]], params))).collect())


def _renewed(blocks: RDD, trees: Trees) -> RDD:
    """The blocks with the scores of one more round."""

    def add(block: _Block) -> _Block:
        gained = [trees.value[k][trees.leaves(k, block.bins, trees.split)] for k in range(len(trees.value))]
        return replace(block, scores=block.scores + np.stack(gained, axis=1))

    return blocks.map(add)


def _grow(blocks: RDD, limits: list[np.ndarray], classes: int, number: int, params: BoostedParams) -> Trees:
    """One tree for each class, level by level."""
    rng = np.random.default_rng([params.seed, number])
    salt = int(rng.integers(1 << 63))
    features = len(limits)
    allowed = np.zeros((classes, features), dtype=bool)
    for row in allowed:
        row[rng.permutation(features)[: max(1, round(params.feature_share * features))]] = True
    trees = Trees.empty(classes, params.max_depth)
    bins = max(len(limit) for limit in limits) + 1
    open_nodes = [(tree, 0) for tree in range(classes)]
    for _ in range(params.max_depth):
        splits = _best_splits(blocks, trees, open_nodes, bins, salt, allowed, params)
        grown = []
        for i, (tree, node) in enumerate(open_nodes):
            gain, feature, at, *children = splits[i]
            if gain > 1e-6:
                trees.feature[tree, node], trees.split[tree, node] = feature, at
                trees.limit[tree, node], trees.gain[tree, node] = limits[feature][at], gain
                for child, (slope, curve) in enumerate(children, 2 * node + 1):
                    trees.value[tree, child] = -params.step_size * slope / (curve + params.penalty)
                    grown.append((tree, child))
            elif node == 0:
                slope, curve = np.add(*children)
                trees.value[tree, 0] = -params.step_size * slope / (curve + params.penalty)
        open_nodes = grown
        if not open_nodes:
            break
    return trees


class BoostedTrees:
    """A fitted model: ``classes`` trees for each round."""

    def __init__(self, trees: Trees, classes: int) -> None:
        self.trees, self.classes = trees, classes

    def probabilities(self, features: Column | str) -> Column:
        """One probability for each class, as an array that sums to 1."""
        trees, classes = self.trees, self.classes

        @F.pandas_udf("array<double>")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                scores = np.zeros((len(batch), classes))
                if len(batch):
                    values = np.stack(batch.to_list())
                    for tree in range(len(trees.value)):
                        scores[:, tree % classes] += trees.value[tree][trees.leaves(tree, values, trees.limit)]
                yield pd.Series(list(_probabilities(scores)))

        return score(features)

    def mean_gains(self, features: int) -> list[float]:
        """Mean gain of the splits on each feature, over all trees, scaled to sum to 1."""
        inner = self.trees.feature >= 0
        on = self.trees.feature[inner]
        total = np.bincount(on, self.trees.gain[inner], features)
        mean = total / np.maximum(np.bincount(on, minlength=features), 1)
        return (mean / mean.sum() if mean.sum() > 0 else np.full(features, 1 / features)).tolist()


def fit_boosted_trees(rows: DataFrame, features: int, classes: int, params: BoostedParams) -> BoostedTrees:
    """Fits the model to rows with ``match_id``, ``features`` and ``label_index``.

    The fit depends on the rows and the seed alone: rows are laid out by ``match_id``,
    and sampled by a hash of it.
    """
    if params.max_bins > 256:
        raise ValueError("at most 256 bins fit a byte")
    scratch_root(rows.sparkSession)
    limits = bin_limits(rows, features, params.max_bins)
    partitions = math.ceil(max(rows.count(), 1) / ROWS_PER_BLOCK)
    laid_out = rows.select("match_id", "features", "label_index").repartition(partitions, "match_id")
    blocks = _blocks(laid_out.sortWithinPartitions("match_id"), limits, classes)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    rounds, older = [], None
    for number in range(params.rounds):
        rounds.append(_grow(blocks, limits, classes, number, params))
        # Growing has stored these blocks, so those they came from can go.
        if older is not None:
            older.unpersist()
        older, blocks = blocks, _renewed(blocks, rounds[-1]).persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            blocks.checkpoint()
    older.unpersist()
    joined = Trees(*(np.concatenate([getattr(t, name) for t in rounds]) for name in Trees.__dataclass_fields__))
    return BoostedTrees(joined, classes)
