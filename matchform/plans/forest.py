"""Random forests grown and applied over distributed rows.

Deep forests hold about as many nodes as there are training rows, for every tree.
So neither the rows nor the trees ever meet in one place:

* While a node holds more than ``PART_ROWS`` rows, partitions add up its classes by
  feature and bin, and only the chosen splits reach the Spark driver.
* The rows of each smaller node then go to one task, which grows everything below it.
  These parts of trees are stored in the shared checkpoint folder.
* Rows to be scored are sent to the parts they fall into, and each row's class
  shares are averaged over the trees.

Feature values are put into quantile bins once.  Bootstrap counts come from a hash of
each row, so the fit depends on the rows and the seed alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.plans.boosting import bin_limits, mixed
from matchform.session import materialize

PART_ROWS = 1 << 17
ROWS_PER_BLOCK = 1 << 14
# Rows that may meet at one part of a tree when they are scored.
SCORED_AT_ONCE = 1 << 21
# Nodes with fewer rows than this on average leave most bins empty, so that their rows are sorted instead.
SMALL_NODE_ROWS = 100
# Nodes whose splits are compared in one step, so that their sums stay in the processor's cache.
NODES_AT_ONCE = 128
# Importances are added up as whole numbers, which gives the same sum in any order.
GAIN_UNIT = 1 << 20

# How often a bootstrap sample holds a row follows a Poisson distribution with mean 1.
DRAWN_UP_TO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
DRAWN_BITS = len(DRAWN_UP_TO).bit_length()


@dataclass
class ForestParams:
    num_trees: int = 300
    # None: nodes are split for as long as a split is allowed.
    max_depth: int | None = None
    min_instances_per_node: int = 2
    min_instances_per_split: int = 5
    max_bins: int = 32
    seed: int = 42
    feature_subset: str | None = None


@dataclass
class Nodes:
    """A tree or a part of one; node 0 is its root.

    A row goes from an inner node to ``child``, or to the node after it if its bin is
    over ``split``.  At leaves, ``feature`` is -1 and ``child`` the place in ``shares``.
    """

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    shares: np.ndarray

    @classmethod
    def leaf(cls, counts: np.ndarray) -> Nodes:
        shares = (counts / max(counts.sum(), 1)).astype(np.float32)
        return cls(np.full(1, -1, np.int16), np.zeros(1, np.uint8), np.zeros(1, np.int32), shares[None])

    @classmethod
    def unpack(cls, row, classes: int) -> Nodes:
        kinds = (np.int16, np.uint8, np.int32, np.float32)
        found = [np.frombuffer(getattr(row, f.name), kind) for f, kind in zip(fields(cls), kinds)]
        return cls(*found[:3], found[3].reshape(-1, classes))

    def pack(self) -> dict[str, bytes]:
        return {f.name: getattr(self, f.name).tobytes() for f in fields(self)}

    def ends(self, held: np.ndarray) -> np.ndarray:
        """The leaf that each row of bins falls into."""
        at, rows = np.zeros(len(held), dtype=np.int32), np.arange(len(held))
        while len(rows):
            here = at[rows]
            inner = self.feature[here] >= 0
            rows, here = rows[inner], here[inner]
            at[rows] = self.child[here] + (held[rows, self.feature[here]] > self.split[here])
        return at


def _drawn(number: np.ndarray, salt: int) -> np.ndarray:
    """How often one tree's bootstrap sample holds each row."""
    even = (mixed(number ^ np.uint64(salt)) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(DRAWN_UP_TO, even, side="right").astype(np.uint8)


def _tried_features(rng: np.random.Generator, nodes: int, features: int, tried: int) -> np.ndarray:
    """The features that each node may be split by."""
    return rng.random((nodes, features)).argsort(axis=1)[:, :tried]


def _class_sums(near: np.ndarray, label: np.ndarray, weight: np.ndarray, slot: np.ndarray, shape: tuple) -> np.ndarray:
    """Rows by class, node, tried feature and bin.

    ``slot`` is each row's node, and ``near`` holds the bins of the features tried there,
    one line for each place among them.
    """
    classes, nodes, _, bins = shape
    first, weight = (label.astype(np.int64) * nodes + slot) * bins, weight.astype(np.float64)
    sums = [np.bincount(first + line, weight, classes * nodes * bins).reshape(classes, nodes, bins) for line in near]
    return np.stack(sums, axis=2)


def _best_splits(sums: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node: gain in Gini impurity times rows, place of the feature, bin, and the left child's classes."""
    nodes = sums.shape[1]
    gain, column, at = np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    lower = np.zeros((nodes, len(sums)))
    for start in range(0, nodes, NODES_AT_ONCE):
        some = slice(start, start + NODES_AT_ONCE)
        running = np.cumsum(sums[:, some], axis=3)
        left, whole = running[..., :-1], running[..., -1:]
        right = whole - left
        n_left, n_right = left.sum(axis=0), right.sum(axis=0)
        worth = (left**2).sum(axis=0) / np.maximum(n_left, 1) + (right**2).sum(axis=0) / np.maximum(n_right, 1)
        worth -= (whole**2).sum(axis=0) / np.maximum(whole.sum(axis=0), 1)
        worth[(n_left < least) | (n_right < least)] = 0.0
        flat = worth.reshape(len(worth), -1)
        best, each = flat.argmax(axis=1), np.arange(len(flat))
        gain[some] = flat[each, best]
        column[some], at[some] = np.divmod(best, worth.shape[2])
        lower[some] = left[:, each, column[some], at[some]].T
    return gain, column, at, lower


def _may_split(counts: np.ndarray, params: ForestParams) -> np.ndarray:
    total = counts.sum(axis=1)
    return (total >= max(params.min_instances_per_split, 2 * params.min_instances_per_node)) & (counts.max(axis=1) < total)


def _sorted_splits(
    near: np.ndarray, label: np.ndarray, weight: np.ndarray, slot: np.ndarray, counts: np.ndarray, bins: int, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``_best_splits``, for many small nodes: its work grows with their rows, not with nodes times bins.

    Classes are counted side by side in one whole number.
    """
    (nodes, classes), width = counts.shape, len(near)
    for_class, for_bin, for_column = (max(n - 1, 1).bit_length() for n in (classes, bins, width))
    for_row = for_class + DRAWN_BITS
    kind = np.uint32 if nodes.bit_length() + for_column + for_bin + for_row <= 32 else np.uint64
    row = (slot.astype(kind) << kind(for_column + for_bin + for_row)) | (label.astype(kind) << kind(DRAWN_BITS)) | weight
    keys = near.astype(kind)
    keys <<= kind(for_row)
    keys |= row
    keys |= (np.arange(width, dtype=kind) << kind(for_bin + for_row))[:, None]
    keys = keys.ravel()
    keys.sort()

    wide = 63 // classes
    each, mask = np.arange(classes) * wide, (1 << wide) - 1
    worth_of = np.arange(1 << for_row)
    worth_of = (worth_of & ((1 << DRAWN_BITS) - 1)) << each.take(worth_of >> DRAWN_BITS, mode="clip")
    whole, total = (counts.astype(np.int64) << each).sum(axis=1), counts.sum(axis=1)
    # Places are numbered up to a power of two, of which only the first ``width`` hold rows.
    before = np.zeros((nodes, 1 << for_column), np.int64)
    before[:, :width] = (np.cumsum(np.repeat(whole, width)) - np.repeat(whole, width)).reshape(nodes, width)
    # A split may follow the last row of each bin.
    cells = keys >> kind(for_row)
    ends = np.flatnonzero(cells[1:] != cells[:-1])
    cells = cells.take(ends).astype(np.int64)
    keys &= kind((1 << for_row) - 1)
    left = np.cumsum(worth_of.take(keys, mode="clip")).take(ends) - before.ravel().take(cells >> for_bin)
    # The product's highest part is the sum of all classes.
    n_left = ((left * int((1 << each).sum())) >> each[-1]) & mask
    n_right = total.astype(np.int64).take(cells >> (for_bin + for_column)) - n_left
    kept = np.flatnonzero((n_left >= least) & (n_right >= least))
    cells, left = cells.take(kept), left.take(kept)
    node = cells >> (for_bin + for_column)

    def purity(side: np.ndarray, rows: np.ndarray) -> np.ndarray:
        held = ((side >> at) & mask for at in each.tolist())
        return sum(n * n for n in held) / rows.take(kept)

    worth = purity(left, n_left)
    worth += purity(whole.take(node) - left, n_right)
    worth -= ((counts**2).sum(axis=1) / np.maximum(total, 1)).take(node)

    found = np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.zeros((nodes, classes))
    if len(kept):
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        found[0][node[starts]] = np.maximum.reduceat(worth, starts)
        best = np.flatnonzero(worth == found[0].take(node))
        # Of equal splits, the first counts.
        best = best[np.append(True, node[best[1:]] != node[best[:-1]])]
        there, cells = node[best], cells[best]
        found[1][there], found[2][there] = (cells >> for_bin) & ((1 << for_column) - 1), cells & ((1 << for_bin) - 1)
        found[3][there] = (left[best, None] >> each) & mask
    return found


def _grow_part(
    rows: np.ndarray, classes: int, bins: int, tried: int, depth: int | None, rng: np.random.Generator, params: ForestParams
) -> tuple[Nodes, np.ndarray]:
    """Everything below one node, level by level, and the gains of its splits by feature.

    ``rows`` hold bins, class and count; ``depth`` is the number of levels still allowed.
    """
    features = rows.shape[1] - 2
    held, label, weight = rows[:, :-2].ravel(), rows[:, -2].copy(), rows[:, -1].copy()
    gains = np.zeros(features, dtype=np.int64)
    counts = np.bincount(label, weight, classes)[None]
    countable = counts.sum() < 1 << 63 // classes
    # Where each row's bins start, and its node.
    start, slot = np.arange(len(rows)) * features, np.zeros(len(rows), dtype=np.int64)
    levels, leaves, made, leaf_count = [], [], 1, 0
    while len(counts):
        feature = np.full(len(counts), -1, np.int16)
        split, child = np.zeros(len(counts), np.uint8), np.zeros(len(counts), np.int32)
        chosen = np.flatnonzero(_may_split(counts, params)) if depth is None or len(levels) < depth else np.zeros(0, np.int64)
        below = np.zeros((0, classes))
        if len(chosen):
            # Rows at leaves have a negative slot, which the last two places stand for.
            place = np.full(len(counts) + 2, -1)
            place[chosen] = np.arange(len(chosen))
            slot = place[slot]
            kept = slot >= 0
            if not kept.all():
                start, label, weight, slot = start[kept], label[kept], weight[kept], slot[kept]
            columns = _tried_features(rng, len(chosen), features, tried)
            near = np.stack([held.take(line.take(slot, mode="clip") + start, mode="clip") for line in columns.T.copy()])
            if countable and len(slot) < SMALL_NODE_ROWS * len(chosen):
                gain, column, at, lower = _sorted_splits(near, label, weight, slot, counts[chosen], bins, params.min_instances_per_node)
            else:
                sums = _class_sums(near, label, weight, slot, (classes, len(chosen), tried, bins))
                gain, column, at, lower = _best_splits(sums, params.min_instances_per_node)
            good = gain > 1e-7
            by = columns[np.arange(len(chosen)), column]
            inner = chosen[good]
            feature[inner], split[inner] = by[good], at[good]
            child[inner] = made + 2 * np.arange(len(inner))
            np.add.at(gains, by[good], np.rint(gain[good] * GAIN_UNIT).astype(np.int64))
            below = np.stack([lower[good], counts[inner] - lower[good]], axis=1).reshape(-1, classes)
            # Each row moves on to its child's place in the next level.
            first = np.where(good, 2 * (np.cumsum(good) - 1), -2)
            above = held.take(start + by.take(slot, mode="clip"), mode="clip") > at.astype(np.uint8).take(slot, mode="clip")
            slot = first.take(slot, mode="clip") + above
        ended = feature < 0
        child[ended] = leaf_count + np.arange(ended.sum())
        leaves.append(counts[ended] / counts[ended].sum(axis=1, keepdims=True))
        levels.append((feature, split, child))
        leaf_count += int(ended.sum())
        made += len(below)
        counts = below
    return Nodes(*(np.concatenate(a) for a in zip(*levels)), np.concatenate(leaves).astype(np.float32)), gains


def _in_bins(batch: pa.RecordBatch, limits: list[np.ndarray]) -> np.ndarray:
    values = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.stack([np.searchsorted(limit, column).astype(np.uint8) for limit, column in zip(limits, values.T)], axis=1)


def _packed_rows(rows: DataFrame, limits: list[np.ndarray]) -> DataFrame:
    """The training rows as blocks: bins, class and a number for sampling."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                part = batch.slice(start, ROWS_PER_BLOCK)
                label = part["label_index"].to_numpy().astype(np.uint8)
                arrays = {"bins": _in_bins(part, limits), "label": label, "number": part["number"].to_numpy()}
                yield pa.RecordBatch.from_pydict({name: [a.tobytes()] for name, a in arrays.items()})

    numbered = rows.select("features", "label_index", F.xxhash64("match_id", "features", "label_index").alias("number"))
    return materialize(numbered.mapInArrow(pack, "bins binary, label binary, number binary"), "forest-rows")


def _unpacked(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in batch.to_pylist():
            held = np.frombuffer(block["bins"], np.uint8).reshape(-1, features)
            yield held, np.frombuffer(block["label"], np.uint8), np.frombuffer(block["number"], np.int64).astype(np.uint64)


class _Tops:
    """The upper nodes of all trees, which hold too many rows for one task."""

    def __init__(self, trees: int, classes: int) -> None:
        self.trees = [Nodes.leaf(np.zeros(classes)) for _ in range(trees)]
        self.depth = [np.zeros(1, np.int32) for _ in range(trees)]
        # Large nodes that no split improves.
        self.leaves: list[tuple[int, int, np.ndarray]] = []
        self.gains: list[tuple[int, int, int]] = []

    def split(self, tree: int, node: int, feature: int, at: int, gain: float) -> int:
        """Splits a node and returns its first child."""
        top = self.trees[tree]
        first = len(top.feature)
        top.feature[node], top.split[node], top.child[node] = feature, at, first
        self.trees[tree] = Nodes(
            np.append(top.feature, np.full(2, -1, np.int16)),
            np.append(top.split, np.zeros(2, np.uint8)),
            np.append(top.child, np.zeros(2, np.int32)),
            top.shares,
        )
        self.depth[tree] = np.append(self.depth[tree], np.full(2, self.depth[tree][node] + 1, np.int32))
        self.gains.append((tree, feature, round(gain * GAIN_UNIT)))
        return first


def _grow_tops(blocks: DataFrame, count: int, features: int, classes: int, bins: int, tried: int, salts: list[int], params: ForestParams) -> _Tops:
    """Splits all nodes that hold more than ``PART_ROWS`` rows, one level of all trees at a time."""
    tops = _Tops(params.num_trees, classes)
    wide = {tree: [0] for tree in range(params.num_trees)} if count > PART_ROWS else {}
    level = 0
    while wide and (params.max_depth is None or level < params.max_depth):
        rng = np.random.default_rng([params.seed, level])
        columns = {tree: _tried_features(rng, len(nodes), features, tried) for tree, nodes in wide.items()}
        trees, least = tops.trees, params.min_instances_per_node

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {tree: np.zeros((classes, len(nodes), tried, bins)) for tree, nodes in wide.items()}
            for held, label, number in _unpacked(batches, features):
                for tree, nodes in wide.items():
                    place = np.full(len(trees[tree].feature), -1)
                    place[nodes] = np.arange(len(nodes))
                    slot, weight = place[trees[tree].ends(held)], _drawn(number, salts[tree])
                    rows = np.flatnonzero((slot >= 0) & (weight > 0))
                    near = held[rows, columns[tree].T[:, slot[rows]]]
                    sums[tree] += _class_sums(near, label[rows], weight[rows], slot[rows], sums[tree].shape)
            for tree, found in sums.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "sums": [found.tobytes()]})

        def choose(found: pd.DataFrame) -> pd.DataFrame:
            tree = int(found["tree"].iloc[0])
            sums = sum(np.frombuffer(part) for part in found["sums"]).reshape(classes, -1, tried, bins)
            gain, column, at, lower = _best_splits(sums, least)
            by = columns[tree][np.arange(len(gain)), column]
            whole = sums[:, :, 0].sum(axis=2).T
            table = {"tree": tree, "node": wide[tree], "feature": by, "at": at, "gain": gain}
            return pd.DataFrame(table | {"lower": list(lower), "upper": list(whole - lower)})

        schema = "tree int, node int, feature int, at int, gain double, lower array<double>, upper array<double>"
        found = blocks.mapInArrow(add_up, "tree int, sums binary").groupBy("tree").applyInPandas(choose, schema)
        grown: dict[int, list[int]] = {}
        for r in sorted(found.collect(), key=lambda r: (r["tree"], r["node"])):
            if r["gain"] <= 1e-7:
                tops.leaves.append((r["tree"], r["node"], np.add(r["lower"], r["upper"])))
                continue
            first = tops.split(r["tree"], r["node"], r["feature"], r["at"], r["gain"])
            large = [first + i for i, side in enumerate((r["lower"], r["upper"])) if sum(side) > PART_ROWS]
            if large:
                grown.setdefault(r["tree"], []).extend(large)
        wide, level = grown, level + 1
    return tops


PART_COLUMNS = "tree int, root int, feature binary, split binary, child binary, shares binary, gains array<bigint>"


def _grow_parts(blocks: DataFrame, tops: _Tops, features: int, classes: int, bins: int, tried: int, salts: list[int], params: ForestParams) -> DataFrame:
    """Sends the rows of every node left by ``_grow_tops`` to one task and grows the rest of the tree there."""
    trees, depths = tops.trees, tops.depth
    ended = {(tree, node) for tree, node, _ in tops.leaves}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, label, number in _unpacked(batches, features):
            described = np.column_stack([held, label])
            for tree, top in enumerate(trees):
                weight = _drawn(number, salts[tree])
                rows = np.flatnonzero(weight)
                roots, starts = np.zeros(min(len(rows), 1), np.int32), np.zeros(1, np.int64)
                if len(top.feature) > 1:
                    root = top.ends(held[rows])
                    order = np.argsort(root, kind="stable")
                    rows = rows[order]
                    roots, starts = np.unique(root[order], return_index=True)
                table = np.column_stack([described[rows], weight[rows]])
                pieces = [(r, piece.tobytes()) for r, piece in zip(roots.tolist(), np.split(table, starts[1:])) if (tree, r) not in ended]
                if pieces:
                    columns = [pa.array([tree] * len(pieces), pa.int32()), pa.array([r for r, _ in pieces], pa.int32())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([p for _, p in pieces])], ["tree", "root", "rows"])

    def grow(found: pd.DataFrame) -> pd.DataFrame:
        tree, root = int(found["tree"].iloc[0]), int(found["root"].iloc[0])
        rows = np.frombuffer(b"".join(found["rows"]), np.uint8).reshape(-1, features + 2)
        depth = None if params.max_depth is None else params.max_depth - int(depths[tree][root])
        rng = np.random.default_rng([params.seed, tree, root, 1])
        nodes, gains = _grow_part(rows, classes, bins, tried, depth, rng, params)
        return pd.DataFrame([{"tree": tree, "root": root, **nodes.pack(), "gains": gains}])

    dealt = blocks.mapInArrow(deal, "tree int, root int, rows binary")
    # Few bytes mean much work here, so partitions are not to be joined by their size.  Two or so
    # trees in each let cores that finish early take over work.
    tasks = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), params.num_trees // 2)
    parts = dealt.repartition(tasks, "tree", "root").groupBy("tree", "root").applyInPandas(grow, PART_COLUMNS)
    if tops.leaves:
        leaves = [(tree, root, *Nodes.leaf(counts).pack().values(), [0] * features) for tree, root, counts in tops.leaves]
        parts = parts.union(blocks.sparkSession.createDataFrame(leaves, PART_COLUMNS))
    return materialize(parts, "forest-parts")


class Forest:
    """A fitted forest: the upper nodes of its trees, and a stored table of the parts below."""

    def __init__(self, tops: _Tops, parts: DataFrame, limits: list[np.ndarray], classes: int) -> None:
        self.tops, self.parts, self.limits, self.classes = tops, parts, limits, classes

    def with_probabilities(self, rows: DataFrame, name: str) -> DataFrame:
        """Adds the mean class shares of the leaves that each row's ``features`` fall into."""
        trees, limits, classes = self.tops.trees, self.limits, self.classes
        # A small table comes in one partition, which would leave the work to one task.
        spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        rows = materialize(spread.withColumn("_row", F.monotonically_increasing_id()), "rows-to-score")
        groups = max(1, math.ceil(rows.count() / SCORED_AT_ONCE))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                held, number = _in_bins(batch, limits), batch["_row"].to_numpy()
                group = int(mixed(number[:1].astype(np.uint64))[0] % np.uint64(groups))
                for tree, top in enumerate(trees):
                    root = top.ends(held)
                    order = np.argsort(root, kind="stable")
                    roots, starts = np.unique(root[order], return_index=True)
                    pieces = np.split(order, starts[1:])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "tree": pa.array([tree] * len(roots), pa.int32()),
                            "root": pa.array(roots, pa.int32()),
                            "group": pa.array([group] * len(roots), pa.int32()),
                            "number": [number[p].tobytes() for p in pieces],
                            "bins": [held[p].tobytes() for p in pieces],
                        }
                    )

        def score(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
            if asked.empty:
                return pd.DataFrame({"block": [], "tree": [], "place": [], "shares": []})
            nodes = Nodes.unpack(next(part.itertuples()), classes)
            number = np.frombuffer(b"".join(asked["number"]), np.int64)
            held = np.frombuffer(b"".join(asked["bins"]), np.uint8).reshape(len(number), -1)
            shares = nodes.shares[nodes.child[nodes.ends(held)]]
            order = np.argsort(number)
            block, place = np.divmod(number[order], ROWS_PER_BLOCK)
            blocks, starts = np.unique(block, return_index=True)
            places = [p.tobytes() for p in np.split(place.astype(np.uint16), starts[1:])]
            found = [s.tobytes() for s in np.split(shares[order], starts[1:])]
            return pd.DataFrame({"block": blocks, "tree": int(asked["tree"].iloc[0]), "place": places, "shares": found})

        def average(found: pd.DataFrame) -> pd.DataFrame:
            total = np.zeros((ROWS_PER_BLOCK, classes))
            # In the order of the trees, sums are the same each time.
            for r in found.sort_values("tree").itertuples():
                total[np.frombuffer(r.place, np.uint16)] += np.frombuffer(r.shares, np.float32).reshape(-1, classes)
            place = np.flatnonzero(total.sum(axis=1))
            shares = total[place] / total[place].sum(axis=1, keepdims=True)
            return pd.DataFrame({"_row": int(found["block"].iloc[0]) * ROWS_PER_BLOCK + place, name: list(shares)})

        asked = rows.select("_row", "features").mapInArrow(deal, "tree int, root int, group int, number binary, bins binary")
        parts = self.parts.drop("gains").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        keys = ["tree", "root", "group"]
        found = asked.groupBy(keys).cogroup(parts.groupBy(keys)).applyInPandas(score, "block long, tree int, place binary, shares binary")
        scored = found.groupBy("block").applyInPandas(average, f"_row long, `{name}` array<double>")
        return rows.join(materialize(scored, "scores"), "_row").drop("_row")

    def importances(self) -> np.ndarray:
        """Mean decrease in impurity by feature: shares within each tree, averaged over the trees."""
        features = len(self.limits)
        total = np.zeros((len(self.tops.trees), features), dtype=np.int64)
        for tree, feature, gain in self.tops.gains:
            total[tree, feature] += gain
        sums = [F.sum(F.get("gains", F.lit(i))).alias(str(i)) for i in range(features)]
        for r in self.parts.groupBy("tree").agg(*sums).collect():
            total[r["tree"]] += np.array(r[1:])
        shares = total / np.maximum(total.sum(axis=1, keepdims=True), 1)
        return shares.sum(axis=0)


def fit_random_forest(rows: DataFrame, features: int, classes: int, params: ForestParams) -> Forest:
    """Fits the forest to rows with ``match_id``, ``features`` and ``label_index``."""
    if params.max_bins > 256:
        raise ValueError("at most 256 bins fit a byte")
    tried = min(features, int(params.feature_subset or max(1, math.isqrt(features))))
    limits = bin_limits(rows, features, params.max_bins)
    bins = max(len(limit) for limit in limits) + 1
    salts = np.random.default_rng(params.seed).integers(1 << 63, size=params.num_trees).tolist()
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = _packed_rows(rows.repartition(tasks), limits).repartition(tasks)
    sizes = (features, classes, bins, tried, salts, params)
    tops = _grow_tops(blocks, rows.count(), *sizes)
    return Forest(tops, _grow_parts(blocks, tops, *sizes), limits, classes)
