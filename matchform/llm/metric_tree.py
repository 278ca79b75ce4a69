"""Exact top-k search by inner product with M-trees.

Vectors are lifted by one coordinate so that all have the same length; then the
largest inner products are the smallest distances, and the triangle inequality
holds.  Every vector goes to the block of its nearest routing vector (crowded
blocks are split), and each block is stored as an M-tree: pages of child nodes
or of vectors, with covering radii and distances to the parent.

A search is best-first: the page that could hold the closest vector comes next,
and whatever cannot beat the k-th best so far is left out by the stored
distances, before its own distance is computed.  The k best of a small shared
set give every query a bound to start from.  Queries meet blocks in tiles of
bounded size, and the best of all blocks are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import materialize

PAGE = "page int, parent int, router binary, radius double, parent_distance double, leaf boolean, ids binary, members binary, distances binary"
HITS = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """True for vectors without null and non-finite components."""
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(inside, F.lit(False))


def _distance(product: np.ndarray, square_sum: float) -> np.ndarray:
    return np.sqrt(np.maximum(square_sum - 2.0 * product, 0.0))


class Tree:
    """Bulk loads the pages of one block from lifted vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, top: float, page_size: int) -> None:
        self.ids, self.points, self.top, self.page_size = ids, points, top, page_size
        self.lift = np.sqrt(np.maximum(top - np.einsum("ij,ij->i", points, points), 0.0))
        self.rng = np.random.default_rng(len(ids))
        self.pages: list[tuple] = []
        self.grow(np.arange(len(ids)), int(self.rng.integers(len(ids))), -1, 0.0)

    def apart(self, rows: np.ndarray, router: int) -> np.ndarray:
        products = self.points[rows] @ self.points[router] + self.lift[rows] * self.lift[router]
        return _distance(products, 2.0 * self.top)

    def grow(self, rows: np.ndarray, router: int, parent: int, parent_distance: float) -> None:
        distances, page = self.apart(rows, router), len(self.pages)
        leaf = len(rows) <= self.page_size
        held = (self.ids[rows], self.points[rows], distances) if leaf else (rows[:0], rows[:0], rows[:0])
        self.pages.append(
            (page, parent, self.points[router].tobytes(), float(distances.max()), parent_distance, leaf, *(h.tobytes() for h in held))
        )
        if leaf:
            return
        fan = min(16, -(-len(rows) // self.page_size) + 1)
        seeds = self.rng.choice(rows, fan, replace=False)
        nearest = np.stack([self.apart(rows, s) for s in seeds]).argmin(axis=0)
        if np.bincount(nearest).max() > 0.9 * len(rows):
            nearest = np.arange(len(rows)) % fan  # near-equal vectors: any even split will do
        for i, seed in enumerate(seeds):
            if (nearest == i).any():
                self.grow(rows[nearest == i], seed, page, float(self.apart(np.array([seed]), router)[0]))


def search(pages: dict[int, dict], children: dict[int, list[int]], query: np.ndarray, own: int, k: int, floor: float, top: float) -> list[tuple[int, int]]:
    """The k best (score, id) of one tree that reach ``floor``, by best-first search."""
    square_sum = top + float(query @ query)
    slack = 1e-9 * square_sum + 1e-6
    best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first

    def reach() -> float:
        """Vectors farther away than this cannot be among the best."""
        score = max(floor, best[0][0]) if len(best) == k else floor
        return float(np.sqrt(max(square_sum - 2.0 * score + slack, 0.0)))

    root = pages[0]
    to_router = float(_distance(root["router"] @ query, square_sum))
    waiting = [(max(to_router - root["radius"], 0.0), 0, to_router)]
    while waiting:
        nearest, number, to_router = heapq.heappop(waiting)
        limit = reach()
        if nearest > limit:
            break
        page = pages[number]
        if page["leaf"]:
            may = np.abs(page["distances"] - to_router) <= limit + 1e-6 * (1.0 + limit)
            ids, scores = page["ids"][may], page["members"][may] @ query
            good = (scores >= floor) & (ids != own)
            for item in zip(scores[good].astype(np.int64).tolist(), (-ids[good]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
            continue
        for child in children.get(number, []):
            node = pages[child]
            if abs(to_router - node["parent_distance"]) - node["radius"] > limit + 1e-6 * (1.0 + limit):
                continue
            distance = float(_distance(node["router"] @ query, square_sum))
            heapq.heappush(waiting, (max(distance - node["radius"] - 1e-6 * (1.0 + distance), 0.0), child, distance))
    return [(score, -negative) for score, negative in best]


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(rows, -1)


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    page_size: int = 256,
    block_rows: int = 8192,
    tile_queries: int = 1024,
    routers: int = 256,
) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  Components are scaled and
    rounded down to whole numbers; scores are exact while the squared length of
    the scaled vectors stays below 2 ** 52.  A query meets vectors of its own
    length with another ``vec_id``.  Rows without an id or with a null, empty or
    unusable vector take no part; rows that share an id are vectors of their own.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  Only ``routers`` vectors reach the driver.
    """
    spark = vectors.sparkSession

    def whole(rows: DataFrame) -> DataFrame:
        wide = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        wide = wide.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable(F.col("embedding")))
        scaled = F.transform("embedding", lambda x: F.floor(x * F.lit(scale)).cast("double"))
        return wide.select("vec_id", F.size("embedding").alias("dims"), scaled.alias("point"))

    square = F.aggregate("point", F.lit(0.0), lambda s, x: s + x * x)
    points = materialize(whole(vectors).withColumn("square", square), "points")
    tops = {r["dims"]: (r["top"], r["n"]) for r in points.groupBy("dims").agg(F.max("square").alias("top"), F.count(F.lit(1)).alias("n")).collect()}
    shared = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(routers).collect()
    sample = {
        dims: (np.array([r["vec_id"] for r in shared if r["dims"] == dims]), np.array([r["point"] for r in shared if r["dims"] == dims]))
        for dims in {r["dims"] for r in shared}
    }

    @F.pandas_udf("int")
    def nearest_router(point):
        found = np.zeros(len(point), dtype=np.int32)
        sizes = point.map(len).to_numpy()
        for dims in np.unique(sizes):
            if dims in sample:
                rows, (top, n) = np.flatnonzero(sizes == dims), tops[dims]
                ahead = sample[dims][1][: -(-n // block_rows)]
                own = np.stack(point.iloc[rows].to_list())
                lift = np.sqrt(np.maximum(top - (own**2).sum(axis=1), 0.0))
                far = np.sqrt(np.maximum(top - (ahead**2).sum(axis=1), 0.0))
                found[rows] = (own @ ahead.T + np.outer(lift, far)).argmax(axis=1)
        return point.map(len) * 0 + found

    routed = materialize(points.withColumn("router", nearest_router("point")), "routed-points")
    crowds = routed.groupBy("dims", "router").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
    blocks = crowds.withColumn("first", F.sum("parts").over(Window.partitionBy("dims").orderBy("router")) - F.col("parts"))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("parts"))
    placed = routed.join(blocks, ["dims", "router"]).select("vec_id", "dims", "point", (F.col("first") + part).alias("block"))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        tree = Tree(ids, _matrix(table["point"], len(ids)), tops[key[0].as_py()][0], page_size)
        columns = [[key[0].as_py()] * len(tree.pages), [key[1].as_py()] * len(tree.pages), *zip(*tree.pages)]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.float64(), pa.float64(), pa.bool_()] + [pa.binary()] * 3
        names = ["dims", "block", *[c.split()[0] for c in PAGE.split(", ")]]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    trees = materialize(placed.groupBy("dims", "block").applyInArrow(build, f"dims int, block long, {PAGE}"), "tree-pages")

    def find(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(asked) and len(held):
            dims = key[0].as_py()
            top, (known_ids, known) = tops[dims][0], sample.get(dims, (np.empty(0), np.empty((0, dims))))
            pages, children = {}, {}
            for p in held.select([c.split()[0] for c in PAGE.split(", ")]).to_pylist():
                p["router"] = np.frombuffer(p["router"])
                p["ids"], p["distances"] = np.frombuffer(p["ids"], dtype=np.int64), np.frombuffer(p["distances"])
                p["members"] = np.frombuffer(p["members"]).reshape(-1, dims) if p["leaf"] else None
                pages[p["page"]] = p
                children.setdefault(p["parent"], []).append(p["page"])
            for own, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["point"], len(asked))):
                seen = np.sort((known @ query)[known_ids != own])
                floor = float(seen[-k]) if len(seen) >= k else -np.inf
                if not np.isfinite(floor):
                    floor = -float(top + query @ query)
                rows += [(own, vec_id, score) for score, vec_id in search(pages, children, query, own, k, floor, top)]
        columns = zip(*rows) if rows else [[], [], []]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    asked = whole(queries)
    tiles = asked.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / tile_queries).alias("tiles"))
    spread = blocks.groupBy("dims").agg(F.sum("parts").alias("blocks"))
    # Every query goes to every block, and every block's pages to every tile of queries.
    left = asked.join(tiles, "dims").join(spread, "dims").select(
        "vec_id", "dims", "point",
        F.pmod(F.xxhash64("vec_id"), F.col("tiles")).alias("tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
    )
    right = trees.join(tiles, "dims").withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    keys = ["dims", "block", "tile"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(find, HITS)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
