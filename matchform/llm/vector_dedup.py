"""Near-duplicate vectors by sorted projection passes.

In each pass, vectors are ordered lexicographically by their random hyperplane
hashes, one after the other in one number, and each is compared with its
neighbours up to ``window`` places away.  Similar vectors agree on long runs of
hashes and so come close to each other in some pass.  Every vector knows its
place in all passes, so a pair that was already in reach of an earlier pass is
left out and links are counted once, without ever listing the pairs.  Equal
vectors are folded first.

A window cannot hold all neighbours of a vector in a large group.  Vectors that
find several windows full of links are crowded, and pivots are chosen among them
until each has one within the bound.  Whatever is similar to a vector near a pivot lies
within twice the bound's angle of that pivot, so comparing the vectors near a pivot
with all in that wider circle finds every link they have.  Circles are
cut into parts, and each pair of parts is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.llm.components import Forest, connected_components
from matchform.llm.metric_tree import usable
from matchform.operators.ordinal import with_positions
from matchform.session import materialize

HASH_BITS = 62
# A block holds this many windows of places, and the last window of the block before it.
BLOCK_WINDOWS = 8
# A vector with this many windows of links is crowded.
CROWDED_WINDOWS = 4
# Share of pairs just at the bound that all passes together may miss.
MISSED = 0.02
# Crowded vectors drawn at a time to choose pivots from, and rows compared at a time.
DRAWN, ROWS = 1024, 512
ROUNDING = 1e-9


def _matrix(vectors: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """The chosen vectors, all of one length, in double precision."""
    flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(rows), -1)


def _unit_vectors(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def passes_needed(rows: int, window: int, min_cosine: float) -> int:
    """Passes after which a pair just at the bound was in reach with probability 1 - MISSED.

    About log2(rows / window) hashes narrow a table down to one window, and the
    pair must agree on all of them.
    """
    agree = max(1 - math.acos(max(-1.0, min(min_cosine, 1.0))) / math.pi, 0.5)
    meet = agree ** math.log2(max(rows / window, 2))
    return math.ceil(math.log(MISSED) / math.log1p(-meet)) if meet < 1 else 1


def _choose_pivots(crowded: DataFrame, bound: float) -> dict[int, np.ndarray]:
    """Unit vectors by their length, so that every crowded vector has one within the bound."""
    pivots: dict[int, np.ndarray] = {}

    def uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).to_numpy()
            left = np.ones(len(sizes), dtype=bool)
            for dims in set(np.unique(sizes).tolist()) & pivots.keys():
                same = np.flatnonzero(sizes == dims)
                for rows in np.split(same, range(ROWS, len(same), ROWS)):
                    left[rows] = (_unit_vectors(_matrix(batch["embedding"], rows)) @ pivots[dims].T).max(axis=1) < bound
            yield batch.filter(pa.array(left))

    left = crowded
    while drawn := left.orderBy(F.xxhash64("id"), "id").limit(DRAWN).collect():
        for row in drawn:
            unit = _unit_vectors(np.array([row["embedding"]], dtype=np.float64))
            chosen = pivots.get(unit.shape[1], unit[:0])
            if not (chosen @ unit[0] >= bound).any():
                pivots[unit.shape[1]] = np.concatenate([chosen, unit])
        left = crowded.mapInArrow(uncovered, crowded.schema)
    return pivots


def _links_near_pivots(folded: DataFrame, pivots: dict[int, np.ndarray], min_cosine: float, part_rows: int) -> DataFrame:
    """All links of the vectors that have a pivot within the bound, as ``a``, ``b`` and ``links``."""
    bound = min_cosine - ROUNDING
    circle = 2 * bound**2 - 1 - 4 * ROUNDING if bound > 0 else -2.0

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).to_numpy()
            for dims in set(np.unique(sizes).tolist()) & pivots.keys():
                same = np.flatnonzero(sizes == dims)
                for rows in np.split(same, range(ROWS, len(same), ROWS)):
                    cosines = _unit_vectors(_matrix(batch["embedding"], rows)) @ pivots[dims].T
                    row, pivot = np.nonzero(cosines >= circle)
                    # A vector asks for its links at its nearest pivot only.
                    asks = (cosines.argmax(axis=1)[row] == pivot) & (cosines[row, pivot] >= bound)
                    found = batch.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(dims, pa.int32()), len(row)), pa.array(pivot, pa.int32()), pa.array(asks), *found.columns],
                        ["dims", "pivot", "asks", *found.schema.names],
                    )

    inputs = folded.select("id", "copies", "embedding")
    schema = StructType([*StructType.fromDDL("dims int, pivot int, asks boolean").fields, *inputs.schema.fields])
    circles = materialize(inputs.mapInArrow(gather, schema), "pivot-circles")
    parts = F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts")
    # One row per pivot, and the pivots are in the Spark driver's memory already.
    circles = circles.join(F.broadcast(circles.groupBy("dims", "pivot").agg(parts)), ["dims", "pivot"])
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["dims", "pivot", "id", "copies", "embedding"]
    asking = circles.filter("asks").select(*columns, "asks", part.alias("part"), every.alias("other"))
    asked = circles.select(*columns, F.lit(False).alias("asks"), every.alias("part"), part.alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
        asks = table["asks"].to_numpy()
        units = _unit_vectors(_matrix(table["embedding"].combine_chunks(), np.arange(len(ids))))
        asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
        links, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
        for rows in np.split(asking, range(ROWS, len(asking), ROWS)):
            near = (units[rows] @ units[asked].T >= min_cosine) & (ids[rows, None] != ids[asked])
            links[rows] = near @ copies[asked]
            a, b = np.nonzero(near)
            forest.link(rows[a], asked[b])
        return _link_table(ids, links, forest)

    return asking.union(asked).groupBy("dims", "pivot", "part", "other").applyInArrow(compare, "a long, b long, links long")


def _link_table(ids: np.ndarray, links: np.ndarray, forest: Forest) -> pa.Table:
    """Link counts of single vectors (``a`` = ``b``), and links that join the same groups as all found."""
    counted, joined = np.flatnonzero(links), forest.members()
    return pa.Table.from_arrays(
        [
            pa.array(np.concatenate([ids[counted], ids[joined]])),
            pa.array(np.concatenate([ids[counted], ids[forest.parent[joined]]])),
            pa.array(np.concatenate([links[counted], np.zeros(len(joined), dtype=np.int64)])),
        ],
        ["a", "b", "links"],
    )


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, passes: int = 16, window: int = 512, seed: int = 42
) -> DataFrame:
    """Links vectors whose cosine (double precision) is at least ``min_cosine``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    found to be that similar), ``component_id`` (the smallest ``vec_id`` reachable
    over links, its own included) and ``kept`` (whether that is its own).  No
    pair below the bound is linked.  Vectors in large groups find all their links;
    elsewhere a pair is missed if it never comes within ``window`` places in any
    pass.  There are at least ``passes``, and more for large tables.  Vectors that are null, empty, all zero or hold
    null or non-finite components, and vectors of other lengths, link with nothing.
    """
    keyed = vectors.select(
        "vec_id", "embedding", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")
    )
    able = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    folded = keyed.filter(able).groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")
    )
    folded = materialize(folded, "distinct-vectors")
    passes = max(passes, passes_needed(folded.count(), window, min_cosine))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            ids, sizes = batch["id"].to_numpy(), pc.list_value_length(batch["embedding"]).to_numpy()
            keys = np.empty((len(ids), passes), dtype=np.int64)
            for dims in np.unique(sizes):
                if dims not in planes:
                    planes[dims] = np.random.default_rng([seed, dims]).normal(size=(dims, passes * HASH_BITS))
                same = np.flatnonzero(sizes == dims)
                signs = _matrix(batch["embedding"], same) @ planes[dims] > 0
                keys[same] = signs.reshape(len(same), passes, HASH_BITS) @ powers
            columns = [np.repeat(ids, passes), np.tile(np.arange(passes), len(ids)), np.repeat(sizes, passes), keys.ravel()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                ["id", "pass", "dims", "key"],
            )

    hashed = folded.select("id", "embedding").mapInArrow(hashes, "id long, pass int, dims int, key long")
    placed = with_positions(hashed, ["pass"], ["dims", "key", "id"], label="projection-passes")
    places = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pass", "position"))).alias("places"))
    places = places.withColumn("places", F.col("places.position"))

    # Each block also gets the last window of the block before it, so every pair in reach shares a block.
    block_size = BLOCK_WINDOWS * window
    spread = folded.join(places, "id").select("id", "copies", "embedding", "places", F.posexplode("places").alias("pass", "place"))
    block = F.floor(F.col("place") / block_size)
    last_window = F.col("place") % block_size >= block_size - window
    spread = spread.withColumn("own_block", block).select(
        "id",
        "copies",
        "embedding",
        F.slice("places", F.lit(1), F.col("pass") + 1).alias("places"),
        "pass",
        "own_block",
        F.explode(F.when(last_window, F.array(block, block + 1)).otherwise(F.array(block))).alias("block"),
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        turn, block = key[0].as_py(), key[1].as_py()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        places = _matrix(table["places"].combine_chunks(), np.arange(len(ids))).astype(np.int64)
        own = table["own_block"].to_numpy() == block
        vectors = table["embedding"].combine_chunks()
        sizes = pc.list_value_length(vectors).to_numpy()
        links, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
        for dims in np.unique(sizes[own]):
            rows = np.flatnonzero(sizes == dims)
            # Vectors of one length lie side by side, so neighbours here are neighbours in the pass.
            rows = rows[np.argsort(places[rows, turn])]
            units = _unit_vectors(_matrix(vectors, rows))
            for at in range(0, len(rows), window):
                begin = max(at - window, 0)
                a, b = np.nonzero(units[at : at + window] @ units[begin : at + window].T >= min_cosine)
                a, b = rows[at + a], rows[begin + b]
                # Each pair is counted once, from its later row, in that row's own block.
                gap = places[a, turn] - places[b, turn]
                once = own[a] & (gap > 0) & (gap <= window)
                a, b = a[once], b[once]
                forest.link(a, b)
                for earlier in range(turn):
                    new = np.abs(places[a, earlier] - places[b, earlier]) > window
                    a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
        return _link_table(ids, links, forest)

    found = materialize(spread.groupBy("pass", "block").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    crowded = counts.filter(F.col("links") >= CROWDED_WINDOWS * window).select("id")
    crowded = materialize(folded.join(crowded, "id", "left_semi").select("id", "embedding"), "crowded-vectors")
    if pivots := _choose_pivots(crowded, min_cosine - ROUNDING):
        more = materialize(_links_near_pivots(folded, pivots, min_cosine, block_size), "pivot-links")
        whole = more.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        # The passes found some of the same links, never more.
        counts = counts.union(whole).groupBy("id").agg(F.max("links").alias("links"))
        found = found.union(more)
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    named = (
        folded.select("id", "h1", "h2", "copies")
        .join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            "h1", "h2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return keyed.join(named, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
