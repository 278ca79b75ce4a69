"""Compression of vectors to short codes, with Orchard search for the nearest entries.

Vectors are cut into parts, and each part position has a codebook of a few
entries.  A part's code is the index of its nearest entry.  Codebooks are refined
in rounds: each round assigns all parts and moves every entry to the mean of its
parts.  All arithmetic is in whole numbers, so results do not depend on the order
of rows or the number of tasks.

The nearest entry is found with Orchard's method.  Every entry has a list of the
others by distance.  A search walks the list of its best entry so far; when it
meets a nearer one, it jumps to that one's list.  Entries that lie more than twice
the current distance from the best one cannot be nearer, so the walk stops there,
and entries that were visited before are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import whole_row
from matchform.session import materialize

SCALE = 4096
# Components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 26
# Parts compared at a time.
ROWS = 1 << 14


class Codebook:
    """Entries for one part position, each with the others sorted by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each part's nearest entry; ties go to the lower index."""
        n, size = len(parts), len(self.entries)
        best = np.zeros(n, dtype=np.int64)
        least = ((parts - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, size), dtype=bool)
        visited[:, 0] = True
        place = np.zeros(n, dtype=np.int64)
        rows = np.arange(n)
        while len(rows):
            here, at = best[rows], place[rows]
            # Squared distances: twice the distance is four times its square.
            open_ = self.gaps[here, at] <= 4 * least[rows]
            rows, here, at = rows[open_], here[open_], at[open_]
            entry = self.near[here, at]
            place[rows] += 1
            fresh = ~visited[rows, entry]
            new, tried = rows[fresh], entry[fresh]
            visited[new, tried] = True
            apart = ((parts[new] - self.entries[tried]) ** 2).sum(axis=1)
            nearer = (apart < least[new]) | ((apart == least[new]) & (tried < best[new]))
            jump = new[nearer]
            best[jump], least[jump], place[jump] = tried[nearer], apart[nearer], 0
            rows = rows[place[rows] < size]
        return best, least


def _whole_numbers(vector: str) -> F.Column:
    """floor(SCALE * x) of each component, held within the bound."""
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return F.transform(vector, lambda x: scaled(x).cast("int"))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def _matrices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as (row, part, component)."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            flat = piece["vector"].flatten().to_numpy().astype(np.int64)
            yield piece, flat.reshape(piece.num_rows, parts, -1)


def _part_sums(books: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of the parts that each entry of each codebook attracts."""
    parts, size, width = len(books), len(books[0].entries), books[0].entries.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), dtype=np.int64), np.zeros((parts, size, width), dtype=np.int64)
        for _, matrix in _matrices(batches, parts):
            for part, book in enumerate(books):
                codes, _ = book.nearest(matrix[:, part])
                counts[part] += np.bincount(codes, minlength=size)
                np.add.at(sums[part], codes, matrix[:, part])
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        columns = [part, entry, place, np.repeat(counts, width), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "place", "n", "total"])

    return add_up


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> list[Codebook]:
    """Codebooks refined over all rows of ``vector``, from the vectors with the smallest ``vec_id``."""
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    start = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), parts, -1)
    books = [Codebook(start[:, part]) for part in range(parts)]
    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(_part_sums(books), "part long, entry long, place long, n long, total long")
        # One row for each number in the codebooks reaches the driver, whatever the table's size.
        sums = found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        moved = np.stack([book.entries for book in books])
        for r in sums.filter("n > 0").collect():
            moved[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
        books = [Codebook(entries) for entries in moved]
    return books


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all numbers in the codebooks, in order, joined by commas."""
    return sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[Codebook]]:
    """Codes of all vectors, and the codebooks they refer to.

    Needs ``vec_id`` and ``embedding``.  Vectors that are null or hold a null or
    non-finite component are left out, and so are vectors whose length is not that
    of the vector with the smallest ``vec_id``.  Components beyond 16384 either way
    count as 16384.  Repeated rows count each time; with fewer vectors than
    ``entries``, codebooks are as small.  The length must be a multiple of ``parts``.

    The table has ``vec_id``, ``code`` (one byte for each part), ``error`` (squared
    distances in units of 1/4096, summed over the parts) and ``row``, the input
    row as a struct.
    """
    kept = _usable(vectors).select("vec_id", _whole_numbers("embedding").alias("vector"), whole_row(vectors))
    stored = materialize(kept, "whole-vectors")
    first = stored.filter("size(vector) > 0").orderBy("vec_id", "vector").select(F.size("vector")).first()
    if first is None:
        return stored.select("vec_id", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"), "row").limit(0), []
    if first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components cannot be cut into {parts} equal parts")
    alike = stored.filter(F.size("vector") == first[0])
    books = fit_codebooks(alike, parts, entries, rounds)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, parts):
            found = [book.nearest(matrix[:, part]) for part, book in enumerate(books)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(apart for _, apart in found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error), batch["row"]],
                names=["vec_id", "code", "error", "row"],
            )

    row_type = stored.schema["row"].dataType.simpleString()
    id_type = stored.schema["vec_id"].dataType.simpleString()
    return alike.mapInArrow(assign, f"vec_id {id_type}, code binary, error long, row {row_type}"), books
