"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated if it also starts anywhere else.  Sorting
all suffixes of a corpus would find these strings, but most suffixes share no
long prefix with any other.  So suffixes are sorted only where they can matter:

1. Every run of strings that overlap gets an anchor, the place with the smallest
   hash among its first bytes.  Equal strings have equal anchors, wherever they are.
2. Anchors whose next bytes occur once are left out.  If everything around an
   anchor occurs again, all its strings are repeated; this settles whole copies
   and the inside of shared passages by counting hashes, with nothing sorted.
3. What is left are the edges of repeats.  Their suffixes are exchanged as sorted,
   front-coded runs and merged by a loser tree that compares two suffixes only
   from the prefix they are known to share.  The common prefixes of neighbours
   tell which strings agree from their anchor on; the few bytes before it are
   compared by their hashes.

Each document is then cut once, by all repeated ranges that were found in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize

# Bytes that a place's hash covers, and low bits that hold the place itself.
GRAM, PLACE_BITS = 32, 28
_PLACE = np.uint64((1 << PLACE_BITS) - 1)
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


class Hasher:
    """Hashes of any substrings of one byte string, in constant time each."""

    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, raw: np.ndarray) -> None:
        if len(raw) >= len(Hasher._up):
            size = 2 * len(raw)
            Hasher._up = self._powers(_BASE, size)
            Hasher._down = self._powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_CODES[raw] * Hasher._up[: len(raw)], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stops] - self.sums[starts]) * Hasher._down[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last string start of each anchor, the anchor, and hashes of what follows and of all its strings."""
    ahead = length // 2
    hasher = Hasher(raw)
    places = np.arange(len(raw) - GRAM + 1)
    least = hasher.of(places, places + GRAM) & ~_PLACE | places.astype(np.uint64)
    span = 1
    while span < ahead:
        step = min(span, ahead - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = (least[: len(raw) - length + 1] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.concatenate((first[1:], [len(chosen)])) - 1
    anchor = chosen[first]
    near = hasher.of(anchor, anchor + ahead)
    shape = ((anchor - first) * 100003 + last - first).astype(np.uint64)
    return first, last, anchor, near.view(np.int64), (hasher.of(first, last + length) + shape * np.uint64(_BASE)).view(np.int64)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as the prefix length shared with the one before, and the rest."""
    shared = [common_prefix(a, b, 0) for a, b in zip([b"", *suffixes], suffixes)]
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merges front-coded runs: run, place in it, suffix, and prefix shared with the suffix before.

    The tree keeps the loser of each match with the prefix that it shares with
    the winner.  Whichever string shares more with the last output comes first;
    only strings that share equally much are compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    text: list[bytes | None] = [None] * size
    shared, at = [0] * size, [-1] * size

    def advance(run: int) -> None:
        at[run] += 1
        if run < len(runs) and at[run] < len(runs[run][0]):
            shared[run] = runs[run][0][at[run]]
            text[run] = (text[run] or b"")[: shared[run]] + runs[run][1][at[run]]
        else:
            text[run], shared[run] = None, -1

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix becomes that with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if text[a] is None:
            return a, b
        same = common_prefix(text[a], text[b], shared[a])
        winner, loser = (a, b) if text[a][same:] <= text[b][same:] else (b, a)
        shared[loser] = same
        return winner, loser

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            advance(node - size)
            return node - size
        winner, losers[node] = match(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1)
    while text[winner] is not None:
        yield winner, at[winner], text[winner], shared[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def repeated_ranges(rows: list[tuple], prefixes: list[int], length: int) -> list[tuple]:
    """Repeated ranges around anchors whose suffixes are sorted.

    A row is (owner, version, first, last, anchor, copies, bytes before the anchor), and
    ``prefixes`` holds what each suffix shares with the one before.  A string reaches some
    bytes past its anchor; these are equal throughout a run of suffixes that share at least
    as many.  So strings are equal if they fall in the same run and agree before the anchor,
    where hashes compare them.
    """
    shared = np.array(prefixes, dtype=np.int64)
    bound = np.maximum(shared, [*prefixes[1:], 0])
    first, last, anchor = (np.array([r[i] for r in rows], dtype=np.int64) for i in (2, 3, 4))
    # Strings that start at i need length - (anchor - i) bytes from the anchor on.
    last = np.minimum(last, anchor + bound - length)
    kept = np.flatnonzero(last >= first)
    if not len(kept):
        return []
    counts = last[kept] - first[kept] + 1
    owner = np.repeat(np.arange(len(kept)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    row, place = kept[owner], first[kept][owner] + step
    after = length - (anchor[row] - place)

    run = np.empty(len(row), dtype=np.int64)
    by_reach = np.argsort(after, kind="stable")
    edges = np.flatnonzero(np.diff(after[by_reach], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        begins = np.where(shared < after[by_reach[a]], np.arange(len(shared)), 0)
        run[by_reach[a:b]] = np.maximum.accumulate(begins)[row[by_reach[a:b]]]

    hasher = Hasher(np.frombuffer(b"".join([rows[i][6] for i in kept]), dtype=np.uint8))
    stops = np.cumsum([len(rows[i][6]) for i in kept])[owner]
    before = hasher.of(stops - (anchor[row] - place), stops)
    _, inverse = np.unique(before + (run * (length + 1) + after).astype(np.uint64) * np.uint64(_BASE), return_inverse=True)
    copies = np.array([r[5] for r in rows])[row]
    again = (np.bincount(inverse, copies)[inverse] > 1) & (copies == 1)
    row, place = row[again], place[again]
    if not len(row):
        return []
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(place) != 1))))
    ends = np.concatenate((begins[1:], [len(row)])) - 1
    return [(*rows[row[b]][:2], int(place[b]), int(place[e]) + length) for b, e in zip(begins, ends)]


def drop_repeated_strings(docs: DataFrame, length: int = 400, range_suffixes: int = 20000) -> DataFrame:
    """Documents without the bytes covered by repeated strings of ``length`` bytes.

    Texts are taken as UTF-8, null as empty; strings never cross documents, and all
    of their places lose them.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes, joined; a cut
    may fall inside a character).  Rows with the same id and text count as two
    documents.  Suffixes are merged in independent parts of about ``range_suffixes``;
    those with equal beginnings stay together.
    """
    # The join keys are never null, so both joins below can share one shuffle of the texts.
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(0)).alias("owner"),
        F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"),
    ).withColumn("version", F.xxhash64("data"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["owner", "version", "first", "last", "anchor", "near", "span"]
        for batch in batches:
            for owner, version, data in zip(batch["owner"], batch["version"], batch["data"]):
                raw = np.frombuffer(data.as_buffer(), dtype=np.uint8)
                if len(raw) >= length:
                    found = anchors(raw, length)
                    same = [pa.repeat(x, len(found[0])) for x in (owner, version)]
                    columns = [pa.array(c.astype(np.int32)) for c in found[:3]] + [pa.array(c) for c in found[3:]]
                    yield pa.RecordBatch.from_arrays(same + columns, names)

    schema = "owner long, version long, first int, last int, anchor int, near long, span long"
    places = materialize(texts.mapInArrow(scan, schema), "anchors")
    spans = places.groupBy("near", "span").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("owner", "version", "first", "last", "anchor")).alias("at")
    )
    spans = materialize(spans, "anchor-spans")
    whole = places.join(spans.filter("copies > 1").select("near", "span"), ["near", "span"], "left_semi")
    whole = whole.select("owner", "version", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))

    edges = spans.groupBy("near").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least")).filter("n > 1 and least = 1")
    open_spans = materialize(spans.join(edges, "near", "left_semi"), "open-spans")
    ranges = open_spans.count() // range_suffixes + 1
    open_spans = open_spans.select("at.*", "copies", F.pmod("near", F.lit(ranges)).cast("int").alias("range"))
    by_doc = open_spans.groupBy("owner", "version").agg(
        F.collect_list(F.struct("first", "last", "anchor", "copies", "range")).alias("spans")
    )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[int, list] = {}
            for owner, version, data, found in zip(*(batch[c].to_pylist() for c in ("owner", "version", "data", "spans"))):
                for s in found:
                    first, last, anchor = s["first"], s["last"], s["anchor"]
                    row = (owner, version, first, last, anchor, s["copies"], data[first:anchor])
                    runs.setdefault(s["range"], []).append((data[anchor : last + length], row))
            for number, run in runs.items():
                run.sort()
                shared, rest = front_code([suffix for suffix, _ in run])
                columns = [[number] * len(run), range(len(run)), shared, rest, *zip(*[row for _, row in run])]
                made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, run_types)], run_names)
                yield made.append_column("run", pa.repeat(pa.scalar(xxhash.xxh64_intdigest(repr(run[0][1][:5])) >> 1, pa.int64()), len(run)))

    run_names = ["range", "place", "shared", "rest", "owner", "version", "first", "last", "anchor", "copies", "before"]
    run_types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    run_schema = (
        "range int, place int, shared int, rest binary, owner long, version long, first int, last int, anchor int, "
        "copies long, before binary, run long"
    )

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("place", "ascending")])
        run = table["run"].to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1], [True]))).tolist()
        shared, rest = table["shared"].to_pylist(), table["rest"].to_pylist()
        order, prefixes = [], []
        for number, place, _, prefix in merge_runs([(shared[a:b], rest[a:b]) for a, b in zip(cuts, cuts[1:])]):
            order.append(cuts[number] + place)
            prefixes.append(prefix)
        rows = list(zip(*(table[c].take(order).to_pylist() for c in ("owner", "version", "first", "last", "anchor", "copies", "before"))))
        found = zip(*repeated_ranges(rows, prefixes, length))
        columns = list(found) or [[], [], [], []]
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            ["owner", "version", "start", "stop"],
        )

    runs = texts.join(by_doc, ["owner", "version"]).select("doc_id", "owner", "version", "data", "spans").mapInArrow(sort_runs, run_schema)
    partial = runs.groupBy("range").applyInArrow(merge, "owner long, version long, start int, stop int")
    cuts = whole.union(partial).groupBy("owner", "version").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "data", "cuts"))):
                kept, end, removed, runs_removed = [], 0, 0, 0
                for start, stop in ((c["start"], c["stop"]) for c in found or []):
                    if start > end or not runs_removed:
                        kept.append(data[end:start])
                        runs_removed += 1
                        removed += stop - start
                        end = stop
                    elif stop > end:
                        removed += stop - end
                        end = stop
                kept.append(data[end:])
                rows.append((doc_id, len(data), removed, runs_removed, b"".join(kept)))
            types = [pa.int64()] * 4 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    joined = texts.join(cuts, ["owner", "version"], "left").select("doc_id", "data", "cuts")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
