"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in at most a few bits are linked.  Equal fingerprints are
folded first, so thousands of copies cost one row.  The 64 bits are cut into
``max_bits + 2`` bands: fingerprints within ``max_bits`` bits agree on at least
two whole bands, so each pair meets under some pair of bands and none is lost.
Where fingerprints meet, a table of their distances to reference fingerprints
(pivots) is computed; a pair whose distances to any pivot differ by more than
``max_bits`` cannot be close and is discarded, and the others are verified.
Tasks return the trees that their links form, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.components import Forest, connected_components
from matchform.session import materialize

SHINGLE_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text; 0 without words."""
    # bytes.lower and bytes.split know just the ASCII letters and white space.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - k + 1].tolist()
    stops = (ends[k - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 65536):
        hashes = np.array(
            [digest(joined[i:j], SHINGLE_SEED) for i, j in zip(starts[at : at + 65536], stops[at : at + 65536])],
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts("text").alias("fingerprint"))


def _bands(count: int) -> list[int]:
    """Masks that cut 64 bits into ``count`` bands."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_trees(values: np.ndarray, keys: np.ndarray, max_bits: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links rows with equal keys whose values differ in at most ``max_bits`` bits.

    Returns rows and the row each hangs on.  Memory is a few numbers per row.
    """
    first = np.bitwise_count(values ^ pivots[0]).astype(np.int16)
    order = np.lexsort((first, keys))
    values, keys = values[order], keys[order]
    table = np.stack([np.bitwise_count(values ^ p).astype(np.int16) for p in pivots])
    forest = Forest(len(values))
    left = np.arange(len(values))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(values)]
        right = left + step
        # Rows are sorted by their distance to the first pivot: past the bound, no later row can be close.
        near = (keys[left] == keys[right]) & (table[0, right] - table[0, left] <= max_bits)
        left, right = left[near], right[near]
        a, b = left, right
        for distances in table[1:]:
            may = np.abs(distances[a] - distances[b]) <= max_bits
            a, b = a[may], b[may]
        close = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        forest.link(a[close], b[close])
    rows = forest.members()
    return order[rows], order[forest.parent[rows]]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, pivots: int = 12) -> DataFrame:
    """Groups documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Texts are lower-cased (A-Z) and cut at ASCII white space; a text shorter
    than a shingle is one shingle, and null, empty or blank texts all have
    fingerprint 0.  Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Rows with the same
    id keep their own fingerprints.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")

    masks = [_signed(a | b) for a, b in combinations(_bands(max_bits + 2), 2)]
    banded = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("band", "bits"),
    ).select("fingerprint", F.xxhash64("band", "bits").alias("key"))
    references = np.random.default_rng(SHINGLE_SEED).integers(0, 1 << 64, pivots, dtype=np.uint64)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two numbers per fingerprint: a whole partition fits in memory.
        held = [(b["fingerprint"].to_numpy(), b["key"].to_numpy()) for b in batches]
        if held:
            values, keys = (np.concatenate(x) for x in zip(*held))
            rows, roots = close_trees(values.view(np.uint64), keys, max_bits, references)
            yield pa.RecordBatch.from_arrays([pa.array(values[rows]), pa.array(values[roots])], ["a", "b"])

    links = banded.repartition("key").mapInArrow(trees, "a long, b long")
    groups = connected_components(links).withColumnsRenamed({"node": "fingerprint", "component_id": "group"})
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("first_doc").alias("component_id")), "group")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
