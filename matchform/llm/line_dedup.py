"""Removal of lines that many documents share.

Navigation bars, footers and licence lines repeat across a corpus.  Lines are
exploded, normalised and hashed; a line found in at least ``min_docs``
documents stays only in the document with the largest id that holds it.  Only
hashes and positions are shuffled to find such lines; the text itself moves
once, when each document is reassembled from the positions it keeps.  The places
of very common lines are dealt to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import ASCII_SPACE, ascii_lower, whole_row
from matchform.session import materialize

LINE = ["key", "key2"]
# A shared line is split if it holds more than this part of all places, so no more lines than this can be.
PIECES = 1000


def _places_of_shared_lines(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """``keys`` joined with ``shared`` (stored, with ``n_places``), no task getting a whole common line."""
    places = shared.agg(F.sum("n_places")).first()[0] or 0
    piece = places // PIECES + 1
    shared = shared.withColumn("pieces", F.ceil(F.col("n_places") / piece))
    common = shared.filter("pieces > 1").select(*LINE, "pieces")
    dealt = keys.join(F.broadcast(common), LINE, "left").withColumn(
        "piece", F.pmod(F.xxhash64("doc_id", "position"), F.coalesce("pieces", F.lit(1)))
    )
    copies = shared.select(*LINE, "keeper", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    return dealt.join(copies, [*LINE, "piece"])


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Documents without the long lines that at least ``min_docs`` of them share.

    A line's key is the line without outer ASCII white space, A-Z lower-cased.
    Keys shorter than ``min_chars`` code points always stay.  A null or empty
    text is one empty line.  Rows with the same ``doc_id`` count as one
    document for the threshold, and each is cleaned on its own.

    Returns ``doc_id``, ``text`` (the kept lines joined by line feeds),
    ``n_lines``, ``n_dropped`` and ``row`` (the input row as a struct).
    """
    split = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        whole_row(docs),
    ).withColumn("version", F.xxhash64("text"))

    # Two differently seeded 64-bit hashes: chance collisions stay out of reach for any corpus.
    keys = (
        split.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .filter(F.octet_length("line") >= min_chars)
        .select("doc_id", "version", "position", F.btrim("line", F.lit(ASCII_SPACE)).alias("line"))
        .filter(F.char_length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            "doc_id",
            "version",
            "position",
            F.xxhash64("line").alias("key"),
            F.xxhash64(F.lit(1), "line").alias("key2"),
        )
    )
    shared = (
        keys.groupBy(*LINE)
        .agg(
            F.count_distinct("doc_id").alias("n_docs"),
            F.max("doc_id").alias("keeper"),
            F.count(F.lit(1)).alias("n_places"),
        )
        .filter(F.col("n_docs") >= min_docs)
    )
    dropped = (
        _places_of_shared_lines(keys, materialize(shared, "shared-lines"))
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )

    lines = F.col("lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    joined = split.join(dropped, ["doc_id", "version"], "left").withColumn("lines", F.split("text", "\n", -1))
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        "row",
    )
