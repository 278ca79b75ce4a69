"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is handed out in blocks of equally many words.  Each source gets a
whole number of blocks by the highest quotients ``target / (2k + 1)``, and
passes them on to its shards in the same way.  Inside a shard the documents
lie in a seeded order, and the shard's blocks are taken from a seeded start
on, going round: so a document is taken up to twice and cut at most where the
chosen blocks begin and end.  No step looks at more than one shard's documents
or one row per source and shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.text import ASCII_SPACE, WORD_PATTERN, whole_row
from matchform.session import materialize


def apportion(units: DataFrame, within: list[str], votes: str, seats: str, limit: str) -> DataFrame:
    """Adds ``quota``: whole seats per row by Sainte-Laguë, at most ``limit`` for a row.

    ``seats`` holds the seats of the row's group ``within``; rows with no votes
    get none.  Seats beyond all limits stay empty.  The seats that every row is
    sure of are computed directly, so only about three candidate seats per row
    are ranked, however many seats there are.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    v, n, total = F.col(votes), F.col("_units"), F.col("_votes")
    sure_seats = F.greatest(F.col(seats) - n / 2, F.lit(0.0))
    sure = F.least(F.floor(F.try_divide(v * sure_seats, total) + 0.5), F.col(limit))
    sure = F.when(sure_seats > 0, F.coalesce(sure, F.lit(0))).otherwise(0).cast("long")
    reach = (F.ceil(F.coalesce(F.try_divide(v * n, total), F.lit(0.0))) + 2).cast("long")
    counted = (
        units.withColumn("_units", F.count(F.lit(1)).over(group))
        .withColumn("_votes", F.sum(v).over(group))
        .withColumn("_sure", sure)
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    )
    last = F.least(F.col("_sure") + reach, F.col(limit))
    next_seats = F.when((last > F.col("_sure")) & (v > 0), F.sequence(F.col("_sure"), last - 1))
    ranked = counted.withColumn("_seat", F.explode_outer(next_seats)).withColumn(
        "_quotient", v / (2 * F.col("_seat") + 1)
    )
    order = group.orderBy(F.col("_quotient").desc_nulls_last(), *[F.col(c) for c in units.columns])
    won = F.col("_seat").isNotNull() & (F.row_number().over(order) <= F.col("_open"))
    return (
        ranked.withColumn("_won", won.cast("long"))
        .groupBy(*units.columns, "_sure")
        .agg(F.sum("_won").alias("_more"))
        .select(*units.columns, (F.col("_sure") + F.col("_more")).alias("quota"))
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words; no target exceeds ``most`` times its source's
    size, and what is cut off goes to the others by weight.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    cap = F.col("source_size") * F.lit(float(most))
    by_level = Window.partitionBy(F.lit(0)).orderBy("_level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    filled = (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_level", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        # What a unit of weight gets if just the sources before this one are held at their caps.
        .withColumn("_before", F.sum("_cap").over(by_level) - F.col("_cap"))
        .withColumn("_rest", F.sum("_weight").over(everything) - F.sum("_weight").over(by_level) + F.col("_weight"))
        .withColumn("_unit", (F.col("_total") - F.col("_before")) / F.col("_rest"))
        .withColumn("_unit", F.max(F.when(F.col("_unit") <= F.col("_level"), F.col("_unit"))).over(everything))
    )
    target = F.least(F.col("_cap"), F.coalesce(F.col("_unit") * F.col("_weight"), F.col("_cap")))
    return filled.select(*sizes.columns, target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 32,
    shard_docs: int = 20000,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document the mix takes, and which.

    Returns ``doc_id``, ``source``, ``size`` (its words, 0 for null), its
    source's ``source_size`` and ``target``, and the words ``taken``, repeats
    counted: the whole document ``copies`` times, ``part_words`` words from word
    ``part_start`` on, and the first ``head_words`` words.  A source has about
    one shard per ``shard_docs`` documents.  Documents without words are never
    taken; rows with the same id are documents of their own.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", words.alias("size")), "document-sizes")

    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    everything = Window.partitionBy(F.lit(0))
    targets = source_targets(per_source, weights, share, most).select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        F.ceil(F.col("n_docs") / shard_docs).alias("n_shards"),
        # Blocks that a capped source cannot take do not go to the others beyond their targets.
        F.least(
            F.floor(F.col("source_size") * F.lit(float(most)) / block_words), F.ceil(F.col("target") / block_words)
        ).alias("most_blocks"),
        F.round(F.sum("target").over(everything) / block_words).cast("long").alias("all_blocks"),
    )
    quotas = apportion(targets, [], "target", "all_blocks", "most_blocks").select(
        "of_source", "source_size", "target", "n_shards", F.col("quota").alias("source_blocks")
    )
    dealt = sized.join(quotas, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("n_shards"))
    )

    shards = dealt.groupBy("of_source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    shards = shards.withColumn("most_blocks", F.floor(F.col("shard_size") * F.lit(float(most)) / block_words))
    shards = apportion(shards, ["of_source"], "shard_size", "source_blocks", "most_blocks").select(
        F.col("of_source").alias("in_source"),
        F.col("shard").alias("in_shard"),
        "shard_size",
        (F.col("quota") * block_words).alias("quota_words"),
        (F.pmod(F.xxhash64(F.lit(seed + 1), "of_source", "shard"), F.ceil(F.col("shard_size") / block_words)) * block_words)
        .alias("first"),
    )

    seeded = Window.partitionBy("in_source", "in_shard").orderBy(F.xxhash64(F.lit(seed + 2), "doc_id"), "doc_id", "size")
    laid = dealt.join(
        shards, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard"))
    ).withColumn("end", F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0)))

    begin, end, length = F.col("end") - F.col("size"), F.col("end"), F.col("shard_size")
    stop = F.col("first") + F.col("quota_words") % length
    part_start = F.greatest(begin, F.col("first"))
    part_words = F.greatest(F.least(end, stop) - part_start, F.lit(0))
    head_words = F.greatest(F.least(end, stop - length) - begin, F.lit(0))
    has_words = F.col("size") > 0
    return laid.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(has_words, F.floor(F.col("quota_words") / length)).otherwise(0).cast("long").alias("copies"),
        F.when(has_words, part_start - begin).otherwise(0).alias("part_start"),
        F.when(has_words, part_words).otherwise(0).alias("part_words"),
        F.when(has_words, head_words).otherwise(0).alias("head_words"),
    ).withColumn("taken", F.col("copies") * F.col("size") + F.col("part_words") + F.col("head_words"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of a mix: one row per whole copy and per cut part of a document.

    ``mix`` comes from ``mix_sources`` over the same ``docs``, whose ids must be
    unique.  Returns ``doc_id``, ``text`` and ``row`` (the input row).
    """
    cut = mix.filter("taken > 0").select("doc_id", "size", "copies", "part_start", "part_words", "head_words")
    joined = docs.select("doc_id", "text", whole_row(docs)).join(cut, "doc_id")
    # Each piece is a word with the white space after it.
    pieces = F.split(F.ltrim("text", F.lit(ASCII_SPACE)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

    def part(start: Column, n: Column) -> Column:
        cut_text = F.array(F.array_join(F.slice(pieces, start, n), ""))
        return F.when(n > 0, cut_text).otherwise(F.array().cast("array<string>"))

    texts = F.concat(
        F.array_repeat("text", F.col("copies").cast("int")),
        part((F.col("part_start") + 1).cast("int"), F.col("part_words").cast("int")),
        part(F.lit(1), F.col("head_words").cast("int")),
    )
    return joined.select("doc_id", F.explode(texts).alias("text"), "row")
