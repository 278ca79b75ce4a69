"""Personal data in documents: known forms, and unseen ones found by their context.

E-mail and network addresses, payment cards and phone numbers have forms that
regular expressions and check digits describe.  They also serve as seeds: the
two words before an identifier are its lexical pattern, and patterns and the
identifiers they occur with form a graph.  An identifier among these words counts
as one, whatever it is.  Patterns are scored by the share of
their identifiers that are known personal data, unknown identifiers by the
patterns they occur with, and so on for a few rounds.  Identifiers after a
pattern that is sure enough are reported too: after one for e-mail addresses those
that are written in another way, such as ``jane.doe(at)example.com``, after the other
ones those with enough digits.

Everything is a column expression, join or aggregate.  Quantifiers in the
expressions are possessive wherever that changes no match, so that long runs of
similar characters take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.text import let
from matchform.session import materialize

KINDS = ("email", "ip", "card", "phone")
CHUNK = 128

# A match starts at the start of its run of characters, or where the last match ended.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# The whole of a run of 12 to 19 digits with single separators.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SMALL_PARTS = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

# An "at" or "dot" that is spelled out, and the tokens that it joins.
_AT, _DOT = (rf"[(\[{{<_](?i:{word})[)\]}}>_]" for word in ("at", "dot"))
_SPELLED_OUT = rf"(?:\S*?{_AT}\S++|\S++ {_AT} \S++)(?: {_DOT} \S++)*+"
# Or a token with a digit or an @, and the number groups that follow it.
IDENTIFIER = rf"(?<!\S)(?:{_SPELLED_OUT}|[^\s0-9@]*+[0-9@]\S*+(?: [(0-9][0-9().-]*+)*+)"
MAY_IDENTIFY = rf"[0-9@]|{_AT}"
# What makes an identifier look like an address.
HAS_AT, HAS_DOT = rf"@|{_AT}", rf"\.[\p{{L}}0-9]|{_DOT}"
# Quotes, brackets and punctuation around an identifier are not part of it.
OUTER = r"""^[^\p{L}0-9+]+|[^\p{L}0-9]+$"""


def _located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as structs of start, end (exclusive, code points), value and the gap before it."""
    fields = "start:int,end:int,value:string,gap:string"
    none = F.array().cast(f"array<struct<{fields}>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"), pair["gap"].alias("gap"))
        return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

    # Appending copies an array, so matches are gathered in chunks and the chunks joined at the end.
    def add_chunk(state: Column, pairs: Column) -> Column:
        return let(
            F.aggregate(pairs, F.struct(state["at"].alias("at"), none.alias("found")), add),
            lambda chunk: F.struct(
                chunk["at"].alias("at"), F.array_append(state["chunks"], chunk["found"]).alias("chunks")
            ),
        )

    def locate(hits: Column) -> Column:
        pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"))
        starts = F.sequence(F.lit(1), F.size(hits), F.lit(CHUNK))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<struct<{fields}>>>").alias("chunks"))
        chunks = let(pairs, lambda p: F.transform(starts, lambda i: F.slice(p, i, CHUNK)))
        return F.when(F.size(hits) > 0, F.flatten(F.aggregate(chunks, begin, add_chunk)["chunks"])).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), locate)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """True if the last digit checks the others; false for no digits."""

    def total(number: Column) -> Column:
        def add(so_far: Column, i: Column) -> Column:
            digit = F.ascii(F.substr(number, F.char_length(number) - i, F.lit(1))) - 48
            twice = digit * 2
            return so_far + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

        places = F.sequence(F.lit(0), F.char_length(number) - 1)
        return F.when(number != "", F.aggregate(places, F.lit(0), add) % 10 == 0).otherwise(False)

    return let(digits, total)


def _known_spans(text: Column) -> Column:
    """All spans of the four known forms, by start and then in the order of KINDS."""
    has_digit = text.rlike("[0-9]")

    forms = [
        (text.contains("@"), EMAIL, lambda m: F.lit(True)),
        (has_digit, IP, lambda m: m["value"].rlike(SMALL_PARTS)),
        (has_digit, CARD, lambda m: _passes_luhn(_digits(m["value"]))),
        (text.contains("+"), PHONE, lambda m: F.char_length(_digits(m["value"])).between(9, 15)),
    ]
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def spans(kind: int, matches: Column) -> Column:
        return F.transform(
            matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
        )

    found = [
        F.when(may_match, spans(kind, F.filter(_located(text, pattern), keep))).otherwise(none)
        for kind, (may_match, pattern, keep) in enumerate(forms)
    ]
    return F.array_sort(F.concat(*found))


def _identifiers(text: Column) -> Column:
    """Identifiers with the two words before them and, if of a known form, its kind."""

    def trim(m: Column) -> Column:
        lead = F.char_length(F.regexp_extract(m["value"], r"^[^\p{L}0-9+]*+", 0))
        # Words between this identifier and the last one, which stands for itself as "#".
        first = m["start"] == F.char_length(m["gap"])
        context = F.lower(F.when(first, m["gap"]).otherwise(F.concat(F.lit("#"), m["gap"])))
        return F.struct(
            (m["start"] + lead).alias("start"),
            F.regexp_replace(m["value"], OUTER, "").alias("value"),
            F.regexp_extract(context, r"(?:^|\s)(\S++\s++\S++)\s++$", 1).alias("words"),
        )

    def describe(m: Column) -> Column:
        value = m["value"]
        digits = F.char_length(_digits(value))
        kind = (
            F.when(value.rlike(EMAIL), 0)
            .when(F.regexp_extract(value, IP, 0).rlike(SMALL_PARTS), 1)
            .when(value.rlike(CARD) & _passes_luhn(_digits(F.regexp_extract(value, CARD, 0))), 2)
            .when(value.startswith("+") & digits.between(9, 15), 3)
        )
        return F.struct(
            m["start"].alias("start"),
            (m["start"] + F.char_length(value)).alias("end"),
            F.xxhash64(value).alias("value"),
            F.regexp_replace(m["words"], r"\s+", " ").alias("pattern"),
            kind.alias("kind"),
            digits.alias("digits"),
            (value.rlike(HAS_AT) & value.rlike(HAS_DOT)).alias("address"),
        )

    none = F.array().cast("array<struct<start:int,end:int,value:bigint,pattern:string,kind:int,digits:int,address:boolean>>")
    trimmed = F.filter(F.transform(_located(text, IDENTIFIER), trim), lambda m: m["words"] != "")
    return F.when(text.rlike(MAY_IDENTIFY), F.transform(trimmed, describe)).otherwise(none)


def score_patterns(edges: DataFrame, rounds: int, min_seeds: int) -> DataFrame:
    """Scores the patterns of a pattern-identifier graph for each kind.

    ``edges`` has ``pattern``, ``value`` and ``kind`` (null if unknown), each pair
    once.  A pattern's score for a kind is the mean score of its identifiers, one
    more being counted against it; an unknown identifier's is the mean over its
    patterns.  Only patterns with ``min_seeds`` known identifiers of the kind
    take part.  Returns ``pattern``, ``kind`` and ``score``.
    """
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    seeds = edges.filter("kind is not null").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds"))
    seeded = seeds.filter(F.col("seeds") >= min_seeds).join(sizes, "pattern")
    scores = seeded.withColumn("score", F.col("seeds") / (F.col("n") + 1))
    unknown = edges.filter("kind is null").select("pattern", "value")
    degrees = unknown.groupBy("value").agg(F.count(F.lit(1)).alias("patterns"))
    for _ in range(rounds - 1):
        values = (
            unknown.join(scores.select("pattern", "kind", "score"), "pattern")
            .groupBy("value", "kind")
            .agg(F.sum("score").alias("total"))
            .join(degrees, "value")
            .select("value", "kind", (F.col("total") / F.col("patterns")).alias("value_score"))
        )
        gained = unknown.join(values, "value").groupBy("pattern", "kind").agg(F.sum("value_score").alias("gained"))
        scores = seeded.join(gained, ["pattern", "kind"], "left").withColumn(
            "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)
        )
    return scores.select("pattern", "kind", "score")


def find_private_data(
    docs: DataFrame, min_score: float = 0.7, min_seeds: int = 5, min_digits: int = 6, rounds: int = 3
) -> DataFrame:
    """Spans of personal data in every document.

    Identifiers of unknown form count if they follow a pattern that scores at least
    ``min_score`` for one kind, and look like an address (e-mail) or have
    ``min_digits`` digits (the other kinds).  A null text
    is empty.  Returns ``doc_id``, ``known`` (spans of the four forms) and
    ``spans`` (those and the discovered ones), arrays of structs of start, kind
    (place in KINDS) and end in code points, end exclusive, sorted.  Rows with
    the same ``doc_id`` are documents of their own.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).withColumn("known", _known_spans(F.col("text")))
    scanned = scanned.select(
        "doc_id",
        "known",
        _identifiers(F.col("text")).alias("identifiers"),
        F.monotonically_increasing_id().alias("place"),
    )
    # Stored once: the scores and the spans must see the same places.
    scanned = materialize(scanned, "private-data")

    found = scanned.select("place", F.explode("identifiers").alias("i")).select("place", "i.*")
    unknown = F.col("kind").isNull() & (F.col("address") | (F.col("digits") >= min_digits))
    edges = found.filter(F.col("kind").isNotNull() | unknown)
    edges = edges.groupBy("pattern", "value").agg(F.min("kind").alias("kind"))
    best = Window.partitionBy("pattern").orderBy(F.col("score").desc(), "kind")
    sure = (
        score_patterns(edges, rounds, min_seeds)
        .filter(F.col("score") >= min_score)
        .withColumn("rank", F.row_number().over(best))
        .filter("rank = 1")
        .select("pattern", F.col("kind").alias("new_kind"))
    )
    discovered = (
        found.filter(unknown)
        .join(sure, "pattern")
        .filter(F.col("address") == (F.col("new_kind") == KINDS.index("email")))
        .groupBy("place")
        .agg(F.collect_list(F.struct("start", F.col("new_kind").alias("kind"), "end")).alias("more"))
    )
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "more")))
    return scanned.join(discovered, "place", "left").select("doc_id", "known", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
