"""Phrases whose words belong together, by counts of Rabin-Karp fingerprints.

Texts are split at punctuation into pieces and those into words.  The
fingerprint of any run of words comes from two prefix polynomials over the bytes
of a block of text, so phrases of every length cost a few array operations and
no string is built.

Frequent phrases are found by their number of words, single words first.  Each
task adds up equal fingerprints, and a shuffle of packed ranges of fingerprints with
counts brings those of all tasks together.  Fingerprints whose total reaches the bound are
marked in a bitmap of fixed size.  No phrase is more frequent than its parts, so
longer runs count only where the two shorter ones inside them are marked.

At last each task keeps pointers to the occurrences whose fingerprint is marked,
compares the texts they point to, and reads one text for each group of equal ones.
Only these phrases become strings, which Spark counts exactly.  A fingerprint that
two phrases share, or that the bitmap marks by chance, costs a little work there
and changes no count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import materialize

UNKNOWN = "und"
PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
# Bytes of text worked on at a time, and fingerprints gathered before equal ones are added up.
BLOCK_BYTES, GATHERED = 1 << 20, 1 << 21
# Documents taken from a batch, and rows handed to Spark, at a time.
DOCUMENTS, ROWS = 1 << 10, 1 << 16
# The bitmap of frequent fingerprints: 8 MB, however large the corpus.
BITMAP_BITS = 26
# Totals are kept for the low bits of fingerprints.  Those that differ in the last 28 bits alone meet in one group.
SHORT_BITS, RANGE_BITS = 40, 28

_PUNCTUATION = ".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + "\t" + _PUNCTUATION).encode(),
    (string.ascii_lowercase + " " + "\n" * len(_PUNCTUATION)).encode(),
)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo the prime."""
    found = np.ones(1, dtype=np.uint64)
    while len(found) < size:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), PRIME)) % np.uint64(PRIME)])
    return found[:size].astype(np.uint32)


def _is_marked(codes: np.ndarray, marked: np.ndarray) -> np.ndarray:
    return marked[codes >> 6 & len(marked) - 1] >> (codes & 63) & 1 == 1


class Block:
    """The words of a block of plain text, with fingerprints for runs of them."""

    def __init__(self, plain: bytes) -> None:
        raw = np.frombuffer(b"\n" + plain + b"\n", dtype=np.uint8)
        gap = (raw == 32) | (raw == 10)
        edges = np.diff(gap.view(np.int8))
        begins, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
        self.piece = np.searchsorted(np.flatnonzero(raw == 10), begins)
        # One space after each word: a run of words is then one stretch of the text.
        kept = ~gap
        kept[ends] = True
        self.text = np.where(gap, np.uint8(32), raw)[kept]
        self.ends = np.cumsum(ends - begins + 1) - 1
        self.starts = self.ends - (ends - begins)

    def _prefixes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sums of the two polynomials up to each byte, and what brings a sum to its run's start."""
        size = max(BLOCK_BYTES, 1 << int(len(self.text)).bit_length())
        found = []
        for base in BASES:
            terms = (self.text + np.uint64(1)) * _powers(base, size)[: len(self.text)] % np.uint64(PRIME)
            found.append((np.concatenate([[np.uint64(0)], np.cumsum(terms)]), _powers(pow(base, -1, PRIME), size)))
        return found

    def runs(self, max_words: int, salt: np.int64, marked: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each number of words: 62-bit fingerprints of the runs, and where these start and end.

        Longer runs are left out unless the bitmap marks both shorter ones inside them.
        """
        prefixes = self._prefixes()
        first = np.arange(len(self.starts))
        for words in range(1, max_words + 1):
            starts, ends = self.starts[first], self.ends[first + words - 1]
            high, low = (
                (sums[ends] - sums[starts]) % np.uint64(PRIME) * back[starts] % np.uint64(PRIME) for sums, back in prefixes
            )
            codes = (high << np.uint64(31) | low).astype(np.int64) ^ salt
            yield words, codes, starts, ends
            alive = np.zeros(len(self.starts) + 1, dtype=bool)
            alive[first if marked is None else first[_is_marked(codes, marked)]] = True
            first = np.flatnonzero(alive[:-1] & alive[1:])
            first = first[self.piece[first] == self.piece[np.minimum(first + words, len(self.piece) - 1)]]

    def first_of_equals(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pointers to one occurrence of each text, and how many it stands for.

        Occurrences are sorted by fingerprint; neighbours count as equal only if
        their bytes are.  A text can come more than once if another shares its
        fingerprint.
        """
        order = np.argsort(codes, kind="stable")
        codes, starts, sizes = codes[order], starts[order], (ends - starts)[order]
        same = (codes[1:] == codes[:-1]) & (sizes[1:] == sizes[:-1])
        padded = np.concatenate([self.text, np.zeros(8, dtype=np.uint8)])
        eights = np.ndarray(len(self.text) + 1, dtype="<u8", buffer=padded, strides=(1,))
        rows, done = np.flatnonzero(same), 0
        while len(rows):
            differ = eights[starts[rows] + done] ^ eights[starts[rows + 1] + done]
            left = sizes[rows] - done
            differ &= ~np.uint64(0) >> (np.uint64(8) * np.maximum(8 - left, 0).astype(np.uint64))
            same[rows[differ != 0]] = False
            done += 8
            rows = rows[(differ == 0) & (left > 8)]
        heads = np.flatnonzero(np.concatenate([[True], ~same]))
        return order[heads], np.diff(np.concatenate([heads, [len(codes)]]))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, Block]]:
    """The texts of each language, joined to blocks; long texts are cut between pieces.

    A piece that is longer than a block stays whole and makes a longer block.
    """
    for first in range(0, batch.num_rows, DOCUMENTS):
        docs = batch.slice(first, DOCUMENTS)
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(docs["lang"].to_pylist(), docs["text"].to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            plain = b"\n".join(texts).translate(_PLAIN)
            start = 0
            while start < len(plain):
                stop = start + BLOCK_BYTES
                if stop < len(plain):
                    cut = plain.rfind(b"\n", start + 1, stop)
                    cut = cut if cut > 0 else plain.find(b"\n", stop)
                    stop = cut if cut > 0 else len(plain)
                yield lang, Block(plain[start:stop])
                start = stop


def _salt(lang: str) -> np.int64:
    """Keeps the languages' fingerprints apart."""
    return np.int64(int.from_bytes(blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest()) >> 2)


def _run_totals(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted ``codes``, and the sum of their counts."""
    heads = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[heads], np.add.reduceat(counts, heads)


def _pack(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending ``codes`` as steps, with their counts; bytes of equal weight side by side, as most high ones are 0."""
    steps = np.diff(codes, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes() + counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = (np.ascontiguousarray(p.T).view("<u4").ravel() for p in np.frombuffer(packed, np.uint8).reshape(2, 4, -1))
    return np.cumsum(steps, dtype=np.int64), counts.astype(np.int64)


def _frequent_fingerprints(texts: DataFrame, words: int, min_count: int, marked: np.ndarray) -> DataFrame:
    """Fingerprints, ``code``, of runs of ``words`` words that occur at least ``min_count`` times in all texts.

    They are shortened, which makes the shuffle smaller and can only add some.  Those with
    equal high bits travel together, so that only the steps between them are sent.
    """

    def summed(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.unique(np.concatenate(gathered), return_counts=True)
        if not len(codes):
            return
        ranges, starts = np.unique(codes >> RANGE_BITS, return_index=True)
        codes &= (1 << RANGE_BITS) - 1
        packed = [_pack(*part) for part in zip(np.split(codes, starts[1:]), np.split(counts, starts[1:]))]
        yield pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(packed, pa.binary())], names=["range", "packed"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for lang, block in _blocks(batch):
                for _, codes, _, _ in block.runs(words, _salt(lang), marked):
                    longest = codes
                gathered.append(longest & (1 << SHORT_BITS) - 1)
                size += len(longest)
                if size > GATHERED:
                    yield from summed(gathered)
                    gathered, size = [], 0
        if gathered:
            yield from summed(gathered)

    def total(found: pa.Table) -> pa.Table:
        codes, counts = (np.concatenate(column) for column in zip(*map(_unpack, found["packed"].to_pylist())))
        order = np.argsort(codes, kind="stable")
        codes, counts = _run_totals(codes[order], counts[order])
        return pa.table({"code": codes[counts >= min_count] | found["range"][0].as_py() << RANGE_BITS})

    return texts.mapInArrow(count, "range int, packed binary").groupBy("range").applyInArrow(total, "code long")


def _bitmap(codes: DataFrame) -> np.ndarray:
    """One bit for each place that a fingerprint in ``codes`` falls on."""
    place = F.shiftright("code", 6).bitwiseAND(F.lit((1 << BITMAP_BITS - 6) - 1))
    bit = F.expr("shiftleft(1L, cast(code & 63 as int))")
    slots = codes.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(1 << BITMAP_BITS - 6, dtype=np.int64)
    found[slots["place"].to_numpy()] = slots["bits"].to_numpy()
    return found


def phrase_counts(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases that occur ``min_count`` times in a language.

    A row without a phrase holds the number of all words of the language.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    marked = np.zeros(1 << BITMAP_BITS - 6, dtype=np.int64)
    for words in range(1, max_words + 1):
        marked = marked | _bitmap(_frequent_fingerprints(texts, words, min_count, marked))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block in _blocks(batch):
                text = block.text.tobytes()
                phrases, sizes, counts = [None], [[0]], [[len(block.starts)]]
                for words, codes, starts, ends in block.runs(max_words, _salt(lang), marked):
                    hits = np.flatnonzero(_is_marked(codes, marked))
                    if not len(hits):
                        continue
                    heads, times = block.first_of_equals(codes[hits], starts[hits], ends[hits])
                    heads = hits[heads]
                    phrases += [text[i:j] for i, j in zip(starts[heads].tolist(), ends[heads].tolist())]
                    sizes.append(np.full(len(heads), words))
                    counts.append(times)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(phrases), pa.string()),
                        pa.array(phrases, pa.binary()),
                        pa.array(np.concatenate(sizes).astype(np.int32)),
                        pa.array(np.concatenate(counts).astype(np.int64)),
                    ],
                    names=["lang", "phrase", "words", "n"],
                )

    found = texts.mapInArrow(read, "lang string, phrase binary, words int, n long")
    exact = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    kept = exact.filter((F.col("n") >= min_count) | F.col("phrase").isNull())
    return kept.withColumn("phrase", F.col("phrase").cast("string"))


def _inner_phrases(max_words: int) -> F.Column:
    """All shorter runs of at least two of the words of ``phrase``."""
    words = F.split("phrase", " ")
    runs = [
        F.when(F.col("words") >= start + size, F.array_join(F.slice(words, start + 1, size), " "))
        for size in range(2, max_words)
        for start in range(max_words - size + 1)
    ]
    shorter = [F.when(F.octet_length(run) < F.octet_length("phrase"), run) for run in runs]
    return F.array_distinct(F.array_compact(F.array(*shorter)))


def find_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, contained_percent: int = 50
) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language.

    A phrase is cut into two parts where they are least tied.  With ``a``
    occurrences of the phrase and ``l`` and ``r`` of the parts, its score is
    ``floor(1000000 * a * a / (l * r))``.  A phrase goes if a longer frequent one
    holds it and has at least ``contained_percent`` per cent of its occurrences.

    Needs the columns ``text`` and ``lang``; others are not read.  A null text is
    empty, a null ``lang`` is ``und``, and repeated rows count each time.  Equal
    scores go by occurrences, then by the phrase's bytes.  Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    counts = materialize(phrase_counts(docs, max_words, min_count), "phrase-counts")
    totals = counts.filter("phrase is null").select("lang", F.col("n").alias("total"))
    phrases = counts.filter("phrase is not null")
    found = phrases.filter("words > 1").withColumnRenamed("n", "a")

    parts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"),
    )
    parts = parts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    parts = parts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Products pass 64 bits; decimals hold them up to 10**15 occurrences.
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in "alr")
    scored = parts.withColumn("score", F.expr(f"(1000000BD * {a} * {a}) div ({left} * {right})"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    if max_words > 2:
        longer = found.filter("words > 2").select("lang", F.explode(_inner_phrases(max_words)).alias("phrase"), "a")
        longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
        scored = scored.join(longer, ["lang", "phrase"], "left").filter(
            F.col("within").isNull() | (100 * F.col("within") < contained_percent * F.col("a"))
        )

    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", F.col("total").alias("n"), "least.score"
    )
