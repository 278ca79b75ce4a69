"""Collocations, vector codes and toxicity against plain versions and held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchform.llm import collocations, queries, toxicity, vector_codes
from matchform.llm.language import held_out

DOCS = "doc_id long, text string, lang string"


def plain_collocations(rows, max_words=3, min_count=10, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) by counting strings one at a time."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    found = []
    for (lang, words), a in frequent.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        around = [
            b
            for (other, longer), b in frequent.items()
            if other == lang
            and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        ]
        if not any(100 * b >= 50 * a for b in around):
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


def in_order(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_texts():
    """Texts made up for the test: few words, so that phrases, ties and overlaps are common."""
    rng = np.random.default_rng(3)
    words = ["New", "York", "é", "a", "a b", "cat", "cats", "🙂", "x" * 40]
    texts = []
    for _ in range(150):
        drawn = rng.choice(words, rng.integers(0, 40))
        marks = rng.choice([" ", " ", " ", "  ", "\t ", ", ", "\n", "!? "], len(drawn))
        texts.append("".join(w + m for w, m in zip(drawn, marks)))
    return [*texts, "often " * 70000, None, "", " \t\n.,", "a " * 500, "A", texts[0], texts[0]]


def test_collocations_equal_a_plain_count(spark):
    rows = [(i, t, ["en", "fr", None, "und"][i % 4]) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, DOCS).withColumn("phrase", F.lit("clash"))
    plain = [(t, lang) for _, t, lang in rows]
    for words, bound, top in [(3, 5, 60), (2, 10, 2000), (4, 8, 2000)]:
        got = in_order(collocations.find_collocations(docs, max_words=words, min_count=bound, top=top))
        assert got == sorted(plain_collocations(plain, words, bound, top))
        assert got


def test_texts_with_one_fingerprint_stay_apart():
    texts = " ".join(t for t in made_up_texts() if t).encode()
    block = collocations.Block(texts.translate(collocations._PLAIN))
    for _, codes, starts, ends in block.runs(3, np.int64(0), None):
        whole = block.text.tobytes()
        for spoiled in (codes, codes % 2, codes * 0):
            heads, times = block.first_of_equals(spoiled, starts, ends)
            got = Counter()
            for head, n in zip(heads, times):
                got[whole[starts[head] : ends[head]]] += n
            assert got == Counter(whole[i:j] for i, j in zip(starts, ends))


def test_a_long_text_is_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 64)
    batch = collocations.pa.RecordBatch.from_pylist([{"lang": "en", "text": b"one two. three four " * 40 + b"x" * 300}])
    pieces = [" ".join(b.text.tobytes().decode().split()) for _, b in collocations._blocks(batch)]
    assert len(pieces) > 10
    assert " ".join(pieces) == ("one two three four " * 40 + "x" * 300)


def test_scores_of_very_common_phrases_are_exact(spark):
    row = spark.sql(
        "select (1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
        " div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0))) as score"
        " from values (99999999999999L, 999999999999999L, 100000000000001L) t(a, l, r)"
    ).first()
    assert row["score"] == 1000000 * 99999999999999**2 // (999999999999999 * 100000000000001)


def plain_codes(rows, parts, entries, rounds):
    """vec_id, code and error with brute-force search in Python integers."""
    kept = [
        (i, [math.floor(4096 * x) for x in v])
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort()
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def assign():
        for i, v in cut:
            apart = [[sum((a - b) ** 2 for a, b in zip(v[p], e)) for e in books[p]] for p in range(parts)]
            yield i, v, [d.index(min(d)) for d in apart], sum(map(min, apart))

    for _ in range(rounds):
        members = {}
        for _, v, code, _ in assign():
            for p, c in enumerate(code):
                members.setdefault((p, c), []).append(v[p])
        for (p, c), found in members.items():
            books[p][c] = [sum(column) // len(found) for column in zip(*found)]
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, bytes(code), error) for i, _, code, error in assign()), digest


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    # Coarse values, so that many distances tie.
    vectors = [(i, (rng.integers(-3, 4, 8) / 8192).tolist()) for i in range(300)]
    vectors += [(1000 + i, rng.normal(size=8).tolist()) for i in range(200)]
    vectors += [(7, vectors[7][1]), (2000, None), (2001, [None] + [0.0] * 7), (2002, [math.nan] * 8), (2003, [math.inf] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("code", F.lit("clash"))
    for parts, entries, rounds in [(4, 16, 6), (8, 5, 2), (1, 1, 1), (2, 250, 1)]:
        coded, books = vector_codes.encode_vectors(df, parts, entries, rounds)
        got = sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in coded.collect())
        want, digest = plain_codes(vectors, parts, entries, rounds)
        assert got == want
        assert vector_codes.codebook_digest(books) == digest


def test_vector_codes_of_small_and_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_codes.encode_vectors(spark.createDataFrame([], schema))[0].count() == 0
    assert vector_codes.encode_vectors(spark.createDataFrame([(1, None), (2, [])], schema))[0].count() == 0
    few = spark.createDataFrame([(1, [1.0] * 8), (None, [2.0] * 8), (3, [1e30] * 8), (4, [1.0])], schema)
    coded, _ = vector_codes.encode_vectors(few)
    assert coded.count() == 3


def test_orchard_search_skips_distances():
    """Entries beyond twice the current distance are not compared."""
    entries = np.array([[0], [10], [1000], [1010], [5000]])
    book = vector_codes.Codebook(entries)
    codes, apart = book.nearest(np.array([[1], [1004], [1005], [4000]]))
    assert codes.tolist() == [0, 2, 2, 4] and apart.tolist() == [1, 16, 25, 1000000]


# Made-up insults and sentences for the test.
INSULTS = ["zorglub", "plimpfard"]


def made_up_labels(n, seed, spoil=lambda word: word):
    rng = np.random.default_rng(seed)
    parts = ["ba", "ne", "ti", "ro", "su", "lam", "der", "in"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(rng.integers(5, 80))]
        toxic = bool(i % 3 == 0)
        if toxic:
            words.insert(int(rng.integers(0, len(words))), spoil(INSULTS[i % 2]))
        rows.append((" ".join(words), toxic))
    return rows


def accuracy(model, rows):
    found = model.predict([t for t, _ in rows]) >= 0.5
    return np.mean(found == np.array([label for _, label in rows]))


def test_toxicity_finds_gapped_and_inserted_insults():
    known = made_up_labels(600, 1)
    model = toxicity.train([t for t, _ in known], [label for _, label in known])
    assert accuracy(model, made_up_labels(300, 2)) >= 0.97
    assert accuracy(model, made_up_labels(300, 3, str.upper)) >= 0.97
    assert accuracy(model, made_up_labels(300, 4, lambda w: w[:3] + "*" + w[3:])) >= 0.9
    assert accuracy(model, made_up_labels(300, 5, lambda w: w[:4] + " " + w[4:])) >= 0.9


def test_long_texts_are_scored_whole(monkeypatch):
    known = made_up_labels(300, 1)
    model = toxicity.train([t for t, _ in known], [label for _, label in known])
    texts = [t for t, _ in made_up_labels(60, 6)] + ["", None, "tiro " * 3000 + INSULTS[0] + " nesu" * 3000]
    want = model.predict(texts)
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", 50)
    assert np.allclose(model.predict(texts), want)
    assert want[-1] > 0.5 and want[-2] == want[-3] < 0.5


def test_toxicity_with_odd_labels(spark):
    docs = spark.createDataFrame(
        [(1, "a", None), (2, None, 1), (None, "fine", 0), (3, "", 0), (3, "", 0)], "doc_id long, text string, toxic int"
    ).withColumn("score", F.lit(7))
    for labels in (docs, docs.filter("toxic = 1"), docs.limit(0)):
        model = toxicity.fit_toxicity_model(docs, labels)
        scores = [r["score"] for r in toxicity.score_toxicity(docs, model).collect()]
        assert len(scores) == 5 and all(0 <= s < 0.5 for s in scores)


def test_registered_jobs_on_stored_tables(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        rows = [(r["text"], r["lang"]) for r in docs.select("text", "lang").collect()]
        assert in_order(queries.phrase_collocations(spark, data_dir)) == sorted(plain_collocations(rows))

        vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
        want, digest = plain_codes([(r["vec_id"], r["embedding"]) for r in vectors], 8, 16, 6)
        got = queries.vector_codes(spark, data_dir).collect()
        assert sorted((r["vec_id"], bytes.fromhex(r["code"]), r["error"]) for r in got) == want
        assert {r["codebooks_sha256"] for r in got} == {digest}
        label_of, sums = {r["vec_id"]: r["label"] for r in vectors}, Counter()
        for vec_id, _, error in want:
            sums[label_of[vec_id]] += error
        if len(label_of) == len(vectors):
            assert all(r["label_error"] == sums[label_of[r["vec_id"]]] for r in got)

        toxic = queries.document_toxicity(spark, data_dir)
        assert toxic.count() == docs.count()
        truth = spark.read.parquet(f"{data_dir}/labels.parquet").filter("toxic is not null").dropDuplicates(["doc_id"])
        judged = toxic.join(truth.select("doc_id", "toxic"), "doc_id").filter(held_out("doc_id"))
        assert judged.filter("predicted = toxic").count() >= 0.85 * judged.count()


def test_fingerprints_travel_in_few_bytes():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(1 << 28, size=512))
    counts = rng.integers(1, 4, size=len(codes))
    packed = collocations._pack(codes, counts)
    found = collocations._unpack(packed)
    assert found[0].tolist() == codes.tolist() and found[1].tolist() == counts.tolist()
    assert len(pa.compress(packed, "lz4_raw", asbytes=True)) < 5 * len(codes)
