"""Text operators against brute-force versions, over small rows that include odd ones.

All texts, identifiers and names here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import identify_language
from matchform.llm.language import UNKNOWN, fit_language_model, forward_backward, predict_languages
from matchform.llm.licenses import TEMPLATES, find_licenses, license_templates
from matchform.llm.line_dedup import drop_shared_lines
from matchform.llm.mixing import mix_sources, mixed_texts
from matchform.llm.packing import pack_documents
from matchform.llm.private_data import find_private_data, span_list
from matchform.llm.simhash import near_duplicates
from matchform.llm.suffix_dedup import drop_repeated_strings, front_code, merge_runs, repeated_ranges

SCHEMA = "doc_id long, text string, lang string, source string, row string, size long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéü") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    line = "This very long footer line is shared by most of these pages"
    passage = words(rng, 120)
    found = [(0, None), (1, ""), (2, " \t\n"), (3, "123 456"), (4, "x " * 9000), (5, line), (6, line.upper() + " \n" + line)]
    found += [(10 + i, words(rng, 30) + "\n  " + line + "\n" + words(rng, 5)) for i in range(8)]
    found += [(30 + i, passage[i * 20 :] + " " + words(rng, 40)) for i in range(6)] + [(40, passage), (41, passage)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named row and size clash with names that the operators use.
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 4}", "r", -1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shared_lines_stay_in_the_last_document(docs, texts):
    space = " \t\n\x0b\x0c\r"
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(space))
    holders = defaultdict(set)
    for i, text in texts:
        for x in (text or "").split("\n"):
            if len(key(x)) >= 40:
                holders[key(x)].add(i)
    got = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    for i, text in texts:
        kept = [x for x in (text or "").split("\n") if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert got[i].text == "\n".join(kept)
        assert got[i].n_lines - got[i].n_dropped == len(kept)
        assert got[i].row["size"] == -1


def test_repeated_strings_lose_all_their_places(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts}
    seen = defaultdict(int)
    for b in raw.values():
        for i in range(len(b) - 399):
            seen[b[i : i + 400]] += 1
    got = {r.doc_id: r for r in drop_repeated_strings(docs).collect()}
    for doc_id, b in raw.items():
        gone = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert bytes(got[doc_id].kept) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert got[doc_id].n_removed == gone.sum()


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    rng = random.Random(1)
    strings = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(300))
    runs = [front_code(sorted(strings[i::7])) for i in range(7)] + [([], [])]
    merged = list(merge_runs(runs))
    assert [m[2] for m in merged] == strings
    assert [m[3] for m in merged] == front_code(strings)[0]


def test_common_prefixes_decide_what_is_repeated():
    # Strings of 8 bytes around an anchor at 3; the first two texts agree from 1 to 13.
    data = [b"abcdefghijklmno", b"xbcdefghijklmyz", b"xxcdefghzzzzzzz"]
    data.sort(key=lambda d: d[3:])
    rows = [(d[0] * 256 + d[1], 0, 0, 3, 3, 1, d[:3]) for d in data]
    shared, _ = front_code([d[3:] for d in data])
    found = lambda prefixes: {(r[2], r[3]) for r in repeated_ranges(rows, prefixes, 8)}
    assert shared == [0, 10, 5]
    assert found(shared) == {(1, 11)}
    assert found([0, 7, 5]) == {(1, 10)}
    assert found([0, 0, 0]) == set()


def test_fingerprints_link_within_three_bits(docs, texts):
    prints = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_the_mix_comes_near_its_targets(docs, texts):
    mix = mix_sources(docs)
    rows = mix.collect()
    size = {i: len((t or "").encode().split()) for i, t in texts}
    by_source = defaultdict(lambda: [0.0, 0])
    for r in rows:
        assert r["size"] == size[r.doc_id] and 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        by_source[r.source] = [r.target, by_source[r.source][1] + r.taken]
    assert sum(t for t, _ in by_source.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken - target) <= 64 for target, taken in by_source.values())
    out = mixed_texts(docs, mix).select("doc_id", "text").collect()
    counted = defaultdict(int)
    for r in out:
        counted[r.doc_id] += len(r.text.encode().split())
    assert counted == {r.doc_id: r.taken for r in rows if r.taken}


def test_forward_backward_equals_the_plain_recursion():
    rng = np.random.default_rng(0)
    for n in (1, 2, 50):
        scores, moves, begins = rng.normal(size=(n, 3)) * 3, rng.normal(size=(3, 3)), rng.random(n) < 0.1
        begins[0] = True
        ahead, back = np.zeros((n, 3)), np.ones((n, 3))
        for i in range(n):
            ahead[i] = np.exp(scores[i]) * (1.0 if begins[i] else ahead[i - 1] @ np.exp(moves))
        for i in range(n - 2, -1, -1):
            back[i] = 1.0 if begins[i + 1] else np.exp(moves) @ (np.exp(scores[i + 1]) * back[i + 1])
        labels, pairs = forward_backward(scores, moves, begins)
        want = ahead * back
        assert np.allclose(labels, want / want.sum(axis=1, keepdims=True))
        assert pairs.sum() == pytest.approx((~begins).sum())


def test_languages_of_unseen_documents(spark, docs):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = fit_language_model(table.filter("doc_id % 5 <> 0"), docs_per_language=60)
    guessed = predict_languages(table.filter("doc_id % 5 = 0"), model)
    right, n = guessed.agg(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int")), F.count("*")).first()
    assert n == 200 and right > 0.93
    none = {r.doc_id for r in predict_languages(docs, model).filter(F.col("lang_pred") == UNKNOWN).collect()}
    assert none == {0, 1, 2, 3}
    labels, _, _ = model.label_words(["the and of with the " * 5 + "der und nicht die das " * 5])
    best = [model.languages[i] for i in labels.argmax(axis=1)]
    assert best[:20] == ["en"] * 20 and best[-20:] == ["de"] * 20


def test_documents_without_a_language_stay_and_get_one(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in identify_language(spark, unlabelled, "").collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {0, 1, 2, 3}
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).filter("doc_id < 400")
    partly = table.withColumn("lang", F.expr("if(doc_id % 5 = 0, null, lang)"))
    filled = {r.doc_id: r.lang for r in identify_language(spark, partly, "").collect()}
    wanted = {r.doc_id: r.lang for r in table.collect()}
    assert filled.keys() == wanted.keys()
    assert sum(filled[i] == lang for i, lang in wanted.items() if i % 5 == 0) > 0.9 * len(wanted) / 5


def test_packed_pieces_give_back_every_token(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, end_id=2, length=256, open_windows=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in texts:
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert zlib.crc32(b"".join(bytes(p.ids) for p in sorted(by_doc[i], key=lambda p: p.start))) == zlib.crc32(want)
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:k]) for k in range(len(held))]
        assert sum(p.length for p in held) <= 256


def test_personal_data_of_known_and_unseen_forms(spark):
    known = {
        1: ("a@b.c_d@e.f x@y.z@q.r", "email:0:5,email:5:11,email:12:17"),
        2: ("1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "ip:0:7,ip:8:15,ip:26:36"),
        3: ("4111 1111 1111 1111, 4111  1111 12", "card:0:19"),
        4: ("é 😀 +1 (743) 555-3824) + +12 (((", "phone:4:21"),
        5: ("1 " * 3000 + "1." * 3, ""),
        6: (None, ""),
    }
    rows = [(i, text) for i, (text, _) in known.items()]
    # Seeds: valid card numbers after one phrase.  The last number fails its check digit.
    rows += [(100 + i, f"so my account number {n} is new") for i, n in enumerate(4000000000000002 + 10007 * k * 10 for k in range(400))]
    got = {r.doc_id: r for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string"), min_score=0.05).select(
        "doc_id", span_list(F.col("known")).alias("known"), span_list(F.col("spans")).alias("spans")).collect()}
    assert {i: got[i].known for i in known} == {i: spans for i, (_, spans) in known.items()}
    assert all(got[i].spans == "card:21:37" for i in range(100, 500))
    assert any(got[i].known == "" for i in range(100, 500))


def test_disguised_addresses_are_found_by_their_context(spark):
    # Addresses and numbers are made up for the test.
    long_word = "x" * 90
    seeds = [(i, f"Questions? Please write to user{i}@mail.example.org soon") for i in range(12)]
    seeds += [(20 + i, f"{long_word} calls +44 20 7946 0{i}00 today") for i in range(8)]
    unseen = {
        50: ("write to jane.doe(at)example.com!", "email", "jane.doe(at)example.com"),
        51: ("so write  to Jane [AT] example [dot] com", "email", "Jane [AT] example [dot] com"),
        52: ("write to jané@exämple.org, please", "email", "jané@exämple.org"),
        53: (f"and {long_word} calls 020 7946 0123 now", "phone", "020 7946 0123"),
        # Neither an address nor after a known pattern.
        54: ("write to look_at_me or 12345678", None, None),
        55: ("we met jane.doe(at)example.com there", None, None),
        56: ("write to everyone at example.com", None, None),
    }
    rows = seeds + [(i, text) for i, (text, _, _) in unseen.items()]
    found = find_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.select("doc_id", span_list(F.col("known")).alias("known"), span_list(F.col("spans")).alias("spans")).collect()}
    for i, (text, kind, value) in unseen.items():
        start = text.index(value) if value else 0
        assert (got[i].known, got[i].spans) == ("", f"{kind}:{start}:{start + len(value)}" if value else ""), text
    assert all(got[i].known == got[i].spans != "" for i, _ in seeds)


def test_licenses_are_found_by_their_shingles(spark):
    mit, gpl, bsd = TEMPLATES["MIT"][2], TEMPLATES["GPL-3.0"][1], TEMPLATES["BSD"][0]
    rows = [(1, None), (2, ""), (3, f"x {mit.replace('modify, merge', 'change')} y"), (4, "é " * 300 + gpl), (5, "word " * 20000), (5, bsd), (6, gpl[:60])]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_templates(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(3, "MIT"), (4, "GPL-3.0"), (5, "BSD")}


def test_related_licenses_are_told_apart(spark):
    notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        notice.format("General", "2"): {"GPL-2.0"},
        notice.format("General", "3"): {"GPL-3.0"},
        notice.format("Affero General", "3"): {"AGPL-3.0"},
        notice.format("Lesser General", "2.1").replace("program", "library"): {"LGPL-2.1"},
        notice.format("General", "2") + " " + notice.format("General", "3"): {"GPL-2.0", "GPL-3.0"},
        "Licensed under the Apache License 2.0": {"Apache-2.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        TEMPLATES["ISC"][0]: {"ISC"},
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007": {"LGPL-3.0"},
    }
    every = [(text, {name}) for name, found in TEMPLATES.items() for text in found]
    cases = [*texts.items(), *every]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = defaultdict(set)
    for r in find_licenses(table, license_templates(spark)).collect():
        got[r.doc_id].add(r.license)
    wrong = [(text, got[i]) for i, (text, want) in enumerate(cases) if got[i] != want and len(re.findall("[A-Za-z0-9]+", text)) >= 5]
    assert not wrong


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for job in (drop_shared_lines, drop_repeated_strings, near_duplicates, mix_sources, find_private_data):
        assert job(none).count() == 0
    assert predict_languages(none, fit_language_model(none)).count() == 0
