"""The stages that turn documents into training sequences, on small and odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as stages
from matchform.llm import packing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(start, n):
    return " ".join(f"word{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: missing and repeated ids, copies, and rows without a text."""
    texts = [
        (1, words(0, 60)),
        (1, words(100, 60)),
        (None, words(200, 60)),
        (None, words(300, 60)),
        (2, words(0, 60)),
        (3, words(0, 60).upper()),
        (None, words(0, 60)),
        (4, None),
        (5, ""),
    ]
    rows = [(i, t, "en", "web" if n % 2 else None, len(t or "")) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_one_document_of_each_group_stays(spark, docs):
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = Counter((r["text"] or "").lower() for r in kept.collect())
    assert texts == Counter([words(0, 60), words(100, 60), words(200, 60), words(300, 60), ""])


def test_mixing_does_not_multiply_repeated_ids(spark, docs):
    mixed = stages.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = sum(len(r["text"].split()) for r in mixed.collect())
    total = sum(len((r["text"] or "").split()) for r in docs.collect())
    assert 0 < taken <= 2 * total
    by_text = Counter()
    for r in mixed.collect():
        by_text[r["text"].split()[0].lower()] += len(r["text"].split())
    assert len(by_text) > 1


def test_language_stage_drops_only_texts_without_letters(spark, docs):
    kept = stages.identify_language(spark, docs, "")
    assert kept.count() == 7 and kept.columns == docs.columns


def test_every_stage_takes_an_empty_table(spark, docs):
    for name, stage in stages.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_the_whole_chain_keeps_clean_documents(spark, sf001):
    packed = stages.run(spark, os.path.join(os.path.dirname(sf001), "sf0.001"))
    assert packed.filter("length > 4096 or offset + length > 4096").count() == 0
    assert packed.select("doc_id").distinct().count() > 100


def test_words_get_the_ids_that_the_tokenizer_gives_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    odd = "It's don't, won't. (that) that! that!! that?! a.b. 1,000. 3. é. É, naïve; »ok«. é. İstanbul, ΣΑΣ. ª. x́! 中文。 中文. '!' ... ,, <|endoftext|>. ǅ, ﬁ."
    texts = [odd, odd.upper(), " ".join(reversed(odd.split())), "", "that"]
    for _ in range(2):
        ids, ends = encoder.encode(texts, 2)
        start = 0
        for text, end in zip(texts, ends.tolist()):
            assert ids[start:end].tolist() == plain.encode(text, add_special_tokens=False).ids + [2]
            start = end


def test_each_word_is_looked_up_once_when_all_are_known():
    looked_up = []

    class Watched(dict):
        def get(self, word, default=None):
            looked_up.append(word)
            return super().get(word, default)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    text = "One café, two cafés; one more."
    first = encoder.encode([text], 2)
    encoder._known = Watched(encoder._known)
    again = encoder.encode([text], 2)
    assert [a.tolist() for a in again] == [a.tolist() for a in first]
    assert len(looked_up) == len(text.split())


def test_a_word_that_comes_often_is_looked_up_once_for_all_texts():
    looked_up = []

    class Watched(dict):
        def get(self, word, default=None):
            looked_up.append(word)
            return super().get(word, default)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = [" so it goes, \n", "", "\t", "so it goes, so it goes,"]
    first = encoder.encode(texts, 2)
    encoder._known = Watched(encoder._known)
    again = encoder.encode(texts, 2)
    assert [a.tolist() for a in again] == [a.tolist() for a in first]
    assert sorted(filter(None, looked_up)) == [b"goes,", b"it", b"so"]
