"""Language of documents, word by word, with a linear-chain conditional random field.

Each word gets a score per language from its byte trigrams, its affixes and the
word itself (the lexicon), all looked up in one hashed weight table; learned
transitions tie neighbouring words together.  Forward-backward gives every word
its language probabilities, so text that switches languages is labelled where
it switches; a document's language is the one with the most probability over
its words.

Training uses a bounded sample of labelled documents, laid end to end so that
switches are learned too.  Prediction runs batch by batch over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import whole_row

UNKNOWN = "und"
TABLE_BITS = 17
BATCH_BYTES = 1 << 20
# Scored words that a task keeps; past that, it starts afresh.
KNOWN_WORDS = 400_000
# Scores below the best label's are cut off here, and chains rescaled every so many steps: no underflow.
LEAST_SCORE, RESCALE = -40.0, 8

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[128:] = True
_LETTERS[ord("a") : ord("z") + 1] = True


@dataclass
class Words:
    """The words of a buffer: hashed feature ids by byte and by word."""

    starts: np.ndarray
    ends: np.ndarray
    by_byte: np.ndarray
    by_word: np.ndarray
    lettered: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        grams = np.add.reduceat(weights[self.by_byte], self.starts, axis=0)
        return grams + weights[self.by_word].sum(axis=1)


def _slot(values: np.ndarray, kind: int) -> np.ndarray:
    """A place in the weight table; place 0 is left for white space."""
    mixed = (values + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64) | 1


def find_words(text: bytes) -> Words | None:
    """Features of the words of a lower-cased UTF-8 text; None without words."""
    raw = np.frombuffer(b" " + text + b"   ", dtype=np.uint8)
    space = _SPACES[raw]
    edges = np.diff(space.astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    if not len(starts):
        return None
    codes = np.where(space, np.uint8(32), raw).astype(np.uint64)
    grams = np.zeros(len(codes), dtype=np.uint64)
    grams[1:-1] = codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]
    by_byte = _slot(grams, 1 << 32)
    by_byte[space] = 0

    last = ends - 1
    head = codes[starts] << np.uint64(8) | codes[starts + 1]
    tail = codes[last - 1] << np.uint64(8) | codes[last]
    longer = ends - starts > 2
    head3 = np.where(longer, head << np.uint64(8) | codes[np.minimum(starts + 2, last)], head)
    tail3 = np.where(longer, codes[np.maximum(last - 2, starts)] << np.uint64(16) | tail, tail)
    # A sum of mixed (byte, place in the word) codes names the whole word.
    places = np.arange(len(codes), dtype=np.uint64) - np.repeat(
        np.concatenate(([0], starts)).astype(np.uint64), np.diff(np.concatenate(([0], starts, [len(codes)])))
    )
    mixed = (codes + (places << np.uint64(8)) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed[space] = 0
    word = np.add.reduceat(mixed, starts)
    by_word = np.stack(
        [_slot(head, 2 << 32), _slot(tail, 3 << 32), _slot(head3, 4 << 32), _slot(tail3, 5 << 32), _slot(word, 6 << 32)],
        axis=1,
    )
    lettered = np.add.reduceat(_LETTERS[raw].astype(np.int32), starts) > 0
    return Words(starts, ends, by_byte, by_word, lettered)


def forward_backward(
    scores: np.ndarray, moves: np.ndarray, begins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected label pairs of neighbours.

    ``begins`` marks words that start a text: nothing flows across them.  The
    chain is cut into equal blocks that advance together; a short pass over the
    blocks' transfer matrices hands each its start and end state.
    """
    n, k = scores.shape
    steps = max(1, int(np.sqrt(n)))
    blocks = -(-n // steps)
    # Labels come first and blocks last, so that every step works on long rows.
    emit = np.ones((k, steps, blocks))
    padded = np.zeros((blocks * steps, k))
    padded[:n] = np.maximum(scores - scores.max(axis=1, keepdims=True), LEAST_SCORE)
    np.exp(padded.T.reshape(k, blocks, steps).transpose(0, 2, 1), out=emit)
    first = np.ones(blocks * steps, dtype=bool)
    first[:n] = begins
    first = first.reshape(blocks, steps).T
    fresh = [np.flatnonzero(row) for row in first]
    move = np.exp(np.maximum(moves, LEAST_SCORE))
    forth, back = np.ascontiguousarray(move.T), np.ascontiguousarray(move)

    transfer = np.zeros((k, k, blocks))
    transfer[np.arange(k), np.arange(k)] = 1.0
    for t in range(steps):
        moved = (forth @ transfer.reshape(k, -1)).reshape(k, k, blocks)
        if len(fresh[t]):
            moved[:, :, fresh[t]] = transfer[:, :, fresh[t]].sum(axis=0)
        transfer = moved * emit[:, t][:, None]
        if t % RESCALE == 0:
            transfer /= transfer.max(axis=(0, 1))

    # transfer[j, i, block] leads from label i before a block to label j at its end.
    into, out = np.empty((k, blocks)), np.empty((k, blocks))
    by_block = np.ascontiguousarray(transfer.transpose(2, 0, 1))
    state = np.full(k, 1.0 / k)
    for i in range(blocks):
        into[:, i] = state
        state = by_block[i] @ state
        state /= state.sum()
    state = np.ones(k)
    for i in range(blocks - 1, -1, -1):
        out[:, i] = state
        state = state @ by_block[i]
        state /= state.sum()

    before, ahead = np.empty((k, steps, blocks)), np.empty((k, steps, blocks))
    state = into
    for t in range(steps):
        before[:, t] = state
        moved = forth @ state
        if len(fresh[t]):
            moved[:, fresh[t]] = state[:, fresh[t]].sum(axis=0)
        state = moved * emit[:, t]
        if t % RESCALE == 0:
            state /= state.sum(axis=0)
    state = out
    for t in range(steps - 1, -1, -1):
        ahead[:, t] = state = emit[:, t] * state
        moved = back @ state
        if len(fresh[t]):
            moved[:, fresh[t]] = state[:, fresh[t]].sum(axis=0)
        state = moved / moved.sum(axis=0) if t % RESCALE == 0 else moved

    def in_order(x: np.ndarray) -> np.ndarray:
        return x.transpose(0, 2, 1).reshape(k, -1)[:, :n]

    before, ahead = in_order(before), in_order(ahead)
    moved = forth @ before
    moved[:, begins] = 1.0
    labels = moved * ahead
    total = labels.sum(axis=0)
    inner = ~begins
    pairs = move * (before[:, inner] @ (ahead[:, inner] / total[inner]).T)
    return (labels / total).T, pairs


class LanguageModel:
    """Languages with the trained weight table and transitions."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray) -> None:
        self.languages, self.weights, self.moves = languages, weights, moves
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._scores = np.empty((0, len(self.languages)), dtype=np.float32)
        self._lettered = np.empty(0, dtype=bool)

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        """Row of each word in the table of scored words, which new words join."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        new = list(set(words).difference(self._known))
        if new:
            found = find_words(b" ".join(new))
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._scores = np.concatenate([self._scores, found.scores(self.weights)])
            self._lettered = np.concatenate([self._lettered, found.lettered])
        return np.fromiter(map(self._known.__getitem__, words), dtype=np.int64, count=len(words))

    def label_words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities by word, the text each word is in, and which words have letters."""
        split = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
        rows = self._look_up(list(chain.from_iterable(split)))
        text_of = np.repeat(np.arange(len(split)), [len(words) for words in split])
        begins = np.concatenate(([True], text_of[1:] != text_of[:-1]))
        labels, _ = forward_backward(self._scores[rows], self.moves, begins)
        return labels, text_of, self._lettered[rows]

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text; ``und`` and 0 without letters."""
        names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
        able = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        start = 0
        while start < len(able):
            stop, held = start, 0
            while stop < len(able) and (stop == start or held + len(texts[able[stop]]) <= BATCH_BYTES):
                held += len(texts[able[stop]])
                stop += 1
            chosen = able[start:stop]
            labels, text_of, lettered = self.label_words([texts[i] for i in chosen])
            rows = text_of[lettered]
            size = len(chosen)
            sums = np.stack([np.bincount(rows, labels[lettered, j], size) for j in range(labels.shape[1])], axis=1)
            best = sums.argmax(axis=1)
            sure[chosen] = np.clip(sums.max(axis=1) / sums.sum(axis=1), 0.0, 1.0)
            for i, j in zip(chosen, best):
                names[i] = self.languages[j]
            start = stop
        return names, sure


def train(texts: Sequence[str], languages: Sequence[str], rounds: int = 40, rate: float = 0.5, decay: float = 1e-4) -> LanguageModel:
    """Fits weights and transitions to labelled texts by gradient steps on the chain's likelihood."""
    names = sorted(set(languages))
    k = len(names)
    weights, moves = np.zeros((1 << TABLE_BITS, k), dtype=np.float32), np.zeros((k, k))
    split = [(t.encode("utf-8", "surrogatepass").lower().split(), names.index(x)) for t, x in zip(texts, languages)]
    words = [w for text, _ in split for w in text]
    if not words:
        return LanguageModel([], weights, moves)
    truth = np.concatenate([np.full(len(text), x) for text, x in split])
    known = {w: i for i, w in enumerate(dict.fromkeys(words))}
    word_of = np.array([known[w] for w in words])
    found = find_words(b" ".join(known))
    byte_word = np.searchsorted(found.starts, np.arange(len(found.by_byte)), side="right") - 1
    in_word = found.by_byte > 0
    grams, gram_word = found.by_byte[in_word], byte_word[in_word]
    begins = np.zeros(len(words), dtype=bool)
    begins[0] = True
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:-1], truth[1:]), 1)

    past, past_moves = np.full_like(weights, 1e-6), np.full((k, k), 1e-6)
    for _ in range(rounds):
        labels, pairs = forward_backward(found.scores(weights)[word_of], moves, begins)
        labels[np.arange(len(truth)), truth] -= 1.0
        slope = np.empty_like(weights)
        for j in range(k):
            by_word = np.bincount(word_of, labels[:, j], len(known)) / len(words)
            slope[:, j] = np.bincount(grams, by_word[gram_word], len(weights))
            slope[:, j] += np.bincount(found.by_word.ravel(), np.repeat(by_word, found.by_word.shape[1]), len(weights))
        slope += decay / len(weights) * weights
        past += slope**2
        weights -= rate * slope / np.sqrt(past)
        slope_moves = (pairs - seen) / len(words) + decay * moves
        past_moves += slope_moves**2
        moves -= rate * slope_moves / np.sqrt(past_moves)
        weights[0] = 0.0
    return LanguageModel(names, weights, moves)


def fit_language_model(labelled: DataFrame, docs_per_language: int = 300) -> LanguageModel:
    """Trains on about ``docs_per_language`` whole documents of each ``lang``.

    The sample is drawn by a hash of ``doc_id``, so it is the same on every run;
    it is the only data that reaches the Spark driver.  Rows without a language
    or a text are left out.
    """
    usable = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.coalesce(*[F.when(F.col("lang") == x, docs_per_language / n) for x, n in counts.items()], F.lit(0.0))
    sample = usable.filter(draw < share).orderBy("doc_id", "text").collect()
    order = np.random.default_rng(0).permutation(len(sample))
    return train([sample[i]["text"] for i in order], [sample[i]["lang"] for i in order])


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents that training never sees."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % 5 == 0


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document from its whole text alone.

    Returns ``doc_id``, ``text``, ``lang_pred`` (``und`` for a text that is null
    or has no letter, or if the model knows no language), ``score`` (0 to 1) and
    ``row``, the input row as a struct.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, sure = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": sure})

    # Marked so that a filter on the result does not make Spark predict once more.
    guess = predict.asNondeterministic()("text").alias("guess")
    guessed = docs.select("doc_id", "text", whole_row(docs), guess)
    return guessed.select("doc_id", "text", "guess.lang_pred", "guess.score", "row")
