"""Toxicity of texts, by a support vector machine on a subsequence string kernel.

The kernel compares short fragments of text by the letter triples they share.  The
letters of a triple may have other characters between them, at a discount, so an
insult stays close to itself when characters are inserted, spaced out or replaced.
Nyström landmarks make the kernel linear: a fragment is described by its kernel
values with a fixed set of training fragments, and the machine learns weights for
those.

A label says that a text has some toxic sentence, not which one.  So training
picks the most suspicious fragment of each toxic text, fits the machine, and lets
it pick again; clean texts contribute the fragments that come closest to toxic ones.

Since the kernel is a sum over triples, the trained machine folds into one weight
for each triple.  Scoring adds up these weights along the whole text and takes the
worst fragment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import whole_row

# Places of the second and third character of a triple after its first.
TRIPLES = [(i, j) for j in range(2, 5) for i in range(1, j)]
# What each skipped character costs.
DISCOUNT = 0.6
# A fragment holds the triples that start at this many neighbouring places.
STARTS = 5
REACH = STARTS + 4
SYMBOL_BITS = 6
LANDMARKS, ROUNDS, PENALTY = 256, 4, 1.0
# Bytes of text scored at a time.
BLOCK_BYTES = 1 << 20

# Classes of bytes: white space, other ASCII characters, a-z, and 36 for the rest.
_SYMBOLS = np.ones(256, dtype=np.int32)
_SYMBOLS[[9, 10, 11, 12, 13, 32]] = 0
_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(2, 28)
_SYMBOLS[128:] = 28 + np.arange(128) % 36

_SHARES = np.array([DISCOUNT ** (j - 2) for _, j in TRIPLES], dtype=np.float32)
_FRAGMENT_SHARES = np.tile(_SHARES, STARTS)


def _symbols(text: str) -> np.ndarray:
    """Classes of the text's lower-cased bytes, with room for a fragment at its end."""
    raw = b" " + text.lower().encode("utf-8", "replace") + b" " * REACH
    return _SYMBOLS[np.frombuffer(raw, dtype=np.uint8)]


def _triples(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """The triple that starts at each place, for each way to skip characters."""
    n = len(symbols) - 4
    for i, j in TRIPLES:
        yield (symbols[:n] << SYMBOL_BITS | symbols[i : n + i]) << SYMBOL_BITS | symbols[j : n + j]


def _along(symbols: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weight of the fragment that starts at each place."""
    each = sum(share * weights[found] for share, found in zip(_SHARES, _triples(symbols)))
    n = len(each) - STARTS + 1
    return sum(each[k : n + k] for k in range(STARTS))


def _fragments(symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The triples of the fragments at some places, a row for each."""
    rows = [_triples(symbols[p : p + REACH]) for p in places]
    return np.array([np.stack(list(row), axis=1).ravel() for row in rows]).reshape(len(places), -1)


class Landmarks:
    """Training fragments, and the linear space that their kernel values span."""

    def __init__(self, fragments: np.ndarray) -> None:
        self.fragments = fragments
        self.place = np.zeros(1 << 3 * SYMBOL_BITS, dtype=np.int32)
        known = np.unique(fragments)
        self.place[known] = np.arange(1, len(known) + 1)
        self.table = np.zeros((len(known) + 1, len(fragments)), dtype=np.float32)
        columns = np.repeat(np.arange(len(fragments)), fragments.shape[1])
        np.add.at(self.table, (self.place[fragments].ravel(), columns), np.tile(_FRAGMENT_SHARES, len(fragments)))
        values, vectors = np.linalg.eigh(self._kernel(fragments).astype(np.float64))
        kept = values > 1e-4 * values.max()
        self.whiten = vectors[:, kept] / np.sqrt(values[kept])

    def _kernel(self, fragments: np.ndarray) -> np.ndarray:
        found = np.zeros((len(fragments), self.table.shape[1]), dtype=np.float32)
        for column, share in zip(self.place[fragments].T, _FRAGMENT_SHARES):
            found += share * self.table[column]
        return found

    def describe(self, fragments: np.ndarray) -> np.ndarray:
        return self._kernel(fragments) @ self.whiten

    def fold(self, direction: np.ndarray) -> np.ndarray:
        """One weight for each triple, which add up to a fragment's value along ``direction``."""
        shares = np.outer(self.whiten @ direction, _FRAGMENT_SHARES)
        return np.bincount(self.fragments.ravel(), shares.ravel(), len(self.place)).astype(np.float32)


def _separate(points: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Direction of a support vector machine with squared hinge loss, both classes weighted alike."""
    points = np.hstack([points, np.ones((len(points), 1))])
    costs = PENALTY * len(signs) / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))
    direction = np.zeros(points.shape[1])
    for _ in range(30):
        inside = signs * (points @ direction) < 1
        pull = points[inside] * costs[inside, None]
        moved = np.linalg.solve(np.eye(len(direction)) + pull.T @ points[inside], pull.T @ signs[inside])
        if np.allclose(moved, direction, atol=1e-6):
            break
        direction = moved
    return direction[:-1]


def _first_guess(texts: list[np.ndarray], toxic: np.ndarray) -> list[int]:
    """The place in each text whose five characters tell toxic from clean texts best."""
    codes = []
    for symbols in texts:
        code = np.zeros(len(symbols) - REACH + 1, dtype=np.int64)
        for k in range(5):
            code = code << SYMBOL_BITS | symbols[k : k + len(code)]
        codes.append(code)
    once = [np.unique(c) for c in codes]
    known, rows = np.unique(np.concatenate(once), return_inverse=True)
    of_toxic = np.repeat(toxic, [len(c) for c in once])
    inside = np.bincount(rows, of_toxic, len(known)) / toxic.sum()
    outside = np.bincount(rows, ~of_toxic, len(known)) / (~toxic).sum()
    tells = (inside - outside) / np.sqrt(inside + outside)
    return [int(tells[np.searchsorted(known, c)].argmax()) for c in codes]


def _fit_logistic(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn values into probabilities."""
    x = np.stack([values, np.ones_like(values)], axis=1)
    # Softened targets keep the slope finite when the classes are apart.
    aim = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    found = np.zeros(2)
    for _ in range(50):
        sure = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        spread = x * (sure * (1 - sure) + 1e-6)[:, None]
        found = found - np.linalg.solve(spread.T @ x + 1e-6 * np.eye(2), x.T @ (sure - aim) + 1e-6 * found)
    return float(found[0]), float(found[1])


class ToxicityModel:
    """A weight for each triple, and what turns a text's worst fragment into a probability."""

    def __init__(self, weights: np.ndarray, slope: float, offset: float) -> None:
        self.weights, self.slope, self.offset = weights, slope, offset

    def _worst(self, texts: Sequence[str | None]) -> np.ndarray:
        """Weight of each text's worst fragment; long texts are read in overlapping blocks."""
        worst, start = np.full(len(texts), -np.inf, dtype=np.float32), 0
        while start < len(texts):
            stop, held = start, 0
            while stop < len(texts) and (stop == start or held < BLOCK_BYTES):
                held += len(texts[stop] or "")
                stop += 1
            parts = [_symbols(t or "") for t in texts[start:stop]]
            begins = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
            joined = np.concatenate(parts)
            # Fragments that would reach from one text into the next.
            across = (begins[1:, None] - np.arange(1, REACH)).ravel()
            for i in range(0, len(joined) - REACH + 1, BLOCK_BYTES):
                values = _along(joined[i : i + BLOCK_BYTES + REACH - 1], self.weights)
                values[across[(across >= i) & (across < i + len(values))] - i] = -np.inf
                first, last = np.searchsorted(begins, [i, i + len(values) - 1], side="right")
                inner = np.maximum(begins[first - 1 : last] - i, 0)
                rows = slice(start + first - 1, start + last)
                worst[rows] = np.maximum(worst[rows], np.maximum.reduceat(values, inner))
            start = stop
        return worst

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self._worst(texts).astype(np.float64) + self.offset, -30, 30)))


def train(texts: Sequence[str], labels: Sequence[bool], seed: int = 0) -> ToxicityModel:
    """Fits the machine to labelled texts; with one class only, every text gets that class's share."""
    toxic = np.array(labels, dtype=bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << 3 * SYMBOL_BITS, dtype=np.float32), 0.0, 30.0 if toxic.any() else -30.0)
    rng = np.random.default_rng(seed)
    symbols = [_symbols(t) for t in texts]
    # A fifth of each class is kept back to turn values into probabilities.
    order = rng.permutation(len(texts))
    apart = np.zeros(len(texts), dtype=bool)
    for group in (order[toxic[order]], order[~toxic[order]]):
        apart[group[: len(group) // 5]] = True
    learn = [i for i in range(len(texts)) if not apart[i]]
    held, truth = [symbols[i] for i in learn], toxic[learn]

    anywhere = [_fragments(s, rng.integers(0, len(s) - REACH + 1, 4)) for s in held]
    common = np.concatenate([f for f, bad in zip(anywhere, truth) if not bad])
    places = _first_guess(held, truth)
    hardest = np.empty((0, common.shape[1]), dtype=common.dtype)
    for _ in range(ROUNDS):
        picked = np.concatenate([_fragments(s, np.array([p])) for s, p in zip(held, places)])
        hardest = np.concatenate([hardest, picked[~truth]])
        found, times = np.unique(picked[truth], axis=0, return_counts=True)
        chosen = found[np.argsort(-times, kind="stable")[: LANDMARKS // 2]]
        others = np.concatenate([hardest, common])
        drawn = rng.choice(len(others), min(LANDMARKS - len(chosen), len(others)), replace=False)
        space = Landmarks(np.concatenate([chosen, others[drawn]]))
        points = space.describe(np.concatenate([picked[truth], others]))
        signs = np.where(np.arange(len(points)) < truth.sum(), 1.0, -1.0)
        weights = space.fold(_separate(points, signs))
        places = [int(_along(s, weights).argmax()) for s in held]

    model = ToxicityModel(weights, 1.0, 0.0)
    judged = [i for i in range(len(texts)) if apart[i]]
    if len(set(toxic[judged])) < 2:
        judged = range(len(texts))
    values = model._worst([texts[i] for i in judged]).astype(np.float64)
    return ToxicityModel(weights, *_fit_logistic(values, toxic[list(judged)]))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = 1500, max_chars: int = 16384
) -> ToxicityModel:
    """Trains on about ``docs_per_class`` toxic and as many clean texts.

    Needs ``doc_id`` and ``text`` of the documents, and ``doc_id`` and ``toxic`` (1 or 0)
    of the labels.  The sample is drawn by a hash of ``doc_id``, so it is the same on
    every run; texts of more than ``max_chars`` characters are left out of it.  It is
    the only data that reaches the Spark driver.  Rows without a text or a label are
    left out.
    """
    known = labels.filter("doc_id is not null and toxic is not null")
    known = known.select("doc_id", (F.col("toxic") != 0).alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic"), docs_per_class / counts.get(True, 1)).otherwise(docs_per_class / counts.get(False, 1))
    # A few thousand ids: small enough for every task, so that no text is shuffled.
    drawn = F.broadcast(known.filter(draw < share))
    texts = docs.select("doc_id", "text").filter(F.char_length("text") <= max_chars)
    sample = texts.join(drawn, "doc_id").orderBy("doc_id", "text", "toxic").collect()
    return train([r["text"] for r in sample], [r["toxic"] for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text is toxic, from the whole text alone.

    Needs ``doc_id`` and ``text``; a null text counts as empty.  Returns ``doc_id``,
    ``score`` (0 to 1) and ``row``, the input row as a struct.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict(texts.tolist()))

    return docs.select("doc_id", score("text").alias("score"), whole_row(docs))
