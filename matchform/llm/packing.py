"""Packing tokenised documents into training sequences of one length.

Each partition keeps a fixed number of open windows.  A document's tokens go to
the open window that they fill best; if none has room, the fullest window is
closed and a new one opened.  What a document has beyond whole windows is cut
off first.  At the end of a partition the open windows are merged: their pieces
are laid end to end and cut anew, so that all sequences but the last are full,
and the last is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Words whose ids a Python worker keeps; past that, it starts afresh.
KNOWN_WORDS = 1_000_000
BATCH_BYTES = 1 << 21
# New words encoded as one text.
GROUP_WORDS = 1024
CLOSING = b".,;:!?"
# What the tokenizer's vocabulary appends to the last token of a word.
WORD_END = "</w>"

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _all_letters(word: bytes) -> bool:
    """Whether a word consists of letters; only those beyond ASCII have to be decoded for that."""
    return word.isalpha() or (not word.isascii() and word.decode().isalpha())


def _ends_in_letter(word: bytes) -> bool:
    return word[-1:].isalpha() or (word[-1:] > b"\x7f" and word.decode()[-1].isalpha())


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space and case.

    Such a tokenizer encodes each word by itself, so every distinct word is
    encoded once and its ids looked up from then on.  A word's closing punctuation
    is split off first: the tokenizer does so too, and fewer words are left.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        # White space at either end of a text leaves an empty word, which has no ids.
        self._known: dict[bytes, int] = {b"": 0}
        self._ids = np.empty(0, dtype="<u4")
        self._ends = np.zeros(2, dtype=np.int64)

    def _add(self, words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])

    def _places(self, words: list[bytes]) -> np.ndarray:
        """Where each word is kept; -1 if it is not known."""
        return np.fromiter(map(self._known.get, words, repeat(-1)), dtype=np.int64, count=len(words))

    def _look_up(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words kept at some places, end to end, and how many each has."""
        starts = self._ends[rows]
        counts = self._ends[rows + 1] - starts
        ends = np.cumsum(counts)
        return self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)], counts

    def _encode_group(self, words: list[bytes], lettered: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words, encoded as one text, which costs less than as many texts."""
        text = b" ".join(words).decode()
        if lettered:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.flatnonzero(self._ends_word[ids])
            # Letters alone make one token run for each word, whose last token is marked.
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=-1)
        found = self.tokenizer.encode(text, add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in text.split(" ")])
        places = np.fromiter((start for start, _ in found.offsets), dtype=np.int64, count=len(found))
        return np.array(found.ids, dtype="<u4"), np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(words))

    def _learn(self, new: list[bytes]) -> None:
        parts, whole, stems, closings = set(), [], [], []
        for w in new:
            if w[-1] in CLOSING:
                stem = w.rstrip(CLOSING)
                # Behind anything but a letter, punctuation can belong to a longer run.
                if _ends_in_letter(stem):
                    whole.append(w)
                    stems.append(stem)
                    closings.append(w[len(stem) :])
                    continue
            parts.add(w)
        parts.update(p for p in chain(stems, closings) if p not in self._known)
        groups: dict[bool, list[bytes]] = {True: [], False: []}
        for w in parts:
            groups[_all_letters(w)].append(w)
        found = [
            self._encode_group(group[i : i + GROUP_WORDS], lettered)
            for lettered, group in groups.items()
            for i in range(0, len(group), GROUP_WORDS)
        ]
        if found:
            self._add(groups[True] + groups[False], *map(np.concatenate, zip(*found)))
        places = np.stack([self._places(stems), self._places(closings)], axis=1)
        ids, counts = self._look_up(places.ravel())
        self._add(whole, ids, counts.reshape(-1, 2).sum(axis=1))

    def encode(self, texts: Sequence[str] | pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end_id`` after each, and where each text ends."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        # Only ASCII letters are lowered and only ASCII white space cut here; the tokenizer does the rest.
        split = pc.ascii_split_whitespace(texts)
        # Most words come often, so only the distinct ones become Python objects.
        coded = split.flatten().dictionary_encode()
        words = pc.ascii_lower(coded.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        rows = self._places(words)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            late = [words[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(late)))
            rows[missing] = self._places(late)
        flat, counts = self._look_up(rows[coded.indices.to_numpy()])
        text_words = np.cumsum(pc.list_value_length(split).to_numpy())
        text_ends = np.concatenate(([0], np.cumsum(counts)))[text_words]
        return np.insert(flat, text_ends, end_id), text_ends + np.arange(1, len(texts) + 1)


class Packer:
    """Open windows of one partition.  A piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, length: int, open_windows: int, first_id: int) -> None:
        self.length, self.open_windows, self.next_id = length, open_windows, first_id
        self.windows: list[list[tuple]] = []
        self.free: list[int] = []
        self.closed: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.closed.append((doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.length:
            self._close([(doc_id, start, total, ids[start : start + self.length])])
            start += self.length
        need = total - start
        if not need:
            return
        piece = (doc_id, start, total, ids[start:].copy())
        fits = [(free, i) for i, free in enumerate(self.free) if free >= need]
        if fits:
            free, i = min(fits)
            self.windows[i].append(piece)
            self.free[i] = free - need
            return
        if len(self.windows) == self.open_windows:
            i = self.free.index(min(self.free))
            self._close(self.windows.pop(i))
            self.free.pop(i)
        self.windows.append([piece])
        self.free.append(self.length - need)

    def finish(self) -> None:
        """Lays the open windows' pieces end to end and cuts them anew."""
        pieces = [p for window in self.windows for p in window]
        left = sum(len(p[3]) for p in pieces)
        self.windows, self.free = [], []
        cut, room = [], 0
        for doc_id, start, total, ids in pieces:
            while len(ids):
                if not room:
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                taken = ids[:room]
                cut.append((doc_id, start, total, taken))
                ids, start, room = ids[len(taken) :], start + len(taken), room - len(taken)
                if not room:
                    self._close(cut)
                    cut = []

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.closed) if self.closed else [[]] * len(schema)
        rows = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        self.closed = []
        return rows


_encoders: dict[str, WordEncoder] = {}


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, open_windows: int = 64
) -> DataFrame:
    """Token sequences of at most ``length`` ids, as one row per piece of a document.

    The tokenizer file is read here and sent to the tasks; it must be one that
    ignores white space and case.  A document is its token ids and ``end_id``; a
    null text is empty.  Returns ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence and ``ids`` (little-endian 32-bit).  Sequences shorter than
    ``length`` are to be padded, except where their size is a power of two.
    Rows with the same ``doc_id`` are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    schema = pa.schema(
        [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _encoders:
            _encoders.clear()
            _encoders[definition] = WordEncoder(definition)
        encoder = _encoders[definition]
        # Sequence numbers of different partitions lie apart.
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 33)
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].fill_null("")
            sizes = pc.binary_length(texts).to_pylist()
            start = 0
            while start < len(ids):
                stop, held = start, 0
                while stop < len(ids) and (stop == start or held < BATCH_BYTES):
                    held += sizes[stop]
                    stop += 1
                tokens, ends = encoder.encode(texts.slice(start, stop - start), end_id)
                at = 0
                for doc_id, end in zip(ids[start:stop], ends.tolist()):
                    packer.add(doc_id, tokens[at:end])
                    at = end
                yield packer.batch(schema)
                start = stop
        packer.finish()
        yield packer.batch(schema)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
