"""Tokenizer ids of whole texts, each distinct piece of text encoded once.

A byte-pair tokenizer never merges across the places where its split pattern
cuts a text.  So a text may be cut at such places, the pieces encoded on their
own and their ids joined.  Natural text repeats its words: a table of encoded
pieces answers most of them without the tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meteolake.llm.spans import LOWER, SPACE, Chunk, chunks, hash_spans, words

#: Most pieces one worker remembers, and most characters encoded at once.
KNOWN_PIECES = 600_000
BATCH_CHARACTERS = 1 << 19

#: A word of its own that parts pieces encoded together, and how many they are.
_PARTING = "\x01"
PIECES_TOGETHER = 200

#: White space beyond ASCII, separators on which libraries disagree, and the parting word.
_ODD_SPACE = re.compile(r"[\x01\x1c-\x1f\x85\xa0  -     　]").search
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = True  # no apostrophe: it starts suffixes

Cutter = Callable[[Chunk], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _inner_cuts(data: np.ndarray) -> np.ndarray:
    """Whether an ASCII letter and a punctuation mark meet before each byte."""
    letter, mark = _LETTER[data], _MARK[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
    return cut


def word_pieces(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces for tokenizers that drop white space and lower-case the text."""
    data = LOWER[chunk.data]
    start, end, _ = words(chunk)
    begins = _inner_cuts(data)
    stops = begins.copy()
    begins[start] = stops[end] = True
    start = np.flatnonzero(begins)
    return data, start, np.flatnonzero(stops), np.searchsorted(start, chunk.starts)


def byte_level_pieces(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces for byte-level tokenizers, whose tokens may begin with one space.

    Of white space before a word, the last character stands alone, or begins
    the word's piece if it is a space; white space ending a text stays whole.
    """
    data, ends = chunk.data, chunk.ends()
    gap = SPACE[data]
    gap[ends] = False
    stop = np.zeros(len(data), bool)
    stop[ends] = True
    before = np.concatenate([[False], gap[:-1]])
    after_word = np.concatenate([~gap[1:] & ~stop[1:], [False]])
    cut = gap & (~before | after_word) | ~gap & before & np.concatenate([[True], data[:-1] != 0x20])
    cut |= _inner_cuts(data)
    cut[chunk.starts[:-1]] = True
    cut[ends] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))
    kept = ~stop[start]
    start, end = start[kept], end[kept]
    return data, start, end, np.searchsorted(start, chunk.starts)


class PieceEncoder:
    """Encodes batches of texts with a tokenizer file, without added tokens.

    ``cut`` cuts texts only where the tokenizer cuts them too.  Texts that
    hold one of its special strings or unusual white space are encoded whole.

    The library spends more time on a short text as such than on its letters.
    If the tokenizer drops white space, new pieces are therefore written into
    common texts, parted by a word whose one id is found again in the result.
    """

    def __init__(self, path: str, cut: Cutter):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = cut
        parting = self.tokenizer.encode(f" {_PARTING} ", add_special_tokens=False).ids
        self.parting = parting[0] if len(parting) == 1 else None
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)).search if special else lambda text: None
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  #: sorted hashes of the known pieces
        self.slots = np.empty(0, np.int64)    #: their places in ``sizes`` and ``firsts``
        self.sizes = np.empty(0, np.int64)
        self.firsts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)     #: the ids of all known pieces in a row

    def _encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids by the library itself, in batches of about equal size."""
        return [np.asarray(e.ids, np.uint32) for batch in balanced(texts, BATCH_CHARACTERS)
                for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array with the ids of all pieces; where each piece's begin there, and how many they are."""
        if self.parting is None:
            ids = self._encode(p.decode() for p in pieces)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.concatenate(ids), np.cumsum(sizes) - sizes, sizes
        parting = f" {_PARTING} ".encode()
        ids = np.concatenate(self._encode(
            (parting.join(pieces[at:at + PIECES_TOGETHER]) + parting).decode()
            for at in range(0, len(pieces), PIECES_TOGETHER)))
        ends = np.flatnonzero(ids == self.parting)
        firsts = np.append(0, ends[:-1] + 1)
        return ids, firsts, ends - firsts

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def _places(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The slot of each piece, after encoding those met for the first time."""
        hashes = hash_spans(data, start, end)
        order = np.argsort(hashes)
        hashes = hashes[order]
        begins = np.diff(hashes, prepend=~hashes[:1]) != 0
        hashes, first = hashes[begins], order[begins]
        at, found = self._find(hashes)
        if not found.all():
            if len(self.hashes) > KNOWN_PIECES:
                self._forget()
                found[:] = False
            new = first[~found]
            raw = data.tobytes()
            ids, firsts, sizes = self._encode_pieces([raw[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())])
            self.firsts = np.append(self.firsts, len(self.ids) + firsts)
            slots = np.arange(len(self.sizes), len(self.sizes) + len(sizes))
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.concatenate([self.ids, ids])
            where = np.searchsorted(self.hashes, hashes[~found])
            self.hashes = np.insert(self.hashes, where, hashes[~found])
            self.slots = np.insert(self.slots, where, slots)
            at, _ = self._find(hashes)
        places = np.empty(len(order), np.int64)
        places[order] = self.slots[at][np.cumsum(begins) - 1]
        return places

    def _chunks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]]:
        """Per chunk: slots of all pieces, pieces before each text, ids of texts encoded whole."""
        done = 0
        for chunk in chunks(texts):
            here = texts[done:done + len(chunk.starts) - 1].to_pylist()
            done += len(here)
            whole = {i: self._encode([t])[0] for i, t in enumerate(here)
                     if t and (self.special(t) or _ODD_SPACE(t))}
            if whole:
                chunk = next(chunks(pa.array([None if i in whole else t for i, t in enumerate(here)], pa.string())))
            data, start, end, first = self.cut(chunk)
            yield self._places(data, start, end), first, whole

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; a null text has none."""
        out = [np.empty(0, np.int64)]
        for slots, first, whole in self._chunks(texts):
            total = np.concatenate([[0], np.cumsum(self.sizes[slots])])
            counts = np.diff(total[first])
            for i, ids in whole.items():
                counts[i] = len(ids)
            out.append(counts)
        return np.concatenate(out)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn as unsigned 32-bit integers."""
        for slots, first, whole in self._chunks(texts):
            sizes = self.sizes[slots]
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.firsts[slots] - total[:-1], sizes) + np.arange(total[-1])]
            bounds = total[first].tolist()
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                yield whole[i] if i in whole else ids[a:b]


def balanced(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Consecutive texts in batches of about ``limit`` characters."""
    batch, held = [], 0
    for text in texts:
        batch.append(text)
        held += len(text) + 8
        if held >= limit:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


@lru_cache(maxsize=2)
def piece_encoder(path: str, cut: Cutter) -> PieceEncoder:
    """The encoder of this worker process, kept between batches and tasks."""
    return PieceEncoder(path, cut)
