"""Vectorised cutting and hashing of words in batches of texts.

A batch of Arrow strings is walked as one byte array.  Words are found from
byte classes and hashed by differences of a running polynomial, so the cost is
a few array passes per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; one longer text is alone.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C55
_WORD = (1 << 64) - 1

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Chunk(NamedTuple):
    """Consecutive texts as bytes, each followed by one zero byte."""

    data: np.ndarray
    starts: np.ndarray  #: first byte of each text, and the end of the last

    def ends(self) -> np.ndarray:
        return self.starts[1:] - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow string array in order; null texts are empty."""
    texts = texts.cast(pa.large_binary())
    size = np.array(texts.is_valid()) * np.diff(np.frombuffer(
        texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]) if len(texts) else []
    total = np.concatenate([[0], np.cumsum(np.asarray(size, np.int64) + 1)])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
        data = b"\0".join(v or b"" for v in texts[at:to].to_pylist()) + b"\0"
        yield Chunk(np.frombuffer(data, np.uint8), total[at:to + 1] - total[at])
        at = to


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        for k in range(bits):
            out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
        return out
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal bytes anywhere."""
    power, inverse = _powers(max(CHUNK_BYTES.bit_length(), int(len(data)).bit_length()))
    run = np.empty(len(data) + 1, np.uint64)
    run[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=run[1:])
    return mix((run[end] - run[start]) * inverse[start])


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) of a chunk,
    and for each text the number of words before it, with the total at the end."""
    gap = SPACE[chunk.data]
    gap[chunk.ends()] = True
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edge[::2], edge[1::2]
    return start, end, np.searchsorted(start, chunk.starts)


_TERM = np.zeros(256, bool)
_TERM[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = True


def terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters and digits, A-Z lower-cased, and for each
    text the number of runs before it, with the total at the end."""
    data = LOWER[chunk.data]
    edge = np.flatnonzero(np.diff(_TERM[data], prepend=False, append=False))
    return hash_spans(data, edge[::2], edge[1::2]), np.searchsorted(edge[::2], chunk.starts)
