"""Finding test passages in training text by greedy string tiling.

Texts that share a run of words with a test item are its candidates.  There the
longest common run of unmarked words is marked again and again, found by
Karp-Rabin hashes of a length that is searched by halving.  The marked share of
the item tells how much of it the text holds, in whatever order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.spans import chunks, mix, terms

TILE_WORDS = 3      #: shortest run that is marked; sharing one makes a candidate
COVERAGE = 0.7      #: least marked share of an item that counts as a leak
#: Test items go along with the scan in blocks of about so many bytes.
BLOCK_BYTES = 16 << 20

LEAKS = "array<struct<item_id: long, coverage: double, tiles: array<struct<word: long, item_word: long, words: long>>>>"


class Item(NamedTuple):
    item_id: int
    words: np.ndarray  #: hashes


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        out = mix(out + words[k:k + len(out)])
    return out


def _rolling(words: np.ndarray, length: int, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the runs of ``length`` unmarked words."""
    base = pow(0x9E3779B97F4A7C55, -1, 1 << 64)
    power = np.cumprod(np.append(np.uint64(1), np.full(len(words), 0x9E3779B97F4A7C55, np.uint64)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(words), base, np.uint64)))
    total = np.append(np.uint64(0), np.cumsum(words * power[:-1]))
    blocked = np.append(0, np.cumsum(marked))
    start = np.flatnonzero(blocked[length:] == blocked[:len(words) - length + 1])
    return start, (total[start + length] - total[start]) * inverse[start]


def tiles(text: np.ndarray, item: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling: (start in text, start in item, words), longest first."""
    taken, used, found = np.zeros(len(text), bool), np.zeros(len(item), bool), []

    def matches(length: int) -> list[tuple[int, int]]:
        at, hashes = _rolling(item, length, used)
        where = dict(zip(hashes.tolist()[::-1], at.tolist()[::-1]))
        spots, hashes = _rolling(text, length, taken)
        hit = np.isin(hashes, list(where)) if where else np.zeros(len(hashes), bool)
        return [(s, where[h]) for s, h in zip(spots[hit].tolist(), hashes[hit].tolist())]

    longest = min(len(text), len(item))
    while longest >= least:
        # Marking words makes no run longer, so the length only falls.
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if matches(middle) else (low, middle - 1)
        longest = low
        for a, b in matches(longest) if longest >= least else []:
            if not taken[a:a + longest].any() and not used[b:b + longest].any():
                taken[a:a + longest] = used[b:b + longest] = True
                found.append((a, b, longest))
    return found


def _hashed(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for chunk in chunks(pc.utf8_lower(pa.array(texts, pa.string()))):
        hashes, first = terms(chunk)
        out += [hashes[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]
    return out


def item_blocks(benchmark: DataFrame) -> list[list[Item]]:
    """Test items as word hashes, in blocks of bounded size.

    Items without text or of fewer than ``TILE_WORDS`` words cannot leak.
    """
    items = benchmark.where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    blocks = []
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block) \
            .select(F.col("item_id").cast("long"), "text").distinct().collect()
        hashed = [Item(r["item_id"], w) for r, w in zip(rows, _hashed([r["text"] for r in rows]))]
        blocks.append([i for i in hashed if len(i.words) >= TILE_WORDS])
    return [b for b in blocks if b]


def _leaks_of_block(text: Column, items: list[Item], coverage: float) -> Column:
    sizes = np.array([len(i.words) for i in items])
    runs = [_windows(i.words, TILE_WORDS) for i in items]
    seeds = np.concatenate(runs)
    # Words of all items are numbered through; a seed tells its first one.
    first = np.concatenate([start + np.arange(len(r)) for start, r in zip(np.cumsum(sizes) - sizes, runs)])
    owner = np.repeat(np.arange(len(items)), sizes)
    order = np.argsort(seeds, kind="stable")
    seeds, first = seeds[order], first[order]

    def candidates(found: np.ndarray) -> list[int]:
        """Items of which the shared seeds cover enough words for a leak."""
        low, high = np.searchsorted(seeds, found), np.searchsorted(seeds, found, "right")
        at = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        covered = np.unique(first[at][:, None] + np.arange(TILE_WORDS))
        numbers, words = np.unique(owner[covered], return_counts=True)
        return numbers[words >= coverage * sizes[numbers]].tolist()

    def leaks(words: np.ndarray, hits: np.ndarray, windows: np.ndarray) -> list[dict]:
        found = []
        for number in candidates(np.unique(windows[hits])):
            item = items[number]
            # Tiles consist of seeds, so the words of the shared ones are all that matters.
            shared = hits[np.isin(windows[hits], runs[number])]
            places = np.unique(shared[:, None] + np.arange(TILE_WORDS))
            # Stretches are kept apart by a word that no item has.
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            joined, where = np.insert(words[places], gaps, np.uint64(0)), np.insert(places, gaps, -1)
            marked = tiles(joined, item.words)
            share = sum(t[2] for t in marked) / len(item.words)
            if share >= coverage:
                found.append({"item_id": item.item_id, "coverage": share, "tiles": [
                    {"word": int(where[a]), "item_word": b, "words": n} for a, b, n in marked]})
        return found

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in chunks(pc.utf8_lower(texts)):
            hashes, first = terms(chunk)
            windows = _windows(hashes, TILE_WORDS)
            at = np.minimum(np.searchsorted(seeds, windows), len(seeds) - 1)
            hits = np.flatnonzero(seeds[at] == windows)
            for a, b in zip(first.tolist(), first[1:].tolist()):
                own = hits[np.searchsorted(hits, a):np.searchsorted(hits, max(a, b - TILE_WORDS + 1))] - a
                out.append(leaks(hashes[a:b], own, windows[a:b]) if len(own) else [])
        return pa.array(out, _LEAKS_TYPE)

    return search.asNondeterministic()(text)  # evaluated once, however often it is used


_LEAKS_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(
    pa.struct([("word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())])))]))


def leaked_items(text: Column, blocks: list[list[Item]], coverage: float = COVERAGE) -> Column:
    """Array of the test items a text holds, with their coverage and tiles.

    A tile tells the first word in the text, the first word in the item, and how
    many words they share.  Null and empty texts hold none.
    """
    if not blocks:
        return F.array().cast(LEAKS)
    return F.concat(*[_leaks_of_block(text, items, coverage) for items in blocks])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item found in it; repeated rows repeat."""
    return docs.select("doc_id", F.explode(leaked_items(F.col("text"), item_blocks(benchmark))).alias("leak")) \
        .select("doc_id", "leak.*")
