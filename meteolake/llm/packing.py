"""Packing token sequences of varied length into training sequences.

Documents are cut into pieces of at most one sequence.  The histogram of piece
lengths, at most one bin per length, is packed instead of the pieces: lengths
are placed longest first, always into the emptiest packs that have room.  Packs
holding the same lengths are kept as one pattern with a count, so the work does
not grow with the number of pieces.  Pieces then find their place by their rank
among the pieces of equal length.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.staging import staged
from meteolake.llm.token_store import document_ids

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as (number of packs, lengths in each pack)."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by free room
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        placed = []
        for room in sorted((r for r in packs if r >= length), reverse=True):
            while left and packs[room]:
                count, lengths = packs[room].pop()
                # Equal pieces fill a pack together once fewer packs than pieces are left.
                each = min(room // length, max(1, left // count))
                used = min(count, left // each)
                placed.append((room - each * length, (used, lengths + (length,) * each)))
                left -= used * each
                if used < count:
                    packs[room].append((count - used, lengths))
            if not packs[room]:
                del packs[room]
            if not left:
                break
        each = capacity // length
        for count, size in ((left // each, each), (1, left % each)):
            if count and size:
                placed.append((capacity - size * length, (count, (length,) * size)))
        for room, pattern in placed:
            packs[room].append(pattern)
    return [pattern for room in sorted(packs) for pattern in packs[room]]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """Per length: rows (first rank, first pack, offset), ascending by rank.

    The pieces ranked from ``first rank`` on go to consecutive packs from
    ``first pack`` on, each at ``offset``.
    """
    slots, ranks, pack = defaultdict(list), defaultdict(int), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots[length].append((ranks[length], pack, offset))
            ranks[length] += count
            offset += length
        pack += count
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def ranked(pieces: DataFrame, key: str, *order: str) -> DataFrame:
    """Add ``rank``, from 0 without gaps among the rows of equal ``key``.

    A frequent key is ranked in slices, whose number grows with the square
    root of the table, so that no task has to sort all of its rows.
    """
    slices = math.ceil(math.sqrt(pieces.count()) / 8) or 1
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = sliced.groupBy(key, "slice").count().select(
        key, "slice", (F.sum("count").over(Window.partitionBy(key).orderBy("slice")) - F.col("count")).alias("before"))
    return sliced.withColumn("rank", F.row_number().over(Window.partitionBy(key, "slice").orderBy(*order)) - 1) \
        .join(before, [key, "slice"]).withColumn("rank", F.col("rank") + F.col("before")).drop("slice", "before")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's ids cut into pieces of at most ``capacity`` ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, at, min(capacity, len(ids) - at), zlib.crc32(ids[at:at + capacity].tobytes()), len(ids))
                    for doc, ids in zip(batch.column(0).to_pylist(),
                                        document_ids(batch.column(1), tokenizer_path, end_id))
                    for at in range(0, len(ids), capacity)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Where each piece of each document goes: its sequence and offset there.

    Null and empty texts consist of ``end_id`` alone.  Repeated rows are packed
    as often as they occur; null ids stay null.
    """
    pieces = staged(token_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(pack_histogram(histogram, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                table = slots[int(lengths[rows[0]])]
                at = np.searchsorted(table[:, 0], ranks[rows], "right") - 1
                sequence[rows] = table[at, 1] + ranks[rows] - table[at, 0]
                offset[rows] = table[at, 2]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return ranked(pieces, "length", "doc_id", "start", "ids_crc32") \
        .withColumn("place", place("length", "rank")) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")
