"""Exact top-k BM25 search with block-max pruning over sharded indexes.

Each shard is an inverted index of some thousand documents, numbered so that
similar documents share a block.  Rare terms are added up from their postings.
The highest impact of a frequent term in each block bounds what the term can add
there, and frequent terms are scored only in blocks whose bound could still bring
a document into a query's current top k.  Term weights come from the whole
corpus, so that shard results merge exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake.llm.spans import chunks, terms
from meteolake.llm.staging import staged

SHARD_DOCUMENTS = 8192      #: at most 65,536
SHARD_POSTINGS = 2_000_000  #: a shard ends with the document that reaches this
QUERIES_AT_ONCE = 4096      #: most queries for which a shard is opened once
QUERY_TERMS = 1 << 20       #: most terms of these, unless one query has more
QUERY_BLOCK = 256           #: most queries searched together
BLOCK_TERMS = 1 << 17       #: most terms of these, unless one query has more
POSTINGS_AT_ONCE = 1 << 16  #: most postings read together, unless one query has more
BLOCK_DOCUMENTS = 64
BLOCKS_AT_ONCE = 4          #: blocks scored together
FREQUENT = 1 / 20           #: share of a shard's documents from which a term's impacts form a full row
FEATURES = 128
HEAD_SHIFT = 46             #: terms are looked up by the bits that this leaves
COMMON = 1 / 64             #: share of a shard's documents from which a term counts once in a query of several rows
K1, B = 1.2, 0.75

_SHARD = "docs binary, lengths binary, terms binary, ends binary, places binary, counts binary"


def _counted(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of each text and how often they occur."""
    for chunk in chunks(texts):
        hashes, first = terms(chunk)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            yield np.unique(hashes[a:b], return_counts=True)


def _similar_order(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """An order of ``count`` rows with weighted terms in which neighbours are alike.

    Terms are hashed to few features.  The rows are halved along the direction in
    which they differ most, and so are the halves, down to single blocks.
    """
    feature = (terms.view(np.uint64) >> np.uint64(20)).astype(np.int64) % FEATURES
    vectors = np.bincount(rows * FEATURES + feature, weights, count * FEATURES).reshape(count, FEATURES)
    # Long and short texts with the same words are alike.
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def halved(part: np.ndarray) -> np.ndarray:
        if len(part) <= BLOCK_DOCUMENTS:
            return part
        centred = vectors[part] - vectors[part].mean(axis=0)
        direction = centred[np.argmax(np.square(centred).sum(axis=1))]
        for _ in range(5):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        part = part[np.argsort(centred @ direction, kind="stable")]
        middle = -(-len(part) // (2 * BLOCK_DOCUMENTS)) * BLOCK_DOCUMENTS
        return np.concatenate([halved(part[:middle]), halved(part[middle:])])

    return halved(np.arange(count))


def _packed_shard(ids: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The index of documents given by their distinct terms and how often they occur."""
    sizes = np.array([len(t) for t, _ in found])
    order = _similar_order(np.repeat(np.arange(len(ids)), sizes), np.concatenate([t for t, _ in found]),
                           np.sqrt(np.concatenate([c for _, c in found])), len(ids))
    found = [found[i] for i in order.tolist()]
    lengths = np.array([c.sum() for _, c in found], np.int64)
    term = np.concatenate([t for t, _ in found]).view(np.int64)
    postings = np.argsort(term, kind="stable")  # leaves the documents of a term in their order
    term = term[postings]
    ends = np.flatnonzero(np.diff(term, append=~term[-1:])) + 1
    arrays = [np.array(ids, np.int64)[order], lengths, term[ends - 1], ends,
              np.repeat(np.arange(len(ids), dtype=np.uint16), sizes[order])[postings],
              np.concatenate([c for _, c in found]).astype(np.uint32)[postings]]
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays],
                                      names=[c.split()[0] for c in _SHARD.split(", ")])


def build_index(docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Inverted indexes of up to ``shard_documents`` rows each, as packed arrays."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, postings = [], [], 0
        for batch in batches:
            for doc, counted in zip(batch.column(0).to_pylist(), _counted(batch.column(1))):
                ids.append(doc)
                found.append(counted)
                postings += len(counted[0])
                if len(ids) == shard_documents or postings >= SHARD_POSTINGS:
                    yield _packed_shard(ids, found)
                    ids, found, postings = [], [], 0
        if ids:
            yield _packed_shard(ids, found)

    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    # Small input partitions are read together, so that they do not become small shards.
    return docs.coalesce(max(1, math.ceil(docs.count() / shard_documents))).mapInArrow(build, _SHARD)


def _document_frequencies(index: DataFrame) -> DataFrame:
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(names, np.int64)), pa.array(np.diff(np.frombuffer(ends, np.int64), prepend=0))],
                    names=["term", "n"])

    return index.select("terms", "ends").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _query_blocks(queries: DataFrame, frequencies: DataFrame, documents: int) -> DataFrame:
    """Queries with weighted terms, up to ``QUERIES_AT_ONCE`` in a row, similar ones side by side."""
    @F.arrow_udf("array<struct<term: long, times: long>>")
    def counted(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("term", pa.int64()), ("times", pa.int64())])
        found = list(_counted(texts))
        names, times = (np.concatenate([np.empty(0, np.int64), *(f[i].view(np.int64) for f in found)]) for i in (0, 1))
        ends = np.cumsum([0, *(len(t) for t, _ in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(names), pa.array(times)], fields=list(kind)))

    weight = F.col("times") * F.log(1 + (documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    rows = queries.select(F.col("doc_id").cast("long").alias("query_id"), F.explode(counted("text")).alias("t")) \
        .select("query_id", "t.*").join(frequencies, "term").groupBy("query_id") \
        .agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("weight"), "times"))).alias("terms"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in parts(np.asarray(pc.list_value_length(batch.column(1)), np.int64), QUERIES_AT_ONCE, QUERY_TERMS):
                part = batch.slice(some.start, len(some))
                sizes, flat = np.asarray(pc.list_value_length(part.column(1)), np.int64), part.column(1).flatten()
                names, weights = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                order = _similar_order(np.repeat(np.arange(len(sizes)), sizes), names, np.sqrt(flat.field(2).to_numpy()), len(sizes))
                moved = spread((np.cumsum(sizes) - sizes)[order], sizes[order])
                arrays = [part.column(0).to_numpy()[order], sizes[order], names[moved], weights[moved]]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays],
                                                 names=["queries", "sizes", "query_terms", "weights"])

    return rows.repartition(max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))) \
        .mapInArrow(pack, "queries binary, sizes binary, query_terms binary, weights binary")


def parts(sizes: np.ndarray, most: int, total: int) -> Iterator[range]:
    """Divide items in a row into ranges of at most ``most``, whose sizes add up
    to ``total`` at most; an item that is larger stays alone."""
    before, at = np.append(0, np.cumsum(sizes)), 0
    while at < len(sizes):
        fitting = int(np.searchsorted(before, before[at] + total, "right")) - 1
        end = max(at + 1, min(at + most, fitting))
        yield range(at, end)
        at = end


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``starts`` and have ``sizes``."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class _Shard:
    """An opened shard.  A run is the part of a term's postings that lies in one block."""

    def __init__(self, row: dict[str, pa.Buffer], average: float):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.docs, lengths = read("docs", np.int64), read("lengths", np.int64)
        # The highest number ends every lookup; it has no postings.
        self.terms = np.append(read("terms", np.int64), np.iinfo(np.int64).max)
        # Terms are hashes, so their leading bits almost tell their places.
        self.heads = np.searchsorted(self.terms, np.arange(-1 << 63 - HEAD_SHIFT, 1 << 63 - HEAD_SHIFT) << HEAD_SHIFT)
        ends, places = np.append(read("ends", np.int64), len(row["places"]) // 2), read("places", np.uint16)
        sizes = np.diff(ends, prepend=0)
        times = read("counts", np.uint32).astype(np.float64)
        weakened = (K1 * (1 - B + B * lengths / average))[places]
        weakened += times
        times *= K1 + 1
        times /= weakened
        impacts = times.astype(np.float32)
        del times, weakened

        self.blocks = -(-len(self.docs) // BLOCK_DOCUMENTS)
        self.common, often = (sizes > share * len(self.docs) for share in (COMMON, FREQUENT))
        frequent = np.flatnonzero(often)
        self.row = np.full(len(self.terms), -1)
        self.row[frequent] = np.arange(len(frequent))
        at = np.repeat(often, sizes)
        self.dense = np.zeros((len(frequent), self.blocks * BLOCK_DOCUMENTS), np.float32)
        self.dense[np.repeat(np.arange(len(frequent), dtype=np.int32), sizes[frequent]), places[at]] = impacts[at]
        self.best = self.dense.reshape(len(frequent), self.blocks, BLOCK_DOCUMENTS).max(axis=2)

        # The rows hold the frequent terms; only the other terms keep their postings.
        self.places, self.impacts, self.sizes = places[~at], impacts[~at], np.where(often, 0, sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Numbers of the given terms, -1 for terms the shard does not have."""
        at = self.heads[(wanted >> HEAD_SHIFT) + (1 << 63 - HEAD_SHIFT)]
        behind = np.flatnonzero(self.terms[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.terms[at[behind]] < wanted[behind]]
        return np.where(self.terms[at] == wanted, at, -1)

    def rare_scores(self, ends: np.ndarray, number: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What terms that are not frequent add to the score of each query and document.

        The terms of query ``i`` lie between ``ends[i]`` and ``ends[i + 1]``.
        """
        width = self.dense.shape[1]
        found = np.empty((len(ends) - 1, width))
        before = np.append(0, np.cumsum(self.sizes[number]))[ends]
        for some in parts(np.diff(before), len(found), POSTINGS_AT_ONCE):
            mine = slice(ends[some.start], ends[some.stop])
            sizes = self.sizes[number[mine]]
            at = spread(self.starts[number[mine]], sizes)
            added = np.repeat(weights[mine], sizes)
            added *= self.impacts.take(at)
            place = np.repeat(np.arange(len(some)) * width, np.diff(before[some.start:some.stop + 1]))
            place += self.places.take(at)
            found[some.start:some.stop] = np.bincount(place, added, len(some) * width).reshape(-1, width)
        return found


class _Best:
    """The ``k`` best documents so far of each query, best first; free places score 0."""

    def __init__(self, queries: int, k: int):
        self.score, self.doc = np.zeros((queries, k)), np.full((queries, k), np.iinfo(np.int64).max)

    def merge(self, row: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        """Offer documents with their scores, each to the query in its ``row``."""
        rows, k = np.unique(row), self.score.shape[1]
        row = np.concatenate([np.repeat(rows, k), row])
        doc, score = np.concatenate([self.doc[rows].ravel(), doc]), np.concatenate([self.score[rows].ravel(), score])
        order = np.lexsort((doc, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        order, place = order[place < k], place[place < k]
        self.score[row[order], place], self.doc[row[order], place] = score[order], doc[order]


def _search(shard: _Shard, sizes: np.ndarray, names: np.ndarray, weights: np.ndarray, best: _Best, first: int) -> int:
    """Merge a shard's documents into the results of a block of queries, which begin at row ``first``.

    Returns how many pairs of a query and a block of documents were scored.
    """
    query, number = np.repeat(np.arange(len(sizes)), sizes), shard.find(names)
    again = np.append((number[1:] == number[:-1]) & (query[1:] == query[:-1]), np.zeros(len(number[:1]), bool))
    kept = (number >= 0) & ~(again & shard.common[number])
    query, weights, number = query[kept], weights[kept], number[kept]
    row = shard.row[number]
    frequent = row >= 0
    used, column = np.unique(row[frequent], return_inverse=True)
    heavy = np.zeros((len(sizes), len(used)))
    heavy[query[frequent], column] = weights[frequent]
    rare = shard.rare_scores(np.searchsorted(query[~frequent], np.arange(len(sizes) + 1)), number[~frequent], weights[~frequent])
    rare = rare.reshape(len(sizes), shard.blocks, BLOCK_DOCUMENTS)
    bound = heavy @ shard.best[used] + rare.max(axis=2)
    rare = rare.reshape(len(sizes), -1)

    # Single-precision sums find the documents that can be among the best.  No number is
    # negative, so the error of a sum is at most this share of it.
    light, dense, error = heavy.astype(np.float32), shard.dense[used], 4 * (len(used) + 8) * float(np.finfo(np.float32).eps)
    near, highest = np.zeros(rare.shape, np.float32), np.zeros((len(sizes), best.score.shape[1]), np.float32)
    least, scored = np.maximum(best.score[first:first + len(sizes), -1] - 1e-6, 5e-7), 0
    # The most promising blocks come first: they raise the thresholds for the others.
    spans = np.arange(0, shard.blocks, BLOCKS_AT_ONCE)
    for start in spans[np.argsort(-np.maximum.reduceat(bound.sum(axis=0), spans), kind="stable")].tolist():
        blocks = slice(start, min(start + BLOCKS_AT_ONCE, shard.blocks))
        rows = np.flatnonzero((bound[:, blocks] >= least[:, None]).any(axis=1))
        if not len(rows):
            continue
        scored += len(rows) * (blocks.stop - blocks.start)
        docs = slice(blocks.start * BLOCK_DOCUMENTS, blocks.stop * BLOCK_DOCUMENTS)
        score = light[rows] @ dense[:, docs]
        score += rare[rows, docs]
        near[rows, docs] = score
        # The highest scores of separate groups of documents: the k-th of them is a threshold.
        groups = np.hstack([highest[rows], score.reshape(len(rows), -1, BLOCK_DOCUMENTS).max(axis=1)])
        highest[rows] = np.partition(groups, -highest.shape[1], axis=1)[:, -highest.shape[1]:]
        least[rows] = np.maximum(least[rows], highest[rows].min(axis=1) * (1 - error) - 1e-6)

    found = []
    for start in range(0, near.shape[1], BLOCK_DOCUMENTS):
        close = near[:, start:start + BLOCK_DOCUMENTS] >= (least * (1 - error))[:, None]
        rows, docs = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        row, doc = np.nonzero(close[np.ix_(rows, docs)])
        docs += start
        score = heavy[rows] @ dense[:, docs].astype(np.float64)
        # Rounding makes equal texts equal, in whatever order their terms were added.
        found.append((rows[row], shard.docs[docs[doc]], np.round(score[row, doc] + rare[rows[row], docs[doc]], 6)))
    row, doc, score = (np.concatenate(x) for x in zip(*found))
    best.merge(first + row, doc, score)
    return scored


def top_documents(queries: DataFrame, docs: DataFrame, k: int = 10, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """The ``k`` best documents of every query: query_id, doc_id, score, rank.

    Both tables have ``doc_id`` and ``text``; whole texts are queries.  A query
    that is also a document finds itself.  Equal scores are ranked by id.
    Documents sharing no term with a query are never returned; null ids are left
    out, and rows repeating a query's id form one query, in which a term that
    many documents have counts once.  A term's impact on a document is kept in
    single precision.
    """
    index = staged(build_index(docs, shard_documents), "index", rows_per_file=1)
    documents = int(index.select(F.sum(F.length("docs")) / 8).first()[0] or 0)

    def total_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [int(np.frombuffer(v, np.int64).sum()) for v in batch.column(0).to_pylist()], pa.int64())], names=["n"])

    words = index.select("lengths").mapInArrow(total_length, "n long").agg(F.sum("n")).first()[0] or 0
    average = max(1, words) / max(1, documents)
    asked = staged(_query_blocks(queries.where(F.col("doc_id").isNotNull()), _document_frequencies(index), documents),
                   "queries", rows_per_file=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, _Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_buffer() for name in batch.schema.names}
                shard, sizes = _Shard(row, average), np.frombuffer(row["sizes"], np.int64)
                names, weights = np.frombuffer(row["query_terms"], np.int64), np.frombuffer(row["weights"])
                ends = np.append(0, np.cumsum(sizes))
                # Thresholds carry over to the next shard that this task searches.
                best = found.setdefault(row["queries"].to_pybytes(), _Best(len(sizes), k))
                for some in parts(sizes, QUERY_BLOCK, BLOCK_TERMS):
                    terms_of = slice(ends[some.start], ends[some.stop])
                    _search(shard, sizes[some.start:some.stop], names[terms_of], weights[terms_of], best, some.start)
                del shard  # before the next one is opened
        for ids, best in found.items():
            query, place = np.nonzero(best.score)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(ids, np.int64)[query]), pa.array(best.doc[query, place]),
                 pa.array(best.score[query, place])], names=["query_id", "doc_id", "score"])

    # Every query has to meet every shard; both sides are few packed rows.
    met = index.crossJoin(asked)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return met.mapInArrow(search, "query_id long, doc_id long, score double").withColumn("rank", rank).where(F.col("rank") <= k)
