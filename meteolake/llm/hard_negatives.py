"""Hard negatives for contrastive training, mined exactly by cover trees.

For an anchor and one of its positives, a hard negative is a vector of another
label whose inner product with the anchor lies in a window below the
positive's.  Candidates get one more entry that makes all of them equally long,
so that inner products become distances.  Cover trees over shards of
candidates then bound the products of whole nodes by their covering radii.
Each tree is descended best node first; nodes outside an anchor's windows, or
below what it has found already, are skipped, and the others' own vectors are
compared exactly.

Anchors are searched in blocks of bounded size that go along with the scan of
the shards; the shards themselves are never sent anywhere.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake.llm.staging import bounded_sample, staged
from meteolake.llm.vectors import common_width, finite_vectors
from meteolake.session import new_work_dir

SHARD_VECTORS = 8192
PIVOTS, PIVOT_SAMPLE = 64, 4096     #: near vectors come to the same shards; a bounded sample gives the pivots
ANCHOR_BLOCK = 32768                #: anchors broadcast at once
ANCHORS_AT_ONCE = 1024
BASE = 1.3                          #: covering radii shrink so much from level to level
LEAF, FANOUT = 64, 32               #: smallest and most children of a node
BATCH = 512                         #: candidates compared at once

_SHARD = "ids binary, labels binary, entries binary, nodes binary, radii binary"
_FOUND = "anchor int, request int, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the points, nodes (centre, parent, first and end of own points), and radii.

    A node covers its own points and those of the nodes below it.  Children are
    centred on points farther apart than their radii.  Points that are not
    near enough to others to form a child stay with the node.
    """
    order, nodes, radii, placed = [], [], [], 0
    todo = [(np.arange(len(points)), -1)]
    while todo:
        members, parent = todo.pop()
        distance = np.linalg.norm(points[members] - points[members[0]], axis=1)
        radius, own, rest = distance.max(), [], members
        for _ in range(FANOUT if len(members) > LEAF and radius > 0 else 0):
            near = distance <= radius / BASE
            if near.sum() >= LEAF:
                todo.append((rest[near], len(nodes)))
            else:
                own.append(rest[near])
            rest = rest[~near]
            if not len(rest):
                break
            distance = np.linalg.norm(points[rest] - points[rest[0]], axis=1)
        own = np.sort(np.concatenate([*own, rest]))
        nodes.append((members[0], parent, placed, placed + len(own)))
        placed += len(own)
        order.append(own)
        radii.append(radius)
    order = np.concatenate(order)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    nodes = np.array(nodes, np.int64)
    nodes[:, 0] = place[nodes[:, 0]]
    return order, nodes, np.array(radii)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (vec_id, label, entries) in shards with their cover trees."""
    def shard(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("vec_id")  # equal products go to smaller ids
        x = np.frombuffer(b"".join(rows["entries"].to_pylist()), np.int32).reshape(len(rows), -1)
        square = (x.astype(float) ** 2).sum(axis=1)
        order, nodes, radii = cover_tree(np.column_stack([x, np.sqrt(square.max() - square)]))
        parts = [rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order], x[order], nodes, radii]
        return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in parts],
                                          names=[c.split()[0] for c in _SHARD.split(", ")])

    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= 2 * SHARD_VECTORS:
            yield shard(pa.Table.from_batches(held))
            held, count = [], 0
    if count:
        yield shard(pa.Table.from_batches(held))


class Requests(NamedTuple):
    """What is looked for: the ``k`` highest products between two bounds."""

    anchor: np.ndarray      #: number of the anchor of each request
    low: np.ndarray
    high: np.ndarray
    k: int
    same_label: bool


class _Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    entries: np.ndarray


class _Best:
    """The highest products so far of each request, ties by smaller id."""

    def __init__(self, requests: int, k: int):
        self.score = np.full((requests, k), -np.inf)
        self.id = np.full((requests, k), np.iinfo(np.int64).max)

    def add(self, request: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k = self.score.shape[1]
        order = np.lexsort((ids, -score, request))
        request = request[order]
        rank = np.arange(len(order)) - np.searchsorted(request, request)
        order, request, rank = order[rank < k], request[rank < k], rank[rank < k]
        rows, at = np.unique(request, return_inverse=True)
        new_score, new_id = np.full((len(rows), k), -np.inf), np.full((len(rows), k), np.iinfo(np.int64).max)
        new_score[at, rank], new_id[at, rank] = score[order], ids[order]
        both = np.hstack([self.score[rows], new_score]), np.hstack([self.id[rows], new_id])
        first = np.lexsort((both[1], -both[0]), axis=-1)[:, :k]
        self.score[rows], self.id[rows] = (np.take_along_axis(b, first, axis=1) for b in both)


class _Shard:
    def __init__(self, row: dict):
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32)
        self.entries = np.frombuffer(row["entries"], np.int32).reshape(len(self.ids), -1).astype(float)
        self.nodes, self.radii = np.frombuffer(row["nodes"], np.int64).reshape(-1, 4), np.frombuffer(row["radii"])
        self.longest = (self.entries ** 2).sum(axis=1).max()
        by_parent = np.argsort(self.nodes[:, 1], kind="stable")
        ends = np.searchsorted(self.nodes[by_parent, 1], np.arange(len(self.nodes) + 1))
        self.children = [by_parent[a:b] for a, b in zip(ends, ends[1:])]

    def search(self, anchors: _Anchors, wanted: Requests, requests: np.ndarray, best: _Best) -> None:
        """Add this shard's finds for the numbered requests to ``best``."""
        square = (anchors.entries ** 2).sum(axis=1) + self.longest

        def offer(nodes: np.ndarray, live: np.ndarray) -> None:
            if not len(nodes):
                return
            owner = wanted.anchor[live]
            total = square[owner][:, None]
            product = anchors.entries[owner] @ self.entries[self.nodes[nodes, 0]].T
            distance = np.sqrt(np.maximum(total - 2 * product, 0))
            # Products are whole numbers, so half a unit makes up for rounding.
            upper = (total - np.maximum(distance - self.radii[nodes], 0) ** 2) / 2 + 0.5
            lower = (total - (distance + self.radii[nodes]) ** 2) / 2 - 0.5
            inside = (upper >= wanted.low[live][:, None]) & (lower <= wanted.high[live][:, None])
            for i, node in enumerate(nodes.tolist()):
                some = inside[:, i]
                if some.any():
                    heapq.heappush(queue, (-upper[some, i].max(), node, live[some], upper[some, i]))

        queue: list[tuple[float, int, np.ndarray, np.ndarray]] = []
        offer(np.array([0]), requests)
        while queue:
            _, node, live, upper = heapq.heappop(queue)
            live = live[upper >= best.score[live, -1]]
            if len(live):
                for at in range(self.nodes[node, 2], self.nodes[node, 3], BATCH):
                    self._compare(slice(at, min(at + BATCH, self.nodes[node, 3])), anchors, wanted, live, best)
                offer(self.children[node], live)

    def _compare(self, part: slice, anchors: _Anchors, wanted: Requests, live: np.ndarray, best: _Best) -> None:
        owner = wanted.anchor[live]
        used, at = np.unique(owner, return_inverse=True)
        ids = self.ids[part]
        fits = (anchors.labels[used][:, None] == self.labels[part]) == wanted.same_label
        score = np.where(fits & (anchors.ids[used][:, None] != ids), anchors.entries[used] @ self.entries[part].T, -np.inf)[at]
        least, last = best.score[live, -1][:, None], best.id[live, -1][:, None]
        hit = (score >= np.maximum(least, wanted.low[live][:, None])) & (score <= wanted.high[live][:, None])
        hit &= (score > least) | (ids < last)
        hit &= score > -np.inf
        request, column = np.nonzero(hit)
        if len(request):
            best.add(live[request], score[request, column], ids[column])


def _search(index: DataFrame, anchors: _Anchors, wanted: Requests) -> DataFrame:
    """The best finds of every request over all shards, with their rank."""
    sent = index.sparkSession.sparkContext.broadcast((anchors, wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, wanted = sent.value
        best = _Best(len(wanted.anchor), wanted.k)
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                shard = _Shard(row)
                for at in range(0, len(anchors.ids), ANCHORS_AT_ONCE):
                    requests = np.arange(*np.searchsorted(wanted.anchor, [at, at + ANCHORS_AT_ONCE]))
                    shard.search(anchors, wanted, requests, best)
        request, place = np.nonzero(best.score > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(wanted.anchor[request].astype(np.int32)), pa.array(request.astype(np.int32)),
             pa.array(best.id[request, place]), pa.array(best.score[request, place].astype(np.int64))],
            names=["anchor", "request", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("request").orderBy(F.desc("score"), "id"))
    return index.mapInArrow(search, _FOUND).withColumn("rank", rank).where(F.col("rank") <= wanted.k)


def _whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Usable rows as vec_id, label, packed whole entries and the number of the nearest pivot."""
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()) \
        .select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding")
    width = common_width(rows)
    rows = rows.where(F.size("embedding") == width)

    def whole(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        kept, values = finite_vectors(vectors, width)
        return kept, np.floor(scale * values)

    sample = bounded_sample(rows, PIVOT_SAMPLE, F.lit(0), "vec_id").select("embedding").toArrow()["embedding"]
    points = whole(sample.combine_chunks())[1] if width else np.empty((0, 0))
    chosen = []
    distance = np.full(len(points), np.inf)
    while len(chosen) < PIVOTS and distance.max(initial=0) > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    pivots = points[chosen]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole(batch.column(2))
            nearest = ((pivots ** 2).sum(axis=1) - 2 * values @ pivots.T).argmin(axis=1) if len(pivots) else np.zeros(len(kept), int)
            entries = values.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(kept)) for i in (0, 1)), pa.array([v.tobytes() for v in entries], pa.binary()),
                 pa.array(nearest.astype(np.int32))], names=["vec_id", "label", "entries", "pivot"])

    return rows.mapInArrow(pack, "vec_id long, label int, entries binary, pivot int")


def hard_negatives(rows: DataFrame, anchors: Callable[[Column], Column], positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """The hardest allowed negatives of every anchor and positive.

    ``rows`` has ``vec_id, embedding, label``; ``anchors`` tells by ``vec_id``
    which rows are anchors.  Entries are taken as ``floor(scale * entry)``, so
    that scores, the inner products with the anchor, are exact.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each,
    the ``negatives`` best rows of other labels between ``low`` and ``high``
    percent of the positive's score are returned, ranked from 1.  Equal scores
    go to the smaller id.

    Rows with a null id, label or vector, with a null or non-finite entry, or
    with a vector of another length than most take no part.  Rows that repeat an
    anchor's id are never its own positives or negatives.  Anchors without
    positives, and positives without negatives, give no row.
    """
    spark = rows.sparkSession
    parts = max(1, math.ceil(rows.count() / SHARD_VECTORS))
    vectors = _whole_vectors(rows, scale)
    index = staged(vectors.repartitionByRange(parts, "pivot", "vec_id").drop("pivot").mapInArrow(_shards, _SHARD), "trees")
    chosen = staged(vectors.where(anchors(F.col("vec_id"))).drop("pivot"), "anchors")
    path = new_work_dir(spark, "negatives")
    blocks = math.ceil(chosen.count() / ANCHOR_BLOCK)
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).distinct().toArrow()
        block_anchors = _Anchors(part["vec_id"].to_numpy(), part["label"].to_numpy(),
                                 np.frombuffer(b"".join(part["entries"].to_pylist()), np.int32).reshape(len(part), -1).astype(float))
        every = np.arange(len(part))
        anywhere = np.full(len(part), np.inf)
        best = _search(index, block_anchors, Requests(every, -anywhere, anywhere, positives, True)) \
            .orderBy("anchor", "rank").toArrow()
        anchor, score = best["anchor"].to_numpy().astype(np.int64), best["score"].to_numpy()
        # 100 * product lies between low * score and high * score.
        windows = Requests(anchor, -(-low * score // 100).astype(float), (high * score // 100).astype(float), negatives, False)
        pairs = spark.createDataFrame(pa.table({
            "request": np.arange(len(anchor), dtype=np.int32), "anchor_id": block_anchors.ids[anchor],
            "positive_id": best["id"].to_numpy(), "positive_score": score}))
        _search(index, block_anchors, windows).join(pairs, "request").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path) if blocks else spark.createDataFrame([], RESULT)
