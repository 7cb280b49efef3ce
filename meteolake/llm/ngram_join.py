"""Groups of near duplicates: an exact Jaccard join of word n-gram sets.

Two sets of Jaccard similarity 0.8 share a shingle among the rarest fifth of
each, the *prefix*.  Documents of equal size and prefix form one group, so that
copies are looked up once; groups that share a prefix shingle are expanded to
their distinct sets, which are compared in full.

A shingle common to thousands of near copies would ask for all their pairs.
Instead, in rounds, one set of such a bucket is compared with those not yet in
its component; then it has met all of them and leaves.  Copies soon are one
component, whose inner pairs need no comparison any more.  The pairs of
different components that are left in the end are all compared, so that no link
between two components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake.llm.components import connected_components
from meteolake.llm.spans import LOWER, chunks, hash_spans, mix, words
from meteolake.llm.staging import staged

WORDS = 5           #: words in a shingle
PERCENT = 80        #: least similarity of linked documents
COMMON_SHINGLES = 1 << 16
#: Buckets up to this size have their pairs compared at once; larger ones get so
#: many rounds with a pivot before their remaining pairs are compared too.
SMALL_BUCKET = 16
PIVOT_ROUNDS = 4
#: Up to so many documents to compare, their ids go along with the scan of the texts.
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``WORDS`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    for chunk in chunks(texts):
        data = LOWER[chunk.data]
        start, end, first = words(chunk)
        hashes = hash_spans(data, start, end)
        rolled = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            rolled = mix(rolled + hashes[k:k + len(rolled)])
        bounds = first.tolist()
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= WORDS:
                yield np.unique(rolled[a:b - WORDS + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for k in range(a, b):
                    short = mix(short + hashes[k:k + 1])
                yield short
            else:
                yield np.empty(0, np.uint64)


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their approximate frequencies.

    They only decide which shingles go last in the common order, so counts of
    those that repeat within a batch of rows suffice.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(0))]),
                                      return_counts=True)
            kept = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(found[kept].view(np.int64)), pa.array(counts[kept])],
                                             names=["shingle", "n"])

    counts = staged(docs.select("text").mapInArrow(repeated, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    sizes = sorted(counts.groupBy(F.floor(F.log2("n") * 4).alias("size")).count().collect(), reverse=True)
    total = np.cumsum([r["count"] for r in sizes])
    fitting = int(np.searchsorted(total, COMMON_SHINGLES, "right"))
    if not fitting:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    found = counts.where(F.floor(F.log2("n") * 4) >= sizes[fitting - 1]["size"]).toArrow()
    shingles, n = np.asarray(found["shingle"]).view(np.uint64), np.asarray(found["n"])
    order = np.argsort(shingles)
    return shingles[order], n[order]


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of about a quarter as many bins.

    Empty, for no statement, in the unlikely case that a bin overflows.
    """
    bins = 1 << (len(shingles) // 4).bit_length()
    counts = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def most_shared(x: bytes, y: bytes) -> int:
    """An upper bound on how many shingles two sets share, from their sketches."""
    if not x or not y:
        return 1 << 40
    bins = min(len(x), len(y))
    a, b = (np.frombuffer(v, np.uint8).reshape(-1, bins).sum(axis=0, dtype=np.int64) for v in (x, y))
    return int(np.minimum(a, b).sum())


def _prefixes(docs: DataFrame, percent: int) -> DataFrame:
    """Per row of ``docs``: size, hash and sketch of its set, its prefix and that
    one's hash, and how many of its shingles are not among the common ones."""
    common, frequency = common_shingles(docs)

    @F.arrow_udf("n long, node binary, group binary, prefix array<long>, sketch binary, rare long")
    def summary(texts: pa.Array) -> pa.Array:
        rows = []
        for found in shingle_sets(texts):
            n = len(found)
            rank = np.zeros(n, np.int64)
            if len(common) and n:
                at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                rank = np.where(common[at] == found, frequency[at], 0)
            prefix = found[np.lexsort((found, rank))[:n - (percent * n + 99) // 100 + 1]].view(np.int64)
            rows.append((n, hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                         hashlib.blake2b(prefix.tobytes() + n.to_bytes(8), digest_size=16).digest(), prefix, sketch(found),
                         n - np.count_nonzero(rank)))
        n, node, group, prefix, sketches, rare = zip(*rows) if rows else ((),) * 6
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(node, pa.binary()), pa.array(group, pa.binary()),
             pa.array(prefix, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
             pa.array(rare, pa.int64())],
            ["n", "node", "group", "prefix", "sketch", "rare"])

    return _keyed(docs).select("doc_id", "text_hash", summary("text").alias("s")).select("doc_id", "text_hash", "s.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with what finds them again: their id, and a hash for repeated and missing ids."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def _buckets(rows: DataFrame, percent: int) -> DataFrame:
    """Sets that may be similar: (bucket, node, n, early, rare), each bucket with several nodes.

    The first shingle two similar sets share is even among the rarest ninth of
    the smaller one (at 80 hundredths); ``early`` tells whether that may be so.
    """
    early = F.col("pos") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent))
    # Short labels keep this shuffle small; if two groups ever share one, both are compared.
    tokens = rows.where("n > 0").dropDuplicates(["group"]) \
        .select(F.xxhash64("group").alias("label"), "n", F.posexplode("prefix").alias("pos", "bucket")) \
        .select("bucket", "label", early.alias("early"))
    alike = Window.partitionBy("bucket")
    shared = tokens.withColumns({"low": F.min("label").over(alike), "high": F.max("label").over(alike)}) \
        .where("low != high").select("bucket", "label", "early")
    members = rows.where("n > 0").select(F.xxhash64("group").alias("label"), "node", "n", "rare").distinct()
    crowded = members.groupBy("label").count().where("count > 1") \
        .select(F.col("label").alias("bucket"), "label", F.lit(True).alias("early"))
    return shared.union(crowded).join(members, "label").select("bucket", "node", "n", "early", "rare")


def _full_sets(docs: DataFrame, rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingle arrays of the given nodes, from one document each."""
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))

    known = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"))
    wanted = staged(rows.join(nodes, "node", "left_semi").groupBy("node").agg(known.alias("d")).select("node", "d.*"), "wanted")
    named, nameless = wanted.where("NOT nameless").drop("nameless"), wanted.where("nameless").select("node", "text_hash")
    if wanted.count() <= BROADCAST_ROWS:
        named = F.broadcast(named)
    # Texts without ids are found by their hash, one of each.
    texts = _keyed(docs).join(named, ["doc_id", "text_hash"]).select("node", "text").union(
        _keyed(docs.where("doc_id IS NULL")).dropDuplicates(["text_hash"]).join(nameless, "text_hash").select("node", "text"))
    return texts.select("node", shingles("text").alias("shingles"))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches do not rule a link out."""
    @F.arrow_udf("long")
    def bound(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([most_shared(a, b) for a, b in zip(x.to_pylist(), y.to_pylist())], pa.int64())

    for side in "ab":
        pairs = pairs.join(sketches.toDF(side, f"n{side}", f"sketch{side}"), side)
    return pairs.withColumn("shared", bound("sketcha", "sketchb")) \
        .where(F.col("shared") * (100 + percent) >= percent * (F.col("na") + F.col("nb"))).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b") \
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs to compare: of large buckets each node with the pivot, of
    the others all nodes of different components; sizes must allow a link."""
    def fits(other: str) -> Column:
        """Whether sizes allow a link and this bucket is the first the two share."""
        n, m = F.col("n"), F.col(f"{other}n")
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((n > m) | F.col("early")) \
            & ((m > n) | F.col(f"{other}early"))

    with_pivot = buckets.where(F.col("large") & (F.col("component") != F.col("pivot.component")) & fits("pivot.")) \
        .select("node", "pivot.node")
    small = buckets.where(~F.col("large")).select("bucket", "node", "component", "n", "early")
    other = small.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "early")])
    among = small.join(other, "bucket").where((F.col("component") < F.col("other_component")) & fits("other_")) \
        .select("node", "other_node")
    both = with_pivot.toDF("a", "b").union(among)
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link if their Jaccard similarity is at least ``percent`` hundredths;
    ``component_id`` is the smallest id reachable by links.  Documents without
    words link with nothing.  Documents without an id link like others; null is
    a component's id only if all its ids are null.  Rows repeating an id are
    documents of their own.
    """
    rows = staged(_prefixes(docs, percent), "prefixes")
    buckets = staged(_buckets(rows, percent), "buckets")
    sketches = staged(rows.join(buckets.select("node").distinct(), "node", "left_semi")
                      .select("node", "n", "sketch").dropDuplicates(["node"]), "sketches")
    labels = None
    for number in range(PIVOT_ROUNDS + 1):
        if labels is None:
            buckets = buckets.withColumn("component", F.col("node"))
        else:
            buckets = buckets.drop("component").join(labels, "node", "left") \
                .withColumn("component", F.coalesce("component", "node"))
        # A copy with few shingles of its own is close to most others.
        pivot = F.min(F.struct("rare", F.xxhash64("node", F.lit(number)).alias("order"), "node", "component", "n", "early"))
        heads = buckets.groupBy("bucket").agg(
            pivot.alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"),
            (F.lit(number < PIVOT_ROUNDS) & (F.count("*") > SMALL_BUCKET)).alias("large"))
        buckets = staged(buckets.join(heads.where("low != high").drop("low", "high"), "bucket"), "open")
        pairs = staged(_possible(_pairs(buckets, percent), sketches, percent), "pairs")
        buckets = buckets.where(F.col("large") & (F.col("node") != F.col("pivot.node"))).drop("pivot", "large")
        sets = staged(_full_sets(docs, rows, pairs.select("a").union(pairs.select("b")).toDF("node").distinct()), "sets")
        # Known components stand for the links found so far.
        links = _verified(pairs, sets, percent)
        labels = connected_components(links if labels is None else links.union(labels.toDF("a", "b")))
        if buckets.isEmpty():
            break
    rows = rows.select("doc_id", "n", "node")
    rows = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = rows.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.withColumn("component", F.when(F.col("n") > 0, F.col("component"))).join(least, "component", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
