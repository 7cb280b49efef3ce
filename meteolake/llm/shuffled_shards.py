"""A uniform shuffle of a corpus into shard files, in two passes.

The first pass scatters records by a seeded hash into buckets that fit in
memory.  The second shuffles each bucket by Fisher-Yates and writes it.  The
buckets one after another are a random order of the corpus, which is cut into
shards of equal length.  The same seed gives the same order on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 64 << 20     #: about how much text one task shuffles at once
_PLACES = "shard int, slot long"


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, seed: int = 0,
                          bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows in random order to the folders ``shard=0`` to ``shard=<shards - 1>``.

    ``docs`` has ``doc_id`` and ``text``; its columns, whatever their names,
    are kept together in ``record``.  ``slot`` counts from 0 in each shard, and
    files and rows lie in that order.  The shards' row counts differ by one at
    most.  Null ids and texts are scattered like others; rows equal in id and
    text share a bucket.  An empty table writes no shard.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // bucket_bytes) or 1
    bucket = F.pmod("key", F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for row in keyed.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[row["bucket"]] = row["count"]
    first, total = np.cumsum(counts) - counts, int(counts.sum())
    starts = np.array([-(-s * total // shards) for s in range(shards + 1)])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        rows = pa.Table.from_batches(found)
        key, number = rows["key"].to_numpy(), rows["bucket"][0].as_py()
        order = np.argsort(key, kind="stable")  # whatever order the rows arrived in
        np.random.default_rng([seed, number]).shuffle(order)  # Fisher-Yates
        place = first[number] + np.arange(len(order))
        shard = np.searchsorted(starts, place, "right") - 1
        step = max(1, len(order) * (4 << 20) // max(1, rows.nbytes))
        for at in range(0, len(order), step):
            part = slice(at, at + step)
            for batch in rows.select(["record"]).take(pa.array(order[part])).combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(shard[part].astype(np.int32)), pa.array((place - starts[shard])[part])],
                    names=["record", "shard", "slot"])

    result = T.StructType([T.StructField("record", keyed.schema["record"].dataType), *T._parse_datatype_string(_PLACES)])
    keyed.withColumn("bucket", bucket).repartitionById(buckets, "bucket").mapInArrow(shuffle, result) \
        .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The shards written from ``docs``: record, slot, shard."""
    record = T.StructField("record", docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("r")).schema["r"].dataType)
    return spark.read.schema(T.StructType([record, *T._parse_datatype_string("slot long, shard int")])).parquet(path)


def shard_places(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """Where each document written by ``write_shuffled_shards`` lies, with its size and checksum.

    ``size`` is the text's UTF-8 bytes plus 8.  Null texts count as empty.
    """
    text = F.coalesce("record.text", F.lit(""))
    return read_shards(spark, path, docs).select(
        "record.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "shard", "slot")
