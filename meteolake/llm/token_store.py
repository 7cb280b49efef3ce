"""A compressed store of token ids with access to single documents.

Layout under one folder:

* ``dictionary``: the shared zstandard dictionary and its SHA-256;
* ``segments``: rows of about ``SEGMENT_BYTES``, in ascending ``doc_id`` order.
  A segment's ``payload`` is a row of zstandard frames, one per document, each
  holding the document's ids as little-endian unsigned 32-bit integers.
  ``offsets`` tells where each frame begins, ``counts`` how many ids it holds.

Short documents compress well on their own because they share the dictionary.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.encoding import piece_encoder, word_pieces

SEGMENT_BYTES = 4 << 20
SEGMENTS = ("part int, ordinal int, first_doc long, last_doc long, n_tokens long, dictionary_hash string, "
            "doc_ids array<long>, counts array<long>, offsets array<long>, payload binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def document_ids(texts: pa.Array, tokenizer_path: str, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text, closed by ``end_id``; a null text is empty."""
    for ids in piece_encoder(tokenizer_path, word_pieces).encode(texts):
        yield np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, *, size: int = 1 << 16,
                     sample_rows: int = 2000, sample_text_bytes: int = 1 << 15) -> bytes:
    """A zstandard dictionary for id arrays, from about ``sample_rows`` documents
    of at most ``sample_text_bytes``; empty if there is too little text."""
    @F.arrow_udf("binary")
    def serialized(texts: pa.Array) -> pa.Array:
        return pa.array([ids.tobytes() for ids in document_ids(texts, tokenizer_path, end_id)], pa.binary())

    short = docs.where(F.octet_length("text").between(1, sample_text_bytes))
    share = min(1.0, sample_rows / max(1, docs.count()))
    rows = short.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))) \
        .limit(2 * sample_rows).select(serialized("text")).collect()
    samples = sorted(bytes(r[0]) for r in rows)
    if sum(map(len, samples)) < 20 * size:
        size = max(256, sum(map(len, samples)) // 20)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:  # too few repeats to learn from
        return b""


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the store to the new folder ``path``.

    Rows with equal ids follow each other in text order; null ids come first.
    """
    raw = train_dictionary(docs, tokenizer_path, end_id)
    digest = hashlib.sha256(raw).hexdigest()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw), write_content_size=True)
        part, ordinal, held = TaskContext.get().partitionId(), 0, []

        def segment() -> pa.RecordBatch:
            ids, counts, frames = zip(*held)
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            known = [i for i in ids if i is not None]
            row = (part, ordinal, min(known, default=None), max(known, default=None), sum(counts), digest, ids, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, _SEGMENT_TYPES)], names=_SEGMENT_NAMES)

        size = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), document_ids(batch.column(1), tokenizer_path, end_id)):
                held.append((doc, len(ids), packer.compress(ids.tobytes())))
                size += len(held[-1][2]) + 24
                if size >= SEGMENT_BYTES:
                    yield segment()
                    ordinal, held, size = ordinal + 1, [], 0
        if held:
            yield segment()

    spark = docs.sparkSession
    spark.createDataFrame([(digest, bytearray(raw))], "hash string, content binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text").mapInArrow(compress, SEGMENTS) \
        .write.parquet(f"{path}/segments")


_SEGMENT_NAMES = ["part", "ordinal", "first_doc", "last_doc", "n_tokens", "dictionary_hash",
                  "doc_ids", "counts", "offsets", "payload"]
_SEGMENT_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
                  pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, str, bytes]:
    digest, raw = spark.read.parquet(f"{path}/dictionary").first()
    raw = bytes(raw)
    if hashlib.sha256(raw).hexdigest() != digest:
        raise ValueError(f"the dictionary under {path} is damaged")
    return spark.read.schema(SEGMENTS).parquet(f"{path}/segments"), digest, raw


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, decompressing its frame only."""
    segments, digest, raw = _open(spark, path)
    row = segments.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)) \
        .select("dictionary_hash", F.array_position("doc_ids", F.lit(doc_id)).cast("int").alias("at"),
                "offsets", "payload").where("at > 0") \
        .selectExpr("dictionary_hash", "substring(payload, cast(offsets[at - 1] + 1 as int), "
                    "cast(offsets[at] - offsets[at - 1] as int)) AS frame").first()
    if row is None:
        return None
    if row.dictionary_hash != digest:
        raise ValueError("the segment was written with another dictionary")
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_dictionary(raw)).decompress(bytes(row.frame)), "<u4")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, read back from its frame: the number of ids
    in the store before it, its own number of ids and their CRC-32."""
    segments, digest, raw = _open(spark, path)
    sizes = segments.select("part", "ordinal", "n_tokens")
    # Part totals are few (one per writing task), so that one task can add them up.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before_part"))
    within = Window.partitionBy("part").orderBy("ordinal")
    starts = sizes.withColumn("before", F.sum("n_tokens").over(within) - F.col("n_tokens")).join(parts, "part") \
        .select("part", "ordinal", (F.col("before") + F.col("before_part")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(raw))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError("a segment was written with another dictionary")
                frames = memoryview(row["payload"])
                found = [unpacker.decompress(frames[a:b]) for a, b in zip(row["offsets"], row["offsets"][1:])]
                if [len(f) // 4 for f in found] != row["counts"]:
                    raise ValueError("a frame and the index of its segment disagree")
                counts = np.array(row["counts"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array([zlib.crc32(f) for f in found], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.select("part", "ordinal", "dictionary_hash", "doc_ids", "counts", "offsets", "payload") \
        .join(starts, ["part", "ordinal"]).mapInArrow(decode, DOCUMENTS)
