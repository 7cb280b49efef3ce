"""Token counts of whole texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.encoding import byte_level_pieces, piece_encoder


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of ids a byte-level tokenizer file gives a text; 0 for null.

    Only lengths leave the Python workers.  The file must lie at the same path
    on every node.
    """
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(piece_encoder(tokenizer_path, byte_level_pieces).count(texts), pa.int64())

    return count(text)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: its size in bytes and tokens, and whether it
    is over ``limit`` tokens.

    Null texts count as empty.  Repeated rows and null ids are kept as they are.
    """
    counted = docs.select(
        F.col("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
