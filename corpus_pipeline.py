"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  Every stage takes ``(spark, docs, tables_dir)``
and returns a DataFrame, which is written as Parquet and read again as the next
stage's ``docs``.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import decontamination, language, ngram_join, packing, toxicity
from meteolake.llm.queries import END_ID, WORD_TOKENIZER, table, tokenizer_file
from meteolake.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language is not recognised, among them texts without letters."""
    model = language.train_language_model(docs)
    return docs.where(language.language_of(F.col("text"), model)["accepted"])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not."""
    model = toxicity.train_toxicity_model(docs, table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest id.

    Rows that repeat an id count as one document.  Rows without an id stay.
    """
    kept = ngram_join.near_duplicate_groups(docs.where(F.col("doc_id").isNotNull())).where("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns) \
        .union(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    blocks = decontamination.item_blocks(table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(decontamination.leaked_items(F.col("text"), blocks)) == 0)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the pieces of all documents in training sequences."""
    return packing.packed_sequences(docs, tokenizer_file(WORD_TOKENIZER), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
