"""The operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns one lazily computed
result over the whole table.  Tokenizer files are looked up in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (decontamination, language, ngram_join, packing, search, shuffled_shards, token_counts,
                           token_store, toxicity, url_filter, whitening)
from meteolake.llm.staging import id_remainder
from meteolake.session import new_work_dir

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
END_ID = 2

URL_RULES = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]
#: Parts of host names that put a page on the block list.
BLOCKED_HOSTS = r"(^|[.-])(ads|adult|bets|casino|pills|spam)([.-]|$)"
#: So do this many runs of marks, as broken or generated text has them.
MARKS, MOST_MARKS = r"[#%*$]{3}", 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all documents for every twentieth document."""
    docs = table(spark, tables_dir, "documents")
    return search.top_documents(docs.where("doc_id % 20 = 0"), docs)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.packed_sequences(table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    return language.identified_languages(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))


def unwanted_pages(pages: DataFrame) -> DataFrame:
    """The URLs of pages on unwanted hosts or with text that is littered with marks."""
    unwanted = url_filter.url_host(F.col("url")).rlike(BLOCKED_HOSTS) | (F.regexp_count("html", F.lit(MARKS)) > MOST_MARKS)
    return pages.where(unwanted).select("url")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page's URL is allowed or blocked, and by which rule.

    The block list holds the URLs of unwanted pages.  It also blocks other
    copies of such a page, whatever their scheme, query string or fragment.
    """
    pages = table(spark, tables_dir, "pages")
    return url_filter.judged_urls(pages, unwanted_pages(pages), URL_RULES)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or rearranged."""
    return decontamination.contaminated_documents(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to a compressed store and read them back."""
    path = new_work_dir(spark, "token-store")
    token_store.write_token_store(table(spark, tables_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER), END_ID)
    return token_store.stored_documents(spark, path)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return ngram_join.near_duplicate_groups(table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = id_remainder("doc_id", 5) == 0
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their eight leading components, scaled to unit variance.

    ``deviation`` is null where it does not fit a long.
    """
    return whitening.whitened_vectors(table(spark, tables_dir, "embeddings"), 8) \
        .withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents shuffled to 24 shards of equal length and read their places back."""
    path, docs = new_work_dir(spark, "shards"), table(spark, tables_dir, "documents")
    shuffled_shards.write_shuffled_shards(docs, path, 24)
    return shuffled_shards.shard_places(spark, path, docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
