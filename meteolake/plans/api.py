"""Queries over the HTTP poll results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from meteolake.operators import api as ops
from meteolake.operators.aggregates import daily_stats
from meteolake.plans.raw import batch_to_silver_job
from meteolake.schemas import DAILY_GOLD_SCHEMA, SILVER_BATCH_SCHEMA
from meteolake.session import new_work_dir, path_exists, use_utc
from meteolake.sinks.files import append_partitioned, append_table, overwrite_table, publish_messages
from meteolake.sources.lake import read_folders, read_raw_documents
from meteolake.sources.tables import read_table


def land_responses_job(spark: SparkSession, responses: DataFrame, landing_path: str) -> DataFrame:
    """Land accepted poll responses as raw documents, one per object key.

    Rows go to the landing table (``object_key, last_modified, size_bytes,
    body``, partitioned by landing date) that the gated batch ingest reads.
    Keys already landed are skipped, so a rerun lands nothing twice.
    Returns the newly landed rows.
    """
    docs = ops.landed_documents(responses).withColumn("landed_on", F.to_date("last_modified"))
    if path_exists(spark, landing_path):
        existing = spark.read.schema("object_key string").parquet(landing_path)
        docs = docs.join(existing, "object_key", "left_anti")
    append_partitioned(docs, landing_path, ("landed_on",), planned=True)
    return docs


def publish_responses_job(spark: SparkSession, responses: DataFrame, failures_path: str,
                          fmt: str = "kafka", options: dict[str, str] | None = None,
                          path: str | None = None) -> None:
    """Publish every status-200 response as one message; report the others.

    Messages go to the topic (``fmt="kafka"`` with the caller's options) or
    to files of the same ``key, value`` layout; failed polls are appended
    to ``failures_path`` with their status and the API's message.
    """
    accepted, failed = ops.split_responses(responses)
    publish_messages(ops.publish_responses(accepted), fmt, options, path)
    append_table(failed, failures_path)


def polls_to_daily_gold_job(spark: SparkSession, responses: DataFrame, lake: str) -> DataFrame:
    """The batch route from polls to daily Gold, with all its tables under ``lake``.

    Lands accepted responses as documents, gates them by upload hour into Silver,
    archive and quarantine, and overwrites daily Gold from all of Silver.
    Every step skips what its tables hold already, so a rerun changes nothing.
    """
    land_responses_job(spark, responses, f"{lake}/landing")
    batch_to_silver_job(spark, read_raw_documents(spark, f"{lake}/landing"), f"{lake}/silver", f"{lake}/archive",
                        f"{lake}/quarantine", f"{lake}/manifest", new_work_dir(spark, "gate"))
    silver = read_folders(spark, f"{lake}/silver", SILVER_BATCH_SCHEMA) if path_exists(spark, f"{lake}/silver") \
        else spark.createDataFrame([], SILVER_BATCH_SCHEMA)
    # The gate lets no null city pass; an empty one has the same folder as null.
    named = silver.withColumn("city", F.coalesce("city", F.lit("")))
    overwrite_table(daily_stats(named, "observation_time"), f"{lake}/daily-gold")
    return spark.read.schema(DAILY_GOLD_SCHEMA).parquet(f"{lake}/daily-gold")


def polls_to_daily_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Gold of the poll results, by way of landing, gate and Silver."""
    return polls_to_daily_gold_job(spark, _responses(spark, tables_dir), new_work_dir(spark, "polls"))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "api_responses")


def publish_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish successful poll bodies as unkeyed messages, to files that stand in
    for the topic, and return the messages written."""
    work = new_work_dir(spark, "publish")
    publish_responses_job(spark, _responses(spark, tables_dir), f"{work}/failures", "parquet", path=f"{work}/topic")
    columns = "key binary, value binary, headers array<struct<key: string, value: binary>>"
    request = F.col("headers")[0]["value"].cast("string").cast("long")
    return spark.read.schema(columns).parquet(f"{work}/topic").select(request.alias("request_id"), "key", "value")


def land_raw_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land accepted poll responses and return the documents as landed."""
    path = f"{new_work_dir(spark, 'landing')}/documents"
    responses = _responses(spark, tables_dir)
    land_responses_job(spark, responses, path)
    landed = spark.read.schema("object_key string, body string").parquet(path)
    requests = ops.land_raw_responses(responses).select("object_key", "request_id")
    return landed.join(requests, "object_key").select("object_key", "request_id", F.col("body").alias("document"))


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.failed_responses(_responses(spark, tables_dir))


def query_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.query_name_mismatches(_responses(spark, tables_dir))


def response_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.response_error_rates(_responses(spark, tables_dir))


def api_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.api_latency_quantiles(_responses(spark, tables_dir))


def city_alias_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical API name for each poll-list spelling of a city."""
    return ops.city_alias_map(_responses(spark, tables_dir))
