"""Queries and maintenance jobs over Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import matching, silver_audit as audit
from meteolake.operators.aggregates import dedup_observations as dedup, observation_versions
from meteolake.operators.quality import null_violations, quality_gate, range_violations
from meteolake.operators.transforms import union_silver_feeds as union_feeds
from meteolake.schemas import SILVER_PARTITIONS, SILVER_STREAM_SCHEMA
from meteolake.session import new_work_dir, use_utc
from meteolake.sinks.clustered import cluster_job
from meteolake.sinks.files import write_planned
from meteolake.sinks.versions import VersionedTable
from meteolake.sources.lake import read_folders
from meteolake.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str, name: str = "silver_stream") -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def dedup_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Silver row per city and observation time (nulls equal)."""
    return dedup(_silver(spark, tables_dir))


def union_silver_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_feeds(_silver(spark, tables_dir), _silver(spark, tables_dir, "silver_batch"))


def silver_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_violations(_silver(spark, tables_dir))


def silver_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_violations(_silver(spark, tables_dir))


def quality_gate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-batch verdict per arrival day, in one pass."""
    return quality_gate(_silver(spark, tables_dir), by=("year", "month", "day"))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_conflicts(_silver(spark, tables_dir))


def duplicate_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_rate_by_city(_silver(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_arrivals(_silver(spark, tables_dir))


def city_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.city_freshness(_silver(spark, tables_dir))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.feed_reconciliation(_silver(spark, tables_dir), _silver(spark, tables_dir, "silver_batch"))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, stretches of more than three hours without an observation."""
    return audit.feed_outages(_silver(spark, tables_dir))


def ingestion_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.ingestion_lag_quantiles(_silver(spark, tables_dir))


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The version folder that readers of a compacted table should use."""
    version = VersionedTable(spark, table_root).current()
    return version.path if version else None


def compact_partitions_job(spark: SparkSession, silver: DataFrame, table_root: str,
                           by=SILVER_PARTITIONS, max_records_per_file: int = 2_000_000) -> str:
    """Rewrite Silver into a few large files per partition.

    Readers see either the old or the new version (see ``sinks.versions``).
    The number of files of each folder is planned from its row count (see
    ``write_planned``), so hot folders are split across tasks and no file
    holds more than ``max_records_per_file`` rows.  Returns the new version folder.
    """
    return VersionedTable(spark, table_root).replace(
        lambda target: write_planned(silver, target, by, max_records_per_file))


def compact_silver_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact Silver into a new version and read the current version back."""
    root = new_work_dir(spark, "silver-compacted")
    compact_partitions_job(spark, _silver(spark, tables_dir), root)
    cols = [f.name for f in SILVER_STREAM_SCHEMA.fields]
    return read_folders(spark, current_version(spark, root), SILVER_STREAM_SCHEMA).select(*cols)


def cluster_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rewritten so that filters on city and on time each read a small part of it."""
    table = VersionedTable(spark, new_work_dir(spark, "silver-clustered"))
    silver = _silver(spark, tables_dir)
    return spark.read.schema(silver.schema).parquet(cluster_job(silver, table))


def match_feeds_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch observation beside the nearest streaming one within ten minutes."""
    batch = matching.distinct_observations(_silver(spark, tables_dir, "silver_batch"), "observation_time")
    stream = matching.distinct_observations(_silver(spark, tables_dir), "actual_weather_time")
    return matching.match_nearest(batch, stream, 600).select(
        "city", F.col("at").alias("observation_time"), F.col("temperature").alias("batch_temperature"),
        F.col("match_at").alias("stream_time"), F.col("match_temperature").alias("stream_temperature"),
        (F.col("match_temperature") - F.col("temperature")).alias("difference"))


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each observation, to reproduce what earlier reports showed."""
    return observation_versions(_silver(spark, tables_dir))
