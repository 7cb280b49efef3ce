"""The observation topic, as a stream or as a bounded batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.schemas import MESSAGE_SCHEMA
from meteolake.session import is_folder
from meteolake.sources.tables import table_path


def read_message_stream(spark: SparkSession, fmt: str = "kafka",
                        options: dict[str, str] | None = None,
                        path: str | None = None) -> DataFrame:
    """Subscribe to the topic from its earliest offsets.

    With ``fmt="kafka"`` the usual connector options apply (``subscribe``,
    ``kafka.bootstrap.servers`` ...); the stream starts at the earliest offsets
    and tolerates offsets lost to retention.  Rate limits such as
    ``maxOffsetsPerTrigger`` pass straight through.  Any file format holding
    the same columns (``key, value, topic, partition, offset, timestamp,
    timestampType``) can stand in for the topic, e.g. an export of it.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "false")
    else:
        reader = reader.schema(MESSAGE_SCHEMA)
    reader = reader.options(**opts)
    return reader.load(path) if path else reader.load()


def read_messages(spark: SparkSession, fmt: str = "kafka",
                  options: dict[str, str] | None = None,
                  path: str | None = None) -> DataFrame:
    """The whole topic (earliest to latest offsets) as one batch."""
    opts = dict(options or {})
    reader = spark.read.format(fmt)
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        opts.setdefault("failOnDataLoss", "false")
    else:
        reader = reader.schema(MESSAGE_SCHEMA)
    reader = reader.options(**opts)
    return reader.load(path) if path else reader.load()


def table_message_stream(spark: SparkSession, tables_dir: str,
                         name: str = "weather_messages",
                         files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored copy of the topic (a Parquet table) as a stream.

    The table is a single file or, like any large table, a folder of files.
    """
    path = table_path(tables_dir, name)
    single = not is_folder(spark, path)
    opts = {"pathGlobFilter": f"{name}.parquet"} if single else {}
    if files_per_trigger:
        opts["maxFilesPerTrigger"] = str(files_per_trigger)
    return read_message_stream(spark, "parquet", opts, tables_dir.rstrip("/") if single else path)
