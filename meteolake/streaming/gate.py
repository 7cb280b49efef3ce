"""The gated stream: whole minutes of messages pass into Silver or go to quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions import decode_utf8, is_json_object
from meteolake.operators.quality import quality_gate
from meteolake.operators.transforms import add_ingestion_partitions, flatten_observations, parse_documents
from meteolake.schemas import MESSAGE_SCHEMA, SILVER_PARTITIONS
from meteolake.session import local_path, path_exists
from meteolake.sinks.files import write_planned
from meteolake.sinks.versions import VersionedTable
from meteolake.sources.lake import read_folders
from meteolake.streaming.jobs import micro_batch_trigger, step_name

OBSERVED = "city string, temperature double, humidity int, sky_condition string, actual_weather_time timestamp"
_SILVER_FOLDERS = ("judged_in", *SILVER_PARTITIONS)
_POSITION = "partition int, offset long, batch_start timestamp"


def minute_members(messages: DataFrame) -> DataFrame:
    """The messages that a minute is judged by, flattened, with their value.

    Complete documents of another status than 200 are no observations and are
    left out.  Values that are no document belong to their minute and give nulls.
    """
    columns = ("partition", "offset", "timestamp", "value")
    parsed = parse_documents(messages, decode_utf8(F.col("value")), columns, keep_text=True)
    no_document = F.col("cod").isNull() & ~is_json_object(F.col("_text"))
    members = parsed.where((F.col("cod") == 200) | no_document)
    return flatten_observations(members, keep=columns) \
        .withColumn("batch_start", F.date_trunc("minute", "timestamp"))


class GatedStream:
    """Judges the messages of each UTC minute together, by the null and range rules.

    Messages are held back, in a small table of their own, until the newest
    message is ``delay`` later than the end of their minute.  Then the minute is
    judged as a whole, however the stream was cut into micro-batches.  A message
    that comes even later is judged with the others that come as late.  Without a delay
    everything is held until ``finish``, for a stored topic in any order.

    Each judgement writes to folders of its own and the held messages remember
    it, so one that is replayed adds nothing.
    """

    def __init__(self, spark: SparkSession, silver_path: str, quarantine_path: str, verdict_path: str,
                 held_path: str, delay: str | None = None):
        self.spark, self.delay = spark, delay
        self.silver_path, self.quarantine_path, self.verdict_path = silver_path, quarantine_path, verdict_path
        self.held = VersionedTable(spark, held_path)

    def start(self, messages: DataFrame, checkpoint: str, interval: str = "1 minute",
              available_now: bool = False) -> StreamingQuery:
        writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, batch_id: self._advance(batch, f"{checkpoint} {batch_id}", self.delay))
        return micro_batch_trigger(writer, interval, available_now).start()

    def finish(self) -> None:
        """Judge all messages still held; for use after the stream has stopped."""
        version = self.held.current()
        if version:
            self._advance(self._waiting().limit(0), f"{version.note} finished", "-1 minute")

    def _waiting(self) -> DataFrame:
        version = self.held.current()
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(version.path) if version \
            else self.spark.createDataFrame([], MESSAGE_SCHEMA)

    def _advance(self, batch: DataFrame, step: str, delay: str | None) -> None:
        version = self.held.current()
        if version and version.note == step:
            return
        messages = self._waiting().unionByName(batch.select(*MESSAGE_SCHEMA.names))
        complete = F.lit(False)
        if delay is not None:
            newest = messages.agg(F.max("timestamp")).first()[0]
            end = F.date_trunc("minute", "timestamp") + F.expr("INTERVAL 1 minute")
            complete = end + F.expr(f"INTERVAL {delay}") <= F.lit(newest)
            self._judge(messages.where(complete), step)
        self.held.replace(messages.where(~complete).write.parquet, step)

    def _judge(self, messages: DataFrame, step: str) -> None:
        # Messages are parsed once, for the verdicts and for both destinations.
        members = minute_members(messages).withColumn("judged_in", F.md5(F.lit(step))).persist(StorageLevel.DISK_ONLY)
        try:
            verdicts = quality_gate(members, by=("judged_in", "batch_start"))
            _replace_own(verdicts, self.verdict_path, ("judged_in",))
            written = self.spark.read.schema(verdicts.schema).parquet(self.verdict_path) \
                .where(F.col("judged_in") == F.md5(F.lit(step))).select("batch_start", "passed")
            judged = members.join(written, "batch_start")
            _replace_own(judged.where("NOT passed").drop("passed", "ingested_at"), self.quarantine_path, ("judged_in",))
            passed = add_ingestion_partitions(judged.where("passed").drop("passed", "value", "timestamp"))
            if local_path(self.spark, self.silver_path):
                write_planned(passed, self.silver_path, _SILVER_FOLDERS, name=step_name(step))
            else:
                _replace_own(passed.repartition(*SILVER_PARTITIONS), self.silver_path, _SILVER_FOLDERS)
        finally:
            members.unpersist()

    def routed_messages(self) -> DataFrame:
        """Every judged message with its minute, its destination and what it says."""
        columns = f"{_POSITION}, destination string, {OBSERVED}"
        found = self.spark.createDataFrame([], columns)
        for path, destination in ((self.silver_path, "silver"), (self.quarantine_path, "quarantine")):
            if path_exists(self.spark, path):
                folders = _SILVER_FOLDERS if destination == "silver" else ("judged_in",)
                rows = read_folders(self.spark, path, f"{_POSITION}, {OBSERVED}", folders) \
                    .withColumn("destination", F.lit(destination))
                if destination == "silver":  # a folder cannot be named by an empty city; null ones never pass
                    rows = rows.withColumn("city", F.coalesce("city", F.lit("")))
                found = found.unionByName(rows.select(*found.columns))
        return found


def _replace_own(rows: DataFrame, path: str, by: tuple[str, ...]) -> None:
    """Write rows to the folders named by ``by``, replacing what an earlier try left there."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
