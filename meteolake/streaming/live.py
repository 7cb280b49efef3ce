"""Streaming jobs that keep a served table current.

Each micro-batch is merged with the table's current version, and the result is
published as the next version: readers always find a complete table.  These
tables hold a row per city, or per silence of a city, however long the topic runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.operators import live
from meteolake.sinks.versions import VersionedTable
from meteolake.streaming.jobs import micro_batch_trigger

QUIET = "3 HOURS"


def read_served(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current version of a served table; no rows before the first one."""
    version = VersionedTable(spark, root).current()
    return spark.read.schema(schema).parquet(version.path) if version else spark.createDataFrame([], schema)


def current_conditions_job(messages: DataFrame, root: str, checkpoint: str, interval: str = "1 minute",
                           available_now: bool = False) -> StreamingQuery:
    """Serve every city's latest observation, updated with each micro-batch.

    A late message never replaces a newer observation, and merging a
    micro-batch twice changes nothing, so a restart needs no care.
    """
    table = VersionedTable(messages.sparkSession, root)

    def update(batch: DataFrame, batch_id: int) -> None:
        known = read_served(batch.sparkSession, root, live.CONDITIONS)
        latest = live.latest_conditions(live.observed_conditions(batch).unionByName(known))
        table.replace(latest.write.parquet)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return micro_batch_trigger(writer, interval, available_now).start()


def silent_city_job(messages: DataFrame, root: str, alarms_path: str, checkpoint: str, quiet: str = QUIET,
                    interval: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Raise an alarm once a city has sent no message for longer than ``quiet``.

    Message timestamps are the clock: messages of any city move it on, so an
    alarm waits for no message of the silent one.  The served table keeps each
    city's stretches of messages (see ``live.silences`` for all silences so
    far); every micro-batch appends the alarms it raised to ``alarms_path``.

    The alarms of a micro-batch are written to its own folder before the table
    moves on, and the table remembers the micro-batch.  One that is replayed
    either writes the same alarms again or is known to be done.  A message that
    arrives after later ones may split or end a silence that was reported.
    """
    table = VersionedTable(messages.sparkSession, root)

    def update(batch: DataFrame, batch_id: int) -> None:
        done = f"{checkpoint} {batch_id}"
        version = table.current()
        if version and version.note == done:
            return
        known = read_served(batch.sparkSession, root, live.SPANS)

        def write(path: str) -> None:
            live.joined_spans(live.message_spans(batch).unionByName(known), quiet).write.parquet(path)
            spans = batch.sparkSession.read.schema(live.SPANS).parquet(path)
            raised = live.silences(spans, quiet).join(
                live.silences(known, quiet).select("city", "last_message_at"), ["city", "last_message_at"], "left_anti")
            raised.withColumn("raised_by", F.md5(F.lit(done))).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("raised_by").parquet(alarms_path)

        table.replace(write, done)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return micro_batch_trigger(writer, interval, available_now).start()
