"""Streaming jobs: stream equals batch, restarts add nothing, state is kept."""

from pathlib import Path

import rows
from meteolake.operators.aggregates import dedup_observations
from meteolake.sources.messages import read_message_stream, table_message_stream

SILVER_COLS = ["city", "temperature", "humidity", "sky_condition", "actual_weather_time"]


def _drop_file(spark, folder: Path, name: str, values, start):
    rows.messages(spark, values, start_offset=start).coalesce(1).write.parquet(str(folder / name))


def _source(spark, folder: Path):
    return read_message_stream(spark, "parquet", {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
                               str(folder))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _rows(df):
    from oracle import norm
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_topic_stored_as_a_folder_is_streamed(spark, tmp_path):
    path = str(tmp_path / "weather_messages.parquet")
    for start in (0, 10):
        rows.messages(spark, [rows.payload()] * 3, start_offset=start).coalesce(1).write.mode("append").parquet(path)
    source = table_message_stream(spark, str(tmp_path), files_per_trigger=1)
    query = source.writeStream.format("parquet").option("path", str(tmp_path / "out")) \
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
