"""Continuous ingest of landed JSON documents as files."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions import decode_utf8, is_json_object
from meteolake.operators.transforms import flatten_raw_batch, parse_documents
from meteolake.session import file_system, list_in_few_tasks, local_path, path_exists
from meteolake.streaming.jobs import micro_batch_trigger

_FILE = "path string, modificationTime timestamp, length long, content binary"
_ARCHIVING = "spark.sql.streaming.fileSource.cleaner.numThreads"
RAW_TABLE = ("object_key string, file_bytes long, readable boolean, city string, temperature double, humidity int, "
             "sky_condition string, observation_time timestamp, body string")


def read_landed_files(spark: SparkSession, landing_path: str, archive_path: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The files under a landing folder as a stream, each once.

    Spark remembers the files it has seen in the query's checkpoint and moves
    those of a finished micro-batch to ``archive_path`` when the next one starts.
    """
    list_in_few_tasks(spark)
    if spark.conf.get(_ARCHIVING, "1") == "1":  # a stopping stream leaves files that one thread is too slow for
        spark.conf.set(_ARCHIVING, "8")
    reader = spark.readStream.format("binaryFile").schema(_FILE).option("recursiveFileLookup", "true") \
        .option("cleanSource", "archive").option("sourceArchiveDir", archive_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_path)


def _empty_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Paths below ``folder`` of its files without content, which Spark's readers pass over.

    The stream counts and archives them, but no row of it tells of them.  On a mounted
    file system, Hadoop's listing starts a process for every file; a plain walk does not.
    """
    local = local_path(spark, folder)
    if local:
        for parent, _, names in os.walk(local):
            for name in names:
                path = os.path.join(parent, name)
                try:
                    if os.path.getsize(path) == 0:
                        yield os.path.relpath(path, local)
                except FileNotFoundError:  # an earlier micro-batch's file, archived meanwhile
                    pass
        return
    system, place = file_system(spark, folder)
    root, listed = f"{system.makeQualified(place).toString()}/", system.listFiles(place, True)
    while listed.hasNext():
        file = listed.next()
        if file.getLen() == 0:
            yield file.getPath().toString()[len(root):]


def raw_rows(files: DataFrame) -> DataFrame:
    """Files (object_key, length, content) as rows of ``RAW_TABLE``: parsed, not filtered."""
    parsed = parse_documents(files, decode_utf8(F.col("content")), ("object_key", "length"), keep_text=True)
    carried = parsed.withColumnsRenamed({"length": "file_bytes", "_text": "body"}) \
        .withColumn("readable", is_json_object(F.col("body")))
    flat = flatten_raw_batch(carried, keep=("object_key", "file_bytes", "readable", "body"))
    return flat.select(*[c.split()[0] for c in RAW_TABLE.split(", ")])


def ingest_landed_files_job(spark: SparkSession, landing_path: str, raw_path: str, archive_path: str, checkpoint: str,
                            interval: str = "1 minute", available_now: bool = False,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every landed file to a raw table that keeps its text, then archive it.

    A file's object key is its path below the landing folder.  Each micro-batch
    writes a folder of its own, so one that is replayed adds nothing.
    """
    system, folder = file_system(spark, landing_path)
    root = f"{system.makeQualified(folder).toString()}/"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        step = F.md5(F.lit(f"{checkpoint} {batch_id}"))
        files = batch.select(F.substring("path", len(root) + 1, 1 << 30).alias("object_key"), "length", "content")
        empty = batch.sparkSession.createDataFrame(
            [(key, 0, bytearray()) for key in _empty_files(spark, landing_path)], "object_key string, length long, content binary")
        if path_exists(spark, raw_path):
            known = batch.sparkSession.read.schema(f"{RAW_TABLE}, ingested_in string").parquet(raw_path) \
                .where((F.col("file_bytes") == 0) & (F.col("ingested_in") != step))
            empty = empty.join(known, "object_key", "left_anti")
        # A task reads only some thirty small files; their rows are gathered in files of a useful size.
        raw_rows(files.unionByName(empty)).withColumn("ingested_in", step).hint("rebalance").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("ingested_in").parquet(raw_path)

    files = read_landed_files(spark, landing_path, archive_path, files_per_trigger)
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    return micro_batch_trigger(writer, interval, available_now).start()
