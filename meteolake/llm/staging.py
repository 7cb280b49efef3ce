"""Intermediate tables and bounded samples shared by the operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.session import new_work_dir

_UNITS = 1 << 30


def staged(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write a frame to the shared work area and read it back.

    Later steps then start from files that survive lost executors, instead of
    repeating the work behind the frame.  Rows of many megabytes need
    ``rows_per_file``, since readers hold several rows of a file at once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int, stratum: Column, *keys: str) -> DataFrame:
    """About ``rows`` rows, divided evenly among the values of ``stratum``.

    Rows are chosen by a hash of ``keys``, so every run takes the same ones.
    ``stratum`` must have few distinct values; a literal samples uniformly.
    """
    counts = df.groupBy(stratum.alias("stratum")).count().dropna().collect()
    if not counts:
        return df.limit(0)
    share = F.lit(0)
    for value, count in counts:
        kept = min(_UNITS, int(rows / len(counts) / count * _UNITS))
        share = F.when(stratum == F.lit(value), F.lit(kept)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(_UNITS)) < share).limit(2 * rows)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a stable fold number."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def fitted_in_a_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """The result of ``fit`` on a bounded sample, computed by one task; None without rows.

    The driver then needs memory for the result only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if sum(map(len, found)):
            result = pickle.dumps(fit(pa.Table.from_batches(found)))
            yield pa.RecordBatch.from_arrays([pa.array([result], pa.binary())], names=["result"])

    row = sample.repartition(1).mapInArrow(run, "result binary").first()
    return pickle.loads(row["result"]) if row else None
