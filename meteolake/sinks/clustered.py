"""A table layout that serves filters on either of two columns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.sinks.versions import VersionedTable

ROWS_PER_FILE = 2_000_000


def interleaved(a: Column, b: Column, bits: int) -> Column:
    """The lowest ``bits`` of two numbers in turn, those of ``a`` first."""
    out = F.lit(0).cast("long")
    for bit in range(bits):
        for place, value in ((2 * bit + 1, a), (2 * bit, b)):
            out = out.bitwiseOR(F.shiftleft(F.shiftright(value, bit).bitwiseAND(F.lit(1).cast("long")), place))
    return out


def clustered_rows(rows: DataFrame, city: str = "city", time: str = "actual_weather_time",
                   rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows in as many partitions as files are due, near in city and time together.

    Cities, in the order of their names, and time are both cut into ranges.  The
    bits of the two range numbers are interleaved, so that neither ranks before the
    other, and rows are divided by that order: each file holds a few cities over
    a part of the time.  Cities count by their rows, and within a range the time
    divides further, so a city with very many rows fills several files.
    """
    counts = rows.groupBy(F.col(city).alias("_city")).agg(
        F.count("*").alias("_rows"), F.min(time).alias("_first"), F.max(time).alias("_last"))
    total, first, last = counts.agg(F.sum("_rows"), F.unix_micros(F.min("_first")), F.unix_micros(F.max("_last"))).first()
    files = max(1, math.ceil((total or 0) / rows_per_file))
    bits = math.ceil(math.log2(files) / 2) + 2
    before = F.sum("_rows").over(Window.orderBy(F.asc_nulls_first("_city")).rowsBetween(Window.unboundedPreceding, -1))
    ranges = counts.select("_city", F.floor(F.coalesce(before, F.lit(0)) * F.lit(1 << bits) / F.lit(total or 1)).alias("_range"))
    spread = (F.unix_micros(time) - F.lit(first or 0)) / F.lit(max(1, (last or 0) - (first or 0) + 1))
    order = interleaved(F.col("_range"), F.coalesce(F.floor(spread * F.lit(1 << bits)), F.lit(0)), bits)
    placed = rows.join(ranges, rows[city].eqNullSafe(ranges["_city"]), "left").withColumn("_order", order)
    arranged = placed.repartitionByRange(files, "_order", time, city).sortWithinPartitions("_order", time, city)
    return arranged.select(*rows.columns)


def cluster_job(rows: DataFrame, table: VersionedTable, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Replace a table by its rows in clustered order; returns the new version's folder."""
    return table.replace(lambda path: clustered_rows(rows, rows_per_file=rows_per_file).write.parquet(path))
