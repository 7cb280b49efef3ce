"""Parquet and topic writers."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.schemas import SILVER_PARTITIONS
from meteolake.session import local_path
from meteolake.sinks.folders import write_folders

ROWS_PER_FILE = 2_000_000


def _tasks(df: DataFrame, files: int = 0) -> int:
    """As many tasks as files are due, and no fewer than the session's shuffle partitions."""
    return max(files, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _balanced(df: DataFrame, by) -> DataFrame:
    """Rebalance rows by the partition columns before a partitioned write.

    Adaptive execution splits oversized (skewed) partitions and merges small
    ones, so each output folder gets a few large files without any task
    holding a whole hot partition.
    """
    return df.hint("rebalance", *by) if by else df


def by_bounded_folders(df: DataFrame, by) -> DataFrame:
    """Spread output folders over the shuffle partitions, one task per folder.

    For tables whose folders are bounded by construction (Gold: one folder
    per report date holds cities x 24 rows), so no folder can overload its
    task; each folder gets one file and folders are written in parallel.
    """
    return df.repartition(_tasks(df), *by)


def _sliced(df: DataFrame, by, rows_per_file: int) -> tuple[DataFrame, int]:
    """Rows with the ``_slice`` of their folder, and the number of tasks to write them with.

    Rows per folder are counted first (one row per folder, a partial
    aggregation).  A folder with ``n`` rows is cut into
    ``ceil(n / rows_per_file)`` slices by a hash of each row.  The slice of a
    row depends only on its values, so a retried task writes the same rows.

    Only folders larger than one file need a slice count, at most
    ``rows / rows_per_file`` of them; adaptive execution picks the join.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    total, most = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.max("_rows"), F.lit(0))).first()
    tasks = _tasks(df, math.ceil(total / rows_per_file))
    if most <= rows_per_file:
        return df.withColumn("_slice", F.lit(0).cast("long")), tasks
    hot = counts.filter(F.col("_rows") > rows_per_file) \
        .withColumn("_slices", F.ceil(F.col("_rows") / F.lit(rows_per_file))).drop("_rows")
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(hot[c]) for c in by])
    joined = df.join(hot, cond, "left").select(df["*"], hot["_slices"])
    slices = F.coalesce(F.col("_slices"), F.lit(1))
    return joined.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), slices)).drop("_slices"), tasks


def planned_files(df: DataFrame, by, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Plan an exact file count per output folder, then spread the work.

    Rows are shuffled by folder and slice (see ``_sliced``): a hot folder is
    spread over many tasks, small folders share tasks, and each folder ends up
    with as few files as its size allows.  The number of tasks grows with the
    rows, so that none writes more than a few files' worth.
    """
    sliced, tasks = _sliced(df, by, rows_per_file)
    return sliced.repartition(tasks, *by, "_slice").drop("_slice")


def write_planned(df: DataFrame, path: str, by=SILVER_PARTITIONS, rows_per_file: int = ROWS_PER_FILE,
                  name: str | None = None) -> None:
    """Add rows to a Parquet table with as few files per folder as their number allows.

    It reads ``df`` twice.  On a mounted file system the tasks write the files
    themselves (see ``sinks.folders``), elsewhere Spark's writer does.
    """
    if local_path(df.sparkSession, path):
        sliced, tasks = _sliced(df, by, rows_per_file)
        write_folders(sliced, path, by, tasks, rows_per_file, name)
    else:
        planned_files(df, by, rows_per_file).write.mode("append").option("maxRecordsPerFile", rows_per_file) \
            .partitionBy(*by).parquet(path)


def append_partitioned(df: DataFrame, path: str, by=SILVER_PARTITIONS, planned: bool = False) -> None:
    """Append rows to a Parquet table laid out by ``by`` (Silver layout).

    ``planned=True`` plans the files of each folder from its row count
    (``write_planned``); it reads ``df`` more than once, so use it for
    materialised input.  Otherwise adaptive rebalancing sizes the write tasks.
    """
    if planned:
        write_planned(df, path, by)
    else:
        _balanced(df, by).write.mode("append").partitionBy(*by).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, by=("report_date",),
                          dynamic: bool = False) -> None:
    """Replace a partitioned table.

    ``dynamic=False`` replaces the whole table; ``dynamic=True`` replaces only
    the partitions present in ``df`` and leaves the others untouched.
    """
    mode = "dynamic" if dynamic else "static"
    by_bounded_folders(df, by).write.mode("overwrite").option("partitionOverwriteMode", mode) \
        .partitionBy(*by).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, by=()) -> None:
    w = df.write.mode("append")
    if by:
        w = w.partitionBy(*by)
    w.parquet(path)


def publish_messages(messages: DataFrame, fmt: str = "kafka",
                     options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Write ``key, value, headers`` rows as topic messages.

    With ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``topic``.  Any
    file format keeps the same columns (useful where no broker exists).
    """
    w = messages.select("key", "value", "headers").write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        w.save()
    else:
        w.mode("append").save(path)
