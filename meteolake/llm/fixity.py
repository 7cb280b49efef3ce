"""Comparing replicas of web archives by Merkle trees.

Pages are kept as WARC records, one after the other in archives.  The records'
digests are the leaves of a tree; a node covers the offset range of up to
``FANOUT`` children and hashes it with their digests.  Equal roots prove equal
replicas.  Otherwise only the branches whose hashes differ are followed down,
so that finding a few damaged records touches a few nodes per level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake.llm.staging import staged

FANOUT = 16
ARCHIVE_RECORDS = 1024


def warc_record(url: Column, page_id: Column, content: Column) -> Column:
    """One WARC/1.1 resource record; missing values are empty."""
    text = F.coalesce(content, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(text).cast("string"),
        F.lit("\r\n\r\n"), text, F.lit("\r\n\r\n"))


def record_index(pages: DataFrame, archives: int) -> DataFrame:
    """Where each page's record lies: archive, position, offset, length, digest.

    A page's archive depends on its id alone, and records are ordered by id, so
    that replicas of the same pages are laid out alike.
    """
    record = warc_record(F.col("url"), F.col("page_id"), F.col("html"))
    records = pages.select("page_id", F.octet_length(record).cast("long").alias("length"),
                           F.sha2(record.cast("binary"), 256).alias("digest")) \
        .withColumn("archive", F.pmod(F.xxhash64("page_id"), F.lit(archives)))
    order = Window.partitionBy("archive").orderBy("page_id", "digest")
    return records.select("archive", (F.row_number().over(order) - 1).cast("long").alias("position"),
                          (F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0))
                           - F.col("length")).alias("offset"), "length", "page_id", "digest")


def _parents(nodes: DataFrame, within_archive: bool) -> DataFrame:
    """The next level: nodes of one archive joined, or whole archives."""
    up = {"position": F.expr(f"position div {FANOUT}")} if within_archive else \
        {"archive": F.expr(f"archive div {FANOUT}")}
    child = F.struct("archive", "position", "first", "last", "digest")
    content = F.transform(F.array_sort(F.collect_list("child")), lambda c: F.concat_ws(
        ":", c["archive"] % FANOUT if not within_archive else c["position"] % FANOUT, c["first"], c["last"], c["digest"]))
    return nodes.withColumn("child", child).withColumns(up).groupBy("replica", "archive", "position").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sha2(F.array_join(content, "|"), 256).alias("digest"))


def _differing(nodes: DataFrame) -> DataFrame:
    """Nodes (archive, position) that the two replicas do not have in common."""
    return nodes.groupBy("archive", "position").agg(F.count("*").alias("n"), F.min("digest").alias("low"),
                                                    F.max("digest").alias("high")) \
        .where("n != 2 or low != high").select("archive", "position")


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` departs from ``original``.

    Both are tables of pages (page_id, url, html).  Per record: its archive and
    page, offsets in both, and ``state``: damaged, missing, added, or moved for
    an intact record at another offset.  Equal replicas give no row.
    """
    archives = max(1, math.ceil(original.count() / ARCHIVE_RECORDS))
    indexes = [record_index(pages, archives).withColumn("replica", F.lit(number))
               for number, pages in enumerate((original, replica))]
    leaves = staged(indexes[0].union(indexes[1]), "records")
    level = leaves.select("replica", "archive", "position", F.col("offset").alias("first"),
                          (F.col("offset") + F.col("length")).alias("last"), "digest")
    positions = (leaves.agg(F.max("position")).first()[0] or 0) + 1
    heights = [True] * _levels(positions) + [False] * _levels(archives)
    tree = [level]
    for within_archive in heights:
        tree.append(staged(_parents(tree[-1], within_archive), "nodes"))
    wrong = _differing(tree[-1])
    for within_archive, children in zip(reversed(heights), reversed(tree[:-1])):
        parent = [F.col("archive"), F.expr(f"position div {FANOUT}")] if within_archive else \
            [F.expr(f"archive div {FANOUT}"), F.col("position")]
        below = children.withColumns({"above": parent[0], "beside": parent[1]}).join(
            wrong.toDF("above", "beside"), ["above", "beside"], "left_semi").drop("above", "beside")
        wrong = staged(_differing(below), "differing")
    found = leaves.join(wrong, ["archive", "position"], "left_semi")
    # Equal ids are told apart by their order, so that repeated pages pair up.
    turn = Window.partitionBy("replica", "archive", "page_id").orderBy("position")
    found = found.withColumn("turn", F.row_number().over(turn))
    side = lambda number, name: F.max(F.when(F.col("replica") == number, F.col(name)))
    return found.groupBy("archive", "page_id", "turn").agg(
        side(0, "offset").alias("offset"), side(1, "offset").alias("replica_offset"),
        side(0, "digest").alias("digest"), side(1, "digest").alias("replica_digest")) \
        .withColumn("state", F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added")
                    .when(F.col("digest") != F.col("replica_digest"), "damaged").otherwise("moved")).drop("turn")


def _levels(width: int) -> int:
    levels = 0
    while width > 1:
        width, levels = -(-width // FANOUT), levels + 1
    return levels
