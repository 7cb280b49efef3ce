"""Joins of observations that lie near each other in time or space."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import cut_lineage


def distinct_observations(silver: DataFrame, time_col: str) -> DataFrame:
    """One row (city, at, temperature) per city and time, with the highest temperature reported."""
    temperature = F.col("temperature")
    return silver.where(F.col("city").isNotNull() & F.col(time_col).isNotNull()) \
        .groupBy("city", F.col(time_col).alias("at")).agg(F.max(F.when(~F.isnan(temperature), temperature)).alias("temperature"))


def match_nearest(left: DataFrame, right: DataFrame, seconds: int) -> DataFrame:
    """Each observation of ``left`` with the nearest of ``right`` in the same city.

    Both hold distinct (city, at) with a temperature.  A match is at most
    ``seconds`` away, before or after; of two equally near ones the earlier
    counts.  Time is cut into buckets of that length, so a match lies in the
    same bucket or a neighbouring one, and the join is an equality of city and
    bucket: it spreads over all tasks, however many rows a city has.
    Observations without a match keep nulls.
    """
    width = seconds * 1_000_000
    bucket = F.floor(F.unix_micros("at") / F.lit(width))
    near = right.select("city", bucket.alias("bucket"), F.col("at").alias("match_at"), F.col("temperature").alias("match_temperature"))
    # Of a bucket before or after its own, an observation can only match the last or the first.
    ends = near.groupBy("city", "bucket").agg(
        *[pick(F.struct("match_at", "match_temperature")).alias(name) for name, pick in (("first", F.min), ("last", F.max))])
    seen = left.withColumn("bucket", bucket)
    distance = F.abs(F.unix_micros("at") - F.unix_micros("match_at"))
    found = [seen.join(near, ["city", "bucket"])]
    for step, end in ((-1, "last"), (1, "first")):
        beside = ends.select("city", (F.col("bucket") - step).alias("bucket"), f"{end}.*")
        found.append(seen.join(beside, ["city", "bucket"]))
    best = found[0].unionByName(found[1]).unionByName(found[2]).where(distance <= width).groupBy("city", "at") \
        .agg(F.min(F.struct(distance.alias("distance"), "match_at", "match_temperature")).alias("match"))
    return left.join(best, ["city", "at"], "left") \
        .select("city", "at", "temperature", "match.match_at", "match.match_temperature")


def nearest_places(places: DataFrame, wanted: int = 3) -> DataFrame:
    """The nearest other places of each: (id, neighbour_id), equal distances to the smaller id.

    ``places`` has a distinct ``id`` with ``latitude`` and ``longitude``.  They
    are points on the unit sphere, where a straight line ranks like the way along
    the surface, also across the 180th meridian.  Space is cut into cells, and a
    place is compared with those of its own and the adjoining cells.  Whoever has
    enough neighbours within one cell's width is done; the others go on with
    cells of double width, until a cell holds the whole sphere.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = cut_lineage(places.select("id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                                       F.sin(lat).alias("z")))
    count = points.count()
    width = math.sqrt(8 * (wanted + 1) / max(1, count))
    left, found = points, None
    while True:
        def cell(axis: str) -> Column:
            return F.floor(F.col(axis) / F.lit(width))

        around = F.sequence(F.lit(-1), F.lit(1))
        others = points.select(F.col("id").alias("neighbour_id"), *[F.col(a).alias(f"n_{a}") for a in "xyz"],
                               *[cell(a).alias(f"c_{a}") for a in "xyz"])
        asking = left
        for axis in "xyz":
            asking = asking.withColumn("step", F.explode(around)).withColumn(f"c_{axis}", cell(axis) + F.col("step")).drop("step")
        apart = F.sqrt(sum(((F.col(a) - F.col(f"n_{a}")) ** 2 for a in "xyz"), F.lit(0.0)))
        ranked = asking.join(others, [f"c_{a}" for a in "xyz"]).where("id != neighbour_id") \
            .select("id", "neighbour_id", apart.alias("distance")) \
            .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour_id"))) \
            .where(F.col("rank") <= wanted)
        everywhere = width >= 2
        if not everywhere:  # farther ones might lie outside the cells seen
            ranked = ranked.withColumn("sure", F.count_if(F.col("distance") <= width).over(Window.partitionBy("id"))) \
                .where(F.col("sure") == wanted)
        near = cut_lineage(ranked.select("id", "neighbour_id"))
        found = near if found is None else found.unionByName(near)
        left = left.join(near.select("id").distinct(), "id", "left_anti")
        if everywhere or left.isEmpty():
            return found
        width *= 2


def neighbour_means(daily: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each place's daily mean beside the unweighted mean of its neighbours on the same date.

    ``daily`` has (city_id, local_date, mean_temp).  Days on which the place or
    all of its neighbours have no mean are left out.
    """
    known = daily.where("mean_temp IS NOT NULL").select("city_id", "local_date", "mean_temp")
    of_neighbours = known.withColumnRenamed("city_id", "neighbour_id").join(neighbours, "neighbour_id") \
        .groupBy(F.col("id").alias("city_id"), "local_date") \
        .agg(F.avg("mean_temp").alias("neighbour_mean"), F.count("*").cast("int").alias("neighbours"))
    return known.join(of_neighbours, ["city_id", "local_date"])
