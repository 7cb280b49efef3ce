"""Jobs that change several tables: stopped anywhere, the next run completes them.

All rows are made up for the tests.
"""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

import rows
from meteolake.operators.aggregates import observation_versions
from meteolake.operators.matching import nearest_places
from meteolake.operators.transforms import union_silver_feeds
from meteolake.plans.api import polls_to_daily_gold_job
from meteolake.schemas import  SILVER_STREAM_SCHEMA
from meteolake.session import use_utc


def _keys(spark, path):
    return sorted(r.object_key[4] for r in spark.read.parquet(path).select("object_key").collect())


def _silver(spark, part):
    """Days of readings with repeats, nulls, NaN and a value of three decimals."""
    values = [1.25, None, float("nan"), 3.333, -7.5]
    sent = [("A" if i % 3 else None, values[(i * part) % 5], i % 4 or None, "x",
             rows.BASE + timedelta(hours=i * part) if i % 7 else None, rows.BASE, 2024, 1, 1) for i in range(60)]
    return spark.createDataFrame(sent + sent[:5], SILVER_STREAM_SCHEMA)


def test_the_batch_route_can_be_run_again(spark, tmp_path):
    use_utc(spark)
    at = datetime(2024, 1, 1, 10, 0, 5, tzinfo=timezone.utc)
    polls = spark.createDataFrame([
        (1, "A", at, 200, rows.payload("A", temp=4.0), 1), (2, "B", at, 200, rows.payload("", temp=6.0), 1),
        (3, "C", at + timedelta(hours=1), 200, rows.payload("C", temp=99.0), 1), (4, "D", at, 404, "{}", 1),
    ], "request_id long, city_query string, requested_at timestamp, status int, body string, elapsed_ms int")
    runs = [polls_to_daily_gold_job(spark, polls, str(tmp_path / "lake")).collect() for _ in range(2)]
    assert sorted((r.city, r.avg_temp, r.measurements_count) for r in runs[0]) == [("", 6.0, 1), ("A", 4.0, 1)]
    assert sorted(runs[0]) == sorted(runs[1])


def test_versions_of_an_observation_follow_its_changes(spark):
    use_utc(spark)
    sent = [(0, 1.0), (1, 1.0), (2, None), (2, 3.0), (3, float("nan")), (4, float("nan")), (5, 1.0)]
    silver = spark.createDataFrame([("A", t, 1, None, rows.BASE, rows.BASE + timedelta(hours=h), 2024, 1, 1) for h, t in sent]
                                   + [(None, 1.0, 1, None, rows.BASE, rows.BASE, 2024, 1, 1)], SILVER_STREAM_SCHEMA)
    found = observation_versions(silver).orderBy("version").collect()
    assert [(r.version, str(r.temperature), r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in found] == \
        [(1, "1.0", 0, 2), (2, "3.0", 2, 3), (3, "nan", 3, 5), (4, "1.0", 5, None)]


@pytest.mark.parametrize("count", [1, 3, 60])
def test_nearest_places_equal_brute_force(spark, count):
    choose = random.Random(count)
    # A dense cluster, a lone place, and places on both sides of the 180th meridian.
    where = [(choose.uniform(49, 51), choose.uniform(29, 31)) for _ in range(count)]
    if count > 3:
        where[:5] = [(0.0, 179.9), (0.0, -179.9), (0.5, 179.5), (-89.0, 10.0), (0.0, -179.9)]
    places = spark.createDataFrame([(i, *p) for i, p in enumerate(where)], "id long, latitude double, longitude double")

    def apart(a, b):
        (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
        return math.asin(min(1, math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2)))

    expected = {(i, j) for i, a in enumerate(where)
                for j in sorted((j for j in range(count) if j != i), key=lambda j: (round(apart(a, where[j]), 12), j))[:3]}
    assert {tuple(r) for r in nearest_places(places).collect()} == expected
