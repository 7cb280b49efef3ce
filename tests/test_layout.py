"""Near-time matching, clustered files and the ingest of landed files.

All rows are made up for the tests.
"""

import random
from datetime import timedelta

import pyarrow.parquet as pq

import rows
from meteolake.operators.matching import distinct_observations, match_nearest
from meteolake.schemas import SILVER_STREAM_SCHEMA
from meteolake.session import use_utc
from meteolake.streaming.landing import RAW_TABLE, ingest_landed_files_job


def _readings(seed, count, cities="ABC", step=37):
    choose = random.Random(seed)
    return [(choose.choice(cities), round(choose.uniform(-5, 5), 2), 50, "x",
             rows.BASE + timedelta(seconds=step * choose.randrange(count)), rows.BASE, 2024, 1, 1) for _ in range(count)]


def test_nearest_match_equals_brute_force(spark):
    use_utc(spark)
    left, right = _readings(1, 150, step=300), _readings(2, 150, step=300)
    odd = [(None, 1.0, 1, "x", rows.BASE, rows.BASE, 2024, 1, 1), ("A", float("nan"), 1, "x", None, rows.BASE, 2024, 1, 1)]
    a, b = (distinct_observations(spark.createDataFrame(side + side[:9] + odd, SILVER_STREAM_SCHEMA), "actual_weather_time")
            for side in (left, right))
    found = {(r.city, r.at): r.match_at for r in match_nearest(a, b, 600).collect()}

    def nearest(city, at):
        near = [(abs(r[4] - at), r[4]) for r in right if r[0] == city and abs(r[4] - at) <= timedelta(seconds=600)]
        return min(near)[1] if near else None

    times = {(r[0], r[4]) for r in left}
    assert {(c, t.replace(tzinfo=None)): m and m.replace(tzinfo=None) for (c, t), m in found.items()} == \
        {(c, t.replace(tzinfo=None)): (m := nearest(c, t)) and m.replace(tzinfo=None) for c, t in times}
    assert None in found.values() and len(set(found.values())) > 50


def test_files_are_ingested_once_and_archived(spark, tmp_path):
    use_utc(spark)
    landing = tmp_path / "landing" / "raw"
    landing.mkdir(parents=True)
    bodies = {"a é.json": rows.payload("A").encode(), "b.json": b"", "c.json": b"\xff{", "d.json": rows.payload("A").encode(),
              "e.json": b"", "f.json": rows.payload(7).encode()}

    def run():
        query = ingest_landed_files_job(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "archive"),
                                        str(tmp_path / "checkpoint"), available_now=True, files_per_trigger=2)
        query.awaitTermination()
        assert query.exception() is None

    for portion in (list(bodies)[:4], list(bodies)[4:], []):
        for name in portion:
            (landing / name).write_bytes(bodies[name])
        run()
    found = spark.read.schema(RAW_TABLE).parquet(str(tmp_path / "table")).collect()
    assert sorted((r.object_key, r.file_bytes, r.readable, r.city) for r in found) == sorted(
        (f"raw/{n}", len(b), b[:1] == b"{", "A" if n[0] in "ad" else None) for n, b in bodies.items())
    archived = {p.name: p.read_bytes() for p in (tmp_path / "archive").rglob("*.json")}
    assert len(archived) >= 4 and archived.items() <= bodies.items()
    assert not archived.keys() & {p.name for p in landing.iterdir()}


def test_rows_of_many_small_files_are_stored_together(spark, tmp_path):
    use_utc(spark)
    (tmp_path / "landing").mkdir()
    for number in range(200):
        (tmp_path / "landing" / f"{number}.json").write_text(rows.payload("A") if number % 50 else "")
    query = ingest_landed_files_job(spark, *[str(tmp_path / n) for n in ("landing", "table", "archive", "checkpoint")],
                                    available_now=True)
    query.awaitTermination()
    table = spark.read.schema(RAW_TABLE).parquet(str(tmp_path / "table"))
    assert table.count() == 200 and table.where("file_bytes = 0").count() == 4
    assert len(list((tmp_path / "table").rglob("*.parquet"))) <= 2
