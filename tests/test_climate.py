"""Climate operators against brute-force Python on generated readings."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from meteolake.operators import climate
from meteolake.operators.normals import robust_city_normals

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _readings(spark, seed, n=400):
    """Made-up readings: few distinct temperatures so long runs occur, times
    clustered so runs cross hour boundaries, plus ties at the same time."""
    rnd = random.Random(seed)
    rows = set()
    for city in ("A", "B", "Ç ity"):
        t = T0
        for _ in range(n):
            t += timedelta(minutes=rnd.choice([0, 7, 13, 29, 61, 190]))
            rows.add((city, t, rnd.choice([1.0, 1.0, 1.0, 2.5, -3.0])))
    return spark.createDataFrame(sorted(rows), "city string, actual_weather_time timestamp, temperature double")


def _brute_runs(rows, min_length):
    out = []
    by_city = {}
    for c, t, v in rows:
        by_city.setdefault(c, []).append((t, v))
    for c, rs in by_city.items():
        rs.sort()
        start = 0
        for i in range(1, len(rs) + 1):
            if i == len(rs) or rs[i][1] != rs[start][1]:
                if i - start >= min_length:
                    out.append((c, rs[start][0], rs[i - 1][0], i - start, rs[start][1]))
                start = i
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stuck_runs_match_brute_force(spark, seed):
    df = _readings(spark, seed)
    rows = [(r.city, r.actual_weather_time, r.temperature) for r in df.collect()]
    got = sorted((r.city, r.run_start, r.run_end, r.readings, r.temperature)
                 for r in climate.stuck_sensor_runs(df, 4).collect())
    assert got == _brute_runs(rows, 4)


def test_gap_fill_matches_brute_force(spark):
    df = _readings(spark, 7, 60)
    rows = [(r.city, r.actual_weather_time, r.temperature) for r in df.collect()]
    hours = {}
    for c, t, v in rows:
        h = t.replace(minute=0, second=0, microsecond=0)
        hours.setdefault(c, {}).setdefault(h, []).append(v)
    expected = []
    for c, hs in hours.items():
        means = {h: sum(v) / len(v) for h, v in hs.items()}
        known = sorted(means)
        h = known[0]
        while h <= known[-1]:
            if h in means:
                expected.append((c, h, round(means[h], 9), False))
            else:
                prev = max(k for k in known if k < h)
                nxt = min(k for k in known if k > h)
                frac = (h - prev) / (nxt - prev)
                expected.append((c, h, round(means[prev] + (means[nxt] - means[prev]) * frac, 9), True))
            h += timedelta(hours=1)
    got = [(r.city, r.report_hour.replace(tzinfo=None), round(r.temp, 9), r.filled)
           for r in climate.gap_filled_hourly_series(df).collect()]
    expected = [(c, h.replace(tzinfo=None), v, f) for c, h, v, f in expected]
    assert sorted(got) == sorted(expected)


def test_heat_waves_and_frost_days(spark):
    days = [(d, t) for d, t in [(1, 31.0), (2, 30.0), (3, 35.5), (5, 30.0), (6, 30.0), (7, 30.0), (8, 29.9)]]
    rows = [("A", T0 + timedelta(days=d - 1, hours=12), t) for d, t in days]
    rows += [("A", T0 + timedelta(days=d - 1, hours=3), -1.0 if d < 3 else 0.0) for d, _ in days]
    df = spark.createDataFrame(rows, "city string, actual_weather_time timestamp, temperature double")
    spells = sorted((r.spell_start.day, r.spell_end.day, r.days, r.peak_temp)
                    for r in climate.heat_wave_spells(df).collect())
    assert spells == [(1, 3, 3, 35.5), (5, 7, 3, 30.0)]
    frost = climate.frost_days_per_month(df).collect()[0]
    assert (frost.days_observed, frost.frost_days) == (7, 2)


def test_missing_hours_and_jumps(spark):
    rows = [("A", T0 + timedelta(hours=h, minutes=5), float(t))
            for h, t in [(0, 1), (1, 2), (2, 15), (5, 0), (23, 0)]]
    df = spark.createDataFrame(rows, "city string, actual_weather_time timestamp, temperature double")
    m = climate.missing_hours(df).collect()[0]
    assert m.covered_hours == 5 and m.missing == [3, 4] + list(range(6, 23))
    jumps = [(r.report_hour.hour, r.change) for r in climate.sudden_temperature_jumps(df).collect()]
    assert jumps == [(2, 13.0)]


def test_robust_normals_clip_until_stable(spark):
    base = [("A", T0 + timedelta(hours=i), 10.0 + (i % 5) * 0.1) for i in range(40)]
    outlier = [("A", T0 + timedelta(hours=100), 60.0)]
    small = [("B", T0, 1.0), ("B", T0 + timedelta(hours=1), 50.0)]
    df = spark.createDataFrame(base + outlier + small, "city string, actual_weather_time timestamp, temperature double")
    got = {r.city: r for r in robust_city_normals(df).collect()}
    assert (got["A"].kept, got["A"].dropped, got["A"].rounds) == (40, 1, 1)
    assert got["A"].mean_temp == pytest.approx(10.2)
    assert (got["B"].kept, got["B"].dropped, got["B"].rounds) == (2, 0, 0)


def test_warmest_cities_keeps_ten_with_code_point_ties(spark):
    rows = [(c, T0, 5.0) for c in ["b", "a", "B", "Á", "c", "d", "e", "f", "g", "h", "i", "j"]]
    df = spark.createDataFrame(rows, "city string, actual_weather_time timestamp, temperature double")
    got = [r.city for r in climate.warmest_cities_per_day(df).orderBy("rank").collect()]
    assert got == ["B", "a", "b", "c", "d", "e", "f", "g", "h", "i"]
