"""Approximate and iterative queries against exact brute force on real tables."""

import math

import duckdb
import pytest

from meteolake.plans import api, climate, silver

READINGS = """
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM read_parquet('{p}')
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
"""


def _con():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


def _rank_ok(values, q, got):
    """``got`` is a value of the group whose rank is within 1% of q * n."""
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    target = q * n
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def test_city_month_quantiles_rank_error(spark, tables):
    groups = {}
    for city, t, temp in _con().execute(READINGS.format(p=f"{tables}/silver_stream.parquet")).fetchall():
        groups.setdefault((city, t.year, t.month), []).append(temp)
    out = climate.approx_city_month_quantiles(spark, tables).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.city, r.year, r.month)]
        assert r.readings == len(vals)
        assert _rank_ok(vals, 0.5, r.median_temp) and _rank_ok(vals, 0.95, r.p95_temp)


def test_latency_and_lag_quantiles_rank_error(spark, tables):
    con = _con()
    lat = {}
    for d, ms in con.execute(f"SELECT CAST(requested_at AS DATE), elapsed_ms FROM read_parquet("
                             f"'{tables}/api_responses.parquet') WHERE status IS NOT NULL").fetchall():
        lat.setdefault(d, []).append(ms)
    for r in api.api_latency_quantiles(spark, tables).collect():
        vals = lat[r.request_date]
        assert r.requests == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, got)
    lags = {}
    for y, m, d, lag in con.execute(
            f"SELECT year, month, day, (epoch_us(ingested_at) - epoch_us(actual_weather_time)) / 1e6 "
            f"FROM read_parquet('{tables}/silver_stream.parquet') WHERE actual_weather_time IS NOT NULL").fetchall():
        lags.setdefault((y, m, d), []).append(lag)
    for r in silver.ingestion_lag_quantiles(spark, tables).collect():
        vals = lags[(r.year, r.month, r.day)]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got)


def _clip(vals):
    kept, rounds = list(vals), 0
    while len(kept) >= 3:
        n = len(kept)
        mu = sum(kept) / n
        sd = math.sqrt(sum((v - mu) ** 2 for v in kept) / (n - 1))
        nxt = [v for v in kept if abs(v - mu) <= 3 * sd]
        if len(nxt) == n:
            break
        kept, rounds = nxt, rounds + 1
    n = len(kept)
    mu = sum(kept) / n
    sd = math.sqrt(sum((v - mu) ** 2 for v in kept) / (n - 1)) if n > 1 else None
    return mu, sd, n, len(vals) - n, rounds


def test_robust_normals_match_brute_force(spark, tables):
    groups = {}
    for city, t, temp in _con().execute(READINGS.format(p=f"{tables}/silver_stream.parquet")).fetchall():
        groups.setdefault((city, t.month), []).append(temp)
    out = {(r.city, r.month): r for r in climate.robust_city_normals(spark, tables).collect()}
    assert set(out) == set(groups)
    for key, vals in groups.items():
        mu, sd, kept, dropped, rounds = _clip(vals)
        r = out[key]
        assert (r.kept, r.dropped, r.rounds) == (kept, dropped, rounds), key
        assert r.mean_temp == pytest.approx(mu, rel=1e-9)
        assert (r.stddev_temp is None) == (sd is None)
        if sd is not None:
            assert r.stddev_temp == pytest.approx(sd, rel=1e-9)


def test_forecast_backtest_is_one_day_ahead(spark, tables):
    out = climate.next_day_temperature_forecast(spark, tables).collect()
    assert out and all(r.forecast_date.toordinal() == r.last_date.toordinal() + 1 for r in out)
    assert all(r.backtest_mae is None or r.backtest_mae >= 0 for r in out)


def test_daily_city_count_is_exact_when_small(spark, data_root):
    tables = str(data_root / "sf0.1")
    exact = dict(_con().execute(
        f"SELECT CAST(t AS DATE), count(DISTINCT city) FROM ({READINGS.format(p=tables + '/silver_stream.parquet')}) "
        f"GROUP BY 1").fetchall())
    got = {r.obs_date: r.cities for r in climate.approx_daily_city_count(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.1 * n
