"""Registers of stations and their local days, on made-up messages."""

from datetime import date, timedelta

from meteolake.operators.stations import city_registry, local_daily_weather
from rows import BASE, messages, payload

DAY = 1704067200  # 2024-01-01T00:00Z


def station(name="Kyiv", dt=DAY, temp=1.0, zone=7200, lat=50.5, wind=3.0, **extra):
    return payload(name, dt, temp, id=7, timezone=zone, coord={"lat": lat, "lon": 30.5}, sys={"country": "UA"},
                   wind={"speed": wind}, visibility=900, **extra)


def test_registry_follows_the_newest_observation(spark):
    early = messages(spark, [station("New", DAY + 60, lat="NaN"), station(""), payload("No id")])
    late = messages(spark, [station("Old", DAY)], 10, ts=BASE + timedelta(hours=5))
    row, = city_registry(early.union(late)).collect()
    assert (row.city_id, row.name, row.country, row.latitude, row.longitude) == (7, "New", "UA", None, 30.5)
    assert row.utc_offset_seconds == 7200 and row.last_seen - row.first_seen == timedelta(hours=5)


def test_local_days_count_each_observation_once(spark):
    rows = messages(spark, [station(temp=1.0), station(temp=5.0), station(dt=DAY + 60, temp=99.0, wind=float("nan")),
                            station(dt=DAY + 23 * 3600), station(dt=2 ** 63 - 1, cod=404), "{"])
    found = {r.local_date: r for r in local_daily_weather(rows).collect()}
    assert set(found) == {date(2024, 1, 1), date(2024, 1, 2)}
    first = found[date(2024, 1, 1)]
    assert (first.city, first.observations, first.min_temp, first.mean_temp) == ("Kyiv", 2, 5.0, 5.0)
    assert (first.max_wind_speed, first.min_visibility, first.mean_pressure) == (3.0, 900, None)


def test_empty_topic(spark):
    assert city_registry(messages(spark, [])).isEmpty() and local_daily_weather(messages(spark, [])).isEmpty()
