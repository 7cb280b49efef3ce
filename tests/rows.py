"""Small hand-built inputs for unit tests (all values made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from meteolake.schemas import MESSAGE_SCHEMA, SILVER_STREAM_SCHEMA

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def payload(name="Kyiv", dt=1704067200, temp=10.0, humidity=50, sky="clear sky", cod=200, **extra):
    doc = {"name": name, "dt": dt, "main": {"temp": temp, "humidity": humidity},
           "weather": [{"description": sky}], "cod": cod}
    doc.update(extra)
    return json.dumps(doc)


GOLDEN = [
    # city, dt, temp, humidity, description
    ("Kyiv", 1704067200, 10.0, 50, "clear sky"),
    ("Kyiv", 1704067200, 10.0, 50, "clear sky"),
    ("Kyiv", 1704067800, 11.25, 70, "mist"),
    ("Kyiv", 1704068400, 12.0, 60, "snow"),
    ("Kyiv", 1704070800, -3.5, 80, "snow"),
    ("Lviv", 1704067200, 4.0, 90, "light rain"),
    ("Lviv", 1704153600, 6.0, 40, "few clouds"),
]


def messages(spark, values, start_offset=0, partition=0, ts=None):
    """Topic rows holding the given JSON texts (or raw bytes)."""
    rows = []
    for i, v in enumerate(values):
        b = v if isinstance(v, (bytes, type(None))) else v.encode("utf-8")
        rows.append((None, b, "observations", partition, start_offset + i, ts or BASE, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def golden_messages(spark):
    return messages(spark, [payload(c, d, t, h, s) for c, d, t, h, s in GOLDEN])


def golden_silver(spark):
    """The golden observations as Silver rows arriving five minutes later."""
    rows = []
    for c, d, t, h, s in GOLDEN:
        obs = datetime.fromtimestamp(d, tz=timezone.utc)
        ing = datetime.fromtimestamp(d + 300, tz=timezone.utc)
        rows.append((c, t, h, s, obs, ing, ing.year, ing.month, ing.day))
    return spark.createDataFrame(rows, SILVER_STREAM_SCHEMA)
