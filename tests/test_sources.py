"""Readers: Gold with markers, topic copies; time zones."""

import rows
from meteolake.operators.transforms import (
    filter_success, flatten_observations, parse_messages,
)
from meteolake.sources.messages import read_messages


def test_topic_copy_as_batch(spark, tmp_path):
    path = str(tmp_path / "topic")
    rows.messages(spark, [rows.payload(), '{"cod":404}']).write.parquet(path)
    msgs = read_messages(spark, "parquet", path=path)
    assert filter_success(parse_messages(msgs)).count() == 1


def test_epoch_conversion_is_exact_in_a_daylight_saving_zone(spark):
    # 03:30 local time occurs twice in Europe/Kyiv on 2024-10-27.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Kyiv")
    try:
        msgs = rows.messages(spark, [rows.payload(dt=1729989000), rows.payload(dt=1729992600)])
        times = {r.actual_weather_time for r in flatten_observations(parse_messages(msgs)).collect()}
        assert len(times) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
