"""Row-level edge cases of message parsing, the monitor and the drop audit."""

import rows
from meteolake.operators.topic import dropped_messages
from meteolake.operators.transforms import (
    filter_success, flatten_observations, monitor_lines, parse_messages,
)


def _silver(spark, values):
    return flatten_observations(filter_success(parse_messages(rows.messages(spark, values), keep=())))


def test_edge_cases_of_the_ungated_stream(spark):
    cases = {
        "extra": rows.payload("A", 1, 5.0, extra_field=1),
        "int_temp": '{"name":"B","dt":1,"main":{"temp":5,"humidity":1},"weather":[],"cod":200}',
        "bounds": rows.payload("C", 1, 70.0),
        "no_main": '{"name":"D","dt":1,"weather":[{"description":"x"}],"cod":200}',
        "frac_humidity": '{"name":"E","dt":1,"main":{"temp":1.0,"humidity":55.5},"cod":200}',
        "string_temp": '{"name":"F","dt":1,"main":{"temp":"12.5","humidity":1},"cod":200}',
        "two_weather": '{"name":"G","dt":1,"main":{"temp":1.0,"humidity":1},'
                       '"weather":[{"description":"first"},{"description":"second"}],"cod":200}',
        "no_dt": '{"name":"H","main":{"temp":1.0,"humidity":1},"cod":200}',
        "cod404": rows.payload("I", 1, 1.0, cod=404),
        "cod_string": '{"name":"J","dt":1,"cod":"200"}',
        "truncated": '{"name":"K","dt":1,"cod":200',
    }
    out = {r.city: r for r in _silver(spark, list(cases.values())).collect()}
    assert set(out) == {"A", "B", "C", "D", "E", "F", "G", "H"}
    assert out["B"].temperature == 5.0 and out["B"].sky_condition is None
    assert out["D"].temperature is None and out["D"].humidity is None and out["D"].sky_condition == "x"
    assert out["E"].humidity is None and out["E"].temperature == 1.0
    assert out["F"].temperature is None and out["F"].humidity == 1
    assert out["G"].sky_condition == "first"
    assert out["H"].actual_weather_time is None


def test_parse_keeps_every_message(spark):
    msgs = rows.messages(spark, [rows.payload(), "not json", b"\xff\xfe", None, "[1]", ""])
    parsed = parse_messages(msgs).collect()
    assert len(parsed) == 6
    assert parsed[0].name == "Kyiv" and parsed[0].main.temp == 10.0
    assert all(r.name is None and r.cod is None for r in parsed[1:])


def test_dropped_messages_reasons(spark):
    msgs = rows.messages(spark, [rows.payload(cod=200), rows.payload(cod=404),
                                 '{"cod":"404","message":"x"}', "{broken", b"\xff",
                                 '{"name":"A"}', '{"cod":429, "main":{"temp":NaN}}'])
    got = sorted((r.offset, r.reason, r.status_text) for r in dropped_messages(msgs).collect())
    assert got == [(1, "bad_status", "404"), (2, "bad_status", "404"), (3, "unparseable", None),
                   (4, "unparseable", None), (5, "bad_status", None), (6, "bad_status", "429")]


def test_monitor_never_fails(spark):
    msgs = rows.messages(spark, [rows.payload("Kyiv", 1704067200, 10.5),
                                 '{"dt":0,"main":{}}', "garbage", '{"name":"","dt":60}',
                                 '{"name":"N","main":{"temp":NaN},"dt":3661}'])
    lines = [r.line for r in monitor_lines(parse_messages(msgs)).orderBy("offset").collect()]
    assert lines == ["Kyiv | 10.5°C | 00:00:00", "Unknown city | ??°C | no time",
                     "Unknown city | ??°C | no time", " | ??°C | 00:01:00", "N | NaN°C | 01:01:01"]


def test_city_alias_map(spark):
    from meteolake.operators.api import city_alias_map
    # Made-up poll results: three spellings of one city and one unrelated failure.
    rows_ = [(1, "Kyiv", 200, rows.payload("Kyiv")), (2, " kyiv\t", 200, rows.payload("Kyiv")),
             (3, "Kyiv", 200, rows.payload("Kyiv")), (4, "Kyiv", 200, rows.payload("Kiev")),
             (5, "Lviv", 404, '{"cod":"404","message":"city not found"}'),
             (6, "Lviv", 200, '{"name": 5}')]
    df = spark.createDataFrame(rows_, "request_id bigint, city_query string, status int, body string")
    got = {r.city_query: (r.canonical_name, r.responses, r.name_variants, r.canonical_share)
           for r in city_alias_map(df).collect()}
    assert got == {"Kyiv": ("Kyiv", 3, 2, 2 / 3), " kyiv\t": ("Kyiv", 1, 1, 1.0)}


def test_arrival_counts_lateness_is_exact(spark):
    from datetime import datetime, timedelta, timezone

    from meteolake.operators.topic import arrival_counts
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    dt = int(t.timestamp())
    msgs = rows.messages(spark, [rows.payload(dt=dt)], ts=t + timedelta(seconds=3600, microseconds=1)) \
        .unionByName(rows.messages(spark, [rows.payload(dt=dt)], ts=t + timedelta(seconds=3600))) \
        .unionByName(rows.messages(spark, [rows.payload(dt=dt, cod=404)], ts=t + timedelta(hours=5)))
    r = arrival_counts(parse_messages(msgs, keep=("timestamp",))).collect()[0]
    assert (r.messages, r.kept, r.late) == (3, 2, 1)


def test_text_that_is_not_exactly_one_object_is_null(spark):
    good = rows.payload()
    # Deliberately corrupted texts, made up for the test.
    bad = [good + " junk", good + good, f"{good},{good}", f"[{good}]", good[:-5], "", "null", "7"]
    found = [r["name"] for r in parse_messages(rows.messages(spark, [good, *bad])).orderBy("offset").collect()]
    assert found == ["Kyiv"] + [None] * len(bad)


def test_quoted_nan_is_text_and_bare_nan_a_number(spark):
    quoted, bare = rows.payload(temp="NaN"), rows.payload(temp=float("nan"))
    found = [r["main"] for r in parse_messages(rows.messages(spark, [quoted, bare])).orderBy("offset").collect()]
    assert found[0]["temp"] is None and found[0]["humidity"] == 50
    assert found[1]["temp"] != found[1]["temp"]


def test_names_and_descriptions_of_another_type_are_null(spark):
    values = [rows.payload(name=123, sky=7), rows.payload(name={"a": 1}, sky=None), rows.payload(name="123", sky="7")]
    found = parse_messages(rows.messages(spark, values)).orderBy("offset").collect()
    assert [(r.name, r.weather[0].description) for r in found] == [(None, None), (None, None), ("123", "7")]


def test_error_messages_come_from_whole_objects_only(spark):
    from meteolake.operators.api import failed_responses
    # Made-up error bodies.
    bodies = ['{"message":"m"}', '{"message":"m"} junk', '{"message":5}', "<html>", "[]", None, "{}"]
    polls = spark.createDataFrame([(i, "A", 500, b) for i, b in enumerate(bodies)],
                                  "request_id long, city_query string, status int, body string")
    assert [r.message for r in failed_responses(polls).orderBy("request_id").collect()] == ["m", None, "5"] + [None] * 4
