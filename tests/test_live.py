"""Served tables kept by streams: any order of arrival and any restart give the same result.

All messages are made up for the tests.
"""

import random
from datetime import timedelta

import pytest

import rows
from meteolake.operators import live
from meteolake.session import use_utc
from meteolake.sources.messages import read_message_stream
from meteolake.streaming import gate, live as jobs


@pytest.fixture
def topic(spark, tmp_path):
    """Writes messages as further files of a stored topic, read one file per micro-batch."""
    use_utc(spark)

    class Topic:
        def add(self, number, sent):
            parts = [rows.messages(spark, [value], start_offset=offset, ts=rows.BASE + timedelta(minutes=minute))
                     for offset, minute, value in sent]
            frame = parts[0]
            for part in parts[1:]:
                frame = frame.union(part)
            frame.coalesce(1).write.parquet(str(tmp_path / "topic" / str(number)))

        def read(self):
            return read_message_stream(spark, "parquet", {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
                                       str(tmp_path / "topic"))
    return Topic()


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _sorted(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def _sent():
    """Offset, minute of arrival and value of 40 messages of three cities over two days."""
    choose = random.Random(1)
    sent = []
    for offset in range(40):
        city, minute = choose.choice(["A", "A", "B", "C"]), choose.randrange(2880)
        sent.append((offset, minute, rows.payload(city, 1704067200 + 60 * choose.randrange(20), float(offset))))
    return sent + [(40, 2900, '{"cod": 404}'), (41, 5, "no document"), (42, 6, rows.payload("")), (43, 7, rows.payload(None))]


def test_conditions_do_not_depend_on_order_or_restarts(spark, topic, tmp_path):
    sent = _sent()
    random.Random(2).shuffle(sent)
    for number in range(4):
        topic.add(number, sent[number::4])
        _run(jobs.current_conditions_job(topic.read(), str(tmp_path / "t"), str(tmp_path / "c"), available_now=True))
    # A run without a checkpoint of its own reads everything again and changes nothing.
    _run(jobs.current_conditions_job(topic.read(), str(tmp_path / "t"), str(tmp_path / "other"), available_now=True))
    served = jobs.read_served(spark, str(tmp_path / "t"), live.CONDITIONS)
    messages = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "topic"))
    assert _sorted(served) == _sorted(live.latest_conditions(live.observed_conditions(messages)))
    assert {r.city for r in served.collect()} == {"A", "B", "C"}


def test_a_silent_city_gives_one_alarm_without_a_message_of_its_own(spark, topic, tmp_path):
    args = [str(tmp_path / n) for n in ("t", "alarms", "c")]
    topic.add(0, [(0, 0, rows.payload("A")), (1, 10, rows.payload("B"))])
    _run(jobs.silent_city_job(topic.read(), *args, available_now=True))
    for number, minute in enumerate((180, 181, 400), 1):  # at exactly three hours nothing is late
        topic.add(number, [(number + 1, minute, '{"cod": 404}')])
        _run(jobs.silent_city_job(topic.read(), *args, available_now=True))
    alarms = spark.read.parquet(args[1])
    assert sorted((r.city, r.last_message_at.minute, r.resumed_at) for r in alarms.collect()) == [("A", 0, None), ("B", 10, None)]
    topic.add(9, [(9, 500, rows.payload("A"))])
    _run(jobs.silent_city_job(topic.read(), *args, available_now=True))
    assert spark.read.parquet(args[1]).count() == 2
    found = live.silences(jobs.read_served(spark, args[0], live.SPANS), jobs.QUIET).collect()
    assert {r.city: r.resumed_at is not None for r in found} == {"A": True, "B": False}


def test_silences_do_not_depend_on_order(spark):
    sent = _sent()
    frames = []
    for run in range(2):
        random.Random(run).shuffle(sent)
        spans = spark.createDataFrame([], live.SPANS)
        for part in range(3):
            batch = None
            for offset, minute, value in sent[part::3]:
                one = rows.messages(spark, [value], offset, ts=rows.BASE + timedelta(minutes=minute))
                batch = one if batch is None else batch.union(one)
            joined = live.joined_spans(live.message_spans(batch).unionByName(spans), "3 HOURS")
            spans = spark.createDataFrame(joined.collect(), live.SPANS)
        frames.append(_sorted(live.silences(spans, "3 HOURS")))
    assert frames[0] == frames[1] and frames[0]


def test_minutes_are_judged_whole_however_they_arrive(spark, topic, tmp_path):
    good, bad = rows.payload("A"), rows.payload("B", temp=99.0)
    topic.add(0, [(0, 0, good), (1, 1, good), (2, 2, good)])
    topic.add(1, [(3, 1, bad), (4, 2, '{"cod": 500}'), (5, 3, "no document"), (6, 4, rows.payload(""))])
    gated = gate.GatedStream(spark, *[str(tmp_path / n) for n in ("silver", "quarantine", "verdicts", "held")])
    _run(gated.start(topic.read(), str(tmp_path / "c"), available_now=True))
    gated.finish()
    gated.finish()
    expected = {0: "silver", 1: "quarantine", 2: "silver", 3: "quarantine", 5: "quarantine", 6: "silver"}
    found = gated.routed_messages().collect()
    assert {r.offset: r.destination for r in found} == expected and len(found) == len(expected)
    assert {r.city for r in found if r.offset == 6} == {""}
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == 5


def test_a_running_gate_judges_minutes_once_they_are_over(spark, topic, tmp_path):
    gated = gate.GatedStream(spark, *[str(tmp_path / n) for n in ("silver", "quarantine", "verdicts", "held")],
                             delay="1 minute")
    for number, minute in enumerate((0, 0, 1, 2, 7)):
        topic.add(number, [(number, minute, rows.payload("A"))])
        _run(gated.start(topic.read(), str(tmp_path / "c"), available_now=True))
    assert sorted(r.offset for r in gated.routed_messages().collect()) == [0, 1, 2, 3]
    gated.finish()
    assert gated.routed_messages().count() == 5


def test_a_judgement_that_is_run_again_replaces_its_files(spark, tmp_path):
    gated = gate.GatedStream(spark, *[str(tmp_path / n) for n in ("silver", "quarantine", "verdicts", "held")])
    minute = rows.messages(spark, [rows.payload(c, temp=n * 1.0) for c in "AB" for n in range(20)])
    for _ in range(2):
        gated._judge(minute, "step")
    assert sorted(r.offset for r in gated.routed_messages().collect()) == list(range(40))
    written = [p.name for p in (tmp_path / "silver").rglob("*") if p.is_file()]
    assert len(written) == 2 and all(name.endswith(".parquet") for name in written)  # no checksum files, which take long
