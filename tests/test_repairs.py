"""Repairs of topic and append table against versions that look at every offset or row."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from postlake.operators import ranges
from postlake.operators.sequence import number_versions
from postlake.plans import landing_reports, repairs
from postlake.schemas import POST_FIELDS, TOPIC_SCHEMA
from postlake.sources.tables import read_table

CLOCK = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ranges_against_every_number(spark, monkeypatch):
    monkeypatch.setattr(ranges, "STRETCH", 16)
    r = random.Random(8)
    spans = [(k, a := r.randrange(200), a + r.choice([0, 1, 3, 10, 60]), r.randrange(9)) for k in "pq" for _ in range(25)]
    spans += [("p", 400, 500, 5), ("p", 400, 450, 1), ("p", 450, 499, 2), ("q", 400, 500, 5), ("q", 400, 450, 1), ("q", 450, 500, 2), *[("q", 0, 3, 0)] * 2]
    df = spark.createDataFrame(spans, "k string, start long, end long, t int")
    first = {}
    for k, a, b, t in spans:
        for i in range(a, b):
            first[k, i] = min(first.get((k, i), t), t)
    want = [(k, a, b, t, all(first[k, i] < t for i in range(a, b))) for k, a, b, t in spans if a < b]
    got = ranges.reread_ranges(df, ["k"], "t").select("k", "start", "end", "t", "reread").collect()
    assert sorted(map(tuple, got)) == sorted(want) and {w[4] for w in want} == {True, False}
    points = spark.createDataFrame([(k, i) for k in "pqx" for i in range(0, 520, 3)], "k string, at long")
    out = ranges.outside_ranges(points, df, ["k"], "at")
    assert sorted((x["k"], x["at"]) for x in out.collect()) == [(k, i) for k in "pqx" for i in range(0, 520, 3) if (k, i) not in first]
    for g in out.groupBy("k", "gap").agg(F.min("at").alias("a"), F.max("at").alias("b")).collect():
        assert not any((g["k"], i) in first for i in range(g["a"], g["b"] + 1))


def _read(progress):
    """Offsets by micro-batch."""
    by_time = {}
    for p in progress:
        by_time.setdefault(p["timestamp"], set()).update((p["topic"], p["partition"], i) for i in range(p["start_offset"], p["end_offset"]))
    return by_time


def test_gap_fill(spark, odd_dir, scratch):
    progress, topic = read_table(spark, odd_dir, "stream_progress"), read_table(spark, odd_dir, "upload_messages")
    read = set().union(*_read(progress.collect()).values())
    positions = {(m["topic"], m["partition"], m["offset"]) for m in topic.collect()}
    rows, done = repairs.fill_gaps(topic, progress, f"{scratch}/first", CLOCK)
    assert rows.count() == len(positions - read) > 0 and {r["timestamp"] for r in rows.select("timestamp").collect()} == {dt.datetime(2026, 6, 1)}
    again, _ = repairs.fill_gaps(topic, progress.unionByName(done), f"{scratch}/second", CLOCK)
    assert again.count() == 0
    assert not set().union(*_read(done.collect()).values()) & read
    before = read_table(spark, odd_dir, "stream_store").count()
    assert repairs.append_gap_fill(spark, odd_dir, CLOCK).count() == before + rows.count()


def test_replay_removal(spark, data_root):
    folder = f"{data_root}/sf0.001"
    appended, progress = read_table(spark, folder, "stream_store"), read_table(spark, folder, "stream_progress")
    times = {r["timestamp"] for r in appended.select("timestamp").distinct().collect()} - {None}
    read = {t: offsets for t, offsets in _read(progress.collect()).items() if t in times and offsets}
    replays = {t for t, offsets in read.items() if offsets <= set().union(*(o for u, o in read.items() if u < t))}
    got = repairs.append_replay_removal(spark, folder)
    assert replays and _rows(got) == _rows(appended.filter(F.col("timestamp").isNull() | ~F.col("timestamp").isin(list(replays))).select(got.columns))


def test_versions_of_a_key_with_most_rows(spark):
    r = random.Random(4)
    rows = [("hot" if i % 5 else f"k{i}", r.randrange(50), i) for i in range(3000)] + [(None, 1, 1), (None, 1, 2)]
    got = number_versions(spark.createDataFrame(rows, "k string, a int, b int").repartition(7), "k", ["a", "b"]).collect()
    want = {}
    for k, a, b in sorted(rows, key=lambda x: x[1:]):
        want.setdefault(k, []).append((a, b))
    assert sorted(map(tuple, got), key=repr) == sorted(((k, *v, i + 1, len(vs)) for k, vs in want.items() for i, v in enumerate(vs)), key=repr)


def test_landing_zone_history(spark, odd_dir):
    versions = {}
    for o in read_table(spark, odd_dir, "landing_objects").collect():
        versions.setdefault(o["object_key"].removesuffix(".json"), []).append(((0, o["last_modified"], o["object_key"]), (None,) * 4))
    from postlake.streaming.landing import keyed_messages

    sent = {(m["timestamp"], m["partition"], m["offset"], m["topic"], m["unique_id"]) for m in keyed_messages(read_table(spark, odd_dir, "upload_messages")).collect() if m["unique_id"] is not None}
    for time, partition, offset, topic, key in sent:
        versions.setdefault(key, []).append(((1, time, partition, offset, topic), (topic, partition, offset, time)))
    want = [(k, i + 1, len(v), *row) for k, v in versions.items() for i, (_, row) in enumerate(sorted(v, key=lambda x: x[0]))]
    assert _rows(landing_reports.landing_zone_history(spark, odd_dir)) == sorted(want, key=repr)


def test_publishing_what_was_never_sent(spark, odd_dir, scratch):
    source, topic = read_table(spark, odd_dir, "source_posts"), read_table(spark, odd_dir, "upload_messages")
    from postlake.operators.messages import accepted_posts

    sent = {r["unique_id"] for r in accepted_posts(topic).collect()}
    rows = {tuple(r[f] for f in POST_FIELDS) for r in source.collect()}
    want = {r for r in rows if None not in r and -(2**31) <= r[1] < 2**31 and r[2] not in sent}
    got = repairs.publish_missing(source, topic, f"{scratch}/topic", rejects=f"{scratch}/rejects")
    assert want and _rows(got) == sorted(want, key=repr)
    published = spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/topic")
    values = [bytes(m["value"]) for m in published.collect()]
    assert sorted((tuple(json.loads(v)[f] for f in POST_FIELDS) for v in values), key=repr) == sorted(want, key=repr) and all(v.isascii() for v in values)
    assert spark.read.parquet(f"{scratch}/rejects").count() == len(rows) - len({r for r in rows if None not in r and -(2**31) <= r[1] < 2**31})
    assert repairs.publish_missing(source, topic.unionByName(published), f"{scratch}/again").count() == 0
