"""Streaming jobs: results independent of micro-batch boundaries, restarts replay nothing,
and the append streams match their SQL when the processing clock is fixed."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlake.schemas import APPEND_COLUMNS, APPEND_SCHEMA
from postlake.sinks import fs
from postlake.sinks.batch_log import BatchLog
from postlake.sources.tables import read_table
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming import append, archive, hourly, keyed, landing, pipelines, trending
from postlake.streaming.landing import LandingZone, land_topic
from postlake.streaming.positions import SeenPositions
from tests import oracle

CLOCK = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
TABLES = ["upload_messages", "landing_objects", "keyed_posts", "stream_store", "source_posts"]
SQL = Path(append.__file__).parent


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(Path(data_root) / "odd")


@pytest.fixture(scope="module")
def split_dir(spark, odd_dir, tmp_path_factory):
    """The odd tables, with the topic cut into several part files (one micro-batch each)."""
    out = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        df = read_table(spark, odd_dir, t)
        if t == "upload_messages":
            df = df.repartition(6)
        df.write.parquet(f"{out}/{t}.parquet")
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "fn",
    [landing.topic_landing, keyed.stream_keyed_upsert, hourly.hourly_category_uploads, archive.topic_archive, trending.trending_tags],
    ids=lambda f: f.__name__,
)
def test_same_result_for_any_micro_batches(spark, odd_dir, split_dir, fn):
    one = _rows(fn(spark, odd_dir))
    many = _rows(fn(spark, split_dir, max_files_per_trigger=1))
    assert one == many


def test_validated_append_with_many_micro_batches(spark, odd_dir, split_dir):
    one = _rows(append.validated_stream_append(spark, odd_dir, clock=CLOCK))
    many = _rows(append.validated_stream_append(spark, split_dir, clock=CLOCK, max_files_per_trigger=1))
    assert one == many


def test_stream_append_fixed_clock_matches_sql(spark, odd_dir):
    got = append.stream_append(spark, odd_dir, clock=CLOCK)
    oracle.assert_same(got, (SQL / "stream_append_fixed_clock.sql").read_text(), odd_dir)


def test_stream_append_shares_one_time_per_batch(spark, split_dir, scratch):
    table = BatchLog(spark, f"{scratch}/t", APPEND_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, split_dir, max_files_per_trigger=2))
    append.append_permissive(stream, table, f"{scratch}/cp")
    per_batch = table.read(with_batch=True).groupBy("batch").agg(F.countDistinct("timestamp").alias("n"))
    assert per_batch.filter(F.col("n") != 1).count() == 0
    assert per_batch.count() >= 3


def test_restart_from_checkpoint_replays_nothing(spark, split_dir, scratch):
    zone = LandingZone(spark, f"{scratch}/landing", read_table(spark, split_dir, "landing_objects"))
    logged = []
    for _ in range(2):
        stream = read_topic_stream(spark, file_topic_for_table(spark, split_dir, max_files_per_trigger=2))
        land_topic(stream, zone, f"{scratch}/landing-cp")
        logged.append(sorted(fs.list_names(spark, zone.landed.root)))
    assert logged[0] == logged[1] and len(logged[0]) >= 3

    table = BatchLog(spark, f"{scratch}/appended", APPEND_SCHEMA)
    quarantine = BatchLog(spark, f"{scratch}/quarantine", append.QUARANTINE_SCHEMA)
    counts = []
    for _ in range(2):
        stream = read_topic_stream(spark, file_topic_for_table(spark, split_dir, max_files_per_trigger=2))
        append.append_validated(stream, table, quarantine, SeenPositions(spark, f"{scratch}/seen"), f"{scratch}/append-cp", CLOCK)
        counts.append((table.read().count(), quarantine.read().count()))
    assert counts[0] == counts[1]
    assert counts[0][1] > 0


def test_stopped_jobs_go_on_and_count_copies_once(spark, odd_dir, scratch):
    """Messages that arrive again after a stop add nothing; new ones give what a single run gives."""
    messages = read_table(spark, odd_dir, "upload_messages")
    early = messages.filter("offset % 3 > 0")
    archived = BatchLog(spark, f"{scratch}/archived", archive.ARCHIVE_SCHEMA)
    uploads = BatchLog(spark, f"{scratch}/uploads", hourly.UPLOADS_SCHEMA)
    tag_days = BatchLog(spark, f"{scratch}/tag_days", trending.TAG_DAYS_SCHEMA)
    for arrived in (early, messages):
        arrived.coalesce(1).write.mode("append").parquet(f"{scratch}/upload_messages.parquet")
        stream = lambda: read_topic_stream(spark, file_topic_for_table(spark, scratch, max_files_per_trigger=1))
        archive.archive_topic(stream(), archived, SeenPositions(spark, f"{scratch}/seen-1"), f"{scratch}/cp-1")
        hourly.count_uploads(stream(), uploads, SeenPositions(spark, f"{scratch}/seen-2"), f"{scratch}/cp-2")
        trending.collect_tag_days(stream(), tag_days, f"{scratch}/cp-3")
    assert archived.read(with_batch=True).select("batch").distinct().count() == 2
    assert _rows(archived.read()) == _rows(archive.topic_archive(spark, odd_dir))
    assert _rows(hourly.uploads_report(uploads)) == _rows(hourly.hourly_category_uploads(spark, odd_dir))
    assert _rows(trending.rank_gains(tag_days.read())) == _rows(trending.trending_tags(spark, odd_dir))


def test_keyed_and_dual_streams_go_on_after_a_stop(spark, odd_dir, scratch):
    """Stopped, given more messages and started again, they hold what a single run gives."""
    messages = read_table(spark, odd_dir, "upload_messages")
    zone = LandingZone(spark, f"{scratch}/zone", read_table(spark, odd_dir, "landing_objects"))
    changes, rejects = BatchLog(spark, f"{scratch}/changes", keyed.TRACKED_SCHEMA), BatchLog(spark, f"{scratch}/rejects", landing.REJECT_SCHEMA)
    appended = BatchLog(spark, f"{scratch}/appended", APPEND_SCHEMA)
    for part in (messages.filter("offset % 3 > 0"), messages.filter("offset % 3 = 0")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/upload_messages.parquet")
        stream = lambda: read_topic_stream(spark, file_topic_for_table(spark, scratch, max_files_per_trigger=1))
        keyed.upsert_topic(stream(), changes, rejects, f"{scratch}/cp-1")
        pipelines.feed_both(stream(), zone, appended, f"{scratch}/cp-2", CLOCK)
    assert changes.read(with_batch=True).select("batch").distinct().count() == 2
    assert _rows(keyed.current_rows(read_table(spark, odd_dir, "keyed_posts"), changes.read())) == _rows(keyed.stream_keyed_upsert(spark, odd_dir))
    assert _rows(zone.read().select("unique_id", "body", "partition", "offset", "timestamp")) == _rows(landing.topic_landing(spark, odd_dir))
    before = read_table(spark, odd_dir, "stream_store").select(APPEND_COLUMNS)
    assert _rows(before.unionByName(appended.read())) == _rows(append.stream_append(spark, odd_dir, clock=CLOCK))


def test_landed_messages_beat_copies_from_the_future(spark, odd_dir, scratch):
    """An object copy dated 2099 loses to a message of the same post (both made up)."""
    post = lambda title: '{"unique_id": "p", "title": "%s"}' % title
    for t in ("landing_objects", "keyed_posts", "upload_messages"):
        df = read_table(spark, odd_dir, t).limit(0)
        if t == "landing_objects":
            rows = [("p.json", post("old"), dt.datetime(2020, 1, 1), 1), ("p (1).json", post("future"), dt.datetime(2099, 1, 1), 1)]
            df = df.unionByName(spark.createDataFrame(rows, df.schema))
        if t == "upload_messages":
            df = df.unionByName(spark.createDataFrame([(None, post("sent").encode(), "t", 0, 5, dt.datetime(2021, 1, 1), 0)], df.schema))
        df.coalesce(1).write.parquet(f"{scratch}/{t}.parquet")
    assert [r["title"] for r in pipelines.topic_to_keyed_table(spark, scratch).collect()] == ["sent"]


def test_trending_tags_match_brute_force(spark, odd_dir):
    import re
    from collections import defaultdict

    from postlake.operators.messages import accepted_posts

    posts = defaultdict(set)
    for r in accepted_posts(read_table(spark, odd_dir, "upload_messages")).select(F.unix_micros("timestamp").alias("us"), "tag_list", "unique_id").collect():
        for tag in re.split(r",[ \t\n\v\f\r]*", r["tag_list"]):
            posts[r["us"] // 86_400_000_000, tag].add(r["unique_id"])
    want = []
    for day in {d for d, _ in posts}:
        gains = sorted((len(posts.get((day - 1, t), ())) - len(p), t.encode(), len(p)) for (d, t), p in posts.items() if d == day)
        want += [(dt.date(1970, 1, 1) + dt.timedelta(day), i + 1, t.decode(), n, -g) for i, (g, t, n) in enumerate(gains[:20])]
    assert _rows(trending.trending_tags(spark, odd_dir)) == sorted(want, key=repr)
