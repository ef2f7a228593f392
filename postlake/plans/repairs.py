"""Repairs of the topic and of the append table after outages and restarts.

The progress log has a row for each micro-batch and partition, with the offsets that it read. Missing and repeated
work is found from it, not from the content of the rows: a post may rightly be sent, and appended, more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.codec import encode_post
from postlake.operators.messages import POSITION, accepted_posts
from postlake.operators.ranges import outside_ranges, reread_ranges
from postlake.plans.source_reports import validate_source
from postlake.schemas import APPEND_COLUMNS, POST_FIELDS
from postlake.session import run_dir, written
from postlake.sinks.topic import publish
from postlake.sources.tables import SOURCE_POSTS, STREAM_PROGRESS, STREAM_STORE, UPLOAD_MESSAGES, read_table
from postlake.streaming.append import enrich_permissive
from postlake.streaming.common import clock_column

PARTITION = ["topic", "partition"]


def read_ranges(progress: DataFrame) -> DataFrame:
    """The progress log with its offsets as ``start`` and ``end``."""
    return progress.select("timestamp", "topic", F.col("partition").cast("int").alias("partition"), F.col("start_offset").alias("start"), F.col("end_offset").alias("end"))


def unread_messages(topic: DataFrame, progress: DataFrame) -> DataFrame:
    """Positions in ``topic`` that no range of ``progress`` has, each once, with the ``gap`` they lie in."""
    return outside_ranges(topic.select(POSITION).distinct(), read_ranges(progress), PARTITION, "offset")


def fill_gaps(topic: DataFrame, progress: DataFrame, target: str, clock: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows for the append table, rows for the progress log) of all messages that no micro-batch has read.

    Both are written below ``target`` first. A log that has the new ranges leaves nothing to fill.
    """
    unread = written(unread_messages(topic, progress), f"{target}/unread")
    ranges = unread.groupBy(*PARTITION, "gap").agg(F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))
    ranges = ranges.select(clock_column(clock).alias("timestamp"), "topic", F.col("partition").cast("long").alias("partition"), "start_offset", "end_offset")
    messages = topic.join(unread.select(POSITION), POSITION, "left_semi").dropDuplicates(POSITION)
    rows = written(enrich_permissive(messages, clock), f"{target}/appended")
    return rows, written(ranges, f"{target}/progress")


def append_gap_fill(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """The append table with a row for every message that the stream missed, stamped with ``clock`` (default: now)."""
    progress, topic = read_table(spark, data_dir, STREAM_PROGRESS), read_table(spark, data_dir, UPLOAD_MESSAGES)
    rows, _ = fill_gaps(topic, progress, run_dir(spark, "append_gap_fill"), clock)
    return read_table(spark, data_dir, STREAM_STORE).select(APPEND_COLUMNS).unionByName(rows)


def replayed_batches(appended: DataFrame, progress: DataFrame) -> DataFrame:
    """``timestamp`` of each micro-batch in ``appended`` that read only offsets which earlier ones had read."""
    batches = appended.select("timestamp").filter("timestamp is not null").distinct()
    ranges = read_ranges(progress).join(batches, "timestamp", "left_semi")
    known = reread_ranges(ranges, PARTITION, "timestamp")
    return known.groupBy("timestamp").agg(F.every("reread").alias("replay")).filter("replay").select("timestamp")


def append_replay_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append table without the micro-batches that a restart without checkpoint appended again.

    The removed rows go to an archive table. Micro-batches that re-read only some of their offsets stay.
    """
    out = run_dir(spark, "append_replay_removal")
    appended = read_table(spark, data_dir, STREAM_STORE).select(APPEND_COLUMNS)
    replays = written(replayed_batches(appended, read_table(spark, data_dir, STREAM_PROGRESS)), f"{out}/replays")
    appended.join(replays, "timestamp", "left_semi").select(APPEND_COLUMNS).write.parquet(f"{out}/removed")
    return written(appended.join(replays, "timestamp", "left_anti").select(APPEND_COLUMNS), f"{out}/appended")


def publish_missing(source: DataFrame, topic: DataFrame, target: str, name: str = "post_uploads", rejects: str | None = None) -> DataFrame:
    """Publish to ``target`` each different valid row of ``source`` whose post has no accepted message in ``topic``.

    Returns these rows. Invalid ones go to ``rejects`` with the reason.
    """
    spark = source.sparkSession
    checked = written(validate_source(source.select(POST_FIELDS).distinct()), run_dir(spark, "checked_source"))
    if rejects:
        checked.filter("reason is not null").write.parquet(rejects)
    sent = accepted_posts(topic, keep=POSITION).select("unique_id").distinct()
    valid = checked.filter("reason is null").withColumn("index", F.col("index").cast("int")).select(POST_FIELDS)
    unsent = written(valid.join(sent, "unique_id", "left_anti").select(POST_FIELDS), run_dir(spark, "unsent"))
    publish(unsent.select(F.lit(None).cast("binary").alias("key"), encode_post().alias("value")), target, name, after=topic)
    return unsent


def publish_unsent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid source posts that sampling has never sent, published as one message each."""
    out = run_dir(spark, "publish_unsent_posts")
    source, topic = read_table(spark, data_dir, SOURCE_POSTS), read_table(spark, data_dir, UPLOAD_MESSAGES)
    return publish_missing(source, topic, f"{out}/topic", rejects=f"{out}/rejects")
