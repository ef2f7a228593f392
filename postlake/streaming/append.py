"""Streaming the topic into the append-only relational table.

``stream_append`` decodes every message permissively (a malformed one gives
a row of nulls) and appends it with its tag count and processing time;
``validated_stream_append`` appends only messages that pass the post
contract, once per topic position, and quarantines the rest with a reason.

The table is a relational one (:class:`postlake.sinks.jdbc.RelationalAppend`) or a
folder of Parquet per micro-batch (:class:`postlake.sinks.batch_log.BatchLog`).
Neither takes the rows of a retried micro-batch twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import json_kinds as jk
from postlake.functions.codec import decode_post_permissive, flatten_post
from postlake.functions.tags import tag_count
from postlake.operators.messages import with_fields
from postlake.schemas import APPEND_COLUMNS, APPEND_SCHEMA, POST_FIELDS
from postlake.session import run_dir
from postlake.sinks.batch_log import BatchLog
from postlake.sinks.jdbc import RelationalAppend
from postlake.sources.tables import STREAM_STORE, read_table
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming.common import clock_column, run_foreach_batch
from postlake.streaming.positions import SeenPositions

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)


def enrich_permissive(batch: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Decode, flatten, count tags and stamp the processing time (no row dropped)."""
    decoded = batch.select(decode_post_permissive(F.col("value")).alias("_p"))
    flat = decoded.select(*flatten_post(F.col("_p")))
    return flat.select(*POST_FIELDS, tag_count("tag_list").alias("count_of_tags"), clock_column(clock).alias("timestamp"))


def append_permissive(stream: DataFrame, table: BatchLog | RelationalAppend, checkpoint: str, clock: dt.datetime | None = None, trigger: dict | None = None):
    """Append every topic row, decoded permissively, to ``table``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        table.write(enrich_permissive(batch, clock), batch_id)

    return run_foreach_batch(stream, process, checkpoint, trigger)


def stream_append(
    spark: SparkSession,
    data_dir: str,
    clock: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    table: BatchLog | RelationalAppend | None = None,
) -> DataFrame:
    """The append table after streaming every topic row into it (copies included).

    New rows go to ``table``, by default to a new folder.
    """
    out = run_dir(spark, "stream_append")
    table = table or BatchLog(spark, f"{out}/appended", APPEND_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    append_permissive(stream, table, f"{out}/checkpoint", clock)
    existing = read_table(spark, data_dir, STREAM_STORE).select(APPEND_COLUMNS)
    return existing.unionByName(table.read())


def accepted_rows(checked_batch: DataFrame, clock: dt.datetime | None) -> DataFrame:
    return checked_batch.filter(F.col("reason").isNull()).select(
        *POST_FIELDS, tag_count("tag_list").alias("count_of_tags"), clock_column(clock).alias("timestamp")
    )


def validated_batch(batch: DataFrame) -> DataFrame:
    """Verdict and typed fields of each message of a micro-batch."""
    reason, field = jk.verdict()
    w = with_fields(batch)
    return w.select(
        "partition", "offset", reason, field, F.col("value").cast("string").alias("payload"), *jk.typed_fields()
    )


def validated_stream_append(
    spark: SparkSession, data_dir: str, clock: dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The append table after streaming only contract-passing messages into it.

    Copies of a topic position append once, even across micro-batches and
    restarts.  Rejected messages go to a quarantine table with the reason and
    raw payload.
    """
    out = run_dir(spark, "validated_stream_append")
    table = BatchLog(spark, f"{out}/appended", APPEND_SCHEMA)
    quarantine = BatchLog(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    append_validated(stream, table, quarantine, SeenPositions(spark, f"{out}/seen"), f"{out}/checkpoint", clock)
    existing = read_table(spark, data_dir, STREAM_STORE).select(APPEND_COLUMNS)
    return existing.unionByName(table.read())


def append_validated(
    stream: DataFrame,
    table: BatchLog | RelationalAppend,
    quarantine: BatchLog,
    seen: SeenPositions,
    checkpoint: str,
    clock: dt.datetime | None = None,
    trigger: dict | None = None,
):
    """Append contract-passing messages to ``table`` once per topic position; quarantine the rest."""

    def process(batch: DataFrame, batch_id: int) -> None:
        v = validated_batch(seen.first_copies(batch, batch_id)).persist()
        try:
            table.write(accepted_rows(v, clock), batch_id)
            quarantine.write(v.filter(F.col("reason").isNotNull()), batch_id)
        finally:
            v.unpersist()

    return run_foreach_batch(stream, process, checkpoint, trigger)
