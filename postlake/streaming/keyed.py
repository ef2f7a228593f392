"""Keeping the keyed table current from the stream.

Each micro-batch writes its newest cleaned message per post. The keyed table is
the newest record per post by (timestamp, partition, offset); rows loaded before
(no message position) are replaced by any message.  So a late, older message never
overwrites a newer one, and the result is the same for any micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import json_kinds as jk
from postlake.operators.clean import clean_posts, conform_keyed
from postlake.operators.latest import latest_by_key
from postlake.schemas import KEYED_COLUMNS, KEYED_SCHEMA, POST_FIELDS
from postlake.session import run_dir
from postlake.sinks.batch_log import BatchLog
from postlake.sources.tables import KEYED_POSTS, read_table
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming.common import run_foreach_batch
from postlake.streaming.landing import REJECT_SCHEMA, rejected

ORDER = ["_ts", "_partition", "_offset"]

TRACKED_SCHEMA = T.StructType(
    list(KEYED_SCHEMA.fields)
    + [
        T.StructField("_ts", T.TimestampType(), True),
        T.StructField("_partition", T.IntegerType(), True),
        T.StructField("_offset", T.LongType(), True),
    ]
)


def typed_keyed_messages(batch: DataFrame) -> DataFrame:
    """Messages with a JSON-string unique_id, typed as landed bodies are; others get a reason."""
    text = batch.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("_text"))
    w = jk.with_members(text, "_text")
    key = jk.string_key()
    reason = F.when(F.col("_v").isNull(), "malformed").when(~F.col("_obj"), "not_object").when(key.isNull(), "no_key")
    others = [f for f in POST_FIELDS if f != "unique_id"]
    return w.select(
        "topic", "partition", "offset", "timestamp", "_text", reason.alias("reason"),
        key.alias("unique_id"), *[jk.typed(f) for f in others],
    )


def newest_cleaned(typed: DataFrame) -> DataFrame:
    """Per post, the cleaned newest message of the batch, with its position."""
    msgs = typed.filter(F.col("unique_id").isNotNull())
    others = [f for f in POST_FIELDS if f != "unique_id"]
    latest = latest_by_key(msgs, "unique_id", ["timestamp", "partition", "offset"], others)
    order = ("timestamp", "partition", "offset")
    cleaned = conform_keyed(clean_posts(latest, keep=order), keep=order)
    return cleaned.select(
        *KEYED_COLUMNS,
        F.col("timestamp").alias("_ts"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    )


def upsert_topic(stream: DataFrame, changes: BatchLog, rejects: BatchLog, checkpoint: str, trigger: dict | None = None):
    """Write each micro-batch's newest cleaned message per post to ``changes``, and unusable messages to ``rejects``.

    Started again with the same arguments, the job goes on where it stopped.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = typed_keyed_messages(batch).persist()
        try:
            rejects.write(rejected(typed), batch_id)
            changes.write(newest_cleaned(typed), batch_id)
        finally:
            typed.unpersist()

    return run_foreach_batch(stream, process, checkpoint, trigger)


def current_rows(keyed: DataFrame, changes: DataFrame) -> DataFrame:
    """The keyed table: the newest change of each post, else its row in ``keyed``."""
    before = keyed.select(*KEYED_COLUMNS, *[F.lit(None).cast(TRACKED_SCHEMA[c].dataType).alias(c) for c in ORDER])
    values = [c for c in KEYED_COLUMNS if c != "unique_id"]
    return latest_by_key(before.unionByName(changes), "unique_id", ORDER, values).select(KEYED_COLUMNS)


def stream_keyed_upsert(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The keyed table after streaming every keyed message into it, newest message winning."""
    out = run_dir(spark, "stream_keyed_upsert")
    changes = BatchLog(spark, f"{out}/changes", TRACKED_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    upsert_topic(stream, changes, BatchLog(spark, f"{out}/rejects", REJECT_SCHEMA), f"{out}/checkpoint")
    return current_rows(read_table(spark, data_dir, KEYED_POSTS), changes.read())
