"""Landing the topic by key: the latest raw message of each post becomes its landed object.

The landing zone holds one record per post id.  Every landed record keeps
its message's (timestamp, partition, offset), and a message replaces a record
only when it is newer, so the result does not depend on micro-batch
boundaries and a replayed batch changes nothing.
Objects that were in the zone before (no message position) lose to any
message for their id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import json_kinds as jk
from postlake.operators.latest import latest_by_key
from postlake.session import run_dir
from postlake.sinks.batch_log import BatchLog
from postlake.sources.tables import LANDING_OBJECTS, read_table
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming.common import run_foreach_batch

ORDER = ["timestamp", "partition", "offset"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType(), False),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)


def objects_as_landed(objects: DataFrame) -> DataFrame:
    """Existing landed objects as zone records; an object's id is its key without '.json'."""
    return objects.select(
        F.regexp_replace("object_key", r"\.json$", "").alias("unique_id"),
        "object_key",
        "body",
        "last_modified",
        "size_bytes",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )


def keyed_messages(batch: DataFrame) -> DataFrame:
    """Topic rows with ``_text`` (payload as UTF-8), ``unique_id`` (a JSON string member, else
    null) and ``reason`` ('malformed', 'not_object', 'no_key' or null)."""
    b = batch.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("_text"))
    b = jk.with_members(b, "_text", fields=["unique_id"])
    key = jk.string_key()
    reason = F.when(F.col("_v").isNull(), "malformed").when(~F.col("_obj"), "not_object").when(key.isNull(), "no_key")
    return b.select("topic", "partition", "offset", "timestamp", "_text", key.alias("unique_id"), reason.alias("reason"))


def rejected(keyed: DataFrame) -> DataFrame:
    return keyed.filter(F.col("unique_id").isNull()).select(
        "topic", "partition", "offset", "timestamp", "reason", F.col("_text").alias("payload")
    )


def latest_landed(keyed: DataFrame) -> DataFrame:
    """The newest landing message of each id in a batch, as zone records written now."""
    msgs = keyed.filter(F.col("unique_id").isNotNull())
    latest = latest_by_key(msgs, "unique_id", ORDER, ["_text"])
    return latest.select(
        "unique_id",
        F.concat("unique_id", F.lit(".json")).alias("object_key"),
        F.col("_text").alias("body"),
        F.current_timestamp().alias("last_modified"),
        F.octet_length("_text").cast("bigint").alias("size_bytes"),
        "partition",
        "offset",
        "timestamp",
    )


def newest_objects(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """The landing zone: per id its newest landed message, else the object that was there before.

    A batch job over what the stream wrote. To shorten it, write its result and give that as ``objects`` next time,
    with only the later micro-batches as ``landed``.
    """
    values = [c for c in LANDED_SCHEMA.fieldNames() if c not in ("unique_id", *ORDER)]
    return latest_by_key(objects.unionByName(landed), "unique_id", ORDER, values).select(LANDED_SCHEMA.fieldNames())


class LandingZone:
    """The keyed landing zone: existing objects, and a folder of landed messages and one of rejects per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, objects: DataFrame):
        self.objects = objects_as_landed(objects)
        self.landed = BatchLog(spark, f"{root}/landed", LANDED_SCHEMA)
        self.rejects = BatchLog(spark, f"{root}/rejects", REJECT_SCHEMA)

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        keyed = keyed_messages(batch).persist()
        try:
            self.rejects.write(rejected(keyed), batch_id)
            self.landed.write(latest_landed(keyed), batch_id)
        finally:
            keyed.unpersist()

    def read(self) -> DataFrame:
        return newest_objects(self.objects, self.landed.read())


def land_topic(stream: DataFrame, zone: LandingZone, checkpoint: str, trigger: dict | None = None):
    """Stream the topic into the landing zone. Started again with the same arguments, it goes on where it stopped."""
    return run_foreach_batch(stream, zone.land_batch, checkpoint, trigger)


def topic_landing(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing zone after streaming the whole topic into it, one row per id."""
    out = run_dir(spark, "topic_landing")
    zone = LandingZone(spark, out, read_table(spark, data_dir, LANDING_OBJECTS))
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    land_topic(stream, zone, f"{out}/checkpoint")
    return zone.read().select("unique_id", "body", "partition", "offset", "timestamp")
