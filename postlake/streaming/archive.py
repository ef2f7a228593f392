"""Archiving the raw topic to the lake, each message once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.session import run_dir
from postlake.sinks.batch_log import BatchLog
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming.common import run_foreach_batch
from postlake.streaming.positions import SeenPositions

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("value_text", T.StringType(), True),
    ]
)


def archive_topic(stream: DataFrame, table: BatchLog, seen: SeenPositions, checkpoint: str, trigger: dict | None = None):
    """Append one row per topic position to ``table``, its payload decoded as UTF-8 text, unchanged.

    Equal payloads at different positions stay separate. Started again with the same arguments, the job goes on
    after the last message it took.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        new = seen.first_copies(batch, batch_id)
        table.write(new.withColumn("value_text", F.col("value").cast("string")), batch_id)

    return run_foreach_batch(stream, process, checkpoint, trigger)


def topic_archive(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive table after streaming the whole topic into it."""
    out = run_dir(spark, "topic_archive")
    table = BatchLog(spark, f"{out}/archive", ARCHIVE_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    archive_topic(stream, table, SeenPositions(spark, f"{out}/seen"), f"{out}/checkpoint")
    return table.read()
