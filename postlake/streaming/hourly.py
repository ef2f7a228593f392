"""Streaming report: accepted uploads per category and UTC hour of create time.

Late messages count in the hour of their own timestamp, so no watermark can
close a window.  Each micro-batch appends how many accepted messages it took
per hour, category and post, and reads nothing of earlier ones but positions;
the report adds these counts up when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.operators.messages import accepted_posts
from postlake.session import run_dir
from postlake.sinks.batch_log import BatchLog
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming.common import run_foreach_batch
from postlake.streaming.positions import SeenPositions

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("unique_id", T.StringType(), True),
        T.StructField("n_messages", T.LongType(), True),
    ]
)
GROUP = ["window_start", "category"]


def count_uploads(
    stream: DataFrame, uploads: BatchLog, seen: SeenPositions, checkpoint: str, window: str = "1 hour", trigger: dict | None = None
):
    """Append each micro-batch's accepted messages per window, category and post to ``uploads``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        posts = accepted_posts(seen.first_copies(batch, batch_id))
        hours = posts.withColumn("window_start", F.window("timestamp", window).start)
        uploads.write(hours.groupBy(*GROUP, "unique_id").agg(F.count(F.lit(1)).alias("n_messages")), batch_id)

    return run_foreach_batch(stream, process, checkpoint, trigger)


def uploads_report(uploads: BatchLog) -> DataFrame:
    """Messages and distinct posts per window and category; a post's batches are added up first."""
    per_post = uploads.read().groupBy(*GROUP, "unique_id").agg(F.sum("n_messages").alias("n_messages"))
    return per_post.groupBy(*GROUP).agg(F.sum("n_messages").alias("n_messages"), F.count(F.lit(1)).alias("n_posts"))


def hourly_category_uploads(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Final hourly report after streaming the whole topic."""
    out = run_dir(spark, "hourly_category_uploads")
    uploads = BatchLog(spark, f"{out}/uploads", UPLOADS_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    count_uploads(stream, uploads, SeenPositions(spark, f"{out}/seen"), f"{out}/checkpoint")
    return uploads_report(uploads)
