"""Streaming report: the tags that gained most on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions.tags import distinct_tags
from postlake.operators.messages import accepted_posts
from postlake.session import run_dir
from postlake.sinks.batch_log import BatchLog
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming.common import run_foreach_batch

TAG_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType(), True),
        T.StructField("tag", T.StringType(), True),
        T.StructField("unique_id", T.StringType(), True),
    ]
)


def collect_tag_days(stream: DataFrame, tag_days: BatchLog, checkpoint: str, trigger: dict | None = None):
    """Append the (UTC day, tag, post) triples of each micro-batch's accepted messages to ``tag_days``.

    Triples are counted once however often they were written, so copies of a message need no state.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
        tags = accepted_posts(batch).select(day.alias("day"), F.explode(distinct_tags("tag_list")).alias("tag"), "unique_id")
        tag_days.write(tags.distinct(), batch_id)

    return run_foreach_batch(stream, process, checkpoint, trigger)


def rank_gains(tag_days: DataFrame, top: int = 20) -> DataFrame:
    """Per day, the ``top`` tags by posts gained over the calendar day before; ties in order of the tag."""
    counts = tag_days.distinct().groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n_posts"))
    last = Window.partitionBy("tag").orderBy("day")
    follows = F.lag("day").over(last) == F.date_sub("day", 1)
    gained = counts.withColumn("gain", F.col("n_posts") - F.when(follows, F.lag("n_posts").over(last)).otherwise(0))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("gain").desc(), F.col("tag").asc()))
    return gained.withColumn("rank", rank).filter(F.col("rank") <= top).select("day", "rank", "tag", "n_posts", "gain")


def trending_tags(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report after streaming the whole topic."""
    out = run_dir(spark, "trending_tags")
    tag_days = BatchLog(spark, f"{out}/tag_days", TAG_DAYS_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    collect_tag_days(stream, tag_days, f"{out}/checkpoint")
    return rank_gains(tag_days.read())
