"""Publishing messages to the post topic.

With Spark's Kafka sink a DataFrame of ``key``/``value`` columns is written
to a topic; offline all of Kafka's columns are written as Parquet files that
the file-backed topic source reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.schemas import TOPIC_SCHEMA
from postlake.sinks import fs


def publish(messages: DataFrame, target: str, topic: str, kafka_bootstrap_servers: str | None = None, after: DataFrame | None = None) -> None:
    """Send every row of ``messages`` (columns key, value) as one message.

    Offline, a folder has one writer at a time; offsets go on after those that it already holds, or those of ``after``,
    the messages sent before.
    """
    if kafka_bootstrap_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    spark = messages.sparkSession
    if after is None and fs.exists(spark, target):
        after = spark.read.schema(TOPIC_SCHEMA).parquet(target)
    last = None if after is None else after.agg(F.max("offset")).first()[0]
    position = {
        "topic": F.lit(topic),
        "partition": F.lit(0),
        "offset": F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1),
        "timestamp": F.current_timestamp(),
        "timestampType": F.lit(0),
    }
    messages.select("key", "value").withColumns(position).write.mode("append").parquet(target)
