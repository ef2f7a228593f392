"""The post topic as a DataFrame with Kafka's columns.

In production the topic is read with Spark's Kafka source.  Offline, a folder
of Parquet files with the same columns stands in for it and is read with the
file stream source, which likewise tracks what it has consumed in the
checkpoint, so a restart replays nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlake.schemas import TOPIC_SCHEMA
from postlake.sinks import fs


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; needs the spark-sql-kafka package on the classpath."""

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None


@dataclass(frozen=True)
class FileTopic:
    """Parquet files with Kafka's columns under ``folder`` matching ``glob``."""

    folder: str
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = None


def read_topic_stream(spark: SparkSession, source: KafkaTopic | FileTopic) -> DataFrame:
    """Stream the topic from its earliest offset (or the checkpoint's position)."""
    if isinstance(source, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", source.starting_offsets)
        )
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_offsets_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.parquet(source.folder)


def file_topic_for_table(
    spark: SparkSession, folder: str, table: str = "upload_messages", max_files_per_trigger: int | None = None
) -> FileTopic:
    """The topic copy stored as ``<folder>/<table>.parquet``: one file, or a folder of part files."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if fs.is_dir(spark, path):
        return FileTopic(folder=path, glob="*.parquet", max_files_per_trigger=max_files_per_trigger)
    return FileTopic(folder=folder, glob=f"{table}.parquet", max_files_per_trigger=max_files_per_trigger)
