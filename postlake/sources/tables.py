"""Reading the workload's tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_POSTS = "source_posts"
UPLOAD_MESSAGES = "upload_messages"
LANDING_OBJECTS = "landing_objects"
KEYED_POSTS = "keyed_posts"
STREAM_STORE = "stream_store"
STREAM_PROGRESS = "stream_progress"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
