"""Cleaning a post into the keyed table's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.media import media_code
from postlake.functions.tags import tag_count, tag_split
from postlake.schemas import KEYED_COLUMNS


def clean_posts(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive the keyed table's columns from typed posts (one narrow projection).

    count_of_tags is counted from the text before the split replaces it;
    tag_list becomes an array; is_image_or_video gets its short media code;
    index is renamed source_index.  Columns named in ``keep`` pass through.
    """
    return df.select(
        F.col("unique_id"),
        F.col("category"),
        tag_count("tag_list").alias("count_of_tags"),
        F.col("description"),
        F.col("downloaded").cast("int").alias("downloaded"),
        F.col("follower_count"),
        F.col("image_src"),
        media_code("is_image_or_video").alias("is_image_or_video"),
        F.col("save_location"),
        F.col("index").cast("int").alias("source_index"),
        tag_split("tag_list").alias("tag_list"),
        F.col("title"),
        *keep,
    )


def conform_keyed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fit cleaned rows to the keyed table: tag array as JSON array text, keyed column order."""
    return df.select(
        *[
            F.to_json(F.col("tag_list")).alias("tag_list") if c == "tag_list" else F.col(c)
            for c in KEYED_COLUMNS
        ],
        *keep,
    )
