"""Column names and Spark schemas of the post record and the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a post, in post order (the order of the post contract).
POST_FIELDS = [
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
]

# Fields that the contract types as 32-bit integers; all others are strings.
INT_FIELDS = ("index", "downloaded")

# Post fields other than the key: the content that versions of a post differ in.
CONTENT_FIELDS = [f for f in POST_FIELDS if f != "unique_id"]

POST_SCHEMA = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType(), True)
        for f in POST_FIELDS
    ]
)

# Columns of the keyed table (primary key unique_id), in table order.
KEYED_COLUMNS = [
    "unique_id",
    "category",
    "count_of_tags",
    "description",
    "downloaded",
    "follower_count",
    "image_src",
    "is_image_or_video",
    "save_location",
    "source_index",
    "tag_list",
    "title",
]

KEYED_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType() if c in ("count_of_tags", "downloaded", "source_index") else T.StringType(),
            c != "unique_id",
        )
        for c in KEYED_COLUMNS
    ]
)

# A cleaned post: the keyed table's columns with tag_list still an array.
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.ArrayType(T.StringType(), True), True)
        if f.name == "tag_list"
        else f
        for f in KEYED_SCHEMA.fields
    ]
)

# Columns of the append-only relational table written by the stream.
APPEND_COLUMNS = POST_FIELDS + ["count_of_tags", "timestamp"]

APPEND_SCHEMA = T.StructType(
    list(POST_SCHEMA.fields)
    + [
        T.StructField("count_of_tags", T.IntegerType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Spark's columns for a message topic (the Kafka source's schema).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
