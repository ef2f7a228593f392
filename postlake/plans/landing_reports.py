"""Profile of the landing zone's schema drift, and the history of its objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions import json_kinds as jk
from postlake.operators.messages import POSITION
from postlake.operators.sequence import number_versions
from postlake.sources.tables import LANDING_OBJECTS, UPLOAD_MESSAGES, read_table
from postlake.streaming.landing import keyed_messages


def landing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members of landed JSON objects and their JSON kinds, with their share.

    One pass: each object emits one row per member plus one marker row (null
    member) that counts the objects; the share divides by that count, which a
    window over the grouped result spreads to every row.  That result has one
    row per distinct (member, kind), so the window's single partition stays
    small however many objects there are; a scalar subquery instead would
    scan and parse the landing zone a second time.  Bodies that
    are not objects give a null member list and no rows, so no filter (which
    Catalyst would push into the scan with the parse inlined) is needed.
    """
    jk.allow_repeated_members(spark)
    landing = read_table(spark, data_dir, LANDING_OBJECTS)
    v = jk.parse(F.col("body"))
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    obj = landing.select(
        F.when(F.col("body").rlike(r"^[ \t\n\r]*\{"), as_map).alias("_members"),
        F.from_json(jk.quote_numbers(F.col("body")), "map<string,string>").alias("_written"),
    )
    entries = F.concat(
        F.transform(F.map_entries("_members"), lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"), F.try_element_at("_written", e["key"]).alias("w"))),
        F.array(F.struct(F.lit(None).cast("string").alias("k"), F.lit(None).cast("variant").alias("v"), F.lit(None).cast("string").alias("w"))),
    )
    rows = obj.select(F.explode(entries).alias("_e")).select(
        F.col("_e.k").alias("member"), F.when(F.col("_e.k").isNotNull(), jk.kind(F.col("_e.v"), F.col("_e.w"))).alias("kind")
    )
    counts = rows.groupBy("member", "kind").agg(F.count(F.lit(1)).alias("n_objects"))
    total = F.max(F.when(F.col("member").isNull(), F.col("n_objects"))).over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .filter(F.col("member").isNotNull())
        .select("member", "kind", "n_objects", (F.col("n_objects") / F.col("_total")).alias("share"))
    )


def landing_versions(topic: DataFrame, objects: DataFrame) -> DataFrame:
    """Every version of each landed object: those in ``objects``, then one for each landing message of its id."""
    messages = keyed_messages(topic).select(*POSITION, "timestamp", "unique_id").dropDuplicates(POSITION)
    nothing = {c: F.lit(None).cast(messages.schema[c].dataType) for c in (*POSITION, "timestamp")}
    before = objects.select(F.regexp_replace("object_key", r"\.json$", "").alias("unique_id"), F.col("last_modified").alias("_time"), F.col("object_key").alias("_name"))
    before = before.withColumns({**nothing, "_sent": F.lit(False)})
    sent = messages.filter("unique_id is not null").withColumns({"_time": F.col("timestamp"), "_name": F.lit(None).cast("string"), "_sent": F.lit(True)})
    return number_versions(before.unionByName(sent), "unique_id", ["_sent", "_time", "_name", "partition", "offset", "topic"])


def landing_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions each landed object went through, and the message that each came from (null for older objects)."""
    found = landing_versions(read_table(spark, data_dir, UPLOAD_MESSAGES), read_table(spark, data_dir, LANDING_OBJECTS))
    return found.select("unique_id", "version", "n_versions", "topic", "partition", "offset", "timestamp")
