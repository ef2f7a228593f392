"""Carrying deletions at the source through to every store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.landing import decode_landed
from postlake.session import run_dir, written
from postlake.sources.tables import KEYED_POSTS, LANDING_OBJECTS, SOURCE_POSTS, STREAM_STORE, read_table


def object_owners(objects: DataFrame) -> DataFrame:
    """object_key and ``unique_id``, the post that each landed object belongs to.

    That is the one its body names; an object with an unusable body belongs to the post that its key names.
    """
    named = F.when(F.col("reason").isNull(), F.col("_key")).otherwise(F.regexp_replace("object_key", r"\.json$", ""))
    return decode_landed(objects).select("object_key", named.alias("unique_id"))


def purge(source: DataFrame, objects: DataFrame, keyed: DataFrame, appended: DataFrame, target: str) -> DataFrame:
    """Write the three stores below ``target`` without the posts that ``source`` doesn't have any more.

    The new stores are ``landing``, ``keyed`` and ``append``. Returns a row per store and post: its records there before
    and whether they were removed. What is removed is decided once for all stores. Appended rows without id stay.
    """
    owners = written(object_owners(objects), f"{target}/owners")
    records = {"landing": owners, "keyed": keyed, "append": appended.filter("unique_id is not null")}
    counts = [df.groupBy("unique_id").agg(F.count(F.lit(1)).alias("n_records")).select(F.lit(s).alias("store"), "*") for s, df in records.items()]
    held = written(reduce(DataFrame.unionByName, counts), f"{target}/held")
    deleted = written(held.select("unique_id").distinct().join(source.select("unique_id"), "unique_id", "left_anti"), f"{target}/deleted")
    gone = owners.join(deleted, "unique_id", "left_semi").select("object_key")
    objects.join(gone, "object_key", "left_anti").select(objects.columns).write.parquet(f"{target}/landing")
    for name, df in (("keyed", keyed), ("append", appended)):
        df.join(deleted, "unique_id", "left_anti").select(df.columns).write.parquet(f"{target}/{name}")
    found = held.join(deleted.withColumn("removed", F.lit(True)), "unique_id", "left")
    return found.select("store", "unique_id", "n_records", F.coalesce("removed", F.lit(False)).alias("removed"))


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes posts that are gone from the source from the landing zone, the keyed table and the append table."""
    stores = (read_table(spark, data_dir, t) for t in (SOURCE_POSTS, LANDING_OBJECTS, KEYED_POSTS, STREAM_STORE))
    return purge(*stores, run_dir(spark, "purge_deleted_posts"))
