"""End-to-end paths that chain the topic, the landing zone and the two sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.clean import conform_keyed
from postlake.plans.keyed_load import clean_landing, keyed_table
from postlake.schemas import APPEND_COLUMNS, APPEND_SCHEMA
from postlake.session import run_dir
from postlake.sinks.batch_log import BatchLog
from postlake.sinks.jdbc import RelationalAppend
from postlake.sources.tables import LANDING_OBJECTS, STREAM_STORE, read_table
from postlake.sources.topic import file_topic_for_table, read_topic_stream
from postlake.streaming.append import enrich_permissive
from postlake.streaming.common import run_foreach_batch
from postlake.streaming.landing import LandingZone, land_topic


def topic_to_keyed_table(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the topic by key, then clean the landing zone and upsert it into the keyed table.

    A body that was landed from a message wins over any older copy of the same post, whatever their clocks say.
    """
    out = run_dir(spark, "topic_to_keyed_table")
    zone = LandingZone(spark, f"{out}/landing", read_table(spark, data_dir, LANDING_OBJECTS))
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    land_topic(stream, zone, f"{out}/landing/checkpoint")
    cleaned, rejected = clean_landing(zone.read(), f"{out}/decoded", written_now=F.col("offset").isNotNull())
    rejected.write.parquet(f"{out}/quarantine")
    table = keyed_table(spark, data_dir, f"{out}/keyed")
    table.upsert(conform_keyed(cleaned))
    return table.read()


def feed_both(stream: DataFrame, zone: LandingZone, appended: BatchLog | RelationalAppend, checkpoint: str, clock: dt.datetime | None = None, trigger: dict | None = None):
    """One checkpointed stream for both paths: each micro-batch goes to the landing zone and to the append table.

    Both writes can be repeated. Started again with the same arguments, the job goes on where it stopped.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            zone.land_batch(cached, batch_id)
            appended.write(enrich_permissive(cached, clock), batch_id)
        finally:
            cached.unpersist()

    return run_foreach_batch(stream, process, checkpoint, trigger)


def dual_sink_stream(
    spark: SparkSession, data_dir: str, clock: dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both sinks after one stream of the whole topic: a row for each with its rows and distinct post ids."""
    out = run_dir(spark, "dual_sink_stream")
    zone = LandingZone(spark, f"{out}/landing", read_table(spark, data_dir, LANDING_OBJECTS))
    appended = BatchLog(spark, f"{out}/appended", APPEND_SCHEMA)
    stream = read_topic_stream(spark, file_topic_for_table(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    feed_both(stream, zone, appended, f"{out}/checkpoint", clock)
    sinks = {
        "landing_zone": zone.read(),
        "append_table": read_table(spark, data_dir, STREAM_STORE).select(APPEND_COLUMNS).unionByName(appended.read()),
    }
    counts = [F.count(F.lit(1)).alias("n_rows"), F.countDistinct("unique_id").alias("n_posts")]
    landed, both = (t.agg(*counts).select(F.lit(name).alias("sink"), "n_rows", "n_posts") for name, t in sinks.items())
    return landed.unionByName(both)
