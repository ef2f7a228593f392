"""Jobs that read the relational source table: sampled publishing, backfill and snapshot.

Each takes the source as a DataFrame, such as a relational table read in parallel
ranges (:func:`postlake.sources.jdbc.read_relational`). Without one, the table is
read from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.codec import encode_post
from postlake.operators.clean import clean_posts, conform_keyed
from postlake.operators.latest import latest_by_key
from postlake.operators.sampling import sample_positions
from postlake.plans.keyed_load import keyed_table
from postlake.plans.source_reports import validate_source
from postlake.schemas import POST_FIELDS
from postlake.session import run_dir, written
from postlake.sinks.topic import publish
from postlake.sources.tables import SOURCE_POSTS, read_table

# Rows are numbered in ascending index, then unique_id; the remaining fields
# break ties between different rows that share both, so numbering is total.
SAMPLE_ORDER = ["index", "unique_id"] + [f for f in POST_FIELDS if f not in ("index", "unique_id")]


def sample_and_validate(source: DataFrame, draws: int | None, seed: int, max_offset: int | None) -> DataFrame:
    """Drawn rows with the contract verdict of each (reason and field null when accepted)."""
    drawn = sample_positions(source, SAMPLE_ORDER, draws=draws, seed=seed, max_offset=max_offset)
    return validate_source(drawn)


def sampled_publish(
    spark: SparkSession,
    data_dir: str,
    draws: int | None = None,
    seed: int = 100,
    max_offset: int | None = 11_000,
    topic: str = "post_uploads",
    target: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Draw source rows by seeded position, validate them and publish the accepted ones.

    Rejected draws go to a reject table with their reason; each accepted
    draw becomes one keyless message whose value is the post as ASCII-only
    JSON, written to ``target`` (default: a topic folder of this run).
    Returns the accepted draws (draw, position and the eleven fields).
    """
    out = run_dir(spark, "sampled_publish")
    source = read_table(spark, data_dir, SOURCE_POSTS) if source is None else source
    checked = sample_and_validate(source, draws, seed, max_offset)
    checked.select("draw", "position", *POST_FIELDS, "reason", "field").write.parquet(f"{out}/draws")
    drawn = spark.read.parquet(f"{out}/draws")
    drawn.filter(F.col("reason").isNotNull()).select("draw", "position", "reason", "field").write.parquet(f"{out}/rejects")
    accepted = drawn.filter(F.col("reason").isNull()).select(
        "draw", "position", *[F.col(c).cast("int").alias(c) if c == "index" else F.col(c) for c in POST_FIELDS]
    )
    publish(accepted.select(F.lit(None).cast("binary").alias("key"), encode_post().alias("value")), target or f"{out}/topic", topic)
    return accepted


def source_backfill_keyed(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Initial load: valid source rows, one per unique_id (largest index), cleaned and upserted.

    Invalid rows (a null field, or index outside 32 bits) go to a reject
    table with the reason.  Returns the keyed table after the load.
    """
    out = run_dir(spark, "source_backfill_keyed")
    checked = written(validate_source(read_table(spark, data_dir, SOURCE_POSTS) if source is None else source), f"{out}/checked")
    checked.filter(F.col("reason").isNotNull()).write.parquet(f"{out}/rejects")
    valid = checked.filter(F.col("reason").isNull()).withColumn("index", F.col("index").cast("int"))
    latest = latest_by_key(valid, "unique_id", ["index"], [f for f in POST_FIELDS if f not in ("unique_id", "index")])
    table = keyed_table(spark, data_dir, f"{out}/keyed")
    table.upsert(conform_keyed(clean_posts(latest)))
    return table.read()


def extract_snapshot(source: DataFrame, target: str, column: str = "index", num_ranges: int | None = None) -> None:
    """Write ``source`` as a snapshot table whose files hold contiguous ranges of ``column``.

    Range partitioning keeps every row exactly once (no row is lost or doubled
    at a boundary) and lets later readers skip files by their min/max stats.
    Without ``num_ranges``, Spark sets their number by the size of the data.
    """
    ranged = source.repartitionByRange(column) if num_ranges is None else source.repartitionByRange(num_ranges, column)
    ranged.sortWithinPartitions(column).write.mode("errorifexists").parquet(target)


def source_extract(spark: SparkSession, data_dir: str, num_ranges: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Snapshot of the whole source table in the lake, every row once per occurrence."""
    out = run_dir(spark, "source_extract")
    src = read_table(spark, data_dir, SOURCE_POSTS) if source is None else source
    extract_snapshot(src, f"{out}/snapshot", "index", num_ranges)
    return spark.read.schema(src.schema).parquet(f"{out}/snapshot")
