"""The daily batch path: landing zone -> cleaned posts -> keyed table (upsert by unique_id).

``batch_clean`` decodes every landed object, keeps one record per unique_id
and derives the cleaned columns; ``batch_load_keyed`` upserts them into the
keyed table; ``staged_batch_load`` does the same through a JSON staging
dataset; ``upsert_changes`` reports what a load changes; ``post_tags`` and
``landing_quarantine`` expose the cleaned tags and the unusable objects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.clean import clean_posts, conform_keyed
from postlake.operators.landing import decode_landed, latest_landed_posts, quarantined
from postlake.schemas import CLEANED_SCHEMA, KEYED_COLUMNS, KEYED_SCHEMA
from postlake.session import run_dir, written
from postlake.sinks import fs
from postlake.sinks.keyed_table import BucketedTable, CassandraTable
from postlake.sources.json_files import read_json
from postlake.sources.tables import KEYED_POSTS, LANDING_OBJECTS, read_table


def clean_landing(landing: DataFrame, decoded_at: str | None = None, written_now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(cleaned posts with tag_list as an array, quarantined objects).

    With ``decoded_at``, a new folder, every body is parsed once for both.
    """
    decoded = decode_landed(landing, written_now)
    if decoded_at:
        decoded = written(decoded, decoded_at)
    return clean_posts(latest_landed_posts(decoded)), quarantined(decoded)


def keyed_table(spark: SparkSession, data_dir: str, root: str) -> BucketedTable:
    """The keyed table of ``data_dir`` as it stands before a load; loads go to ``root``."""
    return BucketedTable(spark, f"keyed_posts_{uuid.uuid4().hex[:12]}", root, KEYED_SCHEMA, "unique_id", initial=read_table(spark, data_dir, KEYED_POSTS))


def batch_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned landing zone: one row per unique_id with derived tag and media columns."""
    cleaned, _ = clean_landing(read_table(spark, data_dir, LANDING_OBJECTS))
    return cleaned


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed objects that the batch load cannot use, with the reason."""
    return quarantined(decode_landed(read_table(spark, data_dir, LANDING_OBJECTS)))


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge table: one row per tag piece (0-based position) of each cleaned post."""
    cleaned = batch_clean(spark, data_dir)
    return cleaned.select("unique_id", F.posexplode("tag_list").alias("position", "tag")).select(
        "unique_id", F.col("position").cast("int").alias("position"), "tag"
    )


def batch_load_keyed(spark: SparkSession, data_dir: str, table: BucketedTable | CassandraTable | None = None) -> DataFrame:
    """The keyed table after loading the cleaned landing zone into it (default: keyed_posts).

    Quarantined objects are written beside the table. A failed load leaves the table as it was.
    """
    out = run_dir(spark, "batch_load_keyed")
    table = table or keyed_table(spark, data_dir, f"{out}/keyed")
    cleaned, rejected = clean_landing(read_table(spark, data_dir, LANDING_OBJECTS), f"{out}/decoded")
    rejected.write.parquet(f"{out}/quarantine")
    table.upsert(conform_keyed(cleaned))
    return table.read()


def staged_batch_load(spark: SparkSession, data_dir: str, staging_root: str | None = None) -> DataFrame:
    """The keyed load run as two steps through a JSON staging dataset.

    Step one writes cleaned rows as JSON lines to a new staging path (failing
    if it exists); step two reads them back with the cleaned schema (so
    all-null columns survive and ints stay ints) and upserts them; the staging
    data this run wrote is then removed.  A failed load leaves the table as it
    was and does not block the next run, which takes its own staging path.
    """
    out = run_dir(spark, "staged_batch_load")
    staging = f"{(staging_root or out).rstrip('/')}/staging-{out.rsplit('-', 1)[-1]}"
    cleaned, rejected = clean_landing(read_table(spark, data_dir, LANDING_OBJECTS), f"{out}/decoded")
    rejected.write.parquet(f"{out}/quarantine")
    cleaned.write.mode("errorifexists").json(staging)
    table = keyed_table(spark, data_dir, f"{out}/keyed")
    table.upsert(conform_keyed(read_json(spark, staging, CLEANED_SCHEMA)))
    fs.remove_own(spark, staging)
    return table.read()


def same_tag_text(a: F.Column, b: F.Column) -> F.Column:
    """Tag texts are equal when identical or when both parse to the same JSON array."""
    pa, pb = F.try_parse_json(a), F.try_parse_json(b)
    both_arrays = F.schema_of_variant(pa).startswith("ARRAY") & F.schema_of_variant(pb).startswith("ARRAY")
    return a.eqNullSafe(b) | F.coalesce(both_arrays & (F.to_json(pa) == F.to_json(pb)), F.lit(False))


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily keyed load does to each key: insert, update, unchanged or kept.

    Compares keyed_posts with the cleaned landing rows in one full outer
    join on unique_id; n_changed_columns counts the differing non-key columns.
    """
    before = read_table(spark, data_dir, KEYED_POSTS).select(KEYED_COLUMNS)
    cleaned, _ = clean_landing(read_table(spark, data_dir, LANDING_OBJECTS))
    after = conform_keyed(cleaned)
    b = before.select([F.col(c).alias(f"b_{c}") for c in KEYED_COLUMNS])
    a = after.select([F.col(c).alias(f"a_{c}") for c in KEYED_COLUMNS])
    j = b.join(a, F.col("b_unique_id") == F.col("a_unique_id"), "full_outer")
    diffs = [
        (~same_tag_text(F.col("b_tag_list"), F.col("a_tag_list")))
        if c == "tag_list"
        else (~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")))
        for c in KEYED_COLUMNS
        if c != "unique_id"
    ]
    n_diff = sum((d.cast("int") for d in diffs), F.lit(0))
    loaded = F.col("a_unique_id").isNotNull()
    present = F.col("b_unique_id").isNotNull()
    action = (
        F.when(~present, "insert")
        .when(~loaded, "kept")
        .when(n_diff > 0, "update")
        .otherwise("unchanged")
    )
    n_changed = F.when(~present, F.lit(len(diffs))).when(~loaded, F.lit(0)).otherwise(n_diff)
    return j.select(
        F.coalesce("b_unique_id", "a_unique_id").alias("unique_id"),
        action.alias("action"),
        n_changed.cast("int").alias("n_changed_columns"),
    )
