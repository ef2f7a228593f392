"""Decoding landed objects: one JSON body per object, keyed by the post's unique_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import json_kinds as jk
from postlake.schemas import POST_FIELDS


def decode_landed(landing: DataFrame, written_now: Column | None = None) -> DataFrame:
    """Parse each body (line breaks allowed) and classify it.

    ``written_now`` tells the bodies that this run wrote: they are newer than all others, whatever the clocks say.

    Adds ``reason``: 'malformed' (empty or not JSON), 'not_object', 'no_key'
    (no top-level string member named exactly unique_id), or null when usable;
    and the eleven post fields typed by the contract rules.
    """
    parsed = jk.with_members(landing, "body")
    reason = (
        F.when(F.col("_v").isNull(), "malformed")
        .when(~F.col("_obj"), "not_object")
        .when(jk.string_key().isNull(), "no_key")
    )
    decoded = F.struct(
        F.col("object_key"),
        F.col("last_modified"),
        F.col("size_bytes"),
        (F.lit(False) if written_now is None else written_now).alias("_now"),
        reason.alias("reason"),
        jk.string_key().alias("_key"),
        *jk.typed_fields(),
    )
    # The decoded columns come out of a one-row generator: Catalyst does not
    # push a filter on generator output below the generator, so filters on
    # the verdict (quarantine, usable rows) run on the decoded rows instead of
    # re-running the JSON parse inside the scan filter.
    return parsed.select(F.inline(F.array(decoded)))


def quarantined(decoded: DataFrame) -> DataFrame:
    """Objects the load cannot use, with the reason."""
    return decoded.filter(F.col("reason").isNotNull()).select("object_key", "reason", "size_bytes")


def latest_landed_posts(decoded: DataFrame) -> DataFrame:
    """One typed post per unique_id: written by this run, then latest last_modified, then the larger object_key.

    Unusable objects fall into the null-key group, which is dropped after the
    aggregation by an aggregated flag; a filter before it would be pushed into
    the scan with the whole decoding inlined.
    """
    others = [f for f in POST_FIELDS if f != "unique_id"]
    keyed = decoded.select(F.col("_key").alias("unique_id"), "_now", "last_modified", "object_key", *others)
    packed = F.struct(F.col("_now"), F.col("last_modified"), F.col("object_key"), *[F.col(c) for c in others])
    grouped = keyed.groupBy("unique_id").agg(
        F.max(packed).alias("_w"), F.max(F.col("unique_id").isNotNull()).alias("_usable")
    )
    return grouped.filter(F.col("_usable")).select(
        "unique_id", F.col("_w.last_modified").alias("last_modified"), F.col("_w.object_key").alias("object_key"),
        *[F.col(f"_w.{c}").alias(c) for c in others]
    )
