"""Topic messages checked and typed against the post contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import json_kinds as jk
from postlake.schemas import POST_FIELDS

POSITION = ["topic", "partition", "offset"]


def with_fields(df: DataFrame) -> DataFrame:
    """Parse the payload as UTF-8 JSON (``_v``) and add the per-field helper columns."""
    text = df.withColumn("_text", F.col("value").cast("string"))
    return jk.with_members(text, "_text").drop("_text")


def checked(df: DataFrame) -> DataFrame:
    """Topic rows with ``reason``, ``field`` and ``accepted`` (the contract verdict)."""
    reason, field = jk.verdict()
    out = with_fields(df).select("*", reason, field)
    return jk.drop_helpers(out.withColumn("accepted", F.col("reason").isNull()))


def accepted_posts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed post rows of accepted messages, one per distinct topic position.

    ``keep`` lists the topic columns carried along (default: position and time).
    Copies are removed on the narrow typed rows, and the acceptance filter is
    applied after that dedup: Catalyst cannot push a filter on an aggregated
    column below the aggregate, so the verdict is not re-derived inside the
    scan filter and each payload is parsed once.
    """
    keep = keep or ["topic", "partition", "offset", "timestamp"]
    reason, _ = jk.verdict()
    accepted = reason.isNull()
    typed = with_fields(df).select(
        *keep, accepted.alias("_accepted"), *[F.when(accepted, c).alias(n) for c, n in zip(jk.typed_fields(), POST_FIELDS)]
    )
    deduped = typed.dropDuplicates([c for c in POSITION if c in keep])
    return deduped.filter(F.col("_accepted")).drop("_accepted")
