"""Keep the latest record of each key.

Implemented as ``max(struct(order..., values...))`` per key: an algebraic
aggregate that Spark computes partially on the map side, so a hot key (one
post may carry a tenth of all messages) is reduced before the shuffle instead
of being collected into one task.  Ties in the order columns are broken by
the values, so the winner is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    values: list[str],
    count_as: str | None = None,
) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in values])
    aggs = [F.max(packed).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_w.o{i}").alias(c) for i, c in enumerate(order) if c not in values]
    cols += [F.col(f"_w.{c}").alias(c) for c in values]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
