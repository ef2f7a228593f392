"""Order-dependent operators that stay parallel when one group is huge.

A plain window partitioned by a Kafka partition or by a post's key puts the
whole group into one task: a topic has only a handful of partitions, and one
post may carry a tenth of all messages.  Both operators here split each group
into ordered blocks, solve each block with a bounded window, and carry the
state between blocks through a small per-block summary (one row per block).
The results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import run_dir, written


def prior_max(df: DataFrame, group: list[str], order: str, value: str, out: str, block_size: int = 1 << 20) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the group with a lower ``order``.

    ``order`` must be a non-negative integer unique within the group (a topic
    offset).  Rows are cut into blocks of ``block_size`` consecutive order
    values; a block's running max starts from the max of all earlier blocks.
    """
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    blocks = d.groupBy(*group, "_blk").agg(F.max(value).alias("_blk_max"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*group, "_blk", F.max("_blk_max").over(earlier).alias("_carry"))
    within = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(within))
    d = d.join(carry, on=[*group, "_blk"], how="left")
    return d.withColumn(out, F.greatest("_within", "_carry")).drop("_blk", "_within", "_carry")


def sorted_blocks(df: DataFrame, order: list[str]) -> DataFrame:
    """``df``, written once in ``order``, with ``_blk``: neighbouring rows share one, and later rows have larger ones.

    Blocks have about as many rows each, whatever the values, so a key with many rows is spread over several.
    """
    path = run_dir(df.sparkSession, "sorted")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ranged.withColumn("_blk", F.spark_partition_id()), path)


def number_versions(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``version``, which counts the rows of each key from 1 in ``order``, and ``n_versions``, their number."""
    blocks = sorted_blocks(df, [key, *order])
    sizes = blocks.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    of_key = Window.partitionBy(key)  # a row per block
    sizes = sizes.select(
        F.col(key).alias("_key"),
        F.col("_blk").alias("_at"),
        F.coalesce(F.sum("_n").over(of_key.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(of_key).alias("n_versions"),
    )
    within = blocks.withColumn("_row", F.row_number().over(Window.partitionBy(key, "_blk").orderBy(*order)))
    numbered = within.join(sizes, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_blk") == F.col("_at")))
    return numbered.withColumn("version", F.col("_before") + F.col("_row")).select(*df.columns, "version", "n_versions")


def version_runs(
    df: DataFrame,
    key: str,
    order: list[str],
    content: list[str],
    time_col: str,
) -> DataFrame:
    """Collapse each key's ordered rows into runs of equal ``content`` (versions).

    Rows are ordered per key by ``order`` (which starts with ``time_col``).  A
    new version starts at a key's first row and wherever the content differs
    from the previous row's, so a reverted edit starts a new version too.

    Returns one row per (key, version): ``version`` numbered 1, 2, ... per key,
    ``valid_from`` (time of the version's first row), ``valid_to`` (the next
    version's valid_from, null for the last), ``n_rows`` and the content.

    Rows are dealt into sorted blocks of about equal size; the content before
    a block's first row and the version count before it come from a summary
    per key and block, so no task ever holds all rows of a key with many.
    """
    cstruct = F.struct(*[F.col(c) for c in content])
    d = sorted_blocks(df.select(key, *order, cstruct.alias("_c")), [key, *order]).withColumnRenamed("_blk", "_b")
    ostruct = F.struct(*[F.col(c) for c in order], F.col("_c"))

    # Within a block: flag rows whose content differs from the row before.
    w = Window.partitionBy(key, "_b").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("_c").over(w)
    d = d.withColumn("_chg", (prev.isNotNull() & ~prev.eqNullSafe(F.col("_c"))).cast("int"))
    d = d.withColumn("_cum", F.sum("_chg").over(running))

    # Per key and block (same partitioning, no new shuffle): first and last content
    # and the changes inside it; across a key's blocks, whether the block's
    # first row starts a version and how many versions started before it.
    buckets = d.groupBy(key, "_b").agg(
        F.min(ostruct).alias("_first"), F.max(ostruct).alias("_last"), F.sum("_chg").alias("_inner")
    )
    by_bucket = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag(F.col("_last._c")).over(by_bucket)
    buckets = buckets.select(
        key,
        "_b",
        "_inner",
        (prev_last.isNull() | ~prev_last.eqNullSafe(F.col("_first._c"))).cast("int").alias("_starts"),
    )
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        key, "_b", "_starts", F.coalesce(F.sum(F.col("_inner") + F.col("_starts")).over(before), F.lit(0)).alias("_carry")
    )
    d = d.join(buckets, on=[key, "_b"], how="left").withColumn(
        "version", (F.col("_carry") + F.col("_starts") + F.col("_cum")).cast("int")
    )

    versions = d.groupBy(key, "version").agg(
        F.min(time_col).alias("valid_from"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("_c").alias("_c"),
    )
    # A version ends where the next one begins, which the row of that one tells it.
    ends = versions.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    out = versions.join(ends, [key, "version"], "left")
    return out.select(key, "version", "valid_from", "valid_to", "n_rows", *[F.col(f"_c.{c}").alias(c) for c in content])
