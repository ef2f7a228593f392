"""Seeded sampling of rows by position, with replacement.

Draw ``d`` takes position ``p = int(first 15 hex digits of md5('seed:d')) mod
range``; any engine that can compute md5 reproduces the draws, and they do
not depend on partitioning.  Rows are numbered from 0 in a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.session import run_dir

PARTS = 32


def draw_positions(spark: SparkSession, draws: int, seed: int, n_positions: int) -> DataFrame:
    """``draws`` rows (draw, position) with position in [0, n_positions)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    head = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return spark.range(draws).select(F.col("id").alias("draw"), F.pmod(head, F.lit(n_positions)).alias("position"))


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``: 0-based rank of each row in ``order`` (ties are identical rows).

    Rows are range-partitioned, sorted and numbered within their partition, and written once in that shape: range
    boundaries come from a sample, so counts and rows must be read from one and the same partitioning. Each
    partition then starts after the rows of all earlier ones (a table of one row per partition).
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    path = run_dir(spark, "numbered")
    ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")).write.parquet(path)
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(starts, "_pid").withColumn("position", (F.col("_start") + local).cast("bigint")).drop("_pid", "_mid", "_start")


def first_rows(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows that hold the first ``n`` in order of the number ``column``, nulls first, and not many more.

    Counts the rows up to each of some values in one pass, keeps those up to the first value that has enough, and looks
    within them again as long as that leaves less than half of them.
    """
    kept, size = df, None
    while True:
        steps = [i / PARTS for i in range(PARTS)]
        values = kept.agg(F.percentile_approx(column, steps, 100 * PARTS)).first()[0]
        if not values:
            return kept
        values = sorted(set(values))
        below = [F.count_if(F.col(column).isNull() | (F.col(column) <= v)) for v in values]
        size, *counts = kept.agg(F.count(F.lit(1)), *below).first()
        enough = next(((v, c) for v, c in zip(values, counts) if c >= n), (None, size))
        if 2 * enough[1] > size:
            return kept
        kept = df.filter(F.col(column).isNull() | (F.col(column) <= enough[0]))


def sample_positions(
    df: DataFrame,
    order: list[str],
    draws: int | None = None,
    seed: int = 100,
    max_offset: int | None = None,
) -> DataFrame:
    """Rows drawn by seeded random position with replacement: (draw, position, row...).

    Positions range over 0..max_offset (default: the row count - 1); a
    position with no row yields nothing, and a row drawn twice appears twice.
    ``draws`` defaults to the row count.  ``order`` begins with a number; only
    rows up to the last position that can be drawn are sorted.
    """
    spark = df.sparkSession
    n_rows = None
    if draws is None or max_offset is None:
        n_rows = df.count()
    draws = n_rows if draws is None else draws
    n_positions = (n_rows if max_offset is None else max_offset + 1) or 1
    picks = draw_positions(spark, draws, seed, n_positions)
    rows = df if max_offset is None else first_rows(df, order[0], n_positions)
    return picks.join(number_rows(rows, order).filter(F.col("position") < n_positions), "position")
