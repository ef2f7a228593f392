"""Ranges of whole numbers, such as the offsets that micro-batches read, without comparing all ranges with each other.

A range [start, end) is cut into the few aligned blocks whose sizes are powers of two that make it up. A number lies in
one block of each size. So ranges and numbers, or ranges and ranges, meet by equal blocks, however long they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 48  # numbers are below 2 ** 48
STRETCH = 1 << 20  # numbers that one task looks at together


def blocks_of_range(start: Column, end: Column) -> Column:
    """Array of (level, block): the aligned blocks of 2 ** level numbers that together are [start, end)."""

    def at(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level).cast("long")
        low, high = F.floor((start + size - 1) / size), F.floor(end / size)
        return F.array(
            F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("block"))),
            F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("block"))),
        )

    return F.array_distinct(F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), at)), lambda b: b.isNotNull()))


def blocks_of_number(number: Column) -> Column:
    """Array of (level, block): the block of each size that has ``number``."""
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: F.struct(k.alias("level"), F.floor(number / F.pow(F.lit(2.0), k)).alias("block")))


def _by_block(df: DataFrame, blocks: Column) -> DataFrame:
    return df.withColumn("_b", F.explode(blocks)).select("*", F.col("_b.level").alias("_level"), F.col("_b.block").alias("_block")).drop("_b")


def reread_ranges(ranges: DataFrame, keys: list[str], time: str) -> DataFrame:
    """``ranges`` (keys, start, end, ``time``) with ``reread``: whether earlier ranges of the keys cover all of it together.

    Between two neighbouring ends of ranges, all numbers have the same ranges. So it is enough to find who read the
    first number of each such stretch first, and then the latest of these first readers within each range.
    """
    spans = ranges.filter(F.col("start") < F.col("end"))
    on = [*keys, "_level", "_block"]
    first_reader = _by_block(spans, blocks_of_range(F.col("start"), F.col("end"))).groupBy(*on).agg(F.min(time).alias("_first"))
    points = spans.select(*keys, F.explode(F.array("start", "end")).alias("_at")).distinct()
    read = _by_block(points, blocks_of_number(F.col("_at"))).join(first_reader, on).groupBy(*keys, "_at").agg(F.min("_first").alias("_first"))
    latest = _by_block(read, blocks_of_number(F.col("_at"))).groupBy(*on).agg(F.max("_first").alias("_latest"))
    found = _by_block(spans.distinct(), blocks_of_range(F.col("start"), F.col("end"))).join(latest, on)
    found = found.groupBy(*keys, "start", "end", time).agg((F.max("_latest") < F.col(time)).alias("reread"))
    return spans.join(found, [*keys, "start", "end", time])


def outside_ranges(points: DataFrame, ranges: DataFrame, keys: list[str], at: str) -> DataFrame:
    """The rows of ``points`` whose number ``at`` no range [start, end) of the same keys has, with ``gap``.

    Rows between the same two ranges share a ``gap``. Numbers are looked at in stretches, each with the ranges that
    reach into it, so neither a long series nor a long range is one task's work.
    """
    stretch = lambda c: F.floor(c / STRETCH)
    reach = F.sequence(stretch(F.col("start")), stretch(F.col("end") - 1))
    spans = ranges.filter(F.col("start") < F.col("end")).select(*keys, "start", "end").distinct().withColumn("_stretch", F.explode(reach))
    spans = spans.select(*keys, "_stretch", F.greatest("start", F.col("_stretch") * STRETCH).alias("_at"), F.col("end").alias("_end"))
    both = points.withColumns({"_stretch": stretch(F.col(at)), "_at": F.col(at), "_point": F.lit(True)}).unionByName(spans, allowMissingColumns=True)
    before = Window.partitionBy(*keys, "_stretch").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("_covered", F.max("_end").over(before)).filter("_point and (_covered is null or _covered <= _at)")
    gap = F.struct("_stretch", "_covered").alias("gap")
    return seen.select(*points.columns, gap)
