"""Mix sources to target weights: how many words of each document a training mix takes.

Every document gets a random key from a hash. A source's documents, in the order of their keys, are one long
ribbon of words; the mix takes as many whole lengths of the ribbon as fit into the source's budget, and
then its beginning up to the exact word at which the budget is spent. Key ranges split each ribbon over the
cluster: only their totals are added up in order, and each range is sorted on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Words of a text: each ends where a blank or the end of the text follows."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD}+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most_repeats: int) -> DataFrame:
    """Adds ``target``, the words to take from each source, to its (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn. They share ``share`` times all words by
    weight. No target passes ``most_repeats`` times its source; what that leaves over is shared again by weight.
    All sources below their limit then stand at one level of words per weight, which follows from the sums
    over the sources with lower limits per weight. One row per source passes through this window.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limits = sizes.select("source", "source_size", weight.alias("weight")).withColumn("limit", F.col("source_size") * most_repeats)
    below = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(all_rows) * F.lit(share) - F.coalesce(F.sum("limit").over(below), F.lit(0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(below), F.lit(0))
    )
    at_limit = F.col("limit") / F.col("weight") <= F.col("level")
    shared = F.max(F.when(~at_limit, F.col("level"))).over(all_rows)  # that of the first source below its limit
    return limits.withColumn("level", level).select(
        "source", "source_size", F.when(at_limit, F.col("limit").cast("double")).otherwise(F.col("weight") * shared).alias("target")
    )


def mix_sources(docs: DataFrame, weights: list[int] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: the words the mix takes, repeats counted.

    Needs ``doc_id``, ``text`` and ``source``. A null text has no words; documents of null source are a source of
    their own. Equal rows stand next to each other on the ribbon. The same rows and seed give the same mix. Columns
    of the added names are replaced.
    """
    spark = docs.sparkSession
    # more ranges than tasks keep tasks even; the order within a source is that of the keys, however many there are
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumns({"size": word_count(F.col("text")), "_mix_key": F.xxhash64(F.lit(seed), "doc_id", "text")}).withColumn(
        "_mix_range", F.floor((F.col("_mix_key") / F.lit(2.0**64) + 0.5) * ranges)
    )
    totals = keyed.groupBy("source", "_mix_range").agg(F.sum("size").alias("_mix_words"))
    earlier = Window.partitionBy("source").orderBy("_mix_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.withColumn("_mix_begin", F.coalesce(F.sum("_mix_words").over(earlier), F.lit(0)))
    targets = source_targets(totals.groupBy("source").agg(F.sum("_mix_words").alias("source_size")), list(weights), share, most_repeats)
    plan = begins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
    plan = plan.select(F.col("b.source").alias("_mix_source"), F.col("_mix_range").alias("_mix_in"), "_mix_begin", "source_size", "target")

    before = Window.partitionBy("source", "_mix_range").orderBy("_mix_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_mix_before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("source_size", "target")
    out = placed.join(plan, F.col("source").eqNullSafe(F.col("_mix_source")) & (F.col("_mix_range") == F.col("_mix_in")), "left")
    budget = F.round("target").cast("long")
    rest = budget - F.col("_mix_begin") - F.col("_mix_before") - F.expr("cast(round(target) as bigint) div greatest(source_size, 1)") * F.col("source_size")
    whole = F.expr("cast(round(target) as bigint) div greatest(source_size, 1)") * F.col("size")
    taken = whole + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return out.withColumn("taken", taken.cast("long")).drop("_mix_key", "_mix_range", "_mix_before", "_mix_source", "_mix_in", "_mix_begin")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken whole, and once more cut to the words left over."""
    words = F.col("taken")
    copies = F.sequence(F.lit(0), F.greatest(F.ceil(words / F.greatest("size", F.lit(1))) - 1, F.lit(0)).cast("int"))
    left = F.least(F.col("size"), words - F.col("_mix_copy") * F.col("size"))
    begin = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"{BLANK}*{WORD}+"), F.lit(0)), F.lit(1), left.cast("int")), "")
    out = mixed.filter("taken > 0").withColumn("_mix_copy", F.explode(copies))
    return out.withColumn("text", F.when(left < F.col("size"), begin).otherwise(F.col("text"))).drop("_mix_copy")
