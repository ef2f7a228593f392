"""Reporting over the append-only relational table written by the stream.

Rows may repeat (replayed micro-batches, several versions of one post), so
every report states whether it counts rows or distinct posts.  Tags are the
pieces of ``tag_list`` split at each comma plus the white space after it; a
row counts once per distinct piece it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.media import media_code
from postlake.functions.tags import distinct_tags
from postlake.operators.latest import latest_by_key
from postlake.schemas import POST_FIELDS
from postlake.sources.tables import KEYED_POSTS, STREAM_PROGRESS, STREAM_STORE, UPLOAD_MESSAGES, read_table

CONTENT = POST_FIELDS + ["count_of_tags"]


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STREAM_STORE)


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and rows carrying each tag."""
    s = _store(spark, data_dir).filter(F.col("unique_id").isNotNull() & F.col("tag_list").isNotNull())
    tags = s.select("unique_id", F.explode(distinct_tags("tag_list")).alias("tag"))
    return tags.groupBy("tag").agg(
        F.countDistinct("unique_id").alias("n_posts"), F.count(F.lit(1)).alias("n_rows")
    )


def top_tags_per_category(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` tags of each category by distinct posts, ranked without ties."""
    s = _store(spark, data_dir).filter(
        F.col("category").isNotNull() & F.col("unique_id").isNotNull() & F.col("tag_list").isNotNull()
    )
    tags = s.select("category", "unique_id", F.explode(distinct_tags("tag_list")).alias("tag"))
    counts = tags.groupBy("category", "tag").agg(F.countDistinct("unique_id").alias("n_posts"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.col("n_posts").desc(), F.col("tag").asc()))
    ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "tag", "n_posts")


def category_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct posts and time range per category (null is its own category)."""
    return _store(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("unique_id").alias("n_posts"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def media_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per category and short media code, with the share of the category's posts."""
    s = _store(spark, data_dir).filter(F.col("unique_id").isNotNull())
    s = s.select("category", media_code("is_image_or_video").alias("media_code"), "unique_id")
    pairs = s.groupBy("category", "media_code").agg(F.countDistinct("unique_id").alias("n_posts"))
    per_cat = s.groupBy(F.col("category").alias("_cat")).agg(F.countDistinct("unique_id").alias("_cat_posts"))
    joined = pairs.join(per_cat, pairs["category"].eqNullSafe(per_cat["_cat"]), "inner")
    return joined.select(
        "category", "media_code", "n_posts", (F.col("n_posts") / F.col("_cat_posts")).alias("share")
    )


def tag_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of count_of_tags per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most n / ``accuracy``.
    """
    s = _store(spark, data_dir).filter(F.col("count_of_tags").isNotNull())
    q = s.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("count_of_tags", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "category",
        "n_rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_tags(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` tags carried by the most rows.

    Counts are partial-aggregated per tag before the shuffle, so the shuffle
    holds one row per distinct tag and map task and the counts are exact,
    which is inside any error bound a sketch would give.
    """
    s = _store(spark, data_dir).filter(F.col("tag_list").isNotNull())
    counts = s.select(F.explode(distinct_tags("tag_list")).alias("tag")).groupBy("tag").count()
    best = counts.orderBy(F.col("count").desc(), F.col("tag").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("tag").asc()))
    return best.select(rank.cast("int").alias("rank"), "tag", F.col("count").cast("double").alias("approx_rows"))


def append_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch (rows sharing one processing time): rows repeating earlier content.

    Rows are first collapsed to (content, timestamp) counts, so a group of
    identical copies becomes one row per batch before any window runs.
    """
    s = _store(spark, data_dir).filter(F.col("timestamp").isNotNull())
    per_batch = s.groupBy(*CONTENT, "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("timestamp").over(Window.partitionBy(*CONTENT))
    flagged = per_batch.withColumn("_replayed", F.col("timestamp") > first)
    out = flagged.groupBy("timestamp").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_replayed"), F.col("_n")).otherwise(0)).alias("n_replayed"),
    )
    return out.select(
        "timestamp",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_replayed").cast("bigint").alias("n_replayed"),
        (F.col("n_rows") == F.col("n_replayed")).alias("all_replayed"),
    )


def append_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest appended state of each post: a row at its largest timestamp, and its row count."""
    s = _store(spark, data_dir).filter(F.col("unique_id").isNotNull())
    values = [c for c in CONTENT if c != "unique_id"]
    latest = latest_by_key(s, "unique_id", ["timestamp"], values, count_as="n_rows")
    return latest.select("unique_id", F.col("timestamp").alias("last_ts"), "n_rows", *values)


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post: in the keyed table?  How many rows and versions in the append table?"""
    s = _store(spark, data_dir).filter(F.col("unique_id").isNotNull())
    per_version = s.groupBy(*POST_FIELDS).agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_ts"))
    per_post = per_version.groupBy("unique_id").agg(
        F.sum("_n").cast("bigint").alias("stream_rows"),
        F.count(F.lit(1)).alias("stream_versions"),
        F.max("_ts").alias("last_stream_ts"),
    )
    keyed = read_table(spark, data_dir, KEYED_POSTS).select(F.col("unique_id").alias("_kid")).distinct()
    j = keyed.join(per_post, keyed["_kid"] == per_post["unique_id"], "full_outer")
    in_keyed = F.col("_kid").isNotNull()
    in_stream = F.col("unique_id").isNotNull()
    return j.select(
        F.coalesce("_kid", "unique_id").alias("unique_id"),
        in_keyed.alias("in_keyed"),
        F.coalesce("stream_rows", F.lit(0)).cast("bigint").alias("stream_rows"),
        F.coalesce("stream_versions", F.lit(0)).cast("bigint").alias("stream_versions"),
        F.col("last_stream_ts"),
        F.when(in_keyed & in_stream, "both").when(in_keyed, "keyed_only").otherwise("stream_only").alias("status"),
    )


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tags that rows carry together, with the share of each tag's posts that carry both."""
    s = _store(spark, data_dir).filter(F.col("unique_id").isNotNull() & F.col("tag_list").isNotNull())
    rows = s.select("unique_id", "tag_list").distinct().select("unique_id", F.array_sort(distinct_tags("tag_list")).alias("tags"))
    per_tag = rows.select("unique_id", F.explode("tags").alias("tag")).groupBy("tag").agg(F.countDistinct("unique_id").alias("n"))
    firsts = rows.select("unique_id", "tags", F.posexplode("tags").alias("i", "tag_a"))
    later = F.slice("tags", F.col("i") + 2, F.size("tags"))
    pairs = firsts.select("unique_id", "tag_a", F.explode(later).alias("tag_b"))
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.countDistinct("unique_id").alias("n_posts"))
    a = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("_a"))
    b = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("_b"))
    return counts.join(a, "tag_a").join(b, "tag_b").select(
        "tag_a", "tag_b", "n_posts", (F.col("n_posts") / F.col("_a")).alias("share_a"), (F.col("n_posts") / F.col("_b")).alias("share_b")
    )


def stream_batch_latency(spark: SparkSession, data_dir: str, block: int = 1000) -> DataFrame:
    """How far each micro-batch of the append table ran behind the newest message it read.

    A batch's range of offsets is cut into whole blocks and the single offsets at its ends. Both meet the messages
    (newest time per offset and per block) in one equi-join, so no message is compared with ranges that miss it.
    """
    at = ["topic", "partition"]
    batches = _store(spark, data_dir).select("timestamp").filter(F.col("timestamp").isNotNull()).distinct()
    messages = read_table(spark, data_dir, UPLOAD_MESSAGES).select(*at, "offset", F.col("timestamp").alias("ts"))
    single = messages.groupBy(*at, F.lit(False).alias("whole"), F.col("offset").alias("part")).agg(F.max("ts").alias("ts"))
    blocks = messages.groupBy(*at, F.lit(True).alias("whole"), F.floor(F.col("offset") / block).alias("part")).agg(F.max("ts").alias("ts"))

    held = messages.groupBy(*at).agg(F.min("offset").alias("_min"), (F.max("offset") + 1).alias("_end"))
    ranges = read_table(spark, data_dir, STREAM_PROGRESS).distinct().join(held, at).select(
        "timestamp", *at, F.greatest("start_offset", "_min").alias("lo"), F.least("end_offset", "_end").alias("hi")
    ).filter("lo < hi")
    ranges = ranges.withColumn("b0", F.ceil(F.col("lo") / block)).withColumn("b1", F.floor(F.col("hi") / block))
    numbers = lambda lo, hi: F.when(lo < hi, F.sequence(lo, hi - 1)).otherwise(F.array().cast("array<bigint>"))
    lo, hi, b0, b1 = (F.col(c) for c in ("lo", "hi", "b0", "b1"))
    ends = F.when(b0 < b1, F.concat(numbers(lo, b0 * block), numbers(b1 * block, hi))).otherwise(numbers(lo, hi))
    parts = ranges.select("timestamp", *at, F.lit(False).alias("whole"), F.explode(ends).alias("part")).unionByName(
        ranges.select("timestamp", *at, F.lit(True).alias("whole"), F.explode(numbers(b0, b1)).alias("part"))
    )
    newest = parts.join(single.unionByName(blocks), [*at, "whole", "part"]).groupBy("timestamp").agg(F.max("ts").alias("newest_message_ts"))
    lag = F.unix_micros("timestamp") - F.unix_micros("newest_message_ts")
    return batches.join(newest, "timestamp", "left").select("timestamp", "newest_message_ts", lag.alias("lag_us"))


def category_follower_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per category of the keyed table, and the median and largest of their follower counts.

    Counts are text such as 850, 196k or 3M; other text, and numbers beyond 64 bits, are unknown.
    """
    text = F.col("follower_count")
    factor = F.when(text.endswith("k"), 1_000).when(text.endswith("M"), 1_000_000).otherwise(1)
    digits = F.when(text.rlike(r"^[0-9]+[kM]?\z"), F.regexp_replace(F.rtrim(text, F.lit("kM")), "^0+(?=[0-9])", ""))
    number = F.when(F.length(digits) < 20, (digits.try_cast("decimal(20,0)") * factor).try_cast("bigint"))
    posts = read_table(spark, data_dir, KEYED_POSTS).select("category", number.alias("n"))
    return posts.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count("n").alias("n_known"),
        F.median("n").alias("median_followers"), F.max("n").alias("max_followers"),
    )
