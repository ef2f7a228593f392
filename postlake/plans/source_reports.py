"""Checks and profiles of the relational source table before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.schemas import INT_FIELDS, POST_FIELDS
from postlake.sources.tables import SOURCE_POSTS, read_table

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def source_problem() -> tuple[F.Column, F.Column]:
    """(reason, field): the first null post field in post order ('missing'), or
    index outside signed 32 bits ('range'); both null for a valid row."""
    reason = F.lit(None).cast("string")
    field = F.lit(None).cast("string")
    for name in reversed(POST_FIELDS):
        bad = F.col(name).isNull()
        why = F.lit("missing")
        if name == "index":
            out_of_range = (F.col(name) < INT32_MIN) | (F.col(name) > INT32_MAX)
            bad = bad | out_of_range
            why = F.when(F.col(name).isNull(), "missing").otherwise("range")
        reason = F.when(bad, why).otherwise(reason)
        field = F.when(bad, F.lit(name)).otherwise(field)
    return reason, field


def validate_source(df: DataFrame) -> DataFrame:
    reason, field = source_problem()
    return df.select("*", reason.alias("reason"), field.alias("field"))


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract check of every source row (repeats included) before publishing."""
    v = validate_source(read_table(spark, data_dir, SOURCE_POSTS))
    return v.select("index", "unique_id", F.col("field").isNull().alias("accepted"), "reason", "field")


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty strings and distinct values of each source column, in one pass."""
    src = read_table(spark, data_dir, SOURCE_POSTS)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in POST_FIELDS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}"))
        empty = F.lit(0) if c in INT_FIELDS else F.count(F.when(F.col(c) == "", 1))
        aggs.append(empty.cast("bigint").alias(f"empty_{c}"))
        aggs.append(F.countDistinct(c).alias(f"distinct_{c}"))
    one = src.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"null_{c}").alias("n_null"),
                F.col(f"empty_{c}").alias("n_empty"),
                F.col(f"distinct_{c}").alias("n_distinct"),
            )
            for c in POST_FIELDS
        ]
    )
    return one.select(F.inline(rows))


def shared_image_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """image_src values carried by two or more distinct posts."""
    src = read_table(spark, data_dir, SOURCE_POSTS).filter(
        F.col("image_src").isNotNull() & (F.col("image_src") != "") & F.col("unique_id").isNotNull()
    )
    g = src.groupBy("image_src").agg(
        F.countDistinct("unique_id").alias("n_posts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("index").alias("min_index"),
    )
    return g.filter(F.col("n_posts") >= 2)


# White space trimmed from both ends when comparing category spellings:
# space, tab, newline, vertical tab, form feed and carriage return.
_EDGE_BLANKS = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each category in the source table.

    Categories differ in case and surrounding blanks, which splits every
    per-category report.  One row per normalized category (lower case, blanks
    trimmed at both ends) with its number of distinct raw spellings, those
    spellings sorted by code point and joined with '|', and its row count.
    The spellings of one category are few, so collecting them per group is
    bounded by the number of spellings, not by rows.
    """
    src = read_table(spark, data_dir, SOURCE_POSTS).filter(F.col("category").isNotNull())
    key = F.lower(F.regexp_replace("category", _EDGE_BLANKS, ""))
    per_spelling = src.groupBy(key.alias("category_key"), "category").agg(F.count(F.lit(1)).alias("_n"))
    out = per_spelling.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_join(F.array_sort(F.collect_list("category")), "|").alias("spellings"),
        F.sum("_n").alias("n_rows"),
    )
    return out.select("category_key", "n_spellings", "spellings", F.col("n_rows").cast("bigint").alias("n_rows"))
