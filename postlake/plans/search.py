"""Full-text search index of the keyed table, with the relevance of each post to each of its terms (BM25)."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.session import run_dir, written
from postlake.sources.tables import KEYED_POSTS, read_table

RUN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
MARKS = regex.compile(r"\p{M}+")
SATURATION, BY_LENGTH = 1.2, 0.75


def terms(text: str) -> list[str]:
    """Runs of letters, marks and digits, whatever their case and compatibility form; marks alone are no term."""
    return [t for t in RUN.findall(unicodedata.normalize("NFKC", text).lower()) if not MARKS.fullmatch(t)]


def tag_texts(tag_list: str) -> list[str]:
    """The strings in a JSON array, or the text itself if it is none."""

    def no_number(name: str):
        raise ValueError(name)  # NaN and the like aren't JSON

    try:
        tags = json.loads(tag_list, parse_constant=no_number)
    except (ValueError, RecursionError):
        return [tag_list]
    return [t for t in tags if isinstance(t, str)] if isinstance(tags, list) else [tag_list]


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, title, description, tags in zip(*(batch[c].to_pylist() for c in ("unique_id", "title", "description", "tag_list"))):
            texts = [t for t in (title, description) if t is not None] + (tag_texts(tags) if tags is not None else [])
            found = Counter(t for text in texts for t in terms(text))
            rows += [(t, key, n, found.total(), i == 0) for i, (t, n) in enumerate(found.items())]
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["term", "unique_id", "n_occurrences", "length", "first"])


def search_index(posts: DataFrame, target: str) -> DataFrame:
    """A row per term and post of ``posts`` (unique_id, title, description, tag_list) that has it, written to ``target``.

    A post's own terms are counted where it is read, so only the number of posts per term takes a shuffle. Common terms
    are counted in parts first, and Spark splits their rows in the join.
    """
    kinds = "term string, unique_id string, n_occurrences long, length long, first boolean"
    postings = written(posts.select("unique_id", "title", "description", "tag_list").mapInArrow(_postings, kinds), f"{target}/postings")
    n_all, mean = postings.filter("first").agg(F.count(F.lit(1)), F.avg("length")).first()
    of_term = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"))
    f, n = F.col("n_occurrences"), F.col("n_posts")
    rarity = F.log(1 + (n_all - n + 0.5) / (n + 0.5))
    weight = (SATURATION + 1) * f / (f + SATURATION * (1 - BY_LENGTH + BY_LENGTH * F.col("length") / F.lit(mean or 1.0)))
    return written(postings.join(of_term, "term").select("term", "unique_id", "n_occurrences", "n_posts", (rarity * weight).alias("score")), f"{target}/index")


def post_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of all posts in the keyed table."""
    return search_index(read_table(spark, data_dir, KEYED_POSTS), run_dir(spark, "post_search_index"))
