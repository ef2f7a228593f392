"""The corpus operators over a folder's tables, each reduced to ids, counts and digests of its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import alignment, decontaminate, host_rules, html_text, importance, mixing, repeats, similar_sets, simhash, token_files, url_rules, whitening
from postlake.llm.tables import documents

#: The filter list: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
GOOD = "quality = 1 and toxic = 0"
END_ID = 2


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by how much they resemble those labelled good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return importance.judge_quality(documents(spark, data_dir), labels, F.expr(GOOD))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    found = html_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and describes each document from what the files hold."""
    return token_files.token_digests(spark, token_files.write_tokens(documents(spark, data_dir), tokenizer_path(), END_ID))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the filter list allows each page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    return host_rules.host_rules(documents(spark, data_dir)).drop("source", "host_failed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it leaks."""
    found = decontaminate.benchmark_hits(documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), ["doc_id"])
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_sets.near_duplicates(documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur elsewhere too."""
    docs = documents(spark, data_dir)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    cut = repeats.cut_repeats(docs, 400).select("row", removed.alias("removed"), F.size("spans").cast("long").alias("n"), F.sha2("kept", 256).alias("digest"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", repeats.row_key().alias("row"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return whole.join(cut, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n", F.lit(0)).alias("n_spans"),
        F.coalesce("digest", "whole").alias("kept_sha256"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the group of documents with nearly the same one."""
    found = simhash.similar_fingerprints(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer lie over each other in every document."""
    found = alignment.align_tokenizers(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components of all different ones."""
    found = whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
