"""Quality by importance resampling: keep the documents that look drawn from the good ones.

Two generative models of hashed n-grams are counted, one on documents labelled good and one on the whole corpus.
The log ratio of their likelihoods is a document's importance. Adding Gumbel noise and taking the k largest
sums draws k documents without replacement, in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.llm.tables import stored
from postlake.llm.words import WORDS_AND_SIGNS, Words, WordHasher, mix

BUCKETS = 1 << 14


class Model(NamedTuple):
    log_ratio: np.ndarray  # by bucket
    labels: dict[int, bool]  # labelled documents that weren't counted: whether they are good


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, as two rows; -1 where a document's last word has no successor.

    A word followed by itself falls into one bucket whatever the word, since repetition tells more than the word.
    """
    one, two = (words.hashes >> np.uint64(50)).astype(np.int64), np.full(len(words.hashes), -1, np.int64)
    if len(one):
        a, b = words.hashes[:-1], words.hashes[1:]
        two[:-1] = np.where(a == b, 0, (mix(a * np.uint64(3) + b) >> np.uint64(50)).astype(np.int64))
        ends = words.first[1:][np.diff(words.first) > 0] - 1
        two[ends] = -1
    return one, two


def _counting(labels: dict[int, bool]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, raw, good = WordHasher(WORDS_AND_SIGNS), np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                words = cut(batch["text"])
                one, two = ngrams(words)
                raw += np.bincount(one + 1, minlength=BUCKETS + 1) + np.bincount(two + 1, minlength=BUCKETS + 1)
                for d, doc in enumerate(batch["doc_id"].to_pylist()):
                    if labels.get(doc):
                        own = slice(words.first[d], words.first[d + 1])
                        good += np.bincount(one[own] + 1, minlength=BUCKETS + 1) + np.bincount(two[own] + 1, minlength=BUCKETS + 1)
        some = np.flatnonzero(raw[1:])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[1:][some]), pa.array(good[1:][some])], ["bucket", "raw", "good"])

    return run


def fit(docs: DataFrame, labels: DataFrame, good: Column, sample: int = 20_000, seed: int = 0) -> Model:
    """Counts n-grams over all of ``docs``, and over those that ``labels`` call good.

    At most ``sample`` labelled documents are used, drawn by a hash of their ids. Every other one is counted; the rest
    set the cut later, since a model rates the documents it was counted on too well. The counts are sums over a fixed
    number of buckets, whatever the corpus.
    """
    some = labels.filter("doc_id is not null").select("doc_id", F.coalesce(good, F.lit(False)).alias("good"))
    some = some.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "good").limit(sample).toArrow()
    some = list(zip(some["doc_id"].to_pylist(), some["good"].to_pylist()))
    counted, known = dict(some[::2]), {d: good for d, good in some[1::2]}
    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_counting(counted), "bucket long, raw long, good long")
    rows = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[rows["bucket"].to_numpy()], target[rows["bucket"].to_numpy()] = rows["raw"].to_numpy(), rows["good"].to_numpy()
    if not target.sum():
        return Model(np.zeros(BUCKETS), known)
    rate = (raw + 1) / (raw.sum() + BUCKETS)  # also the prior of the smaller model, with the weight of one n-gram a bucket
    return Model(np.log((target + BUCKETS * rate) / (target.sum() + BUCKETS)) - np.log(rate), known)


def _scoring(model: Model, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, ratio = WordHasher(WORDS_AND_SIGNS), np.append(model.log_ratio, 0.0)  # -1 finds the zero
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                words = cut(batch["text"])
                one, two = ngrams(words)
                total = np.concatenate([[0.0], np.cumsum(np.round((ratio[one] + ratio[two]) * 2**20))])  # whole numbers: sums don't depend on the batch
                score = (total[words.first[1:]] - total[words.first[:-1]]) / 2**20
                label = [model.labels.get(d) for d in batch["doc_id"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(score), pa.array(label, pa.bool_())], [*keep, "log_importance", "label"])

    return run


def scored(docs: DataFrame, model: Model, keep: list[str], seed: int = 0) -> DataFrame:
    """Columns ``keep``, with ``log_importance``, ``label`` (where in the sample) and ``sample_key``, the noisy importance."""
    keep = [c for c in keep if c not in ("log_importance", "label", "sample_key")]
    schema = StructType([docs.schema[c] for c in keep] + StructType.fromDDL("log_importance double, label boolean").fields)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return docs.mapInArrow(_scoring(model, keep), schema).withColumn("sample_key", F.col("log_importance") - F.log(-F.log(uniform)))


def least_of_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value, found by counting ever narrower ranges; only ``few`` values reach the driver."""
    if k <= 0:
        return float("inf")
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= n:
        return float("-inf")
    while n > few and low < high:
        step = (high - low) / 1000
        inside = values.filter(F.col(column).between(low, high))
        bins = sorted(inside.groupBy(F.floor((F.col(column) - low) / step).alias("b")).agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True)
        for _, n, low, high in bins:
            if k <= n:
                break
            k -= n
    if low == high:
        return low
    return sorted((r[0] for r in values.filter(F.col(column).between(low, high)).select(column).collect()), reverse=True)[k - 1]


def best_cut(scores: np.ndarray, good: np.ndarray, good_weight: float = 3.0) -> float:
    """The score from which on documents count as good, so that the labelled ones err least; a good one lost weighs more."""
    if not len(scores) or good.all():
        return float("-inf")
    order = np.argsort(scores, kind="stable")
    s, g = scores[order], good[order]
    cost = np.concatenate([[0], np.cumsum(np.where(g, good_weight, -1.0))])
    cost[1:-1][s[1:] == s[:-1]] = np.inf  # equal scores stay together
    best = np.flatnonzero(cost == cost.min())
    i = int(best[0])
    return float("-inf") if i == 0 else float("inf") if i == len(s) else float((s[i - 1] + s[i]) / 2)


def threshold(docs: DataFrame, model: Model, seed: int = 0) -> tuple[DataFrame, float]:
    """The scores of all documents, and the ``sample_key`` from which on they are drawn.

    As many are drawn as have an importance above the cut that separates the labelled sample best.
    """
    scores = stored(scored(docs.select(F.col("doc_id").cast("long"), "text"), model, ["doc_id"], seed), "importance")
    known = scores.filter("label is not null").select("log_importance", "label").toArrow()
    cut = best_cut(known["log_importance"].to_numpy(), known["label"].to_numpy().astype(bool))
    return scores, least_of_largest(scores, "sample_key", scores.filter(F.col("log_importance") >= cut).count())


def judge_quality(docs: DataFrame, labels: DataFrame, good: Column) -> DataFrame:
    """doc_id, log_importance, sample_key and ``kept``. Texts without words have importance 0 and are drawn by noise alone
    or by where the cut lies; without labelled documents all are kept. Equal rows share their fate."""
    scores, least = threshold(docs, fit(docs, labels, good))
    return scores.select("doc_id", "log_importance", "sample_key", (F.col("sample_key") >= least).alias("kept"))


def keep_quality(docs: DataFrame, labels: DataFrame, good: Column) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps; texts are scored again rather than shuffled."""
    model = fit(docs, labels, good)
    _, least = threshold(docs, model)
    return scored(docs, model, docs.columns).filter(F.col("sample_key") >= least).select(docs.columns)
