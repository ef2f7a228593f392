"""Remove every byte of a corpus that lies in a long string which occurs more than once.

The corpus is parsed without prefixes in the way: wherever the hash of the next few bytes is small, a phrase begins.
Equal strings are so cut into equal phrases, wherever they stand. A string of the given length belongs to the
first phrase that begins in it, and starts in the phrase before. All strings of one phrase are judged together:

1. If the phrase and what follows it (the parse) repeat as a whole, all its strings do.
2. If only a part around its beginning repeats, the phrase is at the edge of a repetition. Of each distinct such
   phrase (the dictionary), the strings are put in order one by one, so that equal ones become neighbours.

Order here is that of 64-bit fingerprints: neighbours only have to be equal or not over the full length, for which
no alphabetic order is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.filters import id_filter, passes
from postlake.llm.tables import stored
from postlake.llm.words import mix, powers, text_bytes

TRIGGER = 16  # bytes whose hash decides whether a phrase begins
PHRASE = 64  # mean bytes of a phrase
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class StringHasher:
    """Fingerprints of any strings of a byte array, from one pass over it."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def read(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if len(self.up) < n:
            self.up, self.down = powers(_BASE, n + n // 4), powers(_INVERSE, n + n // 4)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: n - 1], out=self.sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))


def _phrases(size: int):
    """Rows (part, whole, row, low, high, n): the strings that start at low..high, all with the same first phrase.

    ``part`` is what all of them must share with an equal string elsewhere, ``whole`` their common extent. Strings in
    which no phrase begins stand for themselves; periodic text is full of them, so those that repeat within
    their document are settled here, and count as two elsewhere.
    """
    half = size // 2

    def of_document(h: StringHasher, a: int, e: int, row: int) -> Iterator[tuple[np.ndarray, ...]]:
        last = e - size
        at = np.arange(a, e - TRIGGER + 1)
        begin = at[h(at, at + TRIGGER) < np.uint64((1 << 64) // PHRASE)]
        before = np.concatenate([[a - 1], begin[:-1]])
        low, high = np.maximum(before + 1, begin - (size - TRIGGER)), np.minimum(begin, last)
        ones = lambda x: np.ones(len(x), np.int64)
        bare = np.ones(last - a + 1, np.int8)
        step = np.zeros(last - a + 2, np.int64)
        some = low <= high
        np.add.at(step, low[some] - a, 1), np.add.at(step, high[some] - a + 1, -1)
        bare = np.flatnonzero(np.cumsum(step[:-1]) == 0) + a
        near = np.maximum(low, begin - half)
        for lo, hi, x, y in ((near, high, 0, size - half), (low, np.minimum(high, begin - half - 1), -half, TRIGGER)):
            ok = lo <= hi
            t, lo, hi = begin[ok], lo[ok], hi[ok]
            yield h(t + x, t + y), h(lo, hi + size) + (t - lo).astype(np.uint64) * _SPREAD, lo - a, hi - a, ones(lo)
        if len(bare):
            keys = h(bare, bare + size)
            names, first, which, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            yield names, names, bare[first] - a, bare[first] - a, np.minimum(n, 2)
            again = bare[n[which] > 1]
            if len(again):
                ends = np.flatnonzero(np.diff(again) > 1)
                lo, hi = again[np.append(0, ends + 1)], again[np.append(ends, len(again) - 1)]
                own = mix(np.uint64(row & (1 << 64) - 1) + lo.astype(np.uint64) * _SPREAD)
                yield own, own, lo - a, hi - a, 2 * ones(lo)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        h = StringHasher()
        for whole in batches:
            for start in range(0, len(whole), 64):
                batch = whole.slice(start, 64)
                data, offsets = text_bytes(batch["text"])
                h.read(data)
                parts = []
                for a, e, row in zip(offsets.tolist(), offsets[1:].tolist(), batch["row"].to_pylist()):
                    if e - a >= size:
                        parts += [(p.view(np.int64), w.view(np.int64), np.full(len(p), row), lo, hi, n) for p, w, lo, hi, n in of_document(h, a, e, row)]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["part", "whole", "row", "low", "high", "n"])

    return run


def _wanted(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted, batch["row"].to_numpy())))

    return run


def _strings(size: int):
    """Fingerprints of all strings that start in the asked ranges of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        h = StringHasher()
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for i in range(len(batch)):
                ranges = batch["asked"][i].as_py()
                if ranges:
                    h.read(data[offsets[i] : offsets[i + 1]])
                    at = np.unique(np.concatenate([np.arange(r["low"], r["high"] + 1) for r in ranges]))
                    yield pa.RecordBatch.from_arrays([pa.array(h(at, at + size).view(np.int64)), pa.array(np.full(len(at), batch["row"][i].as_py())), pa.array(at)], ["string", "row", "at"])

    return run


def _cut(size: int):
    spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            spans, kept = [], []
            for i, (ranges, single) in enumerate(zip(batch["sure"].to_pylist(), batch["found"])):
                own = data[offsets[i] : offsets[i + 1]]
                step = np.zeros(len(own) + 1, np.int64)
                for r in ranges or ():
                    step[r["low"]] += 1
                    step[r["high"] + size] -= 1
                at = np.array(single.as_py() or [], np.int64)
                np.add.at(step, at, 1), np.add.at(step, at + size, -1)
                gone = np.cumsum(step[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                spans.append([{"begin": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
                kept.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(spans, spans_type), pa.array(kept, pa.binary())], ["row", "spans", "kept"])

    return run


def row_key():
    """Names a row by its id and text; rows equal in both are copies and share their fate."""
    return F.xxhash64("doc_id", "text")


def cut_repeats(docs: DataFrame, size: int = 400) -> DataFrame:
    """row (see ``row_key``), ``spans`` (byte ranges removed) and ``kept`` (the bytes that stay) of all texts of
    ``docs`` that hold a string of ``size`` bytes which also starts elsewhere, in the same text or another.

    Matches never cross documents, and overlaps count. Null and short texts hold no such string. ``kept`` may begin or
    end within a character, since strings are cut by bytes.
    """
    texts = docs.select(row_key().alias("row"), "text")
    phrases = texts.mapInArrow(_phrases(size), "part long, whole long, row long, low long, high long, n long")
    phrases = phrases.select("part", "whole", "row", F.col("low").cast("int"), F.col("high").cast("int"), F.col("n").cast("int"))
    same, near = Window.partitionBy("part", "whole"), Window.partitionBy("part")
    judged = phrases.withColumns({"copies": F.sum("n").over(same), "first": F.min(F.struct("row", "low")).over(same)})
    judged = judged.withColumns({"least": F.min("whole").over(near), "most": F.max("whole").over(near)})
    edge = (F.col("least") < F.col("most")) & (F.struct("row", "low") == F.col("first"))  # one of each distinct phrase speaks for all
    judged = judged.select("row", "low", "high", (F.col("copies") > 1).alias("sure"), edge.alias("edge")).filter("sure or edge")
    judged = stored(judged, "phrases")

    ranges = lambda which: F.collect_list(F.when(F.col(which), F.struct("low", "high")))
    asked = judged.groupBy("row").agg(ranges("sure").alias("sure"), ranges("edge").alias("asked"))  # no longer than the text
    some = texts.mapInArrow(_wanted(id_filter(judged.select("row"))), "row long, text string").dropDuplicates(["row"])
    some = stored(some.join(asked, "row"), "repeated-texts")

    strings = some.select("row", "text", "asked").mapInArrow(_strings(size), "string long, row long, at long").withColumn("at", F.col("at").cast("int"))
    known = F.count("*").over(Window.partitionBy("string"))
    found = strings.withColumn("n", known).filter("n > 1").groupBy("row").agg(F.collect_list("at").alias("found"))
    both = some.drop("asked").join(found, "row", "left").filter("size(sure) > 0 or found is not null")
    return both.mapInArrow(_cut(size), "row long, spans array<struct<begin:long,end:long>>, kept binary")
