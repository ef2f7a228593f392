"""A filter over ids: tasks drop most rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def _mark(size: int):
    def words(ids: list[np.ndarray]) -> pa.RecordBatch:
        at = np.unique(np.concatenate(ids).view(np.uint64) % np.uint64(size))
        word = (at >> np.uint64(6)).astype(np.int64)
        bit = np.uint64(1) << ((at & np.uint64(56)) + np.uint64(7) - (at & np.uint64(7)))  # as packbits lays them
        new = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(word[new]), pa.array(np.bitwise_or.reduceat(bit, new).view(np.int64))], ["at", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            if len(batch):
                waiting.append(batch["id"].to_numpy())
            if sum(map(len, waiting)) > 1 << 22:
                yield words(waiting)
                waiting.clear()
        if waiting:
            yield words(waiting)

    return run


def bits_for(ids: int) -> int:
    """Bits for so many ids, at least 16 for each, up to 64 MB."""
    return min(max(BITS, 1 << (16 * ids).bit_length()), 1 << 29)


def id_filter(ids: DataFrame, size: int = BITS) -> np.ndarray:
    """``size`` bits (a power of two; 8 MB by default) for the 64-bit hashes in the only column of ``ids``.

    A full filter lets everything pass; the join after it decides.
    """
    rows = ids.toDF("id").filter("id is not null").mapInArrow(_mark(size), "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size // 64, np.int64)
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint8)


def passes(filled: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids.view(np.uint64) % np.uint64(8 * len(filled))
    return (filled[(at >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 > 0
