"""Streaming over rows that are sorted by a key, a run of equal keys at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole runs only, and where each run begins in them, its end last; ``keys`` are 64-bit integers."""
    waiting: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for k in keys:
            x = table[k].to_numpy()
            new[1:] |= x[1:] != x[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        if waiting and all(waiting[-1][k][-1] == batch[k][0] == batch[k][-1] for k in keys):
            waiting.append(batch)  # still the same run
            continue
        table = pa.Table.from_batches([*waiting, batch])
        at = cut(table)
        if at[-1]:
            yield table.slice(0, at[-1]), at
        waiting = table.slice(at[-1]).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, np.append(cut(table), len(table))
