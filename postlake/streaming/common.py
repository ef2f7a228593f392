"""Running a stream, and the processing clock."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clock_column(clock: dt.datetime | None) -> Column:
    """Processing time: the given instant, or the current time of the micro-batch.

    ``current_timestamp()`` is fixed once per query execution, so every row of
    one micro-batch shares it.
    """
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def run_foreach_batch(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Start ``process`` on each micro-batch with a checkpoint.

    The default trigger processes everything available and stops; pass
    e.g. ``{"processingTime": "1 minute"}`` and ``wait=False`` to keep running.
    """
    q = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        q.awaitTermination()
    return q
