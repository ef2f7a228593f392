"""Taking each topic position once, across micro-batches and restarts, without state that grows in the executors."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.operators.messages import POSITION
from postlake.sinks.batch_log import BatchLog

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("block", T.LongType(), True),
    ]
)
BLOCK = 10_000_000


class SeenPositions:
    """A log of the positions each micro-batch took, in folders by partition and block of offsets."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root, POSITION_SCHEMA, partition_by=("partition", "block"))

    def first_copies(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per position that no earlier micro-batch took; the positions are logged.

        Of each partition, only the blocks between the batch's lowest and highest offset are read. A retried batch is
        compared with the batches before it alone, so it takes the same positions again.
        """
        block = F.floor(F.col("offset") / BLOCK)
        bounds = batch.groupBy("partition").agg(F.min(block).alias("low"), F.max(block).alias("high")).collect()  # a row per partition
        touched = [(F.col("partition") == b["partition"]) & F.col("block").between(b["low"], b["high"]) for b in bounds if b["low"] is not None]
        earlier = self.log.read_before(batch_id).filter(reduce(or_, touched, F.lit(False)))
        new = batch.dropDuplicates(POSITION).join(earlier.select(POSITION), POSITION, "left_anti")
        self.log.write(new.select(*POSITION, block.alias("block")), batch_id)
        return new
