"""An append-only table written one micro-batch at a time, idempotently.

Each batch lands in its own folder ``batch=<id>``; writing a batch again (a
retried micro-batch after a failure) overwrites that folder only, so a replay
never appends twice.  Readers see the folders as a ``batch`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.sinks import fs


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch; columns in ``partition_by`` become sub-folders readers can prune."""
        (
            df.select([f.name for f in self.schema.fields])
            .write.mode("overwrite")
            .partitionBy(*self.partition_by)
            .parquet(f"{self.root}/batch={int(batch_id)}")
        )

    def read(self, with_batch: bool = False) -> DataFrame:
        """All written batches; an empty frame when nothing was written yet."""
        data = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [f for f in self.schema.fields if f.name in self.partition_by]
        full = T.StructType(data + [T.StructField("batch", T.LongType(), True)] + parts)
        if not fs.exists(self.spark, self.root):
            df = self.spark.createDataFrame([], full)
        else:
            df = self.spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        df = df.select([f.name for f in self.schema.fields] + ["batch"])
        return df if with_batch else df.drop("batch")

    def read_before(self, batch_id: int) -> DataFrame:
        """Rows of batches written before ``batch_id`` (the state a retried batch must see)."""
        return self.read(with_batch=True).filter(F.col("batch") < F.lit(int(batch_id))).drop("batch")
