"""Appending micro-batches to a relational table, each row once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.sinks import fs
from postlake.sources.jdbc import RelationalTable, quoted


def append_relational(rows: DataFrame, table: RelationalTable) -> None:
    """Inserts rows in batches; each task commits its own."""
    rows.write.mode("append").jdbc(table.url, table.name, properties={"batchsize": "10000", **table.properties})


class RelationalAppend:
    """An append table that a retried micro-batch can't double.

    A failed micro-batch may have inserted the rows of some tasks. So each one is first written to ``outbox``, a shared
    folder, where its rows get numbers. What isn't in the table yet, by batch and number, is inserted from there; a
    retry finds the same rows with the same numbers and inserts the rest. The table has two columns for this besides
    those of ``schema``: ``batch_id`` and ``batch_row``, both bigint. ``append`` inserts rows.
    """

    def __init__(self, spark: SparkSession, table: RelationalTable, schema: T.StructType, outbox: str, append=append_relational):
        self.spark, self.table, self.schema, self.outbox, self.append = spark, table, schema, outbox.rstrip("/"), append

    def write(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"{self.outbox}/batch={int(batch_id)}"
        if not fs.exists(self.spark, f"{folder}/_SUCCESS"):
            numbered = rows.select(self.schema.fieldNames()).withColumn("batch_row", F.monotonically_increasing_id())
            numbered.write.mode("overwrite").parquet(folder)
        waiting = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch_row", T.LongType())])).parquet(folder)
        number, batch = (quoted(c, self.table.quote) for c in ("batch_row", "batch_id"))
        there = self.table.query(self.spark, f"SELECT {number} FROM {self.table.name} WHERE {batch} = {int(batch_id)}")
        self.append(waiting.join(there, "batch_row", "left_anti").withColumn("batch_id", F.lit(int(batch_id)).cast("long")), self.table)

    def read(self) -> DataFrame:
        columns = ", ".join(quoted(c, self.table.quote) for c in self.schema.fieldNames())
        return self.table.query(self.spark, f"SELECT {columns} FROM {self.table.name}")
