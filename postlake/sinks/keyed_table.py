"""Keyed tables: a row per key, replaced by later loads.

:class:`BucketedTable` is a table of Spark's catalog, dealt into buckets by its key. A load shuffles only its own rows
into the buckets and joins them there; the table's rows stay where they are. :class:`CassandraTable` leaves the
merging to a store that has it. Loads take either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BUCKET = 2_000_000


class BucketedTable:
    """A view ``name`` of the catalog over the last load that was written in full; one load at a time.

    ``initial`` are the rows of a table that has had no load yet. Its size sets the number of buckets, unless given.
    Each load writes a new folder below ``root``, so readers of the one before aren't disturbed.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, schema: T.StructType, key: str, initial: DataFrame | None = None, buckets: int | None = None):
        self.spark, self.name, self.root, self.schema, self.key = spark, name, root.rstrip("/"), schema, key
        self.initial = initial
        self.buckets = buckets

    def read(self) -> DataFrame:
        if self.spark.catalog.tableExists(self.name):
            return self.spark.table(self.name)
        if self.initial is not None:
            return self.initial.select(self.schema.fieldNames())
        return self.spark.createDataFrame([], self.schema)

    def _base(self) -> tuple[DataFrame, int]:
        """The rows as dealt by key, and the number of buckets."""
        base = self.read()
        if self.spark.catalog.tableExists(self.name):
            buckets = int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('buckets')").first()["value"])
            return base, buckets
        buckets = self.buckets or max(8, -(-base.count() // ROWS_PER_BUCKET))
        return base.repartition(buckets, self.key), buckets

    def merged(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """The table after ``rows`` (one per key) replace or extend it; other rows stay as they are."""
        base, buckets = self._base()
        names = self.schema.fieldNames()
        new = rows.select(names).repartition(buckets, self.key).select(F.struct(names).alias("new"), F.col(self.key).alias("new_key"))
        both = base.join(new, F.col(self.key) == F.col("new_key"), "full_outer")
        return both.select([F.when(F.col("new_key").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in names]), buckets

    def upsert(self, rows: DataFrame) -> None:
        merged, buckets = self.merged(rows)
        load = f"load_{uuid.uuid4().hex[:12]}"
        merged.write.bucketBy(buckets, self.key).sortBy(self.key).option("path", f"{self.root}/{load}").saveAsTable(f"{self.name}_{load}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('buckets' = '{buckets}') AS SELECT * FROM {self.name}_{load}")


class CassandraTable:
    """A table of Apache Cassandra, whose inserts replace rows of the same primary key. Needs its Spark connector."""

    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(self, spark: SparkSession, keyspace: str, table: str):
        self.spark, self.options = spark, {"keyspace": keyspace, "table": table}

    def read(self) -> DataFrame:
        return self.spark.read.format(self.FORMAT).options(**self.options).load()

    def upsert(self, rows: DataFrame) -> None:
        rows.write.format(self.FORMAT).options(**self.options).mode("append").save()
