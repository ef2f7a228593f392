"""JSON-lines datasets (local folders or object stores through Hadoop paths)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines; with ``schema`` there is no inference pass, columns that
    are null everywhere are kept and ints stay ints."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
