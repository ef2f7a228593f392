"""Tables that a job writes on the way, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlake.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once and read back: later steps repeat none of its work, and no executor's loss undoes it."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
