"""Tables that jobs write to, and relational ones that they read; Spark stands in for the database."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.plans import source_jobs
from postlake.schemas import APPEND_SCHEMA
from postlake.sinks.batch_log import BatchLog
from postlake.sinks.jdbc import RelationalAppend
from postlake.sinks.keyed_table import BucketedTable
from postlake.sources.jdbc import RelationalTable, quoted, read_relational
from postlake.sources.tables import read_table
from postlake.streaming import append

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("o", T.IntegerType()),
    ]
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batch_log_rewrites_a_retried_batch(spark, scratch):
    log = BatchLog(spark, f"{scratch}/log", SCHEMA)
    log.write(spark.createDataFrame([("a", "1", 1)], SCHEMA), 0)
    log.write(spark.createDataFrame([("b", "2", 2)], SCHEMA), 1)
    log.write(spark.createDataFrame([("b", "2", 2)], SCHEMA), 1)
    assert _rows(log.read()) == [("a", "1", 1), ("b", "2", 2)]
    assert _rows(log.read_before(1)) == [("a", "1", 1)]


class Stand(RelationalTable):
    """A relational table that is a view of the session, so that Spark answers the queries for it."""

    def query(self, spark, sql):
        return spark.sql(sql)

    def read(self, spark, predicates):
        parts = [spark.table(self.name).filter(p) for p in predicates]
        assert max(p.count() for p in parts) <= 2 * spark.table(self.name).count() / len(parts) + 1
        return reduce(lambda a, b: a.unionAll(b), parts)


def test_relational_table_is_read_once_in_even_ranges(spark, scratch):
    values = [*range(50), *(10**9 + i * 10**6 for i in range(50)), None]  # a cluster, then wide gaps
    spark.createDataFrame([(v, f"row {i}") for i, v in enumerate(values)], "index long, name string").createOrReplaceTempView("posts_in_database")
    table = Stand("", "posts_in_database", quote="`")
    read = read_relational(spark, table, "index", 8)
    assert _rows(read) == _rows(spark.table("posts_in_database"))
    spark.table("posts_in_database").limit(0).createOrReplaceTempView("empty_in_database")
    assert read_relational(spark, Stand("", "empty_in_database", quote="`"), "index", 8).count() == 0
    assert quoted('a"b', '"') == '"a""b"'


def test_sampled_publish_takes_a_relational_source(spark, data_root):
    odd = f"{data_root}/odd"
    read_table(spark, odd, "source_posts").createOrReplaceTempView("source_in_database")
    source = read_relational(spark, Stand("", "source_in_database", quote="`"), "index", 4)
    assert _rows(source_jobs.sampled_publish(spark, odd, source=source)) == _rows(source_jobs.sampled_publish(spark, odd))


def test_retried_batches_are_inserted_once(spark, scratch):
    """The first try of a batch fails after some of its tasks have inserted their rows."""
    columns = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SCHEMA)}, batch_row long, batch_id long"
    path = f"{scratch}/table"
    spark.createDataFrame([], columns).write.parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("appended_in_database")
    fails = [True]

    def insert(rows, table):
        rows = rows.cache()
        rows.filter("k < 'c'" if fails[0] else "true").write.mode("append").parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(table.name)
        if fails.pop(0):
            raise ConnectionError("made up for the test")

    rows = [(k, "same", i % 2) for i, k in enumerate("abcdabcd")]
    make = lambda shift: spark.createDataFrame([(k, v, o + shift) for k, v, o in rows], SCHEMA).repartition(3)
    sink = RelationalAppend(spark, Stand("", "appended_in_database", quote="`"), SCHEMA, f"{scratch}/outbox", insert)
    with pytest.raises(ConnectionError):
        sink.write(make(0), 0)
    assert sink.read().count() == 4
    fails[:] = [False] * 3
    sink.write(make(100), 0)  # a retry may see another clock; the rows of the first try count
    sink.write(make(0), 0)
    sink.write(make(10), 1)
    assert _rows(sink.read()) == sorted(rows + [(k, v, o + 10) for k, v, o in rows], key=repr)


def test_stream_appends_to_a_relational_table(spark, data_root, scratch):
    odd, clock = f"{data_root}/odd", dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    path, fields = f"{scratch}/table", [*APPEND_SCHEMA.fields, T.StructField("batch_row", T.LongType()), T.StructField("batch_id", T.LongType())]
    spark.createDataFrame([], T.StructType(fields)).write.parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("stream_in_database")

    def insert(rows, table):
        rows.write.mode("append").parquet(path)
        spark.catalog.refreshByPath(path)
        spark.read.parquet(path).createOrReplaceTempView(table.name)

    sink = RelationalAppend(spark, Stand("", "stream_in_database", quote="`"), APPEND_SCHEMA, f"{scratch}/outbox", insert)
    assert _rows(append.stream_append(spark, odd, clock, table=sink)) == _rows(append.stream_append(spark, odd, clock))


def test_keyed_table_shuffles_only_the_load(spark, scratch, capsys):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
    make = lambda *rows: spark.createDataFrame(rows, schema)
    table = BucketedTable(spark, "keyed_for_test", f"{scratch}/keyed", schema, "k", initial=make(("a", "1"), ("b", None)))
    assert _rows(table.read()) == [("a", "1"), ("b", None)]
    for rows, want in (((("b", "2"), ("c", None)), [("a", "1"), ("b", "2"), ("c", None)]), ((("c", "3"),), [("a", "1"), ("b", "2"), ("c", "3")])):
        for _ in range(2):  # loading the same rows again changes nothing
            table.upsert(make(*rows))
            assert _rows(table.read()) == want
    capsys.readouterr()
    table.merged(make(("d", "4")))[0].explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1, plan

    bad = make(("e", "5")).withColumn("v", F.raise_error(F.lit("made up for the test")))
    with pytest.raises(Exception, match="made up"):
        table.upsert(bad)
    assert _rows(table.read()) == want  # a failed load leaves the table as it was
    table.upsert(make(("e", "5")))
    assert table.read().count() == 4


def test_published_messages_keep_positions_of_their_own(spark, scratch):
    from postlake.schemas import TOPIC_SCHEMA
    from postlake.sinks.topic import publish

    for n in (40, 3):
        messages = spark.range(n).selectExpr("cast(null as binary) as key", "cast(id as string) as value").repartition(4)
        publish(messages.selectExpr("key", "cast(value as binary) as value"), f"{scratch}/topic", "posts")
    read = spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/topic")
    assert read.select("topic", "partition", "offset").distinct().count() == 43
    assert read.filter("timestamp is null or timestampType is null").count() == 0
