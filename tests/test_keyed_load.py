"""The keyed load: staged and direct runs agree, a rerun changes nothing, quarantine reasons."""

from pathlib import Path

from pyspark.sql import functions as F

from postlake.plans import keyed_load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_staged_equals_direct(spark, data_root):
    d = str(Path(data_root) / "odd")
    assert _rows(keyed_load.staged_batch_load(spark, d)) == _rows(keyed_load.batch_load_keyed(spark, d))


def test_rerun_changes_nothing(spark, data_root, scratch):
    d = str(Path(data_root) / "odd")
    table = keyed_load.keyed_table(spark, d, f"{scratch}/keyed")
    first = _rows(keyed_load.batch_load_keyed(spark, d, table))
    assert first == _rows(keyed_load.batch_load_keyed(spark, d, table))


def test_quarantine_reasons(spark):
    # Made-up landed bodies for the test, several deliberately broken.
    rows = [
        ("a.json", '{"unique_id": "a", "tag_list": "x"}'),
        ("b.json", ""),
        ("c.json", '{"unique_id": '),
        ("d.json", '["x"]'),
        ("e.json", '{"unique_id": 5}'),
        ("f.json", '{\n "unique_id": "f"\n}'),
        ("g.json", '{"unique_id": "g"},"#end"] zzz'),
    ]
    df = spark.createDataFrame([(k, b, None, len(b)) for k, b in rows], "object_key string, body string, last_modified timestamp, size_bytes long")
    cleaned, rejected = keyed_load.clean_landing(df)
    assert sorted(r["unique_id"] for r in cleaned.collect()) == ["a", "f"]
    got = {r["object_key"]: r["reason"] for r in rejected.collect()}
    assert got == {"b.json": "malformed", "c.json": "malformed", "d.json": "not_object", "e.json": "no_key", "g.json": "malformed"}
    assert cleaned.filter(F.col("unique_id") == "a").first()["count_of_tags"] == 1
