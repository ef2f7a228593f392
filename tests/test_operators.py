"""Operators checked against brute-force versions on small, made-up rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from postlake.operators.latest import latest_by_key
from postlake.operators.sampling import draw_positions, first_rows, number_rows, sample_positions
from postlake.operators.sequence import prior_max, version_runs
from postlake.sinks.keyed_table import BucketedTable

T0 = dt.datetime(2026, 5, 1)


def _state(df):
    return sorted((r["k"], r["v"]) for r in df.collect())


def test_repeated_keys_through_batches(spark, scratch):
    batches = [
        [("A", 1, 0), ("B", 1, 1), ("A", 2, 2)],
        [("B", 2, 3), ("C", 1, 4)],
        [("C", None, 5)],
    ]
    table = BucketedTable(spark, "repeated_keys", f"{scratch}/keyed", spark.createDataFrame([], "k string, v int").schema, "k")
    expected = [
        [("A", 2), ("B", 1)],
        [("A", 2), ("B", 2), ("C", 1)],
        [("A", 2), ("B", 2), ("C", None)],
    ]
    for rows, want in zip(batches, expected):
        batch = spark.createDataFrame(rows, "k string, v int, seq int")
        latest = latest_by_key(batch, "k", ["seq"], ["v"]).select("k", "v")
        table.upsert(latest)
        assert _state(table.read()) == sorted(want, key=lambda r: r[0])
        table.upsert(latest)
        assert _state(table.read()) == sorted(want, key=lambda r: r[0])


def test_latest_ignores_older_and_replaces_untracked(spark):
    base = spark.createDataFrame(
        [("A", "a5", 5), ("B", "b-old", None), ("D", "d9", 9)], "k string, v string, o int"
    )
    upd = spark.createDataFrame([("A", "a3", 3), ("B", "b1", 1), ("C", "c1", 1), ("D", "d10", 10)], "k string, v string, o int")
    got = sorted(tuple(r) for r in latest_by_key(base.unionByName(upd), "k", ["o"], ["v"]).select("k", "v", "o").collect())
    assert got == [("A", "a5", 5), ("B", "b1", 1), ("C", "c1", 1), ("D", "d10", 10)]


def test_latest_does_not_depend_on_the_order_of_batches(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ABCDE"), f"v{i}", rnd.randint(0, 50), i) for i in range(60)]
    schema = "k string, v string, o int, i int"
    empty = spark.createDataFrame([], schema)

    def apply(chunks):
        state = empty
        for chunk in chunks:
            b = latest_by_key(spark.createDataFrame(chunk, schema), "k", ["o", "i"], ["v"]).select("k", "v", "o", "i")
            state = latest_by_key(state.unionByName(b), "k", ["o", "i"], ["v"]).select("k", "v", "o", "i")
        return sorted(tuple(r) for r in state.collect())

    forward = apply([rows[:20], rows[20:40], rows[40:]])
    backward = apply([rows[40:], rows[:20], rows[20:40]])
    whole = apply([rows])
    assert forward == backward == whole


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for part in range(3):
        offsets = sorted(rnd.sample(range(200), 60))
        for off in offsets:
            rows.append(("t", part, off, T0 + dt.timedelta(seconds=rnd.randint(0, 1000))))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    got = {
        (r["partition"], r["offset"]): r["prior"]
        for r in prior_max(df, ["topic", "partition"], "offset", "ts", "prior", block_size=7).collect()
    }
    for _, part, off, _ in rows:
        earlier = [ts for _, p, o, ts in rows if p == part and o < off]
        assert got[(part, off)] == (max(earlier) if earlier else None)


def test_version_runs_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for key in ["hot", "k1", "k2"]:
        n = 120 if key == "hot" else 15
        t = T0
        for i in range(n):
            t += dt.timedelta(seconds=rnd.randint(1, 90))
            rows.append((key, t, i, rnd.choice(["x", "y"]), rnd.choice([1, 2])))
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq int, a string, b int")
    got = sorted(
        tuple(r)
        for r in version_runs(df, "k", ["ts", "seq"], ["a", "b"], "ts")
        .select("k", "version", "valid_from", "valid_to", "n_rows", "a", "b")
        .collect()
    )
    want = []
    for key in ["hot", "k1", "k2"]:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        runs = []
        for r in seq:
            if runs and (runs[-1][2], runs[-1][3]) == (r[3], r[4]):
                runs[-1][1] += 1
            else:
                runs.append([r[1], 1, r[3], r[4]])
        for i, (start, n, a, b) in enumerate(runs):
            end = runs[i + 1][0] if i + 1 < len(runs) else None
            want.append((key, i + 1, start, end, n, a, b))
    assert got == sorted(want)


def test_number_rows_matches_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 40), rnd.choice(["a", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "i long, u string").repartition(5)
    numbered = number_rows(df, ["i", "u"]).collect()
    assert sorted(r["position"] for r in numbered) == list(range(len(rows)))
    ordered = sorted(numbered, key=lambda r: r["position"])
    keys = [(r["i"], "" if r["u"] is None else "~" + r["u"]) for r in ordered]
    assert keys == sorted(keys)


def test_many_rows_are_numbered_without_gaps(spark):
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    numbered = number_rows(rows, ["k"])
    assert numbered.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first() == (3_000_000, 0, 2_999_999)
    # each thousand positions holds smaller keys than the next
    blocks = numbered.groupBy((F.col("position") / 1000).cast("long").alias("b")).agg(F.min("k"), F.max("k")).orderBy("b").collect()
    assert all(x[2] < y[1] for x, y in zip(blocks, blocks[1:]))


def test_draws_do_not_depend_on_partitioning(spark):
    rows = [(i, f"id{i % 37}") for i in range(400)]
    df = spark.createDataFrame(rows, "index long, unique_id string")
    a = sample_positions(df, ["index", "unique_id"], draws=500, seed=100, max_offset=450)
    b = sample_positions(df.repartition(7), ["index", "unique_id"], draws=500, seed=100, max_offset=450)
    ra = sorted(tuple(r) for r in a.select("draw", "position", "index").collect())
    assert ra == sorted(tuple(r) for r in b.select("draw", "position", "index").collect())
    assert all(pos < 400 for _, pos, _ in ra)
    positions = {r["draw"]: r["position"] for r in draw_positions(spark, 500, 100, 451).collect()}
    assert {d for d, p in positions.items() if p < 400} == {d for d, _, _ in ra}


def test_latest_by_key_counts(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 2, "w")], "k string, o int, v string")
    got = sorted(tuple(r) for r in latest_by_key(df, "k", ["o"], ["v"], count_as="n").collect())
    assert got == [("a", 3, "y", 3), ("b", 2, "z", 1)]


def test_only_the_first_rows_are_kept_for_sampling(spark):
    values = [None] * 5 + [2**i for i in range(60)] + [7] * 400 + list(range(10**6, 10**6 + 4000))
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "index long, other int").repartition(5)
    in_order = sorted(values, key=lambda v: -1 if v is None else v)
    for n in (1, 5, 6, 300, 600, 4465, 9000):
        kept = [r["index"] for r in first_rows(df, "index", n).collect()]
        assert sorted(kept, key=lambda v: -1 if v is None else v)[:n] == in_order[:n]
        assert len(kept) < 3 * max(n, 410) or n > 2000
    assert first_rows(df.limit(0), "index", 3).count() == 0
