"""Approximate reports within their error bounds, publishing round trips, and the dual-sink stream."""

import json
from pathlib import Path

import pytest

from postlake.plans import append_reports, source_jobs
from postlake.streaming import append, landing, pipelines
from tests import oracle


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(Path(data_root) / "odd")


def test_tag_count_quantiles_within_rank_error(spark, odd_dir):
    values = oracle.run_duckdb("SELECT category, count_of_tags FROM stream_store WHERE count_of_tags IS NOT NULL", odd_dir)
    groups = {}
    for r in values.to_dict("records"):
        groups.setdefault(r["category"], []).append(int(r["count_of_tags"]))
    got = {r["category"]: r for r in append_reports.tag_count_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for cat, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["n_rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[cat][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_published_messages_round_trip(spark, odd_dir, scratch):
    accepted = source_jobs.sampled_publish(spark, odd_dir, target=f"{scratch}/topic")
    rows = {r["draw"]: r for r in accepted.collect()}
    messages = spark.read.parquet(f"{scratch}/topic").collect()
    assert len(messages) == len(rows) > 0
    assert all(m["key"] is None for m in messages)
    assert all(b < 128 for m in messages for b in bytes(m["value"]))
    payloads = sorted((json.loads(bytes(m["value"])) for m in messages), key=lambda d: json.dumps(d, sort_keys=True))
    fields = sorted(
        ({k: v for k, v in r.asDict().items() if k not in ("draw", "position")} for r in rows.values()),
        key=lambda d: json.dumps(d, sort_keys=True),
    )
    assert payloads == fields


def test_dual_sink_matches_each_path(spark, odd_dir):
    summary = {r["sink"]: r for r in pipelines.dual_sink_stream(spark, odd_dir).collect()}
    assert summary["landing_zone"]["n_rows"] == landing.topic_landing(spark, odd_dir).count()
    assert summary["append_table"]["n_rows"] == append.stream_append(spark, odd_dir).count()
