"""Physical plans keep the properties the jobs rely on at scale."""

from pathlib import Path

import pytest

from postlake.operators.landing import decode_landed, quarantined
from postlake.operators.messages import accepted_posts
from postlake.plans import append_reports, keyed_load
from postlake.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(Path(data_root) / "odd")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_each_payload_is_parsed_once(spark, odd_dir, capsys):
    topic = read_table(spark, odd_dir, "upload_messages")
    landing = read_table(spark, odd_dir, "landing_objects")
    cleaned, _ = keyed_load.clean_landing(landing)
    for df in [accepted_posts(topic), cleaned, quarantined(decode_landed(landing))]:
        assert _plan(df, capsys).count("parseJson(") == 1


def test_scans_read_only_needed_columns(spark, odd_dir, capsys):
    plan = _plan(append_reports.tag_frequency(spark, odd_dir), capsys)
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "tag_list" in read_schema and "description" not in read_schema and "title" not in read_schema
