"""Fact tables that take in new landings, against a rebuild from all landings."""

from __future__ import annotations

import datetime
import json

import pytest
from helpers import bag

from heatwise.plans import refresh, results
from heatwise.sources import state

SCHEMA = "file_name string, landed_at timestamp, body string"


def landing(division, hour, places):
    """A made-up division document with one heat; ``places`` None gives a body cut short."""
    found = [{"athleteId": a, "total": 9.5 - p, "place": str(p)} for a, p in (places or {}).items()]
    heat = {"id": f"h{division}", "eventDivisionId": division, "round": "Final", "roundPosition": 1, "position": 1, "result": found}
    body = json.dumps({"data": {"eventDivision": {"id": division, "division": {"id": "1", "name": "Men"}, "heats": [heat]}}})
    return (f"event_1_division_{division}.json", datetime.datetime(2026, 1, 1, hour), body if places else body[:40])


FIRST = [landing(10, 5, {"a": 1, "b": 2}), landing(11, 5, {"c": 1, "d": 2}), landing(12, 5, {"e": 1}), landing(12, 5, {"e": 1}), landing(13, 5, {"f": 1})]
BATCH = [landing(10, 6, {"a": 2, "b": 1}), landing(10, 7, {"b": 1}), landing(11, 4, {"d": 1}), landing(12, 6, {"e": 1}), landing(13, 6, None), landing(14, 6, {"g": 1})]


@pytest.fixture
def land(spark, tmp_path):
    def write(name, rows):
        path = f"{tmp_path}/{name}/division_docs.parquet"
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(path)
        return spark.read.parquet(path)
    return write


def test_batch_writes_only_what_changed(spark, tmp_path, land):
    root = f"{tmp_path}/facts"
    assert refresh.apply_landings(land("first", FIRST), root)
    batch = land("batch", BATCH)
    assert refresh.apply_landings(batch, root)
    land("all", FIRST + BATCH)
    rebuilt = results.fact_tables(results.current_docs(spark, f"{tmp_path}/all"))
    for table, expected in rebuilt.items():
        assert bag(refresh.read_facts(spark, root, table).select(expected.columns).collect()) == bag(expected.collect()), table
    written = spark.read.parquet(state.table_location(spark, root, 2, "heat_results"))
    assert {r.event_division_id for r in written.collect()} == {"10", "14"}
    assert [r.event_division_id for r in refresh.division_index(spark, root).collect() if not r.valid] == ["13"]
    assert not refresh.apply_landings(batch, root) and state.versions(spark, root) == [1, 2]


def test_report(spark, tmp_path, land):
    land("all", FIRST + BATCH)
    rows = refresh.refresh_division_facts(spark, f"{tmp_path}/all", datetime.datetime(2026, 1, 1, 5, 30, tzinfo=datetime.timezone.utc)).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [
        ("10", "replaced", 2, 1), ("11", "kept", 2, 2), ("12", "kept", 1, 1), ("13", "replaced", 1, 0), ("14", "added", 0, 1)]


def test_nothing_before_the_cutoff(spark, tmp_path, land):
    land("all", FIRST)
    rows = refresh.refresh_division_facts(spark, f"{tmp_path}/all", datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)).collect()
    assert {r.action for r in rows} == {"added"} and len(rows) == 4
