"""Faulty and repeated landings: no good row is lost, and no replaced row survives.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

from heatwise.operators import divisions
from heatwise.plans import results, sync
from heatwise.sources import ladders, rosters
from pyspark.sql import functions as F

NAME = "event_007_division_12.json"


def document(places: dict[str, int], rank_only: bool = False) -> str:
    """A division with one heat, or a rank-only one whose totals repeat the places."""
    result = [{"athleteId": a, "total": p if rank_only else 10.5 - p, "place": str(p),
               "rides": {a: [{"total": 3.5, "category": "Waves", "scoring_ride": True}], "none": None}} for a, p in places.items()]
    heats = [{"id": "1", "eventDivisionId": "12", "round": "Final", "roundPosition": 0, "position": 0, "result": result}]
    return json.dumps({"data": {"eventDivision": {"id": "12", "division": {"id": "3", "name": "Men"}, "heats": heats}}})


def land(spark, folder, bodies):
    start = dt.datetime(2024, 1, 1)
    rows = [(NAME, start + dt.timedelta(days=i), b) for i, b in enumerate(bodies)]
    path = f"{folder}/{len(bodies)}"
    spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string").write.parquet(f"{path}/division_docs.parquet")
    return path


def test_later_landings_replace_all_earlier_rows(spark, tmp_path):
    good, cut, ranks = document({"a": 1, "b": 2}), document({"a": 1})[:60], document({"c": 1, "d": 2}, rank_only=True)
    out, seen = f"{tmp_path}/facts", []
    for count in (1, 2, 3):
        landed = land(spark, tmp_path, [good, cut, ranks][:count])
        seen.append(sorted((r.event_id, r.athlete_id) for r in results.division_fact_tables(spark, landed, out).collect()))
    assert seen == [[("007", "a"), ("007", "b")], [], [("007", "c"), ("007", "d")]]


def test_null_ride_list_keeps_the_other_rides(spark, tmp_path):
    landed = land(spark, tmp_path, [document({"a": 1, "b": 2})])
    docs = results.current_docs(spark, landed).filter("valid")
    assert divisions.heat_rides(docs).count() == 2


def test_null_score_list_keeps_the_other_scores(spark):
    sailor = {"sailorName": "A B", "sailNo": "X-1", "scores": {"wave": [{"score": "4.5", "counting": True}], "jump": None}}
    body = json.dumps({"heat": {"heatId": "9", "sailors": [{"sailor": sailor}]}})
    raw = spark.createDataFrame([("9", "c", "e", body)], "heat_id string, category_code string, event_id string, body string")
    assert ladders.sheet_items(ladders.parse_sheets(raw)).count() == 1


def test_roster_may_start_with_white_space(spark):
    raw = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), '\n\t [{"id": "1", "name": "A"}]')],
                                "file_name string, landed_at timestamp, body string")
    assert [r.id for r in rosters.roster_records(raw).collect()] == ["1"]


def test_sync_without_a_stored_table_starts_empty_and_writes_a_version(spark, small, tmp_path):
    spark.read.parquet(f"{small}/catalog_polls.parquet").write.parquet(f"{tmp_path}/in/catalog_polls.parquet")
    state = sync.sync_events(spark, f"{tmp_path}/in", state_root=f"{tmp_path}/state")
    assert state.count() > 0
    assert state.filter(F.col("updates") != "New Event Added").count() == 0
    assert sync.versioned.versions(spark, f"{tmp_path}/state") == [1]
