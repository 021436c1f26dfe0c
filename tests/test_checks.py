"""People behind results, facts without a listed division, and divisions to fetch again."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from helpers import bag
from pyspark.sql import functions as F

from heatwise.functions.text import day_first_date
from heatwise.plans import checks, ladders, results, sync, tour


def test_heats_ids_lead_to_the_main_roster_id(spark):
    used = spark.createDataFrame([("1", 2), ("2", 1), ("9", 4), ("5", 1), (None, 3)], "athlete_id string, results long")
    merged = spark.createDataFrame([("A", "1", ["1", "2"]), (None, "5", ["5"])], "name string, id string, merged_ids array<string>")
    assert bag(checks.resolve_heats_ids(used, merged).collect()) == bag([
        ("1", "Linked", "1", 2), ("2", "Linked", "1", 1), ("9", "Unknown", None, 4), ("5", "Unknown", None, 1), (None, "Unknown", None, 3)])


def test_shared_sail_numbers_name_nobody(spark):
    used = spark.createDataFrame([("A_K-1", 1), ("B_K-2", 1), ("C_K-2", 1), ("D_K-3", 1), ("E_K-4", 1), ("F_K-5", 1)], "athlete_id string, results long")
    profiles = spark.createDataFrame([("K-1", "u1"), ("K-2", "u2"), ("K-3", "u3"), ("K-3", "u4"), ("K-5", "u5")], "sail_no string, profile_url string")
    links = spark.createDataFrame([("77", "u1"), ("78", None)], "id string, profile_url string")
    got = {r.athlete_id: (r.status, r.person_id) for r in checks.resolve_tour_ids(used, used, profiles, links).collect()}
    assert got == {"A_K-1": ("Linked", "77"), "B_K-2": ("Shared", None), "C_K-2": ("Shared", None), "D_K-3": ("Shared", None),
                   "E_K-4": ("Unknown", None), "F_K-5": ("Linked", "u5")}


def test_every_result_has_one_person_or_a_reason(spark, odd):
    got = checks.result_athletes(spark, odd).collect()
    want = collections.Counter()
    for source, job in (("heats", results.division_heat_results), ("tour", ladders.ladder_heat_results)):
        want.update((source, r.athlete_id) for r in job(spark, odd).select("athlete_id").collect())
    assert {(r.source, r.athlete_id): r.results for r in got} == dict(want)
    assert len(got) == len(want)
    assert all((r.person_id is None) == (r.status == "Missing") == (r.athlete_id is None) for r in got)


def test_day_first_dates(spark):
    texts = {"03/04/2024": dt.date(2024, 4, 3), " 3/4/2024\n": dt.date(2024, 4, 3), "31/02/2024": None, "2024-04-03": None,
             "3/4/24": None, "": None, None: None, "29/2/2024": dt.date(2024, 2, 29), "13/13/2024": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", day_first_date("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts


def test_due_divisions(spark):
    events = spark.createDataFrame([
        (1, "Live", "", "01/02/2024", None), (2, "Published", "", None, None), (3, "Published", "Live -> Published", None, None),
        (4, "On Hold", "", None, None), (5, None, "New Event Added", None, None)], "id long, status string, updates string, start_date string, finish_date string")
    divisions = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", "c"), ("3", "d"), ("04", "e")], "event_id string, event_division_id string")
    landed = spark.createDataFrame([("1", "a"), ("1", "a"), ("9", "d")], "event_id string, event_division_id string")
    got = sync.due_divisions(events, divisions, landed).select("event_id", "event_division_id", "action", F.col("start_date").cast("string"))
    assert bag(got.collect()) == bag([(1, "a", "replace", "2024-02-01"), (1, "b", "add", "2024-02-01"), (3, "d", "add", None),
                                      (4, None, None, None), (5, None, None, None)])


def test_refresh_covers_every_due_event(spark, small):
    got = {r.event_id for r in sync.divisions_to_refresh(spark, small).collect()}
    changed = {r.id for r in sync.snapshot_diff(spark, small).collect() if r.updates}
    running = {r.id for r in sync.sync_events(spark, small).collect() if r.status in ("Live", "On Hold")}
    assert got == changed | running
