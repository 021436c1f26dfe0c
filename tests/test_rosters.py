"""Roster athletes: names, merged records, ids and exact matches.  All people are made up."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime

import pytest
from helpers import bag, write_tables

from heatwise.functions.text import title_case
from heatwise.plans import athletes

SITE = "https://tour.example.org"


def athlete(id_, name, nationality=None, dob=None, image=None):
    return {"id": id_, "name": name, "image": image, "dob": dob, "nationality": nationality}


def profile(number, name, sail="E-1", age=30):
    html = (f'<div class="sailor-details-info-top"><h2>{name}</h2></div><div class="sail-no">{sail}</div>'
            f'<div class="sailor-details-info-base">Age: {age} Nationality: Spanish</div>')
    return f"{SITE}/s/{number}", datetime(2026, 1, 1), html


@pytest.fixture
def base(spark, tmp_path):
    files = {
        "event_1_division_1_unique_athletes.json": json.dumps([
            athlete("1", "ana SOL", "Spain", "1990-02-03"), athlete("2", "o'neil jean-luc", None, "x-1"), athlete("3", None, "Spain")]),
        "event_2_division_1_unique_athletes.json": json.dumps([
            athlete("4", "Ana Sol", "Spain", None, "pic"), athlete("5", "Ana Sol", "France", "1990-07-07"), athlete("2", "O'Neil  Jean-Luc", "Chile")]),
        "event_3_division_1_unique_athletes.json": "[]", "event_4_division_1_unique_athletes.json": '[{"id": "9", "na',
        "event_5_division_1_unique_athletes.json": None}
    return write_tables(
        spark, tmp_path, rosters=("file_name string, landed_at timestamp, body string", [(n, datetime(2026, 1, 1), b) for n, b in files.items()]),
        site_pages=("url string, fetched_at timestamp, html string", [
            profile(1, "Ana Sol"), profile(2, "Ana Sol"), profile(3, "Ana Sol"), profile(4, "ana sol"), profile(5, "Denied", "X-1"), profile(6, "nan")]),
        countries=("demonym string, name string, heats_nationality string", [("Spanish", "Spain", "Spain")]),
        fix_rules=("rule_id long, kind string, target_column string, match_value string, new_value string, when_column string, when_value string", [
            (1, "deny", "sail_no", "X-1", None, None, None), (2, "replace_value", "name", "ana sol", "Ann Sol", None, None),
            (3, "replace_substring", "name", "Sol", "Sun", None, None), (4, "set_where", "profile_url", f"{SITE}/s/1", None, "sail_no", "E-9")]))


def test_title_case(spark):
    rows = spark.createDataFrame([("o'neil jean-luc  ÉMILE",), (None,), ("",)], "name string")
    assert [r[0] for r in rows.select(title_case("name")).collect()] == ["O'Neil Jean-Luc  Émile", None, ""]


def test_name_counts_use_the_latest_record(spark, base):
    assert bag(athletes.roster_name_counts(spark, base).collect()) == bag([("Ana Sol", 3), ("O'Neil  Jean-Luc", 1)])


def test_unreadable_rosters_are_set_aside(spark, base):
    files = {r.file_name for r in athletes.roster_rejects(spark, base).collect()}
    assert "event_4_division_1_unique_athletes.json" in files and "event_3_division_1_unique_athletes.json" not in files


def test_same_name_and_nationality_is_one_athlete(spark, base):
    merged = {(r.name, r.nationality): r for r in athletes.merged_roster_athletes(spark, base).collect()}
    ana = merged["Ana Sol", "Spain"]
    assert (ana.id, ana.alt_id, ana.image, ana.dob, ana.yob, ana.merged_ids) == ("1", "1", "pic", "1990-02-03", 1990, ["1", "4"])
    assert merged["Ana Sol", "France"].merged_ids == ["5"] and merged["Ana Sol", "France"].alt_id is None


def test_stable_ids(spark, base):
    rows = athletes.athlete_stable_ids(spark, base).collect()
    expected = {(r.name, r.yob): f"{int(hashlib.md5(f'{r.name}_{r.yob or 'nan'}'.encode()).hexdigest(), 16) % 10**8:08d}" for r in rows}
    assert {(r.name, r.yob): r.stable_id for r in rows} == expected
    assert expected["Ana Sol", 1990] == "00816483" and ("ana SOL", 1990) in expected and len(rows) == len(expected) == 5


def test_exact_matches_pair_equal_names_in_order(spark, base):
    # France comes before Spain; the third profile of that name and the differently written one stay free
    assert bag(athletes.exact_name_matches(spark, base).collect()) == bag([
        ("5", f"{SITE}/s/1", 100, "Exact"), ("1", f"{SITE}/s/2", 100, "Exact")])


def test_denied_and_corrected_profiles(spark, base):
    rows = athletes.deny_filtered_profiles(spark, base).select("profile_url", "name", "sail_no").collect()
    assert sorted((r.profile_url[-1], r.name, r.sail_no) for r in rows) == [
        ("1", "Ana Sun", "E-9"), ("2", "Ana Sun", "E-1"), ("3", "Ana Sun", "E-1"), ("4", "Ann Sun", "E-1")]
