"""Event attributes and names read from the catalogue.  All events are made up."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from helpers import bag, write_tables

from heatwise.plans import catalog


def poll(number, org, *items):
    events = [dict(zip(("id", "name", "status", "date", "daysWindow"), item)) for item in items]
    at = datetime(2026, 1, number)
    return number, org, at, at, json.dumps({"data": {"organisationByShortName": {"events": events}}})


@pytest.fixture
def base(spark, tmp_path):
    polls = [
        poll(1, "a", ("1", "Old name 2023", "live", None, None)),
        poll(2, "a", ("1", "o'NEIL bay: 3 STAR Starboard Cup", "live", "2024-02-28T10:00:00.000Z", 2), ("2", "SYLT 2024: 5star", "live", "2024-07-01", None),
             ("3", "Twice", "live", "soon", 1), ("3", "Gran Canaria: 3 Star Gloria Cup 2024", "live", "2024-07-01", 0)),
        poll(1, "b", ("1", "Round 12345: 2024 Chile Open", "live", None, 3)),
    ]
    polls[2] = (3, *polls[2][1:])
    return write_tables(spark, tmp_path, catalog_polls=("poll_id long, org string, polled_at timestamp, received_at timestamp, body string", polls + polls[1:2]))


def test_attributes_of_the_latest_poll(spark, base):
    assert bag(catalog.catalog_event_attributes(spark, base).collect()) == bag([
        ("a", "1", "o'NEIL bay: 3 STAR Starboard Cup", "O'Neil Bay", 3, date(2024, 2, 28), date(2024, 3, 1), 2),
        ("a", "2", "SYLT 2024: 5star", "Sylt 2024", 5, date(2024, 7, 1), None, None),
        ("a", "3", "Gran Canaria: 3 Star Gloria Cup 2024", "Gran Canaria", 3, date(2024, 7, 1), date(2024, 7, 1), 0),
        ("b", "1", "Round 12345: 2024 Chile Open", "Round 12345", None, None, None, 3)])


def test_standard_names(spark, base):
    assert {r.name: r.standard_event_name for r in catalog.standard_event_names(spark, base).collect()} == {
        "Old name 2023": "Old name", "o'NEIL bay: 3 STAR Starboard Cup": "", "SYLT 2024: 5star": "Sylt World Cup", "Twice": "Twice",
        "Gran Canaria: 3 Star Gloria Cup 2024": "Gloria Cup", "Round 12345: 2024 Chile Open": "Chile World Cup"}
