"""Overlapping date ranges, missing heats, meetings and fleet means against plain loops over made-up rows."""

from __future__ import annotations

import collections
import datetime
import itertools
import random
from decimal import Decimal

import pytest
from heatwise.plans import checks

DAY = datetime.date(2020, 1, 1)


def ranges(rng, count):
    """Made-up ranges of one day to decades, some null and some reversed."""
    rows = []
    for i in range(count):
        first = DAY + datetime.timedelta(rng.randint(-900, 900))
        last = first + datetime.timedelta(rng.choice([0, 0, 1, 3, 7, 8, 9, 63, 64, 700, 20000, -2]))
        rows.append((i, rng.choice("ab"), first if i % 17 else None, last if i % 19 else None))
    return rows


def test_matching_events(spark):
    def event(org, key, name, first, days):
        start = None if first is None else DAY + datetime.timedelta(first)
        return org, key, name, start, start and start + datetime.timedelta(days)

    events = spark.createDataFrame([
        event("o", "1", "Sylt World Cup", 0, 9), event("o", "2", "Sylt World Cup", None, 0), event("p", "1", "sylt world-cup", 10, 0),
        event("o", "3", "***", 0, 9), event("o", "4", "Chile World Cup", 0, 9), event("o", None, "Sylt World Cup", 0, 9),
    ], "org string, event_id string, standard_name string, start_date date, finish_date date")
    tour = spark.createDataFrame([event(*row)[1:] for row in [
        ("", "a", "Sylt World Cup", 9, 1), ("", "a", "Sylt World Cups", 9, 1), ("", "b", "World Cup, Sylt", -3, 3), ("", "c", "Sylt World Cup", -3, 2),
        ("", "d", "***", 0, 9), ("", "e", "Tenerife World Cup", 0, 9)]],
        "tour_event_id string, standard_name string, start_date date, finish_date date")
    found = {tuple(r) for r in checks.matching_events(events, tour).collect() if r.event_id}
    assert found == {("o", "1", "a", 100), ("o", "1", "b", 100), ("p", "1", "a", 100)}
