"""Ladders and score sheets of the tour.  All documents are made up."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from helpers import bag, write_tables

from heatwise.plans import ladders


def sailor(name, number, place):
    return f"<sailor><sailorName>{name}</sailorName><sailNr>{number}</sailNr><place>{place}</place></sailor>"


def heat(id_, name, *sailors):
    return f"<heat><heatId>{id_}</heatId><heatName>{name}</heatName><sailors>{''.join(sailors)}</sailors></heat>"


def round_(name, through, *heats):
    return f"<round><name>{name}</name><toAdvance>{through}</toAdvance><heats><heatGroup>{''.join(heats)}</heatGroup></heats></round>"


def elimination(discipline, name, sex, through, *rounds):
    return (f"<elimination><discipline>{discipline}</discipline><event>Bay Open</event><name>{name}</name><sex>{sex}</sex>"
            f"<toAdvance>{through}</toAdvance><rounds>{''.join(rounds)}</rounds></elimination>")


def sheet(heat_id, *totals):
    sailors = [{"sailor": {"sailorName": name, "sailNo": number, "totalWave": "1", "totalJump": "0", "totalPoints": total,
                           "scores": {"wave": [{"score": "1", "counting": True}], "jump": [""]}}} for name, number, total in totals]
    return heat_id, "55", "7", json.dumps({"heat": {"heatId": heat_id, "sailors": sailors}})


@pytest.fixture
def base(spark, tmp_path):
    wave = elimination("wave", "Men Double Elimination", "male", 2,
                       round_("1", "", heat(1, "10", sailor("Ana", "E-1", "1"), sailor("", "E-2", "2")), heat(2, "9.0"), heat(3, "x")),
                       round_("2", 1, heat(4, "12", sailor("Ana", "E-1", "dnf"))))
    slalom = elimination("slalom", "Women", "female", "", round_("", "", heat(5, "1", sailor("Bo", "K-1", "1"))))
    docs = [("7", "55", None, f"<eliminations>{wave}{slalom}</eliminations>"), ("7", "56", None, "<eliminations><elim"), ("8", "57", None, None)]
    sheets = [sheet("1", ("Ana", "E-1", "5.50")), sheet("4", ("Ana", "E-1", "6"), ("Bo", "K-1", "7")), sheet("5", ("Bo", "K-1", "8")),
              ("2", "55", "7", '{"heat": {'), ("1", "55", "7", "cut")]
    return write_tables(spark, tmp_path, ladder_docs=("event_id string, category_code string, landed_at timestamp, xml string", docs),
                        heat_sheets=("heat_id string, category_code string, event_id string, body string", sheets))


def test_eliminations_of_any_discipline(spark, base):
    assert bag(ladders.ladder_eliminations(spark, base).collect()) == bag([
        ("7", "55", "wave", "Men Double Elimination", "Men", "Double", 2, 2, 4), ("7", "55", "slalom", "Women", "Women", None, None, 1, 1)])


def test_bracket_centres_small_rounds(spark, base):
    rows = ladders.ladder_heat_progression(spark, base).select(
        "heat_id", "round_name", "round_order", "total_winners_progressing", "total_round_heats", "max_heats", "actual_heat_order", "y_pos")
    assert bag(rows.collect()) == bag([
        # by their digits, heats named 10, 9.0 and x come in the order 10, 90, x
        ("1", "Round 1", 0, 2, 3, 3, 1, 1.0), ("2", "Round 1", 0, 2, 3, 3, 2, 2.0), ("3", "Round 1", 0, 2, 3, 3, 3, 3.0),
        ("4", "Round 2", 1, 1, 1, 3, 1, 2.0)])


def test_totals_come_from_the_sheets(spark, base):
    rows = ladders.ladder_result_totals(spark, base).select("heat_id", "athlete_id", "place", "result_total")
    assert bag(rows.collect()) == bag([("1", "Ana_E-1", 1, Decimal("5.50")), ("1", None, 2, None), ("4", "Ana_E-1", None, Decimal("6.00"))])


def test_sheets_of_sailed_heats_once_each(spark, base):
    kept = ladders.sheets_for_heats_with_sailors(spark, base).select("heat_id", "body").collect()
    assert sorted((r.heat_id, r.body[:3]) for r in kept) == [("1", "cut"), ("1", '{"h'), ("4", '{"h')]
