"""People, their careers and what is still to be fetched, against plain Python; names are made up."""

from __future__ import annotations

import itertools
import re
import unicodedata

from helpers import bag

from heatwise.plans import checks, ladders, persons, tour


def test_duplicates_equal_connected_matches(spark):
    people = [("1", "José Sol-Vine", 1990), ("2", "SOL VINE, Jose", None), ("u3", "jose vine sol", 1984), ("4", "Ann Lee", 1990), ("5", "Lee  Ann", 1991),
              ("6", "ann lee", 1991), ("7", None, 1990), ("8", "--", None), ("9", "..", None), ("10", "Lee Lee Ann", 1990), ("11", "Zoë", None), ("12", "Zoë", None)]

    def words(name):
        plain = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if not unicodedata.combining(c))
        return sorted(re.findall(r"[^\W_]+", plain))

    group = {p[0]: p[0] for p in people}
    for _ in people:
        for a, b in itertools.permutations(people, 2):
            if words(a[1]) and words(a[1]) == words(b[1]) and (a[2] == b[2] or None in (a[2], b[2])):
                group[a[0]] = group[b[0]] = min(group[a[0]], group[b[0]])
    sizes = [list(group.values()).count(group[p[0]]) for p in people]
    expected = [(group[p[0]], *p) for p, n in zip(people, sizes) if n > 1]
    found = persons.duplicates(spark.createDataFrame(people, "person_id string, name string, yob int")).collect()
    assert len(expected) == 7 and bag(found) == bag(expected)


def test_careers_count_a_person_once_in_a_division(spark):
    places = [("heats", "1", 2020, "a", 2), ("heats", "1", 2020, "b", 1), ("heats", "2", None, "a", 3), ("tour", "1", 2018, "x_7", 9), ("tour", "3", 2022, "y_8", 4)]
    owners = [("heats", "a", "p"), ("heats", "b", "p"), ("tour", "x_7", "p"), ("tour", "y_8", "tour:y_8")]
    found = persons.careers(spark.createDataFrame(places, "source string, division_id string, year int, athlete_id string, place int"),
                            spark.createDataFrame(owners, "source string, athlete_id string, person_id string"))
    assert bag(found.collect()) == bag([("p", 3, 1, 2, 1, 2018, 2020), ("tour:y_8", 1, 0, 0, 4, 2022, 2022)])


def test_careers_keep_every_place(spark, small):
    places = persons.listed_places(spark, small)
    best = places.groupBy("source", "division_id", "athlete_id").count().count()
    rows = persons.athlete_careers(spark, small).collect()
    assert rows and len({r.person_id for r in rows}) == len(rows)
    assert len(rows) <= sum(r.divisions for r in rows) <= best


def test_fetch_list_holds_what_nothing_saved_has(spark, odd):
    def values(df, column):
        return {r[0] for r in df.select(column).collect()} - {None}

    urls = tour.url_params(spark, odd)
    saved = values(urls, "url")
    expected = {(r.kind, r.link) for r in tour.tour_profile_links(spark, odd).collect() if r.link not in saved}
    for href in values(tour.tour_event_cards(spark, odd), "href"):
        event = href.split("?")[0].split("/")[-1]
        expected |= {("event", u) for p in ("ladders", "results") if (u := f"https://tour.example.org/events/{event}/{p}") not in saved}
    expected |= {("result", c) for c in values(tour.tour_discipline_links(spark, odd), "code") - values(urls, "discipline")}
    xml = values(spark.read.parquet(f"{odd}/ladder_docs.parquet"), "category_code")
    bad = values(ladders.ladder_rejects(spark, odd), "category_code")
    expected |= {("ladder", c) for c in values(tour.tour_ladder_links(spark, odd), "code") - (xml - bad)}
    sheets = values(spark.read.parquet(f"{odd}/heat_sheets.parquet"), "heat_id") - values(ladders.heat_sheet_rejects(spark, odd), "heat_id")
    expected |= {("heat_sheet", h) for h in values(ladders.ladder_heat_results(spark, odd), "heat_id") - sheets}
    found = checks.tour_fetch_list(spark, odd).collect()
    assert len({k for k, _ in expected}) > 2 and bag(found) == bag(expected)
