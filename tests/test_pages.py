"""Saved pages: the latest fetch counts, broken nesting is survived, and calendars are built from linked pages.

All pages are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from helpers import bag

from heatwise.plans import tour

SITE = "https://tour.example.org"
SCHEMA = "url string, fetched_at timestamp, html string"


def land(spark, folder, pages):
    day = dt.datetime(2024, 1, 1)
    rows = [(url, None if n is None else day + dt.timedelta(days=n), html) for url, n, html in pages]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/site_pages.parquet")
    return str(folder)


def card(event, title, date="Jul 5 - Jul 14"):
    date = f'<span class="event-date">{date}</span>' if date else ""
    return f'<a class="event-calendar-link" href="/events/{event}?a=1&amp;b=2"><b class="event-title"> {title} </b>{date}</a>'


def grid(heading, *cards):
    return f'<div class="event-calendar-grid"><h3>{heading}</h3>{"".join(cards)}</div>'


def ladder(code, label):
    code = f"&amp;tx_ladder%5Bladder%5D={code}" if code else ""
    return f'<a href="/l?showUid=1{code}">{label}</a>'


def discipline(code, label):
    return f'<li><a href="/r?tx_disc%5BeventDiscipline%5D={code}">{label}</a></li>'


def test_calendar_from_linked_pages(spark, tmp_path):
    base = land(spark, tmp_path, [
        (f"{SITE}/calendar/season-2023", 1, grid("Completed Events", card(7, "Old title"))),
        (f"{SITE}/calendar/season-2023", 2, grid("COMPLETED events", card(7, "Sylt"), card(7, "Sylt"), card(8, "No ladders", None), card(9, "No ranks"))
         + grid("Upcoming events", card(10, "Later"))),
        (f"{SITE}/events/7/ladders", 1, ladder("55", "Men  Single") + ladder("", "none") + ladder("44", "Men Double")),
        (f"{SITE}/events/7/results", 1, f"<ul>{discipline(3, 'Wave Women')}{discipline(2, 'Wave Men')}{discipline(4, 'Slalom')}</ul>"),
        (f"{SITE}/events/8/results", 1, f"<ul>{discipline(5, 'Wave Men')}</ul>"),
        (f"{SITE}/events/9/ladders", 1, ladder("66", "Men Single")),
        (f"{SITE}/events/10/results", None, None),
    ])
    rows = {r.event_id: r for r in tour.tour_calendar(spark, base).collect()}
    assert sorted(rows) == ["7", "8"]
    sylt, bare = rows["7"], rows["8"]
    assert (sylt.year, sylt.event_name, sylt.event_href, sylt.event_date) == (2023, "Sylt", "/events/7?a=1&b=2", "Jul 5 - Jul 14")
    assert sylt.ladder_url == f"{SITE}/events/7/ladders"
    assert [tuple(r) for r in sylt.final_rank] == [("Wave Men", "2"), ("Wave Women", "3")]
    assert (sylt.category_codes, sylt.elimination_names) == (["55", "44"], ["Men Single", "Men Double"])
    assert (bare.event_date, bare.category_codes, bare.elimination_names) == (None, [], [])


def test_thousands_of_unclosed_elements(spark, tmp_path):
    base = land(spark, tmp_path, [(f"{SITE}/sailors", 1, "<p>" * 5000 + '<a class="sailor-link" href="/s?a=1&amp;b=2">x</a>')])
    assert [tuple(r) for r in tour.tour_profile_links(spark, base).collect()] == [("profile", f"{SITE}/s?a=1&b=2")]
    assert tour.tour_profiles(spark, base).count() == 0


def test_latest_fetch_once_per_url(spark, odd):
    raw = spark.read.parquet(f"{odd}/site_pages.parquet").toPandas()
    newest = raw.groupby("url", dropna=False)["fetched_at"].max()
    got = tour.latest(spark, odd).toPandas()
    assert len(got) == len(newest)
    merged = got.merge(newest.rename("newest").reset_index(), on="url")
    assert (merged.fetched_at.fillna(0) == merged.newest.fillna(0)).all()


def test_one_parse_gives_what_each_page_job_finds(spark, small, odd):
    for base in (small, odd):
        parsed = tour.tour_page_rows(spark, base)
        for job in (tour.tour_seasons, tour.tour_event_cards, tour.tour_ladder_links, tour.tour_discipline_links, tour.tour_result_rows,
                    tour.tour_result_rejects, tour.tour_profile_links, tour.tour_profiles):
            alone = bag(job(spark, base).collect())
            assert bag(job(spark, base, parsed=parsed).collect()) == alone


def test_seasons_and_result_tables(spark, tmp_path):
    nav = '<div class="nav-sub select-box"><ul><li><a href="/c?x=1&id=9">2016</a><li><a href="/c?id=8">2015</a><li><a href="/c">2020</a><li><a>All</a></ul></div>'
    wide = "99999999999"
    cells = "<td>{}<td><div class='rank-name'>1 {}</div><td>{}<td>x<td>y<td>{}"
    table = ("<table><tr><th>Place" + "<tr>" + cells.format("3.", "Ana  Sol", "E-7", "10.5") + "<tr><td>short" + "<tr>"
             + cells.format("", "Bo", "K-1", "") + "</table><table><tr><th>other</table>")
    key = "tx_disc%5BeventDiscipline%5D"
    base = land(spark, tmp_path, [
        (f"{SITE}/calendar", 1, nav + nav.replace("2016", wide)), (f"{SITE}/r?{key}=5", 1, table), (f"{SITE}/r?{key}=6", 1, "no table"),
        (f"{SITE}/r?{key}=7", 1, None), (f"{SITE}/other", 1, table)])
    assert bag(tour.tour_seasons(spark, base).collect()) == {(2016, "9"): 1, (2020, None): 1}
    assert [tuple(r) for r in tour.tour_result_rows(spark, base).orderBy("pos").collect()] == [
        (f"{SITE}/r?{key}=5", 0, "3.", "1 Ana Sol", "E-7", "10.5", "Ana Sol_E-7"), (f"{SITE}/r?{key}=5", 1, "", "1 Bo", "K-1", "", "Bo_K-1")]
    assert sorted(r.url[-1] for r in tour.tour_result_rejects(spark, base).collect()) == ["6", "7"]
