"""What the sync, the catalogue and the export write, read back from their files."""

from __future__ import annotations

import collections
import datetime
import glob
import json

from helpers import bag, duckdb_rows

from heatwise import session
from heatwise.plans import catalog, results, sync
from heatwise.sources import pages, state


def test_sync_writes_missing_events_and_counts(spark, small, tmp_path):
    root = f"{tmp_path}/events"
    events = sync.sync_events(spark, small, state_root=root).collect()
    missing = spark.read.parquet(state.table_location(spark, root, 1, "missing")).select("id", "name", "status")
    assert bag(missing.collect()) == bag(duckdb_rows(small, sync.MISSING_EVENTS_SQL))
    updates = [row[3] for row in duckdb_rows(small, sync.SNAPSHOT_DIFF_SQL)]
    new = updates.count("New Event Added")
    (counts,) = spark.read.parquet(state.table_location(spark, root, 1, "summary")).collect()
    assert (counts.stored_total, counts.new_events, counts.status_changes) == (len(events), new, len(updates) - new - updates.count(""))
    # the same snapshot again, now against the written table
    again = sync.run_sync(spark, small, root, datetime.datetime(2030, 1, 1))
    (counts,) = again["summary"].collect()
    assert (counts.stored_total, counts.new_events, counts.status_changes) == (len(events), 0, 0)
    assert bag(again["missing"].select("id").collect()) == bag(missing.select("id").collect())
    assert state.versions(spark, root) == [1, 2]


def test_catalogue_rows_are_written(spark, small, tmp_path):
    returned = catalog.catalog_clean_events(spark, small, out_dir=f"{tmp_path}/catalogue")
    written = spark.read.schema(returned.schema).parquet(state.table_location(spark, f"{tmp_path}/catalogue", 1, "event_divisions"))
    expected = bag(catalog.event_divisions(spark, small).collect())
    assert expected and bag(written.collect()) == bag(returned.collect()) == expected


def test_pages_without_end_tags():
    """A made-up result table and profile whose optional end tags and label markup vary."""
    def row(place, name):
        return f"<tr><td>{place}<td><div class='rank-name'>GER {name}</div><td>G-{place}<td><b>x<td><ul><li>a<li>b</ul><td>{place}00"

    table = pages.parse_html(f"<table><tr><th>Place<th>Name{row(1, 'Ana Sol')}{row(2, 'Bo')}</table><table>{row(3, 'No')}{row(4, 'No')}</table>")
    found = pages.result_rows(table)
    assert [(r["place_text"], r["name"], r["sail_no"], r["points_text"]) for r in found] == [
        ("1", "GER Ana Sol", "G-1", "100"), ("2", "GER Bo", "G-2", "200")]

    def nationality(markup):
        page = f"<div class='sailor-details-info-top'><h2>Ana</h2></div><div class='sailor-details-info-base'>{markup}</div>"
        return pages.profile(pages.parse_html(page))[0]["nationality"]

    assert nationality("<p><b>Age:</b> 30<p><b>Nationality:</b> French<p>Club: x") == "French"
    assert nationality("<p>Age: 30</p><p>Nationality: <i>New\n Zealander</i></p>") == "New Zealander"
    assert nationality("<b>Nationality:</b><b>Age:</b> 30") is None


def test_written_tables_keep_each_event_in_one_of_a_few_folders(spark, tmp_path):
    rows = [(f"{i:04d}", k) for i in range(200) for k in range(2)] + [(None, 1), ("", 2)]
    frame = spark.createDataFrame(rows, "event_id string, place int")
    session.partitioned_write(frame, f"{tmp_path}/ranks")()
    written = spark.read.schema(frame.schema).parquet(f"{tmp_path}/ranks")
    assert bag(written.select(*frame.columns).collect()) == bag(rows)
    assert written.select("event_id", "event_group").distinct().count() == 202
    assert len(glob.glob(f"{tmp_path}/ranks/event_group=*")) <= session.EVENT_GROUPS
