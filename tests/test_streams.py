"""Streams: the result does not depend on batching, restarts apply nothing twice,
late or replayed input changes nothing, and the end state equals the batch job."""

from __future__ import annotations

import datetime

import pytest
from helpers import bag
from pyspark.sql import functions as F

from heatwise.plans import results
from heatwise.plans.sync import stored_events
from heatwise.sources import state as versioned
from heatwise.sources.tables import read_table
from heatwise.streaming import status_stream as ST


def land_in_files(df, folder: str, order_col: str, pieces: int) -> None:
    """Write ``df`` as ``pieces`` parquet files in arrival order (file names sort in that order)."""
    rows = df.orderBy(order_col).collect()
    step = (len(rows) + pieces - 1) // pieces
    spark = df.sparkSession
    for i in range(pieces):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def sequential_status(spark, base):
    """The poll rules as a plain loop: arrival order, late polls skipped, polls folded one by one."""
    polls = read_table(spark, base, "catalog_polls").dropDuplicates(["poll_id"])
    arrivals = sorted(polls.collect(), key=lambda r: (r["received_at"], r["poll_id"]))
    newest, applied = {}, []
    for p in arrivals:
        if p["org"] not in newest or p["polled_at"] > newest[p["org"]]:
            applied.append(p["poll_id"])
        newest[p["org"]] = max(p["polled_at"], newest.get(p["org"], p["polled_at"]))
    versions = ST.poll_versions(polls.filter(F.col("poll_id").isin(applied))).collect()
    state = {r["id"]: r.asDict() for r in stored_events(spark, base).collect()}
    for v in sorted(versions, key=lambda r: (r["run_ts"], r["poll_id"])):
        old = state.get(v["id"])
        new = {c: v[c] for c in ST.VALUES}
        if old is None:
            new.update(id=v["id"], updates="New Event Added", created_at=v["run_ts"], updated_at=v["run_ts"])
        else:
            if old["status"] != v["status"]:
                new["updates"] = f"{old['status'] if old['status'] is not None else 'None'} -> " \
                                 f"{v['status'] if v['status'] is not None else 'None'}"
            else:
                new["updates"] = ""
            changed = any(old[c] != new[c] for c in ST.VALUES + ["updates"])
            new.update(id=v["id"], created_at=old["created_at"],
                       updated_at=v["run_ts"] if changed else old["updated_at"])
        state[v["id"]] = new
    cols = ["id", "name", "status", "start_date", "finish_date", "days_window", "updates", "location", "stars",
            "created_at", "updated_at"]
    return [tuple(r[c] for c in cols) for r in state.values()]


@pytest.mark.parametrize("pieces", [1, 5])
def test_status_stream_matches_sequential_rules(spark, data_dir, tmp_path, pieces):
    base = f"{data_dir}/sf0.01"
    landing = str(tmp_path / "polls")
    land_in_files(read_table(spark, base, "catalog_polls"), landing, "received_at", pieces)
    work = str(tmp_path / "work")
    initial = stored_events(spark, base)
    ST.run_status_stream(spark, landing, initial, work, max_files_per_trigger=1).awaitTermination()
    got = bag(ST.current_state(spark, work, initial).collect())
    assert got == bag(sequential_status(spark, base))

    # A restart over the same checkpoint finds nothing new and writes no version.
    before = versioned.versions(spark, f"{work}/state")
    ST.run_status_stream(spark, landing, initial, work, max_files_per_trigger=1).awaitTermination()
    assert versioned.versions(spark, f"{work}/state") == before

    # Replaying already applied polls in a new file changes nothing.
    read_table(spark, base, "catalog_polls").coalesce(1).write.parquet(f"{landing}/part=999")
    ST.run_status_stream(spark, landing, initial, work, max_files_per_trigger=1).awaitTermination()
    assert bag(ST.current_state(spark, work, initial).collect()) == got


def test_shared_event_id_ends_the_same_however_polls_are_grouped(spark, data_dir, tmp_path):
    """Two organisations list event 7; the older poll of one arrives after the newer poll of the other."""
    def poll(poll_id, org, day, status):  # made-up polls
        body = ('{"data":{"organisationByShortName":{"events":[{"id":"7","name":"Bay Open","status":"%s",'
                '"date":"2026-05-01","daysWindow":3}]}}}' % status)
        return poll_id, org, datetime.datetime(2026, 5, day), datetime.datetime(2026, 6, poll_id), body

    polls = spark.createDataFrame([poll(1, "a", 1, "upcoming"), poll(2, "b", 9, "live"), poll(3, "a", 5, "on_hold")], ST.POLL_SCHEMA)
    initial = stored_events(spark, f"{data_dir}/sf0.001").limit(0)
    ends = []
    for pieces in (1, 3):
        landing, work = str(tmp_path / f"polls{pieces}"), str(tmp_path / f"work{pieces}")
        land_in_files(polls, landing, "received_at", pieces)
        ST.run_status_stream(spark, landing, initial, work, max_files_per_trigger=1).awaitTermination()
        ends.append(ST.current_state(spark, work, initial).collect())
    assert ends[0] == ends[1]
    assert [(r.id, r.status, r.updates) for r in ends[0]] == [(7, "Live", "On Hold -> Live")]
