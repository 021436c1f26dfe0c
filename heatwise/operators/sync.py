"""Diff a catalogue snapshot against the stored event table and build the next version.

The stored table has one row per integer event id.  A sync never deletes: ids
missing from the snapshot are reported and kept.  It is a single full outer join
on ``id``; both sides are hash-partitioned on ``id`` once and no row is
collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions.text import status_label
from heatwise.sources.catalog import event_attributes

NEW_EVENT = "New Event Added"
STATE_COLUMNS = [
    "id", "name", "status", "start_date", "finish_date", "days_window", "updates",
    "location", "stars", "created_at", "updated_at",
]
# Columns whose change moves ``updated_at``.
WATCHED = ["name", "status", "start_date", "finish_date", "days_window", "updates", "location", "stars"]


def snapshot_rows(snapshot_items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Catalogue items (``id`` already an integer) in the stored table's shape and formats.

    ``keep`` names further item columns to carry along.
    """
    attrs = event_attributes(snapshot_items)
    return attrs.select(
        *(keep or []),
        F.col("id").cast("bigint").alias("id"),
        "name",
        status_label(F.col("status")).alias("status"),
        F.date_format("start_date", "dd/MM/yyyy").alias("start_date"),
        F.date_format("finish_date", "dd/MM/yyyy").alias("finish_date"),
        F.col("days_window").cast("bigint").alias("days_window"),
        "location",
        F.col("stars").cast("string").alias("stars"),
    )


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def updates_text(in_state: Column, old_status: Column, new_status: Column) -> Column:
    """``New Event Added`` for a new id, ``old -> new`` for a changed status, else empty."""
    return (
        F.when(~in_state, F.lit(NEW_EVENT))
        .when(~old_status.eqNullSafe(new_status), F.concat(_text(old_status), F.lit(" -> "), _text(new_status)))
        .otherwise(F.lit(""))
    )


def diff_snapshot(state: DataFrame, snap: DataFrame) -> DataFrame:
    """One row per snapshot id: stored status, new status and the ``updates`` annotation."""
    old = state.select("id", F.col("status").alias("old_status"), F.lit(True).alias("in_state"))
    j = snap.join(old, "id", "left")
    in_state = F.coalesce(F.col("in_state"), F.lit(False))
    return j.select("id", "old_status", "status",
                    updates_text(in_state, F.col("old_status"), F.col("status")).alias("updates"))


def missing_from_snapshot(state: DataFrame, snap: DataFrame) -> DataFrame:
    """Stored events the snapshot no longer lists; they are reported, never deleted."""
    return state.join(snap.select("id"), "id", "left_anti").select("id", "name", "status")


def apply_snapshot(state: DataFrame, snap: DataFrame, run_ts: Column) -> DataFrame:
    """The next stored table: insert new ids, overwrite known ids, keep absent ids unchanged.

    ``created_at`` is set once; ``updated_at`` moves to ``run_ts`` only when a stored
    value (``updates`` included) changes.
    """
    o = state.select(*[F.col(c).alias(f"o_{c}") for c in STATE_COLUMNS], F.lit(True).alias("o_present"))
    n = snap.select(*[F.col(c).alias(f"n_{c}") for c in snap.columns], F.lit(True).alias("n_present"))
    j = o.join(n, o["o_id"] == n["n_id"], "full_outer")
    in_state = F.coalesce(F.col("o_present"), F.lit(False))
    in_snap = F.coalesce(F.col("n_present"), F.lit(False))
    new_vals = {
        c: F.col(f"n_{c}") for c in ["name", "status", "start_date", "finish_date", "days_window", "location", "stars"]
    }
    new_vals["updates"] = updates_text(in_state, F.col("o_status"), F.col("n_status"))
    unchanged = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(new_vals[c]) for c in WATCHED])
    out = {"id": F.coalesce(F.col("o_id"), F.col("n_id"))}
    for c in WATCHED:
        out[c] = F.when(in_snap, new_vals[c]).otherwise(F.col(f"o_{c}"))
    out["created_at"] = F.when(in_state, F.col("o_created_at")).otherwise(run_ts)
    out["updated_at"] = (
        F.when(~in_snap, F.col("o_updated_at"))
        .when(in_state & unchanged, F.col("o_updated_at"))
        .otherwise(run_ts)
    )
    return j.select(*[out[c].alias(c) for c in STATE_COLUMNS])


def sync_summary(new_state: DataFrame, diff: DataFrame) -> DataFrame:
    """One row: stored total, new and changed counts of the run and of the stored table, and a change flag.

    Both inputs are tagged and stacked, so a single global aggregation (partial
    counts per partition, then one merge) produces the row.
    """
    rows = new_state.select(F.lit(True).alias("stored"), "updates").unionByName(
        diff.select(F.lit(False).alias("stored"), "updates"))
    is_new = F.col("updates") == NEW_EVENT
    is_change = F.col("updates").contains(" -> ")
    stored = F.col("stored")
    agg = rows.agg(
        F.count_if(stored).alias("stored_total"),
        F.count_if(~stored & is_new).alias("new_events"),
        F.count_if(~stored & is_change).alias("status_changes"),
        F.count_if(stored & is_new).alias("stored_new"),
        F.count_if(stored & is_change).alias("stored_changed"),
    )
    return agg.select(
        *[F.col(c).cast("long").alias(c) for c in
          ["stored_total", "new_events", "status_changes", "stored_new", "stored_changed"]],
        ((F.col("new_events") + F.col("status_changes")) > 0).alias("changed"),
    )
