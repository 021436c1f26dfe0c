"""Daily event sync: diff the latest catalogue snapshot against the stored event table.

The snapshot is the items of each organisation's latest poll, with trimmed
integer ids and the last item of a repeated id.  The stored table is
``event_state``; a sync returns (or writes as a new version) the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.operators import sync as Y
from heatwise.functions.text import day_first_date
from heatwise.plans import results
from heatwise.plans.catalog import LATEST_POLL_ITEMS_SQL, event_division_list
from heatwise.session import run_concurrently, scratch_path
from heatwise.sources import state as versioned
from heatwise.sources.catalog import latest_poll_ids, snapshot_events
from heatwise.sources.tables import read_table

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("finish_date", T.StringType()),
    T.StructField("days_window", T.LongType()),
    T.StructField("updates", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])


def _polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_polls", ["poll_id", "org", "polled_at", "received_at", "body"])


def stored_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored event table; a missing one counts as empty, any other error is raised."""
    if not versioned.exists(spark, f"{base_dir}/event_state.parquet"):
        return spark.createDataFrame([], STATE_SCHEMA)
    return read_table(spark, base_dir, "event_state").select(*[F.col(f.name).cast(f.dataType) for f in STATE_SCHEMA])


def snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest catalogue snapshot in the stored table's shape."""
    return Y.snapshot_rows(snapshot_events(_polls(spark, base_dir)))


def default_run_ts(spark: SparkSession, base_dir: str) -> dt.datetime | None:
    """Run time of a batch sync when none is given: the poll time of the newest poll in the snapshot."""
    polls = _polls(spark, base_dir).select("poll_id", "org", "polled_at")
    latest = polls.join(latest_poll_ids(polls), ["org", "poll_id"], "left_semi")
    return latest.agg(F.max("polled_at")).first()[0]


def _ts(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None) -> Column:
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, base_dir)
    return F.lit(run_ts).cast("timestamp")


def _write_sync(state: DataFrame, snap: DataFrame, run_ts: Column, root: str) -> dict[str, DataFrame]:
    """Write a run's ``state``, the ``missing`` events and the ``summary`` as one new version of ``root``."""
    spark = state.sparkSession
    snap = snap.persist()
    try:
        new_state = Y.apply_snapshot(state, snap, run_ts)
        tables = {versioned.DEFAULT_TABLE: new_state, "missing": Y.missing_from_snapshot(state, snap),
                  "summary": Y.sync_summary(new_state, Y.diff_snapshot(state, snap))}
        folder = versioned.publish(spark, root, lambda path: run_concurrently(
            {name: (lambda df=df, name=name: df.write.parquet(f"{path}/{name}")) for name, df in tables.items()}))
    finally:
        snap.unpersist()
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}


def sync_events(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None, state_root: str | None = None) -> DataFrame:
    """Apply the latest catalogue snapshot to the stored event table and write the result as a new version.

    The version goes to ``state_root`` (or a new folder below the checkpoint folder), never
    over the table that is read.  Beside the new table, which is returned, it holds the stored
    events that the snapshot lacks (``missing``) and the run's counts (``summary``).
    """
    return _write_sync(stored_events(spark, base_dir), snapshot(spark, base_dir), _ts(spark, base_dir, run_ts),
                       state_root or scratch_path(spark, "event-state"))[versioned.DEFAULT_TABLE]


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot event annotated as new, status-changed or unchanged against the stored table."""
    return Y.diff_snapshot(stored_events(spark, base_dir), snapshot(spark, base_dir))


def missing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events that the latest snapshot no longer lists."""
    return Y.missing_from_snapshot(stored_events(spark, base_dir), snapshot(spark, base_dir))


def sync_summary(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One summary row of a sync run."""
    state = stored_events(spark, base_dir)
    snap = snapshot(spark, base_dir)
    new_state = Y.apply_snapshot(state, snap, _ts(spark, base_dir, run_ts))
    return Y.sync_summary(new_state, Y.diff_snapshot(state, snap))


#: Events that may still change from day to day.
RUNNING = ("Live", "On Hold")


def due_divisions(events: DataFrame, divisions: DataFrame, landed: DataFrame) -> DataFrame:
    """Divisions of running or changed ``events``: ``replace`` where ``landed`` has them, else ``add``."""
    due = events.filter(F.col("status").isin(*RUNNING) | (F.col("updates") != "")).withColumn("event", F.col("id").cast("string"))
    listed = divisions.select(F.col("event_id").alias("event"), "event_division_id", F.lit(True).alias("listed")).distinct()
    known = landed.select(F.col("event_id").alias("event"), "event_division_id", F.lit("replace").alias("known")).distinct()
    rows = due.join(listed, "event", "left").join(known, ["event", "event_division_id"], "left")
    return rows.select(
        F.col("id").alias("event_id"), "status", "updates", day_first_date("start_date").alias("start_date"),
        day_first_date("finish_date").alias("finish_date"), "event_division_id",
        F.when(F.col("listed"), F.coalesce("known", F.lit("add"))).alias("action"))


def divisions_to_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event divisions whose results must be fetched, again or for the first time, after a sync.

    An event is due while it runs or when this sync changed it.  A due event without listed
    divisions keeps one row, so that its division list can be fetched.
    """
    changes = snapshot_diff(spark, base_dir).select("id", "updates")
    events = sync_events(spark, base_dir).drop("updates").join(changes, "id", "left").fillna("", ["updates"])
    landed = results.current_docs(spark, base_dir).filter("valid")
    return due_divisions(events, event_division_list(spark, base_dir), landed)


def run_sync(spark: SparkSession, base_dir: str, state_root: str, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """One sync run against a versioned state table at ``state_root``.

    The current version is read (a missing table counts as empty; other errors
    fail), the snapshot applied, and the result written as a new version.  Returns
    the new table (``data``), the ``missing`` events and the ``summary`` as written.
    """
    state = versioned.read_current(spark, state_root, spark.createDataFrame([], STATE_SCHEMA))
    return _write_sync(state, snapshot(spark, base_dir), F.lit(run_ts).cast("timestamp"), state_root)


# Reference SQL (DuckDB) for the snapshot jobs above, stated from their definitions over the
# landed tables; the tests compare each job with it.  The status label capitalises every
# letter that follows a non-letter, after underscores become spaces.
SNAPSHOT_SQL = "WITH " + LATEST_POLL_ITEMS_SQL + r""",
typed AS (SELECT *, TRY_CAST(trim(e->>'$.id') AS BIGINT) AS id FROM items),
snap AS (
    SELECT id, arg_max(e->>'$.status', (polled_at, poll_id, item_pos)) AS raw_status,
           bool_or(true) AS present
    FROM typed WHERE id IS NOT NULL GROUP BY id
),
labelled AS (SELECT id, CASE WHEN raw_status IS NOT NULL THEN list_reduce(
           list_transform(range(1, length(raw_status) + 1), lambda i:
               CASE WHEN i = 1 OR NOT regexp_matches(substr(replace(raw_status, '_', ' '), i - 1, 1), '\p{L}')
                    THEN upper(substr(replace(raw_status, '_', ' '), i, 1))
                    ELSE lower(substr(replace(raw_status, '_', ' '), i, 1)) END),
           lambda a, b: a || b, '') END AS status FROM snap)
"""

SNAPSHOT_DIFF_SQL = SNAPSHOT_SQL + r"""
SELECT l.id, s.status AS old_status, l.status,
       CASE WHEN s.id IS NULL THEN 'New Event Added'
            WHEN s.status IS DISTINCT FROM l.status THEN coalesce(s.status, 'None') || ' -> ' || coalesce(l.status, 'None')
            ELSE '' END AS updates
FROM labelled l LEFT JOIN event_state s ON s.id = l.id
"""

MISSING_EVENTS_SQL = SNAPSHOT_SQL + r"""
SELECT s.id, s.name, s.status FROM event_state s WHERE s.id NOT IN (SELECT id FROM labelled)
"""
