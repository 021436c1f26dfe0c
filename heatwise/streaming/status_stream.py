"""Keep the stored event table current from a stream of catalogue polls.

Polls arrive in ``received_at`` order, which is not poll order: some arrive days
late.  For each organisation a poll is applied only when its ``polled_at`` is later
than that of every poll of the organisation that arrived before it; otherwise it
is late and ignored.  Applied polls act in ``polled_at`` order, each as the
snapshot of one sync (``run_ts`` = its ``polled_at``), on the stored table.

Each micro-batch adds the event rows of its applied polls and the newest ``polled_at`` per
organisation to a log (see :mod:`heatwise.streaming.batch_log`), so its work follows what
arrived.  The event table is folded from the whole log when it is read.  Its rows are then in
poll order however the arrivals were grouped, also where two organisations list the same event
and the older poll of one arrives after a newer poll of the other.  Repeated poll rows collapse
on ``poll_id``; a repeat arriving later is not later than itself, so it is ignored.

Every step is a distributed DataFrame operation: the late-poll test is a window
per organisation, and the sequence of syncs is folded per event id with window
functions (``lag`` for the previous version, then one aggregation), so no poll,
item or event passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from heatwise.operators import sync as Y
from heatwise.plans.sync import STATE_SCHEMA, stored_events
from heatwise.session import scratch_path
from heatwise.sources.catalog import last_item_per, poll_items
from heatwise.sources.tables import stream_path
from heatwise.streaming.batch_log import BatchLog, Tables

POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("org", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
VALUES = ["name", "status", "start_date", "finish_date", "days_window", "location", "stars"]

EVENT_VALUES = "id long, name string, status string, start_date string, finish_date string, days_window long, location string, stars string"
LOG_TABLES = {
    "stored": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATE_SCHEMA),  # the event table before the first poll
    "polled": f"poll_id long, run_ts timestamp, {EVENT_VALUES}",
    "marks": "org string, polled_at timestamp",
}


def applicable_polls(polls: DataFrame, marks: DataFrame) -> DataFrame:
    """Polls of one arrival batch that are not late.

    ``marks`` holds the newest ``polled_at`` per organisation of earlier batches.
    Within the batch a poll must also be later than every poll of its organisation
    that arrived before it (arrival order: ``received_at``, then ``poll_id``).
    """
    once = polls.dropDuplicates(["poll_id"])
    before = Window.partitionBy("org").orderBy("received_at", "poll_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("polled_at").over(before), F.col("mark"))
    with_mark = once.join(marks.withColumnRenamed("polled_at", "mark"), "org", "left").withColumn("seen", seen)
    return with_mark.filter(F.col("seen").isNull() | (F.col("polled_at") > F.col("seen"))).drop("mark", "seen")


def newest_polls(polls: DataFrame) -> DataFrame:
    """Newest ``polled_at`` per organisation."""
    return polls.groupBy("org").agg(F.max("polled_at").alias("polled_at"))


def poll_versions(applied: DataFrame) -> DataFrame:
    """One stored-table row per event id and applied poll: the poll read as a sync snapshot."""
    items = poll_items(applied)
    items = items.withColumn("id", F.trim("id").try_cast("bigint")).filter(F.col("id").isNotNull())
    last = last_item_per(items, ["poll_id", "id"]).withColumn("run_ts", F.col("polled_at"))
    return Y.snapshot_rows(last, keep=["poll_id", "run_ts"])


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def fold_versions(state: DataFrame, versions: DataFrame) -> DataFrame:
    """Apply every poll version to the stored table in poll order, per event id.

    ``versions`` has the stored columns of :data:`VALUES` plus ``id``, ``run_ts`` and
    ``poll_id``.  The stored row (if any) is version 0; each later version sets the
    values, ``updates`` is computed against the version before it, ``created_at`` is
    set once and ``updated_at`` is the ``run_ts`` of the last version that changed a
    stored value.
    """
    s = state.select("id", *VALUES, "updates", "created_at", "updated_at",
                     F.lit(None).cast("timestamp").alias("run_ts"), F.lit(None).cast("bigint").alias("poll_id"),
                     F.lit(0).alias("stored"))
    v = versions.select("id", *VALUES, F.lit(None).cast("string").alias("updates"),
                        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
                        "run_ts", "poll_id", F.lit(1).alias("stored"))
    allv = s.unionByName(v)
    by_id = Window.partitionBy("id")
    seq = by_id.orderBy(F.col("stored"), F.col("run_ts").asc_nulls_first(), F.col("poll_id").asc_nulls_first())
    in_state = F.max(F.when(F.col("stored") == 0, F.lit(1)).otherwise(0)).over(by_id) == 1
    first = F.row_number().over(seq) == 1
    prev_status = F.lag("status").over(seq)
    updates = (
        F.when(F.col("stored") == 0, F.col("updates"))
        .otherwise(Y.updates_text(~(first & ~in_state), prev_status, F.col("status")))
    )
    step = allv.withColumn("updates", updates).withColumn("is_first", first).withColumn("in_state", in_state)
    watched = VALUES + ["updates"]
    unchanged = reduce(lambda a, b: a & b, [_same(F.col(c), F.lag(c).over(seq)) for c in watched])
    changed = (F.col("stored") == 1) & (F.col("is_first") | ~unchanged)
    step = step.withColumn("changed", changed)
    order = F.struct(F.col("stored"), F.col("run_ts"), F.col("poll_id"))
    last = F.max_by(F.struct(*watched), order)
    agg = step.groupBy("id").agg(
        last.alias("v"),
        F.max(F.when(F.col("stored") == 0, F.col("created_at"))).alias("stored_created"),
        F.max(F.when(F.col("stored") == 0, F.col("updated_at"))).alias("stored_updated"),
        F.min(F.when(F.col("stored") == 1, F.col("run_ts"))).alias("first_run"),
        F.max(F.when(F.col("changed"), F.col("run_ts"))).alias("last_change"),
        F.max("in_state").alias("in_state"),
    )
    return agg.select(
        "id", *[F.col(f"v.{c}").alias(c) for c in ["name", "status", "start_date", "finish_date", "days_window"]],
        F.col("v.updates").alias("updates"), F.col("v.location").alias("location"), F.col("v.stars").alias("stars"),
        F.when(F.col("in_state"), F.col("stored_created")).otherwise(F.col("first_run")).alias("created_at"),
        F.coalesce(F.col("last_change"), F.col("stored_updated")).alias("updated_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in STATE_SCHEMA])


def found_events(polls: DataFrame, initial_state: DataFrame, version: int, earlier: Tables) -> Tables:
    """Log rows of one micro-batch of polls; the first one also keeps the table that the stream starts from."""
    marks = newest_polls(earlier["marks"])
    return {
        "stored": initial_state if version == 1 else initial_state.limit(0),
        "polled": poll_versions(applicable_polls(polls, marks)),
        "marks": newest_polls(polls.select("org", "polled_at")),
    }


def status_log(spark: SparkSession, work_dir: str) -> BatchLog:
    return BatchLog(spark, f"{work_dir}/state", LOG_TABLES, lambda log: {**log, "marks": newest_polls(log["marks"])})


def poll_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Catalogue polls read as a stream of landed parquet files."""
    reader = spark.readStream.schema(POLL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_status_stream(spark: SparkSession, source: str, initial_state: DataFrame, work_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; returns the query.  ``work_dir`` holds the checkpoint and the log."""
    log = status_log(spark, work_dir)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        log.add(batch_id, lambda version, earlier: found_events(batch, initial_state, version, earlier))

    writer = (poll_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(take_in).option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, work_dir: str, initial_state: DataFrame) -> DataFrame:
    """The event table after all committed micro-batches; ``initial_state`` if there is none yet."""
    log = status_log(spark, work_dir).read()
    return initial_state if log["stored"].isEmpty() and log["polled"].isEmpty() else fold_versions(log["stored"], log["polled"])


def track_status_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the poll stream over every landed poll, starting from ``event_state``; return the final table."""
    work_dir = work_dir or scratch_path(spark, "status-stream")
    initial = stored_events(spark, base_dir)
    query = run_status_stream(spark, stream_path(base_dir, "catalog_polls"), initial, work_dir)
    query.awaitTermination()
    return current_state(spark, work_dir, initial)
