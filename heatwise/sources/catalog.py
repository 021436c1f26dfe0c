"""Event catalogue polls and division lists of the heats provider.

A poll is one full snapshot of an organisation's event catalogue.  Polls can be
landed more than once (identical copies share a ``poll_id``) and can arrive
late, so "the current catalogue" is each organisation's latest poll by
``polled_at`` (then ``poll_id``), never the latest arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions.text import event_location, event_stars
from heatwise.sources import schemas

POLL_COLS = ["poll_id", "org", "polled_at", "received_at"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll id; repeated landings of a poll are copies."""
    return polls.dropDuplicates(["poll_id"])


def poll_items(polls: DataFrame) -> DataFrame:
    """One row per catalogue item of each poll, with its position; unparseable bodies give none."""
    parsed = polls.select(*POLL_COLS, F.from_json("body", schemas.CATALOG_DOC, schemas.JSON_OPTIONS).alias("doc"))
    items = parsed.select(*POLL_COLS, F.posexplode("doc.data.organisationByShortName.events").alias("item_pos", "e"))
    return items.select(
        *POLL_COLS,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("e.id").alias("id"),
        F.col("e.name").alias("name"),
        F.col("e.status").alias("status"),
        F.col("e.date").alias("date"),
        F.col("e.daysWindow").alias("days_window"),
    )


def latest_poll_ids(polls: DataFrame) -> DataFrame:
    """``(org, poll_id)`` of each organisation's latest poll: max ``polled_at``, then ``poll_id``."""
    order = F.struct("polled_at", "poll_id")
    return polls.groupBy("org").agg(F.max_by("poll_id", order).alias("poll_id"))


def latest_poll_items(polls: DataFrame) -> DataFrame:
    """Items of each organisation's latest poll.

    Only the bodies of the selected polls are parsed: the latest ids are found on the
    small key columns and semi-joined back before ``from_json`` runs.
    """
    keys = polls.select("poll_id", "org", "polled_at")
    latest = latest_poll_ids(keys)
    chosen = distinct_polls(polls).join(latest.select("poll_id"), "poll_id", "left_semi")
    return poll_items(chosen)


def last_item_per(items: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the last item per key, ordered by poll time, poll id and item position."""
    order = F.struct("polled_at", "poll_id", "item_pos")
    picked = items.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in items.columns if c not in keys]), order).alias("x"))
    return picked.select(*keys, "x.*")


def start_date(date: Column) -> Column:
    """Date part of an ISO timestamp or ``yyyy-MM-dd`` text; null when it does not parse."""
    return F.when(F.try_to_timestamp(date).isNotNull(), F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd"))


def event_attributes(items: DataFrame) -> DataFrame:
    """Location, stars and event dates derived from catalogue fields."""
    sd = start_date(F.col("date"))
    return items.select(
        "*",
        event_location(F.col("name")).alias("location"),
        event_stars(F.col("name")).alias("stars"),
        sd.alias("start_date"),
        F.date_add(sd, F.col("days_window")).alias("finish_date"),
    )


def snapshot_events(polls: DataFrame) -> DataFrame:
    """The catalogue snapshot used for syncing: latest polls, integer ids, last item per id.

    Ids are trimmed; items whose id is not an integer are dropped.
    """
    items = latest_poll_items(polls)
    items = items.withColumn("id", F.trim("id").try_cast("bigint")).filter(F.col("id").isNotNull())
    return last_item_per(items, ["id"])


def current_division_lists(lists: DataFrame) -> DataFrame:
    """One row per event division of each event's latest landed division list."""
    latest = lists.groupBy("event_id").agg(F.max_by("body", "landed_at").alias("body"))
    parsed = latest.select("event_id", F.from_json("body", schemas.DIVISION_LIST_DOC, schemas.JSON_OPTIONS).alias("doc"))
    items = parsed.select("event_id", F.posexplode("doc.data.event.eventDivisions").alias("pos", "d"))
    return items.select(
        "event_id",
        F.col("d.id").alias("event_division_id"),
        F.col("d.division.id").alias("division_id"),
        F.col("d.division.name").alias("division_name"),
        "pos",
    )
