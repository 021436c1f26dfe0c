"""Heats-provider event catalogue jobs: catalogue items, statuses, event attributes,
division lists and the cleaned ``event_divisions`` rows of this provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.text import event_stars, sex_from_division, standard_event_name, status_label
from heatwise.operators.rules import deny
from heatwise.session import scratch_path
from heatwise.sources import catalog as C
from heatwise.sources import state as versioned
from heatwise.sources.tables import read_table

DEFAULT_EVENT_BASE_URL = "https://heats.example.org/events/"


def _polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_polls", ["poll_id", "org", "polled_at", "received_at", "body"])


def _lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "division_lists", ["event_id", "landed_at", "body"])


def catalog_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue poll flattened to one row per listed event, raw fields as given."""
    items = C.poll_items(C.distinct_polls(_polls(spark, base_dir)))
    return items.select("poll_id", "org", "polled_at", "item_pos", "id", "name", "status", "date", "days_window")


def event_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw status with its display label."""
    items = C.poll_items(C.distinct_polls(_polls(spark, base_dir)))
    statuses = items.select("status").filter(F.col("status").isNotNull()).distinct()
    return statuses.select("status", status_label(F.col("status")).alias("label"))


def latest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of each organisation's latest poll, one per (org, id), the last one of a repeated id."""
    return C.last_item_per(C.latest_poll_items(_polls(spark, base_dir)), ["org", "id"])


def catalog_event_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location, stars and event dates of every event in the latest catalogue polls."""
    attrs = C.event_attributes(latest_events(spark, base_dir))
    return attrs.select("org", "id", "name", "location", "stars", "start_date", "finish_date",
                        F.col("days_window").alias("day_window"))


def standard_event_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """One standard display name for every distinct event name and star rating."""
    items = C.poll_items(C.distinct_polls(_polls(spark, base_dir)))
    names = items.select("name").distinct().select("name", event_stars(F.col("name")).alias("stars"))
    return names.select("name", "stars", standard_event_name(F.col("name"), F.col("stars")).alias("standard_event_name"))


def published_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose raw status in their organisation's latest poll is ``results_published``."""
    items = C.latest_poll_items(_polls(spark, base_dir))
    return items.filter(F.col("status") == "results_published").select("org", "id").distinct()


def event_division_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's divisions from its latest landed division list."""
    return C.current_division_lists(_lists(spark, base_dir)).select(
        "event_id", "event_division_id", "division_id", "division_name")


def division_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sex of every distinct division name in the latest division lists."""
    names = C.current_division_lists(_lists(spark, base_dir)).select("division_name")
    names = names.filter(F.col("division_name").isNotNull()).distinct()
    return names.select("division_name", sex_from_division(F.col("division_name")).alias("sex"))


def events_with_divisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each latest catalogue event with its divisions; an event without divisions keeps one row."""
    events = latest_events(spark, base_dir).select("org", F.col("id").alias("event_id"), "name")
    divisions = C.current_division_lists(_lists(spark, base_dir)).select("event_id", "event_division_id", "division_name")
    return events.join(divisions, "event_id", "left").select("org", "event_id", "name", "event_division_id", "division_name")


def event_divisions(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_EVENT_BASE_URL) -> DataFrame:
    """Heats-provider ``event_divisions`` rows (not written).

    Latest catalogue events (one per id over all organisations: the item of the latest
    poll, then the last position) joined to their division lists, with deny rules on
    ``event_id`` and ``division_name`` applied and the display columns derived.
    """
    items = C.latest_poll_items(_polls(spark, base_dir))
    events = C.event_attributes(C.last_item_per(items, ["id"]))
    divisions = C.current_division_lists(_lists(spark, base_dir))
    # The division id of this provider's event_divisions rows is the event-division id
    # carried by its heat tables.
    joined = events.withColumnRenamed("id", "event_id").join(
        divisions.select("event_id", F.col("event_division_id").alias("division_id"), "division_name"),
        "event_id", "left")
    rules = read_table(spark, base_dir, "fix_rules")
    kept = deny(joined, rules, {"event_id": "event_id", "division_name": "division_name"})
    return kept.select(
        F.lit("heats").alias("source"),
        "event_id",
        F.col("name").alias("event_name"),
        standard_event_name(F.col("name"), F.col("stars")).alias("standard_event_name"),
        status_label(F.col("status")).alias("results_status"),
        F.col("days_window").alias("day_window"),
        "start_date",
        "finish_date",
        F.year("start_date").alias("year"),
        "location",
        "stars",
        F.concat(F.lit(base_url), F.col("event_id")).alias("event_link"),
        "division_id",
        "division_name",
        sex_from_division(F.col("division_name")).alias("sex"),
        F.col("division_id").alias("elimination_id"),
        F.col("division_name").alias("elimination_name"),
    )


def catalog_clean_events(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_EVENT_BASE_URL, out_dir: str | None = None) -> DataFrame:
    """Write the heats provider's :func:`event_divisions` and return them as written.

    They become a new version of ``out_dir`` (or of a new folder below the checkpoint folder).
    """
    rows = event_divisions(spark, base_dir, base_url)
    path = versioned.write_next(rows, out_dir or scratch_path(spark, "event-divisions"), "event_divisions")
    return spark.read.schema(rows.schema).parquet(path)


# Reference SQL (DuckDB) for the jobs above, stated directly from their definitions
# over the landed tables; the tests compare each job with it.

EVENT_STATUS_SQL = r"""
WITH items AS (
    SELECT unnest(json_extract(body, '$.data.organisationByShortName.events[*]')) AS e
    FROM catalog_polls WHERE json_valid(body)
),
statuses AS (SELECT DISTINCT e->>'$.status' AS status FROM items WHERE e->>'$.status' IS NOT NULL)
SELECT status,
       list_reduce(
           list_transform(range(1, length(status) + 1), lambda i:
               CASE WHEN i = 1 OR NOT regexp_matches(substr(replace(status, '_', ' '), i - 1, 1), '\p{L}')
                    THEN upper(substr(replace(status, '_', ' '), i, 1))
                    ELSE lower(substr(replace(status, '_', ' '), i, 1)) END),
           lambda a, b: a || b) AS label
FROM statuses
"""

DIVISION_SEX_SQL = r"""
WITH latest AS (
    SELECT event_id, arg_max(body, landed_at) AS body FROM division_lists GROUP BY event_id
),
names AS (
    SELECT DISTINCT d->>'$.division.name' AS division_name
    FROM (SELECT unnest(json_extract(body, '$.data.event.eventDivisions[*]')) AS d FROM latest WHERE json_valid(body))
    WHERE d->>'$.division.name' IS NOT NULL
)
SELECT division_name,
       CASE WHEN regexp_matches(division_name, '(?i)\b(men|boys)\b') THEN 'Men'
            WHEN regexp_matches(division_name, '(?i)\b(women|girls)\b') THEN 'Women' END AS sex
FROM names
"""

EVENT_DIVISION_LIST_SQL = r"""
WITH latest AS (
    SELECT event_id, arg_max(body, landed_at) AS body FROM division_lists GROUP BY event_id
)
SELECT event_id, d->>'$.id' AS event_division_id, d->>'$.division.id' AS division_id,
       d->>'$.division.name' AS division_name
FROM (SELECT event_id, unnest(json_extract(body, '$.data.event.eventDivisions[*]')) AS d FROM latest WHERE json_valid(body))
"""

PUBLISHED_EVENTS_SQL = r"""
WITH polls AS (SELECT DISTINCT ON (poll_id) * FROM catalog_polls),
latest AS (
    SELECT org, arg_max(poll_id, (polled_at, poll_id)) AS poll_id FROM polls GROUP BY org
),
items AS (
    SELECT p.org, unnest(json_extract(p.body, '$.data.organisationByShortName.events[*]')) AS e
    FROM polls p JOIN latest USING (org, poll_id) WHERE json_valid(p.body)
)
SELECT DISTINCT org, e->>'$.id' AS id FROM items WHERE e->>'$.status' = 'results_published'
"""

CATALOG_EVENTS_SQL = r"""
WITH polls AS (SELECT DISTINCT ON (poll_id) * FROM catalog_polls WHERE json_valid(body)),
items AS (
    SELECT poll_id, org, polled_at,
           unnest(json_extract(body, '$.data.organisationByShortName.events[*]')) AS e,
           generate_subscripts(json_extract(body, '$.data.organisationByShortName.events[*]'), 1) - 1 AS item_pos
    FROM polls
)
SELECT poll_id, org, polled_at, CAST(item_pos AS INTEGER) AS item_pos, e->>'$.id' AS id, e->>'$.name' AS name,
       e->>'$.status' AS status, e->>'$.date' AS date, TRY_CAST(e->>'$.daysWindow' AS INTEGER) AS days_window
FROM items
"""

# Items of each organisation's latest poll, as a common table expression for the SQL below and in sync.
LATEST_POLL_ITEMS_SQL = r"""
polls AS (SELECT DISTINCT ON (poll_id) * FROM catalog_polls),
latest AS (SELECT org, arg_max(poll_id, (polled_at, poll_id)) AS poll_id FROM polls GROUP BY org),
items AS (
    SELECT p.org, p.poll_id, p.polled_at,
           unnest(json_extract(p.body, '$.data.organisationByShortName.events[*]')) AS e,
           generate_subscripts(json_extract(p.body, '$.data.organisationByShortName.events[*]'), 1) AS item_pos
    FROM polls p JOIN latest USING (org, poll_id) WHERE json_valid(p.body)
)
"""

EVENTS_WITH_DIVISIONS_SQL = "WITH " + LATEST_POLL_ITEMS_SQL + r""",
events AS (
    SELECT org, e->>'$.id' AS event_id, arg_max(e->>'$.name', item_pos) AS name
    FROM items GROUP BY org, e->>'$.id'
),
lists AS (SELECT event_id, arg_max(body, landed_at) AS body FROM division_lists GROUP BY event_id),
divisions AS (
    SELECT event_id, d->>'$.id' AS event_division_id, d->>'$.division.name' AS division_name
    FROM (SELECT event_id, unnest(json_extract(body, '$.data.event.eventDivisions[*]')) AS d FROM lists WHERE json_valid(body))
)
SELECT org, e.event_id, name, event_division_id, division_name
FROM events e LEFT JOIN divisions d ON e.event_id = d.event_id
"""
