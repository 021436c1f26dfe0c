"""Landed division-results documents of the heats provider.

A division document is landed again whenever it changes, so the table holds
several landings per file.  The *current* document of a file is its latest
landing; all fact tables are derived from current documents only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.sources import schemas

DOC_KEY = "event_division_id"


def ids_from_file_name(file_name: F.Column) -> tuple[F.Column, F.Column]:
    """The event id and event-division id: the first two digit runs of the file name."""
    runs = F.regexp_extract_all(file_name, F.lit(r"(\d+)"), 1)
    return F.get(runs, 0), F.get(runs, 1)


def with_row_identity(scan: DataFrame) -> DataFrame:
    """Add ``row_file`` and ``row_index``, the position of every row in its parquet file.

    ``scan`` must come straight from a file scan.  The pair names one row exactly
    and is the same on every read, so a pick made on it survives task retries.
    """
    return scan.select("*", F.col("_metadata.file_path").alias("row_file"),
                       F.col("_metadata.row_index").alias("row_index"))


def current_landings(raw: DataFrame) -> DataFrame:
    """One row per file name: its latest landing, with the number of landings.

    The pick is made on the key columns alone: one aggregation over small rows
    finds, per file, the latest landing time, the number of landings, and one row
    position among the copies landed at that time (copies are equal rows, so any
    one will do; the largest position is taken so every run picks the same row).
    Joining that key table back keeps exactly one row per file; bodies are never
    aggregated.  The key table grows with the number of files, not with their
    size: when its measured size allows, adaptive execution broadcasts it and the
    pick is a map-side filter, so no body crosses the network; otherwise the join
    shuffles bodies once.

    ``raw`` needs ``file_name``, ``landed_at`` and ``body``; with the row identity
    of :func:`with_row_identity` the pick uses it, without it (a micro-batch of a
    stream) the copies are collapsed by an aggregation over the current rows.
    """
    event_id, division_id = ids_from_file_name(F.col("file_name"))
    if "row_index" not in raw.columns:
        latest = raw.select("file_name", "landed_at").groupBy("file_name").agg(
            F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("landings"))
        cur = raw.join(latest, ["file_name", "landed_at"])
        one = cur.groupBy("file_name").agg(
            F.max_by(F.struct("landed_at", "landings", "body"), "landed_at").alias("cur"))
        return one.select(event_id.alias("event_id"), division_id.alias(DOC_KEY), "file_name",
                          *[F.col(f"cur.{c}").alias(c) for c in ("landed_at", "landings", "body")])
    pick = F.max(F.struct("landed_at", "row_file", "row_index"))
    latest = raw.select("file_name", "landed_at", "row_file", "row_index").groupBy("file_name").agg(
        pick.alias("pick"), F.count(F.lit(1)).alias("landings"))
    latest = latest.select("file_name", "landings", "pick.*")
    cur = raw.join(latest, ["file_name", "landed_at", "row_file", "row_index"])
    return cur.select(event_id.alias("event_id"), division_id.alias(DOC_KEY), "file_name",
                      "landed_at", "landings", "body")


def parse_division_docs(docs: DataFrame) -> DataFrame:
    """Parse ``body`` with the declared schema; ``valid`` tells whether it holds data.eventDivision.

    The parse is the costliest step of every document job, so it runs once per
    document: its result comes out of a one-element generator, and filters on
    parsed fields (validity, non-empty heats) stop there instead of being pushed
    below it as copies of the parse.
    """
    ed = F.from_json("body", schemas.DIVISION_DOC, schemas.JSON_OPTIONS).getField("data").getField("eventDivision")
    parsed = F.struct(F.length("body").alias("body_length"), ed.alias("ed"))
    kept = [c for c in docs.columns if c != "body"]
    out = docs.select(*kept, F.inline(F.array(parsed)))
    return out.select(*kept, "body_length", F.col("ed").isNotNull().alias("valid"), "ed")


def current_division_docs(raw: DataFrame) -> DataFrame:
    """Current, parsed division documents, one row per file.

    ``raw`` is the landed table as scanned; bodies are read once, parsed once and
    (when the file index is broadcast) never shuffled.
    """
    cur = current_landings(with_row_identity(raw.select("file_name", "landed_at", "body")))
    return parse_division_docs(cur)


def valid_docs(raw: DataFrame) -> DataFrame:
    """Current documents that parse and hold data.eventDivision."""
    return current_division_docs(raw).filter("valid")
