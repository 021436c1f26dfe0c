"""Loading of landing folders into typed tables, with everything unreadable set aside."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.session import cut_lineage, run_concurrently
from heatwise.sources import files
from heatwise.sources.documents import DOC_KEY, ids_from_file_name, parse_division_docs
from heatwise.sources.rosters import parse_rosters, roster_records
from heatwise.sources.schemas import CALENDAR
from heatwise.sources.state import publish


def load_landing_folders(spark: SparkSession, divisions: str, rosters: str, out_dir: str) -> DataFrame:
    """Load the files of two folders, one JSON document each; returns one status row per file.

    A new version of ``out_dir`` gets the tables ``division_documents`` (parsed), ``roster_records``
    and ``rejects`` (folder, file name and length of unreadable files).  Empty and cut-short
    files affect no other file.
    """
    docs = cut_lineage(parse_division_docs(_with_ids(files.read_documents(spark, divisions))))
    landed = files.read_documents(spark, rosters)
    status = cut_lineage(_status(docs, "divisions", F.size("ed.heats")).unionByName(
        _status(_with_ids(parse_rosters(landed)), "rosters", F.size("athletes"))))
    tables = {"division_documents": docs.where("valid").drop("valid", "body_length"), "roster_records": roster_records(landed),
              "rejects": status.where("NOT valid").select("folder", "file_name", "body_length")}
    publish(spark, out_dir, lambda folder: run_concurrently(
        {name: partial(table.write.parquet, f"{folder}/{name}") for name, table in tables.items()}))
    return status.drop("body_length")


def _with_ids(landed: DataFrame) -> DataFrame:
    event_id, division_id = ids_from_file_name(F.col("file_name"))
    return landed.withColumns({"event_id": event_id, DOC_KEY: division_id})


def _status(parsed: DataFrame, folder: str, records: F.Column) -> DataFrame:
    """Status columns of parsed files; a valid file without a list has 0 records."""
    return parsed.select(F.lit(folder).alias("folder"), "file_name", "event_id", DOC_KEY, "valid",
                         F.when(F.col("valid"), F.greatest(F.coalesce(records, F.lit(0)), F.lit(0))).cast("int").alias("records"), "body_length")


def load_calendar_csv(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the tour calendar's yearly CSV files; returns the calendar rows as written.

    A new version of ``out_dir`` gets ``calendar_events`` and ``rejects`` (file name and text of
    broken records).
    """
    rows, rejects = files.read_csv(spark, folder, CALENDAR)
    path = publish(spark, out_dir, lambda path: run_concurrently(
        {name: partial(table.write.parquet, f"{path}/{name}") for name, table in (("calendar_events", rows), ("rejects", rejects))}))
    return spark.read.schema(CALENDAR).parquet(f"{path}/calendar_events")
