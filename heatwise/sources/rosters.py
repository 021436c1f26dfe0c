"""Athlete rosters of the heats provider: one JSON array of athletes per event division."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.functions.text import blank_to_null
from heatwise.sources import schemas

FIELDS = ["id", "name", "image", "dob", "nationality"]


def parse_rosters(raw: DataFrame) -> DataFrame:
    """Parsed roster files; ``valid`` when the body is a JSON array (``[]`` included)."""
    is_array = F.col("body").rlike(r"^\s*\[")
    parsed = raw.select("file_name", "landed_at", F.length("body").alias("body_length"),
                        F.when(is_array, F.from_json("body", schemas.ROSTER_DOC)).alias("athletes"))
    return parsed.withColumn("valid", F.col("athletes").isNotNull())


def roster_records(raw: DataFrame) -> DataFrame:
    """One row per athlete record with its file and position; empty strings read as null."""
    r = parse_rosters(raw).filter("valid").select("file_name", F.posexplode("athletes").alias("pos", "a"))
    return r.select("file_name", F.col("pos").cast("int").alias("pos"),
                    *[blank_to_null(F.col(f"a.{f}")).alias(f) for f in FIELDS])


def roster_rejects(raw: DataFrame) -> DataFrame:
    """Roster files whose body is not a readable JSON array."""
    return parse_rosters(raw).filter(~F.col("valid")).select("file_name", "landed_at", "body_length")


def latest_records(records: DataFrame) -> DataFrame:
    """One whole record per athlete id: the last one in (file name, position) order, nulls included."""
    r = records.filter(F.col("id").isNotNull())
    last = r.groupBy("id").agg(F.max_by(F.struct(*FIELDS[1:], "file_name"), F.struct("file_name", "pos")).alias("x"))
    return last.select("id", *[F.col(f"x.{f}").alias(f) for f in FIELDS[1:]], F.col("x.file_name").alias("file_name"))


def year_of_birth(dob: F.Column) -> F.Column:
    """Integer before the first ``-`` of a ``yyyy-MM-dd`` date text; null when absent or not a number."""
    return F.substring_index(dob, "-", 1).try_cast("int")
