"""Tour-provider ladder XML and heat score sheets.

Ladder documents are parsed with ``from_xml`` and a declared schema; repeated
tags are arrays.  Heat sheets are JSON whose score items are objects or empty
strings, so items are read as JSON text first and parsed on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.sources import schemas


def nz(c: Column) -> Column:
    """An empty tag reads as ``''``; treat it as null."""
    return F.when(c != "", c)


def distinct_ladders(raw: DataFrame) -> DataFrame:
    """One row per (event, ladder code): rows sharing both are copies."""
    return raw.dropDuplicates(["event_id", "category_code"])


def parse_ladders(raw: DataFrame) -> DataFrame:
    """Parsed ladder documents; ``valid`` is false for XML that does not parse."""
    docs = distinct_ladders(raw).select(
        "event_id", "category_code", "landed_at",
        F.length("xml").alias("xml_length"),
        F.from_xml("xml", schemas.LADDER_DOC, schemas.JSON_OPTIONS).alias("doc"),
    )
    return docs.withColumn("valid", F.col("doc").isNotNull() & F.col(f"doc.{schemas.CORRUPT}").isNull())


def eliminations(docs: DataFrame) -> DataFrame:
    """One row per elimination element of each valid document."""
    return docs.filter("valid").select(
        "event_id", "category_code", F.posexplode("doc.elimination").alias("elim_pos", "e"))


def wave_rounds(docs: DataFrame) -> DataFrame:
    """Rounds of wave eliminations (discipline exactly ``wave``), one row per round."""
    e = eliminations(docs).filter(F.col("e.discipline") == "wave")
    return e.select(
        "event_id", "category_code",
        F.col("e.sex").alias("sex_code"),
        F.col("e.toAdvance").alias("elim_to_advance"),
        F.posexplode("e.rounds.round").alias("round_pos", "r"),
    )


def wave_heats(docs: DataFrame) -> DataFrame:
    """One row per round/heats/heatGroup/heat of wave eliminations."""
    r = wave_rounds(docs)
    groups = r.select("*", F.explode("r.heats.heatGroup").alias("g"))
    return groups.select(
        "event_id", "category_code", "sex_code", "elim_to_advance", "round_pos",
        F.col("r.name").alias("round_raw"), F.col("r.toAdvance").alias("round_to_advance"),
        F.explode("g.heat").alias("h"),
    )


def parse_sheets(raw: DataFrame) -> DataFrame:
    """Parsed heat sheets; ``valid`` when the body is a JSON object holding a heat object."""
    parsed = raw.select("heat_id", "category_code", "event_id", F.length("body").alias("body_length"),
                        F.from_json("body", schemas.HEAT_SHEET_DOC, schemas.JSON_OPTIONS).alias("doc"))
    return parsed.withColumn("valid", F.col("doc.heat").isNotNull())


# The JSON value of an item's "counting" field as written: true/false/null, a number or a string.
COUNTING_TOKEN = r'"counting"\s*:\s*(true|false|null|"(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*)'


def counting_truth(item_json: Column) -> Column:
    """Truthiness of an item's ``counting``: JSON true, a non-zero number or a non-empty string."""
    tok = F.regexp_extract(item_json, COUNTING_TOKEN, 1)
    return (
        F.when(tok == "true", F.lit(True))
        .when(tok.isin("false", "null", ""), F.lit(False))
        .when(tok.startswith('"'), F.length(tok) > 2)
        .otherwise(F.coalesce(tok.try_cast("double") != 0, F.lit(False)))
    )


def sheet_items(sheets: DataFrame) -> DataFrame:
    """One row per score item that is a JSON object, numbered per sailor over all score keys."""
    s = sheets.filter("valid").select(
        "heat_id", "category_code", "event_id", F.explode("doc.heat.sailors").alias("s"))
    entries = F.filter(F.map_entries(F.col("s.sailor.scores")), lambda e: e["value"].isNotNull())
    items = F.flatten(F.transform(entries, lambda e: F.transform(
        e["value"], lambda v: F.struct(e["key"].alias("key"), v.alias("item")))))
    objects = F.filter(items, lambda x: F.ltrim(x["item"]).startswith("{"))
    rows = s.select(
        "heat_id", "category_code", "event_id",
        F.col("s.sailor.sailorName").alias("sailor_name"),
        F.col("s.sailor.sailNo").alias("sail_no"),
        F.col("s.sailor.totalWave").alias("total_wave_text"),
        F.col("s.sailor.totalJump").alias("total_jump_text"),
        F.col("s.sailor.totalPoints").alias("total_points_text"),
        F.posexplode(objects).alias("pos", "x"),
    )
    return rows.select(
        "*", F.from_json(F.col("x.item"), schemas.SCORE_ITEM).alias("it"),
    )
