"""Checks before results are reported: who the results belong to, and which facts belong to no listed division."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.text import after_last, standard_event_name
from heatwise.operators.intervals import overlapping
from heatwise.operators.linkage import similar_pairs, with_name_forms
from heatwise.plans import athletes, calendar, catalog, ladders, results, tour


def resolve_heats_ids(used: DataFrame, merged: DataFrame) -> DataFrame:
    """Roster athletes of ``athlete_id, results``: every merged roster id leads to its athlete's main id."""
    known = merged.filter(F.col("name").isNotNull()).select(F.explode("merged_ids").alias("athlete_id"), F.col("id").alias("person_id"))
    status = F.when(F.col("person_id").isNotNull(), "Linked").otherwise("Unknown")
    return used.join(known, "athlete_id", "left").select("athlete_id", status.alias("status"), "person_id", "results")


def resolve_tour_ids(used: DataFrame, sailed: DataFrame, profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Tour athletes of ``athlete_id, results``, found by the sail number at the end of their key.

    A sail number that several keys of ``sailed`` (distinct ``athlete_id``) or several profiles
    carry names nobody for sure.
    """
    used = used.withColumn("sail_no", after_last("athlete_id", "_"))
    keys = (sailed.filter(F.col("athlete_id").isNotNull()).groupBy(after_last("athlete_id", "_").alias("sail_no"))
            .agg(F.count(F.lit(1)).alias("keys")))
    owners = profiles.groupBy("sail_no").agg(F.count(F.lit(1)).alias("owners"), F.min("profile_url").alias("profile_url"))
    linked = links.filter(F.col("profile_url").isNotNull()).select("profile_url", F.col("id").alias("roster_id"))
    status = (F.when((F.col("keys") > 1) | (F.col("owners") > 1), "Shared")
              .when(F.col("owners").isNull(), "Unknown").otherwise("Linked"))
    person = F.when(F.col("status") == "Linked", F.coalesce("roster_id", "profile_url"))
    return (used.join(keys, "sail_no", "left").join(owners, "sail_no", "left").join(linked, "profile_url", "left")
            .withColumn("status", status).select("athlete_id", "status", person.alias("person_id"), "results"))


def resolve_persons(spark: SparkSession, base_dir: str, heats: DataFrame, sailors: DataFrame, sailed: DataFrame) -> DataFrame:
    """The person behind every athlete id of both providers (``athlete_id, results`` each), or why there is none.

    ``status`` is Linked, Unknown, Shared (a sail number with several owners) or Missing (no
    id).  Ids that lead to nobody keep a person of their own, ``source:athlete_id``.
    """
    heats = resolve_heats_ids(heats, athletes.merged_roster_athletes(spark, base_dir))
    sailors = resolve_tour_ids(sailors, sailed, tour.tour_profiles(spark, base_dir).filter("valid"), athletes.athlete_linkage(spark, base_dir))
    both = heats.withColumn("source", F.lit("heats")).unionByName(sailors.withColumn("source", F.lit("tour")))
    missing = F.col("athlete_id").isNull()
    own = F.concat("source", F.lit(":"), "athlete_id")
    return both.select("source", "athlete_id", F.when(missing, "Missing").otherwise(F.col("status")).alias("status"),
                       F.when(~missing, F.coalesce("person_id", own)).alias("person_id"), "results")


def _used(rows: DataFrame) -> DataFrame:
    return rows.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("results"))


def result_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind every athlete id of both providers' heat results (see :func:`resolve_persons`)."""
    sailors = _used(ladders.ladder_heat_results(spark, base_dir))
    return resolve_persons(spark, base_dir, _used(results.division_heat_results(spark, base_dir)), sailors, sailors)


def _unlisted(facts: dict[str, DataFrame], division: str, listed: DataFrame) -> DataFrame:
    """Row counts of the divisions in ``facts`` that ``listed`` lacks; facts are counted before the join."""
    out = None
    for name, rows in facts.items():
        counts = (rows.groupBy("event_id", F.col(division).alias("division_id")).agg(F.count(F.lit(1)).alias("fact_rows"))
                  .select(F.lit(name).alias("fact_table"), "event_id", "division_id", "fact_rows"))
        out = counts if out is None else out.unionByName(counts)
    return out.join(listed.distinct(), listed.columns, "left_anti")


def orphan_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heats, results, scores and ranks of divisions that no event table lists, with their number of rows."""
    heats = _unlisted(results.fact_tables(results.current_docs(spark, base_dir)), "event_division_id",
                      catalog.event_divisions(spark, base_dir).select("event_id", "division_id"))
    wave = calendar.calendar_wave_divisions(spark, base_dir).join(calendar.calendar(spark, base_dir).select("id", "event_id"), "id")
    sheets = _unlisted({
        "heat_progression": ladders.ladder_heat_progression(spark, base_dir),
        "heat_results": ladders.ladder_heat_results(spark, base_dir),
        "heat_scores": ladders.heat_sheet_scores(spark, base_dir),
    }, "category_code", wave.select("event_id", F.col("category_code").alias("division_id")))
    ranks = tour.tour_final_ranks(spark, base_dir).withColumn("event_id", F.lit(None).cast("string"))
    ranks = _unlisted({"final_ranks": ranks}, "discipline", wave.select(F.col("code").alias("division_id")))
    return heats.withColumn("source", F.lit("heats")).unionByName(sheets.unionByName(ranks).withColumn("source", F.lit("tour"))).select(
        "source", "fact_table", "event_id", "division_id", "fact_rows")


EVENT_NAME_SCORE = 80


def matching_events(events: DataFrame, tour_events: DataFrame) -> DataFrame:
    """Tour events held on the days of an event under a similar name: ``org, event_id, tour_event_id, score``.

    Both sides have ``standard_name``, ``start_date`` and ``finish_date``.  The distinct names
    are compared first, a short list however many years they return in; the events then meet on
    the name and the dates together.
    """
    def names(df: DataFrame) -> DataFrame:
        return with_name_forms(df.select(F.col("standard_name").alias("name")).distinct()).filter(F.col("norm") != "")

    left, right = names(events), names(tour_events)
    similar = similar_pairs(left.withColumn("id", F.col("name")), right.withColumn("profile_url", F.col("name")), EVENT_NAME_SCORE)
    similar = similar.select(F.col("id").alias("standard_name"), F.col("profile_url").alias("tour_name"), "score")
    wanted = events.join(similar, "standard_name").select("org", "event_id", "tour_name", "score", "start_date", "finish_date")
    offered = tour_events.select(F.col("standard_name").alias("tour_name"), "tour_event_id", F.col("start_date").alias("tour_start"),
                                 F.col("finish_date").alias("tour_finish"))
    pairs = overlapping(wanted, offered, ("start_date", "finish_date"), ("tour_start", "tour_finish"), ["tour_name"])
    return pairs.groupBy("org", "event_id", "tour_event_id").agg(F.max("score").cast("int").alias("score"))


def heat_structure_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published events without real heats, each with the tour events that may supply them.

    An event without a candidate keeps one row.
    """
    sailed = results.division_heat_results(spark, base_dir).select("event_id").distinct()
    published = catalog.published_events(spark, base_dir).withColumnRenamed("id", "event_id").join(sailed, "event_id", "left_anti")
    attributes = catalog.catalog_event_attributes(spark, base_dir).withColumnRenamed("id", "event_id")
    events = published.join(attributes, ["org", "event_id"]).withColumn("standard_name", standard_event_name("name", "stars"))
    cal = calendar.calendar(spark, base_dir).select("id", F.col("event_id").alias("tour_event_id"))
    tour_events = (cal.join(calendar.calendar_date_ranges(spark, base_dir), "id").join(calendar.calendar_lookup(spark, base_dir), "id")
                   .withColumn("standard_name", standard_event_name("event_name", "stars")))
    found = matching_events(events, tour_events)
    return events.select("org", "event_id", "name").join(found, ["org", "event_id"], "left").select(
        "org", "event_id", "name", "tour_event_id", "score")


def unfetched(wanted: DataFrame, saved: DataFrame) -> DataFrame:
    """Distinct ``kind, target`` of ``wanted`` that no row of ``saved`` has; both name a ``place`` to look in."""
    return wanted.where(F.col("target").isNotNull()).join(saved, ["place", "target"], "left_anti").select("kind", "target").distinct()


def tour_fetch_list(spark: SparkSession, base_dir: str, base_url: str = tour.DEFAULT_SITE) -> DataFrame:
    """Everything that saved pages and ladders refer to and that was not fetched yet.

    ``kind`` is profile, page, event (an event's ladder and result pages), result, ladder or
    heat_sheet.  Ladders and sheets that cannot be read count as missing.
    """
    def rows(df: DataFrame, place: str, target: str | F.Column, kind: str | F.Column) -> DataFrame:
        return df.select(F.lit(place).alias("place"), F.lit(kind).alias("kind") if isinstance(kind, str) else kind,
                         (F.col(target) if isinstance(target, str) else target).alias("target"))

    parsed = tour.tour_page_rows(spark, base_dir, kinds=("profile_link", "event_card", "discipline_link", "ladder_link"))
    event = F.substring_index(F.substring_index("href", "?", 1), "/", -1)
    pages = F.explode(F.array(*[F.concat(F.lit(f"{base_url}/events/"), event, F.lit(f"/{page}")) for page in ("ladders", "results")]))
    wanted = [
        rows(tour.tour_profile_links(spark, base_dir, base_url, parsed), "url", "link", F.col("kind")),
        rows(tour.tour_event_cards(spark, base_dir, parsed), "url", pages, "event"),
        rows(tour.tour_discipline_links(spark, base_dir, parsed=parsed), "discipline", "code", "result"),
        rows(tour.tour_ladder_links(spark, base_dir, parsed), "ladder", "code", "ladder"),
        rows(ladders.ladder_heat_results(spark, base_dir), "sheet", "heat_id", "heat_sheet"),
    ]
    urls = tour.url_params(spark, base_dir)
    saved = [rows(urls, "url", "url", ""), rows(urls, "discipline", "discipline", ""),
             rows(ladders.readable_ladders(spark, base_dir), "ladder", "category_code", ""),
             rows(ladders.readable_sheets(spark, base_dir), "sheet", "heat_id", "")]
    return unfetched(functools.reduce(DataFrame.unionByName, wanted), functools.reduce(DataFrame.unionByName, saved))
