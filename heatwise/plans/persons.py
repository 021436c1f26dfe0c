"""People over both providers: their careers, and those probably listed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwise.functions.text import without_accents
from heatwise.plans import athletes, calendar, catalog, checks, ladders, results, tour
from heatwise.session import cut_lineage


def duplicates(people: DataFrame) -> DataFrame:
    """Groups of ``person_id, name, yob`` whose names have the same words and whose birth years fit.

    Case, accents, punctuation and the order of words do not matter.  A person without a birth
    year fits everyone of that name, and so joins them all; otherwise each year is a group of its own.
    """
    plain = without_accents(F.lower("name"))
    words = F.array_join(F.array_sort(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), 0)), " ")
    named = people.withColumn("words", words).where(F.col("words") != "")
    yearless = F.max(F.col("yob").isNull()).over(Window.partitionBy("words"))
    group = Window.partitionBy("words", "year")
    grouped = named.withColumn("year", F.when(~yearless, F.col("yob"))).select(
        F.min("person_id").over(group).alias("group_id"), "person_id", "name", "yob", F.count(F.lit(1)).over(group).alias("people"))
    return grouped.where(F.col("people") > 1).drop("people")


def athlete_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who are probably still listed more than once among roster athletes and tour-only ones."""
    merged = athletes.merged_roster_athletes(spark, base_dir).select(F.col("id").alias("person_id"), "name", "yob")
    tour_only = athletes.unmatched_profiles(spark, base_dir).select(F.col("profile_url").alias("person_id"), "name", "yob")
    return duplicates(merged.unionByName(tour_only))


def careers(places: DataFrame, persons: DataFrame) -> DataFrame:
    """Sum up ``source, division_id, year, athlete_id, place`` for each person of ``source, athlete_id, person_id``.

    A person counts once in a division, with the best place found there.
    """
    best = (places.join(persons, ["source", "athlete_id"]).groupBy("person_id", "source", "division_id")
            .agg(F.min("place").alias("place"), F.min("year").alias("year")))
    return best.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("divisions"), F.count_if(F.col("place") == 1).alias("wins"), F.count_if(F.col("place") <= 3).alias("podiums"),
        F.min("place").alias("best_place"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def listed_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final places of both providers in divisions that an event table lists, with the division's year."""
    events = catalog.event_divisions(spark, base_dir).groupBy("event_id", "division_id").agg(F.min("year").alias("year"))
    heats = results.division_standings(spark, base_dir).withColumnRenamed("event_division_id", "division_id").join(events, ["event_id", "division_id"])
    wave = calendar.calendar_wave_divisions(spark, base_dir).join(calendar.calendar(spark, base_dir).select("id", "year"), "id")
    wave = wave.groupBy(F.col("code").alias("division_id")).agg(F.min("year").alias("year"))
    ranks = tour.tour_final_ranks(spark, base_dir).withColumnRenamed("discipline", "division_id").join(wave, "division_id")
    columns = ["division_id", F.col("year").cast("int").alias("year"), "athlete_id", "place", "incomplete"]
    both = heats.select(F.lit("heats").alias("source"), *columns).unionByName(ranks.select(F.lit("tour").alias("source"), *columns))
    return both.where(~F.col("incomplete") & F.col("place").isNotNull() & F.col("athlete_id").isNotNull()).drop("incomplete")


def athlete_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divisions, wins, podiums, best place and first and last year of every person."""
    places = cut_lineage(listed_places(spark, base_dir))
    used = places.groupBy("source", "athlete_id").agg(F.count(F.lit(1)).alias("results"))
    sailed = ladders.ladder_heat_results(spark, base_dir).select("athlete_id").distinct()
    persons = checks.resolve_persons(spark, base_dir, used.where("source = 'heats'").drop("source"), used.where("source = 'tour'").drop("source"), sailed)
    return careers(places, persons.select("source", "athlete_id", "person_id"))
