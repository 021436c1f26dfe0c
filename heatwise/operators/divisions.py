"""Flattening of parsed division documents into heat, result and ride rows.

Inputs are the rows of :func:`heatwise.sources.documents.current_division_docs`
(one row per division, column ``ed`` holding data.eventDivision).  Every output
keeps ``event_id`` and ``event_division_id`` so that rows of one division stay
in the partition of their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwise.functions.text import join_key

DIV = ["event_id", "event_division_id"]


def rank_only_flag(ed: Column) -> Column:
    """True when standings were typed in as one dummy heat.

    The heats list is non-empty and every result of the first heat has a total and
    an integer place with ``floor(total) == place``; an empty result list passes.
    """
    first = F.get(ed["heats"], 0)
    results = F.coalesce(first["result"], F.array())

    def entered_as_rank(r: Column) -> Column:
        place = r["place"].try_cast("int")
        return F.coalesce(r["total"].isNotNull() & place.isNotNull() & (F.floor(r["total"]) == place), F.lit(False))

    every = F.forall(results, entered_as_rank)
    return F.coalesce(F.size(ed["heats"]) > 0, F.lit(False)) & every


def first_heat_results(ed: Column) -> Column:
    return F.coalesce(F.size(F.get(ed["heats"], 0)["result"]), F.lit(0))


def with_rank_only(docs: DataFrame) -> DataFrame:
    return docs.withColumn("rank_only", rank_only_flag(F.col("ed")))


def heats(docs: DataFrame) -> DataFrame:
    """One row per heat, with its position in the document."""
    return docs.select(*DIV, F.col("ed.division.name").alias("division_name"),
                       F.col("ed.formatDefinition.progression").alias("progression"),
                       F.posexplode("ed.heats").alias("heat_pos", "heat"))


def results(docs: DataFrame) -> DataFrame:
    """One row per ``heats[].result[]`` element, repeated results kept."""
    h = docs.select(*DIV, F.explode("ed.heats").alias("heat"))
    return h.select(*DIV, F.col("heat.id").alias("heat_id"), F.col("heat.round").alias("round_name"),
                    F.col("heat.roundPosition").alias("round_position_raw"),
                    F.col("heat.startTime").alias("start_time"),
                    F.explode("heat.result").alias("r"))


def heat_results(docs: DataFrame) -> DataFrame:
    """Typed heat results: totals as decimals, place as an integer, absent round as 0."""
    r = results(docs)
    return r.select(
        *DIV,
        "heat_id",
        F.col("r.athleteId").alias("athlete_id"),
        join_key("heat_id", F.col("r.athleteId")).alias("heat_athlete_key"),
        F.col("r.total").alias("result_total"),
        F.col("r.winBy").alias("win_by"),
        F.col("r.needs").alias("needs"),
        F.col("r.place").try_cast("int").alias("place"),
        "round_name",
        F.coalesce("round_position_raw", F.lit(0)).alias("round_position"),
    )


def ride_type(category: Column) -> Column:
    """Ride category without any trailing ``s``: ``Waves`` and ``Wave`` give ``Wave``."""
    return F.regexp_replace(category, "s+$", "")


def heat_rides(docs: DataFrame) -> DataFrame:
    """One row per ride: the rides of every key of a result's rides map, keys ignored."""
    r = results(docs)
    rides = r.select(
        *DIV, "heat_id", F.col("r.athleteId").alias("athlete_id"),
        F.posexplode(F.flatten(F.filter(F.map_values("r.rides"), lambda rides: rides.isNotNull()))).alias("pos", "ride"),
    )
    return rides.select(
        *DIV, "heat_id", "athlete_id",
        (F.col("pos") + 1).alias("ride_no"),
        F.col("ride.total").alias("score"),
        F.col("ride.modified_total").alias("modified_total"),
        F.col("ride.modifier").alias("modifier"),
        ride_type(F.col("ride.category")).alias("type"),
        F.col("ride.scoring_ride").alias("counting"),
    )


def counting_points(score: Column, counting: Column) -> Column:
    """Sum of counting ride scores, 0 when none counts."""
    return F.coalesce(F.sum(F.when(counting, score)), F.lit(0)).cast("decimal(12,2)")


def heat_scores(docs: DataFrame) -> DataFrame:
    """Ride rows with the athlete's counting total of the heat repeated on each ride."""
    rides = heat_rides(docs)
    w = Window.partitionBy("event_division_id", "heat_id", "athlete_id")
    points = F.sum(F.when(F.col("counting"), F.col("score"))).over(w)
    return rides.withColumn("total_points", F.coalesce(points, F.lit(0)).cast("decimal(12,2)"))


def counting_totals(docs: DataFrame) -> DataFrame:
    """Per heat and athlete: counting total, counting rides and all rides."""
    rides = heat_rides(docs)
    return rides.groupBy(*DIV, "heat_id", "athlete_id").agg(
        counting_points(F.col("score"), F.col("counting")).alias("total_points"),
        F.count_if(F.coalesce("counting", F.lit(False))).alias("counting_rides"),
        F.count(F.lit(1)).alias("rides"),
    ).select("event_division_id", "heat_id", "athlete_id", "total_points", "counting_rides", "rides")


def competitors(docs: DataFrame) -> DataFrame:
    """Athlete records listed as heat competitors, with the heat id beside them."""
    h = docs.select("event_division_id", F.explode("ed.heats").alias("heat"))
    c = h.select("event_division_id", F.col("heat.id").alias("heat_id"), F.explode("heat.competitors").alias("c"))
    return c.filter(F.col("c.athlete.id").isNotNull()).select(
        "event_division_id", "heat_id",
        *[F.col(f"c.athlete.{f}").alias(f) for f in ("id", "name", "image", "dob", "nationality")],
    )


def _to_round(rule: Column) -> Column:
    """Target round of a progression rule; a missing or zero target falls back to ``max + 1``."""
    to_round, mx = rule["to_round"], rule["max"]
    return (
        F.when(to_round.isNotNull() & (to_round != 0), to_round)
        .when(mx.isNotNull() & (mx != 0), mx + 1)
    )


def heat_progression(docs: DataFrame) -> DataFrame:
    """One row per heat with its winners and losers progression rules."""
    h = heats(docs)
    round_order = F.col("heat.roundPosition")
    by_round = F.when(round_order.isNotNull(), F.try_element_at("progression", round_order.cast("string")))
    rules = F.when(F.size(by_round) > 0, by_round).otherwise(F.try_element_at("progression", F.lit("default")))
    h = h.select(
        *DIV,
        F.col("division_name").alias("sex"),
        F.col("heat.round").alias("round_name"),
        round_order.alias("round_order"),
        F.col("heat.id").alias("heat_id"),
        F.col("heat.position").alias("heat_order"),
        rules.alias("rules"),
    )
    win, lose = F.get("rules", 0), F.get("rules", 1)
    return h.select(
        *DIV, "sex", "round_name", "round_order", "heat_id", "heat_order",
        win["max"].alias("total_winners_progressing"),
        _to_round(win).alias("winners_progressing_to_round_order"),
        lose["max"].alias("total_losers_progressing"),
        _to_round(lose).alias("losers_progressing_to_round_order"),
    )
