"""Tour-provider ladder and heat-sheet jobs: eliminations, heats, results and ride scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.text import digits_to_int, drop_first_word, elimination_type, join_key, sex_from_code
from heatwise.operators.rules import apply_corrections, deny
from heatwise.operators.standings import bracket_layout
from heatwise.plans.tour import tour_final_ranks
from heatwise.session import partitioned_write, run_concurrently, scratch_path
from heatwise.sources.state import publish
from heatwise.sources import ladders as L
from heatwise.sources.tables import read_table

LADDER = ["event_id", "category_code"]


def _ladders(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_ladders(read_table(spark, base_dir, "ladder_docs"))


def _sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_sheets(read_table(spark, base_dir, "heat_sheets"))


def readable_ladders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ladders(spark, base_dir).filter("valid").select(*LADDER)


def readable_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sheets(spark, base_dir).filter("valid").select("heat_id")


def ladder_eliminations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every elimination of the landed ladder XML with sex, type, advancing count and size."""
    e = L.eliminations(_ladders(spark, base_dir))
    rounds = F.coalesce(F.col("e.rounds.round"), F.array())
    heats = F.aggregate(
        rounds, F.lit(0),
        lambda acc, r: acc + F.aggregate(F.coalesce(r["heats"]["heatGroup"], F.array()), F.lit(0),
                                         lambda a, g: a + F.coalesce(F.size(g["heat"]), F.lit(0))))
    return e.select(
        *LADDER,
        F.col("e.discipline").alias("discipline"),
        F.col("e.name").alias("name"),
        sex_from_code(F.col("e.sex")).alias("sex"),
        elimination_type(F.col("e.name")).alias("elimination_type"),
        L.nz(F.col("e.toAdvance")).try_cast("int").alias("to_advance"),
        F.size(rounds).cast("int").alias("rounds"),
        heats.cast("int").alias("heats"),
    )


def ladder_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ladder documents whose XML does not parse."""
    return _ladders(spark, base_dir).filter(~F.col("valid")).select(*LADDER, "landed_at", "xml_length")


def heat_progression(docs: DataFrame) -> DataFrame:
    h = L.wave_heats(docs)
    round_raw = L.nz(F.col("round_raw"))
    heat_order = L.nz(F.col("h.heatName"))
    to_advance = F.coalesce(L.nz(F.col("round_to_advance")), L.nz(F.col("elim_to_advance")))
    rows = h.select(
        *LADDER,
        sex_from_code(F.col("sex_code")).alias("sex"),
        F.concat(F.lit("Round "), round_raw).alias("round_name"),
        F.when(round_raw.rlike("^[0-9]+$"), round_raw.try_cast("int") - 1).alias("round_order"),
        F.col("h.heatId").alias("heat_id"),
        heat_order.alias("heat_order"),
        to_advance.try_cast("int").alias("total_winners_progressing"),
    )
    laid = bracket_layout(
        rows, LADDER,
        [digits_to_int(F.col("heat_order")).asc_nulls_last(), F.col("heat_order").asc_nulls_last(),
         F.col("heat_id").asc_nulls_last()],
    )
    return laid.select(*LADDER, "sex", "round_name", "round_order", "heat_id", "heat_order",
                       "total_winners_progressing", "total_round_heats", "max_heats", "actual_heat_order", "y_pos")


def ladder_heat_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per wave ladder heat with round label, advancing count and bracket coordinates."""
    return heat_progression(_ladders(spark, base_dir))


def heat_sailors(docs: DataFrame) -> DataFrame:
    h = L.wave_heats(docs)
    s = h.select(*LADDER, F.col("h.heatId").alias("heat_id"), F.explode("h.sailors.sailor").alias("s"))
    return s.select(
        *LADDER, "heat_id",
        L.nz(F.col("s.sailorName")).alias("name"),
        L.nz(F.col("s.sailNr")).alias("sail_no"),
        L.nz(F.col("s.place")).try_cast("int").alias("place"),
    )


def results_from_sailors(sailors: DataFrame) -> DataFrame:
    athlete = join_key("name", "sail_no")
    return sailors.select(
        *LADDER, "heat_id", athlete.alias("athlete_id"),
        join_key(F.col("heat_id"), athlete).alias("heat_athlete_key"), "place")


def ladder_heat_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per wave ladder heat and sailor with the finishing place."""
    return results_from_sailors(heat_sailors(_ladders(spark, base_dir)))


def sheet_scores(sheets: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    items = L.sheet_items(sheets)
    if rules is not None:
        items = apply_corrections(items.withColumnRenamed("sailor_name", "name"), rules).withColumnRenamed(
            "name", "sailor_name")
    return items.select(
        "heat_id", "event_id", "category_code",
        join_key("sailor_name", "sail_no").alias("athlete_id"),
        (F.col("pos") + 1).cast("int").alias("ride_no"),
        F.when(F.col("x.key") == "wave", F.lit("Wave")).otherwise(F.col("it.type")).alias("type"),
        F.col("it.score").try_cast("decimal(10,2)").alias("score"),
        L.counting_truth(F.col("x.item")).alias("counting"),
        F.col("total_wave_text").try_cast("decimal(10,2)").alias("total_wave"),
        F.col("total_jump_text").try_cast("decimal(10,2)").alias("total_jump"),
        F.col("total_points_text").try_cast("decimal(10,2)").alias("total_points"),
    )


def heat_sheet_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per scored wave or jump in the heat sheets, the sailor's totals on each row."""
    return sheet_scores(_sheets(spark, base_dir))


def heat_sheet_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat sheets that cannot be read, kept aside without failing the run."""
    s = _sheets(spark, base_dir)
    return s.filter(~F.col("valid")).select("heat_id", "event_id", "category_code",
                                           F.col("body_length").cast("int").alias("body_length"))


def result_totals(results: DataFrame, scores: DataFrame) -> DataFrame:
    """Ladder results with ``result_total`` from the distinct sheet totals of the same event, heat and athlete."""
    totals = scores.select("event_id", "heat_id", "athlete_id", F.col("total_points").alias("result_total")).distinct()
    return results.join(totals, ["event_id", "heat_id", "athlete_id"], "left")


def ladder_result_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each wave ladder result with its total from the heat sheets."""
    res = ladder_heat_results(spark, base_dir)
    out = result_totals(res, heat_sheet_scores(spark, base_dir))
    return out.select("event_id", "category_code", "heat_id", "athlete_id", "place", "result_total")


def sheets_for_heats_with_sailors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat sheets whose heat has sailors in a wave ladder, each at most once."""
    sheets = read_table(spark, base_dir, "heat_sheets", ["heat_id", "category_code", "event_id", "body"])
    heats = ladder_heat_results(spark, base_dir).select("heat_id")
    return sheets.join(heats, "heat_id", "left_semi")


def ladder_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The tour provider's heat tables with fix rules applied (not written).

    Denied events are dropped; sailor names and sail numbers are corrected before
    athlete keys are formed, so the same correction reaches results and scores.
    """
    rules = read_table(spark, base_dir, "fix_rules")
    docs = deny(_ladders(spark, base_dir), rules, {"event_id": "event_id"})
    sheets = deny(_sheets(spark, base_dir), rules, {"event_id": "event_id"})
    sailors = apply_corrections(heat_sailors(docs), rules)
    res = results_from_sailors(sailors)
    scores = sheet_scores(sheets, rules)
    return {
        "heat_progression": heat_progression(docs),
        "heat_results": result_totals(res, scores).select(
            "event_id", "category_code", "heat_id", "athlete_id", "heat_athlete_key", "place", "result_total"),
        "heat_scores": scores,
    }


def corrected_final_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tour final ranks with corrections applied and the athlete key rebuilt from the corrected values."""
    ranks = apply_corrections(tour_final_ranks(spark, base_dir), read_table(spark, base_dir, "fix_rules"))
    return ranks.withColumn("athlete_id", join_key(drop_first_word(F.col("name")), "sail_no"))


def ladder_fact_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tour provider's fact tables, partitioned by event, and return final ranks.

    Heat progression, results and scores come from ladder XML and heat sheets; final
    ranks from the saved discipline result pages, with corrections applied and the
    athlete key rebuilt from the corrected name and sail number.  Each run
    is a new version of ``out_dir`` and holds nothing of the ones before it.
    """
    out_dir = out_dir or scratch_path(spark, "tour-facts")
    tables = ladder_tables(spark, base_dir)
    ranks = corrected_final_ranks(spark, base_dir)

    def write(folder: str) -> None:
        writes = {name: partitioned_write(df, f"{folder}/{name}") for name, df in tables.items()}
        writes["final_ranks"] = lambda: ranks.write.parquet(f"{folder}/final_ranks")
        run_concurrently(writes)

    return spark.read.parquet(f"{publish(spark, out_dir, write)}/final_ranks")
