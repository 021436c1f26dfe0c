"""Heats-provider result jobs: from landed division documents to fact tables and standings.

Every job reads ``division_docs`` below ``base_dir`` and works on the current
document of each file (its latest landing).  Documents that do not hold
data.eventDivision contribute nothing.  Divisions whose standings were typed in
as one dummy heat ("rank-only") give standings but no heat tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwise.operators import divisions as D
from heatwise.operators import standings as S
from heatwise.session import partitioned_write, run_concurrently, scratch_path
from heatwise.sources.state import publish
from heatwise.sources.documents import current_division_docs
from heatwise.sources.tables import read_table

DIV = D.DIV


def current_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest landing of every division document, parsed."""
    return current_division_docs(read_table(spark, base_dir, "division_docs"))


def _scored_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid current documents that carry real heats (not rank-only)."""
    docs = D.with_rank_only(current_docs(spark, base_dir).filter("valid"))
    return docs.filter(~F.col("rank_only"))


def land_division_docs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed documents and rejects, and return one status row per landed file.

    A row tells the current landing's time, the number of landings, whether it is valid, and
    its division name and heats.
    """
    write_landed_division_docs(spark, base_dir, out_dir or scratch_path(spark, "division-documents"))
    docs = current_docs(spark, base_dir)
    return docs.select(
        *DIV,
        "landed_at",
        "landings",
        "valid",
        F.when(F.col("valid"), F.col("ed.division.name")).alias("division_name"),
        F.when(F.col("valid"), F.coalesce(F.size("ed.heats"), F.lit(0))).cast("int").alias("heats"),
    )


def write_landed_division_docs(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write current valid documents as a typed table and invalid current landings as rejects.

    Both form a new version of ``out_dir``; a stopped run leaves the one before it in place.
    """
    docs = current_docs(spark, base_dir)

    def write(folder: str) -> None:
        docs.filter("valid").select(*DIV, "file_name", "landed_at", "landings", "ed").write.parquet(f"{folder}/division_documents")
        rejects = docs.filter(~F.col("valid")).select(*DIV, "file_name", "landed_at", "body_length")
        rejects.write.parquet(f"{folder}/division_document_rejects")

    folder = publish(spark, out_dir, write)
    return {"documents": f"{folder}/division_documents", "rejects": f"{folder}/division_document_rejects"}


def rank_only_divisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag each current valid document whose standings were entered as a single dummy heat."""
    docs = current_docs(spark, base_dir).filter("valid")
    return docs.select(
        *DIV,
        D.rank_only_flag(F.col("ed")).alias("rank_only"),
        D.first_heat_results(F.col("ed")).cast("int").alias("first_heat_results"),
    )


def division_heat_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per heat and athlete result, with typed totals, place and round."""
    return D.heat_results(_scored_docs(spark, base_dir))


def division_heat_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per scored ride with the athlete's counting total of the heat on each ride."""
    return D.heat_scores(_scored_docs(spark, base_dir))


def counting_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per heat and athlete: sum of counting ride scores, counting rides and all rides."""
    return D.counting_totals(_scored_docs(spark, base_dir))


def division_heat_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per heat with its progression rules and bracket coordinates."""
    prog = D.heat_progression(_scored_docs(spark, base_dir))
    laid = S.bracket_layout(
        prog, "event_division_id",
        [F.col("heat_order").asc_nulls_last(), F.col("heat_id").asc_nulls_last()],
    )
    return laid.select(
        *DIV, "sex", "round_name", "round_order", "heat_id", "heat_order",
        "total_winners_progressing", "winners_progressing_to_round_order",
        "total_losers_progressing", "losers_progressing_to_round_order",
        "total_round_heats", "max_heats", "actual_heat_order", "y_pos",
    )


def best_finish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division and athlete: highest round reached and best place in it, before ranking."""
    return S.best_finish(D.heat_results(_scored_docs(spark, base_dir)), DIV)


def standings_from_docs(docs: DataFrame) -> DataFrame:
    """Final standings of parsed current documents (see :func:`division_standings`).

    One pass for both kinds of division: rank-only divisions contribute only their
    first heat, whose places are taken as given (lowest if an athlete is listed
    twice); the others contribute every heat and are ranked by best round, then best
    place in it, with gaps.  One aggregation per athlete, then windows over the
    division on a single exchange.
    """
    docs = D.with_rank_only(docs.filter("valid"))
    heats = docs.select(*DIV, "rank_only", F.posexplode("ed.heats").alias("heat_pos", "heat"))
    heats = heats.filter(~F.col("rank_only") | (F.col("heat_pos") == 0))
    res = heats.select(*DIV, "rank_only", F.coalesce("heat.roundPosition", F.lit(0)).alias("round_position"),
                       F.explode("heat.result").alias("r"))
    res = res.filter(F.col("r.athleteId").isNotNull()).select(
        *DIV, "rank_only", "round_position", F.col("r.athleteId").alias("athlete_id"),
        F.col("r.place").try_cast("int").alias("place"))
    best = res.groupBy(*DIV, "athlete_id").agg(
        F.bool_or("rank_only").alias("rank_only"),
        F.min(S.finish_key(F.col("round_position"), F.coalesce("place", F.lit(S.MISSING_PLACE)))).alias("k"),
        F.min("place").alias("given_place"),
    )
    division = Window.partitionBy("event_division_id")
    ranked = best.withColumn("heat_rank", F.rank().over(division.orderBy("k")))
    placed = ranked.withColumn(
        "place", F.when(F.col("rank_only"), F.col("given_place")).otherwise(F.col("heat_rank")).cast("int"))
    out = placed.withColumn("incomplete", F.count_if(F.col("place") == 1).over(division) > 1)
    return out.select(*DIV, "athlete_id", "place", "incomplete")


def division_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final standings of every division; ``incomplete`` marks divisions with several winners."""
    return standings_from_docs(current_docs(spark, base_dir))


def result_faults(docs: DataFrame) -> DataFrame:
    """Results that contradict themselves or their heat; one row per result and fault.

    Everything is judged inside a heat, on rows shuffled once by heat.
    """
    r = D.results(docs)
    rides = F.flatten(F.filter(F.map_values("r.rides"), lambda x: x.isNotNull()))
    points = F.aggregate(F.filter(rides, lambda x: x["scoring_ride"] & x["total"].isNotNull()), F.lit(0).cast("decimal(12,2)"),
                         lambda total, x: (total + x["total"]).cast("decimal(12,2)"))
    rows = r.select(*DIV, "heat_id", F.col("r.athleteId").alias("athlete_id"), F.col("r.total").alias("total"),
                    F.col("r.place").try_cast("int").alias("place"), F.coalesce(points, F.lit(0)).alias("points"),
                    F.greatest(F.coalesce(F.size(rides), F.lit(0)), F.lit(0)).alias("rides"))
    heat = Window.partitionBy(*DIV, "heat_id")
    lower = heat.orderBy((100 * F.col("total")).cast("long")).rangeBetween(Window.unboundedPreceding, -1)
    athlete = Window.partitionBy(*DIV, "heat_id", "athlete_id")
    known = F.col("athlete_id").isNotNull()
    faults = {
        "No Athlete": ~known,
        "Repeated Athlete": known & (F.count(F.lit(1)).over(athlete) > 1),
        "No Place": F.col("place").isNull(),
        "Wrong Total": known & (F.sum("rides").over(athlete) > 0) & ~F.col("total").eqNullSafe(F.sum("points").over(athlete)),
        "Wrong Place": F.col("total").isNotNull() & (F.col("best_lower") < F.col("place")),
    }
    judged = rows.withColumn("best_lower", F.min(F.when(F.col("total").isNotNull(), F.col("place"))).over(lower)).select(
        *DIV, "heat_id", "athlete_id", F.array_compact(F.array(*[F.when(is_one, name) for name, is_one in faults.items()])).alias("faults"))
    return judged.select(*DIV, "heat_id", "athlete_id", F.explode("faults").alias("fault")).distinct()


def heat_result_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat results with a missing or repeated athlete, a missing place, a wrong total or a wrong place."""
    return result_faults(_scored_docs(spark, base_dir))


def competitor_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athlete records listed as heat competitors in current division documents."""
    return D.competitors(current_docs(spark, base_dir).filter("valid"))


def top_ride_scores(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` highest ride scores of each division (rank with gaps, ties at the cut kept)."""
    rides = D.heat_rides(_scored_docs(spark, base_dir)).filter(F.col("score").isNotNull())
    w = Window.partitionBy("event_division_id").orderBy(F.col("score").desc())
    ranked = rides.withColumn("rank_no", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank_no") <= top).select(
        "event_division_id", "heat_id", "athlete_id", "ride_no", "score", "rank_no")


def approx_athletes_per_year(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct athletes with a heat result per year of the heat's start time.

    HyperLogLog++ with relative standard deviation ``rsd``; 0.02 keeps the error
    under 5% with about 95% confidence.  Each partition builds a sketch, so the
    shuffle carries sketches, not athlete ids.
    """
    r = D.results(_scored_docs(spark, base_dir))
    r = r.filter(F.col("start_time").isNotNull() & F.col("r.athleteId").isNotNull())
    return r.groupBy(F.year("start_time").alias("year")).agg(
        F.approx_count_distinct("r.athleteId", rsd).cast("long").alias("athletes"))


FACT_TABLES = ("heat_progression", "heat_results", "heat_scores", "final_ranks")


def fact_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The four heats-provider fact tables of parsed current documents."""
    scored = D.with_rank_only(docs.filter("valid")).filter(~F.col("rank_only"))
    prog = S.bracket_layout(
        D.heat_progression(scored), "event_division_id",
        [F.col("heat_order").asc_nulls_last(), F.col("heat_id").asc_nulls_last()])
    return {
        "heat_progression": prog.select(
            *DIV, "sex", "round_name", "round_order", "heat_id", "heat_order",
            "total_winners_progressing", "winners_progressing_to_round_order",
            "total_losers_progressing", "losers_progressing_to_round_order",
            "total_round_heats", "max_heats", "actual_heat_order", "y_pos"),
        "heat_results": D.heat_results(scored),
        "heat_scores": D.heat_scores(scored),
        "final_ranks": standings_from_docs(docs),
    }


def write_division_facts(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the four heats-provider fact tables and the rejects as a new version of ``out_dir``.

    All outputs come from the same current documents, parsed once and kept for the five
    writes.  A version holds nothing of the ones before it, so rows of a division that was
    landed again, or whose newest landing is bad, never survive.  The fact tables are
    partitioned by event.
    """
    docs = current_docs(spark, base_dir).persist()

    def write(folder: str) -> None:
        writes = {name: partitioned_write(df, f"{folder}/{name}") for name, df in fact_tables(docs).items()}
        rejects = docs.filter(~F.col("valid")).select(*DIV, "file_name", "landed_at", "body_length")
        writes["rejects"] = lambda: rejects.write.parquet(f"{folder}/division_document_rejects")
        run_concurrently(writes)

    try:
        docs.count()
        folder = publish(spark, out_dir, write)
    finally:
        docs.unpersist()
    return {**{name: f"{folder}/{name}" for name in FACT_TABLES}, "rejects": f"{folder}/division_document_rejects"}


def division_fact_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact tables (to ``out_dir`` or a new folder below the checkpoint folder) and return standings."""
    paths = write_division_facts(spark, base_dir, out_dir or scratch_path(spark, "division-facts"))
    return spark.read.schema(STANDINGS_SCHEMA).parquet(paths["final_ranks"]).drop("event_group")


STANDINGS_SCHEMA = "event_id string, event_division_id string, athlete_id string, place int, incomplete boolean"


# Reference SQL (DuckDB) for the jobs above, stated directly from their definitions
# over the landed ``division_docs`` table; the tests compare each job with it.
CURRENT_DIVISION_DOCS_SQL = r"""
cur AS (
    SELECT file_name, arg_max(body, landed_at) AS body
    FROM division_docs
    GROUP BY file_name
),
docs AS (
    SELECT regexp_extract_all(file_name, '\d+')[1] AS event_id,
           regexp_extract_all(file_name, '\d+')[2] AS event_division_id,
           json_extract(body, '$.data.eventDivision') AS ed
    FROM cur
    WHERE json_valid(body)
),
valid AS (
    SELECT event_id, event_division_id, ed,
           coalesce(json_array_length(ed, '$.heats'), 0) AS n_heats
    FROM docs
    WHERE json_type(ed) = 'OBJECT'
),
first_results AS (
    SELECT v.event_division_id, unnest(json_extract(v.ed, '$.heats[0].result[*]')) AS r
    FROM valid v
    WHERE v.n_heats > 0
),
failing AS (
    SELECT DISTINCT event_division_id FROM first_results
    WHERE NOT coalesce(
        r->>'$.total' IS NOT NULL AND TRY_CAST(r->>'$.place' AS INTEGER) IS NOT NULL
        AND floor(CAST(r->>'$.total' AS DOUBLE)) = TRY_CAST(r->>'$.place' AS INTEGER), false)
),
flagged AS (
    SELECT v.*, (v.n_heats > 0 AND f.event_division_id IS NULL) AS rank_only
    FROM valid v LEFT JOIN failing f USING (event_division_id)
),
heat_rows AS (
    SELECT event_id, event_division_id, rank_only, unnest(json_extract(ed, '$.heats[*]')) AS h
    FROM flagged
),
result_rows AS (
    SELECT event_id, event_division_id, rank_only,
           h->>'$.id' AS heat_id, h->>'$.round' AS round_name,
           coalesce(TRY_CAST(h->>'$.roundPosition' AS INTEGER), 0) AS round_position,
           unnest(json_extract(h, '$.result[*]')) AS r
    FROM heat_rows
)
"""

DIVISION_HEAT_RESULTS_SQL = "WITH " + CURRENT_DIVISION_DOCS_SQL + r"""
SELECT event_id, event_division_id, heat_id, r->>'$.athleteId' AS athlete_id,
       heat_id || '_' || (r->>'$.athleteId') AS heat_athlete_key,
       TRY_CAST(r->>'$.total' AS DECIMAL(10,2)) AS result_total,
       TRY_CAST(r->>'$.winBy' AS DECIMAL(10,2)) AS win_by,
       TRY_CAST(r->>'$.needs' AS DECIMAL(10,2)) AS needs,
       TRY_CAST(r->>'$.place' AS INTEGER) AS place,
       round_name, round_position
FROM result_rows
WHERE NOT rank_only
"""

BEST_FINISH_SQL = "WITH " + CURRENT_DIVISION_DOCS_SQL + r""",
per_athlete AS (
    SELECT event_id, event_division_id, r->>'$.athleteId' AS athlete_id, round_position,
           coalesce(TRY_CAST(r->>'$.place' AS INTEGER), 999) AS place
    FROM result_rows
    WHERE NOT rank_only AND r->>'$.athleteId' IS NOT NULL
)
SELECT event_id, event_division_id, athlete_id, max(round_position) AS best_round,
       arg_min(place, (-round_position, place)) AS best_place
FROM per_athlete
GROUP BY event_id, event_division_id, athlete_id
"""

DIVISION_STANDINGS_SQL = "WITH " + CURRENT_DIVISION_DOCS_SQL + r""",
ranked_heats AS (
    SELECT event_id, event_division_id, athlete_id,
           CAST(rank() OVER (PARTITION BY event_division_id ORDER BY best_round DESC, best_place) AS INTEGER) AS place
    FROM (
        SELECT event_id, event_division_id, athlete_id, max(round_position) AS best_round,
               arg_min(place, (-round_position, place)) AS best_place
        FROM (
            SELECT event_id, event_division_id, r->>'$.athleteId' AS athlete_id, round_position,
                   coalesce(TRY_CAST(r->>'$.place' AS INTEGER), 999) AS place
            FROM result_rows
            WHERE NOT rank_only AND r->>'$.athleteId' IS NOT NULL
        )
        GROUP BY event_id, event_division_id, athlete_id
    )
),
rank_only_rows AS (
    SELECT f.event_id, f.event_division_id, r->>'$.athleteId' AS athlete_id,
           min(TRY_CAST(r->>'$.place' AS INTEGER)) AS place
    FROM (SELECT event_id, event_division_id, unnest(json_extract(ed, '$.heats[0].result[*]')) AS r
          FROM flagged WHERE rank_only) f
    WHERE r->>'$.athleteId' IS NOT NULL
    GROUP BY 1, 2, 3
),
rows AS (SELECT * FROM ranked_heats UNION ALL SELECT * FROM rank_only_rows)
SELECT event_id, event_division_id, athlete_id, place,
       count(*) FILTER (WHERE place = 1) OVER (PARTITION BY event_division_id) > 1 AS incomplete
FROM rows
"""

COUNTING_TOTALS_SQL = "WITH " + CURRENT_DIVISION_DOCS_SQL + r""",
rides AS (
    SELECT event_division_id, heat_id, r->>'$.athleteId' AS athlete_id,
           unnest(json_extract(json_extract(r, '$.rides.' || k), '$[*]')) AS ride
    FROM (SELECT *, unnest(json_keys(r, '$.rides')) AS k FROM result_rows WHERE NOT rank_only)
)
SELECT event_division_id, heat_id, athlete_id,
       CAST(coalesce(sum(TRY_CAST(ride->>'$.total' AS DECIMAL(10,2))) FILTER (WHERE TRY_CAST(ride->>'$.scoring_ride' AS BOOLEAN)), 0) AS DECIMAL(12,2)) AS total_points,
       count(*) FILTER (WHERE TRY_CAST(ride->>'$.scoring_ride' AS BOOLEAN)) AS counting_rides,
       count(*) AS rides
FROM rides
GROUP BY 1, 2, 3
"""

DIVISION_HEAT_SCORES_SQL = "WITH " + CURRENT_DIVISION_DOCS_SQL + r""",
ride_lists AS (
    SELECT event_id, event_division_id, heat_id, r->>'$.athleteId' AS athlete_id, r,
           unnest(json_keys(r, '$.rides')) AS k, generate_subscripts(json_keys(r, '$.rides'), 1) AS key_pos
    FROM result_rows
    WHERE NOT rank_only
),
ride_arrays AS (
    SELECT event_id, event_division_id, heat_id, athlete_id, key_pos, r,
           CAST(json_extract(json_extract(r, '$.rides'), '$."' || k || '"') AS JSON[]) AS arr
    FROM ride_lists
),
rides AS (
    SELECT event_id, event_division_id, heat_id, athlete_id, key_pos, r,
           unnest(arr) AS ride, generate_subscripts(arr, 1) AS ride_pos
    FROM ride_arrays
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_division_id, heat_id, r ORDER BY key_pos, ride_pos) AS ride_no
    FROM rides
)
SELECT event_id, event_division_id, heat_id, athlete_id, CAST(ride_no AS INTEGER) AS ride_no,
       TRY_CAST(ride->>'$.total' AS DECIMAL(10,2)) AS score,
       TRY_CAST(ride->>'$.modified_total' AS DECIMAL(10,2)) AS modified_total,
       ride->>'$.modifier' AS modifier,
       regexp_replace(ride->>'$.category', 's+$', '') AS type,
       TRY_CAST(ride->>'$.scoring_ride' AS BOOLEAN) AS counting,
       CAST(coalesce(sum(TRY_CAST(ride->>'$.total' AS DECIMAL(10,2)))
                FILTER (WHERE TRY_CAST(ride->>'$.scoring_ride' AS BOOLEAN))
                OVER (PARTITION BY event_division_id, heat_id, athlete_id), 0) AS DECIMAL(12,2)) AS total_points
FROM numbered
"""

RANK_ONLY_DIVISIONS_SQL = "WITH " + CURRENT_DIVISION_DOCS_SQL + r"""
SELECT event_id, event_division_id, rank_only,
       CAST(coalesce(json_array_length(ed, '$.heats[0].result'), 0) AS INTEGER) AS first_heat_results
FROM flagged
"""

COMPETITOR_ATHLETES_SQL = "WITH " + CURRENT_DIVISION_DOCS_SQL + r""",
comps AS (
    SELECT event_division_id, h->>'$.id' AS heat_id, unnest(json_extract(h, '$.competitors[*]')) AS c
    FROM heat_rows
)
SELECT event_division_id, heat_id, c->>'$.athlete.id' AS id, c->>'$.athlete.name' AS name,
       c->>'$.athlete.image' AS image, c->>'$.athlete.dob' AS dob, c->>'$.athlete.nationality' AS nationality
FROM comps
WHERE c->>'$.athlete.id' IS NOT NULL
"""

LAND_DIVISION_DOCS_SQL = r"""
WITH cur AS (
    SELECT file_name, max(landed_at) AS landed_at, count(*) AS landings, arg_max(body, landed_at) AS body
    FROM division_docs GROUP BY file_name
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data.eventDivision') END AS ed FROM cur
),
flagged AS (SELECT *, coalesce(json_type(ed) = 'OBJECT', false) AS valid FROM parsed)
SELECT regexp_extract_all(file_name, '\d+')[1] AS event_id, regexp_extract_all(file_name, '\d+')[2] AS event_division_id,
       landed_at, landings, valid,
       CASE WHEN valid THEN ed->>'$.division.name' END AS division_name,
       CASE WHEN valid THEN CAST(coalesce(json_array_length(ed, '$.heats'), 0) AS INTEGER) END AS heats
FROM flagged
"""
