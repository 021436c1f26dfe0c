"""Athlete master data: rosters of the heats provider, profiles of the tour provider,
and the staged one-to-one linkage between them.

Left side: roster athletes merged by title-cased name and nationality.  Right
side: valid tour profiles, with ``yob = as_of_year - age``.  Stages, each over
rows still unmatched on both sides: exact name, fuzzy name (score >= 91), birth
year within one (score >= 80), same nationality (score >= 90).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.ids import record_uid, stable_id, stable_id_key
from heatwise.functions.text import title_case
from heatwise.operators import linkage as K
from heatwise.operators.rules import apply_corrections, deny
from heatwise.plans.tour import tour_profiles
from heatwise.session import cut_lineage
from heatwise.sources import rosters as R
from heatwise.sources.tables import read_table

AS_OF_YEAR = 2026
FUZZY, BIRTH_YEAR, NATIONALITY = 91, 80, 90
STAGE_NAMES = ("Exact", "Fuzzy91", "YOB±1", "CountryMatch")


def _rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rosters", ["file_name", "landed_at", "body"])


def roster_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every roster file's athlete records in file order; empty strings read as null."""
    return R.roster_records(_rosters(spark, base_dir))


def roster_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster files that are not readable JSON arrays."""
    return R.roster_rejects(_rosters(spark, base_dir))


def latest_roster_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole record per roster athlete id, the last one seen in file-name order."""
    return R.latest_records(roster_records(spark, base_dir))


def roster_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each title-cased name occurs among latest roster records."""
    latest = latest_roster_record(spark, base_dir).filter(F.col("name").isNotNull())
    return latest.groupBy(title_case(F.col("name")).alias("name_title")).agg(F.count(F.lit(1)).alias("n"))


def merge_athletes(latest: DataFrame) -> DataFrame:
    """Merge records of the same title-cased name and nationality into one athlete.

    Within a group, rows are ordered by file name, then id.  ``id``, ``image`` and
    ``dob`` take the first non-null value; ``alt_id`` is the id of the row with the
    fewest non-null fields (first on ties), null in a group of one; ``merged_ids``
    lists every id.  All of it is one aggregation with map-side partial results.
    """
    rows = latest.withColumn("name", title_case(F.col("name")))
    order = F.struct("file_name", "id")
    filled = sum(F.col(c).isNotNull().cast("int") for c in R.FIELDS)
    first = {c: F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("id", "image", "dob")}
    merged = rows.groupBy("name", "nationality").agg(
        first["id"], first["image"], first["dob"],
        F.min_by("id", F.struct(filled.alias("filled"), order.alias("o"))).alias("sparsest"),
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("id")).alias("merged_ids"),
    )
    return merged.select(
        "name", "nationality", "id",
        F.when(F.col("n") > 1, F.col("sparsest")).alias("alt_id"),
        "image", "dob", R.year_of_birth(F.col("dob")).alias("yob"), "merged_ids",
    )


def merged_roster_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest roster records merged by title-cased name and nationality, with an alternate id."""
    return merge_athletes(latest_roster_record(spark, base_dir))


def athlete_stable_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-digit stable id of every distinct (name, birth year) among roster records."""
    recs = roster_records(spark, base_dir).filter(F.col("name").isNotNull())
    pairs = recs.select("name", R.year_of_birth(F.col("dob")).alias("yob")).distinct()
    return pairs.select("name", "yob", stable_id(stable_id_key(F.col("name"), F.col("yob"))).alias("stable_id"))


def countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "countries", ["demonym", "name", "heats_nationality"])


def with_country(profiles_df: DataFrame, countries_df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Attach country and the heats provider's nationality label by demonym (trimmed, lower case)."""
    c = countries_df.select(F.lower(F.trim("demonym")).alias("dkey"), F.col("name").alias("country"), "heats_nationality")
    p = profiles_df.withColumn("dkey", F.lower(F.trim("nationality")))
    out = p.join(c, "dkey", "left").drop("dkey")
    return out.withColumn("yob", (F.lit(as_of_year) - F.col("age")).cast("int"))


def profiles_with_country(spark: SparkSession, base_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Every valid profile with its country and the heats provider's nationality label."""
    valid = tour_profiles(spark, base_dir).filter("valid")
    out = with_country(valid, countries(spark, base_dir), as_of_year)
    return out.select("profile_url", "name", "sail_no", "yob", "nationality", "country", "heats_nationality")


def clean_profiles(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop denied sail numbers, URLs and names, then apply value corrections in rule order."""
    kept = deny(valid, rules, {"sail_no": "sail_no", "profile_url": "profile_url", "name": "name"})
    return apply_corrections(kept, rules)


def deny_filtered_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid profiles without denied ones, with value corrections applied."""
    valid = tour_profiles(spark, base_dir).filter("valid").select(
        "profile_url", "name", "sail_no", "age", "nationality", "sponsors")
    return clean_profiles(valid, read_table(spark, base_dir, "fix_rules"))


# --- linkage ------------------------------------------------------------------------------

def left_side(merged: DataFrame) -> DataFrame:
    return K.with_name_forms(merged.select(
        "id", "name", "nationality", "yob",
        K.left_order(F.col("name"), F.col("nationality"), F.col("id")).alias("lorder")))


def right_side(valid_profiles: DataFrame, countries_df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    p = with_country(valid_profiles, countries_df, as_of_year)
    return K.with_name_forms(p.select("profile_url", "name", "yob", "heats_nationality", "sail_no"))


def fuzzy_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    return K.similar_pairs(left, right.dropDuplicates(["profile_url"]), FUZZY)


def birth_year_candidates_of(left: DataFrame, right: DataFrame) -> DataFrame:
    # A left row offers its birth year and both neighbours; the right row offers its own.
    l_band = left.filter(F.col("yob").isNotNull()).withColumn(
        "yb", F.explode(F.sequence(F.col("yob") - 1, F.col("yob") + 1)))
    r_band = right.dropDuplicates(["profile_url"]).filter(F.col("yob").isNotNull()).withColumn("yb", F.col("yob"))
    return K.similar_pairs(l_band, r_band, BIRTH_YEAR, ["yb"]).distinct()


def nationality_candidates_of(left: DataFrame, right: DataFrame) -> DataFrame:
    l_nat = left.filter(F.col("nationality").isNotNull() & (F.col("nationality") != "")).withColumn("nat", F.col("nationality"))
    r_nat = right.filter(F.col("heats_nationality").isNotNull() & (F.col("heats_nationality") != "")).withColumn(
        "nat", F.col("heats_nationality"))
    return K.similar_pairs(l_nat, r_nat, NATIONALITY, ["nat"]).groupBy("id", "profile_url").agg(F.max("score").alias("score"))


def _sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    left = left_side(merged_roster_athletes(spark, base_dir))
    right = right_side(tour_profiles(spark, base_dir).filter("valid"), countries(spark, base_dir))
    return left, right


def exact_name_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster athletes linked to profiles of exactly the same name, one to one."""
    left, right = _sides(spark, base_dir)
    return K.exact_matches(left, right.dropDuplicates(["profile_url"]))


def fuzzy_name_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every roster-profile pair whose name score reaches the fuzzy threshold."""
    left, right = _sides(spark, base_dir)
    return fuzzy_candidates(left, right)


def birth_year_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster-profile pairs with birth years at most one apart and a name score of at least 80."""
    left, right = _sides(spark, base_dir)
    return birth_year_candidates_of(left, right)


def nationality_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster-profile pairs of the same nationality with a name score of at least 90."""
    left, right = _sides(spark, base_dir)
    return nationality_candidates_of(left, right)


def link(left: DataFrame, right: DataFrame) -> DataFrame:
    """Staged one-to-one linkage; one row per left id, unmatched rows with stage ``Unmatched``.

    Both sides are materialised once in the checkpoint folder, so the parsing of
    profile pages and the roster merge are not redone by every stage.  Names that match
    exactly leave first; the other stages' candidates are looked for among the rest.
    """
    left, right = cut_lineage(left), cut_lineage(right)
    matched = cut_lineage(K.exact_matches(left, right.dropDuplicates(["profile_url"])).select("id", "profile_url", "score", "stage"))
    l_rest, r_rest = K.remaining(left, matched, "id"), K.remaining(right, matched, "profile_url")
    candidates = [fuzzy_candidates(l_rest, r_rest.dropDuplicates(["profile_url"])), birth_year_candidates_of(l_rest, r_rest),
                  nationality_candidates_of(l_rest, r_rest)]
    edges = functools.reduce(DataFrame.unionByName, [c.withColumn("stage", F.lit(i)) for i, c in enumerate(candidates)])
    taken = K.greedy_stages(edges, l_rest.select("id", "lorder"))
    stage = F.element_at(F.array(*[F.lit(name) for name in STAGE_NAMES[1:]]), F.col("stage") + 1)
    matched = cut_lineage(matched.unionByName(taken.withColumn("stage", stage)))
    unmatched = K.remaining(left, matched, "id").select(
        "id", F.lit(None).cast("string").alias("profile_url"), F.lit(0).alias("score"), F.lit("Unmatched").alias("stage"))
    return matched.unionByName(unmatched).select("id", "profile_url", F.col("score").cast("int"), "stage")


def athlete_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged one-to-one matching of roster athletes to tour profiles."""
    left, right = _sides(spark, base_dir)
    return link(left, right)


def unmatched_from(profiles_df: DataFrame, links: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    used = links.filter(F.col("profile_url").isNotNull()).join(
        profiles_df.select("profile_url", "sail_no"), "profile_url").select("sail_no")
    rest = profiles_df.join(used, "sail_no", "left_anti")
    return rest.select("profile_url", "name", "sail_no", (F.lit(as_of_year) - F.col("age")).cast("int").alias("yob"))


def unmatched_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid profiles whose sail number no linkage stage matched: the tour-only athletes."""
    valid = tour_profiles(spark, base_dir).filter("valid")
    return unmatched_from(valid, athlete_linkage(spark, base_dir))


def build_athlete_tables(spark: SparkSession, base_dir: str, as_of_year: int = AS_OF_YEAR) -> dict[str, DataFrame]:
    """The athlete master table and the provider id link table.

    Matching runs on deny-filtered, corrected profiles.  Matched and roster-only
    athletes are keyed by their roster record; tour-only athletes are added from
    the unmatched profiles.  ``id`` is the eight-digit stable id of name and birth
    year; ``athlete_uid`` is a full MD5 of provider and record key, used for joins.
    """
    merged = cut_lineage(merged_roster_athletes(spark, base_dir))
    rules = read_table(spark, base_dir, "fix_rules")
    valid = cut_lineage(clean_profiles(tour_profiles(spark, base_dir).filter("valid"), rules))
    cdf = countries(spark, base_dir)
    links = link(left_side(merged), right_side(valid, cdf, as_of_year))
    tour = with_country(valid, cdf, as_of_year).dropDuplicates(["profile_url"])
    heats = merged.select(
        F.col("id").alias("heats_id"), F.col("alt_id").alias("heats_alt_id"), F.col("name").alias("heats_name"),
        F.col("image").alias("heats_image"), F.col("dob").alias("heats_dob"), F.col("yob").alias("heats_yob"),
        F.col("nationality").alias("heats_nationality"), "merged_ids")
    tour_cols = tour.select(
        "profile_url", F.col("name").alias("tour_name"), F.col("sail_no").alias("tour_sail_no"),
        F.col("yob").alias("tour_yob"), F.col("sponsors").alias("tour_sponsors"),
        F.col("heats_nationality").alias("tour_heats_nationality"))
    matched = (links.join(heats, links["id"] == heats["heats_id"])
               .join(tour_cols, "profile_url", "left"))
    tour_only = unmatched_from(valid, links, as_of_year).select("profile_url").join(tour_cols, "profile_url")
    master = matched.unionByName(tour_only, allowMissingColumns=True)
    name = F.coalesce("heats_name", "tour_name")
    yob = F.when(F.col("heats_id").isNotNull(), F.col("heats_yob")).otherwise(F.col("tour_yob"))
    master = master.select(
        stable_id(stable_id_key(name, yob)).alias("id"),
        F.when(F.col("heats_id").isNotNull(), record_uid(F.lit("heats"), F.col("heats_id")))
        .otherwise(record_uid(F.lit("tour"), F.col("profile_url"))).alias("athlete_uid"),
        "heats_id", "heats_alt_id", "heats_name", "heats_image", "heats_dob", "heats_yob", "heats_nationality",
        "tour_name", "tour_sail_no", F.col("profile_url").alias("tour_url"), "tour_yob", "tour_sponsors",
        F.col("tour_heats_nationality").alias("tour_nationality_label"),
        F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score"),
        F.coalesce(F.col("stage"), F.lit("TourOnly")).alias("stage"),
        "merged_ids",
    )
    return {"athletes": master.drop("merged_ids"), "links": id_links(master)}


def id_links(master: DataFrame) -> DataFrame:
    """One row per provider id of each athlete: every merged roster id and the tour sail number."""
    heats_ids = master.select("id", "athlete_uid", F.explode_outer("merged_ids").alias("value")).select(
        "id", "athlete_uid", F.lit("heats_id").alias("org_id_type"), "value")
    sail = master.select("id", "athlete_uid", F.lit("tour_sail_no").alias("org_id_type"), F.col("tour_sail_no").alias("value"))
    return heats_ids.unionByName(sail).filter(F.col("value").isNotNull()).distinct()


def build_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The athlete master table built from rosters and profile pages."""
    return build_athlete_tables(spark, base_dir)["athletes"]


def athlete_id_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The athlete master table unpivoted to one row per provider id and its type."""
    return build_athlete_tables(spark, base_dir)["links"]


# Reference SQL (DuckDB) for latest_roster_record over the landed ``rosters`` table.
LATEST_ROSTER_RECORD_SQL = r"""
WITH recs AS (
    SELECT file_name, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos, body
    FROM rosters WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
typed AS (
    SELECT file_name, pos,
           nullif(json_extract_string(body, '$[' || pos || '].id'), '') AS id,
           nullif(json_extract_string(body, '$[' || pos || '].name'), '') AS name,
           nullif(json_extract_string(body, '$[' || pos || '].image'), '') AS image,
           nullif(json_extract_string(body, '$[' || pos || '].dob'), '') AS dob,
           nullif(json_extract_string(body, '$[' || pos || '].nationality'), '') AS nationality
    FROM recs
)
SELECT id, r.name, r.image, r.dob, r.nationality, r.file_name
FROM (
    SELECT id, arg_max({'name': name, 'image': image, 'dob': dob, 'nationality': nationality, 'file_name': file_name},
                       (file_name, pos)) AS r
    FROM typed WHERE id IS NOT NULL GROUP BY id
)
"""
