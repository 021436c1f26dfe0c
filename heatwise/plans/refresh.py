"""Fact tables of the heats provider that take in new landings division by division.

Every run writes a version of its own that holds the facts of the changed divisions only, and a
new index with one small row per division that tells which version has its current facts.
Readers take the versions that the index still names and keep each division's current rows.
So a day's landings cost what they hold, not what the tables have grown to, and a stopped
run leaves the tables as they were.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.plans.results import DIV, FACT_TABLES, fact_tables
from heatwise.session import cut_lineage, run_concurrently, scratch_path
from heatwise.sources import state
from heatwise.sources.documents import current_landings, parse_division_docs, with_row_identity
from heatwise.sources.tables import read_table

INDEX = "divisions"
INDEX_SCHEMA = ("file_name string, event_id string, event_division_id string, landed_at timestamp, digest string, "
                "valid boolean, body_length int, version long")


def division_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per division of the stored tables; those not ``valid`` could not be read and have no facts."""
    return state.read_current(spark, root, spark.createDataFrame([], INDEX_SCHEMA), INDEX)


def read_facts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current rows of one fact table; some landings, maybe none, must have been applied before."""
    index = division_index(spark, root)
    named = [row.version for row in index.select("version").distinct().collect()]  # one per run at most
    paths = [state.table_location(spark, root, version, table) for version in named or state.versions(spark, root)[-1:]]
    return spark.read.parquet(*paths).join(index.select(*DIV, "version"), [*DIV, "version"], "left_semi").drop("version")


def apply_landings(landings: DataFrame, root: str) -> bool:
    """Bring the tables below ``root`` up to date with newly landed documents; false if nothing was new.

    ``landings`` comes straight from a file scan (``file_name, landed_at, body``).  A division
    is written again only if its newest landing is later than the stored one and differs from
    it; copies, late arrivals and unchanged documents write no facts.  A division whose newest
    landing cannot be read loses its facts and is listed in the index as not valid.
    """
    spark = landings.sparkSession
    stored = division_index(spark, root)
    latest = current_landings(with_row_identity(landings.select("file_name", "landed_at", "body")))
    known = stored.select("file_name", F.col("landed_at").alias("known_at"), F.col("digest").alias("known_digest"))
    newer = (latest.withColumn("digest", F.sha2(F.col("body").cast("binary"), 256)).join(known, "file_name", "left")
             .filter(F.col("known_at").isNull() | (F.col("landed_at") > F.col("known_at")))
             .withColumn("changed", ~F.col("digest").eqNullSafe(F.col("known_digest"))))
    seen = cut_lineage(newer.select("file_name", "landed_at", "changed"))
    done = state.versions(spark, root)
    if done and seen.isEmpty():
        return False
    version = (done[-1] if done else 0) + 1
    docs = parse_division_docs(newer.filter("changed").drop("known_at", "known_digest", "changed")).persist()

    def write(folder: str) -> None:
        fresh = docs.withColumn("version", F.lit(version).cast("long")).select(*stored.columns)
        same = stored.drop("landed_at").join(seen.filter(~F.col("changed")).select("file_name", "landed_at"), "file_name").select(*stored.columns)
        rest = stored.join(seen.select("file_name"), "file_name", "left_anti")
        tables = {name: df.withColumn("version", F.lit(version).cast("long")) for name, df in fact_tables(docs).items()}
        tables[INDEX] = rest.unionByName(same).unionByName(fresh)
        run_concurrently({name: (lambda df=df, name=name: df.write.parquet(f"{folder}/{name}")) for name, df in tables.items()})

    try:
        state.commit_version(spark, root, version, write)
    finally:
        docs.unpersist()
    return True


def refresh_division_facts(spark: SparkSession, base_dir: str, cutoff: datetime.datetime = datetime.datetime(2026, 10, 7, tzinfo=datetime.timezone.utc),
                           out_dir: str | None = None) -> DataFrame:
    """Bring fact tables built from the landings before ``cutoff`` up to date with all later ones.

    One row per division: whether it was ``added``, ``replaced`` or ``kept``, and its number of
    final ranks before and after.
    """
    root = out_dir or scratch_path(spark, "division-facts")
    landings = read_table(spark, base_dir, "division_docs")
    batch = F.col("landed_at") >= F.lit(cutoff)

    def now(moment: str) -> tuple[DataFrame, DataFrame]:
        ranks = read_facts(spark, root, "final_ranks").groupBy(*DIV).agg(F.count(F.lit(1)).alias(f"ranks_{moment}"))
        return division_index(spark, root).select("file_name", *DIV, F.col("version").alias(f"version_{moment}")), ranks

    apply_landings(landings.filter(~batch), root)
    before, ranks_before = now("before")
    apply_landings(landings.filter(batch), root)
    after, ranks_after = now("after")
    same = F.col("version_before") == F.col("version_after")
    action = F.when(F.col("version_before").isNull(), "added").when(same, "kept").otherwise("replaced")
    return (after.join(before.select("file_name", "version_before"), "file_name", "left").join(ranks_before, DIV, "left").join(ranks_after, DIV, "left")
            .select(*DIV, action.alias("action"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ranks_before", "ranks_after")]))
