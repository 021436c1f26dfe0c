"""Tour-provider page jobs: seasons, event cards, ladder and discipline links,
result tables, sailor listings and sailor profiles from saved pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.text import after_last, digits_to_int, url_param
from heatwise.operators.standings import flag_incomplete
from heatwise.session import scratch_path
from heatwise.sources import pages as P
from heatwise.sources import state as versioned
from heatwise.sources.tables import read_table

DEFAULT_SITE = "https://tour.example.org"

# Query keys of the tour site's URLs, exactly as they appear (URL-encoded).
LADDER_KEY = "tx_ladder%5Bladder%5D"
DISCIPLINE_KEY = P.RESULT_PAGE_KEY
SAILOR_KEY = "tx_sailor%5Bid%5D"
PAGE_KEY = "page"


def latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.latest_pages(read_table(spark, base_dir, "site_pages", ["url", "fetched_at", "html"]))


def url_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id query parameters of every saved page URL."""
    urls = read_table(spark, base_dir, "site_pages", ["url"]).distinct()
    return urls.select(
        "url",
        url_param("url", LADDER_KEY).alias("ladder"),
        url_param("url", DISCIPLINE_KEY).alias("discipline"),
        url_param("url", SAILOR_KEY).alias("sailor"),
        url_param("url", PAGE_KEY).alias("page"),
    )


def page_rows(spark: SparkSession, base_dir: str, kind: str, parsed: DataFrame | None = None) -> DataFrame:
    """Rows of one kind from the saved pages, or from ``parsed`` pages (see :func:`tour_page_rows`)."""
    return P.of_kind(P.extract(latest(spark, base_dir), kind) if parsed is None else parsed, kind)


def tour_page_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None, kinds: tuple[str, ...] = tuple(P.KINDS)) -> DataFrame:
    """Everything that saved pages hold (or the given ``kinds`` of rows), each page parsed once.

    The rows are written by kind as a new version of ``out_dir`` (or a new folder below the
    checkpoint folder) and returned as written.  The other page jobs take them as ``parsed``.
    """
    rows = P.extract(latest(spark, base_dir), *kinds)
    folder = versioned.publish(spark, out_dir or scratch_path(spark, "page-rows"),
                               lambda path: rows.write.partitionBy("kind").parquet(f"{path}/rows"))
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows").select(*rows.columns)


def tour_seasons(spark: SparkSession, base_dir: str, min_year: int = 2016, parsed: DataFrame | None = None) -> DataFrame:
    """Season ids offered in the season navigation of calendar pages, from ``min_year`` on."""
    rows = page_rows(spark, base_dir, "season", parsed).select(F.col("year").try_cast("int").alias("year"), "season_id")
    return rows.filter(F.col("year") >= min_year).distinct()


def tour_event_cards(spark: SparkSession, base_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Completed event cards (link, title, date text) of calendar pages."""
    return page_rows(spark, base_dir, "event_card", parsed)


def tour_ladder_links(spark: SparkSession, base_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Ladder links of each event page in page order, with their ladder codes."""
    return page_rows(spark, base_dir, "ladder_link", parsed)


def tour_discipline_links(spark: SparkSession, base_dir: str, keyword: str = "wave", parsed: DataFrame | None = None) -> DataFrame:
    """Discipline labels containing ``keyword`` mapped to discipline codes, per event page."""
    return page_rows(spark, base_dir, "discipline_link", parsed).filter(F.contains(F.lower("label"), F.lit(keyword.lower())))


def tour_result_rows(spark: SparkSession, base_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Final result rows (place, name, sail number, points) of discipline result pages."""
    return page_rows(spark, base_dir, "result", parsed).filter(~F.col("rejected")).drop("rejected")


def tour_result_rejects(spark: SparkSession, base_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Discipline result pages without a table."""
    return page_rows(spark, base_dir, "result", parsed).filter("rejected").select("url")


def final_ranks_from_rows(rows: DataFrame) -> DataFrame:
    ranks = rows.select(
        "url", "pos",
        url_param("url", DISCIPLINE_KEY).alias("discipline"),
        "athlete_id", "name",
        after_last("athlete_id", "_").alias("sail_no"),
        digits_to_int("place_text").alias("place"),
    )
    return flag_incomplete(ranks, "url")


def tour_final_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final places per discipline result page with athlete key, sail number and a several-winners flag."""
    return final_ranks_from_rows(tour_result_rows(spark, base_dir)).select(
        "url", "pos", "discipline", "athlete_id", "name", "sail_no", "place", "incomplete")


def tour_profile_links(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_SITE, parsed: DataFrame | None = None) -> DataFrame:
    """Distinct sailor profile and pagination URLs linked from listing pages."""
    link = F.when(F.col("link").startswith("/"), F.concat(F.lit(base_url), "link")).otherwise(F.col("link"))
    return page_rows(spark, base_dir, "profile_link", parsed).select(F.col("link_kind").alias("kind"), link.alias("link")).distinct()


def tour_profiles(spark: SparkSession, base_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """One cleaned profile record per sailor profile page, with a validity flag."""
    return page_rows(spark, base_dir, "profile", parsed).withColumnRenamed("url", "profile_url")


def tour_calendar(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_SITE, out_dir: str | None = None) -> DataFrame:
    """The tour's calendar: each completed event with its discipline codes and its ladders.

    An event card leads to the event's result page, which names the disciplines, and to its
    ladder page.  Events without a discipline are left out; events without ladders stay.
    The calendar is written as a new version of ``out_dir`` (or a new folder below the
    checkpoint folder) and returned as written.
    """
    parsed = tour_page_rows(spark, base_dir, kinds=("event_card", "ladder_link", "discipline_link"))

    def of_pages(links: DataFrame, page: str) -> DataFrame:
        return links.filter(F.col("url").startswith(f"{base_url}/events/") & F.col("url").endswith(f"/{page}"))

    links = of_pages(tour_ladder_links(spark, base_dir, parsed), "ladders")
    links = links.filter(F.col("code").isNotNull()).groupBy(F.col("url").alias("ladder_url")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "code", "label"))).alias("links"))
    ranks = of_pages(tour_discipline_links(spark, base_dir, parsed=parsed), "results")
    ranks = ranks.groupBy(F.col("url").alias("results_url")).agg(F.array_sort(F.collect_list(F.struct("label", "code"))).alias("final_rank"))

    event_id = F.substring_index(F.substring_index("href", "?", 1), "/", -1)
    cards = tour_event_cards(spark, base_dir, parsed).select(
        F.regexp_extract("url", "season-([0-9]+)", 1).try_cast("int").alias("year"), event_id.alias("event_id"),
        F.col("title").alias("event_name"), F.col("href").alias("event_href"), F.col("date_text").alias("event_date")).distinct()
    event_url = F.concat(F.lit(f"{base_url}/events/"), "event_id")
    rows = (cards.withColumn("ladder_url", F.concat(event_url, F.lit("/ladders"))).withColumn("results_url", F.concat(event_url, F.lit("/results")))
            .join(ranks, "results_url").join(links, "ladder_url", "left"))

    def listed(field: str):
        return F.coalesce(F.transform("links", lambda x: x[field]), F.array().cast("array<string>"))

    rows = rows.select("year", "event_id", "event_name", "event_href", "event_date", "ladder_url", "final_rank",
                       listed("code").alias("category_codes"), listed("label").alias("elimination_names"))
    path = versioned.write_next(rows, out_dir or scratch_path(spark, "tour-calendar"))
    return spark.read.schema(rows.schema).parquet(path)


# Reference SQL (DuckDB) for url_params over the landed ``site_pages`` table.
URL_PARAMS_SQL = r"""
WITH urls AS (SELECT DISTINCT url, replace(url, '&amp;', '&') AS u FROM site_pages)
SELECT url,
       CASE WHEN contains(u, 'tx_ladder%5Bladder%5D=') THEN split_part(split_part(u, 'tx_ladder%5Bladder%5D=', -1), '&', 1) END AS ladder,
       CASE WHEN contains(u, 'tx_disc%5BeventDiscipline%5D=') THEN split_part(split_part(u, 'tx_disc%5BeventDiscipline%5D=', -1), '&', 1) END AS discipline,
       CASE WHEN contains(u, 'tx_sailor%5Bid%5D=') THEN split_part(split_part(u, 'tx_sailor%5Bid%5D=', -1), '&', 1) END AS sailor,
       CASE WHEN contains(u, 'page=') THEN split_part(split_part(u, 'page=', -1), '&', 1) END AS page
FROM urls
"""
