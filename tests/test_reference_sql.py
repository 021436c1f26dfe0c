"""Jobs whose result can be stated in SQL agree with that SQL, row for row, on two samples."""

from __future__ import annotations

import pytest
from helpers import bag, duckdb_rows

from heatwise.plans import athletes, catalog, results, sync, tour

CASES = {
    "division_heat_results": (results.division_heat_results, results.DIVISION_HEAT_RESULTS_SQL),
    "best_finish": (results.best_finish, results.BEST_FINISH_SQL),
    "division_standings": (results.division_standings, results.DIVISION_STANDINGS_SQL),
    "counting_totals": (results.counting_totals, results.COUNTING_TOTALS_SQL),
    "event_status": (catalog.event_status, catalog.EVENT_STATUS_SQL),
    "division_sex": (catalog.division_sex, catalog.DIVISION_SEX_SQL),
    "event_division_list": (catalog.event_division_list, catalog.EVENT_DIVISION_LIST_SQL),
    "published_events": (catalog.published_events, catalog.PUBLISHED_EVENTS_SQL),
    "latest_roster_record": (athletes.latest_roster_record, athletes.LATEST_ROSTER_RECORD_SQL),
    "url_params": (tour.url_params, tour.URL_PARAMS_SQL),
    "division_heat_scores": (results.division_heat_scores, results.DIVISION_HEAT_SCORES_SQL),
    "rank_only_divisions": (results.rank_only_divisions, results.RANK_ONLY_DIVISIONS_SQL),
    "competitor_athletes": (results.competitor_athletes, results.COMPETITOR_ATHLETES_SQL),
    "land_division_docs": (results.land_division_docs, results.LAND_DIVISION_DOCS_SQL),
    "catalog_events": (catalog.catalog_events, catalog.CATALOG_EVENTS_SQL),
    "events_with_divisions": (catalog.events_with_divisions, catalog.EVENTS_WITH_DIVISIONS_SQL),
    "snapshot_diff": (sync.snapshot_diff, sync.SNAPSHOT_DIFF_SQL),
    "missing_events": (sync.missing_events, sync.MISSING_EVENTS_SQL),
}


@pytest.mark.parametrize("sample", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, sample, name):
    base = request.getfixturevalue(sample)
    job, sql = CASES[name]
    got = bag(job(spark, base).collect())
    expected = bag(duckdb_rows(base, sql))
    assert got == expected
