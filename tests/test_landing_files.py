"""Loading of landing folders; the files are made up for the tests or written from landed bodies."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from helpers import bag

from heatwise.plans import landing, results
from heatwise.sources import rosters, state
from heatwise.sources.schemas import CALENDAR


def latest(path: str) -> dict[str, str]:
    """Body that landed last by file name."""
    rows = sorted(pq.read_table(path, columns=["file_name", "landed_at", "body"]).to_pylist(), key=lambda r: (r["file_name"], r["landed_at"]))
    return {r["file_name"]: r["body"] for r in rows}


def records(body: str, roster: bool) -> int | None:
    """Records of a file as plain Python reads it; None if it is not valid."""
    try:
        value = json.loads(body)
        if roster:
            return len(value) if isinstance(value, list) else None
        return len(value["data"]["eventDivision"].get("heats") or [])
    except (ValueError, TypeError, KeyError, AttributeError):
        return None


def test_folders_give_the_same_tables_as_landed_rows(spark, odd, tmp_path):
    expected = {}
    for folder, table in (("divisions", "division_docs"), ("rosters", "rosters")):
        (tmp_path / folder).mkdir()
        files = latest(f"{odd}/{table}.parquet") | {
            "event_0_division_0.json": "", "event_0_division_1.json": "[", "event_1_division_2 é.json": '{"data": {"eventDivision": null}}',
            "event_1_division_3.json": "[]\n" if table == "rosters" else '{"data": {"eventDivision":\n {"id": "3"}}}'}
        for name, body in files.items():
            (tmp_path / folder / name).write_text(body, encoding="utf-8")
            expected[folder, name] = records(body, folder == "rosters")
    status = landing.load_landing_folders(spark, f"{tmp_path}/divisions", f"{tmp_path}/rosters", f"{tmp_path}/out").collect()
    assert {(r.folder, r.file_name): r.records for r in status} == expected and len(status) == len(expected)
    assert all(r.valid == (r.records is not None) for r in status)

    def written(name):
        return spark.read.parquet(state.table_location(spark, f"{tmp_path}/out", 1, name))

    assert {(r.folder, r.file_name) for r in written("rejects").collect()} == {k for k, n in expected.items() if n is None}
    table = rosters.roster_records(spark.read.parquet(f"{odd}/rosters.parquet"))
    assert bag(written("roster_records").collect()) == bag(table.collect())
    documents = written("division_documents").where("event_division_id != '3'")
    current = results.current_docs(spark, odd).where("valid")
    assert bag(documents.select("file_name", "ed.heats.id").collect()) == bag(current.select("file_name", "ed.heats.id").collect())


def test_csv_columns_are_found_by_name_and_broken_lines_set_aside(spark, tmp_path):
    names = CALENDAR.names
    text = ' a "b",\nc é '
    whole = {"year": 2020, "id": "007", "section": text, "event_name": "", "event_id": "01"}
    line = '2020,007,"{}","",,,01,,,,'.format(text.replace('"', '""'))
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("\ufeff," + ",".join(names) + "\n0," + line + "\n1,2020,broken,x\n2,twenty,8,,,,,,,,,\n3,2020,9,,,,,,,,,\n", encoding="utf-8")
    # other order, a column that is unknown and most columns absent
    (tmp_path / "in/b c.csv").write_text("id,extra,year\r\n10,x,2021\r\n11\r\n", encoding="utf-8")
    rows = landing.load_calendar_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    expected = [whole, {"year": 2020, "id": "9"}, {"year": 2021, "id": "10"}]
    assert bag(rows) == bag([[r.get(n) for n in names] for r in expected])
    rejects = spark.read.parquet(state.table_location(spark, f"{tmp_path}/out", 1, "rejects")).collect()
    assert {tuple(r) for r in rejects} == {("a.csv", "1,2020,broken,x"), ("a.csv", "2,twenty,8,,,,,,,,,"), ("b c.csv", "11")}
