"""Event history, revised results and faulty heat results against plain Python."""

from __future__ import annotations

import collections
import datetime
import itertools
import json
import random

from heatwise.plans import results
from heatwise.sources.documents import parse_division_docs

DAY = datetime.datetime(2024, 5, 1)


def poll(number: int, day: int, events, org: str = "a"):
    """A made-up catalogue poll; ``events`` of None gives an unreadable body."""
    items = [{"id": i, "name": n, "status": s, "date": "2024-06-01", "daysWindow": w} for i, n, s, w in events or []]
    body = json.dumps({"data": {"organisationByShortName": {"events": items}}})
    return number, org, DAY + datetime.timedelta(day), DAY, body if events is not None else body[:9]


def whole(text) -> int | None:
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def division(body: str) -> dict | None:
    try:
        return json.loads(body)["data"]["eventDivision"]
    except (ValueError, TypeError, KeyError):
        return None


def rank_only(heats: list[dict]) -> bool:
    first = heats[0].get("result") or []
    return all(r.get("total") is not None and whole(r.get("place")) is not None and int(r["total"]) == whole(r["place"]) for r in first)


def standings(found: dict) -> dict[str, int]:
    """Final places of one document."""
    heats = found.get("heats") or []
    if not heats:
        return {}
    given, best = rank_only(heats), {}
    for heat in heats[:1] if given else heats:
        for r in heat.get("result") or []:
            if r.get("athleteId") is not None:
                place = whole(r.get("place"))
                key = place if given else (-(heat.get("roundPosition") or 0), 999 if place is None else place)
                best[str(r["athleteId"])] = min(key, best.get(str(r["athleteId"]), key))
    return best if given else {a: 1 + sum(other < key for other in best.values()) for a, key in best.items()}


def faulty(heat: dict) -> set[tuple]:
    rows = [(r.get("athleteId"), r.get("total"), whole(r.get("place")), [x for v in (r.get("rides") or {}).values() for x in v or []]) for r in heat["result"]]
    out = set()
    for athlete, total, place, _ in rows:
        same = [r for r in rows if r[0] == athlete]
        rides = [x for r in same for x in r[3]]
        points = round(sum(x["total"] for x in rides if x.get("scoring_ride") and x.get("total") is not None), 2)
        faults = {"No Athlete": athlete is None, "Repeated Athlete": athlete is not None and len(same) > 1, "No Place": place is None,
                  "Wrong Total": athlete is not None and rides and (total is None or round(total, 2) != points),
                  "Wrong Place": None not in (total, place) and any(None not in r[1:3] and r[1] < total and r[2] < place for r in rows)}
        out |= {(heat["id"], athlete, fault) for fault, is_one in faults.items() if is_one}
    return out


def test_faults_of_made_up_heats(spark):
    rng = random.Random(4)
    heats = []
    for i in range(60):
        result = []
        for _ in range(rng.randint(1, 6)):
            rides = [{"total": rng.choice([None, 1.5, 2.25]), "scoring_ride": rng.choice([True, False, None])} for _ in range(rng.randint(0, 2))]
            right = sum(x["total"] or 0 for x in rides if x["scoring_ride"])
            result.append({"athleteId": rng.choice([None, *"abcdefgh"]), "total": rng.choice([right, right, None, 7.5]),
                           "place": rng.choice(["", None, "1", "2", "3", "4"]), "rides": rng.choice([{"x": rides}, {"x": rides}, None])})
        heats.append({"id": str(i), "result": result})
    body = json.dumps({"data": {"eventDivision": {"id": "2", "heats": heats}}})
    docs = parse_division_docs(spark.createDataFrame([("1", "2", body)], "event_id string, event_division_id string, body string"))
    found = results.result_faults(docs).collect()
    expected = {f for heat in heats for f in faulty(heat)}
    assert {tuple(r[2:]) for r in found} == expected and len(found) == len(expected)
    assert {r.fault for r in found} == {"No Athlete", "Repeated Athlete", "No Place", "Wrong Total", "Wrong Place"}
