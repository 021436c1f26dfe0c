"""Athlete linkage: candidate joins equal an all-pairs comparison, and the staged
one-to-one matching equals a sequential greedy pass written in plain Python."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from heatwise.plans import athletes as A
from heatwise.plans.tour import tour_profiles


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def norm(s: str) -> str:
    return re.sub(r"[^\w]+|_+", " ", s.lower()).strip()


def ratio(a: str, b: str) -> int:
    longest = max(len(a), len(b))
    if longest == 0:
        return 100
    return (200 * (longest - levenshtein(a, b)) + longest) // (2 * longest)


def score(a: str, b: str) -> int:
    na, nb = norm(a), norm(b)
    return max(ratio(na, nb), ratio(" ".join(sorted(na.split(" "))), " ".join(sorted(nb.split(" ")))))


@pytest.fixture(scope="module")
def sides(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    left = A.merged_roster_athletes(spark, base).collect()
    right = A.profiles_with_country(spark, base).collect()
    return base, left, right


def brute_pairs(left, right, keep):
    out = set()
    for lrow in left:
        for rrow in right:
            if lrow["name"] is None or rrow["name"] is None:
                continue
            s = score(lrow["name"], rrow["name"])
            if keep(lrow, rrow, s):
                out.add((lrow["id"], rrow["profile_url"], s))
    return out


def test_fuzzy_candidates_equal_all_pairs(spark, sides):
    base, left, right = sides
    expected = brute_pairs(left, right, lambda lr, rr, s: s >= 91)
    got = {tuple(r) for r in A.fuzzy_name_candidates(spark, base).collect()}
    assert got == expected and expected


def test_birth_year_candidates_equal_all_pairs(spark, sides):
    base, left, right = sides

    def keep(lr, rr, s):
        return lr["yob"] is not None and rr["yob"] is not None and abs(lr["yob"] - rr["yob"]) <= 1 and s >= 80

    expected = brute_pairs(left, right, keep)
    got = {tuple(r) for r in A.birth_year_candidates(spark, base).collect()}
    assert got == expected and expected


def test_nationality_candidates_equal_all_pairs(spark, sides):
    base, left, right = sides

    def keep(lr, rr, s):
        return bool(lr["nationality"]) and lr["nationality"] == rr["heats_nationality"] and s >= 90

    expected = brute_pairs(left, right, keep)
    got = {tuple(r) for r in A.nationality_candidates(spark, base).collect()}
    assert got == expected and expected


def sequential_linkage(left, right):
    """The staged matching as a plain sequential loop."""
    left = sorted(left, key=lambda r: (r["name"] is None, r["name"] or "", r["nationality"] is None,
                                       r["nationality"] or "", r["id"]))
    right = {r["profile_url"]: r for r in right}
    used_l, used_r, out = set(), set(), {}
    # exact: the k-th left row of a name takes the k-th right row of that name (url order)
    by_name = {}
    for url in sorted(right):
        by_name.setdefault(right[url]["name"], []).append(url)
    taken = {}
    for lr in left:
        urls = by_name.get(lr["name"], []) if lr["name"] is not None else []
        k = taken.get(lr["name"], 0)
        if k < len(urls):
            taken[lr["name"]] = k + 1
            out[lr["id"]] = (urls[k], 100, "Exact")
            used_l.add(lr["id"])
            used_r.add(urls[k])
    nat = {}
    for r in right.values():
        nat.setdefault(r["profile_url"], set()).add(r["heats_nationality"])
    stages = [
        ("Fuzzy91", lambda lr, rr, s: s >= 91),
        ("YOB±1", lambda lr, rr, s: lr["yob"] is not None and rr["yob"] is not None
         and abs(lr["yob"] - rr["yob"]) <= 1 and s >= 80),
        ("CountryMatch", lambda lr, rr, s: bool(lr["nationality"]) and lr["nationality"] in nat[rr["profile_url"]]
         and s >= 90),
    ]
    for stage, keep in stages:
        for lr in left:
            if lr["id"] in used_l or lr["name"] is None:
                continue
            best = None
            for url in sorted(right):
                if url in used_r or right[url]["name"] is None:
                    continue
                s = score(lr["name"], right[url]["name"])
                if keep(lr, right[url], s) and (best is None or s > best[1]):
                    best = (url, s)
            if best:
                out[lr["id"]] = (best[0], best[1], stage)
                used_l.add(lr["id"])
                used_r.add(best[0])
    for lr in left:
        out.setdefault(lr["id"], (None, 0, "Unmatched"))
    return out


def test_linkage_equals_sequential_greedy(spark, sides):
    base, left, right = sides
    right_rows = A.profiles_with_country(spark, base).collect()
    expected = sequential_linkage(left, right_rows)
    got = {r["id"]: (r["profile_url"], r["score"], r["stage"]) for r in A.athlete_linkage(spark, base).collect()}
    assert got == expected


def test_unmatched_profiles_have_unused_sail_numbers(spark, sides):
    base, _, _ = sides
    links = A.athlete_linkage(spark, base).filter(F.col("profile_url").isNotNull())
    valid = tour_profiles(spark, base).filter("valid")
    used = {r[0] for r in links.join(valid, "profile_url").select("sail_no").collect()}
    rows = A.unmatched_profiles(spark, base).collect()
    assert rows and all(r["sail_no"] not in used for r in rows)
    assert {r["profile_url"] for r in rows} == {
        r["profile_url"] for r in valid.collect() if r["sail_no"] not in used}


def greedy(edges, order):
    """The staged pass over ``(id, url, score, stage)`` as a plain loop."""
    used, out = set(), set()
    for stage in sorted({e[3] for e in edges}):
        for left in order:
            free = [e for e in edges if e[0] == left and e[3] == stage and not {("l", left), ("r", e[1])} & used]
            if free:
                best = min(free, key=lambda e: (-e[2], e[1]))
                out.add(best)
                used |= {("l", left), ("r", best[1])}
    return out
