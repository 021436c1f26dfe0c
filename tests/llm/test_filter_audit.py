"""The filter audit against a plain run of every order of filters over made-up documents."""

from __future__ import annotations

import collections
import itertools
import re

from pyspark.sql import functions as F

from heatwise.llm import filter_audit

# Made-up texts: short and long, few distinct words, capitals, special characters, nulls, copies.
WORDS = " ".join(f"w{i}x" for i in range(250))
TEXTS = [None, "", " \n", "one # two", WORDS, WORDS, WORDS + " #", "same " * 300, "SAME " * 300, "SAME* " * 300, "same " * 300,
         "é é " + WORDS, WORDS.upper(), "*", "*", None]
SCHEMA = "doc_id long, text string, lang string, quality int, toxic int, repeats string, part string, mask int"


def made_up_rows():
    return [(i, t, [None, "a", "", "b"][i * 7 % 4], [1, 0, None][i % 3], [None, 1, 0, 0][i % 4], "x", None, 3) for i, t in enumerate(TEXTS)]


def fails(rows):
    """Plain definitions of the five filters."""
    out = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc_id] = {name for name, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text) is not None,
            "E": any((t or "") == text and i < doc_id for i, t, *_ in rows)}.items() if bad}
    return out


def plain_audit(rows):
    bad = fails(rows)
    parts = collections.defaultdict(list)
    for row in rows:
        parts[row[2] or ""].append(row)
    result = {}
    for part, members in parts.items():
        shapley = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in bad[r[0]]]
                gone = [r for r in members if r not in left]
                left = [r for r in left if r not in removed]
                shapley[name] += len(removed)
                result[part, order, step] = [
                    len(left), len(removed), sum(name in bad[r[0]] for r in gone), sum(bad[r[0]] == {name} for r in members),
                    sum(r[3] == 1 for r in removed), sum(r[4] == 1 for r in removed)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in result.items()}


def flagged(docs):
    rows = filter_audit.repeats_earlier(docs)
    columns = [c.alias(name) for name, c in filter_audit.text_faults(F.col("text")).items()]
    return rows.select("lang", *columns, F.col("repeats").alias("E"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))


def test_equals_running_the_filters_in_every_order(spark):
    rows = made_up_rows()
    result = filter_audit.audit(flagged(spark.createDataFrame(rows, SCHEMA).repartition(3)), "ABCDE", part="lang").collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
            for r in result} == plain_audit(rows)
    assert len(result) == 3 * 600 and all(r.filter == r.filter_order[r.step - 1] for r in result)


def test_empty_table(spark):
    assert filter_audit.audit(flagged(spark.createDataFrame([], SCHEMA)), "ABCDE", part="lang").count() == 0


def test_fields_hold_counts_of_any_table():
    count, packed = 2**62, filter_audit.packed_outcomes(3)
    fields = filter_audit._unpack(count * packed[0b111], 3)
    assert set(fields.ravel().tolist()) == {0, count}


def test_repeats_with_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "b"), (None, "a"), (3, None), (4, "")]
    result = filter_audit.repeats_earlier(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in result.collect() if r.repeats), key=str) == [(2, "b"), (2, "b"), (4, "")]
