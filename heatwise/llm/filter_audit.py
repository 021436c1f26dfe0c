"""How the filters of a cleaning run overlap, for every order in which they could run.

A document's outcome under all orders depends only on which filters it fails.  That set,
its mask, is mapped to one wide integer with a 64-bit field for each outcome of each step
of each order.  The integers of a part's documents are added up; no field can spill into
the next, because none counts more rows than a 64-bit counter holds.  Equal masks are
counted before they leave a task, so a part of any size sends a few rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.tables import by_key, read_table

#: What can become of a document at one step, in the order of an integer's fields.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
MOST_FILTERS = 7
WHITE_SPACE = r"[\x20\x09-\x0D]+"


@functools.cache
def packed_outcomes(filters: int) -> list[int]:
    """For every mask the integer that has a 1 in the field of each outcome that applies.

    Bit ``f`` of a mask is set when filter ``f`` fails.  Field ``(outcome, order, step)``
    lies at that place of an array of 64-bit numbers, orders in the sequence of
    :func:`itertools.permutations`.
    """
    orders = np.array(list(itertools.permutations(range(filters))))
    bit = 1 << orders
    before = np.cumsum(bit, axis=1) - bit
    packed = []
    for mask in range(1 << filters):
        fails, gone = (mask & bit) > 0, (mask & before) > 0
        fields = np.stack([(mask & (before | bit)) == 0, fails & ~gone, fails & gone, np.broadcast_to(mask == bit, bit.shape)])
        packed.append(int.from_bytes(fields.astype("<i8").tobytes(), "little"))
    return packed


def _unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, as an array (outcome, order, step)."""
    size = len(OUTCOMES) * len(list(itertools.permutations(range(filters)))) * filters
    return np.frombuffer(total.to_bytes(8 * size, "little"), "<i8").reshape(len(OUTCOMES), -1, filters)


def audit(flags: DataFrame, filters: Sequence[str], part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """Count what every filter does at every step of every order, per part.

    ``flags`` has one row per document with a boolean column per name in ``filters`` (true:
    fails; null: passes), a string column ``part`` (null counts as empty) and boolean
    columns ``good`` and ``toxic``.  Other columns are ignored; repeated rows count again.

    One row, zeros included, per part, order (``filter_order``, the names joined) and ``step``
    (from 1; ``filter`` runs there): ``kept`` after it, ``removed`` by it, ``redundant`` (fail
    it, but were removed before), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (of those removed) and ``shapley``, all removals by this filter over all
    orders.  An empty table gives no row.
    """
    count = len(filters)
    if not 0 < count <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {count}")
    bits = [F.when(F.col(name), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(filters)]
    masks = (flags.select(F.coalesce(F.col(part), F.lit("")).alias("part"), functools.reduce(Column.__add__, bits).alias("mask"),
                          F.col(good).alias("good"), F.col(toxic).alias("toxic"))
             .groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")))
    orders = list(itertools.permutations(range(count)))
    names = ["".join(filters[f] for f in order) for order in orders]

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        packed = packed_outcomes(count)
        totals = {column: _unpack(sum(n * packed[m] for n, m in zip(rows[column].tolist(), rows["mask"].tolist())), count)
                  for column in ("n", "n_good", "n_toxic")}
        which = np.array(orders)
        outcomes = dict(zip(OUTCOMES, totals["n"]))
        removals = np.array([outcomes["removed"][which == f].sum() for f in range(count)])
        removed = OUTCOMES.index("removed")
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": np.repeat(names, count), "step": np.tile(np.arange(1, count + 1), len(orders)),
            "filter": np.array(list(filters))[which].ravel(), **{k: v.ravel() for k, v in outcomes.items()},
            "good_lost": totals["n_good"][removed].ravel(), "toxic_lost": totals["n_toxic"][removed].ravel(),
            "shapley": removals[which].ravel()})

    counts = ", ".join(f"{name} long" for name in (*OUTCOMES, "good_lost", "toxic_lost", "shapley"))
    return masks.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int, filter string, {counts}")


def repeats_earlier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a boolean column ``repeats``: the same text stands under a smaller id.

    Null texts count as empty.  A row without an id repeats nothing.  A column of that name
    is replaced.  The first id of each text is joined back by id, so a text that fills a
    third of the table skews no join.
    """
    free = max(docs.columns, key=len)  # longer names than this are not taken
    key, check, first = free + "_id", free + "_check", free + "_first"
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumns({key: F.col(id_col), check: F.xxhash64(text)})
    firsts = (rows.groupBy(F.sha2(text.cast("binary"), 256), check).agg(F.min(key).alias(key))
              .select(key, check, F.lit(True).alias(first)))
    return (rows.join(by_key(firsts), [key, check], "left")
            .withColumn("repeats", F.col(key).isNotNull() & F.col(first).isNull()).drop(key, check, first))


def text_faults(text: Column) -> dict[str, Column]:
    """Four quality rules on a text (null: empty), true where it fails: under 200 words, few
    distinct words, many capitals, special characters."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five filters over all documents, by language.

    ``A`` to ``D`` are the rules of :func:`text_faults`; ``E`` drops texts that an earlier document has.
    """
    docs = read_table(spark, base_dir, "documents", "doc_id", "lang", "text")
    faults = docs.select("doc_id", "lang", *[c.alias(name) for name, c in text_faults(F.col("text")).items()], "text")
    flags = repeats_earlier(faults).drop("text").withColumnRenamed("repeats", "E")
    labels = (read_table(spark, base_dir, "labels", "doc_id", "quality", "toxic").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return audit(flags.join(by_key(labels), "doc_id", "left"), "ABCDE", part="lang")
