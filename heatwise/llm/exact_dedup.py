"""Exact deduplication of texts with skew-safe combining.

Copies are combined in three steps, each of which groups by the digest *and* the whole
text, so two texts are only ever merged when their content is equal:

1. each task merges the copies it reads (the partial side of the first aggregation);
2. the task results are merged within ``salts`` sub-groups of each digest, so a text
   copied a billion times is spread over several tasks;
3. the few sub-group winners of a text are merged into one.

Everything is built-in DataFrame functions; no group is ever collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.tables import read_table

SALTS = 8


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                     digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per distinct text: ``digest, check, keep_id, group_size``.

    ``keep_id`` is the largest id of the group and ``group_size`` its number of rows
    (repeated rows count).  A null text counts as empty.  ``check`` is a second hash that
    tells texts apart should their digests ever collide.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"))
    salted = (rows.groupBy(digest(F.col("body")).alias("digest"), F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"), "body")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    return (salted.groupBy("digest", "body").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select("digest", F.xxhash64("body").alias("check"), "keep_id", "group_size"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Decide for every row whether it stays: ``<id>, keep_id, group_size, kept, text_sha256``.

    One row per input row, dropped ones included.  Texts are equal when identical; null
    counts as empty; of equal texts the row with the largest id stays.  An empty table
    gives an empty result and other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    groups = duplicate_groups(docs, id_col, text_col, salts, digest)
    keys = docs.select(F.col(id_col).alias("id"), digest(text).alias("digest"), F.xxhash64(text).alias("check"))
    return (keys.join(groups, ["digest", "check"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    keep = duplicate_groups(docs, id_col, text_col).select(F.col("keep_id").alias(id_col))
    return docs.join(keep, id_col, "left_semi")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents; the copy with the largest id stays."""
    return deduplicate(read_table(spark, base_dir, "documents", "doc_id", "text"))


DOCUMENT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
