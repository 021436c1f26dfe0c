"""Helpers shared by the corpus jobs: reading tables and deterministic row splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """One landed table, reduced to ``columns`` when given."""
    table = spark.read.parquet(f"{base_dir}/{name}.parquet")
    return table.select(*columns) if columns else table


def by_key(df: DataFrame) -> DataFrame:
    """One side of a join that must be shuffled, never gathered in the driver for a broadcast.

    When ``df`` comes straight from :func:`heatwise.session.cut_lineage`, adaptive execution can also split
    partitions in which one key of the other side is very common.
    """
    return df.hint("merge")


def id_remainder(id_col: Column, modulus: int) -> Column:
    """crc32 of the id's text, modulo ``modulus``: a split of rows that never changes."""
    return F.crc32(id_col.cast("string").cast("binary")) % modulus


def hash_order(id_col: Column, salt: str) -> Column:
    """A pseudo-random but repeatable sort key, used to draw bounded training samples."""
    return F.xxhash64(id_col.cast("string"), F.lit(salt))


def draw(table: DataFrame, id_col: str, salt: str, count: int, rows: int) -> DataFrame:
    """The ``count`` rows that come first in :func:`hash_order`, of a table known to have ``rows``.

    A threshold on the hash leaves only some more than that before they are sorted, so what the
    tasks hand over does not grow with their number.
    """
    order = hash_order(F.col(id_col), salt)
    share = (count + 6 * count**0.5 + 12) / max(rows, 1)
    near = table.where(order < F.lit(int(share * 2**64) - 2**63)) if share < 1 else table
    return near.orderBy(order, id_col).limit(count)
