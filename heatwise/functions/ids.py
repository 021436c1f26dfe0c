"""Stable identifiers derived from record content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(key: Column) -> Column:
    """Eight-digit id: the 128-bit MD5 of ``key``'s UTF-8 bytes as an unsigned integer, modulo 10^8.

    The digest is folded in four 32-bit chunks, ``acc = (acc * 2^32 + chunk) mod 10^8``,
    which keeps every intermediate value inside a signed 64-bit integer.
    """
    hexd = F.md5(key)
    chunks = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(hexd, i * 8 + 1, 8), 16, 10).cast("long"))
    folded = F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, c: F.pmod(acc * F.lit(4294967296) + c, F.lit(100000000).cast("long")),
    )
    return F.when(key.isNotNull(), F.lpad(folded.cast("string"), 8, "0"))


def stable_id_key(name: Column, yob: Column) -> Column:
    """``name_yob`` with the year as decimal text, or ``name_nan`` when the year is unknown."""
    return F.concat(name, F.lit("_"), F.coalesce(yob.cast("string"), F.lit("nan")))


def record_uid(*parts: Column) -> Column:
    """Full-width MD5 of provider and record key, for joins that must never collide."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))
