"""Final standings and bracket layout, computed per division with windows.

Windows that refine the division key (by round name, by round order) run on rows
hash-partitioned once by the division, so they add sorts but no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MISSING_PLACE = 999


# Best finish as one orderable long: higher round first, then lower place.  Both are
# 32-bit integers, so ``-round * 2^33 + (place + 2^31)`` is exact, and a plain ``min``
# over it (a hash aggregation with partial results) finds both values at once.
_PLACE_SPAN = 1 << 33
_PLACE_SHIFT = 1 << 31


def finish_key(round_position: Column, place: Column) -> Column:
    """Orderable key of ``(round, place)``: smaller means a better finish."""
    return (-round_position.cast("long")) * F.lit(_PLACE_SPAN) + (place.cast("long") + F.lit(_PLACE_SHIFT))


def key_round(key: Column) -> Column:
    return (-F.floor(key / F.lit(_PLACE_SPAN))).cast("int")


def key_place(key: Column) -> Column:
    return (F.pmod(key, F.lit(_PLACE_SPAN)) - F.lit(_PLACE_SHIFT)).cast("int")


def best_finish(results: DataFrame, keys: list[str]) -> DataFrame:
    """Per division and athlete: the highest round reached, then the lowest place within it.

    ``results`` needs ``athlete_id``, ``round_position`` (absent = 0) and ``place``
    (null when not an integer; counted as 999).
    """
    r = results.filter(F.col("athlete_id").isNotNull())
    best = r.groupBy(*keys, "athlete_id").agg(
        F.min(finish_key(F.col("round_position"), F.coalesce("place", F.lit(MISSING_PLACE)))).alias("k"))
    return best.select(*keys, "athlete_id", key_round(F.col("k")).alias("best_round"),
                       key_place(F.col("k")).alias("best_place"))


def rank_from_heats(best: DataFrame, division_key: str) -> DataFrame:
    """Rank athletes of each division by round descending, then place; ties share a rank with gaps."""
    w = Window.partitionBy(division_key).orderBy(F.col("best_round").desc(), F.col("best_place").asc())
    return best.withColumn("place", F.rank().over(w).cast("int"))


def flag_incomplete(ranks: DataFrame, division_key: str, place_col: str = "place") -> DataFrame:
    """``incomplete`` is true on every row of a division with more than one first place."""
    w = Window.partitionBy(division_key)
    return ranks.withColumn("incomplete", F.count_if(F.col(place_col) == 1).over(w) > 1)


def bracket_layout(heats: DataFrame, division_key: list[str] | str, order_cols: list[Column]) -> DataFrame:
    """Bracket coordinates of each heat.

    * ``total_round_heats``: heats of the division with the same round name
    * ``max_heats``: the division's largest round
    * ``actual_heat_order``: 1-based position among heats of the same round order
      (null when the round order is null)
    * ``y_pos``: ``(max_heats - total_round_heats) / 2 + actual_heat_order``, which
      centres every round on the widest one
    """
    keys = [division_key] if isinstance(division_key, str) else list(division_key)
    by_name = Window.partitionBy(*keys, "round_name")
    by_div = Window.partitionBy(*keys)
    by_order = Window.partitionBy(*keys, "round_order").orderBy(*order_cols)
    out = heats.repartition(*keys).withColumn("total_round_heats", F.count(F.lit(1)).over(by_name))
    out = out.withColumn("max_heats", F.max("total_round_heats").over(by_div))
    out = out.withColumn(
        "actual_heat_order",
        F.when(F.col("round_order").isNotNull(), F.row_number().over(by_order)).cast("int"),
    )
    return out.withColumn(
        "y_pos",
        (F.col("max_heats") - F.col("total_round_heats")).cast("double") / 2 + F.col("actual_heat_order"),
    )
