"""Cheapest repair of conversations whose turns are missing, empty, repeated or out of order.

A repair walks through a lattice: a node is the number of turns read and the role written
last, an arc is one edit, and a path to the end spells a well-formed conversation.  The
cheapest path is found by the auction algorithm: every node has a price, and the path grows
along an arc whose cost its prices cover exactly, or shrinks after its last node has raised
its price.  The prices that remain show which arcs are tight; the walk along them that
spells the least sequence of edits is the repair.  Turns are priced in blocks from the last
to the first, so the work grows with the length of a conversation and not with its square.
"""

from __future__ import annotations

import functools
import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Edits and their costs; a kept or reroled turn that is cut short costs one more.
DELETE, INSERT, KEEP, REROLE = ("D", 3), ("I", 2), ("K", 0), ("R", 2)
#: Which role may follow, by the role written last: none yet, system, user, assistant.
FOLLOW = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
BLOCK = 16
#: Repairs of short conversations are remembered; most of them share a few patterns.
SHORT = 64

Node = tuple[int, int]


def _arcs(turns: str, node: Node) -> list[tuple[str, int, Node]]:
    """Edits that lead on from a node: ``(letter, cost, next node)``, by letter."""
    at, last = node
    written = FOLLOW[last]["a" if last == 2 else "u"]
    insert = (*INSERT, (at, written))
    if at == len(turns):
        return [("", 0, (at + 1, last))] if last in COMPLETE else [insert]
    arcs, turn = [(*DELETE, (at + 1, last)), insert], turns[at]
    if turn != "x":
        short = int(turn.isupper())
        if turn.lower() in FOLLOW[last]:
            arcs.append((KEEP[0], KEEP[1] + short, (at + 1, FOLLOW[last][turn.lower()])))
        arcs.append((REROLE[0], REROLE[1] + short, (at + 1, written)))
    return arcs


def _auction(turns: str, origin: Node, end: int, price: dict[Node, int]) -> None:
    """Raise prices until a path of tight arcs leads from ``origin`` to row ``end``, whose prices are final."""
    path = [origin]
    while path[-1][0] < end:
        node = path[-1]
        offer, target = min((cost + price[to], to) for _, cost, to in _arcs(turns, node))
        if price[node] < offer:
            price[node] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(target)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, of equal ones the least in ASCII order.

    ``turns`` has one letter per turn: its role's initial (anything else than s, u and a must
    be reroled or deleted), in upper case when the text is cut short, or ``x`` when the turn
    must go.
    """
    stop = len(turns) + 1
    roles = range(len(FOLLOW))
    price: dict[Node, int] = {(stop, last): 0 for last in roles}
    borders = [*range(0, stop, BLOCK), stop]
    for begin, end in zip(reversed(borders[:-1]), reversed(borders[1:])):
        # no node is nearer to the end than the nearest one of the border behind its block
        price.update(dict.fromkeys(itertools.product(range(begin, end), roles), min(price[end, last] for last in roles)))
        for last in roles if begin else (0,):
            _auction(turns, (begin, last), end, price)

    def tight(node: Node) -> list[tuple[str, Node]]:
        return [(letter, to) for letter, cost, to in _arcs(turns, node) if price[node] == cost + price[to]]

    @functools.cache
    def leads_on(node: Node) -> bool:
        """Whether tight arcs reach the next border, where all prices are exact."""
        return node[0] in exact or any(leads_on(to) for _, to in tight(node))

    exact, letters, node = set(borders[1:]), [], (0, 0)
    while node[0] < stop:
        letter, node = next((letter, to) for letter, to in tight(node) if leads_on(to))
        letters.append(letter)
    return price[0, 0], "".join(letters)


@functools.lru_cache(maxsize=1 << 16)
def _short_edits(turns: str) -> tuple[int, str]:
    return cheapest_edits(turns)


def written_turns(turns: str, edits: str) -> list[int]:
    """The turns that remain: 4 * source turn (from 1; 0: inserted) + role (0: its own, 1: user, 2: assistant)."""
    out, at, last = [], 0, 0
    for letter in edits:
        at += letter != "I"
        if letter == "D":
            continue
        role = turns[at - 1].lower() if letter == "K" else "a" if last == 2 else "u"
        last = FOLLOW[last][role]
        out.append(4 * (at if letter != "I" else 0) + (0 if letter == "K" else last - 1))
    return out


def _repairs(turns: Column) -> Column:
    """Struct column of each conversation's cost, edits and remaining turns."""

    @F.pandas_udf("cost long, audit string, written array<int>")
    def apply(values: pd.Series) -> pd.DataFrame:
        found = [(_short_edits if len(t) <= SHORT else cheapest_edits)(t) for t in values]
        return pd.DataFrame({"cost": [c for c, _ in found], "audit": [a for _, a in found],
                             "written": [written_turns(t, a) for t, (_, a) in zip(values, found)]})

    return apply(turns)


def repair(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Repair every conversation so that its roles read: maybe system, then user and assistant in turn.

    Turns are taken in the order of ``turn``, nulls first, then by role and text; null roles
    and texts count as empty.  A turn is *blank* (no visible character), else a *duplicate*
    (same role and text as an earlier one), else *truncated* (does not end in ``.``, ``!`` or
    ``?``).  Blank turns and duplicates are deleted; any other turn may be kept, get the role
    user or assistant, or be deleted; empty turns may be inserted.

    One row per conversation: its id, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may
    not follow each other), ``cost``, ``audit`` (initials of the edits) and ``turns``, the
    repaired ``role`` and ``text`` in order.  Other columns are ignored; an empty table gives no row.
    """
    turn, role, text = F.col("turn"), F.col("role"), F.col("text")
    rows = conversations.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                                F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    in_order = Window.partitionBy("id").orderBy(turn.asc_nulls_first(), role, text)
    copies = Window.partitionBy("id", "role", "text").orderBy(turn.asc_nulls_first())
    ending = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    before = F.lag(initial).over(in_order)
    judged = rows.withColumn("copy", F.row_number().over(copies)).select(
        "id", "turn", "role", "text", "copy",
        F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate").when(~ending.isin(*".!?"), "truncated").alias("fault"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (turn.isNotNull() & ~turn.eqNullSafe(F.lag(turn).over(in_order))).alias("new_turn"))
    whole = judged.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "fault"))).alias("rows"))
    repaired = whole.withColumn("repair", _repairs(F.array_join(F.transform("rows", _letter), "")))
    return repaired.select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
                           F.transform("repair.written", _written).alias("turns"))


def _letter(row: Column) -> Column:
    """A turn as :func:`cheapest_edits` reads it."""
    initial = F.left(row["role"], F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(row["fault"].isin("blank", "duplicate"), "x").when(row["fault"] == "truncated", F.upper(known)).otherwise(known))


def _written(code: Column) -> Column:
    source = F.get(F.col("rows"), F.floor(code / 4).cast("int") - 1)
    role = F.when(code % 4 == 1, "user").when(code % 4 == 2, "assistant").otherwise(source["role"])
    return F.struct(role.alias("role"), F.when(code < 4, "").otherwise(source["text"]).alias("text"))
