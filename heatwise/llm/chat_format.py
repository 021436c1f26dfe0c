"""Chat conversations as token streams in which a shared beginning is written once.

Conversations that begin with the same turns form a tree.  Its turns are written depth
first, each once however many conversations hold it, into one long stream of tokens.  Three
numbers per turn let a model train on the stream as if every conversation stood alone:

* ``start``, where its tokens begin in the stream;
* ``position``, the position id of its first token, counted from the conversation's start;
* ``visible_to``: a later token attends to this turn exactly when it lies before that place,
  so the interval from ``start`` to ``visible_to`` covers the turn and all that follows it in
  any conversation, and nothing else.

Depth-first order is the order of the conversations sorted by their paths, so a range sort and
sums per partition place every turn; no tree, however large, is gathered in one task.

The template writes ``[INST] text [/INST]`` for a user, `` text</s>`` for an assistant,
``<<SYS>>text<</SYS>>`` for the system and ``<<SYS>>role[/ROLE]text<</SYS>>`` for any other role.
Such strings inside a text get a backslash after their first bracket, which reading takes out again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwise.llm.byte_bpe import decode, encode
from heatwise.llm.tables import by_key
from heatwise.session import cut_lineage, scratch_path

CONTROL = r"/?(?:INST|SYS|ROLE|s)[\]>]"


class PackedChats(NamedTuple):
    """``segments`` has the stream's turns, ``turns`` the segment (by its ``start``) of each conversation's turns."""

    segments: DataFrame
    turns: DataFrame


def escape(text: Column) -> Column:
    """Mark the template's control strings in a text; all other text stays as it is."""
    return F.regexp_replace(text, rf"([\[<])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*{CONTROL})", r"$1$2")


def template(role: Column) -> tuple[Column, Column]:
    """What stands before and after the text of a turn."""
    other = F.when(role == "system", "").otherwise(F.concat(escape(role), F.lit("[/ROLE]")))
    return (F.when(role == "user", "[INST] ").when(role == "assistant", " ").otherwise(F.concat(F.lit("<<SYS>>"), other)),
            F.when(role == "user", " [/INST]").when(role == "assistant", "</s>").otherwise("<</SYS>>"))


def read_turn(written: Column) -> Column:
    """Role and text of one written turn."""
    inner = F.regexp_replace(written, r"^(\[INST\] | |<<SYS>>)|( \[/INST\]|</s>|<</SYS>>)\z", "")
    named = F.instr(inner, "[/ROLE]")
    role = (F.when(written.startswith("[INST]"), "user").when(written.startswith(" "), "assistant").when(named == 0, "system")
            .otherwise(unescape(F.substring(inner, F.lit(1), named - 1))))
    text = F.when(written.startswith("<<SYS>>") & (named > 0), F.substring(inner, named + len("[/ROLE]"), F.length(inner))).otherwise(inner)
    return F.struct(role.alias("role"), unescape(text).alias("text"))


def _tokenized(conversations: DataFrame, ranks: dict[bytes, int], id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per turn: its place, tokens, position and ``node``, a digest of the conversation up to here."""
    role = F.coalesce(F.col(role_col), F.lit(""))
    before, after = template(role)
    parts = conversations.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), encode(before, ranks).alias("before"),
        encode(escape(F.coalesce(F.col(text_col), F.lit(""))), ranks).alias("body"), encode(after, ranks).alias("after"))
    loss_from = F.octet_length("before") / 4
    loss = F.struct(loss_from.cast("int").alias("begin"), (loss_from + F.octet_length("body") / 4).cast("int").alias("end"))
    tokens = parts.select("id", "turn", "role", F.concat("before", "body", "after").alias("token_ids"),
                          F.when(F.col("role") == "assistant", loss).alias("loss"))
    in_order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "token_ids")
    placed = tokens.withColumn("place", F.row_number().over(in_order)).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
    so_far = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "place", "token_ids")).over(so_far)) for seed in (1, 2)]
    return placed.select("id", "place", F.concat_ws("-", *digests).alias("node"), "token_ids", "loss",
                         F.sum("n_tokens").over(so_far).alias("end"), "n_tokens")


def _in_depth_first_order(turns: DataFrame) -> DataFrame:
    """Distinct conversations in the order of their paths: ``path``, ``ends``, an ``id`` that has it, ``part``."""
    path = F.sort_array(F.collect_list(F.struct("place", "node", "end")))
    paths = turns.groupBy("id").agg(path.alias("path")).select("id", F.col("path.node").alias("path"), F.col("path.end").alias("ends"))
    return cut_lineage(paths.groupBy("path", "ends").agg(F.min("id").alias("id")).repartitionByRange("path")
                       .withColumn("part", F.spark_partition_id()))


def _segments(paths: DataFrame) -> DataFrame:
    """Where each node of the tree stands: ``node, start, visible_to, owner`` (the conversation that writes it)."""
    in_part, parts = Window.partitionBy("part").orderBy("path"), Window.orderBy("part")  # the latter over one row per partition
    last = paths.groupBy("part").agg(F.max("path").alias("last")).select("part", F.lag("last").over(parts).alias("last"))
    before = F.coalesce(F.lag("path").over(in_part), F.col("last"))
    shared = F.coalesce(F.size(F.array_intersect("path", before)), F.lit(0))
    fresh = (paths.join(last, "part").withColumn("shared", F.greatest(shared, F.lit(0)))
             .withColumn("written", F.coalesce(F.get("ends", F.col("shared") - 1), F.lit(0)))
             .withColumn("fresh", F.element_at("ends", -1) - F.col("written")))
    offsets = (fresh.groupBy("part").agg(F.sum("fresh").alias("total"))
               .select("part", (F.sum("total").over(parts) - F.col("total")).alias("offset")))
    stop = F.col("offset") + F.sum("fresh").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (fresh.join(offsets, "part").withColumn("stop", stop)
            .select("id", "stop", "shared", "ends", (F.col("stop") - F.element_at("ends", -1)).alias("base"), F.posexplode("path").alias("at", "node")))
    new = F.col("at") >= F.col("shared")
    start = F.col("base") + F.coalesce(F.get("ends", F.col("at") - 1), F.lit(0))
    return rows.groupBy("node").agg(F.min(F.when(new, start)).alias("start"), F.max("stop").alias("visible_to"),
                                    F.min(F.when(new, F.col("id"))).alias("owner"))


def pack(conversations: DataFrame, ranks: dict[bytes, int], id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
         text_col: str = "text") -> PackedChats:
    """Write all conversations as one stream of tokens.

    Turns are taken by ``turn``, nulls first, then by role and tokens; null roles and texts count
    as empty, repeated rows as turns of their own, other columns are ignored.  ``segments`` has one
    row per distinct turn with its history: ``start``, ``position``, ``visible_to``, ``token_ids``
    (little-endian unsigned 32-bit integers) and ``loss``, the ``begin`` and ``end`` of an assistant's text among them (null for
    other roles).  ``turns`` has ``<id>, place, start`` for every turn.  An empty table gives two empty ones.
    """
    spark = conversations.sparkSession
    path = scratch_path(spark, "chat-turns")
    _tokenized(conversations, ranks, id_col, turn_col, role_col, text_col).write.parquet(path)
    turns = spark.read.parquet(path)
    nodes = cut_lineage(_segments(_in_depth_first_order(turns.select("id", "place", "node", "end"))))
    owned = turns.join(by_key(nodes.withColumnRenamed("node", "key")), F.col("node").eqNullSafe(F.col("key")) & F.col("id").eqNullSafe(F.col("owner")))
    segments = owned.select("start", (F.col("end") - F.col("n_tokens")).alias("position"), "visible_to", "token_ids", "loss")
    places = turns.select("id", "place", "node").join(by_key(nodes.select("node", "start")), "node")
    return PackedChats(segments, places.select(F.col("id").alias(id_col), "place", "start"))


def unpack(chats: PackedChats, ranks: dict[bytes, int]) -> DataFrame:
    """Read every conversation back from the stream: ``<id>, formatted, turns, loss_text``.

    ``formatted`` is its text with the template, ``turns`` its roles and texts, and ``loss_text``
    what stands under the loss mask.
    """
    id_col = chats.turns.columns[0]
    size = F.col("loss.end") - F.col("loss.begin")
    masked = F.substring("token_ids", 4 * F.col("loss.begin") + 1, 4 * size)
    written = (chats.segments.select("start", decode(F.col("token_ids"), ranks).cast("string").alias("written"),
                                     decode(masked, ranks).cast("string").alias("masked")))
    whole = (chats.turns.join(by_key(written), "start").groupBy(id_col)
             .agg(F.sort_array(F.collect_list(F.struct("place", "written", "masked"))).alias("rows")))
    return whole.select(id_col, F.array_join("rows.written", "").alias("formatted"), F.transform("rows.written", read_turn).alias("turns"),
                        F.array_join(F.transform("rows.masked", unescape), "").alias("loss_text"))
