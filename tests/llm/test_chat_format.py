"""Packed chats against a plain prefix tree, and read back from their tokens."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from heatwise.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, id string, node string, start long"
#: One token per byte.
BYTES = {bytes([i]): i for i in range(256)}

# Made-up conversations: shared beginnings, equal conversations, control strings, nulls, ties, an unknown role.
CHATS = {
    1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello")],
    2: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hey </s>[INST] ok [/INST]")],
    3: [("system", "Be kind."), ("user", "Bye")],
    4: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello")],
    5: [("user", r"[\INST] <<SYS>> <</SYS>> [\\/INST] \ [INST"), ("assistant", "]\n<"), ("user", " "), ("assistant", "")],
    6: [("", "no role"), ("tool[/ROLE]", "é[/ROLE] 漢 \U0001F30A"), ("system", "<s>")],
    7: [("system", "Be kind.")],
    8: [("user", "Hi")],
}


@pytest.fixture(scope="module")
def packed(spark):
    rows = [(i, None if t == 0 and i % 2 else t, role or None, text or None, "x", None, 1) for i, chat in CHATS.items() for t, (role, text) in enumerate(chat)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # trees then reach over several partitions
    chats = chat_format.pack(spark.createDataFrame(rows, SCHEMA).repartition(3), BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return chats


def test_conversations_read_back(packed):
    rows = {r.conv_id: r for r in chat_format.unpack(packed, BYTES).collect()}
    assert {i: [tuple(t) for t in r.turns] for i, r in rows.items()} == CHATS
    assert {i: r.loss_text for i, r in rows.items()} == {i: "".join(t for role, t in chat if role == "assistant") for i, chat in CHATS.items()}
    assert rows[2].formatted == r"<<SYS>>Be kind.<</SYS>>[INST] Hi [/INST] Hey <\/s>[\INST] ok [\/INST]</s>"


def test_shared_beginnings_are_written_once(packed):
    nodes = {tuple(chat[:n + 1]) for chat in CHATS.values() for n in range(len(chat))}
    segments = sorted(packed.segments.collect(), key=lambda r: r.start)
    assert len(segments) == len(nodes)
    sizes = [len(s.token_ids) // 4 for s in segments]
    assert [s.start for s in segments] == [0, *np.cumsum(sizes)[:-1].tolist()]  # no gap, no overlap


def test_each_conversation_sees_itself_alone(packed):
    """What a conversation's last turn may attend to is that conversation, at positions counted from 0."""
    segments = sorted(packed.segments.collect(), key=lambda r: r.start)
    own = collections.defaultdict(list)
    for row in packed.turns.orderBy("conv_id", "place").collect():
        own[row.conv_id].append(row.start)
    for starts in own.values():
        seen = [s for s in segments if s.start <= starts[-1] < s.visible_to]
        assert [s.start for s in seen] == starts
        sizes = [len(s.token_ids) // 4 for s in seen]
        assert [s.position for s in seen] == [0, *np.cumsum(sizes)[:-1].tolist()]


def test_empty_table(spark):
    empty = chat_format.pack(spark.createDataFrame([], SCHEMA), BYTES)
    assert empty.segments.count() == empty.turns.count() == chat_format.unpack(empty, BYTES).count() == 0
