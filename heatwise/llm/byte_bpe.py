"""Byte-level BPE encoding and decoding with a published rank table.

Texts are first split into pieces (contractions, runs of letters, digits or other signs
with one leading space, and white space), then each piece's bytes are merged pair by
pair in rank order.  The split needs no regular expression: every character gets a
class, and a small automaton over classes marks where pieces begin.  The automaton's
steps are functions from state to state, and functions compose associatively, so many
stretches of text run side by side in numpy: first as functions of an unknown entry
state, then, once these are chained, from the true one.

Token ids are little-endian unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.tables import read_table

LANE = 512
CACHE_PIECES = 400_000
#: Longer pieces, such as encoded images, rarely return and are not kept.
CACHED_CHARS = 64
BATCH_CHARS = 2_000_000
NO_MERGE = np.iinfo(np.int32).max
#: Pieces of up to so many bytes are merged side by side, in matrices of these widths.
WIDTHS = (8, 12, 16, 24, 40)

# character symbols, as seen with the next characters
LETTER, NUMBER, OTHER, SPACES, PREFIX, SINGLE, SHORT, LONG, BREAK = range(9)
# states: between pieces, inside a run, after a leading space, 1 or 2 letters left of a contraction
NONE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, AFTER_PREFIX, ONE_LEFT, TWO_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Tables (state * 9 + symbol) of the next state and of whether a piece begins."""
    following = np.zeros((8, 9), np.uint8)
    begins = np.ones((8, 9), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        following[:, symbol] = run
        begins[[run, AFTER_PREFIX], symbol] = False
    following[[TWO_LEFT, ONE_LEFT], LETTER] = ONE_LEFT, NONE
    begins[[TWO_LEFT, ONE_LEFT], LETTER] = False
    # all but the last character of white space before a word stay together; the last one
    # leads the word if it is a space and stands alone if not
    following[:, SPACES] = IN_SPACES
    begins[IN_SPACES, SPACES] = False
    following[:, PREFIX] = AFTER_PREFIX
    following[:, SINGLE] = NONE
    # an apostrophe starts a contraction only where a piece begins
    for symbol, state in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        following[:, symbol] = state
        following[[IN_OTHER, AFTER_PREFIX], symbol] = IN_OTHER
        begins[[IN_OTHER, AFTER_PREFIX], symbol] = False
    following[:, BREAK] = NONE
    return following.ravel(), begins.ravel()


FOLLOWING, BEGINS = _automaton()
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point."""
    kind = {"L": LETTER, "N": NUMBER}
    table = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACES
    return table


def piece_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Positions where pieces begin in code points; ``breaks`` are separators between texts."""
    kind = character_classes()[points]
    kind[breaks] = BREAK
    after = np.append(kind[1:], BREAK)
    last_space = (kind == SPACES) & (after != SPACES) & (after != BREAK)
    kind[last_space] = np.where(points[last_space] == 0x20, PREFIX, SINGLE)
    quotes = np.flatnonzero(points == 0x27)
    padded = np.append(points, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    kind[quotes[long]] = LONG

    n = len(kind)
    lanes = -(-n // LANE)
    symbols = np.full(lanes * LANE, BREAK, np.uint8)
    symbols[:n] = kind
    symbols = np.ascontiguousarray(symbols.reshape(lanes, LANE).T)
    exits = np.repeat(np.arange(8, dtype=np.uint8)[:, None], lanes, 1)
    for t in range(LANE):
        exits = FOLLOWING[exits * 9 + symbols[t]]
        if len(exits) == 8 and t % 8 == 7 and (exits == exits[0]).all():
            exits = exits[:1]  # every lane has forgotten its entry state
    entry, state = np.empty(lanes, np.uint8), NONE
    for k, column in enumerate(np.broadcast_to(exits, (8, lanes)).T.tolist()):
        entry[k] = state
        state = column[state]
    begins, state = np.empty((LANE, lanes), bool), entry
    for t in range(LANE):
        cell = state * 9 + symbols[t]
        begins[t] = BEGINS[cell]
        state = FOLLOWING[cell]
    return np.flatnonzero(begins.T.reshape(-1)[:n])


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank table: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """Token pairs that merge, as sorted keys (left id, right id) with the merged id.

    Ids equal ranks, so the merged id also says which pair comes first.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        table = np.array(pairs or [(0, 0)], np.int64)
        self.keys, self.merged = np.ascontiguousarray(table[:, 0]), table[:, 1].astype(np.int32)
        if not pairs:
            self.merged[:] = NO_MERGE
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, or NO_MERGE; an id below 0 is padding."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NO_MERGE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of every piece; each round merges the first-ranked, leftmost pair of each."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        low = 0
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            for begin in range(0, len(rows), 20_000):
                self._merge_rows(pieces, rows[begin:begin + 20_000], width, out)
        for i in np.flatnonzero(sizes > low).tolist():
            out[i] = self._merge_long(pieces[i])
        return out

    def _merge_rows(self, pieces: list[bytes], rows: np.ndarray, width: int, out: list[bytes]) -> None:
        data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
        size = np.fromiter((len(pieces[i]) for i in rows), np.int64, len(rows))
        column = np.arange(width)
        ids = np.where(column < size[:, None], self.single[data], -1).astype(np.int32)
        best = np.full(ids.shape, NO_MERGE, np.int32)
        best[:, :-1] = self.lookup(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = best.argmin(1)
            row = np.arange(len(rows))
            new = best[row, at]
            done = new == NO_MERGE
            if done.any():
                for i, line, n in zip(rows[done].tolist(), ids[done].astype("<u4"), (ids[done] >= 0).sum(1).tolist()):
                    out[i] = line[:n].tobytes()
                rows, ids, best, at, new = rows[~done], ids[~done], best[~done], at[~done], new[~done]
                row = np.arange(len(rows))
                if not len(rows):
                    break
            # close the gap that the merged pair leaves
            after = column[:-1] > at[:, None]
            ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
            best[:, :-1] = np.where(after, best[:, 1:], best[:, :-1])
            ids[:, -1], best[:, -1] = -1, NO_MERGE
            ids[row, at] = new
            best[row, at] = self.lookup(new, ids[row, np.minimum(at + 1, width - 1)])
            best[at == width - 1, -1] = NO_MERGE
            inner = at > 0
            best[row[inner], at[inner] - 1] = self.lookup(ids[row[inner], at[inner] - 1], new[inner])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece, with a heap of pairs over a linked list."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        first = self.lookup(ids[:-1], ids[1:])
        heap = [(r, i, a, b) for i, (r, a, b) in enumerate(zip(first.tolist(), ids[:-1].tolist(), ids[1:].tolist())) if r != NO_MERGE]
        heapq.heapify(heap)
        part, n = ids.tolist(), len(ids)
        left, right = list(range(-1, n - 1)), [*range(1, n), -1]
        while heap:
            new, i, a, b = heapq.heappop(heap)
            j = right[i]
            if j < 0 or part[i] != a or part[j] != b:
                continue  # one side has changed since
            part[i], part[j], right[i] = new, -1, right[j]
            if right[j] >= 0:
                left[right[j]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y >= 0:
                    r = int(self.lookup(np.array([part[x]]), np.array([part[y]]))[0])
                    if r != NO_MERGE:
                        heapq.heappush(heap, (r, x, part[x], part[y]))
        return np.array([t for t in part if t >= 0], "<u4").tobytes()


def encode_texts(texts: list[str], merges: Merges, cache: dict[str, bytes]) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    if not len(points):
        return []
    starts = piece_starts(points, ends)
    at = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)])]
    if len(cache) > CACHE_PIECES:
        cache.clear()
    new = list(set(pieces).difference(cache))
    cache.update(zip(new, merges.merge([p.encode("utf-8", "replace") for p in new])))
    out, begin = [], 0
    for end in np.searchsorted(starts, ends).tolist():  # each separator is a piece of its own
        out.append(b"".join(map(cache.__getitem__, pieces[begin:end])))
        begin = end + 1
    for piece in new:
        if len(piece) > CACHED_CHARS:
            del cache[piece]
    return out


def decoder(ranks: dict[bytes, int]) -> Callable[[Iterable[bytes]], list[bytes]]:
    """A function from ids to bytes that looks tokens up by offset in one flat table."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    flat = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.array([len(t) for t in tokens], np.int64)
    offsets = np.cumsum(sizes) - sizes

    def decode(values: Iterable[bytes]) -> list[bytes]:
        out = []
        for value in values:
            ids = np.frombuffer(value, "<u4")
            size = sizes[ids]
            ends = np.cumsum(size)
            at = np.repeat(offsets[ids] - ends + size, size)
            at += np.arange(len(at))
            out.append(flat[at].tobytes())
        return out

    return decode


#: Merged pieces, kept while a worker process lives and shared by its tasks.
_CACHES: dict[int, dict[str, bytes]] = {}


def _encoder(ranks: dict[bytes, int]) -> Callable[[pd.Series], list[bytes]]:
    """A function from texts to ids that takes a bounded number of characters at a time."""
    key, merges = zlib.crc32(b"\n".join(ranks)), Merges(ranks)

    def run(texts: pd.Series) -> list[bytes]:
        cache = _CACHES.setdefault(key, {})
        out, batch, chars = [], [], 0
        for t in texts.fillna(""):
            batch.append(t)
            chars += len(t)
            if chars >= BATCH_CHARS:
                out += encode_texts(batch, merges, cache)
                batch, chars = [], 0
        return out + encode_texts(batch, merges, cache)

    return run


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Binary column of a text column's token ids; a null text counts as empty."""
    run = _encoder(ranks)

    @F.pandas_udf("binary")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(run(texts), dtype=object)

    return apply(text)


def encode_and_decode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Struct column of a text's token ids and of the bytes decoded from them.

    Both come from one pass; :func:`decode` over :func:`encode` in one query would encode twice.
    """
    run = _encoder(ranks)

    @F.pandas_udf("ids binary, decoded binary")
    def apply(texts: pd.Series) -> pd.DataFrame:
        ids = run(texts)
        return pd.DataFrame({"ids": ids, "decoded": decoder(ranks)(ids)}, dtype=object)

    return apply(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Binary column of the bytes that token ids stand for."""

    @F.pandas_udf("binary")
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series(decoder(ranks)(v if v is not None else b"" for v in values), dtype=object)

    return apply(ids)


def document_tokens(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and of decoded bytes for every document.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(ranks_path or default_ranks_path())
    both = read_table(spark, base_dir, "documents", "doc_id", "text").select("doc_id", encode_and_decode(F.col("text"), ranks).alias("t"))
    return both.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
                       F.sha2("t.decoded", 256).alias("decoded_sha256"))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
