"""Remove passages that an earlier document already holds.

A byte goes if some ``length``-byte string covering it also starts in a document with a
smaller id.  The work is spread by *anchors*.  In every string of that length one short
gram has the smallest hash; equal strings have equal anchors.  Neighbouring strings with
the same anchor form a unit, so a text has one unit per dozen or so bytes.

1. Anchors are shuffled by hash, and those that occur in one document only are dropped.
2. The units of the others are shuffled by anchor, as hashes.  Equal units are settled at once:
   all but the one in the smallest document are repeats.
3. Units that share an anchor but differ can only have a string in common if the bytes just
   before or just behind the anchor agree too.  Such units alone are sent as bytes and
   compared by a suffix sort.  Polynomial prefix
   hashes give the common extension of two suffixes by binary search, so a comparison takes
   logarithmic time; suffixes are merge-sorted on it, to the right of the anchor and, mirrored,
   to its left.  Neighbours' extensions (verified on the bytes) tell for every string of a
   unit which others equal it.
4. Each text is cut with the repeats found in it.

Tasks combine what they have before they send it: an anchor or unit that thousands of
documents share leaves each task once.  Texts are shuffled once, compressed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.hashing import PrefixHash, mix
from heatwise.llm.tables import read_table

LENGTH = 50
GRAM = 16
BATCH_BYTES = 4_000_000
#: What is sent of a unit: its anchor, all its bytes, and those beside the anchor (0: too few), each as a hash.
UNIT = np.dtype([("anchor", "<u4"), ("whole", "<u8"), ("left", "<u2"), ("right", "<u2")])
CODEC = "zstd"
#: Bits of a hash that give way to its place while anchors are searched.
PLACE_BITS = 24


def smallest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest hash stands in each run of ``width`` neighbours; the first of equal ones.

    A place shares 64 bits with its hash, so long arrays are read in overlapping portions.
    """
    mask = np.uint64((1 << PLACE_BITS) - 1)
    out = np.empty(max(0, len(hashes) - width + 1), np.int64)
    step = (1 << PLACE_BITS) - width + 1
    for at in range(0, len(out), step):
        part = hashes[at:at + step + width - 1]
        value, span = (part & ~mask) | np.arange(len(part), dtype=np.uint64), 1
        while span * 2 <= width:
            value, span = np.minimum(value[:-span], value[span:]), span * 2
        if span < width:
            value = np.minimum(value[:len(value) - (width - span)], value[width - span:])
        out[at:at + step] = (value & mask).astype(np.int64) + at
    return out


def units(data: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: text number, first start, last start, anchor position, anchor hash.

    ``data`` holds the texts one after another; no string crosses into the next text.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, np.zeros(0, np.uint64)
    hashes = mix(PrefixHash(data).windows(gram))
    anchor = smallest_places(hashes, length - gram + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.flatnonzero(text[:len(anchor)] == text[length - 1:length - 1 + len(anchor)])
    if not len(start):
        return empty, empty, empty, empty, np.zeros(0, np.uint64)
    change = np.concatenate([[True], (anchor[start[1:]] != anchor[start[:-1]]) | (start[1:] != start[:-1] + 1)])
    first = start[change]
    last = start[np.append(np.flatnonzero(change)[1:] - 1, len(start) - 1)]
    at = anchor[first]
    return text[first], first, last, at, hashes[at]


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ranges of ``size`` bytes (8 at least) from ``a`` and from ``b`` are equal."""
    word = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))
    same = np.ones(len(a), bool)
    for k in range(0, int(size.max(initial=0)), 8):
        at = np.minimum(k, size - 8)
        same &= word[a + at] == word[b + at]
    return same


def suffix_order(data: np.ndarray, begin: np.ndarray, size: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes ``data[begin:begin+size]`` within their groups; also each one's extension in common with the one before.

    A merge sort over all runs at once: every suffix finds its place in the neighbouring run
    by binary search.
    """
    prefix, n = PrefixHash(data), len(begin)
    padded = np.append(data.astype(np.int16), -1)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.minimum(size[a], size[b])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = prefix.ranges(begin[a], begin[a] + middle) == prefix.ranges(begin[b], begin[b] + middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; equal ones do if ``ties`` says so."""
        less, tied = group[a] < group[b], np.flatnonzero(group[a] == group[b])
        x, y = a[tied], b[tied]
        at = common(x, y)
        left = np.where(at < size[x], padded[np.minimum(begin[x] + at, len(data))], -1)
        right = np.where(at < size[y], padded[np.minimum(begin[y] + at, len(data))], -1)
        less[tied] = (left < right) | ((left == right) & ties[tied])
        return less

    order, run = np.arange(n), 1
    slot = np.arange(n)
    while run < n:
        other = (slot // run) ^ 1
        low = np.minimum(other * run, n)
        base, high = low.copy(), np.minimum(low + run, n)
        ties = slot // run % 2 == 1  # the left run's suffixes come first among equals
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            ahead = before(order[middle], order[open_], ties[open_])
            low[open_[ahead]], high[open_[~ahead]] = middle[ahead] + 1, middle[~ahead]
            open_ = open_[low[open_] < high[open_]]
        place = slot // (2 * run) * (2 * run) + slot % run + (low - base)
        merged = np.empty_like(order)
        merged[place] = order
        order, run = merged, run * 2
    shared = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    shared[1:] = np.where(group[a] == group[b], common(a, b), -1)
    shared[:1] = -1
    # the bytes have the last word over the hashes
    for k in range(int(shared.max(initial=0))):
        wrong = np.flatnonzero((shared[1:] > k) & (padded[np.minimum(begin[a] + k, len(data))] != padded[np.minimum(begin[b] + k, len(data))])) + 1
        shared[wrong] = k
    return order, shared


def repeats(data: np.ndarray, begin: np.ndarray, size: np.ndarray, anchor: np.ndarray, group: np.ndarray, doc: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of differing units that a smaller document holds: unit number and start within the unit.

    ``anchor`` is the anchor's place in its unit.
    """
    order, shared = suffix_order(data, begin + anchor, size - anchor, group)
    mirrored = data[::-1]
    left_order, left_shared = suffix_order(mirrored, len(data) - begin - anchor, anchor, group)
    unit, start = [], []
    right_class, left_class = np.empty(len(begin), np.int64), np.empty(len(begin), np.int64)
    for ahead in range(int(anchor.max(initial=-1)) + 1):  # bytes of the string before its anchor
        have = np.flatnonzero((anchor >= ahead) & (size - anchor >= length - ahead))
        if len(have) < 2:
            continue
        right_class[order] = np.cumsum(shared < length - ahead)
        left_class[left_order] = np.cumsum(left_shared < ahead)
        by = np.lexsort((doc[have], left_class[have], right_class[have]))
        rows = have[by]
        new = np.concatenate([[True], (right_class[rows[1:]] != right_class[rows[:-1]]) | (left_class[rows[1:]] != left_class[rows[:-1]])])
        smallest = doc[rows[np.flatnonzero(new)]][np.cumsum(new) - 1]
        later = rows[doc[rows] > smallest]
        unit.append(later)
        start.append(anchor[later] - ahead)
    return (np.concatenate(unit), np.concatenate(start)) if unit else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _address(key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An anchor hash's bucket, and the shorter hash that tells anchors of a bucket apart."""
    return (key >> np.uint64(40)) % np.uint64(buckets), key.astype(np.uint32)


def _beside(prefix: PrefixHash, begin: np.ndarray, end: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Short hashes of byte ranges, never 0; 0 where a range is not ``there``."""
    hashes = mix(prefix.ranges(np.where(there, begin, 0), np.where(there, end, 0)))
    return np.where(there, hashes % np.uint64(65535) + np.uint64(1), 0).astype(np.uint16)


def _met(anchor: np.ndarray, beside: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which units have their anchor and the bytes beside it in common with another document's."""
    order, new = _first_of((beside, anchor), doc)
    begin = np.flatnonzero(new)
    several = doc[order[begin]] != doc[order[np.append(begin[1:], len(order)) - 1]] if len(order) else new
    out = np.empty(len(order), bool)
    out[order] = several[np.cumsum(new) - 1]
    return out & (beside != 0)


def _pack(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket with the columns' bytes; all but hashes are compressed."""
    order = np.argsort(bucket, kind="stable")
    names, edges = np.unique(bucket[order], return_index=True)
    edges = np.append(edges, len(order))
    out = {"bucket": names}
    for name, values in columns.items():
        values = values[order]
        parts = (values[a:b].tobytes() for a, b in zip(edges, edges[1:]))
        out[name] = list(parts) if name == "key" else [zlib.compress(part, 1) for part in parts]
    return pd.DataFrame(out)


def _compressed(body: pd.Series) -> pd.Series:
    return body.map(lambda text: pa.compress(text, CODEC, asbytes=True))


def _text(body: bytes, n_bytes: int) -> bytes:
    return pa.decompress(body, n_bytes, CODEC, asbytes=True)


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows in portions of about BATCH_BYTES: the rows, their joined bytes and sizes."""
    for batch in batches:
        packed = "n_bytes" in batch
        sizes = batch["n_bytes"].to_numpy(np.int64) if packed else np.array([len(t) for t in batch["body"]], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            body = batch["body"].iloc[a:b]
            yield batch.iloc[a:b], np.frombuffer(b"".join(map(_text, body, sizes[a:b].tolist()) if packed else body), np.uint8), sizes[a:b]


def _column(rows: pd.DataFrame, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name] if name == "key" else map(zlib.decompress, rows[name])), kind)


def _first_of(keys: tuple[np.ndarray, ...], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by keys and document; where a new key begins."""
    order = np.lexsort((doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return order, new


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``<id>, n_bytes, n_removed, n_spans, kept binary`` for every row.

    Texts are UTF-8 bytes; null counts as empty.  Strings are judged on the input, so what
    an earlier document loses still counts as its own.  Repeats within one document
    stay.  Ids must be unique whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    buckets = max(64, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # a string has this many bytes before its anchor, or more than the others from there on
    half = (length - gram) // 2

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, sizes in _batches(batches):
            text, _, _, _, key = units(data, sizes, length, gram)
            order, new = _first_of((key,), text)
            key, doc = key[order], rows["doc"].to_numpy(np.int64)[text[order]]
            number = np.cumsum(new) - 1
            fresh_doc = np.concatenate([[False], (doc[1:] != doc[:-1]) & ~new[1:]]) if len(doc) else new
            several = np.bincount(number, fresh_doc, int(new.sum())) > 0
            # an anchor of several documents is answered here; one entry tells the other tasks
            mine = np.flatnonzero(new | several[number] & np.concatenate([[True], doc[1:] != doc[:-1]]) if len(doc) else new)
            mine = mine[np.argsort(order[mine])]  # documents in turn take less room
            state = np.where(new, np.where(several[number], 1, 0), 2).astype(np.int8)
            bucket, short = _address(key[mine], buckets)
            yield _pack(bucket, key=short, doc=doc[mine], state=state[mine])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        key, doc, state = _column(rows, "key", np.uint32), _column(rows, "doc", np.int64), _column(rows, "state", np.int8)
        _, number = np.unique(key, return_inverse=True)
        times = np.bincount(number, np.where(state == 0, 1, 2))
        hit = times[number] > 1
        return pd.DataFrame({"doc": doc[hit], "key": key[hit].view(np.int32)})

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, sizes in _batches(batches):
            if rows["keys"].isna().all():
                continue
            text, first, last, at, key = units(data, sizes, length, gram)
            # a key counts for its own document only
            wanted = np.concatenate([np.asarray(k, np.int32).view(np.uint32) | np.uint64(i << 32) for i, k in enumerate(rows["keys"]) if k is not None])
            hit = np.isin(text.astype(np.uint64) << np.uint64(32) | key.astype(np.uint32), wanted)
            text, first, last, at, key = text[hit], first[hit], last[hit], at[hit], key[hit]
            if not len(text):
                continue
            prefix, end = PrefixHash(data), last + length
            whole = prefix.ranges(first, end)
            doc = rows["doc"].to_numpy(np.int64)[text]
            order, new = _first_of((whole, key), doc)
            head = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            begin, size = first - (np.cumsum(sizes) - sizes)[text], end - first
            # a unit whose hash alone equals that of an earlier document's is sent like any other
            known = doc[order] > doc[head]
            known[known] = same_bytes(data, first[order[known]], first[head[known]], size[order[known]])
            repeat, sent = order[known], np.sort(order[~known])
            bucket, short = _address(key[sent], buckets)
            unit = np.empty(len(sent), UNIT)
            unit["anchor"], unit["whole"] = short, whole[sent]
            unit["left"] = _beside(prefix, at[sent] - half, at[sent], (at - first)[sent] >= half)
            unit["right"] = _beside(prefix, at[sent], at[sent] + length - half + 1, (end - at)[sent] > length - half)
            yield _pack(bucket, key=unit, doc=doc[sent], begin=begin[sent].astype(np.int32), size=size[sent].astype(np.int32))
            if len(repeat):  # settled here: ranges without a unit
                done = _merge_ranges(pd.DataFrame({"doc": doc[repeat], "begin": begin[repeat], "end": (begin + size)[repeat]}))
                doc, begin, end = (done[name].to_numpy() for name in ("doc", "begin", "end"))
                ready = _pack(doc.astype(np.uint64) % np.uint64(buckets), doc=doc, begin=begin.astype(np.int32), size=(end - begin).astype(np.int32))
                yield ready.assign(key=b"")

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows["key"].map(len) == 0
        ready, rows = rows[done], rows[~done]
        unit, doc = _column(rows, "key", UNIT), _column(rows, "doc", np.int64)
        begin, size = _column(rows, "begin", np.int32).astype(np.int64), _column(rows, "size", np.int32)
        order, new = _first_of((size, unit["whole"], unit["anchor"]), doc)
        smallest = doc[order[np.flatnonzero(new)]][np.cumsum(new) - 1] if len(order) else doc
        later, lone = order[doc[order] > smallest], order[doc[order] == smallest]
        ranges = pd.DataFrame({"doc": doc[later], "begin": begin[later], "end": (begin + size)[later]})
        start = _column(ready, "begin", np.int32).astype(np.int64)
        ranges = pd.concat([ranges, pd.DataFrame({"doc": _column(ready, "doc", np.int64), "begin": start, "end": start + _column(ready, "size", np.int32)})])
        # distinct units that may have a string in common with another document's
        key = unit["anchor"][lone]
        lone = lone[_met(key, unit["left"][lone], doc[lone]) | _met(key, unit["right"][lone], doc[lone])]
        open_ = pd.DataFrame({"doc": doc[lone], "span": ~_span(begin[lone], (begin + size)[lone])})
        return pd.concat([_spans(ranges), open_])

    def differing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, sizes in _batches(batches):
            spans = [np.zeros(0, np.int64) if s is None else ~np.asarray(s, np.int64)[np.asarray(s) < 0] for s in rows["spans"]]
            count, span = np.array([len(s) for s in spans]), np.concatenate(spans)
            if not len(span):
                continue
            begin, end = _ends(span)
            size, first = end - begin, begin + np.repeat(np.cumsum(sizes) - sizes, count)
            ahead = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(2 * length, np.uint8)), 2 * length)
            inside = np.arange(2 * length) < size[:, None]
            block = ahead[first] * inside
            _, first, _, at, key = units(block[inside], size, length, gram)  # each of these texts is one unit
            bucket, short = _address(key, buckets)
            yield _pack(bucket, key=short, doc=np.repeat(rows["doc"].to_numpy(np.int64), count), begin=begin.astype(np.int32),
                        size=size.astype(np.int16), anchor=(at - first).astype(np.int16), bytes=block)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        doc, begin = _column(rows, "doc", np.int64), _column(rows, "begin", np.int32).astype(np.int64)
        size, anchor = _column(rows, "size", np.int16).astype(np.int64), _column(rows, "anchor", np.int16).astype(np.int64)
        data = _column(rows, "bytes", np.uint8).reshape(-1, 2 * length)[np.arange(2 * length) < size[:, None]]
        _, group = np.unique(_column(rows, "key", np.uint32), return_inverse=True)
        unit, start = repeats(data, np.cumsum(size) - size, size, anchor, group, doc, length)
        at = begin[unit] + start
        return _spans(pd.DataFrame({"doc": doc[unit], "begin": at, "end": at + length}))

    def cut(body: pd.Series, n_bytes: pd.Series, *spans: pd.Series) -> pd.DataFrame:
        out = []
        for packed, size, *found in zip(body, n_bytes, *spans):
            text, drop = _text(packed, size), np.zeros(size + 1, np.int32)
            for some in found:
                if some is not None and len(some):
                    begin, end = _ends(np.asarray(some, np.int64)[np.asarray(some) >= 0])
                    np.add.at(drop, begin, 1)
                    np.add.at(drop, end, -1)
            gone = np.cumsum(drop)[:-1] > 0
            spans_ = int((np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1).sum())
            out.append((int(gone.sum()), spans_, np.frombuffer(text, np.uint8)[~gone].tobytes() if spans_ else text))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    def by_doc(spans: DataFrame, name: str) -> DataFrame:
        return spans.groupBy("doc").agg(F.collect_list("span").alias(name))

    sent = texts.mapInPandas(anchors, "bucket long, key binary, doc binary, state binary")
    keys = sent.groupBy("bucket").applyInPandas(shared, "doc long, key int").groupBy("doc").agg(F.collect_list("key").alias("keys"))
    # outer joins here and below: all of them then read the same shuffled texts
    packed = texts.select("doc", F.octet_length("body").cast("long").alias("n_bytes"), F.pandas_udf(_compressed, "binary")("body").alias("body"))
    hashes = packed.join(keys, "doc", "left").mapInPandas(hashed, "bucket long, key binary, doc binary, begin binary, size binary")
    settled = by_doc(hashes.groupBy("bucket").applyInPandas(settle, "doc long, span long"), "spans")
    unlike = packed.join(settled, "doc", "left").mapInPandas(
        differing, "bucket long, key binary, doc binary, begin binary, size binary, anchor binary, bytes binary")
    compared = by_doc(unlike.groupBy("bucket").applyInPandas(compare, "doc long, span long"), "more")
    apply = F.pandas_udf(cut, "n_removed long, n_spans long, kept binary")
    return (packed.join(settled, "doc", "left").join(compared, "doc", "left").withColumn("cut", apply("body", "n_bytes", "spans", "more"))
            .select(F.col("doc").alias(id_col), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept"))


def _span(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Begin and end of a range in one number; the complement stands for a range that is still to be compared."""
    return begin << 32 | end


def _ends(span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return span >> 32, span & 0xFFFFFFFF


def _spans(ranges: pd.DataFrame) -> pd.DataFrame:
    merged = _merge_ranges(ranges)
    return pd.DataFrame({"doc": merged["doc"], "span": _span(merged["begin"].to_numpy(), merged["end"].to_numpy())})


def _merge_ranges(ranges: pd.DataFrame) -> pd.DataFrame:
    """Join touching ranges of each document."""
    if not len(ranges):
        return ranges.astype("int64")
    r = ranges.sort_values(["doc", "begin", "end"])
    doc, begin = r["doc"].to_numpy(np.int64), r["begin"].to_numpy(np.int64)
    far = r.groupby("doc")["end"].cummax().to_numpy(np.int64)
    new = np.append(True, (doc[1:] != doc[:-1]) | (begin[1:] > far[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(r) - 1)
    return pd.DataFrame({"doc": doc[new], "begin": begin[new], "end": far[last]})


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 bytes and more that an earlier document holds, removed from all documents."""
    cut = remove_repeats(read_table(spark, base_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
