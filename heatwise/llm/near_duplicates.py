"""Similarity join of documents on word n-grams (Jaccard), by MinHash banding.

1. Every document gets a MinHash signature of its n-grams, cut into bands.  Band and row
   counts follow from the wanted recall at the threshold.  Documents with equal n-gram sets
   form one class with one representative.
2. Representatives are shuffled on their band hashes.  Each points to the smallest id in its
   band, never to all others, and the components of these links are the candidate clusters:
   every pair that shares a band lies within one.
3. Each cluster is cut into blocks, and every pair of blocks is one task's work: it compares
   the full n-gram sets of all pairs in it and returns, per document, a count of links and a
   component.  No list of pairs is ever written, and none is dropped.
4. Components that share a document are joined into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.components import components
from heatwise.llm.hashing import PrefixHash, mix
from heatwise.llm.tables import by_key, read_table
from heatwise.session import cut_lineage

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 192
BATCH_BYTES = 1_000_000
BLOCK = 256
COLUMNS = 4096
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def choose_bands(threshold: float, recall: float = RECALL, most: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: as many rows as the hash budget allows at the wanted recall."""
    best = (most, 1)
    for rows in range(1, most + 1):
        chance = threshold**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of all texts, and how many each text has.

    Words stand between ASCII white space.  A text with fewer words than ``words`` has one
    n-gram of all of them; one without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = ~SPACE[data]
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    count = np.diff(np.searchsorted(begin, np.concatenate([[0], np.cumsum(sizes)])))
    word = np.concatenate([mix(PrefixHash(data).ranges(begin, end)), np.zeros(words, np.uint64)])
    grams = np.where(count > 0, np.maximum(1, count - words + 1), 0)
    first = np.repeat(np.cumsum(count) - count - (np.cumsum(grams) - grams), grams) + np.arange(grams.sum())
    last = np.repeat(np.cumsum(count), grams)  # words past the text's end count as none
    total = np.zeros(len(first), np.uint64)
    for k in range(words):
        total = total * np.uint64(0x2545F4914F6CDD1D) + np.where(first + k < last, word[first + k], np.uint64(0))
    return mix(total), grams


def signatures(texts: list[bytes], bands: int, rows: int, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts that have n-grams, their band hashes, and a 128-bit fingerprint of their n-gram sets."""
    grams, count = shingles(texts, words)
    has = np.flatnonzero(count)
    starts = (np.cumsum(count) - count)[has]
    if not len(has):
        return has, np.zeros((0, bands), np.int64), np.zeros((0, 2), np.int64)
    seeds = np.random.default_rng(23).integers(1, 2**63, (bands * rows, 2), dtype=np.uint64)
    out = np.zeros((len(has), bands), np.uint64)
    for k, (a, b) in enumerate(seeds):
        smallest = np.minimum.reduceat((grams ^ a) * (b | np.uint64(1)), starts)
        out[:, k // rows] = mix(out[:, k // rows] * np.uint64(31) + smallest + np.uint64(k // rows))
    # repeated n-grams count once in a set
    owner = np.repeat(np.arange(len(has)), count[has])
    order = np.lexsort((grams, owner))
    g, o = grams[order], owner[order]
    fresh = np.concatenate([[True], (g[1:] != g[:-1]) | (o[1:] != o[:-1])])
    g, edges = g[fresh], np.searchsorted(o[fresh], np.arange(len(has)))
    prints = np.stack([np.add.reduceat(mix(g + np.uint64(s)), edges) for s in (1, 2)], 1)
    return has, out.view(np.int64), prints.view(np.int64)


def compare(texts: list[bytes], block: np.ndarray, copies: np.ndarray, across: bool, threshold: float, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Links and component (smallest position) of every text among those given.

    With ``across``, only pairs from different blocks count.
    """
    grams, count = shingles(texts, words)
    owner = np.repeat(np.arange(len(texts)), count)
    order = np.lexsort((owner, grams))
    g, o = grams[order], owner[order]
    fresh = np.concatenate([[True], (g[1:] != g[:-1]) | (o[1:] != o[:-1])])[:len(g)]
    g, o = g[fresh], o[fresh]
    size = np.bincount(o, minlength=len(texts))
    _, column, times = np.unique(g, return_inverse=True, return_counts=True)
    shared = times > 1
    column, o = (np.cumsum(shared) - 1)[column][shared[column]], o[shared[column]]
    common = np.zeros((len(texts), len(texts)), np.float32)
    edges = np.searchsorted(column, np.arange(0, int(shared.sum()) + COLUMNS, COLUMNS))
    for a, b in zip(edges, edges[1:]):
        part = np.zeros((len(texts), min(COLUMNS, int(column[b - 1] % COLUMNS) + 1)), np.float32)
        part[o[a:b], column[a:b] % COLUMNS] = 1
        common += part @ part.T
    near = common >= threshold * (size[:, None] + size - common) - 1e-6
    near &= size[:, None] > 0
    np.fill_diagonal(near, False)
    if across:
        near &= block[:, None] != block
    component = np.arange(len(texts))
    while True:
        lowest = np.minimum(component, np.where(near, component, len(texts)).min(1, initial=len(texts)))
        lowest = lowest[lowest]
        if (lowest == component).all():
            return (near * copies).sum(1), component
        component = lowest


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, words: int = WORDS,
                    recall: float = RECALL) -> DataFrame:
    """``<id>, class_id, n_links`` for every row.

    ``n_links`` counts the other documents whose similarity reaches ``threshold``, copies
    included.  ``class_id`` is the smallest id among all documents connected by such links;
    a document without links is its own class, and so is one without words (null, empty).
    Ids must be unique whole numbers.
    """
    bands, rows = choose_bands(threshold, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"]]
            ids, sizes = batch["id"].to_numpy(), np.cumsum([len(t) for t in texts])
            cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                has, band, prints = signatures(texts[a:b], bands, rows, words)
                yield pd.DataFrame({"id": ids[a:b][has], "p": prints[:, 0], "q": prints[:, 1], "bands": list(band)})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = cut_lineage(texts.mapInPandas(sign, "id long, p long, q long, bands array<long>"))
    # equal n-gram sets: one representative, the smallest id
    classes = cut_lineage(signed.groupBy("p", "q").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    reps = signed.join(by_key(classes.select(F.col("rep").alias("id"))), "id", "left_semi")
    banded = reps.select(F.col("id").alias("a"), F.explode("bands").alias("band"))
    shared = cut_lineage(banded.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n"))
    clusters = cut_lineage(components(banded.join(by_key(shared), "band").select("a", "b")))

    sizes = cut_lineage(clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    members = clusters.join(by_key(sizes), "component").join(by_key(classes.select(F.col("rep").alias("node"), "copies")), "node")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (texts.join(by_key(members.withColumnRenamed("node", "id")), "id").withColumn("other", other)
             .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "block", "copies", "text"))

    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        ids = cell["id"].to_numpy()
        links, component = compare([t.encode("utf-8", "replace") for t in cell["text"]], cell["block"].to_numpy(), cell["copies"].to_numpy(),
                                   cell["i"].iloc[0] != cell["j"].iloc[0], threshold, words)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "to": ids[component][linked]})

    found = cut_lineage(cells.groupBy("component", "i", "j").applyInPandas(verify, "id long, links long, to long"))
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    result = (classes.join(by_key(links), "rep", "left").join(by_key(groups.withColumnRenamed("node", "rep")), "rep", "left")
              .select("p", "q", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = signed.select("id", "p", "q").join(by_key(cut_lineage(result)), ["p", "q"]).select("id", "class_id", "n_links")
    return (texts.select("id").join(by_key(known), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents", "doc_id", "text"))
