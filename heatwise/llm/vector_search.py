"""Approximate nearest neighbours by an adaptive scan over vector dimensions.

Vectors are grouped into lists around centroids, and a query is compared only with the
lists nearest to it: a number that suits most queries, and more where these lists are too
small to hold enough neighbours.  Inside a list the scan is adaptive: all vectors are turned by one
random rotation, after which any leading block of columns estimates the whole distance.
The scan adds one block of columns at a time and after each tests whether a candidate can
still be among the nearest; most are abandoned after a fraction of the dimensions.

Nearness is the largest inner product.  One extra column makes all vectors equally long,
which turns it into the smallest distance without changing the order.

Copies are merged first: of equal vectors only as many ids as a query can return are kept,
and equal queries are searched once.  Long lists are cut into parts, so no task grows with
the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwise.llm.tables import draw, read_table
from heatwise.session import cut_lineage

NEIGHBOURS = 20
QUERY_STRIDE = 20
#: Vectors that centroids are fitted on, at most; all vectors are indexed.
SAMPLE_VECTORS = 20_000
MAX_LISTS = 4096
#: Share of true neighbours that must lie in the lists a query visits, measured on the sample.
TARGET_RECALL = 0.97
TRIAL_QUERIES = 400
BLOCK = 16
#: Width of the confidence band of the test that abandons a candidate.
CONFIDENCE = 2.1
PART_ROWS = 8192


@dataclass
class Index:
    """Centroids of the lists, the rotation, and the length all vectors are brought to."""

    centroids: np.ndarray
    rotation: np.ndarray
    length: float
    probes: int = 1

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the column that makes them equally long."""
        x = vectors / self.length
        return np.concatenate([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))[:, None]], 1)

    def nearest_lists(self, points: np.ndarray, count: int) -> np.ndarray:
        distance = (self.centroids**2).sum(1) - 2 * points @ self.centroids.T
        count = min(count, distance.shape[1])
        near = np.argpartition(distance, count - 1, axis=1)[:, :count]
        return np.take_along_axis(near, np.take_along_axis(distance, near, 1).argsort(1, kind="stable"), 1)

    def visits(self, points: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """Lists each point visits, nearest first: ``probes``, and more until they hold ``least`` vectors."""
        near = self.nearest_lists(points, self.probes)
        out = list(near)
        short = np.flatnonzero(sizes[near].sum(1) < least)
        every = self.nearest_lists(points[short], len(sizes))
        for i, lists, before in zip(short, every, (np.cumsum(sizes[every], 1) < least).sum(1)):
            out[i] = lists[:before + 1]
        return out


def usable(vector: Column) -> Column:
    """Vectors that take part: not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_index(vectors: DataFrame, count: int, recall: float = TARGET_RECALL, seed: int = 3, rounds: int = 10) -> Index | None:
    """Fit lists on a repeatable sample of ``id, vector``; None without vectors."""
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest, rows = vectors.agg(F.max(F.sqrt(squared)), F.count(F.lit(1))).first()
    if not rows:
        return None
    sample = draw(vectors, "id", "vectors", SAMPLE_VECTORS, rows).toPandas()
    index = Index(np.zeros((1, 1)), np.zeros((1, 1)), float(longest) * (1 + 1e-12))
    points = index.place(np.stack(sample["vector"]).astype(float))
    rng = np.random.default_rng(seed)
    lists = max(1, min(MAX_LISTS, math.isqrt(rows), len(points)))
    index.centroids = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(rounds):
        nearest = index.nearest_lists(points, 1)[:, 0]
        sums = np.zeros_like(index.centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=lists)
        index.centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centroids)
    index.probes = _probes_for(index, points, count, recall)
    index.rotation = np.linalg.qr(rng.normal(size=(points.shape[1], points.shape[1])))[0]
    return index


def _probes_for(index: Index, points: np.ndarray, count: int, recall: float) -> int:
    """Lists to visit so that the wanted share of trial neighbours is found.

    Neighbours within the sample are farther away than those in the whole table, so the
    number errs on the safe side.
    """
    trial = points[:TRIAL_QUERIES]
    near = np.argsort(-(trial @ points.T), axis=1, kind="stable")[:, 1:count + 1]
    home = index.nearest_lists(points, 1)[:, 0]
    place = index.nearest_lists(trial, len(index.centroids)).argsort(1)  # visiting order of each list
    visits = np.sort(np.take_along_axis(place, home[near], 1).ravel())
    return int(visits[min(len(visits) - 1, int(recall * len(visits)))]) + 1 if len(visits) else 1


def scan(index: Index, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest ``count`` vectors of one list part for each query: query number, id, inner product.

    Every query gets that many if the part has them.
    """
    points, targets = index.place(vectors) @ index.rotation, index.place(queries * (index.length / np.linalg.norm(queries, axis=1))[:, None]) @ index.rotation
    width = points.shape[1]
    # a first handful, measured in full, gives each query its limit
    first = min(len(points), 4 * count)
    limit = np.full(len(queries), np.inf)
    sure = np.zeros((len(queries), len(points)), bool)  # those that set the limit are never abandoned
    if first >= count:
        head = np.maximum(2 - 2 * targets @ points[:first].T, 0)
        best = np.argpartition(head, count - 1, axis=1)[:, :count]
        limit = np.take_along_axis(head, best, 1).max(1)
        np.put_along_axis(sure, best, True, 1)
    sure = sure.ravel()
    row, column = np.divmod(np.arange(len(queries) * len(points)), len(points))
    partial = np.zeros(len(row))
    for begin in range(0, width, BLOCK):
        end = min(begin + BLOCK, width)
        a, b = targets[:, begin:end], points[:, begin:end]
        if begin == 0:
            partial = ((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T).ravel()
        else:
            partial = partial + ((a[row] - b[column])**2).sum(1)
        share = end / width
        band = 1.0 if end == width else (1 + CONFIDENCE / math.sqrt(end))**2 * share
        near = sure | (partial <= limit[row] * band + 1e-9)
        row, column, partial, sure = row[near], column[near], partial[near], sure[near]
    product = np.einsum("ij,ij->i", queries[row], vectors[column])
    order = np.lexsort((ids[column], -product, row))
    row, column, product = row[order], column[order], product[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    best = rank < count
    return row[best], ids[column[best]], product[best]


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = NEIGHBOURS,
            recall: float = TARGET_RECALL) -> DataFrame:
    """The ``count`` nearest vectors of each query: ``query_id, rank, <id>, score``.

    A query is never its own neighbour; ties go to the smaller id.  Unusable vectors (see
    :func:`usable`) take no part on either side, nor do vectors whose dimension differs
    from that of most others.  ``score`` is the inner product in double precision.
    """
    def prepare(table: DataFrame) -> DataFrame:
        wide = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return wide.where(usable(F.col("vector")))

    spark = vectors.sparkSession
    table, asked = prepare(vectors), prepare(queries)
    common = table.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    if common is None:
        return empty
    table, asked = table.where(F.size("vector") == common["d"]), asked.where(F.size("vector") == common["d"])
    # one id more than asked for, as a query may meet itself
    keep = count + 1
    copies = Window.partitionBy("vector").orderBy("id")
    table = table.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= keep).select("id", "vector")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("query"))
    members = asked.join(distinct, "vector").select("id", "query")

    index = fit_index(table, count, recall)
    if index is None:
        return empty

    @F.pandas_udf("int")
    def home(values: pd.Series) -> pd.Series:
        return pd.Series(index.nearest_lists(index.place(np.stack(values)), 1)[:, 0] if len(values) else [], dtype="int32")

    unit = index.length / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    listed = cut_lineage(table.select("id", "vector", home("vector").alias("list")))
    sizes = np.zeros(len(index.centroids), np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    @F.pandas_udf("array<int>")
    def visited(values: pd.Series) -> pd.Series:
        lists = index.visits(index.place(np.stack(values)), sizes, keep) if len(values) else []
        return pd.Series([x.astype(np.int32) for x in lists], dtype=object)

    probing = cut_lineage(distinct.select("query", "vector", F.explode(visited(F.transform("vector", lambda x: x * unit))).alias("list")))
    # both sides of a long list are cut into parts that meet pairwise
    parts = (listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
             .join(probing.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("query_parts")), "list"))
    salt = F.xxhash64
    left = (listed.join(parts, "list").withColumn("part", F.pmod(salt("id"), F.col("parts")).cast("int"))
            .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1))).select("list", "part", "query_part", "id", "vector"))
    right = (probing.join(parts, "list").withColumn("query_part", F.pmod(salt("query"), F.col("query_parts")).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("list", "part", "query_part", "query", "vector"))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(wanted):
            x, ids = np.stack(candidates["vector"]), candidates["id"].to_numpy()
            q, names = np.stack(wanted["vector"]), wanted["query"].to_numpy()
            step = max(1, 2_000_000 // len(x))
            for at in range(0, len(q), step):
                row, found, product = scan(index, q[at:at + step], x, ids, keep)
                out.append(pd.DataFrame({"query": names[at:at + step][row], "id": found, "score": product}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    cell = ["list", "part", "query_part"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep)
           .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("near")))
    own = members.join(top, "query").select(F.col("id").alias("query_id"), F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, count).alias("near"))
    return (own.select("query_id", F.posexplode("near").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), F.col("hit.score").alias("score")))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty nearest embeddings of every twentieth one, searched among all."""
    vectors = read_table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0))
