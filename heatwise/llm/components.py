"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.llm.tables import by_key
from heatwise.session import cut_lineage

#: Edges that one task contracts in memory at a time.
EDGES_PER_TASK = 250_000


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges ``a - b``, and the smallest node that each is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[root]


def _contract_portions(portion: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Contract a task's edges, ``portion`` of them at a time."""

    def stars(held: list[pd.DataFrame]) -> pd.DataFrame:
        edges = pd.concat(held)
        return pd.DataFrame(dict(zip(("node", "to"), contract(edges["a"].to_numpy(), edges["b"].to_numpy()))))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= portion:
                yield stars(held)
                held = []
        if held:
            yield stars(held)

    return apply


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """``node, component`` for ``edges(a long, b long)``; a component is named after its smallest node.

    Each round has two steps.  Tasks first contract the edges they hold, a fixed number each,
    to stars.  When that took more than one task, every node then points to its first
    neighbour if that comes before it, and both ends of each edge are replaced by what they
    point to.  Nodes are ranked by themselves, which settles stars around a smallest node at
    once, and in every second round by a new hash, which halves long chains.

    Minima are combined before they are shuffled, so a node with very many edges does no harm.
    Joins shuffle both sides: nothing about single nodes passes through the driver.
    """
    edges = cut_lineage(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    labels, turn = None, 0
    while count := edges.count():
        tasks = -(-count // edges_per_task)
        stars = cut_lineage(edges.coalesce(tasks).mapInPandas(_contract_portions(edges_per_task), "node long, to long"))
        if tasks == 1:
            if labels is None:
                return stars.withColumnRenamed("to", "component")
            labels = _relabel(labels, stars)
            break
        edges = stars.where(F.col("node") != F.col("to")).select(F.col("node").alias("a"), F.col("to").alias("b"))
        target = cut_lineage(_first_neighbours(edges, turn))
        labels = target.withColumnRenamed("to", "component") if labels is None else _relabel(labels, target)
        left, right = target.select(F.col("node").alias("a"), F.col("to").alias("x")), target.select(F.col("node").alias("b"), F.col("to").alias("y"))
        moved = edges.join(by_key(left), "a").join(by_key(right), "b").where(F.col("x") != F.col("y"))
        edges = cut_lineage(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = cut_lineage(labels.groupBy("component").agg(F.min("node").alias("name")))
    return labels.join(by_key(names), "component").select("node", F.col("name").alias("component"))


def _first_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    """``node, to``: each node's first neighbour by this round's rank, or itself if it comes first."""

    def rank(node: str) -> Column:
        return F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)

    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank("b")).alias("near"))
    return first.select("node", F.when(rank("near") < rank("node"), F.col("near")).otherwise(F.col("node")).alias("to"))


def _relabel(labels: DataFrame, target: DataFrame) -> DataFrame:
    """Replace each component by what it points to now."""
    step = target.select(F.col("node").alias("component"), "to")
    return cut_lineage(labels.join(by_key(step), "component", "left").select("node", F.coalesce("to", "component").alias("component")))
