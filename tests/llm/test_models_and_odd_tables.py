"""Gradients against finite differences, the mix against a plain loop, and operators on tables without rows.

All rows are made up for these tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwise.llm import html_text, language_id, language_model, recurrent, repeated_text, source_mix, toxicity, vector_search


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(4)
    cell = recurrent.new_cell(rng, 5, 3)
    cell.inner += rng.normal(0, 0.3, 3).astype(np.float32)
    codes, start = rng.integers(0, 5, (6, 4)), rng.normal(0, 0.3, (4, 3)).astype(np.float32)
    fresh, pull = rng.random((6, 4)) < 0.2, rng.normal(0, 1, (6, 4, 3)).astype(np.float32)

    def loss() -> float:
        return float((cell.run(codes, start, fresh)[0].astype(float) * pull).sum())

    _, trace = cell.run(codes, start, fresh, keep=True)
    for values, slopes in zip(cell.parameters(), cell.gradient(codes, trace, pull, fresh)):
        for place in np.ndindex(values.shape):
            kept = values[place]
            values[place] = kept + 1e-2
            above = loss()
            values[place] = kept - 1e-2
            found = (above - loss()) / 2e-2
            values[place] = kept
            assert slopes[place] == pytest.approx(found, abs=2e-2, rel=2e-2)


def plain_targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Share 150% of all words by weight; what exceeds twice a source is shared again among the others."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        free = [name for name in names if name not in full]
        level = (left - sum(2 * sizes[name] for name in full)) / sum(weight[name] for name in free) if free else 0
        over = {name for name in free if level * weight[name] > 2 * sizes[name]}
        if not over:
            return {name: 2 * sizes[name] if name in full else level * weight[name] for name in names}
        full |= over


def test_tilt_meets_the_targets_of_a_plain_loop(spark):
    rng = np.random.default_rng(8)
    sources = ["b", "a", "é", None, "c", "Z", "tiny"]
    rows = [(sources[i % 6], int(size), 1 + i % 3) for i, size in enumerate(rng.lognormal(4, 1.5, 600))] + [("tiny", 3, 1), ("tiny", 0, 5)]
    sizes = spark.createDataFrame(rows, "source string, size long, n long").groupBy("source", "size").agg(F.sum("n").alias("n"))
    solved = {r.source: r for r in source_mix.balance(sizes, source_mix.source_targets(sizes)).collect()}
    words = {name: sum(size * n for source, size, n in rows if source == name) for name in sources}
    assert {name: r.target for name, r in solved.items()} == pytest.approx(plain_targets(words))
    assert any(r.tilt is None for r in solved.values()) and sum(r.tilt is not None for r in solved.values()) > 2
    for name, r in solved.items():
        taken = sum(size * n * (2 if r.tilt is None else 2 / (1 + np.exp(-r.tilt * size))) for source, size, n in rows if source == name)
        assert taken == pytest.approx(r.target, rel=1e-4)


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, toxic int")
    some = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "doc_id long, text string")
    spoken = language_id.train(docs)  # nothing was learned: every text is of unknown language
    assert {(r.f.lang, r.f.score) for r in some.select(language_id.language(F.col("text"), spoken).alias("f")).collect()} == {("und", 0.0)}
    assert docs.select(language_id.language(F.col("text"), spoken)).count() == 0
    clean = toxicity.train(docs, docs.select("doc_id", "toxic"))
    assert docs.select(toxicity.toxicity(F.col("text"), clean)).count() == 0
    assert all(0 <= r.t.score < 0.5 for r in some.select(toxicity.toxicity(F.col("text"), clean).alias("t")).collect())
    counts = language_model.count_tokens(docs)
    model = language_model.train(docs, counts)
    assert language_model.score(docs, model, counts).count() == 0
    assert [r.n_known for r in language_model.score(some, model, counts).collect()] == [0, 0, 0]
    assert repeated_text.remove_repeats(docs).count() == 0
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, vectors).count() == 0
