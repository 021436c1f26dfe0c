"""Toxic spans by a linear-chain conditional random field.

Tokens carry one of two tags, toxic or not.  The field scores a token by weights of its
spelling (whole word and leading letters) and each pair of neighbouring tags by a
transition weight.  Training needs labelled tokens, while the corpus labels whole
documents: a token of a toxic document is labelled toxic when its spelling occurs in many
different contexts of toxic documents and hardly ever in clean ones.  Contexts are told
apart by the preceding word, so copies of one document do not count as evidence.

Forward-backward marginals give each token's probability.  Their sum, through a logistic
curve fitted on the labelled documents, is the document's score; runs of probable tokens
are the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.tables import hash_order, id_remainder, read_table

TOKEN = re.compile(r"\w+")
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 1200
PREFIXES = (3, 5, 7)
#: A spelling marks toxic tokens from so many documents on, and this share of the toxic ones.
MIN_CONTEXTS = 6
MIN_SHARE = 0.003
MIN_RATIO = 8.0
LANE = 128
CACHE_WORDS = 300_000
BATCH_CHARS = 4_000_000


def spellings(word: str) -> list[str]:
    """Features of a word: itself, and its first letters followed by a star."""
    word = word.lower()
    return [word, *[word[:k] + "*" for k in PREFIXES if len(word) > k]]


def _messages(u: np.ndarray, start: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Odds of tag 1 against 0 at each position given what precedes, own emission included.

    The step ``odds -> e**u * (a01 + a11 * odds) / (a00 + a10 * odds)`` composes like a 2x2
    matrix.  The sequence is cut into lanes; their matrices are built side by side, chained,
    and then every lane runs again from its exact entry odds.
    """
    n = len(u)
    lanes = -(-n // LANE)
    e = np.ones(lanes * LANE)
    e[:n] = np.exp(u)
    first = np.zeros(lanes * LANE, bool)
    first[:n] = start
    e, first = np.ascontiguousarray(e.reshape(lanes, LANE).T), np.ascontiguousarray(first.reshape(lanes, LANE).T)
    p, q, r, s = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)  # odds -> (p*odds + q) / (r*odds + s)
    for t in range(LANE):
        p, q, r, s = e[t] * (a[0, 1] * r + a[1, 1] * p), e[t] * (a[0, 1] * s + a[1, 1] * q), a[0, 0] * r + a[1, 0] * p, a[0, 0] * s + a[1, 0] * q
        if first[t].any():
            p, r = np.where(first[t], 0.0, p), np.where(first[t], 0.0, r)
            q, s = np.where(first[t], e[t], q), np.where(first[t], 1.0, s)
        if t % 8 == 7:
            size = p + q + r + s
            p, q, r, s = p / size, q / size, r / size, s / size
    entry, odds = np.empty(lanes), 1.0
    for k, (pk, qk, rk, sk) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        entry[k] = odds
        odds = (pk * odds + qk) / (rk * odds + sk)
    out, odds = np.empty((LANE, lanes)), entry
    for t in range(LANE):
        odds = np.where(first[t], e[t], e[t] * (a[0, 1] + a[1, 1] * odds) / (a[0, 0] + a[1, 0] * odds))
        out[t] = odds
    return out.T.reshape(-1)[:n]


def marginals(u: np.ndarray, start: np.ndarray, log_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at each token, and expected counts of the four tag pairs.

    ``u`` holds emission log-odds of concatenated sequences; ``start`` marks their first tokens.
    """
    if not len(u):
        return np.zeros(0), np.zeros((2, 2))
    a = np.exp(log_a)
    u = np.clip(u, -25, 25)
    forward = _messages(u, start, a)
    end = np.roll(start, -1)
    end[-1] = True
    backward = _messages(u[::-1], end[::-1], a.T)[::-1]
    odds = forward * backward * np.exp(-u)
    inner = ~start[1:]
    left, right = forward[:-1][inner], backward[1:][inner]
    cells = np.stack([np.full(len(left), a[0, 0]), a[0, 1] * right, a[1, 0] * left, a[1, 1] * left * right])
    return odds / (1 + odds), (cells / cells.sum(0)).sum(1).reshape(2, 2)


@dataclass
class ToxicityModel:
    """Weights by spelling, transition log-weights and the document curve."""

    weights: dict[str, float]
    bias: float
    transitions: np.ndarray
    curve: np.ndarray

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in spellings(word))

    def score(self, texts: list[str], cache: dict[str, float]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Score and offending ``(start, end)`` character spans of each text."""
        words = [TOKEN.findall(t) for t in texts]
        if len(cache) > CACHE_WORDS:
            cache.clear()
        for w in {w for ws in words for w in ws}.difference(cache):
            cache[w] = self.emission(w)
        sizes = np.array([len(ws) for ws in words], dtype=np.int64)
        u = np.fromiter((cache[w] for ws in words for w in ws), float, int(sizes.sum()))
        start = np.zeros(len(u), bool)
        begins = np.cumsum(sizes) - sizes
        start[begins[sizes > 0]] = True
        p, _ = marginals(u, start, self.transitions)
        total = np.concatenate([[0.0], np.cumsum(p)])
        mass = total[begins + sizes] - total[begins]
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for k in np.unique(np.searchsorted(begins, np.flatnonzero(p > 0.5), side="right") - 1):
            for hit, m in zip(p[begins[k]:begins[k] + sizes[k]] > 0.5, TOKEN.finditer(texts[k])):
                if hit:
                    spans[k].append((m.start(), m.end()))
        return self.document_score(mass, sizes), spans

    def document_score(self, mass: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Score from the expected number of toxic tokens and the text's length.

        A text is at most as likely to hold a toxic token as it is expected to hold, so the
        curve, which is learned on longer texts, cannot make a short or empty one look toxic.
        """
        curve = 1 / (1 + np.exp(-np.clip(_curve_inputs(mass, tokens) @ self.curve, -30, 30)))
        return np.clip(mass, 0, curve)


def _curve_inputs(mass: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.stack([np.log(np.maximum(mass, 0) + 0.01), np.log(tokens + 1.0), np.ones(len(mass))], 1)


def _spread(feature: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
    """For each feature, the number of different ``other`` values it occurs with."""
    pairs = np.unique(feature.astype(np.int64) << 32 | other)
    return np.bincount(pairs >> 32, minlength=n)


def mark_words(vocabulary: list[str], ids: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of the vocabulary mark toxic tokens, from document labels alone.

    A spelling's evidence is the number of documents or of preceding words it occurs with,
    whichever is smaller: neither one long document nor many copies of a passage can
    make a word look toxic.
    """
    before = np.concatenate([[-1], ids[:-1]]) + 1
    bad = toxic[doc]
    n_bad, n_clean = int(toxic.sum()), int((~toxic).sum())
    marked = np.zeros(len(vocabulary), bool)
    for k in (None, *PREFIXES):
        names: dict[str, int] = {}
        of_word = np.array([names.setdefault(w if k is None else w[:k], len(names)) for w in vocabulary], dtype=np.int64)
        token = of_word[ids]
        evidence = np.minimum(_spread(token[bad], doc[bad], len(names)), _spread(token[bad], before[bad], len(names)))
        clean = _spread(token[~bad], doc[~bad], len(names))
        enough = evidence >= max(MIN_CONTEXTS, MIN_SHARE * n_bad)
        marked |= (enough & (evidence * (n_clean + 1) >= MIN_RATIO * (clean + 0.1) * (n_bad + 1)))[of_word]
    return marked


def fit(texts: list[str], toxic: np.ndarray, steps: int = 35, penalty: float = 1e-6) -> ToxicityModel:
    """Train the field on whole labelled documents by full-batch gradient ascent."""
    toxic = np.asarray(toxic, bool)
    vocabulary: dict[str, int] = {}
    # one text at a time: only word numbers stay, not the words of all texts
    words = [np.fromiter((vocabulary.setdefault(m[0].lower(), len(vocabulary)) for m in TOKEN.finditer(t or "")), np.int32) for t in texts]
    ids = np.concatenate([np.zeros(0, np.int32), *words])
    sizes = np.array([len(ws) for ws in words], dtype=np.int64)
    doc = np.repeat(np.arange(len(words)), sizes)
    start = np.zeros(len(ids), bool)
    start[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    marked = mark_words(list(vocabulary), ids, doc, toxic) if len(ids) else np.zeros(0, bool)
    y = marked[ids] & toxic[doc]
    # spellings of a single word add nothing to that word's other spellings
    common = Counter(f for w in vocabulary for f in spellings(w))
    names = {f: i for i, f in enumerate(f for f, c in common.items() if c > 1 or f in vocabulary and marked[vocabulary[f]])}
    pairs = np.array([(i, names[f]) for w, i in vocabulary.items() for f in spellings(w) if f in names], dtype=np.int64).reshape(-1, 2)
    weight, bias, log_a = np.zeros(len(names)), -3.0, np.zeros((2, 2))
    speed, speed_b, speed_a = np.full(len(names), 1e-3), 1e-3, np.full((2, 2), 1e-3)
    inner = ~start[1:]
    pair_counts = np.bincount(2 * y[:-1][inner] + y[1:][inner], minlength=4).reshape(2, 2) if len(y) else np.zeros((2, 2))
    n = max(1, int(y.sum()))
    for _ in range(steps if len(ids) else 0):
        by_word = bias + np.bincount(pairs[:, 0], weight[pairs[:, 1]], len(vocabulary))
        p, expected = marginals(by_word[ids], start, log_a)
        slope_word = np.bincount(ids, y - p, len(vocabulary)) / n
        gradient = np.bincount(pairs[:, 1], slope_word[pairs[:, 0]], len(names)) - penalty * weight
        speed += gradient**2
        weight += gradient / np.sqrt(speed) * 0.4
        g = slope_word.sum()
        speed_b += g * g
        bias += g / np.sqrt(speed_b) * 0.4
        g = (pair_counts - expected) / n
        g[0, 0] = 0.0  # one cell is free: only ratios matter
        speed_a += g * g
        log_a += g / np.sqrt(speed_a) * 0.2
    model = ToxicityModel({f: float(weight[i]) for f, i in names.items() if abs(weight[i]) > 1e-3}, float(bias), log_a, np.zeros(3))
    by_word = bias + np.bincount(pairs[:, 0], weight[pairs[:, 1]], len(vocabulary))
    p, _ = marginals(by_word[ids], start, log_a)
    mass = np.bincount(doc, p, len(texts))
    model.curve = _fit_curve(_curve_inputs(mass, sizes)[sizes > 0], toxic[sizes > 0])
    return model


def _fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by damped Newton steps with a small ridge."""
    theta, ridge = np.zeros(x.shape[1]), 1e-2
    for _ in range(40):
        s = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (toxic - s) - ridge * theta
        hessian = (x * (s * (1 - s))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, gradient)
        theta = theta + step * min(1.0, 2.0 / (np.abs(step).max() + 1e-9))
    return theta


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on a repeatable sample of at most ``per_class`` labelled documents of each class.

    ``docs`` holds ``doc_id, text``; ``labels`` holds ``doc_id, toxic``.  Rows held out must
    be removed from ``labels`` before.
    """
    order = hash_order(F.col("doc_id"), "toxicity")
    ids = None
    for y in (0, 1):
        drawn = labels.where(F.col("toxic") == y).select("doc_id", "toxic").orderBy(order, "doc_id").limit(per_class)
        ids = drawn if ids is None else ids.unionByName(drawn)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").toPandas().sort_values("doc_id")
    return fit([t or "" for t in sample["text"]], sample["toxic"].to_numpy())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column ``struct(score double, spans array<struct(start int, end int)>)`` of a text column.

    Null and empty texts have no token that could be toxic and score 0.
    """
    cache: dict[str, float] = {}

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def apply(texts: pd.Series) -> pd.DataFrame:
        scores, spans, batch, chars = [], [], [], 0
        values = texts.fillna("").tolist()
        for i, t in enumerate(values):
            batch.append(t)
            chars += len(t)
            if chars >= BATCH_CHARS or i == len(values) - 1:
                s, where = model.score(batch, cache)
                scores.append(s)
                spans.extend([[{"start": a, "end": b} for a, b in w] for w in where])
                batch, chars = [], 0
        return pd.DataFrame({"score": np.concatenate(scores) if scores else np.zeros(0), "spans": spans})

    return apply(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw a fifth of the labels."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    model = train(docs, read_table(spark, base_dir, "labels", "doc_id", "toxic").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"),
                         (F.col("t.score") >= 0.5).cast("int").alias("predicted"), F.col("t.spans").alias("spans"))
