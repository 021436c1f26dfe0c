"""Language identification by a small bidirectional recurrent network over bytes.

A text's UTF-8 bytes are cut into windows.  Two gated recurrent layers read each window,
one forwards and one backwards, and label every byte with a language distribution; the
document's distribution is the normalised mean of its bytes' log-probabilities.  Windows
overlap by a few bytes so that every labelled byte has context on both sides, and
windows of many documents run side by side as rows of one matrix.

The network is trained in numpy by backpropagation through time on
a bounded sample of labelled documents that holds every language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwise.llm.recurrent import Adam, Cell, new_cell
from heatwise.llm.tables import hash_order, id_remainder, read_table

HIDDEN = 8
WINDOW = 192
CONTEXT = 12
#: Labelled documents the network is fitted on, and how many a language gets even if there are very many.
SAMPLE_DOCUMENTS = 3000
LEAST_DOCUMENTS = 20
#: Training windows of each language, at least.
LEAST_WINDOWS = 480
LANES = 1024
BATCH_BYTES = 4_000_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Both directions and the output layer over ``languages``."""

    languages: list[str]
    forward: Cell
    backward: Cell
    output: np.ndarray  # (2H + 1, languages); the last row is the bias

    def label(self, codes: np.ndarray, keep: bool = False):
        """Log-probabilities (T, lanes, languages) of every byte."""
        f, tf = self.forward.run(codes, keep=keep)
        b, tb = self.backward.run(codes[::-1], keep=keep)
        n = f.shape[2]
        logits = f @ self.output[:n]
        logits += b[::-1] @ self.output[n:2 * n]
        logits += self.output[2 * n]
        logits -= logits.max(-1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(-1, keepdims=True))
        return (logits, f, b, tf, tb) if keep else logits

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Language distribution (documents, languages) pooled over all bytes of each text."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ahead, back, doc, own = windows(b"".join(texts), sizes)
        order = np.argsort(-own, kind="stable")  # windows of like length run together
        n = len(self.forward.inner)
        # A byte's normaliser is the same for every language, so it cancels out of the pooled
        # distribution: summing the states first gives the same result as labelling each byte.
        states = np.zeros((len(texts), 2 * n))
        for at in range(0, len(order), LANES):
            part = order[at:at + LANES]
            pooled = np.concatenate([self.forward.pool(np.ascontiguousarray(ahead[part].T), own[part], CONTEXT),
                                     self.backward.pool(np.ascontiguousarray(back[part].T), own[part], CONTEXT)], 1)
            np.add.at(states, doc[part], pooled)
        total = states @ self.output[:2 * n] + sizes[:, None] * self.output[2 * n]
        # neighbouring bytes say much the same, so evidence grows with the root of the length
        total /= np.sqrt(np.maximum(sizes, 1))[:, None]
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def windows(joined: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut concatenated texts into windows, each read in both directions after some context.

    Returns codes forwards and backwards (windows, CONTEXT + WINDOW), the text's number and
    the window's own bytes.  Every byte belongs to one window; context stays in its text.
    """
    count = -(-sizes // WINDOW)
    doc = np.repeat(np.arange(len(sizes)), count)
    begin = np.cumsum(sizes) - sizes
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    own = np.minimum(WINDOW, sizes[doc] - nth * WINDOW)
    data = np.concatenate([np.frombuffer(joined, np.uint8).astype(np.int16), [np.int16(256)]])
    low, high, first = begin[doc][:, None], (begin + sizes)[doc][:, None], (begin[doc] + nth * WINDOW)[:, None]
    step = np.arange(CONTEXT + WINDOW)
    out = []
    for at in (first - CONTEXT + step, first + own[:, None] + CONTEXT - 1 - step):
        out.append(data[np.where((at < low) | (at >= high), len(data) - 1, at)])
    return out[0], out[1], doc, own


def fit(texts: list[str], langs: list[str], hidden: int = HIDDEN, steps: int = 160, lanes: int = 192, length: int = 96,
        rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train by Adam on random windows; languages are drawn equally often, and many of them take more steps."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    by_lang = [[t.encode() for t, x in zip(texts, langs) if x == name and t] for name in names]
    usable = [k for k, group in enumerate(by_lang) if group]
    model = LanguageModel(names, new_cell(rng, 257, hidden), new_cell(rng, 257, hidden), np.zeros((2 * hidden + 1, len(names)), np.float32))
    if len(usable) < 2:
        return model
    steps = max(steps, -(-len(usable) * LEAST_WINDOWS // lanes))
    adam = Adam([*model.forward.parameters(), *model.backward.parameters(), model.output])
    for step in range(1, steps + 1):
        codes, y = np.full((length, lanes), 256, np.int16), rng.choice(usable, lanes)
        for i, k in enumerate(y):
            text = by_lang[k][rng.integers(len(by_lang[k]))]
            at = rng.integers(max(1, len(text) - length + 1))
            piece = np.frombuffer(text, np.uint8, min(length, len(text) - at), at)
            codes[:len(piece), i] = piece
        log_p, f, b, tf, tb = model.label(codes, keep=True)
        d = np.exp(log_p)
        d[:, np.arange(lanes), y] -= 1
        d *= (codes != 256)[:, :, None] / np.float32(codes.size)
        n = hidden
        flat = d.reshape(-1, d.shape[2])
        d_out = np.concatenate([f.reshape(-1, n).T @ flat, b[::-1].reshape(-1, n).T @ flat, flat.sum(0, keepdims=True)])
        grads = [*model.forward.gradient(codes, tf, d @ model.output[:n].T),
                 *model.backward.gradient(codes[::-1], tb, (d @ model.output[n:2 * n].T)[::-1]), d_out]
        adam.update(grads, rate * min(1.0, 2 * (1 - step / steps) + 0.05))
    return model


def train(docs: DataFrame, id_col: str = "doc_id", sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on about ``sample`` documents (``id, text, lang``), the same number of each language.

    A language with fewer documents gives all it has.  Rows without text or language are
    passed over; held-out rows must be removed before.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return fit([], [])
    each = max(LEAST_DOCUMENTS, sample // len(counts))
    # the draw leaves some more than that of each language, so that ranking them moves few rows
    enough = each + 6 * each**0.5 + 12
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, enough / row["count"]))])
    place = F.pmod(hash_order(F.col(id_col), "language"), F.lit(1 << 30)) / float(1 << 30)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, id_col))
    drawn = (known.where(place < F.element_at(shares, F.col("lang"))).withColumn("_rank", rank).where(F.col("_rank") <= each)
             .select(F.col(id_col).alias("id"), "text", "lang").toPandas().sort_values("id"))
    return fit(drawn["text"].tolist(), drawn["lang"].tolist())


def language(text: Column, model: LanguageModel) -> Column:
    """Column ``struct(lang string, score double)``: the likeliest language and its probability.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def apply(texts: pd.Series) -> pd.DataFrame:
        values = texts.fillna("").tolist()
        names, scores = [UNKNOWN] * len(values), np.zeros(len(values))
        lettered = [i for i, t in enumerate(values) if any(map(str.isalpha, t))]
        encoded, members, size = [], [], 0
        for i in lettered if model.languages else []:
            encoded.append(values[i].encode("utf-8", "replace"))
            members.append(i)
            size += len(encoded[-1])
            if size >= BATCH_BYTES or i == lettered[-1]:
                p = model.predict(encoded)
                for j, k, s in zip(members, p.argmax(1), p.max(1)):
                    names[j], scores[j] = model.languages[k], s
                encoded, members, size = [], [], 0
        return pd.DataFrame({"lang": names, "score": scores})

    return apply(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, from a network that never saw a quarter of the labels."""
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    docs = read_table(spark, base_dir, "documents", "doc_id", "text", "lang")
    model = train(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
