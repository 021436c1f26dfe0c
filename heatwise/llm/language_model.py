"""Log-likelihood of whole documents under a gated recurrent language model.

The model reads a document word by word; after the last word comes an end token.  The
most frequent words of the training corpus are its vocabulary.  Its output is factored:
first the class of the next word, then the word within its class.  Every other word
belongs to one class of rare words, inside which probabilities follow the corpus counts
with one added, so every text gets a finite score.

Counts come from the whole training corpus and are combined by Spark; they never pass
through the driver as a whole.  The network is trained in numpy by truncated backpropagation:
first on a small sample, which gives all tasks the same start, then on every text.  In each
round the tasks train on a part of their texts, and the weights they reach are averaged.  Scoring runs many documents side by side in windows and
carries each document's state from one window to the next.
"""

from __future__ import annotations

import copy
import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.recurrent import Adam, Cell, new_cell
from heatwise.llm.tables import draw, hash_order, id_remainder, read_table
from heatwise.session import cut_lineage

HIDDEN = 16
CLASSES = 32
CLASS_WORDS = 32
#: Documents that give the network its start, at most, and words whose counts travel with the model.
SAMPLE_DOCUMENTS = 1500
KNOWN_WORDS = 100_000
#: Rounds that the texts are dealt to, and groups in which the tasks' weights are added up before the driver sees them.
ROUNDS = 2
WEIGHT_GROUPS = 64
WINDOW = 64
COUNTER_WORDS = 200_000
BATCH_BYTES = 16_000_000
END = b""


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; null counts as empty."""
    return (text or "").encode("utf-8", "replace").lower().split()


def places(tokens: list[bytes], index: dict[bytes, int], other: int) -> np.ndarray:
    """Each token's number in ``index``, or ``other``."""
    return np.fromiter(map(index.get, tokens, itertools.repeat(other)), np.int64, len(tokens))


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` over all texts; the empty word stands for the end of a document."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words(text))
                counts[END] += 1
                if len(counts) > COUNTER_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    partial = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """The network and the counts it needs.

    ``known`` lists frequent words, most frequent first; the first ``vocabulary`` of them
    are predicted one by one.  Symbol 0 is the class of rare words, word k has symbol k + 1.
    """

    known: list[bytes]
    counts: np.ndarray
    vocabulary: int
    cell: Cell
    class_out: np.ndarray  # (H + 1, CLASSES + 1); class 0 holds the rare words
    word_out: np.ndarray   # (CLASSES + 1, H + 1, CLASS_WORDS)
    tokens: int            # all training tokens
    distinct: int

    def index(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.known)}

    def parameters(self) -> list[np.ndarray]:
        return [*self.cell.parameters(), self.class_out, self.word_out]

    def symbols(self, texts: list[str | None], index: dict[bytes, int]) -> list[np.ndarray]:
        """Each text's symbols with the end token; ``index`` is that of :meth:`index`."""
        found = (places([*words(t), END], index, self.vocabulary) for t in texts)
        return [np.where(at < self.vocabulary, at + 1, 0) for at in found]

    def token_log_p(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log-probability of each next symbol given the state before it."""
        n = states.shape[1]
        kind = (symbols + CLASS_WORDS - 1) // CLASS_WORDS
        logits = states @ self.class_out[:n] + self.class_out[n]
        out = logits[np.arange(len(kind)), kind] - _log_sum(logits)
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(1, CLASSES + 2))
        for k, (a, b) in enumerate(zip(edges, edges[1:]), 1):
            if a < b:
                rows = order[a:b]
                logits = states[rows] @ self.word_out[k, :n] + self.word_out[k, n]
                out[rows] += logits[np.arange(b - a), (symbols[rows] - 1) % CLASS_WORDS] - _log_sum(logits)
        return out

    def document_log_p(self, documents: list[np.ndarray]) -> np.ndarray:
        """Summed log-probability of each symbol sequence, state carried through all of it."""
        total = np.zeros(len(documents))
        sizes = np.array([len(d) for d in documents])
        order = np.argsort(-sizes, kind="stable")
        flat = np.concatenate([np.zeros(0, np.int64), *documents])
        begins = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        h = np.zeros((len(documents), self.cell.inner.shape[0]), np.float32)
        step = np.arange(WINDOW)[:, None]
        for at in range(0, int(sizes.max(initial=0)), WINDOW):
            lanes = int(np.searchsorted(-sizes, -at, side="left"))  # documents longer than ``at``
            mine = at + step < sizes[:lanes]
            symbols = np.where(mine, flat[np.minimum(begins[:lanes] + at + step, len(flat) - 1)], 0)
            states, _ = self.cell.run(symbols, h[:lanes])
            before = np.concatenate([h[None, :lanes], states[:-1]])
            log_p = self.token_log_p(before[mine], symbols[mine])
            total[order[:lanes]] += np.bincount(np.broadcast_to(np.arange(lanes), mine.shape)[mine], log_p, lanes)
            h = states[-1]
        return total


def _log_sum(logits: np.ndarray) -> np.ndarray:
    top = logits.max(1)
    return np.log(np.exp(logits - top[:, None]).sum(1)) + top


def fit(texts: list[str | None], known: list[bytes], counts: np.ndarray, tokens: int, distinct: int, hidden: int = HIDDEN,
        lanes: int = 64, length: int = 32, updates: int = 450, rate: float = 0.01, seed: int = 5) -> WordModel:
    """Start from the corpus frequencies and train by truncated backpropagation."""
    rng = np.random.default_rng(seed)
    size = min(len(known), CLASSES * CLASS_WORDS)
    symbols = CLASSES * CLASS_WORDS + 1
    model = WordModel(known, counts, size, new_cell(rng, symbols, hidden), np.zeros((hidden + 1, CLASSES + 1), np.float32),
                      np.zeros((CLASSES + 1, hidden + 1, CLASS_WORDS), np.float32), tokens, distinct)
    frequency = np.full(CLASSES * CLASS_WORDS, 1e-9)
    frequency[:size] = counts[:size]
    by_class = frequency.reshape(CLASSES, CLASS_WORDS)
    model.word_out[1:, hidden] = np.log(by_class / by_class.sum(1, keepdims=True))
    model.class_out[hidden] = np.log(np.maximum(np.append(tokens - counts[:size].sum(), by_class.sum(1)), 0.5) / (tokens + 1))
    index = model.index()
    documents = model.symbols(texts, index)
    if not documents:
        return model
    end = _end_symbol(model, index)
    stream = np.concatenate([documents[i] for i in rng.permutation(len(documents))])
    per_lane = max(2, len(stream) // lanes)
    stream = np.resize(stream, (lanes, per_lane)).T  # each lane reads its own stretch
    adam, h, at = Adam(model.parameters()), np.zeros((lanes, hidden), np.float32), 0
    for update in range(updates):
        if at + 2 > per_lane:
            h, at = np.zeros_like(h), 0
        x = stream[at:at + length + 1]
        at += length
        h = _update(model, adam, x, h, end, rate * min(1.0, 2 * (1 - update / updates) + 0.05))
    return model


def _end_symbol(model: WordModel, index: dict[bytes, int]) -> int:
    at = index.get(END, model.vocabulary)
    return at + 1 if at < model.vocabulary else 0


def _update(model: WordModel, adam: Adam, x: np.ndarray, h: np.ndarray, end: int, rate: float) -> np.ndarray:
    """One step on symbols (T + 1, lanes), each predicted from those before it; returns the last states."""
    codes, targets = x[:-1], x[1:]
    # a document's first word is predicted from an empty state, not from the end before it
    begins = codes == end
    fresh = np.concatenate([np.zeros((1, x.shape[1]), bool), begins[:-1]])
    states, trace = model.cell.run(codes, h, fresh=fresh, keep=True)
    used = np.where(begins[:, :, None], 0, states).astype(np.float32)
    d_states, d_class, d_word = _output_gradient(model, used.reshape(-1, used.shape[2]), targets.reshape(-1))
    d_states = np.where(begins[:, :, None], 0, d_states.reshape(used.shape)).astype(np.float32)
    adam.update([*model.cell.gradient(codes, trace, d_states, fresh), d_class, d_word], rate)
    return used[-1]


def learn(model: WordModel, adam: Adam, texts: list[str | None], index: dict[bytes, int], lanes: int = 512, length: int = 32, rate: float = 0.002) -> int:
    """Train on every word of ``texts`` once; returns their number."""
    stream = np.concatenate(model.symbols(texts, index))
    end = _end_symbol(model, index)
    # few words are read in fewer lanes, so that they still make a hundred steps or so
    lanes = max(1, min(lanes, max(16, len(stream) // (100 * length)), len(stream) // 2))
    per_lane = -(-len(stream) // lanes)
    # each lane starts at the word before its own stretch; the first one at the last text's end
    at = np.arange(per_lane + 1)[:, None] + np.arange(lanes) * per_lane - 1
    stream, h = stream[at % len(stream)], np.zeros((lanes, len(model.cell.inner)), np.float32)
    for k in range(0, per_lane, length):
        h = _update(model, adam, stream[k:k + length + 1], h, end, rate)
    return per_lane * lanes


def refine(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> WordModel:
    """Train ``model`` on all ``docs``, each text in one of the rounds.

    Tasks count by their words in the average.  The weights depend a little on how the rows
    are spread over tasks.
    """
    schema = "part int, tokens long, weights binary"

    def train_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, index, tokens, part = copy.deepcopy(model), model.index(), 0, 0
        adam = Adam(own.parameters())
        for parts, texts in _regroup(batches):
            tokens, part = tokens + learn(own, adam, texts, index), parts[0]
        if tokens:
            weights = np.concatenate([p.ravel() for p in own.parameters()]).astype(float) * tokens
            yield pd.DataFrame({"part": [part], "tokens": [tokens], "weights": [weights.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")  # the same sum in whatever order they arrive
        total = sum(np.frombuffer(w) for w in rows["weights"])
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "tokens": [rows["tokens"].sum()], "weights": [total.tobytes()]})

    for k in range(rounds):
        mine = docs.where(F.pmod(hash_order(F.col(id_col), "rounds"), F.lit(rounds)) == k)
        trained = mine.select(F.spark_partition_id().alias("id"), F.col(text_col).alias("text")).mapInPandas(train_part, schema)
        sums = trained.groupBy(F.col("part") % WEIGHT_GROUPS).applyInPandas(add, schema).toPandas()
        if not len(sums):
            continue
        sums, at = add(sums), 0
        mean = np.frombuffer(sums["weights"].iloc[0]) / sums["tokens"].iloc[0]
        for p in model.parameters():
            p[...] = mean[at:at + p.size].reshape(p.shape)
            at += p.size
    return model


def _output_gradient(model: WordModel, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, count = states.shape[1], len(symbols)
    kind = (symbols + CLASS_WORDS - 1) // CLASS_WORDS
    padded = np.concatenate([states, np.ones((count, 1), np.float32)], 1)
    logits = padded @ model.class_out
    d = np.exp(logits - _log_sum(logits)[:, None])
    d[np.arange(count), kind] -= 1
    d /= count
    d_states, d_class, d_word = d @ model.class_out[:n].T, padded.T @ d, np.zeros_like(model.word_out)
    for k in np.unique(kind[kind > 0]):
        rows = np.flatnonzero(kind == k)
        logits = padded[rows] @ model.word_out[k]
        d = np.exp(logits - _log_sum(logits)[:, None])
        d[np.arange(len(rows)), (symbols[rows] - 1) % CLASS_WORDS] -= 1
        d /= count
        d_states[rows] += d @ model.word_out[k, :n].T
        d_word[k] = padded[rows].T @ d
    return d_states, d_class, d_word


def train(docs: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCUMENTS,
          known_words: int = KNOWN_WORDS) -> WordModel:
    """Fit on all documents after a start on at most ``sample``; ``counts`` covers all too (see :func:`count_tokens`)."""
    totals = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    # merged before it is sent: each task's own top words would otherwise all go to the driver
    top = cut_lineage(counts.orderBy(F.desc("n"), "word").limit(known_words)).toPandas()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    drawn = draw(texts, "id", "language model", sample, docs.count()).toPandas()
    known = [bytes(w) for w in top["word"]]
    start = fit(drawn["text"].tolist(), known, top["n"].to_numpy(np.int64), int(totals[0] or 0), int(totals[1]))
    return refine(docs, start, id_col, text_col)


def score(docs: DataFrame, model: WordModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, n_tokens, n_known, base_score, score`` for every row; scores are log10 probabilities.

    ``base_score`` is that of independent words with one added to each count.  Ids must be
    unique.  Words outside the model's table are looked up in ``counts`` by a join.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = model.index()
        logs = np.append(np.log10(model.counts + 1.0), 0.0)
        for ids, texts in _regroup(batches):
            documents, rows = [], []
            for text in texts:
                tokens = words(text)
                tokens.append(END)
                at = places(tokens, index, -1)
                symbols = np.where(at < model.vocabulary, at + 1, 0)
                documents.append(symbols)
                missing = Counter(tokens[i] for i in np.flatnonzero(at < 0).tolist())
                listed = logs[at]
                rows.append((len(tokens), int((at >= 0).sum()), listed.sum(), listed[symbols == 0].sum(), int((symbols == 0).sum()),
                             [{"word": w, "n": n} for w, n in missing.items()]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_listed", "all_logs", "rare_logs", "n_rare", "missing"])
            out.insert(0, "id", ids)
            out["network"] = model.document_log_p(documents) / np.log(10)
            yield out

    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, n_listed long, all_logs double, rare_logs double, n_rare long, "
              "missing array<struct<word:binary,n:long>>, network double")
    scored = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema))
    missing = scored.select("id", F.explode("missing").alias("m")).select("id", "m.word", F.col("m.n").alias("times"))
    found = (missing.join(counts, "word").groupBy("id")
             .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("found_logs"), F.sum("times").alias("found")))
    listed = model.counts[:model.vocabulary]
    rare_total = model.tokens - int(listed.sum()) + model.distinct - len(listed) + 1
    extra = F.coalesce("found_logs", F.lit(0.0))
    return scored.join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_listed") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("all_logs") + extra - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (F.col("network") + F.col("rare_logs") + extra - F.col("n_rare") * float(np.log10(rare_total))).alias("score"))


def _regroup(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list]]:
    """Rows in groups of about BATCH_BYTES characters, so that many documents run side by side."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch["id"], batch["text"]):
            ids.append(i)
            texts.append(text)
            size += len(text or "")
            if size >= BATCH_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood of every document; a seventh of them is kept out of counts and training."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    training = docs.where(~held_out)
    counts = cut_lineage(count_tokens(training))
    model = train(training, counts)
    return score(docs, model, counts).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                             "base_score", "score")
