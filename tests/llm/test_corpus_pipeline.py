"""The whole corpus pipeline on small made-up tables with nulls, empty texts, copies and toxic rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatwise.llm import byte_bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(9)

    def prose(words):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]

    texts, toxic = {}, set()
    for i in range(240):
        words = prose(60)
        if i % 4 == 0:
            words[30] = rng.choice(["zorgon", "zorgit"])
            toxic.add(i)
        texts[i] = " ".join(words)
    texts |= {300: texts[1], 301: texts[1], 302: texts[2] + " end", 303: None, 304: "", 305: None, 306: "ok"}
    documents = [(i, t, None if i % 5 else "en", [None, "a", "b"][i % 3], None) for i, t in texts.items()]
    folder = write(spark, tmp_path_factory.mktemp("corpus"), documents, [(i, None, int(i in toxic)) for i in range(240)])
    return folder, texts, toxic


def test_stages_apply_their_decisions_in_turn(spark, corpus):
    folder, texts, toxic = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns[:5] == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    clean = set(texts) - toxic
    assert len(clean - set(kept["toxicity"])) <= 2 and len(toxic & set(kept["toxicity"])) <= 2
    assert {303, 304, 305, 306} <= set(kept["toxicity"])
    left = set(kept["toxicity"])
    assert set(kept["exact_dedup"]) == {max(j for j in left if (texts[j] or "") == (texts[i] or "")) for i in left}
    assert set(kept["exact_dedup"]) - set(kept["near_dedup"]) == {302}
    assert set(kept["source_mix"]) <= set(kept["near_dedup"]) and sorted(kept["tokenize"]) == sorted(kept["source_mix"])


def test_a_run_gives_tokens_that_decode_to_the_texts(spark, corpus):
    folder, texts, _ = corpus
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    rows = corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens", F.octet_length("token_ids").alias("size"),
                                                     byte_bpe.decode(F.col("token_ids"), ranks).cast("string").alias("text")).collect()
    assert np.mean([r.text == (texts[r.doc_id] or "") and r.size == 4 * r.n_tokens for r in rows]) == 1


def test_an_empty_table_gives_no_row(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
