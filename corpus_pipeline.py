"""Prepare a document corpus for training: filter, deduplicate, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)``, where ``docs``
is what the step before kept, and returns the documents that go on; the last one adds
their tokens.  :func:`run` applies all of them to the ``documents`` table and writes each
step's result to the session's shared folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm import byte_bpe, exact_dedup, near_duplicates, source_mix, toxicity
from heatwise.llm.tables import by_key, read_table
from heatwise.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores 0.5 or more; it learns from all labels."""
    model = toxicity.train(docs, read_table(spark, base_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5).select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    classes = near_duplicates.near_duplicates(docs)
    keep = classes.where(F.col("doc_id") == F.col("class_id")).select("doc_id")
    return docs.join(by_key(keep), "doc_id", "left_semi").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source gets its share of words.

    A document taken twice gives two rows with the same id.
    """
    copies = source_mix.mix(docs).where(F.col("copies") > 0).select("doc_id", "copies")
    taken = docs.join(by_key(copies), "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add each document's token ids (little-endian unsigned 32-bit integers) and their number."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    encoded = docs.select(*COLUMNS, byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage to all documents; returns the tokenized mix."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
