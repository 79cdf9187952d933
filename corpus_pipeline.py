"""Prepare a training corpus from the ``documents`` table, stage by stage.

Every stage takes what its predecessor kept. A ``doc_id`` names a document: rows
without one leave at the near-duplicate stage. Documents without text fail the
quality rules, and an empty table passes through all stages. ``run`` writes each result as
Parquet to the shared checkpoint folder and reads it again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import byte_bpe, mixing, quality_rules, repeated_passages, simhash_dedup
from marketpanel.llm.jobs import read_documents, vocabulary, word_count
from marketpanel.session import ensure_checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_running_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality_rules.apply_quality_rules(docs, quality_rules.language_references(docs))
    return judged.where("kept").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    groups = simhash_dedup.near_duplicates(docs)
    firsts = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    cut = repeated_passages.remove_repeats(docs).where("n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    copies = mixing.mix(docs, word_count()).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    repeated = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and check that the ids decode to them."""
    coded = byte_bpe.encode_documents(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [
    ("quality rules", keep_running_text),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_documents(spark, sf_dir)
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
