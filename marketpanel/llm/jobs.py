"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder.

``job(spark, data_dir) -> DataFrame``. Vocabulary files are taken from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import (byte_bpe, collocations, compression_language, jaccard_join, length_histogram, mixing,
                             neighbour_votes, quality_rules, repeated_passages, simhash_dedup, token_shards)
from marketpanel.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
#: Score from which a document is predicted to be of good quality.
GOOD_SCORE = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def word_count(text: str = "text") -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(count: int, doc_id: str = "doc_id") -> Column:
    """A fold number from the document id alone, so that every job splits documents alike."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % count


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and list, from the files, where each document lies."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-shards-{uuid.uuid4().hex}"
    manifest = token_shards.write_shards(read_documents(spark, data_dir), folder, vocabulary("byte_bpe_50k.json"))
    return token_shards.read_documents(manifest, folder)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded lengths of all documents, with totals for every context limit."""
    return length_histogram.length_histogram(read_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of three is held out from fitting."""
    docs = read_documents(spark, data_dir)
    dictionaries = compression_language.fit_dictionaries(docs.where(fold(3) != 1).select("doc_id", "text", "lang"))
    judged = compression_language.predict_language(docs.select("doc_id", "text"), dictionaries)
    return judged.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "sure")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document in a mix where sources weigh 1, 2, 3 in turn."""
    mixed = mixing.mix(read_documents(spark, data_dir), word_count())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals and verdict of every document, against references from the whole corpus."""
    docs = read_documents(spark, data_dir)
    judged = quality_rules.apply_quality_rules(docs.select("doc_id", "text"), quality_rules.language_references(docs))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "class_distance", "word_distance")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of the ids and of the decoded bytes."""
    coded = byte_bpe.encode_documents(read_documents(spark, data_dir).select("doc_id", "text"),
                                      vocabulary("byte_bpe_multi_50k.tiktoken"))
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold of five is held out from fitting."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(fold(5) != 0)
    votes = neighbour_votes.fit_from_labels(docs.join(labels.select("doc_id", "quality"), "doc_id"))
    scored = neighbour_votes.score_quality(docs, votes)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier document has."""
    cut = repeated_passages.remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.collocations(read_documents(spark, data_dir).select("lang", "text"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(read_documents(spark, data_dir))
