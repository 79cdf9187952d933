"""Exact histogram of encoded document lengths, with suffix sums.

One aggregate row per distinct length is enough to answer, for every context
limit, how many documents are longer, how many tokens the corpus has, how many
remain when documents are truncated at the limit, and every quantile.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.llm.byte_bpe import text_encoder, texts_of


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text column; 0 for null and empty texts."""
    @F.arrow_udf(T.LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(vocabulary)
        for texts in batches:
            yield pa.array([len(encoder.encode(t)) // 4 for t in texts_of(texts)], pa.int64())
        encoder.forget()

    return count(text)


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per encoded length ``n_tokens``; an empty table gives no rows.

    * ``n_docs``, ``total_tokens``: documents of this length and their tokens.
    * ``docs_at_least``, ``tokens_at_least``: the same over this and longer lengths.
    * ``truncated_total``: tokens left in the corpus when every document is cut
      at this length.
    * ``quantile``: share of documents that are this long or shorter.

    The windows run over distinct lengths, which partial aggregation leaves,
    never over documents.
    """
    counted = docs.select(token_count(F.col("text"), vocabulary).alias("n_tokens"))
    lengths = counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    lengths = lengths.withColumn("total_tokens", F.col("n_tokens") * F.col("n_docs"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    summed = lengths.select(
        "*", F.sum("n_docs").over(longer).alias("docs_at_least"),
        F.sum("total_tokens").over(longer).alias("tokens_at_least"),
        F.sum("n_docs").over(everything).alias("all_docs"),
        F.sum("total_tokens").over(everything).alias("all_tokens"))
    return summed.select(
        "n_tokens", "n_docs", "total_tokens", "docs_at_least", "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least")
         + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_total"),
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("quantile"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when documents are cut at ``limit``, whether or not a document has that length."""
    row = histogram.agg(F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs"))).first()
    return int(row[0] or 0)


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents do not exceed."""
    row = histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens")).first()
    return None if row[0] is None else int(row[0])
