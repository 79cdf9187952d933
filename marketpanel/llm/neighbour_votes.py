"""Quality score by nearest-neighbour voting among labelled documents.

Documents become vectors of hashed byte trigrams, weighted by how rare they are
in the labelled sample, plus one term for words that repeat the word before.
The leading directions of the sample span a latent semantic space; in it every
document is compared with every labelled one, and the nearest vote with a
weight that grows with their cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.samples import sample_ids

TERMS = 1 << 12
#: Labelled documents of each label that are used; they bound what is sent to the workers.
SAMPLE_DOCS = 1000
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 4
#: Documents compared with the labelled ones in one product.
BLOCK = 256


def term_counts(text: bytes) -> np.ndarray:
    """Hashed trigram counts, log-scaled, and the share of words equal to the word before."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    counts = np.zeros(TERMS)
    for at in range(0, len(data) - 2, 1 << 20):
        part = data[at:at + (1 << 20) + 2].astype(np.uint32)
        codes = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(codes, minlength=TERMS)
    words = text.split()
    return np.append(np.log1p(counts), sum(map(eq, words, words[1:])) / max(1, len(words) - 1)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Votes:
    """Weights of the terms, the latent directions, and the labelled vectors in them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit(weighted(counts, self.rarity) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled documents of each row."""
        likeness = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(likeness, nearest, 1), 1e-3) ** SHARPNESS
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return unit(np.hstack([unit(counts[:, :-1] * rarity), np.sqrt(counts[:, -1:])]))


def leading_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors, by repeated multiplication from a fixed random start."""
    start = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions + 8)).astype(np.float32)
    for _ in range(8):
        start, _ = np.linalg.qr(rows.T @ (rows @ start))
    _, _, turned = np.linalg.svd(rows @ start, full_matrices=False)
    return np.ascontiguousarray((start @ turned.T)[:, :dimensions])


def fit_votes(counts: np.ndarray, labels: np.ndarray) -> Votes:
    """Votes from the term counts and labels of a bounded sample."""
    rarity = (np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(axis=0))) + 0.05).astype(np.float32)
    rows = weighted(counts, rarity)
    directions = leading_directions(rows, DIMENSIONS)
    return Votes(rarity, directions, unit(rows @ directions), labels.astype(np.float32))


def fit_from_labels(labelled: DataFrame, docs: int = SAMPLE_DOCS) -> Votes | None:
    """Votes from rows ``(doc_id, text, quality)``; rows without a label teach nothing.

    At most ``docs`` documents of each label are read to the driver, as counts
    of fixed size. None when no document has a label.
    """
    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([term_counts(t.as_py() or b"").astype(np.float16).tobytes() for t in texts], pa.binary())

    known = labelled.where(F.col("quality").isin(0, 1))
    chosen = sample_ids(known.select("doc_id", "quality"), "doc_id", "quality", docs).select("doc_id")
    rows = known.join(F.broadcast(chosen), "doc_id", "left_semi")
    found = rows.select("doc_id", "quality", terms(F.col("text").cast("binary")).alias("terms")).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["doc_id"], r["quality"]))
    counts = np.stack([np.frombuffer(r["terms"], np.float16) for r in found]).astype(np.float32)
    return fit_votes(counts, np.array([r["quality"] for r in found]))


def score_quality(docs: DataFrame, votes: Votes | None) -> DataFrame:
    """Add ``score``, 0 to 1, to each document; higher means that label 1 is likelier.

    Null and empty texts are scored like any other; without votes the score is 0.5.
    The votes are broadcast: at most twice ``SAMPLE_DOCS`` vectors and the directions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array([0.5] * len(texts), pa.float64())
        scores = [shared.value.score(np.stack([term_counts(t.as_py() or b"") for t in texts[at:at + BLOCK]]))
                  for at in range(0, len(texts), BLOCK)]
        return pa.array(np.concatenate(scores).astype(float) if scores else [], pa.float64())

    return docs.withColumn("score", score(F.col("text").cast("binary")))
