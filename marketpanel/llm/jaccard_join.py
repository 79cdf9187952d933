"""Link documents whose word shingles are nearly the same, by partitioning the universe of shingles.

Two sets whose similarity reaches the threshold differ in at most ``H`` shingles, a
number that follows from their sizes. Sizes fall into bands, and for each band
all shingles are dealt by hash to segments. A segment is looked up as a whole, or
also with any one shingle left out. The second kind of lookup costs more rows and
forgives one difference, so fewer and longer segments will do: with ``f`` of them
among ``H + 1 - f`` segments, ``H`` differences cannot spoil every lookup. ``f`` is
chosen by the expected cost, which depends on the size band and on the number of
documents.

Large groups are never paired in full. Each set is first compared with the
smallest id among those that share a key; then only sets of different groups are
compared. 256 parity bits of each set rule out most pairs that share a key by chance:
each shingle that only one set has flips one bit, so similar sets differ in ``H``
bits at most. Every link is verified on the texts.
"""

from __future__ import annotations

import functools
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.llm.components import connected_components
from marketpanel.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
#: Least share of common shingles, in percent of those that either has.
LEAST_PERCENT = 90
#: For the expected cost: share of the documents that have a passage in common with a document without being
#: similar to it, and the share of its shingles that lie in the passage.
RELATED = 0.001
SHARED = 0.3
#: Sets of different groups under one key from which on the key is split by further segments, and how often.
HOT_KEY = 2_000
MOST_SPLITS = 3
#: Centres compared with at least this share of all sets are so few that a list of them is sent to every task.
HOT_SHARE = 1_000
SALTS = 64

_LOWER = bytes(range(256)).lower()
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def shingle_set(text: bytes, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of the word shingles in order; fewer words are one shingle, no words are none. A-Z are folded."""
    words = text.translate(_LOWER).split()
    if len(words) < shingle:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = hashes[:len(words) - shingle + 1]
    for k in range(1, shingle):
        rolled = rolled * _ODD + hashes[k:len(words) - shingle + 1 + k]
    return np.unique(_mix(rolled))


def alike(a: np.ndarray, b: np.ndarray, percent: int = LEAST_PERCENT) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


@functools.cache
def band_edges(percent: int) -> list[int]:
    """Smallest size of each band; a set and a similar larger one are in the same or in neighbouring bands."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(100 * edges[-1] // percent + 1)
    return edges


@functools.cache
def allocation(band: int, percent: int, documents: int) -> tuple[int, int]:
    """Segments of a band, and how many of them are also looked up with one shingle left out.

    ``(0, 0)`` where similar sets of the band are equal.
    """
    edges = band_edges(percent)
    largest = edges[band + 1] - 1
    differences = (100 - percent) * (largest + 100 * largest // percent) // (100 + percent)
    if differences == 0:
        return 0, 0

    def cost(forgiving: int) -> float:
        segments = differences + 1 - forgiving
        length = edges[band] / segments
        rows = segments + forgiving * length
        by_chance = segments * SHARED ** length + forgiving * length * (1 - SHARED) * SHARED ** max(0.0, length - 1)
        return rows + documents * RELATED * by_chance

    choices = sorted({(differences + 1) // 2 * k // 8 for k in range(9)})
    forgiving = min(choices, key=cost)
    return differences + 1 - forgiving, forgiving


def segment_keys(shingles: np.ndarray, band: int, segments: int, forgiving: int, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the whole segments, and keys with one shingle left out."""
    salted = _mix(shingles + np.array([band * 64 + turn + 1], np.uint64) * _ODD)
    place = ((salted >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(salted[order])])
    edges = np.searchsorted(place[order], np.arange(segments + 1))
    whole = sums[edges[1:]] - sums[edges[:-1]]
    names = _mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32 | turn << 24))
    some = order[:edges[forgiving]]
    return _mix(whole ^ names), _mix((whole[place[some]] - salted[some]) ^ names[place[some]])


def _bands(size: int, percent: int) -> list[int]:
    """Bands in which a set of this size can meet a similar one: its own, and the one below."""
    own = bisect_right(band_edges(percent), size) - 1
    return [band for band in (own - 1, own) if band >= 0]


def parities(shingles: np.ndarray) -> np.ndarray:
    """Four 64-bit numbers: bit ``k`` tells whether an odd number of hashes start with ``k``."""
    odd = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(docs: DataFrame, shingle: int, percent: int, documents: int) -> DataFrame:
    """Rows ``(doc_id, n_shingles, high, low, parity, whole, partial)``: size, 128-bit hash, parity bits and keys of each set."""
    def found(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py() or b"", shingle)
                keys = [[np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
                for band in _bands(len(shingles), percent):
                    segments, forgiving = allocation(band, percent, documents)
                    if segments:
                        for all_keys, some in zip(keys, segment_keys(shingles, band, segments, forgiving)):
                            all_keys.append(some)
                whole = xxhash.xxh3_128_digest(shingles.tobytes())
                rows.append((doc_id, len(shingles), *np.frombuffer(whole, np.int64).tolist(), parities(shingles),
                             *(np.concatenate(k).view(np.int64) for k in keys)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = ["doc_id", "n_shingles", "high", "low", "parity", "whole", "partial"]
    return docs.mapInArrow(found, "doc_id long, n_shingles long, high long, low long, parity array<long>, "
                                  "whole array<long>, partial array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar. Texts travel to the smaller id of each pair, which is kept in memory."""
    pairs = pairs.distinct().checkpoint()
    many = max(1_000, pairs.count() // HOT_SHARE)
    hot = pairs.groupBy("a").count().where(F.col("count") >= many).select("a", F.lit(True).alias("hot"))
    dealt = pairs.join(F.broadcast(hot), "a", "left").select(
        "a", "b", F.when(F.col("hot"), F.abs(F.xxhash64("b") % SALTS)).otherwise(0).alias("salt"))
    sent = (dealt.select(F.col("b").alias("doc_id"), "a", "salt", F.lit(1).alias("turn"))
            .union(dealt.select("a", "a", "salt", F.lit(0)).distinct()))

    def compared(batches):
        centre, of = None, None
        for batch in batches:
            left, right = [], []
            for doc_id, a, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                shingles = shingle_set(zstandard.decompress(text.as_py()), shingle)
                if doc_id == a:
                    centre, of = shingles, a
                elif of == a and alike(centre, shingles, percent):
                    left.append(a)
                    right.append(doc_id)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    arrived = texts.join(sent, "doc_id").repartition("a", "salt").sortWithinPartitions("a", "salt", "turn")
    return arrived.select("doc_id", "a", "text").mapInArrow(compared, "a long, b long").checkpoint()


def _split(keys: DataFrame, texts: DataFrame, shingle: int, percent: int, turn: int) -> DataFrame:
    """Keys of many sets, each replaced by keys that also name a segment of another partition."""
    def found(batches):
        for batch in batches:
            for doc_id, text, old in zip(*(batch.column(k).to_pylist() for k in range(3))):
                shingles = shingle_set(zstandard.decompress(text), shingle)
                new = [segment_keys(shingles, band, segments, 0, turn)[0] for band in _bands(len(shingles), percent)
                       for segments, _ in [allocation(band, percent, 1)] if segments]
                mixed = _mix(np.array(old, np.int64).view(np.uint64)[:, None] * _ODD + np.concatenate(new)).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(mixed), doc_id)), pa.array(np.ones(len(mixed), bool)), pa.array(mixed.view(np.int64))],
                    names=["doc_id", "is_whole", "key"])

    listed = keys.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    return texts.join(listed, "doc_id").select("doc_id", "text", "keys").mapInArrow(
        found, "doc_id long, is_whole boolean, key long")


def _between_groups(keys: DataFrame, marks: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets in different groups that share a key and may be similar.

    ``marks`` has the group (``part``), size and parity bits of each set.
    """
    apart = sum((F.bit_count(F.col(f"p{k}").bitwiseXOR(F.col(f"q{k}"))) for k in range(4)), F.lit(0))
    near = apart * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)
    pairs = None
    for turn in range(1, MOST_SPLITS + 2):
        marked = keys.join(marks, "doc_id")
        found = marked.groupBy("key").agg(F.min("part").alias("first"), F.max("part").alias("last"), F.count(F.lit(1)).alias("sets"))
        mixed = marked.join(found.where("first < last").select("key", "sets"), "key").checkpoint()
        few = mixed if turn > MOST_SPLITS else mixed.where(F.col("sets") <= HOT_KEY)
        other = few.select("key", F.col("doc_id").alias("b"), F.col("part").alias("part_b"), F.col("is_whole").alias("whole_b"),
                           F.col("n").alias("m"), *(F.col(f"p{k}").alias(f"q{k}") for k in range(4)))
        met = few.join(other, (few["key"] == other["key"]) & (F.col("part") < F.col("part_b"))
                       & (F.col("is_whole") | F.col("whole_b")) & near)
        met = met.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"))
        pairs = met if pairs is None else pairs.union(met)
        many = mixed.where(F.col("sets") > HOT_KEY)
        if turn > MOST_SPLITS or many.isEmpty():
            return pairs
        keys = _split(many, texts, shingle, percent, turn)


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.as_py() or b"") for t in texts], pa.binary())


def similar_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Rows ``(doc_id, n_shingles, component_id)``: the size of each document's set and its group.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    Null and blank texts have no shingles and are linked with nothing. ``doc_id``
    names a document: ids are unique, and rows without one are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sets = _sets(texts, shingle, percent, texts.count()).checkpoint()
    packed = texts.select("doc_id", _packed("text").alias("text"))

    equal = sets.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    firsts = equal.select(F.col("first_id").alias("doc_id"))
    keys = sets.where((F.size("whole") > 0)).join(firsts, "doc_id", "left_semi").select(
        "doc_id", F.posexplode(F.concat("whole", "partial")).alias("at", "key"), F.size("whole").alias("n"))
    keys = keys.select("doc_id", (F.col("at") < F.col("n")).alias("is_whole"), "key")

    # Most keys belong to one set only; the rest of the work is on the others.
    lowest = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").select("key", "a")
    shared = keys.join(lowest, "key").checkpoint()
    links = _verified(shared.where("doc_id > a").select("a", F.col("doc_id").alias("b")), packed, shingle, percent)
    groups = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    marks = sets.join(groups, "doc_id", "left").select(
        "doc_id", F.coalesce("part", "doc_id").alias("part"), F.col("n_shingles").alias("n"),
        *(F.get("parity", F.lit(k)).alias(f"p{k}") for k in range(4))).checkpoint()

    between = _between_groups(shared.select("doc_id", "is_whole", "key"), marks, packed, shingle, percent)
    links = links.union(_verified(between, packed, shingle, percent))
    found = connected_components(links).select(F.col("node").alias("first_id"), "component").checkpoint()

    owners = equal.join(found, "first_id", "left").select("high", "low", "copies", F.coalesce("component", "first_id").alias("component_id"))
    many = max(1_000, sets.count() // HOT_SHARE)
    hot = F.broadcast(owners.where(F.col("copies") >= many).drop("copies"))
    known = sets.select("doc_id", "n_shingles", "high", "low").join(hot, ["high", "low"], "left")
    rest = known.where("component_id IS NULL").drop("component_id").join(owners.drop("copies"), ["high", "low"], "left")
    return known.where("component_id IS NOT NULL").unionByName(rest).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
