"""Near-duplicate documents by SimHash, found with Golay-code keys.

A fingerprint has 64 bits, one for the majority of the shingle hashes. Two
documents are linked when their fingerprints differ in at most four bits, and
the links join into groups.

Search keys: the perfect Golay code has a codeword within three bits of every
23-bit word. Taking the codewords within four bits, at most six, gives keys that
two words with up to two differing bits always share. A fingerprint is cut into
three segments. If four differing bits leave one segment whole, another segment
has two at most: the key is the whole segment and a codeword of the other. If no
segment is whole, two have a single differing bit, and so a whole half each, and
the third has two at most: the key is both halves and a codeword of the third.
"""

from __future__ import annotations

import functools
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.components import connected_components
from marketpanel.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42

#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words.

    A-Z are folded to lower case. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= shingle:
        return hashed(join(words), HASH_SEED)
    counts, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, total, 1 << 18):
        part = words[at:at + (1 << 18) + shingle - 1]
        rows = zip(*(part[k:] for k in range(shingle)))
        hashes = np.fromiter([hashed(join(row), HASH_SEED) for row in rows], np.uint64)
        if len(hashes) < 512:
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        else:
            for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
                counts[8 * k:8 * k + 8] += np.bincount(column, minlength=256) @ _BYTE_BITS
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str = "text", shingle: int = SHINGLE_WORDS):
    """Fingerprint of a text column as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def found(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return found(F.col(text).cast("binary"))


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@functools.cache
def near_errors() -> np.ndarray:
    """For each of the 2048 remainders, the patterns of at most four bits that have it; -1 fills up to six."""
    table, filled = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    patterns = np.array([sum(1 << b for b in bits) for size in range(5) for bits in combinations(range(23), size)], np.int64)
    for pattern, rest in zip(patterns, syndrome(patterns)):
        table[rest, filled[rest]] = pattern
        filled[rest] += 1
    return table


def codewords(segment: np.ndarray) -> np.ndarray:
    """Message bits of the codewords within four bits of each word, -1 where there are fewer than six."""
    errors = near_errors()[syndrome(segment)]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def search_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, -1 where it has fewer; those at most four bits apart share one."""
    bits = fingerprints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [codewords(part) for part in parts]
    keys, kind = [], 0

    def add(codes: np.ndarray, exact: np.ndarray) -> None:
        nonlocal kind
        keys.append(np.where(codes < 0, -1, (exact[:, None] << 12 | codes) << 5 | kind))
        kind += 1

    for whole, other in permutations(range(3), 2):
        add(near[other], parts[whole])
    halves = [(part & 0x7FF, part >> 11) for part in parts]
    for other in range(3):
        first, second = (k for k in range(3) if k != other)
        for a in halves[first]:
            for b in halves[second]:
                add(near[other], a << 11 | b)
    return np.hstack(keys)


def keyed(fingerprints: DataFrame, first_only: bool = False) -> DataFrame:
    """Rows ``(fp, key)`` and any label column; ``first_only`` keeps one key for each pair of segments."""
    labels = [c for c in fingerprints.columns if c != "fp"]

    def keys(batches):
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                found = search_keys(part.column(0).to_numpy(zero_copy_only=False))
                if first_only:
                    found = found[:, 0:36:6]
                rows, columns = np.nonzero(found >= 0)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(found[rows, columns])], names=["fp", *labels, "key"])

    schema = ", ".join(f"{c} long" for c in ["fp", *labels, "key"])
    return fingerprints.select("fp", *labels).mapInArrow(keys, schema)


def _apart(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Rows ``(fp, group)`` of distinct fingerprints; those within ``most_bits`` are in one group.

    Large groups are never paired in full. First every fingerprint is linked to
    the smallest one that shares a key. Then only fingerprints of different
    groups are compared, so the second search has few candidates however large
    a group is, and misses no link between groups.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the search keys find at most {MOST_BITS} differing bits")
    rough = keyed(distinct, first_only=True)
    stars = rough.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    links = (rough.join(stars, "key").where((F.col("fp") > F.col("low")) & (_apart("fp", "low") <= most_bits))
             .select(F.col("fp").alias("a"), F.col("low").alias("b")))
    groups = connected_components(links)
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("part")).checkpoint()

    key = Window.partitionBy("key")
    mixed = (keyed(labelled).withColumn("low", F.min("part").over(key)).withColumn("high", F.max("part").over(key))
             .where("low < high").select("key", "fp", "part"))
    other = mixed.select("key", F.col("fp").alias("fp2"), F.col("part").alias("part2"))
    pairs = mixed.join(other, "key").where((F.col("part") < F.col("part2")) & (_apart("fp", "fp2") <= most_bits))
    merged = connected_components(pairs.select(F.col("part").alias("a"), F.col("part2").alias("b")))
    return labelled.join(merged.withColumnRenamed("node", "part"), "part", "left").select(
        "fp", F.coalesce("component", "part").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Rows ``(doc_id, fp, component_id)``, one for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included. Null and empty texts have fingerprint 0 and are linked like others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_column("text", shingle).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = link_fingerprints(distinct.select("fp"), most_bits)
    firsts = groups.join(distinct, "fp")
    smallest = firsts.groupBy("group").agg(F.min("first_id").alias("component_id"))
    owners = groups.join(smallest, "group").select("fp", "component_id")
    return marked.join(owners, "fp").select("doc_id", "fp", "component_id")
