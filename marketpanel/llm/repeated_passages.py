"""Remove passages that an earlier document already has, by seed and extend.

A passage is a window of ``window`` consecutive words. Each window elects a
seed: the smallest hash among its runs of ``SEED_WORDS`` words. Equal windows
elect equal seeds, so documents that share no seed share no window.

The seeds that documents share are joined. A seed is extended to both sides over
all windows that elect it; where an earlier document has the same extension, it
repeats as a whole. Extensions that differ are compared window by window, one
document for each distinct extension, so thousands of copies are never paired.
Matches that touch or overlap join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.session import ensure_checkpoint_dir

WINDOW_WORDS = 50
SEED_WORDS = 20

#: Most bytes of a word that is hashed together with others, eight bytes at a time.
SHORT_WORD = 64
#: Bytes of text from which words are hashed; shorter texts wait for others.
HASHED_BYTES = 1 << 17

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: What keeps the first 0 to 8 of eight bytes.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends, in bytes."""
    blanks = np.flatnonzero(_BLANK[np.frombuffer(text, np.uint8)])
    starts, ends = np.append(0, blanks + 1), np.append(blanks, len(text))
    words = starts < ends
    return starts[words], ends[words]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ numbers >> np.uint64(shift)) * np.uint64(factor)
    return numbers ^ numbers >> np.uint64(31)


def _hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    eights = np.ndarray(len(text) + 1, "V8", text + bytes(8), strides=(1,))  # the eight bytes from each place on
    hashes = _mixed(eights[starts].view("<u8") & _FIRST[np.minimum(sizes, 8)]) + sizes.astype(np.uint64)
    for at in range(8, SHORT_WORD, 8):
        longer = np.flatnonzero(sizes > at)
        if not len(longer):
            break
        more = eights[starts[longer] + at].view("<u8") & _FIRST[np.minimum(sizes[longer] - at, 8)]
        hashes[longer] = _mixed(hashes[longer] ^ more)
    for k in np.flatnonzero(sizes > SHORT_WORD):
        hashes[k] = xxhash.xxh3_64_intdigest(text[starts[k]:ends[k]])
    return hashes


def word_hashes(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """The hashes of each text's words. Short texts are hashed together, since calls for each word or text take most of the time."""
    def hashed(group: list[bytes]) -> list[np.ndarray]:
        joined = b" ".join(group)
        starts, ends = word_spans(joined)
        nexts = np.cumsum([len(text) + 1 for text in group])[:-1]
        return np.split(_hashes(joined, starts, ends), np.searchsorted(starts, nexts))

    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= HASHED_BYTES:
            yield from hashed(group)
            group, size = [], 0
    if group:
        yield from hashed(group)


class Passages:
    """Hashes of the runs of words of one text, from the hashes of its words."""

    def __init__(self, hashes: np.ndarray):
        self.n = len(hashes)
        self.up = self._powers(_BASE)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._powers(_BACK)[: self.n])])

    def _powers(self, base: int) -> np.ndarray:
        steps = np.full(self.n + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the words from each start up to its end, wherever in a text they stand."""
        mixed = (self.sums[ends] - self.sums[starts]) * self.up[starts]
        mixed ^= mixed >> np.uint64(31)
        mixed = mixed * np.uint64(0xBF58476D1CE4E5B9) + (ends - starts).astype(np.uint64)
        return mixed ^ mixed >> np.uint64(29)

    def windows(self, window: int) -> np.ndarray:
        at = np.arange(self.n - window + 1)
        return self.hashes(at, at + window)

    def seeds(self, window: int) -> np.ndarray:
        """The seed that each window elects."""
        size = min(SEED_WORDS, window)
        least, reach, want = self.windows(size), 1, window - size + 1
        while reach < want:
            step = min(reach, want - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        return least


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack(t.as_py()) if t.is_valid else None for t in texts], pa.binary())


def _seed_runs(docs: DataFrame, window: int) -> DataFrame:
    """Rows ``(seed, extension, doc_id, start, n)``: ``n`` windows from ``start`` on elect the seed."""
    def runs(batches):
        for batch in batches:
            found = []
            for doc_id, words in zip(batch.column(0).to_pylist(), word_hashes(t.as_py() for t in batch.column(1))):
                passages = Passages(words)
                if passages.n < window:
                    continue
                seeds = passages.seeds(window)
                starts = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]]))
                ends = np.append(starts[1:], len(seeds))
                found.append((seeds[starts].view(np.int64), passages.hashes(starts, ends + window - 1).view(np.int64),
                              np.full(len(starts), doc_id), starts.astype(np.int32), (ends - starts).astype(np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["seed", "extension", "doc_id", "start", "n"])

    return docs.mapInArrow(runs, "seed long, extension long, doc_id long, start int, n int")


def _windows_of_seeds(docs: DataFrame, window: int) -> DataFrame:
    """Rows ``(seed, key, doc_id, start)`` for the windows that elect one of a document's listed ``seeds``."""
    def windows(batches):
        for batch in batches:
            texts = (zstandard.decompress(t.as_py()) for t in batch.column(1))
            for doc_id, words, wanted in zip(batch.column(0).to_pylist(), word_hashes(texts), batch.column(2)):
                passages = Passages(words)
                chosen = wanted.values.to_numpy(zero_copy_only=False).view(np.uint64)
                seeds = passages.seeds(window)
                starts = np.flatnonzero(np.isin(seeds, chosen))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[starts].view(np.int64)),
                     pa.array(passages.hashes(starts, starts + window).view(np.int64)),
                     pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32))],
                    names=["seed", "key", "doc_id", "start"])

    return docs.mapInArrow(windows, "seed long, key long, doc_id long, start int")


def _in_earlier(rows: DataFrame, keys: list[str], firsts: DataFrame) -> DataFrame:
    """The rows whose key an earlier document has too. ``firsts`` has one row a key, so Spark can split a key that many documents share."""
    return rows.join(firsts, keys).where("doc_id > first_id")


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows ``(doc_id, start, n)``: ``n`` windows from word ``start`` on are in a document with a smaller id."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    # Tables of their own: texts are hashed once, and the joins below deal out both sides anew, which lets
    # Spark split the keys that a great many documents share.
    runs = _seed_runs(texts, window).checkpoint()
    # Most seeds occur once; the rest of the work is on the others.
    repeated = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("seed")
    shared = runs.join(repeated, "seed").checkpoint()

    first = F.min("doc_id").alias("first_id")
    firsts = shared.groupBy("seed", "extension").agg(first).checkpoint()
    whole = _in_earlier(shared, ["seed", "extension"], firsts).select("doc_id", "start", "n")

    mixed = firsts.groupBy("seed").agg(F.count(F.lit(1)).alias("extensions")).where("extensions > 1").select("seed")
    wanted = firsts.join(mixed, "seed").groupBy(F.col("first_id").alias("doc_id")).agg(
        F.collect_set("seed").alias("seeds"))
    # Dealt out before the join, so that packing and unpacking never share a task and its two workers.
    packed = texts.select("doc_id", _packed("text").alias("text")).repartition("doc_id")
    windows = _windows_of_seeds(packed.join(wanted, "doc_id").select("doc_id", "text", "seeds"), window).checkpoint()
    owners = windows.groupBy("seed", "key").agg(first).checkpoint()
    single = _in_earlier(windows, ["seed", "key"], owners).select("doc_id", "start", F.lit(1).alias("n"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut repeated passages out of ``text``, and add ``n_words`` and ``n_removed``.

    Words are removed that a window covers whose words also start in a document
    with a smaller ``doc_id``; windows are judged on the texts as they came in.
    A text without repeats stays as it is; a null text stays null and has no
    words. ``doc_id`` names a document: rows that repeat it are treated alike,
    and rows without one stay as they are.
    """
    spans = find_repeats(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("_spans"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, text: binary>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for packed, found in zip(texts, repeats):
            text = zstandard.decompress(packed.as_py()) if packed.is_valid else None
            if text is None or not found.is_valid:
                rows.append((len(word_spans(text or b"")[0]), 0, text))
            else:
                rows.append(_without(text, found.values, window))
        words, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary())], names=["n_words", "n_removed", "text"])

    # A condition on the result must not make Spark cut every text a second time.
    cut = cut.asNondeterministic()
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "_spans", "_cut")]
    packed = docs.select(*columns).withColumn("text", _packed(F.col("text").cast("binary"))).repartition("doc_id")
    done = packed.join(spans, "doc_id", "left").withColumn("_cut", cut("text", "_spans"))
    return done.withColumn("text", F.col("_cut.text").cast("string")).select(
        *columns, F.col("_cut.n_words").alias("n_words"), F.col("_cut.n_removed").alias("n_removed"))


def _without(text: bytes, spans: pa.StructArray, window: int) -> tuple[int, int, bytes]:
    """Words, removed words and what is left of a text when its repeats are cut out."""
    words, _ = word_spans(text)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = spans.field("start").to_numpy(zero_copy_only=False)
    ends = starts + spans.field("n").to_numpy(zero_copy_only=False) + window - 1
    np.add.at(edges, np.minimum(starts, len(words)), 1)
    np.add.at(edges, np.minimum(ends, len(words)), -1)
    inside = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, last in turns.reshape(-1, 2):  # words from first up to last go, with the blanks after them
        kept.append(text[at:words[first]])
        at = words[last] if last < len(words) else len(text)
    kept.append(text[at:])
    return len(words), int(inside.sum()), b"".join(kept)
