"""Quality rules for documents: counted signals and divergence from language references.

The reference of a language is two histograms over all of its documents: which
classes of characters they hold, and how often each of its most common words
occurs. A document whose histograms lie far from every language's, measured as
Jensen-Shannon distance, is not running text. Short documents have noisy
histograms, so the distance they are allowed grows as their words get fewer,
and below ``MIN_WORDS`` a document fails before any comparison.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.session import ensure_checkpoint_dir

#: Documents with fewer words fail; so do those with more than this share of words in repeated windows.
MIN_WORDS = 20
REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
COMMON_WORDS = 30
#: Squared distance allowed from a reference, and what is added to it divided by the number of words.
CLASS_DISTANCE, CLASS_NOISE = 0.18, 3.5
WORD_DISTANCE, WORD_NOISE = 0.22, 6.5

_BLANKS = [0x20, *range(0x09, 0x0E)]


def _class_table() -> np.ndarray:
    """Which of seven classes each byte counts for; bytes inside a character count for none."""
    table = np.zeros((256, 7), np.int64)
    classes = [range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), _BLANKS, b".,;:'\"!?-()", range(0xC0, 0x100)]
    for k, members in enumerate(classes):
        table[list(members), k] = 1
    table[:0x80, 6] = 1 - table[:0x80].sum(axis=1)
    return table


_CLASSES = _class_table()
_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WINDOW_WORDS + 1)], np.uint64)


def byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``size`` words that the text holds twice or more, the first included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    keys = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(keys[k:k + n] * _MIX[k] for k in range(size))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int64)
    edges = np.concatenate([starts, np.zeros(size, np.int64)])
    edges[size:] -= starts
    return int((np.cumsum(edges) > 0).sum())


def signals(text: bytes, words: list[bytes], counts: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words."""
    lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else []
    characters = int(counts.sum() - counts[0x80:0xC0].sum() - counts[_BLANKS].sum())
    return len(words), characters, int(counts[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(words)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms with sum 1, between 0 and 1."""
    middle = (p + q) / 2
    def part(a: np.ndarray) -> float:
        seen = a > 0
        return float((a[seen] * np.log2(a[seen] / middle[seen])).sum())
    return max(0.0, (part(p) + part(q)) / 2) ** 0.5


def language_references(docs: DataFrame, common: int = COMMON_WORDS) -> list[dict]:
    """Histograms of each language over all its documents; documents without a language are left out.

    Returned to the driver: per language seven class counts and ``common`` words.
    """
    def count(batches):
        for batch in batches:
            found: dict[str, tuple[Counter, np.ndarray]] = {}
            for language, text in zip(batch.column(0), batch.column(1)):
                words, classes = found.setdefault(language.as_py(), (Counter(), np.zeros(7, np.int64)))
                data = text.as_py()
                words.update(data.lower().split())
                classes += byte_counts(data) @ _CLASSES
            for language, (words, classes) in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * (len(words) + 7)), pa.array([False] * len(words) + [True] * 7),
                     pa.array([*words, *(b"%d" % k for k in range(7))], pa.binary()),
                     pa.array([*words.values(), *classes.tolist()], pa.int64())],
                    names=["lang", "is_class", "item", "n"])

    texts = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = texts.select("lang", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, is_class boolean, item binary, n long")
    ensure_checkpoint_dir(docs.sparkSession)
    totals = counted.groupBy("lang", "is_class", "item").agg(F.sum("n").alias("n")).checkpoint()
    rank = Window.partitionBy("lang", "is_class").orderBy(F.desc("n"), "item")
    all_words = totals.where(~F.col("is_class")).groupBy("lang").agg(F.sum("n").alias("all_words"))
    top = totals.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= max(common, 7)).drop("rank")
    found: dict[str, dict] = {}
    for row in top.collect():
        found.setdefault(row["lang"], {"classes": {}, "words": {}})[
            "classes" if row["is_class"] else "words"][bytes(row["item"])] = row["n"]
    sizes = {row["lang"]: row["all_words"] for row in all_words.collect()}
    references = []
    for language in sorted(found):
        classes = np.array([found[language]["classes"][b"%d" % k] for k in range(7)], float)
        words = dict(sorted(found[language]["words"].items(), key=lambda x: (-x[1], x[0]))[:common])
        if not words:
            continue
        shares = np.array([*words.values(), sizes[language] - sum(words.values())], float)
        references.append({"lang": language, "classes": classes / classes.sum(),
                           "words": {w: i for i, w in enumerate(words)}, "shares": shares / shares.sum()})
    return references


def nearest_reference(words: list[bytes], counts: np.ndarray, references: list[dict]) -> tuple[float, float]:
    """Class and word distance to the language whose sum of both is smallest."""
    classes = counts @ _CLASSES
    classes = classes / max(1, classes.sum())
    seen = Counter(words)
    found = []
    for reference in references:
        shares = np.zeros(len(reference["shares"]))
        for word, i in reference["words"].items():
            shares[i] = seen[word]
        shares[-1] = len(words) - shares.sum()
        found.append((distance(classes, reference["classes"]), distance(shares / len(words), reference["shares"])))
    return min(found, key=sum)


def apply_quality_rules(docs: DataFrame, references: list[dict]) -> DataFrame:
    """Add the counted signals, both distances, ``base_failed`` and ``kept`` to each document.

    A null or empty text has no words and fails. Without any reference only the
    counted rules decide. Columns of these names are replaced.
    """
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf("struct<" + ", ".join(f"{f}: long" for f in fields) + ", class_distance: double, word_distance: double>")
    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or b""
            words, counts = text.split(), byte_counts(text)
            near = (None, None)
            if references and len(words) >= MIN_WORDS:
                near = nearest_reference(text.lower().split(), counts, references)
            rows.append((*signals(text, words, counts), *near))
        columns = list(zip(*rows)) or [()] * 7
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:5]), *(pa.array(c, pa.float64()) for c in columns[5:])],
            names=[*fields, "class_distance", "word_distance"])

    found = docs.withColumn("_judged", judged(F.col("text").cast("binary")))
    for name in [*fields, "class_distance", "word_distance"]:
        found = found.withColumn(name, F.col(f"_judged.{name}"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))
    near = ((F.pow("class_distance", F.lit(2)) <= CLASS_DISTANCE ** 2 + CLASS_NOISE / F.col("n_words"))
            & (F.pow("word_distance", F.lit(2)) <= WORD_DISTANCE ** 2 + WORD_NOISE / F.col("n_words")))
    return (found.drop("_judged").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True))))
