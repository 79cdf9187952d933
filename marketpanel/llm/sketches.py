"""Bottom-k sketches of documents: the smallest hashes of their word shingles.

A sketch stands for the set of shingles. The sketch of several parts is the
bottom k of their sketches, and two sketches estimate how alike the sets are,
how much of one lies in the other, and how many distinct shingles there are.
Everything is built-in functions, so sketches are made inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_BLANKS = r"[\x20\x09-\x0D]+"


def shingle_hashes(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Hash of every run of ``shingle`` words; a shorter text is one shingle, a null or blank one has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _BLANKS), lambda w: w != "")

    def from_words(hashes: Column) -> Column:
        def at(first: Column, i: Column) -> Column:
            return F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, shingle)))

        long = F.slice(F.transform(hashes, at), F.lit(1), F.greatest(F.size(hashes) - (shingle - 1), F.lit(0)))
        whole = F.array(F.xxhash64(hashes))
        return F.when(F.size(hashes) == 0, F.slice(hashes, 1, 0)).when(F.size(hashes) < shingle, whole).otherwise(long)

    return F.get(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), from_words), F.lit(0))


def bottom(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The smallest distinct hashes in ascending order."""
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """Bottom-k sketch of a text column; equal texts have equal sketches."""
    return bottom(shingle_hashes(text, shingle), size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of both parts together."""
    return bottom(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of shingles that both sets have among all that either has; 1 for two empty sets."""
    both = F.size(F.array_intersect(merge(a, b, size), F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / F.size(merge(a, b, size)))


def distinct_count(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for sketches that are not full."""
    last = (F.get(a, F.lit(size - 1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / last)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    shared = resemblance(a, b, size) * distinct_count(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_count(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
