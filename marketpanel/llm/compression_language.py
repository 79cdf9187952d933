"""Language of a text by compression: the language whose sample text helps most.

Every language gets a zstandard dictionary of raw sample text. A text is cut
into blocks, so that its end counts as much as its start, and each block is
compressed with every dictionary; the smallest sum names the language. Case is
folded, and where sizes tie, the language with more documents wins.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.samples import sample_ids

UNKNOWN = "und"
#: Sample documents a language, and the size of its dictionary in bytes.
SAMPLE_DOCS = 400
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 4096
LEVEL = 6
#: Pieces taken from a sample document, evenly spaced over its whole text, and the most characters of each.
PIECES = 3
PIECE_LENGTH = 1500
#: Smallest saving over the second-best language at which a prediction counts as sure.
MARGIN = 0.01


def build_dictionaries(texts: dict[str, list[list[str]]], size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw dictionary content by language: equal shares of its sample texts, which come in pieces, in the given order."""
    found = {}
    for language, sample in texts.items():
        share = max(200, size // max(1, len(sample))) // PIECES
        found[language] = b"\n".join(piece.lower().encode()[:share] for pieces in sample for piece in pieces)[:size]
    return {language: data for language, data in found.items() if len(data) >= 8}


def fit_dictionaries(labelled: DataFrame, docs: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """Dictionaries from rows ``(doc_id, text, lang)``; rows without a language or text teach nothing.

    Pieces of at most ``docs`` documents of each language are read to the driver.
    """
    step = F.ceil(F.length("text") / PIECES).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)),
                         lambda i: F.substring("text", i * step + 1, F.least(step, F.lit(PIECE_LENGTH))))
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    chosen = sample_ids(known.select("doc_id", "lang"), "doc_id", "lang", docs).select("doc_id")
    rows = (known.join(F.broadcast(chosen), "doc_id", "left_semi")
            .select("doc_id", "lang", pieces.alias("pieces")).collect())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    texts: dict[str, list[list[str]]] = {language: [] for language in sorted(sizes, key=lambda x: (-sizes[x], x))}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        texts[row["lang"]].append(row["pieces"])
    return build_dictionaries(texts)


class LanguageSizes:
    """Compressed sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = LEVEL):
        self.compressors = {}
        for language, content in dictionaries.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            self.compressors[language] = zstandard.ZstdCompressor(
                dict_data=data, level=level, write_checksum=False, write_content_size=False, write_dict_id=False)

    def predict(self, text: str) -> tuple[str, float]:
        """Language and the share of bytes it saves over the second-best one."""
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted(((sum(len(c.compress(b)) for b in blocks), language)
                        for language, c in self.compressors.items()), key=lambda x: x[0])
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``sure`` to each document.

    ``score`` is the saving over the second-best language, 0 to 1; below
    ``margin`` the prediction is rejected: ``sure`` is false, and callers that
    must not guess treat the language as unknown. A text that is null or has no
    letter is ``und`` with score 0. Dictionaries are sent to every worker; they
    hold ``DICTIONARY_BYTES`` a language at most.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    model = _Lazy(dictionaries)
    guessed = docs.withColumn("_predicted", predicted("text"))
    return (guessed.withColumn("lang_pred", F.col("_predicted.lang")).withColumn("score", F.col("_predicted.score"))
            .withColumn("sure", F.col("score") >= margin).drop("_predicted"))


class _Lazy:
    """Compressors cannot be sent to workers, so each worker builds its own."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries, self.model = dictionaries, None

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "model": None}

    def predict(self, text: str) -> tuple[str, float]:
        self.model = self.model or LanguageSizes(self.dictionaries)
        return self.model.predict(text)
