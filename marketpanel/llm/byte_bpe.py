"""Byte-level BPE: texts to token ids and back, on Arrow batches.

Encoding runs in the ``tokenizers`` library. A split pattern cuts a text before
every single space that a visible character follows, so the ids of such a word
never depend on its neighbours; each worker therefore keeps the ids of words it
has met and calls the library for new ones only.

Vocabulary files spell bytes as printable characters. ``byte_characters`` is
that table; decoding reverses it, token by token, so characters whose bytes are
split over several tokens come back whole.
"""

from __future__ import annotations

import base64
import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

#: Words a worker remembers before it starts afresh, and the longest word it remembers.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 60

_ODD_SPACE = re.compile(r" (?!\S)")
_WORD_CUT = re.compile(r" (?=\S)")
_LETTERS = re.compile(r"[^\W\d_]+")


@functools.cache
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 upwards, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {b: chr(b) for b in printable}
    rest = [b for b in range(256) if b not in table]
    return table | {b: chr(256 + i) for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges, in every word, the pair whose joined token ranks lowest.

    Every way to cut a token into two tokens is a merge, at the rank of the token.
    """
    chars = byte_characters()
    spelled = {token: "".join(map(chars.__getitem__, token)) for token in ranks}
    merges = [(spelled[token[:cut]], spelled[token[cut:]])
              for token in sorted(ranks, key=ranks.get)
              for cut in range(1, len(token))
              if token[:cut] in ranks and token[cut:] in ranks]
    vocabulary = {text: ranks[token] for token, text in spelled.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer from a ``.json`` definition or a ``.tiktoken`` rank file."""
    if path.endswith(".tiktoken"):
        return tokenizer_from_ranks(read_ranks(path))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their spelling inside a text is ordinary text
    return tokenizer


def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    if path.endswith(".tiktoken"):
        return {rank: token for token, rank in read_ranks(path).items()}
    with open(path, encoding="utf-8") as definition:
        spec = json.load(definition)
    back = {char: byte for byte, char in byte_characters().items()}
    table = {i: bytes(map(back.__getitem__, text)) for text, i in spec["model"]["vocab"].items()
             if all(c in back for c in text)}
    return table | {t["id"]: t["content"].encode() for t in spec.get("added_tokens", ())}


class _WordIds(dict):
    """Ids of words as little-endian 32-bit integers, found on first use.

    ``lead`` is what stands before each word: nothing, or a space.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str = "", bare: _WordIds | None = None):
        super().__init__()
        self.tokenizer, self.lead, self.bare = tokenizer, lead, self if bare is None else bare
        self.spelling = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        self.spelled_lead = lead.translate(self.spelling)

    def _merged(self, spelled: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _keep(self, word: str, ids: bytes) -> None:
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids

    def _part(self, part: str, letters: bool) -> bytes:
        """Ids of a part of a word that the split pattern never joins with what follows."""
        ids = self.get(part)
        if ids is None:
            if letters and part.isascii():  # letters of ASCII stand for themselves
                ids = self._merged(self.spelled_lead + part)
            elif letters:
                ids = self._merged((self.lead + part).encode().decode("latin-1").translate(self.spelling))
            else:
                pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.lead + part)
                ids = b"".join([self._merged(piece) for piece, _ in pieces])
            self._keep(part, ids)
        return ids

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            return self._part(word, True)
        found, table, at = [], self, 0
        while at < len(word):
            stem = _LETTERS.match(word, at)
            letters = bool(stem) and stem.group().isalpha()  # one match of the split pattern, whatever follows
            line = -1 if letters else word.find("\n", at)
            lone = line > at and word[line + 1:line + 2].isalpha() and not word[line - 1].isspace()
            end = stem.end() if letters else line if lone else len(word)
            found.append(table._part(word[at:end], letters))
            at, table = end, self.bare
            if lone:
                found.append(table._part("\n", False))
                at += 1
        ids = b"".join(found)
        self._keep(word, ids)
        return ids


class TextEncoder:
    """Encodes whole texts; use one per worker process through ``text_encoder``."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        self.first = _WordIds(tokenizer)
        self.later = _WordIds(tokenizer, " ", self.first)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if not text:
            return b""
        words = _WORD_CUT.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        ids = b"".join(map(self.later.__getitem__, words[1:]))
        return self.first[words[0]] + ids if words[0] else ids

    def forget(self) -> None:
        """Give back the memory of remembered words. Spark keeps workers for later jobs, so call this when a task ends."""
        self.first.clear()
        self.later.clear()
        pa.default_memory_pool().release_unused()


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


@functools.cache
def _byte_table(path: str) -> dict[int, bytes]:
    return token_bytes(path)


def texts_of(column: pa.Array):
    """Texts of a column one after the other, null as empty."""
    return (value.as_py() or "" for value in column)


def lists_of(buffers: list[bytes]) -> pa.Array:
    """One list of integers for each buffer of 32-bit ids."""
    offsets = np.zeros(len(buffers) + 1, np.int32)
    np.cumsum([len(b) // 4 for b in buffers], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(buffers), "<i4")))


def encode_column(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column; null and empty texts have none.

    ``vocabulary`` is a file that every worker can open.
    """
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(vocabulary)
        for texts in batches:
            yield lists_of([encoder.encode(t) for t in texts_of(texts)])
        encoder.forget()

    return ids(text)


def decode_column(ids: Column, vocabulary: str) -> Column:
    """The bytes that a column of token ids stands for; null ids give no bytes.

    Cast the result to a string for the text: a character split over tokens is
    whole again, since bytes are joined before they are read as UTF-8.
    """
    @F.arrow_udf(T.BinaryType())
    def decoded(lists: pa.Array) -> pa.Array:
        table = _byte_table(vocabulary)
        return pa.array([b"".join(map(table.__getitem__, x.as_py() or ())) for x in lists], pa.binary())

    return decoded(ids)


def character_spans(ids: list[int], table: dict[int, bytes]) -> list[tuple[int, int]]:
    """Start and end, in characters of the decoded text, of each token.

    A token that holds part of a character spans the whole character.
    """
    text = b"".join(map(table.__getitem__, ids))
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    seen = np.concatenate([[0], np.cumsum(begins)])
    ends = np.cumsum([len(table[i]) for i in ids], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])[: len(ids)]
    return [(max(int(seen[min(a + 1, len(text))]) - 1, 0), int(seen[b])) for a, b in zip(starts, ends)]


def span_column(ids: Column, vocabulary: str) -> Column:
    """Character spans of the tokens in a column of ids, as ``array<struct<start, end>>``."""
    kind = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

    @F.arrow_udf(kind)
    def spans(lists: pa.Array) -> pa.Array:
        table = _byte_table(vocabulary)
        rows = [[{"start": a, "end": b} for a, b in character_spans(x.as_py() or [], table)] for x in lists]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return spans(ids)


def encode_documents(docs: DataFrame, vocabulary: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of ``text`` and the bytes they decode to.

    Both come from one pass, so that Spark does not encode again for each use of
    the ids. Columns of these names that the table already has are replaced.
    """
    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, table = text_encoder(vocabulary), _byte_table(vocabulary)
        for texts in batches:
            buffers = [encoder.encode(t) for t in texts_of(texts)]
            back = [b"".join(map(table.__getitem__, memoryview(b).cast("I").tolist())) for b in buffers]
            yield pa.StructArray.from_arrays([lists_of(buffers), pa.array(back, pa.binary())], names=["ids", "decoded"])
        encoder.forget()

    done = docs.withColumn("_coded", coded("text"))
    return done.withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded")
