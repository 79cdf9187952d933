"""Token ids in compressed wavelet matrices, one file per shard.

A shard stores the ids of consecutive documents as bit-planes: plane 0 has the
highest bit of every token in text order, and each further plane has the next
bit after a stable partition by the bit before. Planes are cut into blocks that
are compressed one by one and carry the number of ones before them, so token
access, counting and occurrence lookup read a few blocks of one file.

File: magic, length of the header, JSON header, compressed document table
(``doc_id``, ``start`` as 64-bit integers), then the blocks of every plane.
"""

from __future__ import annotations

import functools
import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.byte_bpe import text_encoder

MAGIC = b"TOKWM001"
BLOCK_BITS = 1 << 18
#: Tokens after which a shard is closed; with the longest document this bounds a task's memory.
SHARD_TOKENS = 1 << 22

_MANIFEST = ("part int, shard int, path string, docs long, tokens long")


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, as Arrow names it, and the path in it."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def pack(tokens: np.ndarray, doc_ids: list, starts: list[int], width: int) -> bytes:
    """The file of one shard; ids of more than ``width`` bits are an error."""
    if len(tokens) and int(tokens.max()) >> width:
        raise ValueError(f"token id {int(tokens.max())} needs more than {width} bits")
    compressor = zstandard.ZstdCompressor(level=1)
    level = tokens.astype(np.uint16 if width <= 16 else np.uint32)
    planes, blocks, at = [], [], 0
    for shift in range(width - 1, -1, -1):
        ones = (level & (1 << shift)).astype(bool)
        bits = np.packbits(ones)
        offsets, before, seen = [], [], 0
        for lo in range(0, len(bits), BLOCK_BITS // 8):
            part = bits[lo:lo + BLOCK_BITS // 8]
            before.append(seen)
            seen += int(np.bitwise_count(part).sum())
            block = compressor.compress(part.tobytes())
            offsets.append((at, len(block)))
            blocks.append(block)
            at += len(block)
        planes.append({"zeros": len(ones) - seen, "blocks": offsets, "ones": before})
        # Taking by position is several times faster than by mask, as the bits are close to random.
        level = np.concatenate([level.take(np.flatnonzero(~ones)), level.take(np.flatnonzero(ones))])
    documents = compressor.compress(
        np.array([-1 if d is None else d for d in doc_ids], "<i8").tobytes() + np.array(starts, "<i8").tobytes())
    nulls = [i for i, d in enumerate(doc_ids) if d is None]
    header = json.dumps({"tokens": len(tokens), "docs": len(doc_ids), "nulls": nulls, "width": width,
                         "table": len(documents), "planes": planes}).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, documents, *blocks])


class TokenShard:
    """Reads one shard file; blocks are fetched and unpacked when first needed."""

    def __init__(self, source):
        self.source = source
        if self._read(0, 8) != MAGIC:
            raise ValueError("not a token shard")
        size = int.from_bytes(self._read(8, 8), "little")
        header = json.loads(self._read(16, size))
        self.size, self.width, self.planes = header["tokens"], header["width"], header["planes"]
        table = zstandard.decompress(self._read(16 + size, header["table"]))
        self.doc_ids, self.starts = np.frombuffer(table, "<i8").reshape(2, header["docs"])
        self.doc_ids = self.doc_ids.astype(object)
        self.doc_ids[header["nulls"]] = None
        self.base = 16 + size + header["table"]
        self.block = functools.lru_cache(maxsize=256)(self._block)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def _block(self, plane: int, block: int) -> np.ndarray:
        at, size = self.planes[plane]["blocks"][block]
        return np.unpackbits(np.frombuffer(zstandard.decompress(self._read(self.base + at, size)), np.uint8))

    def _ones(self, plane: int, i: int) -> int:
        """Ones of a plane before position ``i``."""
        block, rest = divmod(i, BLOCK_BITS)
        if block == len(self.planes[plane]["blocks"]):
            return self.size - self.planes[plane]["zeros"]
        return self.planes[plane]["ones"][block] + int(self.block(plane, block)[:rest].sum())

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        token = 0
        for k, plane in enumerate(self.planes):
            bit = int(self.block(k, i // BLOCK_BITS)[i % BLOCK_BITS])
            token, ones = token << 1 | bit, self._ones(k, i)
            i = plane["zeros"] + ones if bit else i - ones
        return token

    def _range(self, token: int, lo: int, hi: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between two positions end up below the last plane."""
        for k, plane in enumerate(self.planes):
            a, b = self._ones(k, lo), self._ones(k, hi)
            lo, hi = (plane["zeros"] + a, plane["zeros"] + b) if token >> (self.width - 1 - k) & 1 else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, lo: int = 0, hi: int | None = None) -> int:
        """How often ``token`` occurs from position ``lo`` up to ``hi``."""
        if token >> self.width:
            return 0
        first, last = self._range(token, lo, self.size if hi is None else hi)
        return last - first

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the ``k``-th zero or one of a plane, counted from 0."""
        before = np.array(self.planes[plane]["ones"])
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self.block(plane, block) == bit)[k - before[block]])

    def occurrence(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, counted from 0."""
        first, last = self._range(token, 0, self.size) if not token >> self.width else (0, 0)
        if not 0 <= k < last - first:
            raise IndexError(k)
        i = first + k
        for plane in range(self.width - 1, -1, -1):
            bit = token >> (self.width - 1 - plane) & 1
            i = self._select(plane, bit, i - self.planes[plane]["zeros"] if bit else i)
        return i

    def tokens(self) -> np.ndarray:
        """All tokens in order, by undoing the partitions from the last plane up."""
        values = np.zeros(self.size, np.uint16 if self.width <= 16 else np.uint32)
        for k in range(self.width - 1, -1, -1):
            blocks = [self._block(k, b) for b in range(len(self.planes[k]["blocks"]))]
            ones = np.concatenate(blocks)[: self.size].view(bool) if blocks else np.zeros(0, bool)
            zeros, above = self.planes[k]["zeros"], np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:] | (1 << (self.width - 1 - k))
            values = above
        return values


def write_shards(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, width: int = 16,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``text`` in ascending ``doc_id`` order and write shard files below ``folder``.

    ``end_id`` follows every document; a null text has no other token, and a
    null ``doc_id`` comes first. Returns the manifest: one row per shard, in
    order of ``(part, shard)``. A task that runs again writes files of new
    names, and the manifest lists those of the attempt that counted.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        from pyspark import TaskContext

        part, shard, attempt = TaskContext.get().partitionId(), 0, uuid.uuid4().hex[:12]
        encoder, (files, root) = text_encoder(vocabulary), filesystem(folder)
        buffers, ids, starts, at = [], [], [], 0

        def close():
            path = f"{root}/{part:06d}-{shard:05d}-{attempt}.tokens"
            with files.open_output_stream(path, compression=None) as out:
                out.write(pack(np.frombuffer(b"".join(buffers), "<u4"), ids, starts, width))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "shard": shard, "path": path, "docs": len(ids), "tokens": at}],
                pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()),
                           ("docs", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                encoded = encoder.encode(text.as_py() or "") + end
                buffers.append(encoded)
                ids.append(doc_id.as_py())
                starts.append(at)
                at += len(encoded) // 4
                if at >= shard_tokens:
                    yield close()
                    shard += 1
                    buffers, ids, starts, at = [], [], [], 0
        if ids:
            yield close()
        encoder.forget()

    files, root = filesystem(folder)
    files.create_dir(root, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, _MANIFEST).checkpoint()


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document, from the shard files: its place in the token sequence and its ids' checksum.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` its own
    with the end token, ``ids_crc32`` is the CRC-32 of the ids as little-endian
    32-bit integers.
    """
    def read(batches):
        files, _ = filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as source:
                    shard = TokenShard(source)
                    tokens = shard.tokens()
                ends = [*shard.starts[1:], shard.size]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(shard.starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids.tolist(), pa.int64()), pa.array(shard.starts + row["before"]),
                     pa.array(np.array(ends, np.int64) - shard.starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    shards = max(1, min(manifest.count(), 10_000))
    return placed.repartition(shards).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
