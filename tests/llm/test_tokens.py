"""Encoding against another BPE library, round trips, shard access against plain lists."""

import io
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketpanel.llm import byte_bpe, length_histogram, token_shards

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct(name):
    return tiktoken.Encoding("direct", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(vocabulary(name)), special_tokens={})


@pytest.mark.parametrize("ours, theirs", [("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"),
                                          ("byte_bpe_multi_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")])
def test_ids_equal_those_of_another_library(ours, theirs, odd_texts):
    draw = random.Random(5)
    signs = " \n\t\r  \x1c\x85\xa0　'sdtlmre12٣é漢ab#$%-_.,!😀́ß"
    texts = [t or "" for t in odd_texts] + ["".join(draw.choices(signs, k=draw.randint(1, 40))) for _ in range(3000)]
    encoder, other = byte_bpe.TextEncoder(vocabulary(ours)), direct(theirs)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == other.encode_ordinary(text), repr(text[:60])


@pytest.mark.parametrize("line", ["abc.com", "word1", "a-b,", "word,", "1a", "é.txt\t", "x\n"])
@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_long_lists_without_spaces(name, line):
    text = "\n".join([line] * 5000)
    ours = vocabulary(name + (".json" if name == "byte_bpe_50k" else ".tiktoken"))
    assert np.frombuffer(byte_bpe.TextEncoder(ours).encode(text), "<u4").tolist() == direct(name + ".tiktoken").encode_ordinary(text)


def test_round_trip_and_spans(odd_docs, odd_texts):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.encode_documents(odd_docs, path).withColumn("spans", byte_bpe.span_column(F.col("token_ids"), path))
    for row in rows.collect():
        text = odd_texts[row["doc_id"]] or ""
        assert bytes(row["decoded"]).decode() == text
        assert len(row["spans"]) == len(row["token_ids"])
        if row["spans"]:
            assert row["spans"][0]["start"] == 0 and row["spans"][-1]["end"] == len(text)
            assert all(a["start"] < a["end"] for a in row["spans"])


def test_length_histogram_sums(odd_docs, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    lengths = [r[0] for r in odd_docs.select(length_histogram.token_count(F.col("text"), path)).collect()]
    found = length_histogram.length_histogram(odd_docs, path)
    for row in found.collect():
        n = row["n_tokens"]
        assert row["n_docs"] == lengths.count(n)
        assert row["docs_at_least"] == sum(x >= n for x in lengths)
        assert row["tokens_at_least"] == sum(x for x in lengths if x >= n)
        assert row["truncated_total"] == sum(min(x, n) for x in lengths)
    assert length_histogram.truncated_total(found, 100) == sum(min(x, 100) for x in lengths)
    assert length_histogram.length_quantile(found, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]
    assert length_histogram.length_histogram(no_docs, path).count() == 0


def test_shard_access_counting_and_occurrences(monkeypatch):
    monkeypatch.setattr(token_shards, "BLOCK_BITS", 1 << 10)
    tokens = np.random.default_rng(3).zipf(1.4, 5000) % 600
    shard = token_shards.TokenShard(io.BytesIO(token_shards.pack(tokens, [4, None], [0, 77], 10)))
    assert shard.tokens().tolist() == tokens.tolist() and shard.doc_ids.tolist() == [4, None]
    assert [shard.access(i) for i in (0, 1023, 1024, 4999)] == tokens[[0, 1023, 1024, 4999]].tolist()
    for token in (1, 2, 599, 5000):
        places = np.flatnonzero(tokens == token)
        assert shard.count(token) == len(places)
        assert shard.count(token, 1000, 3000) == ((places >= 1000) & (places < 3000)).sum()
        assert [shard.occurrence(token, k) for k in range(len(places))] == places.tolist()
        with pytest.raises(IndexError):
            shard.occurrence(token, len(places))


def test_ids_too_wide_for_a_shard():
    with pytest.raises(ValueError, match="70000"):
        token_shards.pack(np.array([1, 70_000]), [1], [0], 16)
    shard = token_shards.TokenShard(io.BytesIO(token_shards.pack(np.array([1, 70_000]), [1], [0], 17)))
    assert shard.tokens().tolist() == [1, 70_000]


def test_shards_hold_all_documents_in_order(spark, odd_docs, odd_texts, no_docs):
    folder, path = tempfile.mkdtemp(prefix="shards-"), vocabulary("byte_bpe_50k.json")
    manifest = token_shards.write_shards(odd_docs, folder, path, shard_tokens=2000)
    found = {r["doc_id"]: r for r in token_shards.read_documents(manifest, folder).collect()}
    other, at = direct("byte_bpe_50k.tiktoken"), 0
    assert manifest.count() > 1 and len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = np.array([*other.encode_ordinary(text or ""), 0], "<u4")
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_shards.read_documents(token_shards.write_shards(no_docs, folder, path), folder).count() == 0
