"""Near-duplicates, repeated passages and sketches against brute force on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketpanel.llm import components, repeated_passages, simhash_dedup, sketches

from .conftest import prose, table


def test_search_keys_find_four_differing_bits():
    draw = np.random.default_rng(1)
    one = draw.integers(0, 1 << 63, 5000, dtype=np.int64)
    flips = np.zeros(len(one), np.uint64)
    for _ in range(4):
        flips ^= np.uint64(1) << draw.integers(0, 64, len(one), dtype=np.uint64)
    two = (one.view(np.uint64) ^ flips).view(np.int64)
    for a, b in zip(simhash_dedup.search_keys(one), simhash_dedup.search_keys(two)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def roots(n, links):
    owner = list(range(n))
    for _ in range(n):
        for a, b in links:
            owner[a] = owner[b] = min(owner[a], owner[b])
    return owner


def test_components_by_rounds(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(draw.randrange(50, 120), draw.randrange(50, 120)) for _ in range(50)]
    want = roots(120, links)
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(frame).collect()}
    assert found == {n: want[n] for n in {x for a, b in links if a != b for x in (a, b)}}
    assert components.connected_components(frame.limit(0)).count() == 0


def test_groups_match_brute_force(spark, odd_docs, odd_texts, no_docs):
    base = prose(9, 400).split()
    texts = [*odd_texts, *(" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 400, 9))]
    marks = [simhash_dedup.fingerprint((t or "").encode()) for t in texts]
    want = roots(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 4])
    found = simhash_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(want))
    assert {r["doc_id"]: r["fp"] % (1 << 64) for r in found} == dict(enumerate(marks))
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_removed_passages_match_brute_force(spark, odd_texts, no_docs):
    parts = [prose(20 + i, 70) for i in range(4)]
    draw = random.Random(4)
    texts = [*odd_texts, *(" ".join(draw.choice(parts)[draw.randrange(40):] if draw.random() < 0.5 else prose(99 + i, 30)
                                    for _ in range(5)) for i in range(30))]
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert (found[i]["text"] or "").encode().split() == [w for k, w in enumerate(words) if k not in gone]
        assert gone or found[i]["text"] == text
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_words_are_hashed_many_at_a_time(monkeypatch):
    """Made-up texts. Equal words have equal hashes wherever they stand, and only long words are hashed one by one."""
    calls, digest = [], repeated_passages.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(repeated_passages.xxhash, "xxh3_64_intdigest", lambda word: calls.append(word) or digest(word))
    monkeypatch.setattr(repeated_passages, "HASHED_BYTES", 3000)
    texts = [b"", b" \x0b", *(prose(k, 50).encode() for k in range(40)), b"a\x00 a \x1c", b"".join(b" " + b"x" * k for k in range(90)), b""]
    found = [repeated_passages.Passages(words).windows(1).tolist() for words in repeated_passages.word_hashes(texts)]
    assert [len(hashes) for hashes in found] == [len(text.split()) for text in texts]
    pairs = {pair for text, hashes in zip(texts, found) for pair in zip(text.split(), hashes)}
    assert len(pairs) == len({word for word, _ in pairs}) == len({seen for _, seen in pairs})
    assert calls and all(len(word) > repeated_passages.SHORT_WORD for word in calls)


def test_sketches_estimate_likeness(spark):
    words = prose(7, 3000).split()
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    frame = spark.createDataFrame([(a, b), (a, a), ("", None), ("one two", a)], "a string, b string")
    found = frame.select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b")).select(
        sketches.resemblance(F.col("a"), F.col("b")).alias("both"), sketches.containment(F.col("a"), F.col("b")).alias("part"),
        sketches.distinct_count(F.col("a")).alias("n"), sketches.as_text(F.col("a")).alias("text")).collect()

    def shingles(text):
        w = text.split()
        return set(zip(*(w[k:] for k in range(5))))

    exact = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert abs(found[0]["both"] - exact) < 0.15 and abs(found[0]["part"] - 0.5) < 0.2
    assert abs(found[0]["n"] / len(shingles(a)) - 1) < 0.3
    assert found[1]["both"] == 1 and found[0]["text"] == found[1]["text"]
    assert found[2]["both"] == 1 and found[2]["text"] == "" and found[3]["n"] == 1 and found[3]["both"] == 0


def test_sketch_of_parts_is_the_sketch_of_all(spark):
    hashes = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(900)), lambda x: F.xxhash64(x)).alias("h"))
    row = hashes.select(sketches.bottom(F.col("h")).alias("all"), sketches.merge(
        sketches.bottom(F.slice("h", 1, 500)), sketches.bottom(F.slice("h", 400, 501))).alias("merged")).first()
    assert row["all"] == row["merged"]
