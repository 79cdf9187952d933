"""Similar documents against a comparison of all pairs; the texts are made up for the test."""

import random

import numpy as np
import pytest

from marketpanel.llm import jaccard_join as join

from .conftest import prose, table


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}


def groups(texts):
    """Smallest document that links lead to, by comparing all pairs."""
    sets, owner = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((owner[i], owner[j]))
                owner = [low if x == high else x for x in owner]
    return {i: (len(s), owner[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("hot", [2_000, 20])
def test_against_all_pairs(spark, odd_texts, no_docs, monkeypatch, hot):
    monkeypatch.setattr(join, "HOT_KEY", hot)
    draw = random.Random(6)
    texts = list(odd_texts)
    for size in (11, 12, 20, 45, 130, 400):
        base = prose(size, size).split()
        for _ in range(14):
            words = list(base)
            for _ in range(draw.randrange(1 + size // 40 + 1)):
                at = draw.randrange(len(words))
                words[at:at + draw.randrange(2)] = ["new"] * draw.randrange(2)
            texts.append(" ".join(words + base[:draw.randrange(3)]))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_documents(table(spark, texts)).collect()}
    assert found == groups(texts)
    assert join.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("documents", [1, 10**5, 10**12])
def test_similar_sets_share_a_key(documents):
    """Whatever the allocation, two sets at the threshold meet."""
    draw = np.random.default_rng(8)
    for size in [9, 10, 19, 20, 57, 150, 400] * 30:
        common = draw.integers(0, 1 << 63, size, np.uint64)
        most = next(k for k in range(size) if 100 * size < 90 * (size + k + 1))
        extra = draw.integers(0, 1 << 63, most, np.uint64)
        cut = draw.integers(0, most + 1)
        met = False
        sets = [np.unique(np.concatenate([common, part])) for part in (extra[:cut], extra[cut:])]
        for band in set(join._bands(len(sets[0]), 90)) & set(join._bands(len(sets[1]), 90)):
            segments, forgiving = join.allocation(band, 90, documents)
            if segments:
                (a, a_less), (b, b_less) = (join.segment_keys(s, band, segments, forgiving) for s in sets)
                met |= bool(set(a) & (set(b) | set(b_less)) or set(a_less) & set(b))
        assert met or np.array_equal(*sets)
