"""Runs of repeated words against a search over every period; the texts are made up for the test."""

import random

import numpy as np

from marketpanel.llm.periodic_runs import find_runs, periodic_runs


def every_run(words):
    """Runs by comparing each word with the one a period later, for every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            stretch = words[at:at + length]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > at and length >= max(6, 4 * period) and not shorter:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_random_repetitions():
    rng = random.Random(3)
    for _ in range(1500):
        words = []
        while len(words) < rng.choice([0, 5, 6, 30, 160]):
            unit = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(1, 17))]
            words += unit * rng.choice([1, 1, 2, 4, 5, 9]) + unit[:rng.randrange(len(unit) + 1)]
        assert find_runs(np.array(words, np.int64)) == every_run(words)


def test_long_texts():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    words = np.tile(np.arange(30_011), 5)
    assert find_runs(words) == [(0, len(words), 30_011)]


def test_documents(spark):
    rows = [(1, "say it again say it again say it again say it again now", "x"), (1, "no no no no no no", "x"),
            (2, None, None), (3, "", "x"), (4, " \t\n", "x"), (None, "é é é é é é stop", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert found == [
        (1, rows[0][1], 13, [(0, 12, 3)], "say it again now"), (1, rows[1][1], 6, [(0, 6, 1)], "no"),
        (2, None, 0, [], ""), (3, "", 0, [], ""), (4, " \t\n", 0, [], ""), (None, rows[5][1], 7, [(0, 6, 1)], "é stop")]
    assert periodic_runs(docs.limit(0)).count() == 0
