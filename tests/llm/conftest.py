import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, size string, key string, _spans string"


def prose(seed: int, words: int) -> str:
    """Made-up running text."""
    draw = random.Random(seed)
    common = ["the", "of", "and", "to", "in"]
    return " ".join(draw.choice(common) if draw.random() < 0.4 else
                    "".join(draw.choice(["ba", "ro", "ti", "len", "su", "mak"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


def table(spark, texts, **columns):
    """Documents with these texts, and columns whose names operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}", 0, "x", "y", "z", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, one word, repeats, a very long one, and characters of several bytes."""
    base = prose(1, 300)
    return [None, "", " \n\t ", "word", base, base, base.replace("the", "that", 1), prose(2, 60_000),
            "größe  naïve 漢字 😀\n\n it's 12   x" * 9, prose(3, 80) + "\n" + " ".join(base.split()[100:200]), "a " * 500]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return table(spark, odd_texts).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
