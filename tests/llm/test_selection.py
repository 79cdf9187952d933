"""Language, quality and mixing on small made-up rows, and the whole pipeline on odd ones."""

from pyspark.sql import functions as F

import corpus_pipeline
from marketpanel.llm import compression_language, mixing, neighbour_votes, quality_rules
from marketpanel.llm.jobs import word_count

from .conftest import prose, table


def other_language(seed, words):
    return prose(seed, words).translate(str.maketrans("aeioubt", "äöüyxkz"))


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 80), "aa") if i % 2 else (i, other_language(i, 80), "bb") for i in range(80)]
    rows += [(100, None, "aa"), (101, "no label", None)]
    fitted = compression_language.fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = table(spark, [prose(500, 60), other_language(501, 60).upper(), None, "", "12 34 !"])
    found = {r["doc_id"]: r for r in compression_language.predict_language(tests, fitted).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[0]["sure"] and not found[2]["sure"]
    assert compression_language.predict_language(odd_docs, fitted).count() == odd_docs.count()
    nothing = compression_language.fit_dictionaries(no_docs)
    assert compression_language.predict_language(tests, nothing).where("lang_pred <> 'und'").count() == 0


def test_votes_tell_repeated_words_from_prose(spark, odd_docs, no_docs):
    texts = [prose(i, 120) if i % 2 else " ".join(w for w in prose(i, 12).split() for _ in range(10)) for i in range(120)]
    labelled = table(spark, texts).select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("quality"))
    votes = neighbour_votes.fit_from_labels(labelled.where("doc_id < 80"))
    scored = neighbour_votes.score_quality(labelled.where("doc_id >= 80"), votes).collect()
    assert all((r["score"] >= 0.3) == (r["quality"] == 1) for r in scored)
    assert neighbour_votes.score_quality(odd_docs, votes).where("score between 0 and 1").count() == odd_docs.count()
    assert neighbour_votes.fit_from_labels(no_docs.withColumn("quality", F.lit(1))) is None
    assert neighbour_votes.score_quality(no_docs, None).count() == 0


def test_quality_signals_and_verdicts(spark, odd_docs, no_docs):
    texts = [prose(i, 200) for i in range(30)]
    marked = " ".join(w + "###" for w in prose(77, 200).split())
    lines = "one line of text\nanother line\none line of text\n \n \n" + prose(78, 100)
    docs = table(spark, [*texts, marked, lines, "too short", None])
    found = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs, quality_rules.language_references(docs)).collect()}
    assert all(found[i]["kept"] for i in range(30)) and not found[30]["kept"] and not found[30]["base_failed"]
    assert found[30]["n_symbols"] == 600 and found[31]["n_dup_lines"] == 1
    assert found[32]["base_failed"] and found[33]["base_failed"] and found[33]["n_words"] == 0
    assert quality_rules.repeated_words(b"a b c d e f g h x a b c d e f g h".split()) == 16
    assert quality_rules.apply_quality_rules(odd_docs, quality_rules.language_references(no_docs)).count() == odd_docs.count()


def plain_targets(sizes, weights):
    """Share all words by weight, and share again what is above three times a source."""
    total, full = sum(sizes), set()
    while True:
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        left = total - sum(3 * sizes[i] for i in full)
        found = [3.0 * s if i in full else left * w / open_weight for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, t in enumerate(found) if i not in full and t > 3 * sizes[i]}
        if not above:
            return found
        full |= above


def test_mix_reaches_targets(spark, odd_docs, no_docs):
    sizes = {"a": 40, "b": 900, "c": 30, None: 120}
    rows = [(i, prose(i, 5 + i % 40), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + [(5000, None, "b"), (5001, "", None)], "doc_id long, text string, source string")
    found = mixing.mix(docs, word_count()).collect()
    assert len(found) == len(rows) + 2 and sorted(map(tuple, found), key=str) == sorted(
        map(tuple, mixing.mix(docs.repartition(5), word_count()).collect()), key=str)
    totals = {s: sum(r["size"] for r in found if r["source"] == s) for s in sizes}
    for source, want in zip(sizes, plain_targets(list(totals.values()), [1, 2, 3, 1])):
        own = [r for r in found if r["source"] == source]
        assert all(abs(r["target"] - want) < 1e-6 and r["source_size"] == totals[source] for r in own)
        assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3 for r in own)
        assert abs(sum(r["taken"] for r in own) - want) <= 45
    assert mixing.mix(odd_docs, word_count()).count() == odd_docs.count()
    assert mixing.mix(no_docs, word_count()).count() == 0


def test_pipeline_on_odd_rows(spark, odd_docs, no_docs):
    for docs in (odd_docs.unionByName(odd_docs.where("doc_id > 3")), no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").cache()
            assert docs.columns == corpus_pipeline.COLUMNS
        coded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert coded.count() == coded.where("round_trip").count() == docs.count()
