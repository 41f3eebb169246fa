"""What the learned models return, on made-up texts, and the rows that the pipeline keeps."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pairbook.llm import labelled, language, toxicity
from pairbook.sources.tables import table

POLITE = ["garden", "river", "morning", "letter", "window", "bread", "story"]
RUDE = ["dolt", "oaf", "twit"]  # stand-ins for insults


def _texts(rng, count, start=0):
    """Every third text is toxic: it has a rude word, somewhere in a sentence."""
    rows = []
    for i in range(start, start + count):
        words = list(rng.choice(POLITE, 12))
        if i % 3 == 0:
            words[rng.integers(12)] = rng.choice(RUDE)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxic_texts_are_found_and_dropped(spark):
    rows = _texts(np.random.default_rng(0), 1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    toxic = {i for i, _, label in rows if label}
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scored) == len(rows) and {i for i, r in scored.items() if r.predicted} == toxic
    odd = [(1, None, "a"), (2, "", "b"), (3, "river " * 200_000, "c"), (4, "river " * 200_000 + "you twit", "d"), (None, "oaf", "e"), (1, None, "a")]
    odd = spark.createDataFrame(odd, "doc_id long, text string, score string")
    assert sorted(r.score for r in toxicity.drop_toxic(odd, model).collect()) == ["a", "a", "b", "c"]
    got = toxicity.score_toxicity(odd, model).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got) and not any(r.predicted for r in got if r.doc_id in (1, 2))


def test_labelled_texts_are_bounded(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'x' AS good")
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id % 10 = 0 THEN 0 WHEN doc_id % 7 = 0 THEN NULL ELSE 1 END AS good")
    texts, sizes = labelled.labelled_texts(docs, labels.unionByName(labels), "good", 500)
    counts = {r.good: r["count"] for r in texts.groupBy("good").count().collect()}
    assert sizes == {0: 300, 1: labels.where("good = 1").count()} and counts[0] == 300 and 400 < counts[1] < 600


def test_languages_of_odd_texts(spark):
    rng = np.random.default_rng(1)
    letters = {"aa": "abcdefg ", "zz": "stuvwxyz "}
    rows = [(i, "".join(rng.choice(list(letters[k]), 200)), k) for i in range(400) for k in [("aa", "zz")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs, per_language=150)
    odd = [(1000, None, None), (1001, "", None), (1002, "12 ?!", None), (1003, "stuvw xyz " * 50_000, None)]
    rows_in = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    got = {r.doc_id: r for r in language.identify_languages(rows_in, model).collect()}
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "zz"]
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows]) > 0.98 and all(0 <= r.score <= 1 for r in got.values())


def test_pipeline_keeps_whole_different_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs, kept = table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        kept[name] = docs.count()
        assert docs.columns == before.columns and 0 < kept[name] <= before.count()
        assert docs.exceptAll(before).count() == 0
    fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    texts = {r.doc_id: fold(r.text) for r in docs.collect()}
    assert len(set(texts.values())) == len(texts) == kept["near duplicates"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    lengths = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in lengths} == set(texts) and all(r.n == r["all"] for r in lengths)
