"""Lexical search, vector search and spelling variants against brute force, on rows made here."""

import re
import tracemalloc
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairbook.llm import lexical, spelling, vectors
from pairbook.llm.small_world import SmallWorld

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best_documents(docs, items, top):
    """The scoring rule, document by document."""
    own = {i: Counter(_terms(text)) for i, text in docs}
    having = [sum(c.values()) for c in own.values() if c]
    count, total = len(having), sum(having)
    df = Counter(term for c in own.values() for term in c)
    result = set()
    for item, text in items:
        scores = []
        for doc_id, c in own.items():
            n = sum(c.values())
            m = 10 + (90 * n * count) // total if total else 0
            score = sum(
                floor(1000 * log((2 * count + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(_terms(text)) if c[t]
            )
            scores.append((-score, doc_id))
        result |= {(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:top], 1) if s}
    return result


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: ties, copies, mixed case, accents, odd characters, null, empty and very long ones."""
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(120)])
    made = [" ".join(rng.choice(words, rng.integers(1, 60), p=np.arange(120, 0, -1) / 7260)) for _ in range(400)]
    odd = [None, "", "...", "É w1-W2_w3\u0085w4", "w5 " * 5000, "w7 w8", "w7 w8", "W7\x1fw8", "only here"]
    return list(enumerate([*made, *odd]))


def test_lexical_search_equals_scoring_everything(spark, texts, monkeypatch):
    items = [(i, f"{texts[i][1]} w3 w1 unknown") for i in range(0, 40, 3)] + [(90, "É w8 only"), (91, None), (92, "unknown"), (93, " ".join(f"w{i}" for i in range(90)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("extra"))
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for max_terms in (lexical.MAX_TERMS, 150):
        rows = lexical.search_documents(docs.repartition(3), wanted, 10, max_terms).collect()
        assert len(rows) == len({tuple(r) for r in rows}) and {tuple(r) for r in rows} == _best_documents(texts, items, 10)


def test_lexical_search_of_repeated_rows_and_empty_tables(spark, texts):
    docs = spark.createDataFrame([*texts[:50], (None, "w1 w2")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1 w2"), (1, "w1 w2"), (None, "w3")], "item_id long, text string")
    rows = lexical.search_documents(docs.unionByName(docs), items, 5).collect()
    assert {r.item_id for r in rows} == {None, 1} and all(r.doc_id is not None for r in rows)
    for group in ([r for r in rows if r.item_id == i] for i in (None, 1)):
        assert sorted(r["rank"] for r in group) == [1, 2, 3, 4, 5] and len({r.doc_id for r in group}) == 5
    assert lexical.search_documents(docs.limit(0), items).count() == lexical.search_documents(docs, items.limit(0)).count() == 0


def _nearest(rows, query, top):
    own = dict(rows)[query]
    scores = sorted((-float(np.dot(own, v)), i) for i, v in rows if i != query)
    return [(i, -s) for s, i in scores[:top]]


def test_nearest_vectors(spark):
    """Made-up vectors of different lengths; one has many copies."""
    rng = np.random.default_rng(7)
    made = rng.normal(size=(1500, 12)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    made[200:260] = made[200]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(5000, None), (5010, [0.0] * 12), (5020, [float("nan")] + [1.0] * 11), (5030, [None] + [1.0] * 11), (5040, [float("inf")] * 12), (5050, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vectors.nearest(table.where("vec_id % 10 = 0"), table, 20, shard_rows=400).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 10))
    right = 0
    for query, got in found.items():
        want = _nearest(rows, query, 20)
        scores = [s for _, s in got]
        assert len(got) == 20 == len({i for i, _ in got}) and query not in dict(got) and scores == sorted(scores, reverse=True)
        assert all(abs(s - np.dot(np.float64(made[query]), np.float64(made[i]))) < 1e-9 for i, s in got)
        right += len({i for i, _ in want} & {i for i, _ in got})
    assert right >= 0.95 * 20 * len(found)
    few = table.where("vec_id < 4")
    assert vectors.nearest(few, few, 20).count() == 12
    assert vectors.nearest(table.limit(0), table, 20).count() == vectors.nearest(few, few.limit(0), 20).count() == 0


def test_many_queries_take_little_memory():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 64))
    rows = pa.table({"shard": [0] * 300, "place": range(300), "vec_id": [[i] for i in range(300)], "embedding": list(points)})
    queries = pa.table({"query_id": range(6000), "embedding": list(rng.normal(size=(6000, 64)))})
    shard = vectors._build(rows)
    tracemalloc.start()
    found = vectors._search(shard, queries, 20, vectors.WIDTH)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 6000 * 20 and peak < 400e6


def test_stored_graph_searches_like_the_built_one():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 8))
    graph = SmallWorld(points)
    again = SmallWorld(points, graph.layers)
    ids, scores = graph.search(points[:50], 60)
    assert (ids == again.search(points[:50], 60)[0]).all()
    true = np.argsort(-(points[:50] @ points.T), axis=1)[:, :10]
    assert np.mean([np.isin(t, i).mean() for t, i in zip(true, ids, strict=True)]) > 0.95
    assert (np.diff(scores, axis=1) <= 0).all()


def _one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def test_spellings_equal_all_pairs(spark):
    """Made-up words over few letters, so that many are one letter apart, with anagrams, long and accented ones."""
    rng = np.random.default_rng(2)
    made = {"".join(rng.choice(list("abné"), rng.integers(3, 7))) for _ in range(500)} | {"x" * 3000, "x" * 2999, "a", "b", ""}
    counts = {w: int(10 ** rng.uniform(0, 4)) for w in sorted(made)}
    rows = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {r.word: r for r in spelling.group_spellings(rows).collect()}
    assert set(got) == made
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if near and counts[best] >= 10 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), forms[word])
        assert got[word].form_n == (None if forms[word] is None else counts[best])
    for word in counts:
        root = word
        while forms[root] is not None:
            root = forms[root]
        assert got[word].root == root
    assert spelling.group_spellings(rows.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Straße ÉCOLES-école's naïvely x×yz÷abc"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.letter_runs(docs, 6).collect()) == ["naïvely", "straße", "x×yz÷abc", "Écoles"]
