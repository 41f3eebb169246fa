"""Toxicity scores from character n-grams weighted by naive Bayes.

Whether a text has an n-gram counts, not how often. Each n-gram's log-count
ratio says how much more often toxic labelled texts have it than others; a
logistic model is then fitted on the presence of n-grams scaled by their
ratios. Ratios come from a distributed count over the hashed n-grams of a bounded
number of labelled texts, and the model is fitted on a part of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairbook.llm.labelled import labelled_texts
from pairbook.llm.storage import stored
from pairbook.llm.text import small_batches

SIZES = (4, 5, 6)  # characters of an n-gram
BITS = 20  # n-grams are hashed to this many bits
MIX = np.uint32(0x9E3779B1)
COUNTED_TEXTS = 10_000  # about so many labelled texts of either label are learned from
COUNTING_TASKS = 8  # each sends a row for every n-gram that it has seen


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of the text's n-grams, repeats included, in lower case with single spaces."""
    plain = f" {' '.join((text or '').lower().split())} "
    characters = np.frombuffer(plain.encode("utf-32-le", "replace"), dtype=np.uint32)
    hashes, rolling = [], characters
    for size in range(2, max(SIZES) + 1):
        if characters.size < size:
            break
        rolling = rolling[:-1] * MIX + characters[size - 1 :]
        if size in SIZES:
            hashes.append((rolling ^ rolling >> 15) * MIX >> np.uint32(32 - BITS))
    return np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint32)


@dataclass(frozen=True)
class Model:
    """Chosen n-grams, their weights (ratio times coefficient) and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        has, sums = np.zeros(1 << BITS, dtype=bool), np.zeros(len(texts))
        for i, text in enumerate(texts):
            own = ngrams(text)
            has[own] = True
            sums[i] = self.weights[has[self.grams]].sum()
            has[own] = False
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that have each n-gram, over all rows of a task."""
    counts, has = np.zeros((2, 1 << BITS), dtype=np.int64), np.zeros(1 << BITS, dtype=bool)
    for batch in small_batches(batches):
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            own = ngrams(text)
            has[own] = True
            counts[label, np.flatnonzero(has)] += 1
            has[own] = False
    grams = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(grams), *(pa.array(c[grams]) for c in counts)], ["gram", "clean", "toxic"])


def _choose(batches: Iterator[pa.RecordBatch], grams: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Positions in `grams` of those that each text has, as 32-bit integers."""
    has = np.zeros(1 << BITS, dtype=bool)
    for batch in small_batches(batches):
        chosen = []
        for own in map(ngrams, batch.column("text").to_pylist()):
            has[own] = True
            chosen.append(np.flatnonzero(has[grams]).astype(np.int32).tobytes())
            has[own] = False
        yield pa.record_batch([batch.column("label"), pa.array(chosen, pa.binary())], ["label", "grams"])


def fit(
    labelled: DataFrame, max_grams: int = 20_000, min_texts: int = 5, sample: int = 3000, seed: int = 0, odds: float | None = None
) -> Model:
    """Learn from rows with a ``doc_id``, a ``text`` and a ``label`` of 0 or 1.

    Uses the `max_grams` n-grams with the largest log-count ratios among those
    that `min_texts` texts have, and fits on about `sample` rows of each
    label, chosen by a hash of id and text, so copies of a text are chosen one
    by one. `odds` says how many toxic texts there are for a clean one, if not as
    many as in `labelled`. Without both labels every text gets the same score, near
    0 or 1.
    """
    labelled = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    labelled = stored(labelled.repartition(COUNTING_TASKS, F.xxhash64("doc_id", "text")), "labelled-texts")
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Model(np.zeros(0, dtype=np.int64), np.zeros(0), 30.0 if toxic else -30.0)
    odds = odds or toxic / clean
    counts = labelled.mapInArrow(_count, "gram long, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2.0)) - F.log((F.col("clean") + 1) / F.lit(clean + 2.0))
    usual = counts.where(F.col("clean") + F.col("toxic") >= min_texts).select("gram", ratio.alias("ratio"))
    chosen = usual.orderBy(F.abs("ratio").desc(), "gram").limit(max_grams).collect()
    grams, ratios = np.array([r["gram"] for r in chosen], dtype=np.int64), np.array([r["ratio"] for r in chosen])
    share = F.when(F.col("label") == 1, sample / toxic).otherwise(sample / clean)
    some = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < 1_000_000 * share)
    rows = some.mapInArrow(partial(_choose, grams=grams), "label int, grams binary").collect()
    labels = np.array([r["label"] for r in rows])
    if not 0 < labels.sum() < labels.size:
        return Model(grams, np.zeros(grams.size), float(np.log(odds)))
    weights, bias = _logistic([np.frombuffer(r["grams"], dtype=np.int32) for r in rows], labels, ratios, seed)
    # The sample has a larger share of toxic texts than the corpus; the bias makes up for it.
    return Model(grams, weights, bias + float(np.log(odds * (labels.size - labels.sum()) / labels.sum())))


def _logistic(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, seed: int, steps: int = 3000, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights by stochastic gradient steps with per-weight rates (Adagrad)."""
    rng = np.random.default_rng(seed)
    weights, squares = np.zeros(ratios.size), np.full(ratios.size, 1e-6)
    bias, bias_square = 0.0, 1e-6
    for _ in range(steps):
        gradient, error_sum = penalty * weights, 0.0
        for i in rng.integers(0, len(rows), 32):
            own = rows[i]
            error = 1 / (1 + np.exp(-np.clip(bias + weights[own] @ ratios[own], -30, 30))) - labels[i]
            gradient[own] += error * ratios[own] / 32
            error_sum += error / 32
        squares += gradient**2
        weights -= 0.01 * gradient / np.sqrt(squares)
        bias_square += error_sum**2
        bias -= 0.1 * error_sum / np.sqrt(bias_square)
    return weights * ratios, bias


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        scores = pa.array(model.scores(batch.column("text").to_pylist()))
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([*(batch.column(n) for n in names), scores], [*names, "score"])


def held_out() -> Column:
    """Rows that learning never sees: a third of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = COUNTED_TEXTS) -> Model:
    """A model from about `most` labelled documents of either label, none of them held out."""
    texts, sizes = labelled_texts(docs, labels.where(~held_out()), label, most)
    return fit(texts.withColumnRenamed(label, "label"), odds=sizes[1] / sizes[0] if sizes[0] else None)


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document's whole text.

    Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``
    (1 from `threshold` on), one row per input row. Null and empty texts get
    the score of a text without n-grams.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        partial(_score, model=model), "doc_id long, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with all their columns."""
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = model.scores(batch.column("text").to_pylist())
            yield batch.filter(pa.array(scores < threshold))

    return docs.select(*(F.col(f"`{n}`") for n in names)).mapInArrow(keep, docs.schema)
