"""Language identification by a bidirectional gated recurrent network over bytes.

One small network reads a text forwards, another backwards; together they
label every byte with language probabilities, and a document's are the mean
over its bytes. Texts are read in windows of a fixed length, so a task runs
thousands of windows at once with a few array operations per byte position.
The network is trained here, by backpropagation through time, on a bounded
number of windows per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairbook.llm.text import small_batches

LENGTH = 48  # bytes of a window
HIDDEN = 8  # units in each direction
BLOCK = 2048  # windows at a time
UNDETERMINED = "und"
CUT_BEFORE_SHUFFLE = 1000  # up to this rank, by default, Spark limits groups before a shuffle

Weights = dict[str, np.ndarray]


def new_weights(languages: int, rng: np.random.Generator) -> Weights:
    """For each direction, what each byte adds to the gates, and what the state adds; then the labels."""
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = {f"{name}{way}": value for way in "fb" for name, value in (
        ("byte_", normal(256, 3 * HIDDEN, scale=0.3)), ("state_", normal(HIDDEN, 3 * HIDDEN, scale=0.3)), ("label_", normal(HIDDEN, languages, scale=0.3)),
    )}
    return weights | {"bias": np.zeros(languages, dtype=np.float32)}


def read(windows: np.ndarray, by_byte: np.ndarray, by_state: np.ndarray, steps: list | None = None) -> Iterator[np.ndarray]:
    """The state after each byte of `windows` (byte position, window); `steps` collects what training needs."""
    state = np.zeros((windows.shape[1], HIDDEN), dtype=np.float32)
    for column in windows:
        inputs, own = by_byte[column], state @ by_state
        # A logistic gate is a hyperbolic tangent, halved and shifted.
        gates = np.tanh((inputs[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN]) * 0.5) * 0.5 + 0.5
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(inputs[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if steps is not None:
            steps.append((state, own[:, 2 * HIDDEN :], keep, reset, fresh))
        state = fresh + keep * (state - fresh)
        yield state


def probabilities(windows: np.ndarray, weights: Weights) -> np.ndarray:
    """Language probabilities at every (byte position, window)."""
    ahead = np.stack([s @ weights["label_f"] for s in read(windows, weights["byte_f"], weights["state_f"])])
    back = np.stack([s @ weights["label_b"] for s in read(windows[::-1], weights["byte_b"], weights["state_b"])])
    scores = np.exp(np.clip(ahead + back[::-1] + weights["bias"], -30, 30))
    return scores / scores.sum(axis=2, keepdims=True)


def _gradients(windows: np.ndarray, labels: np.ndarray, weights: Weights) -> Weights:
    """Of the mean cross-entropy over all byte positions, by backpropagation through time."""
    steps: dict[str, list] = {"f": [], "b": []}
    states = {
        way: np.stack(list(read(windows[::turn], weights[f"byte_{way}"], weights[f"state_{way}"], steps[way])))
        for way, turn in (("f", 1), ("b", -1))
    }
    scores = states["f"] @ weights["label_f"] + (states["b"] @ weights["label_b"])[::-1] + weights["bias"]
    errors = np.exp(scores - scores.max(axis=2, keepdims=True))
    errors /= errors.sum(axis=2, keepdims=True)
    errors[:, np.arange(labels.size), labels] -= 1
    errors /= errors.shape[0] * errors.shape[1]
    result = {name: np.zeros_like(value) for name, value in weights.items()}
    result["bias"] = errors.sum(axis=(0, 1))
    for way, turn in (("f", 1), ("b", -1)):
        own, order = errors[::turn], windows[::turn]
        result[f"label_{way}"] = np.einsum("tbh,tbl->hl", states[way], own)
        by_state, carried = weights[f"state_{way}"], np.zeros_like(states[way][0])
        for t in range(len(order) - 1, -1, -1):
            before, own_fresh, keep, reset, fresh = steps[way][t]
            change = carried + own[t] @ weights[f"label_{way}"].T
            to_fresh = change * (1 - keep) * (1 - fresh**2)
            to_keep = change * (before - fresh) * keep * (1 - keep)
            to_reset = to_fresh * own_fresh * reset * (1 - reset)
            inputs = np.concatenate([to_keep, to_reset, to_fresh], axis=1)
            through = np.concatenate([to_keep, to_reset, to_fresh * reset], axis=1)
            np.add.at(result[f"byte_{way}"], order[t], inputs)
            result[f"state_{way}"] += before.T @ through
            carried = change * keep + through @ by_state.T
    return result


def train(windows: np.ndarray, labels: np.ndarray, languages: int, steps: int = 400, seed: int = 0) -> Weights:
    """Fit to windows of `LENGTH` bytes (window, byte position) with Adam."""
    rng = np.random.default_rng(seed)
    weights = new_weights(languages, rng)
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(windows), 128)
        for name, gradient in _gradients(windows[rows].T, labels[rows], weights).items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient**2 - square[name])
            rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-7)).astype(np.float32)
    return weights


def cut_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Windows (window, byte position) over all of `text`, and which of their bytes count.

    The last window ends with the text, so bytes that it shares with the one
    before count once; a short text is filled up with spaces, which don't count.
    """
    size = len(text)
    content = np.frombuffer(text.ljust(LENGTH), dtype=np.uint8)
    starts = np.arange(0, max(size, 1), LENGTH)
    used = np.minimum(starts, content.size - LENGTH)
    positions = used[:, None] + np.arange(LENGTH)
    return content[positions], (positions >= starts[:, None]) & (positions < size)


def pooled(texts: list[bytes], weights: Weights) -> np.ndarray:
    """The mean language probabilities over the bytes of each text."""
    cut = [cut_windows(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w, _ in cut])
    windows, counts = np.concatenate([w for w, _ in cut]), np.concatenate([c for _, c in cut])
    sums = np.zeros((len(texts), weights["bias"].size))
    for start in range(0, len(windows), BLOCK):
        rows = slice(start, start + BLOCK)
        each = np.einsum("tbl,bt->bl", probabilities(windows[rows].T, weights), counts[rows].astype(np.float32))
        np.add.at(sums, owner[rows], each)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: Weights

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, probability); ``und`` and 0 for a text without a letter."""
        known = [i for i, text in enumerate(texts) if self.languages and text and any(map(str.isalpha, text))]
        result = [(UNDETERMINED, 0.0)] * len(texts)
        if known:
            shares = pooled([texts[i].encode() for i in known], self.weights)
            for i, own in zip(known, shares, strict=True):
                result[i] = self.languages[own.argmax()], min(1.0, float(own.max()))
        return result


def held_out() -> Column:
    """Rows that learning never sees: a quarter of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, per_language: int = 1500) -> Model:
    """Train on one window from each of up to `per_language` documents of every language.

    Only documents with a ``lang`` that are not held out count. They and the
    places of their windows are chosen by hashes of their text, in parts small
    enough that Spark cuts each down before it shuffles: a frequent language
    sends no more rows than a rare one. Equal windows of a language count once,
    so copies of a text don't take the place of others.
    """
    parts = -(-per_language // CUT_BEFORE_SHUFFLE)
    place = F.xxhash64("text")
    start = F.pmod(place, F.greatest(F.length("text") - LENGTH, F.lit(1))).cast("int") + 1
    known = docs.where(F.col("lang").isNotNull() & ~held_out() & (F.length("text") > 0))
    windows = known.select("lang", place.alias("place"), F.col("text").substr(start, F.lit(LENGTH)).alias("window"))
    windows = windows.groupBy("lang", "window").agg(F.min("place").alias("place"))
    windows = windows.withColumn("part", F.pmod("place", F.lit(parts)))
    order = F.row_number().over(Window.partitionBy("lang", "part").orderBy("place", "window"))
    chosen = windows.withColumn("order", order).where(F.col("order") <= per_language // parts)
    rows = chosen.orderBy("lang", "part", "order").collect()
    languages = sorted({row["lang"] for row in rows})
    if not rows:
        return Model([], {})
    content = b"".join(row["window"].encode()[:LENGTH].ljust(LENGTH) for row in rows)
    labels = np.array([languages.index(row["lang"]) for row in rows])
    return Model(languages, train(np.frombuffer(content, dtype=np.uint8).reshape(-1, LENGTH), labels, len(languages)))


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 256):
        found = model.predict(batch.column("text").to_pylist())
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The language of every document's whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` (a language seen in
    training, or ``und`` for a text without a letter) and ``score`` from 0 to
    1, one row per input row.
    """
    schema = "doc_id long, held_out boolean, lang_pred string, score double"
    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(partial(_predict, model=model), schema)
