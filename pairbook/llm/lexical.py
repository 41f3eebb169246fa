"""Ranked lexical search: the documents that fit each of a set of items best.

Documents are split into terms once, which leaves the occurrences of the items'
terms. Tasks then hold some thousand documents at a time. For an item, the
bitmaps of its terms over these documents, turned by 90 degrees, give each
document a mask of the terms that it has. Documents with equal masks form a
group, and a group's score is at most the sum of the highest scores that its
terms reach anywhere in the block. Groups are evaluated from the highest such
bound down, until no other one can change the item's best documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pairbook.llm.storage import stored
from pairbook.llm.text import small_batches

#: ASCII letters and digits, A-Z in lower case; other ASCII characters separate terms, all others belong to them.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
MAX_TERMS = 200_000  # different terms of the items that are searched for at once
BLOCK = 8192  # documents that a task ranks at a time
STEP = 512  # documents evaluated between two looks at the bound
TERMS = "doc_id long, n_terms long, terms array<int>, counts array<long>"
FOUND = "item int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Documents with a term: how many they have, and the occurrences of those in `vocabulary`."""
    for batch in small_batches(batches):
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if own := terms_of(text):
                known = [(vocabulary[term], n) for term, n in Counter(own).items() if term in vocabulary]
                rows.append((doc_id, len(own), [k for k, _ in known], [n for _, n in known]))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
        yield pa.record_batch(columns, ["doc_id", "n_terms", "terms", "counts"])


class Block:
    """What each term adds to the scores of some documents, by term."""

    def __init__(self, documents: int, owners: np.ndarray, terms: np.ndarray, scores: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.documents, self.owners, self.terms, self.scores = documents, owners[order], terms[order], scores[order]

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each document's scores by term; documents from the highest bound of their group down; these bounds."""
        starts, ends = (np.searchsorted(self.terms, terms, side) for side in ("left", "right"))
        starts, ends = starts[starts < ends], ends[starts < ends]
        scores = np.zeros((starts.size, self.documents), dtype=np.int64)
        for row, start, end in zip(scores, starts, ends, strict=True):
            row[self.owners[start:end]] = self.scores[start:end]
        masks = np.packbits(scores > 0, axis=0)
        masks = np.concatenate([masks, np.zeros((-len(masks) % 8, self.documents), np.uint8)])
        group = np.zeros(self.documents, dtype=np.int64)
        for words in np.ascontiguousarray(masks.T).view(np.uint64).T:
            values, place = np.unique(words, return_inverse=True)
            _, first, group = np.unique(group * values.size + place, return_index=True, return_inverse=True)
        if not starts.size:
            return scores, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        bounds = (scores.max(axis=1) @ (scores[:, first] > 0))[group]
        order = np.argsort(-bounds, kind="stable")
        return scores, order, bounds[order]


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The `top` highest scores, each id once, equal ones by id."""
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:top]
    return scores[order], ids[order]


def _rank(batches: Iterator[pa.RecordBatch], items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each item."""
    nothing = np.zeros(0, dtype=np.int64)
    best = [(nothing, nothing)] * len(items)
    for batch in small_batches(batches, BLOCK):
        if not batch.num_rows:
            continue
        ids = batch.column("doc_id").to_numpy()
        # Lengths in percent of the usual one; Python's integers do not overflow.
        lengths = np.array([10 + 90 * n * documents // total for n in batch.column("n_terms").to_pylist()])
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
        owners = np.repeat(np.arange(ids.size), terms.value_lengths().to_numpy())
        terms = terms.flatten().to_numpy()
        block = Block(ids.size, owners, terms, weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths[owners])))
        for k, own in enumerate(items):
            scores, order, bounds = block.groups(own)
            for start in range(0, order.size, STEP):
                least = best[k][0][-1] if best[k][0].size == top else 1
                order_now = order[start : start + STEP][bounds[start : start + STEP] >= least]
                if not order_now.size:
                    break
                sums = scores[:, order_now].sum(axis=0)
                good = sums >= least
                best[k] = _best(np.r_[best[k][0], sums[good]], np.r_[best[k][1], ids[order_now[good]]], top)
    rows = np.repeat(np.arange(len(items), dtype=np.int32), [scores.size for scores, _ in best])
    yield pa.record_batch(
        [pa.array(rows), *(pa.array(np.concatenate([nothing, *(b[k] for b in best)])) for k in (1, 0))], ["item", "doc_id", "score"]
    )


def _search(docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    """`item_id`, `doc_id` and `score` of the best documents of every task."""
    spark = docs.sparkSession
    own = [sorted(set(terms_of(item["text"]))) for item in items]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*own)))}
    counted = docs.select("doc_id", "text").mapInArrow(partial(_count_terms, vocabulary=vocabulary), TERMS)
    counted = stored(counted, "term-counts")
    documents, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.full(len(vocabulary), floor(1000 * log(2 * documents + 2)), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = floor(1000 * log((2 * documents + 2) / (2 * row["count"] + 1)))
    numbers = [np.array([vocabulary[term] for term in terms], dtype=np.int32) for terms in own]
    rank = partial(_rank, items=numbers, weights=weights, documents=documents, total=total, top=top)
    found = counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(rank, FOUND)
    names = spark.createDataFrame([(k, item["item_id"]) for k, item in enumerate(items)], "item int, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def _in_blocks(items: DataFrame, max_terms: int) -> Iterator[list[Row]]:
    """The items in lists of about `max_terms` terms, so that the driver holds few at a time."""
    block, size = [], 0
    for item in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append(item)
        size += len(terms_of(item["text"]))
        if size >= max_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, max_terms: int = MAX_TERMS) -> DataFrame:
    """The `top` documents for each item, by the terms that they share with it.

    A shared term counts more the fewer documents have it and the more often it
    occurs, less so in long documents (BM25 in whole numbers, see :func:`_rank`).
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; documents
    without a score above 0 are left out and equal scores go by ``doc_id``. Rows
    that share an ``item_id`` are wordings of one item, of which each document's
    best counts; in the same way a repeated document counts once. Documents
    without an id count in the statistics but are not found. Null texts have no
    terms. Documents are read once for every `max_terms` terms of the items.
    """
    found = None
    for block in _in_blocks(items, max_terms):
        part = _search(docs, block, top)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)
