"""Near duplicates by SimHash fingerprints, found with keys from the Golay code.

Two 64-bit fingerprints that differ in at most four bits are cut into three
segments. Either one segment is equal, or two segments differ in at most one
bit each. The first case is found by the segment itself. For the second, each
segment is decoded to its nearest Golay codeword; one changed bit leads to the
same codeword or to one of the five next ones, so a fingerprint that is stored
under its own pair of codewords is met by looking under all pairs within reach.
Fingerprints under one key are then compared bit by bit.

Equal fingerprints count once. Under a key, comparison walks from fingerprint
to fingerprint and drops those already linked, so a large group of near copies
costs little more than its size, and only links that join two parts leave the
task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairbook.llm.components import connected_components
from pairbook.llm.golay import codewords
from pairbook.llm.storage import stored
from pairbook.llm.text import small_batches

SEED = 42
MAX_BITS = 4  # what the segments and their keys are made for
SEGMENTS = [(0, 22), (22, 21), (43, 21)]  # first bit and length
PAIRS = [(0, 1), (0, 2), (1, 2)]
BLOCK = 1 << 22  # comparisons at a time
SMALL = 4096  # comparisons under one key that are made at once


def fingerprint(text: str | None, words_each: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the word shingles.

    Letters A-Z are lower-cased; words are runs of other characters than ASCII
    white space. A text of fewer words is one shingle; one of none has the
    fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_each:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(words_each)), strict=False))
        total = len(words) - words_each + 1
    counts = np.zeros(64, dtype=np.int64)
    while (hashes := np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 14)), np.uint64)).size:
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        prints = np.array([fingerprint(t, words_each) for t in batch.column("text").to_pylist()], dtype=np.uint64)
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "bits"])


def search_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(positions in `prints`, keys, whether these only look for others) for 64-bit fingerprints."""
    everyone = np.arange(prints.size)
    parts = [(prints >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64) for first, size in SEGMENTS]
    for k, part in enumerate(parts):
        yield everyone, part | k << 32, False
    decoded = [codewords(part) for part in parts]
    for k, (a, b) in enumerate(PAIRS, len(SEGMENTS)):
        own = decoded[a][0].astype(np.int64) << 12 | decoded[b][0]
        yield everyone, own | k << 32, False
        near = [np.column_stack(decoded[s]).astype(np.int64) for s in (a, b)]
        for i in range(6):
            for j in range(6):
                keys = near[0][:, i] << 12 | near[1][:, j]
                # Of two fingerprints within reach of each other, the one with the smaller key looks.
                looks = (near[0][:, i] >= 0) & (near[1][:, j] >= 0) & (keys > own)
                yield everyone[looks], keys[looks] | k << 32, True


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 4096):
        bits = batch.column("bits").to_numpy(zero_copy_only=False)
        for rows, keys, looks in search_keys(bits.view(np.uint64)):
            if rows.size:
                flags = pa.array(np.full(rows.size, looks))
                yield pa.record_batch([pa.array(keys), flags, pa.array(bits[rows])], ["key", "looks", "bits"])


def _near(a: np.ndarray, b: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def walk(members: np.ndarray, lookers: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Links that connect whatever near members, and lookers near them, connect."""
    while members.size:
        queue, members = [(members[0], True)], members[1:]
        while queue:
            current, is_member = queue.pop()
            near = _near(members, current, max_bits)
            found, members = members[near], members[~near]
            queue += [(f, True) for f in found]
            yield current, found
            if is_member:
                near = _near(lookers, current, max_bits)
                found, lookers = lookers[near], lookers[~near]
                queue += [(f, False) for f in found]
                yield current, found


def _compare(keys: np.ndarray, looks: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among rows sorted by key, members before lookers."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], keys.size]
    members = np.add.reduceat(~looks, starts, dtype=np.int64)
    large = members * (ends - starts) > SMALL
    for start, count, end in zip(starts[large], members[large], ends[large], strict=True):
        for current, found in walk(prints[start : start + count], prints[start + count : end], max_bits):
            yield np.full(found.size, current), found
    # Each member of a small group meets all rows after it.
    rows = np.flatnonzero(~looks & np.repeat(~large, ends - starts))
    partners = np.repeat(ends, ends - starts)[rows] - rows - 1
    rows, partners = rows[partners > 0], partners[partners > 0]
    blocks = np.searchsorted(np.cumsum(partners), np.arange(BLOCK, partners.sum() + BLOCK, BLOCK), side="right")
    for a, b in zip(np.r_[0, blocks], np.r_[blocks, rows.size], strict=True):
        own, count = rows[a:b], partners[a:b]
        first = np.repeat(own, count)
        second = first + 1 + np.arange(first.size) - np.repeat(np.cumsum(count) - count, count)
        near = _near(prints[first], prints[second], max_bits)
        yield prints[first[near]], prints[second[near]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints under equal keys; those that close a circle within the task are left out."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        joined: list[tuple[int, int]] = []
        for first, second in _compare(rows[0], rows[1], rows[2].view(np.uint64), max_bits):
            for a, b in zip(first.view(np.int64).tolist(), second.view(np.int64).tolist(), strict=True):
                if (x := root(a)) != (y := root(b)):
                    parent[x] = y
                    joined.append((a, b))
        return pa.record_batch([pa.array([j[k] for j in joined], pa.int64()) for k in (0, 1)], ["a", "b"])

    held: list[list[np.ndarray]] = []  # rows whose key may go on in the next batch
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "looks", "bits")]
        if not batch.num_rows:
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        if last or held and held[-1][0][-1] != rows[0][0]:
            yield links([np.concatenate([*(h[k] for h in held), rows[k][:last]]) for k in range(3)])
            held = []
        held.append([column[last:] for column in rows])
    if held:
        yield links([np.concatenate([h[k] for h in held]) for k in range(3)])


def near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id that links of at most `max_bits`
    differing bits reach, the document itself included. One row per input row.
    Null and empty texts have the fingerprint zero and link like any other; a
    null id is never a component's id unless all its ids are null.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}, got {max_bits}")
    prints = docs.select("doc_id", "text").mapInArrow(partial(_fingerprints, words_each=words_each), "doc_id long, bits long")
    prints = stored(prints, "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    keys = distinct.select("bits").mapInArrow(_keys, "key long, looks boolean, bits long")
    links = keys.repartition("key").sortWithinPartitions("key", "looks").mapInArrow(
        partial(_links, max_bits=max_bits), "a long, b long"
    )
    roots = connected_components(links).withColumnsRenamed({"node": "bits", "component": "root"})
    rooted = distinct.join(roots, "bits", "left")
    # Tables written here let both sides of a join come straight from a shuffle, so Spark can split a large
    # component and a fingerprint that very many documents have.
    components = stored(rooted.where("root is not null").groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    members = rooted.join(components, "root", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    members = stored(members, "members")
    return prints.join(members, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each group of near copies: that with the smallest id.

    Rows that share an id count as one document and stay or go together.
    """
    groups = near_duplicates(docs, words_each, max_bits)
    leaders = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_leader")).distinct()
    return docs.join(leaders, docs["doc_id"].eqNullSafe(leaders["_leader"]), "left_semi")
