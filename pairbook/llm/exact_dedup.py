"""Exact duplicates through a cuckoo-filter index of live digests.

Texts are equal when their bytes agree after lower-casing A-Z. Each task feeds
the digests of its rows to a :class:`CuckooIndex`, which holds one entry per
live digest; a text copied a million times therefore leaves a task as one row.
The entries of all tasks then meet, sorted by digest, in a second pass through
the same index. Tasks hold a bounded number of entries: when the index is full,
entries are handed on and deleted from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairbook.llm.storage import stored
from pairbook.llm.text import small_batches

GROUPS = "digest binary, keep_id long, keep_row long, group_size long"
MAX_LIVE = 200_000


def text_digest(text: str | None) -> bytes:
    """SHA-256 of the UTF-8 text with A-Z in lower case; a null text is empty."""
    return hashlib.sha256((text or "").encode().lower()).digest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        digests = pa.array(map(text_digest, batch.column("text").to_pylist()), pa.binary())
        names = ["doc_id", "key_a", "key_b", "row"]
        yield pa.record_batch([*(batch.column(n).cast(pa.int64()) for n in names), digests], [*names, "digest"])


class CuckooIndex:
    """Digests in a cuckoo filter, with their entries in buckets behind it.

    The filter holds a 16-bit tag of each digest in one of two buckets of four
    slots. A lookup that finds no tag is certain; one that finds a tag is
    verified against the full digests stored under the digest's home bucket.
    When no slot can be freed, the filter doubles and is filled again from the
    stored digests. Digests are uniformly distributed bytes, 16 or more.
    """

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, buckets: int = 256):
        self._clear(1 << max(0, buckets - 1).bit_length())
        self.size = 0

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags: list[list[int]] = [[] for _ in range(buckets)]
        self.content: dict[int, dict[bytes, object]] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "little") or 1
        home = int.from_bytes(digest[2:10], "little") & self.mask
        return tag, home, self._other(home, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def get(self, digest: bytes):
        tag, home, other = self._places(digest)
        if tag not in self.tags[home] and tag not in self.tags[other]:
            return None
        return self.content.get(home, {}).get(digest)

    def insert(self, digest: bytes, entry: object) -> None:
        """Add a digest that is not in the index."""
        tag, home, other = self._places(digest)
        self.content.setdefault(home, {})[digest] = entry
        self.size += 1
        if not self._settle(tag, home, other):
            self._grow()

    def delete(self, digest: bytes) -> object:
        tag, home, other = self._places(digest)
        entry = self.content[home].pop(digest)
        if not self.content[home]:
            del self.content[home]
        self.tags[home if tag in self.tags[home] else other].remove(tag)
        self.size -= 1
        return entry

    def digests(self) -> list[bytes]:
        return [digest for bucket in self.content.values() for digest in bucket]

    def _settle(self, tag: int, home: int, other: int) -> bool:
        for bucket in (home, other):
            if len(self.tags[bucket]) < self.SLOTS:
                self.tags[bucket].append(tag)
                return True
        bucket = other
        for kick in range(self.MAX_KICKS):
            slot = kick % self.SLOTS
            self.tags[bucket][slot], tag = tag, self.tags[bucket][slot]
            bucket = self._other(bucket, tag)
            if len(self.tags[bucket]) < self.SLOTS:
                self.tags[bucket].append(tag)
                return True
        return False

    def _grow(self) -> None:
        entries = [item for bucket in self.content.values() for item in bucket.items()]
        buckets = self.mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            for digest, entry in entries:
                self.content.setdefault(self._places(digest)[1], {})[digest] = entry
            if all(self._settle(*self._places(digest)) for digest, _ in entries):
                return


def _rank(doc_id: int | None, row: int) -> tuple[bool, int, int]:
    return doc_id is not None, doc_id or 0, row


def _merge(batches: Iterator[pa.RecordBatch], max_live: int) -> Iterator[pa.RecordBatch]:
    """One row per digest of a task, or several if more than `max_live` are live at once.

    If the rows come sorted by digest, each digest gives one row: an entry
    leaves the index only after the rows of its digest have passed.
    """
    index = CuckooIndex()

    def hand_on(digests: list[bytes]) -> pa.RecordBatch:
        entries = [index.delete(digest) for digest in digests]
        columns = [digests, *([e[k] for e in entries] for k in range(3))]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    types, names = [pa.binary(), pa.int64(), pa.int64(), pa.int64()], ["digest", "keep_id", "keep_row", "group_size"]
    for batch in batches:
        for digest, doc_id, row, size in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
            entry = index.get(digest)
            if entry is None:
                index.insert(digest, [doc_id, row, size])
                if index.size > max_live:
                    yield hand_on([d for d in index.digests() if d != digest])
                continue
            entry[2] += size
            if _rank(doc_id, row) > _rank(*entry[:2]):
                entry[:2] = doc_id, row
    if index.size:
        yield hand_on(index.digests())


def _row_keys() -> list[Column]:
    """128 bits that name a row by its id and exact text; never null."""
    return [F.xxhash64("doc_id", "text").alias("key_a"), F.xxhash64("text", "doc_id", F.lit(1)).alias("key_b")]


def _marked(docs: DataFrame, max_live: int) -> DataFrame:
    numbered = docs.select("doc_id", "text", *_row_keys(), F.monotonically_increasing_id().alias("row"))
    schema = "doc_id long, key_a long, key_b long, row long, digest binary"
    rows = stored(numbered.mapInArrow(_digests, schema), "digests")
    entries = rows.select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("group_size")
    )
    merge = partial(_merge, max_live=max_live)
    groups = entries.mapInArrow(merge, GROUPS).repartition("digest").sortWithinPartitions("digest").mapInArrow(merge, GROUPS)
    return rows.join(groups, "digest").withColumn("kept", F.col("row") == F.col("keep_row"))


def exact_duplicates(docs: DataFrame, max_live: int = MAX_LIVE) -> DataFrame:
    """Mark the one row that stays of each group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``, one row per input row. A null
    text equals the empty text; a null id is smaller than any other; of rows
    repeated with their id, one is kept.
    """
    return _marked(docs, max_live).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, max_live: int = MAX_LIVE) -> DataFrame:
    """`docs` with all columns and one row of each group of equal texts, as :func:`exact_duplicates` marks it."""
    keep = _marked(docs, max_live).where("kept").select(F.col("key_a").alias("keep_a"), F.col("key_b").alias("keep_b"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *_row_keys())
    kept = rows.join(keep, (F.col("key_a") == F.col("keep_a")) & (F.col("key_b") == F.col("keep_b")), "left_semi")
    # A row that is repeated with its id matches each time.
    copy = F.row_number().over(Window.partitionBy("key_a", "key_b").orderBy("key_a"))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")
