"""Packing of tokenized documents into sequences of a fixed length.

Harmonic packing: a piece of a document belongs to the class k whose pieces are
between 1/(k+1) and 1/k of a sequence long, and a sequence of that class takes
exactly k of them. A document is cut so that its pieces almost fill their
share. Classes never look at each other, nor do tasks, so packing needs no
shuffle; each task ends with a few part-filled sequences, whose pieces it packs
together, longest first.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pairbook.llm.text import LONE_SPACE, small_batches, tokenizer_json

END_OF_DOCUMENT = 0
UNCUT = 32  # pieces up to this length are never cut further
SLACK = 64  # a class may leave 1/64 of a sequence empty
CACHED_TOKENS = 2_000_000  # of the parts that a worker remembers
TEXTS = 1024  # tokenized at a time
PLACES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of `tokens` tokens, in order."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        fits = rest <= UNCUT or (capacity - share * rest) * SLACK <= capacity
        piece = rest if fits else capacity // (share + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


class TokenCache:
    """Token ids of texts as little-endian 32-bit integers, remembering parts between spaces.

    A part is kept with the space before it; a text's first part, which has none,
    is kept under a name that starts with a space, as no other part does.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        # U+0120 stands for the space in a byte-level vocabulary.
        self.with_space = np.array([self.tokenizer.id_to_token(i).startswith("\u0120") for i in range(size)])
        self.places: dict[str, int] = {}
        self.known, self.starts = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, names: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.places |= zip(names, range(len(self.places), len(self.places) + len(names)), strict=True)
        self.known = np.concatenate([self.known, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def _numbers(self, names: list[str]) -> np.ndarray:
        """The place of each part in memory; unknown ones are encoded first."""
        new = [name for name in dict.fromkeys(names) if name not in self.places]
        simple = [name for name in new if " " not in name]
        if simple:  # encoded as one text: a token with a space starts each
            ids = np.array(self._encode([" " + " ".join(simple)])[0], dtype="<u4")
            starts = np.flatnonzero(self.with_space[ids])
            self._add(simple, ids, np.diff(starts, append=ids.size))
        others = [name for name in new if " " in name]
        if others:
            texts = [name[1:] if name[0] == " " else " " + name for name in others]
            encoded = self._encode(texts)
            self._add(others, np.array([i for ids in encoded for i in ids], dtype="<u4"), np.array([len(ids) for ids in encoded]))
        return np.array([self.places[name] for name in names], dtype=np.int64)

    def _joined(self, numbers: np.ndarray, starts: np.ndarray) -> Iterator[bytes]:
        """Ids of texts whose parts begin at `starts`."""
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(lengths)
        ids = self.known[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1])]
        cuts = (ends - lengths)[starts].tolist()
        for a, b in zip(cuts, [*cuts[1:], ids.size], strict=True):
            yield ids[a:b].tobytes()

    def ids(self, texts: list[str]) -> list[bytes]:
        before = self.known, self.starts
        result = self._ids(texts)
        if self.known.size > CACHED_TOKENS:  # frequent parts come early, so the later ones are forgotten
            self.known, self.starts = before
            while len(self.places) >= self.starts.size:
                self.places.popitem()
        return result

    def _ids(self, texts: list[str]) -> list[bytes]:
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words, starts = parts.values.dictionary_encode(), parts.offsets.to_numpy()[:-1]
        names, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        # A space beside other white space starts no token of its own; texts with such spaces are cut with more care.
        uneven = pc.not_equal(words.dictionary, pc.utf8_trim_whitespace(words.dictionary))
        beside = pc.or_(pc.equal(words.dictionary, ""), uneven).to_numpy(zero_copy_only=False)
        careful = np.logical_or.reduceat(beside[which], starts)
        result: list[bytes] = [b""] * len(texts)
        if not careful.all():
            numbers = np.zeros(len(names), dtype=np.int64)
            numbers[~beside] = self._numbers([name for name, b in zip(names, beside.tolist(), strict=True) if not b])
            numbers = numbers[which]
            easy = np.flatnonzero(~careful)
            numbers[starts[easy]] = self._numbers([" " + names[which[start]] for start in starts[easy]])
            sizes = np.diff(starts, append=which.size)
            numbers = numbers[np.repeat(~careful, sizes)]
            for text, own in zip(easy.tolist(), self._joined(numbers, np.cumsum(sizes[easy]) - sizes[easy]), strict=True):
                result[text] = own
        hard = np.flatnonzero(careful).tolist()
        if hard:
            cut = [LONE_SPACE.split(texts[text]) for text in hard]
            numbers = self._numbers([part if k else " " + part for own in cut for k, part in enumerate(own)])
            sizes = np.array([len(own) for own in cut])
            for text, own in zip(hard, self._joined(numbers, np.cumsum(sizes) - sizes), strict=True):
                result[text] = own
        return result


@lru_cache(maxsize=1)
def _token_cache(tokenizer: str) -> TokenCache:
    """Kept by a worker between tasks."""
    return TokenCache(tokenizer)


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of `lengths` by bin."""
    bins: list[list[int]] = []
    free: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        b = next((b for b, room in enumerate(free) if room >= lengths[i]), len(bins))
        if b == len(bins):
            bins.append([])
            free.append(capacity)
        bins[b].append(i)
        free[b] -= lengths[i]
    return bins


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    cache = _token_cache(tokenizer)
    waiting: dict[int, list[tuple]] = defaultdict(list)  # pieces by class
    sequence = TaskContext.get().partitionId() << 33
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    done: list[tuple] = []

    def close(pieces: list[tuple]) -> None:
        nonlocal sequence
        offsets = accumulate((piece[2] for piece in pieces), initial=0)
        done.extend((*piece[:5], sequence, offset, piece[5]) for piece, offset in zip(pieces, offsets, strict=False))
        sequence += 1

    def rows() -> pa.RecordBatch:
        *columns, ids = zip(*done, strict=True)
        starts = np.fromiter(accumulate((len(i) // 4 for i in ids), initial=0), dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
        arrays = [pa.array(column, pa.int64()) for column in columns]
        arrays.append(pa.ListArray.from_arrays(pa.array(starts), values))
        done.clear()
        return pa.record_batch(arrays, [field.split()[0] for field in PLACES.split(", ")])

    for batch in small_batches(batches, TEXTS):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), cache.ids(texts), strict=True):
            ids = memoryview(ids + end)
            tokens, start = len(ids) // 4, 0
            for length in cut_lengths(tokens, capacity):
                own = ids[4 * start : 4 * (start + length)]
                share = capacity // length
                waiting[share].append((doc_id, start, length, zlib.crc32(own), tokens, bytes(own) if with_ids else b""))
                start += length
                if len(waiting[share]) == share:
                    close(waiting.pop(share))
        if len(done) >= 2000:
            yield rows()
    left = [piece for pieces in waiting.values() for piece in pieces]
    for members in first_fit_decreasing([piece[2] for piece in left], capacity):
        close([left[i] for i in members])
    if done:
        yield rows()


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, with_ids: bool = True
) -> DataFrame:
    """Where every piece of every document lies in sequences of `capacity` tokens.

    A document is its token ids and the id 0. Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and, if `with_ids`, the ``ids``. A null text counts as empty and packs as
    one id; repeated rows are packed each. Sequence ids are unique, not
    consecutive. Write the result before reading it twice: a task that runs
    again on rows in another order packs them differently.
    """
    pack = partial(_pack, tokenizer=tokenizer_json(tokenizer), capacity=capacity, with_ids=with_ids)
    packed = docs.select("doc_id", "text").mapInArrow(pack, PLACES)
    return packed if with_ids else packed.drop("ids")
