"""Byte-pair encoding as a stream, and decoding back to text.

Bytes that arrive later can change the tokens at the end of what has been read,
but only up to a distance that follows from the merge list alone:
:func:`sufficient_lookahead`. The encoder merges what it holds, emits the tokens
that end at least that far from the end and forgets them, so it needs the same
memory for a word of any length. The decoder turns ids into bytes and bytes
into characters, holding back at most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pairbook.llm.text import cut_at_spaces, small_batches, tokenizer_json

#: How the tokenizer splits a text into words before merging: contractions, then runs of letters, digits or other
#: characters with one space before them, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED = 300_000  # words and parts remembered by a worker; frequent ones come early
LONGEST_CACHED = 40
ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, with its byte.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token boundary that decide it, whatever follows them.

    Later text reaches back only through merges that compete for a token, each
    of a lower rank than the one that it prevents. `reach` is the longest such
    chain for each merge, in bytes from its boundary: through the end of its
    right token, where lower merges may take the token or a last part of it
    away, or through a boundary inside the right token.
    """
    taken: dict[bytes, int] = {}  # longest reach of the merges so far that take this token from the left
    by_parts: dict[bytes, int] = {}  # the same over the last parts of a token, until they were merged into it
    inside: dict[bytes, int] = {}  # longest reach over the boundaries inside a token, from its start
    longest = 1
    for left, right in merges:
        competing = max(by_parts.get(right, 0), taken.get(right, 0))
        reach = max(len(right) + competing, inside.get(right, 0))
        taken[left] = max(taken.get(left, 0), reach)
        token = left + right
        by_parts[token] = max(by_parts.get(token, 0), competing)
        inner = max(inside.get(left, 0), len(left) + max(reach, inside.get(right, 0)))
        inside[token] = max(inside.get(token, 0), inner)
        longest = max(longest, reach)
    return longest


class Vocabulary:
    """Merges, ids and added tokens of a byte-level tokenizer file's content."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        of = byte_characters()
        spell = lambda token: bytes(of[c] for c in token)
        ids = content["model"]["vocab"]
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(self.merges)}
        self.merged = [ids[a + b] for a, b in self.merges]
        self.byte_ids = [0] * 256
        for character, byte in of.items():
            self.byte_ids[byte] = ids[character]
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.bytes = {i: spell(token) for token, i in ids.items() if token not in self.added}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        self.lookahead = sufficient_lookahead([(spell(a), spell(b)) for a, b in self.merges])


class Encoder:
    """Encodes texts to ids as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.window = 2 * vocabulary.lookahead + 256
        self.words: dict[str, list[int]] = {}
        self.parts: dict[str, bytes] = {}
        self.added = re.compile("(" + "|".join(map(re.escape, vocabulary.added)) + ")") if vocabulary.added else None

    def merge(self, word: bytes) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none applies."""
        rank_of, merged, none = self.vocabulary.ranks.get, self.vocabulary.merged, len(self.vocabulary.merged)
        ids = [self.vocabulary.byte_ids[b] for b in word]
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            ids[i : i + 2] = [merged[lowest]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    def stable(self, word: bytes) -> tuple[list[int], int]:
        """The tokens of `word` that no continuation changes, and their length in bytes."""
        ids, end, done = self.merge(word), 0, 0
        for done, i in enumerate(ids):
            size = len(self.vocabulary.bytes[i])
            if end + size > len(word) - self.vocabulary.lookahead:
                return ids[:done], end
            end += size
        return ids, end

    def word(self, word: str) -> list[int]:
        ids = self.words.get(word)
        if ids is None:
            rest, ids = word.encode(), []
            while len(rest) > self.window:
                tokens, end = self.stable(rest[: self.window])
                ids += tokens
                rest = rest[end:]
            ids += self.merge(rest)
            if len(self.words) < CACHED and len(word) <= LONGEST_CACHED:
                self.words[word] = ids
        return ids

    def part(self, text: str) -> bytes:
        return np.array([i for word in WORDS.findall(text) for i in self.word(word)], dtype="<u4").tobytes()

    def plain(self, text: str) -> bytes:
        """A text without added tokens."""
        known = self.parts
        first, *rest = cut_at_spaces(text, known)
        if len(known) < CACHED:
            for part in rest:
                if part not in known and len(part) <= LONGEST_CACHED:
                    known[part] = self.part(" " + part)
        return self.part(first) + b"".join([known[p] if p in known else self.part(" " + p) for p in rest])

    def encode(self, text: str) -> bytes:
        if self.added is None or not self.added.search(text):
            return self.plain(text)
        ids = self.vocabulary.added
        parts = self.added.split(text)
        return b"".join(np.array([ids[p]], "<u4").tobytes() if k % 2 else self.plain(p) for k, p in enumerate(parts))

    def stream(self, chunks: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a text without added tokens that arrives in chunks of any size.

        Holds the last two words, whose extent is open, and of a long last word
        only what its lookahead needs.
        """
        held = ""
        for chunk in chunks:
            held += chunk
            words = WORDS.findall(held)
            for word in words[:-2]:
                yield self.word(word)
            held = "".join(words[-2:])
            while len(words) and len(words[-1].encode()) > self.window:
                if len(words) > 1:
                    yield self.word(words[-2])
                tokens, end = self.stable(words[-1].encode())
                rest = words[-1].encode()[end:]
                # Cut only between characters, and not before an apostrophe, which could start a contraction.
                while tokens and (rest[0] & 0xC0 == 0x80 or rest[:1] == b"'"):
                    rest = self.vocabulary.bytes[tokens.pop()] + rest
                if not tokens:
                    break
                yield tokens
                held = rest.decode()
                words = [held]
        for word in WORDS.findall(held):
            yield self.word(word)


class Decoder:
    """Turns ids into text as they arrive; bytes that are not UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.bytes
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """The characters that `ids` complete; `last` ends the text."""
        return self.characters.decode(b"".join(map(self.bytes.__getitem__, ids)), last)


def _blocks(ids: bytes, size: int = 1 << 16) -> Iterator[list[int]]:
    for start in range(0, len(ids), 4 * size):
        yield np.frombuffer(ids[start : start + 4 * size], dtype="<u4").tolist()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """Kept by a worker between tasks."""
    return Encoder(Vocabulary(tokenizer))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, digests: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    for batch in small_batches(batches):
        columns: list[list] = [[], [], []]
        for text in batch.column("text").to_pylist():
            ids = encoder.encode(text or "")
            decoder = Decoder(encoder.vocabulary)
            decoded = "".join(map(decoder.feed, _blocks(ids))) + decoder.feed([], last=True)
            if digests:
                row = len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
            else:
                row = len(ids) // 4, ids, decoded
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        schema = DIGESTS if digests else ENCODED
        kinds = [pa.int64(), *([pa.string()] * 2 if digests else [pa.binary(), pa.string()])]
        arrays = [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
        yield pa.record_batch(arrays, [field.split()[0] for field in schema.split(", ")])


def encode_documents(docs: DataFrame, tokenizer: str | None = None, digests: bool = False) -> DataFrame:
    """Token ids of every document's whole text, and the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers)
    and ``decoded``, or with `digests` their SHA-256 as ``ids_sha256`` and
    ``decoded_sha256``, one row per input row. A null text counts as empty and
    has no tokens. An added token's string in a text is that token.
    """
    encode = partial(_encode, tokenizer=tokenizer_json(tokenizer), digests=digests)
    return docs.select("doc_id", "text").mapInArrow(encode, DIGESTS if digests else ENCODED)
