"""Helpers for texts inside Python tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Container, Iterator

import pyarrow as pa

ROWS = 512
LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def cut_at_spaces(text: str, known: Container[str] = ()) -> list[str]:
    """`text` split at every single space between other characters than white space.

    A byte-level tokenizer puts such a space at the start of the next token,
    so each part, with its space, is tokenized on its own. `known` holds parts
    that came from here before, which need no second look.
    """
    parts = text.split(" ")
    if len(parts) == 1 or not (parts[0] and parts[-1]) or parts[0][-1].isspace():
        return LONE_SPACE.split(text)
    for part in parts:
        if part not in known and (not part or part[0].isspace() or part[-1].isspace()):
            return LONE_SPACE.split(text)
    return parts


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Read where the job is built and sent along with the tasks (a few MB).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
