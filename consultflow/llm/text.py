"""Helpers for code that reads whole texts as UTF-8 bytes inside a task.

``bytes.split``, ``bytes.strip`` and ``bytes.lower`` know only ASCII: they
separate words at the six characters space, tab, LF, VT, FF and CR and lower
only A-Z, so every other character belongs to a word as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SPACE = re.compile(rb"[ \t-\r]")

# Longest stretch of a text whose words are held as Python objects at once.
STRETCH_BYTES = 1 << 20


def raw_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of every string of a batch, one copy at a time."""
    return (value.as_py() for value in column.cast(pa.binary()))


def word_lists(raw: bytes, stretch: int = STRETCH_BYTES) -> Iterator[list[bytes]]:
    """All words of a text in order, in lists that cover about ``stretch`` bytes each."""
    start = 0
    while start < len(raw):
        end = len(raw)
        if start + stretch < end and (gap := _SPACE.search(raw, start + stretch)):
            end = gap.start()
        if words := raw[start:end].split():
            yield words
        start = end
