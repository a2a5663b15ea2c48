"""Splitting UTF-8 texts into words in blocks of bounded size, and hidden column names."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20

#: Keeps ASCII letters and digits and every byte of a non-ASCII character; the rest becomes a space.
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def word_blocks(text: bytes | None, table: bytes | None = None, block_bytes: int = BLOCK_BYTES,
                fold: bool = True) -> Iterator[list[bytes]]:
    """Yields the words of ``text`` in order, some ``block_bytes`` of text at a time.

    ASCII letters are lower-cased unless ``fold`` is off.
    Words are separated by ASCII white space, after ``table`` (a 256-byte translation) is applied.
    A word is never cut, whatever its length. A null or empty text has no words.
    """
    start, end = 0, len(text or b"")
    while start < end:
        stop = min(start + block_bytes, end)
        while stop < end and text[stop] >= 0x80:
            stop += 1
        block = text[start:stop]
        if table:
            block = block.translate(table)
        cut = stop
        if stop < end:  # ends the block before the word that may go on behind it
            tail = max(block.rfind(b" "), block.rfind(b"\n"), block.rfind(b"\t"), block.rfind(b"\r"))
            if tail < 0:
                block_bytes *= 2
                continue
            cut = start + tail + 1
            block = block[: tail + 1]
        yield (block.lower() if fold else block).split()
        start = cut


def hidden(name: str) -> str:
    """A column name that no input table has."""
    return f"_{name}_{uuid.uuid4().hex[:8]}"
