"""Packing documents into sequences of a fixed number of tokens, with few of them left empty.

A document's tokens go to the open sequence where the sum of the squared numbers of open sequences of each gap becomes
smallest. That keeps the gaps varied, so that nearly every later document finds one that it fills. Each task packs
the documents it reads. What lies in sequences that are still open at its end is packed once more with that of other tasks.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.token_files import BATCH_BYTES, END_ID, WordTokenizer
from cinelytics.session import materialize

SEQUENCE_TOKENS = 4096
#: Open sequences with at most this share of a gap are left as they are.
SLACK = 1 / 64
#: Tokens left over by all tasks that are packed together, on average.
GROUP_TOKENS = 1 << 21

SCHEMA = "id long, piece int, start long, length long, tokens binary, sequence_id long, offset long"
_FIELDS = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece(NamedTuple):
    """Tokens of a document, as little-endian unsigned 32-bit integers: its ``piece``-th part, from token ``start``."""

    id: int | None
    piece: int
    start: int
    tokens: bytes


class Packer:
    """Open sequences by the gap they have left."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def place(self, piece: Piece) -> list[Piece] | None:
        """Puts a piece in a sequence, and returns that sequence if it is full."""
        n, size, length = self.counts, self.size, len(piece.tokens) // 4
        if length == size:
            return [piece]
        # How the sum of squares changes if a sequence with a gap of length, length + 1, ... takes the piece; full ones don't count.
        change = 2 * (n[:size - length] - n[length:size]) + 2
        change[0] = 1 - 2 * n[length]
        change[n[length:size] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if change[best] > 2 * n[size - length]:
            best, sequence = size - length, []
        else:
            n[best + length] -= 1
            sequence = self.open[best + length].pop()
        sequence.append(piece)
        if not best:
            return sequence
        n[best] += 1
        self.open[best].append(sequence)
        return None


def _pack(pieces: Iterator[Piece], size: int, slack: int, first: int) -> Iterator[pa.RecordBatch]:
    """Rows of packed pieces, whole sequences at a time, numbered from ``first``; pieces of sequences with larger gaps than ``slack`` have no place."""
    packer, rows, held = Packer(size), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _FIELDS)], schema=_FIELDS)

    def add(sequence: list[Piece], number: int | None) -> None:
        offset = 0
        for p in sequence:
            length = len(p.tokens) // 4
            rows.append((p.id, p.piece, p.start, length, p.tokens, number, None if number is None else offset))
            offset += length

    for piece in pieces:
        if full := packer.place(piece):
            add(full, first)
            first, held = first + 1, held + size
            if held * 4 >= BATCH_BYTES:
                yield batch()
                rows, held = [], 0
    for gap, sequences in packer.open.items():
        for sequence in sequences:
            add(sequence, first if gap <= slack else None)
            first, held = first + 1, held + size
            if held * 4 >= BATCH_BYTES:
                yield batch()
                rows, held = [], 0
    if rows:
        yield batch()


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks with the words it knows."""
    return WordTokenizer(definition)


def _numbers_from(half: int) -> int:
    """The first sequence number of this task; the two packings use different halves of all numbers."""
    return half << 62 | TaskContext.get().partitionId() << 32


def pack_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Encodes whole texts and packs them into sequences of at most ``size`` tokens.

    Returns ``(id, piece, start, length, tokens, sequence_id, offset)``. ``end_id`` is appended to every document; null and
    empty texts have that id only. A document of more than ``size`` tokens is cut into pieces of that length, the last of
    which may be shorter; others are one piece. ``start`` is a piece's place in its document and ``offset`` that in its
    sequence. Rows without an id are packed too, and repeated rows each time they occur. Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end, slack = end_id.to_bytes(4, "little"), int(size * SLACK)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            blocks = pc.binary_length(batch.column(1)).fill_null(0).to_numpy().cumsum() // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                for doc, tokens in zip(batch.column(0)[a:b].to_pylist(), tokenizer.encode(batch.column(1)[a:b].to_pylist())):
                    tokens += end
                    for piece, at in enumerate(range(0, len(tokens), 4 * size)):
                        yield Piece(doc, piece, at // 4, tokens[at:at + 4 * size])

    def pack_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(encoded(batches), size, slack, _numbers_from(0))

    def pack_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (Piece(*row) for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(4))))
        return _pack(rows, size, size, _numbers_from(1))

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    packed = materialize(texts.mapInArrow(pack_read, SCHEMA), spark, "packed-documents")
    left = packed.where("sequence_id IS NULL")
    groups = (left.agg(F.sum("length")).first()[0] or 0) // group_tokens + 1
    spread = left.select("id", "piece", "start", "tokens").repartition(groups, F.xxhash64("id", "piece")).sortWithinPartitions(F.xxhash64("id", "piece"), "id", "piece", "tokens")
    return packed.where("sequence_id IS NOT NULL").union(spread.mapInArrow(pack_left, SCHEMA))
