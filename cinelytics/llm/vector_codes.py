"""Short codes for vectors: each of some consecutive parts of a vector becomes the index of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over all vectors. The parts are members of owners (position, entry, salt), and
each owner's members lie in one partition. In a round, members look for their nearest entry where they are. Only those
whose entry changes move to another owner in the next shuffle. The salt spreads the members of an entry over all
partitions, however many it has. Owners then add up their members, and only those sums reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.vectors import limited_vector, matrix, usual_length

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Parts that are compared with a codebook together.
STEP_ROWS = 4096

Codebooks = list[np.ndarray]


class Members(NamedTuple):
    """Parts of vectors at one position, each with its entry and salt."""

    position: int
    entries: np.ndarray
    salts: np.ndarray
    parts: np.ndarray

    def at(self, rows: np.ndarray) -> Members:
        return Members(self.position, self.entries[rows], self.salts[rows], self.parts[rows])


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Equal consecutive parts of the rows; the first ones are longer by one if the length isn't divisible."""
    return np.array_split(vectors, parts, axis=1)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry by squared Euclidean distance, ties to the lower index, and that distance."""
    largest = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if 4 * int(largest) ** 2 * max(1, book.shape[1]) < 1 << 53 else np.int64  # both are exact
    book, entries, distances = book.astype(kind), np.empty(len(parts), np.int32), np.empty(len(parts), np.int64)
    sizes = (book**2).sum(1)
    for at in range(0, len(parts), STEP_ROWS):
        rows = parts[at:at + STEP_ROWS].astype(kind)
        off = sizes - 2 * rows @ book.T
        entries[at:at + len(rows)] = best = off.argmin(1)
        distances[at:at + len(rows)] = off[np.arange(len(rows)), best] + (rows**2).sum(1)
    return entries, distances


def _partition(key: int) -> int:
    return key


def _by_owner(members: Members, partitions: int) -> Iterator[tuple[int, Members]]:
    """Splits members by the partition of their owners."""
    owners = (members.position * 31 + members.entries.astype(np.int64) * 17 + members.salts) % partitions
    order = np.argsort(owners, kind="stable")
    found, starts = np.unique(owners[order], return_index=True)
    for partition, rows in zip(found.tolist(), np.split(order, starts[1:])):
        yield partition, members.at(rows)


def _first_members(vectors: DataFrame, books: Broadcast, length: int, partitions: int) -> RDD:
    """The parts of all vectors with their nearest entries, keyed by the partition of their owners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = TaskContext.get().partitionId()
        for batch in batches:
            salts = (before + np.arange(len(batch))) % partitions
            before += len(batch)
            for position, (parts, book) in enumerate(zip(cut(matrix(batch.column(0), length), len(books.value)), books.value)):
                found = list(_by_owner(Members(position, nearest_entries(parts, book)[0], salts.astype(np.int32), parts), partitions))
                yield pa.RecordBatch.from_pydict({"partition": pa.array([p for p, _ in found], pa.int64()), "members": [pickle.dumps(m) for _, m in found]})

    rows = vectors.mapInArrow(run, "partition long, members binary").rdd
    return rows.map(lambda r: (r["partition"], pickle.loads(r["members"]))).partitionBy(partitions, _partition)


def _reassigned(members: RDD, books: Broadcast, partitions: int) -> RDD:
    """Members after a look for their nearest entries; only those with another entry than before are shuffled."""

    def look(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple[int, tuple[int, Members]]]:
        for here, block in blocks:
            entries = nearest_entries(block.parts, books.value[block.position])[0]
            same = entries == block.entries
            if same.any():
                yield here, (here, block.at(same))
            for there, moved in _by_owner(block._replace(entries=entries).at(~same), partitions):
                yield here, (-1 - there, moved)

    looked = members.mapPartitions(look, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    stay = looked.filter(lambda item: item[1][0] >= 0).mapValues(lambda block: block[1])
    move = looked.filter(lambda item: item[1][0] < 0).map(lambda item: (-1 - item[1][0], item[1][1])).partitionBy(partitions, _partition)
    return stay.union(move)  # keeps the partitions, as both sides are dealt alike


def _updated(members: RDD, books: Codebooks) -> Codebooks:
    """The floored means of all entries' members; entries without members stay as they are."""
    widths = [book.shape for book in books]

    def add_up(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple[int, np.ndarray]]:
        sums: dict[int, np.ndarray] = {}
        for _, block in blocks:
            entries, width = widths[block.position]
            total = sums.setdefault(block.position, np.zeros((entries, width + 1), np.int64))
            np.add.at(total, block.entries, np.c_[block.parts, np.ones(len(block.parts), np.int64)])
        yield from sums.items()

    sums = members.mapPartitions(add_up).reduceByKey(np.add, len(books)).collectAsMap()
    return [np.where(sums[i][:, -1:] > 0, sums[i][:, :-1] // np.maximum(sums[i][:, -1:], 1), book) if i in sums else book for i, book in enumerate(books)]


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """A codebook for each part of the vectors, whose components x become floor(``scale`` * x).

    Codebooks start as the parts of the ``entries`` vectors with the smallest ids, rows without an id last; if there are
    fewer vectors, so many entries. Repeated rows count each. Vectors that are null, hold a null or non-finite component,
    or have another length than most take no part. Without vectors, the codebooks are empty.

    Members are kept on the executors between rounds; those of a lost executor are computed again from the table.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), limited_vector(F.col(vector_col), scale).alias("v")).where("v IS NOT NULL")
    length = usual_length(rows, "v")
    rows = rows.where(F.size("v") == length)
    first = [r["v"] for r in rows.orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()]
    books = cut(np.array(first, np.int64).reshape(len(first), length), parts)
    if not first:
        return books
    partitions = max(spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    members = None
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)
        members = _reassigned(members, shared, partitions) if members else _first_members(rows.select("v"), shared, length, partitions)
        books = _updated(members, books)
    return books


def vector_code(spark: SparkSession, vector: Column, books: Codebooks, scale: int = SCALE) -> Column:
    """A struct of a vector's ``code``, two or more hex digits for each part, and the squared distance ``error`` from it.

    Null for vectors that take no part. Equal vectors have equal codes.
    """
    shared, length = spark.sparkContext.broadcast(books), sum(book.shape[1] for book in books)
    digits = max(2, len(f"{max(len(books[0]) - 1, 0):x}"))

    @F.arrow_udf("code string, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        found = [nearest_entries(part, book) for part, book in zip(cut(matrix(vectors.drop_null(), length), len(shared.value)), shared.value)] if known.any() else []
        codes = ["".join(f"{i:0{digits}x}" for i in row) for row in zip(*(entries.tolist() for entries, _ in found))]
        errors = sum(distances for _, distances in found) if found else np.empty(0, np.int64)
        rows = pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], ["code", "error"])
        return rows.take(pa.array(np.cumsum(known) - 1, pa.int64(), mask=~known))

    x = limited_vector(vector, scale)
    return encode.asNondeterministic()(F.when(F.size(x) == length, x) if len(books[0]) else F.lit(None).cast("array<int>"))
