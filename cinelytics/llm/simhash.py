"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Two fingerprints that differ in at most d bits, cut into d + 2 blocks, agree on at least two whole blocks.
So fingerprints are matched on every pair of blocks, and the Hamming distance decides. Equal fingerprints
are one row throughout: copies of a text, however many, cost no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.components import connected_components
from cinelytics.llm.words import hidden, word_blocks
from cinelytics.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one block key that are compared in one task; larger groups are split into cells.
CELL_ROWS = 4096


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is 1 if over half of the shingle hashes have it.

    Shingles are ``shingle_words`` lower-cased words in a row, repeats included, hashed with XXH64 (seed 42).
    A text with fewer words is one shingle; a null text or one without words has fingerprint 0.
    """
    ones, total, kept = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text):
        words = kept + words
        if len(words) >= shingle_words:
            total += _count_bits(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1, ones)
        kept = words[max(0, len(words) - shingle_words + 1):]
    if not total:
        if not kept:
            return 0
        total = _count_bits([b" ".join(kept)], 1, ones)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _count_bits(shingles, n: int, ones: np.ndarray) -> int:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8", n)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return n


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a string column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = (fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return simhash.asNondeterministic()(text.cast("binary"))


def _block_keys(max_bits: int) -> list[int]:
    """Masks of all pairs of the ``max_bits + 2`` blocks, as signed 64-bit integers."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links (a, b): the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_cells(max_bits: int):
    """Compares all fingerprints that share a cell; returns a link from each to the first that it can reach there."""

    def cell_links(prints: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        a, b, n = [], [], len(prints)
        for shift in range(1, n):
            same = np.flatnonzero(cells[shift:] == cells[:-shift])
            if not len(same):
                break
            close = same[np.bitwise_count(prints[same] ^ prints[same + shift]) <= max_bits]
            a.append(close)
            b.append(close + shift)
        root = _roots(n, np.concatenate(a), np.concatenate(b)) if a else np.arange(n)
        linked = np.flatnonzero(root != np.arange(n))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, cells = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            prints = np.concatenate([prints, batch.column(0).to_numpy()])
            cells = np.concatenate([cells, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on
            if whole:
                yield cell_links(prints[:whole], cells[:whole])
                prints, cells = prints[whole:], cells[whole:]
        if len(prints):
            yield cell_links(prints, cells)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one long column without repeats. Not every close pair is returned, but any two that
    chains of close pairs join are joined by the links returned. A block key with more than ``cell_rows``
    fingerprints is split into parts, and each two parts meet in a cell of their own, so no task holds more
    than two parts and no pair is left out.
    """
    masks = F.array(*(F.lit(m) for m in _block_keys(max_bits)))
    keyed = prints.toDF("p").select("p", F.posexplode(masks).alias("k", "mask")).select(
        "p", F.xxhash64("k", F.col("p").bitwiseAND(F.col("mask"))).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / cell_rows)
    own = F.pmod(F.xxhash64("p"), parts)
    cells = keyed.join(crowded, "key").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    cells = cells.select("p", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells(max_bits), "a long, b long")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Returns ``(id, fingerprint, component_id)`` for each row of ``documents``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits reach, the row's own
    included. Texts that are null or without words share fingerprint 0 and so are one group. Repeated rows are
    returned as often as they occur. A row without an id is in its group but never names it; a group of such
    rows only has no ``component_id``. Other columns are ignored. An empty table gives an empty result.
    """
    prints = materialize(documents.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("p")),
                         spark, "fingerprints")
    first = materialize(prints.groupBy("p").agg(F.min("id").alias("first")), spark, "distinct-fingerprints")
    roots = connected_components(spark, fingerprint_links(first.select("p"), max_bits))
    linked = first.join(roots.withColumnRenamed("node", "p"), "p", "left").withColumn("root", F.coalesce("root", "p"))
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("p", "component_id")
    return prints.join(named, "p").select(
        "id", F.lpad(F.lower(F.hex("p")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: one with the smallest id.

    Of rows that share this id, one stays, chosen by a hash of the text. If an id stands for different texts, each is
    judged by itself. Rows without an id stay. The documents are written once, so that each row has a fixed number.
    """
    row, place = hidden("row"), hidden("place")
    rows = materialize(documents.withColumn(row, F.monotonically_increasing_id()), spark, "numbered-documents")
    order = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(row).alias("row"))
    placed = rows.withColumn(place, F.when(F.col(id_col).isNotNull(), order))
    groups = near_duplicate_groups(spark, placed, place, text_col, shingle_words, max_bits)
    return rows.join(groups.where("id != component_id").select(F.col("id.row").alias(row)), row, "left_anti").select(*documents.columns)
