"""Finding benchmark passages in documents by a prefix-filtered set join.

A window of benchmark words can only occur in a document that holds every shingle of the window. So each
different window is kept once, under the one of its shingles that is rarest in the documents. Where that shingle
occurs, the words around it are looked up whole, once for each place that the shingle has in a window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.words import ALPHANUMERIC, word_blocks

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Benchmark text that is indexed and sent to the executors at a time; a larger benchmark takes more passes.
PASS_BYTES = 16 << 20

FOUND = "struct<n_words: long, spans: array<struct<first: long, stop: long>>, items: array<string>>"


def _words(text: bytes | None) -> list[bytes]:
    return [w for block in word_blocks(text, ALPHANUMERIC) for w in block]


def _shingles(words: list[bytes], n: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(n)))


class BenchmarkIndex:
    """The different windows of some benchmark items, by the rarest shingle of each."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int, shingle: int) -> None:
        texts = [(name, words) for name, text in items if (words := _words(text))]
        self.window, self.shingle = window, shingle
        self.names = [name for name, _ in texts]
        self.lengths = sorted({min(shingle, len(words)) for _, words in texts})
        self.shingles = {s for _, words in texts for s in _shingles(words, min(shingle, len(words)))}
        owners = defaultdict(dict)  # keeps the items of a window in order and once
        for k, (_, words) in enumerate(texts):
            for w in _shingles(words, min(window, len(words))):
                owners[w][k] = None
        #: Lists of items that share windows, and the list of each window.
        groups: dict[tuple[int, ...], int] = {}
        self.windows = {w: groups.setdefault(tuple(own), len(groups)) for w, own in owners.items()}
        self.groups = list(groups)
        #: For each rarest shingle, its places in windows, with the number of words of those windows.
        self.places: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}

    def rank(self, counts: dict[tuple[bytes, ...], int]) -> None:
        """Files each window under the shingle that ``counts`` has least often."""
        places = defaultdict(set)
        for w in self.windows:
            own = list(_shingles(w, min(self.shingle, len(w))))
            at = min(range(len(own)), key=lambda i: (counts.get(own[i], 0), own[i], i))
            places[own[at]].add((at, len(w)))
        self.places = {s: sorted(at) for s, at in places.items()}
        self.shingles = set()

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words of ``text``, the word spans that windows cover, and the items they are from."""
        total, kept, spans, found, places = 0, [], [], set(), self.places
        for words in word_blocks(text, ALPHANUMERIC):
            base = total - len(kept)
            total += len(words)
            words = kept + words
            for n in self.lengths:
                for i in [i for i, s in enumerate(_shingles(words, n)) if s in places]:
                    for at, width in places[tuple(words[i:i + n])]:
                        first = i - at
                        inside = 0 <= first <= len(words) - width
                        group = self.windows.get(tuple(words[first:first + width])) if inside else None
                        if group is not None:
                            spans.append((base + first, base + first + width))
                            found.add(group)
            kept = words[max(0, len(words) - self.window + 1):]
        return total, spans, {self.names[k] for group in found for k in self.groups[group]}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, as separate spans in order."""
    out: list[tuple[int, int]] = []
    for first, stop in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((first, stop))
    return out


def _shingle_counts(documents: DataFrame, text_col: str, index: BenchmarkIndex) -> dict[tuple[bytes, ...], int]:
    """How often the documents have each shingle of ``index``; at most one number a shingle comes back."""
    order = sorted(index.shingles)
    shared = documents.sparkSession.sparkContext.broadcast((index.lengths, {s: i for i, s in enumerate(order)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (lengths, ids), counts = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                kept: list[bytes] = []
                for words in word_blocks(text.as_py(), ALPHANUMERIC):
                    for n in lengths:
                        counts.update([s for s in _shingles(kept[len(kept) - n + 1:] + words if n > 1 else words, n) if s in ids])
                    kept = (kept + words[-max(lengths):])[-max(lengths):]
        yield pa.RecordBatch.from_pydict({"id": pa.array([ids[s] for s in counts], pa.int64()),
                                          "n": pa.array(list(counts.values()), pa.int64())})

    rows = documents.select(F.col(text_col).cast("binary")).mapInArrow(count, "id long, n long")
    return {order[r["id"]]: r["n"] for r in rows.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def _search(index: BenchmarkIndex, spark: SparkSession, text: Column, before: Column | None) -> Column:
    shared = spark.sparkContext.broadcast(index)

    def result(text, earlier: dict | None) -> dict:
        total, spans, items = shared.value.find(text.as_py())
        if earlier:
            spans += [(s["first"], s["stop"]) for s in earlier["spans"]]
            items |= set(earlier["items"])
        return {"n_words": total, "spans": [{"first": a, "stop": b} for a, b in merged(spans)], "items": sorted(items)}

    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])
    if before is None:
        @F.arrow_udf(FOUND)
        def find(texts: pa.Array) -> pa.Array:
            return pa.array([result(t, None) for t in texts], kind)

        return find.asNondeterministic()(text)

    @F.arrow_udf(FOUND)
    def find_more(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array([result(t, e.as_py()) for t, e in zip(texts, earlier)], kind)

    return find_more.asNondeterministic()(text, before)


def with_benchmark_hits(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, out_col: str = "benchmark_hits",
                        text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                        window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` with a column ``out_col``: number of words, covered word spans, and items found.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII letters lower-cased. A word is
    covered if ``window`` consecutive words of an item occur there; an item of fewer words must occur whole,
    and one without words never does. Null texts have no words. Repeated items are found under each of their
    ids; items without an id are found as ``""``. A column already called ``out_col`` is replaced. With an empty
    benchmark nothing is found. The benchmark is read in passes of about ``pass_bytes``; the documents are never
    shuffled.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(size // pass_bytes) + 1
    text, hits = F.col(text_col).cast("binary"), None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else items
        index = BenchmarkIndex([(r["item"], r["text"] and bytes(r["text"])) for r in part.collect()], window, shingle)
        index.rank(_shingle_counts(documents, text_col, index) if index.shingles else {})
        hits = _search(index, spark, text, hits)
    return documents.withColumn(out_col, hits)


def hit_words(hits: Column) -> Column:
    """The number of covered words in a column made by ``with_benchmark_hits``."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])
