"""Token files: documents as token ids in one global order, entropy-coded, written and read by Spark.

A file is a sequence of records, each followed by a line feed. A record has a header, the ids and lengths of
its documents, and a frame of ``cinelytics.llm.rans`` with their tokens.
"""

from __future__ import annotations

import json
import re
import string
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelytics.llm import rans
from cinelytics.llm.words import word_blocks

#: Tokens of a record, which ends with the document that reaches this number.
RECORD_TOKENS = 1 << 20
#: Records of a file.
FILE_RECORDS = 16
#: Different words whose tokens a worker remembers at a time.
CACHED_WORDS = 700_000
END_ID = 1
#: Bytes of text that are encoded together, but for longer texts.
BATCH_BYTES = 2 << 20

_BORDER = b"|"
#: Words that stay one sequence of letters under any Unicode normalisation.
_LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: ASCII letters and digits are 1; ASCII punctuation is 2, but for the characters of contractions and special tokens.
_BYTE_KINDS = np.array([1 if chr(b).isalnum() else 2 if chr(b) in string.punctuation and chr(b) not in "'<|" else 0 for b in range(128)] + [0] * 128, np.uint8)

#: Magic, bytes behind the header, part, tokens of the part before this record, documents.
_HEAD = struct.Struct("<4sQQQQ")
_MAGIC = b"TOKS"


def _split_punctuation(text: bytes) -> bytes:
    """Puts a space between an ASCII letter or digit and the punctuation behind it, where tokens end anyway."""
    data = np.frombuffer(text, np.uint8)
    kinds = _BYTE_KINDS[data]
    marks = np.flatnonzero(kinds == 2)
    marks = marks[kinds[np.maximum(marks, 1) - 1] == 1]
    return np.insert(data, marks, 32).tobytes()


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    For tokenizers that drop white space, ignore case, and never join letters or digits with the punctuation behind them.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.cached_words = cached_words
        self.border = self._ids(_BORDER.decode())
        vocabulary, suffix = self.tokenizer.get_vocab(), json.loads(definition)["model"].get("end_of_word_suffix")
        #: Which ids end a word, if the tokenizer marks them.
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The token ids of words of letters, encoded together and cut behind the ids that end a word."""
        ids = self._ids(" ".join(words))
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The token ids of words without the border character, encoded together with the character in between."""
        if len(self.border) != 1:
            return [self._ids(w).tobytes() for w in words]
        ids = self._ids(f" {_BORDER.decode()} ".join([*words, ""]))
        ends = np.flatnonzero(ids == self.border[0])
        data = ids.tobytes()
        return [data[4 * a:4 * b] for a, b in zip([0, *(ends + 1).tolist()], ends.tolist())]

    def _learn(self, words: set[bytes]) -> None:
        letters, others = [], []
        for w in b" ".join(words).decode().split(" ") if words else ():
            if self.ends_word is not None and _LETTERS.fullmatch(w):
                letters.append(w)
            elif "|" in w or "<" in w or "'" in w:
                self.known[w.encode()] = self._ids(w).tobytes()
            else:
                others.append(w)
        self.known.update(zip(map(str.encode, letters), self._encode_letters(letters) if letters else ()))
        self.known.update(zip(map(str.encode, others), self._encode_words(others)))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.cached_words:
            self.known.clear()
        # Special tokens are told apart by case, so texts that may hold one keep theirs.
        words = [[w for block in word_blocks(_split_punctuation(t or b""), fold=b"<|" not in (t or b"")) for w in block] for t in texts]
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(key: str, definition: Broadcast) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks with the words it knows."""
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition.value)
    return _TOKENIZERS[key]


def _record(part: int, before: int, ids: list[int | None], tokens: list[bytes]) -> bytes:
    n = len(ids)
    body = b"".join([np.array([i is not None for i in ids], "u1").tobytes(), np.array([i or 0 for i in ids], "<i8").tobytes(),
                     np.array([len(t) // 4 for t in tokens], "<u8").tobytes(),
                     rans.encode(np.frombuffer(b"".join(tokens), "<u4"))])
    return _HEAD.pack(_MAGIC, len(body), part, before, n) + body


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, record_tokens: int = RECORD_TOKENS) -> None:
    """Encodes whole texts and writes their token ids to ``path``, in ascending order of ``id_col`` (an integer).

    ``end_id`` is appended to every document. Null and empty texts have that id only. Rows without an id come
    first; repeated rows are written as often as they occur. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    key = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before, held = _tokenizer(key, definition), TaskContext.get().partitionId(), 0, 0
        ids, tokens, end = [], [], np.array([end_id], "<u4").tobytes()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"record": pa.array([_record(part, before, ids, tokens)], pa.binary())})

        for batch in batches:
            size = pc.binary_length(batch.column(1)).fill_null(0).to_numpy().cumsum() // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                for doc, found in zip(batch.column(0)[a:b].to_pylist(), tokenizer.encode(batch.column(1)[a:b].to_pylist())):
                    ids.append(doc)
                    tokens.append(found + end)
                    held += len(tokens[-1]) // 4
                    if held >= record_tokens:
                        yield flush()
                        ids, tokens, before, held = [], [], before + held, 0
        if ids:
            yield flush()

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    records = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, "record binary")
    records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _records(content: bytes) -> Iterator[tuple[int, int, int, memoryview]]:
    view, at = memoryview(content), 0
    while at < len(view):
        magic, size, part, before, n = _HEAD.unpack_from(view, at)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        yield part, before, n, view[at + _HEAD.size:at + _HEAD.size + size]
        at += _HEAD.size + size + 1


def _part_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            found = [(part, before + int(np.frombuffer(body, "<u8", n, 9 * n).sum())) for part, before, n, body in _records(content.as_py())]
            yield pa.RecordBatch.from_pydict({"part": pa.array([p for p, _ in found], pa.int64()), "n": pa.array([s for _, s in found], pa.int64())})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            for part, before, n, body in _records(content.as_py()):
                known, ids, sizes = np.frombuffer(body, "u1", n), np.frombuffer(body, "<i8", n, n), np.frombuffer(body, "<u8", n, 9 * n)
                ends = np.cumsum(sizes).astype(np.int64)
                tokens = rans.decode(body[17 * n:])
                offsets = np.concatenate([[0], 4 * ends])
                starts = before + ends - sizes.astype(np.int64)
                for a in range(0, n, 1000):
                    b = min(a + 1000, n)
                    data = tokens[offsets[a] // 4:offsets[b] // 4].astype("<u4")
                    tok = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(offsets[a:b + 1] - offsets[a]), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(b - a, part)), pa.array(starts[a:b]), pa.array(ids[a:b], mask=known[a:b] == 0), tok.cast(pa.binary())],
                                                     names=["part", "at", "id", "tokens"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Returns ``(id, start, tokens)`` of every document in the token files at ``path``.

    ``start`` is the number of tokens of all documents before it; ``tokens`` has the ids as little-endian
    unsigned 32-bit integers. Checksums are verified. Files are read in parallel.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    sizes = files.mapInArrow(_part_sizes, "part long, n long").groupBy("part").agg(F.max("n").alias("n"))
    first = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))  # a row for each written partition
    return files.mapInArrow(_documents, "part long, at long, id long, tokens binary").join(first, "part").select(
        "id", (F.col("first") + F.col("at")).alias("start"), "tokens")
