"""SentencePiece encoding and decoding with byte-pair models, as a batched dynamic programme in NumPy.

Byte-pair encoding gives each prefix of a word exactly one last piece: the one that its merges would not join
with the piece before. So a forward pass over prefixes with back-pointers finds the same pieces as the merges
do. Words of one length advance together.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Different words whose pieces a worker remembers at a time.
CACHED_WORDS = 600_000
#: Characters of the words that advance together.
BATCH_CHARS = 1 << 18

#: Bytes of text that are encoded together, but for longer texts.
BATCH_BYTES = 2 << 20
#: Pieces that are decoded together, but for longer texts.
BATCH_PIECES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.int64(1 << 40)
_SLOT_BITS = 20


def _slot(key: np.ndarray) -> np.ndarray:
    return key * _BASE >> np.uint64(64 - _SLOT_BITS)


def _merge(symbols: list[str], rank: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Byte-pair merges of ``symbols``: the lowest rank first, the leftmost of equals; also the last pair merged."""
    last = None
    while len(symbols) > 1:
        best, i = min((rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if best == _NEVER:
            break
        last = symbols[i], symbols[i + 1]
        symbols = symbols[:i] + [symbols[i] + symbols[i + 1]] + symbols[i + 2:]
    return symbols, last


class PieceModel:
    """The pieces of a byte-pair model with byte fallback, ready for lookups of whole arrays.

    ``pieces`` are (text, score) by id; a higher score merges first. ``byte_ids`` are the ids of the 256 byte pieces,
    ``special`` those that never stand for text.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int], special: set[int]) -> None:
        self.byte_ids = np.array(byte_ids, np.int64)
        skip, self.n = special | set(byte_ids), len(pieces)
        ids = {p: i for i, (p, _) in enumerate(pieces) if i not in skip}
        self.decoded = [b"" if i in special else p.replace(SPACE, " ").encode() for i, (p, _) in enumerate(pieces)]
        for value, i in enumerate(byte_ids):
            self.decoded[i] = bytes([value])
        score = {p: pieces[i][1] for p, i in ids.items()}
        order = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        rank = {p: order[s] for p, s in score.items()}
        self.runs = {p: r for p, r in rank.items() if not p.strip(SPACE)}
        self.run_ids = {p: ids[p] for p in self.runs}
        if self.runs.keys() - {SPACE} and min(r for p, r in self.runs.items() if p != SPACE) < max(rank[p] for p in ids if SPACE not in p[1:] and len(p) > 1):
            raise ValueError("pieces of several spaces must merge after all others")
        words = [p for p in ids if SPACE not in p[1:]]
        if any(SPACE in p[1:] and p not in self.runs for p in ids):
            raise ValueError("pieces that hold a space behind other characters are not supported")
        self.together = {p[i:i + 2] for p in ids for i in range(len(p) - 1)}
        #: How each piece comes about: its left and right part, or itself if it is one character.
        self.left, self.right, self.rank = np.arange(self.n + 1), np.arange(self.n + 1), np.full(self.n + 1, -1, np.int64)
        made = []
        for p in words:
            whole, pair = _merge(list(p), rank)
            if whole == [p]:
                made.append(p)
                if pair:
                    self.left[ids[p]], self.right[ids[p]], self.rank[ids[p]] = ids[pair[0]], ids[pair[1]], rank[p]
        pairs = sorted((ids[p[:k]] * self.n + ids[p[k:]], rank[p]) for p in words for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ((), ())))
        self.longest = max(map(len, made), default=1)
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest + 1, _BASE)]))
        by_key = sorted((self._hash(p), ids[p]) for p in made)
        self.piece_keys, self.piece_ids = np.array([k for k, _ in by_key], np.uint64), np.array([i for _, i in by_key], np.int64)
        #: Which slots have a key; most lookups end here, without a binary search.
        self.piece_seen, self.pair_seen = np.zeros(1 << _SLOT_BITS, bool), np.zeros(1 << _SLOT_BITS, bool)
        self.piece_seen[_slot(self.piece_keys)] = True
        self.pair_seen[_slot(self.pair_keys.view(np.uint64))] = True

    @classmethod
    def load(cls, path: str) -> PieceModel:
        sp = SentencePieceProcessor(model_file=path)
        ids = range(sp.get_piece_size())
        bytes_ = [i for i in ids if sp.is_byte(i)]
        return cls([(sp.id_to_piece(i), sp.get_score(i)) for i in ids], bytes_, {i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)})

    def _hash(self, piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(_BASE) + ord(c) + 1) % (1 << 64)
        return (h + len(piece)) % (1 << 64)

    def _joins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which pieces ``a`` and ``b`` merge, or never."""
        if not len(self.pair_keys):
            return np.full(len(a), _NEVER)
        key, out = a * self.n + b, np.full(len(a), _NEVER)
        maybe = np.flatnonzero(self.pair_seen[_slot(key.view(np.uint64))] & (a < self.n) & (b < self.n))
        key = key[maybe]
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == key
        out[maybe[hit]] = self.pair_ranks[at[hit]]
        return out

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merges of ``a`` followed by ``b`` end with just these two pieces.

        Goes back in time: undoes the later of the two pieces' last merges and asks if the pieces that met at the
        border until then would have merged first.
        """
        apart = self._joins(a, b) == _NEVER
        open_ = np.flatnonzero(apart)
        a, b = a[open_], b[open_]
        while len(open_):
            left_later = self.rank[a] > self.rank[b]
            ends = np.where(left_later, self.rank[a], self.rank[b])
            a, b = np.where(left_later, self.right[a], a), np.where(left_later, b, self.left[b])
            merge = self._joins(a, b)
            first = np.where(left_later, merge < ends, merge <= ends) & (ends >= 0)
            apart[open_[first]] = False
            more = ~first & (ends >= 0)
            open_, a, b = open_[more], a[more], b[more]
        return apart

    def _encode_equal(self, words: list[str]) -> list[bytes]:
        """Piece ids of words of one length; a character without a piece gives -1 minus its code point."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        count, n = chars.shape
        prefix = np.zeros((n + 1, count), np.uint64)
        for i in range(n):
            prefix[i + 1] = prefix[i] * _BASE + chars[:, i] + np.uint64(1)
        found: dict[int, list] = defaultdict(list)
        for size in range(1, min(self.longest, n) + 1):
            key = prefix[size:] - prefix[:-size] * self.power[size] + np.uint64(size)
            start, row = np.nonzero(self.piece_seen[_slot(key)])
            key = key[start, row]
            at = np.minimum(np.searchsorted(self.piece_keys, key), len(self.piece_keys) - 1)
            hit = np.flatnonzero(self.piece_keys[at] == key)
            start, row, piece = start[hit], row[hit], self.piece_ids[at[hit]]
            cuts = np.searchsorted(start, np.arange(n - size + 2))
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                found[i + size].append((size, row[cuts[i]:cuts[i + 1]], piece[cuts[i]:cuts[i + 1]]))
        last, back = np.full((n + 1, count), self.n, np.int64), np.ones((n + 1, count), np.int64)
        for end in range(1, n + 1):
            best = np.zeros(count, np.int64)
            for size, rows, piece in found[end]:
                before = last[end - size, rows]
                fits = self.stay_apart(before, piece) if end > size else np.ones(len(rows), bool)
                rows, piece = rows[fits], piece[fits]
                longer = best[rows] < size
                rows, piece = rows[longer], piece[longer]
                best[rows], last[end, rows], back[end, rows] = size, piece, size
        at, live, steps = np.full(count, n), np.arange(count), []
        while len(live):
            piece, size = last[at[live], live], back[at[live], live]
            steps.append((live, np.where(piece == self.n, -1 - chars[live, at[live] - 1].astype(np.int64), piece)))
            at[live] -= size
            live = live[at[live] > 0]
        rows, pieces = (np.concatenate([s[k] for s in reversed(steps)]) for k in (0, 1))
        order = np.argsort(rows, kind="stable")
        pieces, ends = pieces[order], np.cumsum(np.bincount(rows, minlength=count))
        data, ends = pieces.astype("<i4").tobytes(), (4 * ends).tolist()
        out = [data[a:b] for a, b in zip([0, *ends], ends)]
        for r in np.unique(rows[order][pieces < 0]).tolist():
            out[r] = self._with_bytes(out[r])
        return out

    def _with_bytes(self, found: bytes) -> bytes:
        ids = (i for p in np.frombuffer(found, "<i4").tolist() for i in ([p] if p >= 0 else self.byte_ids[list(chr(-1 - p).encode())]))
        return np.fromiter(ids, "<i4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids (little-endian 32-bit) of each word, which may begin with spaces.

        A word stands for its text behind one space more, unless it begins with a line feed.
        """
        spaces = [len(w) - len(w.lstrip(" ")) for w in words]
        cores = [w[k:] if w[k:k + 1] in ("\n", "") else SPACE + w[k:] for w, k in zip(words, spaces)]
        ends = [core[-1:] if len(core) > 2 and core[-2:] not in self.together else "" for core in cores]
        stems = [core[:-1] if end else core for core, end in zip(cores, ends)]  # no piece crosses the cut
        by_size, done = defaultdict(list), {"": b""}
        for part in {*stems, *ends} - {""}:
            by_size[len(part)].append(part)
        for size, group in by_size.items():
            step = max(1, BATCH_CHARS // size)
            for i in range(0, len(group), step):
                done.update(zip(group[i:i + step], self._encode_equal(group[i:i + step])))
        out, alone = [done[stem] + done[end] for stem, end in zip(stems, ends)], np.array([self.run_ids.get(SPACE, -1)], "<i4").tobytes()
        for i, k in enumerate(spaces):
            if k:
                if cores[i][:1] == SPACE and out[i][:4] == alone:  # the word's own space is free to join the run
                    k, out[i] = k + 1, out[i][4:]
                out[i] = self._run(k) + out[i]
        return out

    def _run(self, k: int) -> bytes:
        """Pieces of ``k`` spaces in a row: merges go from the left and cost the same."""
        longest = max(map(len, self.runs), default=1)
        merged, _ = _merge([SPACE] * min(k, 4 * longest), self.runs)
        if k > 4 * longest:  # the merges repeat from the left
            fill = len(merged[0])
            merged = [merged[0]] * ((k - 2 * longest) // fill) + _merge([SPACE] * (k - (k - 2 * longest) // fill * fill), self.runs)[0]
        return np.array([self.run_ids[p] for p in merged], "<i4").tobytes()


def _decoded(ids: pa.ListArray, pieces: pa.BinaryArray) -> pa.Array:
    """The texts of lists of piece ids, without the space that encoding puts in front."""
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))])
    taken = pieces.take(ids.flatten())
    _, offsets, data = taken.buffers()  # the bytes of all pieces in a row are the texts in a row
    borders = np.frombuffer(offsets, np.int32)[ends] if len(taken) else np.zeros(len(ends), np.int32)
    data = np.frombuffer(data or b"", np.uint8)
    starts = borders[:-1][np.diff(borders) > 0]
    spaces = starts[data[starts] == ord(" ")]
    borders = (borders - np.searchsorted(spaces, borders)).astype(np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(borders), pa.py_buffer(np.delete(data, spaces))])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # byte pieces that are not UTF-8
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _with_runs(words: list[str]) -> list[str]:
    """Puts a space in front of a word for each empty word before it."""
    out, spaces = [], 0
    for w in words:
        if w:
            out.append(" " * spaces + w)
            spaces = 0
        else:
            spaces += 1
    return out + [" " * spaces] * (spaces > 0)


class PieceEncoder:
    """Encodes texts with a model and remembers the words."""

    def __init__(self, model: PieceModel, cached_words: int = CACHED_WORDS) -> None:
        self.model, self.known, self.cached_words = model, {}, cached_words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Piece ids of each text as little-endian 32-bit integers; none for a null or empty text."""
        if len(self.known) > self.cached_words:
            self.known.clear()
        split, new = [], set()
        for text in texts:
            words = (text or "").replace(SPACE, " ").replace("\n", " \n").split(" ") if text else []
            if "" in words:
                words = _with_runs(words)
            split.append(words)
            new.update(words)
        new = list(new.difference(self.known))
        self.known.update(zip(new, self.model.encode_words(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _slices(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cuts rows into runs with a total size of about ``most``; a larger row is a run of its own at worst."""
    cuts = [0, *(np.flatnonzero(np.diff(sizes.cumsum() // most)) + 1).tolist(), len(sizes)]
    return list(zip(cuts, cuts[1:]))


def _encode_column(encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    size = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    ids = [part for a, b in _slices(size, BATCH_BYTES) for part in encoder.encode(texts[a:b].to_pylist())]
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decode_column(decoded: list[bytes], ids: pa.ListArray) -> pa.Array:
    table, size = pa.array(decoded, pa.binary()), pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
    return pa.concat_arrays([_decoded(ids[a:b], table) for a, b in _slices(size, BATCH_PIECES)])


def with_pieces(spark: SparkSession, text: Column, model_file: str) -> Column:
    """The piece ids of a string column, as an array of integers; null and empty texts have none.

    U+2581, which stands for a space in pieces, is encoded like a space. Whole texts are encoded, at any length.
    """
    model, key = spark.sparkContext.broadcast(PieceModel.load(model_file)), uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode_column(_encoder(key, model), texts)

    return encode.asNondeterministic()(text)


def decoded_text(spark: SparkSession, pieces: Column, model_file: str) -> Column:
    """The text of a column of piece ids; an empty text for no ids or null. Byte pieces that are not UTF-8 give U+FFFD."""
    decoded = spark.sparkContext.broadcast(PieceModel.load(model_file).decoded)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_column(decoded.value, ids)

    return decode.asNondeterministic()(pieces)


def round_trip(spark: SparkSession, text: Column, model_file: str) -> Column:
    """``piece_ids`` as of ``with_pieces`` and the ``text`` that they decode to, by one worker in one pass."""
    model, key = spark.sparkContext.broadcast(PieceModel.load(model_file)), uuid.uuid4().hex

    @F.arrow_udf("piece_ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(key, model)
        ids = _encode_column(encoder, texts)
        return pa.StructArray.from_arrays([ids, _decode_column(encoder.model.decoded, ids)], ["piece_ids", "text"])

    return both.asNondeterministic()(text)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(key: str, model: Broadcast) -> PieceEncoder:
    """The worker's encoder for a broadcast model, kept between tasks with the words it knows."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(model.value)
    return _ENCODERS[key]
