"""Static range asymmetric numeral coding of integer sequences, vectorised over interleaved lanes.

A frame has one frequency table and many blocks. The symbols of a block are dealt to lanes in turn, and all
lanes advance together. Every block starts from its own lane states (its checkpoint) and has a checksum, so
any block can be decoded without the others.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
BLOCK_SYMBOLS = 1 << 18
MAX_LANES = 1024

#: Values, size of the packed frequency table, different values, blocks, lanes.
_HEAD = struct.Struct("<QIIII")
_BLOCK = np.dtype([("symbols", "<u4"), ("words", "<u4"), ("crc32", "<u4")])


def scaled_frequencies(counts: np.ndarray, scale_bits: int = SCALE_BITS) -> np.ndarray:
    """Positive integers in the proportions of ``counts`` (all positive) that sum to 2 ** ``scale_bits``."""
    whole = 1 << scale_bits
    if len(counts) > whole // 2:
        raise ValueError(f"{len(counts)} different symbols need a larger scale")
    freq = np.maximum(1, counts.astype(np.float64) * whole / counts.sum()).astype(np.int64)
    freq[np.argmax(freq)] += max(0, whole - freq.sum())
    while (over := int(freq.sum()) - whole) > 0:
        largest = np.argsort(-freq, kind="stable")[:over]
        freq[largest[freq[largest] > 1]] -= 1
    return freq.astype(np.uint64)


def _encode_block(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    state, words = np.full(lanes, LOW), []
    f, c = freq[symbols], start[symbols]
    room, shift = np.uint64(63 - SCALE_BITS), np.uint64(32)
    for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        fs, cs = f[at:at + lanes], c[at:at + lanes]
        x = state[:len(fs)]
        full = x >= fs << room
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> shift, x)
        q = x // fs
        state[:len(fs)] = (q << np.uint64(SCALE_BITS)) + (x - q * fs) + cs
    return state, np.concatenate(words[::-1])


def _decode_block(n: int, state: np.ndarray, words: np.ndarray, freq: np.ndarray, start: np.ndarray, by_slot: np.ndarray) -> np.ndarray:
    state, words, lanes = state.copy(), words.astype(np.uint64), len(state)
    out, at_word, mask = np.empty(n, np.uint32), 0, np.uint64((1 << SCALE_BITS) - 1)
    for at in range(0, n, lanes):
        x = state[:min(lanes, n - at)]
        slot = x & mask
        s = by_slot[slot]
        out[at:at + lanes] = s
        x = freq[s] * (x >> np.uint64(SCALE_BITS)) + slot - start[s]
        low = np.flatnonzero(x < LOW)
        if at_word + len(low) > len(words):
            raise ValueError("a block of a token frame is damaged")
        x[low] = x[low] << np.uint64(32) | words[at_word:at_word + len(low)]
        at_word += len(low)
        state[:len(x)] = x
    return out


def encode(values: np.ndarray, block_symbols: int = BLOCK_SYMBOLS) -> bytes:
    """A frame that holds ``values``, unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    if not len(values):
        return _HEAD.pack(0, 0, 0, 0, 0)
    if values.max() < 1 << 22:
        counts = np.bincount(values)
        alphabet = np.flatnonzero(counts)
        symbol_of = np.zeros(len(counts), np.uint32)
        symbol_of[alphabet] = np.arange(len(alphabet))
        symbols, counts = symbol_of[values], counts[alphabet]
    else:
        alphabet, symbols, counts = np.unique(values, return_inverse=True, return_counts=True)
    freq = scaled_frequencies(counts)
    start = np.cumsum(freq) - freq
    lanes = int(np.clip(min(len(values), block_symbols) // 256, 1, MAX_LANES))
    table, states, streams = [], [], []
    for at in range(0, len(values), block_symbols):
        part = symbols[at:at + block_symbols]
        state, words = _encode_block(part, freq, start, lanes)
        table.append((len(part), len(words), zlib.crc32(values[at:at + block_symbols])))
        states.append(state)
        streams.append(words)
    packed = zlib.compress(np.stack([np.diff(alphabet, prepend=0), freq]).astype("<u4").tobytes(), 1)
    return b"".join([_HEAD.pack(len(values), len(packed), len(alphabet), len(table), lanes), packed, np.array(table, _BLOCK).tobytes(),
                     *(s.astype("<u8").tobytes() for s in states), *(w.tobytes() for w in streams)])


def decode(frame: bytes | memoryview, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The values of a frame from position ``first`` to before ``stop``; only the blocks in between are decoded.

    Raises ``ValueError`` if a block's checksum doesn't match.
    """
    n, packed, kinds, blocks, lanes = _HEAD.unpack_from(frame)
    stop = n if stop is None else min(stop, n)
    if first >= stop:
        return np.empty(0, np.uint32)
    at = _HEAD.size
    gaps, freq = np.frombuffer(zlib.decompress(frame[at:at + packed]), "<u4").reshape(2, kinds)
    alphabet, freq = np.cumsum(gaps, dtype=np.uint32), freq.astype(np.uint64)
    at += packed
    table = np.frombuffer(frame, _BLOCK, blocks, at)
    at += _BLOCK.itemsize * blocks
    states = np.frombuffer(frame, "<u8", blocks * lanes, at).reshape(blocks, lanes)
    at += 8 * blocks * lanes
    start, by_slot = np.cumsum(freq) - freq, np.repeat(np.arange(kinds, dtype=np.uint32), freq.astype(np.int64))
    ends, word_ends = np.cumsum(table["symbols"], dtype=np.int64), np.cumsum(table["words"], dtype=np.int64)
    k, last = int(np.searchsorted(ends, first, "right")), int(np.searchsorted(ends, stop, "left"))
    base, parts = int(ends[k]) - int(table["symbols"][k]), []
    for b in range(k, last + 1):
        words = np.frombuffer(frame, "<u4", int(table["words"][b]), at + 4 * (int(word_ends[b]) - int(table["words"][b])))
        values = alphabet[_decode_block(int(table["symbols"][b]), states[b], words, freq, start, by_slot)]
        if zlib.crc32(values) != table["crc32"][b]:
            raise ValueError(f"block {b} of a token frame is damaged")
        parts.append(values)
    return np.concatenate(parts)[first - base:stop - base]
