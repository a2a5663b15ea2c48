"""Toxicity by compression distance: windows of a text are compressed with two zstandard dictionaries.

One dictionary is trained on ordinary text, the other on those passages of toxic texts whose words ordinary texts
hardly use. Toxic texts are ordinary prose for the rest, so the toxic dictionary also has the content of the ordinary
one. A window that it compresses better speaks for toxicity; a logistic model, fitted on labelled texts, weighs a
text's windows.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.words import hidden

#: Labelled texts of each class that are used for training, at most, and the bytes that each may have.
SAMPLE_ROWS = 2_000
SAMPLE_TEXT_BYTES = 1 << 17
WINDOW_BYTES = 64
THRESHOLD = 0.3

#: Ends every window and both dictionaries, so that each window has a match and one more match shows in its length.
ANCHOR = b"#0123456789+ABCDEFGHIJKLMNOPQRSTUVWXYZ#"
#: Rounds in which ordinary windows that the toxic dictionary compresses better are added to both dictionaries.
ROUNDS = 3
BASE_BYTES, ADDED_BYTES, TOXIC_BYTES = 16_384, 6_000, 4_096

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SETTINGS = dict(window_log=16, hash_log=16, chain_log=16, search_log=4, min_match=5, target_length=0,
                 strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)


def windows(text: bytes | None) -> list[bytes]:
    """Lower-cased, single-spaced windows of about ``WINDOW_BYTES`` that are cut between words and end with the anchor."""
    text = b" " + b" ".join((text or b"").lower().split()) + b" "
    out, start, end = [], 0, len(text)
    while start < end - 1:
        stop = text.find(b" ", start + WINDOW_BYTES)
        if stop < 0 or end - stop < WINDOW_BYTES // 2:
            stop = end - 1
        out.append(text[start:stop + 1] + ANCHOR)
        start = stop
    return out


class Dictionaries(NamedTuple):
    """The content of both dictionaries."""

    toxic: bytes
    shared: bytes

    def gains(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """For each window of each text, the bytes by which the toxic dictionary compresses it better."""
        toxic, ordinary = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content + ANCHOR, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters(**_SETTINGS)).compress for content in (self.toxic + self.shared, self.shared))
        out = []
        for text in texts:
            parts = windows(text)
            lengths = (np.fromiter(map(len, map(compress, parts)), np.int64, len(parts)) for compress in (ordinary, toxic))
            out.append(np.subtract(*lengths))
        return out


def _features(gains: np.ndarray) -> list[float]:
    top = np.sort(gains)[::-1] if len(gains) else np.zeros(1)
    return [top[0], top[1] if len(top) > 1 else 0, top[:3].sum(), (top >= 2).sum(), (top >= 4).sum(), math.log(len(top)), (top >= 3).mean(), (top >= 5).mean()]


def _contexts(texts: list[bytes]) -> tuple[Counter, int]:
    """In how many different pairs of neighbours each word stands, so that copies of a text count once."""
    seen, counts = set(), Counter()
    for text in texts:
        words = [b"", *_WORD.findall(text.lower()), b""]
        for around in zip(words, words[1:], words[2:]):
            if (key := hash(around)) not in seen:
                seen.add(key)
                counts[around[1]] += 1
    return counts, len(seen)


def _toxic_passages(toxic: list[bytes], ordinary: list[bytes], least: int = 5, ratio: float = 8.0) -> list[bytes]:
    """The runs of words in toxic texts that are at least ``ratio`` times as frequent there as in ordinary texts."""
    (a, n_a), (b, n_b) = _contexts(toxic), _contexts(ordinary)
    telling = {w for w, n in a.items() if n >= max(least, len(toxic) // 200) and (n + 0.5) / (n_a + 1) >= ratio * (b[w] + 0.5) / (n_b + 1)}
    runs = []
    for text in toxic:
        for told, words in itertools.groupby(_WORD.findall(text.lower()), telling.__contains__):
            if told:
                runs.append(b" " + b" ".join(words) + b" ")
    return runs


def _trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary made by the zstandard trainer; with too little text to choose from, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[:size]


class ToxicityModel(NamedTuple):
    dictionaries: Dictionaries
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """A score from 0 to 1 for each text; higher if it is likelier toxic. Null and empty texts have no windows."""
        if not texts:
            return np.empty(0)
        x = (np.array([_features(g) for g in self.dictionaries.gains(texts)]) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -500, 500)))


def train(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
    """Builds both dictionaries and fits the weights. Without texts of both classes, every score is the toxic share."""
    rng = np.random.default_rng(7)
    parts = [w[:-len(ANCHOR)] for t in ordinary for w in windows(t)]
    base = _trained(parts[::max(1, len(parts) // 60_000)], BASE_BYTES)
    telling = _trained(_toxic_passages(toxic, ordinary), TOXIC_BYTES)
    both = Dictionaries(telling, base)
    for _ in range(ROUNDS):
        chosen = [ordinary[i] for i in rng.permutation(len(ordinary))[:SAMPLE_ROWS // 2]]
        hard = [w[:-len(ANCHOR)] for t, g in zip(chosen, both.gains(chosen)) for w, x in zip(windows(t), g) if x >= 2]
        both = Dictionaries(telling, b"".join(hard[i] for i in rng.permutation(len(hard)))[:ADDED_BYTES] + both.shared)
    x = np.array([_features(g) for g in both.gains(toxic + ordinary)], np.float64).reshape(-1, 8)
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    centre, spread = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(8), np.ones(8))
    z, weights = np.c_[(x - centre) / spread, np.ones(len(x))], np.zeros(9)
    if not toxic or not ordinary:
        weights[-1] = 5.0 if toxic else -5.0
        return ToxicityModel(both, weights, centre, spread)
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -500, 500)))
        weights += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(9), z.T @ (y - p) - 0.1 * weights)
    return ToxicityModel(both, weights, centre, spread)


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS, text_bytes: int = SAMPLE_TEXT_BYTES) -> ToxicityModel:
    """Trains on at most ``sample_rows`` texts of each class, chosen by a hash of their ids (ties by id).

    Rows of ``labels`` whose label is neither 0 nor 1 are not used, nor are empty texts and those of more than
    ``text_bytes`` bytes. A repeated label row or document counts once.
    """
    texts, key = {}, hidden("chosen")
    for label in (1, 0):
        chosen = labels.where(F.col(label_col) == label).select(F.col(id_col).alias(key)).distinct().orderBy(F.xxhash64(key), key).limit(sample_rows)
        rows = documents.join(F.broadcast(chosen), F.col(id_col) == F.col(key)).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        rows = rows.where(F.octet_length("text") <= text_bytes).dropDuplicates(["id"])
        texts[label] = [bytes(r["text"]) for r in sorted(rows.collect(), key=lambda r: r["id"]) if r["text"]]
    return train(texts[1], texts[0])


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The score of a string column, from its whole texts. Null and empty texts have one too; equal texts have equal scores."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(*shared.value).scores(texts.to_pylist()), pa.float64())

    return score.asNondeterministic()(text.cast("binary"))
