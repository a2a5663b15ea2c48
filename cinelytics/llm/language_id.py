"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit of it, a binary classifier over character n-grams tells languages with
a 1 from those with a 0. A text gets the language whose codeword has the smallest loss under all classifiers, each
weighted by how well it did in training; so a few wrong bits are corrected.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.llm.words import hidden

#: Texts of each language that are used for training, at most, and the bytes that each may have.
SAMPLE_ROWS = 1_000
SAMPLE_TEXT_BYTES = 1 << 17
BIN_BITS = 16
UNKNOWN = "und"
#: A text is ambiguous if the best language's share of the score is below this.
CLEAR_SCORE = 0.6
RESULT = "struct<lang: string, score: double, second: string, ambiguous: boolean>"

_CHUNK = 1 << 20
_LETTERS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    For up to seven languages these are all ways to part them in two; beyond, random columns that part them evenly.
    """
    if n <= 1:
        return np.ones((n, 1))
    if n <= 7:
        return np.array([[1 if (column >> row) & 1 else -1 for column in range(1, 1 << (n - 1))] for row in range(n)], float)
    rng, width = np.random.default_rng(11), 10 * int(np.ceil(np.log2(n)))
    half = np.repeat([1.0, -1.0], [n // 2, n - n // 2])
    tries = [np.stack([rng.permutation(half) for _ in range(width)], 1) for _ in range(50)]
    return max(tries, key=lambda c: -np.max(c @ c.T - width * np.eye(n)))


def _bins(text: bytes) -> np.ndarray:
    """Hashes of all groups of one, two and three bytes; letters lower-cased, ASCII non-letters as spaces."""
    b = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32) + np.uint32(1)
    three = b[:-2] * np.uint32(66_049) + b[1:-1] * np.uint32(257) + b[2:]
    two = b[:-1] * np.uint32(257) + b[1:]
    return np.concatenate([three, two]) * np.uint32(2_654_435_761) >> np.uint32(32 - BIN_BITS)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(rb"[A-Za-z]", text) is not None or any(c.isalpha() for c in text.decode("utf-8", "replace")))


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    #: Log-likelihood ratio of each n-gram hash for each bit.
    ratios: np.ndarray
    #: Centre and spread of each bit's mean ratio over training texts, and the bit's weight.
    centre: np.ndarray
    spread: np.ndarray
    trust: np.ndarray

    def evidence(self, text: bytes) -> np.ndarray:
        """The mean log-likelihood ratio of the text's n-grams for each bit."""
        total, n = np.zeros(self.codes.shape[1]), 0
        for at in range(0, len(text), _CHUNK):
            bins = _bins(text[at:at + _CHUNK])
            total += self.ratios[bins].sum(0, dtype=np.float64)
            n += len(bins)
        return total / max(n, 1)

    def predict(self, text: bytes | None) -> tuple[str, float, str | None, bool]:
        """Language, score from 0 to 1, runner-up, and whether the two are close."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, None, True
        margin = (self.evidence(text) - self.centre) / self.spread
        loss = (np.logaddexp(0, -2 * self.codes * margin) * self.trust).sum(1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        order = np.argsort(-share, kind="stable")
        second = self.languages[order[1]] if len(order) > 1 else None
        return self.languages[order[0]], float(share[order[0]]), second, bool(share[order[0]] < CLEAR_SCORE)


def train(texts: dict[str, list[bytes]]) -> LanguageModel:
    """Trains the classifiers of all bits on texts by language."""
    languages = sorted(texts)
    codes = codewords(len(languages))
    counts = np.zeros((len(languages), 1 << BIN_BITS))
    for i, name in enumerate(languages):
        for text in texts[name]:
            for at in range(0, len(text), _CHUNK):
                counts[i] += np.bincount(_bins(text[at:at + _CHUNK]), minlength=1 << BIN_BITS)
    rates = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * (1 << BIN_BITS))
    ones, zeros = codes > 0, codes < 0
    sides = [np.log(rates.T @ side / np.maximum(side.sum(0), 1) + 1e-12) for side in (ones, zeros)]
    ratios = np.ascontiguousarray(sides[0] - sides[1], np.float32)
    width = codes.shape[1]
    blank = LanguageModel(languages, codes, ratios, np.zeros(width), np.ones(width), np.ones(width))
    means = [np.array([blank.evidence(t) for t in texts[name]]).reshape(-1, width) for name in languages]
    if len(languages) < 2:
        return blank
    found = np.concatenate(means)
    truth = np.repeat(codes, [len(m) for m in means], axis=0)
    ends = [np.where(truth == sign, found, 0).sum(0) / np.maximum((truth == sign).sum(0), 1) for sign in (1, -1)]
    centre, spread = (ends[0] + ends[1]) / 2, np.maximum((ends[0] - ends[1]) / 2, 1e-6)
    right = ((found > centre) == (truth > 0)).mean(0)
    return LanguageModel(languages, codes, ratios, centre, spread, np.maximum(2 * right - 1, 0.01))


def fit_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_rows: int = SAMPLE_ROWS, text_bytes: int = SAMPLE_TEXT_BYTES) -> LanguageModel:
    """Trains on at most ``sample_rows`` texts of each language, chosen by a hash of their ids (ties by id).

    Rows without a language or an id are not used, nor are texts without a letter and those of more than ``text_bytes``
    bytes. A repeated document counts once. Each task thins the languages before their ids are ranked, and only the
    chosen texts are fetched. There are few languages, so their shares are broadcast.
    """
    key, name = hidden("chosen"), hidden("language")
    rows = documents.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias(key), F.col(lang_col).alias(name))
    share = rows.groupBy(name).agg((2.0 * sample_rows / F.count("*")).alias("share"))  # leaves few rows to rank
    some = rows.join(F.broadcast(share), name).where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    ranked = some.withColumn("n", F.row_number().over(Window.partitionBy(name).orderBy(F.xxhash64(key), key))).where(F.col("n") <= sample_rows)
    chosen = ranked.select(key).distinct()
    rows = documents.join(F.broadcast(chosen), F.col(id_col) == F.col(key)).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.where(F.octet_length("text") <= text_bytes).dropDuplicates(["id"])
    texts: dict[str, list[bytes]] = {}
    for r in sorted(rows.collect(), key=lambda r: r["id"]):
        if r["lang"] is not None and has_letter(r["text"]):
            texts.setdefault(r["lang"], []).append(bytes(r["text"]))
    return train(texts)


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Language, score, runner-up and ambiguity of a string column, from its whole texts.

    Null texts and those without a letter are ``und`` with score 0. Of equally near languages, the first by name wins.
    """
    shared = spark.sparkContext.broadcast(tuple(model))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("second", pa.string()), ("ambiguous", pa.bool_())])

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        own = LanguageModel(*shared.value)
        found = list(zip(*(own.predict(t.as_py()) for t in texts))) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(found, kind)], fields=list(kind))

    return identify.asNondeterministic()(text.cast("binary"))
