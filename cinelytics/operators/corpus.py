"""Corpus comparison over space-separated tokens of current article lines.

Tokens come from splitting each current line at every single space, empty pieces
included and punctuation attached. The normalised form of a token is its simple
lower-case mapping; tokens whose normalised form is a stop word are dropped. Stop
words are trimmed and lower-cased first.

Every count is a partial-then-final hash aggregate, so a hot word (the empty token,
``|``) is combined map-side before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.hashing import seeded_hash
from cinelytics.functions.text import fold, space_tokens
from cinelytics.operators.joins import bounded_broadcast
from cinelytics.operators.ordering import number_rows, smallest_k
from cinelytics.session import materialize

STOP_LIST_LIMIT = 1_000_000


def _trimmed(word: str) -> Column:
    return F.regexp_replace(word, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def stop_words(stopwords: DataFrame) -> DataFrame:
    """Distinct normalised stop words: values trimmed of white space and lower-cased."""
    return stopwords.select(fold(_trimmed("word")).alias("word")).distinct()


def faulty_stop_words(stopwords: DataFrame) -> DataFrame:
    """(word, form, n_listed, repeated, padded, capitalised): stop-list values with one of these faults, and their normalised form."""
    entries = stopwords.groupBy("word").agg(F.count("*").alias("n_listed")).withColumn("form", fold(_trimmed("word")))
    of_form = entries.groupBy("form").agg((F.sum("n_listed") > 1).alias("repeated"))
    found = entries.join(of_form, "form").withColumns({"padded": F.col("word") != _trimmed("word"), "capitalised": F.col("word") != fold("word")})
    return found.where("repeated OR padded OR capitalised").select("word", "form", "n_listed", "repeated", "padded", "capitalised")


def stop_word_audit(current: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(word, source, n_listed, repeated, padded, capitalised, n_removed): each faulty stop-list value, with the tokens it removes from each source.

    Every source has a row for every value, so the names of all sources join the list as one row.
    """
    faulty = faulty_stop_words(stopwords)
    forms = bounded_broadcast(faulty.select("form").distinct(), STOP_LIST_LIMIT)
    tokens = raw_tokens(current).select("source", fold("token").alias("form"))
    removed = tokens.join(forms, "form", "left_semi").groupBy("source", "form").agg(F.count("*").alias("n_removed"))
    sources = current.agg(F.collect_set("source").alias("sources"))
    rows = faulty.crossJoin(F.broadcast(sources)).withColumn("source", F.explode("sources")).join(removed, ["source", "form"], "left")
    return rows.select("word", "source", "n_listed", "repeated", "padded", "capitalised", F.coalesce("n_removed", F.lit(0)).alias("n_removed"))


def raw_tokens(current: DataFrame) -> DataFrame:
    """(source, token): one row per space token of each current line, case kept."""
    return current.select("source", F.explode(space_tokens("line")).alias("token"))


def kept_tokens(current: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(source, token, word): space tokens whose normalised form ``word`` is not a stop word."""
    tokens = raw_tokens(current).withColumn("word", fold("token"))
    stops = bounded_broadcast(stop_words(stopwords), STOP_LIST_LIMIT)
    return tokens.join(stops, "word", "left_anti")


def raw_word_counts(current: DataFrame) -> DataFrame:
    """(source, word, n): case-sensitive count of each raw space token per source."""
    return (
        raw_tokens(current)
        .groupBy("source", F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def normalized_word_counts(current: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(source, word, n): count of each lower-cased non-stop word per source."""
    return kept_tokens(current, stopwords).groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10, group_col: str = "source") -> DataFrame:
    """The ``k`` highest counts per group, ties by word; adds ``rank`` 1..k.

    Planned with a per-partition group limit before the shuffle, so only k rows per
    group and partition move.
    """
    w = Window.partitionBy(group_col).orderBy(F.col("n").desc(), F.col("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group_col, "word", F.col("n").cast("long").alias("n"), F.col("rank").cast("int"))
    )


def with_presence(spellings: DataFrame) -> DataFrame:
    """Adds ``n_sources`` to counted spellings: the number of their sources in which the normalised form occurs."""
    return spellings.join(spellings.groupBy("word").agg(F.count_distinct("source").alias("n_sources")), "word")


def spelling_counts(kept: DataFrame, sources: list[str]) -> DataFrame:
    """(source, token, word, n): count of each spelling in the given sources."""
    return kept.where(F.col("source").isin(sources)).groupBy("source", "token", "word").agg(F.count(F.lit(1)).alias("n"))


def _only_in_one(spelled: DataFrame) -> DataFrame:
    return spelled.where(F.col("n_sources") == 1).select("source", "token", F.col("n").cast("long"))


def _in_both(spelled: DataFrame, source_a: str) -> DataFrame:
    return spelled.where((F.col("n_sources") == 2) & (F.col("source") == source_a)).select("token", F.col("n").cast("long"))


def words_only_in_one(kept: DataFrame, source_a: str, source_b: str) -> DataFrame:
    """(source, token, n): spellings of each corpus whose normalised form never occurs in the other."""
    return _only_in_one(with_presence(spelling_counts(kept, [source_a, source_b])))


def words_in_both(kept: DataFrame, source_a: str, source_b: str) -> DataFrame:
    """(token, n): spellings of corpus A whose normalised form also occurs in corpus B."""
    return _in_both(with_presence(spelling_counts(kept, [source_a, source_b])), source_a)


def joined_word_counts(kept: DataFrame, source_a: str, source_b: str) -> DataFrame:
    """(word, n_a, n_b): words counted in both corpora, in one aggregation pass."""
    both = (
        kept.where(F.col("source").isin(source_a, source_b))
        .groupBy("word")
        .agg(
            F.count_if(F.col("source") == source_a).alias("n_a"),
            F.count_if(F.col("source") == source_b).alias("n_b"),
        )
    )
    return both.where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(
        "word", F.col("n_a").cast("long"), F.col("n_b").cast("long")
    )


def sample_size(m: int, fraction_percent: int = 5) -> int:
    """round(fraction × m) with halves rounded up, in integer arithmetic."""
    return (2 * fraction_percent * m + 100) // 200


def hash_sample(df: DataFrame, key_col: str, fraction_percent: int = 5, seed: int = 42) -> DataFrame:
    """Exactly round(fraction × count) rows with the smallest seeded hash of ``key_col``."""
    k = sample_size(df.count(), fraction_percent)
    hashed = df.withColumn("_h", seeded_hash(key_col, seed=seed))
    return smallest_k(hashed, k, "_h", [key_col]).drop("_h")


def vocabulary_ranking(kept: DataFrame) -> DataFrame:
    """(word, n, rank): every normalised word over all sources ranked by descending count."""
    return rank_by_count(kept.groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def rank_by_count(counts: DataFrame, segment_cols: tuple[str, ...] = ()) -> DataFrame:
    """Adds a gapless ``rank`` from 1 by descending ``n``, ties by ``word``, within each segment."""
    numbered = number_rows(counts, [F.desc("n"), "word"], "_place", segment_cols)
    return numbered.select(*segment_cols, "word", F.col("n").cast("long"), (F.col("_place") + 1).alias("rank"))


def vocabulary_pairs(counts: DataFrame, source_a: str, source_b: str) -> DataFrame:
    """(position, word_a, n_a, word_b, n_b): the i-th most frequent word of one source beside that of another.

    ``counts`` has (source, word, n). Past the end of the smaller vocabulary, its columns are null.
    """
    ranked = materialize(rank_by_count(counts.where(F.col("source").isin(source_a, source_b)), ("source",)), counts.sparkSession, "ranked-words")

    def side(source: str, suffix: str) -> DataFrame:
        return ranked.where(F.col("source") == source).select(
            F.col("rank").alias("position"), F.col("word").alias(f"word_{suffix}"), F.col("n").alias(f"n_{suffix}"))

    return side(source_a, "a").join(side(source_b, "b"), "position", "full")


@dataclass
class CorpusReport:
    """All outputs of a two-corpus comparison but the raw counts, which they are made from."""

    top_words: DataFrame
    only_in_one: DataFrame
    in_both: DataFrame
    joined: DataFrame


def compare_corpora(raw_counts: DataFrame, stopwords: DataFrame, source_a: str, source_b: str) -> CorpusReport:
    """Word counts of two corpora joined per word, with top, exclusive and shared lists.

    ``raw_counts`` is a stored table of ``raw_word_counts`` of these corpora, so texts are split once for all outputs.
    """
    stops = bounded_broadcast(stop_words(stopwords), STOP_LIST_LIMIT)
    spellings = raw_counts.select("source", F.col("word").alias("token"), fold("word").alias("word"), "n").join(stops, "word", "left_anti")
    spelled = with_presence(spellings)
    in_a, in_b = (F.sum(F.when(F.col("source") == s, F.col("n")).otherwise(0)) for s in (source_a, source_b))
    return CorpusReport(
        top_words=top_words(spellings.groupBy("source", "word").agg(F.sum("n").alias("n"))),
        only_in_one=_only_in_one(spelled),
        in_both=_in_both(spelled, source_a),
        joined=spellings.groupBy("word").agg(in_a.alias("n_a"), in_b.alias("n_b")).where("n_a > 0 AND n_b > 0"),
    )
