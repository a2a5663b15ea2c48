"""Pairs of neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.text import fold, is_word, word_tokens
from cinelytics.operators.ordering import prefix_offsets
from cinelytics.session import materialize

#: Tasks that the word pairs of one article are spread over when they meet its source.
ARTICLE_PARTS = 16


def neighbouring_tokens(lines: DataFrame) -> DataFrame:
    """(doc_id, word_1, word_2): each lower-cased token of an article with the next one, across line ends too.

    Pairs within a line come from the line alone. For the others, lines that hold tokens are numbered, and the last
    token of each meets the first of the next; only these two tokens of a line are shuffled.
    """
    split = lines.select("doc_id", "line_no", word_tokens("line").alias("t"))
    ends = split.select("doc_id", "line_no", fold(F.get("t", F.lit(0))).alias("head"), fold(F.get("t", F.size("t") - 1)).alias("tail"), F.lit(1).alias("one"))
    # Blank lines are dropped from the stored table, as a filter before it would split every line once more.
    ends = materialize(ends, lines.sparkSession, "line-ends").where("head IS NOT NULL")
    placed = prefix_offsets(ends, "line_no", "one", "place", segment_cols=("doc_id",))
    meeting = placed.selectExpr("doc_id", "stack(2, place, tail, NULL, place - 1, NULL, head) AS (place, word_1, word_2)")
    across = meeting.groupBy("doc_id", "place").agg(F.max("word_1").alias("word_1"), F.max("word_2").alias("word_2"))

    folded = split.select("doc_id", F.transform("t", lambda t: fold(t)).alias("t"))
    others = F.greatest(F.size("t") - 1, F.lit(0))
    within = folded.select("doc_id", F.inline(F.arrays_zip(F.slice("t", 1, others), F.slice("t", 2, others))).alias("word_1", "word_2"))
    return within.unionByName(across.where("word_1 IS NOT NULL AND word_2 IS NOT NULL").drop("place"))


def word_pair_counts(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """(source, word_1, word_2, n): how often two words that aren't stop words are neighbours in a source's articles.

    An article belongs to the source of its first line.
    """
    sources = lines.groupBy("doc_id").agg(F.min_by("source", "line_no").alias("source"))
    pairs = neighbouring_tokens(lines).where(is_word("word_1") & is_word("word_2"))
    counts = pairs.groupBy("doc_id", "word_1", "word_2").agg(F.count("*").alias("n"))
    for word in ("word_1", "word_2"):
        counts = counts.join(stops.select(F.col("word").alias(word)), word, "left_anti")
    sources = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(ARTICLE_PARTS - 1))))
    counts = counts.withColumn("part", F.pmod(F.hash("word_1", "word_2"), F.lit(ARTICLE_PARTS)))
    return counts.join(sources, ["doc_id", "part"]).groupBy("source", "word_1", "word_2").agg(F.sum("n").alias("n"))


def association(n: Column, a: Column, b: Column, total: Column) -> Column:
    """Log-likelihood ratio of a pair seen ``n`` times among ``total``, whose words start ``a`` and end ``b`` pairs.

    Every cell of the two-by-two table differs from its expected count by the same amount, so the logarithms are taken
    of one plus a small ratio, which keeps them exact in large corpora. Swapping ``a`` and ``b`` gives the same double.
    """
    n, total, low, high = (x.cast("double") for x in (n, total, F.least(a, b), F.greatest(a, b)))
    surplus = n - low * high / total
    cells = [(n, low * high, surplus), (low - n, low * (total - high), -surplus), (high - n, (total - low) * high, -surplus),
             (total - low - high + n, (total - low) * (total - high), surplus)]
    terms = [F.when(seen > 0, seen * F.log1p(more * total / expected)).otherwise(0.0) for seen, expected, more in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def collocations(counts: DataFrame, k: int = 20) -> DataFrame:
    """(source, rank, word_1, word_2, n, score): the ``k`` most associated pairs of each source, ties in word order.

    ``counts`` is a stored table of ``word_pair_counts``. Pairs seen once, or no more often than by chance, are left out.
    One scan of the pairs adds up how many of them each word starts and ends; the rest is read from that smaller table.
    """
    sides = counts.selectExpr("source", "stack(2, word_1, n, 0L, word_2, 0L, n) AS (word, a, b)")
    words = materialize(sides.groupBy("source", "word").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), counts.sparkSession, "pair-words")
    starts = words.select("source", F.col("word").alias("word_1"), "a")
    ends = words.select("source", F.col("word").alias("word_2"), "b")
    totals = words.groupBy("source").agg(F.sum("a").alias("total"))
    found = counts.where("n >= 2").join(starts, ["source", "word_1"]).join(ends, ["source", "word_2"]).join(totals, "source")
    above_chance = F.col("n").cast("double") * F.col("total") > F.col("a").cast("double") * F.col("b")
    scored = found.where(above_chance).withColumn("score", association(F.col("n"), F.col("a"), F.col("b"), F.col("total")))
    best = Window.partitionBy("source").orderBy(F.col("score").desc(), "word_1", "word_2")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("source", "rank", "word_1", "word_2", "n", "score")
