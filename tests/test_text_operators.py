"""Edge cases of the text operators on small rows built here (invented article lines)."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cinelytics.functions.text import fold
from cinelytics.operators import corpus, grammar, lines, ordering

T0 = dt.datetime(2017, 1, 1, 12, 0, 0)


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, line_no long, source string, line string, fetched_at timestamp")


def _stops(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_current_lines_keep_latest_revision_and_collapse_copies(spark):
    d = _deliveries(spark, [
        (1, 1, "wiki", "old text", T0),
        (1, 1, "wiki", "new text", T0 + dt.timedelta(hours=1)),
        (1, 1, "wiki", "new text", T0 + dt.timedelta(hours=1)),
        (1, 2, "wiki", "late but older", T0 - dt.timedelta(days=1)),
    ])
    got = {(r.doc_id, r.line_no): r.line for r in lines.current_lines(d).collect()}
    assert got == {(1, 1): "new text", (1, 2): "late but older"}


def test_space_tokens_keep_empty_pieces_and_punctuation(spark):
    d = _deliveries(spark, [(1, 1, "wiki", "a  b, ", T0), (1, 2, "wiki", "", T0)])
    got = sorted((r.word, r.n) for r in corpus.raw_word_counts(lines.current_lines(d)).collect())
    assert got == [("", 3), ("a", 1), ("b,", 1)]


def test_stop_words_are_trimmed_and_folded(spark):
    d = _deliveries(spark, [(1, 1, "wiki", "The the THE cat", T0)])
    counts = corpus.normalized_word_counts(lines.current_lines(d), _stops(spark, [" The ", "a"]))
    assert [(r.word, r.n) for r in counts.collect()] == [("cat", 1)]


def test_fold_uses_simple_case_mapping(spark):
    row = spark.createDataFrame([("İSTANBUL ΣΟΦΟΣ",)], "t string").select(fold("t").alias("f")).first()
    assert row.f == "istanbul σοφοσ"


def test_top_words_break_ties_by_word_and_number_without_gaps(spark):
    counts = spark.createDataFrame(
        [("s", f"w{i:02d}", 5) for i in range(12)] + [("s", "zz", 9)], "source string, word string, n long")
    got = [(r.word, r.rank) for r in corpus.top_words(counts).orderBy("rank").collect()]
    assert got[0] == ("zz", 1)
    assert [w for w, _ in got[1:]] == [f"w{i:02d}" for i in range(9)]
    assert [r for _, r in got] == list(range(1, 11))


def test_exclusive_and_shared_words_partition_corpus_a(spark):
    d = _deliveries(spark, [
        (1, 1, "wiki", "Film film noir Noir only", T0),
        (2, 1, "reviews", "FILM other", T0),
    ])
    kept = corpus.kept_tokens(lines.current_lines(d), _stops(spark, ["the"]))
    only = {(r.source, r.token): r.n for r in corpus.words_only_in_one(kept, "wiki", "reviews").collect()}
    both = {r.token: r.n for r in corpus.words_in_both(kept, "wiki", "reviews").collect()}
    assert both == {"Film": 1, "film": 1}
    assert only == {("wiki", "noir"): 1, ("wiki", "Noir"): 1, ("wiki", "only"): 1, ("reviews", "other"): 1}
    assert sum(both.values()) + sum(n for (s, _), n in only.items() if s == "wiki") == 5


def test_sample_size_rounds_halves_up():
    assert [corpus.sample_size(m) for m in (10, 30, 50, 0, 1)] == [1, 2, 3, 0, 0]


def test_hash_sample_is_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"))
    a = {r.word for r in corpus.hash_sample(df, "word").collect()}
    b = {r.word for r in corpus.hash_sample(df.repartition(7), "word").collect()}
    assert a == b and len(a) == 100


def test_dense_index_and_prefix_offsets_with_a_hot_segment(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("seg"), F.col("id").alias("k"), F.lit(2).alias("c"))
    hot = df.union(spark.range(5000, 50000).select(F.lit(0).alias("seg"), F.col("id").alias("k"), F.lit(2).alias("c")))
    got = ordering.prefix_offsets(hot.repartition(5), "k", "c", "off", segment_cols=("seg",), block_size=1000)
    rows = got.where(F.col("seg") == 0).orderBy("k").select("off").collect()
    assert [r.off for r in rows[:4]] == [0, 2, 4, 6]
    assert rows[-1].off == 2 * (len(rows) - 1)


@pytest.fixture
def fixed_partitions(spark):
    """Keeps small partitions apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_sparse_keys_are_numbered_without_gaps(spark, fixed_partitions):
    idx = ordering.dense_index(spark.range(0, 10_000).select((F.col("id") * 10**12).alias("id")).repartition(4), "id")
    assert [r.idx for r in idx.orderBy("id").collect()] == list(range(10_000))


def test_numbers_start_anew_in_each_segment(spark, fixed_partitions):
    df = spark.range(3000).select(F.when(F.col("id") < 2500, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("seg"), (-F.col("id")).alias("k"))
    found = ordering.number_rows(df.repartition(5), ["k"], segment_cols=("seg",)).toPandas().sort_values(["seg", "k"])
    assert all(group["idx"].tolist() == list(range(len(group))) for _, group in found.groupby("seg"))


@pytest.mark.parametrize("key", ["id * 1000000000000", "format_string('the same beginning %06d', id)"])
def test_no_range_holds_most_rows(spark, fixed_partitions, key):
    rows = spark.range(20_000).select(F.lit(1).alias("n"), F.expr(key).alias("key"))
    sizes = [r["count"] for r in ordering.sorted_ranges(rows, [F.desc("n"), "key"]).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_vocabularies_of_unequal_length_are_paired(spark):
    counts = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 9), ("b", "y", 1), ("c", "w", 5)], "source string, word string, n long")
    assert sorted(map(tuple, corpus.vocabulary_pairs(counts, "a", "b").collect())) == [(1, "z", 9, "y", 1), (2, "x", 3, None, None), (3, "y", 3, None, None)]


def test_vocabulary_ranks_are_gapless_and_tie_broken(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("ab", 2), ("c", 5), ("d", 1)], "word string, n long")
    got = [(r.word, r.rank) for r in corpus.rank_by_count(counts).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("ab", 3), ("b", 4), ("d", 5)]


def test_document_assembly_joins_lines_in_order_with_blocks(spark):
    d = _deliveries(spark, [(1, n, "wiki" if n > 1 else "blog", f"line {n}", T0) for n in range(1, 60)])
    doc = lines.assemble_documents(lines.current_lines(d), block_size=7).first()
    assert doc.text.split("\n") == [f"line {n}" for n in range(1, 60)]
    assert doc.n_lines == 59 and doc.source == "blog"


def _parses(tokens, words, rules, symbol="S"):
    """Every derivation of ``tokens`` from ``symbol`` by brute force: (tree, rest) pairs."""
    out = []
    if symbol in words:
        if tokens and tokens[0] in words[symbol]:
            out.append((f"({symbol} {tokens[0]})", tokens[1:]))
        return out
    for alternative in rules[symbol]:
        partial = [("", tokens)]
        for s in alternative:
            partial = [(t + (" " if t else "") + sub, rest2) for t, rest in partial for sub, rest2 in _parses(rest, words, rules, s)]
        out += [(f"({symbol} {t})", rest) for t, rest in partial]
    return out


def test_grammar_patterns_agree_with_brute_force_parser(spark):
    words = {cls: set(ws) for cls, ws in grammar.GRAMMAR_WORDS.items()}
    sentence = "Describe every step of your work and present a final and intermediate document in every final document"
    altered = [sentence, sentence.replace("Describe", "describe"), "and " + sentence, sentence + " .",
               "present all results of your work and Describe your Word and final work", ""]
    d = _deliveries(spark, [(1, i, "wiki", s, T0) for i, s in enumerate(altered, start=1)])
    got = {r.line_no: r.tree for r in grammar.parse_lines(lines.current_lines(d), grammar.pattern_table(spark)).collect()}
    for i, s in enumerate(altered, start=1):
        full = [t for t, rest in _parses(s.split(), words, grammar.GRAMMAR_RULES) if not rest] if s else []
        assert len(full) <= 1
        assert got.get(i) == (full[0] if full else None)
    assert 1 in got and 5 in got and 2 not in got


def test_approximate_results_stay_within_their_bounds(spark, sf01):
    from cinelytics.plans import text
    exact = {r.source: r.n for r in text.normalized_word_counts(spark, sf01).groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in text.approx_distinct_words(spark, sf01).collect():
        assert abs(r.approx_words - exact[r.source]) <= 0.05 * exact[r.source]
    lengths = text.current_lines(spark, sf01).select("source", F.length("line").alias("n"))
    per = {}
    for r in lengths.collect():
        per.setdefault(r.source, []).append(r.n)
    for r in text.approx_line_length_quantiles(spark, sf01).collect():
        xs = sorted(per[r.source])
        n = len(xs)
        assert r.q50 <= r.q90 <= r.q99
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
