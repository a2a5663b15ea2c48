"""Lexicon lookups: the senses of article words, their lemmas and direct hyponyms.

The lexicon is a table of senses ``(synset_id, lemmas array, hyponym_ids array)``.
A word's senses are those with a lemma equal to the word after lower-casing the lemma.
Every lookup is a join of the article vocabulary with a lemma index built once from
the lexicon; the index is broadcast only when its size is checked to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import fold, is_word, word_tokens
from cinelytics.operators.joins import bounded_broadcast
from cinelytics.session import materialize

LEXICON_BROADCAST_ROWS = 500_000


def article_words(current: DataFrame) -> DataFrame:
    """(word, n): lower-cased tokens made only of letters, digits or underscore, with counts."""
    tokens = current.select(F.explode(word_tokens("line")).alias("token")).where(is_word("token"))
    return tokens.groupBy(fold("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def lemma_index(synsets: DataFrame) -> DataFrame:
    """(word, synset_id): each sense once per distinct lower-cased lemma it holds."""
    return synsets.select(
        "synset_id", F.explode(F.array_distinct(F.transform("lemmas", lambda x: fold(x)))).alias("word")
    )


def sense_sizes(synsets: DataFrame) -> DataFrame:
    """(synset_id, n_lemmas, n_hyponym_lemmas): lemma count of each sense and of its direct hyponyms.

    An id listed twice among the hyponyms counts twice; an id with no sense adds 0.
    """
    sizes = synsets.select("synset_id", F.size("lemmas").cast("long").alias("n_lemmas"))
    listed = synsets.select("synset_id", F.explode("hyponym_ids").alias("hyponym_id"))
    hyp = (
        listed.join(sizes.select(F.col("synset_id").alias("hyponym_id"), F.col("n_lemmas").alias("_h")), "hyponym_id")
        .groupBy("synset_id")
        .agg(F.sum("_h").alias("n_hyponym_lemmas"))
    )
    return sizes.join(hyp, "synset_id", "left").select(
        "synset_id", "n_lemmas", F.coalesce("n_hyponym_lemmas", F.lit(0)).cast("long").alias("n_hyponym_lemmas")
    )


def word_sense_counts(words: DataFrame, synsets: DataFrame) -> DataFrame:
    """(word, synonyms, hyponyms) for every row of ``words``; 0 for a word without senses."""
    index = lemma_index(synsets).join(sense_sizes(synsets), "synset_id")
    per_word = index.groupBy("word").agg(
        F.sum("n_lemmas").alias("synonyms"), F.sum("n_hyponym_lemmas").alias("hyponyms")
    )
    found = words.join(bounded_broadcast(per_word, LEXICON_BROADCAST_ROWS), "word", "left")
    return found.select(
        *words.columns,
        F.coalesce("synonyms", F.lit(0)).cast("long").alias("synonyms"),
        F.coalesce("hyponyms", F.lit(0)).cast("long").alias("hyponyms"),
    )


def synonym_lists(words: DataFrame, synsets: DataFrame) -> DataFrame:
    """(word, synset_id, lemmas): each sense of each known word with its lemma list as stored."""
    index = lemma_index(synsets).join(synsets.select("synset_id", "lemmas"), "synset_id")
    return words.select("word").join(index, "word").select(
        "word", "synset_id", "lemmas"
    )


def hyponym_lists(words: DataFrame, synsets: DataFrame) -> DataFrame:
    """(word, synset_id, pos, hyponym_id, lemmas): each existing direct hyponym of each sense of each word."""
    listed = synsets.select("synset_id", F.posexplode("hyponym_ids").alias("pos", "hyponym_id"))
    hyps = listed.join(
        synsets.select(F.col("synset_id").alias("hyponym_id"), "lemmas"), "hyponym_id"
    ).select("synset_id", F.col("pos").cast("int").alias("pos"), "hyponym_id", "lemmas")
    index = lemma_index(synsets).join(hyps, "synset_id")
    return words.select("word").join(index, "word").select(
        "word", "synset_id", "pos", "hyponym_id", "lemmas"
    )


def covered_senses(synsets: DataFrame) -> DataFrame:
    """(synset_id, covered): each sense with itself and every narrower sense, at any depth.

    Each round joins the pairs found so far with themselves, so the depth that they reach doubles. A sense reached in
    several ways, or in a circle, is one pair. Ids without a sense lead nowhere.
    """
    spark = synsets.sparkSession
    known = synsets.select(F.col("synset_id").alias("covered"))
    direct = synsets.select("synset_id", F.explode("hyponym_ids").alias("covered")).join(known, "covered", "left_semi")
    found = materialize(direct.unionByName(synsets.select("synset_id", F.col("synset_id").alias("covered"))).distinct(), spark, "covered-senses")
    n, before = found.count(), 0
    while n > before:
        further = found.select(F.col("synset_id").alias("middle"), F.col("covered").alias("_covered"))
        found = found.join(further, F.col("covered") == F.col("middle")).select("synset_id", F.col("_covered").alias("covered"))
        found = materialize(found.distinct(), spark, "covered-senses")
        n, before = found.count(), n
    return found


def concept_mentions(words: DataFrame, synsets: DataFrame) -> DataFrame:
    """(synset_id, n_concepts, n_words, n): how often texts use the words of each sense and of all narrower ones.

    ``words`` has (word, n). A word counts once for a sense, however many of the senses that it covers hold it.
    """
    covered = covered_senses(synsets)
    used = lemma_index(synsets).join(words, "word").withColumnRenamed("synset_id", "covered")
    mentions = covered.join(used, "covered").select("synset_id", "word", "n").distinct()
    counts = mentions.groupBy("synset_id").agg(F.count("*").alias("n_words"), F.sum("n").alias("n"))
    sizes = covered.groupBy("synset_id").agg(F.count("*").alias("n_concepts"))
    return sizes.join(counts, "synset_id", "left").select(
        "synset_id", "n_concepts", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("n", F.lit(0)).alias("n"))
