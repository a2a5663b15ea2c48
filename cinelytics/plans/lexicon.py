"""Lexicon and grammar jobs over the article vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.operators import grammar, lexicon
from cinelytics.plans.text import CURRENT_LINES_CTE, current_lines
from cinelytics.sources.tables import read_table

LONG_WORD_MIN_CHARS = 8
TOP_LONG_WORDS = 10


def synsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "synsets", "synset_id", "lemmas", "hyponym_ids")


def _words(spark: SparkSession, root: str) -> DataFrame:
    return lexicon.article_words(current_lines(spark, root)).select("word")


def synonym_count(spark: SparkSession, root: str) -> DataFrame:
    """Lemmas summed over all senses of every distinct article word."""
    return lexicon.word_sense_counts(_words(spark, root), synsets(spark, root)).select("word", "synonyms")


def hyponym_count(spark: SparkSession, root: str) -> DataFrame:
    """Lemmas of the direct hyponyms of all senses of every distinct article word."""
    return lexicon.word_sense_counts(_words(spark, root), synsets(spark, root)).select("word", "hyponyms")


def synonym_list(spark: SparkSession, root: str) -> DataFrame:
    """The lemma list of each sense of each article word found in the lexicon."""
    return lexicon.synonym_lists(_words(spark, root), synsets(spark, root))


def hyponym_list(spark: SparkSession, root: str) -> DataFrame:
    """The lemma lists of the direct hyponyms of each sense of each article word."""
    return lexicon.hyponym_lists(_words(spark, root), synsets(spark, root))


def long_word_lexicon_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent words longer than seven characters, with synonym and hyponym counts."""
    words = lexicon.article_words(current_lines(spark, root)).where(F.length("word") >= LONG_WORD_MIN_CHARS)
    top = words.orderBy(F.col("n").desc(), "word").limit(TOP_LONG_WORDS)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), "word")).cast("int"))
    return lexicon.word_sense_counts(ranked, synsets(spark, root)).select(
        "word", F.col("n").cast("long"), "rank", "synonyms", "hyponyms"
    )


def concept_mentions(spark: SparkSession, root: str) -> DataFrame:
    """How often the articles speak of each sense of the lexicon, by its own words and those of all narrower senses."""
    return lexicon.concept_mentions(lexicon.article_words(current_lines(spark, root)), synsets(spark, root))


def grammar_parse_lines(spark: SparkSession, root: str) -> DataFrame:
    """Article lines the fixed grammar accepts, with their tags and parse trees."""
    return grammar.parse_lines(current_lines(spark, root), grammar.pattern_table(spark))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

LEXICON_CTE = f"""{CURRENT_LINES_CTE},
words AS (
  SELECT DISTINCT lower(t) AS word
  FROM (SELECT unnest(regexp_extract_all(line, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+')) AS t FROM cur)
  WHERE regexp_full_match(t, '[\\p{{L}}\\p{{N}}_]+')
),
idx AS (SELECT DISTINCT synset_id, lower(unnest(lemmas)) AS word FROM synsets),
sizes AS (SELECT synset_id, len(lemmas) AS n_lemmas FROM synsets),
hyp AS (
  SELECT s.synset_id, sum(z.n_lemmas) AS n_hyp
  FROM (SELECT synset_id, unnest(hyponym_ids) AS hid FROM synsets) s JOIN sizes z ON z.synset_id = s.hid
  GROUP BY s.synset_id
)"""

SYNONYM_COUNT_SQL = f"""
WITH {LEXICON_CTE}
SELECT w.word, coalesce(sum(z.n_lemmas), 0)::BIGINT AS synonyms
FROM words w LEFT JOIN idx i ON i.word = w.word LEFT JOIN sizes z ON z.synset_id = i.synset_id
GROUP BY w.word
"""

HYPONYM_COUNT_SQL = f"""
WITH {LEXICON_CTE}
SELECT w.word, coalesce(sum(h.n_hyp), 0)::BIGINT AS hyponyms
FROM words w LEFT JOIN idx i ON i.word = w.word LEFT JOIN hyp h ON h.synset_id = i.synset_id
GROUP BY w.word
"""

SYNONYM_LIST_SQL = f"""
WITH {LEXICON_CTE}
SELECT w.word, s.synset_id, s.lemmas
FROM words w JOIN idx i ON i.word = w.word JOIN synsets s ON s.synset_id = i.synset_id
"""

HYPONYM_LIST_SQL = f"""
WITH {LEXICON_CTE},
listed AS (SELECT synset_id, unnest(hyponym_ids) AS hyponym_id, generate_subscripts(hyponym_ids, 1) - 1 AS pos
           FROM synsets)
SELECT w.word, l.synset_id, l.pos::INTEGER AS pos, l.hyponym_id, h.lemmas
FROM words w JOIN idx i ON i.word = w.word JOIN listed l ON l.synset_id = i.synset_id
JOIN synsets h ON h.synset_id = l.hyponym_id
"""

LONG_WORD_LEXICON_REPORT_SQL = f"""
WITH {LEXICON_CTE},
toks AS (
  SELECT lower(t) AS word
  FROM (SELECT unnest(regexp_extract_all(line, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+')) AS t FROM cur)
  WHERE regexp_full_match(t, '[\\p{{L}}\\p{{N}}_]+') AND length(t) > 7
),
top AS (
  SELECT word, count(*)::BIGINT AS n, row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS rank
  FROM toks GROUP BY word ORDER BY n DESC, word LIMIT 10
)
SELECT t.word, t.n, t.rank, coalesce(sum(z.n_lemmas), 0)::BIGINT AS synonyms,
       coalesce(sum(h.n_hyp), 0)::BIGINT AS hyponyms
FROM top t LEFT JOIN idx i ON i.word = t.word LEFT JOIN sizes z ON z.synset_id = i.synset_id
LEFT JOIN hyp h ON h.synset_id = i.synset_id
GROUP BY t.word, t.n, t.rank
"""

CONCEPT_MENTIONS_SQL = f"""
WITH RECURSIVE {CURRENT_LINES_CTE},
counts AS (
  SELECT lower(t) AS word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+')) AS t FROM cur)
  WHERE regexp_full_match(t, '[\\p{{L}}\\p{{N}}_]+') GROUP BY lower(t)
),
narrower AS (SELECT synset_id AS id, unnest(hyponym_ids) AS hyponym_id FROM synsets),
covered(synset_id, id) AS (
  SELECT synset_id, synset_id FROM synsets
  UNION
  SELECT c.synset_id, h.hyponym_id FROM covered c JOIN narrower h USING (id) JOIN synsets s ON s.synset_id = h.hyponym_id
),
held AS (SELECT DISTINCT synset_id AS id, lower(unnest(lemmas)) AS word FROM synsets),
mentions AS (SELECT DISTINCT synset_id, word, n FROM covered JOIN held USING (id) JOIN counts USING (word)),
totals AS (SELECT synset_id, count(*) AS n_words, sum(n) AS n FROM mentions GROUP BY synset_id)
SELECT synset_id, n_concepts::BIGINT AS n_concepts, coalesce(n_words, 0)::BIGINT AS n_words, coalesce(n, 0)::BIGINT AS n
FROM (SELECT synset_id, count(*) AS n_concepts FROM covered GROUP BY synset_id) LEFT JOIN totals USING (synset_id)
"""
