"""Text jobs over crawled film-article lines.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame (a few jobs also write side outputs). The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.text import is_word
from cinelytics.operators import collocations, corpus, documents, lines, topics
from cinelytics.session import materialize, new_work_dir
from cinelytics.sources.keyed_table import KeyedTable, replaced
from cinelytics.sources.tables import read_table
from cinelytics.streaming.lines import LINE_COLUMNS, newest_lines

CORPUS_A = "wiki"
CORPUS_B = "reviews"
DOCUMENT_COLUMNS = "doc_id long, source string, n_lines long, text string, last_fetched_at timestamp"
MODAL_VERBS = ["can", "could", "may", "might", "will", "would", "should"]
CONCORDANCE_KEYWORD = "could"
# Context width for a 79-character display line: (79 - 5 - 2) div 2.
CONCORDANCE_WIDTH = (79 - 5 - 2) // 2


def article_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "article_lines", "doc_id", "line_no", "source", "line", "fetched_at")


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines.current_lines(article_lines(spark, root))


def stopwords(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stopwords", "word")


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent non-stop words of corpus A (wiki) and corpus B (reviews)."""
    cur = current_lines(spark, root).where(F.col("source").isin(CORPUS_A, CORPUS_B))
    return corpus.top_words(corpus.normalized_word_counts(cur, stopwords(spark, root)))


def top_words_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent non-stop words of every source."""
    return corpus.top_words(corpus.normalized_word_counts(current_lines(spark, root), stopwords(spark, root)))


def raw_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive count of every raw space token per source."""
    return corpus.raw_word_counts(current_lines(spark, root))


def normalized_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count of every lower-cased non-stop word per source."""
    return corpus.normalized_word_counts(current_lines(spark, root), stopwords(spark, root))


def _kept_two(spark: SparkSession, root: str) -> DataFrame:
    cur = current_lines(spark, root).where(F.col("source").isin(CORPUS_A, CORPUS_B))
    return corpus.kept_tokens(cur, stopwords(spark, root))


def words_only_in_one(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of each corpus whose folded form never occurs in the other corpus."""
    return corpus.words_only_in_one(_kept_two(spark, root), CORPUS_A, CORPUS_B)


def words_in_both(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of corpus A whose folded form also occurs in corpus B."""
    return corpus.words_in_both(_kept_two(spark, root), CORPUS_A, CORPUS_B)


def joined_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return corpus.joined_word_counts(_kept_two(spark, root), CORPUS_A, CORPUS_B)


def shared_word_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 5% sample of the words counted in both corpora.

    The joined counts are written once: the sample needs their count, then the cut
    hash bucket, then the rows, and each of those reads the stored table.
    """
    joined = materialize(joined_word_counts(spark, root), spark, "joined-word-counts")
    return corpus.hash_sample(joined, "word", fraction_percent=5, seed=42)


def film_article_word_report(spark: SparkSession, root: str) -> DataFrame:
    """Compares corpus A and B; writes every side output and returns the joined counts.

    Side outputs (raw counts, top words, exclusive and shared spellings, the 5% sample)
    are written as Parquet under a fresh folder in the shared checkpoint folder.
    """
    cur = current_lines(spark, root).where(F.col("source").isin(CORPUS_A, CORPUS_B))
    out = new_work_dir(spark, "word-report")
    corpus.raw_word_counts(cur).write.parquet(f"{out}/raw_counts")
    report = corpus.compare_corpora(spark.read.parquet(f"{out}/raw_counts"), stopwords(spark, root), CORPUS_A, CORPUS_B)
    report.joined.write.parquet(f"{out}/joined")
    joined = spark.read.parquet(f"{out}/joined")
    report.top_words.write.parquet(f"{out}/top_words")
    report.only_in_one.write.parquet(f"{out}/words_only_in_one")
    report.in_both.write.parquet(f"{out}/words_in_both")
    corpus.hash_sample(joined, "word").write.parquet(f"{out}/sample")
    return joined


def stopword_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stop-list entries that are repeated, padded or capitalised, and how many tokens each removes per source."""
    return corpus.stop_word_audit(current_lines(spark, root), stopwords(spark, root))


def vocabulary_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Every lower-cased non-stop word of all sources, ranked by descending count."""
    return corpus.vocabulary_ranking(corpus.kept_tokens(current_lines(spark, root), stopwords(spark, root)))


def vocabulary_rank_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The vocabularies of both corpora side by side, each from its most to its least frequent word."""
    return corpus.vocabulary_pairs(normalized_word_counts(spark, root), CORPUS_A, CORPUS_B)


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised words per source (relative error ``rsd``)."""
    kept = corpus.kept_tokens(current_lines(spark, root), stopwords(spark, root))
    return kept.groupBy("source").agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"))


def approx_line_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of current line length per source."""
    cur = current_lines(spark, root)
    q = F.percentile_approx(F.length("line"), [0.5, 0.9, 0.99], accuracy)
    return cur.groupBy("source").agg(q.alias("_q")).select(
        "source", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["q50", "q90", "q99"])]
    )


def line_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source: deliveries, distinct lines, repeats, revised lines and articles."""
    return lines.delivery_audit(article_lines(spark, root))


def document_table(spark: SparkSession, target: str) -> KeyedTable:
    """The articles that ``update_documents`` keeps in ``target``: one row per doc_id."""
    return KeyedTable(spark, f"{target}/documents", DOCUMENT_COLUMNS, part_by=["doc_id"])


def update_documents(spark: SparkSession, deliveries: DataFrame, target: str) -> None:
    """Merges line deliveries into the tables in ``target``, and replaces the rows of the articles that they belong to.

    Only the parts of those articles are read and rewritten, whole: picking articles out of them by a join would bring
    all lines of a long article into one task. It may be repeated with the same deliveries after a failure.
    """
    stored = KeyedTable(spark, f"{target}/lines", LINE_COLUMNS, part_by=["doc_id"])
    stored.merge(deliveries, newest_lines)
    articles = lines.assemble_documents(stored.read(stored.parts_of(deliveries)))
    document_table(spark, target).merge(articles, lambda rows, new: replaced(rows, new, ["doc_id"]), keep=False)


def document_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Each article's current text from its latest line revisions, merged into a documents table."""
    target = new_work_dir(spark, "articles")
    update_documents(spark, article_lines(spark, root), target)
    return document_table(spark, target).read()


def stored_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines written once; token positions read them three times (line token counts,
    block offsets and the final join), and the stored table spares two scans and shuffles."""
    return materialize(current_lines(spark, root), spark, "current-lines")


def document_word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Ordered word and punctuation tokens of every article, with positions."""
    return documents.positioned_tokens(stored_current_lines(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each lower-cased token within its article."""
    return documents.term_frequency(current_lines(spark, root))


def article_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each article apart, by how often it uses them and how few articles do."""
    counts = documents.word_counts(current_lines(spark, root))
    n_docs = article_lines(spark, root).select("doc_id").distinct().count()
    return documents.keywords(counts, corpus.stop_words(stopwords(spark, root)), n_docs)


def article_topics(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, topic, share, words): the share of each of ten themes in every article, and the theme's ten heaviest words.

    Articles that hold nothing but stop words and punctuation have no rows. The words' weights are written as a table of their own.
    """
    counts = documents.word_counts(current_lines(spark, root))
    n_docs = counts.select("doc_id").distinct().count()
    words = counts.where(is_word("word")).join(corpus.stop_words(stopwords(spark, root)), "word", "left_anti")
    found = topics.find_topics(materialize(words, spark, "topic-words"), n_docs)
    weights = materialize(found.words, spark, "topics")
    named = weights.groupBy("topic").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"]), ", ").alias("words"))
    return found.shares.join(named, "topic").select("doc_id", "topic", "share", "words")


def modal_verb_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of each modal verb among an article's tokens, with the most and least used."""
    return documents.term_share_report(current_lines(spark, root), MODAL_VERBS)


def corpus_term_shares_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of each modal verb among all tokens of a source."""
    return documents.term_shares(current_lines(spark, root), MODAL_VERBS, "source")


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The twenty pairs of neighbouring words in each source that chance explains least, such as names and set phrases."""
    counts = collocations.word_pair_counts(stored_current_lines(spark, root), corpus.stop_words(stopwords(spark, root)))
    return collocations.collocations(materialize(counts, spark, "word-pairs"))


def keyword_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of the keyword with fixed-width left and right context."""
    return documents.concordance(current_lines(spark, root), CONCORDANCE_KEYWORD, CONCORDANCE_WIDTH)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

CURRENT_LINES_CTE = """
cur AS (
  SELECT doc_id, line_no, arg_max(source, fetched_at) AS source, arg_max(line, fetched_at) AS line,
         max(fetched_at) AS fetched_at
  FROM article_lines GROUP BY doc_id, line_no
),
stops AS (SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word FROM stopwords),
space_tok AS (SELECT source, unnest(string_split(line, ' ')) AS token FROM cur),
kept AS (
  SELECT source, token, lower(token) AS word FROM space_tok
  WHERE lower(token) NOT IN (SELECT word FROM stops)
)"""

NORMALIZED_WORD_COUNTS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT source, word, count(*)::BIGINT AS n FROM kept GROUP BY source, word
"""

RAW_WORD_COUNTS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT source, token AS word, count(*)::BIGINT AS n FROM space_tok GROUP BY source, token
"""

VOCABULARY_RANK_PAIRS_SQL = f"""
WITH {CURRENT_LINES_CTE},
ranked AS (
  SELECT source, word, count(*)::BIGINT AS n, row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, word) AS position
  FROM kept GROUP BY source, word
),
a AS (SELECT position, word AS word_a, n AS n_a FROM ranked WHERE source = '{CORPUS_A}'),
b AS (SELECT position, word AS word_b, n AS n_b FROM ranked WHERE source = '{CORPUS_B}')
SELECT position, word_a, n_a, word_b, n_b FROM a FULL JOIN b USING (position)
"""

TOP_WORDS_ALL_SOURCES_SQL = f"""
WITH {CURRENT_LINES_CTE},
counts AS (SELECT source, word, count(*)::BIGINT AS n FROM kept GROUP BY source, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS rank FROM counts)
SELECT source, word, n, rank::INTEGER AS rank FROM ranked WHERE rank <= 10
"""

TOP_WORDS_SQL = f"""
WITH {CURRENT_LINES_CTE},
counts AS (SELECT source, word, count(*)::BIGINT AS n FROM kept
           WHERE source IN ('{CORPUS_A}', '{CORPUS_B}') GROUP BY source, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS rank FROM counts)
SELECT source, word, n, rank::INTEGER AS rank FROM ranked WHERE rank <= 10
"""

JOINED_WORD_COUNTS_SQL = f"""
WITH {CURRENT_LINES_CTE},
a AS (SELECT word, count(*)::BIGINT AS n FROM kept WHERE source = '{CORPUS_A}' GROUP BY word),
b AS (SELECT word, count(*)::BIGINT AS n FROM kept WHERE source = '{CORPUS_B}' GROUP BY word)
SELECT a.word, a.n AS n_a, b.n AS n_b FROM a JOIN b USING (word)
"""

SHARED_WORD_SAMPLE_SQL = f"""
WITH {CURRENT_LINES_CTE},
a AS (SELECT word, count(*)::BIGINT AS n FROM kept WHERE source = '{CORPUS_A}' GROUP BY word),
b AS (SELECT word, count(*)::BIGINT AS n FROM kept WHERE source = '{CORPUS_B}' GROUP BY word),
j AS (SELECT a.word, a.n AS n_a, b.n AS n_b FROM a JOIN b USING (word)),
h AS (SELECT *, ('0x' || substr(md5('42:' || word), 1, 8))::BIGINT AS hv,
             row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || word), 1, 8))::BIGINT, word) AS r FROM j)
SELECT word, n_a, n_b FROM h WHERE r <= (SELECT (10 * count(*) + 100) // 200 FROM j)
"""

WORDS_ONLY_IN_ONE_SQL = f"""
WITH {CURRENT_LINES_CTE},
two AS (SELECT * FROM kept WHERE source IN ('{CORPUS_A}', '{CORPUS_B}')),
present AS (SELECT word, count(DISTINCT source) AS k FROM two GROUP BY word)
SELECT source, token, count(*)::BIGINT AS n FROM two JOIN present USING (word)
WHERE k = 1 GROUP BY source, token
"""

WORDS_IN_BOTH_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT token, count(*)::BIGINT AS n FROM kept
WHERE source = '{CORPUS_A}' AND word IN (SELECT word FROM kept WHERE source = '{CORPUS_B}')
GROUP BY token
"""

VOCABULARY_BY_COUNT_SQL = f"""
WITH {CURRENT_LINES_CTE},
counts AS (SELECT word, count(*)::BIGINT AS n FROM kept GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::BIGINT AS rank FROM counts
"""

LINE_DELIVERY_AUDIT_SQL = """
WITH per_line AS (
  SELECT source, doc_id, line_no, count(*) AS rows,
         count(DISTINCT (line, fetched_at)) AS drows, count(DISTINCT line) AS texts
  FROM article_lines GROUP BY source, doc_id, line_no
)
SELECT source, sum(rows)::BIGINT AS n_rows, count(*)::BIGINT AS n_lines,
       (sum(rows) - sum(drows))::BIGINT AS n_repeats, count(*) FILTER (WHERE texts > 1)::BIGINT AS n_revised,
       count(DISTINCT doc_id)::BIGINT AS n_docs
FROM per_line GROUP BY source
"""

DOCUMENT_ASSEMBLY_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT doc_id, arg_min(source, line_no) AS source, count(*)::BIGINT AS n_lines,
       string_agg(line, chr(10) ORDER BY line_no) AS text, max(fetched_at) AS last_fetched_at
FROM cur GROUP BY doc_id
"""

WORD_TOKENS_CTE = f"""{CURRENT_LINES_CTE},
line_tok AS (
  SELECT doc_id, line_no, regexp_extract_all(line, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+') AS toks FROM cur
),
line_off AS (
  SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY doc_id ORDER BY line_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM line_tok
),
wtok AS (
  SELECT doc_id, off + i - 1 AS pos, toks[i] AS token
  FROM (SELECT doc_id, off, toks, generate_subscripts(toks, 1) AS i FROM line_off)
)"""

DOCUMENT_WORD_TOKENS_SQL = f"""
WITH {WORD_TOKENS_CTE}
SELECT doc_id, pos::BIGINT AS pos, token FROM wtok
"""

TERM_FREQUENCY_SQL = f"""
WITH {WORD_TOKENS_CTE},
counts AS (SELECT doc_id, lower(token) AS word, count(*) AS n FROM wtok GROUP BY doc_id, lower(token))
SELECT doc_id, word, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY doc_id) AS freq FROM counts
"""

ARTICLE_KEYWORDS_SQL = f"""
WITH {WORD_TOKENS_CTE},
counts AS (
  SELECT doc_id, lower(token) AS word, count(*) AS n FROM wtok
  WHERE regexp_full_match(token, '[\\p{{L}}\\p{{N}}_]+') AND lower(token) NOT IN (SELECT word FROM stops) GROUP BY doc_id, lower(token)
),
docs AS (SELECT word, count(*) AS docs FROM counts GROUP BY word),
scored AS (
  SELECT doc_id, word, n, docs, n * ln(((SELECT count(DISTINCT doc_id) FROM article_lines) + 1) / (docs + 1)) AS score FROM counts JOIN docs USING (word)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, word) AS rank FROM scored)
SELECT doc_id, rank::INTEGER AS rank, word, n, docs, score FROM ranked WHERE rank <= 10
"""

MODAL_VERB_REPORT_SQL = f"""
WITH {WORD_TOKENS_CTE},
docs AS (SELECT DISTINCT doc_id FROM cur),
c AS (
  SELECT d.doc_id, count(w.token) AS total,
         {", ".join(f"count(*) FILTER (WHERE lower(w.token) = '{t}') AS c_{t}" for t in MODAL_VERBS)}
  FROM docs d LEFT JOIN wtok w USING (doc_id) GROUP BY d.doc_id
)
SELECT doc_id,
  {", ".join(f"CASE WHEN total > 0 THEN floor((20000 * c_{t} + total) / (2 * total)) / 100.0 END AS {t}" for t in MODAL_VERBS)},
  CASE WHEN greatest({", ".join(f"c_{t}" for t in MODAL_VERBS)}) > 0 THEN
    {"".join(f"CASE WHEN c_{t} = greatest({', '.join(f'c_{u}' for u in MODAL_VERBS)}) THEN '{t}' ELSE " for t in MODAL_VERBS)} NULL {"END " * len(MODAL_VERBS)}
  END AS most,
  CASE WHEN total > 0 THEN
    {"".join(f"CASE WHEN c_{t} = least({', '.join(f'c_{u}' for u in MODAL_VERBS)}) THEN '{t}' ELSE " for t in MODAL_VERBS)} NULL {"END " * len(MODAL_VERBS)}
  END AS least
FROM c
"""

STOPWORD_AUDIT_SQL = f"""
WITH {CURRENT_LINES_CTE},
entries AS (SELECT word, regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS bare, count(*) AS n_listed FROM stopwords GROUP BY word),
judged AS (
  SELECT word, lower(bare) AS form, n_listed, sum(n_listed) OVER (PARTITION BY lower(bare)) > 1 AS repeated, word <> bare AS padded,
         word <> lower(word) AS capitalised
  FROM entries
),
counts AS (SELECT source, lower(token) AS form, count(*) AS n FROM space_tok GROUP BY source, lower(token))
SELECT word, source, n_listed::BIGINT AS n_listed, repeated, padded, capitalised, coalesce(n, 0)::BIGINT AS n_removed
FROM judged CROSS JOIN (SELECT DISTINCT source FROM cur) LEFT JOIN counts USING (source, form)
WHERE repeated OR padded OR capitalised
"""

CORPUS_TERM_SHARES_BY_SOURCE_SQL = f"""
WITH {CURRENT_LINES_CTE},
tok AS (SELECT source, regexp_extract_all(lower(line), '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+') AS toks FROM cur),
c AS (
  SELECT source, sum(len(toks)) AS total, {", ".join(f"sum(len(list_filter(toks, lambda t: t = '{t}'))) AS c_{t}" for t in MODAL_VERBS)}
  FROM tok GROUP BY source
)
SELECT source, total::BIGINT AS n_tokens,
  {", ".join(f"CASE WHEN total > 0 THEN floor((20000 * c_{t} + total) / (2 * total)) / 100.0 END AS {t}" for t in MODAL_VERBS)}
FROM c
"""

WORD_COLLOCATIONS_SQL = f"""
WITH {WORD_TOKENS_CTE},
homes AS (SELECT doc_id, arg_min(source, line_no) AS source FROM cur GROUP BY doc_id),
neighbours AS (SELECT doc_id, lower(token) AS word_1, lower(lead(token) OVER (PARTITION BY doc_id ORDER BY pos)) AS word_2 FROM wtok),
pairs AS (
  SELECT source, word_1, word_2, count(*) AS n FROM neighbours JOIN homes USING (doc_id)
  WHERE regexp_full_match(word_1, '[\\p{{L}}\\p{{N}}_]+') AND regexp_full_match(word_2, '[\\p{{L}}\\p{{N}}_]+')
    AND word_1 NOT IN (SELECT word FROM stops) AND word_2 NOT IN (SELECT word FROM stops)
  GROUP BY source, word_1, word_2
),
cells AS (
  SELECT *, (sum(n) OVER (PARTITION BY source, word_1))::DOUBLE AS a, (sum(n) OVER (PARTITION BY source, word_2))::DOUBLE AS b,
         (sum(n) OVER (PARTITION BY source))::DOUBLE AS t
  FROM pairs
),
scored AS (
  SELECT *, 2 * (n * ln(n * t / (a * b))
    + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
    + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
    + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END) AS score
  FROM cells WHERE n >= 2 AND n * t > a * b
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY round(score, 7) DESC, word_1, word_2) AS rank FROM scored)
SELECT source, rank::INTEGER AS rank, word_1, word_2, n::BIGINT AS n, score FROM ranked WHERE rank <= 20
"""

KEYWORD_CONCORDANCE_SQL = f"""
WITH {WORD_TOKENS_CTE},
hits AS (SELECT doc_id, pos, token FROM wtok WHERE lower(token) = '{CONCORDANCE_KEYWORD}'),
ctx AS (
  SELECT h.doc_id, h.pos,
    coalesce(string_agg(w.token, ' ' ORDER BY w.pos) FILTER (WHERE w.pos < h.pos), '') AS lt,
    coalesce(string_agg(w.token, ' ' ORDER BY w.pos) FILTER (WHERE w.pos > h.pos), '') AS rt
  FROM hits h JOIN wtok w ON w.doc_id = h.doc_id
    AND w.pos BETWEEN h.pos - {CONCORDANCE_WIDTH} AND h.pos + {CONCORDANCE_WIDTH} AND w.pos <> h.pos
  GROUP BY h.doc_id, h.pos
)
SELECT h.doc_id, h.pos::BIGINT AS pos, h.token, right(coalesce(lt, ''), {CONCORDANCE_WIDTH}) AS "left",
       left(coalesce(rt, ''), {CONCORDANCE_WIDTH}) AS "right"
FROM hits h LEFT JOIN ctx USING (doc_id, pos)
"""
