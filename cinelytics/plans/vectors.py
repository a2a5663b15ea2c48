"""Word-vector jobs: loading with a quarantine, per-vector statistics, consecutive-pair
similarity, analogy search and a component histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import vectors
from cinelytics.session import new_work_dir
from cinelytics.sources.tables import read_table

VECTOR_DIM = 48
ANALOGY_POSITIVE = ["emperor", "woman"]
ANALOGY_NEGATIVE = ["man"]
HISTOGRAM_LOW, HISTOGRAM_HIGH, HISTOGRAM_WIDTH = -3.0, 3.0, 0.25


def raw_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_vectors", "vec_id", "word", "vector")


def loaded(spark: SparkSession, root: str) -> DataFrame:
    return vectors.load_vectors(raw_vectors(spark, root), VECTOR_DIM)[0]


def word_vector_load(spark: SparkSession, root: str) -> DataFrame:
    """Valid word vectors as double arrays; rows with a null or wrong-length vector are
    written to a quarantine table with a reason."""
    valid, rejected = vectors.load_vectors(raw_vectors(spark, root), VECTOR_DIM)
    rejected.write.parquet(new_work_dir(spark, "vector-quarantine"))
    return valid


def vector_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population variance and standard deviation of every vector's components."""
    return vectors.moments(loaded(spark, root))


def vector_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean norm and unit vector of every vector."""
    return vectors.normalize(loaded(spark, root))


def vector_pair_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standard deviations, norms, cosine and covariance of consecutive vector pairs."""
    return vectors.pair_stats(raw_vectors(spark, root))


def word_analogy(spark: SparkSession, root: str) -> DataFrame:
    """The word nearest to emperor - man + woman."""
    return vectors.analogy(loaded(spark, root), ANALOGY_POSITIVE, ANALOGY_NEGATIVE, top=1)


def activation_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of all vector components in buckets of 0.25 over [-3, 3)."""
    return vectors.histogram(loaded(spark, root), HISTOGRAM_LOW, HISTOGRAM_HIGH, HISTOGRAM_WIDTH)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

LOADED_CTE = f"""
vl AS (SELECT vec_id, word, vector::DOUBLE[] AS vector FROM word_vectors
       WHERE vector IS NOT NULL AND len(vector) = {VECTOR_DIM})"""

WORD_VECTOR_LOAD_SQL = f"WITH {LOADED_CTE} SELECT vec_id, word, vector FROM vl"

VECTOR_MOMENTS_SQL = f"""WITH {LOADED_CTE},
m AS (SELECT vec_id, vector, list_sum(vector) / len(vector) AS mean FROM vl)
SELECT vec_id, mean, list_sum(list_transform(vector, lambda x: (x - mean) * (x - mean))) / len(vector) AS variance,
       sqrt(list_sum(list_transform(vector, lambda x: (x - mean) * (x - mean))) / len(vector)) AS std
FROM m"""

VECTOR_NORMALIZE_SQL = f"""WITH {LOADED_CTE},
n AS (SELECT vec_id, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS norm FROM vl)
SELECT vec_id, norm, CASE WHEN norm > 0 THEN list_transform(vector, lambda x: x / norm) END AS unit FROM n"""

VECTOR_PAIR_STATS_SQL = """
WITH v AS (SELECT vec_id, vector::DOUBLE[] AS v FROM word_vectors WHERE vector IS NOT NULL),
s AS (SELECT vec_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nrm, list_sum(v) / len(v) AS mu FROM v),
p AS (SELECT a.vec_id AS id_a, b.vec_id AS id_b, a.v AS a, b.v AS b, a.nrm AS na, b.nrm AS nb, a.mu AS ma, b.mu AS mb
      FROM s a JOIN s b ON b.vec_id = a.vec_id + 1)
SELECT id_a, id_b,
  sqrt(list_sum(list_transform(a, lambda x: (x - ma) * (x - ma))) / len(a)) AS std_a,
  sqrt(list_sum(list_transform(b, lambda x: (x - mb) * (x - mb))) / len(b)) AS std_b,
  na AS norm_a, nb AS norm_b,
  CASE WHEN len(a) = len(b) AND na > 0 AND nb > 0 THEN
    list_sum(list_transform(list_zip(a, b), lambda t: (t[1] / na) * (t[2] / nb))) END AS cosine,
  CASE WHEN len(a) = len(b) THEN
    list_sum(list_transform(list_zip(a, b), lambda t: (t[1] - ma) * (t[2] - mb))) / len(a) END AS covariance
FROM p"""

WORD_ANALOGY_SQL = f"""WITH {LOADED_CTE},
u AS (SELECT vec_id, word, list_transform(vector, lambda x: x / sqrt(list_sum(list_transform(vector, lambda y: y * y))))
             AS unit FROM vl WHERE list_sum(list_transform(vector, lambda y: y * y)) > 0),
q1 AS (SELECT word, arg_min(unit, vec_id) AS unit FROM u WHERE word IN ('emperor', 'woman', 'man') GROUP BY word),
qe AS (SELECT t.i, sum(CASE WHEN word = 'man' THEN -unit[t.i] ELSE unit[t.i] END) AS x
       FROM q1, range(1, {VECTOR_DIM} + 1) t(i) GROUP BY t.i),
qv AS (SELECT list(x ORDER BY i) AS q FROM qe HAVING (SELECT count(*) FROM q1) = 3),
sc AS (SELECT u.word, list_sum(list_transform(list_zip(u.unit, qv.q), lambda t: t[1] * t[2]))
              / sqrt(list_sum(list_transform(qv.q, lambda x: x * x))) AS cosine
       FROM u, qv WHERE u.word NOT IN ('emperor', 'woman', 'man'))
SELECT word, cosine FROM sc ORDER BY cosine DESC, word LIMIT 1"""

ACTIVATION_HISTOGRAM_SQL = f"""WITH {LOADED_CTE},
x AS (SELECT unnest(vector) AS x FROM vl),
b AS (SELECT CASE WHEN x < -3 THEN -1 WHEN x >= 3 THEN 24 ELSE floor((x + 3.0) / 0.25)::INTEGER END AS bucket FROM x)
SELECT bucket::INTEGER AS bucket, CASE WHEN bucket >= 0 THEN -3.0 + 0.25 * bucket END AS lower, count(*)::BIGINT AS n
FROM b GROUP BY bucket"""
