"""Word-vector statistics and similarity with array expressions.

Vectors are ``array<double>`` columns; means, norms, dot products and covariances are
``aggregate``/``zip_with`` expressions evaluated per row inside the JVM, so a table of
any size is one map-only scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def mean(arr: Column) -> Column:
    return F.try_divide(_sum(arr), F.size(arr).cast("double"))


def variance_pop(arr: Column, m: Column) -> Column:
    """Mean squared deviation from the mean ``m`` (population form). ``m`` is a column of its own, as an
    expression would be computed again for every value."""
    return F.try_divide(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)), F.size(arr).cast("double"))


def norm(arr: Column) -> Column:
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(a: Column, b: Column) -> Column:
    return _sum(F.zip_with(a, b, lambda x, y: x * y))


def scale(arr: Column, by: Column) -> Column:
    return F.transform(arr, lambda x: x / by)


def load_vectors(raw: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): rows with a non-null vector of exactly ``dim`` values, as doubles,
    and the other rows with a reason."""
    vec = F.col("vector").cast("array<double>")
    reason = F.when(F.col("vector").isNull(), "null vector").when(F.size("vector") != dim, "wrong length")
    marked = raw.select("vec_id", "word", vec.alias("vector"), reason.alias("reason"))
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()).select("vec_id", "word", "reason"))


def moments(vectors: DataFrame) -> DataFrame:
    means = vectors.select("vec_id", "vector", mean(F.col("vector")).alias("mean"))
    return means.select("vec_id", "mean", variance_pop(F.col("vector"), F.col("mean")).alias("variance")).withColumn(
        "std", F.sqrt("variance")
    )


def normalize(vectors: DataFrame) -> DataFrame:
    n = norm(F.col("vector"))
    return vectors.select("vec_id", "vector", n.alias("norm")).select(
        "vec_id", "norm", F.when(F.col("norm") > 0, scale(F.col("vector"), F.col("norm"))).alias("unit")
    )


def pair_stats(raw: DataFrame) -> DataFrame:
    """Statistics of each pair of consecutive ids (k, k + 1) whose vectors are both present."""
    base = raw.where(F.col("vector").isNotNull()).select("vec_id", F.col("vector").cast("array<double>").alias("v"))
    a = base.select(F.col("vec_id").alias("id_a"), F.col("v").alias("a"))
    b = base.select(F.col("vec_id").alias("id_b"), F.col("v").alias("b"))
    pairs = a.join(b, F.col("id_b") == F.col("id_a") + 1)
    same_len = F.size("a") == F.size("b")
    na, nb = norm(F.col("a")), norm(F.col("b"))
    ma, mb = mean(F.col("a")), mean(F.col("b"))
    staged = pairs.select("id_a", "id_b", "a", "b", na.alias("norm_a"), nb.alias("norm_b"), ma.alias("_ma"), mb.alias("_mb"))
    cos = dot(scale(F.col("a"), F.col("norm_a")), scale(F.col("b"), F.col("norm_b")))
    cov = F.try_divide(
        _sum(F.zip_with("a", "b", lambda x, y: (x - F.col("_ma")) * (y - F.col("_mb")))), F.size("a").cast("double")
    )
    return staged.select(
        "id_a", "id_b",
        F.sqrt(variance_pop(F.col("a"), F.col("_ma"))).alias("std_a"), F.sqrt(variance_pop(F.col("b"), F.col("_mb"))).alias("std_b"),
        "norm_a", "norm_b",
        F.when(same_len & (F.col("norm_a") > 0) & (F.col("norm_b") > 0), cos).alias("cosine"),
        F.when(same_len, cov).alias("covariance"),
    )


def analogy(vectors: DataFrame, positive: list[str], negative: list[str], top: int = 1) -> DataFrame:
    """(word, cosine): the ``top`` words nearest to Σ unit(positive) − Σ unit(negative).

    Zero vectors are left out; a query word with several rows uses its smallest vec_id,
    and every row of a query word is excluded from the candidates. The query vector is
    one parameter-sized array built from at most ``len(positive) + len(negative)`` rows
    and inlined as a literal, so scoring is a single scan with a bounded top-k.
    """
    units = (
        vectors.select("vec_id", "word", "vector", norm(F.col("vector")).alias("_n"))
        .where(F.col("_n") > 0)
        .select("vec_id", "word", scale(F.col("vector"), F.col("_n")).alias("unit"))
    )
    words = positive + negative
    picked = (
        units.where(F.col("word").isin(words))
        .groupBy("word").agg(F.min_by("unit", "vec_id").alias("unit"))
        .collect()
    )
    found = {r["word"]: r["unit"] for r in picked}
    if any(w not in found for w in words):
        return units.select("word", F.lit(None).cast("double").alias("cosine")).limit(0)
    dim = len(found[words[0]])
    q = [sum(found[w][i] for w in positive) - sum(found[w][i] for w in negative) for i in range(dim)]
    qn = sum(x * x for x in q) ** 0.5
    q_col = F.array(*[F.lit(float(x)) for x in q])
    scored = units.where(~F.col("word").isin(words)).select(
        "word", F.when(F.lit(qn) > 0, dot(F.col("unit"), q_col) / F.lit(qn)).alias("cosine")
    )
    return scored.orderBy(F.col("cosine").desc_nulls_last(), "word").limit(top)


def histogram(vectors: DataFrame, low: float, high: float, width: float) -> DataFrame:
    """(bucket, lower, n): fixed-width histogram of every component; -1 below ``low``,
    ``(high - low) / width`` at or above ``high``."""
    top = int(round((high - low) / width))
    v = F.col("x")
    bucket = (
        F.when(v < low, F.lit(-1))
        .when(v >= high, F.lit(top))
        .otherwise(F.floor((v + F.lit(-low)) / F.lit(width)).cast("int"))
    )
    values = vectors.select(F.explode("vector").alias("x"))
    return values.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", F.when(F.col("bucket") >= 0, F.lit(low) + F.lit(width) * F.col("bucket")).alias("lower"), "n"
    )
