"""Category indexing and one-hot feature assembly as joins and array expressions.

Category dictionaries are tables ``(column, value, idx)`` rather than driver-side maps:
distinct values are found with a distributed aggregate and numbered by ranges. Their size is bounded by the columns' cardinalities, which is checked before
they are broadcast to encode the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.joins import bounded_broadcast
from cinelytics.operators.ordering import number_rows

DICTIONARY_BROADCAST_ROWS = 1_000_000


def category_index(records: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, idx): the distinct text values of each column, numbered 0.. in code point order."""
    pairs = records.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.column", "p.value").where(F.col("value").isNotNull()).distinct()
    return number_rows(pairs, ["value"], segment_cols=("column",)).withColumn("idx", F.col("idx").cast("int"))


def one_hot_features(records: DataFrame, index: DataFrame, categorical: list[str], numeric: list[str],
                     label: str, key: str = "line_no") -> DataFrame:
    """(key, label, size, indices, values): sparse vectors of one full one-hot block per
    categorical column, in order, followed by the numeric columns.

    Block widths are the cardinalities in ``index`` (one small row per column reaches the
    driver); no category is dropped. Zero or null numeric entries are left out of the
    sparse form.
    """
    widths = {r["column"]: r["k"] for r in index.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    starts, width = {}, 0
    for c in categorical:
        starts[c] = width
        width += widths.get(c, 0)
    dictionary = bounded_broadcast(index.select("column", "value", "idx"), DICTIONARY_BROADCAST_ROWS)

    encoded = records
    for c in categorical:
        d = dictionary.where(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), (F.col("idx") + F.lit(starts[c])).cast("int").alias(f"_p_{c}")
        )
        encoded = encoded.join(d, F.col(c).cast("string") == F.col(f"_v_{c}"), "left")
    one_hot = [F.struct(F.col(f"_p_{c}").alias("i"), F.lit(1.0).alias("v")) for c in categorical]
    dense = [F.struct(F.lit(width + j).alias("i"), F.col(n).cast("double").alias("v")) for j, n in enumerate(numeric)]
    entries = F.filter(F.array(*one_hot, *dense), lambda e: e["i"].isNotNull() & e["v"].isNotNull() & (e["v"] != 0))
    return encoded.select(
        key,
        F.col(label).cast("double").alias("label"),
        F.lit(width + len(numeric)).cast("int").alias("size"),
        F.transform(entries, lambda e: e["i"]).alias("indices"),
        F.transform(entries, lambda e: e["v"]).alias("values"),
    )
