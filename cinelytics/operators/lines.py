"""Line deliveries of crawled articles: current versions, delivery audit and assembly.

A line of an article (``doc_id``, ``line_no``) can be delivered many times: exact
re-deliveries and later revisions. The *current* line is the delivery with the latest
``fetched_at``; deliveries with equal key and time are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.ordering import DEFAULT_BLOCK

LINE_KEY = ["doc_id", "line_no"]


def current_lines(deliveries: DataFrame) -> DataFrame:
    """One row per (doc_id, line_no): the latest delivery (doc_id, line_no, source, line, fetched_at).

    One shuffle on the line key and one sort: the key is unique per line, so even an
    article that holds a tenth of all rows spreads over every task. Re-deliveries are
    rare, so a map-side partial aggregate would sort every row for little gain; a
    window keeps the first row per key after the single reduce-side sort.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("fetched_at").desc())
    return (
        deliveries.select(*LINE_KEY, "source", "line", "fetched_at")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def delivery_audit(deliveries: DataFrame) -> DataFrame:
    """Per source: rows, distinct lines, exact repeats, revised lines and articles.

    Each line key first collapses to one small row (its delivery count, distinct whole
    rows and whether its text changed), so the per-source aggregation sees one row per line.
    Texts are compared by their 64-bit hashes, and only with those of the same line, so no text is shuffled.
    """
    text = F.xxhash64("line")
    per_line = deliveries.groupBy("source", *LINE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.xxhash64("line", "fetched_at")).alias("distinct_rows"),
        (F.min(text) != F.max(text)).alias("revised"),
    )
    per_doc = per_line.groupBy("source").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeats"),
        F.count_if("revised").alias("n_revised"),
        F.count_distinct("doc_id").alias("n_docs"),
    )
    return per_doc.select(
        "source",
        *[F.col(c).cast("long").alias(c) for c in ["n_rows", "n_lines", "n_repeats", "n_revised", "n_docs"]],
    )


def assemble_documents(current: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per article: its current lines joined by newlines in line order.

    Lines are first joined within blocks of ``block_size`` line numbers, in parallel,
    and only the block texts of an article meet in its final row, so a very long
    article is built by many tasks rather than sorted in one.
    """
    blk = F.floor(F.col("line_no") / F.lit(block_size)).cast("long").alias("_blk")
    blocks = current.select("doc_id", "line_no", "source", "line", "fetched_at", blk).groupBy("doc_id", "_blk").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]), "\n"
        ).alias("_text"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("source", "line_no").alias("_source"),
        F.max("fetched_at").alias("_last"),
    )
    return blocks.groupBy("doc_id").agg(
        F.min_by("_source", "_blk").alias("source"),
        F.sum("_n").cast("long").alias("n_lines"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_blk", "_text"))), lambda s: s["_text"]), "\n"
        ).alias("text"),
        F.max("_last").alias("last_fetched_at"),
    )
