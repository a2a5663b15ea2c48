"""Folders of plain text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.session import materialize


def numbered_lines(spark: SparkSession, *folders: str) -> DataFrame:
    """(folder, line_no, line): the lines of all UTF-8 text files directly in ``folders``, numbered from 1 in each folder.

    A folder's files follow each other in ascending name order; ``folder`` is its name. Lines end at a line feed, a
    carriage return, or both together, and are kept as they are otherwise. The last line end starts no further line.

    Spark reads large files in blocks, each within one task. A line's number is its place in its block plus the lines
    of all blocks before it, so no file is sorted or gathered. Lines are written once, in the order in which they are read.
    """
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    read = spark.read.text(list(folders)).select(
        *(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias(alias) for name, alias in ((folder, "folder"), (F.col("_metadata.file_name"), "_file"))),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    lines = materialize(read, spark, "text-lines")
    place = ["folder", "_file", "_block"]
    blocks = lines.groupBy(*place).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("folder").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select(*place, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(shifts, place).select("folder", (F.col("_at") + F.col("_shift")).alias("line_no"), "line")
