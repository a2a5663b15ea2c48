"""Structured Streaming over line deliveries: current lines, word counts and hourly activity.

Current lines and word counts are merged into keyed tables, batch by batch. A batch that is repeated after a stop
changes nothing twice, so together with the checkpoint every delivery is applied exactly once. Hourly activity keeps
the rows already seen in Spark's state store and writes each batch's counts to a folder named by its id.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.operators import corpus
from cinelytics.operators.lines import LINE_KEY, current_lines
from cinelytics.sources.keyed_table import KeyedTable, path_exists

LINE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
LINE_COLUMNS = "doc_id long, line_no long, source string, line string, fetched_at timestamp"
COUNT_COLUMNS = "source string, word string, n long"


def stream_source_path(path: str) -> str:
    """A glob matching exactly ``path`` (file or folder), as the file stream source needs."""
    parent, name = os.path.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line deliveries of ``path`` (a Parquet file or a landing folder) as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def _batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id}"


def line_table(spark: SparkSession, target: str) -> KeyedTable:
    """The current lines that ``run_line_ingest`` keeps in ``target``: one row per (doc_id, line_no)."""
    return KeyedTable(spark, f"{target}/lines", LINE_COLUMNS, part_by=LINE_KEY)


def word_count_table(spark: SparkSession, target: str) -> KeyedTable:
    """The word counts that ``run_line_ingest`` keeps in ``target``: one row per (source, word)."""
    return KeyedTable(spark, f"{target}/word_counts", COUNT_COLUMNS, part_by=["word"])


def newest_lines(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Current lines after more deliveries; the latest ``fetched_at`` wins, whatever came first."""
    return current_lines(rows.unionByName(deliveries.select(*rows.columns)))


def word_count_changes(rows: DataFrame, deliveries: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(source, word, n): by how much deliveries change the word counts of the current lines ``rows``.

    The words of new and revised lines are added, and those of the lines that they replace are taken off.
    """
    old = rows.select(*LINE_KEY, F.struct("source", "line", "fetched_at").alias("old"))
    changed = current_lines(deliveries).join(old, LINE_KEY, "left").where(F.col("old").isNull() | (F.col("fetched_at") > F.col("old.fetched_at")))
    added = corpus.normalized_word_counts(changed, stopwords)
    gone = corpus.normalized_word_counts(changed.where(F.col("old").isNotNull()).select("old.*"), stopwords)
    return _added_counts(added, gone.withColumn("n", -F.col("n")))


def _added_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Sums of both counts; words whose count becomes 0 disappear."""
    return counts.unionByName(changes).groupBy("source", "word").agg(F.sum("n").alias("n")).where("n <> 0")


def run_line_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                    stopwords: DataFrame | None = None, max_files_per_trigger: int | None = None,
                    max_batches: int | None = None) -> None:
    """Merges the stream of deliveries into ``line_table(target)``: newer ``fetched_at`` wins per line.

    With ``stopwords``, ``word_count_table(target)`` is kept up to date too, from the lines that each batch adds and
    replaces. Runs until the available input is processed, or for ``max_batches`` micro-batches; calling it again with
    the same folders resumes.
    """
    lines = line_table(spark, target)
    counts = word_count_table(spark, target) if stopwords is not None else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        name, batch = f"{checkpoint}#{batch_id}", batch.persist()
        if counts and counts.batch != name:  # before the lines, whose old versions it needs
            counts.merge(word_count_changes(lines.read(lines.parts_of(batch)), batch, stopwords), _added_counts, name)
        lines.merge(batch, newest_lines, name)
        batch.unpersist()

    stream = read_deliveries(spark, source, max_files_per_trigger)
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), max_batches)


def run_hourly_activity(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, max_batches: int | None = None,
                        allowed_lateness: str | None = None) -> None:
    """Counts distinct deliveries and articles per source and fetch hour as rows stream in.

    Windows are tumbling UTC hours, aligned to the epoch whatever the session time zone.
    Re-deliveries (rows equal in every column) are dropped by a stateful deduplication;
    each batch writes, per (source, hour, doc_id), how many new distinct rows it brought.
    Without ``allowed_lateness`` every late row is accepted (the deduplication state keeps
    every row key); with it, a watermark bounds that state.
    """
    out_dir = f"{target}/activity"

    def apply(batch: DataFrame, batch_id: int) -> None:
        hour_start = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
        counted = batch.groupBy("source", hour_start.alias("window_start"), "doc_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        counted.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    stream = read_deliveries(spark, source, max_files_per_trigger)
    if allowed_lateness:
        stream = stream.withWatermark("fetched_at", allowed_lateness).dropDuplicatesWithinWatermark()
    else:
        stream = stream.dropDuplicates()
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(apply)
    _run(writer, max_batches)


def hourly_activity_from_batches(spark: SparkSession, target: str) -> DataFrame:
    """(source, window_start, n_rows, n_docs) over every applied batch."""
    out_dir = f"{target}/activity"
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], "source string, window_start timestamp, n_rows bigint, n_docs bigint")
    per_doc = spark.read.parquet(out_dir).groupBy("source", "window_start", "doc_id").agg(F.sum("n").alias("n"))
    return per_doc.groupBy("source", "window_start").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_docs")
    )


def _run(writer, max_batches: int | None, timeout_seconds: float = 600.0) -> None:
    """Runs until the available input is processed, or stops once batch ``max_batches - 1``
    has completed (a stop in the middle of a stream, to be resumed later). A stop is also
    made when the source reports no more data. Raises ``TimeoutError`` if neither comes about in time."""
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    deadline = time.time() + timeout_seconds
    idle = 0
    try:
        while query.isActive:
            if time.time() >= deadline:
                raise TimeoutError(f"the stream did not complete {max_batches} batches in {timeout_seconds:g} seconds")
            progress = query.lastProgress
            if progress is not None and progress["numInputRows"] > 0 and progress["batchId"] + 1 >= max_batches:
                break
            status = query.status
            idle = idle + 1 if not status["isDataAvailable"] and not status["isTriggerActive"] else 0
            if idle >= 10:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()
