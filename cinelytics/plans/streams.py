"""Streaming jobs over the line deliveries of crawled articles.

Each job streams ``article_lines`` (in table order) into tables under a fresh folder of
the shared checkpoint folder, runs until the available input is processed, and returns
the resulting table. The ``run_*`` functions of ``cinelytics.streaming.lines`` keep
running, stop and resume on the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.plans.text import CURRENT_LINES_CTE, stopwords
from cinelytics.session import new_work_dir
from cinelytics.sources.tables import table_path
from cinelytics.streaming import lines as streaming


def streaming_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current lines upserted from the stream: newest fetched_at per line wins."""
    target, checkpoint = new_work_dir(spark, "line-ingest"), new_work_dir(spark, "line-ingest-checkpoint")
    streaming.run_line_ingest(spark, table_path(root, "article_lines"), target, checkpoint)
    return streaming.line_table(spark, target).read()


def streaming_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-source counts of lower-cased non-stop words, kept current as lines stream in."""
    target, checkpoint = new_work_dir(spark, "word-stream"), new_work_dir(spark, "word-stream-checkpoint")
    streaming.run_line_ingest(spark, table_path(root, "article_lines"), target, checkpoint,
                              stopwords=stopwords(spark, root))
    return streaming.word_count_table(spark, target).read()


def hourly_source_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct deliveries and articles per source and fetch hour, late rows included."""
    target, checkpoint = new_work_dir(spark, "activity"), new_work_dir(spark, "activity-checkpoint")
    streaming.run_hourly_activity(spark, table_path(root, "article_lines"), target, checkpoint)
    return streaming.hourly_activity_from_batches(spark, target)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

CURRENT_LINES_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT doc_id, line_no, source, line, fetched_at FROM cur
"""

HOURLY_SOURCE_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT doc_id, line_no, source, line, fetched_at FROM article_lines)
SELECT source, date_trunc('hour', fetched_at) AS window_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT doc_id)::BIGINT AS n_docs
FROM d GROUP BY source, date_trunc('hour', fetched_at)
"""
