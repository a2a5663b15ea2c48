"""Prepares a document table for training: filters, deduplicates, decontaminates, redacts and encodes it.

Each stage takes a session, the documents that the stage before kept, and the folder of the source tables. All but the
last return the columns of ``documents``. Stages are written as Parquet, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import decontamination, pieces, queries, secrets, simhash, toxicity
from cinelytics.llm.words import hidden
from cinelytics.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score reaches the threshold. Null and empty texts stay."""
    score = hidden("score")
    scored = docs.withColumn(score, toxicity.toxicity_score(spark, F.col("text"), queries.toxicity_model(spark, sf_dir)))
    return scored.where((F.col(score) < toxicity.THRESHOLD) | (F.coalesce(F.length("text"), F.lit(0)) == 0)).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with a passage of at least ``WINDOW_WORDS`` words in a row from benchmark items.

    Shorter items, such as "yes", are found in ordinary texts too and drop no document by themselves.
    """
    hits = hidden("hits")
    found = decontamination.with_benchmark_hits(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), hits)
    return found.where(~F.exists(F.col(hits)["spans"], lambda s: s["stop"] - s["first"] >= decontamination.WINDOW_WORDS)).drop(hits)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in texts by their kind, and corrects the length of those texts."""
    found = hidden("secrets")
    rows = secrets.with_secrets(spark, docs, new_work_dir(spark, "secret-ledger"), out_col=found)
    rows = rows.withColumn("text", secrets.redacted(F.col("text"), F.col(found)))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.size(found) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the piece ids of each text, in ``piece_ids``."""
    return docs.withColumn("piece_ids", pieces.with_pieces(spark, F.col("text"), queries.tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
