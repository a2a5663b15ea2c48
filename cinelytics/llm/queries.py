"""The operators applied to whole tables: each function takes a session and the folder that holds the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import decontamination, language_id, licenses, packing, pieces, secrets, simhash, token_files, toxicity, vector_codes, vector_search, warc, whitening
from cinelytics.session import materialize, new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is in the part of the ids that no model is trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with all others."""
    rows = _table(spark, root, "embeddings")
    return vector_search.nearest_by_inner_product(spark, rows, rows.where(F.col("vec_id") % 100 == 0))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and gives each one's place, length and checksum."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(spark, _table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and detected licenses of every document; the score is that of its surest detection."""
    scans = _table(spark, root, "documents").select("doc_id", licenses.license_scan(F.col("text")).alias("scan")).select("doc_id", "scan.*")
    total = F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + p["n"])
    base = F.array_compact(F.transform("phrases", lambda p: p["label"]))
    found = F.transform("detections", lambda d: d["label"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    sure = F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)), F.when(total > 0, 50).otherwise(0))
    return scans.select("doc_id", "n_words", total.alias("n_base"), F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
                        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"), joined(base).alias("base_labels"),
                        joined(F.concat(base, found)).alias("labels"), (sure / 100).alias("score"), "detections")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, through a new ledger of its text versions."""
    found = secrets.with_secrets(spark, _table(spark, root, "documents").select("doc_id", "text"), new_work_dir(spark, "secret-ledger"))
    common = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    rows = decontamination.with_benchmark_hits(spark, _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    hits = F.col("benchmark_hits")
    return rows.select("doc_id", hits["n_words"].alias("n_words"), decontamination.hit_words(hits).alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
                       F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (F.size(hits["spans"]) > 0).alias("contaminated"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model trained on labelled documents that aren't held out."""
    return toxicity.fit_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels").where(~held_out(F.col("doc_id"), 4, 2)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the held-out ones."""
    score = toxicity.toxicity_score(spark, F.col("text"), toxicity_model(spark, root))
    rows = _table(spark, root, "documents").select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", F.when(F.col("score") >= toxicity.THRESHOLD, 1).otherwise(0))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out ones."""
    rows = _table(spark, root, "documents")
    model = language_id.fit_languages(rows.where(~held_out(F.col("doc_id"), 5, 0)))
    found = rows.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), language_id.language(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.col("found.second").alias("lang_second"), "found.ambiguous")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text again."""
    rows = _table(spark, root, "documents").select("doc_id", "text", pieces.round_trip(spark, F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("found"))
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(pieces.SPACE), F.lit(" "))
    return rows.select("doc_id", "found.piece_ids", F.size("found.piece_ids").cast("long").alias("n_pieces"), (F.col("found.text") == text).alias("round_trip"))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to WARC files and reads the capture history back from them."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(warc.capture_records(_table(spark, root, "pages")), path)
    return warc.capture_history(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "offset")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the strongest components of all different embeddings, at equal variance."""
    rows = _table(spark, root, "embeddings")
    model = whitening.fit_whitening(rows)
    found = rows.select("vec_id", whitening.whitened(spark, F.col("embedding"), model).alias("found"))
    values = found.select("vec_id", F.lit(model.n).cast("long").alias("n"), F.col("found.deviation").alias("deviation"), F.posexplode("found.values").alias("place", "whitened"))
    explained = F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("place"))
    return values.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", explained.alias("explained"),
                         F.lit(model.identity_error).alias("identity_error"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096 tokens."""
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, and the errors added up by label."""
    rows = _table(spark, root, "embeddings")
    books = vector_codes.fit_codebooks(rows)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    found = rows.select("vec_id", "label", vector_codes.vector_code(spark, F.col("embedding"), books).alias("found"))
    coded = materialize(found.select("vec_id", "label", "found.*"), spark, "embedding-codes").where("code IS NOT NULL")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
