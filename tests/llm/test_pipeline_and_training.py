"""Training on tables, the held-out rule of the queries, and every stage of the document pipeline.

All texts, labels and credentials here are made up for the tests.
"""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinelytics.llm import language_id, queries, toxicity

RUDE = ["grumbfesser", "zwackelix", "pfrostnik"]
SYLLABLES = {"aa": ["ka", "lo", "mi", "ren", "tu", "so", "vel"], "bb": ["sch", "oe", "nk", "urf", "zzi", "wem"]}
PASSAGE = "seven quiet judges counted every silver lantern beside the northern canal before dawn"
SECRET = "password = hunterhunter22"


def _prose(rng, lang, n=70):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two languages, some of them toxic, with one copy, one benchmark passage, one secret and odd rows."""
    rng, root = random.Random(21), str(tmp_path_factory.mktemp("tables"))
    docs, labels = [], []
    for i in range(900):
        lang, toxic = ("aa", "bb")[i % 2], i % 5 == 0
        words = _prose(rng, lang).split()
        for at in rng.sample(range(len(words)), 4 if toxic else 0):
            words[at] = rng.choice(RUDE)
        docs.append((i, " ".join(words), lang, "web", 0, "extra"))
        labels.append((i, 1, int(toxic)))
    docs[1] = (1, docs[2][1], "aa", "web", 0, "extra")
    docs[3] = (3, f"{docs[3][1]} {PASSAGE}", "bb", "web", 0, "extra")
    docs[4] = (4, f"{docs[4][1]} {SECRET}", "aa", "web", 0, "extra")
    docs += [(900, None, None, None, None, None), (901, "", "aa", "web", 0, "extra"), (902, "?!", None, "web", 2, "extra"), docs[6]]
    labels += [(901, 0, 0), (902, None, None), labels[5]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, _chosen string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE), ("b2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_toxicity_of_documents_that_training_never_saw(spark, folder):
    found = queries.document_toxicity(spark, folder)
    assert [f"{n} {t}" for n, t in found.dtypes] == ["doc_id bigint", "held_out boolean", "score double", "predicted int"]
    rows = found.collect()
    assert len(rows) == 904 and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["predicted"] == (r["doc_id"] % 5 == 0) for r in held) > 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_languages_of_documents_that_training_never_saw(spark, folder):
    rows = queries.document_languages(spark, folder).collect()
    assert len(rows) == 904 and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"] and 4 < r["doc_id"] < 900]
    assert sum(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] for r in held) > 0.95 * len(held)
    assert {r["lang_pred"] for r in rows if r["doc_id"] >= 900} == {"und"}


def test_long_texts_and_repeated_documents_are_bounded_in_training(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert language_id.fit_languages(docs, text_bytes=1).languages == []
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert toxicity.fit_toxicity(docs, labels, text_bytes=1).scores([b"word"])[0] < 0.3


def _ids(rows):
    return {r["doc_id"] for r in rows.select("doc_id").collect()}


def test_every_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = _ids(stages["toxicity"](spark, docs, folder))
    toxic = set(range(0, 900, 5))
    assert len(kept & toxic) < 5 and len(kept - toxic) > 700 and {900, 901} <= kept
    unique = stages["near_duplicates"](spark, docs, folder)
    assert {1, 2} & _ids(unique) == {1} and unique.where("doc_id = 6").count() == 1 and len(_ids(unique)) > 890
    assert _ids(docs) - _ids(stages["decontamination"](spark, docs, folder)) == {3}
    redacted = stages["secrets"](spark, docs, folder)
    changed = redacted.join(docs.select("doc_id", F.col("text").alias("before")), "doc_id").where("text <> before").collect()
    assert [(r["doc_id"], r["text"]) for r in changed] == [(4, changed[0]["before"].replace(SECRET, "[assign]"))] and changed[0]["n_chars"] == len(changed[0]["text"])
    assert all(stages[name](spark, docs, folder).columns == docs.columns for name in list(stages)[:-1])
    encoded = stages["pieces"](spark, docs, folder)
    assert encoded.columns == [*docs.columns, "piece_ids"] and encoded.where("text <> '' AND size(piece_ids) = 0").count() == 0


def test_the_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    ids = _ids(found)
    assert 3 not in ids and 2 not in ids and {1, 4} <= ids and found.where(F.col("text").contains("hunterhunter")).count() == 0
    assert len(ids) > 690 and len(ids & set(range(0, 900, 5))) < 5
