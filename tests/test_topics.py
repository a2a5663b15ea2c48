"""Themes of articles that the test makes up from two vocabularies."""

import random
from cinelytics.plans import text


def test_every_article_has_a_share_of_every_theme(spark, sf001):
    rows = text.article_topics(spark, sf001).toPandas()
    n_docs = text.article_lines(spark, sf001).where("trim(line) <> ''").select("doc_id").distinct().count()
    assert len(rows) == 10 * n_docs and (rows.groupby("doc_id")["share"].sum().round(6).isin([0, 1])).all()
    assert rows.groupby("topic")["words"].nunique().eq(1).all()
