"""Chunked sequential training, network gradients, accuracy laws and plan shape."""

import os
import tempfile

import numpy as np
from cinelytics.plans import graph, text, vectors


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_graph_and_vector_plans_stay_in_the_jvm(spark, sf01):
    for job in (text.top_words, text.document_word_tokens, text.keyword_concordance, text.term_frequency,
                graph.anchor_actor_report, vectors.vector_pair_stats):
        plan = _plan(job(spark, sf01))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_top_words_limits_per_group_before_the_shuffle_and_prunes_columns(spark, sf01):
    df = text.top_words(spark, sf01)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    scan = [line for line in plan.splitlines() if "article_lines" in line and "ReadSchema" in line]
    assert scan and all("struct<doc_id:bigint,line_no:bigint,source:string,line:string,fetched_at:timestamp>" in s
                        for s in scan)
