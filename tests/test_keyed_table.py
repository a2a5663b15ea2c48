"""Merges into tables with one row per key. All rows are made up for the tests."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cinelytics.plans import text
from cinelytics.session import new_work_dir
from cinelytics.sources.keyed_table import KeyedTable, replaced
from cinelytics.streaming import lines as streaming

SCHEMA = "k long, v string"


def _table(spark, path):
    return KeyedTable(spark, path, SCHEMA, part_by=["k"], parts=8)


def _replace(rows, changes):
    return replaced(rows, changes, ["k"])


def _rows(table):
    return sorted((r["k"], r["v"]) for r in table.read().collect())


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_merge_replaces_rows_and_rewrites_only_their_parts(spark):
    path = new_work_dir(spark, "keyed")
    table = _table(spark, path)
    assert _rows(table) == []
    table.merge(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")), _replace)
    before = dict(table.current)
    changes = spark.createDataFrame([(3, "new"), (100, "new"), (None, "no key")], SCHEMA)
    touched = table.parts_of(changes)
    table.merge(changes, _replace)
    expected = [(i, "new" if i in (3, 100) else "old") for i in range(101)]
    found = {(r["k"], r["v"]) for r in _table(spark, path).read().collect()}
    assert found == {*expected, (None, "no key")}
    assert {p for p, v in table.current.items() if before.get(p) != v} == touched and len(touched) < 8


def test_a_repeated_batch_changes_nothing(spark):
    path = new_work_dir(spark, "keyed")

    def add(rows, changes):
        return rows.union(changes).groupBy("k").agg(F.concat_ws("+", F.sort_array(F.collect_list("v"))).alias("v"))

    one = spark.createDataFrame([(1, "a")], SCHEMA)
    _table(spark, path).merge(one, add, batch="first")
    _table(spark, path).merge(one, add, batch="first")
    assert _rows(_table(spark, path)) == [(1, "a")]
    _table(spark, path).merge(one, add, batch="second")
    assert _rows(_table(spark, path)) == [(1, "a+a")]


def test_an_interrupted_merge_is_not_seen(spark):
    path = new_work_dir(spark, "keyed")
    table = _table(spark, path)
    table.merge(spark.createDataFrame([(1, "a")], SCHEMA), _replace)

    def stop(*args):
        raise InterruptedError

    table._switch = stop
    with pytest.raises(InterruptedError):
        table.merge(spark.createDataFrame([(1, "b"), (2, "b")], SCHEMA), _replace)
    assert _rows(_table(spark, path)) == [(1, "a")]
    _table(spark, path).merge(spark.createDataFrame([(2, "c")], SCHEMA), _replace)
    assert _rows(_table(spark, path)) == [(1, "a"), (2, "c")]


def test_old_files_of_a_run_are_removed_one_merge_later(spark):
    path = new_work_dir(spark, "keyed")
    table = _table(spark, path)
    for i in range(4):
        table.merge(spark.createDataFrame([(1, str(i))], SCHEMA), _replace)
    assert _rows(table) == [(1, "3")] and len(_files(f"{path}/rows")) == 2
    kept = _files(f"{path}/rows")
    _table(spark, path).merge(spark.createDataFrame([(1, "4")], SCHEMA), _replace)
    assert kept < _files(f"{path}/rows")  # another run's files stay


def test_rows_that_vanish_leave_their_part_empty(spark):
    table = _table(spark, new_work_dir(spark, "keyed"))
    table.merge(spark.createDataFrame([(1, "a")], SCHEMA), _replace)
    table.merge(spark.createDataFrame([(1, "a")], SCHEMA), lambda rows, changes: rows.where("false"))
    assert _rows(table) == [] and _rows(_table(spark, table.path)) == []


def _delivery(doc, line, words, day):
    return doc, line, "wiki", words, datetime(2017, 1, day)


def test_articles_are_replaced_when_lines_arrive(spark):
    target = new_work_dir(spark, "articles")

    def deliver(*rows):
        text.update_documents(spark, spark.createDataFrame(rows, streaming.LINE_COLUMNS), target)
        return {r["doc_id"]: (r["text"], r["n_lines"], r["last_fetched_at"].day) for r in text.document_table(spark, target).read().collect()}

    assert deliver(_delivery(1, 1, "a", 1), _delivery(1, 3, "c", 2), _delivery(2, 1, "x", 5)) == {1: ("a\nc", 2, 2), 2: ("x", 1, 5)}
    assert deliver(_delivery(1, 3, "C", 3), _delivery(2, 1, "older", 4)) == {1: ("a\nC", 2, 3), 2: ("x", 1, 5)}
    found = deliver(_delivery(1, 2, "b", 1), _delivery(3, 1, "", 1))
    assert found == {1: ("a\nb\nC", 3, 3), 2: ("x", 1, 5), 3: ("", 1, 1)}


def test_assembled_articles_are_not_kept_in_memory(spark, monkeypatch):
    kept, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *args: kept.append(self.columns) or persist(self, *args))
    target = new_work_dir(spark, "articles")
    text.update_documents(spark, spark.createDataFrame([_delivery(1, n, "a" * n, 1) for n in range(3)], streaming.LINE_COLUMNS), target)
    assert text.document_table(spark, target).read().first()["text"] == "\na\naa"
    assert kept and not any("text" in columns for columns in kept)


def test_word_count_changes_follow_revisions(spark):
    rows = spark.createDataFrame([_delivery(1, 1, "a b", 2), _delivery(1, 2, "c", 2)], streaming.LINE_COLUMNS)
    deliveries = spark.createDataFrame([_delivery(1, 1, "A d", 3), _delivery(1, 2, "older", 1), _delivery(1, 3, "new the", 1), _delivery(1, 3, "new the", 1)], streaming.LINE_COLUMNS)
    found = streaming.word_count_changes(rows, deliveries, spark.createDataFrame([("the",)], "word string"))
    assert {(r["word"], r["n"]) for r in found.collect()} == {("b", -1), ("d", 1), ("new", 1)}
