"""Collocations, concept mentions and repaired credits on small rows made up for the tests."""

import math
import re

import pytest

from cinelytics.operators import collocations, graph, lexicon
from cinelytics.plans import graph as graph_plans
from cinelytics.session import materialize


def test_neighbours_cross_line_ends_but_not_articles(spark):
    lines = [(1, 1, "a", "Red  Carpet"), (1, 2, "b", "  "), (1, 5, "b", "night, red"), (1, 6, "a", "carpet"), (2, 1, "b", "night")]
    rows = spark.createDataFrame(lines, "doc_id long, line_no long, source string, line string")
    found = sorted(map(tuple, collocations.neighbouring_tokens(rows).collect()))
    assert found == [(1, ",", "red"), (1, "carpet", "night"), (1, "night", ","), (1, "red", "carpet"), (1, "red", "carpet")]
    stops = spark.createDataFrame([("night",)], "word string")
    assert list(map(tuple, collocations.word_pair_counts(rows, stops).collect())) == [("a", "red", "carpet", 2)]


def test_neighbours_skip_missing_lines_and_split_text_once(spark):
    lines = [(1, 1, "Dark"), (1, 2, None), (1, 3, ""), (1, 20000, "NİGHT"), (1, 40000, "fell"), (None, 1, "a b"), (2, None, "c d"), (2, 1, "alone")]
    found = collocations.neighbouring_tokens(spark.createDataFrame(lines, "doc_id long, line_no long, line string"))
    assert {tuple(r) for r in found.collect()} == {(1, "dark", "night"), (1, "night", "fell"), (None, "a", "b"), (2, "c", "d")}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1


def test_scores_come_from_the_words_without_more_scans_of_the_pairs(spark):
    rows = [("a", "x", "y", 3), ("a", "y", "z", 1), (None, "x", "y", 5)]
    found = collocations.collocations(materialize(spark.createDataFrame(rows, "source string, word_1 string, word_2 string, n long"), spark, "pairs"))
    assert [(r.source, r.word_1, r.word_2, r.n) for r in found.collect()] == [("a", "x", "y", 3)]
    assert len(re.findall(r"Relation \[source#\d+,word_1#", found._jdf.queryExecution().optimizedPlan().toString())) == 1


def test_best_pairs_leave_out_chance_and_single_pairs(spark):
    counts = [("a", "new", "york", 50), ("a", "new", "film", 5), ("a", "old", "film", 40), ("a", "one", "off", 1), ("b", "x", "y", 3)]
    rows = collocations.collocations(spark.createDataFrame(counts, "source string, word_1 string, word_2 string, n long"), k=2).collect()
    assert [(r.source, r["rank"], r.word_1, r.word_2) for r in rows] == [("a", 1, "new", "york"), ("a", 2, "old", "film")]
    n, a, b, t = 50, 55, 50, 96
    cells = [(n, a * b), (a - n, a * (t - b)), (t - a - b + n, (t - a) * (t - b))]
    assert rows[0].score == pytest.approx(2 * sum(o * math.log(o * t / e) for o, e in cells))


def test_concepts_cover_circles_and_shared_senses_once(spark):
    senses = [(1, ["Thing"], [2, 3, 99]), (2, ["dog", "Hound"], [4]), (3, ["pet", "dog"], [4]), (4, ["pup"], [2]), (5, ["idea"], [])]
    words = spark.createDataFrame([("dog", 5), ("pup", 2), ("thing", 1), ("else", 9)], "word string, n long")
    found = lexicon.concept_mentions(words, spark.createDataFrame(senses, "synset_id long, lemmas array<string>, hyponym_ids array<long>"))
    assert sorted(map(tuple, found.collect())) == [(1, 4, 3, 8), (2, 2, 2, 7), (3, 3, 2, 7), (4, 2, 2, 7), (5, 1, 0, 0)]


def test_credits_are_mended_only_where_one_film_and_person_fit(spark):
    films = spark.createDataFrame([("Dawn", 2000), ("Dawn", None), ("Dusk", 2000), ("Dusk", 2002), ("NOON", 1990), ("Noon", 1991)], "title string, year int")
    people = spark.createDataFrame([("Ann Ray", "actor"), ("Bo Li", "director"), ("BO LI", "director"), ("Cy", "director")], "name string, kind string")
    credits = [("ACTS_IN", " ann ray", "dawn ", 1999), ("ACTS_IN", "Ann Ray", "noon", 1990), ("ACTS_IN", "nobody", "Dawn", 2000), ("DIRECTOR_OF", "cy", "Dawn", 2001),
               ("DIRECTOR_OF", "Cy", "Dusk", 2001), ("DIRECTOR_OF", "Cy", "dusk", 2002), ("DIRECTOR_OF", "bo li", "Dawn", 2000), ("DIRECTOR_OF", "Bo Li", "Dusk", 2003)]
    found = graph.credit_repairs(spark.createDataFrame(credits, "type string, name string, title string, year int"), graph.nodes_table(films, people))
    assert {tuple(r) for r in found.collect()} == {
        ("ACTS_IN", " ann ray", "dawn ", 1999, "Ann Ray", "Dawn", 2000), ("ACTS_IN", " ann ray", "dawn ", 1999, "Ann Ray", "Dawn", None),
        ("DIRECTOR_OF", "cy", "Dawn", 2001, "Cy", "Dawn", 2000), ("DIRECTOR_OF", "Cy", "dusk", 2002, "Cy", "Dusk", 2002),
        ("DIRECTOR_OF", "Bo Li", "Dusk", 2003, "Bo Li", "Dusk", 2002)}


def test_repairs_add_the_edges_of_every_mended_row(spark, sf01):
    folder = graph_plans.store_graph(spark, sf01)
    before = graph_plans.stored_edges(spark, folder).count()
    repairs = {tuple(r[:4]): r for r in graph_plans.repair_graph(spark, sf01, folder).where("type = 'DIRECTOR_OF'").collect()}
    rows = [r for r in spark.read.parquet(f"{sf01}/director_of.parquet").collect() if ("DIRECTOR_OF", r.name, r.title, r.year) in repairs]
    acting = graph_plans.stored_edges(spark, folder).where("type = 'ACTS_IN'").count()
    directing = graph_plans.stored_edges(spark, folder).where("type = 'DIRECTOR_OF'").count()
    old = graph_plans.film_graph_import(spark, sf01).groupBy("type").count().collect()
    old = {r["type"]: r["count"] for r in old}
    assert rows and directing == old["DIRECTOR_OF"] + len(rows) and acting > old["ACTS_IN"] and before == sum(old.values())
