"""Graph CSV round trips and record parsing on small rows built here (invented names and lines)."""

import os
import tempfile

from pyspark.sql import functions as F

from cinelytics.operators import graph
from cinelytics.plans.graph import _bag_compare
from cinelytics.sources.graph_csv import read_graph_csv, write_graph_csv
from cinelytics.sources.records import parse_cars, parse_staff


def _graph(spark):
    films = spark.createDataFrame([
        ("Night, Day", 1990), ("Night, Day", 2010), ('The "Quote"', None), ("Line\nBreak", 2001), ("", 1999),
        ("Night, Day", 1990),
    ], "title string, year int")
    people = spark.createDataFrame([
        ("Ann Lee", "actor"), (" Ann Lee", "actor"), ("Bo", "actor"), ("Bo", "director"), ("Cy", "director"),
        ("Idle", "actor"),
    ], "name string, kind string")
    acts = spark.createDataFrame([
        ("Ann Lee", None, 1990, "Night, Day"), ("Ann Lee", "Hero", 1990, "Night, Day"),
        ("Ann Lee", "Hero", 1990, "Night, Day"), ("Bo", " role ", 2001, "Line\nBreak"),
        ("Nobody", "x", 1990, "Night, Day"), ("Bo", "y", 1, "Missing"), (" Ann Lee", "", 0, 'The "Quote"'),
    ], "name string, role string, year int, title string")
    directs = spark.createDataFrame([
        ("Cy", 1990, "Night, Day"), ("Cy", 1991, "Night, Day"), ("Bo", 2001, "Line\nBreak"),
    ], "name string, year int, title string")
    nodes = graph.nodes_table(films, people)
    return nodes, graph.build_edges(nodes, acts, directs)


def test_nodes_are_distinct_by_natural_key(spark):
    nodes, _ = _graph(spark)
    counts = {r.label: r.n for r in nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"Movie": 5, "Actor": 4, "Director": 2}


def test_edges_follow_matching_rules_and_count_drops(spark):
    _, built = _graph(spark)
    acting = built.edges.where(F.col("type") == "ACTS_IN")
    assert acting.where(F.col("person") == "Ann Lee").count() == 6  # three credits x two films titled "Night, Day"
    assert acting.where((F.col("person") == " Ann Lee") & F.col("year").isNull()).count() == 1
    assert built.edges.where(F.col("type") == "DIRECTOR_OF").count() == 2
    dropped = {r.type: r.n for r in built.dropped.collect()}
    assert dropped == {"ACTS_IN": 2, "DIRECTOR_OF": 1}


def test_csv_round_trip_keeps_quotes_commas_breaks_nulls_and_spaces(spark):
    nodes, built = _graph(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    write_graph_csv(nodes, built.edges, folder)
    rec = read_graph_csv(spark, folder)
    movies = rec["movies"]
    checks = [
        _bag_compare("Movie", graph.nodes_of(nodes, "Movie"), movies),
        _bag_compare("Actor", graph.nodes_of(nodes, "Actor"), rec["actors"]),
        _bag_compare("ACTS_IN", built.edges.where(F.col("type") == "ACTS_IN"),
                     graph.acts_in_edges(rec["acts_in"], rec["actors"], movies, by_year=True)),
        _bag_compare("DIRECTOR_OF", built.edges.where(F.col("type") == "DIRECTOR_OF"),
                     graph.director_of_edges(rec["director_of"], rec["directors"], movies, null_safe_year=True)),
    ]
    for c in checks:
        r = c.first()
        assert r.same and r.n_before == r.n_after, r
    roles = {r.role for r in rec["acts_in"].collect()}
    assert {None, "", " role ", "Hero"} <= roles


def test_separation_degrees_by_breadth_first_search(spark):
    edges = spark.createDataFrame([
        ("ACTS_IN", "K", "f1", 1, None), ("ACTS_IN", "A", "f1", 1, None), ("ACTS_IN", "A", "f2", 2, None),
        ("ACTS_IN", "B", "f2", 2, None), ("ACTS_IN", "B", "f3", None, None), ("ACTS_IN", "C", "f3", None, None),
        ("ACTS_IN", "K", "f4", 4, None), ("ACTS_IN", "C", "f4", 4, None), ("ACTS_IN", "Z", "f9", 9, None),
        ("ACTS_IN", "Y", "f3", 3, None),
    ], "type string, person string, title string, year int, role string")
    actors = spark.createDataFrame([(n,) for n in "KABCZYN"], "name string")

    def degrees(anchor):
        folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bfs")
        return {r.name: r.degree for r in graph.separation_degrees(spark, actors, edges, anchor, folder).collect()}

    assert degrees("K") == {"K": 0, "A": 1, "C": 1, "B": 2}
    assert degrees("N") == {"N": 0}  # an actor without credits
    assert degrees("nobody") == {}


def test_staff_lines_typed_and_rejected_with_reasons(spark):
    lines = spark.createDataFrame([
        (1, "Ann, 30, 3500"), (2, "Bo, NA, 4000"), (3, "Cy, 41"), (4, ""), (5, "Di, forty, 10"),
        (6, "Ed, Jr., 30, 10"), (7, "Fay,  45 , 4200.50 , extra"), (8, "Gus, +7, 12.5"),
    ], "line_no long, line string")
    ok, bad = parse_staff(lines)
    got = {r.line_no: (r.name, r.age, r.salary) for r in ok.collect()}
    assert got == {1: ("Ann", 30, 3500.0), 7: ("Fay", 45, 4200.5), 8: ("Gus", 7, 12.5)}
    assert {r.line_no for r in bad.collect()} == {2, 3, 4, 5, 6}


def test_car_lines_typed_with_nulls_for_na(spark):
    lines = spark.createDataFrame([
        (1, "18.0,8,307.0,130.0,3504.,12.0,70,1,chevy malibu"),
        (2, "NA,4, 97.0 ,NA,2130,14.5,70,3, datsun 510 "),
        (3, "15,8,350,165,3693,11.5,70,1"),
        (4, ""),
        (5, "x,8,350,165,3693,11.5,70,1,buick"),
        (6, "15,8.5,350,165,3693,11.5,70,1,buick"),
    ], "line_no long, line string")
    ok, bad = parse_cars(lines)
    rows = {r.line_no: r for r in ok.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].weight == 3504.0 and rows[1].cylinders == 8
    assert rows[2].mpg is None and rows[2].horsepower is None and rows[2].name == "datsun 510"
    assert {r.line_no for r in bad.collect()} == {3, 4, 5, 6}
