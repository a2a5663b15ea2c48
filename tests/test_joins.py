"""The anti join on several keys, on rows made up for the test."""

from cinelytics.operators.joins import unmatched


def test_missing_keys_are_named(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("b", 1, "y"), ("c", None, "y"), (None, 1, "z"), ("b", 9, "z"), ("b", 9, "z")], "name string, year int, more string")
    names = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "name string")
    years = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "year int, name string")
    found = unmatched(rows, no_name=names, no_year=years)
    assert found.columns == ["name", "year", "more", "no_name", "no_year"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", 2, "x", False, True), ("c", None, "y", True, True), (None, 1, "z", True, True), ("b", 9, "z", False, True), ("b", 9, "z", False, True)], key=str)


def test_growing_sides_are_not_broadcast(spark):
    names = spark.createDataFrame([("a",), ("b",)], "name string")
    found = unmatched(spark.createDataFrame([("a",), ("c",)], "name string"), missing=names)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("c", True)]
