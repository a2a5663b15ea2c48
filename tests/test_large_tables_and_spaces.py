"""Draws from tables of any size, and white space beyond ASCII."""

from cinelytics.functions.text import word_tokens
from cinelytics.operators.corpus import stop_words


def test_unicode_white_space_separates_words(spark):
    row = spark.createDataFrame([("a b　c!",)], "line string").select(word_tokens("line").alias("t")).first()
    assert row.t == ["a", "b", "c", "!"]
    assert [r.word for r in stop_words(spark.createDataFrame([(" The　",)], "word string")).collect()] == ["the"]
