"""Edge cases on small rows built here: an empty file, a made-up lexicon, extreme logits."""

import numpy as np

from cinelytics.operators import lexicon
from cinelytics.sources.records import parse_cars, parse_staff


def test_empty_files_parse_to_empty_tables(spark):
    empty = spark.createDataFrame([], "line_no long, line string")
    for parse in (parse_staff, parse_cars):
        ok, bad = parse(empty)
        assert ok.count() == 0 and bad.count() == 0


def _synsets(spark):
    # Invented senses: "star" is a lemma of two senses (once capitalised), sense 3 has no
    # hyponyms, sense 1 lists hyponym 2 twice and a missing id 99.
    return spark.createDataFrame([
        (1, ["star", "lead", "principal"], [2, 2, 99]),
        (2, ["extra", "walk_on"], []),
        (3, ["Star", "sun"], []),
        (4, ["film"], [3]),
    ], "synset_id long, lemmas array<string>, hyponym_ids array<bigint>")


def test_lexicon_counts_keep_duplicates_and_zeros(spark):
    words = spark.createDataFrame([("star",), ("film",), ("unknown",)], "word string")
    got = {r.word: (r.synonyms, r.hyponyms) for r in lexicon.word_sense_counts(words, _synsets(spark)).collect()}
    assert got == {"star": (5, 4), "film": (1, 2), "unknown": (0, 0)}
    lists = sorted((r.word, r.synset_id, tuple(r.lemmas)) for r in lexicon.synonym_lists(words, _synsets(spark)).collect())
    assert lists == [("film", 4, ("film",)), ("star", 1, ("star", "lead", "principal")), ("star", 3, ("Star", "sun"))]
    hyps = sorted((r.word, r.synset_id, r.pos, r.hyponym_id) for r in lexicon.hyponym_lists(words, _synsets(spark)).collect())
    assert hyps == [("film", 4, 0, 3), ("star", 1, 0, 2), ("star", 1, 1, 2)]
