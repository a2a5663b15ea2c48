"""Column functions for text: case folding and the two tokenisers.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of the word tokeniser: maximal runs of letters, digits or underscore, or
# maximal runs of other characters that are not white space.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{IsWhite_Space}]+"

# A token made only of letters, digits or underscore.
WORD_ONLY_PATTERN = r"^[\p{L}\p{N}_]+$"

# Characters whose full lower-case mapping differs from the simple one: capital I with
# dot above lower-cases to "i" and capital sigma to "σ" under simple case mapping.
_SIMPLE_FOLD_FROM = "İΣ"
_SIMPLE_FOLD_TO = "iσ"


def fold(col: Column | str) -> Column:
    """Lower case by Unicode simple case mapping (one code point in, one out)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, _SIMPLE_FOLD_FROM, _SIMPLE_FOLD_TO))


def space_tokens(col: Column | str) -> Column:
    """Array of the pieces of a line split at every single space; empty pieces are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def word_tokens(col: Column | str) -> Column:
    """Array of word and punctuation tokens of a text, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(WORD_TOKEN_PATTERN), 0)


def is_word(col: Column | str) -> Column:
    """True for a token made only of letters, digits or underscore."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(WORD_ONLY_PATTERN)
