"""Acceptance and parse trees of lines under a small, non-recursive grammar.

A grammar without recursion derives a finite set of tag sequences. The set is expanded
once into a table of (tag sequence, tree template) rows; each line's tokens are tagged
with a lookup, the tag string is equi-joined to that table, and the template is filled
with the line's words. Every line is handled independently, with built-in expressions.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.text import word_tokens

# Productions, as (non-terminal, alternatives); each alternative is a list of symbols.
GRAMMAR_RULES = {
    "S": [["S1", "C", "S1"]],
    "S1": [["VP", "NP"], ["VP", "NP", "PP"]],
    "VP": [["V"], ["C", "V"]],
    "NP": [["Det", "N", "P", "Det", "N"], ["Det", "AP", "N"]],
    "PP": [["P", "Det", "Adj", "N"]],
    "AP": [["Adj", "C", "Adj"]],
}

# The word classes (pre-terminals) and their words; matching is exact and case-sensitive.
GRAMMAR_WORDS = {
    "N": ["step", "work", "results", "document"],
    "Adj": ["intermediate", "final", "Word"],
    "Det": ["every", "your", "all", "a"],
    "V": ["Describe", "present"],
    "P": ["of", "in"],
    "C": ["and"],
}

SLOT = "\u0000"


def _expand(symbol: str, rules: dict, words: dict) -> list[tuple[list[str], str]]:
    """All (tags, template) derivations of ``symbol``; a template holds one SLOT per word."""
    if symbol in words:
        return [([symbol], f"({symbol} {SLOT})")]
    out = []
    for alternative in rules[symbol]:
        for parts in product(*[_expand(s, rules, words) for s in alternative]):
            tags = [t for p in parts for t in p[0]]
            out.append((tags, f"({symbol} " + " ".join(p[1] for p in parts) + ")"))
    return out


def pattern_table(spark: SparkSession, rules: dict = GRAMMAR_RULES, words: dict = GRAMMAR_WORDS,
                  start: str = "S") -> DataFrame:
    """(tags, pieces): one row per derivable tag sequence; ``pieces`` are the template's
    text pieces between the word slots (one more piece than words).

    Raises when a tag sequence has two derivations, since a line must have one tree.
    """
    derivations = _expand(start, rules, words)
    seen: dict[str, list[str]] = {}
    for tags, template in derivations:
        key = " ".join(tags)
        if key in seen:
            raise ValueError(f"ambiguous grammar: {key}")
        seen[key] = template.split(SLOT)
    return spark.createDataFrame(sorted(seen.items()), "tags string, pieces array<string>")


def tag_map(words: dict = GRAMMAR_WORDS) -> F.Column:
    """Literal map from word to word class."""
    pairs = [x for cls, ws in words.items() for w in ws for x in (F.lit(w), F.lit(cls))]
    return F.create_map(*pairs)


def parse_lines(current: DataFrame, patterns: DataFrame, words: dict = GRAMMAR_WORDS) -> DataFrame:
    """(doc_id, line_no, tags, tree) for every line whose token sequence the grammar derives."""
    lookup = tag_map(words)
    tagged = current.select(
        "doc_id", "line_no", word_tokens("line").alias("_tok")
    ).withColumn("_tags", F.transform("_tok", lambda t: F.try_element_at(lookup, t)))
    complete = tagged.where(
        (F.size("_tok") > 0) & F.forall("_tags", lambda t: t.isNotNull())
    ).withColumn("tags", F.array_join("_tags", " "))
    matched = complete.join(F.broadcast(patterns), "tags")
    filled = F.zip_with(F.slice("pieces", 1, F.size("_tok")), "_tok", lambda p, w: F.concat(p, w))
    tree = F.concat(F.array_join(filled, ""), F.element_at("pieces", -1))
    return matched.select("doc_id", "line_no", "tags", tree.alias("tree"))
