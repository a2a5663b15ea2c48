"""Column expressions for all matches of a regular expression, with their positions in characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: Column, group: Column | int = 0) -> Column:
    """Leftmost, non-overlapping matches as an array of ``(start, stop, value)``.

    ``start`` and ``stop`` (exclusive) count code points from 0; ``value`` is the text of ``group``. The pattern must
    not match an empty text. Null texts give null.
    """
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"), whole.alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(group) if isinstance(group, int) else group).alias("value"))
    none = F.array().cast("array<struct<start:int,stop:int,value:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        stop = start + F.length(part["hit"])
        one = F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"))
        return F.struct(stop.alias("at"), F.array_append(done["found"], one).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add)["found"]
