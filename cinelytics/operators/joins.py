"""Join helpers.

``bounded_broadcast`` broadcasts a side only after counting it: a side that is small by
its nature (a stop list, a dictionary) is checked, and one that turns out larger is left
to the planner, which then picks a shuffled join. ``grown`` keeps a side that grows with the
data from being broadcast. ``unmatched`` is an anti join on several keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def grown(df: DataFrame) -> DataFrame:
    """``df`` for joins that shuffle both sides.

    A broadcast passes through the driver whole, and is chosen by the size of compressed files, which is far below that of
    the rows.
    """
    return df.hint("merge")


def unmatched(rows: DataFrame, **references: DataFrame) -> DataFrame:
    """Rows that lack a match in at least one reference.

    The columns of a reference are its key, and are among those of ``rows``. Each reference adds a boolean column of its
    name that is true where the row's key is missing from it. Keys must be equal; one with a null matches nothing.
    """
    found = rows
    for name, reference in references.items():
        known = grown(reference.distinct().withColumn(name, F.lit(False)))
        found = found.join(known, reference.columns, "left").withColumn(name, F.col(name).isNull())
    return found.where(" OR ".join(references)).select(*rows.columns, *references)
