"""Tables of vectors as integers of one length, and their rows as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.vector_search import integer_vector

#: Integers beyond this are set to it, so that squared distances stay whole 64-bit numbers.
LIMIT = 1 << 24


def limited_vector(vector: Column, scale: int) -> Column:
    """floor(``scale`` * x) of every component, as 32-bit integers; null for vectors with null or non-finite components."""
    return F.transform(integer_vector(vector, scale), lambda v: F.greatest(F.least(v, F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the longer of two equally common ones; 0 if there are none."""
    sizes = vectors.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sizes["size"] if sizes else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The lists of an Arrow column, which have ``length`` values each, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
