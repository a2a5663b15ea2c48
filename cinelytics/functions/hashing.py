"""Seeded hashing for reproducible sampling, splitting and shuffling.

``seeded_hash`` is the integer value of the first eight hexadecimal digits of the MD5
digest of ``"<seed>:<key>"``. It depends on the key only, never on partitioning or
task order, so samples and splits are the same on one core or a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(*parts: Column | str, seed: int = 42, digits: int = 8) -> Column:
    """MD5-based hash of ``seed:part1:part2...`` as a bigint in [0, 16**digits), for up to 15 digits."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def hash_bucket(*parts: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """``seeded_hash`` modulo ``buckets``, as an int."""
    return (seeded_hash(*parts, seed=seed) % F.lit(buckets)).cast("int")
