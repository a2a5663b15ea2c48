"""Order-dependent operators that stay distributed: prefix offsets, dense indexes and
the k smallest rows by a hash.

A global ``row_number()`` or a per-key window over a hot key puts every row in one task.
These helpers cut the order into blocks or ranges first: their work is spread over the
cluster, and only one small row per block or range meets in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import materialize

DEFAULT_BLOCK = 1 << 14


def prefix_offsets(df: DataFrame, order_col: str, count_col: str | list[str], out_col: str | list[str] = "offset",
                   segment_cols: tuple[str, ...] = (), block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``out_col``: the sum of ``count_col`` over earlier rows of the same segment.

    Several counts may be summed together. Rows are ordered by ``order_col`` (a whole number, unique within a segment).
    The result is exact and independent of partitioning.
    """
    counts, outs = ([x] if isinstance(x, str) else x for x in (count_col, out_col))
    seg = list(segment_cols)
    with_blk = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))

    def before(sums: str, *partition: str) -> Column:
        window = Window.partitionBy(*partition or [F.lit(0)]).orderBy("_blk" if sums.startswith("_bsum") else order_col)
        return F.coalesce(F.sum(sums).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")

    block_sums = with_blk.groupBy(*seg, "_blk").agg(*[F.sum(c).alias(f"_bsum{i}") for i, c in enumerate(counts)])
    block_offsets = block_sums.select(*seg, "_blk", *[before(f"_bsum{i}", *seg).alias(f"_boff{i}") for i in range(len(counts))])
    within = with_blk.withColumns({f"_woff{i}": before(c, *seg, "_blk") for i, c in enumerate(counts)})
    joined = within.join(block_offsets, [*seg, "_blk"])
    return joined.select(*df.columns, *[(F.col(f"_boff{i}") + F.col(f"_woff{i}")).alias(out) for i, out in enumerate(outs)])


def sorted_ranges(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Rows in global order: each partition has a range of ``keys``, all of about the same number of rows."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def number_rows(df: DataFrame, order: list[str | Column], out_col: str = "idx", segment_cols: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``out_col``: each row's 0-based position in ``order``, within its segment if ``segment_cols`` are given.

    Rows are split into ranges of the whole sort key and sorted within them, so neither sparse keys nor a common
    beginning gather rows in one task. The sorted rows are written once. A row's position is its place in its
    range plus the number of rows in earlier ranges, of which there is one small row per range and segment.
    ``order`` must tell all rows of a segment apart, and segments aren't null.
    """
    placed = sorted_ranges(df, [*segment_cols, *order]).withColumn("_at", F.monotonically_increasing_id())
    stored = materialize(placed, df.sparkSession, "numbered-rows")
    part = F.shiftright("_at", 33).alias("_part")  # where the id holds the number of the partition
    ranges = stored.groupBy(*segment_cols, part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*segment_cols or [F.lit(0)]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*segment_cols, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    joined = stored.withColumn("_part", part).join(starts, [*segment_cols, "_part"])
    return joined.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out_col))


def dense_index(df: DataFrame, order_col: str, out_col: str = "idx") -> DataFrame:
    """Adds a dense 0-based index in ascending ``order_col`` order (values must be unique)."""
    return number_rows(df, [order_col], out_col)


def smallest_k(df: DataFrame, k: int, hash_col: str, tie_cols: list[str], hash_bits: int = 32,
               coarse_bits: int = 16) -> DataFrame:
    """The ``k`` rows with the smallest ``(hash_col, *tie_cols)``.

    ``hash_col`` is a uniform non-negative hash below ``2**hash_bits``. Rows are counted
    per coarse hash bucket (at most ``2**coarse_bits`` small rows), the bucket where the
    running count reaches ``k`` is found, and only that bucket is ranked row by row. No
    task ever holds more than one bucket, however large ``k`` is. Two scalars reach the
    driver: the cut bucket and the number of rows still needed from it.
    """
    if k <= 0:
        return df.limit(0)
    with_coarse = df.withColumn("_coarse", F.shiftright(F.col(hash_col), hash_bits - coarse_bits))
    counts = with_coarse.groupBy("_coarse").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        counts.withColumn("_cum", F.sum("_cnt").over(running))
        .where(F.col("_cum") >= k)
        .orderBy("_coarse")
        .select("_coarse", (F.lit(k) - (F.col("_cum") - F.col("_cnt"))).alias("_need"))
        .first()
    )
    if cut is None:  # fewer than k rows in total: every row is taken
        return df
    below = with_coarse.where(F.col("_coarse") < cut["_coarse"])
    order = Window.partitionBy("_coarse").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    at = (
        with_coarse.where(F.col("_coarse") == cut["_coarse"])
        .withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= cut["_need"])
        .drop("_r")
    )
    return below.unionByName(at).drop("_coarse")


def hash_order_positions(df: DataFrame, segment_cols: list[str], hash_col: str, tie_col: str,
                         out_col: str = "pos", hash_bits: int = 32, coarse_bits: int = 16) -> DataFrame:
    """Adds ``out_col``: the 0-based position of each row within its segment when rows are
    ordered by ``(hash_col, tie_col)``.

    ``hash_col`` is a uniform hash below ``2**hash_bits``; rows are grouped by its top
    ``coarse_bits`` bits, per-bucket counts give each bucket's first position, and rows
    are numbered only within their bucket.
    """
    seg = [F.col(c) for c in segment_cols]
    with_blk = df.withColumn("_blk", F.shiftright(F.col(hash_col), hash_bits - coarse_bits))
    counts = with_blk.groupBy(*segment_cols, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    starts = counts.select(
        *segment_cols, "_blk",
        F.coalesce(
            F.sum("_cnt").over(Window.partitionBy(*seg).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    within = with_blk.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*seg, F.col("_blk")).orderBy(F.col(hash_col), F.col(tie_col))) - 1
    )
    return (
        within.join(starts, [*segment_cols, "_blk"])
        .withColumn(out_col, (F.col("_start") + F.col("_r")).cast("long"))
        .drop("_blk", "_start", "_r")
    )
