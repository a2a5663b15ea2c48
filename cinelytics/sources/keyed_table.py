"""Tables that hold one row per key and take changes in place.

Rows lie in parts, by a hash of some of their columns. A merge reads and rewrites only the parts that its changes belong
to. New files are written beside the old ones, and a small index names the folder that holds each part. The table changes
when the next index appears, so readers see a merge whole or not at all, and one that is interrupted can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a new table. Merges rewrite whole parts, so more of them make small changes cheaper.
PARTS = 32

_INDEX = "version long, part int, rows_version long, parts int, batch string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark can open."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replaced(rows: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with those of ``changes`` in place of the ones with the same key."""
    return rows.join(changes.select(*key), key, "left_anti").select(*rows.columns).unionByName(changes.select(*rows.columns))


class KeyedTable:
    """The table at ``path``, which is made by its first merge. One process may write to it at a time.

    ``part_by`` names the columns whose hash decides on a row's part: all or some of the key. A part may be of any
    size, as it is read and written by many tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part_by: list[str], parts: int = PARTS) -> None:
        self.spark, self.path, self.schema, self.part_by = spark, path.rstrip("/"), schema, part_by
        self.version, self.batch, self.parts, self.current = 0, None, parts, {}
        if path_exists(spark, f"{self.path}/index"):
            index = spark.read.schema(_INDEX).parquet(f"{self.path}/index")
            newest = index.join(index.agg(F.max("version").alias("version")), "version").collect()
            for row in newest:
                self.version, self.batch, self.parts = row["version"], row["batch"], row["parts"]
                if row["part"] is not None:  # an empty table has an index too
                    self.current[row["part"]] = row["rows_version"]
        self._own: set[int] = set()
        self._outdated: list[str] = []

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.part_by), F.lit(self.parts)).cast("int")

    def _folder(self, part: int) -> str:
        return f"{self.path}/rows/version={self.current[part]}/part={part}"

    def read(self, parts: set[int] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        folders = [self._folder(p) for p in sorted(self.current) if parts is None or p in parts]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def parts_of(self, rows: DataFrame) -> set[int]:
        """The parts to which ``rows`` belong."""
        return {r["part"] for r in rows.select(self.part().alias("part")).distinct().collect()}

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], batch: str | None = None,
              keep: bool = True) -> None:
        """Rewrites the parts of ``changes`` as ``combine(their rows, changes)``, which must give one row per key.

        The changes are kept in memory meanwhile, or else computed again for each use. That suits rows with very long
        values, if their keys can be found without these: memory holds such a value several times over.

        ``batch`` names the changes. If the last merge had the same name, nothing happens, so a stream may repeat
        the batch at which it was stopped.
        """
        if batch is not None and batch == self.batch:
            return
        if keep:
            changes = changes.persist()
        touched = self.parts_of(changes)
        if touched:
            rows = combine(self.read(touched), changes).withColumn("part", self.part())
            rows.hint("rebalance", F.col("part")).write.partitionBy("part").mode("overwrite").parquet(f"{self.path}/rows/version={self.version + 1}")
        if keep:
            changes.unpersist()
        self._switch(touched, batch)

    def _switch(self, touched: set[int], batch: str | None) -> None:
        """Makes the new files of the touched parts the current ones."""
        before = [(self._folder(p), self.current[p]) for p in touched if p in self.current]
        before.append((f"{self.path}/index/version={self.version}", self.version))
        self.version += 1
        written = {p for p in touched if path_exists(self.spark, f"{self.path}/rows/version={self.version}/part={p}")}
        self.current = {p: v for p, v in self.current.items() if p not in touched} | dict.fromkeys(written, self.version)
        self.batch = batch
        places = F.map_from_arrays(F.lit(list(self.current)).cast("array<int>"), F.lit(list(self.current.values())).cast("array<long>"))
        index = self.spark.range(1).select(F.explode_outer(places).alias("part", "rows_version"), F.lit(self.parts).alias("parts"), F.lit(batch).cast("string").alias("batch"))
        index.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/version={self.version}")
        self._remove_outdated([folder for folder, version in before if version in self._own])
        self._own.add(self.version)

    def _remove_outdated(self, folders: list[str]) -> None:
        """Removes folders that this object wrote and that were outdated one merge ago, when readers may still have used them."""
        for folder in self._outdated:
            p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        self._outdated = folders
