"""CSV export and import of the film graph.

Five record sets, each written as CSV with a header line: actors (name), directors
(name), movies (title, year), acts_in (name, role, year, title) and director_of (name,
year, title). A field holding a comma, a double quote or a line break is quoted, with
inner quotes doubled; a null is an empty unquoted field and an empty text is ``""``;
white space is never trimmed. Reading uses explicit types and the same conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAPH_FILES = {
    "actors": "name string",
    "directors": "name string",
    "movies": "title string, year int",
    "acts_in": "name string, role string, year int, title string",
    "director_of": "name string, year int, title string",
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Writing: an empty text is written as a quoted empty field, so it stays apart from null.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# Reading: a quoted empty field first becomes this marker (an unquoted one becomes null),
# and the marker is then turned back into empty text.
EMPTY_MARKER = "\u0001"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARKER}


def graph_records(nodes: DataFrame, edges: DataFrame) -> dict[str, DataFrame]:
    """The five record sets of a graph, keyed by file name."""
    acting = edges.where(F.col("type") == "ACTS_IN")
    directing = edges.where(F.col("type") == "DIRECTOR_OF")
    return {
        "actors": nodes.where(F.col("label") == "Actor").select("name"),
        "directors": nodes.where(F.col("label") == "Director").select("name"),
        "movies": nodes.where(F.col("label") == "Movie").select("title", "year"),
        "acts_in": acting.select(F.col("person").alias("name"), "role", "year", "title"),
        "director_of": directing.select(F.col("person").alias("name"), "year", "title"),
    }


def write_graph_csv(nodes: DataFrame, edges: DataFrame, folder: str) -> None:
    """Writes the five files under ``folder``; fails if any of them already exists."""
    for name, df in graph_records(nodes, edges).items():
        df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(f"{folder}/{name}")


def read_graph_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Reads the five files back with explicit types; quoted values may span lines."""
    out = {}
    for name, schema in GRAPH_FILES.items():
        df = (spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", "true")
              .option("mode", "FAILFAST").csv(f"{folder}/{name}"))
        out[name] = df.select(*[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ])
    return out
