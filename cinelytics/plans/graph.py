"""Film credit graph jobs: nodes, edge import, CSV export and re-import, anchor reports
and degrees of separation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import graph
from cinelytics.session import materialize, new_work_dir
from cinelytics.sources.graph_csv import read_graph_csv, write_graph_csv
from cinelytics.sources.tables import read_table

ANCHOR_ACTOR = "Kestor Valemund"


def _tables(spark: SparkSession, root: str):
    films = read_table(spark, root, "films", "title", "year")
    people = read_table(spark, root, "people", "name", "kind")
    acts_in = read_table(spark, root, "acts_in", "name", "role", "year", "title")
    director_of = read_table(spark, root, "director_of", "name", "year", "title")
    return films, people, acts_in, director_of


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, graph.EdgeBuild]:
    films, people, acts_in, director_of = _tables(spark, root)
    nodes = graph.nodes_table(films, people)
    return nodes, graph.build_edges(nodes, acts_in, director_of)


def film_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """One node per distinct movie (title, year), actor name and director name."""
    films, people, _, _ = _tables(spark, root)
    return graph.nodes_table(films, people)


def store_graph(spark: SparkSession, root: str) -> str:
    """Writes the vertex table, the edge table and the counts of credit rows that matched no node to a new folder."""
    films, people, acts_in, director_of = _tables(spark, root)
    out = new_work_dir(spark, "film-graph")
    graph.nodes_table(films, people).write.parquet(f"{out}/vertices")
    stored_nodes = spark.read.parquet(f"{out}/vertices")
    built = graph.build_edges(stored_nodes, acts_in, director_of)
    built.edges.write.partitionBy("type").parquet(f"{out}/edges")
    built.dropped.write.parquet(f"{out}/dropped_credits")
    return out


def stored_edges(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/edges").select(*graph.EDGE_COLUMNS)


def film_graph_import(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the graph, and returns its edges."""
    return stored_edges(spark, store_graph(spark, root))


def repair_graph(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Adds the edges of credits that the import dropped to the graph in ``folder``, where their person and film can be told.

    Returns what each such credit was taken to mean.
    """
    films, people, acts_in, director_of = _tables(spark, root)
    credits = graph.unmatched_credits(films, people, acts_in, director_of).select("type", "name", "title", "year")
    repairs = graph.credit_repairs(materialize(credits, spark, "dropped-credits"), spark.read.parquet(f"{folder}/vertices"))
    repairs = materialize(repairs, spark, "credit-repairs")
    graph.repaired_edges(repairs, acts_in, director_of).write.mode("append").partitionBy("type").parquet(f"{folder}/edges")
    return repairs


def film_graph_repair(spark: SparkSession, root: str) -> DataFrame:
    """Completes the graph with credits whose names or titles differ in case and padding, or whose year is one off."""
    return repair_graph(spark, root, store_graph(spark, root))


def unmatched_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose person or film is unknown, which the import drops, so that they can be mended."""
    return graph.unmatched_credits(*_tables(spark, root))


def film_graph_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the graph as five CSV files with header lines and returns the records read back."""
    nodes, built = _graph(spark, root)
    folder = new_work_dir(spark, "film-graph-csv")
    write_graph_csv(nodes, built.edges, folder)
    records = read_graph_csv(spark, folder)
    parts = [
        df.select(
            F.lit(name).alias("file"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
              for c, t in [("name", "string"), ("role", "string"), ("title", "string"), ("year", "int")]],
        )
        for name, df in records.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _bag_compare(element: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(element, n_before, n_after, same): multiset comparison of two tables with the same columns."""
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cond = [b[c].eqNullSafe(a[c]) for c in cols]
    j = b.join(a, cond, "full")
    nb, na = F.coalesce("_nb", F.lit(0)), F.coalesce("_na", F.lit(0))
    return j.agg(
        F.sum(nb).cast("long").alias("n_before"), F.sum(na).cast("long").alias("n_after"),
        F.coalesce(F.bool_and(nb == na), F.lit(True)).alias("same"),
    ).select(F.lit(element).alias("element"), "n_before", "n_after", "same")


def film_graph_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Exports the graph to CSV, rebuilds it from the files alone and compares every element kind."""
    nodes, built = _graph(spark, root)
    folder = new_work_dir(spark, "film-graph-csv")
    write_graph_csv(nodes, built.edges, folder)
    rec = read_graph_csv(spark, folder)

    movies_after = rec["movies"].select("title", "year")
    actors_after = rec["actors"].select("name")
    directors_after = rec["directors"].select("name")
    acting_after = graph.acts_in_edges(rec["acts_in"], actors_after, movies_after, by_year=True)
    directing_after = graph.director_of_edges(rec["director_of"], directors_after, movies_after, null_safe_year=True)

    edges = built.edges
    checks = [
        _bag_compare("Actor", graph.nodes_of(nodes, "Actor"), actors_after),
        _bag_compare("Director", graph.nodes_of(nodes, "Director"), directors_after),
        _bag_compare("Movie", graph.nodes_of(nodes, "Movie"), movies_after),
        _bag_compare("ACTS_IN", edges.where(F.col("type") == "ACTS_IN"), acting_after),
        _bag_compare("DIRECTOR_OF", edges.where(F.col("type") == "DIRECTOR_OF"), directing_after),
    ]
    return reduce(DataFrame.unionByName, checks)


def anchor_actor_report(spark: SparkSession, root: str) -> DataFrame:
    """Co-actors of the anchor actor and directors of the anchor's films."""
    _, built = _graph(spark, root)
    return graph.anchor_relations(built.edges, ANCHOR_ACTOR)


def anchor_node_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The anchor actor paired with every other Actor node, no edge consulted."""
    _, people, _, _ = _tables(spark, root)
    return (
        graph.person_nodes(people, "actor")
        .where(F.col("name") != ANCHOR_ACTOR)
        .select(F.lit(ANCHOR_ACTOR).alias("anchor"), "name")
    )


def actor_separation_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Fewest shared-film hops from the anchor actor to every reachable actor."""
    nodes, built = _graph(spark, root)
    return graph.separation_degrees(spark, graph.nodes_of(nodes, "Actor"), built.edges, ANCHOR_ACTOR, new_work_dir(spark, "separation"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

GRAPH_CTE = """
movies AS (SELECT DISTINCT title, year FROM films),
actors AS (SELECT DISTINCT name FROM people WHERE kind = 'actor'),
directors AS (SELECT DISTINCT name FROM people WHERE kind = 'director'),
acting AS (
  SELECT 'ACTS_IN' AS type, c.name AS person, m.title, m.year, c.role
  FROM acts_in c JOIN actors a ON a.name = c.name JOIN movies m ON m.title = c.title
),
directing AS (
  SELECT 'DIRECTOR_OF' AS type, c.name AS person, m.title, m.year, NULL::VARCHAR AS role
  FROM director_of c JOIN directors d ON d.name = c.name JOIN movies m ON m.title = c.title AND m.year = c.year
),
edges AS (SELECT * FROM acting UNION ALL SELECT * FROM directing)"""

FILM_GRAPH_NODES_SQL = f"""
WITH {GRAPH_CTE}
SELECT 'Movie' AS label, NULL::VARCHAR AS name, title, year::INTEGER AS year FROM movies
UNION ALL SELECT 'Actor', name, NULL, NULL FROM actors
UNION ALL SELECT 'Director', name, NULL, NULL FROM directors
"""

FILM_GRAPH_IMPORT_SQL = f"""
WITH {GRAPH_CTE}
SELECT type, person, title, year::INTEGER AS year, role FROM edges
"""

UNMATCHED_CREDITS_SQL = """
WITH credits AS (
  SELECT 'ACTS_IN' AS type, 'actor' AS kind, name, title, year, count(*) AS n_rows FROM acts_in GROUP BY ALL
  UNION ALL SELECT 'DIRECTOR_OF', 'director', name, title, year, count(*) FROM director_of GROUP BY ALL
),
judged AS (
  SELECT type, name, title, year::INTEGER AS year, n_rows,
    NOT EXISTS (SELECT 1 FROM people p WHERE p.kind = c.kind AND p.name = c.name) AS person_missing,
    NOT EXISTS (SELECT 1 FROM films f WHERE f.title = c.title AND (c.type = 'ACTS_IN' OR f.year = c.year)) AS film_missing
  FROM credits c
)
SELECT * FROM judged WHERE person_missing OR film_missing
"""

FILM_GRAPH_REPAIR_SQL = f"""
WITH {GRAPH_CTE},
dropped AS ({UNMATCHED_CREDITS_SQL}),
nodes AS (
  SELECT DISTINCT 'ACTS_IN' AS type, name FROM actors UNION ALL SELECT DISTINCT 'DIRECTOR_OF', name FROM directors
  UNION ALL SELECT DISTINCT 'title', title FROM movies
),
alike AS (
  SELECT type, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS plain, min(name) AS name FROM nodes GROUP BY ALL HAVING count(*) = 1
),
meant AS (
  SELECT d.type, d.name, d.title, d.year, coalesce(p.name, pa.name) AS person, coalesce(t.name, ta.name) AS film_title
  FROM dropped d
  LEFT JOIN nodes p ON p.type = d.type AND p.name = d.name
  LEFT JOIN alike pa ON pa.type = d.type AND pa.plain = lower(regexp_replace(d.name, '^\\s+|\\s+$', '', 'g'))
  LEFT JOIN nodes t ON t.type = 'title' AND t.name = d.title
  LEFT JOIN alike ta ON ta.type = 'title' AND ta.plain = lower(regexp_replace(d.title, '^\\s+|\\s+$', '', 'g'))
),
near AS (
  SELECT d.*, m.year AS film_year, abs(m.year - d.year) AS off, min(abs(m.year - d.year)) OVER w AS best, count(*) OVER w AS n
  FROM meant d JOIN movies m ON m.title = d.film_title AND m.year BETWEEN d.year - 1 AND d.year + 1
  WHERE d.type = 'DIRECTOR_OF' AND person IS NOT NULL WINDOW w AS (PARTITION BY d.name, d.title, d.year)
)
SELECT d.type, d.name, d.title, d.year, person, film_title, m.year::INTEGER AS film_year
FROM meant d JOIN movies m ON m.title = d.film_title WHERE d.type = 'ACTS_IN' AND person IS NOT NULL
UNION ALL
SELECT type, name, title, year, person, film_title, film_year::INTEGER FROM near WHERE off = 0 OR (best = 1 AND n = 1)
"""

FILM_GRAPH_EXPORT_SQL = f"""
WITH {GRAPH_CTE}
SELECT 'actors' AS file, name, NULL::VARCHAR AS role, NULL::VARCHAR AS title, NULL::INTEGER AS year FROM actors
UNION ALL SELECT 'directors', name, NULL, NULL, NULL FROM directors
UNION ALL SELECT 'movies', NULL, NULL, title, year FROM movies
UNION ALL SELECT 'acts_in', person, role, title, year FROM acting
UNION ALL SELECT 'director_of', person, NULL, title, year FROM directing
"""

FILM_GRAPH_ROUNDTRIP_SQL = f"""
WITH {GRAPH_CTE},
counts AS (
  SELECT 'Actor' AS element, count(*) AS n FROM actors
  UNION ALL SELECT 'Director', count(*) FROM directors
  UNION ALL SELECT 'Movie', count(*) FROM movies
  UNION ALL SELECT 'ACTS_IN', count(*) FROM acting
  UNION ALL SELECT 'DIRECTOR_OF', count(*) FROM directing
)
SELECT element, n::BIGINT AS n_before, n::BIGINT AS n_after, true AS same FROM counts
"""

ANCHOR_ACTOR_REPORT_SQL = f"""
WITH {GRAPH_CTE},
af AS (SELECT DISTINCT title, year FROM acting WHERE person = '{ANCHOR_ACTOR}')
SELECT DISTINCT 'co_actor' AS relation, e.person AS name FROM acting e
  JOIN af ON af.title = e.title AND af.year IS NOT DISTINCT FROM e.year WHERE e.person <> '{ANCHOR_ACTOR}'
UNION
SELECT DISTINCT 'director', e.person FROM directing e
  JOIN af ON af.title = e.title AND af.year IS NOT DISTINCT FROM e.year
"""

ANCHOR_NODE_PAIRS_SQL = f"""
SELECT DISTINCT '{ANCHOR_ACTOR}' AS anchor, name FROM people WHERE kind = 'actor' AND name <> '{ANCHOR_ACTOR}'
"""

ACTOR_SEPARATION_DEGREES_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
film_cast AS (SELECT DISTINCT person, title, coalesce(year, -1) AS y FROM acting),
nb AS (SELECT DISTINCT a.person AS src, b.person AS dst FROM film_cast a JOIN film_cast b USING (title, y)
       WHERE a.person <> b.person),
bfs(name, degree) AS (
  SELECT name, 0 FROM actors WHERE name = '{ANCHOR_ACTOR}'
  UNION
  SELECT nb.dst, bfs.degree + 1 FROM bfs JOIN nb ON nb.src = bfs.name WHERE bfs.degree < 12
)
SELECT name, min(degree)::INTEGER AS degree FROM bfs GROUP BY name
"""
