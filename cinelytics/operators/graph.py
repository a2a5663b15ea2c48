"""A film credit property graph held as two DataFrames.

Nodes are ``(label, name, title, year)``: ``Movie`` nodes are keyed by (title, year),
``Actor`` and ``Director`` nodes by name. Edges are ``(type, person, title, year, role)``:
``ACTS_IN`` and ``DIRECTOR_OF`` from a person node to a movie node, named by natural
keys. Every pattern match is a join; traversal is a loop of joins whose state is
written to shared storage each round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.text import fold
from cinelytics.operators.joins import grown, unmatched

NODE_COLUMNS = ["label", "name", "title", "year"]
EDGE_COLUMNS = ["type", "person", "title", "year", "role"]
# Stands for a missing year in join keys, so a null year matches a null year.
NULL_YEAR = -(2**31)


def movie_nodes(films: DataFrame) -> DataFrame:
    """One Movie node per distinct (title, year); a null year is a value of its own."""
    return films.select("title", "year").distinct()


def person_nodes(people: DataFrame, kind: str) -> DataFrame:
    """One node per distinct name of people of the given kind."""
    return people.where(F.col("kind") == kind).select("name").distinct()


def nodes_table(films: DataFrame, people: DataFrame) -> DataFrame:
    """All nodes: (label, name, title, year)."""
    movies = movie_nodes(films).select(F.lit("Movie").alias("label"), F.lit(None).cast("string").alias("name"),
                                       "title", F.col("year").cast("int"))
    actors = person_nodes(people, "actor").select(F.lit("Actor").alias("label"), "name",
                                                  F.lit(None).cast("string").alias("title"),
                                                  F.lit(None).cast("int").alias("year"))
    directors = person_nodes(people, "director").select(F.lit("Director").alias("label"), "name",
                                                        F.lit(None).cast("string").alias("title"),
                                                        F.lit(None).cast("int").alias("year"))
    return movies.unionByName(actors).unionByName(directors)


def nodes_of(nodes: DataFrame, label: str) -> DataFrame:
    cols = ["title", "year"] if label == "Movie" else ["name"]
    return grown(nodes.where(F.col("label") == label).select(*cols))


@dataclass
class EdgeBuild:
    """Edges built from credit rows, and how many credit rows matched no node."""

    edges: DataFrame
    dropped: DataFrame


def _year_match(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def _movie_keys(movies: DataFrame) -> DataFrame:
    return movies.select(F.col("title").alias("_mt"), F.col("year").alias("_my"))


def acts_in_edges(credits: DataFrame, actors: DataFrame, movies: DataFrame, by_year: bool = False) -> DataFrame:
    """ACTS_IN edges: each credit joins its actor by exact name and its movie by title
    (``by_year=False``: every film of the title) or by title and year (null-safe)."""
    c = credits.select("name", "role", F.col("year").alias("_cy"), "title").join(actors, "name", "left_semi")
    cond = F.col("title") == F.col("_mt")
    if by_year:
        cond = cond & F.col("_cy").eqNullSafe(F.col("_my"))
    return c.join(_movie_keys(movies), cond).select(
        F.lit("ACTS_IN").alias("type"), F.col("name").alias("person"), F.col("_mt").alias("title"),
        F.col("_my").cast("int").alias("year"), "role",
    )


def director_of_edges(credits: DataFrame, directors: DataFrame, movies: DataFrame, null_safe_year: bool = False) -> DataFrame:
    """DIRECTOR_OF edges: each credit joins its director by name and its movie by title and year."""
    c = credits.select("name", F.col("year").alias("_cy"), "title").join(directors, "name", "left_semi")
    cond = (F.col("title") == F.col("_mt")) & _year_match(F.col("_cy"), F.col("_my"), null_safe_year)
    return c.join(_movie_keys(movies), cond).select(
        F.lit("DIRECTOR_OF").alias("type"), F.col("name").alias("person"), F.col("_mt").alias("title"),
        F.col("_my").cast("int").alias("year"), F.lit(None).cast("string").alias("role"),
    )


def build_edges(nodes: DataFrame, acts_in: DataFrame, director_of: DataFrame) -> EdgeBuild:
    """Both edge kinds from the raw credit tables, with per-kind counts of dropped credits."""
    movies = nodes_of(nodes, "Movie")
    acting = acts_in_edges(acts_in, nodes_of(nodes, "Actor"), movies)
    directing = director_of_edges(director_of, nodes_of(nodes, "Director"), movies)
    dropped_acting = (
        acts_in.join(nodes_of(nodes, "Actor"), "name", "left_anti").select("title")
        .unionByName(acts_in.join(nodes_of(nodes, "Actor"), "name", "left_semi")
                     .join(movies.select("title").distinct(), "title", "left_anti").select("title"))
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("ACTS_IN").alias("type"), "n")
    )
    d = director_of.select("name", "title", "year")
    dropped_directing = (
        d.join(nodes_of(nodes, "Director"), "name", "left_anti")
        .unionByName(d.join(nodes_of(nodes, "Director"), "name", "left_semi").join(movies, ["title", "year"], "left_anti"))
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("DIRECTOR_OF").alias("type"), "n")
    )
    return EdgeBuild(edges=acting.unionByName(directing), dropped=dropped_acting.unionByName(dropped_directing))


def unmatched_credits(films: DataFrame, people: DataFrame, acts_in: DataFrame, director_of: DataFrame) -> DataFrame:
    """(type, name, title, year, n_rows, person_missing, film_missing): credits from which ``build_edges`` makes no edge.

    Equal credits are counted first, so an actor's or film's many rows meet as one.
    """

    def unknown(credits: DataFrame, kind: str, label: str, film_key: list[str]) -> DataFrame:
        counted = credits.groupBy("name", "title", "year").agg(F.count("*").alias("n_rows"))
        found = unmatched(counted, person_missing=person_nodes(people, kind), film_missing=films.select(*film_key))
        return found.select(F.lit(label).alias("type"), "name", "title", "year", "n_rows", "person_missing", "film_missing")

    return unknown(acts_in, "actor", "ACTS_IN", ["title"]).unionByName(unknown(director_of, "director", "DIRECTOR_OF", ["title", "year"]))


def _resolved(values: DataFrame, known: DataFrame, out_col: str) -> DataFrame:
    """Adds ``out_col`` to a column of names: the same name in ``known``, or else the only one that is equal but for case and padding.

    Both tables have one column of that name. Names without such a partner, or with several, are left out.
    """
    (name,) = values.columns
    plain = fold(F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")).alias("_plain")
    names = known.where(F.col(name).isNotNull()).distinct()
    exact = names.withColumn("_exact", F.col(name))
    alike = names.groupBy(plain).agg(F.min(name).alias("_alike"), F.count("*").alias("_n")).where("_n = 1")
    found = values.distinct().join(grown(exact), name, "left").select(name, "_exact", plain).join(grown(alike), "_plain", "left")
    return grown(found.select(name, F.coalesce("_exact", "_alike").alias(out_col)).where(F.col(out_col).isNotNull()))


def credit_repairs(credits: DataFrame, nodes: DataFrame) -> DataFrame:
    """(type, name, title, year, person, film_title, film_year): the nodes that dropped credits most likely mean.

    ``credits`` has distinct (type, name, title, year). Names and titles may differ from their node by case and padding.
    An acting credit means every film of its title. A directing credit means the film of its year, or else the one a year
    before or after, unless there are both.
    """
    movies = nodes_of(nodes, "Movie").select(F.col("title").alias("film_title"), F.col("year").alias("film_year"))
    titles = _resolved(credits.select("title"), nodes_of(nodes, "Movie").select("title"), "film_title")

    def of_known_people(kind: str, label: str) -> DataFrame:
        rows = credits.where(F.col("type") == kind)
        return rows.join(_resolved(rows.select("name"), nodes_of(nodes, label), "person"), "name").join(titles, "title")

    acting = of_known_people("ACTS_IN", "Actor").join(movies, "film_title")
    columns = ["type", "name", "title", "year", "person", "film_title"]
    near = of_known_people("DIRECTOR_OF", "Director").select(*columns, F.explode(F.array(*[F.col("year") + k for k in (-1, 0, 1)])).alias("film_year"))
    years = near.join(movies, ["film_title", "film_year"]).groupBy(*columns).agg(F.collect_set("film_year").alias("_years"))
    film_year = F.when(F.array_contains("_years", F.col("year")), F.col("year")).when(F.size("_years") == 1, F.col("_years")[0])
    directing = years.withColumn("film_year", film_year).where("film_year IS NOT NULL")
    return acting.select(*columns, "film_year").unionByName(directing.select(*columns, "film_year"))


def repaired_edges(repairs: DataFrame, acts_in: DataFrame, director_of: DataFrame) -> DataFrame:
    """The edges of all credit rows that ``repairs`` mends, in the columns of the edge table."""
    rows = acts_in.select(F.lit("ACTS_IN").alias("_type"), F.col("name").alias("_name"), F.col("title").alias("_title"), F.col("year").alias("_year"), "role")
    rows = rows.unionByName(director_of.select(F.lit("DIRECTOR_OF").alias("_type"), F.col("name").alias("_name"), F.col("title").alias("_title"),
                                               F.col("year").alias("_year"), F.lit(None).cast("string").alias("role")))
    same = (F.col("type") == F.col("_type")) & (F.col("name") == F.col("_name")) & (F.col("title") == F.col("_title")) & F.col("year").eqNullSafe(F.col("_year"))
    return rows.join(grown(repairs), same).select("type", "person", F.col("film_title").alias("title"), F.col("film_year").alias("year"), "role")


def _on_films(df: DataFrame, films: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (title, year) is one of ``films``; years match null-safely."""
    cond = (F.col("title") == F.col("_mt")) & F.col("year").eqNullSafe(F.col("_my"))
    return df.join(_movie_keys(films), cond, "left_semi")


def anchor_relations(edges: DataFrame, anchor: str) -> DataFrame:
    """(relation, name): co-actors of the anchor actor and directors of the anchor's films."""
    acting = edges.where(F.col("type") == "ACTS_IN").select("person", "title", "year")
    anchor_films = acting.where(F.col("person") == anchor).select("title", "year").distinct()
    co = _on_films(acting, anchor_films).where(F.col("person") != anchor).select(F.lit("co_actor").alias("relation"),
                                                                 F.col("person").alias("name"))
    directing = edges.where(F.col("type") == "DIRECTOR_OF").select("person", "title", "year")
    di = _on_films(directing, anchor_films).select(F.lit("director").alias("relation"), F.col("person").alias("name"))
    return co.unionByName(di).distinct()


def separation_degrees(spark: SparkSession, actors: DataFrame, edges: DataFrame, anchor: str, work_dir: str,
                       max_rounds: int | None = None) -> DataFrame:
    """(name, degree): fewest shared-film hops from the anchor actor to every reachable actor.

    The anchor has degree 0 if it is one of ``actors`` (by name), with or without credits. Breadth-first search over the actor-film bipartite graph. Each round joins the
    frontier to its not-yet-visited films and those films to their not-yet-reached
    actors; visited films and reached actors are written to ``work_dir`` every round,
    so each round starts from stored tables instead of a growing lineage.
    """
    acting = (
        edges.where(F.col("type") == "ACTS_IN")
        .select(F.col("person").alias("name"), "title", F.coalesce("year", F.lit(NULL_YEAR)).alias("ykey"))
        .distinct()
    )
    acting_path = f"{work_dir}/acting"
    acting.write.parquet(acting_path)
    acting = spark.read.parquet(acting_path)

    reached_path = f"{work_dir}/reached"
    films_path = f"{work_dir}/films"
    start = actors.where(F.col("name") == anchor).select("name").distinct().select("name", F.lit(0).alias("degree"))
    start.write.parquet(f"{reached_path}/round=0")
    spark.createDataFrame([], "title string, ykey int").write.parquet(f"{films_path}/round=0")
    degree = 0
    while max_rounds is None or degree < max_rounds:
        frontier = spark.read.parquet(f"{reached_path}/round={degree}").select("name")
        seen_films = spark.read.parquet(films_path).select("title", "ykey")
        new_films = (
            acting.join(frontier, "name", "left_semi").select("title", "ykey").distinct()
            .join(seen_films, ["title", "ykey"], "left_anti")
        )
        new_films.write.parquet(f"{films_path}/round={degree + 1}")
        new_films = spark.read.parquet(f"{films_path}/round={degree + 1}")
        reached = spark.read.parquet(reached_path).select("name")
        nxt = (
            acting.join(new_films, ["title", "ykey"], "left_semi").select("name").distinct()
            .join(reached, "name", "left_anti")
            .select("name", F.lit(degree + 1).alias("degree"))
        )
        nxt.write.parquet(f"{reached_path}/round={degree + 1}")
        degree += 1
        if spark.read.parquet(f"{reached_path}/round={degree}").limit(1).count() == 0:
            break
    return spark.read.parquet(reached_path).select("name", F.col("degree").cast("int"))
