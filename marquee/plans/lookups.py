"""Relational lookups and top-k lists over the film model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import name_key
from marquee.plans.catalog import FILM_MODEL_SQL, FilmModel, sql_key, model_of


def _by_key(dim: DataFrame, name: str) -> DataFrame:
    return dim.where(name_key("name") == name_key(F.lit(name)))


def films_of_year(model: FilmModel, year: int) -> DataFrame:
    """Films of one year, best rated first (unrated last)."""
    return (
        model.films.where(F.col("year") == year)
        .select("film_id", "title", "rating", "gross")
        .orderBy(F.desc_nulls_last("rating"), "title", "film_id")
    )


def films_of_actor(model: FilmModel, name: str) -> DataFrame:
    """Distinct films whose cast holds the named person (case and accents ignored), newest first."""
    person = _by_key(model.people, name).select("person_id")
    film_ids = model.film_cast.join(person, "person_id", "left_semi").select("film_id").distinct()
    return (
        model.films.join(film_ids, "film_id", "left_semi")
        .select("film_id", "title", "year", "rating")
        .orderBy(F.desc_nulls_last("year"), "title", "film_id")
    )


def films_of_genre(model: FilmModel, genre: str, n: int = 20) -> DataFrame:
    """The n best-rated films of one genre, unrated last, ties by title then id."""
    g = _by_key(model.genres, genre).select(F.col("genre_id").alias("member_id"))
    film_ids = model.bridge("genre").join(g, "member_id", "left_semi").select("film_id")
    return (
        model.films.join(film_ids, "film_id", "left_semi")
        .select("film_id", "title", "year", "rating")
        .orderBy(F.desc_nulls_last("rating"), "title", "film_id")
        .limit(n)
    )


def top_grossing(model: FilmModel, n: int = 10) -> DataFrame:
    """The n films of largest known gross (zero counts as known)."""
    return (
        model.films.where(F.col("gross").isNotNull())
        .select("film_id", "title", "year", "gross")
        .orderBy(F.desc("gross"), "title", "film_id")
        .limit(n)
    )


def genre_film_counts(model: FilmModel, n: int = 10) -> DataFrame:
    """Distinct films per genre, largest first; a genre no film uses counts 0."""
    per_genre = model.bridge("genre", "genre_id").groupBy("genre_id").agg(
        F.countDistinct("film_id").alias("films")
    )
    return (
        model.genres.join(per_genre, "genre_id", "left")
        .select(F.col("name").cast("string").alias("genre"), F.coalesce("films", F.lit(0)).alias("films"), "genre_id")
        .orderBy(F.desc("films"), "genre", "genre_id")
        .limit(n)
        .select("genre", "films")
    )


def top_rated(model: FilmModel, n: int = 10) -> DataFrame:
    """The n highest-rated films; unrated films only after every rated one."""
    return (
        model.films.select("film_id", "title", "year", "rating")
        .orderBy(F.desc_nulls_last("rating"), "title", "film_id")
        .limit(n)
    )


def film_directors(model: FilmModel) -> DataFrame:
    """One row per film and director: the film's title and the director's name."""
    return (
        model.bridge("director", "person_id")
        .join(model.films.select("film_id", "title"), "film_id")
        .join(model.people, "person_id")
        .select("film_id", "title", F.col("name").alias("director"))
    )


# Parameters of the scheduled lookups.
LOOKUP_YEAR = 2020
LOOKUP_ACTOR = "Lena R. Urquhart"
LOOKUP_GENRE = "Drama"


def run_films_of_year(spark: SparkSession, folder: str, year: int = LOOKUP_YEAR) -> DataFrame:
    return films_of_year(model_of(spark, folder), year)


def run_films_of_actor(spark: SparkSession, folder: str, name: str = LOOKUP_ACTOR) -> DataFrame:
    return films_of_actor(model_of(spark, folder), name)


def run_films_of_genre(spark: SparkSession, folder: str, genre: str = LOOKUP_GENRE, n: int = 20) -> DataFrame:
    return films_of_genre(model_of(spark, folder), genre, n)


def run_top_grossing(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return top_grossing(model_of(spark, folder), n)


def run_genre_film_counts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return genre_film_counts(model_of(spark, folder), n)


def run_top_rated(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return top_rated(model_of(spark, folder), n)


def run_film_directors(spark: SparkSession, folder: str) -> DataFrame:
    return film_directors(model_of(spark, folder))


def run_sql(model: FilmModel, text: str, params: dict | None = None) -> DataFrame:
    """Run SQL text with bound named parameters (``:name``) over the model's tables as temp views."""
    spark = model.films.sparkSession
    for name, df in model.tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or {})


FILMS_PER_YEAR_SQL = """
SELECT f.year, count(*) AS films, count(DISTINCT c.person_id) AS actors
FROM films f LEFT JOIN film_cast c ON c.film_id = f.film_id
WHERE f.year >= :from_year
GROUP BY f.year
ORDER BY f.year
"""


def run_run_sql(spark: SparkSession, folder: str, from_year: int = 2000) -> DataFrame:
    """Films and distinct billed actors per year from a given year on, as parameterized SQL."""
    return run_sql(model_of(spark, folder), FILMS_PER_YEAR_SQL, {"from_year": from_year})


# The scheduled lookups stated in plain SQL over the film model (DuckDB dialect).
FILMS_OF_YEAR_SQL = FILM_MODEL_SQL + f"SELECT film_id, title, rating, gross FROM accepted WHERE year = {LOOKUP_YEAR}"
FILMS_OF_ACTOR_SQL = FILM_MODEL_SQL + f"""
SELECT film_id, title, year, rating FROM accepted
WHERE film_id IN (
  SELECT l.film_id FROM links l JOIN members m ON m.dimension = 'person' AND m.member_id = l.member_id
  WHERE l.relation = 'cast' AND m.key = {sql_key("'" + LOOKUP_ACTOR + "'")})
"""
FILMS_OF_GENRE_SQL = FILM_MODEL_SQL + f"""
SELECT film_id, title, year, rating FROM accepted
WHERE film_id IN (
  SELECT l.film_id FROM links l JOIN members m ON m.dimension = 'genre' AND m.member_id = l.member_id
  WHERE l.relation = 'genre' AND m.key = {sql_key("'" + LOOKUP_GENRE + "'")})
ORDER BY rating DESC NULLS LAST, title, film_id LIMIT 20
"""
TOP_GROSSING_SQL = FILM_MODEL_SQL + """
SELECT film_id, title, year, gross FROM accepted WHERE gross IS NOT NULL
ORDER BY gross DESC, title, film_id LIMIT 10
"""
GENRE_FILM_COUNTS_SQL = FILM_MODEL_SQL + """
SELECT m.name AS genre, count(DISTINCT l.film_id) AS films
FROM members m LEFT JOIN links l ON l.relation = 'genre' AND l.member_id = m.member_id
WHERE m.dimension = 'genre'
GROUP BY m.member_id, m.name
ORDER BY films DESC, genre, m.member_id LIMIT 10
"""
TOP_RATED_SQL = FILM_MODEL_SQL + """
SELECT film_id, title, year, rating FROM accepted
ORDER BY rating DESC NULLS LAST, title, film_id LIMIT 10
"""
FILM_DIRECTORS_SQL = FILM_MODEL_SQL + """
SELECT f.film_id, f.title, m.name AS director
FROM links l JOIN accepted f ON f.film_id = l.film_id
JOIN members m ON m.dimension = 'person' AND m.member_id = l.member_id
WHERE l.relation = 'director'
"""
