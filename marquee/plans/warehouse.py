"""Star schema and OLAP analyses.

One fact row per film carries its first-listed director and language and the
nine measures; genre, company, country, star and writer are reached through
bridges.  Unlike the pro-rata report, a bridge member gets the film's full
measure, so totals do not add up across members.  "Films" are distinct films,
grouping is by member name and ties break by name.  Analyses drop null keys;
the cube keeps them.  A member pass (the top n by some measure) is a small
aggregate joined back with a semi-join, which Spark broadcasts when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.topk import top_k
from marquee.plans.catalog import FILM_MODEL_SQL, FilmModel, model_of
from marquee.session import scratch_path

MEASURES = ("gross", "gross_domestic", "gross_opening", "budget", "rating", "votes", "wins", "nominations", "oscars")
BRIDGED = {"genre": "genre", "company": "company", "country": "country", "star": "cast", "writer": "writer"}
HIERARCHIES = {
    "time": ("year", "quarter", "month", "month_name", "date"),
    "film": ("title", "link", "mpa", "minutes"),
    "director": ("director",),
    "language": ("language",),
}


@dataclass
class Star:
    fact: DataFrame
    dims: dict[str, DataFrame]
    bridges: dict[str, DataFrame]


#: The last year that a date can have.
LAST_YEAR = 999_999_999


def time_dimension(films: DataFrame) -> DataFrame:
    """One row per distinct non-null film year, dated 1 January; time_sk is the date as yyyymmdd.

    A year that no date can have gets a row without one.
    """
    years = films.where(F.col("year").isNotNull()).select("year").distinct()
    return years.select(
        (F.col("year").cast("bigint") * 10000 + 101).alias("time_sk"), "year",
        F.lit(1).alias("quarter"), F.lit(1).alias("month"), F.lit("January").alias("month_name"),
        F.when(F.col("year").between(-LAST_YEAR, LAST_YEAR), F.make_date("year", F.lit(1), F.lit(1))).alias("date"),
    )


def _first_member(model: FilmModel, relation: str, alias: str) -> DataFrame:
    return model.bridge(relation).groupBy("film_id").agg(F.min_by("member_id", "position").alias(alias))


def build_star(model: FilmModel) -> Star:
    """The fact, its dimensions and five bridges, from the film model."""
    films = model.films
    fact = (
        films.join(_first_member(model, "director", "director_sk"), "film_id", "left")
        .join(_first_member(model, "language", "language_sk"), "film_id", "left")
        .select(
            F.col("film_id").alias("film_sk"), "director_sk", "language_sk",
            F.when(F.col("year").isNotNull(), F.col("year").cast("bigint") * 10000 + 101).alias("time_sk"),
            "year", *MEASURES,
        )
    )

    def credited(relation: str, key: str) -> DataFrame:
        """The people who hold a role in some film."""
        people = model.people.select(F.col("person_id").alias(key), "name")
        return people.join(model.bridge(relation).select(F.col("member_id").alias(key)), key, "left_semi")

    dims = {
        "film": films.select(F.col("film_id").alias("film_sk"), "title", "link", "mpa", "minutes"),
        "time": time_dimension(films),
        "director": credited("director", "director_sk"),
        "language": model.languages.select(F.col("language_id").alias("language_sk"), "name"),
        "genre": model.genres.select(F.col("genre_id").alias("member_sk"), "name"),
        "company": model.companies.select(F.col("company_id").alias("member_sk"), "name"),
        "country": model.countries.select(F.col("country_id").alias("member_sk"), "name"),
        "star": credited("cast", "member_sk"),
        "writer": credited("writer", "member_sk"),
    }
    bridges = {
        dim: model.bridge(rel).select(F.col("film_id").alias("film_sk"), F.col("member_id").alias("member_sk"),
                                      "position")
        for dim, rel in BRIDGED.items()
    }
    return Star(fact, dims, bridges)


def write_star(star: Star, target: str) -> None:
    """Write fact, dimensions and bridges as Parquet tables under ``target``."""
    target = target.rstrip("/")
    star.fact.write.mode("overwrite").parquet(f"{target}/fact_film")
    for name, df in star.dims.items():
        df.write.mode("overwrite").parquet(f"{target}/dim_{name}")
    for name, df in star.bridges.items():
        df.write.mode("overwrite").parquet(f"{target}/bridge_{name}")


def member_facts(star: Star, dim: str) -> DataFrame:
    """Fact rows with the member name of one dimension (bridged or direct); null members dropped."""
    if dim in BRIDGED:
        named = star.bridges[dim].join(star.dims[dim], "member_sk").select("film_sk", F.col("name").cast("string").alias("member"))
        return star.fact.join(named, "film_sk")
    key = f"{dim}_sk"
    named = star.dims[dim].select(key, F.col("name").cast("string").alias("member"))
    return star.fact.join(named, key)


def dimension_members(star: Star, dim: str) -> DataFrame:
    """Sorted distinct member names of one dimension."""
    return star.dims[dim].select(F.col("name").cast("string").alias("name")).where(
        F.col("name").isNotNull()).distinct().orderBy("name")


def top_members(star: Star, dim: str, measure: str | None, n: int) -> DataFrame:
    """The n members with the largest summed measure (or most films when measure is None)."""
    rows = member_facts(star, dim)
    score = F.count("*") if measure is None else F.sum(measure)
    return (
        rows.groupBy("member").agg(score.alias("_score"))
        .orderBy(F.desc_nulls_last("_score"), "member").limit(n).select("member")
    )


def _sum_gross() -> Column:
    return F.sum("gross").cast("decimal(25,2)").alias("gross")


def directors_by_genre(star: Star, genre: str | None = None, k: int = 3) -> DataFrame:
    """Top k directors by summed gross per genre: the given one, or each of the 8 top-grossing."""
    rows = member_facts(star, "genre").withColumnRenamed("member", "genre")
    if genre is not None:
        rows = rows.where(F.col("genre") == genre)
    else:
        chosen = top_members(star, "genre", "gross", 8).withColumnRenamed("member", "genre")
        rows = rows.join(F.broadcast(chosen), "genre", "left_semi")
    directors = star.dims["director"].select("director_sk", F.col("name").cast("string").alias("director"))
    per = rows.join(directors, "director_sk").groupBy("genre", "director").agg(
        _sum_gross(), F.count("*").alias("films"))
    ranked = top_k(per, ["genre"], [F.desc_nulls_last("gross"), F.col("director")], k)
    return ranked.select("genre", "director", "gross", "films", F.col("rank").cast("int")).orderBy(
        "genre", F.desc_nulls_last("gross"), "director")


def company_gross_by_year(star: Star, companies: list[str] | None = None, n: int = 5) -> DataFrame:
    rows = member_facts(star, "company").withColumnRenamed("member", "company").where(F.col("year").isNotNull())
    if companies is not None:
        rows = rows.where(F.col("company").isin(*companies))
    else:
        chosen = top_members(star, "company", "gross", n).withColumnRenamed("member", "company")
        rows = rows.join(F.broadcast(chosen), "company", "left_semi")
    return rows.groupBy("company", "year").agg(_sum_gross(), F.count("*").alias("films")).orderBy("company", "year")


def country_ratings(star: Star, min_films: int = 40) -> DataFrame:
    rows = member_facts(star, "country").withColumnRenamed("member", "country")
    return (
        rows.groupBy("country")
        .agg(F.avg(F.col("rating").cast("double")).alias("mean_rating"), F.count("*").alias("films"), _sum_gross())
        .where(F.col("films") >= min_films)
        .orderBy(F.desc_nulls_last("mean_rating"), "country")
    )


def top_stars(star: Star, n: int = 20) -> DataFrame:
    rows = member_facts(star, "star").withColumnRenamed("member", "star")
    return (
        rows.groupBy("star").agg(_sum_gross(), F.count("*").alias("films"))
        .orderBy(F.desc_nulls_last("gross"), "star").limit(n)
    )


def impute_median(df: DataFrame, column: str, out: str, fallback: float = 0.1) -> DataFrame:
    """Fill nulls of ``column`` with the exact median of the rows given (``fallback`` if all are null)."""
    med = df.agg(F.median(column)).scalar()
    return df.withColumn(out, F.coalesce(F.col(column), med, F.lit(fallback)))


def min_max_scale(df: DataFrame, column: str, out: str, low: float = 5, high: float = 40,
                  constant: float = 12) -> DataFrame:
    """Linear rescale of ``column`` onto [low, high]; ``constant`` when every value is equal."""
    lo = df.agg(F.min(column)).scalar()
    hi = df.agg(F.max(column)).scalar()
    scaled = F.when(hi == lo, F.lit(float(constant))).otherwise(
        F.lit(float(low)) + F.lit(float(high - low)) * (F.col(column) - lo) / (hi - lo))
    return df.withColumn(out, scaled)


def studio_productivity(star: Star, n: int = 20) -> DataFrame:
    """Top n companies by films, with gross, mean rating, median-filled and rescaled rating."""
    rows = member_facts(star, "company").withColumnRenamed("member", "company")
    top = (
        rows.groupBy("company")
        .agg(F.count("*").alias("films"), _sum_gross(), F.avg(F.col("rating").cast("double")).alias("mean_rating"))
        .orderBy(F.desc("films"), "company").limit(n)
    )
    filled = impute_median(top, "mean_rating", "filled_rating")
    return min_max_scale(filled, "filled_rating", "scaled").orderBy(F.desc("films"), "company")


def writer_output_by_year(star: Star, n: int = 10) -> DataFrame:
    rows = member_facts(star, "writer").withColumnRenamed("member", "writer")
    chosen = top_members(star, "writer", None, n).withColumnRenamed("member", "writer")
    return (
        rows.where(F.col("year").isNotNull()).join(F.broadcast(chosen), "writer", "left_semi")
        .groupBy("writer", "year").agg(F.count("*").alias("films")).orderBy("writer", "year")
    )


def language_genre_matrix(star: Star, languages: int = 5, genres: int = 20) -> DataFrame:
    langs = top_members(star, "language", None, languages).withColumnRenamed("member", "language")
    gens = top_members(star, "genre", None, genres).withColumnRenamed("member", "genre")
    with_lang = member_facts(star, "language").withColumnRenamed("member", "language").join(
        F.broadcast(langs), "language", "left_semi")
    named_genre = star.bridges["genre"].join(star.dims["genre"], "member_sk").select(
        "film_sk", F.col("name").cast("string").alias("genre")).join(F.broadcast(gens), "genre", "left_semi")
    cells = with_lang.join(named_genre, "film_sk")
    return cells.groupBy("language", "genre").agg(F.count("*").alias("films"), _sum_gross()).orderBy(
        "genre", F.desc("films"), "language")


def nominations_by_country_year(star: Star, n: int = 10) -> DataFrame:
    rows = member_facts(star, "country").withColumnRenamed("member", "country")
    chosen = top_members(star, "country", "nominations", n).withColumnRenamed("member", "country")
    return (
        rows.where(F.col("year").isNotNull()).join(F.broadcast(chosen), "country", "left_semi")
        .groupBy("year", "country")
        .agg(F.sum("nominations").cast("bigint").alias("nominations"), F.count("*").alias("films"))
        .orderBy("year", F.desc_nulls_last("nominations"), "country")
    )


def _cube_rows(star: Star) -> DataFrame:
    """Fact rows with every hierarchy level as a column (null keys kept)."""
    time = star.dims["time"]
    directors = star.dims["director"].select("director_sk", F.col("name").cast("string").alias("director"))
    langs = star.dims["language"].select("language_sk", F.col("name").cast("string").alias("language"))
    return (
        star.fact.drop("year").join(time, "time_sk", "left")
        .join(star.dims["film"], "film_sk", "left")
        .join(directors, "director_sk", "left")
        .join(langs, "language_sk", "left")
    )


def _measure_sums() -> list[Column]:
    money = [F.sum(m).cast("decimal(25,2)").alias(m) for m in ("gross", "gross_domestic", "gross_opening", "budget")]
    counts = [F.sum(m).cast("bigint").alias(m) for m in ("votes", "wins", "nominations", "oscars")]
    return money + [F.sum("rating").cast("decimal(20,1)").alias("rating")] + counts + [
        F.count("rating").alias("rated_films")]


def hierarchy_rollup(star: Star, hierarchy: str = "time") -> DataFrame:
    """The nine sums (plus rated films) at every level of one hierarchy and for All (level 0)."""
    levels = list(HIERARCHIES[hierarchy])
    rows = _cube_rows(star).select(*[F.col(c).cast("string").alias(c) for c in levels], *MEASURES)
    rolled = rows.rollup(*levels).agg(*_measure_sums(), F.grouping_id().alias("_gid"))
    depth = len(levels)
    level = F.lit(depth) - F.expr(f"bit_count(_gid)")
    member = F.lit(None).cast("string")
    for i, c in enumerate(levels):
        member = F.when(level == i + 1, F.col(c)).otherwise(member)
    return rolled.select(level.cast("int").alias("level"), member.alias("member"), *levels,
                         *[c for c in rolled.columns if c not in levels and c != "_gid"]).orderBy(
        "level", *levels)


def film_cube(star: Star, levels: dict[str, str] | None = None, where: Column | None = None) -> DataFrame:
    """The measure sums across chosen levels of the four hierarchies, with all subtotals (a cube).

    ``levels`` maps a hierarchy to the deepest level wanted, e.g. {"time": "year",
    "language": "language"}; each hierarchy contributes its levels down to that one
    as a rollup, and the hierarchies are crossed.  ``where`` slices the facts first.
    """
    levels = levels or {"time": "year", "director": "director", "language": "language"}
    rows = _cube_rows(star)
    if where is not None:
        rows = rows.where(where)
    sets: list[list[str]] = [[]]
    group_cols: list[str] = []
    for h, deepest in levels.items():
        path = list(HIERARCHIES[h])
        path = path[: path.index(deepest) + 1]
        group_cols += path
        sets = [s + path[:i] for s in sets for i in range(len(path) + 1)]
    cols = ", ".join(f"`{c}`" for c in group_cols)
    set_sql = ", ".join("(" + ", ".join(f"`{c}`" for c in s) + ")" for s in sets)
    rows.select(*[F.col(c) for c in group_cols], *MEASURES).createOrReplaceTempView("_cube_rows")
    spark = rows.sparkSession
    sums = ("CAST(sum(gross) AS DECIMAL(25,2)) AS gross, CAST(sum(gross_domestic) AS DECIMAL(25,2)) AS gross_domestic, "
            "CAST(sum(gross_opening) AS DECIMAL(25,2)) AS gross_opening, CAST(sum(budget) AS DECIMAL(25,2)) AS budget, "
            "CAST(sum(rating) AS DECIMAL(20,1)) AS rating, CAST(sum(votes) AS BIGINT) AS votes, "
            "CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(nominations) AS BIGINT) AS nominations, "
            "CAST(sum(oscars) AS BIGINT) AS oscars, count(rating) AS rated_films")
    return spark.sql(f"SELECT {cols}, grouping_id() AS grouping_id, {sums} FROM _cube_rows "
                     f"GROUP BY {cols} GROUPING SETS ({set_sql})")


# ---- jobs ------------------------------------------------------------------------------

def _star(spark, folder) -> Star:
    return build_star(model_of(spark, folder))


def run_build_star(spark, folder, target: str | None = None):
    """Builds and writes the star schema (fact, nine dimensions, five bridges); returns the written fact."""
    target = target or scratch_path(spark, "star")
    write_star(_star(spark, folder), target)
    return spark.read.parquet(f"{target}/fact_film")
def run_time_dimension(spark, folder): return time_dimension(model_of(spark, folder).films)
def run_dimension_members(spark, folder, dim: str = "genre"): return dimension_members(_star(spark, folder), dim)
def run_directors_by_genre(spark, folder, genre=None, k: int = 3): return directors_by_genre(_star(spark, folder), genre, k)
def run_company_gross_by_year(spark, folder, n: int = 5): return company_gross_by_year(_star(spark, folder), None, n)
def run_country_ratings(spark, folder, min_films: int = 40): return country_ratings(_star(spark, folder), min_films)
def run_top_stars(spark, folder, n: int = 20): return top_stars(_star(spark, folder), n)
def run_studio_productivity(spark, folder, n: int = 20): return studio_productivity(_star(spark, folder), n)
def run_writer_output_by_year(spark, folder, n: int = 10): return writer_output_by_year(_star(spark, folder), n)
def run_language_genre_matrix(spark, folder): return language_genre_matrix(_star(spark, folder))
def run_nominations_by_country_year(spark, folder, n: int = 10): return nominations_by_country_year(_star(spark, folder), n)
def run_hierarchy_rollup(spark, folder, hierarchy: str = "time"): return hierarchy_rollup(_star(spark, folder), hierarchy)
def run_film_cube(spark, folder): return film_cube(_star(spark, folder))


# The star schema and its analyses stated in plain SQL over the film model
# (DuckDB dialect), with each analysis's default parameters.
_STAR_SQL = FILM_MODEL_SQL.rstrip().rstrip(")") + """),
fact AS (
  SELECT f.film_id AS film_sk,
    (SELECT arg_min(member_id, position) FROM links WHERE relation = 'director' AND film_id = f.film_id) AS director_sk,
    (SELECT arg_min(member_id, position) FROM links WHERE relation = 'language' AND film_id = f.film_id) AS language_sk,
    CASE WHEN f.year IS NOT NULL THEN CAST(f.year AS BIGINT) * 10000 + 101 END AS time_sk,
    f.year, f.gross, f.gross_domestic, f.gross_opening, f.budget, f.rating, f.votes, f.wins, f.nominations, f.oscars
  FROM accepted f
),
genre_facts AS (
  SELECT fact.*, m.name AS member FROM fact
  JOIN links l ON l.relation = 'genre' AND l.film_id = fact.film_sk
  JOIN members m ON m.dimension = 'genre' AND m.member_id = l.member_id
),
company_facts AS (
  SELECT fact.*, m.name AS member FROM fact
  JOIN links l ON l.relation = 'company' AND l.film_id = fact.film_sk
  JOIN members m ON m.dimension = 'company' AND m.member_id = l.member_id
),
country_facts AS (
  SELECT fact.*, m.name AS member FROM fact
  JOIN links l ON l.relation = 'country' AND l.film_id = fact.film_sk
  JOIN members m ON m.dimension = 'country' AND m.member_id = l.member_id
),
star_facts AS (
  SELECT fact.*, m.name AS member FROM fact
  JOIN links l ON l.relation = 'cast' AND l.film_id = fact.film_sk
  JOIN members m ON m.dimension = 'person' AND m.member_id = l.member_id
),
writer_facts AS (
  SELECT fact.*, m.name AS member FROM fact
  JOIN links l ON l.relation = 'writer' AND l.film_id = fact.film_sk
  JOIN members m ON m.dimension = 'person' AND m.member_id = l.member_id
),
director_names AS (SELECT member_id AS director_sk, name AS director FROM members WHERE dimension = 'person'),
language_facts AS (
  SELECT fact.*, m.name AS member FROM fact JOIN members m ON m.dimension = 'language' AND m.member_id = fact.language_sk
)
"""

BUILD_STAR_SQL = _STAR_SQL + "SELECT film_sk, director_sk, language_sk, year, gross, budget, rating, wins, oscars FROM fact"
TIME_DIMENSION_SQL = FILM_MODEL_SQL + """
SELECT DISTINCT CAST(year AS BIGINT) * 10000 + 101 AS time_sk, year, 1 AS quarter, 1 AS month,
  'January' AS month_name, make_date(year, 1, 1) AS date
FROM accepted WHERE year IS NOT NULL
"""
DIMENSION_MEMBERS_SQL = FILM_MODEL_SQL + "SELECT DISTINCT name FROM members WHERE dimension = 'genre'"
DIRECTORS_BY_GENRE_SQL = _STAR_SQL + """,
chosen AS (SELECT member FROM genre_facts GROUP BY member ORDER BY sum(gross) DESC NULLS LAST, member LIMIT 8),
per AS (
  SELECT g.member AS genre, d.director, CAST(sum(g.gross) AS DECIMAL(25,2)) AS gross, count(DISTINCT g.film_sk) AS films
  FROM genre_facts g JOIN director_names d ON d.director_sk = g.director_sk
  WHERE g.member IN (SELECT member FROM chosen)
  GROUP BY g.member, d.director
)
SELECT genre, director, gross, films, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY gross DESC NULLS LAST, director) AS INTEGER) AS rank
  FROM per) WHERE rank <= 3
"""
COMPANY_GROSS_BY_YEAR_SQL = _STAR_SQL + """,
chosen AS (SELECT member FROM company_facts GROUP BY member ORDER BY sum(gross) DESC NULLS LAST, member LIMIT 5)
SELECT member AS company, year, CAST(sum(gross) AS DECIMAL(25,2)) AS gross, count(DISTINCT film_sk) AS films
FROM company_facts WHERE member IN (SELECT member FROM chosen) AND year IS NOT NULL GROUP BY member, year
"""
COUNTRY_RATINGS_SQL = _STAR_SQL + """
SELECT member AS country, avg(CAST(rating AS DOUBLE)) AS mean_rating, count(DISTINCT film_sk) AS films,
  CAST(sum(gross) AS DECIMAL(25,2)) AS gross
FROM country_facts GROUP BY member HAVING count(DISTINCT film_sk) >= 40
"""
TOP_STARS_SQL = _STAR_SQL + """
SELECT member AS star, CAST(sum(gross) AS DECIMAL(25,2)) AS gross, count(DISTINCT film_sk) AS films
FROM star_facts GROUP BY member ORDER BY gross DESC NULLS LAST, star LIMIT 20
"""
STUDIO_PRODUCTIVITY_SQL = _STAR_SQL + """,
top AS (
  SELECT member AS company, count(DISTINCT film_sk) AS films, CAST(sum(gross) AS DECIMAL(25,2)) AS gross,
    avg(CAST(rating AS DOUBLE)) AS mean_rating
  FROM company_facts GROUP BY member ORDER BY films DESC, company LIMIT 20
),
filled AS (SELECT *, coalesce(mean_rating, (SELECT median(mean_rating) FROM top), 0.1) AS filled_rating FROM top),
bounds AS (SELECT min(filled_rating) AS lo, max(filled_rating) AS hi FROM filled)
SELECT company, films, gross, mean_rating, filled_rating,
  CASE WHEN hi = lo THEN 12.0 ELSE 5 + 35 * (filled_rating - lo) / (hi - lo) END AS scaled
FROM filled, bounds
"""
WRITER_OUTPUT_BY_YEAR_SQL = _STAR_SQL + """,
chosen AS (SELECT member FROM writer_facts GROUP BY member ORDER BY count(DISTINCT film_sk) DESC, member LIMIT 10)
SELECT member AS writer, year, count(DISTINCT film_sk) AS films
FROM writer_facts WHERE member IN (SELECT member FROM chosen) AND year IS NOT NULL GROUP BY member, year
"""
LANGUAGE_GENRE_MATRIX_SQL = _STAR_SQL + """,
langs AS (SELECT member FROM language_facts GROUP BY member ORDER BY count(DISTINCT film_sk) DESC, member LIMIT 5),
gens AS (SELECT member FROM genre_facts GROUP BY member ORDER BY count(DISTINCT film_sk) DESC, member LIMIT 20)
SELECT l.member AS language, g.member AS genre, count(DISTINCT l.film_sk) AS films,
  CAST(sum(l.gross) AS DECIMAL(25,2)) AS gross
FROM language_facts l JOIN genre_facts g ON g.film_sk = l.film_sk
WHERE l.member IN (SELECT member FROM langs) AND g.member IN (SELECT member FROM gens)
GROUP BY l.member, g.member
"""
NOMINATIONS_BY_COUNTRY_YEAR_SQL = _STAR_SQL + """,
chosen AS (SELECT member FROM country_facts GROUP BY member ORDER BY sum(nominations) DESC NULLS LAST, member LIMIT 10)
SELECT year, member AS country, CAST(sum(nominations) AS BIGINT) AS nominations, count(DISTINCT film_sk) AS films
FROM country_facts WHERE member IN (SELECT member FROM chosen) AND year IS NOT NULL GROUP BY year, member
"""

HIERARCHY_ROLLUP_SQL = _STAR_SQL + """
SELECT CAST(GROUPING(year) + GROUPING(quarter) + GROUPING(month) + GROUPING(month_name) + GROUPING(date) AS INTEGER)
         * -1 + 5 AS level,
  CASE 5 - (GROUPING(year) + GROUPING(quarter) + GROUPING(month) + GROUPING(month_name) + GROUPING(date))
    WHEN 1 THEN year WHEN 2 THEN quarter WHEN 3 THEN month WHEN 4 THEN month_name WHEN 5 THEN date END AS member,
  CAST(sum(gross) AS DECIMAL(25,2)) AS gross, CAST(sum(rating) AS DECIMAL(20,1)) AS rating,
  CAST(sum(oscars) AS BIGINT) AS oscars, count(rating) AS rated_films
FROM (
  SELECT CAST(t.year AS VARCHAR) AS year, CAST(t.quarter AS VARCHAR) AS quarter, CAST(t.month AS VARCHAR) AS month,
    t.month_name, CAST(t.date AS VARCHAR) AS date, f.gross, f.rating, f.oscars
  FROM fact f LEFT JOIN (
    SELECT DISTINCT CAST(year AS BIGINT) * 10000 + 101 AS time_sk, year, 1 AS quarter, 1 AS month,
      'January' AS month_name, make_date(year, 1, 1) AS date FROM accepted WHERE year IS NOT NULL
  ) t ON t.time_sk = f.time_sk
)
GROUP BY ROLLUP (year, quarter, month, month_name, date)
"""
