"""Analytical reports over the film model: pro-rata awards, actor careers, runtime bands.

Per-film quantities (cast size, company and country counts) are aggregated on
the bridges first and joined to the film grain, so no join multiplies rows
beyond one film's own lists.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import name_key
from marquee.operators.shares import share_sums
from marquee.operators.topk import ranked_text, sorted_names, top_k
from marquee.plans.catalog import FILM_MODEL_SQL, FilmModel, model_of
from marquee.session import checkpoint_dir, scratch_path
from marquee.sources.catalog import write_csv

SHARE = "decimal(38,18)"  # exact enough for per-film shares summed over any number of films


def exact_mean(c: Column, scale: int = 2) -> Column:
    """Aggregate: mean of a numeric column over its non-null values, computed in decimal, rounded half up."""
    s = F.sum(c.cast("decimal(38,10)"))
    n = F.count(c)
    return F.round(F.try_divide(s, n.cast("decimal(20,0)")), scale).cast("double")


def awards_by_company_country(model: FilmModel, year_from: int | None = None, year_to: int | None = None,
                              company: str | None = None, country: str | None = None,
                              n: int = 20) -> DataFrame:
    """Each film's wins, nominations and oscars split evenly over its company x country pairs.

    Only films within the (inclusive) years and with at least one company and one
    country count.  Shares are exact decimals summed per pair and rounded half up
    to cents.  Name filters apply after the shares, so they change no value.
    """
    films = model.films
    if year_from is not None:
        films = films.where(F.col("year") >= year_from)
    if year_to is not None:
        films = films.where(F.col("year") <= year_to)
    comp = model.bridge("company", "company_id").select("film_id", "company_id")
    ctry = model.bridge("country", "country_id").select("film_id", "country_id")
    n_comp = comp.groupBy("film_id").agg(F.count("*").alias("nc"))
    n_ctry = ctry.groupBy("film_id").agg(F.count("*").alias("nk"))
    per_film = (
        films.select("film_id", "wins", "nominations", "oscars")
        .join(n_comp, "film_id")
        .join(n_ctry, "film_id")
        .select("film_id", "wins", "nominations", "oscars", (F.col("nc") * F.col("nk")).alias("pairs"))
    )
    pairs = per_film.join(comp, "film_id").join(ctry, "film_id")
    shares = share_sums(pairs, ["company_id", "country_id"], "pairs", ["wins", "nominations", "oscars"], counted="films")
    totals = shares.select(
        "company_id", "country_id", "films",
        *[F.col(m).cast("decimal(20,2)").alias(m) for m in ("wins", "nominations", "oscars")],
    )
    named = (
        totals.join(model.companies.withColumnRenamed("name", "company"), "company_id")
        .join(model.countries.withColumnRenamed("name", "country"), "country_id")
    )
    if company is not None:
        named = named.where(name_key("company") == name_key(F.lit(company)))
    if country is not None:
        named = named.where(name_key("country") == name_key(F.lit(country)))
    out = named.select(
        F.col("company").cast("string").alias("company"), F.col("country").cast("string").alias("country"),
        "films", "wins", "nominations", "oscars",
    ).orderBy(F.desc("oscars"), F.desc("wins"), F.desc("films"), "company", "country")
    return out.limit(n) if n and n > 0 else out


def actor_metrics(model: FilmModel) -> DataFrame:
    """Per-actor career statistics over the films they are billed in (2 decimals, half up)."""
    cast = model.film_cast
    cast_size = cast.groupBy("film_id").agg(F.count("*").alias("cast_size"))
    films = model.films.join(cast_size, "film_id")
    roi = F.when(
        (F.col("budget") > 0) & F.col("gross").isNotNull(),
        F.try_divide((F.col("gross") - F.col("budget")).cast(SHARE), F.col("budget")) * 100,
    )
    rows = cast.join(films, "film_id").select(
        "person_id", "film_id", "credit_order", "gross", "rating", "votes", "year", "cast_size",
        "wins", "nominations", "oscars", roi.cast(SHARE).alias("roi"),
    )
    awards = share_sums(rows, ["person_id"], "cast_size", ["wins", "nominations", "oscars"])
    agg = rows.groupBy("person_id").agg(
        F.count("*").alias("films"),
        exact_mean(F.col("credit_order")).alias("mean_credit"),
        exact_mean(F.col("gross")).alias("mean_gross"),
        F.sum("gross").cast("decimal(25,2)").alias("total_gross"),
        exact_mean(F.col("roi")).alias("roi_percent"),
        exact_mean(F.col("rating")).alias("mean_rating"),
        F.round(F.stddev_pop(F.col("rating").cast("double")), 2).alias("rating_stddev"),
        exact_mean(F.col("votes"), 0).alias("mean_votes"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ).join(awards.select("person_id", *[F.col(m).cast("double").alias(m) for m in ("wins", "nominations", "oscars")]),
           "person_id")
    return agg.join(model.people, "person_id").select(
        "person_id", F.col("name").cast("string").alias("name"), "films", "mean_credit", "mean_gross",
        "total_gross", "roi_percent", "mean_rating", "rating_stddev", "mean_votes", "wins", "nominations",
        "oscars", "first_year", "last_year", (F.col("last_year") - F.col("first_year")).alias("span"),
    )


def _casting(model: FilmModel, people: DataFrame | None) -> DataFrame:
    """Who plays in which film, for all actors or for ``people`` (with a person_id)."""
    cast = model.film_cast.select("person_id", "film_id")
    return cast if people is None else cast.join(people.select("person_id"), "person_id", "left_semi")


def _actor_member_lists(model: FilmModel, relation: str, count_col: str, people: DataFrame | None) -> DataFrame:
    casting = _casting(model, people)
    actors = casting.select("person_id").distinct()
    dim = {"genre": model.genres, "country": model.countries}[relation].withColumnRenamed(
        f"{relation}_id", "member_id"
    )
    pairs = (
        casting.join(model.bridge(relation).select("film_id", "member_id"), "film_id")
        .select("person_id", "member_id")
        .distinct()
        .join(dim, "member_id")
    )
    lists = pairs.groupBy("person_id").agg(
        F.count("*").alias(count_col), sorted_names(F.col("name").cast("string")).alias("names")
    )
    return actors.join(lists, "person_id", "left").select(
        "person_id", F.coalesce(count_col, F.lit(0)).alias(count_col), "names"
    )


def actor_genres(model: FilmModel, people: DataFrame | None = None) -> DataFrame:
    """Per actor: the number of distinct genres of their films and the names, sorted, joined by ', '."""
    return _actor_member_lists(model, "genre", "genres", people)


def actor_countries(model: FilmModel, people: DataFrame | None = None) -> DataFrame:
    """Per actor: the number of distinct countries of their films and the names, sorted, joined by ', '."""
    return _actor_member_lists(model, "country", "countries", people)


def _top_partners(pairs: DataFrame, k: int, alias: str, people: DataFrame) -> DataFrame:
    """pairs: person_id, partner_id, film_id (distinct) -> person_id, 'Name (n); ...' of the k best partners."""
    counts = pairs.groupBy("person_id", "partner_id").agg(F.count("*").alias("n"))
    named = counts.join(
        people.select(F.col("person_id").alias("partner_id"), F.col("name").cast("string").alias("partner")),
        "partner_id",
    )
    best = top_k(named, ["person_id"], [F.desc("n"), F.col("partner"), F.col("partner_id")], k)
    text = F.concat(F.col("partner"), F.lit(" ("), F.col("n").cast("string"), F.lit(")"))
    return ranked_text(best, ["person_id"], "rank", text, "; ", alias)


def actor_top_directors(model: FilmModel, k: int = 3, people: DataFrame | None = None) -> DataFrame:
    """Per actor: the k directors sharing most films, as 'Name (n)' joined by '; '."""
    pairs = (
        _casting(model, people)
        .join(model.bridge("director").select("film_id", F.col("member_id").alias("partner_id")), "film_id")
        .distinct()
    )
    return _top_partners(pairs, k, "top_directors", model.people)


def actor_top_costars(model: FilmModel, k: int = 3, people: DataFrame | None = None) -> DataFrame:
    """Per actor: the k other actors sharing most films, as 'Name (n)' joined by '; '."""
    cast = model.film_cast.select("person_id", "film_id")
    pairs = _casting(model, people).join(
        cast.select("film_id", F.col("person_id").alias("partner_id")), "film_id"
    ).where(F.col("person_id") != F.col("partner_id"))
    return _top_partners(pairs, k, "top_costars", model.people)


def actor_profile(model: FilmModel, min_films: int = 3, min_debut: int | None = None,
                  min_rating: float | None = None, n: int = 50) -> DataFrame:
    """Actor metrics with genres, top directors and top co-stars attached, filtered and ranked.

    The actors are chosen first, so the lists are built only for those returned.
    """
    m = actor_metrics(model).where(F.col("films") >= min_films)
    if min_debut is not None:
        m = m.where(F.col("first_year") >= min_debut)
    if min_rating is not None:
        m = m.where(F.col("mean_rating") >= min_rating)
    order = [F.desc_nulls_last("oscars"), F.desc_nulls_last("total_gross"), F.desc("films"), "name", "person_id"]
    if n and n > 0:
        m = m.orderBy(*order).limit(n)
    checkpoint_dir(m.sparkSession)
    m = m.checkpoint()
    g = actor_genres(model, m).withColumnRenamed("names", "genre_names")
    return (
        m.join(g, "person_id", "left")
        .join(actor_top_directors(model, people=m), "person_id", "left")
        .join(actor_top_costars(model, people=m), "person_id", "left")
        .select("person_id", "name", "films", "total_gross", "mean_rating", "oscars", "first_year",
                "genres", "genre_names", "top_directors", "top_costars")
        .orderBy(*order)
    )


def runtime_bands(model: FilmModel) -> DataFrame:
    """Per runtime band (short < 90, medium 90-120, long otherwise, unknown runtimes included): counts and means."""
    band = (
        F.when(F.col("minutes") < 90, "short")
        .when(F.col("minutes").between(90, 120), "medium")
        .otherwise("long")
    )
    ratio = F.when(
        (F.col("budget") > 0) & F.col("gross").isNotNull(),
        F.try_divide(F.col("gross").cast("double"), F.col("budget").cast("double")),
    )
    return (
        model.films.select(band.alias("band"), "rating", "gross", "oscars", ratio.alias("ratio"))
        .groupBy("band")
        .agg(
            F.count("*").alias("films"),
            F.avg(F.col("rating").cast("double")).alias("mean_rating"),
            F.avg(F.col("gross").cast("double")).alias("mean_gross"),
            F.avg(F.col("oscars").cast("double")).alias("mean_oscars"),
            F.avg("ratio").alias("mean_roi_ratio"),
        )
        .orderBy("band")
    )


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV with a header to ``path``; returns the report, computed once.

    The report is checkpointed first, so the export and the returned rows are the
    same rows and the aggregation behind them runs once.
    """
    checkpoint_dir(report.sparkSession)
    done = report.checkpoint(eager=True)
    write_csv(done, path)
    return done


def run_awards_by_company_country(spark: SparkSession, folder: str, n: int = 20, target: str | None = None) -> DataFrame:
    """The report as scheduled: films from 2000 up to the current year, exported as CSV."""
    report = awards_by_company_country(model_of(spark, folder), 2000, _dt.date.today().year, n=n)
    return export_report(report, target or scratch_path(spark, "awards-by-company-country"))


def run_actor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return actor_metrics(model_of(spark, folder))


def run_actor_genres(spark: SparkSession, folder: str) -> DataFrame:
    return actor_genres(model_of(spark, folder))


def run_actor_countries(spark: SparkSession, folder: str) -> DataFrame:
    return actor_countries(model_of(spark, folder))


def run_actor_top_directors(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return actor_top_directors(model_of(spark, folder), k)


def run_actor_top_costars(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return actor_top_costars(model_of(spark, folder), k)


def run_actor_profile(spark: SparkSession, folder: str) -> DataFrame:
    return actor_profile(model_of(spark, folder))


def run_runtime_bands(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_bands(model_of(spark, folder))


def _exact_mean_sql(col: str, scale: int, digits: int) -> str:
    """Mean of a decimal column with ``scale`` places, rounded half up to ``digits`` places, in integers."""
    k = digits - scale
    up, down = 10 ** max(k, 0), 10 ** max(-k, 0)
    total = f"CAST(sum({col} * {10 ** scale}) AS HUGEINT)"
    n = f"count({col})"
    return (f"(CASE WHEN {n} > 0 THEN CAST(sign({total}) * ((2 * abs({total}) * {up} + {n} * {down}) "
            f"// (2 * {n} * {down})) AS DOUBLE) / {10 ** digits} END)")


def _exact_shares_sql(name: str, source: str, keys: str, den: str, values: tuple[str, ...]) -> str:
    """CTEs ending in ``name``: per ``keys``, each value's sum of value / den rounded half up to cents,
    computed with integers over the least common multiple of the group's denominators."""
    sums = ", ".join(f"sum(coalesce({v}, 0)) AS {v}" for v in values)
    nums = ", ".join(f"sum(CAST(c.{v} AS HUGEINT) * (p.l // c.d)) AS {v}" for v in values)
    rounded = ", ".join(f"CAST((200 * {v} + l) // (2 * l) AS DOUBLE) / 100 AS {v}" for v in values)
    return f"""
{name}_per_d AS (SELECT {keys}, {den} AS d, {sums} FROM {source} GROUP BY {keys}, {den}),
{name}_lcm AS (SELECT {keys}, list_reduce(list(CAST(d AS HUGEINT)), lambda a, b: lcm(a, b)) AS l
               FROM {name}_per_d GROUP BY {keys}),
{name}_num AS (SELECT {", ".join("c." + k.strip() for k in keys.split(","))}, p.l, {nums}
               FROM {name}_per_d c JOIN {name}_lcm p USING ({keys}) GROUP BY ALL),
{name} AS (SELECT {keys}, {rounded} FROM {name}_num)"""


# The reports stated in plain SQL over the film model (DuckDB dialect), as
# scheduled: awards from 2000 to the current year, top 20; profiles of actors
# with at least 3 films, top 50; k = 3 partners.
_ACTOR_FILMS_SQL = """,
cast_size AS (SELECT film_id, count(*) AS cast_size FROM links WHERE relation = 'cast' GROUP BY film_id),
actor_films AS (
  SELECT l.member_id AS person_id, l.position AS credit_order, f.*, c.cast_size
  FROM links l JOIN accepted f ON f.film_id = l.film_id JOIN cast_size c ON c.film_id = l.film_id
  WHERE l.relation = 'cast'
),
people AS (SELECT member_id AS person_id, name FROM members WHERE dimension = 'person'),
""" + _exact_shares_sql("actor_awards", "actor_films", "person_id", "cast_size", ("wins", "nominations", "oscars")) + """,
metrics_base AS (
  SELECT a.person_id, p.name, count(*) AS films,
    """ + _exact_mean_sql("credit_order", 0, 2) + """ AS mean_credit,
    """ + _exact_mean_sql("gross", 2, 2) + """ AS mean_gross,
    CAST(sum(gross) AS DECIMAL(25,2)) AS total_gross,
    round(sum(CASE WHEN budget > 0 AND gross IS NOT NULL THEN (gross - budget) / budget * 100 END)
          / count(CASE WHEN budget > 0 AND gross IS NOT NULL THEN 1 END), 2) AS roi_percent,
    """ + _exact_mean_sql("rating", 1, 2) + """ AS mean_rating,
    round(stddev_pop(CAST(rating AS DOUBLE)), 2) AS rating_stddev,
    """ + _exact_mean_sql("votes", 0, 0) + """ AS mean_votes,
    min(year) AS first_year, max(year) AS last_year, max(year) - min(year) AS span
  FROM actor_films a JOIN people p ON p.person_id = a.person_id
  GROUP BY a.person_id, p.name
),
metrics AS (
  SELECT m.person_id, m.name, m.films, m.mean_credit, m.mean_gross, m.total_gross, m.roi_percent, m.mean_rating,
         m.rating_stddev, m.mean_votes, w.wins, w.nominations, w.oscars, m.first_year, m.last_year, m.span
  FROM metrics_base m JOIN actor_awards w USING (person_id)
),
actor_genre AS (
  SELECT a.person_id, count(DISTINCT m.member_id) AS genres,
         string_agg(DISTINCT m.name, ', ' ORDER BY m.name) AS names
  FROM (SELECT DISTINCT person_id, film_id FROM actor_films) a
  LEFT JOIN links l ON l.relation = 'genre' AND l.film_id = a.film_id
  LEFT JOIN members m ON m.dimension = 'genre' AND m.member_id = l.member_id
  GROUP BY a.person_id
),
director_pairs AS (
  SELECT a.person_id, d.member_id AS partner_id, count(DISTINCT a.film_id) AS n
  FROM actor_films a JOIN links d ON d.relation = 'director' AND d.film_id = a.film_id
  GROUP BY a.person_id, d.member_id
),
costar_pairs AS (
  SELECT a.person_id, b.member_id AS partner_id, count(DISTINCT a.film_id) AS n
  FROM actor_films a JOIN links b ON b.relation = 'cast' AND b.film_id = a.film_id AND b.member_id <> a.person_id
  GROUP BY a.person_id, b.member_id
),
top_directors AS (
  SELECT d.person_id, string_agg(p.name || ' (' || n || ')', '; ' ORDER BY n DESC, p.name, partner_id) AS top_directors
  FROM (SELECT c.*, row_number() OVER (PARTITION BY c.person_id ORDER BY n DESC, q.name, partner_id) AS r
        FROM director_pairs c JOIN people q ON q.person_id = c.partner_id) d JOIN people p ON p.person_id = d.partner_id
  WHERE r <= 3 GROUP BY d.person_id
),
top_costars AS (
  SELECT d.person_id, string_agg(p.name || ' (' || n || ')', '; ' ORDER BY n DESC, p.name, partner_id) AS top_costars
  FROM (SELECT c.*, row_number() OVER (PARTITION BY c.person_id ORDER BY n DESC, q.name, partner_id) AS r
        FROM costar_pairs c JOIN people q ON q.person_id = c.partner_id) d JOIN people p ON p.person_id = d.partner_id
  WHERE r <= 3 GROUP BY d.person_id
)
"""
_ACTOR_MODEL_SQL = FILM_MODEL_SQL.rstrip().rstrip(")") + ")" + _ACTOR_FILMS_SQL

AWARDS_BY_COMPANY_COUNTRY_SQL = FILM_MODEL_SQL.rstrip().rstrip(")") + ")" + f"""
, per_film AS (
  SELECT f.film_id, f.wins, f.nominations, f.oscars,
         (SELECT count(*) FROM links WHERE relation = 'company' AND film_id = f.film_id)
         * (SELECT count(*) FROM links WHERE relation = 'country' AND film_id = f.film_id) AS pairs
  FROM accepted f WHERE f.year BETWEEN 2000 AND {_dt.date.today().year}
),
pair_rows AS (
  SELECT a.member_id AS company_id, b.member_id AS country_id, p.*
  FROM per_film p
  JOIN links a ON a.relation = 'company' AND a.film_id = p.film_id
  JOIN links b ON b.relation = 'country' AND b.film_id = p.film_id
),""" + _exact_shares_sql("pair_awards", "pair_rows", "company_id, country_id", "pairs",
                          ("wins", "nominations", "oscars")) + """
SELECT co.name AS company, ct.name AS country, count(DISTINCT r.film_id) AS films,
  CAST(any_value(w.wins) AS DECIMAL(20,2)) AS wins, CAST(any_value(w.nominations) AS DECIMAL(20,2)) AS nominations,
  CAST(any_value(w.oscars) AS DECIMAL(20,2)) AS oscars
FROM pair_rows r JOIN pair_awards w USING (company_id, country_id)
JOIN members co ON co.dimension = 'company' AND co.member_id = r.company_id
JOIN members ct ON ct.dimension = 'country' AND ct.member_id = r.country_id
GROUP BY r.company_id, co.name, r.country_id, ct.name
ORDER BY oscars DESC, wins DESC, films DESC, company, country
LIMIT 20
"""
ACTOR_METRICS_SQL = _ACTOR_MODEL_SQL + "SELECT * FROM metrics"
ACTOR_GENRES_SQL = _ACTOR_MODEL_SQL + "SELECT person_id, genres, names FROM actor_genre"
ACTOR_COUNTRIES_SQL = _ACTOR_MODEL_SQL.replace(
    "l.relation = 'genre' AND l.film_id = a.film_id", "l.relation = 'country' AND l.film_id = a.film_id").replace(
    "m.dimension = 'genre' AND m.member_id = l.member_id", "m.dimension = 'country' AND m.member_id = l.member_id"
) + "SELECT person_id, genres AS countries, names FROM actor_genre"
ACTOR_TOP_DIRECTORS_SQL = _ACTOR_MODEL_SQL + "SELECT person_id, top_directors FROM top_directors"
ACTOR_TOP_COSTARS_SQL = _ACTOR_MODEL_SQL + "SELECT person_id, top_costars FROM top_costars"
ACTOR_PROFILE_SQL = _ACTOR_MODEL_SQL + """
SELECT m.person_id, m.name, m.films, m.total_gross, m.mean_rating, m.oscars, m.first_year,
       g.genres, g.names AS genre_names, d.top_directors, c.top_costars
FROM metrics m LEFT JOIN actor_genre g USING (person_id) LEFT JOIN top_directors d USING (person_id)
LEFT JOIN top_costars c USING (person_id)
WHERE m.films >= 3
ORDER BY m.oscars DESC NULLS LAST, m.total_gross DESC NULLS LAST, m.films DESC, m.name, m.person_id
LIMIT 50
"""
RUNTIME_BANDS_SQL = FILM_MODEL_SQL + """
SELECT CASE WHEN minutes < 90 THEN 'short' WHEN minutes BETWEEN 90 AND 120 THEN 'medium' ELSE 'long' END AS band,
  count(*) AS films, avg(CAST(rating AS DOUBLE)) AS mean_rating, avg(CAST(gross AS DOUBLE)) AS mean_gross,
  avg(CAST(oscars AS DOUBLE)) AS mean_oscars,
  avg(CASE WHEN budget > 0 AND gross IS NOT NULL THEN CAST(gross AS DOUBLE) / CAST(budget AS DOUBLE) END) AS mean_roi_ratio
FROM accepted GROUP BY 1 ORDER BY 1
"""
