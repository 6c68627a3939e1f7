"""Keyed views, searches and view-based reports over the JSON document store.

Each view maps documents to (key, doc_id, values) rows and optionally carries
the count per key.  Map steps become ``filter``/``explode``/``select``;
reducers become grouped aggregations.  "Has x" means x is present and not 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.views import has, view_rows, view_totals, with_key_count
from marquee.session import scratch_path
from marquee.sources import documents as D


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return D.read_store(spark, f"{folder.rstrip('/')}/doc_store.parquet")


# ---- views over nested film documents -------------------------------------------------

def view_by_year(docs: DataFrame) -> DataFrame:
    rows = docs.where(has("year")).select("doc_id", "title", "year", "rating", "genres", "gross")
    return with_key_count(rows, ["year"], "films")


def view_by_genre(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.explode("genres").alias("genre"), "doc_id", "title", "year", "rating", "gross")
    return with_key_count(rows, ["genre"], "films")


def view_by_rating(docs: DataFrame) -> DataFrame:
    return docs.where(has("rating")).select("doc_id", "title", "year", "rating", "genres", "votes")


def view_by_decade(docs: DataFrame) -> DataFrame:
    rows = docs.where(has("year")).select(
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), "doc_id", "title", "year", "rating"
    )
    return with_key_count(rows, ["decade"], "films")


def view_by_gross(docs: DataFrame) -> DataFrame:
    ratio = F.when(has("budget"), F.col("gross") / F.col("budget"))
    return docs.where(has("gross")).select("doc_id", "title", "year", "gross", "budget", ratio.alias("ratio"))


def runtime_class(minutes) -> F.Column:
    return (
        F.when(minutes < 90, "short").when(minutes < 120, "medium").when(minutes < 180, "long").otherwise("epic")
    )


def view_by_runtime_class(docs: DataFrame) -> DataFrame:
    rows = docs.where(has("minutes")).select(
        runtime_class(F.col("minutes")).alias("class"), "doc_id", "title", "minutes", "year"
    )
    return with_key_count(rows, ["class"], "films")


def view_by_country(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.explode("countries").alias("country"), "doc_id", "title", "year", "rating")
    return with_key_count(rows, ["country"], "films")


def _credits(docs: DataFrame) -> DataFrame:
    """One row per credit entry: role, name, credit_order (actors), position in the document's credit list."""
    null_order = F.lit(None).cast("int")
    listed = F.concat(
        F.transform(F.coalesce("directors", F.array().cast(D.PERSON_REF)),
                    lambda p: F.struct(F.lit("director").alias("role"), p["nome"].alias("name"),
                                       null_order.alias("credit_order"))),
        F.transform(F.coalesce("actors", F.array().cast(D.ACTOR_REF)),
                    lambda p: F.struct(F.lit("actor").alias("role"), p["nome"].alias("name"),
                                       p["ordem_credito"].alias("credit_order"))),
        F.transform(F.coalesce("writers", F.array().cast(D.PERSON_REF)),
                    lambda p: F.struct(F.lit("writer").alias("role"), p["nome"].alias("name"),
                                       null_order.alias("credit_order"))),
    )
    return docs.select("doc_id", "title", "year", "rating", listed.alias("credits"))


def _named_credits(docs: DataFrame) -> DataFrame:
    rows = _credits(docs).select("doc_id", "title", "year", "rating", F.inline("credits")).where("name is not null")
    return rows.select("role", "name", "doc_id", "title", "year", "rating", "credit_order")


def credits_by_role(docs: DataFrame) -> DataFrame:
    return with_key_count(_named_credits(docs), ["role", "name"], "credits")


def collaborations(docs: DataFrame) -> DataFrame:
    """Every pair of credit positions i < j of a document, names in binary order (missing last), roles as listed.

    Pairs are generated inside each document's own credit list (map side, no shuffle).
    """
    c = _credits(docs)
    pairs = F.flatten(
        F.transform(
            "credits",
            lambda x, i: F.transform(
                F.slice("credits", i + 2, F.greatest(F.size("credits") - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
    p = c.select("doc_id", "title", "year", F.explode(pairs).alias("p"))
    a, b = F.col("p.a.name"), F.col("p.b.name")
    in_order = (a <= b) | b.isNull()
    return p.select(
        F.when(in_order, a).otherwise(b).alias("name_a"),
        F.when(in_order, b).otherwise(a).alias("name_b"),
        F.col("p.a.role").alias("role_a"),
        F.col("p.b.role").alias("role_b"),
        "doc_id", "title", "year",
    )


def filmographies(people: DataFrame) -> DataFrame:
    sizes = {r: F.coalesce(F.size(c), F.lit(0)) for r, c in
             (("director", "directed"), ("actor", "acted"), ("writer", "wrote"))}
    sizes = {r: F.when(s < 0, 0).otherwise(s) for r, s in sizes.items()}
    roles = F.array_compact(F.array(*[F.when(s > 0, F.lit(r)) for r, s in sizes.items()]))
    return people.select(
        "doc_id", "name", (sizes["director"] + sizes["actor"] + sizes["writer"]).cast("bigint").alias("total"),
        roles.alias("roles"), "first_year", "last_year",
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def year_stats(docs: DataFrame) -> DataFrame:
    """Per year: films, means of rating and minutes with missing as 0, totals of gross, budget and wins."""
    return (
        docs.where(has("year"))
        .groupBy("year")
        .agg(
            F.count("*").alias("films"),
            F.avg(_zero("rating")).alias("mean_rating"),
            F.avg(_zero("minutes").cast("double")).alias("mean_minutes"),
            F.sum(_zero("gross")).alias("total_gross"),
            F.sum(_zero("budget")).alias("total_budget"),
            F.sum(_zero("wins")).alias("total_wins"),
        )
    )


def view_by_roi_class(docs: DataFrame) -> DataFrame:
    ratio = F.col("gross") / F.col("budget")
    cls = F.when(ratio < 1, "loss").when(ratio < 2, "low").when(ratio < 5, "medium").otherwise("high")
    rows = docs.where(has("budget") & has("gross")).select(
        cls.alias("class"), "doc_id", "title", ratio.alias("ratio"), "budget", "gross"
    )
    return with_key_count(rows, ["class"], "films")


# ---- reports composed from views ------------------------------------------------------

def year_overview(docs: DataFrame, year: int) -> DataFrame:
    """One year's count, statistics and sorted film ids; no row when the year has no films."""
    one = docs.where(has("year") & (F.col("year") == year))
    return one.groupBy("year").agg(
        F.count("*").alias("films"),
        F.avg(_zero("rating")).alias("mean_rating"),
        F.sum(_zero("gross")).alias("total_gross"),
        F.array_sort(F.collect_list("doc_id")).alias("film_keys"),
    )


def top_directors(docs: DataFrame, n: int = 10) -> DataFrame:
    credits = _named_credits(docs).where(F.col("role") == "director")
    return (
        credits.groupBy(F.col("name").alias("director")).agg(F.count("*").alias("films"))
        .orderBy(F.desc("films"), "director")
        .limit(n)
    )


def decade_trends(docs: DataFrame) -> DataFrame:
    """Per decade: films and the year statistics combined, means weighted by film."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (
        docs.where(has("year"))
        .groupBy(decade.alias("decade"))
        .agg(
            F.count("*").alias("films"),
            F.avg(_zero("rating")).alias("mean_rating"),
            F.avg(_zero("minutes").cast("double")).alias("mean_minutes"),
            F.sum(_zero("gross")).alias("total_gross"),
            F.sum(_zero("wins")).alias("total_wins"),
        )
    )


# ---- searches -------------------------------------------------------------------------

def get_document(docs: DataFrame, doc_id: str) -> DataFrame:
    return docs.where(F.col("doc_id") == doc_id).select("doc_id", "body")


def search_titles(docs: DataFrame, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Titles matching an unanchored regular expression; case folding is Unicode-aware."""
    flags = "(?iu)" if ignore_case else ""
    return docs.where(F.col("title").rlike(flags + pattern)).select("doc_id", "title", "year", "rating", "genres")


def find_by_year(docs: DataFrame, year: int) -> DataFrame:
    return docs.where(F.col("year") == year).select("doc_id", "title", "year", "rating", "genres", "gross")


def find_by_genre(docs: DataFrame, genre: str) -> DataFrame:
    return docs.where(F.array_contains("genres", genre)).select("doc_id", "title", "year", "rating", "gross")


def find_top_rated(docs: DataFrame, n: int = 10, min_rating: float = 8.0) -> DataFrame:
    directors = F.coalesce(F.transform("directors", lambda p: p["nome"]), F.array().cast("array<string>"))
    return (
        docs.where(F.col("rating") >= min_rating)
        .select("doc_id", "title", "year", "rating", "genres", directors.alias("directors"))
        .orderBy(F.desc("rating"), "title", "doc_id")
        .limit(n)
    )


def search_people(people: DataFrame, pattern: str) -> DataFrame:
    return people.where(F.col("name").rlike("(?iu)" + pattern)).select(
        "doc_id", "name", "total_credits", "first_year", "last_year"
    )


def find_by_decade(docs: DataFrame, start: int) -> DataFrame:
    return (
        docs.where(F.col("year").between(start, start + 9))
        .select("doc_id", "title", "year", "rating", "genres")
        .orderBy(F.desc_nulls_last("rating"), "title", "doc_id")
    )


def box_office_leaders(docs: DataFrame, min_gross: float = 100_000_000) -> DataFrame:
    return (
        docs.where(F.col("gross") >= min_gross)
        .select("doc_id", "title", "year", "gross", "gross_domestic", "gross_opening", "budget")
        .orderBy(F.desc("gross"), "doc_id")
    )


def genre_statistics(docs: DataFrame, n: int | None = None) -> DataFrame:
    out = (
        docs.select(F.explode("genres").alias("genre"))
        .groupBy("genre").agg(F.count("*").alias("films"))
        .orderBy(F.desc("films"), "genre")
    )
    return out.limit(n) if n is not None else out


# ---- views over flat film documents ---------------------------------------------------

def flat_by_year(flat: DataFrame) -> DataFrame:
    return flat.where(has("year")).select("doc_id", "title", "year", "rating", "gross")


def flat_by_genre(flat: DataFrame) -> DataFrame:
    return flat.select(F.explode("genres").alias("genre"), "doc_id", "title", "year", "rating")


def flat_by_actor(flat: DataFrame) -> DataFrame:
    return flat.select(F.explode("stars").alias("s"), "doc_id", "title", "year", "rating", "gross").select(
        F.col("s.nome").alias("actor"), "doc_id", "title", "year", F.col("s.ordem_credito").alias("credit_order"),
        "rating", "gross",
    )


def flat_by_director(flat: DataFrame) -> DataFrame:
    return flat.select(F.explode("directors").alias("director"), "doc_id", "title", "year", "rating", "gross")


def flat_by_company(flat: DataFrame) -> DataFrame:
    return flat.select(F.explode("companies").alias("company"), "doc_id", "title", "year", "gross", "budget")


def flat_by_country(flat: DataFrame) -> DataFrame:
    return flat.select(F.explode("countries").alias("country"), "doc_id", "title", "year", "rating")


def flat_by_gross(flat: DataFrame) -> DataFrame:
    return flat.where(has("gross")).select("doc_id", "title", "year", "gross", "budget")


def flat_by_rating(flat: DataFrame) -> DataFrame:
    return flat.where(has("rating")).select("doc_id", "title", "year", "rating", "votes")


def gross_per_year(flat: DataFrame) -> DataFrame:
    return flat.where(has("year") & has("gross")).groupBy("year").agg(F.sum("gross").alias("total_gross"))


def films_per_genre(flat: DataFrame) -> DataFrame:
    return flat_by_genre(flat).groupBy("genre").agg(F.count("*").alias("films"))


def rating_stats_per_year(flat: DataFrame) -> DataFrame:
    return flat.where(has("year") & has("rating")).groupBy("year").agg(
        F.sum("rating").alias("sum"), F.count("*").alias("count"), F.min("rating").alias("min"),
        F.max("rating").alias("max"), F.sum(F.col("rating") * F.col("rating")).alias("sumsqr"),
    )


def wins_per_actor(flat: DataFrame) -> DataFrame:
    rows = flat.where(has("wins") & (F.size("stars") > 0)).select(
        F.explode("stars").alias("s"), (F.col("wins") / F.size("stars")).alias("share")
    )
    return rows.groupBy(F.col("s.nome").alias("actor")).agg(F.sum("share").alias("wins"))


def flat_lookups(flat: DataFrame, year: int, actor: str, genre: str) -> DataFrame:
    """The document twins of the five relational lookups, stacked with a lookup label.

    By year (all rows), by actor (all rows), the first 20 of one genre by key
    order, the 10 largest grosses and the first 10 genre counts by name.
    """
    cols = ["lookup", "key", "doc_id", "title", "value"]
    by_year = view_rows(flat_by_year(flat), ["year"], key=year).select(
        F.lit("by_year").alias("lookup"), F.col("year").cast("string").alias("key"), "doc_id", "title",
        F.col("rating").alias("value"))
    by_actor = view_rows(flat_by_actor(flat), ["actor"], key=actor).select(
        F.lit("by_actor").alias("lookup"), F.col("actor").alias("key"), "doc_id", "title",
        F.col("rating").alias("value"))
    by_genre = view_rows(flat_by_genre(flat), ["genre"], key=genre, n=20).select(
        F.lit("by_genre").alias("lookup"), F.col("genre").alias("key"), "doc_id", "title",
        F.col("rating").alias("value"))
    top_gross = view_rows(flat_by_gross(flat), ["gross"], descending=True, n=10).select(
        F.lit("top_gross").alias("lookup"), F.col("gross").cast("string").alias("key"), "doc_id", "title",
        F.col("gross").alias("value"))
    counts = view_totals(flat_by_genre(flat).withColumn("doc_id", F.col("doc_id")), ["genre"], group_level=1)
    genre_counts = counts.orderBy("genre").limit(10).select(
        F.lit("genre_counts").alias("lookup"), F.col("genre").alias("key"), F.lit(None).cast("string").alias("doc_id"),
        F.lit(None).cast("string").alias("title"), F.col("value").cast("double").alias("value"))
    out = by_year
    for part in (by_actor, by_genre, top_gross, genre_counts):
        out = out.unionByName(part)
    return out.select(*cols)


# ---- jobs over a store folder ---------------------------------------------------------

def _films(spark, folder):
    return D.film_documents(_store(spark, folder))


def _flat(spark, folder):
    return D.flat_documents(_store(spark, folder))


def _people(spark, folder):
    return D.person_documents(_store(spark, folder))


def run_view_by_year(spark, folder): return view_by_year(_films(spark, folder))
def run_view_by_genre(spark, folder): return view_by_genre(_films(spark, folder))
def run_view_by_rating(spark, folder): return view_by_rating(_films(spark, folder))
def run_view_by_decade(spark, folder): return view_by_decade(_films(spark, folder))
def run_view_by_gross(spark, folder): return view_by_gross(_films(spark, folder))
def run_view_by_runtime_class(spark, folder): return view_by_runtime_class(_films(spark, folder))
def run_view_by_country(spark, folder): return view_by_country(_films(spark, folder))
def run_credits_by_role(spark, folder): return credits_by_role(_films(spark, folder))
def run_collaborations(spark, folder): return collaborations(_films(spark, folder))
def run_filmographies(spark, folder): return filmographies(_people(spark, folder))
def run_year_stats(spark, folder): return year_stats(_films(spark, folder))
def run_view_by_roi_class(spark, folder): return view_by_roi_class(_films(spark, folder))
def run_year_overview(spark, folder, year: int = 2020): return year_overview(_films(spark, folder), year)
def run_top_directors(spark, folder, n: int = 10): return top_directors(_films(spark, folder), n)
def run_decade_trends(spark, folder): return decade_trends(_films(spark, folder))


def run_view_rows(spark, folder, start: int = 2000, end: int = 2009):
    """Rows of the by-year view for an inclusive range of years."""
    return view_rows(view_by_year(_films(spark, folder)), ["year"], start=start, end=end)


def run_view_totals(spark, folder, group_level: int = 1):
    """Credits per role (the credits view reduced by its first key part)."""
    return view_totals(credits_by_role(_films(spark, folder)), ["role", "name"], group_level=group_level)


def _get_or_first(docs: DataFrame, doc_id: str | None) -> DataFrame:
    if doc_id is None:
        first = docs.agg(F.min("doc_id").alias("doc_id"))
        return docs.join(first, "doc_id", "left_semi").select("doc_id", "body")
    return get_document(docs, doc_id)


def run_get_film(spark, folder, doc_id: str | None = None):
    """The film document of ``doc_id``; by default the one with the smallest id."""
    return _get_or_first(_films(spark, folder), doc_id)


def run_search_titles(spark, folder, pattern: str = "station", ignore_case: bool = True):
    return search_titles(_films(spark, folder), pattern, ignore_case)


def run_find_top_rated(spark, folder, n: int = 10): return find_top_rated(_films(spark, folder), n)


def run_get_person(spark, folder, doc_id: str | None = None):
    """The person document of ``doc_id``; by default the one with the smallest id."""
    return _get_or_first(_people(spark, folder), doc_id)


def run_search_people(spark, folder, pattern: str = "^lena "): return search_people(_people(spark, folder), pattern)
def run_box_office_leaders(spark, folder, min_gross: float = 100_000_000):
    return box_office_leaders(_films(spark, folder), min_gross)
def run_find_by_year(spark, folder, year: int = 2020): return find_by_year(_films(spark, folder), year)
def run_find_by_genre(spark, folder, genre: str = "Drama"): return find_by_genre(_films(spark, folder), genre)
def run_find_by_decade(spark, folder, start: int = 2000): return find_by_decade(_films(spark, folder), start)
def run_genre_statistics(spark, folder, n: int | None = None): return genre_statistics(_films(spark, folder), n)
def run_flat_by_year(spark, folder): return flat_by_year(_flat(spark, folder))
def run_flat_by_genre(spark, folder): return flat_by_genre(_flat(spark, folder))
def run_flat_by_actor(spark, folder): return flat_by_actor(_flat(spark, folder))
def run_flat_by_director(spark, folder): return flat_by_director(_flat(spark, folder))
def run_flat_by_company(spark, folder): return flat_by_company(_flat(spark, folder))
def run_flat_by_country(spark, folder): return flat_by_country(_flat(spark, folder))
def run_flat_by_gross(spark, folder): return flat_by_gross(_flat(spark, folder))
def run_flat_by_rating(spark, folder): return flat_by_rating(_flat(spark, folder))
def run_gross_per_year(spark, folder): return gross_per_year(_flat(spark, folder))
def run_films_per_genre(spark, folder): return films_per_genre(_flat(spark, folder))
def run_rating_stats_per_year(spark, folder): return rating_stats_per_year(_flat(spark, folder))
def run_wins_per_actor(spark, folder): return wins_per_actor(_flat(spark, folder))


def run_flat_lookups(spark, folder, year: int = 2020, actor: str = "Lena R. Urquhart", genre: str = "Drama"):
    return flat_lookups(_flat(spark, folder), year, actor, genre)


def run_invalid_documents(spark, folder):
    """Live store documents whose body is not valid JSON, set aside for repair."""
    return D.invalid_bodies(_store(spark, folder))


def run_read_documents(spark, folder, kind: str = "filme", quarantine: str | None = None):
    """Documents of one kind; live ones whose body isn't valid JSON are written to ``quarantine`` (by default a new folder)."""
    D.invalid_bodies(_store(spark, folder)).write.parquet(quarantine or scratch_path(spark, "invalid-documents"))
    return D.read_documents(_store(spark, folder), kind)


# ---- the views stated in plain SQL over the store listing (DuckDB dialect) --------------

_FILM_DOCS_SQL = """
WITH live AS (SELECT doc_id, rev, body FROM doc_store WHERE NOT deleted AND json_valid(body)),
film_docs AS (
  SELECT doc_id, body,
    json_extract_string(body, '$.titulo') AS title,
    TRY_CAST(json_extract(body, '$.ano_lancamento') AS INTEGER) AS year,
    TRY_CAST(json_extract(body, '$.nota_imdb') AS DOUBLE) AS rating,
    TRY_CAST(json_extract(body, '$.votos_imdb') AS DOUBLE) AS votes,
    TRY_CAST(json_extract(body, '$.duracao_minutos') AS INTEGER) AS minutes,
    TRY_CAST(json_extract(body, '$.generos') AS VARCHAR[]) AS genres,
    TRY_CAST(json_extract(body, '$.paises_origem') AS VARCHAR[]) AS countries,
    TRY_CAST(json_extract(body, '$.financeiro.bilheteria.mundial') AS DOUBLE) AS gross,
    TRY_CAST(json_extract(body, '$.financeiro.bilheteria.eua_canada') AS DOUBLE) AS gross_domestic,
    TRY_CAST(json_extract(body, '$.financeiro.bilheteria.abertura') AS DOUBLE) AS gross_opening,
    TRY_CAST(json_extract(body, '$.financeiro.orcamento') AS DOUBLE) AS budget,
    TRY_CAST(json_extract(body, '$.premios.vitorias') AS DOUBLE) AS wins,
    coalesce(json_extract_string(body, '$.pessoas.diretores[*].nome'), []) AS director_names,
    coalesce(json_extract_string(body, '$.pessoas.atores_principais[*].nome'), []) AS actor_names,
    coalesce(TRY_CAST(json_extract(body, '$.pessoas.atores_principais[*].ordem_credito') AS INTEGER[]), []) AS actor_orders,
    coalesce(json_extract_string(body, '$.pessoas.roteiristas[*].nome'), []) AS writer_names
  FROM live WHERE json_extract_string(body, '$.type') = 'filme'
),
credits AS (
  SELECT doc_id, title, year, rating, list_filter(list_concat(
      list_transform(director_names, lambda n: {'role': 'director', 'name': n, 'credit_order': NULL::INTEGER}),
      list_transform(actor_names, lambda n, i: {'role': 'actor', 'name': n, 'credit_order': actor_orders[i]}),
      list_transform(writer_names, lambda n: {'role': 'writer', 'name': n, 'credit_order': NULL::INTEGER})),
    lambda c: c.name IS NOT NULL) AS cr
  FROM film_docs
)
"""
_FLAT_DOCS_SQL = """
WITH live AS (SELECT doc_id, rev, body FROM doc_store WHERE NOT deleted AND json_valid(body)),
flat AS (
  SELECT doc_id,
    json_extract_string(body, '$.titulo') AS title,
    TRY_CAST(json_extract(body, '$.ano_lancamento') AS INTEGER) AS year,
    TRY_CAST(json_extract(body, '$.nota_imdb') AS DOUBLE) AS rating,
    TRY_CAST(json_extract(body, '$.votos_imdb') AS DOUBLE) AS votes,
    TRY_CAST(json_extract(body, '$.bilheteria_mundial') AS DOUBLE) AS gross,
    TRY_CAST(json_extract(body, '$.orcamento') AS DOUBLE) AS budget,
    TRY_CAST(json_extract(body, '$.vitorias_premios') AS DOUBLE) AS wins,
    coalesce(TRY_CAST(json_extract(body, '$.generos') AS VARCHAR[]), []) AS genres,
    coalesce(json_extract_string(body, '$.estrelas[*].nome'), []) AS star_names,
    coalesce(TRY_CAST(json_extract(body, '$.estrelas[*].ordem_credito') AS INTEGER[]), []) AS star_orders,
    coalesce(TRY_CAST(json_extract(body, '$.diretores') AS VARCHAR[]), []) AS directors,
    coalesce(TRY_CAST(json_extract(body, '$.empresas_producao') AS VARCHAR[]), []) AS companies,
    coalesce(TRY_CAST(json_extract(body, '$.paises_origem') AS VARCHAR[]), []) AS countries
  FROM live WHERE json_extract_string(body, '$.tipo') = 'filme'
)
"""
_PEOPLE_SQL = """
WITH live AS (SELECT doc_id, rev, body FROM doc_store WHERE NOT deleted AND json_valid(body)),
people AS (
  SELECT doc_id, body, json_extract_string(body, '$.nome') AS name,
    json_array_length(json_extract(body, '$.participacoes.como_diretor')) AS directed,
    json_array_length(json_extract(body, '$.participacoes.como_ator')) AS acted,
    json_array_length(json_extract(body, '$.participacoes.como_roteirista')) AS wrote,
    TRY_CAST(json_extract(body, '$.estatisticas.total_filmes') AS BIGINT) AS total_credits,
    TRY_CAST(json_extract(body, '$.estatisticas.anos_ativo.inicio') AS INTEGER) AS first_year,
    TRY_CAST(json_extract(body, '$.estatisticas.anos_ativo.fim') AS INTEGER) AS last_year
  FROM live WHERE json_extract_string(body, '$.type') = 'pessoa'
)
"""


def _has(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> 0)"


def _keyed_count(rows: str, keys: str, alias: str) -> str:
    return f"SELECT r.*, count(*) OVER (PARTITION BY {keys}) AS {alias} FROM ({rows}) r"


VIEW_BY_YEAR_SQL = _FILM_DOCS_SQL + _keyed_count(
    f"SELECT doc_id, title, year, rating, genres, gross FROM film_docs WHERE {_has('year')}", "year", "films")
VIEW_BY_GENRE_SQL = _FILM_DOCS_SQL + _keyed_count(
    "SELECT unnest(genres) AS genre, doc_id, title, year, rating, gross FROM film_docs", "genre", "films")
VIEW_BY_RATING_SQL = _FILM_DOCS_SQL + (
    f"SELECT doc_id, title, year, rating, genres, votes FROM film_docs WHERE {_has('rating')}")
VIEW_BY_DECADE_SQL = _FILM_DOCS_SQL + _keyed_count(
    f"SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, doc_id, title, year, rating FROM film_docs "
    f"WHERE {_has('year')}", "decade", "films")
VIEW_BY_GROSS_SQL = _FILM_DOCS_SQL + (
    f"SELECT doc_id, title, year, gross, budget, CASE WHEN {_has('budget')} THEN gross / budget END AS ratio "
    f"FROM film_docs WHERE {_has('gross')}")
VIEW_BY_RUNTIME_CLASS_SQL = _FILM_DOCS_SQL + _keyed_count(
    "SELECT CASE WHEN minutes < 90 THEN 'short' WHEN minutes < 120 THEN 'medium' WHEN minutes < 180 THEN 'long' "
    f"ELSE 'epic' END AS class, doc_id, title, minutes, year FROM film_docs WHERE {_has('minutes')}", "class", "films")
VIEW_BY_COUNTRY_SQL = _FILM_DOCS_SQL + _keyed_count(
    "SELECT unnest(countries) AS country, doc_id, title, year, rating FROM film_docs", "country", "films")
CREDITS_BY_ROLE_SQL = _FILM_DOCS_SQL + _keyed_count(
    "SELECT c.role, c.name, doc_id, title, year, rating, c.credit_order FROM "
    "(SELECT doc_id, title, year, rating, unnest(cr) AS c FROM credits)", "role, name", "credits")
COLLABORATIONS_SQL = _FILM_DOCS_SQL + """,
firsts AS (SELECT doc_id, title, year, cr, unnest(range(1, len(cr) + 1)) AS i FROM credits),
pairs AS (SELECT doc_id, title, year, cr[i] AS a, unnest(range(i + 1, len(cr) + 1)) AS j, cr FROM firsts)
SELECT least(a.name, cr[j].name) AS name_a, greatest(a.name, cr[j].name) AS name_b, a.role AS role_a,
  cr[j].role AS role_b, doc_id, title, year
FROM pairs
"""
FILMOGRAPHIES_SQL = _PEOPLE_SQL + """
SELECT doc_id, name, CAST(coalesce(directed, 0) + coalesce(acted, 0) + coalesce(wrote, 0) AS BIGINT) AS total,
  list_filter(['director', 'actor', 'writer'], lambda r, i: [coalesce(directed, 0), coalesce(acted, 0),
    coalesce(wrote, 0)][i] > 0) AS roles,
  first_year, last_year
FROM people
"""
_YEAR_STATS_BODY = f"""
  count(*) AS films, avg(coalesce(rating, 0)) AS mean_rating, avg(coalesce(minutes, 0)) AS mean_minutes,
  sum(coalesce(gross, 0)) AS total_gross, sum(coalesce(budget, 0)) AS total_budget,
  sum(coalesce(wins, 0)) AS total_wins
"""
YEAR_STATS_SQL = _FILM_DOCS_SQL + (
    f"SELECT year, {_YEAR_STATS_BODY} FROM film_docs WHERE {_has('year')} GROUP BY year")
VIEW_BY_ROI_CLASS_SQL = _FILM_DOCS_SQL + _keyed_count(
    "SELECT CASE WHEN gross / budget < 1 THEN 'loss' WHEN gross / budget < 2 THEN 'low' "
    "WHEN gross / budget < 5 THEN 'medium' ELSE 'high' END AS class, doc_id, title, gross / budget AS ratio, "
    f"budget, gross FROM film_docs WHERE {_has('budget')} AND {_has('gross')}", "class", "films")
YEAR_OVERVIEW_SQL = _FILM_DOCS_SQL + """
SELECT year, count(*) AS films, avg(coalesce(rating, 0)) AS mean_rating, sum(coalesce(gross, 0)) AS total_gross,
  list_sort(list(doc_id)) AS film_keys
FROM film_docs WHERE year = 2020 GROUP BY year
"""
TOP_DIRECTORS_SQL = _FILM_DOCS_SQL + """
SELECT c.name AS director, count(*) AS films FROM (SELECT unnest(cr) AS c FROM credits) WHERE c.role = 'director'
GROUP BY c.name ORDER BY films DESC, director LIMIT 10
"""
DECADE_TRENDS_SQL = _FILM_DOCS_SQL + f"""
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS films,
  avg(coalesce(rating, 0)) AS mean_rating, avg(coalesce(minutes, 0)) AS mean_minutes,
  sum(coalesce(gross, 0)) AS total_gross, sum(coalesce(wins, 0)) AS total_wins
FROM film_docs WHERE {_has('year')} GROUP BY 1
"""
SEARCH_TITLES_SQL = _FILM_DOCS_SQL + (
    "SELECT doc_id, title, year, rating, genres FROM film_docs WHERE regexp_matches(title, 'station', 'i')")
FIND_TOP_RATED_SQL = _FILM_DOCS_SQL + """
SELECT doc_id, title, year, rating, genres, director_names AS directors FROM film_docs WHERE rating >= 8.0
ORDER BY rating DESC, title, doc_id LIMIT 10
"""
SEARCH_PEOPLE_SQL = _PEOPLE_SQL + (
    "SELECT doc_id, name, total_credits, first_year, last_year FROM people WHERE regexp_matches(name, '^lena ', 'i')")
BOX_OFFICE_LEADERS_SQL = _FILM_DOCS_SQL + (
    "SELECT doc_id, title, year, gross, gross_domestic, gross_opening, budget FROM film_docs WHERE gross >= 100000000")
FIND_BY_YEAR_SQL = _FILM_DOCS_SQL + "SELECT doc_id, title, year, rating, genres, gross FROM film_docs WHERE year = 2020"
FIND_BY_GENRE_SQL = _FILM_DOCS_SQL + (
    "SELECT doc_id, title, year, rating, gross FROM film_docs WHERE list_contains(genres, 'Drama')")
FIND_BY_DECADE_SQL = _FILM_DOCS_SQL + (
    "SELECT doc_id, title, year, rating, genres FROM film_docs WHERE year BETWEEN 2000 AND 2009")
GENRE_STATISTICS_SQL = _FILM_DOCS_SQL + (
    "SELECT genre, count(*) AS films FROM (SELECT unnest(genres) AS genre FROM film_docs) GROUP BY genre")
FLAT_BY_YEAR_SQL = _FLAT_DOCS_SQL + f"SELECT doc_id, title, year, rating, gross FROM flat WHERE {_has('year')}"
FLAT_BY_GENRE_SQL = _FLAT_DOCS_SQL + "SELECT unnest(genres) AS genre, doc_id, title, year, rating FROM flat"
FLAT_BY_ACTOR_SQL = _FLAT_DOCS_SQL + """
SELECT star_names[i] AS actor, doc_id, title, year, star_orders[i] AS credit_order, rating, gross
FROM (SELECT *, unnest(range(1, len(star_names) + 1)) AS i FROM flat)
"""
FLAT_BY_DIRECTOR_SQL = _FLAT_DOCS_SQL + (
    "SELECT unnest(directors) AS director, doc_id, title, year, rating, gross FROM flat")
FLAT_BY_COMPANY_SQL = _FLAT_DOCS_SQL + "SELECT unnest(companies) AS company, doc_id, title, year, gross, budget FROM flat"
FLAT_BY_COUNTRY_SQL = _FLAT_DOCS_SQL + "SELECT unnest(countries) AS country, doc_id, title, year, rating FROM flat"
FLAT_BY_GROSS_SQL = _FLAT_DOCS_SQL + f"SELECT doc_id, title, year, gross, budget FROM flat WHERE {_has('gross')}"
FLAT_BY_RATING_SQL = _FLAT_DOCS_SQL + f"SELECT doc_id, title, year, rating, votes FROM flat WHERE {_has('rating')}"
GROSS_PER_YEAR_SQL = _FLAT_DOCS_SQL + (
    f"SELECT year, sum(gross) AS total_gross FROM flat WHERE {_has('year')} AND {_has('gross')} GROUP BY year")
FILMS_PER_GENRE_SQL = _FLAT_DOCS_SQL + (
    "SELECT genre, count(*) AS films FROM (SELECT unnest(genres) AS genre FROM flat) GROUP BY genre")
RATING_STATS_PER_YEAR_SQL = _FLAT_DOCS_SQL + f"""
SELECT year, sum(rating) AS sum, count(*) AS count, min(rating) AS min, max(rating) AS max,
  sum(rating * rating) AS sumsqr
FROM flat WHERE {_has('year')} AND {_has('rating')} GROUP BY year
"""
WINS_PER_ACTOR_SQL = _FLAT_DOCS_SQL + f"""
SELECT actor, sum(share) AS wins FROM (
  SELECT unnest(star_names) AS actor, wins / len(star_names) AS share FROM flat
  WHERE {_has('wins')} AND len(star_names) > 0)
GROUP BY actor
"""
READ_DOCUMENTS_SQL = """
WITH live AS (SELECT doc_id, rev, body FROM doc_store WHERE NOT deleted AND json_valid(body))
SELECT doc_id, rev, json_extract_string(body, '$.titulo') AS name,
  TRY_CAST(json_extract(body, '$.ano_lancamento') AS INTEGER) AS year
FROM live WHERE json_extract_string(body, '$.type') = 'filme'
"""
INVALID_DOCUMENTS_SQL = (
    "SELECT doc_id, rev, body, updated_at FROM doc_store WHERE NOT deleted AND NOT json_valid(body)")
