"""From the film model to JSON documents: keys, nested film and person documents, store writes.

Every relation is first aggregated to one row per film (or per person) with a
sorted ``collect_list`` of structs, and only then joined to the film grain, so
the seven relations never multiply each other's rows.  Documents are written to
a store in the same listing shape as the given store (doc_id, rev, body,
deleted, updated_at) with the store's own field names, so every view and search
reads a migrated store as well as the original one.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.functions.text import slug
from marquee.plans.catalog import FILM_MODEL_SQL, RELATIONS, FilmModel, model_of, sql_trim
from marquee.session import checkpoint_dir, scratch_path, stored
from marquee.sources import documents as D
from marquee.sources.catalog import write_csv

FILM_PREFIX = "film:"
PERSON_PREFIX = "person:"
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def film_doc_id() -> Column:
    """A film's document id: its catalogue id in the link, or else its film_id."""
    tt = F.regexp_extract("link", "tt[0-9]+", 0)
    return F.concat(F.lit(FILM_PREFIX), F.when(tt != "", tt).otherwise(F.col("film_id").cast("string")))


def person_doc_id() -> Column:
    """A person's document id, from the name."""
    return F.concat(F.lit(PERSON_PREFIX), slug(F.col("name").cast("string")))


def document_keys(model: FilmModel) -> DataFrame:
    """kind, id, doc_id and whether another row of the same kind has the same doc_id.

    Built once per model and stored: every document builder joins it.
    """
    cached = model._cache.get("document_keys")
    if cached is not None:
        return cached
    films = model.films.select(F.lit("film").alias("kind"), F.col("film_id").alias("id"), film_doc_id().alias("doc_id"))
    people = model.people.select(F.lit("person").alias("kind"), F.col("person_id").alias("id"), person_doc_id().alias("doc_id"))
    keys = films.unionByName(people)
    counts = keys.groupBy("kind", "doc_id").agg(F.count("*").alias("_n"))
    out = keys.join(counts, ["kind", "doc_id"]).select(
        "kind", "id", "doc_id", (F.col("_n") > 1).alias("collides")
    )
    model._cache["document_keys"] = stored(out, "document-keys")
    return model._cache["document_keys"]


def _keys(model: FilmModel, kind: str, id_col: str) -> DataFrame:
    return document_keys(model).where(F.col("kind") == kind).select(F.col("id").alias(id_col), "doc_id")


def _first_per_doc(keys: DataFrame, id_col: str) -> DataFrame:
    """The lowest id of each doc_id: the one document written for a colliding key."""
    return keys.groupBy("doc_id").agg(F.min(id_col).alias(id_col))


def _members_by_film(model: FilmModel, person_keys: DataFrame) -> DataFrame:
    """One row per film with its seven member arrays, from one join and one grouping of the links.

    Actors are in credit order, all other members by name.
    """
    keyed = person_keys.select(F.lit("person").alias("dimension"), F.col("person_id").alias("member_id"),
                               F.col("doc_id").alias("person_doc_id"))
    members = model.members.select("dimension", "member_id", F.col("name").cast("string").alias("name")).join(
        keyed, ["dimension", "member_id"], "left")
    dimension = F.create_map(*[F.lit(x) for relation, (_, dim, _) in RELATIONS.items() for x in (relation, dim)])
    rows = model.links.withColumn("dimension", dimension[F.col("relation")]).join(members, ["dimension", "member_id"])
    credit = F.when(F.col("relation") == "cast", F.col("position")).otherwise(0)
    entry = F.struct("relation", credit.alias("credit_order"), "name", "member_id", "person_doc_id")
    shapes = {
        "directors": ("director", lambda e: F.struct(e["name"].alias("name"), e["person_doc_id"].alias("person_doc_id"))),
        "writers": ("writer", lambda e: F.struct(e["name"].alias("name"), e["person_doc_id"].alias("person_doc_id"))),
        "actors": ("cast", lambda e: F.struct(e["name"].alias("name"), e["person_doc_id"].alias("person_doc_id"),
                                              e["credit_order"].alias("credit_order"))),
        "genres": ("genre", lambda e: e["name"]), "countries": ("country", lambda e: e["name"]),
        "companies": ("company", lambda e: e["name"]), "languages": ("language", lambda e: e["name"]),
    }
    # gathered and sorted once, then parted by relation
    listed = rows.groupBy("film_id").agg(F.sort_array(F.collect_list(entry)).alias("_members"))
    return listed.select("film_id", *[
        F.transform(F.filter("_members", lambda e: e["relation"] == relation), shape).alias(alias)
        for alias, (relation, shape) in shapes.items()
    ])


def _empty(alias: str, typ: str) -> Column:
    return F.coalesce(F.col(alias), F.array().cast(typ)).alias(alias)


PERSON_ARRAY = "array<struct<name:string,person_doc_id:string>>"
ACTOR_ARRAY = "array<struct<name:string,person_doc_id:string,credit_order:int>>"


def film_documents(model: FilmModel, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One nested document per film key (the lowest film_id of a colliding key is kept).

    Actors are in credit order; directors, writers and the four name lists by
    name.  Absent relations are empty arrays.  ``as_of`` stamps created_at and
    updated_at.
    """
    keys = _keys(model, "film", "film_id")
    kept = _first_per_doc(keys, "film_id")
    person_keys = _keys(model, "person", "person_id")
    films = model.films.join(kept, "film_id")
    docs = films.join(_members_by_film(model, person_keys), "film_id", "left")
    stamp = F.to_timestamp(F.lit(as_of))
    return docs.select(
        "doc_id", "film_id", "title", "link", "year", "minutes", "mpa", "rating", "votes",
        F.struct(
            F.col("budget").alias("budget"),
            F.struct(F.col("gross").alias("world"), F.col("gross_domestic").alias("domestic"),
                     F.col("gross_opening").alias("opening")).alias("box_office"),
        ).alias("finance"),
        F.struct("wins", "nominations", "oscars").alias("awards"),
        F.struct(_empty("directors", PERSON_ARRAY), _empty("actors", ACTOR_ARRAY),
                 _empty("writers", PERSON_ARRAY)).alias("people"),
        _empty("genres", "array<string>"), _empty("countries", "array<string>"),
        _empty("companies", "array<string>"), _empty("languages", "array<string>"),
        F.transform(_empty("actors", ACTOR_ARRAY), lambda p: p["name"]).alias("actor_names"),
        F.transform(_empty("directors", PERSON_ARRAY), lambda p: p["name"]).alias("director_names"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


def colliding_keys(model: FilmModel) -> DataFrame:
    """Rows of document_keys whose doc_id another row of the same kind shares."""
    return document_keys(model).where("collides")


def person_documents(model: FilmModel, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One document per credited person key (lowest person id wins a collision).

    Credits join on film_id, so namesake films keep their own people.  Credit
    lists hold film doc_id, title and year (plus credit order for actors),
    ordered by film_id.
    """
    person_keys = _keys(model, "person", "person_id")
    kept = _first_per_doc(person_keys, "person_id")
    film_keys = _keys(model, "film", "film_id")
    films = model.films.select("film_id", "title", "year").join(film_keys, "film_id")
    roles = {
        "director": model.bridge("director", "person_id").select("film_id", "person_id",
                                                                 F.lit(None).cast("int").alias("credit_order")),
        "actor": model.film_cast.select("film_id", "person_id", "credit_order"),
        "writer": model.bridge("writer", "person_id").select("film_id", "person_id",
                                                             F.lit(None).cast("int").alias("credit_order")),
    }
    credits = functools.reduce(
        DataFrame.unionByName, [df.withColumn("role", F.lit(r)) for r, df in roles.items()]
    ).join(films, "film_id")
    item = F.struct("role", "film_id", F.col("doc_id").alias("film_doc_id"), "title", "year", "credit_order")

    def listed(role: str, with_order: bool):
        def shape(e):
            fields = [e["film_doc_id"].alias("film_doc_id"), e["title"].alias("title"), e["year"].alias("year")]
            if with_order:
                fields.append(e["credit_order"].alias("credit_order"))
            return F.struct(*fields)
        return F.transform(F.filter("_credits", lambda e: e["role"] == role), shape)

    year_ok = F.when(F.col("year").isNotNull() & (F.col("year") != 0), F.col("year"))
    agg = credits.groupBy("person_id").agg(
        F.sort_array(F.collect_list(item)).alias("_credits"),
        F.count("*").alias("total_credits"),
        F.min(year_ok).alias("first_year"),
        F.max(year_ok).alias("last_year"),
    ).select(
        "person_id", "total_credits", "first_year", "last_year",
        listed("director", False).alias("directed_films"),
        listed("actor", True).alias("acted_films"),
        listed("writer", False).alias("written_films"),
    )
    stamp = F.to_timestamp(F.lit(as_of))
    people = model.people.join(person_keys, "person_id").join(kept, ["doc_id", "person_id"], "left_semi")
    return agg.join(people, "person_id").select(
        "doc_id", "person_id", F.col("name").cast("string").alias("name"),
        F.size("directed_films").cast("bigint").alias("directed"),
        F.size("acted_films").cast("bigint").alias("acted"),
        F.size("written_films").cast("bigint").alias("wrote"),
        "total_credits", "first_year", "last_year",
        "directed_films", "acted_films", "written_films",
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


def flat_film_documents(film_docs: DataFrame) -> DataFrame:
    """The flat shape: the 14 film attributes at top level, stars as (name, credit_order), other people as names."""
    return film_docs.select(
        "doc_id", "title", "link", "year", "minutes", "mpa", "rating", "votes",
        F.col("finance.budget").alias("budget"), F.col("finance.box_office.world").alias("gross"),
        F.col("finance.box_office.domestic").alias("gross_domestic"),
        F.col("finance.box_office.opening").alias("gross_opening"),
        F.col("awards.wins").alias("wins"), F.col("awards.nominations").alias("nominations"),
        F.col("awards.oscars").alias("oscars"),
        F.transform("people.actors", lambda p: F.struct(p["name"].alias("name"),
                                                        p["credit_order"].alias("credit_order"))).alias("stars"),
        F.col("actor_names").alias("star_names"),
        F.col("director_names").alias("directors"),
        F.transform("people.writers", lambda p: p["name"]).alias("writers"),
        "genres", "countries", "companies", "languages",
    )


AGGREGATE_SUBTYPES = {"genres": "genres", "countries": "countries", "companies": "companies", "years": None}


def aggregate_documents(film_docs: DataFrame, subtype: str = "genres", period: tuple[int, int] | None = None) -> DataFrame:
    """Per genre, year, country or company: films, sorted film keys, mean rating, total gross and wins."""
    docs = film_docs
    if period is not None:
        docs = docs.where(F.col("year").between(period[0], period[1]))
    if subtype == "years":
        rows = docs.where(F.col("year").isNotNull()).select(F.col("year").cast("string").alias("name"), "*")
    else:
        rows = docs.select(F.explode(AGGREGATE_SUBTYPES[subtype]).alias("name"), "*")
    return rows.groupBy("name").agg(
        F.count("*").alias("films"),
        F.array_sort(F.collect_list("doc_id")).alias("film_keys"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.sum(F.col("finance.box_office.world")).cast("decimal(25,2)").alias("total_gross"),
        F.sum(F.col("awards.wins")).cast("bigint").alias("total_wins"),
    ).select(F.lit(subtype).alias("subtype"), "*")


# ---- serialization in the store's own field names --------------------------------------

def _json(c: Column) -> Column:
    return F.to_json(c, {"ignoreNullFields": "false"})


def film_bodies(film_docs: DataFrame) -> DataFrame:
    """Store rows for film documents: doc_id, kind, JSON body with explicit nulls, decimals as numbers."""
    refs = lambda arr: F.transform(arr, lambda p: F.struct(p["name"].alias("nome"), p["person_doc_id"].alias("id_pessoa")))
    body = F.struct(
        F.col("doc_id").alias("_id"), F.lit("filme").alias("type"), F.col("title").alias("titulo"),
        F.col("link").alias("link_imdb"), F.col("year").alias("ano_lancamento"),
        F.col("minutes").alias("duracao_minutos"), F.col("mpa").alias("classificacao_mpa"),
        F.col("rating").alias("nota_imdb"), F.col("votes").alias("votos_imdb"),
        F.struct(F.col("finance.budget").alias("orcamento"), F.struct(
            F.col("finance.box_office.world").alias("mundial"),
            F.col("finance.box_office.domestic").alias("eua_canada"),
            F.col("finance.box_office.opening").alias("abertura")).alias("bilheteria")).alias("financeiro"),
        F.struct(F.col("awards.wins").alias("vitorias"), F.col("awards.nominations").alias("nominacoes"),
                 F.col("awards.oscars").alias("oscars")).alias("premios"),
        F.struct(
            refs(F.col("people.directors")).alias("diretores"),
            F.transform("people.actors", lambda p: F.struct(p["name"].alias("nome"), p["person_doc_id"].alias("id_pessoa"),
                                                            p["credit_order"].alias("ordem_credito"))).alias("atores_principais"),
            refs(F.col("people.writers")).alias("roteiristas"),
        ).alias("pessoas"),
        F.col("genres").alias("generos"), F.col("countries").alias("paises_origem"),
        F.col("companies").alias("empresas_producao"), F.col("languages").alias("idiomas"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"),
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss").alias("updated_at"),
    )
    return film_docs.select("doc_id", F.lit("film").alias("kind"), _json(body).alias("body"), "updated_at")


def person_bodies(person_docs: DataFrame) -> DataFrame:
    """Store rows for person documents in the store's field names."""
    credit = lambda arr, order: F.transform(arr, lambda c: F.struct(
        c["film_doc_id"].alias("filme_id"), c["title"].alias("titulo_filme"), c["year"].alias("ano"),
        *([c["credit_order"].alias("ordem_credito")] if order else [])))
    body = F.struct(
        F.col("doc_id").alias("_id"), F.lit("pessoa").alias("type"), F.col("name").alias("nome"),
        F.regexp_replace(F.col("doc_id"), "^" + PERSON_PREFIX, "").alias("nome_normalizado"),
        F.struct(credit(F.col("directed_films"), False).alias("como_diretor"),
                 credit(F.col("acted_films"), True).alias("como_ator"),
                 credit(F.col("written_films"), False).alias("como_roteirista")).alias("participacoes"),
        F.struct(F.col("total_credits").alias("total_filmes"),
                 F.struct(F.col("first_year").alias("inicio"), F.col("last_year").alias("fim")).alias("anos_ativo"))
        .alias("estatisticas"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"),
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss").alias("updated_at"),
    )
    return person_docs.select("doc_id", F.lit("person").alias("kind"), _json(body).alias("body"), "updated_at")


def _store_rows(bodies: DataFrame) -> DataFrame:
    """Listing rows for new documents: first revision '1-<md5 of body>', not deleted."""
    return bodies.select(
        "doc_id", F.concat(F.lit("1-"), F.md5("body")).alias("rev"), "body",
        F.lit(False).alias("deleted"), "updated_at",
    )


def insert_documents(existing: DataFrame | None, bodies: DataFrame, target: str) -> DataFrame:
    """Append documents whose doc_id is not already in the store (deleted ones included) to ``target``.

    Documents with an existing id are neither written nor changed.  Returns the
    doc_id and kind of what was written.
    """
    new = bodies if existing is None else bodies.join(existing.select("doc_id"), "doc_id", "left_anti")
    checkpoint_dir(new.sparkSession)
    # Built once and kept on reliable storage: the write and the returned listing
    # read the same rows, and neither depends on the store after it has grown.
    new = new.checkpoint(eager=True)
    _store_rows(new).write.mode("append").parquet(target)
    return new.select("doc_id", "kind")


def migrate_to_documents(spark: SparkSession, folder: str, target: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole migration: model, film and person documents, saved to ``target``; counts per kind.

    A document whose id is already in ``target`` is left untouched.
    """
    model = model_of(spark, folder)
    films = film_bodies(film_documents(model, as_of))
    people = person_bodies(person_documents(model, as_of))
    try:
        existing = spark.read.parquet(target).select("doc_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a damaged store isn't an empty one
        existing = None
    bodies = films.unionByName(people)
    new = stored(bodies if existing is None else bodies.join(existing, "doc_id", "left_anti"), "new-documents")
    _store_rows(new).write.mode("append").parquet(target)
    saved = new.groupBy("kind").agg(F.count("*").alias("saved"))
    keys = document_keys(model)
    collisions = keys.groupBy("kind").agg(
        (F.count("*") - F.countDistinct("doc_id")).alias("collisions"))
    return collisions.join(saved, "kind", "left").select(
        "kind", F.coalesce("saved", F.lit(0)).alias("saved"), "collisions")


def backup_documents(store: DataFrame, backup: DataFrame | None, target: str) -> DataFrame:
    """Copy new or changed store documents (deleted ones too) into a new backup snapshot at ``target``.

    Backup rows whose document is unchanged, or gone from the store, stay as they are.
    """
    cols = ["doc_id", "rev", "body", "deleted", "updated_at"]
    s = store.select(*cols)
    if backup is None:
        snapshot = s.withColumn("copied", F.lit(True))
    else:
        b = backup.select(*cols)
        j = s.alias("s").join(b.alias("b"), "doc_id", "full_outer")
        take_store = F.col("s.rev").isNotNull() & (F.col("b.rev").isNull() | (F.col("s.rev") != F.col("b.rev")))
        snapshot = j.select(
            "doc_id",
            *[F.when(take_store, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in cols[1:]],
            take_store.alias("copied"),
        )
    snapshot.write.mode("overwrite").parquet(target)
    return snapshot.sparkSession.read.parquet(target)


# ---- jobs ------------------------------------------------------------------------------

def run_document_keys(spark, folder): return document_keys(model_of(spark, folder))
def run_film_documents(spark, folder, report: str | None = None):
    """The film documents of ``folder``'s catalogue; colliding keys are exported as CSV to ``report`` (by default a new folder)."""
    model = model_of(spark, folder)
    write_csv(colliding_keys(model), report or scratch_path(spark, "colliding-document-keys"))
    return film_documents(model)
def run_person_documents(spark, folder): return person_documents(model_of(spark, folder))
def run_flat_film_documents(spark, folder): return flat_film_documents(film_documents(model_of(spark, folder)))


def run_aggregate_documents(spark, folder, subtype: str = "genres", period=None):
    return aggregate_documents(film_documents(model_of(spark, folder)), subtype, period)


def run_migrate_to_documents(spark, folder, target: str | None = None):
    return migrate_to_documents(spark, folder, target or scratch_path(spark, "document-store"))


def run_write_documents(spark, folder, target: str | None = None):
    """Inserts the catalogue's film documents into a store at ``target`` that starts as a copy of the given one."""
    target = target or scratch_path(spark, "document-store")
    D.read_store(spark, f"{folder.rstrip('/')}/doc_store.parquet").write.parquet(target)
    bodies = film_bodies(film_documents(model_of(spark, folder)))
    return insert_documents(D.read_store(spark, target), bodies, target)


def run_backup_documents(spark, folder, target: str | None = None):
    store = D.read_store(spark, f"{folder.rstrip('/')}/doc_store.parquet")
    backup = D.read_store(spark, f"{folder.rstrip('/')}/doc_backup.parquet")
    return backup_documents(store, backup, target or scratch_path(spark, "document-backup")).select(
        "doc_id", "rev", "body", "deleted", "copied")


# ---- the document builders stated in plain SQL over the film model (DuckDB dialect) ----

_DOC_KEYS_SQL = FILM_MODEL_SQL.rstrip().rstrip(")") + f"""),
keys AS (
  SELECT 'film' AS kind, film_id AS id,
    'film:' || CASE WHEN regexp_matches(coalesce(link, ''), 'tt[0-9]+') THEN regexp_extract(link, 'tt[0-9]+', 0)
                    ELSE CAST(film_id AS VARCHAR) END AS doc_id
  FROM accepted
  UNION ALL
  SELECT 'person', member_id, 'person:' || regexp_replace(lower({sql_trim('name')}), '[^a-z0-9_]', '_', 'g')
  FROM members WHERE dimension = 'person'
),
doc_keys AS (SELECT *, count(*) OVER (PARTITION BY kind, doc_id) > 1 AS collides FROM keys),
kept_films AS (
  SELECT f.*, k.doc_id FROM accepted f JOIN doc_keys k ON k.kind = 'film' AND k.id = f.film_id
  QUALIFY row_number() OVER (PARTITION BY k.doc_id ORDER BY f.film_id) = 1
),
named_links AS (
  SELECT l.relation, l.film_id, l.position, m.member_id, m.name FROM links l
  JOIN members m ON m.member_id = l.member_id
   AND m.dimension = CASE WHEN l.relation IN ('cast', 'director', 'writer') THEN 'person' ELSE l.relation END
),
film_docs AS (
  SELECT f.doc_id, f.film_id, f.title, f.year, f.gross,
    coalesce((SELECT list(name ORDER BY name, member_id) FROM named_links n
              WHERE n.relation = 'genre' AND n.film_id = f.film_id), []) AS genres,
    coalesce((SELECT list(name ORDER BY name, member_id) FROM named_links n
              WHERE n.relation = 'country' AND n.film_id = f.film_id), []) AS countries,
    coalesce((SELECT list(name ORDER BY name, member_id) FROM named_links n
              WHERE n.relation = 'company' AND n.film_id = f.film_id), []) AS companies,
    coalesce((SELECT list(name ORDER BY name, member_id) FROM named_links n
              WHERE n.relation = 'language' AND n.film_id = f.film_id), []) AS languages,
    coalesce((SELECT list(name ORDER BY position, name, member_id) FROM named_links n
              WHERE n.relation = 'cast' AND n.film_id = f.film_id), []) AS actor_names,
    coalesce((SELECT list(name ORDER BY name, member_id) FROM named_links n
              WHERE n.relation = 'director' AND n.film_id = f.film_id), []) AS director_names
  FROM kept_films f
)
"""
DOCUMENT_KEYS_SQL = _DOC_KEYS_SQL + "SELECT kind, id, doc_id, collides FROM doc_keys"
FILM_DOCUMENTS_SQL = _DOC_KEYS_SQL + (
    "SELECT doc_id, title, year, genres, countries, companies, languages, actor_names, director_names FROM film_docs")
FLAT_FILM_DOCUMENTS_SQL = _DOC_KEYS_SQL + (
    "SELECT doc_id, title, year, gross, actor_names AS star_names, director_names AS directors FROM film_docs")
PERSON_DOCUMENTS_SQL = _DOC_KEYS_SQL + """
, person_credits AS (
  SELECT l.member_id AS person_id, l.relation, f.year FROM links l JOIN accepted f ON f.film_id = l.film_id
  WHERE l.relation IN ('cast', 'director', 'writer')
)
SELECT k.doc_id, m.name,
  count(*) FILTER (WHERE c.relation = 'director') AS directed,
  count(*) FILTER (WHERE c.relation = 'cast') AS acted,
  count(*) FILTER (WHERE c.relation = 'writer') AS wrote,
  count(*) AS total_credits,
  min(CASE WHEN c.year <> 0 THEN c.year END) AS first_year, max(CASE WHEN c.year <> 0 THEN c.year END) AS last_year
FROM person_credits c
JOIN members m ON m.dimension = 'person' AND m.member_id = c.person_id
JOIN doc_keys k ON k.kind = 'person' AND k.id = c.person_id
WHERE c.person_id = (SELECT min(id) FROM doc_keys k2 WHERE k2.kind = 'person' AND k2.doc_id = k.doc_id)
GROUP BY k.doc_id, m.name
"""
AGGREGATE_DOCUMENTS_SQL = _DOC_KEYS_SQL + """
SELECT 'genres' AS subtype, g.name, count(DISTINCT d.doc_id) AS films, list_sort(list(DISTINCT d.doc_id)) AS film_keys,
  avg(CAST(f.rating AS DOUBLE)) AS mean_rating, CAST(sum(f.gross) AS DECIMAL(25,2)) AS total_gross,
  CAST(sum(f.wins) AS BIGINT) AS total_wins
FROM film_docs d JOIN kept_films f ON f.film_id = d.film_id, unnest(d.genres) AS g(name)
GROUP BY g.name
"""

_LIVE_SQL = """
WITH live AS (SELECT doc_id, rev, body FROM doc_store WHERE NOT deleted AND json_valid(body))
"""
GET_FILM_SQL = _LIVE_SQL + """
SELECT doc_id, body FROM live WHERE json_extract_string(body, '$.type') = 'filme'
ORDER BY doc_id LIMIT 1
"""
GET_PERSON_SQL = GET_FILM_SQL.replace("'filme'", "'pessoa'")
WRITE_DOCUMENTS_SQL = _DOC_KEYS_SQL + """
SELECT doc_id, 'film' AS kind FROM film_docs WHERE doc_id NOT IN (SELECT doc_id FROM doc_store)
"""
MIGRATE_TO_DOCUMENTS_SQL = _DOC_KEYS_SQL + """,
person_docs AS (
  SELECT DISTINCT k.doc_id FROM doc_keys k
  WHERE k.kind = 'person' AND k.id IN (SELECT member_id FROM links WHERE relation IN ('cast', 'director', 'writer'))
    AND k.id = (SELECT min(id) FROM doc_keys k2 WHERE k2.kind = 'person' AND k2.doc_id = k.doc_id)
)
SELECT kind, CASE WHEN kind = 'film' THEN (SELECT count(*) FROM film_docs) ELSE (SELECT count(*) FROM person_docs) END
         AS saved,
       count(*) - count(DISTINCT doc_id) AS collisions
FROM doc_keys GROUP BY kind
"""
BACKUP_DOCUMENTS_SQL = """
SELECT coalesce(s.doc_id, b.doc_id) AS doc_id,
  CASE WHEN s.rev IS NOT NULL AND (b.rev IS NULL OR s.rev <> b.rev) THEN s.rev ELSE b.rev END AS rev,
  CASE WHEN s.rev IS NOT NULL AND (b.rev IS NULL OR s.rev <> b.rev) THEN s.body ELSE b.body END AS body,
  CASE WHEN s.rev IS NOT NULL AND (b.rev IS NULL OR s.rev <> b.rev) THEN s.deleted ELSE b.deleted END AS deleted,
  s.rev IS NOT NULL AND (b.rev IS NULL OR s.rev <> b.rev) AS copied
FROM doc_store s FULL OUTER JOIN doc_backup b ON s.doc_id = b.doc_id
"""
