"""Catalogue load jobs: the whole load, its summary and audit, and the alternative layouts.

``load_catalog`` writes the model of ``plans.catalog`` as Parquet tables (a full
refresh replaces earlier contents), together with the rejected rows and a load
summary.  The other jobs expose single steps of the load for inspection.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_entries
from marquee.functions.text import name_key, sanitize_utf8, utrim
from marquee.operators.ids import assign_ids
from marquee.plans import catalog as C
from marquee.session import scratch_path
from marquee.sources.catalog import CATALOG_COLUMNS, null_missing, read_catalog, write_csv
from marquee.sources.tables import list_tables, new_load, publish, read_tables, write_tables

BRIDGES = {
    "film_cast": ("person_id", "people"),
    "film_director": ("person_id", "people"),
    "film_writer": ("person_id", "people"),
    "film_genre": ("genre_id", "genres"),
    "film_country": ("country_id", "countries"),
    "film_company": ("company_id", "companies"),
    "film_language": ("language_id", "languages"),
    "film_location": ("location_id", "locations"),
}
DIMENSION_TABLES = {
    "people": "person_id", "genres": "genre_id", "countries": "country_id", "companies": "company_id",
    "languages": "language_id", "locations": "location_id",
}
CREW_ROLES = ("actor", "director", "writer")


def _measure(name: str, value):
    return F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))


def load_summary(model: C.FilmModel, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per measure: rows read, loaded and failed, success percent, then rows per table.

    ``tables`` are the tables to count (by default the model's own); a load passes
    the tables it has just written, which Parquet counts from file footers.
    """
    read = model.numbered.agg(F.count("*")).scalar()
    loaded = model.films.agg(F.count("*")).scalar()
    failed = model.rejects.agg(F.count("*")).scalar()
    head = model.films.sparkSession.range(1).select(
        F.inline(F.array(
            _measure("rows_read", read),
            _measure("rows_loaded", loaded),
            _measure("rows_failed", failed),
            _measure("success_percent",
                     F.round(F.try_divide(loaded.cast("decimal(30,10)") * 100, read), 1)),
        ))
    )
    per_table = [
        df.agg(F.count("*").cast("double").alias("value")).select(F.lit(f"rows_{name}").alias("measure"), "value")
        for name, df in (tables or model.tables()).items()
    ]
    return functools.reduce(DataFrame.unionByName, [head, *per_table])


def load_catalog(spark: SparkSession, source: str, target: str, min_year: int = 2000,
                 language: str = "English", split_locations: bool = True,
                 model: C.FilmModel | None = None, fmt: str = "parquet") -> DataFrame:
    """The whole load: read, filter, clean, reject and write the model; returns the written films.

    ``source`` is a Parquet table, or with ``fmt`` "csv" a folder of exported CSV files.

    ``target`` receives a new folder with the tables, ``rejected_rows`` and
    ``load_summary``, published last: a load that fails midway leaves the earlier
    model in force.  ``FilmModel.from_tables`` reads the model back.  ``model``, when given, is
    the model already built from ``source`` with the same parameters, reused.
    """
    if model is None:
        model = C.build_model(read_catalog(spark, source, fmt, multiline=fmt == "csv"), min_year, language, split_locations)
    return save_model(spark, model, target)


def save_model(spark: SparkSession, model: C.FilmModel, target: str, beside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish a built model at ``target`` with its rejected rows, its summary and the tables ``beside`` it; returns its films."""
    load = new_load()
    tables = model.tables()
    write_tables(tables | {"rejected_rows": model.rejects} | (beside or {}), target, load)
    counted = read_tables(spark, target, tables, (load, 0))
    write_tables({"load_summary": load_summary(model, counted)}, target, load)
    publish(spark, target, load)
    return read_tables(spark, target, ["films"])["films"]


def check_integrity(tables: dict[str, DataFrame], crew: DataFrame | None = None) -> DataFrame:
    """Audit of a film model: one row per (table, rule) with the number of offending rows."""
    checks: list[DataFrame] = []

    def add(table: str, rule: str, violations: DataFrame) -> None:
        checks.append(violations.agg(F.count("*").alias("violations")).select(
            F.lit(table).alias("table"), F.lit(rule).alias("rule"), "violations"))

    def dup_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        counted = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
        return df.join(counted.select(*keys), keys, "left_semi")

    films = tables["films"]
    add("films", "primary_key", dup_keys(films, ["film_id"]))
    add("films", "required", films.where(F.col("title").isNull()))
    for name, key in DIMENSION_TABLES.items():
        dim = tables[name]
        add(name, "primary_key", dup_keys(dim, [key]))
        add(name, "required", dim.where(F.col("name").isNull()))
        keyed = dim.where(F.col("name").isNotNull()).withColumn("_k", name_key("name"))
        add(name, "unique_name", dup_keys(keyed, ["_k"]))
    for name, (key, parent) in BRIDGES.items():
        link = tables[name]
        add(name, "primary_key", dup_keys(link, ["film_id", key]))
        known = lambda table, column: table.select(column).distinct().withColumn(f"_{column}_known", F.lit(True))
        linked = link.join(known(films, "film_id"), "film_id", "left").join(known(tables[parent], key), key, "left")
        orphans = linked.where(F.col("_film_id_known").isNull() | F.col(f"_{key}_known").isNull())
        add(name, "foreign_key", orphans)
    if crew is not None:
        add("film_crew", "role", crew.where(~F.col("role").isin(*CREW_ROLES) | F.col("role").isNull()))
    return functools.reduce(DataFrame.unionByName, checks)


def extend_people(existing: DataFrame, model: C.FilmModel) -> DataFrame:
    """Get-or-create of people: existing ids kept, unknown names appended after the largest id.

    Names match ignoring case, accents and surrounding white space; new names are
    spelled as first seen and numbered in first-sight order.
    """
    known = existing.where(F.col("name").isNotNull() & (utrim("name") != "")).select("person_id", "name")
    known_keys = known.select(name_key("name").alias("key")).distinct()
    fresh = model.people.withColumn("key", name_key("name")).join(known_keys, "key", "left_anti")
    numbered = assign_ids(fresh.select(F.col("person_id").alias("_order"), "name"), ["_order"], id_col="_rank")
    top = known.agg(F.coalesce(F.max("person_id"), F.lit(0))).scalar()
    new_rows = numbered.select(
        (top + F.col("_rank")).alias("person_id"), F.col("name").cast("string").alias("name"),
        F.lit(True).alias("is_new"),
    )
    return known.select("person_id", "name", F.lit(False).alias("is_new")).unionByName(new_rows)


def cascade_delete(model: C.FilmModel, film_ids) -> tuple[DataFrame, DataFrame]:
    """Remove films and exactly their link rows; returns (remaining films, remaining links).

    ``film_ids`` is a DataFrame with a ``film_id`` column or a list of ids.
    """
    if not isinstance(film_ids, DataFrame):
        film_ids = model.films.sparkSession.createDataFrame([(int(i),) for i in film_ids], "film_id bigint")
    ids = film_ids.select("film_id").distinct()
    films = model.films.join(ids, "film_id", "left_anti")
    links = model.links.select("relation", "film_id", "member_id").unionByName(
        model.film_location.select(F.lit("location").alias("relation"), "film_id",
                                   F.col("location_id").alias("member_id"))
    ).join(ids, "film_id", "left_anti").select("relation", "film_id", "member_id")
    return films, links


def _people_lists(raw: DataFrame, min_year: int, language: str) -> DataFrame:
    rows = C.filter_rows(raw, min_year, language)
    lists = {"actor": "star", "director": "director", "writer": "writer"}
    tagged = F.array(*[
        F.struct(F.lit(role).alias("role"), split_entries(col, keep_blank=True).alias("items"))
        for role, col in lists.items()
    ])
    per_role = rows.select(F.col("id").alias("source_id"), F.inline(tagged))
    return per_role.select("source_id", "role", F.inline("items")).withColumnRenamed("value", "name")


def role_tables(raw: DataFrame, min_year: int = 2000, language: str = "English") -> DataFrame:
    """Actor, director and writer links keyed on exact names per source film id; blanks kept as ''."""
    return _people_lists(raw, min_year, language).select("role", "source_id", "name").distinct()


def film_crew(raw: DataFrame, min_year: int = 2000, language: str = "English") -> DataFrame:
    """Directors, writers and actors of each kept row stacked with a role label, duplicates kept."""
    return _people_lists(raw, min_year, language).select("source_id", "name", "role")


def export_catalog(raw: DataFrame, target: str, min_year: int = 2000, language: str = "English") -> DataFrame:
    """Write the rows that pass the source filter as CSV files, and return them as read back from there.

    All 23 columns stay text, character by character; missing-value tokens become null.
    """
    write_csv(C.filter_rows(raw, min_year, language).select(*CATALOG_COLUMNS), target, mode="errorifexists")
    return null_missing(read_catalog(raw.sparkSession, target, "csv", multiline=True))


def sanitize_text(raw: DataFrame) -> DataFrame:
    """Every catalogue column with invalid UTF-8 sequences dropped; nulls stay null."""
    return raw.select(*[sanitize_utf8(c).alias(c) for c in CATALOG_COLUMNS])


def explode_list(raw: DataFrame, column: str = "star", sep: str = ",") -> DataFrame:
    """Numbered non-blank entries of one list column per row; position counts blanks."""
    rows = null_missing(raw)
    return rows.select(F.col("id").alias("source_id"), F.inline(split_entries(column, sep)))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog(spark, f"{folder.rstrip('/')}/film_rows.parquet")


def run_load_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full load of ``folder``/film_rows.parquet into ``target`` (by default a new folder under the checkpoint folder).

    The session's model of the folder is reused when it has already been built.
    """
    return load_catalog(spark, f"{folder.rstrip('/')}/film_rows.parquet", target or scratch_path(spark, "film-model"),
                        model=C.model_of(spark, folder))


def run_reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.reject_rows(C.model_of(spark, folder))


def run_catalog_members(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_members(C.model_of(spark, folder))


def run_film_cast(spark: SparkSession, folder: str) -> DataFrame:
    return C.film_cast(C.model_of(spark, folder))


def run_film_links(spark: SparkSession, folder: str) -> DataFrame:
    return C.film_links(C.model_of(spark, folder))


def run_film_locations(spark: SparkSession, folder: str) -> DataFrame:
    return C.film_locations(C.model_of(spark, folder))


def run_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return load_summary(C.model_of(spark, folder))


def run_check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the model into a fresh folder under the checkpoint folder and audits the tables as written."""
    target = scratch_path(spark, "film-model")
    run_load_catalog(spark, folder, target)
    return check_integrity(C.FilmModel.from_tables(spark, target).tables(), film_crew(_raw(spark, folder)))


def run_extend_people(spark: SparkSession, folder: str) -> DataFrame:
    existing = spark.read.parquet(f"{folder.rstrip('/')}/loaded_people.parquet")
    return extend_people(existing, C.model_of(spark, folder))


def run_cascade_delete(spark: SparkSession, folder: str, year: int = 2001, target: str | None = None) -> DataFrame:
    """Deletes the films of one year (by default 2001), writes the films and links that remain, and returns the links."""
    model = C.model_of(spark, folder)
    films, links = cascade_delete(model, model.films.where(F.col("year") == year).select("film_id"))
    target = target or scratch_path(spark, "after-delete")
    load = new_load()
    write_tables({"films": films, "film_links": links}, target, load)
    publish(spark, target, load)
    return read_tables(spark, target, ["film_links"])["film_links"]


def run_export_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Exports ``folder``'s filtered catalogue as CSV (by default into a new folder) and reads it back."""
    return export_catalog(_raw(spark, folder), target or scratch_path(spark, "catalogue-csv"))


def run_read_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the model of ``folder``'s catalogue and lists what the saved tables hold."""
    target = scratch_path(spark, "film-model")
    run_load_catalog(spark, folder, target)
    return list_tables(spark, target)


def run_filter_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_catalog(_raw(spark, folder))


def run_profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return C.profile_catalog(_raw(spark, folder))


def run_sanitize_text(spark: SparkSession, folder: str) -> DataFrame:
    return sanitize_text(_raw(spark, folder))


def run_clean_runtimes(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_runtimes(_raw(spark, folder))


def run_clean_measures(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_measures(_raw(spark, folder))


def run_explode_list(spark: SparkSession, folder: str) -> DataFrame:
    return explode_list(_raw(spark, folder))


def run_role_tables(spark: SparkSession, folder: str) -> DataFrame:
    return role_tables(_raw(spark, folder))


def run_film_crew(spark: SparkSession, folder: str) -> DataFrame:
    return film_crew(_raw(spark, folder))


# ---- the load's counts, get-or-create and deletion stated in plain SQL (DuckDB dialect) ----

_LOCATIONS_CTE = C.FILM_LOCATIONS_SQL[:C.FILM_LOCATIONS_SQL.rindex("SELECT e.film_id")].rstrip()
MODEL_TABLES_SQL = _LOCATIONS_CTE + """,
film_location AS (
  SELECT e.film_id, l.location_id, CAST(min(e.position) AS INTEGER) AS position
  FROM location_entries e JOIN locations l USING (key) GROUP BY e.film_id, l.location_id
),
table_counts AS (
  SELECT 'films' AS t, count(*) AS n FROM accepted
  UNION ALL SELECT 'people', count(*) FROM members WHERE dimension = 'person'
  UNION ALL SELECT 'genres', count(*) FROM members WHERE dimension = 'genre'
  UNION ALL SELECT 'countries', count(*) FROM members WHERE dimension = 'country'
  UNION ALL SELECT 'companies', count(*) FROM members WHERE dimension = 'company'
  UNION ALL SELECT 'languages', count(*) FROM members WHERE dimension = 'language'
  UNION ALL SELECT 'locations', count(*) FROM locations
  UNION ALL SELECT 'film_cast', count(*) FROM links WHERE relation = 'cast'
  UNION ALL SELECT 'film_director', count(*) FROM links WHERE relation = 'director'
  UNION ALL SELECT 'film_writer', count(*) FROM links WHERE relation = 'writer'
  UNION ALL SELECT 'film_genre', count(*) FROM links WHERE relation = 'genre'
  UNION ALL SELECT 'film_country', count(*) FROM links WHERE relation = 'country'
  UNION ALL SELECT 'film_company', count(*) FROM links WHERE relation = 'company'
  UNION ALL SELECT 'film_language', count(*) FROM links WHERE relation = 'language'
  UNION ALL SELECT 'film_location', count(*) FROM film_location
)
"""
READ_TABLES_SQL = MODEL_TABLES_SQL + "SELECT t AS \"table\", n AS rows, true AS found FROM table_counts"
LOAD_SUMMARY_SQL = MODEL_TABLES_SQL + """,
heads AS (SELECT (SELECT count(*) FROM staged) AS rd, (SELECT count(*) FROM accepted) AS ld,
                 (SELECT count(*) FROM rejects) AS fl)
SELECT 'rows_read' AS measure, CAST(rd AS DOUBLE) AS value FROM heads
UNION ALL SELECT 'rows_loaded', ld FROM heads
UNION ALL SELECT 'rows_failed', fl FROM heads
UNION ALL SELECT 'success_percent',
  CASE WHEN rd > 0 THEN CAST((1000 * ld + rd // 2) // rd AS DOUBLE) / 10 END FROM heads
UNION ALL SELECT 'rows_' || t, n FROM table_counts
"""
EXTEND_PEOPLE_SQL = C.FILM_MODEL_SQL.rstrip().rstrip(")") + f"""),
existing AS (
  SELECT person_id, name FROM loaded_people WHERE name IS NOT NULL AND {C.sql_trim('name')} <> ''
),
fresh AS (
  SELECT member_id, name FROM members m WHERE dimension = 'person'
  AND key NOT IN (SELECT {C.sql_key(C.sql_trim('name'))} FROM existing)
)
SELECT person_id, name, false AS is_new FROM existing
UNION ALL
SELECT (SELECT coalesce(max(person_id), 0) FROM existing) + row_number() OVER (ORDER BY member_id), name, true
FROM fresh
"""
CASCADE_DELETE_SQL = MODEL_TABLES_SQL + """
SELECT relation, film_id, member_id FROM links
WHERE film_id NOT IN (SELECT film_id FROM accepted WHERE year = 2001)
UNION ALL
SELECT 'location', film_id, location_id FROM film_location
WHERE film_id NOT IN (SELECT film_id FROM accepted WHERE year = 2001)
"""

EXPORT_CATALOG_SQL = C.FILM_MODEL_SQL + f"SELECT {', '.join(CATALOG_COLUMNS)} FROM kept"
SANITIZE_TEXT_SQL = "SELECT id, title, director, star FROM film_rows"

_DIMENSION_SQL = {
    "people": "SELECT member_id AS id, name FROM members WHERE dimension = 'person'",
    "genres": "SELECT member_id AS id, name FROM members WHERE dimension = 'genre'",
    "countries": "SELECT member_id AS id, name FROM members WHERE dimension = 'country'",
    "companies": "SELECT member_id AS id, name FROM members WHERE dimension = 'company'",
    "languages": "SELECT member_id AS id, name FROM members WHERE dimension = 'language'",
    "locations": "SELECT location_id AS id, name FROM locations",
}
_BRIDGE_SQL = {
    "film_cast": ("SELECT film_id, member_id AS id FROM links WHERE relation = 'cast'", "people"),
    "film_director": ("SELECT film_id, member_id AS id FROM links WHERE relation = 'director'", "people"),
    "film_writer": ("SELECT film_id, member_id AS id FROM links WHERE relation = 'writer'", "people"),
    "film_genre": ("SELECT film_id, member_id AS id FROM links WHERE relation = 'genre'", "genres"),
    "film_country": ("SELECT film_id, member_id AS id FROM links WHERE relation = 'country'", "countries"),
    "film_company": ("SELECT film_id, member_id AS id FROM links WHERE relation = 'company'", "companies"),
    "film_language": ("SELECT film_id, member_id AS id FROM links WHERE relation = 'language'", "languages"),
    "film_location": ("SELECT film_id, location_id AS id FROM film_location", "locations"),
}


def _dup_rows(source: str, keys: str) -> str:
    return f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ({source}) GROUP BY {keys} HAVING count(*) > 1))"


_CHECKS = [
    ("films", "primary_key", _dup_rows("SELECT film_id FROM accepted", "film_id")),
    ("films", "required", "(SELECT count(*) FROM accepted WHERE title IS NULL)"),
]
for _t, _q in _DIMENSION_SQL.items():
    _CHECKS += [
        (_t, "primary_key", _dup_rows(_q, "id")),
        (_t, "required", f"(SELECT count(*) FROM ({_q}) WHERE name IS NULL)"),
        (_t, "unique_name", _dup_rows(f"SELECT {C.sql_key('name')} AS k FROM ({_q}) WHERE name IS NOT NULL", "k")),
    ]
for _t, (_q, _parent) in _BRIDGE_SQL.items():
    _CHECKS += [
        (_t, "primary_key", _dup_rows(_q, "film_id, id")),
        (_t, "foreign_key", f"((SELECT count(*) FROM ({_q}) WHERE film_id NOT IN (SELECT film_id FROM accepted)) + "
                            f"(SELECT count(*) FROM ({_q}) WHERE id NOT IN (SELECT id FROM ({_DIMENSION_SQL[_parent]}))))"),
    ]
_CHECKS.append(("film_crew", "role", "(SELECT count(*) FROM crew WHERE role IS NULL OR role NOT IN "
                                     "('actor', 'director', 'writer'))"))
CHECK_INTEGRITY_SQL = MODEL_TABLES_SQL + ",\ncrew AS (" + C.FILM_CREW_SQL[len(C.FILM_MODEL_SQL):] + ")\n" + (
    " UNION ALL ".join(f"SELECT '{t}' AS \"table\", '{r}' AS rule, CAST({q} AS BIGINT) AS violations"
                       for t, r, q in _CHECKS))
