"""From the raw wide catalogue to the normalized film model.

The load is one staged frame: missing tokens become null, the source filter
keeps recent films in a language, numbers and runtimes are typed, and rows
that would break a table constraint are split off with their reason.  Each
accepted row becomes one film (repeated rows stay separate films).  List
columns are exploded once into an entry frame from which every dimension and
link table is grouped and joined -- one pass, no per-name lookups.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_entries
from marquee.functions.numbers import (
    INT_MAX,
    INT_MIN,
    NUMBER_PATTERN,
    parse_decimal,
    parse_double,
    parse_minutes,
    round_count,
)
from marquee.functions.text import name_key, utrim
from marquee.operators.ids import assign_ids
from marquee.operators.layout import spread
from marquee.operators.skew import hot_keys, salted_join
from marquee.session import stored
from marquee.functions.text import MISSING_TOKENS
from marquee.sources.catalog import CATALOG_COLUMNS, null_missing, read_catalog
from marquee.sources.state import input_state
from marquee.sources.tables import read_tables

# Column length limits of the relational schema, in characters after trimming.
TITLE_MAX = 255
LINK_MAX = 500
MPA_MAX = 20
PERSON_MAX = 255
COMPANY_MAX = 255
COUNTRY_MAX = 150
LANGUAGE_MAX = 150
GENRE_MAX = 100

# Most tasks one hot member's list entries are spread over when they are given member ids.
SALT_BUCKETS = 64

# Largest magnitudes the typed columns hold: decimal(3,1) ratings and decimal(15,2) money.
RATING_LIMIT = 100
MONEY_LIMIT = 10**13

# relation -> (raw column, dimension, order of first sight among people)
RELATIONS = {
    "cast": ("star", "person", 0),
    "director": ("director", "person", 1),
    "writer": ("writer", "person", 2),
    "genre": ("genre", "genre", 0),
    "country": ("country_origin", "country", 0),
    "company": ("production_company", "company", 0),
    "language": ("language", "language", 0),
}
# Table of each dimension and of each relation in a written model, and the id column of a dimension.
DIMENSION_TABLES = {"person": "people", "genre": "genres", "country": "countries", "company": "companies",
                    "language": "languages"}
BRIDGE_TABLES = {relation: f"film_{relation}" for relation in RELATIONS}
ID_COLUMNS = {dimension: f"{dimension}_id" for dimension in DIMENSION_TABLES}
DIMENSIONS = ("genre", "country", "company", "language", "person")

FILM_COLUMNS = (
    "film_id", "source_id", "title", "link", "year", "minutes", "mpa", "rating", "votes", "budget",
    "gross", "gross_domestic", "gross_opening", "wins", "nominations", "oscars",
)


def filter_rows(raw: DataFrame, min_year: int = 2000, language: str = "English") -> DataFrame:
    """Rows (missing tokens nulled) whose year is a number >= min_year and whose language mentions the term."""
    rows = null_missing(raw)
    # a year too large for an exact decimal is still a number, and rejected later
    year = F.coalesce(parse_decimal("year") >= min_year, parse_double("year") >= min_year)
    return rows.where(
        year & F.lower(F.col("language")).contains(language.lower())
    )


def filter_catalog(raw: DataFrame, min_year: int = 2000, language: str = "English") -> DataFrame:
    """The source filter: source_id with the year and language text of each kept row, repeats kept."""
    kept = filter_rows(raw, min_year, language)
    return kept.select(F.col("id").alias("source_id"), "year", "language")


def profile_catalog(raw: DataFrame, min_year: int = 2000, language: str = "English") -> DataFrame:
    """Earliest and latest parsed year of the kept rows, next to each distinct unsplit language text.

    Years beyond the 32-bit range, which the load rejects, don't count.
    """
    kept = filter_rows(raw, min_year, language).select(
        "language", parse_decimal("year").try_cast("int").alias("y")
    )
    first = kept.agg(F.min("y")).scalar()
    last = kept.agg(F.max("y")).scalar()
    langs = kept.where(F.col("language").isNotNull()).select("language").distinct()
    return langs.select("language", first.alias("min_year"), last.alias("max_year"))


NUMERIC_SOURCES = {
    "rating": "rating_imdb", "votes": "vote", "budget": "budget", "gross": "gross_world_wide",
    "gross_domestic": "gross_us_canada", "gross_opening": "gross_opening_weekend",
    "wins": "win", "nominations": "nomination", "oscars": "oscar",
}
MONEY = ("budget", "gross", "gross_domestic", "gross_opening")
COUNTS = ("votes", "wins", "nominations", "oscars")


def _parsed(rows: DataFrame, extra=()) -> DataFrame:
    """Add _dec_<name> (exact decimal) and, where that is null, _mag_<name> (magnitude) for each numeric column, parsed once."""
    sources = dict(NUMERIC_SOURCES)
    sources.update(dict(extra))
    trimmed = rows.select("*", *[utrim(src).alias(f"_t_{name}") for name, src in sources.items()])
    is_num = lambda name: F.col(f"_t_{name}").rlike(NUMBER_PATTERN)
    exact = trimmed.select("*", *[
        F.when(is_num(name), F.col(f"_t_{name}").try_cast("decimal(38,18)")).alias(f"_dec_{name}") for name in sources])
    # only a number too large for an exact decimal needs its magnitude
    return exact.select("*", *[
        F.when(F.col(f"_dec_{name}").isNull() & is_num(name), F.abs(F.col(f"_t_{name}").try_cast("double"))).alias(f"_mag_{name}")
        for name in sources]).drop(*[f"_t_{name}" for name in sources])


def _typed(name: str):
    dec = F.col(f"_dec_{name}")
    if name == "rating":
        r = F.round(dec, 1)
        return F.when(F.abs(r) < RATING_LIMIT, r.cast("decimal(3,1)")).alias(name)
    if name in MONEY:
        r = F.round(dec, 2)
        return F.when(F.abs(r) < MONEY_LIMIT, r.cast("decimal(15,2)")).alias(name)
    return round_count(dec).alias(name)


def _overflow(name: str):
    dec = F.col(f"_dec_{name}")
    mag = F.col(f"_mag_{name}")
    if name == "rating":
        return F.coalesce(F.abs(F.round(dec, 1)) >= RATING_LIMIT, mag >= RATING_LIMIT, F.lit(False))
    if name in MONEY:
        return F.coalesce(F.abs(F.round(dec, 2)) >= MONEY_LIMIT, mag >= float(MONEY_LIMIT), F.lit(False))
    return F.coalesce(~F.round(dec, 0).between(INT_MIN, INT_MAX), mag > float(2**31), F.lit(False))


def clean_measures(raw: DataFrame) -> DataFrame:
    """The nine numeric columns typed; invalid text, and values that overflow their type, become null."""
    rows = _parsed(null_missing(raw))
    return rows.select(F.col("id").alias("source_id"), *[_typed(n) for n in NUMERIC_SOURCES])


def clean_runtimes(raw: DataFrame) -> DataFrame:
    """Runtime text and its whole minutes, one row per catalogue row."""
    rows = null_missing(raw)
    return rows.select(
        F.col("id").alias("source_id"), "duration", parse_minutes("duration").alias("minutes")
    )


def _any_longer(arr_col: str, limit: int):
    # most lists are shorter altogether, which shows without a look at each entry
    long_list = F.length(F.array_join(F.col(arr_col)["value"], "")) > limit
    return F.coalesce(long_list & F.exists(F.col(arr_col), lambda e: F.length(e["value"]) > limit), F.lit(False))


LIST_SOURCES = {
    "stars": "star", "directors": "director", "writers": "writer", "genres": "genre",
    "countries": "country_origin", "companies": "production_company", "languages": "language",
    "locations": "filming_location",
}


def stage(raw: DataFrame, min_year: int = 2000, language: str = "English", carry=()) -> DataFrame:
    """Kept rows with typed values, split lists and the first constraint each breaks (null if none).

    ``carry`` names extra input columns passed through unchanged (a delivery's chunk, say).
    """
    return typed_rows(
        filter_rows(spread(raw), min_year, language), parse_minutes("duration"),
        {a: split_entries(c) for a, c in LIST_SOURCES.items()},
        [*carry, *[F.col(c).alias(f"_{a}_text") for a, c in LIST_SOURCES.items()]],
    )


def typed_rows(rows: DataFrame, minutes: Column, lists: dict[str, Column], carry=()) -> DataFrame:
    """Rows whose facts are text, as in the catalogue, with typed values and the first constraint each breaks.

    ``lists`` gives the numbered entries under each name of LIST_SOURCES.
    """
    kept = _parsed(rows, extra=[("year", "year")])
    typed = kept.select(
        *carry,
        F.col("id").alias("source_id"),
        "title",
        "link",
        F.col("_dec_year"),
        minutes.alias("minutes"),
        F.col("rating_mpa").alias("mpa"),
        *[_typed(n) for n in NUMERIC_SOURCES],
        *[entries.alias(a) for a, entries in lists.items()],
        functools.reduce(operator.or_, [_overflow(n) for n in [*NUMERIC_SOURCES, "year"]]).alias("_overflow"),
        (
            F.coalesce(F.length(utrim("title")) > TITLE_MAX, F.lit(False))
            | F.coalesce(F.length(utrim("link")) > LINK_MAX, F.lit(False))
            | F.coalesce(F.length(utrim("rating_mpa")) > MPA_MAX, F.lit(False))
        ).alias("_long_text"),
    )
    too_long = (
        F.col("_long_text")
        | _any_longer("stars", PERSON_MAX)
        | _any_longer("directors", PERSON_MAX)
        | _any_longer("writers", PERSON_MAX)
        | _any_longer("companies", COMPANY_MAX)
        | _any_longer("countries", COUNTRY_MAX)
        | _any_longer("languages", LANGUAGE_MAX)
        | _any_longer("genres", GENRE_MAX)
    )
    reason = (
        F.when(F.col("title").isNull(), "null_title")
        .when(F.col("_dec_year") != F.floor("_dec_year"), "bad_year")
        .when(too_long, "too_long")
        .when(F.col("_overflow"), "overflow")
    )
    year = F.when(F.col("_dec_year").between(INT_MIN, INT_MAX), F.col("_dec_year").cast("int"))
    return typed.select("*", reason.alias("reason"), year.alias("year")).drop(
        "_overflow", "_long_text", "_dec_year"
    )


# Order in which kept rows are numbered: accepted rows first, by source id.  Rows
# sharing a source id are told apart by their cleaned values and list texts, so
# ids repeat across runs; rows equal in all of these are interchangeable.
NUMBERING_ORDER = (
    "source_id", "title", "link", "year", "minutes", "mpa", *NUMERIC_SOURCES,
    *[f"_{a}_text" for a in LIST_SOURCES],
)


def reject_rows(model: "FilmModel") -> DataFrame:
    """Kept rows that break a table constraint, with the first reason; repeats kept."""
    return model.rejects


def spellings(entries: DataFrame, stored_as: str) -> DataFrame:
    """Each exact spelling of list entries, stored once: dimension, name, key, first (where it is first seen), _entries (how many).

    Comparing names ignoring case and accents is slow, and most entries repeat a spelling, so only spellings are
    compared that way.  ``first`` orders entries by film_id, role_rank and position; as one number it lets Spark group
    by hashing, while the least of several columns would need all entries sorted by name.
    """
    first = F.col("film_id") * F.lit(10**11).cast("decimal(12,0)") + (F.col("role_rank") * F.lit(10**10) + F.col("position"))
    seen = entries.groupBy("dimension", "name").agg(F.min(first).alias("first"), F.count("*").alias("_entries"))
    return stored(seen.withColumn("key", name_key("name")), stored_as)


def first_seen(spelled: DataFrame) -> DataFrame:
    """One row per member of the spellings: dimension, key, first (where it is first seen) and its name there."""
    seen = F.min(F.struct("first", "name")).alias("seen")
    return spelled.groupBy("dimension", "key").agg(seen).select("dimension", "key", "seen.*")


def link_members(entries: DataFrame, spelled: DataFrame, members: DataFrame) -> DataFrame:
    """Links of entries to their members: relation, film_id, member_id, position (first occurrence).

    Entries of a hot member (a studio credited on a large share of films, say) are spread over several tasks
    instead of meeting their member id in one.
    """
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = spelled.select("dimension", "name", "key").join(members.select("dimension", "key", "member_id"), ["dimension", "key"])
    joined = salted_join(
        entries, named.select("dimension", "name", "member_id"), ["dimension", "name"],
        hot_keys(spelled, ["dimension", "name"], "_entries", partitions), buckets=min(partitions, SALT_BUCKETS),
        spread_by=["relation", "film_id", "position"])
    return joined.groupBy("relation", "film_id", "member_id").agg(F.min("position").cast("int").alias("position"))


@dataclass
class FilmModel:
    """The normalized film model, built lazily from a staged catalogue.

    ``films`` and the member dimensions rest on stored Parquet rows, so every table
    derived from them is repeatable and cheap to recompute.
    """

    staged: DataFrame
    split_locations: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, source: str, state: tuple[str, int] | None = None) -> "FilmModel":
        """The model last published at ``source``, with every delivery since; nothing is parsed or built again.

        Each table is read lazily, so a lookup scans only its own tables and columns.
        The steps of the load itself (staged, numbered and rejected rows) aren't part of it.
        ``state`` (a load and a delivery) reads the model as it stood after that delivery.
        """
        t = read_tables(spark, source, ["films", "locations", "film_location", *DIMENSION_TABLES.values(), *BRIDGE_TABLES.values()], state)
        model = cls(t["films"])
        members = [t[table].select(F.lit(dim).alias("dimension"), F.col(ID_COLUMNS[dim]).alias("member_id"), "name")
                   for dim, table in DIMENSION_TABLES.items()]
        order = lambda relation: "credit_order" if relation == "cast" else "position"
        links = [t[table].select(F.lit(relation).alias("relation"), "film_id",
                                 F.col(ID_COLUMNS[RELATIONS[relation][1]]).alias("member_id"),
                                 F.col(order(relation)).alias("position"))
                 for relation, table in BRIDGE_TABLES.items()]
        model.__dict__ |= {
            "films": t["films"],
            "members": functools.reduce(DataFrame.unionByName, members).withColumn("key", name_key("name")),
            "links": functools.reduce(DataFrame.unionByName, links),
            "locations": t["locations"].withColumn("key", name_key("name")),
            "film_location": t["film_location"],
        }
        return model

    @cached_property
    def numbered(self) -> DataFrame:
        """Every kept row, stored once: accepted rows first, numbered 1..n by source id.

        Rejected rows are numbered after the accepted ones; their numbers mean nothing.
        Filtering the wide staged projection directly would make the optimizer push the
        reason test through every derived column, so rows are numbered first and split after.
        """
        order = [F.col("reason").isNotNull(), *NUMBERING_ORDER]
        numbered = assign_ids(self.staged, order, id_col="film_id")
        return numbered.drop(*[f"_{a}_text" for a in LIST_SOURCES if a != "locations"])

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted rows with their film_id, 1..n by source id."""
        return self.numbered.where(F.col("reason").isNull()).drop("reason")

    @cached_property
    def rejects(self) -> DataFrame:
        """Kept rows that break a table constraint, with the first reason; repeats kept."""
        return self.numbered.where(F.col("reason").isNotNull()).select("source_id", "title", "reason")

    @cached_property
    def films(self) -> DataFrame:
        return self.accepted.select(*FILM_COLUMNS)

    @cached_property
    def entries(self) -> DataFrame:
        """One row per non-blank list entry of an accepted film: relation, dimension, role_rank, film, position, name."""
        arrays = {
            "cast": "stars", "director": "directors", "writer": "writers", "genre": "genres",
            "country": "countries", "company": "companies", "language": "languages",
        }
        tagged = F.array(
            *[
                F.struct(
                    F.lit(rel).alias("relation"),
                    F.lit(RELATIONS[rel][1]).alias("dimension"),
                    F.lit(RELATIONS[rel][2]).alias("role_rank"),
                    F.coalesce(F.col(arr), F.array().cast("array<struct<position:int,value:string>>")).alias("items"),
                )
                for rel, arr in arrays.items()
            ]
        )
        per_relation = self.accepted.select("film_id", F.inline(tagged))
        return per_relation.select(
            "relation", "dimension", "role_rank", "film_id", F.inline("items")
        ).withColumnRenamed("value", "name")

    @cached_property
    def spellings(self) -> DataFrame:
        return spellings(self.entries, "spellings")

    @cached_property
    def members(self) -> DataFrame:
        """All five dimensions: dimension, member_id, name (first spelling), key."""
        ided = assign_ids(first_seen(self.spellings), ["first"], id_col="member_id", groups=["dimension"])
        return ided.select("dimension", "member_id", "name", "key")

    @cached_property
    def links(self) -> DataFrame:
        """All link rows: relation, film_id, member_id, position (first occurrence).

        Stored once: every bridge table and most reports read it.
        """
        return stored(link_members(self.entries, self.spellings, self.members), "film-links")

    def dimension(self, dim: str, id_col: str | None = None) -> DataFrame:
        id_col = id_col or f"{dim}_id"
        return self.members.where(F.col("dimension") == dim).select(
            F.col("member_id").alias(id_col), "name"
        )

    def bridge(self, relation: str, id_col: str = "member_id") -> DataFrame:
        return self.links.where(F.col("relation") == relation).select(
            "film_id", F.col("member_id").alias(id_col), "position"
        )

    @property
    def people(self) -> DataFrame:
        return self.dimension("person", "person_id")

    @property
    def genres(self) -> DataFrame:
        return self.dimension("genre")

    @property
    def countries(self) -> DataFrame:
        return self.dimension("country")

    @property
    def companies(self) -> DataFrame:
        return self.dimension("company")

    @property
    def languages(self) -> DataFrame:
        return self.dimension("language")

    @property
    def film_cast(self) -> DataFrame:
        return self.bridge("cast", "person_id").withColumnRenamed("position", "credit_order")

    @cached_property
    def location_entries(self) -> DataFrame:
        if self.split_locations:
            items = F.col("locations")
        else:
            items = F.filter(
                F.array(F.struct(F.lit(1).alias("position"), utrim("_locations_text").alias("value"))),
                lambda e: e["value"].isNotNull() & (e["value"] != ""),
            )
        place = F.lit("location")
        return self.accepted.select("film_id", F.inline(items)).select(
            place.alias("relation"), place.alias("dimension"), F.lit(0).alias("role_rank"), "film_id", "position",
            F.col("value").alias("name"))

    @cached_property
    def location_spellings(self) -> DataFrame:
        return spellings(self.location_entries, "location-spellings")

    @cached_property
    def locations(self) -> DataFrame:
        ided = assign_ids(first_seen(self.location_spellings), ["first"], id_col="location_id")
        return ided.select("location_id", "name", "key")

    @cached_property
    def film_location(self) -> DataFrame:
        members = self.locations.select(F.lit("location").alias("dimension"), F.col("location_id").alias("member_id"), "key")
        return link_members(self.location_entries, self.location_spellings, members).select(
            "film_id", F.col("member_id").alias("location_id"), "position")

    def tables(self) -> dict[str, DataFrame]:
        """Every table of the model under its table name."""
        return {
            "films": self.films,
            "people": self.people,
            "genres": self.genres,
            "countries": self.countries,
            "companies": self.companies,
            "languages": self.languages,
            "locations": self.locations.select("location_id", "name"),
            "film_cast": self.film_cast,
            "film_director": self.bridge("director", "person_id"),
            "film_writer": self.bridge("writer", "person_id"),
            "film_genre": self.bridge("genre", "genre_id"),
            "film_country": self.bridge("country", "country_id"),
            "film_company": self.bridge("company", "company_id"),
            "film_language": self.bridge("language", "language_id"),
            "film_location": self.film_location,
        }


def model_of_tables(films: DataFrame, members: DataFrame, links: DataFrame, locations: DataFrame,
                    film_location: DataFrame) -> FilmModel:
    """The model made of these rows."""
    model = FilmModel(films)
    model.__dict__ |= {"films": films, "members": members, "links": links, "locations": locations,
                       "film_location": film_location}
    return model


def build_model(raw: DataFrame, min_year: int = 2000, language: str = "English",
                split_locations: bool = True) -> FilmModel:
    """The normalized film model of a raw catalogue."""
    return FilmModel(stage(raw, min_year, language), split_locations=split_locations)


_MODELS: dict = {}


def model_of(spark: SparkSession, folder: str, min_year: int = 2000, language: str = "English",
             split_locations: bool = True) -> FilmModel:
    """The film model of ``folder``/film_rows.parquet, reused in a session while the files there stay the same."""
    path = f"{folder.rstrip('/')}/film_rows.parquet"
    key = (spark.sparkContext.applicationId, path, min_year, language, split_locations)
    state = input_state(spark, path)
    seen, model = _MODELS.get(key, (None, None))
    if seen != state:
        model = build_model(read_catalog(spark, path), min_year, language, split_locations)
        _MODELS[key] = state, model
    return model


def catalog_members(model: FilmModel) -> DataFrame:
    return model.members.select("dimension", "member_id", F.col("name").cast("string").alias("name"))


def film_cast(model: FilmModel) -> DataFrame:
    return model.film_cast


def film_links(model: FilmModel) -> DataFrame:
    return model.links.where(F.col("relation") != "cast")


def film_locations(model: FilmModel) -> DataFrame:
    return model.film_location.join(model.locations.select("location_id", "name"), "location_id").select(
        "film_id", "location_id", "name", "position"
    )


# ---------------------------------------------------------------------------
# The same film model stated in plain SQL (DuckDB dialect) over a table named
# film_rows, as an independent statement of what the load computes.  It is a
# WITH-clause prefix defining: accepted (the films, with film_id), rejects,
# entries (one row per list entry of an accepted film), members and links.
# Queries over the model append their own SELECT to it.

_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_dec(x: str) -> str:
    t = sql_trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DECIMAL(38,18)) END)"


def _sql_mag(x: str) -> str:
    t = sql_trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN abs(TRY_CAST({t} AS DOUBLE)) END)"


def _sql_typed(name: str, src: str) -> str:
    d = _sql_dec(src)
    if name == "rating":
        return f"CASE WHEN abs(round({d}, 1)) < 100 THEN CAST(round({d}, 1) AS DECIMAL(3,1)) END AS {name}"
    if name in MONEY:
        return f"CASE WHEN abs(round({d}, 2)) < 1e13 THEN CAST(round({d}, 2) AS DECIMAL(15,2)) END AS {name}"
    return f"CASE WHEN round({d}, 0) BETWEEN -2147483648 AND 2147483647 THEN CAST(round({d}, 0) AS INTEGER) END AS {name}"


def _sql_overflow(name: str, src: str) -> str:
    d, m = _sql_dec(src), _sql_mag(src)
    if name == "rating":
        return f"coalesce(abs(round({d}, 1)) >= 100, {m} >= 100, false)"
    if name in MONEY:
        return f"coalesce(abs(round({d}, 2)) >= 1e13, {m} >= 1e13, false)"
    return f"coalesce(NOT (round({d}, 0) BETWEEN -2147483648 AND 2147483647), {m} > 2147483648.0, false)"


def _sql_split(x: str) -> str:
    """List of struct(position, value) of the trimmed, non-blank entries."""
    return (f"list_filter(list_transform(string_split({x}, ','), lambda e, i: "
            f"{{'position': i, 'value': {sql_trim('e')}}}), lambda e: e.value <> '')")


def _sql_longer(arr: str, limit: int) -> str:
    return f"coalesce(len(list_filter({arr}, lambda e: length(e.value) > {limit})) > 0, false)"


def sql_key(x: str) -> str:
    return f"translate(lower(strip_accents(replace({x}, chr(160), ' '))), 'øđłæ', 'odla')"


_LIST_ARRAYS = {
    "stars": "star", "directors": "director", "writers": "writer", "genres": "genre",
    "countries": "country_origin", "companies": "production_company", "languages": "language",
    "locations": "filming_location",
}
_ENTRY_RELATIONS = (
    ("cast", "person", 0, "stars"), ("director", "person", 1, "directors"), ("writer", "person", 2, "writers"),
    ("genre", "genre", 0, "genres"), ("country", "country", 0, "countries"), ("company", "company", 0, "companies"),
    ("language", "language", 0, "languages"),
)
ORDER_SQL = ", ".join(
    f"{c} NULLS FIRST" for c in
    ("source_id", "title", "link", "year", "minutes", "mpa", *NUMERIC_SOURCES, *[f"_{a}_text" for a in _LIST_ARRAYS])
)

FILM_MODEL_SQL = f"""
WITH nulled AS (
  SELECT {", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in CATALOG_COLUMNS)}
  FROM film_rows
),
kept AS (
  SELECT * FROM nulled
  WHERE {_sql_dec("year")} >= 2000 AND contains(lower(language), 'english')
),
typed AS (
  SELECT id AS source_id, title, link, duration, {_sql_dec("year")} AS dec_year,
    CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(duration, '([0-9]+)h', 1), '') AS DECIMAL(38,0)), 0) * 60
              + coalesce(TRY_CAST(nullif(regexp_extract(duration, '([0-9]+)m', 1), '') AS DECIMAL(38,0)), 0)
              BETWEEN 1 AND 2147483647
         THEN CAST(coalesce(TRY_CAST(nullif(regexp_extract(duration, '([0-9]+)h', 1), '') AS DECIMAL(38,0)), 0) * 60
              + coalesce(TRY_CAST(nullif(regexp_extract(duration, '([0-9]+)m', 1), '') AS DECIMAL(38,0)), 0) AS INTEGER)
    END AS minutes,
    rating_mpa AS mpa,
    {", ".join(_sql_typed(n, s) for n, s in NUMERIC_SOURCES.items())},
    {", ".join(f"{_sql_split(s)} AS {a}" for a, s in _LIST_ARRAYS.items())},
    {", ".join(f"{s} AS _{a}_text" for a, s in _LIST_ARRAYS.items())},
    {" OR ".join(_sql_overflow(n, s) for n, s in [*NUMERIC_SOURCES.items(), ("year", "year")])} AS overflow,
    coalesce(length({sql_trim("title")}) > 255, false) OR coalesce(length({sql_trim("link")}) > 500, false)
      OR coalesce(length({sql_trim("rating_mpa")}) > 20, false) AS long_text
  FROM kept
),
staged AS (
  SELECT *,
    CASE WHEN title IS NULL THEN 'null_title'
         WHEN dec_year <> floor(dec_year) THEN 'bad_year'
         WHEN long_text OR {_sql_longer("stars", 255)} OR {_sql_longer("directors", 255)}
              OR {_sql_longer("writers", 255)} OR {_sql_longer("companies", 255)}
              OR {_sql_longer("countries", 150)} OR {_sql_longer("languages", 150)}
              OR {_sql_longer("genres", 100)} THEN 'too_long'
         WHEN overflow THEN 'overflow'
    END AS reason,
    CASE WHEN dec_year BETWEEN -2147483648 AND 2147483647 THEN CAST(dec_year AS INTEGER) END AS year
  FROM typed
),
accepted AS (
  SELECT row_number() OVER (ORDER BY {ORDER_SQL}) AS film_id, *
  FROM staged WHERE reason IS NULL
),
rejects AS (
  SELECT source_id, title, reason FROM staged WHERE reason IS NOT NULL
),
entries AS (
  {" UNION ALL ".join(
      f"SELECT '{rel}' AS relation, '{dim}' AS dimension, {rank} AS role_rank, film_id, "
      f"e.position AS position, e.value AS name, {sql_key('e.value')} AS key "
      f"FROM (SELECT film_id, unnest({arr}) AS e FROM accepted)"
      for rel, dim, rank, arr in _ENTRY_RELATIONS)}
),
first_seen AS (
  SELECT dimension, key, arg_min(name, (film_id, role_rank, position)) AS name,
         min((film_id, role_rank, position)) AS first
  FROM entries GROUP BY dimension, key
),
members AS (
  SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY first) AS member_id, name, key
  FROM first_seen
),
links AS (
  SELECT e.relation, e.film_id, m.member_id, CAST(min(e.position) AS INTEGER) AS position
  FROM entries e JOIN members m ON e.dimension = m.dimension AND e.key = m.key
  GROUP BY e.relation, e.film_id, m.member_id
)
"""

FILMS_SQL = FILM_MODEL_SQL + f"SELECT {', '.join(FILM_COLUMNS)} FROM accepted"
REJECT_ROWS_SQL = FILM_MODEL_SQL + "SELECT source_id, title, reason FROM rejects"
CATALOG_MEMBERS_SQL = FILM_MODEL_SQL + "SELECT dimension, member_id, name FROM members"
FILM_CAST_SQL = FILM_MODEL_SQL + (
    "SELECT film_id, member_id AS person_id, position AS credit_order FROM links WHERE relation = 'cast'"
)
FILM_LINKS_SQL = FILM_MODEL_SQL + "SELECT relation, film_id, member_id, position FROM links WHERE relation <> 'cast'"

# Single load steps, stated over the same prefix.


def _sql_split_all(c: str) -> str:
    """List of struct(position, value) of every trimmed entry, blanks included."""
    return f"list_transform(string_split({c}, ','), lambda e, i: {{'position': i, 'value': {sql_trim('e')}}})"


FILTER_CATALOG_SQL = FILM_MODEL_SQL + "SELECT id AS source_id, year, language FROM kept"
PROFILE_CATALOG_SQL = FILM_MODEL_SQL + f"""
SELECT DISTINCT language,
  (SELECT CAST(trunc(min({_sql_dec("year")})) AS INTEGER) FROM kept) AS min_year,
  (SELECT CAST(trunc(max({_sql_dec("year")})) AS INTEGER) FROM kept) AS max_year
FROM kept WHERE language IS NOT NULL
"""
CLEAN_RUNTIMES_SQL = FILM_MODEL_SQL.replace("FROM kept\n),\nstaged AS", "FROM nulled\n),\nstaged AS") + (
    "SELECT source_id, duration, minutes FROM typed")
CLEAN_MEASURES_SQL = FILM_MODEL_SQL.replace("FROM kept\n),\nstaged AS", "FROM nulled\n),\nstaged AS") + (
    f"SELECT source_id, {', '.join(NUMERIC_SOURCES)} FROM typed")
EXPLODE_LIST_SQL = FILM_MODEL_SQL + """
SELECT id AS source_id, e.position AS position, e.value AS value
FROM (SELECT id, unnest(""" + _sql_split_all("star") + """) AS e FROM nulled) WHERE e.value <> ''
"""
_CREW_SQL = FILM_MODEL_SQL + " UNION ALL ".join(
    f"SELECT id AS source_id, unnest({_sql_split_all(col)}).value AS name, '{role}' AS role FROM kept"
    for role, col in (("director", "director"), ("writer", "writer"), ("actor", "star"))
)
FILM_CREW_SQL = _CREW_SQL
ROLE_TABLES_SQL = f"SELECT DISTINCT role, source_id, name FROM ({_CREW_SQL})"
FILM_LOCATIONS_SQL = FILM_MODEL_SQL.rstrip().rstrip(")") + f"""),
location_entries AS (
  SELECT film_id, e.position AS position, e.value AS name, {sql_key('e.value')} AS key
  FROM (SELECT film_id, unnest(locations) AS e FROM accepted)
),
locations AS (
  SELECT key, arg_min(name, (film_id, position)) AS name,
         row_number() OVER (ORDER BY min((film_id, position))) AS location_id
  FROM location_entries GROUP BY key
)
SELECT e.film_id, l.location_id, l.name, CAST(min(e.position) AS INTEGER) AS position
FROM location_entries e JOIN locations l USING (key)
GROUP BY e.film_id, l.location_id, l.name
"""

_MODEL_CTES = ("nulled", "kept", "typed", "staged", "accepted", "rejects", "entries", "first_seen", "members", "links")


def film_model_ctes(source: str, carry: tuple[str, ...] = (), suffix: str = "") -> str:
    """The CTEs of FILM_MODEL_SQL (without the leading WITH) over another catalogue table.

    ``carry`` names columns of ``source`` kept on every staged row and put first
    in the numbering order (a delivery's chunk, say); ``suffix`` is appended to
    every CTE name so that two models can share one statement.
    """
    import re

    body = FILM_MODEL_SQL.strip()[len("WITH"):]
    body = body.replace("FROM film_rows", f"FROM {source}")
    if carry:
        cols = ", ".join(carry)
        body = body.replace("nulled AS (\n  SELECT ", f"nulled AS (\n  SELECT {cols}, ", 1)
        body = body.replace("SELECT id AS source_id, ", f"SELECT {cols}, id AS source_id, ", 1)
        body = body.replace("ORDER BY source_id NULLS FIRST", f"ORDER BY {cols}, source_id NULLS FIRST", 1)
    if suffix:
        body = re.sub(r"\b(" + "|".join(_MODEL_CTES) + r")\b", lambda m: m.group(1) + suffix, body)
    return body
