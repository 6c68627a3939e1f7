"""Odd values at the edges of number and text types, and inputs that change within a session."""

from tests.conftest import catalog_rows, film
from pyspark.sql import functions as F

from marquee.functions.numbers import parse_minutes
from marquee.functions.text import sanitize_utf8
from marquee.plans import catalog, load, lookups, warehouse


def test_queries_see_a_rewritten_catalogue(spark, scratch):
    path = f"{scratch}/film_rows.parquet"
    catalog_rows(spark, [film(i) for i in range(3)]).write.parquet(path)
    assert load.run_load_catalog(spark, scratch).count() == 3
    catalog_rows(spark, [film(i) for i in range(10)]).write.mode("overwrite").parquet(path)
    assert load.run_load_catalog(spark, scratch).count() == 10
    assert lookups.run_films_of_year(spark, scratch) is not None


def test_huge_years_are_rejected_not_lost(spark):
    raw = catalog_rows(spark, [film(1), film(2, year="1e25"), film(3, year="20040000000"), film(4, year="-1e25"), film(5, year="x")])
    model = catalog.build_model(raw)
    assert {r.source_id: r.reason for r in model.rejects.collect()} == {"tt0000002": "overflow", "tt0000003": "overflow"}
    assert model.films.count() == 1 and model.numbered.count() == 3
    profile = catalog.profile_catalog(raw).first()
    assert (profile.min_year, profile.max_year) == (2010, 2010)


def test_huge_runtimes_are_no_runtime(spark):
    texts = [("9" * 40 + "h",), ("9" * 400 + "m",), ("1h 34m",), ("90min",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(parse_minutes("t")).collect()] == [None, None, 94, 90]


def test_valid_replacement_characters_survive_a_repair(spark):
    # deliberately broken UTF-8, made up for the test
    rows = [(b"a\xef\xbf\xbdb\xffc",), ("﷐m�".encode() + b"\xc3",), (b"plain",)]
    found = spark.createDataFrame(rows, "b binary").select(sanitize_utf8(F.col("b").cast("string")).alias("t")).collect()
    assert [r.t for r in found] == ["a�bc", "﷐m�", "plain"]


def test_a_link_without_film_and_member_counts_once(spark):
    tables = catalog.build_model(catalog_rows(spark, [film(1, genre="Drama")])).tables()
    tables["film_genre"] = spark.createDataFrame([(77, 88, 1)], "film_id long, genre_id long, position int")
    audit = {(r.table, r.rule): r.violations for r in load.check_integrity(tables).collect()}
    assert audit["film_genre", "foreign_key"] == 1


def test_people_dimensions_hold_only_people_of_that_role(spark):
    raw = catalog_rows(spark, [film(1, star="Ann, Bob", director="Cy", writer="Dee, Ann")])
    star = warehouse.build_star(catalog.build_model(raw))
    names = lambda dim: [r.name for r in warehouse.dimension_members(star, dim).collect()]
    assert (names("star"), names("director"), names("writer")) == (["Ann", "Bob"], ["Cy"], ["Ann", "Dee"])
    years = spark.createDataFrame([(2001,), (2_000_000_000,)], "year int")
    assert [r.date is None for r in warehouse.time_dimension(years).orderBy("year").collect()] == [False, True]
