from pyspark.sql import functions as F

from marquee.plans import catalog as C
from marquee.plans import warehouse as W
from tests.conftest import catalog_rows, film


def test_fact_keys_and_time(spark):
    m = C.build_model(catalog_rows(spark, [film(1, director="B, A", language="English, French", year="2003"),
                                           film(2, director=None)]))
    star = W.build_star(m)
    fact = {r.film_sk: r for r in star.fact.collect()}
    names = {r.director_sk: r.name for r in star.dims["director"].collect()}
    assert names[fact[1].director_sk] == "B" and fact[2].director_sk is None
    assert fact[1].time_sk == 20030101
    t = star.dims["time"].where("year = 2003").first()
    assert (t.quarter, t.month, t.month_name, str(t.date)) == (1, 1, "January", "2003-01-01")


def test_rollup_and_cube_totals_equal_fact_totals(spark, data_dir):
    star = W.build_star(C.model_of(spark, f"{data_dir}/sf0.01"))
    total = star.fact.agg(F.sum("gross").alias("g"), F.sum("oscars").alias("o")).first()
    for h in W.HIERARCHIES:
        all_row = W.hierarchy_rollup(star, h).where("level = 0").first()
        assert all_row.gross == total.g and all_row.oscars == total.o
    cube = W.film_cube(star)
    top = cube.where(F.col("grouping_id") == F.lit(2 ** len(cube.columns[:3]) - 1)).first()
    assert top.gross == total.g


def test_median_fill_and_scaling(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (4.0,)], "r double")
    out = W.min_max_scale(W.impute_median(df, "r", "f"), "f", "s")
    got = sorted((r.f, r.s) for r in out.collect())
    assert got == [(1.0, 5.0), (3.0, 28.333333333333332), (3.0, 28.333333333333332), (4.0, 40.0)]
    same = W.min_max_scale(spark.createDataFrame([(2.0,), (2.0,)], "f double"), "f", "s")
    assert {r.s for r in same.collect()} == {12.0}
    empty = W.impute_median(spark.createDataFrame([(None,)], "r double"), "r", "f")
    assert empty.first().f == 0.1


def test_directors_by_genre_ranks(spark):
    m = C.build_model(catalog_rows(spark, [
        film(1, genre="Drama", director="X", gross_world_wide="10"), film(2, genre="Drama", director="Y", gross_world_wide="30"),
        film(3, genre="Drama", director="X", gross_world_wide="25"), film(4, genre="Drama", director=None, gross_world_wide="99"),
    ]))
    out = [(r.director, int(r.gross), r.films, r.rank) for r in W.directors_by_genre(W.build_star(m), "Drama", 1).collect()]
    assert out == [("X", 35, 2, 1)]


def test_film_cube_matches_a_brute_force_grouping_with_slicing(spark):
    rows = [film(1, year="2001", director="X", language="English", gross_world_wide="10", oscar="1"),
            film(2, year="2001", director="Y", language="English, French", gross_world_wide="20"),
            film(3, year="2002", director="X", language="English", gross_world_wide="5", oscar="2"),
            film(4, year="2002", director=None, language="English", gross_world_wide=None, oscar="1")]
    star = W.build_star(C.build_model(catalog_rows(spark, rows)))
    cube = W.film_cube(star, {"time": "year", "director": "director"}, where=F.col("language") == "English")
    got = {(r.year, r.director, r.grouping_id): (r.gross, r.oscars) for r in cube.collect()}
    # Film 2 lists English first, so its fact language is English; it has no oscar value (null).
    facts = [(2001, "X", 10, 1), (2001, "Y", 20, None), (2002, "X", 5, 2), (2002, None, None, 1)]

    def add(a, b):  # a sum that skips nulls and stays null when every value is null
        return b if a is None else (a if b is None else a + b)

    want = {}
    for year_on in (True, False):
        for director_on in (True, False):
            gid = (0 if year_on else 2) + (0 if director_on else 1)
            for y, d, g, o in facts:
                key = (y if year_on else None, d if director_on else None, gid)
                gross, oscars = want.get(key, (None, None))
                want[key] = (add(gross, g), add(oscars, o))
    assert {k: (None if v[0] is None else float(v[0]), v[1]) for k, v in got.items()} == \
        {k: (None if v[0] is None else float(v[0]), v[1]) for k, v in want.items()}
