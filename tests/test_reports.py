from decimal import Decimal

from pyspark.sql import functions as F

from marquee.plans import catalog as C
from marquee.plans import lookups as L
from marquee.plans import reports as R
from tests.conftest import catalog_rows, film


def model(spark, rows):
    return C.build_model(catalog_rows(spark, rows))


def test_awards_split_evenly_over_pairs(spark):
    m = model(spark, [
        film(1, production_company="P, Q", country_origin="X", win="3", nomination="1", oscar=None),
        film(2, production_company="p", country_origin="X, Y", win="1", nomination="2", oscar="1"),
        film(3, production_company=None, country_origin="X", win="9"),
    ])
    rows = {(r.company, r.country): r for r in R.awards_by_company_country(m, n=0).collect()}
    assert set(rows) == {("P", "X"), ("Q", "X"), ("P", "Y")}
    assert rows[("P", "X")].films == 2 and rows[("P", "X")].wins == Decimal("2.00")
    assert rows[("Q", "X")].wins == Decimal("1.50") and rows[("P", "Y")].oscars == Decimal("0.50")
    assert rows[("P", "X")].nominations == Decimal("1.50")


def test_name_filters_apply_after_shares(spark):
    m = model(spark, [film(1, production_company="Ünion, Other", country_origin="X", win="1")])
    rows = R.awards_by_company_country(m, company="union", n=0).collect()
    assert [(r.company, r.wins) for r in rows] == [("Ünion", Decimal("0.50"))]


def test_awards_conserve_totals_on_catalogue(spark, data_dir):
    m = C.model_of(spark, f"{data_dir}/sf0.01")
    out = R.awards_by_company_country(m, n=0).agg(F.sum("wins")).first()[0]
    comp = m.bridge("company").select("film_id").distinct()
    ctry = m.bridge("country").select("film_id").distinct()
    eligible = m.films.join(comp, "film_id", "left_semi").join(ctry, "film_id", "left_semi")
    total = eligible.agg(F.sum(F.coalesce("wins", F.lit(0)))).first()[0]
    groups = R.awards_by_company_country(m, n=0).count()
    assert abs(float(out) - float(total)) <= 0.005 * groups


def test_actor_metrics_hand_case(spark):
    m = model(spark, [
        film(1, star="A, B", gross_world_wide="100", budget="50", rating_imdb="6", vote="10", win="2", year="2001"),
        film(2, star="A", gross_world_wide="300", budget="0", rating_imdb="8", vote="21", win=None, year="2005"),
    ])
    a = [r for r in R.actor_metrics(m).collect() if r.name == "A"][0]
    assert a.films == 2 and a.mean_credit == 1.0 and a.mean_gross == 200.0
    assert a.total_gross == Decimal("400.00") and a.roi_percent == 100.0
    assert a.mean_rating == 7.0 and a.rating_stddev == 1.0 and a.mean_votes == 16.0
    assert a.wins == 1.0 and a.first_year == 2001 and a.span == 4


def test_top_partner_lists(spark):
    m = model(spark, [
        film(1, star="A, E, D", director="A"), film(2, star="A, C, B"), film(3, star="A, E", director="Z"),
    ])
    names = {r.person_id: r.name for r in m.people.collect()}
    co = {names[r.person_id]: r.top_costars for r in R.actor_top_costars(m).collect()}
    assert co["A"] == "E (2); B (1); C (1)"
    d = {names[r.person_id]: r.top_directors for r in R.actor_top_directors(m).collect()}
    assert d["A"] == "A (1); Z (1)"
    g = {names[r.person_id]: (r.genres, r.names) for r in R.actor_genres(m).collect()}
    assert g["A"] == (0, None)


def test_runtime_bands_put_null_minutes_in_long(spark):
    m = model(spark, [film(1, duration="1h 29m"), film(2, duration="2h"), film(3, duration=None),
                      film(4, duration="2h 1m")])
    bands = {r.band: r.films for r in R.runtime_bands(m).collect()}
    assert bands == {"short": 1, "medium": 1, "long": 2}


def test_lookups_order_and_limits(spark):
    m = model(spark, [
        film(1, rating_imdb="7", gross_world_wide="0", genre="Drama", star="Zoë"),
        film(2, rating_imdb=None, gross_world_wide="5", genre="drama", star="zoe"),
        film(3, rating_imdb="9", gross_world_wide=None, genre="Comedy"),
    ])
    assert [r.film_id for r in L.top_rated(m, 3).collect()] == [3, 1, 2]
    assert [r.film_id for r in L.top_grossing(m, 5).collect()] == [2, 1]
    assert [r.film_id for r in L.films_of_genre(m, "DRAMA").collect()] == [1, 2]
    assert sorted(r.film_id for r in L.films_of_actor(m, "ZOE").collect()) == [1, 2]
    assert [(r.genre, r.films) for r in L.genre_film_counts(m).collect()] == [("Drama", 2), ("Comedy", 1)]


def test_export_report_writes_csv_with_header_and_returns_the_same_rows(spark, scratch):
    from decimal import Decimal

    from marquee.plans.reports import export_report

    report = spark.createDataFrame(
        [("Studio A", "Brazil", 2, Decimal("1.50")), ("Studio, B", None, 1, Decimal("0.33"))],
        "company string, country string, films bigint, wins decimal(20,2)",
    )
    out = export_report(report, f"{scratch}/report")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/report")
    assert back.columns == ["company", "country", "films", "wins"]
    assert sorted(tuple(r) for r in back.collect()) == [("Studio A", "Brazil", "2", "1.50"), ("Studio, B", None, "1", "0.33")]
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in report.collect())
