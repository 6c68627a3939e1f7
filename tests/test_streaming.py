import datetime as dt

import pytest

from marquee.plans import catalog as C
from marquee.sources.catalog import CATALOG_COLUMNS
from marquee.sources.tables import publish, read_tables, write_tables
from marquee.streaming import catalog_updates as U
from marquee.streaming import year_stats as Y
from tests.conftest import catalog_rows, film


def deliveries(spark, rows):
    data = [(r["chunk"], r["arrived_at"], *[r.get(c) for c in CATALOG_COLUMNS]) for r in rows]
    return spark.createDataFrame(data, U.UPDATE_SCHEMA)


def test_stream_appends_in_chunk_order_and_survives_restart(spark, scratch):
    base = C.build_model(catalog_rows(spark, [film(1, star="Ana"), film(2, star="Bo")]))
    loaded = spark.createDataFrame([(10, "ana")], "person_id bigint, name string")
    target, ckpt, src = f"{scratch}/model", f"{scratch}/ckpt", f"{scratch}/in"
    U.write_initial_model(base, loaded, target)
    t0 = dt.datetime(2025, 1, 1)
    first = [dict(film(5, star="Cy, ANA"), chunk=2, arrived_at=t0), dict(film(4, star="Dee"), chunk=1, arrived_at=t0),
             dict(film(6, title=None), chunk=1, arrived_at=t0)]
    deliveries(spark, first).write.mode("append").parquet(src)
    U.load_updates(spark, src, target, ckpt)
    U.load_updates(spark, src, target, ckpt)
    got = [(r.film_id, r.chunk, r.source_id) for r in U.appended_films(spark, target).orderBy("film_id").collect()]
    assert got == [(3, 1, "tt0000004"), (4, 2, "tt0000005")]
    second = [dict(film(7, star="Cy"), chunk=3, arrived_at=t0 - dt.timedelta(days=3))]
    deliveries(spark, second).write.mode("append").parquet(src)
    U.load_updates(spark, src, target, ckpt)
    got = [(r.film_id, r.chunk) for r in U.appended_films(spark, target).orderBy("film_id").collect()]
    assert got == [(3, 1), (4, 2), (5, 3)]
    grown = C.FilmModel.from_tables(spark, target)
    ids = {r.name: r.person_id for r in grown.people.collect()}
    assert ids["ana"] == 10 and ids["Bo"] == 11 and {ids["Dee"], ids["Cy"]} == {12, 13}
    assert grown.film_cast.where("film_id = 5").select("person_id").first()[0] == ids["Cy"]
    assert read_tables(spark, target, ["rejected_rows"])["rejected_rows"].count() == 1


def test_stopped_and_replayed_deliveries_give_the_model_of_an_uninterrupted_run(spark, scratch, monkeypatch):
    base = C.build_model(catalog_rows(spark, [film(1, star="Ana", filming_location="Rua A, Lisboa")]))
    loaded = spark.createDataFrame([(10, "ana")], "person_id bigint, name string")
    t0 = dt.datetime(2025, 1, 1)
    first = deliveries(spark, [dict(film(2, star="Bo", filming_location="Lisboa, Porto"), chunk=1, arrived_at=t0)])
    second = deliveries(spark, [dict(film(3, star="Bo, Cy", genre="Drama"), chunk=2, arrived_at=t0)])

    def results(target):
        tables = C.FilmModel.from_tables(spark, target).tables()
        stats = Y.refresh_year_stats(spark, target, f"{target}-stats", f"{target}-stats-checkpoint")
        return {name: sorted(map(tuple, df.collect())) for name, df in (tables | {"stats": stats}).items()}

    plain, broken = f"{scratch}/plain", f"{scratch}/broken"
    for target in (plain, broken):
        U.write_initial_model(base, loaded, target)
    for i, batch in enumerate((first, second)):
        U.UpdateBatchWriter(plain)(batch, i)

    writer = U.UpdateBatchWriter(broken)
    with monkeypatch.context() as stop:
        stop.setattr(U, "publish", lambda *args: 1 / 0)  # the job ends after writing, before publishing
        with pytest.raises(ZeroDivisionError):
            writer(first, 0)
    assert results(broken)["stats"] == [(2010, 1, 0.0, 0.0, 0, 0, 0)]
    for batch, i in ((first, 0), (first, 0), (second, 1), (first, 0), (second, 1)):
        writer(batch, i)
        results(broken)
    got = results(broken)
    assert got == results(plain)
    assert got["stats"] == [(2010, 3, 0.0, 0.0, 0, 0, 0)]
    assert [name for _, name in got["locations"]] == ["Rua A", "Lisboa", "Porto"]
    assert [(f, l) for f, l, _ in got["film_location"]] == [(1, 1), (1, 2), (2, 2), (2, 3)]


def test_year_stats_count_missing_values_as_zero_and_skip_year_zero(spark, scratch):
    feed = spark.createDataFrame(
        [("a", 1, 2001, 8.0, 100, 10.0, 5.0, 1), ("b", 2, 2001, None, None, None, None, None),
         ("c", 3, 0, 5.0, 90, 1.0, 1.0, 1)],
        "doc_id string, film_id bigint, year int, rating double, minutes int, gross double, budget double, wins int")
    write_tables({"doc_feed": feed}, scratch, "load-a")
    publish(spark, scratch, "load-a")
    out = Y.refresh_year_stats(spark, scratch, f"{scratch}/stats", f"{scratch}/ck").collect()
    assert [(r.year, r.films, r.mean_rating, r.mean_minutes) for r in out] == [(2001, 2, 4.0, 50.0)]
