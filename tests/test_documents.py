from pyspark.sql import functions as F

from marquee.plans import catalog as C
from marquee.plans import documents as DOC
from marquee.plans import views as V
from marquee.sources import documents as D
from tests.conftest import catalog_rows, film


def test_keys_and_collisions(spark):
    m = C.build_model(catalog_rows(spark, [
        film(1, star="Zoë Lane, A.B", director="A B"), film(1), film(2, link="no id here"),
    ]))
    keys = {(r.kind, r.id): (r.doc_id, r.collides) for r in DOC.document_keys(m).collect()}
    assert keys[("film", 1)] == ("film:tt0000001", True) and keys[("film", 3)] == ("film:3", False)
    people = {v[0] for k, v in keys.items() if k[0] == "person"}
    assert people == {"person:zo__lane", "person:a_b"}
    docs = DOC.film_documents(m).collect()
    assert sorted(d.doc_id for d in docs) == ["film:3", "film:tt0000001"]
    assert [d.film_id for d in docs if d.doc_id == "film:tt0000001"] == [1]


def test_nesting_round_trips_to_the_bridges(spark, data_dir):
    m = C.model_of(spark, f"{data_dir}/sf0.001")
    docs = DOC.film_documents(m)
    kept = docs.select("film_id")
    for rel, col in [("genre", "genres"), ("company", "companies"), ("director", "director_names")]:
        nested = docs.select(F.sum(F.size(col))).first()[0]
        flat = m.bridge(rel).join(kept, "film_id", "left_semi").count()
        assert nested == flat
    actors = docs.select(F.sum(F.size("people.actors"))).first()[0]
    assert actors == m.film_cast.join(kept, "film_id", "left_semi").count()
    ordered = docs.select(F.transform("people.actors", lambda p: p["credit_order"]).alias("o")).collect()
    assert all(r.o == sorted(r.o) for r in ordered)


def test_person_documents_join_on_film_id(spark):
    m = C.build_model(catalog_rows(spark, [film(1, title="Same", star="Ana", year="2001"),
                                           film(2, title="Same", director="Ana", year="2005")]))
    p = DOC.person_documents(m).first()
    assert (p.acted, p.directed, p.total_credits, p.first_year, p.last_year) == (1, 1, 2, 2001, 2005)
    assert p.acted_films[0].film_doc_id == "film:tt0000001"


def test_migrated_store_reads_back_through_views(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    out = {r.kind: r for r in DOC.migrate_to_documents(spark, folder, f"{scratch}/store").collect()}
    store = spark.read.parquet(f"{scratch}/store")
    films = D.film_documents(store)
    assert films.count() == out["film"].saved
    assert D.person_documents(store).count() == out["person"].saved
    again = {r.kind: r.saved for r in DOC.migrate_to_documents(spark, folder, f"{scratch}/store").collect()}
    assert again == {"film": 0, "person": 0}
    direct = V.year_stats(films).orderBy("year").collect()
    model_docs = DOC.film_documents(C.model_of(spark, folder))
    assert sum(r.films for r in direct) == model_docs.where(F.col("year").isNotNull() & (F.col("year") != 0)).count()


def test_backup_copies_new_and_changed(spark, scratch):
    cols = "doc_id string, rev string, body string, deleted boolean, updated_at timestamp"
    s = spark.createDataFrame([("a", "2-x", "{}", False, None), ("b", "1-y", "{}", True, None),
                               ("c", "1-z", "{}", False, None)], cols)
    b = spark.createDataFrame([("a", "1-x", "{}", False, None), ("c", "1-z", "{}", False, None),
                               ("d", "1-w", "{}", False, None)], cols)
    out = {r.doc_id: (r.rev, r.copied) for r in DOC.backup_documents(s, b, f"{scratch}/bk").collect()}
    assert out == {"a": ("2-x", True), "b": ("1-y", True), "c": ("1-z", False), "d": ("1-w", False)}


def test_members_and_credits_are_gathered_once(spark):
    m = C.build_model(catalog_rows(spark, [film(1, star="Bo, Ana", director="Ana", writer="Cy, Bo", genre="War, Crime"), film(2, star="Ana")]))
    films, people = DOC.film_documents(m), DOC.person_documents(m)
    for docs in (films, people):
        assert docs._jdf.queryExecution().optimizedPlan().toString().count("collect_list(") == 1
    first, second = films.orderBy("film_id").collect()
    assert (first.actor_names, first.director_names, [p.name for p in first.people.writers], first.genres) == (
        ["Bo", "Ana"], ["Ana"], ["Bo", "Cy"], ["Crime", "War"])
    assert (second.actor_names, second.director_names, second.genres) == (["Ana"], [], [])
    ana = people.where("name = 'Ana'").first()
    assert ([c.film_doc_id for c in ana.acted_films], [c.credit_order for c in ana.acted_films]) == (["film:tt0000001", "film:tt0000002"], [2, 1])
    assert ([c.title for c in ana.directed_films], ana.written_films, ana.total_credits) == (["Film 1"], [], 3)
