import json

from pyspark.sql import functions as F

from marquee.operators.views import view_rows, view_totals
from marquee.plans import views as V
from marquee.sources import documents as D


def store(spark, docs, extra=()):
    """A document store listing from dicts (all documents here are made up for the tests)."""
    rows = [(d["_id"], "1-x", json.dumps(d), False) for d in docs] + list(extra)
    return spark.createDataFrame(rows, "doc_id string, rev string, body string, deleted boolean").withColumn(
        "updated_at", F.current_timestamp())


def filme(i, **kw):
    d = {"_id": f"filme:tt{i}", "type": "filme", "titulo": f"T{i}", "ano_lancamento": 2000}
    d.update(kw)
    return d


def test_store_kinds_and_invalid_bodies(spark):
    s = store(spark, [filme(1), {"_id": "p1", "type": "pessoa", "nome": "Ana"},
                      {"_id": "f2", "tipo": "filme", "titulo": "Flat"}, {"_id": "_design/x", "views": {}}],
              extra=[("bad", "1-y", '{"type": "filme", "titulo": ', False), ("gone", "2-z", json.dumps(filme(9)), True)])
    assert [r.doc_id for r in D.film_documents(s).collect()] == ["filme:tt1"]
    assert [r.doc_id for r in D.flat_documents(s).collect()] == ["f2"]
    assert [r.doc_id for r in D.invalid_bodies(s).collect()] == ["bad"]
    assert [(r.doc_id, r.name) for r in D.read_documents(s, "pessoa").collect()] == [("p1", "Ana")]


def test_roi_classes_and_truthiness(spark):
    docs = [filme(i, financeiro={"orcamento": 100, "bilheteria": {"mundial": g}}) for i, g in
            enumerate([99, 100, 200, 500, 0])]
    docs.append(filme(9, financeiro={"orcamento": 0, "bilheteria": {"mundial": 5}}))
    out = {r.doc_id: r["class"] for r in V.view_by_roi_class(D.film_documents(store(spark, docs))).collect()}
    assert out == {"filme:tt0": "loss", "filme:tt1": "low", "filme:tt2": "medium", "filme:tt3": "high"}


def test_year_stats_count_missing_as_zero(spark):
    docs = [filme(1, nota_imdb=8.0, duracao_minutos=100.0), filme(2), filme(3, ano_lancamento=0)]
    row = V.year_stats(D.film_documents(store(spark, docs))).collect()
    assert [(r.year, r.films, r.mean_rating, r.mean_minutes) for r in row] == [(2000, 2, 4.0, 50.0)]


def test_flat_rating_stats_skip_missing(spark):
    docs = [{"_id": "a", "tipo": "filme", "ano_lancamento": 2001, "nota_imdb": 8},
            {"_id": "b", "tipo": "filme", "ano_lancamento": 2001, "nota_imdb": None}]
    r = V.rating_stats_per_year(D.flat_documents(store(spark, docs))).first()
    assert (r["count"], r["sum"], r["sumsqr"]) == (1, 8.0, 64.0)


def test_collaborations_pair_every_credit_position(spark):
    people = {"diretores": [{"nome": "Dee"}], "atores_principais": [{"nome": "Bo", "ordem_credito": 1},
                                                                   {"nome": "Al", "ordem_credito": 2}],
              "roteiristas": [{"nome": "Dee"}]}
    pairs = V.collaborations(D.film_documents(store(spark, [filme(1, pessoas=people)]))).collect()
    assert len(pairs) == 4 * 3 // 2
    assert sorted((p.name_a, p.name_b, p.role_a, p.role_b) for p in pairs if p.name_a == p.name_b) == [
        ("Dee", "Dee", "director", "writer")]
    assert ("Al", "Bo", "actor", "actor") in [(p.name_a, p.name_b, p.role_a, p.role_b) for p in pairs]


def test_credits_without_a_name_are_paired_last(spark):
    people = {"diretores": [{"nome": None}, {"nome": "Dee"}], "roteiristas": [{"nome": None}]}
    pairs = V.collaborations(D.film_documents(store(spark, [filme(1, pessoas=people)]))).collect()
    assert sorted((p.name_a or "", p.name_b, p.role_a, p.role_b) for p in pairs) == [
        ("", None, "director", "writer"), ("Dee", None, "director", "director"), ("Dee", None, "director", "writer")]


def test_credits_and_filmographies(spark):
    people = {"diretores": [{"nome": "Dee"}, {"nome": None}], "atores_principais": [{"nome": "Dee", "ordem_credito": 1}]}
    docs = [filme(1, pessoas=people), filme(2, pessoas={"diretores": [{"nome": "Dee"}]}),
            {"_id": "p", "type": "pessoa", "nome": "Dee", "participacoes": {"como_diretor": [{"filme_id": "x"}],
                                                                           "como_ator": [], "como_roteirista": None}}]
    s = store(spark, docs)
    credits = {(r.role, r.doc_id): r.credits for r in V.credits_by_role(D.film_documents(s)).collect()}
    assert credits == {("director", "filme:tt1"): 2, ("director", "filme:tt2"): 2, ("actor", "filme:tt1"): 1}
    f = V.filmographies(D.person_documents(s)).first()
    assert (f.total, f.roles) == (1, ["director"])


def test_search_titles_is_unicode_case_insensitive(spark):
    s = store(spark, [filme(1, titulo="Árvore"), filme(2, titulo="arvore"), filme(3, titulo=None)])
    got = sorted(r.doc_id for r in V.search_titles(D.film_documents(s), "ÁRV").collect())
    assert got == ["filme:tt1"]
    assert V.search_titles(D.film_documents(s), "ÁRV", ignore_case=False).count() == 0


def test_view_rows_and_totals(spark):
    docs = [filme(i, ano_lancamento=1995 + i) for i in range(10)]
    view = V.view_by_year(D.film_documents(store(spark, docs)))
    rows = view_rows(view, ["year"], start=1997, end=2000).collect()
    assert [r.year for r in rows] == [1997, 1998, 1999, 2000]
    assert [r.year for r in view_rows(view, ["year"], descending=True, n=2).collect()] == [2004, 2003]
    assert view_totals(view, ["year"], start=2000).first()["value"] == 5


def test_decade_trends_equal_weighted_year_stats(spark, data_dir):
    docs = D.film_documents(D.read_store(spark, f"{data_dir}/sf0.01/doc_store.parquet"))
    years = V.year_stats(docs).withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    combined = years.groupBy("decade").agg(
        F.sum("films").alias("films"),
        (F.sum(F.col("mean_rating") * F.col("films")) / F.sum("films")).alias("mean_rating"))
    a = {r.decade: (r.films, round(r.mean_rating, 9)) for r in combined.collect()}
    b = {r.decade: (r.films, round(r.mean_rating, 9)) for r in V.decade_trends(docs).collect()}
    assert a == b


def flat(i, **kw):
    d = {"_id": f"filme_tt{i}", "tipo": "filme", "titulo": f"F{i}", "ano_lancamento": 2000 + i % 3,
         "nota_imdb": 5.0 + i % 4, "bilheteria_mundial": 1000.0 * (i % 5), "generos": ["Drama"] if i % 2 else ["Comedy"],
         "estrelas": [{"nome": "Ana", "ordem_credito": 1}] if i % 3 == 0 else []}
    d.update(kw)
    return d


def test_flat_lookups_match_a_brute_force_reading(spark):
    docs = [flat(i) for i in range(30)] + [flat(99, generos=["Drama", "Drama"], bilheteria_mundial=None)]
    got = V.flat_lookups(D.flat_documents(store(spark, docs)), 2001, "Ana", "Drama").collect()
    by = {}
    for r in got:
        by.setdefault(r.lookup, []).append(r)
    year_ids = sorted(d["_id"] for d in docs if d["ano_lancamento"] == 2001)
    assert [r.doc_id for r in by["by_year"]] == year_ids
    actor_ids = sorted(d["_id"] for d in docs if any(s["nome"] == "Ana" for s in d["estrelas"]))
    assert [r.doc_id for r in by["by_actor"]] == actor_ids
    drama = sorted(d["_id"] for d in docs for g in d["generos"] if g == "Drama")[:20]
    assert [r.doc_id for r in by["by_genre"]] == drama
    grossing = sorted(((d["bilheteria_mundial"], d["_id"]) for d in docs if d["bilheteria_mundial"]), reverse=True)[:10]
    assert [(r.value, r.doc_id) for r in by["top_gross"]] == grossing
    counts = {}
    for d in docs:
        for g in d["generos"]:
            counts[g] = counts.get(g, 0) + 1
    assert [(r.key, r.value) for r in by["genre_counts"]] == sorted(counts.items())[:10]


def test_view_rows_by_prefix_and_composite_range(spark):
    # Credits view keyed on (role, name): a prefix reads one role, a range spans keys in order.
    docs = [filme(1, pessoas={"diretores": [{"nome": "Cy"}], "atores_principais": [{"nome": "Ana", "ordem_credito": 1},
                                                                                     {"nome": "Bo", "ordem_credito": 2}],
                              "roteiristas": [{"nome": "Cy"}]})]
    view = V.credits_by_role(D.film_documents(store(spark, docs)))
    assert [r.name for r in view_rows(view, ["role", "name"], prefix="actor").collect()] == ["Ana", "Bo"]
    span = view_rows(view, ["role", "name"], start=("actor", "Bo"), end=("director", "Cy")).collect()
    assert [(r.role, r.name) for r in span] == [("actor", "Bo"), ("director", "Cy")]
    per_role = {r.role: r.value for r in view_totals(view, ["role", "name"], group_level=1).collect()}
    assert per_role == {"actor": 2, "director": 1, "writer": 1}


def test_run_sql_binds_named_parameters(spark):
    from marquee.plans import catalog as C
    from marquee.plans.lookups import FILMS_PER_YEAR_SQL, run_sql
    from tests.conftest import catalog_rows, film as raw_film

    model = C.build_model(catalog_rows(spark, [raw_film(1, year="2001", star="Ana, Bo"), raw_film(2, year="2005"),
                                               raw_film(3, year="2005", star="Ana")]))
    got = [tuple(r) for r in run_sql(model, FILMS_PER_YEAR_SQL, {"from_year": 2002}).collect()]
    assert got == [(2005, 2, 1)]
