"""Jobs over whole sets of films and documents, against plain versions on small made-up input."""

import datetime as dt
import itertools
import json
import math
import random

import pytest

from marquee.plans import catalog as C
from marquee.plans import document_import, duplicates, history, load, references
from marquee.sources.documents import STORE_SCHEMA
from marquee.sources.tables import published, read_tables
from marquee.streaming.catalog_updates import UPDATE_SCHEMA
from marquee.sources.catalog import CATALOG_COLUMNS
from tests.conftest import catalog_rows, film

T0 = dt.datetime(2025, 1, 1)


def store(spark, bodies, deleted=()):
    """A store listing of made-up documents; text bodies are taken as they are."""
    rows = [(doc_id, "1-a", body if isinstance(body, str) else json.dumps(body), doc_id in deleted, T0) for doc_id, body in bodies.items()]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def test_references_that_lead_nowhere_or_are_outdated(spark):
    credit = lambda film_id, title, year: {"filme_id": film_id, "titulo_filme": title, "ano": year}
    docs = store(spark, {
        "f1": {"type": "filme", "titulo": " Álbum ", "ano_lancamento": 2001.0, "pessoas": {
            "diretores": [{"nome": "Ana", "id_pessoa": "p1"}, {"nome": "Bo", "id_pessoa": "p9"}, {"nome": "Cy"}],
            "roteiristas": [{"id_pessoa": "p9"}], "atores_principais": [{"id_pessoa": "f2"}]}},
        "f2": {"type": "filme", "titulo": "", "ano_lancamento": None},
        "f3": {"type": "filme", "titulo": "Gone"},
        "f4": {"tipo": "filme", "titulo": "Flat"},
        "f5": '{"type": "filme", "titulo": "cut',
        "p1": {"type": "pessoa", "participacoes": {
            "como_ator": [credit("f1", "Álbum", 2001), credit("f2", None, None), credit("f3", "Gone", None), credit(None, "No id", 1)],
            "como_diretor": [credit("f1", "album", 2001), credit("f1", "Álbum", 2002), credit("f5", "cut", None)]}},
        "p2": {"type": "pessoa", "participacoes": None},
        "a1": {"type": "agregacao", "dados": {"Drama": {"filmes": ["f1", "f3", "f3", "f4"]}, "Crime": {}, "Odd": 7}},
    }, deleted=("f3",))
    got = sorted(tuple(r) for r in references.check_documents(docs).collect())
    assert got == [
        ("a1", "f3", "missing_film"), ("a1", "f4", "missing_film"), ("f1", "f2", "missing_person"), ("f1", "p9", "missing_person"),
        ("p1", "f1", "outdated"), ("p1", "f3", "missing_film"), ("p1", "f5", "missing_film")]


def test_history_keeps_one_version_per_change(spark):
    films = C.build_model(catalog_rows(spark, [film(1, vote="5"), film(1, vote="9", title="Best known"), film(2), film(3, id=None)])).films
    row = lambda i, chunk, hours=0, **kw: (chunk, T0 + dt.timedelta(hours=hours), *[film(i, **kw).get(c) for c in CATALOG_COLUMNS])
    rows = [
        row(1, 3, vote="9", title="Best known"),           # as before
        row(1, 4, title="Early"), row(1, 4, 1, title="Late"),  # the later arrival counts
        row(1, 6, -9, title="Late", vote="0"), row(1, 7, title=None), row(1, 8, year="1999"),  # two that don't pass
        row(2, 5, mpa="", rating_mpa="PG"), row(4, 2), row(4, 9),
    ]
    versions = history.film_history(films, spark.createDataFrame(rows, UPDATE_SCHEMA))
    got = sorted((r.source_id[-1], r.version, r.from_chunk, r.to_chunk, r.title) for r in versions.collect())
    assert got == [("1", 1, None, 4, "Best known"), ("1", 2, 4, 6, "Late"), ("1", 3, 6, None, "Late"),
                   ("2", 1, None, 5, "Film 2"), ("2", 2, 5, None, "Film 2"), ("4", 1, 2, None, "Film 4")]
    at = lambda chunk: sorted((r.source_id[-1], r.version) for r in history.films_as_of(versions, chunk).collect())
    assert at(None) == [("1", 1), ("2", 1)]
    assert at(4) == [("1", 2), ("2", 1), ("4", 1)]
    earlier = history.film_history(films, spark.createDataFrame([r for r in rows if r[0] <= 4], UPDATE_SCHEMA))
    assert sorted((r.source_id[-1], r.version) for r in earlier.where("to_chunk is null").collect()) == at(4)


def test_repeated_films_become_one_with_all_links(spark, scratch):
    rows = [film(1, star="Ana, Bo", genre="Drama", vote="10", gross_world_wide="5"), film(1, title="Newest", star="Cy, Ana", genre="Crime", vote="20"),
            film(1, title="Unrated", filming_location="Porto"), film(2, star="Ana"), film(3, id=None), film(3, id=None)]
    load.load_catalog(spark, "unused", scratch, model=C.build_model(catalog_rows(spark, rows)))
    people = C.FilmModel.from_tables(spark, scratch).people.count()
    assert sorted(r.copies for r in duplicates.merge_duplicates(spark, scratch).collect()) == [1, 1, 1, 3]
    model = C.FilmModel.from_tables(spark, scratch)
    one = model.films.where("source_id = 'tt0000001'").collect()
    assert [(r.title, r.votes, float(r.gross)) for r in one] == [("Newest", 20, 5.0)]
    of_one = model.links.where(model.links.film_id == one[0].film_id)
    assert sorted(r.relation for r in of_one.collect()) == ["cast"] * 3 + ["genre"] * 2 + ["language"]
    assert model.film_location.count() == 1 and model.people.count() == people
    assert load.check_integrity(model.tables()).where("violations > 0").count() == 0
    state = published(spark, scratch)
    duplicates.merge_duplicates(spark, scratch)
    assert published(spark, scratch) == state


def test_documents_become_a_film_model(spark, scratch):
    star = lambda name, order=None: {"nome": name, "ordem_credito": order}
    docs = store(spark, {
        "filme:tt1": {"type": "filme", "titulo": "NA", "ano_lancamento": None, "nota_imdb": 7.25, "financeiro": {"bilheteria": {"mundial": "1.5e3"}},
                      "pessoas": {"atores_principais": [star("Last"), star("Two, Jr.", 2), star(" ana ", 1), star("ANA", 3), star("  ", 0)],
                                  "diretores": [{"nome": "Zoe"}, {"nome": "Bo"}, {}]}, "generos": ["Drama", "Crime", "drama", None]},
        "filme_tt0": {"tipo": "filme", "titulo": "Flat", "ano_lancamento": 1959, "bilheteria_mundial": 2.005, "estrelas": [star("Ana", 1)], "diretores": ["Bo"]},
        "filme:x": {"type": "filme", "titulo": "Half a year", "ano_lancamento": 2000.5},
        "filme:y": {"type": "filme", "ano_lancamento": 2000},
        "filme:z": '{"type": "filme"',
        "pessoa:a": {"type": "pessoa", "nome": "Ana"},
    })
    model = document_import.load_documents(spark, docs, scratch)
    beside = read_tables(spark, scratch, ["film_document", "rejected_documents", "invalid_documents"])
    assert sorted(tuple(r) for r in beside["film_document"].collect()) == [(1, "filme:tt1"), (2, "filme_tt0")]
    assert sorted((r.doc_id, r.reason) for r in beside["rejected_documents"].collect()) == [("filme:x", "bad_year"), ("filme:y", "null_title")]
    assert [r.doc_id for r in beside["invalid_documents"].collect()] == ["filme:z"]
    films = {r.film_id: (r.title, r.year, r.rating and float(r.rating), float(r.gross)) for r in model.films.collect()}
    assert films == {1: ("NA", None, 7.3, 1500.0), 2: ("Flat", 1959, None, 2.01)}
    lists = document_import.listed_members(model, {"cast": "actors", "director": "directors", "genre": "genres"})
    assert {r.film_id: (r.actors, r.directors, r.genres) for r in lists.collect()} == {
        1: (["ana", "Two, Jr.", "Last"], ["Bo", "Zoe"], ["Crime", "Drama"]), 2: (["ana"], ["Bo"], [])}
    assert load.check_integrity(model.tables()).where("violations > 0").count() == 0
