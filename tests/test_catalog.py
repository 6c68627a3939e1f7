import re

import pytest

from marquee.plans import catalog as C
from marquee.plans.load import check_integrity, extend_people, film_crew, load_summary, role_tables
from marquee.sources.tables import read_tables
from tests.conftest import catalog_rows, film


def build(spark, rows, **kw):
    return C.build_model(catalog_rows(spark, rows), **kw)


def test_filter_keeps_recent_english_and_drops_missing(spark):
    raw = catalog_rows(spark, [
        film(1, year="2004.0"), film(2, year="1999"), film(3, language="French, english"),
        film(4, language="French"), film(5, year="NA"), film(6, language=None), film(7, year="TBA"),
    ])
    kept = [r.source_id for r in C.filter_catalog(raw).collect()]
    assert sorted(kept) == ["tt0000001", "tt0000003"]


def test_reject_reasons_in_order(spark):
    m = build(spark, [
        film(1, title=None, year="2004.5"),
        film(2, year="2004.5"),
        film(3, title="x" * 256),
        film(4, rating_imdb="100"),
        film(5, budget="1e18"),
        film(6, vote="3e9"),
        film(7, genre="G" * 101),
        film(8, rating_imdb="7,3", vote="1.2K"),
        film(9, title="  " + "y" * 255 + "  "),
    ])
    reasons = {r.source_id: r.reason for r in m.rejects.collect()}
    assert reasons == {"tt0000001": "null_title", "tt0000002": "bad_year", "tt0000003": "too_long",
                       "tt0000004": "overflow", "tt0000005": "overflow", "tt0000006": "overflow",
                       "tt0000007": "too_long"}
    films = {r.source_id: r for r in m.films.collect()}
    assert films["tt0000008"].rating is None and films["tt0000008"].votes is None
    assert "tt0000009" in films


def test_film_ids_follow_source_id_and_repeats_stay(spark):
    m = build(spark, [film(3), film(1), film(2), film(1)])
    got = [(r.film_id, r.source_id) for r in m.films.orderBy("film_id").collect()]
    assert [s for _, s in got] == ["tt0000001", "tt0000001", "tt0000002", "tt0000003"]
    assert [i for i, _ in got] == [1, 2, 3, 4]


def test_measures_round_half_up(spark):
    m = build(spark, [film(1, rating_imdb="7.25", vote="2.5", budget="1.005", win="1e1")])
    r = m.films.first()
    assert str(r.rating) == "7.3" and r.votes == 3 and str(r.budget) == "1.01" and r.wins == 10


def test_members_fold_case_and_accents_and_keep_first_spelling(spark):
    m = build(spark, [
        film(1, star="Ana Søndergaard, Bo", director="bo", writer="Cy"),
        film(2, star="ANA SONDERGAARD", genre="Drama, drama , Comedy"),
    ])
    people = {r.name: r.member_id for r in C.catalog_members(m).where("dimension = 'person'").collect()}
    assert people == {"Ana Søndergaard": 1, "Bo": 2, "Cy": 3}
    genres = [r.name for r in C.catalog_members(m).where("dimension = 'genre'").orderBy("member_id").collect()]
    assert genres == ["Drama", "Comedy"]
    cast = {(r.film_id, r.person_id) for r in m.film_cast.collect()}
    assert cast == {(1, 1), (1, 2), (2, 1)}


def test_names_are_matched_once_per_spelling(spark):
    stars = ["Ana Sá", "ANA SA, Bo", "Ana Sá, ana sa", "Ana Sá"]
    model = C.build_model(catalog_rows(spark, [film(i, star=s, filming_location="Rome, ROME") for i, s in enumerate(stars)]))
    people = {r.name: r._entries for r in model.spellings.where("dimension = 'person'").collect()}
    assert people == {"Ana Sá": 3, "ANA SA": 1, "ana sa": 1, "Bo": 1}
    assert sorted(tuple(r) for r in model.film_cast.collect()) == [(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 1, 1), (4, 1, 1)]
    assert sorted(tuple(r) for r in model.film_location.collect()) == [(i, 1, 1) for i in range(1, 5)]


def test_one_long_entry_rejects_a_film_but_a_long_list_does_not(spark):
    names = ", ".join(f"Name {i}" for i in range(60))
    model = C.build_model(catalog_rows(spark, [film(1, star=names), film(2, star="Ana, " + "x" * 256), film(3, star="x" * 255)]))
    assert [r.source_id for r in model.rejects.collect()] == ["tt0000002"]
    assert model.films.count() == 2


def test_cast_keeps_first_position_counting_blanks(spark):
    m = build(spark, [film(1, star="A, , A, B"), film(2, star="A, A, B")])
    cast = {(r.film_id, r.person_id): r.credit_order for r in m.film_cast.collect()}
    names = {r.person_id: r.name for r in m.people.collect()}
    assert {(f, names[k]): v for (f, k), v in cast.items()} == {(1, "A"): 1, (1, "B"): 4, (2, "A"): 1, (2, "B"): 3}


def test_locations_split_or_whole(spark):
    rows = [film(1, filming_location="Main Street, Kingsbridge, United States")]
    split = build(spark, rows)
    assert sorted(r.name for r in C.film_locations(split).collect()) == ["Kingsbridge", "Main Street", "United States"]
    whole = build(spark, rows, split_locations=False)
    assert [r.name for r in C.film_locations(whole).collect()] == ["Main Street, Kingsbridge, United States"]


def test_summary_and_clean_audit(spark):
    m = build(spark, [film(1, star="A, B", genre="Drama"), film(2, title=None), film(3, year="1990")])
    summary = {r.measure: r.value for r in load_summary(m).collect()}
    assert summary["rows_read"] == 2 and summary["rows_loaded"] == 1 and summary["rows_failed"] == 1
    assert summary["success_percent"] == 50.0 and summary["rows_film_cast"] == 2
    audit = check_integrity(m.tables())
    assert audit.where("violations > 0").count() == 0
    assert audit.count() == 2 + 6 * 3 + 8 * 2


def test_audit_finds_planted_faults(spark):
    m = build(spark, [film(1, star="A, B", genre="Drama")])
    t = m.tables()
    t["film_cast"] = t["film_cast"].unionByName(
        spark.createDataFrame([(99, 1, 1), (1, 1, 5)], "film_id bigint, person_id bigint, credit_order int"))
    t["genres"] = t["genres"].unionByName(spark.createDataFrame([(7, "DRAMA")], "genre_id bigint, name string"))
    audit = {(r.table, r.rule): r.violations for r in check_integrity(t).collect()}
    assert audit[("film_cast", "foreign_key")] == 1
    assert audit[("film_cast", "primary_key")] == 2
    assert audit[("genres", "unique_name")] == 2


def test_extend_people_keeps_ids_and_appends(spark):
    m = build(spark, [film(1, star="Ana, Bo", director="Cy")])
    existing = spark.createDataFrame([(5, " ana "), (9, "ANA"), (12, ""), (3, None)], "person_id bigint, name string")
    out = {r.person_id: (r.name, r.is_new) for r in extend_people(existing, m).collect()}
    assert out == {5: (" ana ", False), 9: ("ANA", False), 10: ("Bo", True), 11: ("Cy", True)}


def test_role_tables_and_crew(spark):
    raw = catalog_rows(spark, [film(1, star="A, , A", director="D", writer=None), film(1, star="A")])
    crew = sorted((r.role, r.name) for r in film_crew(raw).collect())
    assert crew == sorted([("actor", "A"), ("actor", ""), ("actor", "A"), ("director", "D"), ("actor", "A")])
    roles = sorted((r.role, r.name) for r in role_tables(raw).collect())
    assert roles == [("actor", ""), ("actor", "A"), ("director", "D")]


def test_full_load_writes_every_table_and_a_summary_that_counts_them(spark, scratch):
    from marquee.plans.load import load_catalog

    rows = [film(1, star="Ana, Bo", genre="Drama", filming_location="Rua A, Lisboa"),
            film(2, star="ANA", director="Cy", writer="Dee", production_company="Studio"),
            film(3, title=None)]
    model = build(spark, rows)
    films = load_catalog(spark, "unused", f"{scratch}/model", model=model)
    assert films.count() == 2
    written = lambda name: read_tables(spark, f"{scratch}/model", [name])[name]
    tables = {name: written(name).count() for name in model.tables()}
    summary = {r.measure: r.value for r in written("load_summary").collect()}
    assert {k[len("rows_"):]: int(v) for k, v in summary.items() if k.startswith("rows_")
            and k[len("rows_"):] in tables} == tables
    assert (summary["rows_read"], summary["rows_loaded"], summary["rows_failed"]) == (3.0, 2.0, 1.0)
    assert written("rejected_rows").collect()[0].reason == "null_title"
    # a second full load replaces the first one's rows instead of adding to them
    load_catalog(spark, "unused", f"{scratch}/model", model=model)
    assert written("films").count() == 2
    # what is read back is the model that was built
    rows = lambda m: {name: sorted(map(tuple, df.collect()), key=str) for name, df in m.tables().items()}
    assert rows(C.FilmModel.from_tables(spark, f"{scratch}/model")) == rows(model)


def test_a_failed_load_leaves_the_earlier_model_in_force(spark, scratch, monkeypatch):
    from marquee.plans import load

    load.load_catalog(spark, "unused", scratch, model=build(spark, [film(1)]))
    monkeypatch.setattr(load, "load_summary", lambda *args: 1 / 0)  # the load ends after most tables are written
    with pytest.raises(ZeroDivisionError):
        load.load_catalog(spark, "unused", scratch, model=build(spark, [film(1), film(2)]))
    assert C.FilmModel.from_tables(spark, scratch).films.count() == 1


def test_a_written_model_is_scanned_only_for_what_a_lookup_needs(spark, scratch):
    from marquee.plans import load, lookups

    load.load_catalog(spark, "unused", scratch, model=build(spark, [film(1, gross_world_wide="5"), film(2)]))
    top = lookups.top_grossing(C.FilmModel.from_tables(spark, scratch))
    assert [r.title for r in top.collect()] == ["Film 1"]
    plan = top._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(scans) == 1 and "source_id" not in scans[0] and "budget" not in scans[0]


def test_model_does_not_depend_on_partition_count(spark, data_dir):
    from marquee.sources.catalog import read_catalog

    def snapshot(partitions):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            m = C.build_model(read_catalog(spark, f"{data_dir}/sf0.001/film_rows.parquet"))
            films = sorted(tuple(r) for r in m.films.select("film_id", "source_id", "title").collect())
            members = sorted(tuple(r) for r in C.catalog_members(m).collect())
            links = sorted(tuple(r) for r in m.links.collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
        return films, members, links

    assert snapshot(3) == snapshot(11)


def test_magnitudes_are_parsed_only_for_numbers_too_large_for_an_exact_decimal(spark):
    rows = catalog_rows(spark, [film(1, budget="5"), film(2, budget="-1e30"), film(3, budget="1,000"), film(4)])
    got = {r.id[-1]: (r._dec_budget, r._mag_budget) for r in C._parsed(rows).collect()}
    assert got == {"1": (5, None), "2": (None, 1e30), "3": (None, None), "4": (None, None)}


def test_spellings_are_grouped_without_sorting_the_entries(spark, monkeypatch):
    monkeypatch.setattr(C, "stored", lambda df, name: df)
    late, far = 2**62, 2**31 - 1
    entries = spark.createDataFrame(
        [("person", 2, late, 1, "ana"), ("person", 1, late, far, "ANA"), ("person", 1, late, far - 1, "Ana"), ("person", 2, late, 1, "ana"),
         ("person", 0, late + 1, 1, "Aná"), ("genre", 0, 1, 2, "Ana")],
        "dimension string, role_rank int, film_id long, position int, name string")
    spelled = C.spellings(entries, "unused")
    assert "SortAggregate" not in spelled._jdf.queryExecution().executedPlan().toString()
    assert {(r.dimension, r.name): r._entries for r in spelled.collect()} == {
        ("person", "ana"): 2, ("person", "ANA"): 1, ("person", "Ana"): 1, ("person", "Aná"): 1, ("genre", "Ana"): 1}
    assert {(r.dimension, r.name) for r in C.first_seen(spelled).collect()} == {("person", "Ana"), ("genre", "Ana")}
