"""Changes to a saved model and its document store, against plain versions on small catalogues."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from marquee.functions.text import MISSING_TOKENS
from marquee.plans import catalog as C
from marquee.plans import collaboration, documents, estimates, load
from marquee.sources.catalog import CATALOG_COLUMNS, null_missing, write_csv
from marquee.sources.tables import list_tables
from marquee.streaming import catalog_updates as U
from tests.conftest import catalog_rows, film

T0 = dt.datetime(2025, 1, 1)


def deliveries(spark, rows):
    data = [(r.get("chunk", 1), r.get("arrived_at", T0), *[r.get(c) for c in CATALOG_COLUMNS]) for r in rows]
    return spark.createDataFrame(data, U.UPDATE_SCHEMA)


def saved(spark, rows, target):
    load.load_catalog(spark, "unused", target, model=C.build_model(catalog_rows(spark, rows)))


def snapshot(spark, target):
    return {name: sorted(map(str, t.collect())) for name, t in C.FilmModel.from_tables(spark, target).tables().items()}


def test_an_absent_table_is_empty_and_a_damaged_one_an_error(spark, scratch):
    model = C.build_model(catalog_rows(spark, [film(1, genre="Drama"), film(2)]))
    tables = model.tables()
    del tables["film_genre"]
    from marquee.sources.tables import publish, write_tables

    write_tables(tables, scratch, "load-a")
    publish(spark, scratch, "load-a")
    listed = {r.table: (r.rows, r.found) for r in list_tables(spark, scratch).collect()}
    assert len(listed) == 15 and listed["film_genre"] == (0, False) and listed["films"] == (2, True) and listed["genres"] == (1, True)
    assert C.FilmModel.from_tables(spark, scratch).bridge("genre").count() == 0
    with open(f"{scratch}/load-a/films/delivery=0/part-damaged.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        list_tables(spark, scratch).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_distances_as_a_plain_search(spark, seed):
    draw = random.Random(seed)
    names = [f"P{i:02}" for i in range(40)]
    casts = [[names[0], draw.choice(names[:15])] for _ in range(12)]  # a very busy person
    casts += [draw.sample(names[:25], draw.randrange(1, 4)) for _ in range(10)]
    casts += [[names[i], names[i + 1]] for i in range(25, 34)]  # a long chain, apart from the rest
    rows = [film(i, **{draw.choice(["star", "director", "writer"]): c[0], "star": ", ".join(c)}) for i, c in enumerate(casts)]
    model = C.build_model(catalog_rows(spark, rows))
    near = defaultdict(set)
    for cast in casts:
        for person in cast:
            near[person] |= set(cast)

    def plain(start):
        found, layer = {start: 0}, {start}
        while layer := {o for p in layer for o in near[p]} - found.keys():
            found |= dict.fromkeys(layer, max(found.values()) + 1)
        return found

    got = lambda name: {r.name: r.distance for r in collaboration.collaboration_distance(model, name).collect()}
    assert got(None) == plain(names[0]) and got(" p25 ") == plain("P25") and max(plain("P25").values()) == 9
    assert got("nobody") == {}


def test_gross_is_estimated_from_other_facts(spark, data_dir):
    films = C.model_of(spark, f"{data_dir}/sf0.01").films
    rows = estimates.estimate_gross(films).join(films.select("film_id", "source_id"), "film_id").toPandas()
    known = rows[rows.gross.notna()]
    held, learnt = known[known.held_out], known[~known.held_out]
    assert len(rows) == films.count() and (rows.estimate > 0).all() and not rows[rows.gross.isna()].held_out.any()
    assert len(held) >= len(known) / 10 and not set(held.source_id) & set(learnt.source_id)
    import numpy as np

    error = lambda estimate: np.median(np.abs(np.log(estimate / held.gross.astype(float))))
    assert error(held.estimate) <= error(float(learnt.gross.median())) / 2
    for few in (0, 1, 2):
        small = catalog_rows(spark, [film(i, gross_world_wide="5") for i in range(few)] + [film(9)])
        assert all(r.estimate > 0 for r in estimates.estimate_gross(C.build_model(small).films).collect())


def test_odd_text_survives_csv_and_loads_again(spark, scratch):
    # made-up texts that a CSV dialect could spoil
    odd = ['a "quoted", title', "back\\slash\\", '\\"', "two\nlines", "two\r\nlines", "lone\rreturn", "  blanks \t", "'", '"', "#no comment", "NA Films", "é 中 \U0001f600", ",", "2004.0", "a\\,b"]
    rows = [film(i, title=text, star=text) for i, text in enumerate(odd)] + [film(50, title=t, genre=t) for t in MISSING_TOKENS]
    raw = catalog_rows(spark, rows)
    back = load.export_catalog(raw, f"{scratch}/csv")
    assert back.columns == list(CATALOG_COLUMNS)
    assert sorted(map(str, back.collect())) == sorted(map(str, null_missing(raw).collect()))
    load.load_catalog(spark, f"{scratch}/csv", f"{scratch}/model", fmt="csv")
    films = {r.title for r in C.FilmModel.from_tables(spark, f"{scratch}/model").films.collect()}
    assert films == {r.title for r in C.build_model(raw).films.collect()} and len(films) == len(odd)
