"""A film model made from a document store, for films that exist only as documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import parse_decimal, round_count
from marquee.functions.text import utrim
from marquee.operators.ids import assign_ids
from marquee.plans import catalog as C
from marquee.plans.growth import listed_members
from marquee.plans.load import save_model
from marquee.session import scratch_path
from marquee.sources.documents import invalid_bodies, parsed, read_store
from marquee.sources.tables import read_tables

#: Where film documents keep each column of the catalogue: nested ones first, then flat ones where they differ.
FACTS = {
    "title": ("$.titulo",),
    "link": ("$.link_imdb",),
    "year": ("$.ano_lancamento",),
    "duration": ("$.duracao_minutos",),
    "rating_mpa": ("$.classificacao_mpa",),
    "rating_imdb": ("$.nota_imdb",),
    "vote": ("$.votos_imdb",),
    "budget": ("$.financeiro.orcamento", "$.orcamento"),
    "gross_world_wide": ("$.financeiro.bilheteria.mundial", "$.bilheteria_mundial"),
    "gross_us_canada": ("$.financeiro.bilheteria.eua_canada", "$.bilheteria_eua_canada"),
    "gross_opening_weekend": ("$.financeiro.bilheteria.abertura", "$.bilheteria_abertura"),
    "win": ("$.premios.vitorias", "$.vitorias_premios"),
    "nomination": ("$.premios.nominacoes", "$.nominacoes_premios"),
    "oscar": ("$.premios.oscars", "$.vitorias_oscar"),
}
LISTS = {
    "stars": ("$.pessoas.atores_principais", "$.estrelas"),
    "directors": ("$.pessoas.diretores", "$.diretores"),
    "writers": ("$.pessoas.roteiristas", "$.roteiristas"),
    "genres": ("$.generos",),
    "countries": ("$.paises_origem",),
    "companies": ("$.empresas_producao",),
    "languages": ("$.idiomas",),
}
ENTRIES = "array<struct<position:int,value:string>>"


def _field(paths: tuple[str, ...], kind: str) -> Column:
    return F.coalesce(*[F.try_variant_get("v", path, kind) for path in paths])


def _entries(paths: tuple[str, ...]) -> Column:
    """The names of a list, whole and trimmed, by credit order (missing last) and then place; blanks are dropped."""
    def entry(e: Column, i: Column) -> Column:
        order = F.try_variant_get(e, "$.ordem_credito", "double")
        name = F.when(F.schema_of_variant(e).startswith("OBJECT"), F.try_variant_get(e, "$.nome", "string")).otherwise(
            F.try_variant_get(e, "$", "string"))
        return F.struct(order.isNull().alias("unplaced"), order.alias("order"), i.alias("place"), utrim(name).alias("value"))

    named = F.filter(F.transform(_field(paths, "array<variant>"), entry), lambda e: e["value"] != "")
    return F.transform(F.array_sort(named), lambda e, i: F.struct((i + 1).cast("int").alias("position"), e["value"].alias("value")))


def film_rows(store: DataFrame) -> DataFrame:
    """Every live film document, nested or flat, with typed values and the first constraint that it breaks.

    Numbers are read and rounded as in a catalogue load.  Text stays as it is, and a film may lack its year.
    """
    is_film = (F.try_variant_get("v", "$.type", "string") == "filme") | (F.try_variant_get("v", "$.tipo", "string") == "filme")
    films = parsed(store).where(F.col("v").isNotNull() & is_film)
    rows = films.select(
        "doc_id", F.nullif(F.regexp_extract("doc_id", "tt[0-9]+", 0), F.lit("")).alias("id"),
        *[_field(paths, "string").alias(name) for name, paths in FACTS.items()],
        *[_entries(paths).alias(f"_{name}") for name, paths in LISTS.items()])
    lists = {name: F.col(f"_{name}") for name in LISTS} | {"locations": F.lit(None).cast(ENTRIES)}
    return C.typed_rows(rows, round_count(parse_decimal("duration")), lists, ["doc_id"])


def load_documents(spark: SparkSession, store: DataFrame, target: str) -> C.FilmModel:
    """Publish the films of a document store as a film model at ``target``, and open it.

    Films are numbered by document id.  Beside the model lie ``film_document`` (each film's document),
    ``rejected_documents`` (with the reason) and ``invalid_documents`` (bodies that aren't valid JSON).
    """
    staged = film_rows(store)
    model = C.FilmModel(staged)
    model.__dict__["numbered"] = numbered = assign_ids(staged, [F.col("reason").isNotNull(), "doc_id"], "film_id")
    save_model(spark, model, target, {
        "film_document": model.accepted.select("film_id", "doc_id"),
        "rejected_documents": numbered.where("reason is not null").select("doc_id", "title", "reason"),
        "invalid_documents": invalid_bodies(store),
    })
    return C.FilmModel.from_tables(spark, target)


def run_load_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loads ``folder``'s document store into a film model, and returns its films with actors, directors and genres."""
    target = target or scratch_path(spark, "film-model")
    model = load_documents(spark, read_store(spark, f"{folder.rstrip('/')}/doc_store.parquet"), target)
    columns = {"cast": "actors", "director": "directors", "genre": "genres"}
    none = F.array().cast("array<string>")
    return model.films.join(read_tables(spark, target, ["film_document"])["film_document"], "film_id").join(
        listed_members(model, columns), "film_id", "left").select(
        "film_id", "doc_id", "title", "year", "rating", "gross", *[F.coalesce(c, none).alias(c) for c in columns.values()])
