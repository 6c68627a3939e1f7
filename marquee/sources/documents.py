"""The JSON document store: one row per document with its id, revision, body text and flags.

Bodies are parsed once with ``try_parse_json`` into a variant; invalid JSON
parses to null and is counted or quarantined instead of failing the scan.
Typed fields are pulled out with ``try_variant_get``, which tolerates numbers
written as fractions or text and leaves missing fields null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.layout import spread

PERSON_REF = "array<struct<nome:string,id_pessoa:string>>"
ACTOR_REF = "array<struct<nome:string,id_pessoa:string,ordem_credito:int>>"
STAR_REF = "array<struct<nome:string,ordem_credito:int>>"
CREDIT_REF = "array<struct<filme_id:string,titulo_filme:string,ano:int,ordem_credito:int>>"

STORE_SCHEMA = "doc_id string, rev string, body string, deleted boolean, updated_at timestamp"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A store listing (Parquet) with columns doc_id, rev, body, deleted, updated_at."""
    return spark.read.parquet(path)


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def parsed(store: DataFrame) -> DataFrame:
    """Live (not deleted) documents with their parsed body ``v``; null ``v`` marks invalid JSON."""
    return spread(store.where(~F.col("deleted"))).withColumn("v", F.try_parse_json("body"))


def invalid_bodies(store: DataFrame) -> DataFrame:
    """Live documents whose body is not valid JSON, for quarantine."""
    return parsed(store).where(F.col("v").isNull()).select("doc_id", "rev", "body", "updated_at")


def of_type(store: DataFrame, kind: str, field: str = "$.type") -> DataFrame:
    """Live documents with a valid body whose discriminator field equals ``kind``."""
    p = parsed(store)
    return p.where(F.col("v").isNotNull() & (_get(F.col("v"), field, "string") == kind))


def film_documents(store: DataFrame) -> DataFrame:
    """Nested film documents ("type": "filme") with typed fields."""
    v = F.col("v")
    return of_type(store, "filme").select(
        "doc_id", "rev", "body",
        _get(v, "$.titulo", "string").alias("title"),
        _get(v, "$.link_imdb", "string").alias("link"),
        _get(v, "$.ano_lancamento", "int").alias("year"),
        _get(v, "$.duracao_minutos", "int").alias("minutes"),
        _get(v, "$.classificacao_mpa", "string").alias("mpa"),
        _get(v, "$.nota_imdb", "double").alias("rating"),
        _get(v, "$.votos_imdb", "double").alias("votes"),
        _get(v, "$.financeiro.orcamento", "double").alias("budget"),
        _get(v, "$.financeiro.bilheteria.mundial", "double").alias("gross"),
        _get(v, "$.financeiro.bilheteria.eua_canada", "double").alias("gross_domestic"),
        _get(v, "$.financeiro.bilheteria.abertura", "double").alias("gross_opening"),
        _get(v, "$.premios.vitorias", "double").alias("wins"),
        _get(v, "$.premios.nominacoes", "double").alias("nominations"),
        _get(v, "$.premios.oscars", "double").alias("oscars"),
        _get(v, "$.pessoas.diretores", PERSON_REF).alias("directors"),
        _get(v, "$.pessoas.atores_principais", ACTOR_REF).alias("actors"),
        _get(v, "$.pessoas.roteiristas", PERSON_REF).alias("writers"),
        _get(v, "$.generos", "array<string>").alias("genres"),
        _get(v, "$.paises_origem", "array<string>").alias("countries"),
        _get(v, "$.empresas_producao", "array<string>").alias("companies"),
        _get(v, "$.idiomas", "array<string>").alias("languages"),
    )


def _array_or_empty(v: Column, path: str, typ: str) -> Column:
    return F.coalesce(_get(v, path, typ), F.array().cast(typ))


def flat_documents(store: DataFrame) -> DataFrame:
    """Flat film documents ("tipo": "filme"): measures at top level, missing arrays empty."""
    v = F.col("v")
    return of_type(store, "filme", "$.tipo").select(
        "doc_id",
        _get(v, "$.titulo", "string").alias("title"),
        _get(v, "$.ano_lancamento", "int").alias("year"),
        _get(v, "$.nota_imdb", "double").alias("rating"),
        _get(v, "$.votos_imdb", "double").alias("votes"),
        _get(v, "$.bilheteria_mundial", "double").alias("gross"),
        _get(v, "$.orcamento", "double").alias("budget"),
        _get(v, "$.vitorias_premios", "double").alias("wins"),
        _array_or_empty(v, "$.generos", "array<string>").alias("genres"),
        _array_or_empty(v, "$.estrelas", STAR_REF).alias("stars"),
        _array_or_empty(v, "$.diretores", "array<string>").alias("directors"),
        _array_or_empty(v, "$.empresas_producao", "array<string>").alias("companies"),
        _array_or_empty(v, "$.paises_origem", "array<string>").alias("countries"),
    )


def person_documents(store: DataFrame) -> DataFrame:
    """Person documents ("type": "pessoa") with their credits by role and statistics."""
    v = F.col("v")
    return of_type(store, "pessoa").select(
        "doc_id", "rev", "body",
        _get(v, "$.nome", "string").alias("name"),
        _get(v, "$.participacoes.como_diretor", CREDIT_REF).alias("directed"),
        _get(v, "$.participacoes.como_ator", CREDIT_REF).alias("acted"),
        _get(v, "$.participacoes.como_roteirista", CREDIT_REF).alias("wrote"),
        _get(v, "$.estatisticas.total_filmes", "bigint").alias("total_credits"),
        _get(v, "$.estatisticas.anos_ativo.inicio", "int").alias("first_year"),
        _get(v, "$.estatisticas.anos_ativo.fim", "int").alias("last_year"),
    )


NAME_FIELDS = {"filme": "$.titulo", "pessoa": "$.nome", "agregacao": "$.subtipo"}


def read_documents(store: DataFrame, kind: str) -> DataFrame:
    """One kind of document out of the mixed store: doc_id, rev, name and (films only) year."""
    v = F.col("v")
    year = _get(v, "$.ano_lancamento", "int") if kind == "filme" else F.lit(None).cast("int")
    return of_type(store, kind).select(
        "doc_id", "rev", _get(v, NAME_FIELDS.get(kind, "$.nome"), "string").alias("name"), year.alias("year")
    )
