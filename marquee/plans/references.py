"""References between documents of a store, which enforces none of them itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import utrim
from marquee.plans.catalog import sql_trim
from marquee.session import stored
from marquee.sources.documents import parsed, read_store

YEAR = "decimal(38,18)"
#: Lists of a person's document that refer to films, and of a film's document that refer to people.
CREDITS = ("como_diretor", "como_ator", "como_roteirista")
PEOPLE = ("diretores", "atores_principais", "roteiristas")
REFERENCES = f"array<struct<target_kind:string,target_id:string,said_title:string,said_year:{YEAR}>>"


def _text(c: Column) -> Column:
    return F.nullif(utrim(c), F.lit(""))


def _lists(parent: str, names: tuple[str, ...], kind: str) -> Column:
    """The entries of several lists of one object, in one array; lists that are missing count as empty."""
    return F.concat(*[F.coalesce(F.try_variant_get("v", f"$.{parent}.{name}", kind), F.array().cast(kind)) for name in names])


def _reference(kind: str, target: Column, title: Column | None = None, year: Column | None = None) -> Column:
    return F.struct(F.lit(kind), target, F.lit(None).cast("string") if title is None else title, F.lit(None).cast(YEAR) if year is None else year)


def document_references(store: DataFrame) -> DataFrame:
    """Live documents with their kind, title and year, and the array of references that each makes; parsed once and stored."""
    kind = F.try_variant_get("v", "$.type", "string")
    credits = F.transform(
        _lists("participacoes", CREDITS, f"array<struct<filme_id:string,titulo_filme:string,ano:{YEAR}>>"),
        lambda c: _reference("filme", c["filme_id"], _text(c["titulo_filme"]), c["ano"]))
    people = F.transform(_lists("pessoas", PEOPLE, "array<struct<id_pessoa:string>>"), lambda p: _reference("pessoa", p["id_pessoa"]))
    item = "struct<filmes:array<string>>"
    items = F.coalesce(F.map_values(F.try_variant_get("v", "$.dados", f"map<string,{item}>")), F.try_variant_get("v", "$.dados", f"array<{item}>"))
    films = F.transform(F.flatten(F.filter(F.transform(items, lambda i: i["filmes"]), lambda f: f.isNotNull())), lambda f: _reference("filme", f))
    references = (F.when(kind == "pessoa", credits.cast(REFERENCES)).when(kind == "filme", people.cast(REFERENCES))
                  .when(kind == "agregacao", films.cast(REFERENCES)))
    return stored(parsed(store).where(F.col("v").isNotNull()).select(
        "doc_id", kind.alias("kind"), _text(F.try_variant_get("v", "$.titulo", "string")).alias("title"),
        F.try_variant_get("v", "$.ano_lancamento", YEAR).alias("year"), references.alias("references")), "document-references")


def check_documents(store: DataFrame) -> DataFrame:
    """References that lead nowhere or carry outdated copies: doc_id, target_id and problem, each once.

    ``missing_film`` and ``missing_person`` refer to no live document of that kind; ``outdated`` is a credit
    whose title or year differs from the film's.  References without an id are passed over.
    """
    documents = document_references(store)
    targets = documents.where(F.col("kind").isin("filme", "pessoa")).select(
        F.col("kind").alias("target_kind"), F.col("doc_id").alias("target_id"), "title", "year", F.lit(True).alias("found"))
    made = documents.select("doc_id", "kind", F.inline("references")).where("target_id <> ''").distinct()
    copied = F.col("said_title").eqNullSafe(F.col("title")) & F.col("said_year").eqNullSafe(F.col("year"))
    problem = (F.when(F.col("found").isNull(), F.when(F.col("target_kind") == "filme", "missing_film").otherwise("missing_person"))
               .when((F.col("kind") == "pessoa") & ~copied, "outdated"))
    return made.join(targets, ["target_kind", "target_id"], "left").select(
        "doc_id", "target_id", problem.alias("problem")).where("problem is not null").distinct()


def run_check_documents(spark: SparkSession, folder: str) -> DataFrame:
    return check_documents(read_store(spark, f"{folder.rstrip('/')}/doc_store.parquet"))


def _sql_entries(parent: str, names: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT doc_id, kind, unnest(json_extract(body, '$.{parent}.{name}[*]')) AS e FROM live" for name in names)


CHECK_DOCUMENTS_SQL = f"""
WITH live AS (
  SELECT doc_id, body, json_extract_string(body, '$.type') AS kind FROM doc_store WHERE NOT deleted AND json_valid(body)
),
films AS (
  SELECT doc_id, nullif({sql_trim("json_extract_string(body, '$.titulo')")}, '') AS title,
    TRY_CAST(json_extract_string(body, '$.ano_lancamento') AS DECIMAL(38,18)) AS year
  FROM live WHERE kind = 'filme'
),
credits AS (
  SELECT doc_id, json_extract_string(e, '$.filme_id') AS target_id, nullif({sql_trim("json_extract_string(e, '$.titulo_filme')")}, '') AS title,
    TRY_CAST(json_extract_string(e, '$.ano') AS DECIMAL(38,18)) AS year
  FROM ({_sql_entries("participacoes", CREDITS)}) WHERE kind = 'pessoa'
),
listed AS (
  SELECT doc_id, unnest(json_extract_string(body, '$.dados.*.filmes[*]')) AS target_id FROM live WHERE kind = 'agregacao'
),
people AS (
  SELECT doc_id, json_extract_string(e, '$.id_pessoa') AS target_id FROM ({_sql_entries("pessoas", PEOPLE)}) WHERE kind = 'filme'
)
SELECT doc_id, target_id, 'missing_film' AS problem FROM (SELECT doc_id, target_id FROM credits UNION ALL SELECT * FROM listed)
WHERE target_id <> '' AND target_id NOT IN (SELECT doc_id FROM films)
UNION SELECT doc_id, target_id, 'missing_person' FROM people
WHERE target_id <> '' AND target_id NOT IN (SELECT doc_id FROM live WHERE kind = 'pessoa')
UNION SELECT c.doc_id, c.target_id, 'outdated' FROM credits c JOIN films f ON c.target_id = f.doc_id
WHERE c.title IS DISTINCT FROM f.title OR c.year IS DISTINCT FROM f.year
"""
