"""Every version of each film's facts over a series of catalogue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.topk import top_k
from marquee.plans import catalog as C
from marquee.plans.growth import DELIVERY_COLUMNS
from marquee.session import stored
from marquee.sources.catalog import read_catalog

FACTS = tuple(c for c in C.FILM_COLUMNS if c not in ("film_id", "source_id"))


def film_history(films: DataFrame, rows: DataFrame, min_year: int = 2000, language: str = "English") -> DataFrame:
    """Versions of each film by source id: version, from_chunk, to_chunk and every fact.

    ``films`` are those of the first load; of several with one source id, the one with most votes counts.
    ``rows`` are raw delivered rows: of a film's rows in a chunk, the one that arrived last counts, and it takes the
    place of the version before if any fact differs.  Rows that a load would leave out change nothing.
    """
    first = top_k(films.where("source_id is not null"), ["source_id"], [F.desc_nulls_last("votes"), F.asc("film_id")], 1)
    staged = stored(C.stage(rows, min_year, language, carry=DELIVERY_COLUMNS), "staged-deliveries")
    passing = staged.where("reason is null and source_id is not null")
    latest = top_k(passing, ["source_id", "chunk"], [F.desc_nulls_last("arrived_at"), *[F.col(c) for c in C.NUMBERING_ORDER]], 1)
    states = first.select("source_id", F.lit(None).cast("long").alias("chunk"), *FACTS).unionByName(
        latest.select("source_id", "chunk", *FACTS))
    # a film has at most one state per chunk by now, so these groups stay small
    by_chunk = Window.partitionBy("source_id").orderBy(F.asc_nulls_first("chunk"))
    facts = F.struct(*FACTS)
    changed = states.withColumn("_before", F.lag(facts).over(by_chunk)).where(F.col("_before").isNull() | ~facts.eqNullSafe(F.col("_before")))
    return changed.select(
        "source_id", F.row_number().over(by_chunk).alias("version"), F.col("chunk").alias("from_chunk"),
        F.lead("chunk").over(by_chunk).alias("to_chunk"), *FACTS)


def films_as_of(history: DataFrame, chunk: int | None) -> DataFrame:
    """The films as they stood after a delivery, or before any for None."""
    if chunk is None:
        return history.where("from_chunk is null")
    began = F.coalesce(F.col("from_chunk") <= chunk, F.lit(True))
    return history.where(began & F.coalesce(F.col("to_chunk") > chunk, F.lit(True)))


def run_film_history(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_catalog(spark, f"{folder.rstrip('/')}/film_updates.parquet")
    return film_history(C.model_of(spark, folder).films, rows).select(
        "source_id", "version", "from_chunk", "to_chunk", "title", "year", "rating", "votes", "gross")


FILM_HISTORY_SQL = C.FILM_MODEL_SQL.rstrip().rstrip(")") + "),\n" + C.film_model_ctes("film_updates", DELIVERY_COLUMNS, "_u") + f""",
states AS (
  (SELECT source_id, NULL::BIGINT AS chunk, ({", ".join(FACTS)}) AS facts, title, year, rating, votes, gross FROM accepted
   WHERE source_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY votes DESC NULLS LAST, film_id) = 1)
  UNION ALL
  (SELECT source_id, chunk, ({", ".join(FACTS)}), title, year, rating, votes, gross FROM staged_u
   WHERE reason IS NULL AND source_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY source_id, chunk ORDER BY arrived_at DESC, {C.ORDER_SQL}) = 1)
),
told AS (
  SELECT *, row_number() OVER seen AS nth, lag(facts) OVER seen AS before FROM states
  WINDOW seen AS (PARTITION BY source_id ORDER BY chunk NULLS FIRST)
)
SELECT source_id, row_number() OVER kept AS version, chunk AS from_chunk, lead(chunk) OVER kept AS to_chunk, title, year, rating, votes, gross
FROM told WHERE nth = 1 OR facts IS DISTINCT FROM before
WINDOW kept AS (PARTITION BY source_id ORDER BY chunk NULLS FIRST)
"""
