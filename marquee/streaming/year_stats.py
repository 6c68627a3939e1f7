"""Per-year film statistics kept current while film documents arrive as a stream.

The state is one row per year holding the film count and the sums of rating,
minutes, gross, budget and wins (missing values as 0); means are sums over
counts, so partial results combine by weight.  The stream follows the model's
published deliveries, each of which is counted once however often it was tried;
the checkpoint lets a stopped query resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import catalog as C
from marquee.plans import documents as D
from marquee.session import scratch_path
from marquee.sources.tables import PUBLISHED_SCHEMA
from marquee.streaming.catalog_updates import stream_catalog_updates

def _zero(c: str, typ: str):
    return F.coalesce(F.col(c).cast(typ), F.lit(0).cast(typ))


def year_state(docs: DataFrame) -> DataFrame:
    """The running state: count and sums per year (years that are null or 0 are left out)."""
    return (
        docs.where(F.col("year").isNotNull() & (F.col("year") != 0))
        .groupBy("year")
        .agg(
            F.count("*").alias("films"),
            F.sum(_zero("rating", "decimal(3,1)")).alias("rating_sum"),
            F.sum(_zero("minutes", "bigint")).alias("minutes_sum"),
            F.sum(_zero("gross", "decimal(15,2)")).cast("decimal(25,2)").alias("total_gross"),
            F.sum(_zero("budget", "decimal(15,2)")).cast("decimal(25,2)").alias("total_budget"),
            F.sum(_zero("wins", "bigint")).cast("bigint").alias("total_wins"),
        )
    )


def finish(state: DataFrame) -> DataFrame:
    """Means from the running sums."""
    return state.select(
        "year", "films",
        (F.col("rating_sum").cast("double") / F.col("films")).alias("mean_rating"),
        (F.col("minutes_sum").cast("double") / F.col("films")).alias("mean_minutes"),
        "total_gross", "total_budget", "total_wins",
    )


def _merged(states: DataFrame) -> DataFrame:
    """Partial states added up, one row per year, in the column types of ``year_state``."""
    sums = [f for f in states.schema.fields if f.name not in ("year", "load")]
    return states.groupBy("year").agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums])


def refresh_year_stats(spark: SparkSession, model: str, target: str, checkpoint: str) -> DataFrame:
    """Add the film documents of each new delivery to the model at ``model`` to the statistics at ``target``.

    Returns the statistics over everything published so far.  A new full load
    starts them afresh.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        news = batch.orderBy("version").collect()  # one short row per delivery
        if not news:
            return
        load = news[-1]["load"]
        documents = spark.read.parquet(f"{model}/{load}/doc_feed").where(
            F.col("delivery").isin([r["delivery"] for r in news if r["load"] == load]))
        state = year_state(documents)
        if batch_id > 0:
            state = state.unionByName(latest(batch_id).where(F.col("load") == load).select(*state.columns))
        _merged(state).withColumn("load", F.lit(load)).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    def latest(before: int | None = None) -> DataFrame:
        states = spark.read.parquet(target)
        if before is not None:
            states = states.where(F.col("batch") < before)
        return states.where(F.col("batch") == states.agg(F.max("batch")).scalar())

    query = (spark.readStream.schema(PUBLISHED_SCHEMA).parquet(f"{model}/published").writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return finish(latest())


def run_refresh_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics over the documents of film_rows and of every film the update stream appends."""
    model = scratch_path(spark, "film-model-stream")
    stream_catalog_updates(spark, folder, model)
    return refresh_year_stats(spark, model, scratch_path(spark, "year-stats"), scratch_path(spark, "year-stats-checkpoint"))


# The statistics stated in plain SQL (DuckDB dialect): one document per film key
# of the base model plus every appended film, reduced per year.
REFRESH_YEAR_STATS_SQL = D._DOC_KEYS_SQL.rstrip() + ",\n" + C.film_model_ctes(
    "film_updates", ("chunk", "arrived_at"), "_u") + """,
docs AS (
  SELECT year, rating, minutes, gross, budget, wins FROM kept_films
  UNION ALL SELECT year, rating, minutes, gross, budget, wins FROM accepted_u
)
SELECT year, count(*) AS films, avg(CAST(coalesce(rating, 0) AS DOUBLE)) AS mean_rating,
  avg(CAST(coalesce(minutes, 0) AS DOUBLE)) AS mean_minutes,
  CAST(sum(coalesce(gross, 0)) AS DECIMAL(25,2)) AS total_gross,
  CAST(sum(coalesce(budget, 0)) AS DECIMAL(25,2)) AS total_budget, CAST(sum(coalesce(wins, 0)) AS BIGINT) AS total_wins
FROM docs WHERE year IS NOT NULL AND year <> 0 GROUP BY year
"""
