"""Estimates of facts that films lack, from the facts that they have."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import model_of
from marquee.session import stored

#: Share of the films with known gross that no estimate learns from.
HELD_OUT = 0.2
#: Facts that tell the gross, best first.  Each has a slope of its own wherever the better ones are missing.
AMOUNTS = ("gross_domestic", "gross_opening", "budget", "votes")
OTHERS = ("rating", "wins", "nominations", "oscars", "minutes", "year")


def _facts() -> dict[str, Column]:
    """Numbers that are never null: logarithms of amounts, other facts, and whether each is missing."""
    facts, better_missing = {}, F.lit(1.0)
    for name in AMOUNTS:
        amount = F.when(F.col(name) > 0, F.log(F.col(name).cast("double")))
        missing = F.when(amount.isNull(), 1.0).otherwise(0.0)
        facts |= {f"log_{name}": F.coalesce(amount, F.lit(0.0)), f"no_{name}": missing}
        facts |= {f"only_{name}": F.coalesce(amount, F.lit(0.0)) * better_missing, f"first_{name}": (1 - missing) * better_missing}
        better_missing = better_missing * missing
    for name in OTHERS:
        value = F.col(name).cast("double")
        value = {"year": (F.greatest(F.least(value, F.lit(2100.0)), F.lit(1900.0)) - 2000) / 10, "rating": value}.get(
            name, F.log1p(F.greatest(value, F.lit(0.0))))
        facts |= {f"some_{name}": F.coalesce(value, F.lit(0.0)), f"no_{name}": F.when(value.isNull(), 1.0).otherwise(0.0)}
    return facts


def estimate_gross(films: DataFrame, held_out: float = HELD_OUT) -> DataFrame:
    """Each film's world gross, known or not, estimated by a linear regression of its logarithm.

    Returns film_id, gross (null unless above 0), held_out and estimate.  Held-out films are chosen by a hash of
    their source id, all copies of a film together, and take no part in the fit.  The fit needs one pass of sums.
    Without any film to learn from, every estimate is 1.
    """
    known = F.col("gross") > 0
    draw = F.xxhash64(F.coalesce("source_id", F.col("film_id").cast("string")))
    rows = films.select("film_id", F.when(known, F.col("gross")).alias("gross"), draw.alias("_draw"),
                        *[c.alias(name) for name, c in _facts().items()])
    rows = stored(rows, "film-facts")
    limit = rows.where("gross is not null").agg(F.percentile_approx("_draw", held_out, F.lit(10_000))).first()[0]
    if limit is None:
        return rows.select("film_id", "gross", F.lit(False).alias("held_out"), F.lit(1.0).alias("estimate"))
    held = F.col("gross").isNotNull() & (F.col("_draw") <= limit)
    rows = VectorAssembler(inputCols=list(_facts()), outputCol="facts").transform(
        rows.withColumn("held_out", held).withColumn("log_gross", F.log(F.col("gross").cast("double"))))
    learnt = rows.where("gross is not null and not held_out")
    if learnt.isEmpty():
        return rows.select("film_id", "gross", "held_out", F.lit(1.0).alias("estimate"))
    # the small penalty settles facts that say the same
    fitted = LinearRegression(featuresCol="facts", labelCol="log_gross", predictionCol="log_estimate", solver="normal", regParam=1e-4)
    bounded = F.greatest(F.least("log_estimate", F.lit(40.0)), F.lit(0.0))
    return fitted.fit(learnt).transform(rows).select("film_id", "gross", "held_out", F.exp(bounded).alias("estimate"))


def run_estimate_gross(spark: SparkSession, folder: str) -> DataFrame:
    return estimate_gross(model_of(spark, folder).films)
