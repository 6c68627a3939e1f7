"""Joining repeated films of a saved model into one each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import catalog as C
from marquee.plans.growth import all_links, all_members, listed_members, model_tables
from marquee.plans.load import run_load_catalog
from marquee.plans.revisions import first_documents
from marquee.session import scratch_path, stored
from marquee.sources.tables import DELIVERY_SCHEMAS, new_load, publish, read_tables, write_tables


def _newest(fact: str) -> Column:
    """Aggregate: a fact from the copy with most votes that has it; copies without votes are the oldest."""
    copy = F.struct("votes", "film_id", F.col(fact).alias("fact"))
    return F.max(F.when(F.col(fact).isNotNull(), copy))["fact"].alias(fact)


def joined_films(films: DataFrame) -> DataFrame:
    """One film per source id under its lowest film_id, with the number of its copies; films without one stay apart."""
    alone = F.when(F.col("source_id").isNull(), F.col("film_id"))
    facts = [c for c in C.FILM_COLUMNS if c not in ("film_id", "source_id")]
    return films.groupBy("source_id", alone.alias("_alone")).agg(
        F.min("film_id").alias("lowest"), F.count("*").alias("copies"), *[_newest(c) for c in facts]
    ).withColumnRenamed("lowest", "film_id").select(*C.FILM_COLUMNS, "copies")


def merge_duplicates(spark: SparkSession, target: str) -> DataFrame:
    """Join films with the same source id in the model saved at ``target``; returns film_id and copies.

    A joined film has every link that any copy has, at the first position among them.  Members stay.  The result is
    published as a new load, or not at all where no film has a copy.
    """
    model = C.FilmModel.from_tables(spark, target)
    films = stored(joined_films(model.films), "joined-films")
    repeated = films.where("copies > 1").select("source_id", F.col("film_id").alias("kept_id"))
    if not repeated.isEmpty():
        moved = stored(model.films.select("film_id", "source_id").join(repeated, "source_id").select("film_id", "kept_id"), "joined-copies")
        of_kept = lambda table: table.join(moved, "film_id", "left").withColumn("film_id", F.coalesce("kept_id", "film_id")).drop("kept_id")
        links = of_kept(all_links(model)).groupBy("relation", "film_id", "member_id").agg(F.min("position").alias("position"))
        beside = read_tables(spark, target, DELIVERY_SCHEMAS)
        delivered = of_kept(beside["film_delivery"]).groupBy("film_id").agg(
            F.max(F.struct("chunk", "arrived_at")).alias("last")).select("film_id", "last.*")
        kept = films.drop("copies")
        load = new_load()
        write_tables(model_tables(kept, all_members(model), links) | {
            "film_delivery": delivered, "rejected_rows": beside["rejected_rows"], "changed_films": moved.select("film_id"),
            "doc_feed": first_documents(kept)}, target, load)
        publish(spark, target, load)
    return films.select("film_id", "copies")


def run_merge_duplicate_films(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Saves the model of ``folder``'s catalogue, joins its repeated films, and returns them with genres and number of links."""
    target = target or scratch_path(spark, "film-model")
    run_load_catalog(spark, folder, target)
    copies = merge_duplicates(spark, target)
    model = C.FilmModel.from_tables(spark, target)
    links = all_links(model).groupBy("film_id").agg(F.count("*").alias("links"))
    return model.films.join(copies, "film_id").join(listed_members(model, {"genre": "genres"}), "film_id", "left").join(
        links, "film_id", "left").select(
        "film_id", "source_id", "copies", "title", "year", "rating", "gross",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"), F.coalesce("links", F.lit(0)).alias("links"))


def _newest_sql(fact: str) -> str:
    return f"arg_max({fact}, (coalesce(votes, -2147483649), film_id)) FILTER (WHERE {fact} IS NOT NULL) AS {fact}"


MERGE_DUPLICATE_FILMS_SQL = C.FILM_LOCATIONS_SQL[:C.FILM_LOCATIONS_SQL.rindex("SELECT e.film_id")].rstrip() + f""",
groups AS (SELECT film_id, min(film_id) OVER (PARTITION BY source_id, CASE WHEN source_id IS NULL THEN film_id END) AS kept_id FROM accepted),
joined AS (
  SELECT kept_id AS film_id, min(source_id) AS source_id, count(*) AS copies, {", ".join(_newest_sql(c) for c in ("title", "year", "rating", "gross"))}
  FROM accepted JOIN groups USING (film_id) GROUP BY kept_id
),
every_link AS (
  SELECT DISTINCT g.kept_id AS film_id, relation, key FROM groups g JOIN (
    SELECT film_id, relation, key FROM entries UNION ALL SELECT film_id, 'location', key FROM location_entries) USING (film_id)
)
SELECT j.*, coalesce((SELECT list(m.name ORDER BY m.name) FROM every_link l JOIN members m ON m.dimension = 'genre' AND m.key = l.key
    WHERE l.relation = 'genre' AND l.film_id = j.film_id), []) AS genres,
  (SELECT count(*) FROM every_link l WHERE l.film_id = j.film_id) AS links
FROM joined j
"""
