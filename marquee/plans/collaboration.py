"""How many films lie between a person and everyone else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import name_key
from marquee.plans.catalog import FilmModel, model_of
from marquee.session import scratch_path, stored


def busiest_person(credits: DataFrame, people: DataFrame) -> DataFrame:
    """The person credited on most distinct films, by name and id where several are."""
    counts = credits.groupBy("person_id").agg(F.count("*").alias("films"))
    return people.join(counts, "person_id").orderBy(F.desc("films"), "name", "person_id").limit(1).select("person_id")


def collaboration_distance(model: FilmModel, name: str | None = None) -> DataFrame:
    """Everyone who can be reached from a person over shared films: person_id, name and distance.

    People are neighbours if they are credited on one film in any role.  The start is the person of this
    name, or the busiest one.  The search goes from people to their films and from films to their people,
    so no pairs are formed, and no film or person is taken up twice.  Each round adds its people to a
    table in the checkpoint folder, from which a lost executor's work is repeated.
    """
    spark = model.films.sparkSession
    of_people = F.col("relation").isin("cast", "director", "writer")
    credits = stored(model.links.where(of_people).select("film_id", F.col("member_id").alias("person_id")).distinct(), "credits")
    people = model.people.select("person_id", F.col("name").cast("string").alias("name"))
    start = busiest_person(credits, people) if name is None else people.where(name_key("name") == name_key(F.lit(name))).select("person_id")
    reached, seen = scratch_path(spark, "reached-people"), scratch_path(spark, "seen-films")
    start.write.parquet(f"{reached}/distance=0")
    layer = lambda path, n, column: spark.read.schema(f"{column} long").parquet(f"{path}/distance={n}")
    known = lambda path, column: spark.read.schema(f"{column} long, distance int").parquet(path)
    distance = 0
    while not (frontier := layer(reached, distance, "person_id")).isEmpty():
        films = credits.join(frontier, "person_id", "left_semi").select("film_id").distinct()
        if distance:
            films = films.join(known(seen, "film_id"), "film_id", "left_anti")
        films.write.parquet(f"{seen}/distance={distance}")
        around = credits.join(layer(seen, distance, "film_id"), "film_id", "left_semi").select("person_id").distinct()
        around.join(known(reached, "person_id"), "person_id", "left_anti").write.parquet(f"{reached}/distance={distance + 1}")
        distance += 1
    return known(reached, "person_id").join(people, "person_id").select("person_id", "name", "distance")


def run_collaboration_distance(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    return collaboration_distance(model_of(spark, folder), name)
