"""Load delivered catalogue chunks into an existing film model as a restartable stream.

The stream grows the very tables of a full load, so every lookup and report over
``FilmModel.from_tables`` sees delivered films too.  Three tables more are kept:
``film_delivery`` (the chunk of each delivered film), ``rejected_rows`` and
``doc_feed`` (what yearly statistics need of each film document).

Each micro-batch is cleaned, filtered and rejected exactly as in a full load.
Every accepted row appends one new film whose id continues after the largest
earlier one, in order of (chunk, arrived_at, source_id); names not yet known get
ids after the largest of their dimension.  A micro-batch is one delivery of the
model, numbered after the one before, whoever made that: it is published after
all its tables are written.  A replay of an unpublished one replaces its rows,
and a replay of a published one does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import name_key
from marquee.plans import catalog as C
from marquee.plans.documents import document_keys
from marquee.plans.growth import additions, document_feed
from marquee.plans.load import extend_people
from marquee.session import scratch_path, stored
from marquee.sources.catalog import CATALOG_COLUMNS
from marquee.sources.tables import delivered_batch, new_load, publish, published, read_tables, write_tables

UPDATE_SCHEMA = T.StructType(
    [T.StructField("chunk", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS]
)
def write_initial_model(model: C.FilmModel, loaded_people: DataFrame, target: str) -> None:
    """Publish the base model at ``target``, with people ids taken from an already loaded dimension."""
    spark = model.films.sparkSession
    people = stored(extend_people(loaded_people, model), "people")
    people_by_key = people.groupBy(name_key("name").alias("key")).agg(F.min("person_id").alias("new_id"))
    remap = model.people.select("person_id", name_key("name").alias("key")).join(people_by_key, "key").select(
        F.col("person_id").alias("member_id"), "new_id")
    members = model.members.where(F.col("dimension") != "person").select("dimension", "member_id", "name").unionByName(
        people.select(F.lit("person").alias("dimension"), F.col("person_id").alias("member_id"), "name"))
    of_people = F.col("relation").isin("cast", "director", "writer")
    person_links = stored(model.links.where(of_people).join(remap, "member_id").select(
        "relation", "film_id", F.col("new_id").alias("member_id"), "position"), "person-links")
    tables = C.model_of_tables(model.films, members, model.links.where(~of_people).unionByName(person_links),
                               model.locations, model.film_location).tables()
    documents = document_keys(model).where(F.col("kind") == "film").groupBy("doc_id").agg(F.min("id").alias("film_id"))
    load = new_load()
    write_tables(tables | {
        "rejected_rows": model.rejects,
        "doc_feed": document_feed(model.films.join(documents.select("film_id"), "film_id", "left_semi")),
    }, target, load)
    publish(spark, target, load)


class UpdateBatchWriter:
    """foreachBatch handler appending one micro-batch of deliveries to the model at ``target``.

    ``stream`` names the stream, which must give its batches the same numbers on every run.
    """

    def __init__(self, target: str, min_year: int = 2000, language: str = "English", stream: str = "catalogue-updates"):
        self.target = target.rstrip("/")
        self.min_year = min_year
        self.language = language
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load, last = published(spark, self.target)
        if batch_id > delivered_batch(spark, self.target, load, self.stream):
            rows = additions(C.FilmModel.from_tables(spark, self.target), batch, self.min_year, self.language)
            write_tables(rows, self.target, load, last + 1)
            publish(spark, self.target, load, last + 1, self.stream, batch_id)


def stream_path(path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single file as a one-file glob."""
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    if "." in name and not any(ch in name for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def load_updates(spark: SparkSession, source: str, target: str, checkpoint: str,
                 min_year: int = 2000, language: str = "English", files_per_trigger: int | None = None):
    """Run the delivery stream over ``source`` until every available file is loaded; returns the query.

    By default each trigger takes every file that has arrived, so deliveries that
    land together are numbered in chunk order across files; ``files_per_trigger``
    bounds a trigger's size when a backlog is too large for one micro-batch.
    """
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(stream_path(source))
    query = (stream.writeStream.foreachBatch(UpdateBatchWriter(target, min_year, language))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def appended_films(spark: SparkSession, target: str) -> DataFrame:
    """Films appended by the stream, with the chunk that brought each."""
    tables = read_tables(spark, target, ["films", "film_delivery"])
    return tables["films"].join(tables["film_delivery"], "film_id").select(
        "film_id", "chunk", "source_id", "title", "year", "rating", "gross")


def stream_catalog_updates(spark: SparkSession, folder: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Initial model from ``folder`` (people from loaded_people), then the film_updates stream."""
    folder = folder.rstrip("/")
    target = target or scratch_path(spark, "film-model-stream")
    checkpoint = checkpoint or scratch_path(spark, "film-model-stream-checkpoint")
    model = C.model_of(spark, folder)
    loaded = spark.read.parquet(f"{folder}/loaded_people.parquet")
    write_initial_model(model, loaded, target)
    load_updates(spark, f"{folder}/film_updates.parquet", target, checkpoint)
    return appended_films(spark, target)


def run_stream_catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    return stream_catalog_updates(spark, folder)


# The appended films stated in plain SQL (DuckDB dialect): the base model over
# film_rows, the deliveries staged and numbered by chunk, arrival and source id,
# and their ids continuing after the base's largest.
_DELIVERIES_CTES = C.film_model_ctes("film_updates", ("chunk", "arrived_at"), "_u")
STREAM_CATALOG_UPDATES_SQL = C.FILM_MODEL_SQL.rstrip().rstrip(")") + "),\n" + _DELIVERIES_CTES + """
SELECT (SELECT coalesce(max(film_id), 0) FROM accepted) + film_id AS film_id, chunk, source_id, title, year, rating, gross
FROM accepted_u
"""
