"""The normalized model as Parquet tables: each full load in a folder of its own, grown by deliveries.

Rows lie at ``<target>/<load>/<table>/delivery=<n>``; a full load is delivery 0.
``<target>/published`` gains one row after everything of a load or delivery is
written, and readers see only what is published.  A job that fails midway thus
changes nothing, and its retry replaces the rows that it left.  One job at a
time may write to a target.

Streams and batch jobs number their deliveries together.  A stream's deliveries
are also published under its name and batch number, by which it knows what it
has delivered already.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_SCHEMA = "version long, load string, delivery long, stream string, batch long"

_MEMBER = "{0}_id long, name string"
_LINK = "film_id long, {0}_id long, position int"
#: Columns of the tables of a model.
TABLE_SCHEMAS = {
    "films": "film_id long, source_id string, title string, link string, year int, minutes int, mpa string, rating decimal(3,1), "
             "votes int, budget decimal(15,2), gross decimal(15,2), gross_domestic decimal(15,2), gross_opening decimal(15,2), "
             "wins int, nominations int, oscars int",
    "people": _MEMBER.format("person"), "genres": _MEMBER.format("genre"), "countries": _MEMBER.format("country"),
    "companies": _MEMBER.format("company"), "languages": _MEMBER.format("language"), "locations": _MEMBER.format("location"),
    "film_cast": "film_id long, person_id long, credit_order int",
    "film_director": _LINK.format("person"), "film_writer": _LINK.format("person"), "film_genre": _LINK.format("genre"),
    "film_country": _LINK.format("country"), "film_company": _LINK.format("company"), "film_language": _LINK.format("language"),
    "film_location": _LINK.format("location"),
}
#: Columns of the tables that deliveries keep beside a model.
DELIVERY_SCHEMAS = {
    "film_delivery": "film_id long, chunk long, arrived_at timestamp",
    "rejected_rows": "source_id string, title string, reason string",
    "changed_films": "film_id long",
}


def new_load() -> str:
    """An unused folder name for a full load."""
    return f"load-{uuid.uuid4().hex}"


def write_tables(tables: dict[str, DataFrame], target: str, load: str, delivery: int = 0, parallel: int = 4) -> None:
    """Write each table's rows of one delivery; up to ``parallel`` tables are written at once as concurrent jobs."""
    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(f"{target.rstrip('/')}/{load}/{name}/delivery={delivery}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, tables))


def published(spark: SparkSession, target: str) -> tuple[str, int] | None:
    """The load in force at ``target`` and its last delivery; None where nothing has been published."""
    try:
        log = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{target.rstrip('/')}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a damaged log isn't an empty one
        return None
    last = log.orderBy(F.desc("version")).first()
    return last and (last["load"], last["delivery"])


def publish(spark: SparkSession, target: str, load: str, delivery: int = 0, stream: str | None = None, batch: int | None = None) -> None:
    """Put what has been written into force."""
    path = f"{target.rstrip('/')}/published"
    version = 1 if published(spark, target) is None else \
        spark.read.schema(PUBLISHED_SCHEMA).parquet(path).agg(F.max("version")).first()[0] + 1
    row = [(version, load, delivery, stream, batch)]
    spark.createDataFrame(row, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def delivered_batch(spark: SparkSession, target: str, load: str, stream: str) -> int:
    """The last batch that a stream has published into a load; -1 if there is none."""
    log = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{target.rstrip('/')}/published")
    last = log.where((F.col("load") == load) & (F.col("stream") == stream)).agg(F.max("batch")).first()[0]
    return -1 if last is None else last


def table_or_none(spark: SparkSession, path: str, schema: str | None) -> DataFrame | None:
    """The Parquet table at ``path``, None where nothing lies there; a damaged table is an error when it's read."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_tables(spark: SparkSession, target: str, names: Iterable[str],
                state: tuple[str, int] | None = None) -> dict[str, DataFrame]:
    """The named tables as published at ``target``, or as of ``state`` (a load and its last delivery).

    A table of the model that isn't there is empty.  A damaged one, or an unknown name, is an error.
    """
    state = state or published(spark, target)
    if state is None:
        raise FileNotFoundError(f"no published model at {target}")
    load, last = state
    out = {}
    for name in names:
        path = f"{target.rstrip('/')}/{load}/{name}"
        schema = (TABLE_SCHEMAS | DELIVERY_SCHEMAS).get(name)
        table = table_or_none(spark, path, schema)
        if table is not None:
            out[name] = table.where(F.col("delivery") <= last).drop("delivery")
        elif schema:
            out[name] = spark.createDataFrame([], schema)
        else:
            raise FileNotFoundError(f"no table {name} at {path}")
    return out


def list_tables(spark: SparkSession, target: str) -> DataFrame:
    """What a saved model holds: table, rows and found, one row per table of the model.

    Rows are counted from the files' footers.  An absent table has 0 rows; a damaged one is an error.
    """
    load, _ = state = published(spark, target) or (None, None)
    if load is None:
        raise FileNotFoundError(f"no published model at {target}")
    counts = []
    for name, table in read_tables(spark, target, TABLE_SCHEMAS, state).items():
        found = table_or_none(spark, f"{target.rstrip('/')}/{load}/{name}", TABLE_SCHEMAS[name]) is not None
        counts.append(table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows", F.lit(found).alias("found")))
    return functools.reduce(DataFrame.unionByName, counts)
