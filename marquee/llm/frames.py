"""Steps that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

#: A table of at most this many narrow rows may be sent whole to every executor.
BROADCAST_ROWS = 200_000


def settled(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def small_side(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``frame`` marked for broadcast if it has at most ``rows`` rows, else unchanged, so that it is shuffled.

    Pass a settled or otherwise cheap frame of narrow rows: this counts it.
    """
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


#: Rows of long text that go to a Python worker at a time, where the session doesn't say otherwise.
TEXTS_AT_A_TIME = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder.

    A session that hasn't set the size of its Arrow batches gets one that suits long texts.
    """
    if spark.conf.get(_BATCH, None) is None:
        spark.conf.set(_BATCH, str(TEXTS_AT_A_TIME))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """Tells rows of one id apart by their texts."""
    return F.xxhash64(whole_text(column))


def digest(column: Column) -> Column:
    """SHA-256 as lowercase hexadecimal digits."""
    return F.sha2(column, 256)
