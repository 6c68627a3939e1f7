"""Partition layout helpers."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """The rows over at least as many partitions as the cluster has cores.

    Parsing text (catalogue rows, JSON bodies) is CPU-bound; a scan of a few large
    row groups yields fewer tasks than cores, so such input is dealt out
    round-robin first.  A scan that already has enough partitions (any large
    input) is left as it is, with no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # A session without RDD access (Spark Connect) cannot tell; keep the scan as it is.
        return df
    return df.repartition(cores) if partitions < cores else df
