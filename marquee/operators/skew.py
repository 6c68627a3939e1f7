"""Joining a large table to a one-row-per-key table when a few keys hold much of the data.

A plain shuffle join sends every row of a key to one task, so a key holding a
third of the rows makes one task do a third of the work.  Here such hot keys are
found from per-key counts, their rows are dealt over ``buckets`` salt values,
and the one matching row on the small side is copied once per salt, so the hot
key's rows spread over ``buckets`` tasks.  Other keys join as usual (salt 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str, partitions: int) -> DataFrame:
    """Keys holding more rows than an average partition would.

    At most ``partitions`` keys can each exceed 1/``partitions`` of the total, so
    the result is bounded by the partition count and safe to broadcast.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) * F.lit(partitions) > total).select(*keys)


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], hot: DataFrame, buckets: int,
                spread_by: Sequence[str]) -> DataFrame:
    """Inner join of ``big`` with ``small`` (one row per key) with hot keys spread over ``buckets`` tasks.

    ``spread_by`` names columns of ``big`` whose hash picks a row's bucket, so a
    retried task deals its rows exactly as before.
    """
    keys = list(keys)
    flag = F.broadcast(hot.select(*keys, F.lit(True).alias("_hot")))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread_by), F.lit(buckets))).otherwise(F.lit(0).cast("long"))
    salted_big = big.join(flag, keys, "left").withColumn("_salt", salt).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))) \
        .otherwise(F.array(F.lit(0).cast("long")))
    salted_small = small.join(flag, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_big.join(salted_small, [*keys, "_salt"]).drop("_salt")
