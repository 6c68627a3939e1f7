"""Rows beside their neighbours in a global order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def beside(rows: DataFrame, key: Column, ties: Column, next_of: dict[str, Column], previous_of: dict[str, Column] | None = None, ring: bool = False) -> DataFrame:
    """Add columns of the next and the previous row by ``key``, and by ``ties`` among equal keys.

    The order is cut into blocks at keys found in a pass over the keys alone.  Each block is numbered by
    itself, with copies of the rows at its neighbours' edges, so only those few rows move twice.  With
    ``ring`` the first row follows the last.  ``key`` must not be null; rows of one key share a block.
    """
    previous_of = previous_of or {}
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(key.alias("key")).repartitionByRange(parts, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("low"), F.max("key").alias("high"))
    blocks = keys.agg(F.array_sort(F.collect_list(F.struct("low", "high")))).scalar()  # one entry per partition
    rows = rows.withColumn("order_key", key).withColumn("blocks", blocks)
    count = F.size("blocks")
    block = F.size(F.filter("blocks", lambda b: b.low <= F.col("order_key")))
    rows = rows.withColumn("block", block)
    edge = F.element_at("blocks", F.col("block"))
    own = F.struct(F.col("block").alias("block"), F.lit(0).alias("side"))
    earlier = F.when(F.col("block") > 1, F.col("block") - 1).otherwise(count if ring else F.lit(None))
    later = F.when(F.col("block") < count, F.col("block") + 1).otherwise(F.lit(1) if ring else F.lit(None))
    places = [own, F.when((edge.low == F.col("order_key")) & earlier.isNotNull(), F.struct(earlier.alias("block"), F.lit(1).alias("side")))]
    if previous_of:
        places.append(F.when((edge.high == F.col("order_key")) & later.isNotNull(), F.struct(later.alias("block"), F.lit(-1).alias("side"))))
    dealt = rows.withColumn("place", F.explode(F.array_compact(F.array(*places)))).drop("blocks", "block")
    order = Window.partitionBy("place.block").orderBy("place.side", "order_key", ties)
    near = {name: F.lead(c).over(order) for name, c in next_of.items()} | {name: F.lag(c).over(order) for name, c in previous_of.items()}
    return dealt.withColumns(near).where("place.side = 0").drop("place", "order_key")
