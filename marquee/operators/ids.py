"""Dense, repeatable row numbers without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window moves every row into a
single partition.  Instead rows are range-partitioned and sorted on the
ordering, numbered inside each partition, and shifted by the row counts of the
partitions before them.  The sorted data is stored first so that a
recomputation after a lost executor sees the same partitions and the same
numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import stored

_SEQ_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "id",
    groups: Sequence[str] = (),
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... by ``order``, restarting per ``groups``.

    ``groups`` must have few distinct values (a handful of dimensions, say): the
    offset table holds one row per partition and group; it is gathered to the
    driver (like ``zipWithIndex`` gathers partition sizes) and broadcast.
    Ties in ``order`` are broken by the range layout; make ``order`` unique for
    fully repeatable ids.
    """
    spark = df.sparkSession
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled by a job of their own; keeping the input persisted
    # until the sorted rows are written stops that job from computing it twice.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    staged = stored(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mono", F.monotonically_increasing_id()),
        "numbered",
    )
    df.unpersist()
    staged = (
        staged
        .withColumn("_part", F.shiftright("_mono", _SEQ_BITS))
        .withColumn("_seq", F.col("_mono").bitwiseAND(F.lit((1 << _SEQ_BITS) - 1)))
    )
    group_cols = list(groups)
    # One row per partition (and group): its row count and first sequence number.
    # The table is as small as the partition count, so it is gathered once and the
    # running offsets go back out as a broadcast; later uses of the ids rescan nothing.
    counts = staged.groupBy("_part", *group_cols).agg(
        F.count("*").alias("_n"), F.min("_seq").alias("_first")
    ).collect()
    running: dict = {}
    rows = []
    for r in sorted(counts, key=lambda r: (tuple((v is None, v) for v in (r[g] for g in group_cols)), r["_part"])):
        g = tuple(r[c] for c in group_cols)
        rows.append((r["_part"], *g, r["_first"], running.get(g, 0)))
        running[g] = running.get(g, 0) + r["_n"]
    key_fields = [f"`{c}` {staged.schema[c].dataType.simpleString()}" for c in group_cols]
    schema = ", ".join(["_part long", *key_fields, "_first long", "_offset long"])
    offsets = spark.createDataFrame(rows, schema)
    join_on = [staged["_part"] == offsets["_part"]] + [staged[c].eqNullSafe(offsets[c]) for c in group_cols]
    out = staged.join(F.broadcast(offsets), join_on).select(
        staged["*"], (offsets["_offset"] + staged["_seq"] - offsets["_first"] + F.lit(start)).cast("long").alias(id_col)
    )
    return out.drop("_mono", "_part", "_seq")
