"""Top-k per group and ordered text lists.

Ranking uses ``row_number() <= k`` so Spark plans a WindowGroupLimit on both
sides of the shuffle: each map task keeps only its k best rows per group, and a
hot group reaches its reducer already cut down to k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which should end in a unique key)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranked_text(df: DataFrame, groups: Sequence[str], rank_col: str, text: Column,
                sep: str, alias: str) -> DataFrame:
    """One row per group: ``text`` of its rows joined by ``sep`` in ``rank_col`` order.

    Meant for already-limited groups (after ``top_k``), so each list is short.
    """
    items = F.collect_list(F.struct(F.col(rank_col).alias("r"), text.alias("t")))
    return df.groupBy(*groups).agg(
        F.array_join(F.transform(F.array_sort(items), lambda e: e["t"]), sep).alias(alias)
    )


def sorted_names(col: str) -> Column:
    """Aggregate: the distinct values of a column sorted in binary order and joined by ', '."""
    return F.array_join(F.array_sort(F.collect_set(col)), ", ")
