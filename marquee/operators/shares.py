"""Pro-rata shares summed exactly enough to round half up at a tie.

A film's award count split over n members gives shares such as 1/3 that no
decimal holds exactly; summing thousands of rounded shares can land just under
a half cent that the exact sum hits, and round the wrong way.  Here values are
first summed as integers per group and denominator, so each group divides at
most once per distinct denominator; the few rounding errors left (each under
1e-18) are then removed by rounding to 16 places before the final rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIDE = "decimal(38,18)"


def share_sums(rows: DataFrame, keys: Sequence[str], denominator: str, values: Sequence[str],
               scale: int = 2, counted: str | None = None) -> DataFrame:
    """Per ``keys``: for each value column, the sum of value / denominator rounded half up to ``scale``.

    ``rows`` holds whole-number values (null counts as 0) and a positive whole
    ``denominator`` per row; the result has one row per group with one
    decimal(38, scale) column per value, named like the value.  ``counted`` names a
    further column for the number of rows of each group.
    """
    keys = list(keys)
    per_denominator = rows.groupBy(*keys, denominator).agg(
        *[F.sum(F.coalesce(F.col(v), F.lit(0)).cast("long")).alias(v) for v in values], F.count("*").alias("_rows")
    )
    parts = per_denominator.select(
        *keys,
        *[F.try_divide(F.col(v).cast(_WIDE), F.col(denominator).cast("decimal(20,0)")).cast(_WIDE).alias(v)
          for v in values],
        "_rows",
    )
    counts = [F.sum("_rows").alias(counted)] if counted else []
    return parts.groupBy(*keys).agg(*[_rounded(F.sum(v), scale).alias(v) for v in values], *counts)


def _rounded(total: Column, scale: int) -> Column:
    return F.round(F.round(total, 16), scale).cast(f"decimal(38,{scale})")
