"""Keyed views: rows sorted by key then document id, read by key, range or prefix, and reduced.

A view is any DataFrame with key columns and a ``doc_id``.  Per-key counts are
computed with a grouped (partially aggregated) count joined back by key, so a
hot key never has to sit in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import stored


def has(c: str) -> Column:
    """A value that is present and not zero (the views' truthiness test)."""
    return F.col(c).isNotNull() & (F.col(c) != 0)


def with_key_count(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Add the number of rows sharing each row's key (null keys count as one key).

    The rows are stored once and counted from there, so their documents aren't parsed a second time.
    """
    df = stored(df, "keyed-rows")
    counts = df.groupBy(*keys).agg(F.count("*").alias(alias))
    cond = [df[k].eqNullSafe(counts[k]) for k in keys]
    return df.join(counts, cond).select(df["*"], counts[alias])


def view_rows(view: DataFrame, keys: Sequence[str], key=None, start=None, end=None, prefix=None,
              descending: bool = False, n: int | None = None) -> DataFrame:
    """Rows by exact key, inclusive key range or leading key parts, ordered by key then doc_id.

    ``key``, ``start`` and ``end`` are values for the full key (a tuple for composite
    keys); ``prefix`` gives values for the first key columns.
    """
    keys = list(keys)

    def as_tuple(x):
        return tuple(x) if isinstance(x, (list, tuple)) else (x,)

    out = view
    if key is not None:
        for k, val in zip(keys, as_tuple(key)):
            out = out.where(F.col(k) == F.lit(val))
    if prefix is not None:
        for k, val in zip(keys, as_tuple(prefix)):
            out = out.where(F.col(k) == F.lit(val))
    if start is not None:
        out = out.where(_tuple_cmp(keys, as_tuple(start), ">="))
    if end is not None:
        out = out.where(_tuple_cmp(keys, as_tuple(end), "<="))
    order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    order.append(F.col("doc_id").desc() if descending else F.col("doc_id").asc())
    out = out.orderBy(*order)
    return out.limit(n) if n is not None else out


def _tuple_cmp(keys, values, op: str) -> Column:
    """Lexicographic comparison of the leading key columns with a tuple of values."""
    values = list(values)
    cond = None
    for i in range(len(values) - 1, -1, -1):
        k, val = F.col(keys[i]), F.lit(values[i])
        strict = (k > val) if op == ">=" else (k < val)
        equal_or = (k >= val) if op == ">=" else (k <= val)
        cond = equal_or if cond is None else (strict | ((k == val) & cond))
    return cond


def view_totals(view: DataFrame, keys: Sequence[str], group_level: int = 0, key=None, start=None, end=None,
                aggregations: Sequence[Column] | None = None) -> DataFrame:
    """Reduce a key range overall (level 0), per full key or per leading key parts."""
    rows = view_rows(view, keys, key=key, start=start, end=end)
    aggs = list(aggregations) if aggregations else [F.count("*").alias("value")]
    level_keys = list(keys)[:group_level]
    out = rows.groupBy(*level_keys).agg(*aggs)
    return out.orderBy(*level_keys) if level_keys else out
