"""Spans of whole texts as built-in expressions: where each match of a pattern starts and ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """What stands before each match, and the match: array of (before, found), in order, empty if there is none.

    ``before`` is a number of characters since the last match.  Matches are leftmost and don't overlap.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part).cast("long"))
    both = F.zip_with(between, found, lambda before, found: F.struct(before.alias("before"), found.alias("found")))
    # the last part has no match behind it; texts without a match aren't split at all
    return F.when(F.size(found) > 0, F.slice(both, F.lit(1), F.size(found)))


def placed(rows: DataFrame, arrays: dict[str, str], key: str) -> DataFrame:
    """One row per match: ``key``, kind, start, end (exclusive) and found.

    ``arrays`` maps each kind to the column of ``rows`` that holds its ``matches``.
    """
    one = None
    for kind, column in arrays.items():
        part = rows.where(F.col(column).isNotNull()).select(key, F.lit(kind).alias("kind"), F.posexplode(column).alias("nth", "m"))
        one = part if one is None else one.unionByName(part)
    size = F.length("m.found").cast("long")
    upto = Window.partitionBy(key, "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.before") + size).over(upto)
    return one.withColumn("end", end).select(key, "kind", (F.col("end") - size).alias("start"), "end", F.col("m.found").alias("found"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined, from an array of structs with those fields."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
