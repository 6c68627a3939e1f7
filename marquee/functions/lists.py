"""Comma-separated list columns as arrays of numbered entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import utrim


def split_entries(c, sep: str = ",", keep_blank: bool = False) -> Column:
    """Array of struct(position, value): the list split on a literal separator, entries trimmed.

    position is the 1-based place in the split list, blanks counted; with
    keep_blank False blank entries are dropped (so 'A, , B' gives A 1, B 3).
    A null list gives null, which explodes to no rows.
    """
    c = F.col(c) if isinstance(c, str) else c
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    parts = F.split(c, pattern, -1)
    numbered = F.transform(
        parts, lambda x, i: F.struct((i + 1).cast("int").alias("position"), utrim(x).alias("value"))
    )
    if keep_blank:
        return numbered
    return F.filter(numbered, lambda e: e["value"] != "")
