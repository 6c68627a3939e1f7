"""Number and runtime parsing with the catalogue's rules.

Numbers must be plain decimal text -- optional sign, digits with an optional
point, optional exponent -- after trimming; anything else ('1,000', '1.2K',
'$5', '7,3', 'inf', '1_000') is not a number.  Values are parsed to a wide
decimal so rounding is exact half-up and overflow can be told apart from junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import utrim

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough for every in-range value of the film model and exact to 18 places.
WIDE_DECIMAL = "decimal(38,18)"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c) -> Column:
    return utrim(_col(c)).rlike(NUMBER_PATTERN)


def parse_decimal(c) -> Column:
    """Exact decimal(38,18) value of number text; null for non-numbers or beyond 10^20."""
    t = utrim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(WIDE_DECIMAL))


def parse_double(c) -> Column:
    """Nearest double of number text of any size, null for non-numbers."""
    t = utrim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def round_count(dec: Column) -> Column:
    """Half-up rounding to a whole number, as int; null when outside the 32-bit range."""
    r = F.round(dec, 0)
    return F.when(r.between(INT_MIN, INT_MAX), r.cast("int"))


def parse_minutes(c) -> Column:
    """Runtime text to whole minutes.

    60 x the digits directly before the first 'h' that follows a digit, plus the
    digits directly before the first such 'm'; units are case-sensitive and no
    space may precede them; a missing part counts 0 and a total of 0 is null.
    '1h 34m' 94, '90min' 90, '90 min' null, '1.5h' 300, '3h 5m 10s' 185.
    """
    c = _col(c)
    hours = F.regexp_extract(c, r"([0-9]+)h", 1)
    mins = F.regexp_extract(c, r"([0-9]+)m", 1)
    # doubles are exact over the whole range that a runtime can take, and never overflow
    h = F.coalesce(F.nullif(hours, F.lit("")).try_cast("double"), F.lit(0.0))
    m = F.coalesce(F.nullif(mins, F.lit("")).try_cast("double"), F.lit(0.0))
    total = h * 60 + m
    return F.when(c.isNotNull() & (total > 0) & (total <= INT_MAX), total.cast("int"))
