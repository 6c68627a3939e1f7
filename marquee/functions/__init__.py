"""Column expressions shared by the jobs: text cleaning, number parsing, list splitting, keys."""

from marquee.functions.text import (
    MISSING_TOKENS,
    WHITESPACE_CLASS,
    missing_to_null,
    name_key,
    sanitize_utf8,
    slug,
    utrim,
)
from marquee.functions.numbers import (
    parse_decimal,
    parse_minutes,
    round_count,
)
from marquee.functions.lists import split_entries

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE_CLASS",
    "missing_to_null",
    "name_key",
    "sanitize_utf8",
    "slug",
    "utrim",
    "parse_decimal",
    "parse_minutes",
    "round_count",
    "split_entries",
]
