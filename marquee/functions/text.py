"""Text expressions: missing-value tokens, Unicode trimming, UTF-8 repair, name keys and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader with pandas defaults treats as a missing value; the
# catalogue is delivered with these spelled out in place of empty cells.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Unicode White_Space as a regex class that Java and RE2 both accept:
# ASCII spaces and controls, vertical tab, next line and the Z categories
# (no-break space, the en/em spaces, ideographic space, line and paragraph separators).
WHITESPACE_CLASS = r"[\s\x{0B}\x{85}\p{Z}]"

# The Unicode White_Space characters, which the same class matches: tab to carriage
# return, space, next line, no-break space, ogham space mark, the en quad to hair
# space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Collation under which two names are the same member: case and accents ignored.
NAME_COLLATION = "UNICODE_CI_AI"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c, tokens=MISSING_TOKENS) -> Column:
    """Null for null input and for any exact missing-value token, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def utrim(c) -> Column:
    """Strip leading and trailing Unicode white space (Spark's plain trim strips only spaces).

    A character-set trim rather than a regular expression: no pattern is run per value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def sanitize_utf8(c) -> Column:
    """Drop invalid UTF-8 byte sequences, leaving valid text (and nulls) untouched.

    The repair marks invalid bytes with the replacement character; one that the text already
    holds is spelled out beforehand, with a noncharacter as the escape, and restored after.
    """
    c = _col(c)
    escape, mark = "\ufdd0", "\ufffd"
    swap = lambda text, old, new: F.replace(text, F.lit(old), F.lit(new))
    spelled = swap(swap(c, escape, escape + "e"), mark, escape + "m")
    dropped = swap(F.make_valid_utf8(spelled), mark, "")
    repaired = swap(swap(dropped, escape + "m", mark), escape + "e", escape)
    return F.when(F.is_valid_utf8(c), c).otherwise(repaired)


def name_key(c) -> Column:
    """Matching key of a name: trimmed, compared ignoring case and accents.

    The result is a collated string; grouping and equi-joins on it treat
    'Søndergaard', 'SONDERGAARD' and 'sondergaard' as one value.
    """
    return F.collate(utrim(c), NAME_COLLATION)


def slug(c) -> Column:
    """Document-key slug: trimmed, lower-cased, every character outside a-z, 0-9, _ made '_'."""
    return F.regexp_replace(F.lower(utrim(c)), "[^a-z0-9_]", "_")
