"""Text comparison that ignores case and accents.

Operational text arrives with spelling variants ('CHASIS', 'chasís',
'Emergency').  Comparisons, groupings and substring tests use Spark's ICU
collation ``UNICODE_CI_AI``: case and accents are ignored, trailing spaces
still count.  Results always show plain (binary) strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: str | Column) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(_col(c), CI_AI)


# Printable ASCII: no character in it is ignorable, and none expands or
# contracts, under the root collation, so for such text ignoring case and
# accents is plain lower-casing.
_PRINTABLE_ASCII = "^[ -~]*$"


def _is_printable_ascii(text: str) -> bool:
    return all(" " <= ch <= "~" for ch in text)


def equals_ci(c: str | Column, value: str | Column | None) -> Column:
    """``c`` equals ``value`` ignoring case and accents; NULL never matches.

    For a printable-ASCII literal, printable-ASCII values compare by
    lower-casing (cheap, binary); all other values use the ICU collation.
    """
    col = _col(c)
    if isinstance(value, str) and _is_printable_ascii(value):
        return F.when(col.rlike(_PRINTABLE_ASCII), F.lower(col) == F.lit(value.lower())).otherwise(
            ci(col) == ci(F.lit(value)))
    other = value if isinstance(value, Column) else F.lit(value)
    return ci(col) == ci(other)


def contains_ci(c: str | Column, fragment: str) -> Column:
    """``c`` contains ``fragment`` ignoring case and accents (SQL ``LIKE '%x%'``).

    An ICU substring search costs microseconds per value; printable-ASCII
    values of a printable-ASCII fragment take the equivalent lower-case
    test instead.
    """
    col = _col(c)
    icu = F.contains(ci(col), F.lit(fragment))
    if not _is_printable_ascii(fragment):
        return icu
    return F.when(col.rlike(_PRINTABLE_ASCII), F.lower(col).contains(fragment.lower())).otherwise(icu)
