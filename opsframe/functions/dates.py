"""Parsing of text dates into DateType.

Both parsers check the text's shape first and then let ``try_to_date``
reject impossible calendar dates, so bad input gives NULL instead of failing
the job or being read as some other date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_dmy(c: str | Column) -> Column:
    """Day/month/four-digit-year text with any white space in it removed.

    '05/03/2023', '5/ 3/ 2023' and '05/03/2023 ' all give 2023-03-05;
    '31/02/2023', '5/3/23', ISO text, 'N/A' and '' give NULL.
    """
    compact = F.regexp_replace(_col(c), r"\s+", "")
    return F.when(compact.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                  F.try_to_date(compact, "d/M/yyyy"))


def parse_date_ymd(c: str | Column) -> Column:
    """Year-month-day text with a four-digit year: '2025-03-07' or '2025-3-7'."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                  F.try_to_date(text, "yyyy-M-d"))
