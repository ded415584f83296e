"""Date expressions: compact ``yyyymmdd`` integers, calendar positions, storm dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month names in calendar order.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def compact_date(c: str | Column) -> Column:
    """An integer ``yyyymmdd`` as a DATE; NULL when it is no calendar date."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"),
                  F.call_function("try_to_date", text, F.lit("yyyyMMdd")))


def compact_year(c: str | Column) -> Column:
    """The year digits of an integer ``yyyymmdd`` without validating the day."""
    return F.floor((F.col(c) if isinstance(c, str) else c) / 10000).cast("int")


def month_number(name: str | Column) -> Column:
    """1-12 for a three-letter English month name in any case, else NULL."""
    col = F.lower(F.trim(F.col(name) if isinstance(name, str) else name))
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, col)


def assemble_date(day: str | Column, month_name: str | Column, year: str | Column) -> Column:
    """A DATE from a day number, a month name and a year; NULL if invalid.

    Days without zero padding (``8``) are ordinary days.
    """
    d = F.col(day) if isinstance(day, str) else day
    y = F.col(year) if isinstance(year, str) else year
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), month_number(month_name), d.cast("int"))
    return F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))


def week_block(date_col: str | Column, origin: str = "2010-01-01") -> Column:
    """Consecutive 7-day blocks counted from ``origin`` (negative before it)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.floor(F.datediff(d, F.lit(origin).cast("date")) / 7).cast("long")
