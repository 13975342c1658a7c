"""Lenient month/day/year dates and weekday labels, as column expressions.

Service days arrive as free text.  The lenient reading accepts optional leading spaces, month digits,
``/``, day digits, ``/``, exactly four year digits, then the end of the text or any non-digit.  Month
and day are not range checked: the date is January 1 of the year plus ``month - 1`` months plus
``day - 1`` days, so ``2/30/2025`` is 2025-03-02 and month 0 is the previous December.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weekday labels, Monday first.  Thursday is spelled THR.
WEEKDAY_LABELS = ["MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN"]

#: Label given to days that cannot be read.
UNREADABLE_LABEL = "0"

#: Month, day and four-digit year at the start (after optional spaces), not followed by a digit.
LENIENT_DATE_PATTERN = r"^ *([0-9]+/[0-9]+/[0-9]{4})(?![0-9])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c) -> Column:
    """The date of a month/day/year text, or null when it cannot be read or lies outside the years
    1 to 9999.

    One regex pass extracts ``m/d/yyyy``; the pieces then come from a plain split.
    """
    core = F.regexp_extract(_col(c), LENIENT_DATE_PATTERN, 1)
    parts = F.split(core, "/")
    # Larger numbers leave the range of dates from any year; those past 32 bits are null.
    number = lambda at, most: F.nullif(F.least(F.get(parts, at).try_cast("int"), F.lit(most)), F.lit(most))
    month, day = number(0, 12 * 10_000), number(1, 366 * 10_000)
    jan1 = F.try_to_date(F.concat(F.get(parts, 2), F.lit("-01-01")), "yyyy-MM-dd")
    date = F.date_add(F.add_months(jan1, month - 1), day - 1)
    return F.when((core != "") & date.between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")), date)


def strict_date(c) -> Column:
    """The date of a month/day/year text read strictly (real calendar dates only), else null."""
    return F.try_to_date(_col(c), "M/d/yyyy")


def iso_date_text(date) -> Column:
    """A date written as ``yyyy-MM-dd``."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def iso_weekday(date) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def weekday_label(date, labels=WEEKDAY_LABELS) -> Column:
    """The weekday's label; null for a null date.

    ``get`` is 0-based and null-safe; ``element_at`` with a null index is not safe here.
    """
    return F.get(F.array(*[F.lit(x) for x in labels]), F.weekday(_col(date)))


def day_label(day_text, unreadable: str | None = UNREADABLE_LABEL, raw_fallback: bool = False) -> Column:
    """Weekday label of a service-day text.

    Unreadable days get ``unreadable`` ('0' by default), or with ``raw_fallback`` their raw text
    (a null day then stays null).
    """
    label = weekday_label(lenient_date(day_text))
    fallback = _col(day_text) if raw_fallback else F.lit(unreadable)
    return F.coalesce(label, fallback)
