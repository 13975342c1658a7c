"""Text column expressions: field splitting, cleaning and number checks.

Everything here returns a ``Column`` built from Spark built-ins, so the work stays inside whole-stage
code generation and is evaluated on the executors next to the scan.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A byte-order mark as it appears when a UTF-8 file is read as text.
BOM = "﻿"

#: Optional sign and decimal digits: the accepted spelling of an integer field.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

#: A decimal number such as ``4``, ``4.25``, ``.5`` or ``-1e2``, or ``NaN``.
DECIMAL_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"

#: A decimal number with or without commas between its thousands.
GROUPED_PATTERN = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_regex(sep: str) -> str:
    """A Java regex that matches ``sep`` literally (``split`` takes a regex)."""
    return "\\Q" + sep + "\\E"


def split_keep_all(c, sep: str) -> Column:
    """Split at every non-overlapping ``sep`` from the left, keeping every field."""
    return F.split(_col(c), literal_regex(sep))


def drop_trailing_empty(arr) -> Column:
    """Drop the empty strings at the end of an array; interior and leading ones stay."""
    arr = _col(arr)
    # 1-based position of the last non-empty element, counted from the back (0 if none).
    from_back = F.array_position(F.transform(F.reverse(arr), lambda x: x != F.lit("")), True)
    keep = F.when(from_back > 0, F.size(arr) - from_back + 1).otherwise(F.lit(0))
    return F.filter(arr, lambda x, i: i < keep)


def split_fields(c, sep: str) -> Column:
    """Split a line into fields the way delimited text is tokenised by the batch jobs.

    The line is cut at every non-overlapping ``sep`` from the left and trailing empty fields are
    dropped; leading and interior empty fields stay as ``''``.  A line with no separator is one
    field (so ``''`` gives ``['']``) and a line made only of separators gives no fields.
    Null stays null.
    """
    c = _col(c)
    parts = split_keep_all(c, sep)
    return F.when(~c.contains(sep), F.array(c)).otherwise(drop_trailing_empty(parts))


def has_fields(parts, n: int, text=None) -> Column:
    """Whether a line split with :func:`split_keep_all` keeps at least ``n`` fields once trailing
    empty fields are dropped (the rule of :func:`split_fields`).

    That holds exactly when some field at position ``n - 1`` or later is non-empty, so the check
    needs no trimmed copy of the array; fields before the last non-empty one are the same in both.
    For ``n <= 1`` pass the line as ``text``: a line without a separator is always one field.
    """
    parts = _col(parts)
    if n <= 0:
        return F.lit(True)
    tail = F.slice(parts, n, F.greatest(F.size(parts), F.lit(1)))
    found = F.exists(tail, lambda x: x != F.lit(""))
    if n == 1 and text is not None:
        return found | (F.size(parts) == 1)
    return found


def split_tags(c, sep: str = "|", keep_empty: bool = False) -> Column:
    """Split a multi-valued field into its tags.

    By default empty tags are dropped.  With ``keep_empty`` only trailing empty tags are dropped,
    as :func:`split_fields` does.  No trimming, case folding or de-duplication.
    """
    if keep_empty:
        return split_fields(c, sep)
    return F.array_remove(split_keep_all(c, sep), "")


def clean_line(c, first_line=None) -> Column:
    """Remove one trailing carriage return, and a leading byte-order mark.

    If ``first_line`` is given (a boolean column), the mark is only removed on a file's first line.
    """
    c = F.regexp_replace(_col(c), "\r\\z", "")
    no_bom = F.regexp_replace(c, "^" + BOM, "")
    if first_line is None:
        return no_bom
    return F.when(first_line, no_bom).otherwise(c)


def parse_long(c) -> Column:
    """Optional-sign decimal integer within 64 bits, else null (no spaces, no other forms)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_decimal(c) -> Column:
    """A decimal number or ``NaN`` as a double, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_grouped(c) -> Column:
    """A number such as ``-12``, ``1,500`` or ``1,500.25`` as a double, else null.

    Commas stand before every group of three digits from the right, or nowhere.
    """
    c = _col(c)
    return F.when(c.rlike(GROUPED_PATTERN), F.regexp_replace(c, ",", "").try_cast("double"))


def trim_control(c) -> Column:
    """Strip characters up to U+0020 (spaces, tabs and other controls) from both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def plain_key(c) -> Column:
    """A key without surrounding blanks and control characters, ASCII letters in upper case, numbers without leading zeros."""
    upper = F.translate(trim_control(c), ascii_lowercase, ascii_uppercase)
    return F.regexp_replace(upper, "(?<![0-9])0+(?=[0-9])", "")


def base_name(c) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def concat_fields(cols, sep: str) -> Column:
    """Join values as text with ``sep``; nulls are written as empty fields, never skipped."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def label_by_substring(c, marker: str, when_found: str = "A", otherwise: str = "B") -> Column:
    """Two-way label from a case-sensitive substring test."""
    return F.when(_col(c).contains(marker), F.lit(when_found)).otherwise(F.lit(otherwise))
