"""Column expressions that type and clean raw text.

Strict casts fail the job on a non-NULL value they cannot read (through
``raise_error``, so the check stays inside the plan whatever the ANSI
setting); lenient casts give NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, at most one full stop, optional exponent.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT_RE = r"^[+-]?[0-9]+$"
_FRACTION_RE = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"
_YMD_RE = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$"
_ISO_DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_ISO_TS_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def trim_spaces(c) -> Column:
    """Trim surrounding spaces only; NULL stays NULL and empty stays empty."""
    return F.trim(_col(c))


def clean_amount(c) -> Column:
    """Money text to double: drop ``$``, spaces and no-break spaces, comma to full stop.

    ``'1 310'`` is 1310, ``'34,43'`` 34.43, ``'1,234.50'`` and ``'N/A'`` NULL.
    """
    s = F.translate(strip_ws(c), "$ \u00a0", "")
    s = F.translate(s, ",", ".")
    return F.when(s.rlike(_DECIMAL_RE), s.try_cast("double"))


def _fail(message: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(c.cast("string"), F.lit("NULL"))))


def strict_int(c) -> Column:
    """Integer text to int; NULL stays NULL, anything unreadable fails the job."""
    c = _col(c)
    t = F.trim(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.when(t.rlike(_INT_RE), t.try_cast("int")), _fail("unreadable integer: ", c).cast("int")))


def strict_date(c) -> Column:
    """``YYYY-MM-DD`` text to date; NULL stays NULL, anything unreadable fails the job."""
    c = _col(c)
    t = F.trim(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(F.when(t.rlike(_ISO_DATE_RE), F.try_to_date(t, "yyyy-M-d")),
                   _fail("unreadable date: ", c).cast("date")))


def lenient_date(c) -> Column:
    """Year-month-day text with ``-`` or ``/`` to date; anything else (or impossible) NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_YMD_RE), F.try_to_date(F.translate(t, "/", "-"), "yyyy-M-d"))


def lenient_timestamp(c) -> Column:
    """ISO timestamp text (space or ``T`` separator) to timestamp_ntz; junk gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_ISO_TS_RE), F.translate(t, "T", " ").try_cast("timestamp_ntz"))


def lenient_int(c) -> Column:
    """Integer text to int; a decimal is rounded half away from zero; anything else NULL."""
    t = F.trim(_col(c))
    return (F.when(t.rlike(_INT_RE), t.try_cast("int"))
            .when(t.rlike(_FRACTION_RE), F.round(t.try_cast("decimal(38,10)"), 0).try_cast("int")))


def upper_trim(c) -> Column:
    return F.upper(F.trim(_col(c)))
