"""Date parsing expressions.

Spark's lenient ``cast(... as date)`` accepts ``2025``, ``2025-7`` and
``2025-07-01 junk``; the warehouse rules are stricter, so every parser here
first matches the exact text form and then lets ``try_to_date`` check the
calendar (``2019-02-30`` gives NULL).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.text import strip_ws

_YMD = "([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})"
_CN_YMD = "([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd_text(y: Column, m: Column, d: Column) -> Column:
    return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))


def extract_date(c) -> Column:
    """First ``Y-M-D`` (separators ``-``, ``/``, ``.``) in the text, else first ``Y年M月D日``,
    as zero-padded ``yyyy-MM-dd`` text.  No calendar check; none found gives ``''``."""
    t = F.coalesce(strip_ws(_col(c)), F.lit(""))
    iso = _ymd_text(F.regexp_extract(t, _YMD, 1), F.regexp_extract(t, _YMD, 2), F.regexp_extract(t, _YMD, 3))
    cn = _ymd_text(F.regexp_extract(t, _CN_YMD, 1), F.regexp_extract(t, _CN_YMD, 2),
                   F.regexp_extract(t, _CN_YMD, 3))
    return F.when(t.rlike(_YMD), iso).when(t.rlike(_CN_YMD), cn).otherwise(F.lit(""))


def has_date_text(c) -> Column:
    """True when :func:`extract_date` would find a date in the text."""
    t = F.coalesce(_col(c), F.lit(""))
    return t.rlike(_YMD) | t.rlike(_CN_YMD)


def iso_date_or_month(c, trim: bool = False) -> Column:
    """A real ``yyyy-MM-dd`` date, or a ``yyyy-MM`` month read as its first day; else NULL."""
    t = _col(c)
    if trim:
        t = strip_ws(t)
    return (F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike("^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd")))


def normalize_date(c, as_of: _dt.date | str | None = None) -> Column:
    """Whole-value dates: ``yyyy-M-d``, ``yyyyMMdd``, ``yyyy-M`` (first of month) or ``yyyy``
    (January 1), a real calendar date with year from 1900 to year(as_of) + 5."""
    t = strip_ws(_col(c))
    a = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    b = "^([0-9]{4})([0-9]{2})([0-9]{2})$"
    m = "^([0-9]{4})-([0-9]{1,2})$"
    y = "^([0-9]{4})$"
    text = (F.when(t.rlike(a), _ymd_text(F.regexp_extract(t, a, 1), F.regexp_extract(t, a, 2), F.regexp_extract(t, a, 3)))
            .when(t.rlike(b), _ymd_text(F.regexp_extract(t, b, 1), F.regexp_extract(t, b, 2), F.regexp_extract(t, b, 3)))
            .when(t.rlike(m), _ymd_text(F.regexp_extract(t, m, 1), F.regexp_extract(t, m, 2), F.lit("1")))
            .when(t.rlike(y), _ymd_text(t, F.lit("1"), F.lit("1"))))
    d = F.try_to_date(text, "yyyy-MM-dd")
    if as_of is None:
        last_year = F.year(F.current_date()) + 5
    else:
        as_of_d = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
        last_year = F.lit(as_of_d.year + 5)
    return F.when((F.year(d) >= 1900) & (F.year(d) <= last_year), d)


def month_key(c) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def quarter_key(c) -> Column:
    """``yyyy-Qn`` label of a date or timestamp."""
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))
