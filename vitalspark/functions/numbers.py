"""Number parsing expressions for statistical text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.common import try_cast

from vitalspark.functions.text import strip_ws

PLAIN_INT = "^[+-]?[0-9]+$"
DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
# Placeholders written by statistical sources for "no value".
NUMBER_PLACEHOLDERS = ["", "-", "--", "—", "暂无", "无", "NA", "N/A"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c) -> Column:
    """Trimmed integer text to BIGINT; anything else (``无法确认``, ``--``, blank) is NULL."""
    return try_cast(strip_ws(_col(c)), "bigint")


def to_double(c) -> Column:
    """Trimmed plain number, or ``NaN``, to DOUBLE; anything else, such as ``12d`` or ``Infinity``, is NULL."""
    text = strip_ws(_col(c))
    return F.when(text.rlike(r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"), try_cast(text, "double"))


def to_number(c) -> Column:
    """Trimmed plain number to DOUBLE; anything else, the text ``NaN`` included, is NULL."""
    return F.nanvl(to_double(c), F.lit(None).cast("double"))


def is_plain_int(c) -> Column:
    return F.coalesce(strip_ws(_col(c)).rlike(PLAIN_INT), F.lit(False))


def parse_number(c) -> Column:
    """Remove ``,`` and ``，`` and one trailing ``%``, ``％`` or ``‰`` (no rescaling); placeholders
    and junk give NULL.  The exact value as ``decimal(38,10)``."""
    t = strip_ws(_col(c))
    t = F.regexp_replace(t, "[,，]", "")
    t = strip_ws(F.regexp_replace(t, "[%％‰]$", ""))
    ok = t.rlike(DECIMAL) & ~t.isin(NUMBER_PLACEHOLDERS)
    return F.when(ok, try_cast(t, "decimal(38,10)"))


def scale_count(c, multiplier: int = 1) -> tuple[Column, Column]:
    """Count cell -> (value, ok).  Commas removed; blank, ``-``, ``--``, ``...`` give NULL and ok;
    a decimal x gives round-half-even(x * multiplier); other text gives NULL and not ok."""
    raw = _col(c)
    t = F.regexp_replace(strip_ws(raw), ",", "")
    empty = t.isin("", "-", "--", "...")
    numeric = t.rlike(DECIMAL)
    value = F.when(numeric, F.bround(try_cast(t, "decimal(38,10)") * F.lit(multiplier), 0).cast("bigint"))
    ok = raw.isNull() | empty | numeric
    return value, ok


def safe_rate(num, den, scale: float = 1.0, digits: int = 4) -> Column:
    """``num / den * scale`` rounded to ``digits``; NULL on NULL input or a zero denominator."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, round_half_even(n.cast("double") / d.cast("double") * F.lit(scale), digits))


def finite_or_null(c) -> Column:
    """NaN and +/-infinity become NULL; every other value is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_even(c, digits: int) -> Column:
    """Half-to-even rounding of a double as ``rint(x * 10^d) / 10^d`` in double arithmetic, the
    rule SQL engines apply for ``round_even`` on doubles (2.675 -> 2.68, 2.175 -> 2.17)."""
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)
