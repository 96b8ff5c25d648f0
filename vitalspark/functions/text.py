"""Text cleaning expressions.

Python's notion of white space (``str.isspace``) is wider than Java's: it
includes U+3000 and the separators U+001C-U+001F.  ``WS`` reproduces it for
Java regular expressions, so text cleaned here matches text cleaned by the
collectors' Python rules.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One white-space character as Python's str.isspace sees it.
WS = "[\\s\\x1c-\\x1f]"
_WS_RUN = "(?U)" + WS + "+"
_WS_EDGES = "(?U)^" + WS + "+|" + WS + "+$"
# Control characters removed from cleaned text.
_CONTROL = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\\x7f]"
_TAG = "<[^>]+>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def collapse_ws(c) -> Column:
    """Replace every white-space run with one space."""
    return F.regexp_replace(_col(c), _WS_RUN, " ")


def is_blank(c) -> Column:
    """NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike("(?U)[^\\s\\x1c-\\x1f]")


def has_text(c) -> Column:
    return ~is_blank(c)


def clean_text(c) -> Column:
    """Remove ``<...>`` tags, collapse white space, drop control characters, trim.

    NULL becomes empty text.  Entities are not decoded.  Applying it twice equals applying it once.
    """
    c = F.coalesce(_col(c), F.lit(""))
    c = F.regexp_replace(c, _TAG, "")
    c = collapse_ws(c)
    c = F.regexp_replace(c, _CONTROL, "")
    # Removing a control character can leave two spaces side by side; collapsing once more
    # keeps the rule idempotent (a no-op when no control character sat between spaces).
    c = collapse_ws(c)
    return strip_ws(c)


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (full-width forms to ASCII, compatibility characters folded)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def normalize_text(c, null_as_empty: bool = False) -> Column:
    """NFKC, collapse white space, trim.  NULL stays NULL unless ``null_as_empty``."""
    out = strip_ws(collapse_ws(nfkc(_col(c))))
    return F.coalesce(out, F.lit("")) if null_as_empty else out


#: yyyy-M-d, yyyy/M/d, yyyy.M.d or yyyy年M月d日 at the start, with the spaces after it.
_LEADING_DATE = r"(?U)^[0-9]{4}(?:([-/.])[0-9]{1,2}\1[0-9]{1,2}|年[0-9]{1,2}月[0-9]{1,2}日)\s*"


def clean_title(c) -> Column:
    """Crawled-title cleaning: NFKC, :func:`clean_text`, then drop one leading date,
    a leading ``首页>`` breadcrumb and every ``中心要闻`` section label."""
    title = F.regexp_replace(clean_text(nfkc(_col(c))), _LEADING_DATE, "")
    return strip_ws(F.replace(F.regexp_replace(title, "^首页>", ""), F.lit("中心要闻"), F.lit("")))


def truncate(c, n: int, suffix: str = "", null_as_empty: bool = True) -> Column:
    """Cut to ``n`` characters (code points), appending ``suffix`` only when cut."""
    c = _col(c)
    if null_as_empty:
        c = F.coalesce(c, F.lit(""))
    cut = F.substring(c, 1, n)
    return F.when(F.length(c) > n, F.concat(cut, F.lit(suffix)) if suffix else cut).otherwise(c)


def join_nonempty(sep: str, *cols) -> Column:
    """Join the non-NULL, non-empty values with ``sep``."""
    parts = F.array(*[_col(c) for c in cols])
    return F.array_join(F.filter(parts, lambda x: x.isNotNull() & (x != "")), sep)


def nfkc_fields(df, fields: dict, into: str = "_nfkc"):
    """Add struct column ``into`` holding the NFKC form of each named expression, computed by one
    vectorised Python call per batch (instead of one call per field)."""
    names = list(fields)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    def fold(v):
        return None if v is None else unicodedata.normalize("NFKC", v)

    @F.pandas_udf(schema)
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({n: pdf[n].map(fold) for n in names})

    return df.withColumn(into, run(F.struct(*[(_col(c)).cast("string").alias(n) for n, c in fields.items()])))


def tidy(c, null_as_empty: bool = True) -> Column:
    """Collapse white space and trim an already NFKC-normalised value."""
    out = strip_ws(collapse_ws(_col(c)))
    return F.coalesce(out, F.lit("")) if null_as_empty else out
