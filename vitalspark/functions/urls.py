"""URL expressions: validation, fragment removal, article-link rules and resolution."""

from __future__ import annotations

from urllib.parse import urljoin, urlparse

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.text import strip_ws

# Substrings that mark navigation rather than article links.
NAV_MARKERS = ["javascript:", "mailto:", "#", "english/", "EN/"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_http_url(c) -> Column:
    """Begins exactly with lower-case ``http://`` or ``https://`` (before any trimming)."""
    return F.coalesce(_col(c).rlike("^https?://"), F.lit(False))


def without_fragment(c) -> Column:
    """Trim, then cut before the first ``#``."""
    return F.substring_index(strip_ws(_col(c)), "#", 1)


def url_host(c) -> Column:
    """Host part (``netloc``) of an absolute URL."""
    return F.regexp_extract(_col(c), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)


def url_path(c) -> Column:
    """Path of an absolute URL without query, fragment or ``;params`` of the last segment."""
    path = F.regexp_extract(_col(c), "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.regexp_replace(path, ";[^/]*$", "")


def is_article_url(c) -> Column:
    """Article-page test: the path contains ``.htm`` or ``content_``; not a directory path
    ending in ``/`` with at most two slashes; none of the navigation markers."""
    url = _col(c)
    path = url_path(url)
    shallow_dir = path.endswith("/") & (F.length(path) - F.length(F.regexp_replace(path, "/", "")) <= 2)
    looks_article = path.contains(".htm") | path.contains("content_")
    nav = None
    for marker in NAV_MARKERS:
        hit = url.contains(marker)
        nav = hit if nav is None else (nav | hit)
    return F.coalesce(looks_article & ~shallow_dir & ~nav, F.lit(False))


def _resolve_one(href, base):
    if href is None or base is None:
        return None
    try:
        full = urljoin(base, href)
        parsed = urlparse(full)
    except ValueError:
        return None
    if parsed.scheme not in ("http", "https"):
        return None
    out = f"{parsed.scheme}://{parsed.netloc}{parsed.path}"
    if parsed.query:
        out += f"?{parsed.query}"
    return out


@F.pandas_udf(T.StringType())
def resolve_link(href: pd.Series, base: pd.Series) -> pd.Series:
    """Resolve ``href`` against ``base`` by RFC 3986 rules; drop fragment and ``;params``;
    NULL unless the result is HTTP(S)."""
    return pd.Series([_resolve_one(h, b) for h, b in zip(href, base)], dtype=object)
