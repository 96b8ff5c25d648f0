"""Row rules: required column sets, presence and domain tests, keyword search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.text import has_text


def conform_columns(df: DataFrame, columns: list[str], required: list[str],
                    types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Fail when a required column is absent, add absent optional columns as typed NULLs,
    and project exactly ``columns`` in that order (other columns are dropped)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    types = types or {}
    return df.select(*[F.col(c) if c in present else F.lit(None).cast(types.get(c, T.StringType())).alias(c)
                       for c in columns])


def all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def any_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.filter(all_present(cols))


def drop_all_null(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.filter(any_present(cols))


def require_non_blank(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.filter(reduce(lambda a, b: a & b, [has_text(c) for c in cols]))


def enforce_domain(df: DataFrame, col: str, allowed: list[str] | None, default: str,
                   flag: str) -> DataFrame:
    """Replace values outside ``allowed`` (or every value when ``allowed`` is None) by ``default``;
    ``flag`` is true when the value changed (NULL counts as changed)."""
    c = F.col(col)
    if allowed is None:
        fixed = F.lit(default)
    else:
        fixed = F.when(c.isin(allowed), c).otherwise(F.lit(default))
    changed = c.isNull() | (c != fixed)
    return df.withColumn(flag, changed).withColumn(col, fixed)


def keyword_match(cols: list[str], keyword: str | None, everything: str = "全部") -> Column:
    """Rows whose space-joined ``cols`` (NULLs skipped) contain ``keyword`` exactly;
    an empty keyword or ``everything`` matches every row."""
    if not keyword or keyword == everything:
        return F.lit(True)
    return F.concat_ws(" ", *[F.col(c) for c in cols]).contains(keyword)


def fill_defaults(df: DataFrame, fallbacks: dict[str, list]) -> DataFrame:
    """For each output column, the first non-NULL, non-empty value of a chain of columns, ending
    in a constant: ``{"category": ["region", "area", "全国"]}`` (names that are not columns are
    constants)."""
    present = set(df.columns)
    out = df
    for target, chain in fallbacks.items():
        parts = [F.when(F.col(c) != "", F.col(c)) if c in present else F.lit(c) for c in chain]
        out = out.withColumn(target, F.coalesce(*parts))
    return out


def union_sources(dfs: list[DataFrame], rank_col: str = "source_rank") -> DataFrame:
    """Bag union aligned by column name (absent columns NULL), tagging each input's position so
    later order-dependent steps can break ties by source."""
    out = None
    for i, df in enumerate(dfs):
        tagged = df.withColumn(rank_col, F.lit(i))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def list_rows(df: DataFrame, where: Column | None, columns: list[str], order: list) -> DataFrame:
    """Unpaged list: filter, project, order (callers pass a unique tie-break)."""
    rows = df.filter(where) if where is not None else df
    return rows.select(*columns).orderBy(*order)
