"""Column profiles: missing-value classes and value distributions, one pass over the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.text import is_blank, strip_ws

# Text placeholders that stand for a missing value.
PLACEHOLDERS = ["--", "-", "...", "NaN", "无法确认"]


def missing_profile(df: DataFrame, cols: list[str] | None = None, placeholders: list[str] | None = None) -> DataFrame:
    """Per column: NULLs, blanks (empty or white space), placeholders, total.  One aggregate
    over the table, then one row per column."""
    cols = cols or df.columns
    placeholders = placeholders or PLACEHOLDERS
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        v = F.col(c).cast("string")
        aggs += [F.count_if(v.isNull()).alias(f"_n{i}"),
                 F.count_if(v.isNotNull() & is_blank(v)).alias(f"_b{i}"),
                 F.count_if(v.isNotNull() & ~is_blank(v) & strip_ws(v).isin(placeholders)).alias(f"_p{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                              F.col(f"_b{i}").alias("blanks"), F.col(f"_p{i}").alias("placeholders"),
                              F.col("_total").alias("total")) for i, c in enumerate(cols)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def value_distribution(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count per (column, value), NULL a value of its own.  The unpivot happens inside each
    task and the counts combine map-side before the shuffle."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    return df.select(pairs.alias("p")).select("p.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
