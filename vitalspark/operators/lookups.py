"""Joins against small dimension tables.

A dimension is broadcast only when its row count has been checked against a
bound; above the bound the join is left to Spark's planner (sort-merge join with
AQE), so a dimension that grows with the data never lands whole on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) broadcast without asking the planner.
BROADCAST_ROW_LIMIT = 1_000_000


def small_side(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``limit`` rows, else ``dim`` unchanged.

    The count reads only the dimension (a catalogue lookup table), never the fact table.
    """
    n = dim.limit(limit + 1).count()
    return F.broadcast(dim) if n <= limit else dim


def attach(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: list[str]) -> DataFrame:
    """Left join keeping every fact row; unmatched rows get NULL dimension columns."""
    d = dim.select(F.col(dim_key).alias("_dk"), *[F.col(c) for c in columns])
    return fact.join(small_side(d), fact[fact_key] == F.col("_dk"), "left").drop("_dk")


def covering_blocks(lo: Column, hi: Column) -> Column:
    """The inclusive range [lo, hi] as blocks (level, block): block b of level k holds the numbers from b * 2^k on, 2^k of them.

    A range needs at most two blocks of a level, however long it is.  An empty range has none.
    """
    lo, end = lo.cast("long"), hi.cast("long") + 1

    def blocks(level: Column) -> Column:
        first, stop = -F.call_function("shiftright", -lo, level), F.call_function("shiftright", end, level)
        left = F.when((first < stop) & (first % 2 != 0), first)
        right = F.when((first < stop) & (stop % 2 != 0), stop - 1)
        return F.transform(F.array_compact(F.array_distinct(F.array(left, right))), lambda block: F.struct(level.alias("level"), block.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(62)), blocks))


def assign_by_range(df: DataFrame, col: str, ranges: DataFrame, lo: str = "lo", hi: str = "hi", by: list[str] | None = None) -> DataFrame:
    """Attach the columns of the range row whose inclusive [lo, hi] contains the whole number ``col``.

    With ``by``, only ranges with the same values in these columns count.  Rows in no range
    keep NULLs, and a row in several ranges is repeated.  Ranges are cut into blocks, so
    that numbers find theirs by an equality join: nothing is broadcast, and neither long
    nor many ranges make the work grow faster than the tables.
    """
    by = by or []
    kept = [c for c in ranges.columns if c not in (lo, hi, *by)]
    blocks = ranges.select(*by, F.struct(*kept).alias("_range"), F.explode(covering_blocks(F.col(lo), F.col(hi))).alias("_at"))
    levels = sorted(row[0] for row in blocks.select("_at.level").distinct().collect())
    number = F.col(col).cast("long")
    numbers = df.select(*by, F.col(col)).where(F.col(col).isNotNull()).distinct()
    placed = numbers.select("*", F.explode(F.array(*(F.struct(F.lit(level).alias("level"), F.shiftright(number, level).alias("block")) for level in levels))
                                           if levels else F.expr("array(struct(-1 as level, 0L as block))")).alias("_at"))
    found = placed.join(blocks, [*by, "_at"]).select(*by, col, "_range")
    return df.join(found, [*by, col], "left").select(*df.columns, *(F.col("_range")[c].alias(c) for c in kept))


def map_codes(df: DataFrame, col: str, mapping: DataFrame, key: str, value: str, out: str,
              default: str | None = None) -> DataFrame:
    """Code lookup through a mapping table (left join); unmatched rows get ``default``."""
    m = mapping.select(F.col(key).alias("_mk"), F.col(value).alias("_mv")).dropDuplicates(["_mk"])
    j = df.join(small_side(m), F.col(col) == F.col("_mk"), "left")
    v = F.col("_mv") if default is None else F.coalesce(F.col("_mv"), F.lit(default))
    return j.withColumn(out, v).drop("_mk", "_mv")
