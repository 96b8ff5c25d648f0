"""Deduplication and numbering.

Survivor selection is written as an aggregate (``min`` of a struct, ``min_by``,
``max_by``) rather than a ranking window: aggregates combine partially on the
map side, so a key holding a third of all rows is reduced in every task before
the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.session import cut_lineage


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def least_row_per_key(df: DataFrame, keys: list, compare: list[str] | None = None) -> DataFrame:
    """One row per key: the least row comparing ``compare`` columns (default: all, in table
    order) as text.  ``keys`` may be column names or named expressions."""
    compare = compare or df.columns
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.select(*[kc.alias(n) for kc, n in zip(key_cols, key_names)], *[F.col(c) for c in df.columns])
    fields = [F.col(c).cast("string").alias(f"_t{i}") for i, c in enumerate(compare)]
    fields += [F.col(c).alias(f"_v{i}") for i, c in enumerate(df.columns)]
    best = keyed.groupBy(*key_names).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(df.columns)])


def first_per_key(df: DataFrame, keys: list[str], order: list, latest: bool = False) -> DataFrame:
    """One row per key: the row with the least (or, with ``latest``, greatest) ``order`` tuple."""
    pick = F.max_by if latest else F.min_by
    payload = F.struct(*[F.col(c) for c in df.columns])
    ordering = F.struct(*_cols(order))
    return (df.groupBy(*keys).agg(pick(payload, ordering).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in df.columns]))


def dense_rank_ids(df: DataFrame, order: list, id_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (column names or sort expressions; the order must be
    total) with no gaps, without a single-task window.

    Rows are range-partitioned on ``order`` and materialised, so partition boundaries are
    fixed; each partition's size gives a cumulative offset (one small row per partition),
    and a row's number is its offset plus its position inside the sorted partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order)
    ranged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    # One row per partition: bounded by the partition count, not by the data.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.withColumn(id_col, F.col("_offset") + within + 1).drop("_pid", "_mid", "_offset")
