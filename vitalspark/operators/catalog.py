"""Catalogue operators: paging, change application, inserts, upserts, deletes.

The catalogue is a set of snapshots; every edit produces a new snapshot from the
previous one and a table of changes, expressed as joins so it scales with both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHANGE_VALUE_COLUMNS = ["resource_name", "resource_status", "security_level", "record_count"]


def page(df: DataFrame, order: list[Column], page_no: int, size: int, total: int) -> DataFrame:
    """Rows at positions ``(page_no-1)*size+1 .. page_no*size`` of ``order`` with ``position``
    and ``total``.  Spark plans this as a top-k (no full sort of the candidates)."""
    start = (page_no - 1) * size
    top = df.orderBy(*order).offset(start).limit(size) if start else df.orderBy(*order).limit(size)
    # The page holds at most ``size`` rows; numbering it needs no distribution.
    w = Window.orderBy(*order)
    return (top.withColumn("position", (F.row_number().over(w) + F.lit(start)).cast("bigint"))
            .withColumn("total", F.lit(total).cast("bigint")))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """A change delivered twice under a new change_id counts once (the first delivery)."""
    others = [c for c in changes.columns if c != "change_id"]
    return changes.groupBy(*others).agg(F.min("change_id").alias("change_id")).select(*changes.columns)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per resource_id the latest change by changed_at, ties broken by the larger change_id."""
    payload = F.struct(*[F.col(c) for c in changes.columns])
    return (changes.groupBy("resource_id").agg(F.max_by(payload, F.struct("changed_at", "change_id")).alias("_c"))
            .select("_c.*"))


def apply_latest(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge one latest change per resource into ``snapshot``: deletes remove the row, other
    changes overwrite the non-NULL values, unknown ids are added with only the change's values."""
    ch = latest.select("resource_id", F.col("op").alias("_op"),
                       *[F.col(c).alias(f"_new_{c}") for c in CHANGE_VALUE_COLUMNS])
    old = snapshot.withColumn("_exists", F.lit(True))
    merged = old.join(ch, "resource_id", "full_outer").filter(F.coalesce(F.col("_op"), F.lit("")) != "delete")
    cols = []
    for c in snapshot.columns:
        if c == "resource_id":
            cols.append(F.col(c))
        elif c in CHANGE_VALUE_COLUMNS:
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(snapshot.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """New catalogue snapshot after applying a whole change table."""
    return apply_latest(snapshot, latest_changes(distinct_changes(changes)))


def delete_by_key(table: DataFrame, keys: DataFrame, key: str, protected: list | None = None) -> DataFrame:
    """Rows of ``table`` whose ``key`` is not in ``keys`` (or is protected)."""
    doomed = keys.select(key).distinct()
    if protected:
        doomed = doomed.filter(~F.col(key).isin(list(protected)))
    return table.join(doomed, key, "left_anti")


def update_by_key(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Set the columns present in ``changes`` on the rows of ``table`` with a matching key
    (non-NULL new values only); other rows and columns are unchanged."""
    cols = [c for c in changes.columns if c != key and c in table.columns]
    ch = changes.dropDuplicates([key]).select(key, *[F.col(c).alias(f"_new_{c}") for c in cols])
    j = table.join(ch, key, "left")
    return j.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(table.schema[c].dataType).alias(c) if c in cols
                      else F.col(c) for c in table.columns])


def upsert_rows(table: DataFrame, rows: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Insert rows with new keys; for existing keys update only ``update_cols``."""
    matched = F.col("_in_rows").isNotNull()
    r = rows.withColumn("_in_rows", F.lit(True))
    j = table.withColumn("_in_table", F.lit(True)).join(
        r.select(key, "_in_rows", *[F.col(c).alias(f"_new_{c}") for c in rows.columns if c != key]), key, "full_outer")
    out = []
    for c in table.columns:
        if c == key:
            out.append(F.col(c))
        elif f"_new_{c}" in j.columns and (c in update_cols):
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif f"_new_{c}" in j.columns:
            out.append(F.when(F.col("_in_table").isNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
