"""Sinks: hand-off CSV files, JSON reports, relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def export_csv(df: DataFrame, path: str, columns: list[str], null_as: str = "", bom: bool = False) -> str:
    """Write one CSV file: header with ``columns`` in order, NULL written as ``null_as``, fields
    with commas, quotes or line breaks quoted with doubled quotes, optional UTF-8 byte-order mark.

    The file is a hand-off for one consumer, so it is written by one task; the input is a
    cleaned table of bounded size (one row per entity and period).  ``path`` must not exist yet."""
    out = df.select(*columns)
    if bom:
        out = out.withColumnRenamed(columns[0], BOM + columns[0])
    (out.coalesce(1).write.option("header", True).option("nullValue", null_as)
     .option("emptyValue", '""').option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))
    return path


def read_export_back(spark: SparkSession, path: str, schema: T.StructType, null_as: str = "") -> DataFrame:
    """Read a file written by :func:`export_csv` with its header and sentinel."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", True).option("nullValue", null_as)
           .option("quote", '"').option("escape", '"').option("multiLine", True).option("encoding", "UTF-8").csv(path))
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                        else F.col(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Bulk-load rows into a relational table (batched inserts from every task)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a relational table, split into ``partitions`` range scans when a numeric
    ``partition_column`` and its bounds are given."""
    props = properties or {}
    if partition_column is not None and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
