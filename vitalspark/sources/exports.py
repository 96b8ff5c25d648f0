"""Statistical CSV exports: files in UTF-8 (optionally with a byte-order mark) or GB18030,
each with its own header layout (a wide table with one column per year, or a long table
with year and value columns under any of several header spellings).

Files are grouped by (encoding, header) and each group is read by one CSV scan, so
the number of Spark jobs grows with the number of layouts, not files.  Every data row
becomes ``(file, columns, cells)`` with ``cells`` a map from cleaned header to trimmed value.
"""

from __future__ import annotations

import codecs
import csv
import io
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.text import strip_ws

# The header of a file lies within this many bytes.
HEADER_BYTES = 1 << 20

# Header spellings (compared after removing white space, case-insensitively) of each logical column.
HEADER_ALIASES = {
    "year": ["year", "年份", "年度", "调查年份", "时间", "数据时间"],
    "region": ["region", "地区", "地区别", "区域", "地域", "城乡", "地域别"],
    "indicator_name": ["indicator_name", "指标名称", "指标", "疾病", "疾病别", "病种", "统计指标"],
    "indicator_value": ["indicator_value", "指标值", "数值", "值", "患病率", "发病率", "死亡率"],
    "unit": ["unit", "单位", "计量单位"],
    "data_source": ["data_source", "数据来源", "来源"],
    "update_date": ["update_date", "更新日期", "发布日期", "采集日期"],
}


def clean_header(name: str) -> str:
    """Header text without a byte-order mark or any white space."""
    return re.sub(r"\s+", "", name.strip().lstrip("﻿"))


def plain_path(path: Column) -> Column:
    """A path in one spelling, however the reader that found the file escapes it."""
    return F.regexp_replace(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")


def first_record(start: bytes, encoding: str) -> list[str] | None:
    """The first CSV record of a file; quoted names may hold line breaks.  None if the bytes are no text or the quotes no CSV."""
    codec = "utf-8-sig" if encoding == "UTF-8" else "gb18030"
    try:
        # The last character may be cut off.
        text = codecs.getincrementaldecoder(codec)().decode(start)
        return next(csv.reader(io.StringIO(text, newline="")), [])
    except (UnicodeDecodeError, csv.Error):
        return None


def export_inventory(spark: SparkSession, paths: list[str] | str, **options) -> DataFrame:
    """One row per file: path, encoding (UTF-8 when the bytes are valid UTF-8, else GB18030) and its header names.

    The header is empty if the first line is, and NULL for one that can't be read.
    """
    @F.pandas_udf("array<string>")
    def header(starts: pd.Series, encodings: pd.Series) -> pd.Series:
        return pd.Series([first_record(bytes(start), encoding) for start, encoding in zip(starts, encodings)], dtype=object)

    files = spark.read.format("binaryFile").options(**options).load(paths)
    encoding = F.when(F.is_valid_utf8(F.col("content")), "UTF-8").otherwise("GB18030")
    return (files.select("path", encoding.alias("encoding"), F.substring("content", 1, HEADER_BYTES).alias("start"))
            .select("path", "encoding", header("start", "encoding").alias("header")))


def _unique(names: list[str]) -> list[str]:
    """Repeated header names get a number, so every column stays."""
    return [n if names.index(n) == i else f"{n} ({names[:i].count(n) + 1})" for i, n in enumerate(names)]


def read_export_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """All rows of all export files as ``(file, encoding, columns, cells)``; files without a readable header have none."""
    return read_listed_exports(spark, export_inventory(spark, paths).collect())


def read_listed_exports(spark: SparkSession, listing: list[Row]) -> DataFrame:
    """The rows of the files in an inventory, which holds one small row per file."""
    groups: dict[tuple, list[str]] = {}
    for r in listing:
        if r.header:
            groups.setdefault((r.encoding, tuple(r.header)), []).append(r.path)
    if any(enc != "UTF-8" for enc, _ in groups):
        # CSV readers accept charsets beyond the UTF family only with Java charsets enabled.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    parts = []
    for (encoding, header), files in groups.items():
        names = _unique([clean_header(n) for n in header])
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        df = (spark.read.schema(schema).option("header", True).option("encoding", encoding).option("escape", '"')
              .option("multiLine", True).csv(files).withColumn("file", plain_path(F.col("_metadata.file_path"))))
        cells = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                                  F.array(*[F.coalesce(strip_ws(F.col(f"_c{i}")), F.lit("")) for i in range(len(names))]))
        parts.append(df.select("file", F.lit(encoding).alias("encoding"),
                               F.array(*[F.lit(n) for n in names]).alias("columns"), cells.alias("cells")))
    if not parts:
        return spark.createDataFrame([], "file string, encoding string, columns array<string>, cells map<string,string>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
