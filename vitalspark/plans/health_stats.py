"""Health-statistics normalisation: wide, long and page-table exports -> the seven
indicator columns (year, category, indicator_name, indicator_value, unit, source_url,
retrieved_date), last value wins per (year, category, indicator, source)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.common import try_cast
from vitalspark.functions.numbers import is_plain_int, parse_number
from vitalspark.functions.text import has_text, strip_ws
from vitalspark.plans.layers import write_report
from vitalspark.session import fresh_path
from vitalspark.sources.raw import read_raw_table
from vitalspark.sources.exports import HEADER_ALIASES, clean_header, export_inventory, plain_path, read_listed_exports

YEAR_HEADER = "^((?:19|20)[0-9]{2})年?$"
YEAR_HEADER_LINE = "\n(?:19|20)[0-9]{2}年?\n"
NATIONAL = "全国"
STANDARD_COLUMNS = ["year", "category", "indicator_name", "indicator_value", "unit", "source_url", "retrieved_date"]


def header_lines(columns: Column) -> Column:
    """All header names in one text, each between line breaks, so one pattern searches them all; names hold no white space."""
    return F.concat(F.lit("\n"), F.array_join(columns, "\n\n"), F.lit("\n"))


def find_column(columns: Column, logical: str) -> Column:
    """The leftmost header that is one of the aliases of ``logical``, in upper or lower case; NULL without one."""
    aliases = "|".join(HEADER_ALIASES[logical])
    return F.nullif(F.regexp_extract(header_lines(columns), f"(?i)\n({aliases})\n", 1), F.lit(""))


def cell(cells: Column, column: Column) -> Column:
    return F.coalesce(F.try_element_at(cells, column), F.lit(""))


def number_text(value: Column) -> Column:
    """Exact decimal as plain text without trailing zeros (``100`` stays ``100``)."""
    t = value.cast("string")
    return F.when(t.contains("."), F.regexp_replace(F.regexp_replace(t, "0+$", ""), "\\.$", "")).otherwise(t)


def with_defaults(rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Attach per-file defaults (indicator, unit, source, date) from a dict keyed by file name
    stem substring, first matching rule wins; columns ``_d_indicator`` etc."""
    defaults = defaults or {}
    stem = F.lower(F.regexp_extract(F.col("file"), "([^/]*)$", 1))
    out = rows
    for field in ("indicator", "unit", "source", "date"):
        expr = None
        for needle, d in defaults.items():
            if field in d:
                cond = stem.contains(needle.lower())
                expr = F.when(cond, F.lit(d[field])) if expr is None else expr.when(cond, F.lit(d[field]))
        out = out.withColumn(f"_d_{field}", F.coalesce(expr, F.lit("")) if expr is not None else F.lit(""))
    return out


def normalize_exports(rows: DataFrame, defaults: dict | None = None, source_name: str = "") -> DataFrame:
    """Rows of :func:`vitalspark.sources.exports.read_export_files` -> the seven columns.
    Wide files (any header a year) take priority and unpivot every year column; long files
    need year and value columns.  Unreadable values and rows without a year or an
    indicator name are skipped."""
    # Headers are the same for all rows of a layout, so Spark can search them while it plans.
    wide = header_lines(F.col("columns")).rlike(YEAR_HEADER_LINE)
    rows = rows.select("file", "cells", wide.alias("wide"), *[find_column(F.col("columns"), name).alias(name) for name in HEADER_ALIASES])
    cells = F.col("cells")

    def text(logical: str) -> Column:
        return cell(cells, F.col(logical))

    # Most cells of a wide file can be empty; they go before anything is searched or parsed.
    filled = F.filter(F.map_entries(cells), lambda c: (c["value"] != "") & c["key"].rlike(YEAR_HEADER))
    by_year = F.transform(filled, lambda c: F.struct(c["key"].alias("year"), c["value"].alias("value")))
    single = F.filter(F.array(F.struct(text("year").alias("year"), text("indicator_value").alias("value"))), lambda v: v["value"] != "")
    values = F.when(F.col("wide"), by_year).otherwise(single)
    found = F.struct(text("region").alias("region"), text("indicator_name").alias("indicator"), text("unit").alias("unit"),
                     text("data_source").alias("source"), text("update_date").alias("updated"), values.alias("values"))
    # An exploded array is computed once for each row.  Plain columns would be computed anew wherever a later step uses them.
    df = with_defaults(rows.select("file", F.explode(F.array(found)).alias("found")).select("file", "found.*"), defaults)

    def either(name: str, default: Column) -> Column:
        return F.when(F.col(name) != "", F.col(name)).otherwise(default)

    source = F.when(F.col("_d_source") != "", F.col("_d_source")).otherwise(F.lit(source_name))
    named = df.select(
        "file", either("region", F.lit(NATIONAL)).alias("category"), either("indicator", F.col("_d_indicator")).alias("indicator_name"),
        either("unit", F.col("_d_unit")).alias("unit"), either("source", source).alias("source_url"),
        either("updated", F.col("_d_date")).alias("retrieved_date"), "values").where("indicator_name != ''")
    out = named.select("*", F.explode("values").alias("_cell")).select(
        F.regexp_extract("_cell.year", "((?:19|20)[0-9]{2})", 1).alias("year"), "category", "indicator_name",
        F.explode(F.array(parse_number(F.col("_cell.value")))).alias("_v"), "unit", "source_url", "retrieved_date", "file")
    return out.where((F.col("year") != "") & F.col("_v").isNotNull()).select(
        "year", "category", "indicator_name", number_text(F.col("_v")).alias("indicator_value"), "unit", "source_url", "retrieved_date", "file")


def matrix_records(indicators: DataFrame, page_urls: DataFrame, unit: str = "", retrieved: str = "") -> DataFrame:
    """Page-table indicators -> the seven columns (category national, source the page URL)."""
    j = indicators.join(page_urls.select("page_id", F.col("url").alias("source_url")), "page_id", "left")
    return j.select(F.col("year").cast("string"), F.lit(NATIONAL).alias("category"), "indicator_name",
                    number_text(F.col("value")).alias("indicator_value"), F.lit(unit).alias("unit"), "source_url",
                    F.lit(retrieved).alias("retrieved_date"), F.concat(F.lit("page:"), F.col("page_id").cast("string")).alias("file"))


def last_wins(records: DataFrame, order: list[Column]) -> DataFrame:
    """One record per (year, category, indicator_name, source_url): the greatest ``order``."""
    payload = F.struct(*[F.col(c) for c in STANDARD_COLUMNS])
    return (records.groupBy("year", "category", "indicator_name", "source_url")
            .agg(F.max_by(payload, F.struct(*order)).alias("_r")).select("_r.*"))


def sort_indicators(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("year").cast("int"), "indicator_name", "category")


# Outputs of earlier runs that live beside the exports and are not exports themselves.
EXCLUDED_FILES = ["health_statistics.csv", "crawl_status.csv", "phs_dataset_catalog.csv", "manifest.csv",
                  "manifest.example.csv"]


# What a file name says about the indicator of an export that doesn't name it.
DEFAULTS_BY_NAME = {
    "hypertension": {"indicator": "35岁以上人口医生诊断高血压患病率", "unit": "‰"},
    "high_blood_pressure": {"indicator": "35岁以上人口医生诊断高血压患病率", "unit": "‰"},
    "高血压": {"indicator": "35岁以上人口医生诊断高血压患病率", "unit": "‰"},
    "chronic": {"indicator": "慢性病患病率", "unit": "‰"},
    "慢性病": {"indicator": "慢性病患病率", "unit": "‰"},
    "diabetes": {"indicator": "糖尿病患病率", "unit": "‰"},
    "糖尿病": {"indicator": "糖尿病患病率", "unit": "‰"},
    "infectious": {"unit": "1/10万"},
    "传染病": {"unit": "1/10万"},
}


def source_conflicts(records: DataFrame, first_year: int = 1990, last_year: int = 2025) -> DataFrame:
    """Indicators of a region and year for which sources give different values, with the least and the greatest.

    Of each source the value retrieved last counts, of several the greatest; rows without a
    source count as one source.  Units are not compared."""
    year = F.when(is_plain_int("year"), try_cast(strip_ws(F.col("year")), "int"))
    valid = records.where(has_text("category") & has_text("indicator_name")).select(
        year.alias("year"), strip_ws("category").alias("category"), strip_ws("indicator_name").alias("indicator_name"),
        "source_url", "retrieved_date", parse_number("indicator_value").alias("value"))
    key = ["year", "category", "indicator_name"]
    per_source = (valid.where(F.col("year").between(first_year, last_year) & F.col("value").isNotNull())
                  .groupBy(*key, "source_url").agg(F.max(F.struct("retrieved_date", "value"))["value"].alias("value")))
    ends = per_source.groupBy(*key).agg(
        F.count(F.lit(1)).alias("sources"), F.min(F.struct("value", "source_url")).alias("low"),
        F.min(F.struct(-F.col("value"), F.col("source_url").alias("source_url"))).alias("high"), F.max("value").alias("high_value"))
    high, low = F.col("high_value"), F.col("low.value")
    # One digit less leaves room for an exact difference; only values of 28 digits or more do without it.
    exact = try_cast(high, "decimal(37,10)") - try_cast(low, "decimal(37,10)")
    gap = F.coalesce(exact.cast("double"), high.cast("double") - low.cast("double"))
    return ends.where(low < high).select(
        *key, "sources", low.alias("low_value"), F.col("low.source_url").alias("low_source"), "high_value",
        F.col("high.source_url").alias("high_source"), (gap / F.greatest(F.abs(high), F.abs(low)).cast("double")).alias("relative_gap"))


def indicator_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators whose sources disagree, for review before the warehouse keeps one of the values."""
    return source_conflicts(read_raw_table(spark, tables_dir, "indicator_raw"))


def discover_exports(spark, folder: str, defaults: dict | None = None, exclude: list[str] | None = None,
                     source_name: str = "") -> tuple[DataFrame, DataFrame]:
    """Find ``*.csv`` files under ``folder`` (recursively, known outputs excluded) and normalise them.

    Returns (records, status).  Indicator and unit default to what the file name suggests.
    One file's failure leaves the others alone; its status tells the reason: ``unreadable``,
    ``no_header``, ``no_year_column``, ``no_value_column``, ``no_indicator`` or ``no_records``.  Otherwise
    it is ``full`` when every row gave a record, else ``partial``.  Files of no bytes are not listed.
    """
    exclude = exclude if exclude is not None else EXCLUDED_FILES
    defaults = DEFAULTS_BY_NAME if defaults is None else defaults
    inventory = export_inventory(spark, folder, pathGlobFilter="*.csv", recursiveFileLookup="true")
    listing = [r for r in inventory.collect() if r.path.rsplit("/", 1)[-1].lower() not in exclude]
    rows = read_listed_exports(spark, listing)
    records = normalize_exports(rows, defaults, source_name)

    files = spark.createDataFrame([(r.path, r.encoding, None if r.header is None else [clean_header(n) for n in r.header]) for r in listing],
                                  "path string, encoding string, columns array<string>")
    files = with_defaults(files.select(plain_path(F.col("path")).alias("file"), "encoding", "columns"), defaults)
    wide = F.exists("columns", lambda c: c.rlike(YEAR_HEADER))
    cells, name = F.col("cells"), find_column(F.col("columns"), "indicator_name")
    read = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(cell(cells, name) != "").alias("named"))
    made = records.groupBy("file").agg(F.count(F.lit(1)).alias("records"))
    status = files.join(read, "file", "left").join(made, "file", "left").fillna(0, ["rows", "named", "records"])
    reason = (F.when(F.col("columns").isNull(), "unreadable").when(F.size("columns") == 0, "no_header")
              .when(~wide & find_column(F.col("columns"), "year").isNull(), "no_year_column")
              .when(~wide & find_column(F.col("columns"), "indicator_value").isNull(), "no_value_column")
              .when((F.col("rows") > 0) & (F.col("named") == 0) & (F.col("_d_indicator") == ""), "no_indicator")
              .when(F.col("records") == 0, "no_records")
              .when(~wide & (F.col("records") < F.col("rows")), "partial").otherwise("full"))
    return records, status.select("file", "encoding", F.when(wide, "wide").when(F.size("columns") > 0, "long").alias("layout"),
                                  "rows", "records", reason.alias("status"))


MANIFEST_COLUMNS = ["file", "indicator_name", "unit"]


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The exports that a manifest lists: (file, indicator_name, unit, source_url), with whole paths.

    Files are named relative to the manifest's folder.  ValueError if a required column is missing.
    """
    listed = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    missing = [c for c in MANIFEST_COLUMNS if c not in listed.columns]
    if missing:
        raise ValueError(f"the manifest lacks {', '.join(missing)}")
    folder = path.rsplit("/", 1)[0]
    source = F.col("source_url") if "source_url" in listed.columns else F.lit(None)
    return listed.select(F.when(F.col("file").rlike("^(/|[a-z0-9]+:/)"), F.col("file")).otherwise(F.concat(F.lit(folder + "/"), "file")).alias("file"),
                         "indicator_name", "unit", F.coalesce(source, F.lit("")).alias("source_url"))


def load_manifest_exports(spark: SparkSession, manifest_path: str) -> tuple[DataFrame, int]:
    """All records of the exports that a manifest lists, and the number of files.

    A blank category is the whole country; a blank indicator name or unit is the manifest's.
    Rows without a year or a readable value are skipped.  Of records with the same year,
    category, indicator and source the latest retrieved counts, then the greatest value and
    unit, whatever the order of files and rows.  FileNotFoundError if a listed file doesn't exist.
    """
    manifest = read_manifest(spark, manifest_path)
    paths = [r.file for r in manifest.select("file").distinct().collect()]
    try:
        listing = export_inventory(spark, paths).collect() if paths else []
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"the manifest lists a missing file: {error}") from error
    # The manifest may name files without the scheme that Spark adds.
    bare = F.regexp_replace(plain_path(F.col("file")), "^[a-z0-9]+:/+", "/")
    defaults = manifest.select(F.regexp_replace("file", "^[a-z0-9]+:/+", "/").alias("bare"), F.col("indicator_name").alias("_indicator"),
                               F.col("unit").alias("_unit"), "source_url")
    rows = read_listed_exports(spark, listing).withColumn("bare", bare).join(defaults, "bare")

    def named(logical: str, default: Column = F.lit("")) -> Column:
        text = cell(F.col("cells"), find_column(F.col("columns"), logical))
        return F.when(text != "", text).otherwise(default)

    records = rows.select(
        F.regexp_extract(named("year"), "((?:19|20)[0-9]{2})", 1).alias("year"), named("region", F.lit(NATIONAL)).alias("category"),
        named("indicator_name", F.col("_indicator")).alias("indicator_name"), "source_url", parse_number(named("indicator_value")).alias("indicator_value"),
        named("unit", F.col("_unit")).alias("unit"), named("update_date").alias("retrieved_date")).where("year != '' and indicator_value is not null")
    best = records.groupBy(F.col("year").cast("int").alias("year"), "category", "indicator_name", "source_url").agg(
        F.max(F.struct("retrieved_date", "indicator_value", "unit")).alias("last"))
    return best.select("year", "category", "indicator_name", "source_url", "last.indicator_value", "last.unit", "last.retrieved_date"), len(paths)


def export_manifest_load(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Load the exports of a manifest, write the indicator table, and report how many files and records were loaded."""
    records, files = load_manifest_exports(spark, manifest_path)
    path = fresh_path(spark, "manifest", "indicators")
    records.write.parquet(path)
    written = spark.read.parquet(path)
    write_report(spark, {"status": "loaded", "files": files, "records": written.count()}, fresh_path(spark, "manifest", "status"))
    return written


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

INDICATOR_SOURCE_CONFLICTS_SQL = r"""
WITH cleaned AS (
  SELECT TRY_CAST(trim(year) AS INTEGER) AS year, regexp_replace(category, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS category,
         regexp_replace(indicator_name, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS indicator_name, source_url, retrieved_date,
         regexp_replace(regexp_replace(trim(indicator_value), '[,，]', '', 'g'), '\s*[%％‰]$', '') AS value
  FROM indicator_raw WHERE regexp_full_match(trim(year), '[0-9]+')),
ranked AS (
  SELECT year, category, indicator_name, source_url, CAST(value AS DECIMAL(38, 10)) AS value,
         row_number() OVER (PARTITION BY year, category, indicator_name, source_url
                            ORDER BY retrieved_date DESC NULLS LAST, CAST(value AS DECIMAL(38, 10)) DESC) AS place
  FROM cleaned WHERE regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND category <> '' AND indicator_name <> ''
    AND year BETWEEN 1990 AND 2025)
SELECT year, category, indicator_name, count(*) AS sources, min(value) AS low_value,
       list(source_url ORDER BY value, source_url NULLS FIRST)[1] AS low_source, max(value) AS high_value,
       list(source_url ORDER BY value DESC, source_url NULLS FIRST)[1] AS high_source,
       (max(value)::DOUBLE - min(value)::DOUBLE) / greatest(abs(max(value)::DOUBLE), abs(min(value)::DOUBLE)) AS relative_gap
FROM ranked WHERE place = 1 GROUP BY year, category, indicator_name HAVING min(value) < max(value)
"""
