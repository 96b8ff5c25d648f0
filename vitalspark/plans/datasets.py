"""Public datasets as their publishers declare them, checked against and collected from their pages.

A dataset's page is the latest fetch of its URL that succeeded; of equally late ones, that
with the greatest page_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.html import parse_pages
from vitalspark.functions.numbers import parse_number
from vitalspark.functions.text import strip_ws
from vitalspark.operators.dedup import first_per_key
from vitalspark.plans.layers import write_report
from vitalspark.plans.pages import leaf_tables
from vitalspark.session import fresh_path, spread
from vitalspark.tables import load

YEAR = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"
YEAR_CELL = "^((?:19|20)[0-9]{2})年?$"
LOGIN, DATA_REQUEST = "登录", "申请数据"
RESTRICTED = "requires_login_or_application"
PER_MILLE = "‰"
LEAST_ROWS, MOST_ROWS = 3, 30


def latest_fetches(pages: DataFrame, successful: bool) -> DataFrame:
    """The latest fetch of each URL, among those that succeeded or those that failed."""
    fits = F.col("http_status") == 200
    return first_per_key(pages.where(fits if successful else ~fits), ["url"], ["fetched_at", "page_id"], latest=True)


def dataset_pages(declared: DataFrame, pages: DataFrame) -> DataFrame:
    """(page_id, url, html) of the pages that declared datasets name."""
    named = declared.select(F.col("page_url").alias("url")).where("url is not null").distinct()
    return latest_fetches(pages.join(named, "url", "left_semi"), successful=True).select("page_id", "url", "html")


def audit_datasets(declared: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per declared dataset: observed years, page status and access status.

    Years are those that the page's visible text mentions; without any, or without a page,
    the declared ones stand in, and ``years_from`` tells which they are.  The page status is ``fetched``,
    ``parse_error`` when the page could
    not be read to its end, ``http_...`` with the latest failure, ``never_fetched`` or ``no_url``.  A page that speaks
    of a login or a data request overrides the declared access status.
    """
    parsed = parse_pages(spread(dataset_pages(declared, pages)), keep=["url"])
    facts = parsed.select("url", "parse_error", F.array_sort(F.array_distinct(F.regexp_extract_all("text", F.lit(YEAR), 1))).alias("years"),
                          (F.col("text").contains(LOGIN) | F.col("text").contains(DATA_REQUEST)).alias("restricted"))
    failed = latest_fetches(pages.select("url", "http_status", "fetched_at", "page_id"), successful=False).select("url", F.col("http_status").alias("failure"))
    joined = declared.join(facts, declared["page_url"] == facts["url"], "left").drop("url")
    joined = joined.join(failed, joined["page_url"] == failed["url"], "left").drop("url")
    status = (F.when(F.col("page_url").isNull(), "no_url").when(F.col("parse_error").isNotNull(), "parse_error")
              .when(F.col("years").isNotNull(), "fetched")
              .when(F.col("failure").isNotNull(), F.concat(F.lit("http_"), F.col("failure").cast("string"))).otherwise("never_fetched"))
    observed = F.coalesce(F.size("years") > 0, F.lit(False))
    declared_years = F.filter(F.transform(F.split("coverage_years", ";"), strip_ws), lambda y: y != "")
    years = F.when(observed, F.col("years")).otherwise(F.coalesce(declared_years, F.array().cast("array<string>")))
    return joined.select(
        "dataset_id", "dataset_name", "page_url", F.array_join(years, ";").alias("observed_years"),
        F.when(observed, "page").when(F.size(years) > 0, "declaration").alias("years_from"), status.alias("page_status"),
        F.when(F.col("restricted"), RESTRICTED).otherwise(F.col("access_status")).alias("access_status"))


def audit_dataset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared datasets, checked against their pages."""
    return audit_datasets(load(spark, tables_dir, "declared_datasets"), load(spark, tables_dir, "dataset_pages"))


def is_label(text: Column) -> Column:
    return F.coalesce((text != "") & parse_number(text).isNull(), F.lit(False))


def year_table(cells: Column) -> Column:
    """The readable values of a table with one column per year: label, year, value, and their places.

    The header is the first row with two or more years, none of them in the first column,
    that has such a value below it and is at most two cells shorter in years than the
    widest row.  Labels stand left of the first year.  NULL without such a header.
    """
    widest = F.array_max(F.transform(cells, F.size))

    def values_below(header: Column, at: Column) -> Column:
        years = F.filter(F.transform(header, lambda cell, i: F.struct(i.alias("column"), F.regexp_extract(strip_ws(cell), YEAR_CELL, 1).alias("year"))),
                         lambda cell: cell["year"] != "")
        first = F.get(years, F.lit(0))["column"]

        def row_values(row: Column, i: Column) -> Column:
            label = strip_ws(F.get(row, first - 1))
            values = F.transform(years, lambda year: F.struct(label.alias("label"), year["year"].cast("int").alias("year"), i.alias("row"), year["column"].alias("column"),
                                                              parse_number(F.get(row, year["column"])).alias("value")))
            return F.when((i > at) & is_label(label), F.filter(values, lambda v: v["value"].isNotNull()))

        found = F.flatten(F.array_compact(F.transform(cells, row_values)))
        return F.when((F.size(years) >= 2) & (first > 0) & (widest <= F.size(years) + 2), found)

    return F.get(F.filter(F.transform(cells, values_below), lambda found: F.size(found) > 0), F.lit(0))


def dataset_indicators(declared: DataFrame, tables: DataFrame) -> DataFrame:
    """Indicator rows from the smallest year table on each dataset's page.

    ``tables`` has (url, table_no, cells).  Size is rows times the widest row; of equally
    small tables the first on the page is taken.  For a per-mille unit only values from 0 to
    1000 count.  Of repeated labels and years the lower row wins, then the right-hand column.
    """
    usable = (tables.where(F.size("cells").between(LEAST_ROWS, MOST_ROWS)).withColumn("found", year_table(F.col("cells")))
              .where("found is not null"))
    size = F.size("cells") * F.array_max(F.transform("cells", F.size))
    chosen = usable.groupBy("url").agg(F.min_by("found", F.struct(size, "table_no")).alias("found"))
    values = (declared.join(chosen, declared["page_url"] == chosen["url"])
              .select("dataset_id", "indicator_name", "unit", F.inline("found"))
              .where((F.col("unit") != PER_MILLE) | F.col("value").between(0, 1000)))
    return (values.groupBy("dataset_id", F.col("label").alias("category"), "year")
            .agg(F.max_by(F.struct("indicator_name", "value", "unit"), F.struct("row", "column")).alias("last"))
            .select("dataset_id", "category", "year", "last.*"))


def dataset_indicator_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect the indicators of all declared datasets, write them, and report how many datasets had no usable table."""
    declared = load(spark, tables_dir, "declared_datasets", ["dataset_id", "page_url", "indicator_name", "unit"])
    pages = dataset_pages(declared, load(spark, tables_dir, "dataset_pages"))
    parsed = parse_pages(spread(pages), keep=["page_id", "url"]).select("page_id", "url", "tables")
    tables = leaf_tables(parsed).join(pages.select("page_id", "url"), "page_id")
    path = fresh_path(spark, "datasets", "indicators")
    dataset_indicators(declared, tables).write.parquet(path)
    written = spark.read.parquet(path)
    counts = declared.join(written.select("dataset_id").distinct().withColumn("found", F.lit(1)), "dataset_id", "left").agg(
        F.count(F.lit(1)).alias("datasets"), F.count_if(F.col("found").isNull()).alias("without_table")).first()
    write_report(spark, counts.asDict(), fresh_path(spark, "datasets", "report"))
    return written
