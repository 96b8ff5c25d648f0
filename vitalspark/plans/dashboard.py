"""Dashboard chart tables, built from the warehouse summaries and the catalogue.

The charts add annual stock figures over all years on purpose (the dashboard shows
"totals over the period"); filter the summary to one year first for a point-in-time view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans import catalog, warehouse
from vitalspark.plans.layers import write_layer
from vitalspark.session import job_path

ARTICLE_TYPES = ["news", "policy", "knowledge"]
INSTITUTION_TYPES = ["医院", "基层医疗卫生机构", "专业公共卫生机构"]


def _zero_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# --------------------------------------------------------------------------- chart operators


def chart_institution_by_region(summary: DataFrame) -> DataFrame:
    return (summary.filter(F.col("province").isNotNull()).groupBy(F.col("province").alias("region"))
            .agg(_zero_sum("total_institutions").alias("count")))


def chart_medical_resources(summary: DataFrame) -> DataFrame:
    return (summary.filter(F.col("province").isNotNull()).groupBy(F.col("province").alias("region"))
            .agg(_zero_sum("total_beds").alias("beds"), _zero_sum("total_doctors").alias("doctors"),
                 _zero_sum("total_nurses").alias("nurses")))


def chart_institution_type(cleaned: DataFrame) -> DataFrame:
    totals = cleaned.agg(_zero_sum("hospitals").alias("h"), _zero_sum("primary_healthcare_institutions").alias("p"),
                         _zero_sum("specialized_public_health_institutions").alias("s"))
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(total).alias("value")) for name, total in zip(INSTITUTION_TYPES, "hps")])))


def chart_content_trend(summary: DataFrame) -> DataFrame:
    """Months with at least one summary row; one zero-filled column per article type (the pivot
    values are given, so no value-discovery job runs)."""
    pivoted = (summary.groupBy(F.col("publish_month").alias("month"))
               .pivot("content_type", ARTICLE_TYPES).agg(F.sum("article_total")))
    return pivoted.select("month", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in ARTICLE_TYPES])


def chart_period_summary(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("province").agg(
        F.avg("hospital_beds").alias("avg_hospital_beds"),
        F.max("hospital_beds").alias("max_hospital_beds"),
        F.min("hospital_beds").alias("min_hospital_beds"),
        F.sum("licensed_assistant_physicians").alias("total_doctors"),
        F.avg("licensed_assistant_physicians").alias("avg_doctors"),
        F.sum("registered_nurses").alias("total_nurses"),
        F.avg("registered_nurses").alias("avg_nurses"),
        F.sum("medical_health_institutions").alias("total_institutions"),
        F.avg("medical_health_institutions").alias("avg_institutions"),
        F.countDistinct("year").alias("year_count"))


def series_arrays(chart: DataFrame, order: str, fields: list[str]) -> DataFrame:
    """A chart table (already aggregated, one row per category) as one row of parallel arrays."""
    rows = F.sort_array(F.collect_list(F.struct(order, *[f for f in fields if f != order])))
    packed = chart.agg(rows.alias("_rows"))
    return packed.select(*[F.transform("_rows", _field(f)).alias(f) for f in fields])


def _field(name: str):
    def get(r):
        return r[name]
    return get


# --------------------------------------------------------------------------- jobs


def medical_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period medical summary per province over the cleaned rows."""
    return chart_period_summary(warehouse.medical_layers(spark, tables_dir)[1])


def institution_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institutions per province, summed over every year of the medical summary."""
    return chart_institution_by_region(warehouse.medical_layers(spark, tables_dir)[2])


def institution_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National totals of hospitals, primary-care and public-health institutions."""
    return chart_institution_type(warehouse.medical_layers(spark, tables_dir)[1])


def medical_resources_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beds, doctors and nurses per province summed over every year."""
    return chart_medical_resources(warehouse.medical_layers(spark, tables_dir)[2])


def content_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published articles per month with one column per article type."""
    return chart_content_trend(warehouse.contents_layers(spark, tables_dir)[2])


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medical resources chart as parallel arrays in region order."""
    chart = chart_medical_resources(warehouse.medical_layers(spark, tables_dir)[2])
    return series_arrays(chart, "region", ["region", "beds", "doctors", "nurses"])


def chart_lines(chart: DataFrame, name: str, label: str, values: list[str], order: list[F.Column]) -> DataFrame:
    """One row (chart, series, labels, values) for each value column of a chart table, in ``order``."""
    row = F.struct(*[key.alias(f"_order{i}") for i, key in enumerate(order)], F.col(label).alias("_label"), *values)
    packed = chart.agg(F.sort_array(F.collect_list(row)).alias("rows"))
    series = [F.struct(F.lit(v).alias("series"), F.col("rows._label").alias("labels"), F.col(f"rows.{v}").alias("values"))
              for v in values]
    return packed.select(F.lit(name).alias("chart"), F.inline(F.array(*series)))


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five dashboard charts as parallel label and value arrays, one row per series."""
    charts = chart_tables(spark, tables_dir)
    type_order = F.array_position(F.array(*map(F.lit, INSTITUTION_TYPES)), F.col("name"))
    lines = [
        chart_lines(charts["institution_by_region"], "institution_by_region", "region", ["count"], [F.col("region")]),
        chart_lines(charts["institution_type"], "institution_type", "name", ["value"], [type_order]),
        chart_lines(charts["medical_resources_chart"], "medical_resources", "region", ["beds", "doctors", "nurses"], [F.col("region")]),
        chart_lines(charts["content_trend"], "content_trend", "month", ARTICLE_TYPES, [F.col("month")]),
        chart_lines(catalog.category_counts(spark, tables_dir), "resource_category", "name", ["value"], [F.col("sort"), F.col("cate_id")]),
    ]
    return reduce(DataFrame.unionByName, lines)


def chart_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    _, med_clean, med_summary = warehouse.medical_layers(spark, tables_dir)
    contents_summary = warehouse.contents_layers(spark, tables_dir)[2]
    return {
        "institution_by_region": chart_institution_by_region(med_summary),
        "institution_type": chart_institution_type(med_clean),
        "medical_resources_chart": chart_medical_resources(med_summary),
        "content_trend": chart_content_trend(contents_summary),
        "resource_category_counts": catalog.resource_category_counts(spark, tables_dir),
    }


INSTITUTION_FLOOR = 1_000_000


def check_charts(charts: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each chart, the trend's month span, and the institution total floor."""
    parts = []
    for name, df in charts.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs.append(F.min("month").alias("first_month") if name == "content_trend" else F.lit(None).cast("string").alias("first_month"))
        aggs.append(F.max("month").alias("last_month") if name == "content_trend" else F.lit(None).cast("string").alias("last_month"))
        aggs.append(F.coalesce(F.sum("count"), F.lit(0)).alias("_total") if name == "institution_by_region"
                    else F.lit(None).cast("bigint").alias("_total"))
        one = df.agg(*aggs).select(F.lit(name).alias("chart"), "rows", F.lit(len(df.columns)).alias("cols"),
                                   "first_month", "last_month", "_total")
        parts.append(one)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = (F.col("rows") > 0) & F.when(F.col("chart") == "institution_by_region",
                                      F.col("_total") > INSTITUTION_FLOOR).otherwise(F.lit(True))
    return out.withColumn("ok", ok).drop("_total")


def check_chart_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape checks of the five dashboard chart tables."""
    return check_charts(chart_tables(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and write the five chart tables (Parquet plus a hand-off CSV each), then report
    each chart's status from the written tables."""
    out_dir = out_dir or job_path(spark, "dashboard")
    written = {}
    for name, df in chart_tables(spark, tables_dir).items():
        written[name] = write_layer(df.coalesce(1), f"{out_dir}/{name}")
        write_layer(df.coalesce(1), f"{out_dir}/{name}_csv", fmt="csv", header=True)
    status = check_charts(written)
    return status.withColumn("status", F.when(F.col("ok"), "ok").otherwise("failed")).withColumn(
        "path", F.concat(F.lit(out_dir + "/"), F.col("chart")))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

INSTITUTION_BY_REGION_SQL = f"""
SELECT province AS region, CAST(coalesce(sum(total_institutions), 0) AS BIGINT) AS count
FROM ({warehouse.MEDICAL_SUMMARY_SQL}) s WHERE province IS NOT NULL GROUP BY province
"""

MEDICAL_RESOURCES_CHART_SQL = f"""
SELECT province AS region, CAST(coalesce(sum(total_beds), 0) AS BIGINT) AS beds,
       CAST(coalesce(sum(total_doctors), 0) AS BIGINT) AS doctors, CAST(coalesce(sum(total_nurses), 0) AS BIGINT) AS nurses
FROM ({warehouse.MEDICAL_SUMMARY_SQL}) s WHERE province IS NOT NULL GROUP BY province
"""

INSTITUTION_TYPE_SQL = f"""
WITH c AS ({warehouse.MEDICAL_CLEAN_SQL})
SELECT '医院' AS name, CAST(coalesce(sum(hospitals), 0) AS BIGINT) AS value FROM c
UNION ALL SELECT '基层医疗卫生机构', CAST(coalesce(sum(primary_healthcare_institutions), 0) AS BIGINT) FROM c
UNION ALL SELECT '专业公共卫生机构', CAST(coalesce(sum(specialized_public_health_institutions), 0) AS BIGINT) FROM c
"""

MEDICAL_PERIOD_SUMMARY_SQL = f"""
SELECT province, avg(hospital_beds) AS avg_hospital_beds, max(hospital_beds) AS max_hospital_beds,
       min(hospital_beds) AS min_hospital_beds,
       CAST(sum(licensed_assistant_physicians) AS BIGINT) AS total_doctors, avg(licensed_assistant_physicians) AS avg_doctors,
       CAST(sum(registered_nurses) AS BIGINT) AS total_nurses, avg(registered_nurses) AS avg_nurses,
       CAST(sum(medical_health_institutions) AS BIGINT) AS total_institutions,
       avg(medical_health_institutions) AS avg_institutions, count(DISTINCT year) AS year_count
FROM ({warehouse.MEDICAL_CLEAN_SQL}) c GROUP BY province
"""

CONTENT_TREND_SQL = f"""
SELECT publish_month AS month,
       CAST(coalesce(sum(article_total) FILTER (WHERE content_type = 'news'), 0) AS BIGINT) AS news,
       CAST(coalesce(sum(article_total) FILTER (WHERE content_type = 'policy'), 0) AS BIGINT) AS policy,
       CAST(coalesce(sum(article_total) FILTER (WHERE content_type = 'knowledge'), 0) AS BIGINT) AS knowledge
FROM ({warehouse.CONTENTS_SUMMARY_SQL}) s GROUP BY publish_month
"""

CHECK_CHART_TABLES_SQL = f"""
SELECT 'institution_by_region' AS chart, count(*) AS rows, 2 AS cols, CAST(NULL AS VARCHAR) AS first_month,
       CAST(NULL AS VARCHAR) AS last_month, count(*) > 0 AND coalesce(sum(count), 0) > 1000000 AS ok
FROM ({INSTITUTION_BY_REGION_SQL})
UNION ALL SELECT 'institution_type', count(*), 2, NULL, NULL, count(*) > 0 FROM ({INSTITUTION_TYPE_SQL})
UNION ALL SELECT 'medical_resources_chart', count(*), 4, NULL, NULL, count(*) > 0 FROM ({MEDICAL_RESOURCES_CHART_SQL})
UNION ALL SELECT 'content_trend', count(*), 4, min(month), max(month), count(*) > 0 FROM ({CONTENT_TREND_SQL})
UNION ALL SELECT 'resource_category_counts', count(*), 3, NULL, NULL, count(*) > 0 FROM ({catalog.RESOURCE_CATEGORY_COUNTS_SQL})
"""
