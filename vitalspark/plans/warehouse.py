"""The five warehouse subjects: raw (all text) -> cleaned (typed) -> summary.

Each subject has a ``clean_*`` operator, a ``summarize_*`` operator and a job
``*_warehouse(spark, tables_dir)`` that writes both layers (replacing earlier
output), records the layer row counts and returns the summary.

Deduplication keeps, per business key, the least row comparing the raw columns
as text, so the survivor does not depend on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.common import try_cast

from vitalspark.functions.dates import iso_date_or_month, month_key, quarter_key
from vitalspark.functions.numbers import to_double, to_long, to_number
from vitalspark.functions.text import strip_ws
from vitalspark.operators.dedup import least_row_per_key
from vitalspark.operators.rules import all_present, any_present
from vitalspark.plans.layers import LayerRun, write_layer, write_report
from vitalspark.session import job_path
from vitalspark.sources.raw import (
    CONTENT_COLUMNS, INDICATOR_COLUMNS, MEDICAL_COLUMNS, MEDICAL_COUNTS, MEDICAL_RATES,
    PRODUCT_COLUMNS, WEATHER_COLUMNS, read_raw_table,
)

INDUSTRY_TYPES = ["医疗器械", "药品制造", "药品研发"]
CONTENT_TYPES = ["news", "policy", "knowledge"]

# --------------------------------------------------------------------------- medical


def clean_medical(raw: DataFrame, first_year: int = 2014, last_year: int = 2023) -> DataFrame:
    """Drop rows whose id, year and province are all NULL; keep years in range; type the
    eleven counts (BIGINT) and six rates (DOUBLE).  Repeated rows are kept."""
    year = try_cast(strip_ws(F.col("year")), "int")
    kept = raw.filter(any_present(["record_id", "year", "province"])).filter(year.between(first_year, last_year))
    cols = []
    for c in MEDICAL_COLUMNS:
        if c == "year":
            cols.append(year.alias("year"))
        elif c in MEDICAL_COUNTS:
            cols.append(to_long(c).alias(c))
        elif c in MEDICAL_RATES:
            cols.append(to_number(c).alias(c))
        else:
            cols.append(F.col(c))
    return kept.select(*cols)


def summarize_medical(cleaned: DataFrame) -> DataFrame:
    """Province x year totals of institutions, beds, doctors and nurses."""
    return cleaned.groupBy("province", "year").agg(
        F.sum("medical_health_institutions").alias("total_institutions"),
        F.sum("medical_health_beds").alias("total_beds"),
        F.sum("licensed_assistant_physicians").alias("total_doctors"),
        F.sum("registered_nurses").alias("total_nurses"),
    )


def medical_layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw = read_raw_table(spark, tables_dir, "medical_raw")
    cleaned = clean_medical(raw)
    return raw, cleaned, summarize_medical(cleaned)


# --------------------------------------------------------------------------- health statistics


def clean_health_stats(raw: DataFrame, first_year: int = 1990, last_year: int = 2025) -> DataFrame:
    """Year, category, name and value present; year in range; value as DOUBLE (non-numbers NULL,
    row kept); one row per (year, category, indicator_name), the least row as text."""
    year = try_cast(strip_ws(F.col("year")), "int")
    kept = (raw.filter(all_present(["year", "category", "indicator_name", "indicator_value"]))
            .filter(year.between(first_year, last_year)))
    survivors = least_row_per_key(kept, ["year", "category", "indicator_name"], INDICATOR_COLUMNS)
    return survivors.select(
        try_cast(strip_ws(F.col("year")), "int").alias("year"), "category", "indicator_name",
        to_number("indicator_value").alias("indicator_value"), "unit", "source_url", "retrieved_date")


def summarize_health_stats(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("year", "category").agg(
        F.sum("indicator_value").alias("total_indicator_val"),
        F.avg("indicator_value").alias("avg_indicator_val"),
        F.count(F.lit(1)).alias("indicator_count"),
    )


def health_stat_layers(spark: SparkSession, tables_dir: str):
    raw = read_raw_table(spark, tables_dir, "indicator_raw")
    cleaned = clean_health_stats(raw)
    return raw, cleaned, summarize_health_stats(cleaned)


# --------------------------------------------------------------------------- industry


def clean_industry(raw: DataFrame) -> DataFrame:
    """Six fields present, a known industry type (exact), a valid approval date; one row per
    (industry_id, product_name, approval date), the least row as text.  Dates typed."""
    approval = iso_date_or_month(F.col("approval_date"))
    kept = (raw.filter(all_present(["industry_id", "industry_type", "product_name", "category",
                                    "approval_date", "status"]))
            .filter(F.col("industry_type").isin(INDUSTRY_TYPES))
            .filter(approval.isNotNull()))
    survivors = least_row_per_key(kept, ["industry_id", "product_name", approval.alias("approval_day")],
                                  PRODUCT_COLUMNS)
    return survivors.select(*[iso_date_or_month(F.col(c)).alias(c) if c == "approval_date" else F.col(c)
                              for c in PRODUCT_COLUMNS])


def summarize_industry(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("industry_type", "category").agg(
        F.count(F.lit(1)).alias("total_product_count"),
        F.countDistinct("product_name").alias("distinct_product_count"),
        F.min("approval_date").alias("earliest_approval_date"),
        F.max("approval_date").alias("latest_approval_date"),
    )


def industry_layers(spark: SparkSession, tables_dir: str):
    raw = read_raw_table(spark, tables_dir, "product_raw")
    cleaned = clean_industry(raw)
    return raw, cleaned, summarize_industry(cleaned)


# --------------------------------------------------------------------------- weather

WEATHER_MEASURES = ["temperature", "humidity", "precipitation", "wind_speed"]


def valid_weather(raw: DataFrame) -> DataFrame:
    """Row tests shared by both cleaning rules: date, region and measures present, measures
    numeric (NaN counts as a number), the trimmed date a real day or a month."""
    day = iso_date_or_month(F.col("record_date"), trim=True)
    numeric = [to_double(c).isNotNull() for c in WEATHER_MEASURES]
    cond = all_present(["record_date", "region", *WEATHER_MEASURES]) & day.isNotNull()
    for n in numeric:
        cond = cond & n
    return raw.filter(cond)


def typed_weather(df: DataFrame) -> DataFrame:
    return df.select(iso_date_or_month(F.col("record_date"), trim=True).alias("record_date"), "region",
                     *[to_double(c).alias(c) for c in WEATHER_MEASURES], "source")


def clean_weather(raw: DataFrame) -> DataFrame:
    """Keyed rule: one row per (date, region), the least raw row as text."""
    kept = valid_weather(raw)
    day = iso_date_or_month(F.col("record_date"), trim=True)
    survivors = least_row_per_key(kept, [day.alias("day"), "region"], WEATHER_COLUMNS)
    return typed_weather(survivors)


def distinct_weather(raw: DataFrame) -> DataFrame:
    """Table rule: typed valid rows with exact repeats (after conversion) removed."""
    return typed_weather(valid_weather(raw)).distinct()


def summarize_weather(cleaned: DataFrame) -> DataFrame:
    return (cleaned.withColumn("record_quarter", quarter_key("record_date"))
            .groupBy("record_quarter", "region").agg(
                F.avg("temperature").alias("avg_temperature"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                F.avg("humidity").alias("avg_humidity"),
                F.sum("precipitation").alias("total_precipitation"),
                F.avg("wind_speed").alias("avg_wind_speed"),
                F.count(F.lit(1)).alias("record_days")))


def weather_layers(spark: SparkSession, tables_dir: str):
    raw = read_raw_table(spark, tables_dir, "weather_raw")
    cleaned = clean_weather(raw)
    return raw, cleaned, summarize_weather(cleaned)


# --------------------------------------------------------------------------- contents


def clean_contents(raw: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Eight columns bound by name, all present; type news/policy/knowledge; status published;
    a real date or month; one row per content_id (least row as text).  ``categories`` is an
    optional whitelist."""
    bound = raw.select(*CONTENT_COLUMNS)
    day = iso_date_or_month(F.col("publish_date"))
    kept = (bound.filter(all_present(CONTENT_COLUMNS))
            .filter(F.col("content_type").isin(CONTENT_TYPES))
            .filter(F.col("status") == "published")
            .filter(day.isNotNull()))
    if categories:
        kept = kept.filter(F.col("category").isin(categories))
    survivors = least_row_per_key(kept, ["content_id"], CONTENT_COLUMNS)
    return survivors.select(*[iso_date_or_month(F.col(c)).alias(c) if c == "publish_date" else F.col(c)
                              for c in CONTENT_COLUMNS])


def summarize_contents(cleaned: DataFrame, extended: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("article_total"), F.countDistinct("source").alias("source_count")]
    if extended:
        aggs += [F.min("publish_date").alias("first_publish_date"), F.max("publish_date").alias("last_publish_date"),
                 F.countDistinct("publish_date").alias("record_days")]
    return (cleaned.withColumn("publish_month", month_key("publish_date"))
            .groupBy("publish_month", "content_type", "category").agg(*aggs))


def contents_layers(spark: SparkSession, tables_dir: str):
    raw = read_raw_table(spark, tables_dir, "articles_raw")
    cleaned = clean_contents(raw)
    return raw, cleaned, summarize_contents(cleaned)


# --------------------------------------------------------------------------- table-style rules
# The warehouse's SQL scripts clean with stricter, whole-row rules than the keyed jobs above:
# any missing key field drops the row, values must convert, and only exact repeats (after
# conversion) are removed.


def medical_distinct(raw: DataFrame, first_year: int = 2014, last_year: int = 2023) -> DataFrame:
    """Medical rows with id, year and province all present (any NULL drops the row), typed."""
    return clean_medical(raw.filter(all_present(["record_id", "year", "province"])), first_year, last_year)


def medical_strict(raw: DataFrame, first_year: int = 2014, last_year: int = 2023) -> DataFrame:
    """Province, year and the four summary measures present and numeric; one row per
    (province, year), the least raw row as text."""
    measures = ["medical_health_institutions", "medical_health_beds", "licensed_assistant_physicians", "registered_nurses"]
    year = try_cast(strip_ws(F.col("year")), "int")
    kept = raw.filter(all_present(["province", "year"]) & year.between(first_year, last_year))
    for m in measures:
        kept = kept.filter(to_long(m).isNotNull())
    return clean_medical(least_row_per_key(kept, ["province", year.alias("y")], MEDICAL_COLUMNS), first_year, last_year)


def health_stats_distinct(raw: DataFrame, first_year: int = 1990, last_year: int = 2025) -> DataFrame:
    """Indicator rows with all key fields present, a year in range and a numeric value; exact
    repeats after conversion removed."""
    year = try_cast(strip_ws(F.col("year")), "int")
    kept = (raw.filter(all_present(["year", "category", "indicator_name", "indicator_value"]))
            .filter(year.between(first_year, last_year)).filter(to_double("indicator_value").isNotNull()))
    return kept.select(year.alias("year"), "category", "indicator_name", to_double("indicator_value").alias("indicator_value"),
                       "unit", "source_url", "retrieved_date").distinct()


def industry_distinct(raw: DataFrame) -> DataFrame:
    approval = iso_date_or_month(F.col("approval_date"))
    kept = (raw.filter(all_present(["industry_id", "industry_type", "product_name", "category", "approval_date", "status"]))
            .filter(F.col("industry_type").isin(INDUSTRY_TYPES)).filter(approval.isNotNull()))
    return kept.select(*[approval.alias(c) if c == "approval_date" else F.col(c) for c in PRODUCT_COLUMNS]).distinct()


def contents_distinct(raw: DataFrame) -> DataFrame:
    day = iso_date_or_month(F.col("publish_date"))
    kept = (raw.select(*CONTENT_COLUMNS).filter(all_present(CONTENT_COLUMNS))
            .filter(F.col("content_type").isin(CONTENT_TYPES)).filter(F.col("status") == "published").filter(day.isNotNull()))
    return kept.select(*[day.alias(c) if c == "publish_date" else F.col(c) for c in CONTENT_COLUMNS]).distinct()


def medical_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned medical rows under the table rule: any missing id, year or province drops the row."""
    return medical_distinct(read_raw_table(spark, tables_dir, "medical_raw"))


def medical_strict_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned medical panel as documented: one row per province and year with numeric measures."""
    return medical_strict(read_raw_table(spark, tables_dir, "medical_raw"))


def health_stat_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned indicators under the table rule (non-numeric values dropped, exact repeats removed)."""
    return health_stats_distinct(read_raw_table(spark, tables_dir, "indicator_raw"))


def industry_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned products under the table rule (same key, different payload gives several rows)."""
    return industry_distinct(read_raw_table(spark, tables_dir, "product_raw"))


def contents_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles under the table rule (exact repeats removed, no keyed survivor)."""
    return contents_distinct(read_raw_table(spark, tables_dir, "articles_raw"))


def contents_monthly_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly article summary with first and last publication date and distinct publishing days."""
    return summarize_contents(contents_layers(spark, tables_dir)[1], extended=True)


# --------------------------------------------------------------------------- jobs

LAYERS = {
    "medical": medical_layers,
    "health_stat": health_stat_layers,
    "industry": industry_layers,
    "weather": weather_layers,
    "contents": contents_layers,
}


def run_subject(spark: SparkSession, tables_dir: str, subject: str) -> tuple[LayerRun, DataFrame]:
    """Write the cleaned layer, aggregate the written rows into the summary layer, and
    report the three row counts."""
    raw, cleaned, _ = LAYERS[subject](spark, tables_dir)
    summarize = {"medical": summarize_medical, "health_stat": summarize_health_stats,
                 "industry": summarize_industry, "weather": summarize_weather,
                 "contents": summarize_contents}[subject]
    cleaned_path = job_path(spark, "warehouse", subject, "cleaned")
    summary_path = job_path(spark, "warehouse", subject, "summary")
    written = write_layer(cleaned, cleaned_path)
    summary = write_layer(summarize(written), summary_path)
    run = LayerRun(subject, raw.count(), written.count(), summary.count(),
                   {"cleaned": cleaned_path, "summary": summary_path})
    write_report(spark, run.as_dict(), job_path(spark, "warehouse", subject, "report"))
    if not run.ok:
        raise RuntimeError(f"{subject}: layer counts do not shrink: {run.as_dict()}")
    return run, summary


def medical_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw medical rows -> typed cleaned layer -> province x year summary."""
    return run_subject(spark, tables_dir, "medical")[1]


def health_stat_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw long-format indicators -> one row per indicator key -> summary by year and category."""
    return run_subject(spark, tables_dir, "health_stat")[1]


def industry_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product registry -> unique products with typed dates -> summary per type and category."""
    return run_subject(spark, tables_dir, "industry")[1]


def weather_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily weather -> unique region-days -> quarterly summary per region."""
    return run_subject(spark, tables_dir, "weather")[1]


def contents_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected articles -> cleaned published articles -> monthly count per type and category."""
    return run_subject(spark, tables_dir, "contents")[1]


def distinct_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-style cleaned weather: typed valid rows, exact repeats removed."""
    return distinct_weather(read_raw_table(spark, tables_dir, "weather_raw"))


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, cleaned and summary row counts per subject with the shrink check.

    Each layer contributes a one-row count; the fifteen counts are unioned and pivoted,
    so Spark runs them as one job."""
    parts = []
    for subject, layers in LAYERS.items():
        for layer, df in zip(["raw_rows", "cleaned_rows", "summary_rows"], layers(spark, tables_dir)):
            parts.append(df.agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(subject).alias("subject"), F.lit(layer).alias("layer"), "n"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    out = (counts.groupBy("subject").pivot("layer", ["raw_rows", "cleaned_rows", "summary_rows"])
           .agg(F.first("n")))
    return out.withColumn("ok", (F.col("summary_rows") <= F.col("cleaned_rows"))
                          & (F.col("cleaned_rows") <= F.col("raw_rows")))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

_ISO_OR_MONTH = """CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({c}, '%Y-%m-%d')::DATE
     WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}$') THEN try_strptime({c} || '-01', '%Y-%m-%d')::DATE END"""

MEDICAL_CLEAN_SQL = """
SELECT province, TRY_CAST(trim(year) AS INTEGER) AS year,
       TRY_CAST(trim(medical_health_institutions) AS BIGINT) AS medical_health_institutions,
       TRY_CAST(trim(hospitals) AS BIGINT) AS hospitals,
       TRY_CAST(trim(primary_healthcare_institutions) AS BIGINT) AS primary_healthcare_institutions,
       TRY_CAST(trim(specialized_public_health_institutions) AS BIGINT) AS specialized_public_health_institutions,
       TRY_CAST(trim(medical_health_beds) AS BIGINT) AS medical_health_beds,
       TRY_CAST(trim(hospital_beds) AS BIGINT) AS hospital_beds,
       TRY_CAST(trim(licensed_assistant_physicians) AS BIGINT) AS licensed_assistant_physicians,
       TRY_CAST(trim(registered_nurses) AS BIGINT) AS registered_nurses
FROM medical_raw
WHERE NOT (record_id IS NULL AND year IS NULL AND province IS NULL)
  AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 2014 AND 2023
"""

MEDICAL_SUMMARY_SQL = f"""
SELECT province, year,
       CAST(sum(medical_health_institutions) AS BIGINT) AS total_institutions,
       CAST(sum(medical_health_beds) AS BIGINT) AS total_beds,
       CAST(sum(licensed_assistant_physicians) AS BIGINT) AS total_doctors,
       CAST(sum(registered_nurses) AS BIGINT) AS total_nurses
FROM ({MEDICAL_CLEAN_SQL}) c GROUP BY province, year
"""

HEALTH_STAT_SUMMARY_SQL = """
WITH k AS (
  SELECT * FROM indicator_raw
  WHERE year IS NOT NULL AND category IS NOT NULL AND indicator_name IS NOT NULL AND indicator_value IS NOT NULL
    AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 1990 AND 2025),
s AS (
  SELECT *, row_number() OVER (PARTITION BY year, category, indicator_name
                               ORDER BY indicator_value, unit NULLS FIRST, source_url NULLS FIRST, retrieved_date NULLS FIRST) AS rn
  FROM k)
SELECT CAST(trim(year) AS INTEGER) AS year, category,
       sum(TRY_CAST(trim(indicator_value) AS DOUBLE)) AS total_indicator_val,
       avg(TRY_CAST(trim(indicator_value) AS DOUBLE)) AS avg_indicator_val,
       count(*) AS indicator_count
FROM s WHERE rn = 1 GROUP BY 1, 2
"""

INDUSTRY_SUMMARY_SQL = f"""
WITH k AS (
  SELECT *, {_ISO_OR_MONTH.format(c='approval_date')} AS d FROM product_raw
  WHERE industry_id IS NOT NULL AND industry_type IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND approval_date IS NOT NULL AND status IS NOT NULL AND industry_type IN ('医疗器械', '药品制造', '药品研发')),
s AS (
  SELECT *, row_number() OVER (PARTITION BY industry_id, product_name, d
        ORDER BY industry_type, category, registrant_region NULLS FIRST, approval_date, status,
                 source NULLS FIRST, source_url NULLS FIRST) AS rn
  FROM k WHERE d IS NOT NULL)
SELECT industry_type, category, count(*) AS total_product_count, count(DISTINCT product_name) AS distinct_product_count,
       min(d) AS earliest_approval_date, max(d) AS latest_approval_date
FROM s WHERE rn = 1 GROUP BY 1, 2
"""

WEATHER_VALID_SQL = f"""
SELECT *, {_ISO_OR_MONTH.format(c='trim(record_date)')} AS day,
       TRY_CAST(trim(temperature) AS DOUBLE) AS t, TRY_CAST(trim(humidity) AS DOUBLE) AS h,
       TRY_CAST(trim(precipitation) AS DOUBLE) AS p, TRY_CAST(trim(wind_speed) AS DOUBLE) AS w
FROM weather_raw
WHERE record_date IS NOT NULL AND region IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND precipitation IS NOT NULL AND wind_speed IS NOT NULL
"""

WEATHER_SUMMARY_SQL = f"""
WITH k AS (SELECT * FROM ({WEATHER_VALID_SQL}) v
           WHERE day IS NOT NULL AND t IS NOT NULL AND h IS NOT NULL AND p IS NOT NULL AND w IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY day, region
        ORDER BY record_date, temperature, humidity, precipitation, wind_speed, source NULLS FIRST) AS rn FROM k)
SELECT CAST(year(day) AS VARCHAR) || '-Q' || CAST(quarter(day) AS VARCHAR) AS record_quarter, region,
       avg(t) AS avg_temperature, min(t) AS min_temperature, max(t) AS max_temperature, avg(h) AS avg_humidity,
       sum(p) AS total_precipitation, avg(w) AS avg_wind_speed, count(*) AS record_days
FROM s WHERE rn = 1 GROUP BY 1, 2
"""

DISTINCT_WEATHER_SQL = f"""
SELECT DISTINCT day AS record_date, region, t AS temperature, h AS humidity, p AS precipitation, w AS wind_speed, source
FROM ({WEATHER_VALID_SQL}) v
WHERE day IS NOT NULL AND t IS NOT NULL AND h IS NOT NULL AND p IS NOT NULL AND w IS NOT NULL
"""

MEDICAL_DISTINCT_COUNT_SQL = """
SELECT province, TRY_CAST(trim(year) AS INTEGER) AS year, count(*) AS n FROM medical_raw
WHERE record_id IS NOT NULL AND year IS NOT NULL AND province IS NOT NULL
  AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 2014 AND 2023 GROUP BY 1, 2
"""

HEALTH_STAT_DISTINCT_SQL = """
SELECT DISTINCT CAST(trim(year) AS INTEGER) AS year, category, indicator_name,
       TRY_CAST(trim(indicator_value) AS DOUBLE) AS indicator_value, unit, source_url, retrieved_date
FROM indicator_raw
WHERE year IS NOT NULL AND category IS NOT NULL AND indicator_name IS NOT NULL AND indicator_value IS NOT NULL
  AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 1990 AND 2025 AND TRY_CAST(trim(indicator_value) AS DOUBLE) IS NOT NULL
"""

CONTENTS_SUMMARY_SQL = f"""
WITH k AS (
  SELECT content_id, content_type, title, category, publish_date, source, source_url, status,
         {_ISO_OR_MONTH.format(c='publish_date')} AS day
  FROM articles_raw
  WHERE content_id IS NOT NULL AND content_type IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL
    AND publish_date IS NOT NULL AND source IS NOT NULL AND source_url IS NOT NULL AND status IS NOT NULL
    AND content_type IN ('news', 'policy', 'knowledge') AND status = 'published'),
s AS (SELECT *, row_number() OVER (PARTITION BY content_id
        ORDER BY content_type, title, category, publish_date, source, source_url, status) AS rn
      FROM k WHERE day IS NOT NULL)
SELECT strftime(day, '%Y-%m') AS publish_month, content_type, category, count(*) AS article_total,
       count(DISTINCT source) AS source_count
FROM s WHERE rn = 1 GROUP BY 1, 2, 3
"""

RECONCILE_LAYERS_SQL = f"""
SELECT 'medical' AS subject, (SELECT count(*) FROM medical_raw) AS raw_rows,
       (SELECT count(*) FROM ({MEDICAL_CLEAN_SQL})) AS cleaned_rows, (SELECT count(*) FROM ({MEDICAL_SUMMARY_SQL})) AS summary_rows
UNION ALL SELECT 'health_stat', (SELECT count(*) FROM indicator_raw),
       (SELECT sum(indicator_count) FROM ({HEALTH_STAT_SUMMARY_SQL})), (SELECT count(*) FROM ({HEALTH_STAT_SUMMARY_SQL}))
UNION ALL SELECT 'industry', (SELECT count(*) FROM product_raw),
       (SELECT sum(total_product_count) FROM ({INDUSTRY_SUMMARY_SQL})), (SELECT count(*) FROM ({INDUSTRY_SUMMARY_SQL}))
UNION ALL SELECT 'weather', (SELECT count(*) FROM weather_raw),
       (SELECT sum(record_days) FROM ({WEATHER_SUMMARY_SQL})), (SELECT count(*) FROM ({WEATHER_SUMMARY_SQL}))
UNION ALL SELECT 'contents', (SELECT count(*) FROM articles_raw),
       (SELECT sum(article_total) FROM ({CONTENTS_SUMMARY_SQL})), (SELECT count(*) FROM ({CONTENTS_SUMMARY_SQL}))
"""

CONTENTS_MONTHLY_EXTENDED_SQL = CONTENTS_SUMMARY_SQL.replace(
    "count(DISTINCT source) AS source_count",
    "count(DISTINCT source) AS source_count, min(day) AS first_publish_date, max(day) AS last_publish_date, "
    "count(DISTINCT day) AS record_days")

INDUSTRY_DISTINCT_SQL = f"""
SELECT DISTINCT industry_id, industry_type, product_name, category, registrant_region,
       {_ISO_OR_MONTH.format(c='approval_date')} AS approval_date, status, source, source_url
FROM product_raw
WHERE industry_id IS NOT NULL AND industry_type IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  AND approval_date IS NOT NULL AND status IS NOT NULL AND industry_type IN ('医疗器械', '药品制造', '药品研发')
  AND {_ISO_OR_MONTH.format(c='approval_date')} IS NOT NULL
"""

CONTENTS_DISTINCT_SQL = f"""
SELECT DISTINCT content_id, content_type, title, category, {_ISO_OR_MONTH.format(c='publish_date')} AS publish_date,
       source, source_url, status
FROM articles_raw
WHERE content_id IS NOT NULL AND content_type IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL
  AND publish_date IS NOT NULL AND source IS NOT NULL AND source_url IS NOT NULL AND status IS NOT NULL
  AND content_type IN ('news', 'policy', 'knowledge') AND status = 'published'
  AND {_ISO_OR_MONTH.format(c='publish_date')} IS NOT NULL
"""

MEDICAL_DISTINCT_SQL = """
SELECT record_id, TRY_CAST(trim(year) AS INTEGER) AS year, province,
       TRY_CAST(trim(medical_health_institutions) AS BIGINT) AS medical_health_institutions,
       TRY_CAST(trim(registered_nurses) AS BIGINT) AS registered_nurses,
       TRY_CAST(trim(hospital_beds_share) AS DOUBLE) AS hospital_beds_share
FROM medical_raw
WHERE record_id IS NOT NULL AND year IS NOT NULL AND province IS NOT NULL
  AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 2014 AND 2023
"""

MEDICAL_STRICT_SQL = """
SELECT province, y AS year, record_id, TRY_CAST(trim(medical_health_beds) AS BIGINT) AS medical_health_beds FROM (
  SELECT *, TRY_CAST(trim(year) AS INTEGER) AS y,
         row_number() OVER (PARTITION BY province, TRY_CAST(trim(year) AS INTEGER)
           ORDER BY record_id NULLS FIRST, year, province_code NULLS FIRST, medical_health_institutions, hospitals NULLS FIRST,
                    primary_healthcare_institutions NULLS FIRST, specialized_public_health_institutions NULLS FIRST,
                    medical_health_beds, hospital_beds NULLS FIRST, primary_healthcare_beds NULLS FIRST,
                    health_technicians NULLS FIRST, licensed_assistant_physicians, registered_nurses,
                    permanent_population NULLS FIRST, beds_per_1000_people NULLS FIRST, physicians_per_1000_people NULLS FIRST,
                    nurses_per_1000_people NULLS FIRST, institutions_per_10000_people NULLS FIRST,
                    hospital_beds_share NULLS FIRST, primary_institution_share NULLS FIRST, source NULLS FIRST,
                    update_date NULLS FIRST) AS rn
  FROM medical_raw
  WHERE province IS NOT NULL AND year IS NOT NULL AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 2014 AND 2023
    AND TRY_CAST(trim(medical_health_institutions) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(medical_health_beds) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(licensed_assistant_physicians) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(registered_nurses) AS BIGINT) IS NOT NULL) WHERE rn = 1
"""
