"""Medical panel jobs (province x year resources) and the column jobs over the
indicator and product raw tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.functions.dates import normalize_date
from vitalspark.functions.numbers import is_plain_int, parse_number, safe_rate, scale_count, to_long
from vitalspark.functions.text import normalize_text, strip_ws
from vitalspark.operators.dedup import first_per_key
from vitalspark.operators.profile import missing_profile as profile_missing
from vitalspark.operators.profile import value_distribution as distribution
from vitalspark.plans import warehouse
from vitalspark.plans.layers import write_layer, write_report
from vitalspark.session import fresh_path, job_path
from vitalspark.sources.raw import MEDICAL_COLUMNS, MEDICAL_COUNTS, WEATHER_COLUMNS, read_raw_table
from vitalspark.sources.sinks import export_csv, read_export_back

# Rate definitions: output name -> (numerator, denominator, scale).
RATE_SPECS = {
    "beds_per_1000": ("medical_health_beds", "permanent_population", 1000.0),
    "physicians_per_1000": ("licensed_assistant_physicians", "permanent_population", 1000.0),
    "nurses_per_1000": ("registered_nurses", "permanent_population", 1000.0),
    "institutions_per_10000": ("medical_health_institutions", "permanent_population", 10000.0),
    "hospital_beds_share": ("hospital_beds", "medical_health_beds", 1.0),
    "primary_institution_share": ("primary_healthcare_institutions", "medical_health_institutions", 1.0),
}


def _medical(spark, tables_dir, columns=None):
    return read_raw_table(spark, tables_dir, "medical_raw", columns)


def scale_units(spark: SparkSession, tables_dir: str, multiplier: int = 1) -> DataFrame:
    """Hospital-bed cells read as integers scaled by ``multiplier``, with an ok flag for junk."""
    cells = _medical(spark, tables_dir).select("hospital_beds").distinct()
    value, ok = scale_count("hospital_beds", multiplier)
    out = cells.select("hospital_beds", value.alias("value"), ok.alias("ok"))
    return out


def add_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-population rates and shares of each medical row, 4 decimals, NULL on a zero denominator."""
    df = _medical(spark, tables_dir).filter(F.col("record_id").isNotNull() & F.col("year").isNotNull())
    return df.select("record_id", "year", *[safe_rate(to_long(n), to_long(d), s).alias(name)
                                           for name, (n, d, s) in RATE_SPECS.items()])


def build_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite panel ids ``CN-<province_code>-<year>`` per distinct (code, year)."""
    df = _medical(spark, tables_dir, MEDICAL_COLUMNS).select("province_code", "year").filter(F.col("year").isNotNull()).distinct()
    return df.withColumn("panel_id", F.concat(F.lit("CN-"), F.col("province_code"), F.lit("-"), strip_ws("year")))


def complete_panel(spark: SparkSession, tables_dir: str, first_year: int = 2014, last_year: int = 2023) -> DataFrame:
    """Every province for every year of the span with its raw row count (0 when absent).
    Years come from a generated sequence per province, not a cross join."""
    raw = _medical(spark, tables_dir).filter(F.col("province").isNotNull())
    counts = raw.groupBy("province", strip_ws("year").alias("_y")).agg(F.count(F.lit(1)).alias("raw_rows"))
    panel = (raw.select("province").distinct()
             .select("province", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")))
    joined = panel.join(counts, (panel.province == counts.province) & (F.col("year").cast("string") == F.col("_y")), "left")
    return joined.select(panel.province, F.col("year").cast("int"), F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"))


def find_unmatched_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(province, metric) pairs where no row of the province has a plain integer in that count."""
    raw = _medical(spark, tables_dir).filter(F.col("province").isNotNull())
    has = raw.groupBy("province").agg(*[F.max(is_plain_int(c)).alias(c) for c in MEDICAL_COUNTS])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("ok")) for c in MEDICAL_COUNTS]))
    return has.select("province", pairs.alias("p")).filter(~F.col("p.ok")).select("province", F.col("p.metric").alias("metric"))


def map_province_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each medical row's province code from a code table (least code per province), with a
    conflict flag for provinces seen with several codes; conflicts are reported."""
    raw = _medical(spark, tables_dir, MEDICAL_COLUMNS).select("province", "province_code")
    codes = (raw.filter(F.col("province").isNotNull()).groupBy("province")
             .agg(F.min("province_code").alias("code"), (F.countDistinct("province_code") > 1).alias("conflict")))
    out = raw.join(codes, "province", "left").select("province", "code", F.coalesce("conflict", F.lit(False)).alias("conflict"))
    write_layer(codes.filter("conflict"), job_path(spark, "medical", "province_code_conflicts"))
    return out


def validate_panel(cleaned: DataFrame) -> DataFrame:
    """Rule table of the cleaned medical panel."""
    ids = (cleaned.filter(F.col("record_id").isNotNull()).groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("value"))
           .select(F.lit("unique_ids").alias("rule"), "value"))
    negative = None
    for c in MEDICAL_COUNTS:
        t = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = t if negative is None else negative | t
    share_bad = None
    for c in ["hospital_beds_share", "primary_institution_share"]:
        t = F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
        share_bad = t if share_bad is None else share_bad | t
    rest = cleaned.agg(F.count_if(negative).alias("negative_counts"), F.count_if(share_bad).alias("share_range"),
                       F.countDistinct("province").alias("provinces"), F.countDistinct("year").alias("years"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("value"))
                                for r in ["negative_counts", "share_range", "provinces", "years"]]))
    table = ids.select("rule", F.col("value").cast("bigint")).unionByName(rest.select(rules.alias("r")).select("r.*"))
    return table.withColumn("ok", F.when(F.col("rule").isin("unique_ids", "negative_counts", "share_range"),
                                         F.col("value") == 0).otherwise(F.lit(True)))


def validate_medical_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the cleaned medical panel; the panel is written downstream only when every rule passes."""
    cleaned = warehouse.medical_layers(spark, tables_dir)[1]
    rules = write_layer(validate_panel(cleaned), fresh_path(spark, "medical", "validation"))
    if rules.filter(~F.col("ok")).limit(1).count() == 0:
        write_layer(cleaned, job_path(spark, "medical", "validated_panel"))
    return rules


# Resources whose spread is measured, and their columns.
EQUITY_RESOURCES = {"beds": "medical_health_beds", "physicians": "licensed_assistant_physicians", "nurses": "registered_nurses"}


def resource_equity(panel: DataFrame) -> DataFrame:
    """Per year and resource, the rate per 1,000 people and the population-weighted Gini coefficient over provinces.

    Of repeated values of a province and year the greatest counts.  With provinces in order of
    their rates, each is compared with the totals of all before it, which gives the same sum as
    comparing all pairs.  The coefficient is NULL where no province has any of the resource."""
    greatest = panel.where("province is not null").groupBy("province", "year").agg(
        *[F.max(c).cast("double").alias(c) for c in [*EQUITY_RESOURCES.values(), "permanent_population"]])
    each = F.array(*[F.struct(F.lit(name).alias("resource"), F.col(c).alias("amount")) for name, c in EQUITY_RESOURCES.items()])
    rows = (greatest.where("permanent_population > 0").select("year", F.col("permanent_population").alias("people"), F.inline(each))
            .where("amount >= 0"))
    # A group holds one row per province.
    poorer = (Window.partitionBy("year", "resource").orderBy(F.col("amount") / F.col("people"))
              .rowsBetween(Window.unboundedPreceding, -1))
    lead = F.col("amount") * F.sum("people").over(poorer) - F.col("people") * F.sum("amount").over(poorer)
    amount, people = F.sum("amount"), F.sum("people")
    return (rows.withColumn("lead", F.coalesce(lead, F.lit(0.0))).groupBy("year", "resource")
            .agg(F.count(F.lit(1)).alias("provinces"), (amount * 1000 / people).alias("per_1000"),
                 F.when(amount > 0, F.greatest(F.lit(0.0), F.try_divide(F.sum("lead"), amount * people))).alias("gini")))


def medical_resource_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unequally beds, physicians and nurses are spread over the population of the provinces."""
    return resource_equity(warehouse.medical_layers(spark, tables_dir)[1])


def preview_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Row count and the first ``n`` medical rows (province, year, record_id, then the rest,
    NULLs first).  A top-n, not a full sort."""
    raw = _medical(spark, tables_dir)
    total = raw.count()
    order = ["province", "year", "record_id"] + [c for c in MEDICAL_COLUMNS if c not in ("province", "year", "record_id")]
    sort = [F.col(c).asc_nulls_first() for c in order]
    top = raw.orderBy(*sort).limit(n)
    from pyspark.sql.window import Window
    return top.select(F.row_number().over(Window.orderBy(*sort)).cast("int").alias("position"),
                      "province", "year", "record_id", F.lit(total).cast("bigint").alias("total"))


def export_handoff_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned medical rows as one hand-off CSV (BOM, header, ``无法确认`` for NULL), read back."""
    cleaned = warehouse.medical_layers(spark, tables_dir)[1]
    target = path or fresh_path(spark, "medical", "handoff_csv")
    export_csv(cleaned, target, MEDICAL_COLUMNS, null_as="无法确认", bom=True)
    back = read_export_back(spark, target, cleaned.schema, null_as="无法确认")
    return back.select("record_id", F.col("year").cast("string").alias("year"), "province")


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value classes per column of the raw daily weather table."""
    return profile_missing(read_raw_table(spark, tables_dir, "weather_raw"))


def value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per industry type, category and status."""
    return distribution(read_raw_table(spark, tables_dir, "product_raw"), ["industry_type", "category", "status"])


def parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator value texts read as exact decimals (separators, unit signs and placeholders handled)."""
    cells = read_raw_table(spark, tables_dir, "indicator_raw").select("indicator_value").distinct()
    return cells.select("indicator_value", parse_number("indicator_value").alias("value"))


def keep_last_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently retrieved value per (year, category, indicator, source), NULL equal to NULL."""
    raw = read_raw_table(spark, tables_dir, "indicator_raw")
    kept = first_per_key(raw, ["year", "category", "indicator_name", "source_url"],
                         ["retrieved_date", "indicator_value", "unit"], latest=True)
    return kept.select("year", "category", "indicator_name", "source_url", "indicator_value", "retrieved_date")


def normalize_dates(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Approval date texts in whole-value forms read as real dates (year 1900..as_of+5)."""
    as_of = as_of or _dt.date.today()
    cells = read_raw_table(spark, tables_dir, "product_raw").select("approval_date").distinct()
    return cells.select("approval_date", normalize_date("approval_date", as_of).alias("approval_day"))


def normalize_registry_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NFKC, white-space collapse and trim of product names and categories (distinct pairs)."""
    pairs = read_raw_table(spark, tables_dir, "product_raw").select("product_name", "category").distinct()
    return pairs.select("product_name", "category", normalize_text("product_name").alias("product_name_norm"),
                        normalize_text("category").alias("category_norm"))


def report_medical_rules(spark: SparkSession, rules: DataFrame, path: str) -> None:
    write_report(spark, [r.asDict() for r in rules.collect()], path)


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

# Every pair of provinces compared.
MEDICAL_RESOURCE_EQUITY_SQL = """
WITH typed AS (
  SELECT TRY_CAST(trim(year) AS INTEGER) AS year, province, TRY_CAST(trim(permanent_population) AS BIGINT) AS people,
         TRY_CAST(trim(medical_health_beds) AS BIGINT) AS beds, TRY_CAST(trim(licensed_assistant_physicians) AS BIGINT) AS physicians,
         TRY_CAST(trim(registered_nurses) AS BIGINT) AS nurses
  FROM medical_raw WHERE province IS NOT NULL AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 2014 AND 2023),
panel AS (SELECT year, province, max(people) AS people, max(beds) AS beds, max(physicians) AS physicians, max(nurses) AS nurses
          FROM typed GROUP BY year, province),
held AS (SELECT * FROM (UNPIVOT panel ON beds, physicians, nurses INTO NAME resource VALUE amount) WHERE people > 0 AND amount >= 0),
totals AS (SELECT year, resource, count(*) AS provinces, sum(amount)::DOUBLE AS amount, sum(people)::DOUBLE AS people FROM held GROUP BY ALL),
gaps AS (SELECT a.year, a.resource, sum(abs(a.amount::DOUBLE * b.people - b.amount::DOUBLE * a.people)) AS gap
         FROM held a JOIN held b USING (year, resource) GROUP BY ALL)
SELECT year, resource, provinces, 1000 * amount / people AS per_1000,
       CASE WHEN amount > 0 THEN gap / (2 * amount * people) END AS gini
FROM totals JOIN gaps USING (year, resource)
"""

ADD_RATES_SQL = """
WITH c AS (SELECT record_id, year,
  TRY_CAST(trim(medical_health_beds) AS BIGINT) AS beds, TRY_CAST(trim(permanent_population) AS BIGINT) AS pop,
  TRY_CAST(trim(licensed_assistant_physicians) AS BIGINT) AS doc, TRY_CAST(trim(registered_nurses) AS BIGINT) AS nur,
  TRY_CAST(trim(medical_health_institutions) AS BIGINT) AS inst, TRY_CAST(trim(hospital_beds) AS BIGINT) AS hb,
  TRY_CAST(trim(primary_healthcare_institutions) AS BIGINT) AS prim
  FROM medical_raw WHERE record_id IS NOT NULL AND year IS NOT NULL)
SELECT record_id, year,
  round_even(beds / nullif(pop, 0) * 1000, 4) AS beds_per_1000,
  round_even(doc / nullif(pop, 0) * 1000, 4) AS physicians_per_1000,
  round_even(nur / nullif(pop, 0) * 1000, 4) AS nurses_per_1000,
  round_even(inst / nullif(pop, 0) * 10000, 4) AS institutions_per_10000,
  round_even(hb / nullif(beds, 0), 4) AS hospital_beds_share,
  round_even(prim / nullif(inst, 0), 4) AS primary_institution_share
FROM c
"""

BUILD_KEYS_SQL = """
SELECT DISTINCT province_code, year, 'CN-' || province_code || '-' || trim(year) AS panel_id
FROM medical_raw WHERE year IS NOT NULL
"""

COMPLETE_PANEL_SQL = """
WITH p AS (SELECT DISTINCT province FROM medical_raw WHERE province IS NOT NULL),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2014, 2024))
SELECT p.province, y.year,
       (SELECT count(*) FROM medical_raw m WHERE m.province = p.province AND trim(m.year) = CAST(y.year AS VARCHAR)) AS raw_rows
FROM p, y
"""

FIND_UNMATCHED_METRICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT province, '{c}' AS metric FROM medical_raw WHERE province IS NOT NULL GROUP BY province
    HAVING NOT bool_or(coalesce(regexp_matches(trim({c}), '^[+-]?[0-9]+$'), false))""" for c in MEDICAL_COUNTS)

MAP_PROVINCE_CODES_SQL = """
WITH c AS (SELECT province, min(province_code) AS code, count(DISTINCT province_code) > 1 AS conflict
           FROM medical_raw WHERE province IS NOT NULL GROUP BY province)
SELECT m.province, c.code, coalesce(c.conflict, false) AS conflict FROM medical_raw m LEFT JOIN c ON m.province = c.province
"""

PREVIEW_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY province NULLS FIRST, year NULLS FIRST, record_id NULLS FIRST,
         province_code NULLS FIRST, medical_health_institutions NULLS FIRST, hospitals NULLS FIRST,
         primary_healthcare_institutions NULLS FIRST, specialized_public_health_institutions NULLS FIRST,
         medical_health_beds NULLS FIRST, hospital_beds NULLS FIRST, primary_healthcare_beds NULLS FIRST,
         health_technicians NULLS FIRST, licensed_assistant_physicians NULLS FIRST, registered_nurses NULLS FIRST,
         permanent_population NULLS FIRST, beds_per_1000_people NULLS FIRST, physicians_per_1000_people NULLS FIRST,
         nurses_per_1000_people NULLS FIRST, institutions_per_10000_people NULLS FIRST, hospital_beds_share NULLS FIRST,
         primary_institution_share NULLS FIRST, source NULLS FIRST, update_date NULLS FIRST) AS INTEGER) AS position,
       province, year, record_id, count(*) OVER () AS total
FROM medical_raw ORDER BY position LIMIT 10
"""

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS blanks,
       count(*) FILTER (WHERE trim({c}) <> '' AND trim({c}) IN ('--', '-', '...', 'NaN', '无法确认')) AS placeholders,
       count(*) AS total FROM weather_raw""" for c in WEATHER_COLUMNS)

VALUE_DISTRIBUTION_SQL = """
SELECT 'industry_type' AS column_name, industry_type AS value, count(*) AS n FROM product_raw GROUP BY industry_type
UNION ALL SELECT 'category', category, count(*) FROM product_raw GROUP BY category
UNION ALL SELECT 'status', status, count(*) FROM product_raw GROUP BY status
"""

PARSE_NUMBERS_SQL = """
WITH t AS (SELECT DISTINCT indicator_value FROM indicator_raw),
c AS (SELECT indicator_value, trim(regexp_replace(regexp_replace(trim(indicator_value), '[,，]', '', 'g'), '[%％‰]$', '')) AS s FROM t)
SELECT indicator_value, CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                             THEN TRY_CAST(s AS DECIMAL(38, 10)) END AS value FROM c
"""

KEEP_LAST_INDICATOR_SQL = """
SELECT year, category, indicator_name, source_url, indicator_value, retrieved_date FROM (
  SELECT *, row_number() OVER (PARTITION BY year, category, indicator_name, source_url
            ORDER BY retrieved_date DESC NULLS LAST, indicator_value DESC NULLS LAST, unit DESC NULLS LAST) AS rn
  FROM indicator_raw) WHERE rn = 1
"""

NORMALIZE_REGISTRY_TEXT_SQL = """
SELECT DISTINCT product_name, category,
       trim(regexp_replace(product_name, '[\\s\\x{3000}]+', ' ', 'g')) AS product_name_norm,
       trim(regexp_replace(category, '[\\s\\x{3000}]+', ' ', 'g')) AS category_norm
FROM product_raw
"""

SCALE_UNITS_SQL = """
WITH d AS (SELECT DISTINCT hospital_beds FROM medical_raw),
t AS (SELECT hospital_beds, replace(trim(hospital_beds), ',', '') AS s FROM d)
SELECT hospital_beds,
  CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(round_even(CAST(s AS DECIMAL(38, 10)), 0) AS BIGINT) END AS value,
  (hospital_beds IS NULL OR s IN ('', '-', '--', '...') OR regexp_matches(s, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')) AS ok
FROM t
"""

NORMALIZE_DATES_SQL = """
WITH d AS (SELECT DISTINCT approval_date, trim(approval_date) AS t FROM product_raw),
p AS (SELECT approval_date, CASE
    WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_matches(t, '^[0-9]{8}$') THEN try_strptime(t, '%Y%m%d')
    WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}$') THEN try_strptime(t || '-1', '%Y-%m-%d')
    WHEN regexp_matches(t, '^[0-9]{4}$') THEN try_strptime(t || '-1-1', '%Y-%m-%d') END AS d FROM d)
SELECT approval_date, CASE WHEN year(d) BETWEEN 1900 AND year(current_date) + 5 THEN CAST(d AS DATE) END AS approval_day FROM p
"""

VALIDATE_MEDICAL_PANEL_SQL = """
WITH c AS (SELECT *, TRY_CAST(trim(year) AS INTEGER) AS y FROM medical_raw
           WHERE NOT (record_id IS NULL AND year IS NULL AND province IS NULL)
             AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 2014 AND 2023),
ids AS (SELECT record_id, count(*) AS n FROM c WHERE record_id IS NOT NULL GROUP BY record_id)
SELECT 'unique_ids' AS rule, CAST(coalesce((SELECT sum(n) FROM ids WHERE n > 1), 0) AS BIGINT) AS value
UNION ALL SELECT 'negative_counts', count(*) FROM c WHERE
  coalesce(TRY_CAST(trim(medical_health_institutions) AS BIGINT) < 0, false) OR coalesce(TRY_CAST(trim(hospitals) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(primary_healthcare_institutions) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(specialized_public_health_institutions) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(medical_health_beds) AS BIGINT) < 0, false) OR coalesce(TRY_CAST(trim(hospital_beds) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(primary_healthcare_beds) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(health_technicians) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(licensed_assistant_physicians) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(registered_nurses) AS BIGINT) < 0, false)
  OR coalesce(TRY_CAST(trim(permanent_population) AS BIGINT) < 0, false)
UNION ALL SELECT 'share_range', count(*) FROM c WHERE
  coalesce(TRY_CAST(trim(hospital_beds_share) AS DOUBLE) NOT BETWEEN 0 AND 1, false)
  OR coalesce(TRY_CAST(trim(primary_institution_share) AS DOUBLE) NOT BETWEEN 0 AND 1, false)
UNION ALL SELECT 'provinces', count(DISTINCT province) FROM c
UNION ALL SELECT 'years', count(DISTINCT y) FROM c
"""
