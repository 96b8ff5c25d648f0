"""Weather jobs over hourly station readings and raw daily rows.

Hourly readings arrive out of order (some days to weeks late) and may be revised
(same station and hour, later arrival); ``retrieved_at`` is the arrival instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.dates import iso_date_or_month, month_key, quarter_key
from vitalspark.functions.numbers import finite_or_null, round_half_even
from vitalspark.operators.dedup import least_row_per_key
from vitalspark.plans import warehouse
from vitalspark.plans.layers import newest_rows, write_layer, write_report
from vitalspark.session import cut_lineage, fresh_path, job_path
from vitalspark.sources.raw import WEATHER_COLUMNS, read_raw_table
from vitalspark.tables import load, read_if_present

MEASURES = ["temperature", "humidity", "precipitation", "wind_speed"]
EXPECTED_TIMEZONE = "Asia/Shanghai"


def hourly(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, tables_dir, "weather_hourly", columns)


# --------------------------------------------------------------------------- operators


def measure_order() -> list:
    """Tie-break among revisions with the same arrival: greatest temperature, then humidity,
    precipitation and wind speed, NULL and NaN lowest."""
    keys = []
    for c in MEASURES:
        v = F.col(c)
        valid = v.isNotNull() & ~F.isnan(v)
        keys += [valid, F.when(valid, v)]
    return keys


def latest_readings(df: DataFrame) -> DataFrame:
    """One row per (station, hour): the latest arrival; among equal arrivals the greatest valid
    temperature (NULL and NaN lowest), then the other measures the same way."""
    order = F.struct(F.col("retrieved_at"), *measure_order())
    payload = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy("representative_station", "record_time").agg(F.max_by(payload, order).alias("_r"))
            .select("_r.*"))


EXACT = "decimal(24,6)"


def exact(c) -> F.Column:
    """Finite readings as exact decimals, so means are rounded half-even on their true value."""
    return finite_or_null(c).cast(EXACT)


def monthly_aggregates() -> list:
    """Monthly measures over finite values only; no valid value gives NULL.  Means are taken
    in exact decimal arithmetic (independent of summation order across tasks), then rounded half
    to even; totals are rounded half to even as exact decimals."""
    return [
        round_half_even(F.avg(exact("temperature")), 1).alias("avg_temperature"),
        round_half_even(F.avg(exact("humidity")), 1).alias("avg_humidity"),
        F.bround(F.sum(exact("precipitation")), 1).cast("double").alias("total_precipitation"),
        round_half_even(F.avg(exact("wind_speed")), 2).alias("avg_wind_speed"),
        F.count(F.lit(1)).alias("hour_rows"),
    ]


def roll_monthly(df: DataFrame) -> DataFrame:
    """Hourly rows -> one row per (region, local month)."""
    return df.groupBy("region", month_key("record_time").alias("month")).agg(*monthly_aggregates())


def invalid_reading() -> F.Column:
    """A measure missing or not finite, or temperature outside +/-50, humidity outside 0-100,
    negative rain or wind."""
    bad = None
    for c in MEASURES:
        v = F.col(c)
        t = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        bad = t if bad is None else bad | t
    t, h = F.col("temperature"), F.col("humidity")
    return F.coalesce(bad | (t < -50) | (t > 50) | (h < 0) | (h > 100)
                      | (F.col("precipitation") < 0) | (F.col("wind_speed") < 0), F.lit(True))


def quality_by_region(df: DataFrame) -> DataFrame:
    return df.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.countDistinct("representative_station", "record_time")).alias("duplicate_hours"),
        F.count_if(invalid_reading()).alias("invalid"),
        F.countDistinct(month_key("record_time")).alias("months"))


def explode_hourly(payloads: DataFrame) -> DataFrame:
    """Weather API payloads (station, parallel arrays ``time``, ``temperature_2m``,
    ``relative_humidity_2m``, ``precipitation``, ``wind_speed_10m``) -> one row per hour.
    Payloads whose arrays are missing or differ in length are not exploded."""
    ok = check_payloads(payloads).filter("ok").drop("ok", "error")
    zipped = F.arrays_zip(F.col("hourly.time").alias("record_time"),
                          F.col("hourly.temperature_2m").alias("temperature"),
                          F.col("hourly.relative_humidity_2m").alias("humidity"),
                          F.col("hourly.precipitation").alias("precipitation"),
                          F.col("hourly.wind_speed_10m").alias("wind_speed"))
    return ok.select("representative_station", F.inline(zipped))


def check_payloads(payloads: DataFrame, timezone: str = EXPECTED_TIMEZONE) -> DataFrame:
    """Add ``ok`` and ``error`` (the first failing test: missing_array, length_mismatch, timezone)."""
    arrays = ["time", "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]
    missing = None
    for a in arrays:
        t = F.col(f"hourly.{a}").isNull()
        missing = t if missing is None else missing | t
    sizes = [F.size(F.col(f"hourly.{a}")) for a in arrays]
    mismatch = None
    for s in sizes[1:]:
        t = s != sizes[0]
        mismatch = t if mismatch is None else mismatch | t
    error = (F.when(F.col("hourly").isNull() | missing, "missing_array").when(mismatch, "length_mismatch")
             .when(~F.coalesce(F.col("timezone") == timezone, F.lit(False)), "timezone"))
    return payloads.withColumn("error", error).withColumn("ok", F.col("error").isNull())


# --------------------------------------------------------------------------- jobs


def null_non_finite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings with NaN and infinite measures set to NULL; everything else unchanged."""
    df = hourly(spark, tables_dir)
    return df.select(*[finite_or_null(c).alias(c) if c in MEASURES else F.col(c) for c in df.columns])


def hourly_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per station and hour: the latest revision by arrival time."""
    cols = ["representative_station", "record_time", "region", *MEASURES, "retrieved_at"]
    return latest_readings(hourly(spark, tables_dir, cols)).select(*cols)


def weather_collect_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings rolled into monthly region rows; writes the monthly table and a quality
    report (totals, per-region counts, invalid rows)."""
    df = hourly(spark, tables_dir, ["region", "representative_station", "record_time", *MEASURES])
    monthly = write_layer(roll_monthly(df), job_path(spark, "weather", "monthly"))
    write_layer(quality_by_region(df), job_path(spark, "weather", "quality_by_region"))
    totals = df.agg(F.count(F.lit(1)).alias("hourly_rows"), F.count_if(invalid_reading()).alias("invalid_rows")).first()
    write_report(spark, {"hourly_rows": totals.hourly_rows, "invalid_rows": totals.invalid_rows,
                         "monthly_rows": monthly.count()}, job_path(spark, "weather", "report"))
    return monthly


def weather_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: rows, duplicate station-hours, invalid rows and months covered."""
    return quality_by_region(hourly(spark, tables_dir, ["region", "representative_station", "record_time", *MEASURES]))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of finite hourly temperatures per region (mergeable sketches,
    rank error about n / accuracy)."""
    t = finite_or_null("temperature")
    q = F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy)
    return (hourly(spark, tables_dir, ["region", "temperature"]).groupBy("region")
            .agg(q.alias("_q"), F.count(t).alias("n"))
            .select("region", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "n"))


def add_period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and quarter labels of each distinct daily date text (real days or months only)."""
    dates = read_raw_table(spark, tables_dir, "weather_raw", WEATHER_COLUMNS).select("record_date").distinct()
    day = iso_date_or_month(F.col("record_date"), trim=True)
    return (dates.withColumn("_d", day).filter(F.col("_d").isNotNull())
            .select("record_date", month_key("_d").alias("month"), quarter_key("_d").alias("quarter")))


# --------------------------------------------------------------------------- incremental warehouse


class WeatherIncremental:
    """Cleaned daily weather and its quarterly summary, maintained batch by batch.

    A batch appends its valid rows, partitioned by quarter, then a new state of the summary of
    the quarters it touches.  Per date and region the least raw row wins, so repeated rows
    change nothing.  Summary rows carry the name of their batch: a batch found there is
    skipped, and one interrupted before that simply runs again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path, self.summary_path = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/summary"

    def add_batch(self, raw: DataFrame, batch_id: str) -> bool:
        """Add raw rows; False if the batch was added before."""
        states = read_if_present(self.spark, self.summary_path)
        last = None if states is None else states.agg(F.max("batch"), F.max(F.col("batch_id") == batch_id)).first()
        if last and last[1]:
            return False
        quarter = quarter_key(iso_date_or_month(F.col("record_date"), trim=True))
        new = cut_lineage(warehouse.valid_weather(raw.select(*WEATHER_COLUMNS)).withColumn("record_quarter", quarter))
        new.repartition("record_quarter").write.mode("append").partitionBy("record_quarter").parquet(self.rows_path)
        touched = [r.record_quarter for r in new.select("record_quarter").distinct().collect()]
        summary = warehouse.summarize_weather(self.cleaned(touched))
        (summary.withColumns({"batch": F.lit((last and last[0] or 0) + 1), "batch_id": F.lit(batch_id)})
         .write.mode("append").parquet(self.summary_path))
        return True

    def cleaned(self, quarters: list[str] | None = None) -> DataFrame:
        """Typed daily rows, one per date and region, of all or only some quarters."""
        columns = ", ".join(f"{c} string" for c in [*WEATHER_COLUMNS, "record_quarter"])
        rows = self.spark.read.schema(columns).parquet(self.rows_path)
        if quarters is not None:
            rows = rows.where(F.col("record_quarter").isin(quarters))
        day = iso_date_or_month(F.col("record_date"), trim=True)
        return warehouse.typed_weather(least_row_per_key(rows.select(*WEATHER_COLUMNS), [day.alias("day"), "region"]))

    def summary(self) -> DataFrame:
        return newest_rows(self.spark.read.parquet(self.summary_path).drop("batch_id"), ["record_quarter", "region"], "batch")


def weather_incremental_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None,
                                  batches: int = 3) -> DataFrame:
    """Raw daily weather arriving in ``batches`` batches of consecutive years (as daily files
    arrive), each refreshing only the quarters it touches; the result equals the one-shot
    warehouse over all rows, and re-adding a committed batch changes nothing."""
    raw = read_raw_table(spark, tables_dir, "weather_raw")
    store = WeatherIncremental(spark, root or fresh_path(spark, "weather", "incremental"))
    year = F.coalesce(F.regexp_extract(F.coalesce(F.col("record_date"), F.lit("")), "([0-9]{4})", 1), F.lit(""))
    years = sorted(r[0] for r in raw.select(year.alias("y")).distinct().collect())
    size = max(1, -(-len(years) // batches))
    for i in range(0, len(years), size):
        group = years[i:i + size]
        store.add_batch(raw.filter(year.isin(group)), "years-" + "-".join(y or "none" for y in group))
    return store.summary().select("record_quarter", "region", "avg_temperature", "record_days")


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

_FIN = "CASE WHEN isfinite({c}) THEN {c} END"
_DEC = "CAST(CASE WHEN isfinite({c}) THEN {c} END AS DECIMAL(24, 6))"

_TIE = ", ".join(f"({c} IS NOT NULL AND NOT isnan({c})) DESC, CASE WHEN NOT isnan({c}) THEN {c} END DESC NULLS LAST"
                 for c in MEASURES)
HOURLY_LATEST_READING_SQL = f"""
SELECT representative_station, record_time, region, temperature, humidity, precipitation, wind_speed, retrieved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY representative_station, record_time ORDER BY retrieved_at DESC, {_TIE}) AS rn
  FROM weather_hourly) WHERE rn = 1
"""

WEATHER_COLLECT_MONTHLY_SQL = f"""
SELECT region, strftime(record_time, '%Y-%m') AS month,
       round_even(CAST(avg({_DEC.format(c='temperature')}) AS DOUBLE), 1) AS avg_temperature,
       round_even(CAST(avg({_DEC.format(c='humidity')}) AS DOUBLE), 1) AS avg_humidity,
       CAST(round_even(sum({_DEC.format(c='precipitation')}), 1) AS DOUBLE) AS total_precipitation,
       round_even(CAST(avg({_DEC.format(c='wind_speed')}) AS DOUBLE), 2) AS avg_wind_speed,
       count(*) AS hour_rows
FROM weather_hourly GROUP BY 1, 2
"""

WEATHER_QUALITY_REPORT_SQL = """
SELECT region, count(*) AS rows,
       count(*) - count(DISTINCT (representative_station, record_time)) AS duplicate_hours,
       count(*) FILTER (WHERE coalesce(
          temperature IS NULL OR humidity IS NULL OR precipitation IS NULL OR wind_speed IS NULL
          OR NOT isfinite(temperature) OR NOT isfinite(humidity) OR NOT isfinite(precipitation) OR NOT isfinite(wind_speed)
          OR temperature < -50 OR temperature > 50 OR humidity < 0 OR humidity > 100
          OR precipitation < 0 OR wind_speed < 0, true)) AS invalid,
       count(DISTINCT strftime(record_time, '%Y-%m')) AS months
FROM weather_hourly GROUP BY region
"""

NULL_NON_FINITE_SQL = f"""
SELECT record_time, representative_station, {_FIN.format(c='temperature')} AS temperature,
       {_FIN.format(c='humidity')} AS humidity, {_FIN.format(c='precipitation')} AS precipitation,
       {_FIN.format(c='wind_speed')} AS wind_speed
FROM weather_hourly
"""

ADD_PERIOD_KEYS_SQL = """
WITH d AS (SELECT DISTINCT record_date, trim(record_date) AS t FROM weather_raw),
p AS (SELECT record_date, CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d')::DATE
                                WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(t || '-01', '%Y-%m-%d')::DATE END AS day
      FROM d)
SELECT record_date, strftime(day, '%Y-%m') AS month, CAST(year(day) AS VARCHAR) || '-Q' || CAST(quarter(day) AS VARCHAR) AS quarter
FROM p WHERE day IS NOT NULL
"""

INCREMENTAL_WAREHOUSE_SQL = ("SELECT record_quarter, region, avg_temperature, record_days FROM ("
                             + warehouse.WEATHER_SUMMARY_SQL + ")")
