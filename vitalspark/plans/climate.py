"""Climate and health: heat waves from hourly readings, and indicators that go with temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.plans.warehouse import clean_health_stats, clean_weather, read_raw_table
from vitalspark.tables import load

HEAT_THRESHOLD, LEAST_DAYS = 35.0, 3
#: Temperatures outside this range, in degrees Celsius, are sensor faults.
LOWEST, HIGHEST = -50, 50
LEAST_PAIRS = 3


def daily_maxima(readings: DataFrame) -> DataFrame:
    """(region, date, temperature): each region's greatest temperature of the day over its stations' latest revisions.

    Of a station's readings for one hour only those that arrived last count, even if their
    temperature is missing or impossible.
    """
    temperature = F.when(F.col("temperature").between(LOWEST, HIGHEST), F.col("temperature"))
    hour = ["representative_station", "record_time"]
    # One shuffle by station and hour serves both steps.
    by_region = (readings.select(*hour, "region", "retrieved_at", temperature.alias("temperature")).repartition(*hour)
                 .groupBy(*hour, "region").agg(F.max(F.struct("retrieved_at", "temperature")).alias("last")))
    latest = by_region.withColumn("latest", F.max("last.retrieved_at").over(Window.partitionBy(*hour))).where("last.retrieved_at = latest")
    return (latest.where("last.temperature is not null").groupBy("region", F.to_date("record_time").alias("date"))
            .agg(F.max("last.temperature").alias("temperature")))


def find_heatwaves(days: DataFrame, threshold: float = HEAT_THRESHOLD, least_days: int = LEAST_DAYS) -> DataFrame:
    """Runs of at least ``least_days`` consecutive days that reach ``threshold``.

    Within a run, the date less the day's number among the region's hot days stays the same.
    """
    number = F.row_number().over(Window.partitionBy("region").orderBy("date"))
    hot = days.where(F.col("temperature") >= threshold).withColumn("run", F.date_sub("date", number))
    return (hot.groupBy("region", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
                 F.max("temperature").alias("peak_temperature"))
            .where(F.col("days") >= least_days).drop("run"))


def heatwave_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat waves of every region: at least three days in a row at 35 degrees Celsius or more."""
    return find_heatwaves(daily_maxima(load(spark, tables_dir, "weather_hourly",
                                            ["representative_station", "record_time", "region", "retrieved_at", "temperature"])))


def link_with_temperature(indicators: DataFrame, weather: DataFrame) -> DataFrame:
    """Per indicator, the Pearson correlation of its values with the mean temperature of the same region and year.

    It is NULL for fewer than three pairs and where one side does not vary.
    """
    temperature = F.when(~F.isnan("temperature"), F.col("temperature"))
    yearly = (weather.groupBy(F.col("region").alias("category"), F.year("record_date").alias("year"))
              .agg(F.avg(temperature).alias("mean_temperature")).where("mean_temperature is not null"))
    pairs = indicators.where("indicator_value is not null").join(yearly, ["category", "year"])

    def varies(column: str) -> F.Column:
        return F.min(column) < F.max(column)

    known = (F.count(F.lit(1)) >= LEAST_PAIRS) & varies("indicator_value") & varies("mean_temperature")
    # Rounding may carry a perfect correlation past 1.
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(
        F.covar_pop("indicator_value", "mean_temperature"), F.stddev_pop("indicator_value") * F.stddev_pop("mean_temperature"))))
    return pairs.groupBy("indicator_name").agg(F.count(F.lit(1)).alias("region_years"), F.when(known, correlation).alias("temperature_correlation"))


def climate_health_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each health indicator goes with a region's yearly mean temperature, from the cleaned layers of both subjects."""
    return link_with_temperature(clean_health_stats(read_raw_table(spark, tables_dir, "indicator_raw")),
                                 clean_weather(read_raw_table(spark, tables_dir, "weather_raw")))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

HEATWAVE_SQL = """
WITH days AS (
  SELECT region, CAST(record_time AS DATE) AS day, max(temperature) AS hottest
  FROM weather_hourly h
  WHERE isfinite(temperature) AND temperature BETWEEN -50 AND 50
    AND retrieved_at = (SELECT max(retrieved_at) FROM weather_hourly l
                        WHERE l.representative_station = h.representative_station AND l.record_time = h.record_time)
  GROUP BY ALL HAVING max(temperature) >= 35),
marked AS (
  SELECT *, CASE WHEN lag(day) OVER (PARTITION BY region ORDER BY day) = day - 1 THEN 0 ELSE 1 END AS begins FROM days),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY region ORDER BY day) AS run FROM marked)
SELECT region, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, max(hottest) AS peak_temperature
FROM runs GROUP BY region, run HAVING count(*) >= 3
"""
