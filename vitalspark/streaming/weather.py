"""Streaming weather jobs over a landing folder of hourly readings (files arrive in
``retrieved_at`` order; individual rows may be weeks late)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalspark.functions.dates import month_key
from vitalspark.functions.numbers import finite_or_null, round_half_even
from vitalspark.plans.weather import (
    EXACT, HOURLY_LATEST_READING_SQL, MEASURES, WEATHER_COLLECT_MONTHLY_SQL, latest_readings,
)
from vitalspark.streaming.sinks import read_keyed, read_landing, start_keyed

HOURLY_SCHEMA = T.StructType([
    T.StructField("record_time", T.TimestampNTZType()), T.StructField("region", T.StringType()),
    T.StructField("representative_station", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()), T.StructField("precipitation", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()), T.StructField("source", T.StringType()),
    T.StructField("retrieved_at", T.TimestampType()),
])


def monthly_state(stream: DataFrame) -> DataFrame:
    """Running per (region, month) sums and counts of finite values.  No watermark: a reading
    counts however late it arrives, and the state holds one row per region-month."""
    aggs = []
    for c in MEASURES:
        v = finite_or_null(c).cast(EXACT)
        aggs += [F.sum(v).alias(f"sum_{c}"), F.count(v).alias(f"n_{c}")]
    aggs.append(F.count(F.lit(1)).alias("hour_rows"))
    return stream.groupBy("region", month_key("record_time").alias("month")).agg(*aggs)


def finish_monthly(state: DataFrame) -> DataFrame:
    def mean(c, digits):
        avg = F.col(f"sum_{c}").cast("decimal(38,6)") / F.col(f"n_{c}").cast("decimal(20,0)")
        return round_half_even(F.when(F.col(f"n_{c}") > 0, avg), digits)

    return state.select(
        "region", "month", mean("temperature", 1).alias("avg_temperature"), mean("humidity", 1).alias("avg_humidity"),
        F.bround(F.when(F.col("n_precipitation") > 0, F.col("sum_precipitation")), 1).cast("double").alias("total_precipitation"),
        mean("wind_speed", 2).alias("avg_wind_speed"), F.col("hour_rows"))


def start_monthly(spark: SparkSession, landing: str, checkpoint: str, target: str,
                  available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Roll arriving hourly readings into the monthly table at ``target``."""
    state = monthly_state(read_landing(spark, landing, HOURLY_SCHEMA, files_per_trigger))
    return start_keyed(state, checkpoint, target, available_now)


def read_monthly(spark: SparkSession, target: str) -> DataFrame:
    return finish_monthly(read_keyed(spark, target, ["region", "month"]))


def start_latest(spark: SparkSession, landing: str, checkpoint: str, target: str,
                 available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest revision per station and hour in the table at ``target``, however late it arrives."""
    stream = read_landing(spark, landing, HOURLY_SCHEMA, files_per_trigger)
    cols = ["representative_station", "record_time", "region", *MEASURES, "retrieved_at"]
    return start_keyed(latest_readings(stream.select(*cols)), checkpoint, target, available_now)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed(spark, target, ["representative_station", "record_time"])


# Expected final tables (DuckDB SQL over the whole input): streams end equal to the batch jobs.
MONTHLY_STREAM_SQL = WEATHER_COLLECT_MONTHLY_SQL
LATEST_STREAM_SQL = ("SELECT representative_station, record_time, region, temperature, retrieved_at FROM ("
                     + HOURLY_LATEST_READING_SQL + ")")
