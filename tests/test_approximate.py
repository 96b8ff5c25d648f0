"""Approximate queries stay within their stated error bounds against exact brute-force answers."""

import math
import os

from pyspark.sql import functions as F

from vitalspark.functions.dates import extract_date
from vitalspark.functions.numbers import finite_or_null
from vitalspark.plans import articles, weather


def test_distinct_publishers_within_bound(spark, sf001):
    got = {(r.month, r.content_type): r.approx_sources for r in articles.approx_sources_per_month(spark, sf001).collect()}
    a = (spark.read.parquet(os.path.join(sf001, "articles_raw.parquet")).filter(F.col("status") == "published")
         .withColumn("d", extract_date("publish_date")).filter(F.col("d") != ""))
    exact = {(r.m, r.content_type): r.n for r in
             a.groupBy(F.substring("d", 1, 7).alias("m"), "content_type").agg(F.countDistinct("source").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 100 else 2), (k, got[k], n)


def test_temperature_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.region: r for r in weather.approx_temperature_quantiles(spark, sf001).collect()}
    h = spark.read.parquet(os.path.join(sf001, "weather_hourly.parquet")).select("region", finite_or_null("temperature").alias("t"))
    values = {}
    for r in h.collect():
        values.setdefault(r.region, []).append(r.t)
    for region, vals in values.items():
        finite = sorted(v for v in vals if v is not None)
        row = got[region]
        assert row.n == len(finite)
        if not finite:
            assert row.p50 is None and row.p90 is None and row.p99 is None
            continue
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in finite if x < v)
            hi = sum(1 for x in finite if x <= v)
            target = q * len(finite)
            assert lo - 0.01 * len(finite) - 1 <= target <= hi + 0.01 * len(finite) + 1, (region, q, v)


def test_top_publishers_threshold(spark, sf001):
    got = {r.source: r.approx_count for r in articles.approx_top_publishers(spark, sf001).collect()}
    a = spark.read.parquet(os.path.join(sf001, "articles_raw.parquet")).filter(F.col("source").isNotNull())
    n = a.count()
    exact = {r.source: r["count"] for r in a.groupBy("source").count().collect()}
    for s, c in exact.items():
        if c >= 0.02 * n:
            assert s in got
        if c < 0.01 * n:
            assert s not in got
    assert all(math.fabs(got[s] - exact[s]) <= 0.005 * n for s in got)
