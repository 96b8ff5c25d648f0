"""Raw table registration, resumed change feeds and chart series on small folders of tables."""

import os

from pyspark.sql import functions as F

from vitalspark.plans import catalog, dashboard
from vitalspark.plans.collection import register_raw_tables
from vitalspark.tables import load, table_path


def test_folders_of_the_same_name_get_their_own_raw_tables(spark, sf001, tmp_path):
    copy = str(tmp_path / os.path.basename(sf001))
    for name in ["medical_raw", "indicator_raw", "product_raw", "weather_raw", "articles_raw"]:
        load(spark, sf001, name).limit(7).write.parquet(table_path(copy, name))
    whole = {r.table_name: r.rows for r in register_raw_tables(spark, sf001).collect()}
    assert whole["articles_raw"] == load(spark, sf001, "articles_raw").count() > 7
    for _ in range(2):
        assert {r.rows for r in register_raw_tables(spark, copy, "raw_copy").collect()} == {7}
    assert {r.rows for r in register_raw_tables(spark, copy).collect()} == {7}
    table = spark.table("raw_copy.articles_raw")
    assert table.columns == load(spark, copy, "articles_raw").columns
    assert {kind for _, kind in table.dtypes} == {"string"}


def test_a_longer_feed_resumes_where_the_last_run_stopped(spark, sf001, tmp_path):
    base = load(spark, sf001, "data_resource")
    feed = load(spark, sf001, "resource_changes")
    middle = feed.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    for name, part in [("short", feed.where(F.col("change_id") <= middle)), ("long", feed)]:
        base.write.parquet(table_path(str(tmp_path / name), "data_resource"))
        part.write.parquet(table_path(str(tmp_path / name), "resource_changes"))
    store = str(tmp_path / "store")
    catalog.catalog_change_merge(spark, str(tmp_path / "short"), store)
    resumed = catalog.catalog_change_merge(spark, str(tmp_path / "long"), store)
    at_once = catalog.catalog_change_merge(spark, str(tmp_path / "long"), str(tmp_path / "other"))
    assert resumed.exceptAll(at_once).isEmpty() and at_once.exceptAll(resumed).isEmpty()
    kept = spark.read.parquet(f"{store}/changes").count()
    again = catalog.catalog_change_merge(spark, str(tmp_path / "long"), store)
    assert spark.read.parquet(f"{store}/changes").count() == kept == feed.distinct().count()
    assert again.exceptAll(at_once).isEmpty() and at_once.exceptAll(again).isEmpty()


def test_chart_lines_keep_order_and_empty_charts(spark):
    chart = spark.createDataFrame([("b", 1, 5), ("a", 2, None), ("c", 1, 7)], "name string, sort int, n bigint")
    row, = dashboard.chart_lines(chart, "demo", "name", ["n"], [F.col("sort"), F.col("name")]).collect()
    assert tuple(row) == ("demo", "n", ["b", "c", "a"], [5, 7, None])
    row, = dashboard.chart_lines(chart.where("false"), "demo", "name", ["n"], [F.col("name")]).collect()
    assert (row.labels, row["values"]) == ([], [])


def test_dashboard_series_hold_every_chart_row(spark, sf001):
    rows = {(r.chart, r.series): (r.labels, r["values"]) for r in dashboard.dashboard_series(spark, sf001).collect()}
    assert len(rows) == 9
    regions, beds = rows["medical_resources", "beds"]
    assert regions == sorted(regions)
    assert dict(zip(regions, beds)) == {r.region: r.beds for r in dashboard.medical_resources_chart(spark, sf001).collect()}
    assert rows["institution_type", "value"][0] == ["医院", "基层医疗卫生机构", "专业公共卫生机构"]
    shown = catalog.resource_category_counts(spark, sf001).collect()
    assert rows["resource_category", "value"] == ([r.name for r in shown], [r.value for r in shown])
