"""Layers keep every run, and tables built batch by batch show the newest state of each key."""

from vitalspark.plans.layers import newest_rows, read_layer, write_layer
from vitalspark.plans.weather import WeatherIncremental
from vitalspark.session import fresh_path
from vitalspark.sources.raw import WEATHER_COLUMNS


def test_the_last_run_is_current_even_if_empty_or_of_other_columns(spark):
    path = fresh_path(spark, "tests", "layer")
    first = write_layer(spark.createDataFrame([(1,), (2,)], "n int"), path)
    assert write_layer(spark.createDataFrame([("a", None)], "s string, n int"), path).columns == ["s", "n"]
    assert [tuple(r) for r in read_layer(spark, path).collect()] == [("a", None)]
    write_layer(spark.createDataFrame([], "n int"), path)
    assert read_layer(spark, path).columns == ["n"] and read_layer(spark, path).isEmpty()
    assert sorted(r.n for r in first.collect()) == [1, 2]


def test_newest_state_of_each_key(spark):
    states = spark.createDataFrame([("a", 1, 1), ("a", None, 2), ("a", None, 2), (None, 3, 1), (None, 4, 2)], "k string, v int, batch int")
    assert sorted(((r.k, r.v) for r in newest_rows(states, ["k"], "batch").collect()), key=str) == [("a", None), (None, 4)]


def test_a_weather_batch_counts_once_and_leaves_other_quarters(spark):
    # Made-up readings: two batches that meet in one quarter.
    def batch(*days):
        values = [{"record_date": day, "region": "甲", "temperature": t} for day, t in days]
        return spark.createDataFrame([tuple(v.get(c, "1") for c in WEATHER_COLUMNS) for v in values],
                                     ", ".join(f"{c} string" for c in WEATHER_COLUMNS))

    store = WeatherIncremental(spark, fresh_path(spark, "tests", "weather"))
    early, late = batch(("2020-01-01", "10"), ("2020-05-01", "20")), batch(("2020-01-01", "10"), ("2020-01-02", "30"))
    assert store.add_batch(early, "early") and store.add_batch(late, "late")
    expected = [("2020-Q1", 20.0, 2), ("2020-Q2", 20.0, 1)]
    for _ in range(2):
        assert sorted((r.record_quarter, r.avg_temperature, r.record_days) for r in store.summary().collect()) == expected
        assert not store.add_batch(late, "late")
