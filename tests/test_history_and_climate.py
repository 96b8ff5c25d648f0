"""Catalogue history, back-office lists, heat waves and climate links on hand-built rows."""

import datetime as dt
import math

import numpy as np
import pytest

from vitalspark.plans import back_office, climate
from vitalspark.plans.warehouse import clean_health_stats, clean_weather
from vitalspark.sources.raw import read_raw_table


def test_history_restarts_after_a_delete(spark):
    def at(day):
        return dt.datetime(2024, 1, day)

    entry = "resource_name string, resource_status string, security_level string, record_count bigint"
    resources = spark.createDataFrame([(1, "a", "s", "l", 5), (2, "b", None, None, None)], f"resource_id bigint, {entry}")
    changes = spark.createDataFrame([
        (1, 1, "update", at(2), None, "t", None, None), (2, 1, "delete", at(3), "lost", None, None, None), (3, 1, "insert", at(4), None, None, "m", None),
        (4, 1, "update", at(4), "c", None, None, 7), (9, 1, "update", at(2), None, "t", None, None), (5, 3, "delete", at(1), None, None, None, None),
        (6, 3, "update", at(1), "n", None, None, None)], f"change_id bigint, resource_id bigint, op string, changed_at timestamp, {entry}")
    rows = {(r.resource_id, r.version): tuple(r)[2:] for r in back_office.replay_changes(resources, changes).collect()}
    assert rows == {
        (1, 0): (None, at(2), "a", "s", "l", 5), (1, 1): (at(2), at(3), "a", "t", "l", 5), (1, 2): (at(4), at(4), None, None, "m", None),
        (1, 3): (at(4), None, "c", None, "m", 7), (2, 0): (None, None, "b", None, None, None), (3, 1): (at(1), None, "n", None, None, None)}


def test_positions_have_no_gaps_in_a_very_long_list(spark):
    items = [("long", i, f"n{i}", dt.datetime(2024, 1, 1 + i % 9) if i % 5 else None) for i in range(3000)] + [("short", 1, "x", None), ("short", 0, "y", None)]
    rows = back_office.number_lists(spark.createDataFrame(items, "list string, item_id bigint, name string, updated timestamp")).collect()
    for name in ("long", "short"):
        expected = sorted((i for i in items if i[0] == name), key=lambda i: (i[3] is None, -(i[3] or dt.datetime(1970, 1, 2)).timestamp(), i[1]))
        found = sorted((r for r in rows if r.list == name), key=lambda r: r.position)
        assert [r.item_id for r in found] == [i[1] for i in expected] and [r.position for r in found] == list(range(1, len(expected) + 1))


def test_heatwaves_need_latest_plausible_readings(spark):
    def reading(day, temperature, station="s", arrival=1, region="r", month=12):
        return station, dt.datetime(2023, month, 1) + dt.timedelta(days=day, hours=14), region, dt.datetime(2024, 6, arrival), temperature

    days = [reading(d, 36.0) for d in (29, 30, 31, 32)]                                    # over the new year
    days += [reading(d, 35.0, month=7) for d in (0, 1, 3, 4)] + [reading(2, 34.9, month=7)]  # interrupted
    days += [reading(d, 40.0, "t", region="q") for d in (0, 1, 2)] + [reading(1, None, "t", 2, "q")]  # revised away
    days += [reading(d, 38.0, "u", region="p") for d in (0, 1, 2)] + [reading(2, 99.0, "v", region="p"), reading(3, math.inf, "v", region="p")]
    frame = spark.createDataFrame(days * 2, "representative_station string, record_time timestamp, region string, retrieved_at timestamp, temperature double")
    found = {tuple(r) for r in climate.find_heatwaves(climate.daily_maxima(frame)).collect()}
    assert found == {("r", dt.date(2023, 12, 30), dt.date(2024, 1, 2), 4, 36.0), ("p", dt.date(2023, 12, 1), dt.date(2023, 12, 3), 3, 38.0)}


def test_climate_link_equals_numpy(spark, sf001):
    health = clean_health_stats(read_raw_table(spark, sf001, "indicator_raw")).toPandas()
    weather = clean_weather(read_raw_table(spark, sf001, "weather_raw")).toPandas()
    means: dict = {}
    for region, day, value in zip(weather.region, weather.record_date, weather.temperature):
        if value is not None and not math.isnan(value):
            means.setdefault((region, day.year), []).append(value)
    pairs: dict = {}
    for name, category, year, value in zip(health.indicator_name, health.category, health.year, health.indicator_value):
        if value is not None and not math.isnan(value) and (category, year) in means:
            pairs.setdefault(name, []).append((value, np.mean(means[category, year])))
    found = {r.indicator_name: r for r in climate.climate_health_link(spark, sf001).collect()}
    assert {name: r.region_years for name, r in found.items()} == {name: len(values) for name, values in pairs.items()} and pairs
    for name, values in pairs.items():
        left, right = np.array(values).T
        expected = None if len(values) < 3 or np.ptp(left) == 0 or np.ptp(right) == 0 else np.corrcoef(left, right)[0, 1]
        assert found[name].temperature_correlation == (None if expected is None else pytest.approx(expected, abs=1e-9))


def test_climate_link_without_variation(spark):
    indicators = spark.createDataFrame([(n, c, 2020, v) for n, values in {"flat": [1.0] * 3, "few": [1.0, 2.0], "up": [1.0, 2.0, 3.0]}.items()
                                        for c, v in zip("abc", values)], "indicator_name string, category string, year int, indicator_value double")
    weather = spark.createDataFrame([(c, dt.date(2020, 1, 1), t) for c, t in [("a", 1.0), ("b", 2.0), ("c", 3.0), ("c", math.nan), ("d", math.nan)]],
                                    "region string, record_date date, temperature double")
    found = {r.indicator_name: (r.region_years, r.temperature_correlation) for r in climate.link_with_temperature(indicators, weather).collect()}
    assert found == {"flat": (3, None), "few": (2, None), "up": (3, pytest.approx(1.0))}
