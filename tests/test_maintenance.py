"""Generic catalogue and lookup operators on hand-built rows."""

import json

from pyspark.sql import functions as F

from vitalspark.operators.catalog import update_by_key, upsert_rows
from vitalspark.operators.lookups import assign_by_range, map_codes
from vitalspark.operators.rules import fill_defaults, union_sources
from vitalspark.sources.raw import read_json_snapshots


def test_update_and_upsert(spark):
    t = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, name string, url string")
    ch = spark.createDataFrame([(2, None, "y2"), (3, "c", "z")], "id long, name string, url string")
    assert sorted(tuple(r) for r in update_by_key(t, ch, "id").collect()) == [(1, "a", "x"), (2, "b", "y2")]
    up = upsert_rows(t, ch.filter("id = 3").unionByName(spark.createDataFrame([(1, "A", "X")], t.schema)), "id", ["name"])
    assert sorted(tuple(r) for r in up.collect()) == [(1, "A", "x"), (2, "b", "y"), (3, "c", "z")]


def test_ranges_codes_defaults_union(spark):
    rows = spark.createDataFrame([(1,), (13,), (50,)], "n int")
    ranges = spark.createDataFrame([(1, 12, "成都"), (13, 13, "自贡")], "lo int, hi int, region string")
    assert sorted((r.n, r.region) for r in assign_by_range(rows, "n", ranges).collect()) == [(1, "成都"), (13, "自贡"), (50, None)]
    codes = spark.createDataFrame([("北京市", "110000")], "province string, code string")
    df = spark.createDataFrame([("北京市",), ("未知",)], "province string")
    got = sorted(tuple(r) for r in map_codes(df, "province", codes, "province", "code", "code", "无法确认").collect())
    assert got == [("北京市", "110000"), ("未知", "无法确认")]
    d = spark.createDataFrame([("", "东"), (None, None), ("西", "南")], "region string, area string")
    assert [r.category for r in fill_defaults(d, {"category": ["region", "area", "全国"]}).collect()] == ["东", "全国", "西"]
    u = union_sources([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2, "x")], "a int, b string")])
    assert sorted((r.a, r.b, r.source_rank) for r in u.collect()) == [(1, None, 0), (2, "x", 1)]


def test_json_snapshot_reader(spark, tmp_path):
    (tmp_path / "s1.json").write_text(json.dumps({"source_url": "u", "data": [{"province": "甲"}, {"province": "乙"}]},
                                                 ensure_ascii=False), encoding="utf-8")
    df = read_json_snapshots(spark, str(tmp_path), "source_url string, data array<struct<province: string>>", "data")
    assert sorted((r._position, r.province) for r in df.collect()) == [(0, "甲"), (1, "乙")]
