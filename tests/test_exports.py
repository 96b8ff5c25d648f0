"""Statistical exports as files: headers, manifests, discovery and its status."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitalspark.plans import health_stats
from vitalspark.sources.exports import read_export_files
from vitalspark.sources.registry import parse_payloads


def write(folder, **files):
    for name, content in files.items():
        path = folder / name.replace("__", ".")
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def test_header_names_may_hold_line_breaks(spark, tmp_path):
    write(tmp_path, a__csv='"指标\n名称",年份,数值\r\n"高血压\n率",2020,"1,5"\r\n')
    rows = [(r.columns, r.cells) for r in read_export_files(spark, str(tmp_path)).collect()]
    assert rows == [(["指标名称", "年份", "数值"], {"指标名称": "高血压\n率", "年份": "2020", "数值": "1,5"})]


def test_discovery_keeps_failures_apart(spark, tmp_path):
    folder = write(
        tmp_path, **{"diabetes 2020+__csv": "年份,数值\n2020,5\n2021年,--\n", "wide__csv": "地区,指标,2020年\nx,i,1\n".encode("gb18030")},
        plain__csv="年份,数值\n2020,5\n", empty__csv="\n", broken__csv=b"\xff\xff,\xff\n1,2\n", no_year__csv="指标,数值\ni,5\n",
        no_value__csv="指标,年份\ni,2020\n", blank__csv="指标,年份,数值\ni,2020,\n", manifest__csv="file\n")
    records, status = health_stats.discover_exports(spark, folder)
    found = {r.file.rsplit("/", 1)[-1]: (r.layout, r.rows, r.records, r.status) for r in status.collect()}
    assert found == {
        "diabetes 2020+.csv": ("long", 2, 1, "partial"), "wide.csv": ("wide", 1, 1, "full"), "plain.csv": ("long", 1, 0, "no_indicator"),
        "empty.csv": (None, 0, 0, "no_header"), "broken.csv": (None, 0, 0, "unreadable"), "no_year.csv": ("long", 1, 0, "no_year_column"),
        "no_value.csv": ("long", 1, 0, "no_value_column"), "blank.csv": ("long", 1, 0, "no_records")}
    assert {(r.year, r.category, r.indicator_name, r.indicator_value, r.unit) for r in records.collect()} == {
        ("2020", "全国", "糖尿病患病率", "5", "‰"), ("2020", "x", "i", "1", "")}


def test_a_manifest_is_checked_and_loaded(spark, tmp_path):
    write(tmp_path, a__csv="年份,地区,指标,数值,单位,更新日期\n约2020年,,i, 5 ,,2024-01-01\n2020,全国,i,4,u,2024-01-02\n2020,全国,i,4,v,2024-01-02\nx,全国,i,9,u,2025\n",
          b__csv="年份,数值\n2020,7\n", list__csv='file,indicator_name,unit,source_url\na.csv,d,e," s "\nb.csv,d,e,t\n')
    records, files = health_stats.load_manifest_exports(spark, str(tmp_path / "list.csv"))
    assert files == 2 and {tuple(r) for r in records.collect()} == {
        (2020, "全国", "i", " s ", Decimal(4), "v", "2024-01-02"), (2020, "全国", "d", "t", Decimal(7), "e", "")}
    write(tmp_path, lacking__csv="file,unit\na.csv,u\n", missing__csv="file,indicator_name,unit\nnone.csv,i,u\n")
    with pytest.raises(ValueError, match="indicator_name"):
        health_stats.load_manifest_exports(spark, str(tmp_path / "lacking.csv"))
    with pytest.raises(FileNotFoundError):
        health_stats.load_manifest_exports(spark, str(tmp_path / "missing.csv"))


def test_only_one_whole_object_is_parsed(spark):
    payloads = {'{"a":1}': True, ' {"k_number": "K1", "x": [{"y": "]}"}]}\n': True, "{}": True, '{"a":1}]}': False, '{"a":1}],[{"b":2}': False,
                '{"a":1},{"b":2}': False, '{"a":1': False, "[]": False, "": False, '{"a":1} x': False, None: False}
    rows = parse_payloads(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()
    assert {r.payload: r.parsed for r in rows} == payloads


def test_each_row_of_an_export_is_read_once(spark, capsys):
    columns = F.array(F.lit("指标"), F.lit("2001年"), F.lit("2002"))
    rows = spark.range(2).select(F.lit("a.csv").alias("file"), columns.alias("columns"),
                                 F.map_from_arrays(columns, F.array(F.lit("床位"), F.lit(""), F.col("id").cast("string"))).alias("cells"))
    records = health_stats.normalize_exports(rows)
    records.explain()
    assert capsys.readouterr().out.count("Range (") == 1
    assert sorted((r.year, r.indicator_name, r.indicator_value) for r in records.collect()) == [("2002", "床位", "0"), ("2002", "床位", "1")]


def test_headers_are_searched_before_the_rows_are_read(spark, capsys):
    columns = F.array(F.lit("指标"), F.lit("REGION"), F.lit("地区"))
    found = spark.range(1).select(health_stats.find_column(columns, "region").alias("region"), health_stats.find_column(columns, "unit").alias("unit"))
    found.explain()
    assert "REGION AS region" in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("REGION", None)]
