"""Operators on small hand-built tables: edge cases and invariants."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vitalspark.functions.html import parse_html
from vitalspark.functions.text import has_text
from vitalspark.operators.catalog import merge_changes, page
from vitalspark.operators.dedup import dense_rank_ids, first_per_key, least_row_per_key
from vitalspark.plans import dashboard, pages, registry, warehouse
from vitalspark.sources.registry import parse_payloads

TS = dt.datetime(2025, 1, 1)


def payload_frame(spark, rows):
    return spark.createDataFrame([(i, src, TS + dt.timedelta(minutes=i), p) for i, (src, p) in enumerate(rows)],
                                 "record_id long, source string, fetched_at timestamp, payload string")


def test_keep_first_complete_dispositions(spark):
    recs = [("device", json.dumps({"k_number": "k1", "device_name": "", "decision_date": "2020-01-01"})),
            ("device", json.dumps({"k_number": "K1", "device_name": "a", "decision_date": "2020-01-01"})),
            ("device", json.dumps({"k_number": "k1", "device_name": "", "decision_date": ""})),
            ("device", json.dumps({"device_name": "x"})),
            ("device", '{"k_number": "K2", "device_na')]
    parsed = parse_payloads(payload_frame(spark, recs)).filter("parsed")
    complete = has_text("rec.k_number") & has_text("rec.device_name") & has_text("rec.decision_date")
    out = registry.first_complete(parsed, F.upper("rec.k_number"), complete)
    got = {r.record_id: r.disposition for r in out.collect()}
    assert got == {0: "dropped", 1: "kept", 2: "duplicate", 3: "dropped"}


def test_drug_without_approval_gives_no_rows(spark):
    recs = [("drug", json.dumps({"application_number": "NDA1", "submissions": [{"submission_status": "RL",
                                                                              "submission_status_date": "20200101"}],
                                 "products": [{"product_number": "001", "brand_name": "b"}]})),
            ("drug", json.dumps({"application_number": "nda2", "submissions": [
                {"submission_status": "ap", "submission_status_date": "20200302"},
                {"submission_status": "AP", "submission_status_date": "20190101"},
                {"submission_status": "AP", "submission_status_date": "20191399"}],
                "products": [{"brand_name": "", "active_ingredients": [{"name": "ing"}], "dosage_form": "TABLET"},
                             {"product_number": "002", "brand_name": "B2", "route": "ORAL"}]}))]
    out = registry.drugs(parse_payloads(payload_frame(spark, recs)).filter("parsed"), dt.date(2025, 1, 1)).collect()
    got = sorted((r.industry_id, r.product_name, r.category, r.approval_date, r.status) for r in out)
    assert got == [("DRUG-NDA2-001", "ing", "NDA2 / TABLET", "2019-01-01", "Unknown"),
                   ("DRUG-NDA2-002", "B2", "NDA2 / ORAL", "2019-01-01", "Unknown")]


def test_trial_interventions_and_countries(spark):
    trial = {"protocolSection": {"identificationModule": {"nctId": "nct1"},
                                 "designModule": {"phases": ["phase1", "PHASE2"]},
                                 "armsInterventionsModule": {"interventions": [
                                     {"type": "DRUG", "name": "A"}, {"type": "Drug", "name": "A"},
                                     {"type": "DEVICE", "name": "D"}, {"type": "BIOLOGICAL", "name": "B"},
                                     {"type": "DRUG", "name": "C"}]},
                                 "contactsLocationsModule": {"locations": [{"country": "X"}, {"country": "X"},
                                                                           {"country": ""}, {"country": "Y"},
                                                                           {"country": "Z"}, {"country": "W"}]},
                                 "statusModule": {"startDateStruct": {"date": "2018-08"}}}}
    bare = {"protocolSection": {"identificationModule": {"nctId": "NCT2"}}}
    out = registry.trials(parse_payloads(payload_frame(spark, [("trial", json.dumps(trial)), ("trial", json.dumps(bare))]))
                          .filter("parsed"), dt.date(2025, 1, 1)).orderBy("record_id").collect()
    assert (out[0].industry_id, out[0].product_name, out[0].category, out[0].registrant_region, out[0].approval_date) == \
        ("RND-NCT1", "A；B", "PHASE1 / PHASE2", "X / Y / Z", "2018-08-01")
    assert (out[1].product_name, out[1].category, out[1].registrant_region, out[1].approval_date) == ("", "NA", "未公开", "")


def test_year_tables_to_indicators(spark):
    cells = [["指标", "2019年", "2020", "备注"], ["甲", "1,000", "5‰", "x"], ["乙", "1000.1‰", "--", "y"],
             ["12", "1", "2", ""], ["", "3", "4", ""], ["甲", "7", "", ""]]
    tables = spark.createDataFrame([(1, 0, cells)], "page_id long, table_no int, cells array<array<string>>")
    got = sorted((r.indicator_name, r.year, float(r.value)) for r in pages.tables_to_indicators(tables).collect())
    assert got == [("甲", 2019, 7.0), ("甲", 2020, 5.0)]


def test_html_parser_tolerates_unclosed_tags_and_scripts():
    html = ("<html><head><title>T &amp; U</title><script>var s='</p>';</script><meta name='description' content='d'>"
            "</head><body><div class='info'>来源：乙报 <span>2024-01-02</span></div><p>one<p>two</p>"
            "<table><tr><td> a </td><td><b>b</b></td></tr><tr><td></td><td> </td></tr>"
            "<tr><td>c<table><tr><td>inner</td></tr></table></td></tr></table>"
            "<noscript>hidden</noscript><a href='/x.htm'>link <i>text</i></a></body></html>")
    r = parse_html(html)
    assert r["text"] == "T & U 来源：乙报 2024-01-02 one two a b c inner link text"
    assert r["metas"] == [{"name": "description", "content": "d"}]
    assert r["anchors"] == [{"href": "/x.htm", "text": "link text"}]
    assert r["tables"] == [[["inner"]]]
    span = [e for e in r["elements"] if e["tag"] == "span"][0]
    info = [e for e in r["elements"] if "info" in e["classes"]][0]
    assert info["idx"] in span["path"] and r["raw_text"][span["start"]:span["end"]] == "2024-01-02"


def test_page_past_the_end_and_positions(spark):
    df = spark.range(25).withColumn("t", (F.col("id") % 4).cast("long"))
    order = [F.col("t").desc(), F.col("id").asc()]
    p2 = page(df, order, 2, 10, 25).collect()
    assert [r.position for r in p2] == list(range(11, 21)) and all(r.total == 25 for r in p2)
    assert page(df, order, 4, 10, 25).count() == 0


def test_content_trend_keeps_all_type_columns(spark):
    summary = spark.createDataFrame([("2024-01", "news", "c", 2, 1), ("2024-01", "news", "d", 1, 1),
                                     ("2024-02", "knowledge", "c", 5, 2)],
                                    "publish_month string, content_type string, category string, article_total long, source_count long")
    got = sorted(tuple(r) for r in dashboard.chart_content_trend(summary).collect())
    assert got == [("2024-01", 3, 0, 0), ("2024-02", 0, 0, 5)]


def test_least_row_is_stable_under_repartitioning(spark):
    rows = [(k % 7, f"v{(k * 37) % 11}", k) for k in range(200)]
    df = spark.createDataFrame(rows, "k long, v string, n long")
    a = sorted(tuple(r) for r in least_row_per_key(df, ["k"]).collect())
    b = sorted(tuple(r) for r in least_row_per_key(df.repartition(13), ["k"]).collect())
    expect = sorted(min(((str(k), v, str(n)), (k, v, n)) for k, v, n in rows if k == key)[1] for key in range(7))
    assert a == b == expect


def test_first_per_key_latest_and_dense_ids(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (2, 1, "c"), (2, 1, "d")], "k long, o long, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["o", "v"], latest=True).collect()}
    assert got == {1: "b", 2: "d"}
    ids = dense_rank_ids(spark.range(1000).select((F.col("id") * 7 % 1000).alias("x")), ["x"], "n", partitions=5)
    got = sorted((r.x, r.n) for r in ids.collect())
    assert got == [(i, i + 1) for i in range(1000)]


def test_change_merge_rules(spark):
    snap = spark.createDataFrame([(1, "a", "已发布", "公开", 10), (2, "b", "草稿", "内部", 20)],
                                 "resource_id long, resource_name string, resource_status string, security_level string, record_count long")
    t = dt.datetime
    changes = spark.createDataFrame([
        (10, 1, "update", t(2025, 1, 2), None, "下架", None, None),
        (11, 1, "update", t(2025, 1, 1), "old", None, None, None),
        (12, 2, "delete", t(2025, 1, 3), None, None, None, None),
        (13, 2, "update", t(2025, 1, 2), "b2", None, None, None),
        (14, 3, "insert", t(2025, 1, 1), "c", None, None, 5),
        (15, 3, "insert", t(2025, 1, 1), "c", None, None, 5)],
        "change_id long, resource_id long, op string, changed_at timestamp, resource_name string, "
        "resource_status string, security_level string, record_count long")
    got = sorted(tuple(r) for r in merge_changes(snap, changes).collect())
    assert got == [(1, "a", "下架", "公开", 10), (3, "c", None, None, 5)]


def test_clean_weather_keyed_and_distinct(spark):
    raw = spark.createDataFrame([
        ("2025-07", "r", "1", "2", "3", "4", "s"), ("2025-07-01", "r", "2", "2", "3", "4", "s"),
        ("2025-02-30", "r", "1", "2", "3", "4", "s"), ("2025-07-02", "r", "NaN", "2", "3", "4", None),
        ("2025-07-03", "r", "1,0", "2", "3", "4", "s"), (" 2025-07-04", "r ", "1", "2", "3", "4", "s")],
        "record_date string, region string, temperature string, humidity string, precipitation string, wind_speed string, source string")
    keyed = warehouse.clean_weather(raw).collect()
    assert len(keyed) == 3
    assert sorted(r.temperature for r in keyed if r.record_date == dt.date(2025, 7, 1)) == [1.0]
    assert warehouse.distinct_weather(raw).count() == 4
