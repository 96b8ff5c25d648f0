"""Rosters, dataset pages and range lookups on hand-built rows that show each rule, and against plain Python."""

import datetime as dt
from decimal import Decimal

import pandas as pd

from vitalspark.operators.lookups import assign_by_range
from vitalspark.plans import datasets, roster

# Made-up notices.
NOTICE = """前言
1
2024年度三级医院复审名单
序号
市（州）
机构
等次
1
东山市
原旧名医院
 新名 医院
（含分院）
甲等
2
第二医院

3
机构
西山州
乙等
4
第二医院
乙等
5
第五医院
附注
2024年5月"""


def notices(spark, bodies):
    rows = [(i, "2024-05-01", "http://x", declared, body) for i, (declared, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "notice_id bigint, published_on string, source_url string, declared_count int, body string")


def test_a_notice_is_read_line_by_line():
    assert roster.read_list(NOTICE) == [
        (1, "新名医院", "旧名医院", "东山市", "甲等"), (2, "第二医院", None, "东山市", None), (3, None, None, "西山州", "乙等"),
        (4, "第二医院", None, "西山州", "乙等"), (5, "第五医院", None, "西山州", None)]
    assert roster.read_list(None) is None and roster.read_list("另一个名单\n1\n医院\n甲等") is None
    assert roster.read_list(roster.HEADING) == []


def test_roster_regions_and_findings(spark):
    published = notices(spark, [(5, NOTICE), (3, None), (6, NOTICE)])
    ranges = spark.createDataFrame([(1, 0, 1, 2, "东山市"), (2, 0, 4, 5, "北山市"), (3, 2, 5, 1, "nowhere")],
                                   "range_id bigint, notice_id bigint, first_no int, last_no int, region string")
    rows = roster.roster_rows(published, ranges)
    assert {(r.notice_id, r.ordinal): r.region for r in rows.collect()} == {
        (0, 1): "东山市", (0, 2): "东山市", (0, 3): "西山州", (0, 4): "北山市", (0, 5): "北山市",
        (2, 1): "东山市", (2, 2): "东山市", (2, 3): "西山州", (2, 4): "西山州", (2, 5): "西山州"}
    found = {(r.notice_id, r.ordinal, r.rule) for r in roster.roster_violations(rows, published).collect()}
    of_hospitals = {(n, o, rule) for n in (0, 2) for o, rule in
                    [(2, "missing_grade"), (5, "missing_grade"), (3, "missing_name"), (2, "repeated_name"), (4, "repeated_name")]}
    assert found == of_hospitals | {(0, 4, "region_differs"), (0, 5, "region_differs"), (1, None, "no_list"), (2, None, "wrong_count")}


def test_ranges_by_brute_force(spark):
    bounds = [(0, 0), (1, 7), (3, 9), (100, 10 ** 12), (-20, -3), (-5, 6), (9, 3), (64, 127), (None, 5), (2 ** 40, 2 ** 40)]
    numbers = [None, -21, -20, -4, 0, 1, 3, 7, 9, 10, 99, 100, 127, 2 ** 40, 10 ** 12, 10 ** 12 + 1]
    ranges = spark.createDataFrame([(k, lo, hi, f"r{i}") for i, (lo, hi) in enumerate(bounds) for k in "ab"[:1 + i % 2]], "k string, lo bigint, hi bigint, name string")
    rows = spark.createDataFrame([(k, n) for n in numbers for k in "abb"], "k string, n bigint")
    expected = []
    for n in numbers:
        for k in "abb":
            hits = [f"r{i}" for i, (lo, hi) in enumerate(bounds) if None not in (n, lo, hi) and lo <= n <= hi and k in "ab"[:1 + i % 2]]
            expected += [(k, n, name) for name in hits or [None]]
    found = [tuple(r) for r in assign_by_range(rows, "n", ranges, by=["k"]).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert assign_by_range(rows, "n", ranges.limit(0), by=["k"]).where("name is null").count() == len(rows.collect())


def table(*rows):
    return "<table>" + "".join("<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows) + "</table>"


def dataset_rows(spark, pages, declared):
    """Write made-up datasets and the fetches of their pages as tables."""
    at = dt.datetime(2024, 1, 1)
    fetches = spark.createDataFrame([(i, url, at + dt.timedelta(days=day), status, html) for i, (url, day, status, html) in enumerate(pages)],
                                    "page_id bigint, url string, fetched_at timestamp, http_status int, html string")
    columns = "dataset_id bigint, dataset_name string, page_url string, coverage_years string, indicator_name string, unit string, access_status string"
    return spark.createDataFrame([(i, f"d{i}", url, years, "rate", unit, "open") for i, (url, years, unit) in enumerate(declared)], columns), fetches


def test_datasets_are_audited_against_their_latest_page(spark):
    declared, fetches = dataset_rows(spark, [
        ("a", 1, 200, "<p>2001年 登录</p>"), ("a", 2, 200, "<p>2003 and 1999, not 12005</p><script>2010 登录</script>"), ("a", 3, 500, "2020"),
        ("b", 1, 404, "2011"), ("b", 2, 503, "2012"), ("c", 1, 200, "<p>申请数据</p>")],
        [("a", "2000", "%"), ("b", "2000; ;2001", "%"), ("c", None, "%"), ("never", "", "%"), (None, "1998", "%"), ("a", None, "%")])
    found = {r.dataset_id: (r.observed_years, r.years_from, r.page_status, r.access_status) for r in datasets.audit_datasets(declared, fetches).collect()}
    assert found == {0: ("1999;2003", "page", "fetched", "open"), 1: ("2000;2001", "declaration", "http_503", "open"),
                     2: ("", None, "fetched", "requires_login_or_application"), 3: ("", None, "never_fetched", "open"),
                     4: ("1998", "declaration", "no_url", "open"), 5: ("1999;2003", "page", "fetched", "open")}


def test_audit_names_pages_that_cannot_be_read(spark):
    declared, fetches = dataset_rows(spark, [("a", 1, 200, "<p>2001</p>"), ("b", 1, 200, f"<p>2001</p>&#{'1' * 5000};<p>2002</p>")], [("a", None, "%"), ("b", None, "%")])
    assert {r.dataset_id: r.page_status for r in datasets.audit_datasets(declared, fetches).collect()} == {0: "fetched", 1: "parse_error"}


def indicators(spark, html, unit="%"):
    from vitalspark.functions.html import parse_pages
    from vitalspark.plans.pages import leaf_tables
    declared, fetches = dataset_rows(spark, [("a", 1, 200, html)], [("a", None, unit)])
    tables = leaf_tables(parse_pages(fetches, keep=["page_id", "url"])).join(fetches.select("page_id", "url"), "page_id")
    return {(r.category, r.year): r.value for r in datasets.dataset_indicators(declared, tables).collect()}


def test_the_smallest_year_table_gives_the_indicators(spark):
    years = ("地区", "2001年", "2002")
    small = table(years, ("x", "1,000%", "--"), ("y", "3", "1001"))
    large = table(years, ("x", "7", "7"), ("y", "7", "7"), ("z", "7", "7"))
    assert indicators(spark, large + small) == {("x", 2001): Decimal(1000), ("y", 2001): Decimal(3), ("y", 2002): Decimal(1001)}
    assert indicators(spark, small, "‰") == {("x", 2001): Decimal(1000), ("y", 2001): Decimal(3)}
    # Of equally small tables the first counts.
    assert indicators(spark, table(years, ("x", "1", ""), ("y", "", "")) + table(years, ("x", "2", ""), ("y", "", ""))) == {("x", 2001): Decimal(1)}


def test_tables_that_do_not_qualify(spark):
    years = ("地区", "2001年", "2002")
    for rows in ([years, ("x", "1", "2")],                                             # two rows
                 [years] + [("x", "1", "2")] * 30,                                      # 31 rows
                 [("2001", "2002", "2003"), ("x", "1", "2"), ("y", "1", "2")],          # a year in the first column
                 [("地区", "2001", "n"), ("x", "1", "2"), ("y", "1", "2")],              # one year
                 [years, ("x", "1", "2", "3", "4"), ("y", "1", "2")],                   # a row too wide
                 [years, ("12.5", "1", "2"), ("", "1", "2")],                           # no label
                 [years, ("x", "--", ""), ("y", "…", "-")]):                            # no value
        assert indicators(spark, table(*rows)) == {}, rows


def test_later_headers_and_repeated_labels(spark):
    # The first header has nothing below it that can be read; labels stand left of the first year.
    rows = [("no", "地区", "2001", "2001"), ("1", "x", "1", "2"), ("2", "x", "3", ""), ("3", "y", "", "5")]
    assert indicators(spark, table(*rows)) == {("x", 2001): Decimal(3), ("y", 2001): Decimal(5)}
    late = [("title", "", ""), ("地区", "2001", "2002"), ("x", "1", "2")]
    assert indicators(spark, table(*late)) == {("x", 2001): Decimal(1), ("x", 2002): Decimal(2)}


def test_few_notices_are_read_at_once():
    # Made-up notices.
    bodies = pd.Series([f"{roster.HEADING}\n1\n第{i}医院\n甲等" for i in range(250)])
    parts = list(roster.read_bodies(iter([bodies])))
    assert max(map(len, parts)) <= roster.NOTICES_AT_ONCE
    assert [entries[0][1] for part in parts for entries in part] == [f"第{i}医院" for i in range(250)]
