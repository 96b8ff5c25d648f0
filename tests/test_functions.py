"""Column rules on small hand-built rows, including odd inputs (NULLs, blanks, junk)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitalspark.functions import classify as C
from vitalspark.functions.dates import extract_date, iso_date_or_month, normalize_date
from vitalspark.functions.numbers import parse_number, round_half_even, safe_rate, scale_count
from vitalspark.functions.text import clean_text, clean_title, normalize_text, truncate
from vitalspark.functions.urls import is_article_url, is_http_url, resolve_link, without_fragment


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_rules_and_idempotence(spark):
    got = one_col(spark, ["<b>a</b>\t　b", None, "  x\x01y  ", "a　　b", "a \x01 b"], clean_text)
    assert got == ["a b", "", "xy", "a b", "a b"]
    twice = one_col(spark, got, clean_text)
    assert twice == got


def test_clean_title_drops_dates_breadcrumbs_labels(spark):
    got = one_col(spark, ["2024-03-05 标题甲", "2024年3月5日  标题乙", "首页>标题丙", "甲中心要闻 乙中心要闻", "ＡＢＣ１２３",
                         "2024.3.5 2023/1/2 标题", "首页 标题", None], clean_title)
    assert got == ["标题甲", "标题乙", "标题丙", "甲 乙", "ABC123", "2023/1/2 标题", "首页 标题", ""]


def test_normalize_text_nfkc_and_idempotent(spark):
    got = one_col(spark, ["ＡＢ　 c ", None, "１２３；"], normalize_text)
    assert got == ["AB c", None, "123;"]
    assert one_col(spark, got, normalize_text) == got


def test_truncate_adds_ellipsis_only_when_cut(spark):
    s200, s201 = "字" * 200, "字" * 201
    got = one_col(spark, [s200, s201, None, ""], lambda c: truncate(c, 200, "…"))
    assert got == [s200, "字" * 200 + "…", "", ""]


def test_clean_urls(spark):
    vals = ["https://h/a?x=1#top", " https://h/a", "ftp://h", None, "HTTP://h"]
    ok = one_col(spark, vals, is_http_url)
    assert ok == [True, False, False, False, False]
    assert one_col(spark, vals[:1], without_fragment) == ["https://h/a?x=1"]


def test_extract_date(spark):
    got = one_col(spark, ["发布 2024年3月5日", "2024/3/5", "2024-13-45", "", None, "2024.03.05 10:30", "x"], extract_date)
    assert got == ["2024-03-05", "2024-03-05", "2024-13-45", "", "", "2024-03-05", ""]


def test_normalize_date(spark):
    got = one_col(spark, ["20240305", "2024", "2024-05", "1899-12-31", "2019-02-30", " 2024-5-6 ", "abc"],
                  lambda c: normalize_date(c, dt.date(2025, 1, 1)))
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 1, 1), dt.date(2024, 5, 1), None, None, dt.date(2024, 5, 6), None]


def test_iso_date_or_month_is_strict(spark):
    got = one_col(spark, ["2025-07", "2025-02-30", "2025/07/01", "2025-07-01", "2025", " 2025-07-01"], iso_date_or_month)
    assert got == [dt.date(2025, 7, 1), None, None, dt.date(2025, 7, 1), None, None]


def test_parse_number(spark):
    got = one_col(spark, ["1,234.50‰", "100", "--", "12%", "1，000", "abc", "—", None, " 7 "], parse_number)
    assert got == [Decimal("1234.5"), Decimal("100"), None, Decimal("12"), Decimal("1000"), None, None, None, Decimal("7")]


def test_scale_units_and_rates(spark):
    df = spark.createDataFrame([("14.66",), ("--",), ("无法确认",), (None,), ("1,200",)], "v string")
    value, ok = scale_count(F.col("v"), 10000)
    rows = df.select(value.alias("x"), ok.alias("ok")).collect()
    assert [(r.x, r.ok) for r in rows] == [(146600, True), (None, True), (None, False), (None, True), (12000000, True)]
    r = spark.createDataFrame([(5, 0), (None, 3), (1, 3)], "n long, d long").select(safe_rate("n", "d", 1000.0).alias("r")).collect()
    assert [x.r for x in r] == [None, None, 333.3333]


def test_round_half_even_in_double_arithmetic(spark):
    got = one_col(spark, [2.675, 2.175, 0.125, 0.375, -1.5, None], lambda c: round_half_even(c, 2), "double")
    assert got == [2.68, 2.17, 0.12, 0.38, -1.5, None]


def test_infer_content_type_order(spark):
    df = spark.createDataFrame([("", "", "https://www.nhc.gov.cn/x"), (" news ", "", ""), ("", "政策资讯", ""),
                                ("", "", "https://a.gov.cn/"), (None, None, "https://kp.chinacdc.cn/"), ("other", "", ""),
                                ("", "", "https://x.com")], "t string, c string, u string")
    got = [r[0] for r in df.select(C.inferred_content_type("t", "c", "u")).collect()]
    assert got == ["news", "news", "policy", "policy", "knowledge", "other", ""]


def test_status_and_classes(spark):
    got = one_col(spark, ["Not Substantially Equivalent", "Substantially Equivalent (SESE)", "Withdrawn", "Rescinded", None],
                  C.device_status)
    assert got == ["未通过", "有效", "已撤回", "已撤销", "其他"]
    got = one_col(spark, ["ANDA1", "nda2", "BLA3", None], C.drug_class)
    assert got == ["获批仿制药", "获批新药", "获批生物制品", "获批其他药品"]
    got = one_col(spark, ["BULK INGREDIENT", "VACCINE", "HUMAN OTC DRUG", "HUMAN PRESCRIPTION DRUG", None], C.listing_class)
    assert got == ["原料药制造", "生物制品制造", "非处方药制造", "处方药制造", "其他药品制造"]
    df = spark.createDataFrame([(["PHASE2", "PHASE3"],), (["early_phase1"],), ([],), (None,)], "p array<string>")
    assert [r[0] for r in df.select(C.trial_class("p")).collect()] == ["三期临床", "一期临床", "未分期研发", "未分期研发"]
    assert one_col(spark, ["Orthopedic (KLH)", "Radiology", "Nope (X)"], C.device_group) == ["骨科与康复", "医学影像", "其他或未知"]


def test_article_url_rules(spark):
    vals = ["https://a.b/c/1.htm", "https://a.b/", "https://a.b/x/content_5", "https://a.b/c/1.htm#p",
            "https://a.b/english/1.htm", "javascript:void(0)", "https://a.b/c/list/"]
    assert one_col(spark, vals, is_article_url) == [True, False, True, False, False, False, False]


def test_resolve_link(spark):
    df = spark.createDataFrame([("../c/1.htm#x", "https://h.cn/a/b/p.htm"), ("/d;p=1", "https://h.cn/a/"),
                                ("mailto:a@b", "https://h.cn/"), ("?q=1", "https://h.cn/a/p.htm")], "h string, b string")
    got = [r[0] for r in df.select(resolve_link("h", "b")).collect()]
    assert got == ["https://h.cn/a/c/1.htm", "https://h.cn/d", None, "https://h.cn/a/p.htm?q=1"]


@pytest.mark.parametrize("text,expected", [
    ("图片来源：甲社 来源：乙报 发布时间：2024年1月1日", "乙报"),
    ("来源: Reuters 2024 x", None),
    ("来源：甲 发布时间", None),
    ("没有标签", None),
    ("来源：卫生健康委员会。", "卫生健康委员会"),
])
def test_publisher_rule(spark, text, expected):
    from vitalspark.plans.pages import publisher_from_text
    got = spark.createDataFrame([(text,)], "t string").select(publisher_from_text(F.col("t"))).first()[0]
    assert got == expected
