"""Property tests on generated inputs (one Spark job per property, all examples in one frame)."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalspark.functions.numbers import parse_number
from vitalspark.functions.text import clean_text
from vitalspark.operators.dedup import least_row_per_key
from vitalspark.plans.dashboard import chart_content_trend

TEXT = st.lists(st.sampled_from(list("ab中文 \t\n　<>/") + ["<b>", "</p>", "\x01"]), max_size=30).map("".join)


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=50))
def test_clean_text_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_text("v").alias("c"))
    rows = once.select("c", clean_text("c").alias("cc")).collect()
    assert all(r.c == r.cc for r in rows)
    assert all(not re.search(r"\s{2,}", r.c) and r.c == r.c.strip() for r in rows)


def py_parse(v):
    if v is None:
        return None
    t = v.strip().replace(",", "").replace("，", "")
    t = re.sub(r"[%％‰]$", "", t).strip()
    if t in {"", "-", "--", "—", "暂无", "无", "NA", "N/A"} or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


NUMS = st.one_of(st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(str),
                 st.sampled_from(["--", "-", "暂无", "abc", "", " 12 ", "1,234.5‰", "7％", "1，0"]))


@settings(max_examples=1, deadline=None)
@given(st.lists(NUMS, min_size=60, max_size=60))
def test_parse_number_matches_decimal(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_number("v").alias("x")).collect()
    for r in rows:
        e = py_parse(r.v)
        assert (r.x is None and e is None) or (r.x is not None and e is not None and r.x == e), (r.v, r.x, e)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["x", "y", "z", None])), min_size=1, max_size=80))
def test_dedup_idempotent_and_complete(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    once = least_row_per_key(df, ["k"])
    twice = least_row_per_key(once, ["k"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert {r[0] for r in a} == {k for k, _ in rows}


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["2024-01", "2024-02"]), st.sampled_from(["news", "policy", "knowledge", "other"]),
                          st.integers(1, 9)), min_size=1, max_size=40))
def test_trend_pivot_preserves_totals(spark, rows):
    summary = spark.createDataFrame([(m, t, "c", n, 1) for m, t, n in rows],
                                    "publish_month string, content_type string, category string, article_total long, source_count long")
    out = chart_content_trend(summary).agg(F.sum(F.col("news") + F.col("policy") + F.col("knowledge"))).first()[0]
    assert out == sum(n for _, t, n in rows if t != "other")
