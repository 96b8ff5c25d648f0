"""Queries that relate records to one another, on small made-up tables."""

import datetime as dt
import json

from vitalspark.plans.medical import resource_equity
from vitalspark.plans.pages import broken_links
from vitalspark.plans.registry import approvals_after_trials
from vitalspark.sources.registry import parse_payloads

DAY = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 10)]


def test_broken_links_count_current_pages_only(spark, tmp_path):
    def page(*links):
        return "<html><body>" + "".join(f'<a href="{link}">x</a>' for link in links) + "</body></html>"

    rows = [
        (1, "http://a.cn/", DAY[0], 200, page("/old", "/gone")),
        (2, "http://a.cn/", DAY[1], 200, page("/gone", "/gone", "/fine", "/never")),
        (3, "http://a.cn/b", DAY[1], 200, page("http://a.cn/gone", "/late")),
        (4, "http://a.cn/gone", DAY[0], 200, page("/late")), (5, "http://a.cn/gone", DAY[2], 404, page("/late")),
        (6, "http://a.cn/old", DAY[2], 404, ""), (7, "http://a.cn/fine", DAY[2], 200, None),
        (8, "http://a.cn/late", DAY[3], 200, page()), (9, "http://a.cn/late", DAY[3], 500, ""), (None, None, None, None, None),
    ]
    (spark.createDataFrame([(*r[:2], "a.cn", *r[2:]) for r in rows],
                           "page_id long, url string, site string, fetched_at timestamp, http_status int, html string")
     .write.parquet(str(tmp_path / "web_pages.parquet")))
    got = broken_links(spark, str(tmp_path)).selectExpr("link", "http_status", "linking_pages", "unix_date(to_date(last_ok_at)) as day").collect()
    days = [(d - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).days for d in DAY]
    assert sorted(map(tuple, got)) == [("http://a.cn/gone", 404, 2, days[0]), ("http://a.cn/late", 500, 1, days[3])]


def test_equal_rates_have_no_inequality(spark):
    names = "province string, year int, medical_health_beds long, licensed_assistant_physicians long, registered_nurses long, permanent_population long"
    rows = [("甲", 2020, 10, 0, 9, 1000), ("甲", 2020, 5, None, None, 900), ("乙", 2020, 30, 0, 0, 3000),
            ("丙", 2020, 7, 1, 1, 0), (None, 2020, 7, 1, 1, 10), ("丁", 2020, -1, None, None, 10)]
    got = {r.resource: (r.provinces, r.per_1000, r.gini) for r in resource_equity(spark.createDataFrame(rows, names)).collect()}
    assert got == {"beds": (2, 10.0, 0.0), "physicians": (2, 0.0, None), "nurses": (2, 2.25, 0.75)}
    assert resource_equity(spark.createDataFrame([], names)).isEmpty()


def test_first_approval_on_or_after_the_start_of_a_trial(spark):
    def trial(nct, start, *drugs):
        return "trial", {"protocolSection": {"identificationModule": {"nctId": nct}, "statusModule": {"startDateStruct": {"date": start}},
                                             "armsInterventionsModule": {"interventions": [{"type": t, "name": n} for t, n in drugs]}}}

    def drug(application, day, brand, *ingredients, status="AP"):
        return "drug", {"application_number": application, "submissions": [{"submission_status": status, "submission_status_date": day}],
                        "products": [{"brand_name": brand, "active_ingredients": [{"name": i} for i in ingredients]}]}

    records = [
        trial("nct1", "2020-01", ("Drug", "Ａspirin"), ("BIOLOGICAL", " aspirin "), ("DEVICE", "Stent"), ("DRUG", None)),
        trial("NCT2", "2019-01-01", ("DRUG", "Aspirin")), trial("NCT2", "2021-06-02", ("DRUG", "Zinc"), ("DRUG", "Aspirin")),
        trial("NCT3", None, ("DRUG", "Aspirin")), trial("", "2020-01-01", ("DRUG", "Aspirin")), ("trial", {}),
        drug("nda2", "20200101", "Bayer", "ASPIRIN"), drug("NDA1", "20200101", "aspirin"), drug("NDA0", "20191231", "aspirin"),
        drug("NDA3", "20210601", "Aspirin"), drug("NDA4", "20220101", None, "Zinc", None), drug("NDA5", "20220101", "Stent"),
        drug("NDA6", "20230101", "Aspirin", status="TA"), drug(None, "20230101", "Aspirin"), ("drug", {}),
    ]
    table = spark.createDataFrame([(i, source, DAY[0], json.dumps(record)) for i, (source, record) in enumerate(records)],
                                  "record_id long, source string, fetched_at timestamp, payload string")
    got = approvals_after_trials(parse_payloads(table).where("parsed")).collect()
    assert sorted(map(tuple, got)) == [
        ("NCT1", "ASPIRIN", dt.date(2020, 1, 1), dt.date(2020, 1, 1), "NDA1", 0),
        ("NCT2", "ZINC", dt.date(2021, 6, 2), dt.date(2022, 1, 1), "NDA4", 213)]
