"""Registry records on small made-up payloads with results worked out by hand."""

import datetime as dt
import json

from vitalspark.plans import collection
from vitalspark.sources.registry import main_id, parse_payloads


def test_only_one_whole_object_counts_as_parsed(spark):
    texts = {'{"application_number": "N1"}': True, '{"products": "text", "application_number": "N1"}': True, "{}": True,
             '{"application_number": "N1"} {"a": 1}': False, '{"a": 1}, {"a": 2}': False, '{"application_number": "N': False,
             '{"a": {"b": 1}': False, "[1]": False, "": False, None: False}
    rows = spark.createDataFrame([(i, "drug", text) for i, text in enumerate(texts)], "record_id bigint, source string, payload string")
    got = parse_payloads(rows).select("parsed", main_id().alias("id")).collect()
    assert [r.parsed for r in got] == list(texts.values())
    assert [r.id for r in got] == ["N1", "N1"] + [None] * 8


def test_harmonized_rows_and_report_figures(spark):
    def drug(products):
        return json.dumps({"application_number": "NDA1", "products": products,
                           "submissions": [{"submission_status": "AP", "submission_status_date": "20200102"}]})

    def device(number, day):
        return json.dumps({"k_number": number, "device_name": "Pump", "decision_date": day, "country_code": "US"})

    payloads = [
        # Two products under one number: the first has no name, the second counts, the third comes later.
        (1, "drug", drug([{"product_number": "1"}, {"product_number": "1", "brand_name": "B"}, {"product_number": "1", "brand_name": "A"}])),
        (2, "device", device("K1", "2020-05-06")), (2, "device", device("K1", "2020-05-06")),
        (3, "device", device("k1", "2021-05-06")), (4, "device", device("K2", "no date")), (5, "device", device(None, "2020-05-06")),
        (6, "trial", "{broken"),
    ]
    rows = spark.createDataFrame([(i, s, "2024-01-01", p) for i, s, p in payloads],
                                 "record_id bigint, source string, fetched_at string, payload string")
    parsed = parse_payloads(rows)
    flat = collection.harmonized_registry(parsed, dt.date(2024, 1, 1))
    kept = flat.filter("disposition = 'kept'").select("industry_id", "product_name").collect()
    assert sorted(map(tuple, kept)) == [("DEV-K1", "Pump"), ("DRUG-NDA1-1", "B")]
    report = {(r.section, r.key): r.value for r in collection.industry_report(parsed, flat).collect()}
    counts = {"raw_records": 7, "unparsed_records": 1, "clean_records": 2, "duplicates": 2, "dropped": 3,
              "invalid_dates": 1, "undisclosed_regions": 1, "target_reached": 0}
    assert {key: value for (section, key), value in report.items() if section == "count"} == counts
    assert {key: value for (section, key), value in report.items() if section == "missing"} == {
        "industry_id": 1, "product_name": 1, "approval_date": 1, "status": 0}
