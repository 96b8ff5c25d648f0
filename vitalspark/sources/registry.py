"""Saved registry API records (device clearances, drug applications, drug listings,
clinical trials): one JSON object per row, parsed with a declared nested schema.

Parsing never fails a job: a record that is not one complete JSON object is marked
unparsed and can be quarantined with its text; missing fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Union of the fields each source's records carry (extra fields in a record are ignored).
REGISTRY_SCHEMA = """
k_number string, device_name string, advisory_committee_description string, product_code string,
country_code string, state string, city string, decision_date string, decision_description string,
application_number string,
submissions array<struct<submission_status: string, submission_status_date: string>>,
products array<struct<product_number: string, brand_name: string, active_ingredients: array<struct<name: string>>,
                      dosage_form: string, route: string, marketing_status: string>>,
product_ndc string, product_type string, marketing_category string, brand_name string, generic_name string,
marketing_start_date string, listing_expiration_date string,
protocolSection struct<
  identificationModule: struct<nctId: string>,
  statusModule: struct<overallStatus: string, startDateStruct: struct<date: string>>,
  designModule: struct<phases: array<string>>,
  armsInterventionsModule: struct<interventions: array<struct<type: string, name: string>>>,
  contactsLocationsModule: struct<locations: array<struct<country: string>>>>,
_corrupt string
"""

MAIN_ID = {
    "device": "k_number",
    "drug": "application_number",
    "listing": "product_ndc",
    "trial": "protocolSection.identificationModule.nctId",
}


def parse_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``rec`` (the parsed struct) and ``parsed`` (one complete JSON object).

    A field of another type than declared is NULL and leaves the record parsed.
    """
    rec = F.from_json(F.col(payload_col), " ".join(REGISTRY_SCHEMA.split()), {"columnNameOfCorruptRecord": "_corrupt"})
    # In a list, one whole object is followed by the mark.  A second object adds to the list, and a loose end closes it before the mark.
    text = F.col(payload_col)
    objects = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end": "1"}]')), "array<struct<_end: string>>")
    whole = text.rlike("^\\s*\\{") & text.rlike("\\}\\s*$") & (F.size(objects) == 2) & (F.get(objects, F.lit(1))["_end"] == "1")
    return (payloads.withColumn("rec", rec)
            .withColumn("parsed", F.coalesce(whole, F.lit(False))))


def main_id(source: Column | str = "source") -> Column:
    """The record's own id, by source; NULL for unparsed records."""
    s = F.col(source) if isinstance(source, str) else source
    expr = None
    for src, path in MAIN_ID.items():
        v = F.col("rec." + path)
        expr = F.when(s == src, v) if expr is None else expr.when(s == src, v)
    return F.when(F.col("parsed"), expr)
