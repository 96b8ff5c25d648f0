"""Registry jobs: parse saved device, drug, listing and trial records, flatten each into
product-registry rows, classify them, harmonise statuses and report quality."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.functions import classify as C
from vitalspark.functions.dates import normalize_date
from vitalspark.functions.text import has_text, join_nonempty, nfkc_fields, normalize_text, tidy
from vitalspark.plans.layers import write_layer, write_report
from vitalspark.session import cut_lineage, fresh_path, job_path, spread
from vitalspark.sources.raw import read_raw_table
from vitalspark.sources.registry import main_id, parse_payloads
from vitalspark.tables import load

DEFAULT_QUOTAS = {"device": 150, "drug": 150, "listing": 100, "trial": 100}
UNDISCLOSED = "未公开"


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "registry_payloads", ["record_id", "source", "fetched_at", "payload"])


def parsed_records(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    df = parse_payloads(spread(payloads(spark, tables_dir)))
    if source:
        df = df.filter(F.col("source") == source)
    return df.filter("parsed")


def _norm(path: str) -> F.Column:
    return normalize_text(F.col(path), null_as_empty=True)


def _day_text(c) -> F.Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))


# --------------------------------------------------------------------------- parse and identify


def read_registry_records(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse every record with the declared schema; records that do not parse are written with
    their text to a quarantine table."""
    df = parse_payloads(payloads(spark, tables_dir))
    write_layer(df.filter(~F.col("parsed")).select("record_id", "source", "fetched_at", "payload"),
                quarantine or job_path(spark, "registry", "quarantine"))
    return df.select("record_id", "source", "parsed", main_id().alias("main_id"))


def source_manifest(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Provenance row per raw payload with the SHA-256 of its UTF-8 bytes, written beside the
    registry outputs."""
    df = payloads(spark, tables_dir).select("record_id", "source", "fetched_at",
                                            F.sha2(F.col("payload"), 256).alias("sha256"))
    return write_layer(df, path or job_path(spark, "registry", "manifest"))


# --------------------------------------------------------------------------- flatten


DEVICE_FIELDS = ["k_number", "device_name", "advisory_committee_description", "product_code", "country_code", "state",
                 "city", "decision_date", "decision_description"]


def devices(records: DataFrame, as_of: _dt.date | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Device clearance records -> registry rows (text fields NFKC-normalised, missing empty).
    ``carry`` names columns of the records to keep, here and in the other three."""
    df = nfkc_fields(records, {f: F.col(f"rec.{f}") for f in DEVICE_FIELDS})

    def n(f):
        return tidy(F.col(f"_nfkc.{f}"))

    specialty = F.when(n("advisory_committee_description") != "", n("advisory_committee_description")).otherwise("Unknown")
    code = n("product_code")
    region = join_nonempty(" / ", n("country_code"), n("state"), n("city"))
    status = n("decision_description")
    return df.select(
        "record_id", *carry,
        F.concat(F.lit("DEV-"), n("k_number")).alias("industry_id"),
        n("device_name").alias("product_name"),
        F.when(code != "", F.concat(specialty, F.lit(" ("), code, F.lit(")"))).otherwise(specialty).alias("category"),
        F.when(region != "", region).otherwise(UNDISCLOSED).alias("registrant_region"),
        _day_text(normalize_date(n("decision_date"), as_of)).alias("approval_date"),
        F.when(status != "", status).otherwise("Unknown").alias("status"))


def drugs(records: DataFrame, as_of: _dt.date | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drug application records -> one registry row per product, dated by the earliest valid
    approval (AP) submission; no application or no such date gives no rows."""
    subs = F.coalesce(F.col("rec.submissions"), F.array())
    approved = F.filter(subs, lambda s: F.upper(F.coalesce(s["submission_status"], F.lit(""))) == "AP")
    days = F.filter(F.transform(approved, lambda sub: normalize_date(sub["submission_status_date"], as_of)),
                    lambda d: d.isNotNull())
    first = records.withColumn("_approval", F.array_min(days)).filter(F.col("_approval").isNotNull())
    prods = first.select("record_id", *carry, "_approval", F.col("rec.application_number").alias("_app_raw"),
                         F.posexplode(F.coalesce(F.col("rec.products"), F.array())).alias("position", "p"))
    prods = nfkc_fields(prods, {"app": F.col("_app_raw"), "number": F.col("p.product_number"), "brand": F.col("p.brand_name"),
                                "ingredient": F.get(F.col("p.active_ingredients"), 0)["name"], "dosage": F.col("p.dosage_form"),
                                "route": F.col("p.route"), "status": F.col("p.marketing_status")})

    def n(f):
        return tidy(F.col(f"_nfkc.{f}"))

    app = F.upper(n("app"))
    number, brand, status = n("number"), n("brand"), n("status")
    return prods.filter(app != "").select(
        "record_id", *carry, F.col("position").cast("int"),
        F.concat(F.lit("DRUG-"), app, F.lit("-"), F.when(number != "", number).otherwise("001")).alias("industry_id"),
        F.when(brand != "", brand).otherwise(n("ingredient")).alias("product_name"),
        join_nonempty(" / ", app, n("dosage"), n("route")).alias("category"),
        F.date_format("_approval", "yyyy-MM-dd").alias("approval_date"),
        F.when(status != "", status).otherwise("Unknown").alias("status"))


LISTING_FIELDS = ["product_ndc", "product_type", "marketing_category", "brand_name", "generic_name",
                  "marketing_start_date", "listing_expiration_date"]


def listings(records: DataFrame, as_of: _dt.date | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drug listing records -> registry rows with validity as of ``as_of``."""
    as_of = as_of or _dt.date.today()
    df = nfkc_fields(records, {f: F.col(f"rec.{f}") for f in LISTING_FIELDS})

    def n(f):
        return tidy(F.col(f"_nfkc.{f}"))

    brand, generic, ptype = n("brand_name"), n("generic_name"), n("product_type")
    expiry = normalize_date(n("listing_expiration_date"), as_of)
    return df.select(
        "record_id", *carry,
        F.concat(F.lit("MFG-"), n("product_ndc")).alias("industry_id"),
        F.when(brand != "", brand).otherwise(generic).alias("product_name"),
        join_nonempty(" / ", F.when(ptype != "", ptype).otherwise("Unknown"), n("marketing_category")).alias("category"),
        _day_text(normalize_date(n("marketing_start_date"), as_of)).alias("approval_date"),
        F.when(expiry >= F.lit(as_of), F.concat(F.lit("有效至 "), F.date_format(expiry, "yyyy-MM-dd")))
        .otherwise("目录已过期").alias("status"))


def trials(records: DataFrame, as_of: _dt.date | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clinical trial records -> registry rows: drug/biological interventions (first three, then
    repeats dropped), phases, up to three distinct countries, start date."""
    ps = "rec.protocolSection"
    inter = F.coalesce(F.col(f"{ps}.armsInterventionsModule.interventions"), F.array())
    drug_names = F.transform(
        F.filter(inter, lambda i: F.upper(F.coalesce(i["type"], F.lit(""))).isin("DRUG", "BIOLOGICAL")
                 & (F.coalesce(i["name"], F.lit("")) != "")),
        lambda i: i["name"])
    names = F.array_join(F.array_distinct(F.slice(drug_names, 1, 3)), "；")
    phases = F.transform(F.coalesce(F.col(f"{ps}.designModule.phases"), F.array().cast("array<string>")), lambda p: F.upper(p))
    countries = F.filter(F.transform(F.coalesce(F.col(f"{ps}.contactsLocationsModule.locations"), F.array()),
                                     lambda loc: loc["country"]), lambda c: F.coalesce(c, F.lit("")) != "")
    region = F.array_join(F.slice(F.array_distinct(countries), 1, 3), " / ")
    return records.select(
        "record_id", *carry,
        F.concat(F.lit("RND-"), F.upper(F.coalesce(F.col(f"{ps}.identificationModule.nctId"), F.lit("")))).alias("industry_id"),
        names.alias("product_name"),
        F.when(F.size(phases) > 0, F.array_join(phases, " / ")).otherwise("NA").alias("category"),
        F.when(region != "", region).otherwise(UNDISCLOSED).alias("registrant_region"),
        _day_text(normalize_date(F.col(f"{ps}.statusModule.startDateStruct.date"), as_of)).alias("approval_date"))


def flatten_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device clearance records to registry rows."""
    return devices(parsed_records(spark, tables_dir, "device"))


def flatten_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug application records to one registry row per product."""
    return drugs(parsed_records(spark, tables_dir, "drug"))


def flatten_listings(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Drug listing records to registry rows with validity as of a date (default today)."""
    return listings(parsed_records(spark, tables_dir, "listing"), as_of)


def flatten_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical trial records to registry rows."""
    return trials(parsed_records(spark, tables_dir, "trial"))


# --------------------------------------------------------------------------- classify


def classify_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device records with their category and one of ten device groups."""
    rows = flatten_devices(spark, tables_dir)
    return rows.select("record_id", "category", C.device_group("category").alias("device_group"))


def classify_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug applications classed generic / new drug / biologic / other by number prefix."""
    recs = nfkc_fields(parsed_records(spark, tables_dir, "drug"), {"app": F.col("rec.application_number")})
    return recs.select("record_id", C.drug_class(F.upper(tidy(F.col("_nfkc.app")))).alias("drug_class"))


def classify_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug listings classed by manufacturing kind from the product type."""
    recs = parsed_records(spark, tables_dir, "listing")
    return recs.select("record_id", C.listing_class(F.col("rec.product_type")).alias("listing_class"))


def classify_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical trials classed by the highest phase listed."""
    recs = parsed_records(spark, tables_dir, "trial")
    return recs.select("record_id", C.trial_class(F.col("rec.protocolSection.designModule.phases")).alias("trial_class"))


def harmonize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device decisions and trial states mapped onto the registry's status labels."""
    recs = parse_payloads(payloads(spark, tables_dir)).filter("parsed").filter(F.col("source").isin("device", "trial"))
    status = (F.when(F.col("source") == "device", C.device_status(F.col("rec.decision_description")))
              .otherwise(C.trial_status(F.col("rec.protocolSection.statusModule.overallStatus"))))
    return recs.select("record_id", status.alias("status"))


# --------------------------------------------------------------------------- dedup, quotas, union


def first_complete(records: DataFrame, id_col: F.Column, complete: F.Column,
                   order: tuple[str, ...] = ("fetched_at", "record_id")) -> DataFrame:
    """Disposition per record: ``kept`` for the first complete record of its id (by ``order``), ``duplicate`` for every later record, ``dropped`` for incomplete records with no
    earlier complete one and for records without an id.  An aggregate plus a join, so a hot id
    is reduced map-side."""
    df = records.withColumn("_id", id_col).withColumn("_complete", complete).withColumn("_o", F.struct(*order))
    firsts = (df.filter(F.col("_id").isNotNull() & F.col("_complete")).groupBy("_id")
              .agg(F.min("_o").alias("_first")))
    j = df.join(firsts, "_id", "left")
    disposition = (F.when(F.col("_id").isNull(), "dropped").when(F.col("_first").isNull(), "dropped")
                   .when(F.col("_o") == F.col("_first"), "kept").when(F.col("_o") > F.col("_first"), "duplicate")
                   .otherwise("dropped"))
    return j.withColumn("disposition", disposition).drop("_o", "_first", "_complete")


def keep_first_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device number the first complete record kept; others duplicate or dropped."""
    recs = parsed_records(spark, tables_dir, "device")
    complete = has_text("rec.k_number") & has_text("rec.device_name") & has_text("rec.decision_date")
    out = first_complete(recs, F.upper(F.col("rec.k_number")), complete)
    return out.select("record_id", F.col("_id").alias("device_id"), "disposition")


def take_quota(spark: SparkSession, tables_dir: str, quotas: dict | None = None) -> DataFrame:
    """First N distinct, identified records per source by fetch order; shortfalls reported.
    The per-source rank uses ``row_number() <= N``, which Spark limits inside each task."""
    quotas = quotas or DEFAULT_QUOTAS
    recs = parse_payloads(payloads(spark, tables_dir)).filter("parsed").withColumn("main_id", main_id())
    recs = recs.filter(has_text("main_id")).filter(F.col("source").isin(list(quotas)))
    firsts = (recs.groupBy("source", "main_id").agg(F.min(F.struct("fetched_at", "record_id")).alias("o"))
              .select("source", "o.fetched_at", "o.record_id"))
    w = Window.partitionBy("source").orderBy("fetched_at", "record_id")
    ranked = firsts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max(quotas.values()))
    limit_of = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))])
    taken = ranked.filter(F.col("rank") <= F.element_at(limit_of, F.col("source")))
    out = write_layer(taken.select("source", F.col("rank").cast("int").alias("rank"), "record_id"),
                      fresh_path(spark, "registry", "quota"))
    got = {r.source: r.n for r in out.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    shortfall = {s: {"quota": q, "taken": got.get(s, 0)} for s, q in quotas.items() if got.get(s, 0) < q}
    write_report(spark, {"shortfall": shortfall}, job_path(spark, "registry", "quota_report"))
    return out


def union_registry_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harmonised product table (rank 0) plus freshly flattened devices, drugs, listings and
    trials (ranks 1-4), aligned by name, nothing deduplicated."""
    columns = ["industry_id", "product_name", "approval_date", "source_rank"]
    out = read_raw_table(spark, tables_dir, "product_raw").withColumn("source_rank", F.lit(0)).select(*columns)
    # The payloads are parsed once for all four sources.
    records = cut_lineage(parsed_records(spark, tables_dir).select("record_id", "source", "rec"))
    for rank, (source, flatten) in enumerate({"device": devices, "drug": drugs, "listing": listings, "trial": trials}.items(), start=1):
        rows = flatten(records.where(F.col("source") == source))
        out = out.unionByName(rows.withColumn("source_rank", F.lit(rank)).select(*columns))
    return out


def approvals_after_trials(records: DataFrame) -> DataFrame:
    """Drugs of clinical trials that were approved on or after the trial's start, with the first such approval.

    ``records`` are parsed trial and drug records.  Names and ids are compared in capitals, with
    full-width letters folded.  Of several records of a trial the one fetched last counts."""
    def capitals(text: F.Column) -> F.Column:
        return F.upper(normalize_text(text, null_as_empty=True))

    protocol = F.col("rec.protocolSection")
    started = (records.where("source = 'trial'")
               .select(capitals(protocol["identificationModule"]["nctId"]).alias("trial_id"), "fetched_at", "record_id",
                       normalize_date(protocol["statusModule"]["startDateStruct"]["date"]).alias("start_date"),
                       protocol["armsInterventionsModule"]["interventions"].alias("interventions"))
               .where("trial_id != ''").groupBy("trial_id")
               .agg(F.max_by(F.struct("start_date", "interventions"), F.struct("fetched_at", "record_id")).alias("last")))
    tested = (started.where("last.start_date is not null").select("trial_id", "last.start_date", F.inline("last.interventions"))
              .where(F.upper("type").isin("DRUG", "BIOLOGICAL"))
              .select("trial_id", "start_date", capitals(F.col("name")).alias("drug_name")).where("drug_name != ''").distinct())

    drug = records.where("source = 'drug'")
    approved = F.filter("rec.submissions", lambda s: F.upper(s["submission_status"]) == "AP")
    first = F.array_min(F.transform(approved, lambda s: normalize_date(s["submission_status_date"])))
    products = (drug.select(F.col("rec.application_number").alias("application"), first.alias("approval_date"),
                            F.explode("rec.products").alias("product")).where("approval_date is not null"))
    names = F.concat(F.array("product.brand_name"), F.coalesce("product.active_ingredients.name", F.array().cast("array<string>")))
    named = (products.select("application", "approval_date", F.explode(names).alias("name")).distinct()
             .select(capitals(F.col("application")).alias("application"), "approval_date", capitals(F.col("name")).alias("drug_name"))
             .where("application != '' and drug_name != ''"))
    # One row per name, with at most one approval a day, so a common name does not multiply its trials.
    by_day = named.groupBy("drug_name", "approval_date").agg(F.min("application").alias("application"))
    approvals = by_day.groupBy("drug_name").agg(F.collect_list(F.struct("approval_date", "application")).alias("approvals"))
    later = F.array_min(F.filter("approvals", lambda a: a["approval_date"] >= F.col("start_date")))
    return (tested.join(approvals, "drug_name").withColumn("next", later).where("next is not null")
            .select("trial_id", "drug_name", "start_date", "next.approval_date", "next.application",
                    F.datediff("next.approval_date", "start_date").alias("days")))


def trial_drug_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which drugs tested in clinical trials were approved afterwards, and how long that took."""
    return approvals_after_trials(parsed_records(spark, tables_dir))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

SOURCE_MANIFEST_SQL = "SELECT record_id, source, fetched_at, sha256(payload) AS sha256 FROM registry_payloads"

_PARSED = "json_valid(payload) AND starts_with(trim(payload), '{') AND ends_with(trim(payload), '}')"

CLASSIFY_TRIALS_SQL = f"""
WITH t AS (SELECT record_id, list_transform(CAST(coalesce(json_extract(payload, '$.protocolSection.designModule.phases'), '[]') AS VARCHAR[]),
                                       lambda x: upper(x)) AS ph
           FROM registry_payloads WHERE source = 'trial' AND {_PARSED})
SELECT record_id, CASE WHEN list_contains(ph, 'PHASE4') THEN '四期临床' WHEN list_contains(ph, 'PHASE3') THEN '三期临床'
  WHEN list_contains(ph, 'PHASE2') THEN '二期临床' WHEN list_contains(ph, 'PHASE1') OR list_contains(ph, 'EARLY_PHASE1') THEN '一期临床'
  ELSE '未分期研发' END AS trial_class FROM t
"""

CLASSIFY_LISTINGS_SQL = f"""
WITH t AS (SELECT record_id, upper(coalesce(json_extract_string(payload, '$.product_type'), '')) AS u
           FROM registry_payloads WHERE source = 'listing' AND {_PARSED})
SELECT record_id, CASE WHEN contains(u, 'BULK') OR contains(u, 'INGREDIENT') THEN '原料药制造'
  WHEN contains(u, 'BIOLOG') OR contains(u, 'VACCINE') OR contains(u, 'PLASMA') THEN '生物制品制造'
  WHEN contains(u, 'OTC') THEN '非处方药制造' WHEN contains(u, 'PRESCRIPTION') THEN '处方药制造' ELSE '其他药品制造' END AS listing_class
FROM t
"""

CLASSIFY_DRUGS_SQL = f"""
WITH t AS (SELECT record_id, upper(trim(regexp_replace(coalesce(json_extract_string(payload, '$.application_number'), ''), '\\s+', ' ', 'g'))) AS a
           FROM registry_payloads WHERE source = 'drug' AND {_PARSED})
SELECT record_id, CASE WHEN starts_with(a, 'ANDA') THEN '获批仿制药' WHEN starts_with(a, 'NDA') THEN '获批新药'
  WHEN starts_with(a, 'BLA') THEN '获批生物制品' ELSE '获批其他药品' END AS drug_class FROM t
"""

HARMONIZE_STATUS_SQL = f"""
WITH t AS (SELECT record_id, source, lower(coalesce(json_extract_string(payload, '$.decision_description'), '')) AS d,
                  upper(coalesce(json_extract_string(payload, '$.protocolSection.statusModule.overallStatus'), '')) AS s
           FROM registry_payloads WHERE source IN ('device', 'trial') AND {_PARSED})
SELECT record_id, CASE WHEN source = 'device' THEN CASE
    WHEN contains(d, 'not substantially equivalent') THEN '未通过' WHEN contains(d, 'substantially equivalent') THEN '有效'
    WHEN contains(d, 'withdraw') THEN '已撤回' WHEN contains(d, 'delete') OR contains(d, 'rescind') THEN '已撤销' ELSE '其他' END
  ELSE CASE s WHEN 'NOT_YET_RECRUITING' THEN '尚未招募' WHEN 'RECRUITING' THEN '招募中' WHEN 'ENROLLING_BY_INVITATION' THEN '邀请招募'
    WHEN 'ACTIVE_NOT_RECRUITING' THEN '进行中（不再招募）' WHEN 'SUSPENDED' THEN '已暂停' WHEN 'TERMINATED' THEN '已终止'
    WHEN 'COMPLETED' THEN '已完成' WHEN 'WITHDRAWN' THEN '已撤回' ELSE '状态未知' END END AS status
FROM t
"""

KEEP_FIRST_COMPLETE_SQL = f"""
WITH t AS (SELECT record_id, fetched_at, upper(json_extract_string(payload, '$.k_number')) AS id,
             (regexp_matches(coalesce(json_extract_string(payload, '$.k_number'), ''), '[^\\s]')
              AND regexp_matches(coalesce(json_extract_string(payload, '$.device_name'), ''), '[^\\s]')
              AND regexp_matches(coalesce(json_extract_string(payload, '$.decision_date'), ''), '[^\\s]')) AS complete
           FROM registry_payloads WHERE source = 'device' AND {_PARSED}),
f AS (SELECT id, min((fetched_at, record_id)) AS first FROM t WHERE id IS NOT NULL AND complete GROUP BY id)
SELECT t.record_id, t.id AS device_id, CASE WHEN t.id IS NULL OR f.first IS NULL THEN 'dropped'
  WHEN (t.fetched_at, t.record_id) = f.first THEN 'kept' WHEN (t.fetched_at, t.record_id) > f.first THEN 'duplicate'
  ELSE 'dropped' END AS disposition
FROM t LEFT JOIN f ON t.id = f.id
"""

READ_REGISTRY_RECORDS_SQL = f"""
SELECT record_id, source, coalesce({_PARSED}, false) AS parsed,
  CASE WHEN {_PARSED} THEN CASE source WHEN 'device' THEN json_extract_string(payload, '$.k_number')
    WHEN 'drug' THEN json_extract_string(payload, '$.application_number') WHEN 'listing' THEN json_extract_string(payload, '$.product_ndc')
    WHEN 'trial' THEN json_extract_string(payload, '$.protocolSection.identificationModule.nctId') END END AS main_id
FROM registry_payloads
"""

_J = "trim(regexp_replace(coalesce(json_extract_string(payload, '{p}'), ''), '\\s+', ' ', 'g'))"


def _jd(p: str) -> str:
    """Whole-value date text of a JSON field, as normalize_date reads it (years 1900..today+5)."""
    t = _J.format(p=p)
    d = f"""CASE
      WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_matches({t}, '^[0-9]{{8}}$') THEN try_strptime({t}, '%Y%m%d')
      WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}$') THEN try_strptime({t} || '-1', '%Y-%m-%d')
      WHEN regexp_matches({t}, '^[0-9]{{4}}$') THEN try_strptime({t} || '-1-1', '%Y-%m-%d') END"""
    return (f"coalesce(CASE WHEN year({d}) BETWEEN 1900 AND year(current_date) + 5 "
            f"THEN strftime({d}, '%Y-%m-%d') END, '')")


FLATTEN_DEVICES_SQL = f"""
WITH t AS (SELECT record_id,
  {_J.format(p='$.k_number')} AS k, {_J.format(p='$.device_name')} AS name,
  {_J.format(p='$.advisory_committee_description')} AS spec, {_J.format(p='$.product_code')} AS code,
  {_J.format(p='$.country_code')} AS c1, {_J.format(p='$.state')} AS c2, {_J.format(p='$.city')} AS c3,
  {_jd('$.decision_date')} AS day, {_J.format(p='$.decision_description')} AS st
  FROM registry_payloads WHERE source = 'device' AND {_PARSED})
SELECT record_id, 'DEV-' || k AS industry_id, name AS product_name,
  CASE WHEN code <> '' THEN (CASE WHEN spec <> '' THEN spec ELSE 'Unknown' END) || ' (' || code || ')'
       ELSE (CASE WHEN spec <> '' THEN spec ELSE 'Unknown' END) END AS category,
  coalesce(nullif(concat_ws(' / ', nullif(c1, ''), nullif(c2, ''), nullif(c3, '')), ''), '未公开') AS registrant_region,
  day AS approval_date, CASE WHEN st <> '' THEN st ELSE 'Unknown' END AS status
FROM t
"""

FLATTEN_TRIALS_SQL = f"""
WITH t AS (SELECT record_id, json_extract(payload, '$.protocolSection') AS ps FROM registry_payloads
           WHERE source = 'trial' AND {_PARSED}),
i AS (SELECT record_id, ps,
  list_filter(CAST(coalesce(json_extract(ps, '$.armsInterventionsModule.interventions'), '[]') AS JSON[]),
              lambda x: upper(coalesce(json_extract_string(x, '$.type'), '')) IN ('DRUG', 'BIOLOGICAL')
                        AND coalesce(json_extract_string(x, '$.name'), '') <> '') AS drugs,
  list_filter(list_transform(CAST(coalesce(json_extract(ps, '$.contactsLocationsModule.locations'), '[]') AS JSON[]),
              lambda x: json_extract_string(x, '$.country')), lambda c: coalesce(c, '') <> '') AS countries,
  list_transform(CAST(coalesce(json_extract(ps, '$.designModule.phases'), '[]') AS VARCHAR[]), lambda p: upper(p)) AS phases
  FROM t)
SELECT record_id, 'RND-' || upper(coalesce(json_extract_string(ps, '$.identificationModule.nctId'), '')) AS industry_id,
  array_to_string(list_distinct_ordered, '；') AS product_name,
  CASE WHEN len(phases) > 0 THEN array_to_string(phases, ' / ') ELSE 'NA' END AS category,
  coalesce(nullif(array_to_string(countries_first3, ' / '), ''), '未公开') AS registrant_region
FROM (SELECT *,
  list_filter(list_transform(drugs[1:3], lambda x: json_extract_string(x, '$.name')),
              lambda x, idx: list_position(list_transform(drugs[1:3], lambda y: json_extract_string(y, '$.name')), x) = idx)
    AS list_distinct_ordered,
  list_filter(countries, lambda x, idx: list_position(countries, x) = idx)[1:3] AS countries_first3
  FROM i)
"""

FLATTEN_LISTINGS_SQL = f"""
WITH t AS (SELECT record_id,
  {_J.format(p='$.product_ndc')} AS ndc, {_J.format(p='$.brand_name')} AS brand, {_J.format(p='$.generic_name')} AS generic,
  {_J.format(p='$.product_type')} AS ptype, {_J.format(p='$.marketing_category')} AS mcat,
  {_jd('$.marketing_start_date')} AS start_day, {_jd('$.listing_expiration_date')} AS expiry
  FROM registry_payloads WHERE source = 'listing' AND {_PARSED})
SELECT record_id, 'MFG-' || ndc AS industry_id, CASE WHEN brand <> '' THEN brand ELSE generic END AS product_name,
  concat_ws(' / ', CASE WHEN ptype <> '' THEN ptype ELSE 'Unknown' END, nullif(mcat, '')) AS category,
  start_day AS approval_date,
  CASE WHEN expiry <> '' AND CAST(expiry AS DATE) >= current_date THEN '有效至 ' || expiry ELSE '目录已过期' END AS status
FROM t
"""


def _ap_day(v: str) -> str:
    """Whole-value ``yyyyMMdd`` or ``yyyy-M-d`` date of expression ``v`` (years 1900..today+5)."""
    t = f"trim(coalesce({v}, ''))"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{8}}$') AND year(try_strptime({t}, '%Y%m%d')) "
            f"BETWEEN 1900 AND year(current_date) + 5 THEN try_strptime({t}, '%Y%m%d')::DATE "
            f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') AND year(try_strptime({t}, '%Y-%m-%d')) "
            f"BETWEEN 1900 AND year(current_date) + 5 THEN try_strptime({t}, '%Y-%m-%d')::DATE END")


FLATTEN_DRUGS_SQL = f"""
WITH t AS (
  SELECT record_id, upper({_J.format(p='$.application_number')}) AS app,
         CAST(coalesce(json_extract(payload, '$.products'), '[]') AS JSON[]) AS prods,
         list_min(list_filter(list_transform(
           list_filter(CAST(coalesce(json_extract(payload, '$.submissions'), '[]') AS JSON[]),
                       lambda x: upper(coalesce(json_extract_string(x, '$.submission_status'), '')) = 'AP'),
           lambda x: {_ap_day("json_extract_string(x, '$.submission_status_date')")}),
           lambda d: d IS NOT NULL)) AS day
  FROM registry_payloads WHERE source = 'drug' AND {_PARSED}),
p AS (SELECT record_id, app, day, unnest(prods) AS prod, unnest(generate_series(0, len(prods) - 1)) AS position
      FROM t WHERE app <> '' AND day IS NOT NULL AND len(prods) > 0),
f AS (SELECT record_id, position, app, day,
        trim(regexp_replace(coalesce(json_extract_string(prod, '$.product_number'), ''), '\\s+', ' ', 'g')) AS num,
        trim(regexp_replace(coalesce(json_extract_string(prod, '$.brand_name'), ''), '\\s+', ' ', 'g')) AS brand,
        trim(regexp_replace(coalesce(json_extract_string(prod, '$.active_ingredients[0].name'), ''), '\\s+', ' ', 'g')) AS ingredient,
        trim(regexp_replace(coalesce(json_extract_string(prod, '$.dosage_form'), ''), '\\s+', ' ', 'g')) AS dosage,
        trim(regexp_replace(coalesce(json_extract_string(prod, '$.route'), ''), '\\s+', ' ', 'g')) AS route,
        trim(regexp_replace(coalesce(json_extract_string(prod, '$.marketing_status'), ''), '\\s+', ' ', 'g')) AS st
      FROM p)
SELECT record_id, CAST(position AS INTEGER) AS position,
       'DRUG-' || app || '-' || CASE WHEN num <> '' THEN num ELSE '001' END AS industry_id,
       CASE WHEN brand <> '' THEN brand ELSE ingredient END AS product_name,
       concat_ws(' / ', app, nullif(dosage, ''), nullif(route, '')) AS category,
       strftime(day, '%Y-%m-%d') AS approval_date, CASE WHEN st <> '' THEN st ELSE 'Unknown' END AS status
FROM f
"""

TAKE_QUOTA_SQL = f"""
WITH r AS ({READ_REGISTRY_RECORDS_SQL}),
p AS (SELECT r.record_id, r.source, r.main_id, g.fetched_at FROM r JOIN registry_payloads g USING (record_id)
      WHERE r.parsed AND regexp_matches(coalesce(r.main_id, ''), '[^\\s]')),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, main_id ORDER BY fetched_at, record_id) AS k FROM p) WHERE k = 1),
n AS (SELECT source, record_id, CAST(row_number() OVER (PARTITION BY source ORDER BY fetched_at, record_id) AS INTEGER) AS rank FROM f)
SELECT source, rank, record_id FROM n
WHERE rank <= CASE source WHEN 'device' THEN 150 WHEN 'drug' THEN 150 WHEN 'listing' THEN 100 WHEN 'trial' THEN 100 ELSE 0 END
"""

UNION_REGISTRY_SOURCES_SQL = f"""
SELECT industry_id, product_name, approval_date, 0 AS source_rank FROM product_raw
UNION ALL SELECT industry_id, product_name, approval_date, 1 FROM ({FLATTEN_DEVICES_SQL})
UNION ALL SELECT industry_id, product_name, approval_date, 2 FROM ({FLATTEN_DRUGS_SQL})
UNION ALL SELECT industry_id, product_name, approval_date, 3 FROM ({FLATTEN_LISTINGS_SQL})
UNION ALL SELECT industry_id, product_name, approval_day, 4 FROM (
  SELECT *, {_jd('$.protocolSection.statusModule.startDateStruct.date')} AS approval_day
  FROM registry_payloads WHERE source = 'trial' AND {_PARSED}) t
  JOIN ({FLATTEN_TRIALS_SQL}) f USING (record_id)
"""
