"""Medical panel from metric snapshots: per-province tables of metric x year (as captured
from the statistics site) -> one row per province-year with eleven scaled counts, the
complete 2014-2023 panel, rates, ids and validation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import safe_rate, scale_count
from vitalspark.plans.medical import RATE_SPECS, validate_panel
from vitalspark.sources.raw import MEDICAL_COLUMNS, MEDICAL_COUNTS

# Snapshot metric labels, the panel column each fills and the unit multiplier (万 = 10,000).
SNAPSHOT_METRICS = {
    "医疗卫生机构数 (个)": ("medical_health_institutions", 1),
    "医院数 (个)": ("hospitals", 1),
    "基层医疗卫生机构数 (个)": ("primary_healthcare_institutions", 1),
    "专业公共卫生机构数 (个)": ("specialized_public_health_institutions", 1),
    "卫生技术人员数 (万人)": ("health_technicians", 10_000),
    "执业 (助理) 医师数 (万人)": ("licensed_assistant_physicians", 10_000),
    "注册护士数 (万人)": ("registered_nurses", 10_000),
    "医疗卫生机构床位数 (万张)": ("medical_health_beds", 10_000),
    "医院床位数 (万张)": ("hospital_beds", 10_000),
    "基层医疗卫生机构床位数 (万张)": ("primary_healthcare_beds", 10_000),
    "年末常住人口 (万人)": ("permanent_population", 10_000),
}
RATE_COLUMNS = {"beds_per_1000": "beds_per_1000_people", "physicians_per_1000": "physicians_per_1000_people",
                "nurses_per_1000": "nurses_per_1000_people", "institutions_per_10000": "institutions_per_10000_people",
                "hospital_beds_share": "hospital_beds_share", "primary_institution_share": "primary_institution_share"}

SNAPSHOT_SCHEMA = ("source_url string, captured_at string, "
                   "data array<struct<province: string, headers: array<string>, rows: array<array<string>>>>")


def snapshot_cells(snapshots: DataFrame) -> DataFrame:
    """Snapshot JSON rows (column ``snapshot``) -> (province, metric, year, text, capture order)."""
    parsed = snapshots.select(F.from_json("snapshot", SNAPSHOT_SCHEMA).alias("s"), F.col("snapshot_no"))
    tables = parsed.select("snapshot_no", F.col("s.source_url").alias("source_url"), F.explode("s.data").alias("t"))
    rows = tables.select("snapshot_no", "source_url", F.col("t.province").alias("province"),
                         F.col("t.headers").alias("headers"), F.posexplode("t.rows").alias("row_no", "row"))
    years = F.transform(rows.headers, lambda h, i: F.struct(i.alias("i"), F.regexp_extract(h, "((?:19|20)[0-9]{2})", 1).alias("y")))
    cells = rows.select("snapshot_no", "source_url", "province", "row_no", F.get(F.col("row"), 0).alias("metric"),
                        F.explode(F.filter(years, lambda x: (x["i"] > 0) & (x["y"] != ""))).alias("h"), "row")
    return cells.select("snapshot_no", "source_url", "province", "row_no", "metric",
                        F.col("h.y").cast("int").alias("year"), F.get(F.col("row"), F.col("h.i")).alias("text"))


def pivot_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (province, year) with the eleven scaled counts.  Short rows give NULL cells,
    unknown metric labels are ignored and the last repeat of a metric wins.  Cells that are not
    numbers are reported in ``bad_cells``."""
    metrics = snapshots.sparkSession.createDataFrame(
        [(label, col, mult) for label, (col, mult) in SNAPSHOT_METRICS.items()], "metric string, column string, multiplier int")
    cells = snapshot_cells(snapshots).join(F.broadcast(metrics), "metric")
    value, ok = scale_count(F.col("text"), 1)
    scaled = cells.withColumn("value", F.when(F.col("multiplier") == 1, value).otherwise(
        scale_count(F.col("text"), 10_000)[0])).withColumn("ok", ok)
    latest = (scaled.groupBy("province", "year", "column")
              .agg(F.max_by(F.struct("value", "ok"), F.struct("snapshot_no", "row_no")).alias("v")))
    wide = latest.groupBy("province", "year").pivot("column", [c for c, _ in SNAPSHOT_METRICS.values()]).agg(F.first("v.value"))
    bad = latest.groupBy("province", "year").agg(F.count_if(~F.col("v.ok")).alias("bad_cells"))
    return wide.join(bad, ["province", "year"], "left")


def build_panel(snapshots: DataFrame, codes: DataFrame, as_of: _dt.date | None = None,
                first_year: int = 2014, last_year: int = 2023, source: str = "") -> DataFrame:
    """Complete panel: every province of ``codes`` (province, province_code) for every year of
    the span, absent years with NULL counts; rates; ids ``CN-<code>-<year>``."""
    as_of = as_of or _dt.date.today()
    wide = pivot_snapshots(snapshots)
    frame = codes.select("province", "province_code", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    panel = frame.join(wide, ["province", "year"], "left")
    rates = [safe_rate(F.col(n), F.col(d), s).alias(RATE_COLUMNS[name]) for name, (n, d, s) in RATE_SPECS.items()]
    out = panel.select(
        F.concat(F.lit("CN-"), F.col("province_code"), F.lit("-"), F.col("year").cast("string")).alias("record_id"),
        F.col("year").cast("int").alias("year"), "province_code", "province",
        *[F.col(c).cast("bigint").alias(c) for c in MEDICAL_COUNTS], *rates,
        F.lit(source).alias("source"), F.lit(as_of.isoformat()).alias("update_date"))
    return out.select(*MEDICAL_COLUMNS)


def unmatched_provinces(wide: DataFrame, codes: DataFrame) -> DataFrame:
    """Provinces in the snapshots but not in the code table, and the reverse."""
    snap = wide.select("province").distinct()
    known = codes.select("province").distinct()
    return (snap.join(known, "province", "left_anti").withColumn("problem", F.lit("unknown_province"))
            .unionByName(known.join(snap, "province", "left_anti").withColumn("problem", F.lit("missing_in_snapshot"))))


def panel_rules(panel: DataFrame) -> DataFrame:
    return validate_panel(panel)
