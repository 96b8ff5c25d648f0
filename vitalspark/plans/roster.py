"""Hospital rosters: notices that list reviewed hospitals, one token per line.

After its heading a list holds, for each hospital, its ordinal, sometimes the region that
starts there and a former name, its name and its grade.  The lines are read in one pass
that remembers the open record; everything after that is joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.operators.lookups import assign_by_range
from vitalspark.session import cut_lineage
from vitalspark.tables import load

HEADING = "年度三级医院复审名单"
COLUMN_TITLES = {"序号", "市（州）", "机构", "等次"}
GRADES = {"甲等", "乙等"}
HOSPITAL = "医院"
FORMERLY = "原"
UNDISCLOSED = "无法确认"
LEVELS = ["一级", "二级", "三级", "其他"]
EQUIPMENT_ANSWERS = ["有", "无", UNDISCLOSED]
EQUIPMENT = ["ct_available", "mri_available", "dsa_available"]
#: Facts that a roster has a column for and notices don't tell.
NOT_IN_NOTICES = ["approved_beds", "open_beds", "clinical_departments", *EQUIPMENT]

#: A task reads so many notices before it passes their entries on.
NOTICES_AT_ONCE = 100
ENTRY = "array<struct<ordinal:int,institution_name:string,former_name:string,printed_region:string,grade:string>>"


def read_entry(ordinal: int, parts: list[str], region: str | None, grade: str | None) -> tuple:
    """An entry from the lines between its ordinal and its grade; a region goes on until the next one."""
    hospitals = [part for part in parts if HOSPITAL in part]
    places = [part for part in parts if HOSPITAL not in part and not part.startswith(("（", "("))]
    former = [part.removeprefix(FORMERLY) for part in hospitals[:-1]]
    return ordinal, hospitals[-1] if hospitals else None, former[-1] if former else None, places[0] if places else region, grade


def read_list(body: str | None) -> list[tuple] | None:
    """The entries of a notice in order; None without the heading.

    An entry begins with the ordinal that is due and ends with its grade, or without one
    where the next ordinal comes first.  Column titles and blank lines may stand anywhere.
    """
    at = (body or "").find(HEADING)
    if at < 0:
        return None
    entries: list[tuple] = []
    parts: list[str] | None = None
    region = None

    def close(grade: str | None) -> None:
        nonlocal region, parts
        entries.append(read_entry(len(entries) + 1, parts, region, grade))
        region, parts = entries[-1][3], None

    for line in body[at:].split("\n"):
        token = "".join(line.split())
        if not token or token in COLUMN_TITLES:
            continue
        due = len(entries) + (1 if parts is None else 2)
        if token == str(due):
            if parts is not None:
                close(None)
            parts = []
        elif parts is not None and token in GRADES:
            close(token)
        elif parts is not None:
            parts.append(token)
    if parts is not None:
        # Nothing marks the end of a last entry without a grade, so only its first lines up to the name belong to it.
        named = next((i for i, part in enumerate(parts) if HOSPITAL in part and not part.startswith(FORMERLY)), -1)
        parts = parts[:named + 1]
        close(None)
    return entries


def read_bodies(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The entries of each notice, few notices at a time: entries take many times the memory of their notice."""
    for batch in bodies:
        for start in range(0, len(batch), NOTICES_AT_ONCE):
            yield batch.iloc[start:start + NOTICES_AT_ONCE].map(read_list)


def read_notices(notices: DataFrame) -> DataFrame:
    """Add ``entries`` to each notice; NULL where it holds no list."""
    return notices.withColumn("entries", F.pandas_udf(read_bodies, ENTRY)("body"))


def roster_rows(notices: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per listed hospital, with the region of its ordinal.

    ``ranges`` gives the regions of each notice by ordinal (notice_id, first_no, last_no,
    region); of several, the one with the least range_id counts.  Where none holds the
    ordinal, the region printed in the notice stands in.
    """
    listed = read_notices(notices).select("notice_id", "published_on", "source_url", F.inline("entries"))
    found = assign_by_range(listed.select("notice_id", "ordinal"), "ordinal", ranges.select("notice_id", "first_no", "last_no", "range_id", "region"),
                            "first_no", "last_no", by=["notice_id"])
    regions = found.groupBy("notice_id", "ordinal").agg(F.min_by("region", "range_id").alias("range_region"))
    return listed.join(regions, ["notice_id", "ordinal"]).select(
        F.format_string("HOSP-%d-%03d", "notice_id", "ordinal").alias("institution_id"), "notice_id", "ordinal", "institution_name", "former_name",
        F.coalesce("range_region", "printed_region").alias("region"), "printed_region", F.lit("综合医院").alias("institution_type"),
        F.lit("三级").alias("institution_level"), "grade", *(F.lit(UNDISCLOSED).alias(c) for c in NOT_IN_NOTICES),
        F.col("source_url").alias("source"), F.col("published_on").alias("update_date"))


def roster_violations(roster: DataFrame, notices: DataFrame) -> DataFrame:
    """What is wrong with a roster, one row per finding: (notice_id, ordinal, rule, detail).

    Rules on a hospital: missing_name, missing_grade, missing_region, region_differs (from the
    one printed in the notice), invalid_level, invalid_equipment, repeated_id, and
    repeated_name for every use of a name that its notice uses more than once.  Rules on a
    notice, without an ordinal: no_list and wrong_count.
    """
    same = {name: F.count(F.col(name)).over(Window.partitionBy("notice_id", name)) for name in ("institution_id", "institution_name")}
    counted = roster.withColumns({f"n_{name}": times for name, times in same.items()})

    def rule(name: str, broken, detail) -> F.Column:
        return F.when(F.coalesce(broken, F.lit(False)), F.struct(F.lit(name).alias("rule"), detail.cast("string").alias("detail")))

    nothing = F.lit(None)
    equipment = [~F.coalesce(F.col(c), F.lit("")).isin(EQUIPMENT_ANSWERS) for c in EQUIPMENT]
    found = F.array_compact(F.array(
        rule("missing_name", F.col("institution_name").isNull(), nothing), rule("missing_grade", F.col("grade").isNull(), nothing),
        rule("missing_region", F.col("region").isNull(), nothing),
        rule("region_differs", F.col("region") != F.col("printed_region"), F.concat_ws(" / ", "region", "printed_region")),
        rule("invalid_level", ~F.coalesce(F.col("institution_level"), F.lit("")).isin(LEVELS), F.col("institution_level")),
        rule("invalid_equipment", equipment[0] | equipment[1] | equipment[2], F.concat_ws(" / ", *EQUIPMENT)),
        rule("repeated_id", F.col("n_institution_id") > 1, F.col("institution_id")),
        rule("repeated_name", F.col("n_institution_name") > 1, F.col("institution_name"))))
    of_hospitals = counted.select("notice_id", "ordinal", F.inline(found))

    sizes = roster.groupBy("notice_id").agg(F.count(F.lit(1)).alias("listed"))
    notice = notices.select("notice_id", "declared_count").join(sizes, "notice_id", "left")
    of_notices = notice.select("notice_id", F.lit(None).cast("int").alias("ordinal"), F.inline(F.array_compact(F.array(
        rule("no_list", F.col("listed").isNull(), nothing),
        rule("wrong_count", F.col("listed") != F.col("declared_count"), F.concat(F.lit("declared "), "declared_count", F.lit(", listed "), "listed"))))))
    return of_hospitals.unionByName(of_notices)


def extract_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hospitals of all roster notices, with regions by ordinal range."""
    return roster_rows(load(spark, tables_dir, "roster_notices"), load(spark, tables_dir, "roster_ranges"))


def validate_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rule violations of the extracted roster."""
    return roster_violations(cut_lineage(extract_roster(spark, tables_dir)), load(spark, tables_dir, "roster_notices"))
