"""Catalogue jobs: the dataset and article catalogue behind the portal, its lists,
pages, counts and maintenance (change merges, inserts, upserts, deletes, reloads)."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.functions.classify import lookup
from vitalspark.functions.text import strip_ws, truncate
from vitalspark.operators import catalog as ops
from vitalspark.operators.dedup import dense_rank_ids
from vitalspark.operators.lookups import attach, small_side
from vitalspark.operators.rules import keyword_match
from vitalspark.plans.layers import write_layer, write_report
from vitalspark.session import fresh_path, job_path
from vitalspark.tables import load, read_if_present

PUBLISHED = "已发布"
DRAFT = "草稿"
PUBLIC = "公开"


def _resources(spark, tables_dir, columns=None):
    return load(spark, tables_dir, "data_resource", columns)


# --------------------------------------------------------------------------- lists and counts


def attach_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogued resource with its category name (NULL when the category is missing)."""
    res = _resources(spark, tables_dir, ["resource_id", "category_id"])
    cats = load(spark, tables_dir, "resource_category", ["cate_id", "cate_name"])
    return attach(res, cats, "category_id", "cate_id", ["cate_name"]).select("resource_id", "category_id", "cate_name")


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published resources per enabled category (name, value, sort, cate_id); the status test
    belongs to the join, so a category without published resources shows 0."""
    cats = load(spark, tables_dir, "resource_category", ["cate_id", "cate_name", "sort", "status"]).filter("status = 1")
    counts = (_resources(spark, tables_dir, ["category_id", "resource_status"])
              .filter(F.col("resource_status") == PUBLISHED)
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("n")))
    joined = cats.join(counts, cats.cate_id == counts.category_id, "left")
    return joined.select(F.col("cate_name").alias("name"), F.coalesce("n", F.lit(0)).cast("bigint").alias("value"),
                         "sort", "cate_id")


def resource_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resource category chart in display order."""
    return category_counts(spark, tables_dir).orderBy("sort", "cate_id").drop("cate_id")


def catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals for the portal and admin pages, one pass per table."""
    art = load(spark, tables_dir, "articles_raw", ["status", "content_type"])
    pub = F.col("status") == "published"
    a = art.agg(F.count_if(pub).alias("published_articles"),
                F.count_if(pub & (F.col("content_type") == "news")).alias("published_news"),
                F.count_if(pub & (F.col("content_type") == "policy")).alias("published_policy"),
                F.count_if(pub & (F.col("content_type") == "knowledge")).alias("published_knowledge"))
    r = _resources(spark, tables_dir, ["resource_status", "security_level"]).agg(
        F.count_if(F.col("resource_status") == PUBLISHED).alias("published_resources"),
        F.count_if((F.col("resource_status") == PUBLISHED) & (F.col("security_level") == PUBLIC)).alias("public_resources"))
    c = load(spark, tables_dir, "content_category", ["status"]).agg(
        F.count_if(F.col("status") == 1).alias("enabled_content_categories"))
    parts = []
    for df in (a, r, c):
        names = df.columns
        parts.append(df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("bigint").alias("value"))
                                                  for n in names])).alias("kv")).select("kv.*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def page_resources(spark: SparkSession, tables_dir: str, page_no: int = 1, size: int = 10) -> DataFrame:
    """One page of public, published datasets, newest update first, with the candidate total."""
    cand = (_resources(spark, tables_dir, ["resource_id", "resource_name", "update_time", "security_level",
                                           "resource_status"])
            .filter((F.col("security_level") == PUBLIC) & (F.col("resource_status") == PUBLISHED))
            .select("resource_id", "resource_name", "update_time"))
    order = [F.col("update_time").desc_nulls_last(), F.col("resource_id").asc()]
    return ops.page(cand, order, page_no, size, cand.count())


def list_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled content categories in display order (a fixed-size lookup table)."""
    cats = load(spark, tables_dir, "content_category", ["cate_id", "cate_name", "content_type", "sort", "status"])
    w = Window.orderBy("sort", "cate_id")
    return (cats.filter("status = 1").withColumn("position", F.row_number().over(w).cast("int"))
            .select("cate_id", "cate_name", "content_type", "sort", "position"))


def catalog_delete(spark: SparkSession, tables_dir: str, protected: list | None = None) -> DataFrame:
    """Catalogue rows remaining after delete changes, sparing protected ids."""
    res = _resources(spark, tables_dir)
    deletes = load(spark, tables_dir, "resource_changes", ["resource_id", "op"]).filter(F.col("op") == "delete")
    return ops.delete_by_key(res, deletes, "resource_id", protected).select("resource_id", "resource_name")


# --------------------------------------------------------------------------- changes

CATALOG_COLUMNS = ["resource_id", "resource_name", "resource_status", "security_level", "record_count"]


def catalog_change_merge(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the whole change feed to the catalogue and write the new snapshot.

    Changes are kept in a table below ``store_root``; a later run with the same folder
    appends only those that have come since.  The snapshot follows from the catalogue and
    all kept changes, whatever order they came in."""
    root = store_root or fresh_path(spark, "catalog", "store")
    feed = load(spark, tables_dir, "resource_changes")
    kept = read_if_present(spark, f"{root}/changes")
    (feed if kept is None else feed.subtract(kept)).write.mode("append").parquet(f"{root}/changes")
    merged = ops.merge_changes(_resources(spark, tables_dir), spark.read.parquet(f"{root}/changes"))
    return write_layer(merged, f"{root}/snapshot").select(*CATALOG_COLUMNS)


def append_rows(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Insert catalogue rows from insert changes: one candidate per name (least change_id), names
    already catalogued are rejected (reported with a reason), new ids above every existing id."""
    res = _resources(spark, tables_dir)
    ch = load(spark, tables_dir, "resource_changes").filter((F.col("op") == "insert") & F.col("resource_name").isNotNull())
    first = (ch.groupBy("resource_name").agg(F.min_by(F.struct(*[F.col(c) for c in ch.columns]), F.col("change_id")).alias("c"))
             .select("c.*"))
    existing = res.select("resource_name").distinct()
    rejected = first.join(existing, "resource_name", "left_semi").withColumn("reason", F.lit("name_exists"))
    accepted = first.join(existing, "resource_name", "left_anti")
    max_id = res.agg(F.max("resource_id")).first()[0] or 0
    numbered = dense_rank_ids(accepted, ["change_id"], "n")
    new_rows = numbered.select(
        (F.lit(max_id) + F.col("n")).cast("bigint").alias("resource_id"), "resource_name",
        F.coalesce("resource_status", F.lit(DRAFT)).alias("resource_status"),
        F.coalesce("security_level", F.lit(PUBLIC)).alias("security_level"),
        F.col("record_count").cast("bigint").alias("record_count"),
        F.col("changed_at").cast("timestamp_ntz").alias("create_time"))
    out = res.unionByName(new_rows, allowMissingColumns=True)
    write_layer(rejected.select("change_id", "resource_name", "reason"),
                report_path or job_path(spark, "catalog", "append_rejected"))
    return out.select("resource_id", "resource_name", "resource_status", "security_level")


def dataset_register(spark: SparkSession, tables_dir: str, name: str = "portal_contents_clean",
                     location: str | None = None, as_of: _dt.datetime | None = None,
                     description: str | None = None) -> DataFrame:
    """Record a dataset (here the collected articles) in the catalogue keyed on its name:
    update every entry with that name, or insert one with a new id; write the new snapshot."""
    res = _resources(spark, tables_dir)
    rows = load(spark, tables_dir, "articles_raw", ["crawl_seq"]).count()
    location = location or f"{tables_dir.rstrip('/')}/articles_raw.parquet"
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    description = description or f"清洗后的门户资讯数据，共 {rows} 条记录"
    hit = F.col("resource_name") == F.lit(name)
    updated = (res.withColumn("record_count", F.when(hit, F.lit(rows)).otherwise(F.col("record_count")))
               .withColumn("update_time", F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("update_time")))
               .withColumn("hdfs_path", F.when(hit, F.lit(location)).otherwise(F.col("hdfs_path")))
               .withColumn("description", F.when(hit, F.lit(description)).otherwise(F.col("description"))))
    exists = res.filter(hit).limit(1).count() > 0
    if not exists:
        max_id = res.agg(F.max("resource_id")).first()[0] or 0
        new = spark.createDataFrame(
            [(max_id + 1, name, "数据集", "collected", "parquet", "hdfs", location, rows, "按需", as_of,
              PUBLIC, PUBLISHED, description, as_of)],
            "resource_id bigint, resource_name string, resource_type string, source_type string, file_format string, "
            "storage_location string, hdfs_path string, record_count bigint, update_frequency string, "
            "update_time timestamp_ntz, security_level string, resource_status string, description string, "
            "create_time timestamp_ntz")
        updated = updated.unionByName(new, allowMissingColumns=True)
    snap = write_layer(updated, fresh_path(spark, "catalog", "data_resource"))
    return snap.select("resource_id", "resource_name", "record_count", "hdfs_path", "resource_status", "security_level")


def reload_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Reseed the resource categories with ids 1, 2, ... in (sort, cate_id) order, replacing the table."""
    cats = load(spark, tables_dir, "resource_category", ["cate_id", "cate_name", "sort", "status"])
    w = Window.orderBy("sort", "cate_id")
    reseeded = cats.withColumn("cate_id", F.row_number().over(w).cast("int")).select("cate_id", "cate_name", "sort", "status")
    return write_layer(reseeded, target or job_path(spark, "catalog", "resource_category"))


# --------------------------------------------------------------------------- article catalogue

# Article type spellings accepted on import and the type each stands for.
TYPE_ALIASES = {"news": "news", "policy": "policy", "knowledge": "knowledge", "application": "application",
                "新闻": "news", "政策": "policy", "知识": "knowledge", "应用": "application"}
# Content category id of each article type.
TYPE_CATEGORY_IDS = {"news": 1, "policy": 2, "knowledge": 3, "application": 1}


def import_contents(raw: DataFrame, also: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Collected articles -> catalogue rows and rejected rows (blank title); columns in ``also`` are carried along."""
    title = strip_ws(F.col("title"))
    ok = F.coalesce(title != "", F.lit(False))
    ctype = lookup(TYPE_ALIASES, F.col("content_type"), "news")
    rows = raw.filter(ok).select(
        "crawl_seq", ctype.alias("content_type"),
        lookup(TYPE_CATEGORY_IDS, ctype).cast("int").alias("category_id"),
        title.alias("title"),
        truncate("summary", 500).alias("summary"),
        truncate("source", 100).alias("source"),
        truncate("source_url", 300).alias("source_url"),
        F.when(F.coalesce(F.col("publish_date"), F.lit("")) != "", F.substring("publish_date", 1, 10)).alias("publish_date"),
        F.when(F.col("status").isin("published", "已发布", "1"), 1).otherwise(0).cast("int").alias("status"), *(also or []))
    rejected = raw.filter(~ok).select("crawl_seq", F.lit("blank_title").alias("reason"))
    return rows, rejected


def contents_catalog_import(spark: SparkSession, tables_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Articles to catalogue rows; rows are appended to the article catalogue and the number of
    rejected rows is reported."""
    raw = load(spark, tables_dir, "articles_raw",
               ["crawl_seq", "title", "content_type", "summary", "source", "source_url", "publish_date", "status"])
    rows, rejected = import_contents(raw)
    batch = f"import-{uuid.uuid4().hex[:12]}"
    target = catalog_path or job_path(spark, "catalog", "portal_content")
    rows.withColumn("import_batch", F.lit(batch)).write.mode("append").parquet(target)
    write_report(spark, {"batch": batch, "rejected": rejected.count()}, job_path(spark, "catalog", "import_report", batch))
    return spark.read.parquet(target).filter(F.col("import_batch") == batch).drop("import_batch")


def page_contents(spark: SparkSession, tables_dir: str, content_type: str = "news", page_no: int = 1,
                  size: int = 12) -> DataFrame:
    """One page of published catalogue articles of a type (an unknown type filters nothing),
    newest first, with category name and total."""
    raw = load(spark, tables_dir, "articles_raw",
               ["crawl_seq", "title", "content_type", "summary", "source", "source_url", "publish_date", "status"])
    rows, _ = import_contents(raw)
    cand = rows.filter(F.col("status") == 1)
    if content_type in ("news", "policy", "knowledge"):
        cand = cand.filter(F.col("content_type") == content_type)
    cats = load(spark, tables_dir, "content_category", ["cate_id", "cate_name"])
    order = [F.col("publish_date").desc_nulls_last(), F.col("crawl_seq").asc()]
    paged = ops.page(cand.select("crawl_seq", "content_type", "category_id", "publish_date"), order, page_no, size,
                     cand.count())
    named = paged.join(small_side(cats), paged.category_id == cats.cate_id, "left")
    return named.select("crawl_seq", "content_type", "cate_name", "position", "total")


def keyword_search(spark: SparkSession, tables_dir: str, keyword: str = "健康") -> DataFrame:
    """Published articles whose category, type, title or summary contain ``keyword``; the whole
    table is filtered before any paging."""
    df = load(spark, tables_dir, "articles_raw", ["crawl_seq", "status", "category", "content_type", "title", "summary"])
    return (df.filter(F.col("status") == "published")
            .filter(keyword_match(["category", "content_type", "title", "summary"], keyword))
            .select("crawl_seq"))



# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

ATTACH_CATEGORY_SQL = """
SELECT r.resource_id, r.category_id, c.cate_name
FROM data_resource r LEFT JOIN resource_category c ON c.cate_id = r.category_id
"""

RESOURCE_CATEGORY_COUNTS_SQL = """
SELECT c.cate_name AS name, CAST(count(r.resource_id) AS BIGINT) AS value, c.sort
FROM resource_category c
LEFT JOIN data_resource r ON r.category_id = c.cate_id AND r.resource_status = '已发布'
WHERE c.status = 1 GROUP BY c.cate_id, c.cate_name, c.sort
"""

CATALOG_COUNTS_SQL = """
SELECT 'published_articles' AS name, count(*) FILTER (WHERE status = 'published') AS value FROM articles_raw
UNION ALL SELECT 'published_news', count(*) FILTER (WHERE status = 'published' AND content_type = 'news') FROM articles_raw
UNION ALL SELECT 'published_policy', count(*) FILTER (WHERE status = 'published' AND content_type = 'policy') FROM articles_raw
UNION ALL SELECT 'published_knowledge', count(*) FILTER (WHERE status = 'published' AND content_type = 'knowledge') FROM articles_raw
UNION ALL SELECT 'published_resources', count(*) FILTER (WHERE resource_status = '已发布') FROM data_resource
UNION ALL SELECT 'public_resources', count(*) FILTER (WHERE resource_status = '已发布' AND security_level = '公开') FROM data_resource
UNION ALL SELECT 'enabled_content_categories', count(*) FILTER (WHERE status = 1) FROM content_category
"""

PAGE_RESOURCES_SQL = """
WITH c AS (SELECT resource_id, resource_name, update_time FROM data_resource
           WHERE security_level = '公开' AND resource_status = '已发布'),
n AS (SELECT *, row_number() OVER (ORDER BY update_time DESC NULLS LAST, resource_id) AS position,
             count(*) OVER () AS total FROM c)
SELECT resource_id, resource_name, update_time, position, total FROM n WHERE position BETWEEN 1 AND 10
"""

LIST_CATALOG_SQL = """
SELECT cate_id, cate_name, content_type, sort, CAST(row_number() OVER (ORDER BY sort, cate_id) AS INTEGER) AS position
FROM content_category WHERE status = 1
"""

CATALOG_DELETE_SQL = """
SELECT resource_id, resource_name FROM data_resource
WHERE resource_id NOT IN (SELECT resource_id FROM resource_changes WHERE op = 'delete')
"""

CATALOG_CHANGE_MERGE_SQL = """
WITH d AS (
  SELECT min(change_id) AS change_id, resource_id, op, changed_at, resource_name, resource_status, security_level, record_count
  FROM resource_changes GROUP BY resource_id, op, changed_at, resource_name, resource_status, security_level, record_count),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM d) WHERE rn = 1)
SELECT coalesce(r.resource_id, l.resource_id) AS resource_id,
       coalesce(l.resource_name, r.resource_name) AS resource_name,
       coalesce(l.resource_status, r.resource_status) AS resource_status,
       coalesce(l.security_level, r.security_level) AS security_level,
       coalesce(l.record_count, r.record_count) AS record_count
FROM data_resource r FULL OUTER JOIN l ON r.resource_id = l.resource_id
WHERE coalesce(l.op, '') <> 'delete'
"""

APPEND_ROWS_SQL = """
WITH cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource_name ORDER BY change_id) AS rn
                 FROM resource_changes WHERE op = 'insert' AND resource_name IS NOT NULL) WHERE rn = 1),
ok AS (SELECT * FROM cand WHERE resource_name NOT IN (SELECT resource_name FROM data_resource))
SELECT resource_id, resource_name, resource_status, security_level FROM data_resource
UNION ALL
SELECT (SELECT max(resource_id) FROM data_resource) + row_number() OVER (ORDER BY change_id),
       resource_name, coalesce(resource_status, '草稿'), coalesce(security_level, '公开') FROM ok
"""

RELOAD_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sort, cate_id) AS INTEGER) AS cate_id, cate_name, sort, status FROM resource_category
"""

_TITLE_TRIM = "regexp_replace(title, '^[\\s\\x{3000}]+|[\\s\\x{3000}]+$', '', 'g')"

CONTENTS_CATALOG_IMPORT_SQL = f"""
WITH t AS (SELECT *, CASE content_type WHEN 'news' THEN 'news' WHEN 'policy' THEN 'policy' WHEN 'knowledge' THEN 'knowledge'
             WHEN 'application' THEN 'application' WHEN '新闻' THEN 'news' WHEN '政策' THEN 'policy'
             WHEN '知识' THEN 'knowledge' WHEN '应用' THEN 'application' ELSE 'news' END AS ctype
           FROM articles_raw)
SELECT crawl_seq, ctype AS content_type,
       CAST(CASE ctype WHEN 'policy' THEN 2 WHEN 'knowledge' THEN 3 ELSE 1 END AS INTEGER) AS category_id,
       {_TITLE_TRIM} AS title,
       substring(coalesce(summary, ''), 1, 500) AS summary, substring(coalesce(source, ''), 1, 100) AS source,
       substring(coalesce(source_url, ''), 1, 300) AS source_url,
       CASE WHEN coalesce(publish_date, '') = '' THEN NULL ELSE substring(publish_date, 1, 10) END AS publish_date,
       CAST(CASE WHEN status IN ('published', '已发布', '1') THEN 1 ELSE 0 END AS INTEGER) AS status
FROM t WHERE coalesce({_TITLE_TRIM}, '') <> ''
"""

PAGE_CONTENTS_SQL = f"""
WITH c AS (SELECT * FROM ({CONTENTS_CATALOG_IMPORT_SQL}) i WHERE status = 1 AND content_type = 'news'),
n AS (SELECT c.crawl_seq, c.content_type, cc.cate_name,
             row_number() OVER (ORDER BY c.publish_date DESC NULLS LAST, c.crawl_seq) AS position, count(*) OVER () AS total
      FROM c LEFT JOIN content_category cc ON cc.cate_id = c.category_id)
SELECT * FROM n WHERE position BETWEEN 1 AND 12
"""

KEYWORD_SEARCH_SQL = """
SELECT crawl_seq FROM articles_raw
WHERE status = 'published' AND contains(concat_ws(' ', category, content_type, title, summary), '健康')
"""
