"""The back office's view of the catalogue: full lists in display order, and the history of every entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.operators.dedup import dense_rank_ids
from vitalspark.plans.catalog import import_contents
from vitalspark.tables import load

ENTRY_COLUMNS = ["resource_name", "resource_status", "security_level", "record_count"]


def number_lists(items: DataFrame) -> DataFrame:
    """Add ``position``, from 1 without gaps in each ``list``: latest ``updated`` first, NULL last, then the least item_id.

    All lists are numbered together, and each one's first number is taken off, so a very long
    list is not sorted by one task.
    """
    numbered = dense_rank_ids(items, [F.col("list"), F.col("updated").desc_nulls_last(), F.col("item_id")], "seq")
    firsts = numbered.groupBy("list").agg(F.min("seq").alias("first"))
    return numbered.join(firsts, "list").withColumn("position", F.col("seq") - F.col("first") + 1)


def with_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``cate_name``, also of disabled categories; NULL without a category."""
    names = categories.select(F.col("cate_id").alias("category_id"), "cate_name")
    return items.join(names, "category_id", "left").select("list", "item_id", "name", "cate_name", "updated")


def admin_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All catalogued resources and all articles of each type, whatever their status, in the order the back office shows them."""
    resources = load(spark, tables_dir, "data_resource", ["resource_id", "resource_name", "category_id", "update_time"]).select(
        F.lit("resource").alias("list"), F.col("resource_id").alias("item_id"), F.col("resource_name").alias("name"), "category_id",
        F.col("update_time").cast("timestamp").alias("updated"))
    raw = load(spark, tables_dir, "articles_raw",
               ["crawl_seq", "title", "content_type", "summary", "source", "source_url", "publish_date", "status", "fetched_at"])
    articles = import_contents(raw, also=["fetched_at"])[0].select(
        F.col("content_type").alias("list"), F.col("crawl_seq").alias("item_id"), F.col("title").alias("name"), "category_id",
        F.col("fetched_at").cast("timestamp").alias("updated"))
    items = (with_category(resources, load(spark, tables_dir, "resource_category"))
             .unionByName(with_category(articles, load(spark, tables_dir, "content_category"))))
    return number_lists(items).select("list", "item_id", "name", "cate_name", "position")


def replay_changes(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each entry with its period of validity.

    Changes apply in the order of their time, then their id; one delivered twice applies
    once.  Version 0 is the entry in ``resources``.  A change that is no delete starts a
    version and inherits what it leaves NULL from the version before; after a delete there
    is nothing to inherit.  A version ends with the next change, a delete included.
    """
    content = [c for c in changes.columns if c != "change_id"]
    once = changes.groupBy(*content).agg(F.min("change_id").alias("change_id"))
    first = resources.select("resource_id", F.lit(None).cast("string").alias("op"), F.lit(None).cast(changes.schema["changed_at"].dataType).alias("changed_at"),
                             *ENTRY_COLUMNS, F.lit(None).cast("bigint").alias("change_id"))
    events = first.unionByName(once.select(first.columns))
    order = [F.col("op").isNotNull(), "changed_at", "change_id"]
    so_far = Window.partitionBy("resource_id").orderBy(*order)
    deleted = F.col("op") == "delete"
    told = events.withColumns({
        "version": F.count_if(F.col("op").isNotNull() & ~deleted).over(so_far).cast("int"),
        "life": F.count_if(F.coalesce(deleted, F.lit(False))).over(so_far),
        "valid_to": F.lead("changed_at").over(so_far)})
    same_life = Window.partitionBy("resource_id", "life").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # The delete itself opens the next life, and its own values must not be inherited.
    kept = told.withColumns({c: F.last(F.when(~F.coalesce(deleted, F.lit(False)), F.col(c)), ignorenulls=True).over(same_life) for c in ENTRY_COLUMNS})
    return (kept.where("op is null or op != 'delete'")
            .select("resource_id", "version", F.col("changed_at").alias("valid_from"), "valid_to", *ENTRY_COLUMNS))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each catalogue entry, replayed from the change feed."""
    return replay_changes(load(spark, tables_dir, "data_resource", ["resource_id", *ENTRY_COLUMNS]), load(spark, tables_dir, "resource_changes"))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

ADMIN_LISTS_SQL = """
WITH articles AS (
  SELECT CASE trim(content_type) WHEN '政策' THEN 'policy' WHEN 'policy' THEN 'policy' WHEN '知识' THEN 'knowledge' WHEN 'knowledge' THEN 'knowledge'
              WHEN '应用' THEN 'application' WHEN 'application' THEN 'application' ELSE 'news' END AS list,
         crawl_seq AS item_id, trim(title) AS name, fetched_at AS updated
  FROM articles_raw WHERE trim(title) <> ''),
items AS (
  SELECT 'resource' AS list, resource_id AS item_id, resource_name AS name, c.cate_name, r.update_time AS updated
  FROM data_resource r LEFT JOIN resource_category c ON c.cate_id = r.category_id
  UNION ALL
  SELECT a.list, item_id, name, c.cate_name, CAST(updated AS TIMESTAMP)
  FROM articles a LEFT JOIN content_category c ON c.cate_id = CASE a.list WHEN 'policy' THEN 2 WHEN 'knowledge' THEN 3 ELSE 1 END)
SELECT list, item_id, name, cate_name, row_number() OVER (PARTITION BY list ORDER BY updated DESC NULLS LAST, item_id) AS position
FROM items
"""

CATALOG_HISTORY_SQL = """
WITH RECURSIVE once AS (
  SELECT min(change_id) AS change_id, resource_id, op, changed_at, resource_name, resource_status, security_level, record_count
  FROM resource_changes GROUP BY ALL),
steps AS (
  SELECT *, row_number() OVER w AS step, lead(changed_at) OVER w AS valid_to FROM once
  WINDOW w AS (PARTITION BY resource_id ORDER BY changed_at, change_id)),
versions AS (
  SELECT i.resource_id, 0::BIGINT AS step, 0 AS version, FALSE AS gone, NULL::TIMESTAMPTZ AS valid_from, f.changed_at::TIMESTAMPTZ AS valid_to,
         d.resource_name, d.resource_status, d.security_level, d.record_count
  FROM (SELECT resource_id FROM data_resource UNION SELECT resource_id FROM resource_changes) i
  LEFT JOIN data_resource d USING (resource_id) LEFT JOIN steps f ON f.resource_id = i.resource_id AND f.step = 1
  UNION ALL
  SELECT s.resource_id, s.step, v.version + CASE WHEN s.op = 'delete' THEN 0 ELSE 1 END, s.op = 'delete', s.changed_at::TIMESTAMPTZ, s.valid_to::TIMESTAMPTZ,
         CASE WHEN s.op <> 'delete' THEN coalesce(s.resource_name, v.resource_name) END,
         CASE WHEN s.op <> 'delete' THEN coalesce(s.resource_status, v.resource_status) END,
         CASE WHEN s.op <> 'delete' THEN coalesce(s.security_level, v.security_level) END,
         CASE WHEN s.op <> 'delete' THEN coalesce(s.record_count, v.record_count) END
  FROM versions v JOIN steps s ON s.resource_id = v.resource_id AND s.step = v.step + 1)
SELECT resource_id, version, valid_from, valid_to, resource_name, resource_status, security_level, record_count
FROM versions WHERE NOT gone AND (step > 0 OR resource_id IN (SELECT resource_id FROM data_resource))
"""
