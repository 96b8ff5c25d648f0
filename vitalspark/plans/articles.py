"""Article jobs: cleaning collected articles field by field, deduplicating, numbering,
sorting and classifying them.

``articles_raw`` carries ``crawl_seq``, the collection order; "first" and "earliest"
always mean least ``crawl_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.functions.classify import category_label, inferred_content_type
from vitalspark.functions.dates import extract_date
from vitalspark.functions.text import clean_text, clean_title, truncate
from vitalspark.functions.urls import is_http_url, url_host, without_fragment
from vitalspark.operators.dedup import dense_rank_ids, first_per_key
from vitalspark.operators.rules import conform_columns as conform
from vitalspark.operators.rules import enforce_domain as enforce
from vitalspark.sources.raw import COLLECTED_CONTENT_COLUMNS
from vitalspark.tables import load

TYPES = ["news", "policy", "knowledge"]


def articles(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, tables_dir, "articles_raw", columns)


# --------------------------------------------------------------------------- operators


def with_clean_urls(df: DataFrame) -> DataFrame:
    """Keep rows whose source_url starts with lower-case http(s):// before trimming; add ``url``
    (trimmed, fragment removed)."""
    return df.filter(is_http_url("source_url")).withColumn("url", without_fragment("source_url"))


def first_by_url(df: DataFrame) -> DataFrame:
    """One row per normalised url: the least crawl_seq."""
    return first_per_key(with_clean_urls(df), ["url"], ["crawl_seq"])


def longest_summary(df: DataFrame) -> DataFrame:
    """Per (title, source, publish_date), NULL equal to NULL: the longest summary, then least crawl_seq."""
    length = F.coalesce(F.length("summary"), F.lit(0))
    return first_per_key(df, ["title", "source", "publish_date"], [-length, F.col("crawl_seq")])


def display_order(publish_day: str = "publish_day") -> list:
    """Newest date first with empty dates last, then type and title (NULL last), then crawl_seq."""
    return [(F.col(publish_day) == "").asc(), F.col(publish_day).desc(), F.col("content_type").asc_nulls_last(),
            F.col("title").asc_nulls_last(), F.col("crawl_seq").asc()]


# --------------------------------------------------------------------------- jobs


def clean_article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and summaries with tags, extra white space and control characters removed."""
    df = articles(spark, tables_dir, ["crawl_seq", "title", "summary"])
    return df.select("crawl_seq", clean_text("title").alias("title"), clean_text("summary").alias("summary"))


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled titles normalised, without leading dates, breadcrumbs or section labels."""
    df = articles(spark, tables_dir, ["crawl_seq", "title"])
    return df.select("crawl_seq", clean_title("title").alias("title"))


def truncate_summaries(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    """Summaries cut to ``limit`` characters, with an ellipsis only when cut."""
    df = articles(spark, tables_dir, ["crawl_seq", "summary"])
    return df.select("crawl_seq", truncate("summary", limit, "…").alias("summary_short"))


def clean_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid article URLs, trimmed, without fragment."""
    return with_clean_urls(articles(spark, tables_dir, ["crawl_seq", "source_url"])).select("crawl_seq", "url")


def keep_first_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest collected article per normalised URL."""
    return first_by_url(articles(spark, tables_dir, ["crawl_seq", "source_url"])).select("url", "crawl_seq")


def assign_content_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids ``CONTENT_00001``... over the articles kept per URL, in collection order."""
    kept = first_by_url(articles(spark, tables_dir, ["crawl_seq", "source_url"])).select("crawl_seq")
    numbered = dense_rank_ids(kept, ["crawl_seq"], "n")
    return numbered.select("crawl_seq", F.format_string("CONTENT_%05d", F.col("n")).alias("content_id"))


def keep_longest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, publisher and date text: the article with the longest summary."""
    df = articles(spark, tables_dir, ["crawl_seq", "title", "source", "publish_date", "summary"])
    return longest_summary(df).select("title", "source", "publish_date", "crawl_seq")


def extract_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-padded ``yyyy-MM-dd`` pulled out of free-text publication dates."""
    df = articles(spark, tables_dir, ["crawl_seq", "publish_date"])
    return df.select("crawl_seq", extract_date("publish_date").alias("publish_day"))


def sort_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article with its display position (newest first, missing dates last)."""
    df = articles(spark, tables_dir, ["crawl_seq", "publish_date", "content_type", "title"])
    df = df.withColumn("publish_day", extract_date("publish_date"))
    numbered = dense_rank_ids(df, display_order(), "position")
    return numbered.select("crawl_seq", "publish_day", "position")


def latest_per_type(spark: SparkSession, tables_dir: str, limits: dict | None = None) -> DataFrame:
    """Newest published articles per type for the home page (6 news, 3 policy, 3 knowledge).

    ``row_number() <= k`` lets Spark cut each type to its top rows inside every task
    before the shuffle, so a type holding most rows is never sorted in one task."""
    limits = limits or {"news": 6, "policy": 3, "knowledge": 3}
    df = (articles(spark, tables_dir, ["crawl_seq", "content_type", "status", "publish_date"])
          .filter((F.col("status") == "published") & F.col("content_type").isin(list(limits)))
          .withColumn("publish_day", extract_date("publish_date")))
    w = Window.partitionBy("content_type").orderBy((F.col("publish_day") == "").asc(),
                                                    F.col("publish_day").desc(), F.col("crawl_seq").asc())
    ranked = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max(limits.values()))
    limit_of = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))])
    return (ranked.filter(F.col("rank") <= F.element_at(limit_of, F.col("content_type")))
            .select("content_type", F.col("rank").cast("int").alias("rank"), "crawl_seq", "publish_day"))


def enforce_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, security level and data source forced into their allowed values, with fix flags."""
    df = articles(spark, tables_dir, ["crawl_seq", "status", "security_level", "data_source"])
    df = enforce(df, "status", ["draft", "published"], "published", "status_fixed")
    df = enforce(df, "security_level", None, "公开", "level_fixed")
    df = enforce(df, "data_source", None, "crawler", "source_fixed")
    return df.select("crawl_seq", "status", "security_level", "data_source", "status_fixed", "level_fixed",
                     "source_fixed")


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected articles projected onto the twelve collected-article columns, in their standard order."""
    return conform(articles(spark, tables_dir), COLLECTED_CONTENT_COLUMNS, ["title", "source_url"])


def infer_content_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank article types filled from the category label or the URL; category label derived."""
    df = articles(spark, tables_dir, ["crawl_seq", "content_type", "category", "source_url"])
    typed = df.select("crawl_seq", inferred_content_type("content_type", "category", "source_url").alias("content_type"))
    return typed.withColumn("category_label", category_label("content_type"))


def approx_sources_per_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct publishers per month and type (HyperLogLog++, mergeable across tasks)."""
    df = (articles(spark, tables_dir, ["status", "publish_date", "content_type", "source"])
          .filter(F.col("status") == "published")
          .withColumn("publish_day", extract_date("publish_date"))
          .filter(F.col("publish_day") != ""))
    return (df.groupBy(F.substring("publish_day", 1, 7).alias("month"), "content_type")
            .agg(F.approx_count_distinct("source", rsd).alias("approx_sources")))


def approx_top_publishers(spark: SparkSession, tables_dir: str, share: float = 0.02) -> DataFrame:
    """Publishers with at least ``share`` of all articles (counts from a partial-aggregated group-by)."""
    df = articles(spark, tables_dir, ["source"]).filter(F.col("source").isNotNull())
    counts = df.groupBy("source").agg(F.count(F.lit(1)).alias("approx_count"))
    total = df.count()
    return counts.filter(F.col("approx_count") >= F.lit(share * total))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

_YMD = "([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})"
_CN = "([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日"
PUBLISH_DAY_SQL_EXPR = f"""CASE
  WHEN regexp_matches(coalesce(trim(publish_date), ''), '{_YMD}') THEN
    regexp_extract(trim(publish_date), '{_YMD}', 1) || '-' || lpad(regexp_extract(trim(publish_date), '{_YMD}', 2), 2, '0')
    || '-' || lpad(regexp_extract(trim(publish_date), '{_YMD}', 3), 2, '0')
  WHEN regexp_matches(coalesce(trim(publish_date), ''), '{_CN}') THEN
    regexp_extract(trim(publish_date), '{_CN}', 1) || '-' || lpad(regexp_extract(trim(publish_date), '{_CN}', 2), 2, '0')
    || '-' || lpad(regexp_extract(trim(publish_date), '{_CN}', 3), 2, '0')
  ELSE '' END"""

EXTRACT_DATES_SQL = f"SELECT crawl_seq, {PUBLISH_DAY_SQL_EXPR} AS publish_day FROM articles_raw"

CLEAN_URLS_SQL = """
SELECT crawl_seq, split_part(trim(source_url), '#', 1) AS url FROM articles_raw
WHERE regexp_matches(source_url, '^https?://')
"""

KEEP_FIRST_URL_SQL = f"SELECT url, min(crawl_seq) AS crawl_seq FROM ({CLEAN_URLS_SQL}) c GROUP BY url"

ASSIGN_CONTENT_IDS_SQL = f"""
SELECT crawl_seq, printf('CONTENT_%05d', row_number() OVER (ORDER BY crawl_seq)) AS content_id
FROM ({KEEP_FIRST_URL_SQL}) k
"""

KEEP_LONGEST_SUMMARY_SQL = """
SELECT title, source, publish_date, crawl_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY title, source, publish_date
                               ORDER BY coalesce(length(summary), 0) DESC, crawl_seq) AS rn
  FROM articles_raw) WHERE rn = 1
"""

TRUNCATE_SUMMARIES_SQL = """
SELECT crawl_seq, CASE WHEN length(coalesce(summary, '')) > 200 THEN substring(summary, 1, 200) || '…'
                       ELSE coalesce(summary, '') END AS summary_short
FROM articles_raw
"""

SORT_ARTICLES_SQL = f"""
SELECT crawl_seq, publish_day, row_number() OVER (
  ORDER BY publish_day = '', publish_day DESC, content_type ASC NULLS LAST, title ASC NULLS LAST, crawl_seq) AS position
FROM (SELECT *, {PUBLISH_DAY_SQL_EXPR} AS publish_day FROM articles_raw) a
"""

LATEST_PER_TYPE_SQL = f"""
SELECT content_type, rank, crawl_seq, publish_day FROM (
  SELECT content_type, crawl_seq, publish_day,
         CAST(row_number() OVER (PARTITION BY content_type ORDER BY publish_day = '', publish_day DESC, crawl_seq) AS INTEGER) AS rank
  FROM (SELECT *, {PUBLISH_DAY_SQL_EXPR} AS publish_day FROM articles_raw
        WHERE status = 'published' AND content_type IN ('news', 'policy', 'knowledge')) a)
WHERE rank <= CASE content_type WHEN 'news' THEN 6 ELSE 3 END
"""

ENFORCE_DOMAIN_SQL = """
SELECT crawl_seq,
       CASE WHEN status IN ('draft', 'published') THEN status ELSE 'published' END AS status,
       '公开' AS security_level, 'crawler' AS data_source,
       (status IS NULL OR status NOT IN ('draft', 'published')) AS status_fixed,
       (security_level IS NULL OR security_level <> '公开') AS level_fixed,
       (data_source IS NULL OR data_source <> 'crawler') AS source_fixed
FROM articles_raw
"""

INFER_CONTENT_TYPE_SQL = """
WITH t AS (
  SELECT crawl_seq, CASE
    WHEN coalesce(trim(content_type), '') <> '' THEN trim(content_type)
    WHEN trim(category) = '新闻公告' THEN 'news' WHEN trim(category) = '政策资讯' THEN 'policy'
    WHEN trim(category) = '健康知识' THEN 'knowledge' WHEN trim(category) = '应用' THEN 'application'
    WHEN contains(coalesce(source_url, ''), 'nhc.gov.cn') THEN 'news'
    WHEN contains(coalesce(source_url, ''), 'gov.cn') THEN 'policy'
    WHEN contains(coalesce(source_url, ''), 'chinacdc.cn') THEN 'knowledge'
    ELSE '' END AS content_type
  FROM articles_raw)
SELECT crawl_seq, content_type, CASE content_type WHEN 'news' THEN '新闻公告' WHEN 'policy' THEN '政策资讯'
  WHEN 'knowledge' THEN '健康知识' WHEN 'application' THEN '应用' ELSE '' END AS category_label FROM t
"""
