"""Jobs over fetched web pages: links, reachability, visible-text facts, publishers,
publication dates, summaries, leaf tables and the indicators in year tables.

Each page is tokenized once (:func:`vitalspark.functions.html.parse_pages`); every
selection below is a Spark expression over the parsed arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.dates import extract_date, has_date_text
from vitalspark.functions.html import parse_pages
from vitalspark.functions.numbers import DECIMAL, parse_number
from vitalspark.functions.text import clean_text, clean_title, collapse_ws, strip_ws, truncate
from vitalspark.functions.urls import is_article_url, resolve_link, url_host, url_path
from vitalspark.operators.dedup import first_per_key
from vitalspark.session import cut_lineage, spread
from vitalspark.tables import load

#: Words that mark a copyright notice rather than a publisher.
COPYRIGHT_WORDS = "版权|免责|所有文字|音视频|稿件"
PUBLISHER_PATTERN = "(?U)(?<!图片)来源[：:]\\s*(.*?)(?:\\s*发布时间|\\s+[0-9]{4}(?=\\s)|\\s*$)"
TRAILING_PUNCT = "[，。、；：！？,.;:!?]+$"
#: A date after a label such as 发布时间： or 日期：
LABELLED_DATE = "(?U)(?:时间|日期)[：:]\\s*([0-9]{4}\\s*[-/.年][0-9\\s]{1,4}[-/.月][0-9\\s]{1,4}日?)"
#: Paragraphs with fewer characters are captions, bylines or navigation.
LONG_PARAGRAPH = 20


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "web_pages", ["page_id", "url", "site", "fetched_at", "http_status", "html"])


def parsed_pages(spark: SparkSession, tables_dir: str, ok_only: bool = True) -> DataFrame:
    df = pages(spark, tables_dir)
    if ok_only:
        df = df.filter(F.col("http_status") == 200)
    return parse_pages(spread(df))


# --------------------------------------------------------------------------- field rules


def el_text(e: Column) -> Column:
    """Text of a parsed element: its span of the page's ``raw_text``."""
    return F.substring(F.col("raw_text"), e["start"] + 1, e["end"] - e["start"])


def labelled_publisher(text: Column) -> Column:
    """Text after the first ``来源：`` not preceded by ``图片``, up to ``发布时间``, a spaced 4-digit
    number or the end; trimmed, cut to 50, trailing punctuation removed; NULL when absent."""
    raw = F.when(text.rlike(PUBLISHER_PATTERN), F.regexp_extract(text, PUBLISHER_PATTERN, 1))
    return F.regexp_replace(F.substring(strip_ws(raw), 1, 50), TRAILING_PUNCT, "")


def is_latin(name: Column) -> Column:
    """No CJK character, and ASCII letters make up more than half."""
    return ~name.rlike("[\\x{4e00}-\\x{9fff}]") & (2 * F.regexp_count(name, F.lit("[A-Za-z]")) > F.length(name))


def publisher_from_text(text: Column) -> Column:
    """The labelled publisher, NULL when under 2 characters or Latin-looking."""
    name = labelled_publisher(text)
    return F.when((F.length(name) >= 2) & ~is_latin(name), name)


def publish_date_of(elements: Column, metas: Column, text: Column) -> Column:
    """The first date found in the page's own statements about its time, else empty text.

    Metas named after a date or time come first, those about publishing before others;
    then elements that are marked as a date or time; then a labelled date in the text.
    """
    def first_date(texts: Column) -> Column:
        return F.get(F.filter(F.transform(texts, extract_date), lambda day: day != ""), 0)

    timed = F.filter(metas, lambda m: F.lower(m["name"]).rlike("date|time"))
    published = F.filter(timed, lambda m: F.lower(m["name"]).contains("pub"))
    marked = F.filter(elements, lambda e: (e["tag"] == "time") | F.exists(e["classes"], lambda c: F.lower(c).rlike("date|time")))
    return F.coalesce(first_date(F.transform(F.concat(published, timed), lambda m: m["content"])),
                      first_date(F.transform(marked, el_text)),
                      extract_date(F.regexp_extract(text, LABELLED_DATE, 1)), F.lit(""))


def summary_of(elements: Column, metas: Column, limit: int = 200) -> Column:
    """The description meta, else the first long paragraph; cut to ``limit`` plus an ellipsis."""
    described = clean_text(F.get(F.filter(metas, lambda m: F.lower(m["name"]) == "description"), 0)["content"])
    paragraph = F.get(F.filter(elements, lambda e: (e["tag"] == "p") & (e["end"] - e["start"] >= LONG_PARAGRAPH)), 0)
    return truncate(F.when(described != "", described).otherwise(clean_text(el_text(paragraph))), limit, "…")


def anchor_text(c: Column) -> Column:
    return strip_ws(collapse_ws(F.coalesce(c, F.lit(""))))


# --------------------------------------------------------------------------- jobs


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor href on fetched pages resolved to an absolute HTTP(S) link, in page order."""
    p = parsed_pages(spark, tables_dir).select("page_id", "url", F.posexplode("anchors").alias("position", "a"))
    out = p.select("page_id", F.col("position").cast("int"), resolve_link(F.col("a.href"), F.col("url")).alias("link"))
    return out.filter(F.col("link").isNotNull())


def filter_article_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page URLs that look like article pages."""
    urls = load(spark, tables_dir, "web_pages", ["url"]).distinct()
    return urls.filter(is_article_url("url"))


def page_links(parsed: DataFrame) -> DataFrame:
    """(page_id, position, page url, link, title) for every resolved anchor."""
    a = parsed.select("page_id", "url", "site", F.posexplode("anchors").alias("position", "a"))
    return a.select("page_id", "position", "url", "site", resolve_link(F.col("a.href"), F.col("url")).alias("link"),
                    anchor_text(F.col("a.text")).alias("title")).filter(F.col("link").isNotNull())


def extract_links(spark: SparkSession, tables_dir: str, min_chars: int = 6) -> DataFrame:
    """Same-site article links with their anchor text; one row per link, its first occurrence."""
    links = page_links(parsed_pages(spark, tables_dir))
    keep = (links.filter(F.length("title") >= min_chars).filter(is_article_url("link"))
            .filter(url_host("link") == url_host("url")))
    return first_per_key(keep, ["link"], ["page_id", "position"]).select("link", "title", "page_id")


def crawl_reachability(spark: SparkSession, tables_dir: str, max_hops: int = 3) -> DataFrame:
    """URLs reachable from the home pages over same-site links, with their fewest-hop distance.
    Breadth-first search as one join per hop; each frontier is materialised."""
    nodes = load(spark, tables_dir, "web_pages", ["url"]).distinct()
    links = page_links(parsed_pages(spark, tables_dir)).filter(url_host("link") == url_host("url"))
    edges = cut_lineage(links.join(nodes.withColumnRenamed("url", "link"), "link", "left_semi")
                        .select(F.col("url").alias("src"), F.col("link").alias("dst")).distinct())
    reached = nodes.filter(url_path("url") == "/").select("url", F.lit(0).alias("distance"))
    frontier = reached
    for hop in range(1, max_hops + 1):
        nxt = (frontier.join(edges, frontier.url == edges.src).select(F.col("dst").alias("url")).distinct()
               .join(reached, "url", "left_anti"))
        nxt = cut_lineage(nxt.select("url", F.lit(hop).alias("distance")))
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    return reached.select("url", F.col("distance").cast("int"))


def find_broken_links(fetches: DataFrame, links: DataFrame) -> DataFrame:
    """Links of current pages to pages whose latest fetch failed: (link, http_status, linking_pages, last_ok_at).

    ``fetches`` (url, fetched_at, page_id, http_status) has a row per fetch, ``links``
    (url, fetched_at, page_id, link) one per link found.  A page that was fetched again counts
    with its latest fetch alone."""
    fetched_ok = F.when(F.col("http_status") == 200, F.col("fetched_at"))
    current = fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"),
                                         F.max(fetched_ok).alias("last_ok_at")).select("url", "last.*", "last_ok_at")
    failed = current.where("http_status != 200").select(F.col("url").alias("link"), "http_status", "last_ok_at")
    # Few pages fail, so most links go before the pages that hold them are looked up.
    linking = (links.distinct().join(failed, "link")
               .join(current.select("url", "fetched_at", "page_id"), ["url", "fetched_at", "page_id"], "left_semi"))
    return (linking.groupBy("link", "http_status", "last_ok_at").agg(F.count_distinct("url").alias("linking_pages"))
            .select("link", "http_status", "linking_pages", "last_ok_at"))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links to collected pages that can no longer be fetched, with how many pages need mending."""
    anchors = parsed_pages(spark, tables_dir).select("url", "fetched_at", "page_id", F.explode("anchors.href").alias("href"))
    links = anchors.select("url", "fetched_at", "page_id", resolve_link(F.col("href"), F.col("url")).alias("link"))
    fetches = load(spark, tables_dir, "web_pages", ["url", "fetched_at", "page_id", "http_status"])
    return find_broken_links(fetches, links.where("link is not null"))


def extract_page_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible-text excerpt, years mentioned and login / data-request flags per page."""
    p = parsed_pages(spark, tables_dir)
    years = F.array_sort(F.array_distinct(F.regexp_extract_all(F.col("text"), F.lit("(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"), 1)))
    return p.select("page_id", F.substring("text", 1, 500).alias("excerpt"), F.array_join(years, ";").alias("observed_years"),
                    F.col("text").contains("登录").alias("has_login"), F.col("text").contains("申请数据").alias("has_apply"))


def extract_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher named after 来源： in each page's visible text."""
    return parsed_pages(spark, tables_dir).select("page_id", publisher_from_text(F.col("text")).alias("publisher"))


def validate_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled publisher of each page, or the reason why it can't be one: no label, too
    short, Latin text or the wording of a copyright notice."""
    named = parsed_pages(spark, tables_dir).select("page_id", "site", labelled_publisher(F.col("text")).alias("candidate"))
    name = F.col("candidate")
    reason = (F.when(name.isNull(), "no_label").when(F.length(name) < 2, "too_short")
              .when(is_latin(name), "latin_text").when(name.rlike(COPYRIGHT_WORDS), "copyright"))
    return named.withColumn("reason", reason).withColumn("publisher", F.when(F.col("reason").isNull(), name))


def extract_publish_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication date of each page from metas, date elements or labelled text."""
    p = parsed_pages(spark, tables_dir)
    return p.select("page_id", publish_date_of(F.col("elements"), F.col("metas"), F.col("text")).alias("publish_date"))


def extract_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short summary of each page from its description meta or first long paragraph."""
    p = parsed_pages(spark, tables_dir)
    return p.select("page_id", summary_of(F.col("elements"), F.col("metas")).alias("summary"))


def leaf_tables(parsed: DataFrame) -> DataFrame:
    t = parsed.select("page_id", F.posexplode("tables").alias("table_no", "rows"))
    rows = F.filter("rows", lambda r: F.exists(r, lambda c: F.coalesce(c, F.lit("")) != ""))
    t = t.select("page_id", F.col("table_no").cast("int"), rows.alias("cells"))
    return t.filter((F.size("cells") >= 2) & (F.array_max(F.transform("cells", lambda r: F.size(r))) >= 2))


def extract_leaf_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell matrices of tables without a nested table (at least 2 rows and 2 columns)."""
    return leaf_tables(parsed_pages(spark, tables_dir))


YEAR_CELL = "^((?:19|20)[0-9]{2})年?$"


def tables_to_indicators(tables: DataFrame) -> DataFrame:
    """Year-column tables -> (indicator_name, year, value); the later row wins for a repeated label."""
    header = F.get(F.col("cells"), 0)
    years = F.filter(F.transform(header, lambda h, i: F.struct(i.alias("col"), h.alias("h"))),
                     lambda x: F.coalesce(x["h"].rlike(YEAR_CELL), F.lit(False)))
    qualified = tables.withColumn("_years", years).filter(F.size("_years") >= 2)
    rows = qualified.select("page_id", "table_no", "_years", F.posexplode("cells").alias("row_no", "row")).filter("row_no >= 1")
    label = strip_ws(F.get(F.col("row"), 0))
    rows = rows.withColumn("label", label).filter((F.coalesce(F.col("label"), F.lit("")) != "")
                                                   & parse_number(F.col("label")).isNull()
                                                   & ~F.col("label").rlike(DECIMAL))
    cells = rows.select("page_id", "table_no", "row_no", "label", F.explode("_years").alias("y"))
    cell = F.get(F.col("row"), F.col("y.col"))
    cells = rows.select("page_id", "table_no", "row_no", "label", "row", F.explode("_years").alias("y")).select(
        "page_id", "table_no", "row_no", F.col("label").alias("indicator_name"),
        F.regexp_extract(F.col("y.h"), YEAR_CELL, 1).cast("int").alias("year"), cell.alias("cell"))
    value = parse_number(F.col("cell"))
    permille = F.coalesce(F.col("cell").contains("‰"), F.lit(False))
    cells = cells.withColumn("value", value).filter(F.col("value").isNotNull()).filter(
        ~permille | ((F.col("value") >= 0) & (F.col("value") <= 1000)))
    return (cells.groupBy("page_id", "table_no", "indicator_name", "year")
            .agg(F.max_by("value", "row_no").alias("value")))


def matrix_to_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows unpivoted from year-column tables found on pages."""
    return tables_to_indicators(leaf_tables(parsed_pages(spark, tables_dir)))


def collection_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and overall (``ALL``): pages fetched, failed, distinct URLs, pages with a date."""
    p = parsed_pages(spark, tables_dir, ok_only=False)
    ok = F.col("http_status") == 200
    dated = ok & has_date_text(F.col("text"))
    agg = p.rollup("site").agg(F.count(F.lit(1)).alias("fetched"), F.count_if(~ok).alias("failed"),
                               F.countDistinct("url").alias("distinct_urls"), F.count_if(dated).alias("dated"),
                               F.grouping("site").alias("_g"))
    denom = F.col("fetched") - F.col("failed")
    return agg.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("site")).alias("site"), "fetched", "failed",
                      "distinct_urls", "dated",
                      F.when(denom != 0, F.col("dated") / denom).alias("dated_share"))


def build_article_records(spark: SparkSession, tables_dir: str, min_title: int = 6) -> DataFrame:
    """Article records: link titles from listing (home) pages joined with date, publisher and
    summary of the detail pages; a link without a fetched detail page still gives a row, and the
    site name stands in for a missing publisher."""
    parsed = cut_lineage(parsed_pages(spark, tables_dir))
    listing = parsed.filter(url_path("url") == "/")
    links = page_links(listing).withColumn("title", clean_title("title"))
    links = (links.filter(F.length("title") >= min_title).filter(F.col("title") != F.col("site"))
             .filter(is_article_url("link")))
    links = first_per_key(links, ["link"], ["page_id", "position"]).select("link", "title", F.col("site").alias("list_site"))
    details = parsed.select(
        F.col("url").alias("link"), F.col("page_id").alias("detail_page_id"), "site",
        publish_date_of(F.col("elements"), F.col("metas"), F.col("text")).alias("publish_date"),
        publisher_from_text(F.col("text")).alias("publisher"),
        summary_of(F.col("elements"), F.col("metas")).alias("summary"))
    details = first_per_key(details, ["link"], ["detail_page_id"])
    rec = links.join(details, "link", "left")
    site = F.coalesce(F.col("site"), url_host("link"))
    return rec.select(F.col("link").alias("url"), "title", site.alias("site"), F.coalesce("publish_date", F.lit("")).alias("publish_date"),
                      F.coalesce("publisher", site).alias("source"), F.coalesce("summary", F.lit("")).alias("summary"),
                      "detail_page_id")


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

FILTER_ARTICLE_URLS_SQL = """
WITH u AS (SELECT DISTINCT url, regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), ';[^/]*$', '') AS path
           FROM web_pages)
SELECT url FROM u
WHERE (contains(path, '.htm') OR contains(path, 'content_'))
  AND NOT (ends_with(path, '/') AND length(path) - length(replace(path, '/', '')) <= 2)
  AND NOT (contains(url, 'javascript:') OR contains(url, 'mailto:') OR contains(url, '#') OR contains(url, 'english/') OR contains(url, 'EN/'))
"""
