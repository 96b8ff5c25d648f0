"""Page jobs against brute-force versions computed in plain Python from the same pages."""

import os
from collections import deque
from urllib.parse import urlparse

import pyarrow as pa

from vitalspark.functions.html import SLICE_BYTES, SLICE_PAGES, parse_pages, slices
from vitalspark.plans import pages


def test_reachability_matches_breadth_first_search(spark, sf001):
    web = spark.read.parquet(os.path.join(sf001, "web_pages.parquet")).select("page_id", "url", "http_status").collect()
    links = pages.resolve_links(spark, sf001).collect()
    url_of = {r.page_id: r.url for r in web}
    ok_pages = {r.page_id for r in web if r.http_status == 200}
    nodes = {r.url for r in web}
    edges = {}
    for r in links:
        src = url_of[r.page_id]
        if r.page_id in ok_pages and r.link in nodes and urlparse(r.link).netloc == urlparse(src).netloc:
            edges.setdefault(src, set()).add(r.link)
    dist = {u: 0 for u in nodes if urlparse(u).path == "/"}
    queue = deque(dist)
    while queue:
        u = queue.popleft()
        if dist[u] == 3:
            continue
        for v in edges.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.url: r.distance for r in pages.crawl_reachability(spark, sf001).collect()}
    assert got == dist


def test_coverage_counts(spark, sf001):
    rows = {r.site: r for r in pages.collection_coverage(spark, sf001).collect()}
    web = spark.read.parquet(os.path.join(sf001, "web_pages.parquet")).select("site", "url", "http_status").collect()
    assert rows["ALL"].fetched == len(web)
    assert rows["ALL"].failed == sum(1 for r in web if r.http_status != 200)
    assert rows["ALL"].distinct_urls == len({r.url for r in web})
    assert sum(r.fetched for s, r in rows.items() if s != "ALL") == len(web)


def test_page_jobs_keep_one_row_per_fetched_page_and_unique_keys(spark, sf001):
    ok_pages = spark.read.parquet(os.path.join(sf001, "web_pages.parquet")).filter("http_status = 200").count()
    for job in (pages.extract_page_facts, pages.extract_publisher, pages.extract_publish_date, pages.extract_summary):
        df = job(spark, sf001)
        assert df.count() == ok_pages == df.select("page_id").distinct().count()
    links = pages.resolve_links(spark, sf001)
    assert links.count() == links.select("page_id", "position").distinct().count()
    assert links.filter(~links.link.rlike("^https?://") | links.link.contains("#")).count() == 0
    arts = pages.extract_links(spark, sf001)
    assert arts.count() == arts.select("link").distinct().count()
    tables = pages.extract_leaf_tables(spark, sf001).collect()
    assert all(len(t.cells) >= 2 and max(len(r) for r in t.cells) >= 2 for t in tables)


def test_fields_of_made_up_pages(spark):
    long = "第一段正文足够长，可以用来作为这个网页的内容摘要。"
    rows = [
        (1, '<meta name="viewtime" content="2020-01-01"><meta name="PubDate" content="2021-02-03 09:00">'
            f'<meta name="description" content="简介"><p>{long}</p>', "2021-02-03", "简介"),
        (2, f'<span class="pub-date">2022年3月4日</span><p>短</p><p>{long}</p>', "2022-03-04", long),
        (3, f"<div>来源：甲报 发布时间：2023年5月6日</div><p>{long * 10}</p>", "2023-05-06", (long * 10)[:200] + "…"),
        (4, "<p>2024年1月1日的活动</p>", "", ""),
        (5, "", "", ""),
    ]
    parsed = parse_pages(spark.createDataFrame([r[:2] for r in rows], "page_id bigint, html string"))
    got = parsed.select("page_id", pages.publish_date_of(parsed.elements, parsed.metas, parsed.text).alias("day"),
                        pages.summary_of(parsed.elements, parsed.metas).alias("summary")).orderBy("page_id").collect()
    assert [(r.page_id, r.day, r.summary) for r in got] == [(r[0], r[2], r[3]) for r in rows]


def test_pages_are_read_past_unknown_marked_sections(spark):
    # Made-up pages; the number in the last one has too many digits for the parser.
    rest = "<p>b</p><a href='/x'>link</a><table><tr><td>1</td></tr></table>"
    rows = [(0, f"<p>a</p><![foo[x]]>{rest}"), (1, f"<p>a</p><![ x>{rest}"), (2, f"<p>a</p>{rest}"),
            (3, f"<p>a</p>&#{'1' * 5000};{rest}")]
    parsed = parse_pages(spark.createDataFrame(rows, "page_id bigint, html string")).orderBy("page_id").collect()
    for page in parsed[:3]:
        assert (page.text, page.parse_error) == ("a b link 1", None)
        assert [a.href for a in page.anchors] == ["/x"] and page.tables == [[["1"]]]
    assert parsed[3].text == "a" and parsed[3].parse_error.startswith("ValueError")


def test_few_pages_are_parsed_at_once():
    # Made-up pages: many short ones, then long ones.
    html = ["<p>a</p>", None] * 125 + ["x" * SLICE_BYTES] * 3 + ["<p>b</p>"]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(len(html))), "html": html})
    parts = [part["page_id"].to_pylist() for part in slices(batch, "html")]
    assert sum(parts, []) == list(range(len(html)))
    assert [len(part) for part in parts] == [SLICE_PAGES, SLICE_PAGES, 51, 1, 1, 1]
