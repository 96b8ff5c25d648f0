"""One tokenizer pass over fetched HTML pages, as an Arrow-batched ``mapInArrow`` task.

The pass turns each page into plain data that Spark expressions can select from:

* ``text`` - the visible text: text nodes outside script, style and noscript, entities
  decoded, each node's white space collapsed and trimmed, empty nodes skipped, joined
  with single spaces;
* ``anchors`` - every ``<a href>`` in document order with its text;
* ``metas`` - ``<meta name content>`` pairs;
* ``raw_text`` - all text outside script and style, entities decoded, once per page;
* ``elements`` - every element with tag, classes, id, style, ancestor indices and the
  character span of its text within ``raw_text`` (so nested elements do not repeat text), for
  CSS-like selection in Spark;
* ``tables`` - tables without a nested table, as rows of trimmed cell texts;
* ``parse_error`` - why the page could not be read to its end, else NULL; the other parts
  then hold what stands before that place.

The tokenizer tolerates unclosed tags: an end tag closes the nearest open element of
that name and a stray end tag is ignored.  A marked section of an unknown kind is skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
HIDDEN = {"script", "style", "noscript"}
_WS = re.compile(r"\s+")
#: A task parses so many pages at once, or fewer if their HTML has so many bytes.
SLICE_PAGES, SLICE_BYTES = 100, 1 << 20

ELEMENT = T.StructType([
    T.StructField("idx", T.IntegerType()), T.StructField("tag", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())), T.StructField("id", T.StringType()),
    T.StructField("style", T.StringType()), T.StructField("path", T.ArrayType(T.IntegerType())),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
])
PARSED_FIELDS = [
    T.StructField("text", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("anchors", T.ArrayType(T.StructType([T.StructField("href", T.StringType()),
                                                        T.StructField("text", T.StringType())]))),
    T.StructField("metas", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                      T.StructField("content", T.StringType())]))),
    T.StructField("elements", T.ArrayType(ELEMENT)),
    T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))),
    T.StructField("parse_error", T.StringType()),
]


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.chunks: list[str] = []       # text chunks outside script/style
        self.visible: list[str] = []      # visible text nodes
        self.stack: list[dict] = []
        self.elements: list[dict] = []
        self.anchors: list[dict] = []
        self.metas: list[dict] = []
        self.hidden_depth = 0
        self.cdata_depth = 0

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind: browsers read it as a comment up to the next ">"
            return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "meta":
            if "name" in a:
                self.metas.append({"name": a.get("name"), "content": a.get("content")})
            return
        if tag in VOID:
            return
        el = {"idx": len(self.elements), "tag": tag, "classes": (a.get("class") or "").split(),
              "id": a.get("id"), "style": a.get("style"), "path": [e["idx"] for e in self.stack],
              "start": len(self.chunks), "end": None, "href": a.get("href") if tag == "a" else None,
              "has_href": tag == "a" and "href" in a}
        self.elements.append(el)
        self.stack.append(el)
        if tag in HIDDEN:
            self.hidden_depth += 1
        if tag in ("script", "style"):
            self.cdata_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag != "meta":
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                for el in self.stack[i:]:
                    self._close(el)
                del self.stack[i:]
                return

    def _close(self, el):
        el["end"] = len(self.chunks)
        if el["tag"] in HIDDEN:
            self.hidden_depth -= 1
        if el["tag"] in ("script", "style"):
            self.cdata_depth -= 1

    def handle_data(self, data):
        if self.cdata_depth == 0:
            self.chunks.append(data)
        if self.hidden_depth == 0:
            node = _WS.sub(" ", data).strip()
            if node:
                self.visible.append(node)

    def result(self) -> dict:
        for el in self.stack:
            self._close(el)
        self.stack = []

        def text_of(el):
            return "".join(self.chunks[el["start"]:el["end"]])

        offsets = [0]
        for chunk in self.chunks:
            offsets.append(offsets[-1] + len(chunk))
        elements = [{"idx": e["idx"], "tag": e["tag"], "classes": e["classes"], "id": e["id"], "style": e["style"],
                     "path": e["path"], "start": offsets[e["start"]], "end": offsets[e["end"]]} for e in self.elements]
        anchors = [{"href": e["href"], "text": text_of(e)} for e in self.elements if e["has_href"]]
        by_idx = {e["idx"]: e for e in self.elements}
        inner = {p for e in self.elements if e["tag"] == "table" for p in e["path"] if by_idx[p]["tag"] == "table"}
        rows_of: dict[int, list] = {}
        cells_of: dict[int, list] = {}
        for e in self.elements:
            if e["tag"] == "tr":
                t = _nearest(e["path"], by_idx, "table")
                if t is not None:
                    rows_of.setdefault(t, []).append(e["idx"])
            elif e["tag"] in ("td", "th"):
                tr = _nearest(e["path"], by_idx, "tr")
                if tr is not None:
                    cells_of.setdefault(tr, []).append(text_of(e).strip())
        tables = [[cells_of.get(tr, []) for tr in rows_of.get(e["idx"], [])]
                  for e in self.elements if e["tag"] == "table" and e["idx"] not in inner]
        return {"text": " ".join(self.visible), "raw_text": "".join(self.chunks), "anchors": anchors,
                "metas": self.metas, "elements": elements, "tables": tables}


def _nearest(path: list[int], by_idx: dict, tag: str):
    for p in reversed(path):
        if by_idx[p]["tag"] == tag:
            return p
    return None


def parse_html(html: str | None) -> dict:
    """Parse one page; an empty or missing page gives empty parts."""
    p = _PageParser()
    error = None
    if html:
        try:
            p.feed(html)
            p.close()
        except Exception as e:
            error = f"{type(e).__name__}: {e}"
    return p.result() | {"parse_error": error}


def slices(batch: pa.RecordBatch, html_col: str) -> Iterator[pa.RecordBatch]:
    """The pages of a batch, few at a time: parsed parts take many times the memory of their page."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(batch.column(html_col)).to_pylist()):
        size += length or 0
        if size >= SLICE_BYTES or i + 1 - start == SLICE_PAGES:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def parse_pages(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add the parsed parts (see module docstring) to each page row; ``keep`` names the
    columns carried through (default all but the HTML)."""
    keep = keep or [c for c in pages.columns if c != html_col]
    carried = [f for f in pages.schema.fields if f.name in keep]
    out_schema = T.StructType(carried + PARSED_FIELDS)
    arrow_schema = None

    def run(batches):
        nonlocal arrow_schema
        from pyspark.sql.pandas.types import to_arrow_schema
        if arrow_schema is None:
            arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            for few in slices(batch, html_col):
                cols = few.to_pydict()
                parsed = [parse_html(h) for h in cols[html_col]]
                data = {f.name: cols[f.name] for f in carried}
                for f in PARSED_FIELDS:
                    data[f.name] = [p[f.name] for p in parsed]
                yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    return pages.select(*keep, html_col).mapInArrow(run, out_schema)
