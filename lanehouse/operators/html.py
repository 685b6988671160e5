"""HTML pages to element rows: the one Python step of the page jobs.

``page_elements`` runs the standard-library HTML tokenizer inside ``mapInArrow``, one Arrow batch
of pages at a time, and emits one row per element:

    page_id, node_id, last_id, parent_id, depth, tag, attrs, ancestors, text

``node_id`` numbers elements in document (pre-order) order from 1, so an element's subtree is the
id range ``node_id..last_id``; ``ancestors`` lists the ids of the enclosing elements, outermost
first, so "nearest enclosing X" is an equi-join on an exploded ancestor id instead of a range
join. Node 0 (tag ``#document``) carries the text of the whole page and any tokenizer error.
``text`` is the element's text nodes joined with a space, white space collapsed and trimmed
(``text_tight`` joins them with nothing, on stats-site pages only); text inside script, style and template is
not page text. Everything after this step is relational and runs on the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELEMENT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("last_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ancestors", T.ArrayType(T.IntegerType())),
    T.StructField("text", T.StringType()),
    T.StructField("text_tight", T.StringType()),
    T.StructField("error", T.StringType()),
])

_ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("node_id", pa.int32()), ("last_id", pa.int32()), ("parent_id", pa.int32()),
    ("depth", pa.int32()), ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())),
    ("ancestors", pa.list_(pa.int32())), ("text", pa.string()), ("text_tight", pa.string()),
    ("error", pa.string()),
])

# Elements that never have content or an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not page text.
RAW_TAGS = frozenset(["script", "style", "template"])
# Block elements that end an open paragraph.
BLOCK_TAGS = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                       "header hr main nav ol p pre section table ul".split())
# Elements whose text would repeat the whole page; the document row carries it once.
NO_TEXT_TAGS = frozenset(["html", "head", "body"])

_WS = re.compile(r"\s+")


class _Tokenizer(HTMLParser):
    """Builds the element list of one page, tolerating unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Per node: [tag, attrs, parent, depth, text_start, text_end, last_id, ancestors]
        self.nodes: list[list] = []
        self.stack: list[int] = []
        self.texts: list[str] = []
        self.raw_depth = 0

    def _tag_of(self, nid: int) -> str:
        return self.nodes[nid - 1][0]

    def _close(self, nid: int) -> None:
        node = self.nodes[nid - 1]
        node[5] = len(self.texts)
        node[6] = len(self.nodes)
        if node[0] in RAW_TAGS:
            self.raw_depth = max(0, self.raw_depth - 1)

    def _pop_through(self, index: int) -> None:
        while len(self.stack) > index:
            self._close(self.stack.pop())

    def _close_open(self, tags: frozenset[str], stop: frozenset[str]) -> None:
        """Close the nearest open element in ``tags`` unless an element in ``stop`` comes first."""
        for i in range(len(self.stack) - 1, -1, -1):
            t = self._tag_of(self.stack[i])
            if t in tags:
                self._pop_through(i)
                return
            if t in stop:
                return

    def _implicit_end(self, tag: str) -> None:
        if tag == "li":
            self._close_open(frozenset(["li"]), frozenset(["ul", "ol", "table"]))
        elif tag in ("td", "th"):
            self._close_open(frozenset(["td", "th"]), frozenset(["tr", "table"]))
        elif tag == "tr":
            self._close_open(frozenset(["tr"]), frozenset(["table", "thead", "tbody", "tfoot"]))
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_open(frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"]))
        elif tag in ("dt", "dd"):
            self._close_open(frozenset(["dt", "dd"]), frozenset(["dl"]))
        elif tag == "option":
            self._close_open(frozenset(["option"]), frozenset(["select"]))
        if tag in BLOCK_TAGS and self.stack and self._tag_of(self.stack[-1]) == "p":
            self._pop_through(len(self.stack) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._implicit_end(tag)
        seen: dict[str, str] = {}
        for k, v in attrs:
            if k not in seen:
                seen[k] = "" if v is None else v
        parent = self.stack[-1] if self.stack else 0
        self.nodes.append([tag, seen, parent, len(self.stack) + 1, len(self.texts), None, None,
                           list(self.stack)])
        nid = len(self.nodes)
        if tag in VOID_TAGS:
            self._close(nid)
        else:
            self.stack.append(nid)
            if tag in RAW_TAGS:
                self.raw_depth += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1] == len(self.nodes):
            self._close(self.stack.pop())

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self._tag_of(self.stack[i]) == tag:
                self._pop_through(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.raw_depth:
            self.texts.append(data)

    def finish(self) -> None:
        self.close()
        self._pop_through(0)


def _clean(s: str) -> str | None:
    out = _WS.sub(" ", s).strip()
    return out or None


def tokenize_raw(html: str) -> tuple[list[tuple], list[str], str | None]:
    """Element tuples (node_id, last_id, parent_id, depth, tag, attrs, ancestors, text_start,
    text_end) of one page, its text nodes, and the tokenizer error, if any. An element's text is
    the text nodes ``text_start`` up to ``text_end``."""
    tok = _Tokenizer()
    error = None
    try:
        tok.feed(html)
        tok.finish()
    except Exception as exc:  # keep what was found before the failure
        error = f"{type(exc).__name__}: {exc}"
        tok._pop_through(0)
    rows = [(i, last, parent, depth, tag, attrs, anc, start, end)
            for i, (tag, attrs, parent, depth, start, end, last, anc) in enumerate(tok.nodes, start=1)]
    return rows, tok.texts, error


def tokenize(html: str, tight: bool = False) -> tuple[list[tuple], str | None]:
    """Element tuples of one page (document row first) and the tokenizer error, if any.

    Text is the text nodes joined with a space; with ``tight`` a second text joined with nothing
    is also given for the page and its table cells, for sites whose cells run words together.
    """
    elements, texts, error = tokenize_raw(html)
    rows = [(0, len(elements), -1, 0, "#document", {}, [], _clean(" ".join(texts)),
             _clean("".join(texts)) if tight else None, error)]
    for i, last, parent, depth, tag, attrs, anc, start, end in elements:
        if tag in NO_TEXT_TAGS:
            text = tight_text = None
        else:
            text = _clean(" ".join(texts[start:end]))
            tight_text = _clean("".join(texts[start:end])) if tight and tag in ("td", "th") else None
        rows.append((i, last, parent, depth, tag, attrs, anc, text, tight_text, None))
    return rows, error


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {n: [] for n in _ARROW_SCHEMA.names}

    def flush() -> pa.RecordBatch:
        attrs = pa.array([list(a.items()) for a in cols["attrs"]], type=pa.map_(pa.string(), pa.string()))
        arrays = [pa.array(cols[n], type=_ARROW_SCHEMA.field(n).type) if n != "attrs" else attrs
                  for n in _ARROW_SCHEMA.names]
        for v in cols.values():
            v.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)

    for batch in batches:
        d = batch.to_pydict()
        for page_id, html, tight in zip(d["page_id"], d["html"], d["tight"]):
            rows, _ = tokenize(html or "", bool(tight))
            for node_id, last, parent, depth, tag, attrs, anc, text, tight_text, error in rows:
                cols["page_id"].append(page_id)
                cols["node_id"].append(node_id)
                cols["last_id"].append(last)
                cols["parent_id"].append(parent)
                cols["depth"].append(depth)
                cols["tag"].append(tag)
                cols["attrs"].append(attrs)
                cols["ancestors"].append(anc)
                cols["text"].append(text)
                cols["text_tight"].append(tight_text)
                cols["error"].append(error)
            if len(cols["page_id"]) >= 20000:
                yield flush()
    if cols["page_id"]:
        yield flush()


# Sources whose cell text is read with text nodes joined by nothing.
TIGHT_SOURCES = ("stats",)
# Elements whose joined-by-nothing text is used (table cells), besides the document row.
TIGHT_TAGS = ("td", "th")

RAW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("last_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ancestors", T.ArrayType(T.IntegerType())),
    T.StructField("text_start", T.IntegerType()),
    T.StructField("text_end", T.IntegerType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

_RAW_ARROW = pa.schema([
    ("page_id", pa.int64()), ("node_id", pa.int32()), ("last_id", pa.int32()), ("parent_id", pa.int32()),
    ("depth", pa.int32()), ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())),
    ("ancestors", pa.list_(pa.int32())), ("text_start", pa.int32()), ("text_end", pa.int32()),
    ("texts", pa.list_(pa.string())), ("error", pa.string()),
])


def _raw_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {n: [] for n in _RAW_ARROW.names}

    def flush() -> pa.RecordBatch:
        arrays = [pa.array([list(a.items()) for a in cols[n]], type=_RAW_ARROW.field(n).type) if n == "attrs"
                  else pa.array(cols[n], type=_RAW_ARROW.field(n).type) for n in _RAW_ARROW.names]
        for v in cols.values():
            v.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=_RAW_ARROW)

    def add(page_id, node_id, last, parent, depth, tag, attrs, anc, start, end, texts, error):
        for n, v in zip(_RAW_ARROW.names, (page_id, node_id, last, parent, depth, tag, attrs, anc, start, end,
                                           texts, error)):
            cols[n].append(v)

    for batch in batches:
        d = batch.to_pydict()
        for page_id, html in zip(d["page_id"], d["html"]):
            elements, texts, error = tokenize_raw(html or "")
            add(page_id, 0, len(elements), -1, 0, "#document", {}, [], 0, len(texts), texts, error)
            for node_id, last, parent, depth, tag, attrs, anc, start, end in elements:
                add(page_id, node_id, last, parent, depth, tag, attrs, anc, start, end, None, None)
            if len(cols["page_id"]) >= 20000:
                yield flush()
    if cols["page_id"]:
        yield flush()


def raw_elements(pages: DataFrame) -> DataFrame:
    """Element rows that carry text offsets instead of text; the document row (node 0) holds the
    page's text nodes once. Stored size is the page size plus a fixed amount per element,
    however deeply the page nests."""
    return pages.select("page_id", "html").mapInArrow(_raw_batches, RAW_SCHEMA)


def with_text(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Element rows of :func:`page_elements` from offset rows: each element's text is cut from its
    page's text nodes by a join on page id, after any filter on the elements has been applied."""
    # One row per page (a grouped aggregate, so the optimizer knows the key is unique and drops
    # the join altogether from plans that never read the text columns).
    docs = (raw.where(F.col("node_id") == 0)
            .select(F.col("page_id").alias("_pid"), F.col("texts").alias("_texts"))
            .join(pages.select(F.col("page_id").alias("_pid"),
                               F.col("source").isin(*TIGHT_SOURCES).alias("_tight")), "_pid", "left")
            .groupBy("_pid").agg(F.first("_texts").alias("_texts"), F.max("_tight").alias("_tight")))
    j = raw.drop("texts").join(docs, raw["page_id"] == docs["_pid"], "left")
    part = F.slice(F.coalesce("_texts", F.array().cast("array<string>")), F.col("text_start") + 1,
                   F.col("text_end") - F.col("text_start"))

    def clean(sep: str) -> Column:
        return F.nullif(F.trim(F.regexp_replace(F.concat_ws(sep, part), r"(?U)\s+", " ")), F.lit(""))

    text = F.when(F.col("tag").isin(*NO_TEXT_TAGS), F.lit(None)).otherwise(clean(" "))
    tight = F.when(F.coalesce("_tight", F.lit(False)) & (F.col("tag").isin(*TIGHT_TAGS) | (F.col("node_id") == 0)),
                   clean(""))
    return j.select("page_id", "node_id", "last_id", "parent_id", "depth", "tag", "attrs", "ancestors",
                    text.alias("text"), tight.alias("text_tight"), "error")


def page_elements(pages: DataFrame) -> DataFrame:
    """Element rows of every page in ``pages`` (page_id, source, html)."""
    return (pages.select("page_id", "html", F.col("source").isin(*TIGHT_SOURCES).alias("tight"))
            .mapInArrow(_tokenize_batches, ELEMENT_SCHEMA))


def has_class(name: str, attrs: Column | None = None) -> Column:
    """The element's class attribute lists ``name`` (classes are separated by white space)."""
    a = F.col("attrs") if attrs is None else attrs
    return F.array_contains(F.split(F.coalesce(F.try_element_at(a, F.lit("class")), F.lit("")), r"\s+"),
                            F.lit(name))


def attr(name: str, attrs: Column | None = None) -> Column:
    a = F.col("attrs") if attrs is None else attrs
    return F.try_element_at(a, F.lit(name))
