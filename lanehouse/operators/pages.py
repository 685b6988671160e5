"""Relational building blocks over element rows: current pages, structure lookups, tables, links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .html import has_class, page_elements


def intake_pages(pages: DataFrame) -> DataFrame:
    """Every landed page with ``is_current`` and ``reject_reason``.

    Reasons, first that applies: ``bad_status`` (not 200), ``no_html`` (NULL or blank),
    ``superseded`` (a usable fetch of the same URL is later, or as late with a higher page_id).
    Only ids travel through the shuffle that picks the latest fetch; the HTML stays in place.
    """
    usable = (F.col("status_code") == 200) & F.col("html").isNotNull() & (strip_ws("html") != "")
    flagged = pages.select("page_id", "url", "fetched_at", usable.alias("_usable"),
                           (F.col("status_code") != 200).alias("_bad"))
    latest = (flagged.where("_usable").groupBy("url")
              .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("_latest")))
    j = flagged.join(latest, "url", "left")
    reason = (F.when(F.col("_bad") | F.col("_bad").isNull(), "bad_status")
              .when(~F.col("_usable"), "no_html")
              .when(F.col("page_id") != F.col("_latest"), "superseded"))
    return j.select("page_id", "url", reason.alias("reject_reason")).select(
        "page_id", "url", F.col("reject_reason").isNull().alias("is_current"), "reject_reason")


def current_pages(pages: DataFrame) -> DataFrame:
    """The usable, latest fetch of each URL, with all its columns."""
    keep = intake_pages(pages).where("is_current").select("page_id")
    return pages.join(keep, "page_id", "left_semi")


def origin(url: Column) -> Column:
    """Scheme and host of a URL: https://host."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def absolute_url(page_url: Column, href: Column) -> Column:
    """``href`` made absolute against the origin of ``page_url``; empty, '#...' and 'javascript:'
    hrefs give NULL."""
    h = strip_ws(href)
    o = origin(page_url)
    scheme = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    return (F.when(h.isNull() | (h == "") | h.startswith("#") | F.lower(h).startswith("javascript:"), None)
            .when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), h)
            .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
            .when(h.startswith("/"), F.concat(o, h))
            .otherwise(F.concat(o, F.lit("/"), h)))


def nearest_ancestor(children: DataFrame, candidates: DataFrame, name: str) -> DataFrame:
    """``children`` with column ``name``: node id of the nearest enclosing candidate element.

    Ancestor ids are exploded and equi-joined with the candidates on (page_id, node_id); the
    nearest is the largest id. No range join, and the work is linear in rows times depth.
    """
    cand = candidates.select("page_id", F.col("node_id").alias("_anc"))
    exploded = children.select("page_id", F.col("node_id").alias("_child"), F.explode("ancestors").alias("_anc"))
    hits = (exploded.join(cand, ["page_id", "_anc"])
            .groupBy(F.col("page_id").alias("_hp"), "_child").agg(F.max("_anc").alias(name)))
    return (children.join(hits, (F.col("page_id") == F.col("_hp")) & (F.col("node_id") == F.col("_child")), "left")
            .drop("_hp", "_child"))


def document_text(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("node_id") == 0).select("page_id", F.col("text").alias("page_text"),
                                                        F.col("text_tight").alias("page_text_tight"))


def elements_of(pages: DataFrame) -> DataFrame:
    return page_elements(pages)


def table_rows(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Header-keyed rows of every table: page_id, table_id, table_no, row_no, headers, fields.

    Wiki rule: the first row's th texts, lower-cased, are the header (its td texts if it has no
    th); each later row with td cells is zipped to it when it has at least as many cells, else
    keyed col_1, col_2, ... Stats rule: header from th cells, rows zipped to the shorter list.
    A repeated header keeps the last cell. ``row_no`` counts the rows that hold td cells from 1;
    ``tr_id`` is the row's element id, for lookups of links and images inside the row.
    """
    src = pages.select("page_id", "source")
    tables = elements.where(F.col("tag") == "table").select("page_id", "node_id")
    trs = nearest_ancestor(elements.where(F.col("tag") == "tr"), tables, "table_id").where(
        F.col("table_id").isNotNull())
    rows_in = elements.where(F.col("tag") == "tr")
    cells = nearest_ancestor(elements.where(F.col("tag").isin("td", "th")), rows_in, "tr_id").where(
        F.col("tr_id").isNotNull())
    cell_text = F.when(F.col("page_source") == "stats", F.col("text_tight")).otherwise(F.col("text"))
    cells = cells.join(src.withColumnRenamed("source", "page_source"), "page_id")
    per_row = (cells.groupBy("page_id", "tr_id").agg(
        F.array_sort(F.collect_list(F.struct("node_id", F.col("tag"), F.coalesce(cell_text, F.lit(""))
                                                 .alias("t")))).alias("cells")))
    r = (trs.select("page_id", "table_id", F.col("node_id").alias("tr_id"))
         .join(per_row, ["page_id", "tr_id"], "left")
         .withColumn("_pos", F.row_number().over(Window.partitionBy("page_id", "table_id").orderBy("tr_id"))))
    th = F.filter("cells", lambda c: c["tag"] == "th")
    td = F.filter("cells", lambda c: c["tag"] == "td")
    header_row = r.where(F.col("_pos") == 1).select(
        "page_id", "table_id",
        F.when(F.size(th) > 0, F.transform(th, lambda c: F.lower(c["t"])))
        .otherwise(F.transform(td, lambda c: F.lower(c["t"]))).alias("headers"))
    data = r.where(F.col("_pos") > 1).select("page_id", "table_id", "tr_id",
                                              F.transform(td, lambda c: c["t"]).alias("vals"))
    j = data.join(header_row, ["page_id", "table_id"], "left").join(src, "page_id")
    hdr = F.coalesce(F.col("headers"), F.array().cast("array<string>"))
    n_h, n_v = F.size(hdr), F.size("vals")
    positional = F.transform(F.col("vals"), lambda v, i: F.struct(F.concat(F.lit("col_"), (i + 1).cast("string"))
                                                                  .alias("k"), v.alias("v")))
    zipped = F.transform(F.slice(F.col("vals"), 1, F.least(n_h, n_v)),
                         lambda v, i: F.struct(F.get(hdr, i).alias("k"), v.alias("v")))
    wiki_pairs = F.when((n_h > 0) & (n_h <= n_v), zipped).otherwise(positional)
    stats_pairs = F.when(n_h > 0, zipped).otherwise(F.array())
    pairs = F.when(F.col("source") == "stats", stats_pairs).otherwise(wiki_pairs)
    # Keep the last cell of a repeated header: reverse, drop later duplicates, build the map.
    keyed = F.filter(pairs, lambda p: p["k"] != "")
    last_wins = F.map_from_entries(F.reverse(F.aggregate(
        F.reverse(keyed), F.array().cast("array<struct<k:string,v:string>>"),
        lambda acc, p: F.when(F.exists(acc, lambda a: a["k"] == p["k"]), acc)
        .otherwise(F.concat(acc, F.array(p))))))
    tno = F.dense_rank().over(Window.partitionBy("page_id").orderBy("table_id"))
    row_no = F.row_number().over(Window.partitionBy("page_id", "table_id").orderBy("tr_id"))
    return j.where(F.size("vals") > 0).select(
        "page_id", "table_id", tno.alias("table_no"), row_no.alias("row_no"), hdr.alias("headers"),
        last_wins.alias("fields"), "tr_id")


def key_values(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """One key-to-value map per page from infobox rows (wiki) or two-cell table rows (stats)."""
    # A cell names the element that makes it count, an infobox two levels up or a table row just above. Both
    # meet in one grouping, so the pages are tokenised once and no element table is joined with itself.
    parts = elements.select("page_id", "node_id", "parent_id", "tag", has_class("fo-nttax-infobox").alias("_box"),
                            F.try_element_at("ancestors", F.lit(-2)).alias("_above"), "text", "text_tight")
    wiki, stats = F.col("source") == "wiki", F.col("source") == "stats"
    scope = F.when(wiki, F.col("_above")).when(stats & (F.col("tag") == "td"), F.col("parent_id"))
    text = F.when(stats, F.col("text_tight")).otherwise(F.col("text"))
    opens = (wiki & F.col("_box")) | (stats & (F.col("tag") == "tr"))
    entry = lambda scope, row, cell: F.struct(scope.alias("scope"), row.alias("row_id"), cell.alias("cell"))
    entries = F.array(F.when(opens, entry(F.col("node_id"), F.lit(None).cast("int"), F.lit(None).cast("struct<node_id:int,t:string>"))),
                      F.when(scope.isNotNull(), entry(scope, F.col("parent_id"), F.struct("node_id", text.alias("t")))))
    # Elements are many times larger than the files they come from, so they must never be broadcast.
    found = (parts.hint("merge").join(pages.select("page_id", "source"), "page_id")
             .select("page_id", wiki.alias("_wiki"), F.explode(F.array_compact(entries)).alias("e")).select("page_id", "_wiki", "e.*"))
    opened = F.max(F.col("row_id").isNull()).over(Window.partitionBy("page_id", "scope"))
    per_row = (found.withColumn("_opened", opened).where("_opened and row_id is not null")
               .groupBy("page_id", "scope", "row_id", "_wiki").agg(F.array_sort(F.collect_list("cell")).alias("cs")))
    per_row = per_row.where(F.size("cs") >= 2)
    k0 = F.get("cs", 0)["t"]
    key = F.when(F.col("_wiki"), F.trim(F.replace(F.lower(k0), F.lit(":"), F.lit("")))).otherwise(F.lower(k0))
    pairs = per_row.select("page_id", "row_id", key.alias("key"), F.coalesce(F.get("cs", 1)["t"], F.lit("")).alias("value")).where(
        F.col("key").isNotNull() & (F.col("key") != ""))
    last = pairs.groupBy("page_id", "key").agg(F.max_by("value", "row_id").alias("value"))
    return last.groupBy("page_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("fields"))


def section_of_tables(elements: DataFrame) -> DataFrame:
    """Each table with the nearest h2, h3 or h4 that starts before it: an as-of join on node id."""
    marks = elements.where(F.col("tag").isin("table", "h2", "h3", "h4")).select(
        "page_id", "node_id", "tag", "text")
    w = Window.partitionBy("page_id").orderBy("node_id").rowsBetween(Window.unboundedPreceding, -1)
    heading = F.last(F.when(F.col("tag") != "table", F.struct(F.col("text").alias("t"))), ignorenulls=True).over(w)
    tagged = marks.withColumn("_h", heading).where(F.col("tag") == "table")
    tno = F.row_number().over(Window.partitionBy("page_id").orderBy("node_id"))
    return tagged.select("page_id", tno.cast("int").alias("table_no"), F.col("node_id").alias("table_id"),
                         F.col("_h.t").alias("section"))
