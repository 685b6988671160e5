"""The HTML tokenizer: element order, subtree ranges, ancestors, tolerant closing and text."""

from __future__ import annotations

from lanehouse.operators.html import page_elements, tokenize
from lanehouse.operators.pages import key_values


def _by_tag(rows):
    return [(r[4], r[7]) for r in rows]


def test_nesting_ranges_and_ancestors():
    rows, err = tokenize("<div id='a'><p>One <b>two</b></p><p>three</div><span>four</span>")
    assert err is None
    doc = rows[0]
    assert doc[4] == "#document" and doc[7] == "One two three four"
    tags = [r[4] for r in rows[1:]]
    assert tags == ["div", "p", "b", "p", "span"]
    div = rows[1]
    assert div[0] == 1 and div[1] == 4 and div[5] == {"id": "a"}
    b = rows[3]
    assert b[6] == [1, 2] and b[2] == 2
    # The unclosed second <p> ends with its <div>; the span is a sibling of the div.
    assert rows[4][1] == 4 and rows[5][2] == 0


def test_implied_ends_of_cells_and_items():
    rows, _ = tokenize("<table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul>")
    tds = [r for r in rows if r[4] == "td"]
    assert [r[7] for r in tds] == ["a", "b", "c"]
    assert tds[0][2] == tds[1][2] != tds[2][2]
    lis = [r for r in rows if r[4] == "li"]
    assert [r[7] for r in lis] == ["x", "y"] and lis[0][2] == lis[1][2]


def test_script_text_is_not_page_text_and_entities_decode():
    rows, _ = tokenize("<p>Fish &amp; chips</p><script>var x = '<b>';</script><br/>")
    assert rows[0][7] == "Fish & chips"
    assert [r[4] for r in rows[1:]] == ["p", "script", "br"]


def test_tight_text_joins_nodes_without_space():
    rows, _ = tokenize("<td><span>12</span><span>/3</span></td>", tight=True)
    td = rows[1]
    assert td[7] == "12 /3" and td[8] == "12/3"


def test_page_elements_on_spark(spark):
    # Made-up pages for the test.
    pages = spark.createDataFrame(
        [(1, "wiki", "<h1>Title</h1><table><tr><th>A</th></tr></table>"), (2, "stats", None),
         (3, "wiki", "<p>unclosed <b>bold")],
        "page_id bigint, source string, html string")
    el = page_elements(pages).collect()
    assert {r["page_id"] for r in el} == {1, 2, 3}
    p1 = sorted([r for r in el if r["page_id"] == 1], key=lambda r: r["node_id"])
    assert [r["tag"] for r in p1] == ["#document", "h1", "table", "tr", "th"]
    assert p1[4]["ancestors"] == [2, 3]


def test_offset_elements_give_the_same_rows(spark, root):
    from lanehouse.operators.html import raw_elements, with_text
    from lanehouse.operators.pages import current_pages
    from lanehouse.sources.tables import read_table
    pages = current_pages(read_table(spark, root, "web_pages"))
    direct = page_elements(pages)
    cut = with_text(raw_elements(pages), pages)
    cols = ["page_id", "node_id", "last_id", "parent_id", "depth", "tag", "ancestors", "text", "text_tight", "error"]
    assert direct.select(*cols).exceptAll(cut.select(*cols)).count() == 0
    assert cut.select(*cols).exceptAll(direct.select(*cols)).count() == 0


def test_key_values_tokenise_each_page_once(spark):
    # Pages made up for the test.
    box = "<div class='fo-nttax-infobox'><div><b>Region:</b><i>Europe</i></div><div><b>alone</b></div></div><div><div><b>no</b><i>box</i></div></div>"
    rows = "<table><tr><th>x</th><td>Record</td><td>3<b>-1</b></td></tr><tr><td>Record</td><td>4-1</td></tr><tr><td>one</td></tr></table>"
    pages = spark.createDataFrame([(1, "wiki", box), (2, "stats", rows), (3, "wiki", rows)], "page_id long, source string, html string")
    found = key_values(page_elements(pages), pages)
    assert {r["page_id"]: r["fields"] for r in found.collect()} == {1: {"region": "Europe"}, 2: {"record": "4-1"}}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
