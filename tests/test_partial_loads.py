"""Loads of one part of a source, and the details stored with wiki tournaments; pages are made up."""

from __future__ import annotations

import datetime as dt

from lanehouse.plans import loads
from lanehouse.sources.tables import read_table

PAGE = """<html><h1>Some Cup</h1><p>Prize Pool</p>
<table><tr><th>Place</th><th>Prize</th><th>Prize</th></tr><tr><td>1st</td><td>$5</td><td>$6</td></tr><tr><td>2nd</td></tr></table>
<table><tr><td>Team</td><td>DPC</td></tr><tr><td>A</td><td>7</td><td>beyond</td></tr></table>
<table><tr><th>Name</th></tr><tr><td>x</td></tr></table>
<div class="match-row"><a href="/dota2/A">A</a> vs <a href="/dota2/B">B</a> H2H record 3-2</div>
<div class="match-row"><a href="/dota2/A">A</a> vs <a href="/dota2/C">C</a></div>
<div class="match-row"><a href="/dota2/C">C</a> vs <a href="/dota2/B">B</a> H2H record 1-0</div></html>"""


def test_a_partial_load_leaves_the_other_tables_alone(spark, odd_root):
    counts, state = loads.feed_partial_load(spark, odd_root, "rankings", dt.datetime(2026, 1, 1))
    rows = {r.table_name: (r.rows_offered, r.rows_after) for r in counts.collect()}
    boards = {r.board: r["count"] for r in read_table(spark, odd_root, "ranking_snapshots").groupBy("board").count().collect()}
    assert rows["world_rankings"][0] > 0
    for board in ("ept", "world"):
        assert rows[f"{board}_rankings"][1] == boards[board] + rows[f"{board}_rankings"][0]
    for name in ("matches", "transfers"):
        stored = read_table(spark, odd_root, f"stored_{name}")
        assert rows[name] == (0, stored.count()) and state[name].inputFiles() == stored.inputFiles()
    assert state["state_log"].where("key = 'feed_last_fetched' and value like '2026-01-01%'").count() == 1
