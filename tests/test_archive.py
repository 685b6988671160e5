"""Jobs over older page captures, on small pages made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from lanehouse.plans import archive
from lanehouse.plans.extract import ParsedPages
from lanehouse.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 1, 1)
TEAMS = '<a href="/esports/teams/1">Alpha</a> <a href="/esports/teams/2">Beta</a>'
SIDES = '<div class="dire"><span class="team-text">Alpha</span></div><div class="radiant"><b class="my-team">Beta</b></div>'
ENTRIES = """<ul><li class="pick radiant"><img alt="Radiant"><img alt="Axe"></li><li class="pick ban dire"><a href="/heroes/dark-seer"></a></li>
<li class="pick dire">Radiant <img alt="Lina"></li><li class="pick"><img alt="Axe"></li><li class="BAN ban">Gamma picked <img alt="Sven"></li>
<li class="pick"></li><li class="pick"><img alt="Pudge"></li><li class="ban"><img alt="Axe"></li></ul>"""


def match(page_id, number, html, day=0, **other):
    url = f"https://s.test/matches/{number}"
    return {"page_id": page_id, "source": "stats", "kind": "match", "depth": 1, "url": url, "final_url": url, "status_code": 200,
            "html": html, "fetched_at": DAY + dt.timedelta(days=day)} | other


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_drafts_are_read_from_element_order(spark):
    pages = table(spark, "archived_pages", [
        match(1, 10, TEAMS + SIDES + ENTRIES), match(2, 11, TEAMS + '<p class="picks-inline"></p>' + ENTRIES),
        match(3, 12, TEAMS + '<p class="ban dire"><img alt="Axe"></p>')])
    got = [tuple(r) for r in archive.draft_lists(ParsedPages.of(pages)).orderBy("game_source_id", "sequence_index").collect()]
    assert [(r[1], r[2], r[3], r[4], r[5]) for r in got if r[0] == "10"] == [
        (1, "pick", "radiant", "Beta", "Axe"), (2, "ban", "dire", "Alpha", "Dark Seer"), (3, "pick", "radiant", "Beta", "Lina"),
        (4, "ban", None, "Gamma", "Sven"), (5, "pick", None, None, "Pudge"), (6, "ban", None, None, "Axe")]
    assert [r[6:] for r in got if r[0] == "10"][:3] == [("phase_1_bans", True, False), ("phase_1_bans", False, False), ("phase_1_bans", False, True)]
    assert [r[:6] for r in got if r[0] != "10"] == [("12", 1, "ban", "dire", "Beta", "Axe")]


@pytest.fixture(scope="module")
def captures(spark):
    page = '<span class="series">Game 2 Best of 3</span>{}<div class="match-result {}">x</div>Patch 7.3{} Duration 30:10'
    return table(spark, "archived_pages", [
        match(1, 10, page.format(TEAMS + SIDES, "dire", 1), 0), match(2, 10, page.format(TEAMS + SIDES, "radiant", 2), 1),
        match(3, 10, "stub", 2, status_code=500), match(4, 20, page.format(TEAMS, "dire", 3)), match(5, 30, None), match(6, 40, "<p>cut off<a hre")])


def test_a_value_that_returns_starts_a_new_version(spark):
    head = "<table><tr><th>Event</th><th>Tier</th><th>Date</th><th>Prize</th></tr>{}</table>"
    row = "<tr><td>{}</td><td>{}</td><td>May 1</td><td>$5,000</td></tr>".format
    listed = [row("Cup", 1) + row("Cup", 3), row("Cup", 1), row("Other", 2), row("Cup", 1), row("Cup", 2) + "<tr><td>Cup</td></tr>", row("Cup", 1)]
    page = lambda i, rows, day, **o: match(i, 0, head.format(rows), day, source="wiki", kind="portal", url="p", final_url="https://w.test/Portal:X") | o
    pages = [page(i, rows, i) for i, rows in enumerate(listed)] + [page(20, row("Cup", 1), 1), page(21, row("Cup", 7), 2, status_code=404)]
    got = archive.tournament_versions(table(spark, "archived_pages", pages)).where("name = 'Cup'").orderBy("valid_from").collect()
    at = lambda day: DAY + dt.timedelta(days=day)
    assert [(r.tier, r.valid_from, r.valid_to, r.captures) for r in got] == [(1, at(0), at(4), 3), (2, at(4), at(5), 1), (1, at(5), None, 1)]
    assert float(got[0].prize_pool_total) == 5000
