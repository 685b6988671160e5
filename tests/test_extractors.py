"""Page extractors over small hand-built pages, one case per rule, including odd markup.

All pages, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lanehouse.plans import stats
from lanehouse.plans.extract import ParsedPages
from lanehouse.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)

WIKI_TOURNAMENT = """<html><head><title>Test Cup - W</title></head><body>
<h1 class="firstHeading">Test Cup Season 9</h1>
<div class="fo-nttax-infobox"><div><div>Tier:</div><div>S-Tier</div></div>
<div><div>Location:</div><div>Western Europe</div></div>
<div><div>Prize Pool:</div><div>$1,250,000 USD</div></div>
<div><div>Start Date:</div><div>2025-02-01</div></div><div><div>End Date:</div><div></div></div></div>
<h2>Group Stage</h2><p>Played as a GSL bracket, Bo3.</p>
<h3>Playoffs</h3><p>Single elimination</p>
<h3>Notes</h3>
<div class="brkts-match" data-timestamp="1738411200"><a href="/dota2/Team_One">Team One</a> 2:1
 <a href="/dota2/Team_Two">Team Two</a> <span>Bo3</span><a href="/dota2/Match:ID_1">H2H</a>
 <span>H2H record 4-0</span></div>
<div class="brkts-match"><a href="/dota2/Team_One">Team One</a> vs <a href="/dota2/Team_Three">Team Three</a>
 <span>Bo5</span></div>
<h2>Prize Pool</h2><table class="wikitable"><tr><th>Place</th><th>Prize</th><th>Team</th></tr>
<tr><td>1st</td><td>$600,000</td><td>Team One</td></tr><tr><td>2nd</td><td>TBD</td><td>Team Two</td></tr></table>
</body></html>"""

WIKI_TEAM = """<html><body><h1>Team One</h1>
<div class="fo-nttax-infobox"><div><div>Region:</div><div>China</div></div>
<div><div>Total Winnings:</div><div>$2,000</div></div></div>
<h2>Player Roster</h2><h3>Active</h3><table class="wikitable"><tr><th>ID</th><th>Name</th><th>Position</th></tr>
<tr><td><a href="/dota2/Alpha">Alpha</a></td><td>A Person</td><td>1</td></tr>
<tr><td><a href="/dota2/Beta">Beta</a></td><td>B Person</td><td>2</td></tr></table>
<h3>Former Players</h3><table class="wikitable"><tr><th>ID</th><th>Position</th></tr>
<tr><td>Gamma</td><td>3</td></tr></table>
<h3>Coaching Staff</h3><table class="wikitable"><tr><th>ID</th><th>Name</th><th>Role</th></tr>
<tr><td>Coachy</td><td>C Person</td><td></td></tr></table>
<h2>Transfers</h2><table class="wikitable"><tr><th>Date</th><th>Player</th><th>Type</th></tr>
<tr><td>2024-05-01</td><td>Delta</td><td>Stand-in</td></tr><tr><td>2024-06-01</td><td>Eps</td><td>Loan</td></tr></table>
</body></html>"""

STATS_MATCH = """<html><head><title>A vs B - Match 42 - Rift Ledger</title></head><body>
<span class="series">Game 149:43</span>
<a href="/esports/teams/1">Side A</a> <a href="/esports/teams/2">Side B</a> <a href="/esports/teams/1">Side A</a>
<div class="match-result dire">Dire Victory</div><span>Patch 7.36b</span><span>Duration 1:02:03</span>
<span>Bo2</span>
<section class="radiant"><div class="picks-inline">
 <div class="pick" data-hero-patch-win-rate="50%" data-hero-side-win-rate="40%"><img alt="Hero One"></div>
 <div class="ban"><img alt="Hero Two"></div>
 <div class="pick"><a href="/heroes/hero-three">x</a></div></div></section>
<section class="dire"><div class="picks-inline">
 <div class="pick"><img alt="Radiant"><img alt="Hero Four"></div>
 <div class="pick"><img alt="Hero One"></div></div></section>
<section><div class="picks-inline">
 <div class="pick"><img alt="Hero Four"></div><div class="pick"><img alt="Hero One"></div></div></section>
<table><tr><th>Player</th><th>Hero</th><th>K/D/A</th><th>GPM</th><th>LH/DN</th></tr>
<tr><td><a href="/players/1">P1</a></td><td><img alt="Hero One"></td><td>3/0/4</td><td>1,200</td><td>100/7</td></tr>
<tr><td>Total</td><td></td><td>9/9/9</td><td>1</td><td>1/1</td></tr></table>
<div class="timeline">Gold lead at 10 minutes: 1,500 XP lead at 10 min -200 First blood at 00:45
 Roshan 20:10 roshan 41:00 Tower 12:00 Radiant took the mega creeps</div>
</body></html>"""

FEED_RANKINGS = """<html><body><ul>
<li><span>1</span> <a href="/teams/team-one">Team One</a> <span>1,200 pts</span> <span>+2</span></li>
<li><span>2</span> <a href="/teams/team-two">Team Two</a> <span>900 pts</span> <span>−3</span></li>
<li><span>x</span> <a href="/teams/team-three">Team Three</a> <span>no points</span></li></ul></body></html>"""

FEED_RESULTS = """<html><body>
<article><a href="/matches/77/x">Team One 2 : 1 Team Two bo3 Some Cup 2025-03-01 10:30</a></article>
<article><a href="/matches/78/x">Team One vs Team Two bo1 Other Cup 2025-03-02</a></article>
</body></html>"""

FEED_TRANSFERS = """<html><body>
<div class="transfer"><a href="/players/zed">Zed</a> <a href="/teams/a">Team A</a> → <a href="/teams/b">Team B</a>
 <time>Mar 5</time></div>
<div class="transfer"><a href="/players/lone">Lone</a> <a href="/teams/a">Team A</a> <time>2025-01-02</time></div>
</body></html>"""


def _pages(spark, rows):
    data = [(i + 1, src, kind, 0, url, url, 200, html, T0) for i, (src, kind, url, html) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["web_pages"])


@pytest.fixture(scope="module")
def wiki_pp(spark):
    pages = _pages(spark, [("wiki", "tournament", "https://w.test/dota2/Test_Cup", WIKI_TOURNAMENT),
                           ("wiki", "team", "https://w.test/dota2/Team_One", WIKI_TEAM)])
    return ParsedPages.of(pages)


@pytest.fixture(scope="module")
def stats_pp(spark):
    return ParsedPages.of(_pages(spark, [("stats", "match", "https://s.test/matches/42", STATS_MATCH)]))


def test_match_page_fields(stats_pp):
    m = stats.match_pages(stats_pp).collect()[0]
    assert (m.source_id, m.team_a_name, m.team_b_name, m.patch_version, m.game_number, m.winning_side,
            m.mega_creeps_team, m.duration_seconds, m.series_format) == \
        ("42", "Side A", "Side B", "7.36b", 1, "dire", "radiant", 3723, "Bo2")


def test_draft_picks_skip_repeated_blocks_and_pairs(stats_pp):
    picks = stats.draft_picks(stats_pp).orderBy("sequence_index").collect()
    assert [(p.sequence_index, p.action, p.side, p.hero_name) for p in picks] == [
        (1, "pick", "radiant", "Hero One"), (2, "ban", "radiant", "Hero Two"),
        (3, "pick", "radiant", "Hero Three"), (4, "pick", "dire", "Hero Four")]
    assert picks[0].is_first_pick and not picks[0].is_counter_pick and picks[2].is_counter_pick
    assert (picks[0].hero_patch_win_rate, picks[0].hero_side_win_rate) == (0.5, 0.4)
    pairs = {r.sequence_index: r.synergy_pairs for r in stats.synergy_pairs(stats.draft_picks(stats_pp)).collect()}
    assert pairs == {1: [["Hero One", "Hero Three"]], 2: None, 3: [["Hero Three", "Hero One"]], 4: None}


def test_scoreboard_reads_combined_cells(stats_pp):
    rows = stats.scoreboards(stats_pp).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.player_ign, r.hero_name, r.kills, r.deaths, r.assists, r.gpm, r.last_hits, r.denies, r.kda) == \
        ("P1", "Hero One", 3, 0, 4, 1200, 100, 7, 7.0)


def test_timelines(stats_pp):
    a = stats.timeline_advantage(stats_pp).collect()[0]
    assert (a.gold_advantage_10, a.xp_advantage_10, a.gold_advantage_15) == (1500, -200, None)
    e = stats.timeline_events(stats_pp).collect()[0]
    assert [(x.time, x.seconds) for x in e.roshan_kills] == [("20:10", 1210), ("41:00", 2460)]
    assert [x.time for x in e.tower_kills] == ["12:00"]
    assert e.barracks_destroyed is None
    assert (e.first_blood.time, e.first_blood.seconds) == ("00:45", 45)
