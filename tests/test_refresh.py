"""Parents of player rows, refreshed matches and the series snapshot, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from lanehouse.plans import api, merges
from lanehouse.sources.payloads import intake_payloads
from lanehouse.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 5, 1)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def payloads(spark, bodies):
    return table(spark, "api_payloads", [{"payload_id": i, "source": "api", "endpoint": e, "body": json.dumps(b), "fetched_at": DAY}
                                         for i, (e, b) in enumerate(bodies)])


def match(number, **more):
    players = [{"player_slot": 0, "account_id": 5}, {"player_slot": 128, "account_id": 6}, {"account_id": 7}]
    return f"matches/{number}", {"match_id": number, "start_time": 1714521600, "radiant_name": "Alpha", "dire_name": "beta", "players": players} | more


def test_every_player_row_has_its_match_game_and_team(spark):
    raw = payloads(spark, [match(1), match(2), match(3, dire_name=None)])
    details, entries, dims = (f(intake_payloads(raw)) for f in (api.latest_details, api.list_entries, api.dimensions))
    matches = table(spark, "stored_matches", [{"id": 1, "source": "wiki", "source_id": "1"}, {"id": 2, "source": "stats", "source_id": " 1 "}])
    games = table(spark, "stored_games", [{"id": 5, "source": "stats", "source_id": "x", "api_match_id": 2}, {"id": 6, "source": "feed", "source_id": "2"}])
    teams = table(spark, "stored_teams", [{"id": 10, "source": "stats", "name": "Alpha"}, {"id": 11, "source": "api", "name": " Alpha"},
                                          {"id": 12, "source": "wiki", "name": "BETA"}])
    stats, rows = api.player_stats(details, dims), api.matches_games(details, entries)
    got = merges.player_parents(stats, rows, matches, games, teams).join(stats.select("source_id", "match_id", "account_id"), "source_id").collect()
    assert len(got) == 9
    assert {(r.match_id, r.match_source, r.match_source_id, r.game_source, r.game_source_id) for r in got} == {
        (1, "stats", " 1 ", "api", "1"), (2, "api", "2", "stats", "x"), (3, "api", "3", "api", "3")}
    assert {(r.match_id == 3, r.account_id, r.team_name, r.team_id) for r in got} == {
        (m, 5, "Alpha", 11) for m in (False, True)} | {(False, a, "beta", 12) for a in (6, 7)} | {(True, a, None, None) for a in (6, 7)}


def test_joins_of_matches_carry_their_fields_and_not_whole_bodies(spark):
    raw = intake_payloads(payloads(spark, [match(1, leagueid=4, radiant_win=True, duration=90), match(2, patch=7), ("leagues", [{"leagueid": 4, "name": "Big League"}]),
                                           ("proMatches", [{"match_id": 2, "radiant_team": {"team_id": 3, "name": "Gamma"}, "dire_team": 8}])]))
    details, entries, dims = api.latest_details(raw), api.list_entries(raw), api.dimensions(raw)
    told = api.detail_parties(details, entries)
    assert "v" not in told.columns
    rows = {r.source_id: (r.team_a_name, r.team_b_name, r.winning_side, r.duration_seconds, r.patch) for r in api.matches_games(told, entries).collect()}
    assert rows == {"1": ("Alpha", "beta", "radiant", 90, None), "2": ("Gamma", "beta", None, None, 7)}
    assert {(r.kind, r.source_id, r.name) for r in api.match_parties(told, entries, dims).collect()} == {
        ("team", "3", "Gamma"), ("team", "8", "beta"), ("tournament", "4", "Big League")}
