"""Merges on small built rows, checked against a plain-Python statement of the rules, and
replayed to show that merging the same input twice changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lanehouse.operators.merge import hashed_id
from lanehouse.plans import merges
from lanehouse.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _teams(spark, rows):
    full = [(i, src, sid, name, region, rating, None, T0, T0) for i, src, sid, name, region, rating in rows]
    return spark.createDataFrame(full, SCHEMAS["stored_teams"])


def _upsert_brute(stored, incoming):
    out = {}
    for i, src, sid, name, region, rating in stored:
        inc = incoming.get((src, sid))
        if inc:
            name = inc[0] if inc[0] is not None else name
            rating = inc[1] if inc[1] is not None else rating
        out[i] = (src, sid, name, rating, region)
    rows = list(out.values())
    have = {(s, sid) for _, s, sid, *_ in stored}
    rows += [(s, sid, n, r, None) for (s, sid), (n, r) in incoming.items() if (s, sid) not in have]
    return sorted(rows, key=repr)


def test_upsert_fills_and_inserts(spark):
    stored_rows = [(1, "api", "10", "Old Name", "EU", 1200.0), (2, "api", "11", "Keep", None, None),
                   (3, "stats", "10", "Other Source", "NA", 1.0), (4, "api", "10", "Same Key Twice", None, 5.0)]
    incoming = {("api", "10"): ("New Name", None), ("api", "11"): (None, 1500.5), ("api", "99"): ("Fresh", 7.0)}
    inc_df = spark.createDataFrame([(s, sid, n, r) for (s, sid), (n, r) in incoming.items()],
                                   "source string, source_id string, name string, rating double")
    stored = _teams(spark, stored_rows)
    merged = merges.upsert_teams(stored, inc_df)
    got = sorted([tuple(r) for r in merged.select("source", "source_id", "name", "rating", "region").collect()],
                 key=repr)
    assert got == _upsert_brute(stored_rows, incoming)
    # Kept ids and created_at; changed rows get a new updated_at, unchanged keep theirs.
    by_id = {r["id"]: r for r in merged.collect()}
    assert by_id[1]["created_at"] == T0 and by_id[1]["updated_at"] != T0
    assert by_id[3]["updated_at"] == T0
    # Replay: merging the same input into the result changes no value.
    again = merges.upsert_teams(merged, inc_df)
    assert sorted([tuple(r) for r in again.select("id", "source", "source_id", "name", "rating").collect()],
                  key=repr) == sorted([tuple(r) for r in merged.select("id", "source", "source_id", "name",
                                                                          "rating").collect()], key=repr)


def test_hashed_ids_are_stable_and_high(spark):
    df = spark.createDataFrame([("api", "1"), ("api", "1"), ("api", "2")], "s string, k string")
    ids = [r[0] for r in df.select(hashed_id("s", "k")).collect()]
    assert ids[0] == ids[1] != ids[2]
    assert all(i >= 1 << 62 for i in ids)


def _matches(spark, rows):
    cols = SCHEMAS["stored_matches"].fieldNames()
    full = []
    for i, src, sid, tour, a, b in rows:
        d = dict.fromkeys(cols)
        d.update(id=i, source=src, source_id=sid, tournament_name=tour, team_a_name=a, team_b_name=b,
                 created_at=T0, updated_at=T0)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, SCHEMAS["stored_matches"])


def test_merge_matches_links_by_priority(spark):
    stored = _matches(spark, [(1, "liquipedia", "500", "Cup", "A", None), (2, "stats", " 500 ", None, None, "B"),
                              (3, "api", "600", "League", None, None)])
    incoming = spark.createDataFrame(
        [("500", "Major", "X", "Y", None, None, "2024-02-01T00:00:00+00:00", "2024-02-01T00:00:00+00:00",
          "completed", 7, T0, 1),
         ("700", None, "P", "Q", None, None, None, None, "completed", None, T0, 2)],
        "source_id string, tournament_name string, team_a_name string, team_b_name string, "
        "team_a_score bigint, team_b_score bigint, scheduled_at_utc string, completed_at_utc string, "
        "status string, patch bigint, fetched_at timestamp, payload_id bigint")
    merged = merges.merge_matches(stored, incoming)
    rows = {r["id"]: r for r in merged.collect()}
    # The stats row outranks the lower id and takes the values; the stored source stays.
    assert rows[2]["source"] == "stats" and rows[2]["tournament_name"] == "Major"
    assert rows[2]["team_b_name"] == "Y" and rows[2]["status"] == "completed"
    assert rows[1]["tournament_name"] == "Cup" and rows[1]["team_b_name"] is None
    assert rows[3]["tournament_name"] == "League"
    new = [r for r in rows.values() if r["source_id"] == "700"]
    assert len(new) == 1 and new[0]["source"] == "api" and new[0]["team_a_name"] == "P"
    again = merges.merge_matches(merged, incoming)
    assert again.count() == merged.count()
    assert {r["id"] for r in again.collect()} == set(rows)


def test_merge_games_sets_game_number_only_on_insert(spark):
    cols = SCHEMAS["stored_games"].fieldNames()

    def row(i, src, sid, api_id, num, side):
        d = dict.fromkeys(cols)
        d.update(id=i, source=src, source_id=sid, api_match_id=api_id, game_number=num, winning_side=side,
                 created_at=T0, updated_at=T0)
        return tuple(d[c] for c in cols)

    stored = spark.createDataFrame([row(1, "stats", "g1", 900, 3, None), row(2, "api", "901", None, 2, "dire")],
                                   SCHEMAS["stored_games"])
    incoming = spark.createDataFrame(
        [("900", "radiant", 1800, 7, None, None, T0, 1, "A", "B"), ("901", None, 2000, None, None, None, T0, 2, "A", "B"),
         ("902", "dire", 1500, 7, None, None, T0, 3, "A", "B")],
        "source_id string, winning_side string, duration_seconds bigint, patch bigint, "
        "radiant_gold_adv array<bigint>, radiant_xp_adv array<bigint>, fetched_at timestamp, payload_id bigint, "
        "team_a_name string, team_b_name string")
    matches = spark.createDataFrame([(70, "api", "902"), (71, "stats", " 902"), (72, "stats", "901")], "id bigint, source string, source_id string")
    merged = {r["source_id"]: r for r in merges.merge_games(stored, incoming, matches).collect()}
    assert merged["g1"]["game_number"] == 3 and merged["g1"]["winning_side"] == "radiant"
    assert merged["901"]["winning_side"] == "dire" and merged["901"]["duration_seconds"] == 2000
    assert merged["902"]["game_number"] == 1 and merged["902"]["api_match_id"] == 902
    assert merged["902"]["source"] == "api" and len(merged) == 3
    assert merged["902"]["match_id"] == 71 and merged["901"]["match_id"] is None
    assert merged["902"]["radiant_team_name"] == "A" and merged["901"]["radiant_team_name"] is None


def test_replace_objectives(spark):
    games = spark.createDataFrame([(10, 500), (11, 500), (12, 501)], "id bigint, api_match_id bigint")
    stored = spark.createDataFrame(
        [(10, 1, "kill", 2, None, None), (10, 1, "kill", 2, None, None), (12, 5, "tower", 3, "t1", 1),
         (13, 9, "roshan", None, None, None), (13, 9, "roshan", None, None, None)],
        "game_id bigint, time bigint, type string, team bigint, key string, slot bigint")
    incoming = spark.createDataFrame(
        [(500, 3, "first_blood", 2, None, 4), (500, 3, "first_blood", 2, None, 4), (777, 1, "x", 1, None, 1)],
        "match_id bigint, time bigint, type string, team bigint, key string, slot bigint")
    got = sorted([tuple(r) for r in merges.replace_objectives(stored, incoming, games).collect()], key=repr)
    want = sorted([(10, 3, "first_blood", 2, None, 4), (12, 5, "tower", 3, "t1", 1),
                   (13, 9, "roshan", None, None, None)], key=repr)
    assert got == want


def test_player_stat_link_and_merge(spark):
    games = spark.createDataFrame([(10, 500), (11, 500)], "id bigint, api_match_id bigint")
    cols = SCHEMAS["stored_player_stats"].fieldNames()

    def stat(i, src, game, hero, kills, kda):
        d = dict.fromkeys(cols)
        d.update(id=i, source=src, source_id=f"s{i}", game_id=game, hero_name=hero, kills=kills, kda=kda,
                 created_at=T0, updated_at=T0)
        return tuple(d[c] for c in cols)

    stored = spark.createDataFrame([stat(1, "liquipedia", 10, " Axe ", 1, 2.5), stat(2, "stats", 10, "axe", None, 3.0),
                                    stat(3, "api", 11, "Lion", 0, None)], SCHEMAS["stored_player_stats"])
    base = {"account_id": None, "player_slot": 0, "side": "radiant", "final_items": [None], "backpack_items": [],
            "neutral_item": None, "purchase": None, "gold_t": None, "xp_t": None, "lh_t": None,
            "teamfight_participation": None}
    inc_rows = []
    for sid, mid, hero, kills, idx in [("p1", 500, "AXE", 9, 0), ("p2", 500, "Lion", 4, 1), ("p3", 500, None, 1, 2),
                                       ("p4", 999, "Axe", 2, 3)]:
        d = dict(base, source_id=sid, match_id=mid, hero_name=hero, kills=kills, player_index=idx)
        for c in merges.STAT_FILL:
            d.setdefault(c, None)
        d["kills"] = kills
        inc_rows.append(d)
    from lanehouse.plans.api import STAT_FIELDS
    schema = ("source_id string, match_id bigint, account_id bigint, player_slot bigint, side string, "
              "hero_name string, " + ", ".join(f"{d} bigint" for d, _ in STAT_FIELDS)
              + ", teamfight_participation double, final_items array<bigint>, backpack_items array<bigint>, "
              "neutral_item bigint, purchase map<string,bigint>, gold_t array<bigint>, xp_t array<bigint>, "
              "lh_t array<bigint>, player_index int")
    names = [f.split()[0] for f in schema.split(", ")]
    incoming = spark.createDataFrame([tuple(r.get(n) for n in names) for r in inc_rows], schema)
    linked = {r["source_id"]: (r["game_id"], r["linked_id"])
              for r in merges.link_player_stats(incoming, stored, games).collect()}
    # Game 10 is the lowest game of match 500; the stats row wins over the lower id; NULL hero never links;
    # Lion is stored only under game 11, so it does not link.
    assert linked == {"p1": (10, 2), "p2": (10, None), "p3": (10, None), "p4": (None, None)}
    merged = merges.merge_player_stats(stored, merges.link_player_stats(incoming, stored, games))
    rows = {r["source_id"]: r for r in merged.collect()}
    assert rows["s2"]["kills"] == 9 and rows["s2"]["kda"] == 3.0 and rows["s2"]["hero_name"] == "axe"
    assert rows["s1"]["kills"] == 1
    assert set(rows) == {"s1", "s2", "s3", "p2", "p3"}
    assert rows["p2"]["source"] == "api" and rows["p2"]["game_id"] == 10
