"""Match-API payloads to warehouse rows.

Bodies are parsed once per payload into VARIANT. Every job then works on exploded rows with
built-in expressions; the only shuffles are the "latest per key" choices (grouped ``max_by``,
combined map-side) and the joins to the dimensions. Dimensions (heroes, leagues, the player
directory) are reduced to one row per key before any join and broadcast only after a row-count
check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ids
from ..functions.ids import bool_text, stable_id
from ..functions.text import blank_to_null, clean_text, name_key, tag_region
from ..operators.ordering import first_per_key
from ..session import prepare
from ..sources.payloads import (intake_payloads, jarray, jbool, jdouble, jnum, jstr, valid_payloads, vget)
from ..sources.tables import read_table



def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


# ---------------------------------------------------------------- list entries


def side_fields(entry: Column, side: str) -> tuple[Column, Column]:
    """(team id, object name) of a list entry's side given as an object, a bare integer or absent."""
    obj = f"$.{side}_team"
    team_id = F.coalesce(jnum(entry, f"{obj}.team_id"), jnum(entry, f"{obj}.id"), jnum(entry, obj))
    return team_id, blank_to_null(jstr(entry, f"{obj}.name"))


def list_entries(payloads: DataFrame) -> DataFrame:
    """One typed row per listed match, first seen by fetched_at, payload_id and array position."""
    lists = valid_payloads(payloads, ("proMatches",)).select(
        "payload_id", "fetched_at", F.posexplode(jarray(F.col("v"))).alias("position", "e"))
    rid, robj = side_fields(F.col("e"), "radiant")
    did, dobj = side_fields(F.col("e"), "dire")
    typed = lists.select(
        jnum(F.col("e"), "$.match_id").alias("match_id"),
        jnum(F.col("e"), "$.start_time").alias("start_time"),
        jnum(F.col("e"), "$.leagueid").alias("leagueid"),
        blank_to_null(jstr(F.col("e"), "$.league")).alias("league"),
        rid.alias("radiant_team_id"), did.alias("dire_team_id"),
        robj.alias("radiant_obj_name"), dobj.alias("dire_obj_name"),
        blank_to_null(jstr(F.col("e"), "$.radiant_name")).alias("radiant_entry_name"),
        blank_to_null(jstr(F.col("e"), "$.dire_name")).alias("dire_entry_name"),
        "payload_id", F.col("position").cast("int").alias("position"), "fetched_at",
    ).where(F.col("match_id").isNotNull())
    return first_per_key(typed, ["match_id"], ["fetched_at", "payload_id", "position"])


def list_entries_public(entries: DataFrame) -> DataFrame:
    return entries.select(
        "match_id", "start_time", "leagueid", "league", "radiant_team_id", "dire_team_id",
        F.coalesce("radiant_obj_name", "radiant_entry_name").alias("radiant_name"),
        F.coalesce("dire_obj_name", "dire_entry_name").alias("dire_name"),
        "payload_id", "position")


# ---------------------------------------------------------------- dimensions


def _latest_payload(payloads: DataFrame, kind: str) -> DataFrame:
    valid = valid_payloads(payloads, (kind,)).select("payload_id", "fetched_at", "v")
    return first_per_key(valid.withColumn("_k", F.lit(kind)), ["_k"], ["fetched_at", "payload_id"],
                         last=True)


def dimensions(payloads: DataFrame) -> DataFrame:
    """Heroes, leagues and the player directory as one row per (dimension, key)."""
    heroes = (_latest_payload(payloads, "heroes")
              .select("payload_id", F.posexplode(jarray(F.col("v"))).alias("pos", "e"))
              .select(F.lit("hero").alias("dimension"), jnum(F.col("e"), "$.id").alias("key"),
                      F.coalesce(_nonempty(jstr(F.col("e"), "$.localized_name")), _nonempty(jstr(F.col("e"), "$.name")),
                                 jnum(F.col("e"), "$.id").cast("string")).alias("name"),
                      F.lit(None).cast("string").alias("tier"), F.lit(None).cast("string").alias("region"),
                      F.struct(F.lit(0).alias("f"), F.lit(0).alias("p"), "pos").alias("_o")))
    leagues = (_latest_payload(payloads, "leagues")
               .select("payload_id", F.posexplode(jarray(F.col("v"))).alias("pos", "e"))
               .select(F.lit("league").alias("dimension"), jnum(F.col("e"), "$.leagueid").alias("key"),
                       jstr(F.col("e"), "$.name").alias("name"), jstr(F.col("e"), "$.tier").alias("tier"),
                       jstr(F.col("e"), "$.region").alias("region"),
                       F.struct(F.lit(0).alias("f"), F.lit(0).alias("p"), "pos").alias("_o")))
    players = (valid_payloads(payloads, ("proPlayers",))
               .select("payload_id", "fetched_at", F.posexplode(jarray(F.col("v"))).alias("pos", "e"))
               .select(F.lit("player").alias("dimension"), jnum(F.col("e"), "$.account_id").alias("key"),
                       jstr(F.col("e"), "$.name").alias("name"), F.lit(None).cast("string").alias("tier"),
                       jstr(F.col("e"), "$.country_code").alias("region"),
                       F.struct(F.col("fetched_at").cast("long").alias("f"), F.col("payload_id").alias("p"),
                                "pos").alias("_o")))
    rows = heroes.unionByName(leagues).unionByName(players).where(F.col("key").isNotNull())
    return first_per_key(rows, ["dimension", "key"], ["_o"], last=True).drop("_o")


def hero_names(dims: DataFrame) -> DataFrame:
    return (dims.where(F.col("dimension") == "hero")
                              .select(F.col("key").alias("hero_key"), F.col("name").alias("hero_name")))


# ---------------------------------------------------------------- match details


def latest_details(payloads: DataFrame) -> DataFrame:
    """Valid match details, the latest fetch per match id."""
    d = (valid_payloads(payloads, ("matches",))
         .select("payload_id", "fetched_at", "v", jnum(F.col("v"), "$.match_id").alias("match_id"))
         .where(F.col("match_id").isNotNull()))
    # Only ids cross the shuffle that picks the latest fetch; the parsed bodies stay in place and
    # are kept by a semi-join (broadcast when the id list is small enough, else shuffled once).
    latest = (d.select("payload_id", "fetched_at", "match_id").groupBy("match_id")
              .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
              .select("payload_id"))
    return d.join(latest, "payload_id", "left_semi")


def detail_parties(details: DataFrame, entries: DataFrame) -> DataFrame:
    """What each detail tells of its match, with the first list entry: ids and names of both sides and the league id."""
    if "radiant_id" in details.columns:
        return details  # already joined (staged rows of this function)
    v = F.col("v")
    # Only these fields cross the join; the parsed bodies stay where they are.
    told = details.select(
        "payload_id", "fetched_at", "match_id", jnum(v, "$.radiant_team_id").alias("d_rid"), jnum(v, "$.dire_team_id").alias("d_did"),
        blank_to_null(jstr(v, "$.radiant_name")).alias("d_radiant_name"), blank_to_null(jstr(v, "$.dire_name")).alias("d_dire_name"),
        jnum(v, "$.leagueid").alias("d_league_id"), jnum(v, "$.start_time").alias("start_time"), jbool(v, "$.radiant_win").alias("radiant_win"),
        jnum(v, "$.duration").alias("duration"), jnum(v, "$.patch").alias("patch"),
        *[F.try_variant_get(v, f"$.{c}", "array<bigint>").alias(c) for c in ("radiant_gold_adv", "radiant_xp_adv")])
    ent = entries.select(
        F.col("match_id").alias("_m"), F.col("radiant_team_id").alias("e_rid"),
        F.col("dire_team_id").alias("e_did"), "radiant_obj_name", "dire_obj_name", "radiant_entry_name",
        "dire_entry_name", F.col("leagueid").alias("e_league_id"), F.col("league").alias("e_league"))
    j = told.join(ent, told.match_id == ent._m, "left").drop("_m")
    return j.select(
        "*",
        F.coalesce("e_rid", "d_rid").alias("radiant_id"), F.coalesce("e_did", "d_did").alias("dire_id"),
        F.coalesce("radiant_obj_name", "d_radiant_name", "radiant_entry_name").alias("radiant_name"),
        F.coalesce("dire_obj_name", "d_dire_name", "dire_entry_name").alias("dire_name"),
        F.coalesce("d_league_id", "e_league_id").alias("league_id"),
    )


def matches_games(details: DataFrame, entries: DataFrame) -> DataFrame:
    p = detail_parties(details, entries)
    start = F.timestamp_seconds("start_time")
    win = F.col("radiant_win")
    return p.select(
        F.col("match_id").cast("string").alias("source_id"),
        F.col("radiant_name").alias("team_a_name"), F.col("dire_name").alias("team_b_name"),
        start.alias("scheduled_at"), start.alias("completed_at"),
        F.lit("completed").alias("status"), F.lit(1).cast("bigint").alias("game_number"),
        F.when(win, "radiant").when(~win, "dire").alias("winning_side"),
        F.col("duration").alias("duration_seconds"), "patch", "radiant_gold_adv", "radiant_xp_adv",
        "league_id", "e_league", "fetched_at", "payload_id",
    )


def match_parties(details: DataFrame, entries: DataFrame, dims: DataFrame) -> DataFrame:
    p = detail_parties(details, entries)
    order = F.struct("fetched_at", "payload_id")
    teams = p.select(order.alias("_o"), F.inline(F.array(
        F.struct(F.col("radiant_id").alias("tid"), F.col("radiant_name").alias("tname")),
        F.struct(F.col("dire_id").alias("tid"), F.col("dire_name").alias("tname")))))
    teams = teams.where(F.col("tid").isNotNull() & F.col("tname").isNotNull()).select(
        F.lit("team").alias("kind"), F.col("tid").cast("string").alias("source_id"),
        F.col("tname").alias("name"), F.lit(None).cast("bigint").alias("tier"),
        F.lit(None).cast("string").alias("region"), "_o")
    leagues = (dims.where(F.col("dimension") == "league").select(
        F.col("key").alias("_lk"), F.col("name").alias("l_name"), F.col("tier").alias("l_tier"),
        F.col("region").alias("l_region")))
    lg = p.join(leagues, p.league_id == leagues._lk, "left")
    name = F.coalesce("e_league", blank_to_null("l_name"))
    tours = lg.select(
        F.lit("tournament").alias("kind"), F.col("league_id").cast("string").alias("source_id"),
        name.alias("name"), F.trim("l_tier").try_cast("bigint").alias("tier"),
        F.coalesce(blank_to_null("l_region"), tag_region(name)).alias("region"), order.alias("_o"),
    ).where(F.col("source_id").isNotNull() & F.col("name").isNotNull())
    both = teams.unionByName(tours)
    return first_per_key(both, ["kind", "source_id"], ["_o"], last=True).drop("_o")


def drafts(details: DataFrame, dims: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    picks = details.select("match_id", F.posexplode(jarray(F.col("v"), "$.picks_bans")).alias("pos", "e"))
    picks = picks.select(
        "match_id", "pos", jnum(F.col("e"), "$.order").alias("pick_ban_order"), jnum(F.col("e"), "$.hero_id").alias("hero_id"),
        jbool(F.col("e"), "$.is_pick").alias("is_pick"), jnum(F.col("e"), "$.team").alias("team"))
    side = F.when(F.col("team") == 0, "radiant").when(F.col("team") == 1, "dire")
    w = Window.partitionBy("match_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_pick = F.first(F.when(F.col("is_pick"), F.struct(side.alias("s"))), ignorenulls=True).over(w)
    heroes = hero_names(dims)
    # Picks without an order are no rows of their own, but one of them can be the first pick.
    out = (picks.withColumn("side", side).withColumn("first_pick_side", first_pick.getField("s"))
           .where(F.col("pick_ban_order").isNotNull()))
    out = out.join(heroes, out.hero_id == heroes.hero_key, "left")
    return out.select(
        stable_id(F.lit(ids.API_DRAFT), F.col("match_id").cast("string"),
                  F.col("pick_ban_order").cast("string"), F.col("hero_id").cast("string"),
                  bool_text("is_pick")).alias("source_id"),
        "match_id", "pick_ban_order", "hero_id",
        F.coalesce("hero_name", F.col("hero_id").cast("string")).alias("hero_name"),
        "is_pick", "side", "first_pick_side")


def _players(details: DataFrame) -> DataFrame:
    return details.select("match_id", "fetched_at", "payload_id",
                          F.posexplode(jarray(F.col("v"), "$.players")).alias("pos", "e"))


def players(details: DataFrame, dims: DataFrame) -> DataFrame:
    directory = (dims.where(F.col("dimension") == "player").select(
        F.col("key").alias("_acc"), F.col("name").alias("dir_name"), F.col("region").alias("dir_country")))
    pl = _players(details).select("match_id", "fetched_at", "payload_id", "pos",
                                  jnum(F.col("e"), "$.account_id").alias("account_id"),
                                  jnum(F.col("e"), "$.player_slot").alias("player_slot"),
                                  clean_text(jstr(F.col("e"), "$.name")).alias("el_name"),
                                  clean_text(jstr(F.col("e"), "$.personaname")).alias("persona"))
    j = pl.join(directory, pl.account_id == directory._acc, "left")
    rows = j.select(
        F.coalesce(F.col("account_id").cast("string"),
                   stable_id(F.lit("anon-player"), F.col("match_id").cast("string"),
                             F.col("player_slot").cast("string"))).alias("source_id"),
        "account_id",
        F.coalesce(clean_text("dir_name"), "el_name", "persona", F.col("account_id").cast("string")).alias("ign"),
        clean_text("dir_country").alias("nationality"),
        F.struct("fetched_at", "payload_id", "pos").alias("_o"))
    return first_per_key(rows, ["source_id"], ["_o"], last=True).drop("_o")


STAT_FIELDS = [("kills", "kills"), ("deaths", "deaths"), ("assists", "assists"), ("gpm", "gold_per_min"),
               ("xpm", "xp_per_min"), ("last_hits", "last_hits"), ("denies", "denies"),
               ("hero_damage", "hero_damage"), ("tower_damage", "tower_damage"),
               ("hero_healing", "hero_healing"), ("obs_placed", "obs_placed"), ("sen_placed", "sen_placed"),
               ("camps_stacked", "camps_stacked")]


def player_stats(details: DataFrame, dims: DataFrame) -> DataFrame:
    heroes = hero_names(dims)
    pl = _players(details)
    slot = jnum(F.col("e"), "$.player_slot")
    acc = jnum(F.col("e"), "$.account_id")
    cols = [
        stable_id(F.lit(ids.API_PLAYER), F.col("match_id").cast("string"), acc.cast("string"),
                  slot.cast("string")).alias("source_id"),
        "match_id", acc.alias("account_id"), slot.alias("player_slot"),
        F.when(slot < 128, "radiant").otherwise("dire").alias("side"), F.col("pos").alias("player_index"),
        jnum(F.col("e"), "$.hero_id").alias("_hero_id"),
    ]
    cols += [jnum(F.col("e"), f"$.{src}").alias(dst) for dst, src in STAT_FIELDS]
    cols += [
        jdouble(F.col("e"), "$.teamfight_participation").alias("teamfight_participation"),
        F.array(*[jnum(F.col("e"), f"$.item_{i}") for i in range(6)]).alias("final_items"),
        F.array(*[jnum(F.col("e"), f"$.backpack_{i}") for i in range(3)]).alias("backpack_items"),
        jnum(F.col("e"), "$.item_neutral").alias("neutral_item"),
        F.try_variant_get(F.col("e"), "$.purchase", "map<string,bigint>").alias("purchase"),
        F.try_variant_get(F.col("e"), "$.gold_t", "array<bigint>").alias("gold_t"),
        F.try_variant_get(F.col("e"), "$.xp_t", "array<bigint>").alias("xp_t"),
        F.try_variant_get(F.col("e"), "$.lh_t", "array<bigint>").alias("lh_t"),
        F.lit(None).cast("double").alias("kda"),
    ]
    st = pl.select(*cols)
    j = st.join(heroes, st._hero_id == heroes.hero_key, "left")
    out_cols = ["source_id", "match_id", "account_id", "player_slot", "side"]
    return j.select(*out_cols,
                    F.coalesce("hero_name", F.col("_hero_id").cast("string")).alias("hero_name"),
                    *[d for d, _ in STAT_FIELDS], "teamfight_participation", "final_items", "backpack_items",
                    "neutral_item", "purchase", "gold_t", "xp_t", "lh_t", "player_index")


def objectives(details: DataFrame, dims: DataFrame) -> DataFrame:
    heroes = hero_names(dims)
    ob = details.select("match_id", F.explode(jarray(F.col("v"), "$.objectives")).alias("e"))
    key_text = jstr(F.col("e"), "$.key")
    key_num = F.when(key_text.rlike(r"^\d+$"), key_text.try_cast("bigint"))
    slot = F.coalesce(jnum(F.col("e"), "$.slot"), jnum(F.col("e"), "$.player_slot"))
    typed = ob.select("match_id", jnum(F.col("e"), "$.time").alias("time"), clean_text(jstr(F.col("e"), "$.type")).alias("type"),
                      jnum(F.col("e"), "$.team").alias("team"), key_text.alias("_key"), key_num.alias("_key_num"),
                      slot.alias("slot")).where(F.col("type").isNotNull())
    j = typed.join(heroes, typed._key_num == heroes.hero_key, "left")
    return j.select("match_id", "time", "type", "team", F.coalesce("hero_name", "_key").alias("key"),
                    "slot").distinct()


def pending_team_lookups(payloads: DataFrame) -> DataFrame:
    intake = intake_payloads(payloads)
    lists = (intake.where((F.col("endpoint_kind") == "proMatches") & F.col("reject_reason").isNull())
             .select("payload_id", F.explode(jarray(F.col("v"))).alias("e")))
    ids = lists.select(F.explode(F.array(side_fields(F.col("e"), "radiant")[0], side_fields(F.col("e"), "dire")[0])).alias("tid"))
    have = (intake.where((F.col("endpoint_kind") == "teams") & F.col("reject_reason").isNull())
            .select(F.substring_index("endpoint", "/", -1).try_cast("bigint").alias("tid")))
    teams = (ids.where(F.col("tid").isNotNull()).distinct().join(have, "tid", "left_anti")
             .select(F.lit("team").alias("kind"), F.lit(None).cast("bigint").alias("payload_id"),
                     F.col("tid").alias("value")))
    cursors = (lists.groupBy("payload_id").agg(F.min(jnum(F.col("e"), "$.match_id")).alias("value"))
               .where(F.col("value").isNotNull())
               .select(F.lit("cursor").alias("kind"), "payload_id", "value"))
    return teams.unionByName(cursors)


def api_teams(payloads: DataFrame) -> DataFrame:
    t = valid_payloads(payloads, ("teams",)).select(
        "payload_id", "fetched_at",
        F.coalesce(jnum(F.col("v"), "$.team_id"), jnum(F.col("v"), "$.id")).alias("tid"),
        blank_to_null(jstr(F.col("v"), "$.name")).alias("name"), jdouble(F.col("v"), "$.rating").alias("rating"))
    t = t.where(F.col("tid").isNotNull() & F.col("name").isNotNull()).select(
        F.col("tid").cast("string").alias("source_id"), "name", "rating", "fetched_at", "payload_id")
    return first_per_key(t, ["source_id"], ["fetched_at", "payload_id"], last=True)


def backfill_selection(entries: DataFrame, teams: DataFrame, matches: DataFrame,
                       since: dt.date | None, until: dt.date | None,
                       match_id: int | None = None) -> DataFrame:
    """Listed matches worth fetching: in the day window, with a known team, and not stored yet."""
    c = list_entries_public(entries)
    stored = matches.where(F.col("source") == "api").select(
        F.trim("source_id").try_cast("bigint").alias("match_id")).where(F.col("match_id").isNotNull())
    if match_id is not None:
        c = c.where(F.col("match_id") == match_id)
    else:
        day = F.to_date(F.timestamp_seconds("start_time"))
        inside = F.lit(True)
        if since is not None:
            inside = inside & (day >= F.lit(since))
        if until is not None:
            inside = inside & (day <= F.lit(until))
        c = c.where(F.col("start_time").isNull() | inside)
        keys = teams.select(name_key("name").alias("_key")).where(F.col("_key").isNotNull()).distinct()
        rk = keys.withColumnRenamed("_key", "_rk").withColumn("_rhit", F.lit(True))
        dk = keys.withColumnRenamed("_key", "_dk").withColumn("_dhit", F.lit(True))
        c = (c.join(rk, name_key("radiant_name") == rk._rk, "left")
             .join(dk, name_key("dire_name") == dk._dk, "left")
             .where(F.col("_rhit") | F.col("_dhit")))
    return (c.join(stored, "match_id", "left_anti")
            .select("match_id", "start_time", "radiant_name", "dire_name"))


# ---------------------------------------------------------------- jobs


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "api_payloads").where(F.col("source") == "api")


def payload_intake_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return intake_payloads(read_table(spark, root, "api_payloads")).select(
        "payload_id", "endpoint_kind", "reject_reason")


def api_list_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return list_entries_public(list_entries(_payloads(spark, root)))


def api_teams_job(spark: SparkSession, root: str) -> DataFrame:
    return api_teams(_payloads(spark, root)).select("source_id", "name", "rating")


def api_dimension_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return dimensions(_payloads(spark, root))


def api_matches_games_job(spark: SparkSession, root: str) -> DataFrame:
    p = _payloads(spark, root)
    return matches_games(latest_details(p), list_entries(p)).drop("league_id", "e_league", "fetched_at",
                                                                   "payload_id")


def api_match_parties_job(spark: SparkSession, root: str) -> DataFrame:
    p = _payloads(spark, root)
    return match_parties(latest_details(p), list_entries(p), dimensions(p))


def api_drafts_job(spark: SparkSession, root: str) -> DataFrame:
    p = _payloads(spark, root)
    return drafts(latest_details(p), dimensions(p))


def api_players_job(spark: SparkSession, root: str) -> DataFrame:
    p = _payloads(spark, root)
    return players(latest_details(p), dimensions(p))


def api_player_stats_job(spark: SparkSession, root: str) -> DataFrame:
    p = _payloads(spark, root)
    return player_stats(latest_details(p), dimensions(p)).drop("player_index")


def api_objectives_job(spark: SparkSession, root: str) -> DataFrame:
    p = _payloads(spark, root)
    return objectives(latest_details(p), dimensions(p))


def pending_team_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_team_lookups(_payloads(spark, root))


DEFAULT_SINCE = dt.date(2024, 1, 1)
DEFAULT_UNTIL = dt.date(2024, 12, 31)


def api_backfill_selection_job(spark: SparkSession, root: str, since: dt.date | None = DEFAULT_SINCE,
                               until: dt.date | None = DEFAULT_UNTIL, match_id: int | None = None) -> DataFrame:
    p = _payloads(spark, root)
    return backfill_selection(list_entries(p), read_table(spark, root, "stored_teams"),
                              read_table(spark, root, "stored_matches"), since, until, match_id)
