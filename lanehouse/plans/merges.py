"""Merge jobs: incoming match-API rows into the stored teams, matches, games, player stats and
objectives.

Each job links incoming rows to stored ids with equi-joins against one-row-per-key maps, fills
gaps with the incoming non-null values, inserts what did not link, and writes the merged table
as a new version in the shared folder (see ``operators.merge``). Replaying the same input gives
the same table: updates only fill values that are already equal, and inserted rows are found
again by their hashed ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strip_ws
from ..functions.times import iso_utc_text, utc_timestamp
from ..operators import resolve
from ..operators.merge import apply_updates, collapse_updates, conform_to, hashed_id, write_version
from ..operators.ordering import first_per_key, source_rank
from ..session import prepare
from ..sources.tables import read_table
from . import api

API = "api"


def _api_rows(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "api_payloads").where(F.col("source") == API)


# ---------------------------------------------------------------- teams


def upsert_teams(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge (source, source_id, name, rating) rows into stored teams on the exact key.

    Every stored row with an incoming key takes the incoming non-null name and rating; a key not
    stored is inserted once. ``incoming`` holds one row per key (the latest fetch).
    """
    inc = incoming.select(F.col("source").alias("_src"), F.col("source_id").alias("_sid"), "name", "rating")
    keyed = stored.select("id", F.col("source").alias("_src"), F.col("source_id").alias("_sid"))
    links = keyed.join(inc, ["_src", "_sid"]).select(F.col("id").alias("_target"), "name", "rating")
    updated = apply_updates(stored, links, "_target", ["name", "rating"])
    new = (inc.join(keyed, ["_src", "_sid"], "left_anti")
           .select(hashed_id("_src", "_sid").alias("id"), F.col("_src").alias("source"),
                   F.col("_sid").alias("source_id"), "name", "rating",
                   F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at")))
    return updated.unionByName(conform_to(new, stored))


def upsert_by_source_key_job(spark: SparkSession, root: str) -> DataFrame:
    incoming = api.api_teams(_api_rows(spark, root)).withColumn("source", F.lit(API))
    merged = write_version(spark, upsert_teams(read_table(spark, root, "stored_teams"), incoming),
                           "stored_teams")
    return merged.select("source", "source_id", "name", "rating", "region")


# ---------------------------------------------------------------- matches

MATCH_FILL = ["tournament_name", "team_a_name", "team_b_name", "team_a_score", "team_b_score",
              "scheduled_at_utc", "completed_at_utc", "status"]


def incoming_matches(details: DataFrame, entries: DataFrame, leagues: DataFrame | None = None) -> DataFrame:
    """API match rows in the stored layout: times as ISO text with +00:00.

    ``leagues`` (``source_id, name``) names their tournaments; without it the stored names stay.
    """
    return match_layout(api.matches_games(details, entries), leagues)


def match_layout(mg: DataFrame, leagues: DataFrame | None = None) -> DataFrame:
    """Rows of ``api.matches_games`` as ``incoming_matches`` gives them."""
    if leagues is None:
        mg = mg.withColumn("tournament_name", F.lit(None).cast("string"))
    else:
        names = leagues.select(F.col("source_id").cast("bigint").alias("league_id"), F.col("name").alias("tournament_name"))
        mg = mg.join(names, "league_id", "left")
    return mg.select(
        "source_id", "tournament_name", "team_a_name", "team_b_name",
        F.lit(None).cast("bigint").alias("team_a_score"), F.lit(None).cast("bigint").alias("team_b_score"),
        iso_utc_text("scheduled_at").alias("scheduled_at_utc"),
        iso_utc_text("completed_at").alias("completed_at_utc"), "status",
        "patch", "fetched_at", "payload_id")


def best_stored_by(stored: DataFrame, key, name: str) -> DataFrame:
    """One stored id per key value: source priority stats, api, others, then lowest id."""
    return (stored.select(key.alias(name), "id", source_rank("source").alias("_r"))
            .where(F.col(name).isNotNull())
            .groupBy(name).agg(F.min_by("id", F.struct("_r", "id")).alias("_target")))


def merge_matches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    best = best_stored_by(stored, strip_ws("source_id"), "_sid")
    inc = incoming.withColumn("_sid", strip_ws("source_id"))
    links = inc.join(best, "_sid")
    updates = collapse_updates(links, "_target", MATCH_FILL, ["fetched_at", "payload_id"], last=True)
    updated = apply_updates(stored, updates, "_target", MATCH_FILL)
    new = (inc.join(best, "_sid", "left_anti")
           .select(hashed_id(F.lit(API), "_sid").alias("id"), F.lit(API).alias("source"), "source_id",
                   *MATCH_FILL, F.col("patch").cast("string").alias("patch_version"),
                   F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at")))
    return updated.unionByName(conform_to(new, stored))


def merge_api_matches_job(spark: SparkSession, root: str) -> DataFrame:
    p = _api_rows(spark, root)
    incoming = incoming_matches(api.latest_details(p), api.list_entries(p))
    merged = write_version(spark, merge_matches(read_table(spark, root, "stored_matches"), incoming),
                           "stored_matches")
    return merged.select("source", "source_id", *MATCH_FILL)


# ---------------------------------------------------------------- games

GAME_FILL = ["winning_side", "duration_seconds", "patch_version", "radiant_gold_adv", "radiant_xp_adv"]


def merge_games(stored: DataFrame, incoming: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Link by api_match_id first, else by trimmed source_id; game_number and the sides' names are set only
    on insert, as is the match the game belongs to, if ``matches`` are given."""
    inc = incoming.select(strip_ws("source_id").alias("_sid"),
                          strip_ws("source_id").try_cast("bigint").alias("_mid"),
                          "winning_side", "duration_seconds", F.col("patch").cast("string").alias("patch_version"),
                          "radiant_gold_adv", "radiant_xp_adv", "fetched_at", "payload_id",
                          F.col("team_a_name").alias("radiant_team_name"), F.col("team_b_name").alias("dire_team_name"))
    by_mid = best_stored_by(stored, F.col("api_match_id"), "_mid").withColumnRenamed("_target", "_t_mid")
    by_sid = best_stored_by(stored, strip_ws("source_id"), "_sid").withColumnRenamed("_target", "_t_sid")
    j = inc.join(by_mid, "_mid", "left").join(by_sid, "_sid", "left")
    j = j.withColumn("_target", F.coalesce("_t_mid", "_t_sid"))
    links = j.where(F.col("_target").isNotNull())
    # A link by api_match_id outranks one by source_id; then the latest fetch wins.
    updates = collapse_updates(links.withColumn("_by_mid", F.col("_t_mid").isNotNull()), "_target", GAME_FILL,
                               ["_by_mid", "fetched_at", "payload_id"], last=True)
    updated = apply_updates(stored, updates, "_target", GAME_FILL)
    fresh = j.where(F.col("_target").isNull())
    if matches is None:
        fresh = fresh.withColumn("match_id", F.lit(None).cast("bigint"))
    else:
        owner = best_stored_by(matches, strip_ws("source_id"), "_sid").withColumnRenamed("_target", "match_id")
        fresh = fresh.join(owner, "_sid", "left")
    new = (fresh
           .select(hashed_id(F.lit(API), "_sid").alias("id"), F.lit(API).alias("source"),
                   F.col("_sid").alias("source_id"), "match_id", F.lit(1).cast("bigint").alias("game_number"),
                   F.col("_mid").alias("api_match_id"), "radiant_team_name", "dire_team_name", *GAME_FILL,
                   F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at")))
    return updated.unionByName(conform_to(new, stored))


def merge_games_job(spark: SparkSession, root: str) -> DataFrame:
    p = _api_rows(spark, root)
    incoming = api.matches_games(api.latest_details(p), api.list_entries(p))
    merged = write_version(spark, merge_games(read_table(spark, root, "stored_games"), incoming),
                           "stored_games")
    return merged.select("source", "source_id", "game_number", "winning_side", "duration_seconds",
                         "api_match_id")


# ---------------------------------------------------------------- player stats


def game_of_api_match(games: DataFrame) -> DataFrame:
    """The stored game of each API match id: the lowest id among games carrying it."""
    return (games.where(F.col("api_match_id").isNotNull())
            .groupBy(F.col("api_match_id").alias("match_id")).agg(F.min("id").alias("game_id")))


def link_player_stats(incoming: DataFrame, stats: DataFrame, games: DataFrame) -> DataFrame:
    """Each incoming row (one per source_id) with its game and the stored row of the same hero.

    Candidates are reduced to one row per (game, lower-cased trimmed hero) before the join, by
    source priority then lowest id, so the join never multiplies incoming rows.
    """
    # Links are found with the few columns they need, and each whole row is shuffled once.
    keys = api_first_per_source_id(incoming.select("source_id", "match_id", "player_index", "hero_name"))
    with_game = keys.join(game_of_api_match(games), "match_id", "left")
    cand = (stats.select("id", "game_id", "source", F.lower(strip_ws("hero_name")).alias("_hero"))
            .where(F.col("_hero").isNotNull() & F.col("game_id").isNotNull())
            .groupBy("game_id", "_hero")
            .agg(F.min_by("id", F.struct(source_rank("source"), F.col("id"))).alias("linked_id")))
    keyed = with_game.withColumn("_hero", F.lower(F.col("hero_name")))
    links = keyed.join(cand, ["game_id", "_hero"], "left").select("source_id", "game_id", "linked_id")
    return api_first_per_source_id(incoming).join(links, "source_id", "left")


def api_first_per_source_id(incoming: DataFrame) -> DataFrame:
    """One incoming row per source_id: the first player entry of the lowest match id."""
    return first_per_key(incoming, ["source_id"], ["match_id", "player_index"])


def player_stat_link_job(spark: SparkSession, root: str) -> DataFrame:
    p = _api_rows(spark, root)
    incoming = api.player_stats(api.latest_details(p), api.dimensions(p))
    linked = link_player_stats(incoming, read_table(spark, root, "stored_player_stats"),
                               read_table(spark, root, "stored_games"))
    return linked.select("source_id", "game_id", "linked_id")


STAT_FILL = ["kills", "deaths", "assists", "gpm", "xpm", "last_hits", "denies", "hero_damage",
             "tower_damage", "hero_healing", "obs_placed", "sen_placed", "camps_stacked",
             "teamfight_participation"]


def merge_player_stats(stored: DataFrame, linked: DataFrame) -> DataFrame:
    """Fill linked stored rows (hero, KDA and position stay); insert rows without a link.

    Rows without a game are dropped, also where an earlier load has stored them.

    A row this merge inserted before (same API source id) is its own link, so replaying a load
    whose rows have no hero to link by updates them instead of inserting them again.
    """
    own = stored.where(F.col("source") == API).groupBy(F.col("source_id").alias("_own_sid")).agg(
        F.min("id").alias("_own_id"))
    linked = (linked.join(own, linked["source_id"] == own["_own_sid"], "left")
              .withColumn("linked_id", F.coalesce("linked_id", "_own_id")).drop("_own_sid", "_own_id"))
    linked = linked.where(F.col("game_id").isNotNull())
    links = linked.where(F.col("linked_id").isNotNull()).withColumnRenamed("linked_id", "_target")
    updates = collapse_updates(links, "_target", STAT_FILL, ["source_id"])
    updated = apply_updates(stored, updates, "_target", STAT_FILL)
    team = [c for c in ("team_id", "team_name") if c in linked.columns]
    new = (linked.where(F.col("linked_id").isNull())
           .select(*team, hashed_id(F.lit(API), "source_id").alias("id"), F.lit(API).alias("source"), "source_id",
                   "game_id", "account_id", "player_slot", "hero_name", *STAT_FILL, "final_items",
                   F.col("neutral_item").cast("string").alias("neutral_item"), "gold_t",
                   F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at")))
    new = new.withColumn("final_items", F.transform("final_items", lambda x: x.cast("string")))
    return updated.unionByName(conform_to(new, stored))


def merge_player_stats_job(spark: SparkSession, root: str) -> DataFrame:
    p = _api_rows(spark, root)
    stored = read_table(spark, root, "stored_player_stats")
    incoming = api.player_stats(api.latest_details(p), api.dimensions(p))
    linked = link_player_stats(incoming, stored, read_table(spark, root, "stored_games"))
    merged = write_version(spark, merge_player_stats(stored, linked), "stored_player_stats")
    return merged.select("source_id", "game_id", "hero_name", "kills", "deaths", "assists", "gpm", "xpm")


# ---------------------------------------------------------------- parents of player rows


def with_teams(stats: DataFrame, match_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """API player rows with ``team_name``, their side's team, and the stored ``team_id`` for that name."""
    sides = match_rows.select(F.col("source_id").try_cast("bigint").alias("id"), F.lit(API).alias("source"), "team_a_name", "team_b_name",
                              F.lit(None).cast("bigint").alias("team_a_id"), F.lit(None).cast("bigint").alias("team_b_id"))
    found = resolve.resolve_team_names(sides, teams).join(sides.select(F.col("id").alias("match_id"), "team_a_name", "team_b_name"), "match_id")
    is_a = F.col("side") == "a"
    named = found.select("match_id", F.when(is_a, "radiant").otherwise("dire").alias("side"), "team_id",
                         F.when(is_a, F.col("team_a_name")).otherwise(F.col("team_b_name")).alias("team_name"))
    return stats.join(named, ["match_id", "side"], "left")


def player_parents(stats: DataFrame, match_rows: DataFrame, matches: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """The match, game and team that each API player row belongs to once its load is done.

    Matches and games are the stored ones that the merges link to; without a link, those that the load
    inserts under the match id.
    """
    text = F.col("match_id").cast("string")
    sid = strip_ws("source_id")
    key = lambda df, link, name: df.join(
        link, "_target").select(name, F.struct(F.col("source"), F.col("source_id")).alias(f"_by{name}"))
    stored = lambda df: df.select(F.col("id").alias("_target"), "source", "source_id")
    of_match = key(stored(matches), best_stored_by(matches, sid, "_m"), "_m")
    by_number = key(stored(games), best_stored_by(games, F.col("api_match_id"), "_n"), "_n")
    by_id = key(stored(games), best_stored_by(games, sid, "_g"), "_g")
    one = (match_rows.select(F.col("source_id").try_cast("bigint").alias("match_id"), strip_ws("source_id").alias("_k"))
           .join(of_match.withColumnRenamed("_m", "_k"), "_k", "left").join(by_id.withColumnRenamed("_g", "_k"), "_k", "left")
           .join(by_number.withColumnRenamed("_n", "match_id"), "match_id", "left"))
    inserted = F.struct(F.lit(API).alias("source"), text.alias("source_id"))
    one = one.select("match_id", F.coalesce("_by_m", inserted).alias("m"), F.coalesce("_by_n", "_by_g", inserted).alias("g"))
    return with_teams(stats.select("source_id", "match_id", "side"), match_rows, teams).join(one, "match_id").select(
        "source_id", F.col("m.source").alias("match_source"), F.col("m.source_id").alias("match_source_id"),
        F.col("g.source").alias("game_source"), F.col("g.source_id").alias("game_source_id"), "team_name", "team_id")


def api_player_parents_job(spark: SparkSession, root: str) -> DataFrame:
    p = _api_rows(spark, root)
    details = api.latest_details(p)
    return player_parents(api.player_stats(details, api.dimensions(p)), api.matches_games(details, api.list_entries(p)),
                          *(read_table(spark, root, f"stored_{t}") for t in ("matches", "games", "teams")))


# ---------------------------------------------------------------- objectives

OBJECTIVE_COLS = ["game_id", "time", "type", "team", "key", "slot"]


def replace_objectives(stored: DataFrame, incoming: DataFrame, games: DataFrame) -> DataFrame:
    """Games that receive incoming objectives get exactly the distinct incoming rows; others keep
    their stored rows. Distinctness treats NULLs as equal (Spark's grouping semantics)."""
    inc = incoming.join(game_of_api_match(games), "match_id").select(*OBJECTIVE_COLS)
    replaced = inc.select("game_id").distinct()
    kept = stored.select(*OBJECTIVE_COLS).join(replaced, "game_id", "left_anti")
    return kept.unionByName(inc).distinct()


def replace_objectives_job(spark: SparkSession, root: str) -> DataFrame:
    p = _api_rows(spark, root)
    incoming = api.objectives(api.latest_details(p), api.dimensions(p))
    result = replace_objectives(read_table(spark, root, "stored_objectives"), incoming,
                                read_table(spark, root, "stored_games"))
    return write_version(spark, result, "stored_objectives")


# ---------------------------------------------------------------- live-feed matches

FEED = "feed"


def _fixture(team_a: Column, team_b: Column, tournament: Column, day: Column) -> list[Column]:
    a, b = F.lower(blank_to_null(team_a)), F.lower(blank_to_null(team_b))
    return [F.least(a, b), F.greatest(a, b), F.lower(blank_to_null(tournament)), day]


def _complete(key: list[Column]) -> Column:
    return key[0].isNotNull() & key[1].isNotNull() & key[2].isNotNull() & key[3].isNotNull()


def merge_feed_matches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge live-feed series into stored matches.

    Each incoming series links to the stored match with the same trimmed source id in any
    source (priority stats, api, others, then lowest id); failing that, to the stored match with
    the same fixture (unordered team pair, tournament and UTC day). Incoming teams and scores
    are turned to the stored row's team order before filling gaps, so a swapped pair never puts
    scores on the wrong side. Series that link nowhere are inserted once per fixture (or per id
    when the fixture is incomplete), so two feed rows of one series in a batch make one row. Series
    without an id link and are inserted by fixture alone; those with neither cannot be told apart and go.
    """
    inc = incoming.select(
        strip_ws("source_id").alias("_sid"), "team_a_name", "team_b_name", "tournament_name",
        "team_a_score", "team_b_score", "series_format",
        iso_utc_text("scheduled_at").alias("scheduled_at_utc"), iso_utc_text("completed_at").alias("completed_at_utc"),
        "status", F.to_date(F.coalesce("completed_at", "scheduled_at")).alias("_day"), "_order")
    fx_in = _fixture(F.col("team_a_name"), F.col("team_b_name"), F.col("tournament_name"), F.col("_day"))
    inc = inc.select("*", *[c.alias(f"_f{i}") for i, c in enumerate(fx_in)], _complete(fx_in).alias("_fx_ok"))
    by_id = best_stored_by(stored, strip_ws("source_id"), "_sid").withColumnRenamed("_target", "_t_id")
    day = F.to_date(F.coalesce(utc_timestamp("completed_at_utc"), utc_timestamp("scheduled_at_utc")))
    fx_st = _fixture(F.col("team_a_name"), F.col("team_b_name"), F.col("tournament_name"), day)
    st_keys = (stored.select("id", source_rank("source").alias("_r"), *[c.alias(f"_f{i}") for i, c in enumerate(fx_st)])
               .where(_complete([F.col(f"_f{i}") for i in range(4)]))
               .groupBy("_f0", "_f1", "_f2", "_f3").agg(F.min_by("id", F.struct("_r", "id")).alias("_t_fx")))
    j = (inc.join(by_id, "_sid", "left")
         .join(st_keys, ["_f0", "_f1", "_f2", "_f3"], "left")
         .withColumn("_target", F.coalesce("_t_id", F.when(F.col("_fx_ok"), F.col("_t_fx")))))
    names = stored.select(F.col("id").alias("_target"), F.lower(strip_ws("team_a_name")).alias("_sa"),
                          F.lower(strip_ws("team_b_name")).alias("_sb"))
    linked = j.where(F.col("_target").isNotNull()).join(names, "_target", "left")
    swap = ((F.lower(strip_ws("team_a_name")) == F.col("_sb")) & (F.lower(strip_ws("team_b_name")) == F.col("_sa"))
            & ~(F.col("_sa") == F.col("_sb")))
    oriented = linked.select(
        "_target", "_order", "tournament_name", "scheduled_at_utc", "completed_at_utc", "status", "series_format",
        F.when(swap, F.col("team_b_name")).otherwise(F.col("team_a_name")).alias("team_a_name"),
        F.when(swap, F.col("team_a_name")).otherwise(F.col("team_b_name")).alias("team_b_name"),
        F.when(swap, F.col("team_b_score")).otherwise(F.col("team_a_score")).alias("team_a_score"),
        F.when(swap, F.col("team_a_score")).otherwise(F.col("team_b_score")).alias("team_b_score"))
    fill = MATCH_FILL + ["series_format"]
    updates = collapse_updates(oriented, "_target", fill, ["_order"], last=True)
    updated = apply_updates(stored, updates, "_target", fill)
    loose = j.where(F.col("_target").isNull() & (F.col("_fx_ok") | F.col("_sid").isNotNull()))
    group = F.when(F.col("_fx_ok"), F.to_json(F.struct("_f0", "_f1", "_f2", "_f3"))).otherwise(
        F.concat(F.lit("id:"), F.col("_sid")))
    first = loose.withColumn("_g", group).groupBy("_g").agg(
        F.min_by("_sid", "_order").alias("source_id"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in fill])
    new = first.select(hashed_id(F.lit(FEED), F.coalesce("source_id", "_g")).alias("id"), F.lit(FEED).alias("source"), "source_id",
                       *fill, F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    return updated.unionByName(conform_to(new, stored))


def merge_feed_matches_job(spark: SparkSession, root: str) -> DataFrame:
    from . import feed
    prepare(spark)
    payloads = read_table(spark, root, "api_payloads").where(F.col("endpoint") == "live_config")
    series = feed.featured_series(payloads)
    incoming = series.withColumn("_order", F.struct(F.coalesce("completed_at", "scheduled_at"), "source_id"))
    merged = write_version(spark, merge_feed_matches(read_table(spark, root, "stored_matches"), incoming),
                           "stored_matches")
    return merged.select("id", "source", "source_id", *MATCH_FILL, "series_format")
