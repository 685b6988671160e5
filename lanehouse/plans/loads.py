"""Loads: extracted rows from every source merged into the warehouse as one committed batch.

A load reads landed inputs with explicit schemas, quarantines bad records with their reason,
tokenises the current pages once (``ParsedPages.staged``), runs the extractors, and merges
each target in parent-before-child order. Every changed table is staged as a new version in
one batch folder and the batch manifest is written last (``sources.warehouse``), so a failed
load leaves the previous versions as the visible state.

The warehouse state a load starts from is a ``dict`` of table name to DataFrame, and a load
returns the new state, so loads chain: ``batch_load`` runs the page loads, then the match
API, then the live feed, into one batch, and a drained stream runs the same chain over all
records that have arrived. Merges are keyed upserts (later non-null values win), so
loading the same input again changes no row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import stable_id
from ..functions.times import iso_utc_text
from ..operators import pages as P
from ..operators.merge import conform_to, hashed_id, upsert_by_key
from ..session import measured_broadcasts, prepare
from ..sources.payloads import intake_payloads
from ..sources.tables import SCHEMAS, read_table
from ..sources.warehouse import WarehouseBatch
from . import api, feed, history, merges, stats, warehouse, wiki
from .extract import ParsedPages

State = dict[str, DataFrame]
Report = list[tuple[str, DataFrame, DataFrame]]

WIKI, STATS, API, FEED = "wiki", "stats", "api", "feed"
KEY = ["source", "source_id"]


def _with_source(df: DataFrame, source: str, part: int) -> DataFrame:
    """Tag extracted rows with their source and an order column (extractor, then id)."""
    return df.withColumn("source", F.lit(source)).withColumn("_order", F.struct(F.lit(part), F.col("source_id")))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _base(spark: SparkSession, state: State, name: str, like: DataFrame) -> DataFrame:
    """The stored version of ``name``, or an empty table shaped like the incoming rows."""
    if name in state:
        return state[name]
    fields = [T.StructField("id", T.LongType())] + [f for f in like.schema.fields if f.name != "_order"] + [
        T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType())]
    return spark.createDataFrame([], T.StructType(fields))


def _evolved(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``stored`` with the incoming columns it lacks added as NULL (never dropped or retyped)."""
    wanted = [f for f in incoming.schema.fields if f.name != "_order"]
    evolved, _ = warehouse.evolve(stored, wanted)
    return evolved


def merge_into(spark: SparkSession, batch: WarehouseBatch, state: State, report: Report, name: str,
               incoming: DataFrame, keys: list[str] = KEY,
               merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge ``incoming`` into target ``name``, stage the new version and note the counts.

    The offered rows are staged first, so the extraction runs once for the merge and the count.
    """
    n = sum(1 for r in report if r[0] == name)
    incoming = batch.scratch(f"offered_{name}_{n}", incoming)
    stored = _evolved(_base(spark, state, name, incoming), incoming)
    merged = merge(stored, incoming) if merge else upsert_by_key(stored, incoming, keys, ["_order"])
    staged = batch.stage(name, merged)
    state[name] = staged
    report.append((name, incoming, staged))
    return staged


def report_frame(spark: SparkSession, report: Report, order: list[str]) -> DataFrame:
    """table_name, rows_offered, rows_after per target, in ``order``; offered rows add up across
    steps that feed one target, rows_after is the last version."""
    # All counts in one Spark job: a union of one-row aggregates over the staged files.
    parts = []
    for i, (name, incoming, staged) in enumerate(report):
        parts.append(incoming.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(i).alias("step"), F.lit(name).alias("name"), F.lit("offered").alias("what"), "n"))
        parts.append(staged.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(i).alias("step"), F.lit(name).alias("name"), F.lit("after").alias("what"), "n"))
    counted = _union(parts).collect() if parts else []
    offered: dict[str, int] = {}
    after: dict[str, tuple[int, int]] = {}
    for r in counted:
        if r["what"] == "offered":
            offered[r["name"]] = offered.get(r["name"], 0) + r["n"]
        elif r["name"] not in after or r["step"] > after[r["name"]][0]:
            after[r["name"]] = (r["step"], r["n"])
    rows = [(n, offered.get(n, 0), after.get(n, (0, 0))[1]) for n in order]
    return spark.createDataFrame(rows, "table_name string, rows_offered bigint, rows_after bigint")


def damaged_pages(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """``page_id, url, reject_reason`` of pages that end inside a tag or that the tokenizer gave up on."""
    errors = elements.where(F.col("node_id") == 0).select("page_id", "error")
    reason = (F.when(F.col("error").isNotNull(), "unparseable").when(F.col("html").rlike("<[^<>]*$"), "truncated"))
    return pages.join(errors, "page_id").select("page_id", "url", reason.alias("reject_reason")).where("reject_reason is not null")


def _parsed(spark: SparkSession, batch: WarehouseBatch, pages: DataFrame, source: str, tokenised: DataFrame | None) -> ParsedPages:
    """The current pages of ``source``; unusable and damaged ones also go to the quarantine.

    What a damaged page still shows is read like that of any other page.
    """
    pages = pages.where(F.col("source") == source)
    current = P.current_pages(pages)
    pp = ParsedPages.staged(spark, current, tokenised)
    unusable = P.intake_pages(pages).where(~F.col("is_current") & (F.col("reject_reason") != "superseded"))
    batch.side_output(f"quarantine_{source}_pages", unusable.drop("is_current").unionByName(damaged_pages(current, pp.elements)))
    return pp


# ---------------------------------------------------------------- wiki


WIKI_TARGETS = ["tournaments", "teams", "players", "matches", "rosters", "staff", "standins", "earnings"]


def load_wiki(spark: SparkSession, pages: DataFrame, state: State, batch: WarehouseBatch, report: Report,
              tokenised: DataFrame | None = None) -> State:
    """Wiki pages to tournaments, teams, players, matches, rosters, staff, stand-ins and earnings."""
    pp = _parsed(spark, batch, pages, WIKI, tokenised)
    batch.side_output("wiki_links", wiki_links(pp))
    tournaments = _union([_with_source(wiki.portal_tournaments(pp), WIKI, 0),
                          wiki_tournaments(pp, wiki.tournament_details(pp)),
                          _with_source(wiki.tournament_stages(pp), WIKI, 2)])
    merge_into(spark, batch, state, report, "tournaments", tournaments)
    teams = _with_source(wiki.team_pages(pp).withColumn("total_prize_money", F.col("total_prize_money").cast("double")),
                         WIKI, 0)
    merge_into(spark, batch, state, report, "teams", teams)
    rosters = wiki.rosters(pp)
    roster_players = rosters.select(F.col("player_source_id").alias("source_id"), F.col("player_ign").alias("ign"),
                                    "real_name", "nationality", F.col("position").alias("primary_position"))
    players = _union([_with_source(wiki.player_pages(pp), WIKI, 0), _with_source(roster_players, WIKI, 1)])
    merge_into(spark, batch, state, report, "players", players)
    merge_into(spark, batch, state, report, "matches", wiki_matches(pp))
    team_moves, player_moves = wiki.team_moves(pp), wiki.player_moves(pp)
    memberships = _union([
        _with_source(rosters.drop("team_source_id", "player_source_id"), WIKI, 0),
        _with_source(team_moves.where(F.col("target_table") == "rosters").select(
            "source_id", "team_name", "player_ign", F.col("start_date").alias("join_date"), "move_type", "is_active"),
            WIKI, 1),
        _with_source(player_moves.where(F.col("target_table") == "rosters").select(
            "source_id", "team_name", "player_ign", "join_date", "move_type", F.lit(False).alias("is_active")),
            WIKI, 2)])
    merge_into(spark, batch, state, report, "rosters", memberships)
    merge_into(spark, batch, state, report, "staff", _with_source(wiki.staff(pp).drop("team_source_id"), WIKI, 0))
    standins = _union([
        _with_source(team_moves.where(F.col("target_table") == "standins").select(
            "source_id", "team_name", "player_ign", "start_date", "end_date", "move_type", "replaced_player_ign",
            "reason"), WIKI, 0),
        _with_source(player_moves.where(F.col("target_table") == "standins").select(
            "source_id", "team_name", "player_ign", "start_date", "move_type"), WIKI, 1)])
    merge_into(spark, batch, state, report, "standins", standins)
    merge_into(spark, batch, state, report, "earnings", _with_source(wiki.earnings(pp), WIKI, 0))
    return state


def wiki_matches(pp: ParsedPages) -> DataFrame:
    """Bracket matches in the stored layout."""
    return _with_source(wiki.bracket_matches(pp).select(
        "source_id", "tournament_name", "region", "team_a_name", "team_b_name", "team_a_score", "team_b_score",
        "series_format", iso_utc_text("scheduled_at").alias("scheduled_at_utc"), "status", "head_to_head"), WIKI, 0)


def wiki_tournaments(pp: ParsedPages, details: DataFrame) -> DataFrame:
    """Tournament pages with their ``details`` in the stored layout: tables as JSON text, which can be compared and exported."""
    tables = [F.to_json(c).alias(c) for c in ("prize_breakdown", "circuit_points")]
    return _with_source(wiki.tournament_pages(pp).join(details.select("source_id", *tables, "head_to_heads"), "source_id", "left"), WIKI, 1)


def stats_matches(pp: ParsedPages, match_rows: DataFrame) -> DataFrame:
    """Listed matches and match pages in the stored layout; a match page knows more than a listing."""
    return _union([_with_source(stats.listing_matches(pp), STATS, 0),
                   _with_source(match_rows.select("source_id", "team_a_name", "team_b_name", "status",
                                                  "series_format", "patch_version"), STATS, 1)])


def wiki_links(pp: ParsedPages) -> DataFrame:
    from . import pages as page_jobs
    shallow = pp.pages.where(F.col("depth") < 2)
    return page_jobs.wiki_links(pp.elements.join(shallow.select("page_id"), "page_id", "left_semi"), shallow)


# ---------------------------------------------------------------- stats site


STATS_TARGETS = ["matches", "games", "drafts", "draft_picks", "player_game_stats", "game_timelines", "teams"]

# Team-page metrics kept on stats-site team rows.
TEAM_METRICS = ["record", "radiant_win_rate", "dire_win_rate", "avg_game_duration_seconds", "avg_net_worth_diff_10",
                "avg_net_worth_diff_15", "avg_net_worth_diff_20"]


def _parent_ids(df: DataFrame, parents: DataFrame, source: str, key: str, name: str) -> DataFrame:
    ids = (parents.where(F.col("source") == source).groupBy(F.col("source_id").alias(key))
           .agg(F.min("id").alias(name)))
    return df.join(ids, key, "left")


def load_stats(spark: SparkSession, pages: DataFrame, state: State, batch: WarehouseBatch, report: Report,
               tokenised: DataFrame | None = None) -> State:
    """Stats-site pages to matches, games, drafts, picks, player stats, timelines and teams."""
    pp = _parsed(spark, batch, pages, STATS, tokenised)
    from . import pages as page_jobs
    shallow = pp.pages.where(F.col("depth") < 3)
    batch.side_output("stats_links", page_jobs.stats_links(
        pp.elements.join(shallow.select("page_id"), "page_id", "left_semi"), shallow))
    match_rows = batch.scratch("stats_match_rows", stats.match_pages(pp))
    stored_matches = merge_into(spark, batch, state, report, "matches", stats_matches(pp, match_rows))
    games = _parent_ids(match_rows.select(
        "source_id", "game_number", "winning_side", "duration_seconds", "patch_version",
        "mega_creeps_team").join(stats.side_teams(pp, match_rows), "source_id"), stored_matches, STATS, "source_id", "match_id")
    stored_games = merge_into(spark, batch, state, report, "games", _with_source(games, STATS, 0))
    merge_into(spark, batch, state, report, "drafts", _with_source(stats.draft_headers(pp), STATS, 0))
    picks = batch.scratch("stats_pick_rows", stats.draft_picks(pp, match_rows))
    picks = picks.join(stats.synergy_pairs(picks), ["game_source_id", "sequence_index"], "left")
    merge_into(spark, batch, state, report, "draft_picks", _with_source(picks, STATS, 0))
    board = batch.scratch("stats_scoreboard_rows", stats.scoreboard_rows(pp))
    loads = stats.loadouts(pp, board).select("game_source_id", "player_ign", "hero_name", "final_items",
                                             "neutral_item", "backpack_items", "skill_build")
    player_rows = stats.scoreboards(pp, board).join(loads, ["game_source_id", "player_ign", "hero_name"], "left")
    player_rows = _parent_ids(player_rows, stored_games, STATS, "game_source_id", "game_id").drop("game_source_id")
    merge_into(spark, batch, state, report, "player_game_stats", _with_source(player_rows, STATS, 0))
    advantage = stats.timeline_advantage(pp)
    timeline = advantage.join(stats.timeline_events(pp), "source_id").select(
        stable_id(F.lit("timeline"), "source_id").alias("source_id"), F.col("source_id").alias("game_source_id"),
        *[c for c in advantage.columns if c != "source_id"],
        "roshan_kills", "tower_kills", "barracks_destroyed", "first_blood")
    merge_into(spark, batch, state, report, "game_timelines", _with_source(timeline, STATS, 0))
    teams = _union([_with_source(stats.listing_teams(pp), STATS, 0),
                    _with_source(stats.team_metrics(pp), STATS, 1)])
    merge_into(spark, batch, state, report, "teams", teams)
    return state


# ---------------------------------------------------------------- match API


API_TARGETS = ["teams", "tournaments", "players", "matches", "games", "drafts", "player_game_stats",
               "opendota_objectives"]


def load_api(spark: SparkSession, payloads: DataFrame, state: State, batch: WarehouseBatch, report: Report) -> State:
    """Match-API payloads to teams, tournaments, players, matches, games, drafts, stats and objectives."""
    # Bodies are parsed and checked once; every extractor reads the staged parsed payloads.
    p = batch.scratch("api_payloads_parsed", intake_payloads(payloads.where(F.col("source") == API)).drop("body"))
    batch.side_output("quarantine_api_payloads", p.where(F.col("reject_reason").isNotNull())
                      .select("payload_id", "endpoint", "endpoint_kind", "reject_reason", "fetched_at"))
    # The latest details are chosen once, and every extractor reads them from there.
    details = batch.scratch("api_match_details", api.latest_details(p))
    dims = batch.scratch("api_dimensions", api.dimensions(p))
    entries = batch.scratch("api_list_entries", api.list_entries(p))
    told = batch.scratch("api_match_parties", api.detail_parties(details, entries))
    parties, match_rows = api.match_parties(told, entries, dims), api.matches_games(told, entries)
    # Teams named by matches come first: a team's own payload knows more.
    named = parties.where(F.col("kind") == "team").select("source_id", "name")
    merge_into(spark, batch, state, report, "teams", _with_source(named, API, 0))
    teams = api.api_teams(p).withColumn("source", F.lit(API)).withColumn(
        "_order", F.struct("fetched_at", "payload_id")).drop("fetched_at", "payload_id")
    merge_into(spark, batch, state, report, "teams", teams.select("source", "source_id", "name", "rating", "_order"))
    tours = parties.where(F.col("kind") == "tournament").drop("kind")
    merge_into(spark, batch, state, report, "tournaments", _with_source(tours, API, 0))
    players = api.players(details, dims)
    merge_into(spark, batch, state, report, "players", _with_source(players, API, 0))
    stored_matches = merge_into(spark, batch, state, report, "matches", merges.match_layout(match_rows, tours),
                                merge=merges.merge_matches)
    stored_games = merge_into(spark, batch, state, report, "games", match_rows,
                              merge=lambda stored, new: merges.merge_games(stored, new, stored_matches))
    merge_into(spark, batch, state, report, "drafts", _with_source(api.drafts(details, dims), API, 0))
    stats_in = merges.with_teams(api.player_stats(details, dims), match_rows, state["teams"])

    def merge_stats(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return merges.merge_player_stats(stored, merges.link_player_stats(incoming, stored, stored_games))

    merge_into(spark, batch, state, report, "player_game_stats", stats_in, merge=merge_stats)
    objectives = batch.scratch("api_objectives", api.objectives(details, dims))
    stored_obj = state.get("opendota_objectives")
    if stored_obj is None:
        stored_obj = spark.createDataFrame([], SCHEMAS["stored_objectives"])
    replaced = merges.replace_objectives(stored_obj, objectives, stored_games)
    state["opendota_objectives"] = batch.stage("opendota_objectives", replaced)
    report.append(("opendota_objectives", objectives, state["opendota_objectives"]))
    # The resume cursor of the list walk: the lowest match id seen in this load.
    cursor = entries.agg(F.min("match_id").alias("value"))
    batch.side_output("api_cursor", cursor)
    return state


# ---------------------------------------------------------------- live feed


FEED_TARGETS = ["matches", "teams", "tournaments", "ept_rankings", "world_rankings", "transfers", "state"]
STATE_KEY = "feed_last_fetched"


def _load_feed_matches(spark: SparkSession, pp: ParsedPages, configs: DataFrame, state: State, batch: WarehouseBatch, report: Report) -> None:
    series = feed.featured_series(configs)
    results = feed.results(pp)
    incoming = _union([
        series.withColumn("_order", F.struct(F.lit(0), F.coalesce("completed_at", "scheduled_at"), "source_id")),
        results.withColumn("scheduled_at", F.col("completed_at"))
        .withColumn("_order", F.struct(F.lit(1), F.col("completed_at"), "source_id"))])
    merge_into(spark, batch, state, report, "matches", incoming, merge=merges.merge_feed_matches)
    parties = feed.series_parties(configs)
    teams = parties.where(F.col("kind") == "team").select("source_id", "name", "region")
    merge_into(spark, batch, state, report, "teams", _with_source(teams, FEED, 0))
    tours = parties.where(F.col("kind") == "tournament").select("source_id", "name", "tier", "start_at", "end_at")
    merge_into(spark, batch, state, report, "tournaments", _with_source(tours, FEED, 0))


def _load_rankings(spark: SparkSession, pp: ParsedPages, state: State, batch: WarehouseBatch, report: Report, run: Column) -> None:
    ranks = feed.rankings(pp)
    stored_ranks = state.get("ranking_snapshots")
    if stored_ranks is None:
        stored_ranks = spark.createDataFrame([], SCHEMAS["ranking_snapshots"])
    new_ranks = ranks.select(
        hashed_id(F.lit("ranking"), F.col("board"), F.col("team_name"), F.col("rank_position").cast("string"),
                  run.cast("string")).alias("id"),
        "board", F.lit(None).cast("bigint").alias("team_id"), "team_name", "points", "rank_position", "rank_delta",
        run.alias("fetched_at"))
    new_ranks = conform_to(new_ranks, stored_ranks)
    appended = batch.append("ranking_snapshots", stored_ranks, new_ranks, "fetched_at")
    state["ranking_snapshots"] = appended
    for board in ("ept", "world"):
        report.append((f"{board}_rankings", new_ranks.where(F.col("board") == board),
                       appended.where(F.col("board") == board)))


def _load_transfers(spark: SparkSession, pp: ParsedPages, state: State, batch: WarehouseBatch, report: Report) -> None:
    moves = feed.transfers(pp).select("player_name", "from_team", "to_team", "transfer_date", "source")
    stored_tr = state.get("transfers")
    if stored_tr is None:
        stored_tr = spark.createDataFrame([], SCHEMAS["stored_transfers"])
    # Insert a move only when no stored move has the same five parts (NULL parts equal).
    present = stored_tr.select(*history.TRANSFER_KEY)
    fresh = moves.join(present, [moves[c].eqNullSafe(present[c]) for c in history.TRANSFER_KEY], "left_anti")
    fresh = fresh.dropDuplicates(history.TRANSFER_KEY).select(
        hashed_id(*[F.col(c) for c in history.TRANSFER_KEY]).alias("id"),
        F.lit(None).cast("bigint").alias("player_id"), *history.TRANSFER_KEY)
    state["transfers"] = batch.stage("transfers", stored_tr.unionByName(conform_to(fresh, stored_tr)))
    report.append(("transfers", moves, state["transfers"]))


#: What the live feed can be asked for on its own.
FEED_PARTS = ("matches", "rankings", "transfers")


def load_feed(spark: SparkSession, pages: DataFrame, payloads: DataFrame, state: State, batch: WarehouseBatch,
              report: Report, run_time: dt.datetime, tokenised: DataFrame | None = None, parts: tuple[str, ...] = FEED_PARTS) -> State:
    """Live-feed configuration and pages to matches, teams, events, rankings, transfers and state."""
    configs = payloads.where(F.col("endpoint") == "live_config")
    batch.side_output("quarantine_feed_payloads", intake_payloads(configs).where(F.col("reject_reason").isNotNull())
                      .select("payload_id", "endpoint", "reject_reason", "fetched_at"))
    pp = _parsed(spark, batch, pages, FEED, tokenised)
    run = F.lit(run_time).cast("timestamp")
    if "matches" in parts:
        _load_feed_matches(spark, pp, configs, state, batch, report)
    if "rankings" in parts:
        _load_rankings(spark, pp, state, batch, report, run)
    if "transfers" in parts:
        _load_transfers(spark, pp, state, batch, report)
    log = state.get("state_log")
    if log is None:
        log = spark.createDataFrame([], SCHEMAS["state_log"])
    write = spark.createDataFrame([], SCHEMAS["state_log"]).unionByName(
        spark.range(1).select(hashed_id(F.lit(STATE_KEY), run.cast("string")).alias("entry_id"),
                              F.lit(STATE_KEY).alias("key"), iso_utc_text(run).alias("value"),
                              run.alias("updated_at")))
    new_log = log.unionByName(write).dropDuplicates(["entry_id"])
    state["state_log"] = batch.stage("state_log", new_log)
    report.append(("state", write, history.latest_state(state["state_log"])))
    return state


# ---------------------------------------------------------------- entry points


def stored_state(spark: SparkSession, root: str) -> State:
    """The warehouse as landed: the stored tables under ``root``, by target name."""
    return {
        "teams": read_table(spark, root, "stored_teams"),
        "matches": read_table(spark, root, "stored_matches"),
        "games": read_table(spark, root, "stored_games"),
        "player_game_stats": read_table(spark, root, "stored_player_stats"),
        "opendota_objectives": read_table(spark, root, "stored_objectives"),
        "transfers": read_table(spark, root, "stored_transfers"),
        "ranking_snapshots": read_table(spark, root, "ranking_snapshots"),
        "state_log": read_table(spark, root, "state_log"),
    }


ALL_TARGETS = list(dict.fromkeys(WIKI_TARGETS + STATS_TARGETS + API_TARGETS + FEED_TARGETS))
TARGETS = {"wiki": WIKI_TARGETS, "stats": STATS_TARGETS, "api": API_TARGETS, "feed": FEED_TARGETS,
           "batch": ALL_TARGETS}


def apply_loads(spark: SparkSession, pages: DataFrame, payloads: DataFrame, state: State, batch: WarehouseBatch,
                which: str, run_time: dt.datetime, tokenised: DataFrame | None = None) -> Report:
    """Run one load, or all of them (``which='batch'``: pages, then the match API, then the feed).

    ``tokenised`` are element rows of the pages from an earlier step, which saves reading their HTML again.
    """
    report: Report = []
    if which in ("wiki", "batch"):
        load_wiki(spark, pages, state, batch, report, tokenised)
    if which in ("stats", "batch"):
        load_stats(spark, pages, state, batch, report, tokenised)
    if which in ("api", "batch"):
        load_api(spark, payloads, state, batch, report)
    if which in ("feed", "batch"):
        load_feed(spark, pages, payloads, state, batch, report, run_time, tokenised)
    return report


def run_load(spark: SparkSession, root: str, which: str, run_time: dt.datetime | None = None,
             state: State | None = None, batch_id: str | None = None) -> tuple[DataFrame, State]:
    """Load the landed tables under ``root`` into the warehouse state (the stored tables by
    default) as one committed batch; returns the per-target counts and the new state."""
    prepare(spark)
    state = dict(state) if state is not None else stored_state(spark, root)
    pages = read_table(spark, root, "web_pages")
    payloads = read_table(spark, root, "api_payloads")
    batch = WarehouseBatch(spark, f"{which}-load")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    with measured_broadcasts(spark):
        report = apply_loads(spark, pages, payloads, state, batch, which, run_time)
    batch.commit(batch_id, {"run_time": run_time.isoformat()})
    return report_frame(spark, report, TARGETS[which]), state


def tournament_details_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the details of wiki tournament pages with their tournaments and matches, and return them."""
    prepare(spark)
    state, report = stored_state(spark, root), []
    batch = WarehouseBatch(spark, "tournament-details")
    pp = _parsed(spark, batch, read_table(spark, root, "web_pages"), WIKI, None)
    details = batch.scratch("details", wiki.tournament_details(pp))
    merge_into(spark, batch, state, report, "tournaments", wiki_tournaments(pp, details))
    merge_into(spark, batch, state, report, "matches", wiki_matches(pp))
    batch.commit()
    return details


def feed_partial_load(spark: SparkSession, root: str, part: str, run_time: dt.datetime | None = None) -> tuple[DataFrame, State]:
    """Load only the ``matches`` or only the ``rankings`` of the live feed; other tables keep their rows.

    Returns ``part, table_name, rows_offered, rows_after`` for the feed's own tables, and the new state.
    """
    prepare(spark)
    state, report = stored_state(spark, root), []
    batch = WarehouseBatch(spark, f"feed-{part}-load")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    with measured_broadcasts(spark):
        load_feed(spark, read_table(spark, root, "web_pages"), read_table(spark, root, "api_payloads"), state, batch, report, run_time, parts=(part,))
    batch.commit(None, {"run_time": run_time.isoformat()})
    boards = state["ranking_snapshots"]
    after = {"matches": state["matches"], "transfers": state["transfers"],
             **{f"{b}_rankings": boards.where(F.col("board") == b) for b in ("ept", "world")}}
    offered = {name: rows for name, rows, _ in report}
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(what).alias("what"), "n")
              for what, tables in (("after", after), ("offered", {n: df for n, df in offered.items() if n in after})) for name, df in tables.items()]
    total = lambda what: F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).alias(f"rows_{what}")
    return _union(counts).groupBy(F.lit(part).alias("part"), "table_name").agg(total("offered"), total("after")), state


def feed_partial_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _union([feed_partial_load(spark, root, part)[0] for part in ("matches", "rankings")])


def wiki_crawl_load_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load(spark, root, "wiki")[0]


def stats_crawl_load_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load(spark, root, "stats")[0]


def api_match_load_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load(spark, root, "api")[0]


def feed_load_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load(spark, root, "feed")[0]


def batch_load_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load(spark, root, "batch")[0]
