"""What older captures of pages still tell: gaps in stored matches and games, drafts in the older page
layout, and how listed tournaments changed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, clean_text, strip_ws
from ..operators.html import attr, has_class
from ..operators.merge import conform_to, hashed_id
from ..operators.ordering import first_per_key
from ..operators.pages import current_pages, intake_pages
from ..session import prepare
from ..sources.tables import read_table
from ..sources.warehouse import WarehouseBatch
from . import stats, wiki
from .extract import ParsedPages
from .loads import damaged_pages

STATS = "stats"


def match_captures(pages: DataFrame) -> DataFrame:
    """The latest usable capture of each stats-site match page, whatever its URL looked like then."""
    usable = current_pages(pages).where((F.col("source") == STATS) & F.col("final_url").contains("/matches/"))
    key = F.regexp_extract("final_url", stats.MATCH_LINK, 1)
    latest = usable.groupBy(key.alias("_match")).agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return usable.join(latest.where("_match <> ''").select("page_id"), "page_id", "left_semi")


# ---------------------------------------------------------------- drafts of the older layout

ACTION_WORDS = r"(?i)^(.*?)\b(?:picked|banned|pick|ban)\b"


def _named_side(text: Column) -> Column:
    text = F.lower(text)
    return F.when(text.contains("radiant"), "radiant").when(text.contains("dire"), "dire")


def draft_lists(pp: ParsedPages) -> DataFrame:
    """Picks and bans in document order, from match pages that have no inline draft blocks.

    An entry is any element of class ``pick`` or ``ban`` (both make a ban). Its side is named in its text
    or else in its class; an entry without one may name its team before the word for its action.
    """
    pages = pp.of_type("match").select("page_id", F.regexp_extract("final_url", stats.MATCH_LINK, 1).alias("source_id"))
    css = F.coalesce(attr("class"), F.lit(""))
    inline = pp.elements.where(css.contains("picks-inline")).select("page_id")
    pages = pages.join(inline, "page_id", "left_anti")
    el = pp.elements.join(pages.select("page_id"), "page_id", "left_semi")
    nodes = el.where(has_class("pick") | has_class("ban")).select(
        "page_id", "node_id", "text", F.when(has_class("ban"), "ban").otherwise("pick").alias("action"),
        F.coalesce(_named_side(F.col("text")), _named_side(css)).alias("side"))
    rows = first_per_key(stats.with_heroes(el, nodes), ["page_id", "action", "hero_name"], ["node_id"])
    place = F.row_number().over(Window.partitionBy("page_id").orderBy("node_id")).cast("bigint")
    rows = rows.withColumn("sequence_index", place).join(pages, "page_id").join(stats.side_teams(pp, stats.match_pages(pp)), "source_id")
    team = (F.when(F.col("side") == "radiant", F.col("radiant_team_name")).when(F.col("side") == "dire", F.col("dire_team_name"))
            .otherwise(clean_text(F.regexp_extract(F.coalesce("text", F.lit("")), ACTION_WORDS, 1))))
    return rows.select(F.col("source_id").alias("game_source_id"), "sequence_index", "action", "side", team.alias("team_name"), "hero_name",
                       *stats.draft_flags(F.col("sequence_index"), F.col("action")))


def stats_draft_lists_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return draft_lists(ParsedPages.staged(spark, match_captures(read_table(spark, root, "archived_pages"))))


# ---------------------------------------------------------------- gaps in matches and games

MATCH_GAPS = ["team_a_name", "team_b_name", "series_format", "status", "patch_version"]
GAME_GAPS = ["game_number", "winning_side", "duration_seconds", "patch_version", "radiant_team_name", "dire_team_name"]


def fill_gaps(stored: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``stored`` with nulls in ``columns`` filled from ``found``, and the rows that it lacks added.

    ``found`` has one row per ``source_id`` of the stats site. Stored values never change, so a second run
    changes nothing. ``change`` tells of each row whether it was 'inserted', 'filled' or 'kept'.
    """
    key = F.when(F.col("source") == STATS, blank_to_null("source_id"))
    new = found.select(F.col("source_id").alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = stored.withColumn("_key", key).join(new, "_key", "left")
    gains = [F.col(c).isNull() & F.col(f"_new_{c}").isNotNull() for c in columns]
    filled = gains[0]
    for g in gains[1:]:
        filled = filled | g
    kept = joined.select(*[F.coalesce(c, f"_new_{c}").alias(c) if c in columns
                           else F.when(filled, F.current_timestamp()).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
                           for c in stored.columns], F.when(filled, "filled").otherwise("kept").alias("change"))
    unknown = found.join(stored.select(key.alias("source_id")).where("source_id is not null"), "source_id", "left_anti")
    unknown = unknown.withColumns({"id": hashed_id(F.lit(STATS), "source_id"), "source": F.lit(STATS), "created_at": F.current_timestamp(),
                                   "updated_at": F.current_timestamp()})
    return kept.unionByName(conform_to(unknown, stored).withColumn("change", F.lit("inserted")))


def backfill(spark: SparkSession, pages: DataFrame, matches: DataFrame, games: DataFrame, batch: WarehouseBatch) -> tuple[DataFrame, DataFrame]:
    """Matches and games with gaps filled from archived match pages, staged in ``batch`` with their ``change``."""
    captures = match_captures(pages)
    pp = ParsedPages.staged(spark, captures)
    unusable = intake_pages(pages).where("reject_reason in ('bad_status', 'no_html')").drop("is_current")
    batch.side_output("quarantine_archived_pages", unusable.unionByName(damaged_pages(captures, pp.elements)))
    found = batch.scratch("archived_matches", stats.match_pages(pp))
    matches = batch.stage("matches", fill_gaps(matches, found, MATCH_GAPS))
    owner = (matches.where(F.col("source") == STATS).groupBy(strip_ws("source_id").alias("source_id")).agg(F.min("id").alias("match_id")))
    found = found.join(stats.side_teams(pp, found), "source_id").join(owner, "source_id", "left")
    return matches, batch.stage("games", fill_gaps(games, found, GAME_GAPS))


def archive_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """All rows of both tables after the backfill; rows new to the warehouse are shown without an id."""
    prepare(spark)
    batch = WarehouseBatch(spark, "archive-backfill")
    tables = backfill(spark, read_table(spark, root, "archived_pages"), read_table(spark, root, "stored_matches"),
                      read_table(spark, root, "stored_games"), batch)
    batch.commit()
    shown = list(dict.fromkeys(["source", "source_id", *MATCH_GAPS, *GAME_GAPS]))
    out = [t.select(F.lit(name).alias("table_name"), F.when(F.col("change") != "inserted", F.col("id")).alias("id"),
                    *[c for c in shown if c in t.columns], "change") for name, t in zip(("matches", "games"), tables)]
    return out[0].unionByName(out[1], allowMissingColumns=True).select("table_name", "id", *shown, "change")


# ---------------------------------------------------------------- versions of listed tournaments

VERSIONED = ["tier", "start_date", "prize_pool_total", "region"]


def tournament_versions(pages: DataFrame) -> DataFrame:
    """From when to when each event stood on its portal page with the same tier, date, prize and region.

    Captures of a page that do not list an event neither end nor split a version; values that return
    after a change start a new one.
    """
    portal = pages.where((F.col("source") == wiki.WIKI) & (F.col("kind") == "portal") & (F.col("status_code") == 200)
                         & blank_to_null("html").isNotNull())
    once = portal.groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id")).select("page_id")
    events = wiki.portal_events(ParsedPages.of(portal.join(once, "page_id", "left_semi")))
    events = first_per_key(events, ["page_id", "name"], ["table_no", "row_no"])
    in_time = Window.partitionBy("url", "name").orderBy("fetched_at")
    values = F.struct(*VERSIONED)
    same = values.eqNullSafe(F.lag(values).over(in_time))
    numbered = events.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_version", F.sum("_new").over(in_time))
    versions = numbered.groupBy("url", "name", "_version", *VERSIONED).agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("captures"))
    until = F.lead("valid_from").over(Window.partitionBy("url", "name").orderBy("_version"))
    return versions.withColumn("valid_to", until).select("url", "name", *VERSIONED, "valid_from", "valid_to", "captures")


def tournament_versions_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tournament_versions(read_table(spark, root, "archived_pages"))
