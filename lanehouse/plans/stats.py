"""Stats-site pages to warehouse rows: listed matches and teams, team metrics, match pages with
their drafts, scoreboards, loadouts and timelines.

Every extractor is relational over the parsed pages (``plans.extract``). Values inside a row or
a block (team links in a listing row, hero images in a pick, item images in a scoreboard row)
are found by exploding the ancestor ids of the few elements that carry them and equi-joining
with the container ids, so there is no range join and the work is linear in the elements.
Text patterns run on the page text once (every text node joined with spaces).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ids
from ..functions.ids import stable_id
from ..functions.text import (clean_text, duration_seconds, extract_amount, extract_fraction, extract_int,
                              page_series_format, tag_region)
from ..operators.html import attr, has_class
from ..operators.ordering import first_per_key
from .cleaning import kda_ratio
from .extract import ParsedPages, field

STATS = "stats"
MATCH_LINK = r"/matches/(\d+)"
TEAM_LINK = r"/esports/teams/(\d+)"
LEAGUE_LINK = "/esports/leagues"
SIDES = ("radiant", "dire")


def inner_elements(el: DataFrame, containers: DataFrame, cond: Column, cols: list[Column | str]) -> DataFrame:
    """Elements matching ``cond`` inside each container: (page_id, cid, node_id, *cols).

    ``containers`` holds (page_id, cid). Only matching elements explode their ancestor ids.
    """
    x = el.where(cond).select("page_id", "node_id", *cols, F.explode("ancestors").alias("cid"))
    return x.join(containers, ["page_id", "cid"], "left_semi")


def distinct_teams(links: Column) -> Column:
    """Texts of an array of (node_id, text, team) links in node order, one for each team."""
    ordered = F.array_sort(F.coalesce(links, F.array()))
    ids = F.transform(ordered, lambda s: s["team"])
    return F.transform(F.filter(ordered, lambda s, i: F.array_position(ids, s["team"]) == i + 1), lambda s: s["text"])


# ---------------------------------------------------------------- listing pages


def listing_matches(pp: ParsedPages) -> DataFrame:
    """One match per listing row that links a match page; first by fetch time, then position."""
    pages = pp.of_type("listing").select("page_id", "fetched_at")
    el = pp.elements.join(pages.select("page_id"), "page_id", "left_semi")
    links = el.where((F.col("tag") == "a") & attr("href").rlike(MATCH_LINK)).select(
        "page_id", "node_id", "ancestors", F.regexp_extract(attr("href"), MATCH_LINK, 1).alias("sid"))
    trs = el.where(F.col("tag") == "tr").select("page_id", F.col("node_id").alias("cid"))
    # The row of a match link is its nearest enclosing tr.
    owner = (links.select("page_id", "node_id", "sid", F.explode("ancestors").alias("cid"))
             .join(trs, ["page_id", "cid"]).groupBy("page_id", "node_id", "sid").agg(F.max("cid").alias("cid")))
    rows = owner.groupBy("page_id", "cid").agg(F.min_by("sid", "node_id").alias("source_id"))
    inner = inner_elements(el, rows.select("page_id", "cid"), (F.col("tag") == "a") & attr("href").isNotNull(),
                           [attr("href").alias("href"), "text"])
    per_row = inner.groupBy("page_id", "cid").agg(
        F.collect_list(F.when(F.col("href").rlike(TEAM_LINK) & F.col("text").isNotNull(), F.struct(
            "node_id", "text", F.regexp_extract("href", TEAM_LINK, 1).alias("team")))).alias("_teams"),
        F.min_by("text", F.when(F.col("href").contains(LEAGUE_LINK), F.col("node_id"))).alias("tournament_name"))
    tr_text = el.select("page_id", F.col("node_id").alias("cid"), F.coalesce("text", F.lit("")).alias("row_text"))
    j = rows.join(per_row, ["page_id", "cid"], "left").join(tr_text, ["page_id", "cid"]).join(pages, "page_id")
    teams = distinct_teams("_teams")
    out = j.select(
        "source_id", F.get(teams, 0).alias("team_a_name"), F.get(teams, 1).alias("team_b_name"),
        "tournament_name", tag_region("row_text").alias("region"),
        page_series_format("row_text").alias("series_format"),
        F.when(F.col("row_text").rlike(r"\d+-\d+"), "completed").alias("status"),
        "fetched_at", "page_id", "cid")
    return first_per_key(out, ["source_id"], ["fetched_at", "page_id", "cid"]).drop("fetched_at", "page_id", "cid")


def listing_teams(pp: ParsedPages) -> DataFrame:
    """One team per team link on listing pages; first by fetch time, then position."""
    pages = pp.of_type("listing").select("page_id", "fetched_at")
    links = pp.anchors(TEAM_LINK).join(pages, "page_id").where(F.col("text").isNotNull())
    out = links.select(F.regexp_extract("href", TEAM_LINK, 1).alias("source_id"), F.col("text").alias("name"),
                       "fetched_at", "page_id", "node_id")
    return first_per_key(out, ["source_id"], ["fetched_at", "page_id", "node_id"]).select("source_id", "name")


# ---------------------------------------------------------------- team pages


def _keyed(fields: Column, *parts: str) -> Column:
    """Value of the first key (in key order) that contains every one of ``parts``."""
    def has_all(k: Column) -> Column:
        cond = None
        for p in parts:
            c = k.contains(p)
            cond = c if cond is None else cond & c
        return cond
    keys = F.array_sort(F.filter(F.map_keys(fields), has_all))
    return F.try_element_at(fields, F.get(keys, 0))


def team_metrics(pp: ParsedPages) -> DataFrame:
    """Team statistics read from the key-value rows of team pages."""
    t = pp.of_type("team").join(pp.key_values, "page_id", "left")
    f = F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>"))
    return t.select(
        F.regexp_extract("final_url", TEAM_LINK, 1).alias("source_id"), F.col("title").alias("name"),
        field(f, "record").alias("record"),
        extract_amount(field(f, "rating")).alias("rating"),
        extract_fraction(field(f, "radiant win rate")).alias("radiant_win_rate"),
        extract_fraction(field(f, "dire win rate")).alias("dire_win_rate"),
        duration_seconds(field(f, "avg duration")).alias("avg_game_duration_seconds"),
        *[extract_amount(_keyed(f, "net worth", m)).alias(f"avg_net_worth_diff_{m}") for m in ("10", "15", "20")])


# ---------------------------------------------------------------- match pages


def _match_pages(pp: ParsedPages) -> DataFrame:
    return (pp.of_type("match").select("page_id", "final_url", "fetched_at")
            .withColumn("source_id", F.regexp_extract("final_url", MATCH_LINK, 1))
            .join(pp.text, "page_id", "left"))


# "Game N": a clock right after the digits ("Game 149:43") takes its two minute digits.
GAME_NUMBER = r"(?i)Game\s*(\d+?)(?=\d{1,2}:\d{2}|[^\d:]|$)"


PATCH = r"7\.\d{2}[a-z]?"


def _game_number(text: Column) -> Column:
    return F.when(text.rlike(GAME_NUMBER), F.regexp_extract(text, GAME_NUMBER, 1).try_cast("bigint"))


def match_pages(pp: ParsedPages) -> DataFrame:
    """One completed match, game and draft header per match page."""
    pages = _match_pages(pp)
    el = pp.elements.join(pages.select("page_id"), "page_id", "left_semi")
    marks = el.where(((F.col("tag") == "a") & attr("href").rlike(TEAM_LINK)) | has_class("series")
                     | has_class("match-result"))
    per_page = marks.groupBy("page_id").agg(
        F.collect_list(F.when(attr("href").rlike(TEAM_LINK) & F.col("text").isNotNull(), F.struct(
            "node_id", "text", F.regexp_extract(attr("href"), TEAM_LINK, 1).alias("team")))).alias("_teams"),
        F.min_by("text", F.when(has_class("series"), F.col("node_id"))).alias("_series"),
        F.min_by(F.when(F.lower(F.coalesce(attr("class"), F.lit(""))).contains("radiant"), "radiant")
                 .when(F.lower(F.coalesce(attr("class"), F.lit(""))).contains("dire"), "dire")
                 .when(F.lower("text").contains("radiant victory"), "radiant")
                 .when(F.lower("text").contains("dire victory"), "dire"),
                 F.when(has_class("match-result"), F.col("node_id"))).alias("_result_side"))
    j = pages.join(per_page, "page_id", "left")
    text = F.coalesce(F.col("page_text"), F.lit(""))
    teams = distinct_teams("_teams")
    side_from_text = (F.when(text.rlike(r"(?i)Radiant\s+Victory"), "radiant")
                      .when(text.rlike(r"(?i)Dire\s+Victory"), "dire"))
    mega = r"(?i)(Radiant|Dire).{0,30}mega creeps"
    dur = r"(?i)Duration\s*(\d+:\d{2}(?::\d{2})?)"
    return j.select(
        "source_id", F.get(teams, 0).alias("team_a_name"), F.get(teams, 1).alias("team_b_name"),
        F.lit("completed").alias("status"),
        page_series_format(text).alias("series_format"),
        F.when(text.rlike(PATCH), F.regexp_extract(text, PATCH, 0))
        .alias("patch_version"),
        F.coalesce(_game_number(F.coalesce("_series", F.lit(""))), _game_number(text)).alias("game_number"),
        F.coalesce("_result_side", side_from_text).alias("winning_side"),
        F.when(text.rlike(mega), F.lower(F.regexp_extract(text, mega, 1))).alias("mega_creeps_team"),
        F.when(text.rlike(dur), duration_seconds(F.regexp_extract(text, dur, 1))).alias("duration_seconds"))


def side_teams(pp: ParsedPages, match_rows: DataFrame) -> DataFrame:
    """``source_id, radiant_team_name, dire_team_name``: the teams that the page names inside its side elements,
    in whatever order those stand; without such names, the linked teams in page order."""
    pages = _match_pages(pp).select("page_id", "source_id")
    el = pp.elements.join(pages.select("page_id"), "page_id", "left_semi")
    css = F.lower(F.coalesce(attr("class"), F.lit("")))
    boxes = el.where(css.contains("radiant") | css.contains("dire")).select(
        "page_id", F.col("node_id").alias("cid"), *[css.contains(s).alias(s) for s in SIDES])
    names = inner_elements(el, boxes, css.contains("team") & F.col("text").isNotNull(), ["text", has_class("team-text").alias("_named")])
    # An element of the very class for team names comes before others.
    order = F.struct(~F.col("_named"), F.col("node_id"))
    named = names.join(boxes, ["page_id", "cid"]).groupBy("page_id").agg(
        *[F.min_by("text", F.when(F.col(s), order)).alias(f"_{s}") for s in SIDES])
    return (pages.join(named, "page_id", "left").join(match_rows.select("source_id", "team_a_name", "team_b_name"), "source_id", "left")
            .select("source_id", F.coalesce("_radiant", "team_a_name").alias("radiant_team_name"), F.coalesce("_dire", "team_b_name").alias("dire_team_name")))


def draft_headers(pp: ParsedPages) -> DataFrame:
    """One draft per match page, with the first-pick text of a draft section when the page has one."""
    pages = _match_pages(pp).select("page_id", "source_id")
    el = pp.elements.join(pages.select("page_id"), "page_id", "left_semi")
    drafts = el.where(F.coalesce(attr("class"), F.lit("")).contains("draft")).select(
        "page_id", F.col("node_id").alias("cid"))
    picks = inner_elements(el, drafts, F.coalesce(attr("class"), F.lit("")).contains("pick"), ["text"])
    first = picks.groupBy("page_id").agg(F.min_by("text", "node_id").alias("first_pick_team_name"))
    return pages.join(first, "page_id", "left").select(
        stable_id(F.lit(ids.STATS_DRAFT), "source_id").alias("source_id"),
        F.col("source_id").alias("game_source_id"), "first_pick_team_name")


# ---------------------------------------------------------------- drafts


HERO_LINK = r"/heroes/([a-z0-9-]+)"


def _phase(seq: Column) -> Column:
    return (F.when(seq <= 4, "phase_1_bans").when(seq <= 8, "phase_1_picks").when(seq <= 14, "phase_2_bans")
            .when(seq <= 18, "phase_2_picks").otherwise("phase_3"))


def _win_rate(attrs: Column, suffix: str, exclude: tuple[str, ...] = ()) -> Column:
    def ok(k: Column) -> Column:
        cond = k.endswith(suffix)
        for e in exclude:
            cond = cond & ~k.endswith(e)
        return cond
    vals = F.map_values(F.map_filter(attrs, lambda k, v: ok(k)))
    return extract_fraction(F.get(vals, 0))


def _named_images(el: DataFrame) -> DataFrame:
    """Images with an alternative text, once per enclosing element ``cid``."""
    return el.where((F.col("tag") == "img") & (F.trim(attr("alt")) != "")).select(
        "page_id", "node_id", clean_text(attr("alt")).alias("alt"), F.explode("ancestors").alias("cid"))


def with_heroes(el: DataFrame, nodes: DataFrame) -> DataFrame:
    """Draft entries with ``hero_name``: the first image text other than a side, else a hero link, else the
    entry's text after its action. Entries without a hero are dropped."""
    node_ids = nodes.select("page_id", F.col("node_id").alias("cid"))
    img_hero = (_named_images(el).where(~F.lower("alt").isin(*SIDES)).join(node_ids, ["page_id", "cid"])
                .groupBy("page_id", "cid").agg(F.min_by("alt", "node_id").alias("_img")))
    link_hero = (inner_elements(el, node_ids, (F.col("tag") == "a") & attr("href").rlike(HERO_LINK),
                                [attr("href").alias("href")])
                 .groupBy("page_id", "cid").agg(F.min_by("href", "node_id").alias("_href")))
    from_link = F.initcap(F.translate(F.regexp_extract("_href", HERO_LINK, 1), "-", " "))
    from_text = F.when(F.lower(F.substring_index("text", " ", 1)) == F.col("action"),
                       clean_text(F.substr("text", F.length("action") + 1)))
    hero = F.coalesce("_img", F.nullif(from_link, F.lit("")), from_text)
    return (nodes.join(img_hero.withColumnRenamed("cid", "node_id"), ["page_id", "node_id"], "left")
            .join(link_hero.withColumnRenamed("cid", "node_id"), ["page_id", "node_id"], "left")
            .withColumn("hero_name", hero).drop("_img", "_href").where(F.col("hero_name").isNotNull()))


def draft_flags(sequence: Column, action: Column) -> list[Column]:
    """Phase, first-pick and counter-pick flags, which follow from the place in the draft."""
    is_pick = action == "pick"
    return [_phase(sequence).alias("phase"), (is_pick & (sequence == 1)).alias("is_first_pick"), (is_pick & (sequence > 1)).alias("is_counter_pick")]


def draft_picks(pp: ParsedPages, match_rows: DataFrame | None = None) -> DataFrame:
    """Ordered picks and bans of each match page.

    The page repeats the draft in responsive copies: blocks with the same hero set are dropped,
    the first distinct block is the Radiant side and the second the Dire side; picks of any further
    block stay without a side. Within a game a
    (action, hero) pair counts once; the sequence numbers the kept rows in page order.
    """
    pages = _match_pages(pp).select("page_id", "source_id")
    el = pp.elements.join(pages.select("page_id"), "page_id", "left_semi")
    blocks = el.where(has_class("picks-inline")).select("page_id", F.col("node_id").alias("cid"))
    block_key = (_named_images(el).join(blocks, ["page_id", "cid"])
                 .groupBy("page_id", "cid").agg(F.array_sort(F.collect_set("alt")).alias("hero_set")))
    distinct_blocks = (blocks.join(block_key, ["page_id", "cid"], "left")
                       .groupBy("page_id", F.coalesce("hero_set", F.array()).alias("hero_set"))
                       .agg(F.min("cid").alias("cid")))
    side_no = F.row_number().over(Window.partitionBy("page_id").orderBy("cid"))
    kept = distinct_blocks.select("page_id", "cid", side_no.alias("_n")).select(
        "page_id", F.col("cid").alias("block_id"),
        F.when(F.col("_n") == 1, "radiant").when(F.col("_n") == 2, "dire").alias("side"))
    nodes = el.where((F.col("tag") == "div") & (has_class("pick") | has_class("ban"))).select(
        "page_id", "node_id", "attrs", "text", F.when(has_class("pick"), "pick").otherwise("ban").alias("action"),
        F.explode("ancestors").alias("block_id"))
    nodes = nodes.join(kept, ["page_id", "block_id"])
    rows = with_heroes(el, nodes).select("page_id", "node_id", "attrs", "action", "side", "hero_name")
    rows = first_per_key(rows, ["page_id", "action", "hero_name"], ["node_id"])
    teams = side_teams(pp, match_rows if match_rows is not None else match_pages(pp))
    seq = F.row_number().over(Window.partitionBy("page_id").orderBy("node_id"))
    j = rows.join(pages, "page_id").withColumn("sequence_index", seq.cast("bigint")).join(teams, "source_id", "left")
    phase, first, counter = draft_flags(F.col("sequence_index"), F.col("action"))
    return j.select(
        stable_id(F.lit("draft-pick"), "source_id", F.col("sequence_index").cast("string"), "action", "hero_name")
        .alias("source_id"),
        F.col("source_id").alias("game_source_id"),
        stable_id(F.lit(ids.STATS_DRAFT), "source_id").alias("draft_source_id"),
        "sequence_index", phase, "action", "side",
        F.when(F.col("side") == "radiant", F.col("radiant_team_name"))
        .when(F.col("side") == "dire", F.col("dire_team_name")).alias("team_name"),
        "hero_name", first, counter,
        _win_rate(F.col("attrs"), "win-rate", ("side-win-rate", "role-win-rate")).alias("hero_patch_win_rate"),
        _win_rate(F.col("attrs"), "side-win-rate").alias("hero_side_win_rate"),
        _win_rate(F.col("attrs"), "role-win-rate").alias("hero_role_win_rate"))


def synergy_pairs(picks: DataFrame) -> DataFrame:
    """For each pick, [hero, partner] for every other pick of the same game and side, partners in
    sequence order; NULL when there is none, and for bans.

    The partners of a side are gathered once per (game, side): a draft has at most a handful of
    picks per side, so the group is small whatever the data size.
    """
    p = picks.where(F.col("action") == "pick")
    sides = p.groupBy("game_source_id", "side").agg(
        F.array_sort(F.collect_list(F.struct("sequence_index", "hero_name"))).alias("_team"))
    j = picks.join(sides, ["game_source_id", "side"], "left")
    others = F.filter("_team", lambda s: s["sequence_index"] != F.col("sequence_index"))
    pairs = F.transform(others, lambda s: F.array(F.col("hero_name"), s["hero_name"]))
    return j.select("game_source_id", "sequence_index",
                    F.when((F.col("action") == "pick") & (F.size(others) > 0), pairs).alias("synergy_pairs"))


# ---------------------------------------------------------------- scoreboards


SCOREBOARD_HEADERS = r"kda|k/d/a|gpm|xpm|hero damage|lh"
KDA_TEXT = r"(\d+)\s*/\s*(\d+)\s*/\s*(\d+)"
PAIR_TEXT = r"(\d+)\s*/\s*(\d+)"


def scoreboard_rows(pp: ParsedPages) -> DataFrame:
    """Player rows of scoreboard tables: page, row id, player, hero and the header-keyed fields."""
    pages = _match_pages(pp).select("page_id", "source_id")
    rows = (pp.table_rows.join(pages, "page_id")
            .where(F.lower("header_text").rlike(SCOREBOARD_HEADERS)))
    el = pp.elements.join(pages.select("page_id"), "page_id", "left_semi")
    row_ids = rows.select("page_id", F.col("tr_id").alias("cid"))
    links = inner_elements(el, row_ids, (F.col("tag") == "a") & F.col("text").isNotNull(),
                           [attr("href").alias("href"), "text"])
    per_row = links.groupBy("page_id", "cid").agg(
        F.min_by("text", F.when(F.coalesce("href", F.lit("")).contains("/players/"), F.col("node_id"))).alias("_pl"),
        F.min_by("text", "node_id").alias("_any"),
        F.min_by("href", F.when(F.coalesce("href", F.lit("")).rlike(HERO_LINK), F.col("node_id"))).alias("_href"))
    imgs = inner_elements(el, row_ids, (F.col("tag") == "img") & (F.trim(attr("alt")) != "")
                          & ~F.lower(attr("alt")).isin(*SIDES), [clean_text(attr("alt")).alias("alt")])
    img_hero = imgs.groupBy("page_id", "cid").agg(F.min_by("alt", "node_id").alias("_img"))
    j = (rows.join(per_row.withColumnRenamed("cid", "tr_id"), ["page_id", "tr_id"], "left")
         .join(img_hero.withColumnRenamed("cid", "tr_id"), ["page_id", "tr_id"], "left"))
    hero = F.coalesce("_img", F.nullif(F.initcap(F.translate(F.regexp_extract(
        F.coalesce("_href", F.lit("")), HERO_LINK, 1), "-", " ")), F.lit("")), field("fields", "hero"))
    f = F.col("fields")
    player = F.coalesce("_pl", "_any", field(f, "player", "hero / player", "player hero"))
    out = j.where(F.col("_pl").isNotNull() | F.col("_any").isNotNull() | hero.isNotNull()).select(
        "page_id", "source_id", "table_no", "row_no", "tr_id", "fields",
        player.alias("player_ign"), hero.alias("hero_name"))
    return first_per_key(out, ["source_id", "player_ign", "hero_name"], ["table_no", "row_no"])


def _num(f: Column, *keys: str) -> Column:
    return extract_int(field(f, *keys))


def _part(f: Column, key: str, pattern: str, i: int) -> Column:
    t = F.coalesce(field(f, key), F.lit(""))
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, i).try_cast("bigint"))


def scoreboards(pp: ParsedPages, rows: DataFrame | None = None) -> DataFrame:
    """Per-player combat, economy and ward statistics from scoreboard tables of match pages.

    Cells are read by header: 'k', 'd', 'a' or a combined 'k/d/a'; 'lh' and 'dn' or 'lh/dn';
    'hd' and 'td' stand for hero and tower damage. Numbers take the first integer of the cell
    ('10.7k' is 10). KDA is the page's value, else (kills + assists) / max(1, deaths).
    """
    r = rows if rows is not None else scoreboard_rows(pp)
    f = F.col("fields")
    kills = F.coalesce(_num(f, "k", "kills"), _part(f, "k/d/a", KDA_TEXT, 1))
    deaths = F.coalesce(_num(f, "d", "deaths"), _part(f, "k/d/a", KDA_TEXT, 2))
    assists = F.coalesce(_num(f, "a", "assists"), _part(f, "k/d/a", KDA_TEXT, 3))
    out = r.select(
        stable_id(F.lit("player-stat"), "source_id", F.col("table_no").cast("string"), F.col("row_no").cast("string"),
                  "player_ign", "hero_name").alias("source_id"),
        F.col("source_id").alias("game_source_id"), "player_ign", field(f, "team").alias("team_name"), "hero_name",
        _num(f, "position", "role").alias("position"),
        kills.alias("kills"), deaths.alias("deaths"), assists.alias("assists"),
        _num(f, "gpm").alias("gpm"), _num(f, "xpm").alias("xpm"),
        F.coalesce(_num(f, "lh", "last hits"), _part(f, "lh/dn", PAIR_TEXT, 1)).alias("last_hits"),
        F.coalesce(_num(f, "dn", "denies"), _part(f, "lh/dn", PAIR_TEXT, 2)).alias("denies"),
        _num(f, "hero damage", "hd").alias("hero_damage"),
        _num(f, "tower damage", "td").alias("tower_damage"),
        _num(f, "healing", "hero healing").alias("hero_healing"),
        _num(f, "net worth", "nw", "net").alias("net_worth_end"),
        _num(f, "obs placed").alias("obs_placed"), _num(f, "sen placed").alias("sen_placed"),
        _num(f, "camps stacked", "stacks").alias("camps_stacked"),
        extract_fraction(field(f, "teamfight participation")).alias("teamfight_participation"),
        extract_amount(field(f, "kda")).alias("_kda"))
    return out.withColumn("kda", F.coalesce("_kda", kda_ratio(F.col("kills"), F.col("deaths"), F.col("assists")))) \
        .drop("_kda")


# Class fragments that mark the image groups of a scoreboard row.
LOADOUT_GROUPS = {"final_items": ("item",), "backpack_items": ("backpack",), "neutral": ("neutral",),
                  "skill_build": ("skill", "ability")}


def loadouts(pp: ParsedPages, rows: DataFrame | None = None) -> DataFrame:
    """Final items (distinct, in page order), backpack, neutral item and skill build per scoreboard row.

    An image belongs to a group when an element between it and the row has a class containing
    the group's fragment (so 'neutral-item' images count as items too, as the page marks them).
    """
    r = (rows if rows is not None else scoreboard_rows(pp)).select(
        "page_id", "source_id", "tr_id", "player_ign", "hero_name")
    el = pp.elements.join(r.select("page_id").distinct(), "page_id", "left_semi")
    cls = F.lower(F.coalesce(attr("class"), F.lit("")))
    flags = {g: F.lit(False) for g in LOADOUT_GROUPS}
    for g, frags in LOADOUT_GROUPS.items():
        for frag in frags:
            flags[g] = flags[g] | cls.contains(frag)
    any_flag = F.lit(False)
    for c in flags.values():
        any_flag = any_flag | c
    marks = el.where(any_flag).select("page_id", F.col("node_id").alias("anc"),
                                      *[c.alias(g) for g, c in flags.items()])
    imgs = el.where((F.col("tag") == "img") & (F.trim(attr("alt")) != "")).select(
        "page_id", "node_id", clean_text(attr("alt")).alias("alt"), F.explode("ancestors").alias("anc"))
    rows = r.select("page_id", F.col("tr_id").alias("anc"), F.col("tr_id"))
    in_row = imgs.join(rows, ["page_id", "anc"]).select("page_id", "node_id", "alt", "tr_id")
    tagged = (imgs.join(marks, ["page_id", "anc"]).join(in_row, ["page_id", "node_id", "alt"])
              .where(F.col("anc") > F.col("tr_id"))
              .groupBy("page_id", "tr_id", "node_id", "alt")
              .agg(*[F.max(g).alias(g) for g in LOADOUT_GROUPS]))
    per_row = tagged.groupBy("page_id", "tr_id").agg(
        *[F.array_sort(F.collect_list(F.when(F.col(g), F.struct("node_id", "alt")))).alias(g) for g in LOADOUT_GROUPS])

    def alts(g: str) -> Column:
        return F.transform(F.coalesce(g, F.array()), lambda s: s["alt"])

    j = r.join(per_row, ["page_id", "tr_id"], "left")
    items = F.array_distinct(alts("final_items"))
    backpack = F.array_distinct(alts("backpack_items"))
    skills = alts("skill_build")
    return j.select(
        F.col("source_id").alias("game_source_id"), "player_ign", "hero_name",
        F.when(F.size(items) > 0, items).alias("final_items"),
        F.when(F.size(backpack) > 0, backpack).alias("backpack_items"),
        F.get(alts("neutral"), 0).alias("neutral_item"),
        F.when(F.size(skills) > 0, skills).alias("skill_build"))


# ---------------------------------------------------------------- timelines


def _advantage(text: Column, metric: str, minute: int) -> Column:
    pat = rf"(?i){metric}\D{{0,40}}{minute}\s*min(?:ute)?s?\D*?([+-]?\d[\d,]*)"
    return F.when(text.rlike(pat), F.regexp_replace(F.regexp_extract(text, pat, 1), ",", "").try_cast("bigint"))


def _clock(t: Column) -> Column:
    return F.struct(t.alias("time"), (F.split(t, ":")[0].cast("bigint") * 60 + F.split(t, ":")[1].cast("bigint"))
                    .alias("seconds"))


def _events(text: Column, label: str) -> Column:
    times = F.regexp_extract_all(text, F.lit(rf"(?i){label}\D{{0,30}}(\d{{1,2}}:\d{{2}})"), 1)
    return F.when(F.size(times) > 0, F.transform(times, _clock))


def timeline_advantage(pp: ParsedPages) -> DataFrame:
    pages = _match_pages(pp)
    text = F.coalesce(F.col("page_text"), F.lit(""))
    return pages.select("source_id", *[_advantage(text, m, n).alias(f"{m}_advantage_{n}")
                                       for m in ("gold", "xp") for n in (10, 15, 20)])


def timeline_events(pp: ParsedPages) -> DataFrame:
    pages = _match_pages(pp)
    text = F.coalesce(F.col("page_text"), F.lit(""))
    fb = r"(?i)first blood.{0,80}?(\d{1,2}:\d{2})"
    return pages.select(
        "source_id", _events(text, "Roshan").alias("roshan_kills"), _events(text, "Tower").alias("tower_kills"),
        _events(text, "Barracks").alias("barracks_destroyed"),
        F.when(text.rlike(fb), _clock(F.regexp_extract(text, fb, 1))).alias("first_blood"))


# ---------------------------------------------------------------- jobs


def _parsed(spark: SparkSession, root: str) -> ParsedPages:
    return ParsedPages.load(spark, root, STATS, staged=True)


def stats_listing_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_matches(_parsed(spark, root))


def stats_listing_teams_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_teams(_parsed(spark, root))


def stats_team_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return team_metrics(_parsed(spark, root))


def stats_match_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return match_pages(_parsed(spark, root))


def stats_draft_picks_job(spark: SparkSession, root: str) -> DataFrame:
    return draft_picks(_parsed(spark, root))


def draft_synergy_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return synergy_pairs(draft_picks(_parsed(spark, root)))


def stats_scoreboards_job(spark: SparkSession, root: str) -> DataFrame:
    return scoreboards(_parsed(spark, root))


def stats_loadouts_job(spark: SparkSession, root: str) -> DataFrame:
    return loadouts(_parsed(spark, root))


def stats_timeline_advantage_job(spark: SparkSession, root: str) -> DataFrame:
    return timeline_advantage(_parsed(spark, root))


def stats_timeline_events_job(spark: SparkSession, root: str) -> DataFrame:
    return timeline_events(_parsed(spark, root))
