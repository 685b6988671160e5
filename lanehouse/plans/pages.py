"""Page-level jobs: intake, elements, titles, routing, infobox maps, table rows, sections, links.

Pages are filtered to the current fetch of each URL before tokenising, so the Python step only
sees pages that matter, and only ids cross the shuffle that picks them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators import pages as P
from ..operators.html import attr, has_class, page_elements
from ..session import prepare, shared_dir
from ..sources.tables import read_table

STATS_TITLE_SUFFIX = " - Rift Ledger"


def quarantine(rejects: DataFrame, folder: str) -> None:
    """Write rejected records with their reason; the run goes on with the good ones."""
    rejects.write.mode("errorifexists").parquet(folder)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "web_pages")


def current(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    pages = _pages(spark, root)
    if source is not None:
        pages = pages.where(F.col("source") == source)
    return P.current_pages(pages)


def titles(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Display title per page by the site's fallback rules."""
    el = elements.where(F.col("tag").isin("h1", "title") | has_class("firstHeading")).select(
        "page_id", "node_id", "tag", F.col("text"), has_class("firstHeading").alias("_fh"))
    agg = el.groupBy("page_id").agg(
        F.min_by("text", F.when((F.col("tag") == "h1") & F.col("text").isNotNull(), F.col("node_id"))).alias("h1"),
        F.min_by("text", F.when(F.col("_fh"), F.col("node_id"))).alias("fh"),
        F.min_by("text", F.when(F.col("tag") == "title", F.col("node_id"))).alias("title"))
    j = pages.select("page_id", "source", "url").join(agg, "page_id", "left")
    seg = F.regexp_extract("url", r"/([^/?#]*)(?:[?#].*)?$", 1)
    from_url = clean_text(F.try_url_decode(F.replace(F.translate(seg, "_", " "), F.lit("+"), F.lit("%2B"))))
    stats_title = F.regexp_replace("title", "(?:" + STATS_TITLE_SUFFIX.replace(" ", r"\s") + r")$", "")
    title = (F.when(F.col("source") == "wiki", F.coalesce("h1", "fh", from_url))
             .when(F.col("source") == "stats", F.coalesce("h1", clean_text(stats_title)))
             .otherwise(F.col("h1")))
    return j.select("page_id", title.alias("title"))


# Wiki routing phrases, matched ignoring case.
TEAM_PHRASES = r"Current roster|Active Squad|Former Players"
PLAYER_PHRASES = r"Approx\. Total Winnings|Player Information|Signature Heroes"
TOURNAMENT_PHRASES = r"Prize Pool|Participants|Group Stage|Playoffs|DPC Points"


def routes(elements: DataFrame, pages: DataFrame) -> DataFrame:
    doc = P.document_text(elements)
    j = pages.select("page_id", "source", "kind", "final_url").join(doc, "page_id", "left")
    text = F.coalesce("page_text", F.lit(""))
    url = F.coalesce("final_url", F.lit(""))
    wiki = (F.when(url.contains("Portal:") | (F.col("kind") == "portal"), "portal")
            .when(url.contains("/Team") | text.rlike(f"(?i){TEAM_PHRASES}"), "team")
            .when(text.rlike(f"(?i){PLAYER_PHRASES}"), "player")
            .when(text.rlike(f"(?i){TOURNAMENT_PHRASES}"), "tournament")
            .otherwise("portal"))
    stats = (F.when(url.contains("/matches/"), "match").when(url.contains("/esports/teams/"), "team")
             .otherwise("listing"))
    page_type = (F.when(F.col("source") == "wiki", wiki).when(F.col("source") == "stats", stats)
                 .otherwise(F.col("kind")))
    return j.select("page_id", "source", page_type.alias("page_type"))


def anchors(elements: DataFrame) -> DataFrame:
    return elements.where((F.col("tag") == "a") & attr("href").isNotNull()).select(
        "page_id", "node_id", "ancestors", attr("href").alias("href"), "text", "text_tight")


def wiki_links(elements: DataFrame, pages: DataFrame) -> DataFrame:
    src = pages.where((F.col("source") == "wiki") & (F.col("depth") < 2)).select("page_id", "url", "depth")
    a = anchors(elements).join(src, "page_id")
    href = F.col("href")
    excluded = None
    for part in ("/Special:", "action=", "#", "/File:", "/Template:"):
        hit = href.contains(part)
        excluded = hit if excluded is None else excluded | hit
    text = F.coalesce("text", F.lit(""))
    kind = (F.when(href.contains("Portal:"), "portal")
            .when(text.rlike("(?i)team|roster"), "team")
            .when(text.rlike("(?i)tournament|major|league|cup|international"), "tournament")
            .when(href.rlike(r"^/dota2/[A-Za-z0-9_%-]+$"), "player"))
    links = a.where(href.startswith("/dota2/") & ~excluded).select(
        "page_id", "node_id", P.absolute_url(F.col("url"), href).alias("url"), kind.alias("kind"),
        (F.col("depth") + 1).alias("depth")).where(F.col("kind").isNotNull())
    return (links.groupBy("page_id", "url")
            .agg(F.min_by(F.struct("kind", "depth"), "node_id").alias("_f"))
            .select("page_id", "url", "_f.kind", F.col("_f.depth").cast("int").alias("depth")))


def stats_links(elements: DataFrame, pages: DataFrame) -> DataFrame:
    src = pages.where((F.col("source") == "stats") & (F.col("depth") < 3)).select(
        "page_id", "url", "final_url", "depth")
    a = anchors(elements).join(src, "page_id")
    absu = P.absolute_url(F.col("url"), F.col("href"))
    la = a.select("page_id", "final_url", "depth", absu.alias("link")).where(F.col("link").isNotNull())
    link = F.col("link")
    kind = (F.when(link.rlike(r"/matches/\d"), "match").when(link.rlike(r"/esports/teams/\d"), "team")
            .when(link.contains("/esports/leagues"), "league"))
    same_page = (F.substring_index(link, "?", 1) == F.substring_index("final_url", "?", 1)) & link.contains("page=")
    depth = F.when(same_page, F.col("depth")).otherwise(F.col("depth") + 1)
    return (la.select("page_id", link.alias("url"), kind.alias("kind"), depth.cast("int").alias("depth"))
            .where(F.col("kind").isNotNull() & (F.col("depth") <= 3)).dropDuplicates(["page_id", "url"]))


# ---------------------------------------------------------------- jobs


def page_intake_job(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    intake = P.intake_pages(_pages(spark, root))
    folder = quarantine_dir or shared_dir(spark, "page-quarantine")
    quarantine(intake.where(~F.col("is_current") & (F.col("reject_reason") != "superseded")), folder)
    return intake


def page_elements_job(spark: SparkSession, root: str) -> DataFrame:
    return page_elements(current(spark, root))


def page_titles_job(spark: SparkSession, root: str) -> DataFrame:
    pages = current(spark, root)
    return titles(page_elements(pages), pages)


def route_pages_job(spark: SparkSession, root: str) -> DataFrame:
    pages = current(spark, root)
    return routes(page_elements(pages), pages)


def page_key_values_job(spark: SparkSession, root: str) -> DataFrame:
    pages = current(spark, root)
    return P.key_values(page_elements(pages), pages)


def page_table_rows_job(spark: SparkSession, root: str) -> DataFrame:
    pages = current(spark, root)
    return P.table_rows(page_elements(pages), pages)


def attach_section_job(spark: SparkSession, root: str) -> DataFrame:
    pages = current(spark, root, "wiki")
    return P.section_of_tables(page_elements(pages)).select("page_id", "table_no", "section")


def wiki_link_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    pages = current(spark, root, "wiki").where(F.col("depth") < 2)
    return wiki_links(page_elements(pages), pages)


def stats_link_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    pages = current(spark, root, "stats").where(F.col("depth") < 3)
    return stats_links(page_elements(pages), pages)
