"""Crawl planning over the link graph: the next pages to fetch and everything reachable.

``next_frontier`` is an anti-join and a per-source top-k in two steps: the first ``budget`` links of
each of a source's parts are ranked apart, then only those are ranked together. No task sorts a
whole source, however large the budget.

``reachable_pages`` is a breadth-first search by repeated joins of the frontier with the edge
list. Only rows whose least depth improved are expanded in the next round, so every round
works on new rows only, and the loop ends when a round improves nothing. Improved rows are
appended to the reached set in the shared folder, which keeps the plan short however many
rounds the link graph needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed, prepare, shared_dir
from ..sources.tables import read_table

DEFAULT_BUDGET = 100
# Parts that a source's links are ranked in before the survivors are ranked together.
FRONTIER_PARTS = 64
# How deep each source is crawled: pages at this depth are fetched but not expanded.
DEPTH_LIMITS = {"wiki": 2, "stats": 3, "feed": 1}


def next_frontier(links: DataFrame, pages: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Discovered links not fetched yet, one per (source, url), the first ``budget`` per source."""
    fetched = pages.select("source", "url")
    cand = links.join(fetched, ["source", "url"], "left_anti")
    one = (cand.groupBy("source", "url").agg(F.min(F.struct("depth", "kind")).alias("_b"))
           .select("source", "url", F.col("_b.kind").alias("kind"), F.col("_b.depth").alias("depth")))
    part = F.pmod(F.xxhash64("url"), F.lit(FRONTIER_PARTS))
    near = F.row_number().over(Window.partitionBy("source", "_part").orderBy("depth", "url"))
    one = one.withColumn("_part", part).withColumn("_near", near).where(F.col("_near") <= budget)
    rank = F.row_number().over(Window.partitionBy("source").orderBy("depth", "url"))
    return (one.withColumn("rank", rank).where(F.col("rank") <= budget)
            .select("source", "url", "kind", "depth", F.col("rank").cast("int").alias("rank")))


def _limit(source: Column, limits: dict[str, int]) -> Column:
    out = F.lit(0)
    for s, d in limits.items():
        out = F.when(source == s, F.lit(d)).otherwise(out)
    return out


def _without_query(url: Column) -> Column:
    return F.substring_index(url, "?", 1)


def reachable_pages(spark: SparkSession, links: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Every URL reachable from the seed links within each source's depth limit, with its least depth.

    A link from a page at depth d gives depth d + 1, except a stats-site pagination link (a url
    with 'page=' that equals its source page without the query), which keeps d. Seeds (links
    without a source page) count at their own depth. The search ends when a round improves nothing.
    """
    limits = DEPTH_LIMITS if limits is None else limits
    edges = (links.where(F.col("src_url").isNotNull())
             .select("source", F.col("src_url").alias("from_url"), "url").distinct())
    edges = checkpointed(spark, edges, "crawl-edges")
    found = shared_dir(spark, "crawl-reached")
    seeds = links.where(F.col("src_url").isNull()).groupBy("source", "url").agg(F.min("depth").alias("depth"))
    frontier = checkpointed(spark, seeds, "crawl-frontier")
    frontier.write.parquet(found)
    while not frontier.isEmpty():
        reached = spark.read.parquet(found).groupBy("source", "url").agg(F.min("depth").alias("_old"))
        expandable = frontier.where(F.col("depth") < _limit(F.col("source"), limits)).select(
            "source", F.col("url").alias("from_url"), F.col("depth").alias("from_depth"))
        paged = ((F.col("source") == "stats") & F.col("url").contains("page=")
                 & (_without_query(F.col("url")) == _without_query(F.col("from_url"))))
        step = (expandable.join(edges, ["source", "from_url"])
                .select("source", "url", F.when(paged, F.col("from_depth"))
                        .otherwise(F.col("from_depth") + 1).cast("int").alias("depth"))
                .groupBy("source", "url").agg(F.min("depth").alias("depth")))
        improved = (step.join(reached, ["source", "url"], "left")
                    .where(F.col("_old").isNull() | (F.col("depth") < F.col("_old")))
                    .select("source", "url", "depth"))
        frontier = checkpointed(spark, improved, "crawl-frontier")
        frontier.write.mode("append").parquet(found)
    return (spark.read.parquet(found).groupBy("source", "url").agg(F.min("depth").alias("depth"))
            .select("source", "url", F.col("depth").cast("int").alias("depth")))


def next_frontier_job(spark: SparkSession, root: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    prepare(spark)
    return next_frontier(read_table(spark, root, "crawl_links"), read_table(spark, root, "web_pages"), budget)


def reachable_pages_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return reachable_pages(spark, read_table(spark, root, "crawl_links"))


NEXT_FRONTIER_SQL = f"""
WITH cand AS (
  SELECT l.* FROM crawl_links l
  WHERE NOT EXISTS (SELECT 1 FROM web_pages p WHERE p.source = l.source AND p.url = l.url)
), one AS (
  SELECT source, url, arg_min(kind, (depth, kind)) AS kind, min(depth) AS depth FROM cand GROUP BY source, url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY depth, url) AS rank FROM one
)
SELECT source, url, kind, CAST(depth AS INT) AS depth, CAST(rank AS INT) AS rank
FROM ranked WHERE rank <= {DEFAULT_BUDGET}
"""

_LIMIT_SQL = "CASE source " + " ".join(f"WHEN '{s}' THEN {d}" for s, d in DEPTH_LIMITS.items()) + " ELSE 0 END"

REACHABLE_PAGES_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT source, src_url AS from_url, url FROM crawl_links WHERE src_url IS NOT NULL
), r(source, url, depth) AS (
  SELECT source, url, depth FROM crawl_links WHERE src_url IS NULL
  UNION
  SELECT e.source, e.url,
         CASE WHEN e.source = 'stats' AND contains(e.url, 'page=')
                   AND split_part(e.url, '?', 1) = split_part(r.url, '?', 1)
              THEN r.depth ELSE r.depth + 1 END
  FROM r JOIN edges e ON e.source = r.source AND e.from_url = r.url
  WHERE r.depth < {_LIMIT_SQL.replace('CASE source', 'CASE r.source')}
)
SELECT source, url, CAST(min(depth) AS INT) AS depth FROM r GROUP BY source, url
"""
