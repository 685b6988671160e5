"""How often each hero wins, and how it fares beside and against every other hero."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..session import prepare
from ..sources.tables import read_table
from . import duck

SIDES = ("radiant", "dire")
#: Player slots from this one on are Dire's.
FIRST_DIRE_SLOT = 128


def sided_rows(stats: DataFrame, games: DataFrame) -> DataFrame:
    """``stats`` rows with ``side``, ``won`` and ``patch``; ``won`` is null for a game without a winner.

    The side follows from the player slot, else from the team id, else from the team name. Rows whose
    team stands on neither or on both sides are left out, and so are those without a game.
    """
    g = games.select(F.col("id").alias("game_id"), "radiant_team_id", "dire_team_id", F.lower(blank_to_null("winning_side")).alias("_winner"),
                     blank_to_null("patch_version").alias("patch"),
                     *[F.lower(blank_to_null(f"{s}_team_name")).alias(f"_{s}") for s in SIDES])
    name = F.lower(blank_to_null("team_name"))
    by_id, by_name = ([F.coalesce(F.col(c.format(s)) == v, F.lit(False)) for s in SIDES] for c, v in (("{}_team_id", F.col("team_id")), ("_{}", name)))
    one_of = lambda hit: F.when(hit[0] & ~hit[1], SIDES[0]).when(hit[1] & ~hit[0], SIDES[1])
    side = (F.when(F.col("player_slot").isNotNull(), F.when(F.col("player_slot") < FIRST_DIRE_SLOT, SIDES[0]).otherwise(SIDES[1]))
            .when(F.col("team_id").isNotNull(), one_of(by_id)).otherwise(one_of(by_name)))
    return (stats.join(g, "game_id").withColumn("side", side).where("side is not null")
            .withColumn("won", F.col("_winner") == F.col("side")))


def hero_rows(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Rows with a side, a hero, a patch and a decided game."""
    cols = ["game_id", "player_slot", "team_id", "team_name", "position", F.lower(blank_to_null("hero_name")).alias("hero")]
    return sided_rows(stats.select(*cols), games).where("hero is not null and patch is not null and won is not null")


def hero_win_rates(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Games and wins per patch and hero: of all rows, by side and by position, in one pass."""
    scope = lambda name, value: F.struct(F.lit(name).alias("scope"), value.alias("value"))
    scopes = F.array(scope("all", F.lit("all")), scope("side", F.col("side")), scope("position", F.col("position").cast("string")))
    return (hero_rows(stats, games).select("patch", "hero", F.col("won").cast("long").alias("won"), F.inline(scopes)).where("value is not null")
            .groupBy("patch", "hero", "scope", "value").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("games")))


def hero_matchups(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Games and wins of each hero ``with`` every other hero on its side and ``against`` those on the other.

    A game has few heroes, so its pairs are made from one small list per game.
    """
    rows = hero_rows(stats, games)
    line_ups = rows.groupBy("game_id").agg(F.collect_set(F.struct("hero", "side", "won")).alias("heroes"))
    one = line_ups.select("heroes", F.inline("heroes"))
    pairs = (one.select("hero", "side", "won", F.explode("heroes").alias("o")).where("o.hero <> hero")
             .select("hero", F.col("o.hero").alias("other"), F.when(F.col("o.side") == F.col("side"), "with").otherwise("against").alias("relation"), "won"))
    count = lambda df, *keys: df.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    alone = count(one, "hero").select("hero", (F.col("wins") / F.col("games")).alias("hero_win_rate"))
    return (count(pairs, "hero", "other", "relation").withColumn("win_rate", F.col("wins") / F.col("games"))
            .join(alone, "hero").select("hero", "other", "relation", "games", "wins", "win_rate", "hero_win_rate"))


def hero_win_rates_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return hero_win_rates(read_table(spark, root, "stored_player_stats"), read_table(spark, root, "stored_games"))


def hero_matchups_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return hero_matchups(read_table(spark, root, "stored_player_stats"), read_table(spark, root, "stored_games"))


# Reference SQL (DuckDB) for the tests.
_ROWS_CTE = f"""
found AS (
  SELECT s.game_id, lower({duck.blank_null('s.hero_name')}) AS hero, s.position, {duck.blank_null('g.patch_version')} AS patch,
         lower({duck.blank_null('g.winning_side')}) AS winner,
         CASE WHEN s.player_slot IS NOT NULL THEN CASE WHEN s.player_slot < 128 THEN 'radiant' ELSE 'dire' END
              WHEN s.team_id IS NOT NULL THEN
                CASE WHEN s.team_id = g.radiant_team_id AND s.team_id IS DISTINCT FROM g.dire_team_id THEN 'radiant'
                     WHEN s.team_id = g.dire_team_id AND s.team_id IS DISTINCT FROM g.radiant_team_id THEN 'dire' END
              ELSE (SELECT CASE WHEN n = r AND n IS DISTINCT FROM d THEN 'radiant' WHEN n = d AND n IS DISTINCT FROM r THEN 'dire' END
                    FROM (SELECT lower({duck.blank_null('s.team_name')}) AS n, lower({duck.blank_null('g.radiant_team_name')}) AS r,
                                 lower({duck.blank_null('g.dire_team_name')}) AS d)) END AS side
  FROM stored_player_stats s JOIN stored_games g ON s.game_id = g.id),
used AS (SELECT * FROM found WHERE hero IS NOT NULL AND patch IS NOT NULL AND winner IS NOT NULL AND side IS NOT NULL)"""

HERO_WIN_RATES_SQL = f"""
WITH {_ROWS_CTE},
scoped AS (SELECT patch, hero, 'all' AS scope, 'all' AS value, side, winner FROM used
  UNION ALL SELECT patch, hero, 'side', side, side, winner FROM used
  UNION ALL SELECT patch, hero, 'position', CAST(position AS VARCHAR), side, winner FROM used WHERE position IS NOT NULL)
SELECT patch, hero, scope, value, count(*) AS games, count(*) FILTER (side = winner) AS wins, count(*) FILTER (side = winner) / count(*) AS win_rate
FROM scoped GROUP BY ALL
"""

HERO_MATCHUPS_SQL = f"""
WITH {_ROWS_CTE},
one AS (SELECT DISTINCT game_id, hero, side, side = winner AS won FROM used),
alone AS (SELECT hero, avg(CAST(won AS INT)) AS hero_win_rate FROM one GROUP BY hero)
SELECT x.hero, y.hero AS other, CASE WHEN x.side = y.side THEN 'with' ELSE 'against' END AS relation, count(*) AS games,
       count(*) FILTER (x.won) AS wins, count(*) FILTER (x.won) / count(*) AS win_rate, any_value(alone.hero_win_rate) AS hero_win_rate
FROM one x JOIN one y ON x.game_id = y.game_id AND x.hero <> y.hero JOIN alone ON alone.hero = x.hero
GROUP BY x.hero, y.hero, relation
"""
