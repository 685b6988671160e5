"""Explicit schemas for the landed inputs and the warehouse, and the readers that use them.

Every read names its schema, so a file with drifted types fails fast instead of silently
changing the plan, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Landed inputs.
    "web_pages": _schema(("page_id", _L), ("source", _S), ("kind", _S), ("depth", _I), ("url", _S),
                         ("final_url", _S), ("status_code", _I), ("html", _S), ("fetched_at", _TS)),
    "api_payloads": _schema(("payload_id", _L), ("source", _S), ("endpoint", _S), ("body", _S),
                            ("fetched_at", _TS)),
    "crawl_links": _schema(("url", _S), ("src_url", _S), ("source", _S), ("kind", _S), ("depth", _I)),
    # Warehouse state.
    "stored_teams": _schema(("id", _L), ("source", _S), ("source_id", _S), ("name", _S), ("region", _S),
                            ("rating", _D), ("total_prize_money", _D), ("created_at", _TS),
                            ("updated_at", _TS)),
    "stored_matches": _schema(("id", _L), ("source", _S), ("source_id", _S), ("tournament_name", _S),
                              ("region", _S), ("team_a_id", _L), ("team_b_id", _L), ("team_a_name", _S),
                              ("team_b_name", _S), ("team_a_score", _L), ("team_b_score", _L),
                              ("series_format", _S), ("patch_version", _S), ("scheduled_at_utc", _S),
                              ("completed_at_utc", _S), ("status", _S), ("created_at", _TS),
                              ("updated_at", _TS)),
    "stored_games": _schema(("id", _L), ("source", _S), ("source_id", _S), ("match_id", _L),
                            ("game_number", _L), ("radiant_team_id", _L), ("dire_team_id", _L),
                            ("radiant_team_name", _S), ("dire_team_name", _S), ("winning_side", _S),
                            ("duration_seconds", _L), ("patch_version", _S), ("api_match_id", _L),
                            ("radiant_gold_adv", T.ArrayType(_L)), ("radiant_xp_adv", T.ArrayType(_L)),
                            ("created_at", _TS), ("updated_at", _TS)),
    "stored_player_stats": _schema(("id", _L), ("source", _S), ("source_id", _S), ("game_id", _L),
                                   ("team_id", _L), ("account_id", _L), ("player_ign", _S),
                                   ("team_name", _S), ("hero_name", _S), ("position", _L),
                                   ("player_slot", _L), ("kills", _L), ("deaths", _L), ("assists", _L),
                                   ("kda", _D), ("gpm", _L), ("xpm", _L), ("last_hits", _L),
                                   ("denies", _L), ("hero_damage", _L), ("tower_damage", _L),
                                   ("hero_healing", _L), ("net_worth_end", _L), ("obs_placed", _L),
                                   ("sen_placed", _L), ("camps_stacked", _L),
                                   ("teamfight_participation", _D), ("final_items", T.ArrayType(_S)),
                                   ("neutral_item", _S), ("gold_t", T.ArrayType(_L)),
                                   ("created_at", _TS), ("updated_at", _TS)),
    "stored_objectives": _schema(("game_id", _L), ("time", _L), ("type", _S), ("team", _L),
                                 ("key", _S), ("slot", _L)),
    "stored_transfers": _schema(("id", _L), ("player_id", _L), ("player_name", _S), ("from_team", _S),
                                ("to_team", _S), ("transfer_date", _S), ("source", _S)),
    "ranking_snapshots": _schema(("id", _L), ("board", _S), ("team_id", _L), ("team_name", _S),
                                 ("points", _L), ("rank_position", _L), ("rank_delta", _L),
                                 ("fetched_at", _TS)),
    "state_log": _schema(("entry_id", _L), ("key", _S), ("value", _S), ("updated_at", _TS)),
}

WAREHOUSE_TABLES = ("stored_teams", "stored_matches", "stored_games", "stored_player_stats",
                    "stored_objectives", "stored_transfers", "ranking_snapshots", "state_log")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
# Older captures of pages, one row per capture.
SCHEMAS["archived_pages"] = SCHEMAS["web_pages"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
