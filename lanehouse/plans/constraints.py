"""Checks the unique keys and references of the stored tables, which Parquet files do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from ..sources.tables import SCHEMAS, read_table
from ..sources.warehouse import WarehouseBatch

SOURCE_KEY = ("source", "source_id")
#: Columns whose values must be unique together, and whether rows with a NULL among them count.
UNIQUE = {
    "stored_teams": (SOURCE_KEY, False), "stored_matches": (SOURCE_KEY, False), "stored_games": (SOURCE_KEY, False),
    "stored_player_stats": (SOURCE_KEY, False), "stored_objectives": (tuple(SCHEMAS["stored_objectives"].names), True),
    "stored_transfers": (("player_name", "from_team", "to_team", "transfer_date", "source"), True),
}
#: Columns that hold ids of another table.
REFERENCES = [
    ("stored_matches", "team_a_id", "stored_teams"), ("stored_matches", "team_b_id", "stored_teams"),
    ("stored_games", "radiant_team_id", "stored_teams"), ("stored_games", "dire_team_id", "stored_teams"),
    ("stored_games", "match_id", "stored_matches"), ("stored_player_stats", "team_id", "stored_teams"),
    ("stored_player_stats", "game_id", "stored_games"), ("stored_objectives", "game_id", "stored_games"),
    ("ranking_snapshots", "team_id", "stored_teams"),
]


def offending(rows: DataFrame, table: str, rule: str) -> DataFrame:
    """Keys or values that break a rule, as JSON text with the number of rows at fault."""
    return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.to_json(F.struct(*rows.drop("at_fault").columns)).alias("value"), "at_fault")


def check(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``table_name, rule, rows_checked`` of every rule, and the offending values with their rows.

    All but the first row of a key are at fault. Values are counted before they are looked up, so a value
    that very many rows share is one row of the join.
    """
    checked, faults = [], []
    for table, (columns, with_nulls) in UNIQUE.items():
        rows = tables[table].select(*columns)
        rows = rows if with_nulls else rows.dropna()
        checked.append(rows.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), "rows_checked"))
        repeated = rows.groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("at_fault")).where("at_fault > 0")
        faults.append(offending(repeated, table, "unique"))
    for table, column, other in REFERENCES:
        values = tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("at_fault"))
        total = values.agg(F.coalesce(F.sum("at_fault"), F.lit(0)).alias("rows_checked"))
        checked.append(total.select(F.lit(table).alias("table_name"), F.lit(column).alias("rule"), "rows_checked"))
        faults.append(offending(values.join(tables[other].select(F.col("id").alias(column)), column, "left_anti"), table, column))
    return reduce(DataFrame.union, checked), reduce(DataFrame.union, faults)


def warehouse_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows checked and violations of every rule; the offending values go to a quarantine table."""
    prepare(spark)
    names = set(UNIQUE) | {t for r in REFERENCES for t in (r[0], r[2])}
    checked, faults = check({name: read_table(spark, root, name) for name in names})
    batch = WarehouseBatch(spark, "constraints")
    faults = batch.scratch("quarantine_constraints", faults)
    batch.commit()
    found = faults.groupBy("table_name", "rule").agg(F.sum("at_fault").alias("violations"))
    return checked.join(found, ["table_name", "rule"], "left").select("table_name", "rule", "rows_checked", F.coalesce("violations", F.lit(0)).alias("violations"))


# Reference SQL (DuckDB) for the tests.
def _unique_sql(table: str, columns: tuple[str, ...], with_nulls: bool) -> str:
    where = "" if with_nulls else " WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in columns)
    return (f"SELECT '{table}' AS table_name, 'unique' AS rule, count(*) AS rows_checked, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(columns)} FROM {table}{where})) AS violations FROM {table}{where}")


WAREHOUSE_CONSTRAINTS_SQL = " UNION ALL ".join(
    [_unique_sql(t, *u) for t, u in UNIQUE.items()]
    + [f"SELECT '{t}', '{c}', count({c}), count(*) FILTER ({c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {o} WHERE id IS NOT NULL)) FROM {t}" for t, c, o in REFERENCES])
