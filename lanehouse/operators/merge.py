"""Merging incoming rows into stored tables: fill gaps, insert the rest, publish a new version.

A merge is three relational steps, none of which ever collects rows to the driver:

1. link every incoming row to at most one stored id (the caller's join, reduced with
   ``min_by`` so a hot key meets one stored row);
2. collapse the links to one update per stored id, column by column, keeping the first non-null
   incoming value by the caller's order (a grouped aggregate, combined map-side);
3. left-join the updates to the stored table on its id and union the unlinked incoming rows.

Inserted rows get ids hashed from their natural key, so replaying the same input finds them
again and changes nothing; no global row numbering (a single-task sort) is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

# Inserted ids live in [2**62, 2**63): far above sequentially assigned stored ids.
_HASH_ID_BASE = 1 << 62


def hashed_id(*parts: Column | str) -> Column:
    """A stable positive bigint id from natural-key parts (xxhash64, folded into the high range)."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")).cast("string") for p in parts]
    h = F.xxhash64(*cols)
    return h.bitwiseAND(F.lit(_HASH_ID_BASE - 1)).bitwiseOR(F.lit(_HASH_ID_BASE)).cast("bigint")


def collapse_updates(links: DataFrame, target: str, fill: Sequence[str], order: Sequence[str],
                     last: bool = False) -> DataFrame:
    """One row per ``target`` id: for each fill column, its first (or last) non-null value by
    ``order``."""
    key = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if last else F.min_by
    aggs = [pick(c, F.when(F.col(c).isNotNull(), key)).alias(c) for c in fill]
    return links.groupBy(target).agg(*aggs)


def apply_updates(stored: DataFrame, updates: DataFrame, target: str, fill: Sequence[str],
                  now: Column | None = None, id_col: str = "id") -> DataFrame:
    """Stored rows with each fill column set to the update's value when that is non-null.

    ``updated_at`` (if present) is refreshed on rows where any value changed.
    """
    u = updates.select(F.col(target).alias("_target"), *[F.col(c).alias(f"_in_{c}") for c in fill])
    j = stored.join(u, stored[id_col] == u["_target"], "left")
    merged = {c: F.coalesce(F.col(f"_in_{c}"), F.col(c)) for c in fill}
    changed = F.lit(False)
    for c in fill:
        changed = changed | ~merged[c].eqNullSafe(F.col(c))
    out = []
    for c in stored.columns:
        if c in merged:
            out.append(merged[c].alias(c))
        elif c == "updated_at":
            stamp = now if now is not None else F.current_timestamp()
            out.append(F.when(changed, stamp).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def conform_to(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with exactly the columns and types of ``like``; missing columns are NULL."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in like.schema.fields])


def write_version(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` in the shared folder and read it back.

    Readers of the previous version are unaffected; the returned frame starts from the written
    files, so later steps do not recompute the merge and survive lost executors.
    """
    folder = shared_dir(spark, f"{table}-version")
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def upsert_by_key(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str],
                  id_col: str | None = "id") -> DataFrame:
    """Merge ``incoming`` into ``stored`` on ``keys``: later non-null values win.

    Incoming rows are first reduced to one row per key, column by column, keeping each column's
    last non-null value by ``order`` (a grouped aggregate, combined map-side). Stored rows with
    a key take those values where they are non-null; keys not stored are inserted, with an id
    hashed from the key when the table has one. Stored rows whose key is NULL are kept as
    they are. Replaying the same input changes nothing.
    """
    fill = [c for c in incoming.columns if c not in keys and c not in order and c in stored.columns]
    rank = F.struct(*[F.col(o) for o in order])
    upd = incoming.groupBy(*keys).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in fill])
    renamed = upd.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(c).alias(f"_in_{c}") for c in fill])
    cond = None
    for k in keys:
        c = stored[k] == renamed[f"_k_{k}"]
        cond = c if cond is None else cond & c
    j = stored.join(renamed, cond, "left")
    changed = F.lit(False)
    for c in fill:
        changed = changed | (F.col(f"_in_{c}").isNotNull() & ~F.col(f"_in_{c}").eqNullSafe(F.col(c)))
    out = []
    for c in stored.columns:
        if c in fill:
            out.append(F.coalesce(F.col(f"_in_{c}"), F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(changed, F.current_timestamp()).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    updated = j.select(*out)
    new = upd.join(stored.select(*keys).where(F.col(keys[0]).isNotNull()).distinct(), list(keys), "left_anti")
    extra = {}
    if id_col and id_col in stored.columns:
        extra[id_col] = hashed_id(*keys)
    for c in ("created_at", "updated_at"):
        if c in stored.columns:
            extra[c] = F.current_timestamp()
    new = new.select("*", *[v.alias(k) for k, v in extra.items()])
    return updated.unionByName(conform_to(new, stored))
