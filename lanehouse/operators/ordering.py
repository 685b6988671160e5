"""Order-dependent choices made explicit: first row per key, row numbers, source priority.

Choosing one row per key is done with a grouped ``min_by``/``max_by`` over a struct ordering key
wherever possible rather than a window: the aggregate is computed partially on the map side, so
a hot key (a team in a fifth of all matches) never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stored-row sources in the order ties are broken: the stats site, then the match API, then the rest.
SOURCE_PRIORITY = ("stats", "api")


def source_rank(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    out = F.lit(len(SOURCE_PRIORITY))
    for i, s in reversed(list(enumerate(SOURCE_PRIORITY))):
        out = F.when(col == s, F.lit(i)).otherwise(out)
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  last: bool = False) -> DataFrame:
    """Keep one row per key: the first (or last) by ``order``, deterministically.

    Implemented as a grouped aggregate of the whole row by a struct ordering key, so it is
    combined map-side and survives skewed keys.
    """
    cols = [c for c in df.columns]
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    row = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by(row, order_key) if last else F.min_by(row, order_key)
    # Keys come from the grouping, so that a join on them needs no further shuffle.
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in cols])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """1-based position of each row within its key, by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
