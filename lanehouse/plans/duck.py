"""DuckDB expressions that restate the cleaning rules, used to write reference SQL for the jobs.

These strings are only ever executed by DuckDB in tests, as an independent statement of what a
job must return; the jobs themselves never use them.
"""

from __future__ import annotations

ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def blank_null(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def utc_ts(x: str) -> str:
    """Naive UTC TIMESTAMP from text time, by the same rules as ``functions.times.utc_timestamp``."""
    t = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d+') THEN "
        f"CASE WHEN TRY_CAST({t} AS HUGEINT) <= 253402300799 THEN "
        f"timezone('UTC', to_timestamp(TRY_CAST({t} AS BIGINT))) END "
        f"WHEN regexp_matches({t}, '{ISO}') THEN timezone('UTC', TRY_CAST("
        f"regexp_extract({t}, '{ISO}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({t}, '{ISO}', 2), ''), '00:00') || "
        f"coalesce(nullif(regexp_extract({t}, '{ISO}', 3), ''), ':00') || "
        f"(CASE WHEN regexp_extract({t}, '{ISO}', 4) IN ('', 'Z') THEN '+00:00' "
        f"ELSE regexp_extract({t}, '{ISO}', 4) END) AS TIMESTAMPTZ)) END)"
    )


def name_key(x: str) -> str:
    return f"nullif(regexp_replace(lower({x}), '[^a-z0-9]+', '', 'g'), '')"


def clean(x: str) -> str:
    return f"nullif(trim(regexp_replace({x}, '\\s+', ' ', 'g')), '')"


def priority(src: str) -> str:
    """Source priority used to break ties between stored rows: stats, then api, then the rest."""
    return f"(CASE {src} WHEN 'stats' THEN 0 WHEN 'api' THEN 1 ELSE 2 END)"
