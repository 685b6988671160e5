"""Text times to UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col, strip_ws

# ISO-8601 date, or date-time with 'T' or one space, optional seconds and fraction, optional zone.
ISO_TIME = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")
EPOCH = r"^\d+$"
# The last second a timestamp text can name (9999-12-31T23:59:59Z).
_MAX_EPOCH = 253402300799


def utc_timestamp(c: ColumnOrName) -> Column:
    """Parse text time into a UTC instant at whole seconds, or NULL.

    Accepts epoch seconds (all digits), an ISO date (midnight UTC) or an ISO date-time with an
    optional fraction and an optional 'Z' or +HH:MM zone; no zone means UTC. Impossible calendar
    dates give NULL.
    """
    t = strip_ws(c)
    day = F.regexp_extract(t, ISO_TIME, 1)
    hm = F.regexp_extract(t, ISO_TIME, 2)
    sec = F.regexp_extract(t, ISO_TIME, 3)
    zone = F.regexp_extract(t, ISO_TIME, 4)
    text = F.concat(
        day, F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    secs = t.try_cast("bigint")
    epoch = F.when(secs <= _MAX_EPOCH, F.timestamp_seconds(secs))
    return F.when(t.rlike(EPOCH), epoch).when(t.rlike(ISO_TIME), iso)


def utc_date(c: ColumnOrName) -> Column:
    """UTC calendar day of a text time (the session is pinned to UTC)."""
    return F.to_date(utc_timestamp(c))


def iso_utc_text(c: ColumnOrName) -> Column:
    """An instant rendered the way the warehouse stores times: 2025-01-31T12:00:00+00:00."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
