"""Stable string keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col, clean_text


# First parts of the stable id recipes that name rows by their source page or payload, as the
# stored ids were made (tournament wiki, match-statistics site, match API).
WIKI_TEAM = "liquipedia-team"
WIKI_PLAYER = "liquipedia-player"
WIKI_TOURNAMENT = "liquipedia-tournament"
WIKI_TOURNAMENT_LIST = "liquipedia-tournament-list"
WIKI_STAGE = "liquipedia-stage"
WIKI_MATCH = "liquipedia-match"
STATS_DRAFT = "dotabuff-draft"
API_DRAFT = "opendota-draft"
API_PLAYER = "opendota-player"


def stable_id(*parts: ColumnOrName) -> Column:
    """SHA-1 hex of the cleaned parts joined by '|'; a NULL or empty part is the empty string.

    The same natural key always gives the same id, across runs and machines.
    """
    cleaned = [F.coalesce(clean_text(p), F.lit("")) for p in parts]
    return F.sha1(F.concat_ws("|", *cleaned))


def bool_text(c: ColumnOrName) -> Column:
    """Booleans as 'True' / 'False' inside id recipes; NULL stays NULL."""
    col = _col(c)
    return F.when(col, F.lit("True")).when(~col, F.lit("False"))
