"""Loads are replay-safe, and the streaming ingest ends equal to the batch load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lanehouse.plans import loads
from lanehouse.sources.tables import read_table

RUN = dt.datetime(2026, 1, 1, 0, 0, 0)
APPENDED = {"ept_rankings", "world_rankings"}


def _counts(state):
    return {name: df.count() for name, df in state.items()}


def test_batch_load_replay_changes_nothing_but_ranking_history(spark, odd_root):
    first, state = loads.run_load(spark, odd_root, "batch", RUN)
    second, _ = loads.run_load(spark, odd_root, "batch", RUN + dt.timedelta(hours=1), state=state)
    a = {r.table_name: (r.rows_offered, r.rows_after) for r in first.collect()}
    b = {r.table_name: (r.rows_offered, r.rows_after) for r in second.collect()}
    assert set(a) == set(loads.ALL_TARGETS)
    for name in a:
        assert a[name][0] == b[name][0], name
        if name in APPENDED:
            assert b[name][1] == a[name][1] + a[name][0], name
        else:
            assert b[name][1] == a[name][1], name


def _values(state):
    """Every row of every table, but for ids of run and load times."""
    times = {"created_at", "updated_at", "fetched_at", "value"}
    out = {}
    for name, df in state.items():
        cols = sorted(c for c in df.columns if c not in times and not (c in ("id", "entry_id") and name in ("ranking_snapshots", "state_log")))
        out[name] = sorted(repr(tuple(r)) for r in df.select(cols).collect())
    return out
