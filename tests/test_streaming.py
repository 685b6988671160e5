"""Streams stop and restart from their checkpoint and end equal to the batch rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from lanehouse.sources.tables import read_table
from lanehouse.streaming import unique_pages


def _land(table, folder, parts):
    """Split a landed table into ``parts`` files by fetch time, as if they arrived one by one."""
    rows = table.sort_by([("fetched_at", "ascending")])
    n = rows.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return paths


def _once_per_horizon(table, horizon):
    last, passed = {}, set()
    for r in sorted(table.to_pylist(), key=lambda r: (r["fetched_at"], r["page_id"])):
        seen = last.get(r["url"])
        if seen is None or r["fetched_at"] - seen >= horizon:
            passed.add(r["page_id"])
            last[r["url"]] = r["fetched_at"]
    return passed


def test_unique_pages_resume_after_restart(spark, root):
    table = pq.read_table(os.path.join(root, "web_pages.parquet"))
    work = tempfile.mkdtemp(prefix="unique-pages-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    parts = _land(table, staging, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    horizon = dt.timedelta(days=1)
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    unique_pages.run_unique_pages(spark, landing, out, ckpt, horizon, max_files=1)
    first = {r.page_id for r in spark.read.parquet(out).collect()}
    os.link(parts[2], os.path.join(landing, os.path.basename(parts[2])))
    unique_pages.run_unique_pages(spark, landing, out, ckpt, horizon, max_files=1)
    rows = spark.read.parquet(out).collect()
    got = [r.page_id for r in rows]
    assert len(got) == len(set(got)), "a page was passed twice after the restart"
    assert first <= set(got)
    assert set(got) == _once_per_horizon(table, horizon)
