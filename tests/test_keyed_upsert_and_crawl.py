"""Keyed upserts and link-graph reachability on small hand-built rows (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanehouse.operators.merge import upsert_by_key
from lanehouse.plans import crawl


def test_upsert_later_non_null_wins_and_replay_is_stable(spark):
    stored = spark.createDataFrame(
        [(1, "wiki", "a", "Old A", None), (2, "wiki", None, "No key", 5.0), (3, "stats", "a", "Other source", 1.0)],
        "id bigint, source string, source_id string, name string, rating double")
    incoming = spark.createDataFrame(
        [("wiki", "a", None, 7.0, 1), ("wiki", "a", "New A", None, 2), ("wiki", "b", "B", 2.0, 1),
         ("wiki", "b", None, 3.0, 2)],
        "source string, source_id string, name string, rating double, seq int").withColumn(
        "_order", F.struct("seq")).drop("seq")
    merged = upsert_by_key(stored, incoming, ["source", "source_id"], ["_order"])
    rows = {(r.source, r.source_id): (r.name, r.rating) for r in merged.collect()}
    assert rows == {("wiki", "a"): ("New A", 7.0), ("wiki", None): ("No key", 5.0),
                    ("stats", "a"): ("Other source", 1.0), ("wiki", "b"): ("B", 3.0)}
    again = upsert_by_key(merged, incoming, ["source", "source_id"], ["_order"])
    assert sorted(map(tuple, again.select("id", "source", "source_id", "name", "rating").collect()), key=repr) == \
        sorted(map(tuple, merged.select("id", "source", "source_id", "name", "rating").collect()), key=repr)


def test_reachability_keeps_depth_on_pagination_and_stops_at_limits(spark):
    links = spark.createDataFrame([
        ("https://s.test/list", None, "stats", "listing", 0),
        ("https://s.test/list?page=2", "https://s.test/list", "stats", "listing", 0),
        ("https://s.test/list?page=3", "https://s.test/list?page=2", "stats", "listing", 0),
        ("https://s.test/m/1", "https://s.test/list?page=3", "stats", "match", 1),
        ("https://s.test/list", "https://s.test/m/1", "stats", "listing", 2),
        ("https://w.test/a", None, "wiki", "portal", 0),
        ("https://w.test/b", "https://w.test/a", "wiki", "team", 1),
        ("https://w.test/c", "https://w.test/b", "wiki", "player", 2),
        ("https://w.test/d", "https://w.test/c", "wiki", "player", 3),
        ("https://f.test/x", None, "feed", "results", 1),
        ("https://f.test/y", "https://f.test/x", "feed", "results", 2),
    ], "url string, src_url string, source string, kind string, depth int")
    got = {(r.source, r.url): r.depth for r in crawl.reachable_pages(spark, links).collect()}
    assert got == {
        ("stats", "https://s.test/list"): 0, ("stats", "https://s.test/list?page=2"): 0,
        ("stats", "https://s.test/list?page=3"): 0, ("stats", "https://s.test/m/1"): 1,
        ("wiki", "https://w.test/a"): 0, ("wiki", "https://w.test/b"): 1, ("wiki", "https://w.test/c"): 2,
        ("feed", "https://f.test/x"): 1,
    }
