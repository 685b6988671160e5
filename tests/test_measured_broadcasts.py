"""Loads broadcast only tables that a shuffle has shown to be small, and leave the session as it was."""

from lanehouse.plans import loads

SETTING = "spark.sql.autoBroadcastJoinThreshold"


def test_load_broadcasts_by_measured_size(spark, root, monkeypatch):
    seen, before = [], spark.conf.get(SETTING)
    monkeypatch.setattr(loads, "apply_loads", lambda spark, *_: seen.append(spark.conf.get(SETTING)) or [])
    loads.run_load(spark, root, "feed")
    assert seen == ["-1"]
    assert spark.conf.get(SETTING) == before


def test_partial_load_broadcasts_by_measured_size(spark, root, monkeypatch):
    seen, load, before = [], loads.load_feed, spark.conf.get(SETTING)
    monkeypatch.setattr(loads, "load_feed", lambda spark, *a, **b: seen.append(spark.conf.get(SETTING)) or load(spark, *a, **b))
    loads.feed_partial_load(spark, root, "rankings")
    assert seen == ["-1"]
    assert spark.conf.get(SETTING) == before
