"""Small inputs for cases that are easy to lose: long link chains, repeated keys, line breaks, undated labels."""

import datetime as dt

from pyspark.sql import functions as F

from lanehouse.functions.text import page_series_format
from lanehouse.plans.crawl import next_frontier, reachable_pages
from lanehouse.plans.stats import distinct_teams
from lanehouse.session import prepare
from lanehouse.sources.payloads import intake_payloads

LINK = "url string, src_url string, source string, kind string, depth int"


def test_every_page_of_a_long_pagination_chain_is_reached(spark):
    page = lambda i: f"https://s.example/matches?page={i}"
    links = [(page(0), None, "stats", "listing", 0)] + [(page(i + 1), page(i), "stats", "listing", 0) for i in range(12)]
    found = {r["url"]: r["depth"] for r in reachable_pages(spark, spark.createDataFrame(links, LINK)).collect()}
    assert found == {page(i): 0 for i in range(13)}


def test_frontier_ranks_across_parts(spark):
    links = spark.createDataFrame([(f"u{i:03d}", None, "wiki", "team", i % 3) for i in range(90)], LINK)
    pages = spark.createDataFrame([("wiki", "u000")], "source string, url string")
    rows = next_frontier(links, pages, 40).orderBy("rank").collect()
    expected = sorted((i % 3, f"u{i:03d}") for i in range(1, 90))[:40]
    assert [(r["depth"], r["url"]) for r in rows] == expected
    assert [r["rank"] for r in rows] == list(range(1, 41))


def test_a_body_with_a_repeated_key_is_valid(spark):
    prepare(spark)
    body = '{"match_id": 1, "a": 1, "a": 2}'
    df = spark.createDataFrame([(1, "api", "matches/1", body, dt.datetime(2026, 1, 1))],
                               "payload_id long, source string, endpoint string, body string, fetched_at timestamp")
    assert intake_payloads(df).first()["reject_reason"] is None


def test_one_team_linked_by_two_names_counts_once(spark):
    links = [(3, "Foxes", "7"), (1, "Lunar Foxes", "7"), (5, "Bears", "8")]
    df = spark.createDataFrame([(links,)], "l array<struct<node_id:int,text:string,team:string>>")
    assert df.select(distinct_teams(F.col("l"))).first()[0] == ["Lunar Foxes", "Bears"]


def test_page_series_format(spark):
    df = spark.createDataFrame([(0, "Semi Bo3 now"), (1, "best of 5"), (2, "Bo4"), (3, "Bob 3")], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(page_series_format("t")).collect()] == ["Bo3", "Bo5", None, None]
