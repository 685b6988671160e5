"""Ranked search against scoring every document; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from lanehouse.llm import search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    n_docs, every = len(counts), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n_docs // every
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i * 7 % 901, text(rng.choice([1, 5, 40, 200]))) for i in range(600)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, "..."), (2003, "É, w1-W2 漢字"), (2004, text(30_000)), (None, text(9))]
    items = [(i, text(rng.choice([1, 3, 12, 60]))) for i in range(25)] + [(90, None), (91, "!"), (92, "unknown"), (93, "É 漢字 W2"), (94, docs[0][1])]
    return docs, items


@pytest.mark.parametrize("block, cells, k", [(400_000, 1 << 24, 10), (1500, 1 << 10, 3)])
def test_ranks_equal_scoring_every_document(spark, tables, monkeypatch, block, cells, k):
    monkeypatch.setattr(search, "BLOCK_CHARS", block)
    monkeypatch.setattr(search, "TABLE_CELLS", cells)
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string, rank int") for name, rows in
                   (("doc_id", [(*r, 0) for r in tables[0]]), ("item_id", [(*r, 0) for r in tables[1]])))
    got = [tuple(r) for r in search.best_documents(spark, docs, items, k).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(*tables, k)


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0], "doc_id long, text string"), spark.createDataFrame(tables[1], "item_id long, text string")
    assert search.best_documents(spark, docs.where("false"), items).count() == 0
    assert search.best_documents(spark, docs, items.where("false")).count() == 0


def test_reading_stops_when_the_rest_cannot_rank():
    """One document holds a rare term; documents that hold only the common one are not all looked up."""
    np = search.np
    n = 20_000
    starts = np.r_[0, 2, np.arange(3, n + 2)]
    held = np.r_[0, 1, np.ones(n - 1, int)]
    lists = search.ImpactLists(np.arange(n), np.arange(n) % 50 + 1, starts, held, np.ones(n + 1, int), np.array([9000, 10]), n, 25 * n)
    looked_up = []
    place = lists.place

    class Watched:
        def __getitem__(self, at):
            looked_up.append(len(at[0]))
            return place[at]

    lists.place = Watched()
    scores, docs = lists.best(np.array([0, 1]), 1, np.zeros(0, int), np.zeros(0, int))
    assert docs.tolist() == [0] and sum(looked_up) < 100
