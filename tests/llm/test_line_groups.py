import random

import numpy as np

import corpus_pipeline
from lanehouse.llm import line_groups


def test_near_copies_are_connected_by_fewer_links_than_lines():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
    copies = [" ".join([*words[:i % 60], f"x{i}", *words[i % 60 + 1:]]) for i in range(300)]
    others = ["".join(rng.choices("mnopqrst ", k=300)) for _ in range(50)]
    links = line_groups.linked_lines(np.zeros(350, np.int64), copies + others, 0.8)
    assert len(links) == 299
    assert {x for link in links for x in link} == set(range(300))


def test_unique_lines_of_the_pipeline_need_no_python_in_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one line of text"), (2, "One line of text\nand another"), (3, None)], "doc_id long, text string")
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.delattr(type(docs), name)
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.unique_lines(spark, docs, "").collect()}
    assert kept == {1: "one line of text", 2: "and another", 3: None}
