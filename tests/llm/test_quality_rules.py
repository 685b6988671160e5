"""Learned quality rules: counts against a plain-Python reading, rules against held-out rows. All texts are made up."""

import random
import re

import numpy as np
import pytest

from lanehouse.llm import quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    found, triples, repeated, seen, repeats = re.findall(WORD, text), {}, set(), set(), 0
    for i in range(len(found) - 2):
        triples.setdefault(tuple(found[i:i + 3]), []).append(i)
    for at in triples.values():
        if len(at) > 1:
            repeated |= {i + k for i in at for k in range(3)}
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeats += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(repeated)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    pick = lambda n, words: " ".join(rng.choices(words, k=n))
    out = [pick(rng.randint(0, 90), ["a", "bé", "c|", "<d>", "漢字", "A"]) for _ in range(80)]
    out += ["\n".join(rng.choices(["one line", "one line ", "", " ", "\r", "two"], k=9)) for _ in range(40)]
    return [*out, None, "", "  \n ", "a b c", "x\x00y z", "a b\n", "a b c a b", pick(60_000, ["long", "text", "of", "words", "x%"])]


def test_counts_equal_a_plain_reading(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in quality_rules.judged(docs, [], []).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_counts(text or "")
        assert tuple(got[i][c] for c in quality_rules.COUNTS[:5]) == want, repr(text)[:80]
        assert got[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and got[i]["kept"] == (not got[i]["base_failed"])


def sample(rng, n):
    """Good prose, and bad documents full of symbols, or with one of two harmful words in several forms."""
    rows, plain = [], ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    for i in range(n):
        w, kind = rng.choices(plain, k=rng.randint(60, 150)), rng.choice("gggsh")
        for at in rng.sample(range(60), 12 if kind == "s" else 2):
            w[at] = {"g": w[at], "s": w[at] + "%%$", "h": rng.choice(["nastyword", "nastywords", "Spiteful"])}[kind]
        rows.append((i, " ".join(w), int(kind != "g")))
    return rows


def test_rules_hold_on_other_documents(spark):
    rng = random.Random(1)
    docs = lambda n: spark.createDataFrame(sample(rng, n), "doc_id long, text string, bad int").cache()
    known, other = docs(900), docs(500)
    telling, rules = quality_rules.fit_from(spark, known.drop("bad"), known.select("doc_id", "bad"))
    assert telling == ["nasty", "spite"] and 2 <= len(rules) <= 4
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judged(other, telling, rules).collect()}
    truth = {r["doc_id"]: not r["bad"] for r in other.collect()}
    assert sum(got[i] == truth[i] for i in truth) >= 0.98 * len(truth)


def test_first_rule_that_holds_is_named(spark):
    at = lambda *c: tuple(quality_rules.Condition(*x) for x in c)
    rules = [at(("symbols_per_word", True, 0.5), ("digits", False, 0.1)), at(("symbols_per_word", True, 0.25))]
    table = spark.createDataFrame([(4, 2, 8, 0), (4, 2, 8, 4), (4, 0, 8, 0), (0, 0, 0, 0)], "n_words int, n_symbols int, word_chars int, n_digits int")
    assert [r[0] for r in table.select(quality_rules.first_rule(rules)).collect()] == [1, 2, None, None]
    assert str(rules[0][0]) == "symbols_per_word >= 0.5"


def test_nothing_is_learned_without_labels_or_from_noise(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert quality_rules.fit_from(spark, docs, spark.createDataFrame([], "doc_id long, bad int")) == ([], [])
    assert quality_rules.judged(docs.where("false"), [], []).count() == 0
    rng = np.random.default_rng(0)
    assert quality_rules.learn_rules({"digits": rng.random(600)}, rng.random(600) < 0.3) == []
