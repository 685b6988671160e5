"""Spelling variants against all pairs of words; the words are made up for the test."""

import random
from collections import Counter

import pytest

from lanehouse.llm import spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(occurrences):
    count = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= 7 and n >= 2}
    near = {w: [x for x in count if one_letter_apart(w, x)] for w in count}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-count[x], x), default=None)
        if best and count[best] >= 10 * count[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), count[w], len(near[w]), count.get(form.get(w))) for w in count}


@pytest.fixture(scope="module")
def occurrences():
    rng = random.Random(5)
    known = ["".join(rng.choices("abcé", k=rng.randint(6, 12))) for _ in range(60)]
    out = [w for w in known for _ in range(rng.choice([1, 2, 30, 400]))]
    for _ in range(900):
        w = rng.choice(known)
        i = rng.randrange(len(w))
        out += [rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abcé") + w[i:], w[:i] + rng.choice("abcé") + w[i + 1:]])] * rng.choice([1, 2, 3, 25])
    chain = ["abcabcab", "abcabcabd", "abcabcabde", "abcabcabdef"]
    return [*out, *(w for i, w in enumerate(chain) for _ in range(2 * 10**i)), None, "", "short", "ab" * 3000, "ab" * 3000, "ab" * 3000 + "c", "ab" * 3000 + "c"]


def test_forms_equal_all_pairs(spark, occurrences):
    words = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    got = spelling.spelling_forms(spark, words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(occurrences)
    assert ("abcabcab", "abcabcabd", "abcabcabdef", 2) in {r[:4] for r in rows}
    assert spelling.spelling_forms(spark, words.where("false")).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Words, ÉTÉSÉTÉS foo-barbarbar x1234567y naïvely"), (2, None), (3, ""), (4, "ABCDEFG漢abcdefg")], "doc_id long, text string")
    got = [tuple(r) for r in spelling.document_words(docs).collect()]
    assert got == [(1, "ÉtÉsÉtÉs"), (1, "barbarbar"), (1, "naïvely"), (4, "abcdefg"), (4, "abcdefg")]
