"""Text-collection operators against plain-Python versions, on small rows made up for the tests."""

import hashlib
import io
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanehouse.llm import (components, decontamination, embeddings, jaccard_join, language, mixing,
                           personal_data, quality, repeats, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Documents with copies, near copies, shared passages, odd characters, empty and long texts."""
    rng = random.Random(3)
    shared, out = prose(rng, 40), []
    for i in range(60):
        t = prose(rng, rng.choice([3, 30, 120]))
        out.append(t if i % 4 else f"{t} {shared}\n{prose(rng, 12)}")
    base = prose(rng, 150).split()
    for i in range(12):
        near = list(base)
        for _ in range(i // 2):
            near[rng.randrange(150)] = f"new{i}"
        out.append(" ".join(near))
    return [*out, out[0], out[0], None, "", "   ", "éàü ñandú 漢字", "a\x00b", "one", prose(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 + 1, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (None, 3)]
    rows = components.components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 140)}


def test_contamination(spark):
    item, short = [f"w{i}" for i in range(20)], "Alpha beta"
    bench = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, "..."), (None, " ".join(item[:13]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x " + "-".join(item[2:16]).upper()), (2, "alpha, BETA " + "y " * 60), (3, "alpha gamma"), (4, None), (5, ""),
                                  (None, " ".join(item))], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination.contamination(docs, bench).collect()}
    assert got == {1: (15, 14, ["1"], True), 2: (62, 2, ["2"], False), 3: (2, 0, [], False), 4: (0, 0, [], False), 5: (0, 0, [], False), None: (20, 20, ["1"], True)}
    assert {r["doc_id"] for r in decontamination.without_contaminated(docs, bench).collect()} == {2, 3, 4, 5}
    assert decontamination.contamination(docs, bench.where("false")).where("n_hit > 0").count() == 0


def test_jaccard_join_equals_all_pairs(spark, docs, texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low))
        sets[i * 3 + 1] = {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[i] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.linked_documents(spark, docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeated_passages_equal_all_windows(spark, docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, w in enumerate(own):
            if w in seen:
                gone[k:k + 50] = True
        seen.update(own)
        want[i * 3 + 1] = bytes(np.frombuffer(data, np.uint8)[~gone])
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeated_passages(spark, docs).collect()}
    assert got == want


def test_crowded_anchors_are_not_sorted_in_one_task(spark, monkeypatch):
    """A short line that all documents share, between texts of their own and some shared ones."""
    rng, resolve, limit = random.Random(6), repeats._resolve, 4

    def bounded(batches):
        batches = list(batches)
        anchors = [a for b in batches for a in b.column(0).to_pylist()]
        assert all(anchors.count(a) <= limit for a in set(anchors))
        yield from resolve(iter(batches))

    monkeypatch.setattr(repeats, "SORTED_CONTEXTS", limit)
    monkeypatch.setattr(repeats, "_resolve", bounded)
    ends = [prose(rng, 12) for _ in range(8)]
    texts = [f"{prose(rng, 12)}\nall rights reserved by the owners\n{rng.choice(ends)} {i}" for i in range(60)]
    docs = spark.createDataFrame([(i * 3 + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    test_repeated_passages_equal_all_windows(spark, docs, texts)


def test_repeated_passages_are_not_stored_between_steps(spark, monkeypatch):
    """Pairs of texts made up for the test share their second half; what is written in between stays below the texts' size."""
    rng, stored, write = random.Random(7), [], repeats.checkpointed

    def measured(spark, df, purpose):
        out = write(spark, df, purpose)
        stored.extend(os.path.getsize(f.removeprefix("file://")) for f in out.inputFiles())
        return out

    monkeypatch.setattr(repeats, "checkpointed", measured)
    halves = [prose(rng, 400) for _ in range(150)]
    texts = [f"{prose(rng, 400)} {halves[i % 150]}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = repeats.without_repeated_passages(spark, docs).where("size(removed) > 0").count()
    assert removed >= 150 and sum(stored) < sum(map(len, texts))


def test_shared_anchors_take_no_row_for_each_text_and_bucket(spark, monkeypatch):
    rng = random.Random(8)
    shared = prose(rng, 400)
    texts = spark.createDataFrame([(i, f"{shared} {i}") for i in range(200)], "print long, text string")
    monkeypatch.setattr(repeats, "TEXT_GROUPS", 4)
    packed = repeats._shared_anchors(repeats._anchor_blocks(texts, 16), 10**6)
    assert packed.count() <= 4 * 16
    found = packed.repartition("texts").sortWithinPartitions("texts").select("texts", "prints", "counts", "places").mapInArrow(repeats._places_by_text, "print long, places binary")
    assert sorted(r["print"] for r in found.collect()) == list(range(200))


def test_a_context_gives_one_range_however_many_texts_its_passages_come_from():
    middle = b"sixteen bytes on"
    contexts = [bytes(65 + i for i in range(34)) + middle + bytes(97 + i % 26 for i in range(34))]
    contexts += [b"#" * n + contexts[0][n:] for n in range(1, 30)]
    rows = pa.RecordBatch.from_arrays([pa.array([1] * 30), pa.array(range(30, 0, -1)), pa.array([0] * 30), pa.array([34] * 30, pa.int32()), pa.array(contexts, pa.binary())],
                                      names=["anchor", "doc_id", "start", "inner", "context"])
    ranges = [r for b in repeats._resolve(iter([rows])) for r in zip(*(c.to_pylist() for c in b.columns))]
    assert sorted(ranges) == [(30 - n, n + 1, 84) for n in range(28, -1, -1)]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(4, 8))
    rows = [(i, (centre[i % 4] + rng.normal(size=8) * 0.25).tolist(), i % 2) for i in range(120)]
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, rows[0][1], 0), (204, rows[0][1], None), (205, [1.0], 1)]
    got = {r[0]: r[1:] for r in embeddings.near_duplicate_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    used = rows + [odd[3]]
    unit = np.array([v for _, v, _ in used]) / np.linalg.norm([v for _, v, _ in used], axis=1, keepdims=True)
    label = np.array([x for _, _, x in used])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.array([i for i, _, _ in used])
    for _ in used:
        root = np.minimum(root, np.where(near, root, 10**6).min(axis=1))
    assert {i: got[i][:2] for i, _, _ in used} == {i: (int(n), int(r)) for (i, _, _), n, r in zip(used, near.sum(axis=1), root)}
    assert all(got[i] == (0, i, True) for i in (200, 201, 202, 204, 205))


def test_mix_meets_targets():
    cells = np.random.default_rng(2).random((4, 3, 2)) * 1000
    targets = [np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.25, 0.25]), np.array([0.7, 0.3])]
    fitted = mixing.rake(cells, targets)
    for axis, t in enumerate(targets):
        assert np.allclose(fitted.sum(axis=tuple(i for i in range(3) if i != axis)), t)
    kept = mixing.inclusion(cells, fitted) * cells
    assert np.allclose(kept / kept.sum(), fitted)
    assert np.isclose((mixing.inclusion(cells, fitted, 0.5) * cells).sum(), cells.sum() / 2)


def test_one_odd_document_hardly_changes_the_mix(spark):
    text = "word " * 100
    rows = [(i, text, f"s{min(i % 10, 5)}", "en" if i % 3 else "de") for i in range(6000)]
    kept = []
    for extra in ([], [(6000, "word", "s1", "rare")]):
        docs = spark.createDataFrame(rows + extra, "doc_id long, text string, source string, lang string")
        got = mixing.mix_to_targets(docs, {"source": F.col("source"), "language": F.col("lang")}).collect()
        assert all(r["keep_probability"] > 0.999 for r in got if r["lang"] == "rare") and len({r["lang"] for r in got}) == 2 + len(extra)
        kept.append(len(got))
    assert kept[0] > 4500 and abs(kept[1] - kept[0]) < 60


def test_mix_of_odd_rows(spark, docs):
    assert mixing.mix_to_targets(docs.where("false"), mixing.standard_marginals()).count() == 0
    rows = mixing.mix_to_targets(docs, {"source": F.col("source")}, {"source": {"s0": 1.0}}).collect()
    assert rows and {r["source"] for r in rows} == {"s0"}


def test_language_of_mixed_text(spark):
    rng = random.Random(9)
    say = {"xx": lambda n: prose(rng, n, "abcde"), "yy": lambda n: prose(rng, n, "mnopq")}
    rows = [(i, say[k](60), k) for i, k in enumerate(["xx", "yy"] * 40)]
    model = language.fit_from(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, say["xx"](30) + " " + say["yy"](10)), (2, say["yy"](700)), (3, None), (4, "12 34!"), (5, "")], "score long, text string")
    got = [(r["lang_pred"], r["score"]) for r in language.identify(asked.withColumnRenamed("score", "doc_id"), model).orderBy("doc_id").collect()]
    assert [x for x, _ in got] == ["xx", "yy", "und", "und", "und"]
    assert 0.65 < got[0][1] < 0.85 and got[1][1] > 0.95 and [x for _, x in got[2:]] == [0, 0, 0]


def test_personal_data_spans():
    text = "é a.b@c.example.org, 10.0.0.255 or 10.0.0.256, 4111 1111 1111 1111, +49 (30) 123-4567; 4111111111111112"
    assert [(k, text[a:b]) for k, a, b in personal_data.fixed_formats(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert personal_data.redact("x a@b.c y", personal_data.fixed_formats("x a@b.c y")) == "x [email] y"
    assert personal_data.fit([]).threshold == {}


def test_languages_with_short_or_unspaced_texts():
    rng = random.Random(10)
    say = {"long": lambda: prose(rng, 60, "abcde"), "other": lambda: prose(rng, 60, "mnopq"), "short": lambda: prose(rng, 4, "uvwxyz"),
           "han": lambda: "".join(rng.choices("的一是不了人我在有他这为之大来以个中上们", k=40)), "thai": lambda: "".join(rng.choices("กขคงจชดตนบปมยรลวสหอ", k=40))}
    labels = [k for k in say for _ in range(40)]
    model = language.fit([say[k]() for k in labels], labels)
    for k in say:
        found, _ = model.label_words(*language.text_buffer(language.pa.array([say[k]()], language.pa.large_string())))
        assert model.languages[found.sum(axis=0).argmax()] == k


def test_many_languages_fit_in_little_memory():
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    labels = [f"l{i % 32}" for i in range(32 * 60)]
    texts = [prose(rng, 300, letters[int(x[1:]) % 20:][:5] + letters[int(x[1:]) // 2]) for x in labels]
    tracemalloc.start()
    model = language.fit(texts, labels, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.languages) == 32 and peak < 500e6


def test_disguised_personal_data_is_found():
    """All names, addresses and numbers are made up for the test."""
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    known = lambda: f"({digits(3)}) {digits(3)}-{digits(4)} {prose(rng, 9)} +1 ({digits(3)}) {digits(3)}-{digits(4)} {prose(rng, 9)} {prose(rng, 1)}.{prose(rng, 1)}@{prose(rng, 1)}.example {prose(rng, 5)}"
    model = personal_data.fit([known() for _ in range(400)])
    for kind, value in [("phone", "(555) 123-4567"), ("phone", "555-987-6543"), ("email", "jo.doe [at] host [dot] com"), ("email", "mia(at)mail.example")]:
        text = f"{prose(rng, 6)} {value} {prose(rng, 6)}"
        sure, found = personal_data.find(text, model)
        assert not sure and [(k, text[a:b]) for k, a, b in found] == [(kind, value)]
    for value in ("ISBN 978-3-16-148410-0", "2023-01-05 12:30", "order 123456789", "10 11 12 13 14 15", "a1234567890b", "1.250.000"):
        assert personal_data.find(f"{prose(rng, 6)} {value} {prose(rng, 6)}", model)[1] == [], value


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>" + "word " * 50 + str(i % 30) for i in range(90)] + [None, "", "small", "small", "é" * 60]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h.example/é/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}"
    written = warc.write_archives(warc.archive_records(pages), folder)
    names = spark.createDataFrame(written.collect(), written.schema)
    rows = {r["page_id"]: r for r in warc.read_archives(names, folder).collect()}
    first = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        original = first.setdefault(data, i) if len(data) >= 100 else i
        assert rows[i]["payload_digest"] == hashlib.sha256(data).hexdigest() and rows[i]["payload_bytes"] == len(data)
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        assert bytes(rows[i]["payload"]) == (data if original == i else b"")
        assert rows[i]["url"] == (None if i == 3 else f"http://h.example/é/{i}")


def test_damaged_records_are_refused():
    record = warc.record_bytes(1, "u", "response", None, b"body", hashlib.sha256(b"body").hexdigest())
    assert warc.parse_record(record)[1] == b"body"
    for bad in (record[:-1], record.replace(b"body", b"bodY"), b"junk"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(warc.zstandard.ZstdCompressor().compress(record)[:-3])))


def test_sparse_sites_shrink_to_the_global_rate(spark):
    rows = [("big", "a", i % 10 > 0) for i in range(500)] + [("bad", "b", i % 10 == 0) for i in range(500)] + [("tiny", None, False)]
    df = spark.createDataFrame([(s, t, int(g)) for s, t, g in rows], "site string, section string, good int")
    got = {r["site"]: r["section_rate"] for r in quality.site_rates(df).collect()}
    assert got["big"] > 0.85 and got["bad"] < 0.15 and 0.1 < got["tiny"] < 0.5


def test_quality_of_unlabelled_and_empty_documents(spark, docs):
    site = docs.select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    got = quality.quality_scores(site, spark.createDataFrame([], "doc_id long, good int, harmful int")).collect()
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)


def test_stages_keep_columns_with_clashing_names(spark):
    """A column may have a name that a stage uses itself; documents that lose all their text go."""
    rows = [(1, "these are words of a text\n\nand more of them", "en", 7), (2, "these are words of a text\n\n", "en", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    kept = dict(corpus_pipeline.STAGES)["known language"](spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"]: r["score"] for r in kept.collect()} == {1: 7, 2: 8}
    assert [r["doc_id"] for r in dict(corpus_pipeline.STAGES)["unique lines"](spark, docs, "").collect()] == [1]


def test_every_stage_returns_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, "never seen words " * 5)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns[:5] == docs.columns, name
        assert got.count() <= docs.count(), name
