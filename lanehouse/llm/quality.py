"""Document quality from text evidence and from the record of the site a document comes from."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lanehouse.llm.bytehash import ASCII_LOWER, RangeHasher, row_chunks, text_buffer, words
from lanehouse.session import prepare

#: Labelled documents the text classifier is fitted on, and the characters read of each.
TRAIN_DOCS, TRAIN_CHARS = 6000, 10000
FEATURE_BITS = 18
#: Documents of the sample that must hold a word before it counts.
MIN_DOCS = 5
#: Standard deviations by which a word's documents must differ from the rest.
TELLING = 5.0
#: Documents that score below this are not kept.
KEEP_SCORE = 0.5
FORMS = 7

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_ALNUM = np.zeros(256, dtype=bool)
IS_ALNUM[48:58] = IS_ALNUM[65:91] = IS_ALNUM[97:123] = IS_ALNUM[128:] = True


def text_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word slots with their row, and ``FORMS`` figures about each text's form."""
    rows = len(ends) - 1
    size = np.maximum(np.diff(ends), 1)
    per_row = lambda mask: np.add.reduceat(np.r_[mask, False].astype(np.int64), ends[:-1]) * (np.diff(ends) > 0)
    lowered = ASCII_LOWER[data]
    start, end, row = words(lowered, ends, IS_ALNUM)
    word = RangeHasher(lowered).ranges(start, end)
    slot = (word >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    both = np.unique((row.astype(np.int64) << FEATURE_BITS) | slot)
    row_of, slot = both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)
    count = np.maximum(np.bincount(row, minlength=rows), 1)
    repeated = np.bincount(row[1:][(word[1:] == word[:-1]) & (row[1:] == row[:-1])], minlength=rows)
    upper = per_row((data >= 65) & (data <= 90))
    form = np.stack([upper / size * 4, per_row(~IS_ALNUM[data] & ~IS_SPACE[data]) / size * 8, per_row(data == 124) / size * 20,
                     repeated / count * 4, np.bincount(row_of, minlength=rows) / count, np.log1p(count) / 8,
                     size / count / 20], axis=1)
    return slot, row_of, np.clip(form, 0, 4)


@dataclass
class TextClassifier:
    """Two logistic models over the same features: good form, and harmful wording."""

    words: np.ndarray
    forms: np.ndarray
    bias: np.ndarray

    def predict(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability that a text is well formed and harmless."""
        slot, row, form = text_features(data, ends)
        scores = form @ self.forms + self.bias
        for j in range(2):
            scores[:, j] += np.bincount(row, self.words[slot, j], len(ends) - 1)
        good, harmful = (1 / (1 + np.exp(-np.clip(scores, -30, 30)))).T
        return good * (1 - harmful)


def fit(texts: list[str], good: np.ndarray, harmful: np.ndarray, rounds: int = 150) -> TextClassifier:
    data, ends = text_buffer(pa.array(texts, pa.large_string()))
    parts = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros((0, FORMS)))]
    for a, b in row_chunks(ends):
        slot, row, form = text_features(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
        parts.append((slot.astype(np.int32), (row + a).astype(np.int32), form))
    slot, row, form = (np.concatenate(c) for c in zip(*parts))
    held = np.bincount(slot, minlength=1 << FEATURE_BITS)
    model = TextClassifier(np.zeros((1 << FEATURE_BITS, 2), np.float32), np.zeros((FORMS, 2)), np.zeros(2))
    for j, truth in enumerate((good, harmful)):
        share = np.clip(truth.mean() if len(truth) else 0.5 - 0.5 * j, 0.01, 0.99)
        # Only words whose documents differ from the rest by more than chance.
        excess = np.bincount(slot, truth[row], 1 << FEATURE_BITS) - held * share
        telling = (held >= MIN_DOCS) & (np.abs(excess) > TELLING * np.sqrt(held * share * (1 - share)))
        mine, at = telling[slot], row[telling[slot]]
        used, word = np.unique(slot[mine], return_inverse=True)
        w, f, b = np.zeros(len(used)), np.zeros(FORMS), np.log(share / (1 - share))
        sw, sf, sb = np.full(len(used), 1e-8), np.full(FORMS, 1e-8), 1e-8
        for _ in range(rounds if len(truth) else 0):
            scores = np.clip(np.bincount(at, w[word], len(truth)) + form @ f + b, -30, 30)
            error = (truth - 1 / (1 + np.exp(-scores))) / len(truth)
            gw, gf, gb = np.bincount(word, error[at], len(used)) - 1e-6 * w, form.T @ error, error.sum()
            sw, sf, sb = sw + gw**2, sf + gf**2, sb + gb**2
            w, f, b = w + 0.3 * gw / np.sqrt(sw), f + 0.3 * gf / np.sqrt(sf), b + 0.1 * gb / np.sqrt(sb)
        model.words[used, j], model.forms[:, j], model.bias[j] = w, f, b
    return model


def fit_from(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """Fit on about ``TRAIN_DOCS`` of the labelled documents, chosen by a hash of their id."""
    n = labels.count()
    share = min(1.0, TRAIN_DOCS / max(n, 1))
    drawn = labels.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (docs.select("doc_id", F.substring("text", 1, TRAIN_CHARS).alias("text")).join(F.broadcast(drawn), "doc_id")
            .where("text is not null").orderBy("doc_id", "text").collect())
    return fit([r["text"] for r in rows], np.array([r["good"] for r in rows], float), np.array([r["harmful"] for r in rows], float))


def with_evidence(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``docs`` without its text, with ``evidence``: the classifier's probability that the text is good."""
    names = [c for c in docs.columns if c != "text"]
    at, others = docs.columns.index("text"), [docs.columns.index(c) for c in names]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_buffer(batch.column(at))
            out = np.zeros(len(batch))
            for a, b in row_chunks(ends):
                out[a:b] = model.predict(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), pa.array(out)],
                                             names=[*names, "evidence"])

    return docs.mapInArrow(predict, StructType([*docs.select(*names).schema, StructField("evidence", DoubleType())]))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def site_rates(labelled: DataFrame) -> DataFrame:
    """Shrunk good rates ``site_rate, section_rate`` of every ``site, section`` with labels, and the ``global_rate``.

    Sections shrink toward their site and sites toward the global rate. The strength of either prior is
    estimated from how much the groups' rates vary beyond chance (method of moments). All counts are
    combined aggregates; a site with most of the labels is no special case.
    """
    sections = labelled.groupBy("site", "section").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n"))
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    total = sites.agg(F.coalesce((F.sum("site_good") + 1) / (F.sum("site_n") + 2), F.lit(0.5)).alias("global_rate"))
    rate = total.first()["global_rate"]

    def strength(groups: DataFrame, good: str, n: str) -> float:
        r = groups.where(F.col(n) > 1).agg(F.sum(F.pow(F.col(good) / F.col(n) - rate, 2) * F.col(n)).alias("spread"),
                                           F.sum(n).alias("n"), F.count(F.lit(1)).alias("groups")).first()
        if not r["groups"]:
            return 100.0
        between = (r["spread"] - r["groups"] * rate * (1 - rate)) / r["n"]
        return float(np.clip(rate * (1 - rate) / max(between, 1e-9) - 1, 2.0, 1000.0))

    a, b = strength(sites, "site_good", "site_n"), strength(sections, "good", "n")
    sites = sites.withColumn("site_rate", (F.col("site_good") + a * rate) / (F.col("site_n") + a))
    return (sections.withColumnRenamed("site", "_site").join(sites, F.col("_site").eqNullSafe(F.col("site")))
            .select("site", "section", "site_rate", ((F.col("good") + b * F.col("site_rate")) / (F.col("n") + b)).alias("section_rate"),
                    F.lit(rate).alias("global_rate")))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, site, section, evidence, prior, score, kept`` for every row of ``docs``.

    ``docs`` has ``doc_id, text, site, section``; ``labels`` has ``doc_id, good, harmful`` (0 or 1), once
    per document. The score adds, in log odds, the text's evidence and how far the record of its section
    (else its site, else the whole collection) departs from the global rate. A null or empty text has no
    evidence of quality and scores 0. Null sites and sections are groups of their own.
    """
    labels = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(
        F.min("good").alias("good"), F.max(F.coalesce("harmful", F.lit(0))).alias("harmful"))
    model = fit_from(docs, labels)
    fine = F.col("good") * (1 - F.col("harmful"))
    rates = site_rates(docs.select("doc_id", "site", "section").join(labels, "doc_id").select("site", "section", fine.alias("good")))
    overall = rates.agg(F.coalesce(F.first("global_rate"), F.lit(0.5))).first()[0]
    by_site = rates.select(F.col("site").alias("_s"), "site_rate").distinct()
    by_section = rates.select(F.col("site").alias("_t"), F.col("section").alias("_u"), "section_rate")
    scored = with_evidence(docs.select("doc_id", "text", "site", "section", (F.length("text") > 0).alias("_filled")), model)
    scored = (scored.join(by_section, F.col("site").eqNullSafe(F.col("_t")) & F.col("section").eqNullSafe(F.col("_u")), "left")
              .join(by_site, F.col("site").eqNullSafe(F.col("_s")), "left")
              .withColumn("prior", F.coalesce("section_rate", "site_rate", F.lit(overall))))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("prior")) - _log_odds(F.lit(overall))
    score = F.when(F.col("_filled"), 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return scored.select("doc_id", "site", "section", "evidence", "prior", score.alias("score"), (score >= KEEP_SCORE).alias("kept"))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is the site, its language within the source the section."""
    prepare(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("good"), F.col("toxic").alias("harmful"))
    return quality_scores(docs, labels)
