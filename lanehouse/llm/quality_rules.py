"""Readable quality rules learned from labelled documents: an ordered list of threshold conditions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lanehouse.llm.bytehash import ASCII_LOWER, RangeHasher, mix, row_chunks, text_buffer, words
from lanehouse.session import checkpointed, prepare

#: Labelled documents the rules are learned from, drawn by a hash of their id.
TRAIN_DOCS = 6000
#: Share of the documents a rule drops that must be bad, among documents it was not grown on.
MIN_PRECISION = 0.97
#: Bad documents it must find among those.
MIN_HITS = 8
MAX_RULES, MAX_CONDITIONS = 12, 4
#: Divisions of the rows tried for a rule before the list ends.
TRIES = 5
#: Letters that make the stem of a word, so that endings and compounds count as the word.
STEM = 5
#: A stem tells of bad documents when it stands before this many different words, and before as many as this share
#: of the bad documents, and when this share of those pairs is found in bad documents only.
TELLING_CONTEXTS, TELLING_SPREAD, TELLING_SHARE = 10, 0.02, 0.95
MIN_WORDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals",
          "n_digits", "n_telling_words")
#: What conditions can test, as expressions over the counts.
RATIOS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "telling_words": "n_telling_words",
}

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
IN_LINE = np.arange(256) != 10
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes of the plain words that stems are taken from.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[48:58] = PLAIN[65:91] = PLAIN[97:123] = PLAIN[128:] = True
PLAIN_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def _first_seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it is the first of its value, and whether its value occurs again."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    first, again = np.ones(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    first[order[1:]] = ~same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return first, again


def text_counts(data: np.ndarray, ends: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text; ``telling`` are the sorted hashes of telling stems."""
    rows = len(ends) - 1
    filled = np.diff(ends) > 0
    per_byte = lambda mask: np.add.reduceat(np.r_[mask, False].astype(np.int64), ends[:-1]) * filled
    per_item = lambda row, mask: np.bincount(row[mask], minlength=rows)
    inside = IN_WORD[data]
    hasher = RangeHasher(data)

    start, end, row = words(data, ends, IN_WORD)
    in_row = mix(row.astype(np.uint64) + np.uint64(1))
    word = hasher.ranges(start, end)
    new_word, _ = _first_seen(word ^ in_row)
    repeated = np.zeros(len(word), dtype=bool)
    if len(word) > 2:
        at = np.flatnonzero(row[:-2] == row[2:])
        _, again = _first_seen(mix(word[at] + mix(word[at + 1] + mix(word[at + 2] + in_row[at]))))
        for k in range(3):
            repeated[at[again] + k] = True

    line, line_end, line_row = words(data, ends, IN_LINE)
    seen = np.r_[0, np.cumsum(inside)]
    worded = seen[line_end] > seen[line]
    line, line_end, line_row = line[worded], line_end[worded], line_row[worded]
    new_line, _ = _first_seen(hasher.ranges(line, line_end) ^ mix(line_row.astype(np.uint64) + np.uint64(1)))

    told = np.zeros(rows, dtype=np.int64)
    if len(telling):
        lowered = ASCII_LOWER[data]
        start, end, plain_row = words(lowered, ends, PLAIN)
        letters = np.r_[np.flatnonzero((lowered & 0xC0) != 0x80), np.full(STEM, len(lowered))]
        stem_end = np.minimum(letters[np.searchsorted(letters, start) + STEM], end)
        plain = RangeHasher(lowered).ranges(start, stem_end)
        at = np.minimum(np.searchsorted(telling, plain), len(telling) - 1)
        told = per_item(plain_row, telling[at] == plain)
    return np.stack([
        np.bincount(row, minlength=rows), per_byte(inside & ((data & 0xC0) != 0x80)), per_byte(IS_SYMBOL[data]),
        per_item(line_row, ~new_line), per_item(row, repeated), np.bincount(line_row, minlength=rows), per_item(row, new_word),
        per_byte((data >= 65) & (data <= 90)), per_byte((data >= 48) & (data <= 57)), told], axis=1)


def with_counts(docs: DataFrame, telling: list[str]) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``COUNTS``; a null text counts as an empty one."""
    data, ends = text_buffer(pa.array(telling, pa.large_string()))
    known = np.unique(RangeHasher(data).ranges(ends[:-1], ends[1:]))
    names = [c for c in docs.columns if c != "text"]
    at, others = docs.columns.index("text"), [docs.columns.index(c) for c in names]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_buffer(batch.column(at))
            parts = [text_counts(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a], known) for a, b in row_chunks(ends)]
            out = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *parts]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), *(pa.array(c) for c in out.T)], names=[*names, *COUNTS])

    return docs.mapInArrow(count, StructType([*docs.select(*names).schema, *(StructField(c, LongType()) for c in COUNTS)]))


def telling_stems(labelled: DataFrame) -> list[str]:
    """Beginnings of words that stand in bad documents only, before many different words.

    ``labelled`` has ``text, bad``. Counting the words that follow, not documents, keeps words out that
    only copies of one bad document share.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = labelled.select("bad", F.regexp_extract_all(lowered, F.lit(PLAIN_WORD), F.lit(0)).alias("w"))
    pairs = plain.select("bad", F.explode(F.arrays_zip(F.col("w").alias("word"), F.expr("slice(w, 2, size(w))").alias("next"))).alias("p"))
    contexts = pairs.groupBy(F.substring("p.word", 1, STEM).alias("stem"), F.col("p.next").alias("next")).agg(F.min("bad").alias("bad"))
    least = max(TELLING_CONTEXTS, TELLING_SPREAD * labelled.where("bad = 1").count())
    found = contexts.groupBy("stem").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    return sorted(r["stem"] for r in found.where((F.col("n") >= least) & (F.col("bad") >= TELLING_SHARE * F.col("n"))).collect())


@dataclass(frozen=True)
class Condition:
    """``name`` is at least, or else below, ``threshold``."""

    name: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.name] >= self.threshold) == self.at_least

    def column(self) -> Column:
        ratio = F.expr(RATIOS[self.name])
        return ratio >= self.threshold if self.at_least else ratio < self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(lambda left, c: left[c.holds({c.name: table[c.name][left]})], rule, rows)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition of greatest information gain until only bad rows are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and len(rows) and not bad[rows].all():
        before, best = np.log2(max(bad[rows].mean(), 1e-9)), (1e-9, None)
        for name, values in table.items():
            order = rows[np.argsort(values[rows], kind="stable")]
            v, hits = values[order], np.r_[0, np.cumsum(bad[order])]
            cut = np.flatnonzero(v[1:] > v[:-1]) + 1
            for at_least in (True, False):
                held = len(v) - cut if at_least else cut
                caught = hits[-1] - hits[cut] if at_least else hits[cut]
                gain = caught * (np.log2(np.maximum(caught, 1e-9) / np.maximum(held, 1)) - before)
                if len(cut) and gain.max() > best[0]:
                    k = cut[gain.argmax()]
                    best = gain.max(), Condition(name, at_least, float((v[k - 1] + v[k]) / 2))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = _covers(rule[-1:], table, rows)
    return rule


def _plain(rule: Rule) -> Rule:
    """Without conditions that a later, stricter one on the same ratio covers."""
    return tuple({(c.name, c.at_least): c for c in rule}.values())


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 7) -> list[Rule]:
    """Rules for bad rows by sequential covering: each is grown on two thirds of the rows that are left,
    pruned on the others, and its rows are taken out before the next one. The list ends where the rules
    grown on several divisions of the rows err too often on those they were not grown on."""
    rng, rows, rules, tries = np.random.default_rng(seed), np.arange(len(bad)), [], 0
    bad = bad.astype(bool)
    while len(rules) < MAX_RULES and tries < TRIES and bad[rows].any():
        drawn = rng.permutation(rows)
        grown = _grow(table, bad, drawn[len(drawn) // 3:])
        best = (0.0, ())
        for n in range(1, len(grown) + 1):
            hit = bad[_covers(grown[:n], table, drawn[:len(drawn) // 3])]
            worth = (hit.sum() + 1) / (len(hit) + 2) if hit.sum() >= MIN_HITS and hit.mean() >= MIN_PRECISION else 0.0
            if worth > best[0]:
                best = worth, grown[:n]
        tries = 0 if best[1] else tries + 1
        if not best[1]:
            continue
        rules.append(_plain(best[1]))
        rows = np.setdiff1d(rows, _covers(best[1], table, rows))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that holds; null where none does."""
    found = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), F.lit(i)).otherwise(found)
    return found


def fit_from(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[Rule]]:
    """Telling stems and rules from about ``TRAIN_DOCS`` whole labelled documents.

    ``labels`` has ``doc_id, bad`` (0 or 1), once per document. Without labels there are no rules.
    """
    n = labels.count()
    drawn = labels.where(F.pmod(F.xxhash64(F.lit("rules"), "doc_id"), F.lit(1_000_000)) < int(min(1.0, TRAIN_DOCS / max(n, 1)) * 1_000_000))
    sample = checkpointed(spark, docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled-documents")
    telling = telling_stems(sample)
    ratios = [F.expr(e).cast("double").alias(name) for name, e in RATIOS.items()]
    table = with_counts(sample, telling).where(f"n_words >= {MIN_WORDS}").orderBy("doc_id").select("bad", *ratios).toPandas()
    return telling, learn_rules({name: table[name].to_numpy() for name in RATIOS}, table["bad"].to_numpy())


def judged(docs: DataFrame, telling: list[str], rules: list[Rule]) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``rule`` and ``kept`` for every row of ``docs``.

    Texts under ``MIN_WORDS`` words, null and empty ones among them, fail the base check, as do those
    with more than half their words in repeated three-word sequences; the first rule that holds drops others.
    """
    counted = with_counts(docs.select("doc_id", "text"), telling)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def rule_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules learned from the labelled documents, applied to every document; low quality and harmful text are bad."""
    prepare(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = (spark.read.parquet(f"{root}/labels.parquet").where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.max(F.expr("if(quality = 0 or toxic = 1, 1, 0)")).alias("bad")))
    return judged(docs, *fit_from(spark, docs, labels))
