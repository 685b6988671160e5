"""Spelling variants of a collection's words, each with the common word it most likely stands for."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.session import checkpointed

LETTER = r"[A-Za-z\x{C0}-\x{FF}]"
MIN_LETTERS, MIN_COUNT = 7, 2
#: A near word that is this many times as frequent is the form a word stands for.
FORM_RATIO = 10
#: Parts of the letter vector. One changed letter changes at most two entries, so one of three parts is equal.
PARTS = 3
#: Pieces of the text, one of which holds the change.
PIECES = 3


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of at least ``MIN_LETTERS`` letters in ``docs``; only A-Z are lower-cased."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{MIN_LETTERS},}}"), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def signatures(words: DataFrame) -> DataFrame:
    """``key, word, n, shorter``: two words that differ by one letter share a key.

    A word's letters form a binary vector with an entry for the k-th occurrence of each letter, cut into
    ``PARTS`` by letter. Near words have vectors at a distance of two at most, so one part is equal. As
    many words are made of the same letters, the key also holds the text around the piece with the
    change. Pieces are cut by the length of the longer word; ``shorter`` marks keys for a word with one
    letter more: their vectors differ in one entry, so such keys need all parts but one.
    """
    part = f"array_join(array_sort(filter(letters, c -> pmod(crc32(c), {PARTS}) = {{}})), '')"
    cut = (words.withColumn("letters", F.split("word", ""))
           .select("word", "n", F.length("word").alias("size"), F.array(*(F.expr(part.format(i)) for i in range(PARTS))).alias("parts")))
    pieces = F.expr(f"explode(flatten(transform(array(0, 1), m -> transform(sequence(0, {PIECES - 1}), i -> "
                    f"named_struct('more', m, 'from', int((size + m) * i div {PIECES}), 'left', int(size + m - (size + m) * (i + 1) div {PIECES}))))))")
    around = (cut.select("word", "n", "size", "parts", pieces.alias("p"))
              .select("word", "n", "parts", (F.col("p.more") == 1).alias("shorter"),
                      F.expr("xxhash64(size + p.more, p.from, substring(word, 1, p.from), right(word, p.left))").alias("text")))
    used = F.expr(f"if(shorter, slice(parts, 1, {PARTS - 1}), parts)")
    return (around.select("word", "n", "shorter", "text", F.posexplode(used).alias("i", "part"))
            .select(F.xxhash64("text", "i", "part").alias("key"), "word", "n", "shorter"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for each ordered pair of ``words`` that differ by one letter added, left out or replaced."""
    keyed = signatures(words)
    one = keyed.where("not shorter").select("key", "word", "n")
    two = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), "shorter")
    # Keys outgrow the words they are made from, so neither side is a small one.
    found = (one.join(two.hint("merge"), "key").where("(shorter or word < near) and levenshtein(word, near, 1) = 1")
             .groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n")))
    both = F.expr("inline(array(struct(word, n, near, near_n), struct(near as word, near_n as n, word as near, n as near_n)))")
    return found.select(both)


def _roots(spark: SparkSession, forms: DataFrame, longest: int) -> DataFrame:
    """``word, root`` for each row of ``forms``, whose chains have ``longest`` steps at most; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(spark, roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_forms(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of ``words``, which has one row per occurrence.

    Words of fewer than ``MIN_LETTERS`` letters, those seen less than ``MIN_COUNT`` times and nulls are left
    out. ``form`` is the most frequent near word (of equal ones, the first in code-point order) if it is
    ``FORM_RATIO`` times as frequent as the word, else null. ``root`` is where following forms ends, the
    word itself if it has none.
    """
    # The length is tested on what is counted, not on every occurrence.
    counted = words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max(F.length("word")).alias("size"))
    counted = checkpointed(spark, counted.where((F.col("size") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)).drop("size"), "word-counts")
    best = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    formed = checkpointed(spark, counted.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "word-forms")
    top = formed.agg(F.max("n")).first()[0] or 1
    roots = _roots(spark, formed.where("form is not null"), int(math.log(max(top / MIN_COUNT, 1), FORM_RATIO)) + 1)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
