"""Finds benchmark passages inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.session import prepare

#: Words of one compared window.
WINDOW_WORDS = 13
#: A document is contaminated when benchmark windows cover at least one in so many of its words.
MIN_HIT_SHARE = 20
#: log2 of the bits of the scan filter; its size never depends on the data.
FILTER_BITS = 18
#: Benchmark windows that may be broadcast; a larger benchmark is joined by shuffle.
BROADCAST_WINDOWS = 500_000

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; texts that are all ASCII take the fast built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def normal_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters. A null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def _slot(*words: Column) -> Column:
    return F.xxhash64(*words).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window, parts, length, items``: each distinct window with the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    windows = items.select("item_id", "length", F.explode(F.expr(
        "transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length))")).alias("parts"))
    return (windows.groupBy("parts", "length").agg(F.collect_set("item_id").alias("items"))
            .select(F.array_join("parts", " ").alias("window"), "parts", "length", "items"))


def _scan_filter(windows: DataFrame) -> Column:
    """A bitmap of the windows' words and word pairs as a literal array of 64-bit parts, of fixed size."""
    seen = windows.select(F.explode(F.transform("parts", lambda w, i: F.struct(
        _slot(w).alias("one"), _slot(w, F.get("parts", i + 1)).alias("two")))).alias("s"))
    slots = seen.select(F.explode(F.array("s.one", "s.two")).alias("slot"))
    rows = (slots.groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).collect())
    filled = {r["at"]: r["bits"] for r in rows}
    text = ",".join(str(filled.get(i, 0)) for i in range(1 << (FILTER_BITS - 6)))
    return F.split(F.lit(text), ",").cast("array<bigint>")


def _suspects(length: int, bits: Column) -> Column:
    """Windows of ``words`` whose words pass the filter: start, length and text, or null.

    Word pairs are tried every third word, so nearly every window is left after the first.
    """
    word = lambda i: F.get("words", i)
    known = lambda slot: F.getbit(F.get(bits, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    def test(w: Column, i: Column) -> Column:
        passes = known(_slot(w)) if length == 1 else known(_slot(w, word(i + 1)))
        for k in range(3, length - 1, 3):
            passes = passes & known(_slot(word(i + k), word(i + k + 1)))
        return F.when((i + length <= F.size("words")) & passes, F.struct(
            (i + 1).alias("start"), F.lit(length).alias("length"),
            F.concat_ws(" ", *[word(i + k) for k in range(length)]).alias("window")))

    return F.filter(F.transform("words", test), lambda s: s.isNotNull())


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with the words covered by benchmark windows and the items they come from.

    Windows of every document are hashed in place and looked up in a fixed-size bitmap of the
    benchmark's windows; only suspects leave the row, as text, and are verified by an exact join with
    the broadcast window set. Nothing else of a document is shuffled.

    Returns ``key`` (doc_id and text hash), ``doc_id, n_words, spans`` (merged word ranges),
    ``n_hit, items`` (sorted ids as text) and ``contaminated``. A null or empty text has no words and
    no hits; equal rows give one result; items without words or id are never listed; an empty
    benchmark contaminates nothing. Other columns are ignored.
    """
    windows = benchmark_windows(benchmark).cache()
    try:
        count = windows.count()
        lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
        bits = _scan_filter(windows)
    finally:
        windows.unpersist()
    known = windows.select("window", "length", "items")
    if count <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"),
                        normal_words(F.col("text")).alias("words"))
    suspects = (F.concat(*[_suspects(n, bits) for n in lengths]) if lengths else
                F.expr("cast(array() as array<struct<start:int,length:int,window:string>>)"))
    found = (keyed.select("key", F.size("words").alias("n_words"), suspects.alias("suspects"))
             .select("key", "n_words", F.explode_outer("suspects").alias("s")).select("key", "n_words", "s.*")
             .join(known, ["window", "length"], "left").groupBy("key")
             .agg(F.first("n_words").alias("n_words"),
                  F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "length"))).alias("pieces"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    merged = F.expr("""aggregate(array_sort(pieces), cast(array() as array<struct<first:int,last:int>>), (done, p) ->
        if(size(done) > 0 and p.start <= element_at(done, -1).last + 1,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
                  'last', greatest(element_at(done, -1).last, p.start + p.length - 1)))),
           concat(done, array(named_struct('first', p.start, 'last', p.start + p.length - 1)))))""")
    found = found.select("key", "n_words", "items", merged.alias("spans"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)")
    return (found.select("key", "key.doc_id", F.col("n_words").cast("long").alias("n_words"), "spans", hit.alias("n_hit"), "items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * MIN_HIT_SHARE >= F.col("n_words"))))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the contaminated documents; every column and every other row stays as it was."""
    bad = contamination(docs, benchmark).where("contaminated").select("key").distinct()
    keyed = docs.withColumn("_row_key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    return keyed.join(bad, keyed["_row_key"] == bad["key"], "left_anti").drop("_row_key")


def benchmark_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether it must go."""
    prepare(spark)
    found = contamination(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
