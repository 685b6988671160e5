"""Removes passages that already occur in an earlier document, to the byte."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.llm.bytehash import RangeHasher, text_buffer
from lanehouse.session import checkpointed, prepare

#: Bytes of the shortest passage that counts as repeated, and of the anchors that find it.
PASSAGE, ANCHOR = 50, 16
#: Anchors in reach of one passage.
REACH = PASSAGE - ANCHOR + 1
#: Bytes that anchors are sought in at a time; as a mask it keeps the place of one.
PART_BYTES = (1 << 18) - 1
#: Anchors that one task sorts at a time, and the most contexts of one anchor that it sorts together, equal
#: ones once. The passages of an anchor with more contexts are dealt over all tasks.
BUCKET_ANCHORS, SORTED_CONTEXTS = 4_000_000, 100_000
#: Contexts of several anchors that are sorted together.
TOGETHER = 20_000
#: Groups of texts that the places of shared anchors are packed by.
TEXT_GROUPS = 1024
#: Texts that are cut at a time.
CUT_ROWS = 1000


def anchors(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, place in its text and hash of the least 16-byte string of every 50-byte passage.

    Equal passages have the same anchor at the same place inside, so a passage that two texts share is
    found by its anchor. About one byte in eighteen is an anchor.
    """
    step = PART_BYTES - PASSAGE + 1
    for a in range(0, max(len(data) - PASSAGE + 1, 0), step):
        part = data[a:a + PART_BYTES]
        hashes = RangeHasher(part).windows(ANCHOR)
        key = (hashes & ~np.uint64(PART_BYTES)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH:
            key, width = np.minimum(key[:-width], key[width:]), 2 * width
        if width < REACH:
            key = np.minimum(key[:-(REACH - width)], key[REACH - width:])
        first = a + np.arange(len(key))
        row = np.searchsorted(ends, first, side="right") - 1
        inside = first + PASSAGE <= ends[row + 1]
        at = np.unique((key[inside] & np.uint64(PART_BYTES)).astype(np.int64))
        row = np.searchsorted(ends, a + at, side="right") - 1
        yield row, a + at - ends[row], hashes[at]


def _planes(places: np.ndarray) -> bytes:
    """Places as 32-bit numbers, their first bytes together, then their second ones: high bytes are mostly zero and pack well."""
    return places.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _anchor_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """All anchors of ``print, text`` rows, packed by bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, place, hashes in anchors(*text_buffer(batch.column(1))):
                bucket = (hashes >> np.uint64(32)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                rows = []
                for k, a, b in zip(found, first, np.r_[first[1:], len(order)]):
                    mine = order[a:b]
                    there, local = np.unique(row[mine], return_inverse=True)
                    rows.append((int(k), hashes[mine].astype(np.uint32).tobytes(), _planes(place[mine]),
                                 np.diff(local, prepend=0).astype(np.uint8).tobytes(), ids[there].astype(np.int64).tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 4))],
                                                     names=["bucket", "low", "place", "steps", "owners"])

    return docs.mapInArrow(pack, "bucket long, low binary, place binary, steps binary, owners binary")


def _shared_anchors(blocks: DataFrame, limit: int) -> DataFrame:
    """The places of anchors that another text has too, packed by groups of texts.

    Places of crowded anchors, which occur more than ``limit`` times, come in rows of their own. There are
    at most two rows for each group and bucket, however many texts there are.
    """

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def close() -> pa.RecordBatch:
            low, place, owner = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(low, kind="stable")
            low, place, owner = low[order], place[order], owner[order]
            heads = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
            size = np.diff(np.r_[heads, len(low)])
            shared = np.repeat(np.minimum.reduceat(owner, heads) < np.maximum.reduceat(owner, heads), size)
            crowded = np.repeat(size > limit, size)
            rows = []
            for kind in (False, True):
                mine = np.flatnonzero(shared & (crowded == kind))
                mine = mine[np.lexsort((owner[mine], owner[mine] % TEXT_GROUPS))]
                if not len(mine):
                    continue
                names, spots = owner[mine], place[mine]
                first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
                count, names = np.diff(np.r_[first, len(mine)]), names[first]
                group = names % TEXT_GROUPS
                edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                rows += [(int(group[a]), names[a:b].tobytes(), count[a:b].astype(np.uint32).tobytes(), _planes(spots[first[a]:first[b] if b < len(first) else None]), kind)
                         for a, b in zip(edges, np.r_[edges[1:], len(names)])]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), *[pa.binary()] * 3, pa.bool_()))],
                                              names=["texts", "prints", "counts", "places", "crowded"])

        for batch in batches:
            for k, low, place, steps, owners in zip(*(c.to_pylist() for c in batch.columns)):
                if held and k != bucket:
                    yield close()
                    held = []
                bucket = k
                owner = np.frombuffer(owners, np.int64)[np.cumsum(np.frombuffer(steps, np.uint8), dtype=np.int64)]
                held.append((np.frombuffer(low, np.uint32), _places(place), owner))
        if held:
            yield close()

    return (blocks.repartition(F.col("bucket")).sortWithinPartitions("bucket")
            .mapInArrow(share, "texts long, prints binary, counts binary, places binary, crowded boolean"))


def _places_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text with all its places, from packed ones that come sorted by group."""
    group, held = None, []

    def close() -> pa.RecordBatch:
        owner, place = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        return pa.RecordBatch.from_arrays([pa.array(owner[first]), pa.array([_planes(p) for p in np.split(place, first[1:])], pa.binary())], names=["print", "places"])

    for batch in batches:
        for k, prints, counts, places in zip(*(c.to_pylist() for c in batch.columns)):
            if held and k != group:
                yield close()
                held = []
            group = k
            held.append((np.repeat(np.frombuffer(prints, np.int64), np.frombuffer(counts, np.uint32)), _places(places)))
    if held:
        yield close()


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each shared anchor that passages through it can cover."""
    for batch in batches:
        held, count = [], 0

        def close() -> pa.RecordBatch:
            owner, start, at = (np.concatenate(c) for c in list(zip(*held))[:3])
            return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(start), pa.array((at - start).astype(np.int32)), pa.array([c for h in held for c in h[3]], pa.binary())],
                                              names=["doc_id", "start", "inner", "context"])

        for doc_id, places, text in zip(*batch.columns):
            data, at = text.as_buffer().to_pybytes(), np.unique(_places(places.as_py())).astype(np.int64)
            start = np.maximum(at - REACH + 1, 0)
            held.append((np.full(len(at), doc_id.as_py(), np.int64), start, at, [data[s:p + PASSAGE] for s, p in zip(start.tolist(), at.tolist())]))
            count += len(at)
            if count >= TOGETHER:
                yield close()
                held, count = [], 0
        if held:
            yield close()


def first_owners(contexts: list[bytes], inner: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the least owner of an equal passage: context, first start, last start, least owner.

    Equal passages have their anchor at the same place inside, so the passages that begin equally far before
    it are sorted together, which holds one passage of each context at a time. Runs come in the order of
    their contexts.
    """
    size = np.array([len(c) for c in contexts], np.int64)
    base = np.cumsum(size) - size
    data = np.frombuffer(b"".join(contexts), np.uint8)
    first = np.full((len(contexts), REACH), -1, np.int64)
    inside = np.zeros(first.shape, bool)
    for column in range(REACH if len(data) >= PASSAGE else 0):
        start = inner - (REACH - 1 - column)
        which = np.flatnonzero((start >= 0) & (start + PASSAGE <= size))
        if not len(which):
            continue
        passage = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[base[which] + start[which]].view(f"S{PASSAGE}").ravel()
        order = np.argsort(passage)
        ranked = passage[order]
        heads = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        first[which[order], column] = np.repeat(np.minimum.reduceat(owner[which][order], heads), np.diff(np.r_[heads, len(order)]))
        inside[which, column] = True
    turns = inside.copy()
    turns[:, 1:] &= ~inside[:, :-1] | (first[:, 1:] != first[:, :-1])
    context, column = np.nonzero(turns)
    low = inner[context] - (REACH - 1 - column)
    high = np.minimum(inner, size - PASSAGE)[context]
    goes_on = np.flatnonzero(context[1:] == context[:-1])
    high[goes_on] = low[goes_on + 1] - 1
    return context, low, high, first[context, column]


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of each text that an earlier one has too, from contexts that come sorted by anchor."""
    held: list[pa.RecordBatch] = []

    def close(table: pa.Table) -> pa.RecordBatch:
        doc, start, inner = (table[c].to_numpy() for c in ("doc_id", "start", "inner"))
        # Equal contexts are sorted once, with their least text.
        texts = table["context"].combine_chunks().dictionary_encode()
        code, same = np.unique(texts.indices.to_numpy().astype(np.int64) * PASSAGE + inner, return_inverse=True)
        owner = np.full(len(code), np.iinfo(np.int64).max)
        np.minimum.at(owner, same, doc)
        context, low, high, first = first_owners(texts.dictionary.take(pa.array(code // PASSAGE)).to_pylist(), code % PASSAGE, owner)
        begin = np.searchsorted(context, np.arange(len(code) + 1))
        runs = np.diff(begin)[same]
        row = np.repeat(np.arange(len(doc)), runs)
        run = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + begin[same][row]
        later = first[run] < doc[row]
        row, run = row[later], run[later]
        # Passages through one anchor overlap, so those of a context cover one range.
        begin = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][:len(row)])
        end = np.r_[begin[1:], len(row)][:len(begin)] - 1
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[row[begin]], start[row[begin]] + low[run[begin]], start[row[end]] + high[run[end]] + PASSAGE)],
                                          names=["key", "a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield close(table.slice(0, whole))
                held = table.slice(whole).to_batches()
    if held:
        yield close(pa.Table.from_batches(held))


def _runs_by_passage(contexts: DataFrame) -> DataFrame:
    """``context_id, runs`` of distinct contexts, with one row for each passage: no task needs all contexts of an anchor."""
    low, high = F.greatest(F.lit(0), F.col("inner") + (ANCHOR - PASSAGE)), F.least("inner", F.octet_length("context") - PASSAGE)
    passages = (contexts.where(low <= high).select("context_id", "context", "owner", F.explode(F.sequence(low, high)).alias("at"))
                .select("context_id", "owner", "at", F.substring("context", F.col("at") + 1, F.lit(PASSAGE)).alias("passage")))
    least = passages.groupBy("passage").agg(F.min("owner").alias("first"))
    return (passages.join(least, "passage").groupBy("context_id")
            .agg(F.collect_list(F.struct(F.col("at").alias("low"), F.col("at").alias("high"), "first")).alias("runs")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the union of their spans, which come sorted."""
    for whole in batches:
        for batch in (whole.slice(i, CUT_ROWS) for i in range(0, len(whole), CUT_ROWS)):
            rows = []
            for doc_id, text, spans in zip(*batch.columns):
                data, merged = text.as_buffer().to_pybytes() if text.is_valid else b"", []
                if spans.is_valid and len(spans.values):
                    a, b = (spans.values.field(i).to_numpy() for i in range(2))
                    b = np.maximum.accumulate(b)
                    gap = a[1:] > b[:-1]
                    merged = list(zip(a[np.r_[True, gap]].tolist(), b[np.r_[gap, True]].tolist()))
                edges = [0, *(x for m in merged for x in m), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id.as_py(), len(data), [{"start": a, "end": b} for a, b in merged], kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             names=["doc_id", "n_bytes", "removed", "kept", "kept_sha256"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed`` (byte ranges), ``kept`` (bytes) and ``kept_sha256`` of ``doc_id, text``.

    A byte goes if it lies in a 50-byte passage that also starts in a document with a smaller id, judged
    on the whole input. Anchors shared by several documents are found first; only the bytes around them
    are sorted as suffixes, all surroundings of an anchor together. Passages around an
    anchor with very many surroundings are compared as rows instead. Null texts are empty. Rows without an id keep their text and take nothing from others.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null and text is not null")
    size = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(8, math.ceil(size / 18 / BUCKET_ANCHORS * 4))
    # Copies of a whole text are settled by their digest; only the first of them takes part below.
    marks = checkpointed(spark, named.select("doc_id", F.xxhash64("text").alias("print"), F.sha2("text", 256).alias("digest"),
                                             F.octet_length("text").cast("long").alias("size")), "text-digests")
    firsts = marks.groupBy("print", "digest").agg(F.min("doc_id").alias("first_id"))
    copies = (marks.join(firsts, ["print", "digest"]).where((F.col("doc_id") > F.col("first_id")) & (F.col("size") >= PASSAGE))
              .select(F.col("doc_id").alias("key"), F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b"))).alias("spans")))
    blocks = _anchor_blocks(named.select(F.xxhash64("text").alias("print"), "text"), buckets)
    shared = checkpointed(spark, _shared_anchors(blocks, SORTED_CONTEXTS), "shared-anchors")
    texts = docs.select(F.coalesce("doc_id", F.lit(-1).cast("long")).alias("key"), "doc_id", "text")

    def around(crowded: bool) -> DataFrame:
        wanted = (shared.where(F.col("crowded") == crowded).select("texts", "prints", "counts", "places").repartition("texts").sortWithinPartitions("texts")
                  .mapInArrow(_places_by_text, "print long, places binary"))
        return (wanted.join(firsts, "print").select(F.col("first_id").alias("key"), "places").join(texts, "key").select("doc_id", "places", "text")
                .mapInArrow(_contexts, "doc_id long, start long, inner int, context binary"))

    anchor = F.xxhash64(F.substring("context", F.col("inner") + 1, F.lit(ANCHOR))).alias("anchor")
    found = (around(False).select(anchor, "doc_id", "start", "inner", "context").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_resolve, "key long, a long, b long"))
    if not shared.where("crowded").isEmpty():
        many = around(True).withColumn("context_id", F.unhex(F.md5(F.concat("context", F.encode(F.col("inner").cast("string"), "utf-8")))))
        runs = _runs_by_passage(many.groupBy("context_id", "inner", "context").agg(F.min("doc_id").alias("owner")))
        found = found.union(many.select("context_id", "doc_id", "start").join(runs, "context_id")
                            .select("doc_id", "start", F.filter("runs", lambda r: r["first"] < F.col("doc_id")).alias("runs")).where("size(runs) > 0")
                            .select("doc_id", F.col("start") + F.array_min("runs.low"), F.col("start") + F.array_max("runs.high") + PASSAGE))
    spans = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("spans"))
    return (texts.join(spans.union(copies), "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary, kept_sha256 string"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what is left."""
    prepare(spark)
    found = without_repeated_passages(spark, spark.read.parquet(f"{root}/documents.parquet"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
