"""Links documents whose sets of word n-grams overlap, exactly, by partitioning the universe of n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.llm.bytehash import ASCII_LOWER, RangeHasher, mix, row_chunks, text_buffer, words
from lanehouse.llm.components import components
from lanehouse.session import checkpointed, prepare

SHINGLE_WORDS = 4
MIN_SIMILARITY = Fraction(85, 100)
#: 64-bit parts of the parity sketch that rules out pairs before their texts are compared.
SKETCH_PARTS = 16
#: Signatures that one task sorts at a time, and sets of one class that it compares at a time.
BUCKET_SIGNATURES, CLASS_SETS = 2_000_000, 2048
#: How likely two loosely similar sets are to agree on one n-gram; steers the cost estimate only.
AGREEMENT = 0.5

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
FIRST = np.uint64(0x8BB84B93962EACC9)


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text with fewer words has one, without words none."""
    for a, b in row_chunks(ends):
        part = ASCII_LOWER[data[ends[a]:ends[b]]]
        start, end, row = words(part, ends[a:b + 1] - ends[a], IS_WORD)
        hashes = RangeHasher(part).ranges(start, end)
        grams = np.full(max(len(hashes) - size + 1, 0), FIRST)
        for k in range(size):
            grams = mix(grams + hashes[k:k + len(grams)])
        edges = np.searchsorted(row, np.arange(b - a + 1))
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first >= size:
                yield np.unique(grams[first:last - size + 1])
            elif last > first:
                whole = np.array([FIRST + np.uint64(last - first)])
                for h in hashes[first:last]:
                    whole = mix(whole + h)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


class SizeBands:
    """How sets of each size band are cut into segments.

    A set meets only sets of its own and the next band. Linked sets whose smaller one is in a band differ
    in at most ``differences`` n-grams. Segments are compared for equality or, where the cost estimate
    says so, up to one n-gram; the allowances add up so that linked sets agree on one segment at least.
    """

    def __init__(self, similarity: Fraction, per_band: float = 1000.0):
        self.similarity, self.per_band, self.edges, self.plans = similarity, per_band, [1], {}

    def band(self, size: int) -> int:
        while self.edges[-1] <= size:
            self.edges.append(math.floor(Fraction(self.edges[-1]) / self.similarity) + 1)
        return int(np.searchsorted(self.edges, size, side="right")) - 1

    def plan(self, band: int) -> tuple[int, int, int]:
        """Segments, how many of them allow one difference, and how many may be empty in both sets."""
        if band not in self.plans:
            largest = self.edges[band + 1] - 1
            differences = math.floor(largest * (1 - self.similarity) / self.similarity)
            options = []
            for loose in range(0, (differences + 1) // 2 + 1) if differences < 12 else (0,):
                segments = max(1, differences + 1 - loose)
                grams = largest / segments
                writes = segments + loose * grams
                meets = self.per_band * ((segments - loose) * AGREEMENT**grams + loose * (grams + 1) * AGREEMENT**(2 * grams))
                options.append((writes + meets, segments, loose))
            _, segments, loose = min(options)
            empty = segments * math.exp(-largest / segments)
            spare = math.ceil(empty + 3 * math.sqrt(empty)) if segments > 1 and not loose else 0
            self.plans[band] = segments + spare, loose, spare
        return self.plans[band]

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of the segments of one set, for its own band and the one below."""
        out = []
        sums = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(mix(grams + FIRST), out=sums[1:])
        top = self.band(len(grams))
        for band in range(max(0, top - 1), top + 1):
            segments, loose, spare = self.plan(band)
            limits = (np.arange(1, segments, dtype=np.float64) * (2.0**64 / segments)).astype(np.uint64)
            edges = np.r_[0, np.searchsorted(grams, limits), len(grams)]
            totals = sums[edges[1:]] - sums[edges[:-1]]
            place = np.arange(segments, dtype=np.uint64) + np.uint64(band << 32)
            full = edges[1:] > edges[:-1]
            use = full if segments - full.sum() <= spare else np.ones(segments, bool)
            out.append(mix(totals[use] + mix(place[use])))
            if loose:
                one = np.arange(edges[loose])
                segment = np.searchsorted(edges, one, side="right") - 1
                out += [mix(totals[segment] - mix(grams[one] + FIRST) + mix(place[segment])), mix(totals[:loose] + mix(place[:loose]))]
        return np.unique(np.concatenate(out))


def _sketch(grams: np.ndarray) -> np.ndarray:
    """One parity bit for each class of n-grams: sets differ in at least as many n-grams as sketches in bits."""
    spots = np.bincount((mix(grams) >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_PARTS), minlength=64 * SKETCH_PARTS) % 2
    return np.packbits(spots.astype(np.uint8)).view(np.int64)


def _profiles(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, checks, sketches = [], [], [], []
            for grams in shingle_sets(*text_buffer(batch.column(1))):
                sizes.append(len(grams))
                prints.append(int(mix(grams).sum(dtype=np.uint64).view(np.int64)))
                checks.append(int(mix(grams ^ FIRST).sum(dtype=np.uint64).view(np.int64)))
                sketches.append(_sketch(grams))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                                              pa.array(checks, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                                             names=["doc_id", "n", "print", "check", "sketch"])

    return docs.mapInArrow(measure, "doc_id long, n long, print long, check long, sketch array<long>")


def _signature_blocks(docs: DataFrame, bands: SizeBands, buckets: int) -> DataFrame:
    """Signatures of all sets with their set's print, packed by bucket."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        owners: list[int] = []
        size = 0

        def flush() -> pa.RecordBatch:
            counts = [len(h) for h in held]
            every = np.concatenate(held)
            bucket = (every >> np.uint64(32)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            owner = np.repeat(np.arange(len(held), dtype=np.uint32), counts)[order]
            low, names = every[order].astype(np.uint32), np.array(owners, np.int64)
            found, first = np.unique(bucket[order], return_index=True)
            rows = []
            for k, a, b in zip(found, first, np.r_[first[1:], len(low)]):
                there, local = np.unique(owner[a:b], return_inverse=True)
                steps = np.diff(local, prepend=0).astype(np.uint8)
                rows.append((int(k), low[a:b].tobytes(), steps.tobytes(), names[there].tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))],
                                              names=["bucket", "low", "steps", "owners"])

        seen: set[int] = set()
        for batch in batches:
            for grams in shingle_sets(*text_buffer(batch.column(0))):
                name = int(mix(grams).sum(dtype=np.uint64).view(np.int64))
                if len(grams) and name not in seen:
                    seen.add(name)
                    held.append(bands.signatures(grams))
                    owners.append(name)
                    size += len(held[-1])
                    if size >= BUCKET_SIGNATURES:
                        yield flush()
                        held, owners, size, seen = [], [], 0, set()
        if held:
            yield flush()

    return docs.select("text").mapInArrow(sign, "bucket long, low binary, steps binary, owners binary")


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a signature: ``class``, the set and the class's least set."""
    bucket, lows, names = None, [], []

    def close() -> pa.RecordBatch:
        low, name = np.concatenate(lows), np.concatenate(names)
        order = np.lexsort((name, low))
        low, name = low[order], name[order]
        fresh = np.r_[True, (low[1:] != low[:-1]) | (name[1:] != name[:-1])]
        low, name = low[fresh], name[fresh]
        heads = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        size = np.diff(np.r_[heads, len(low)])
        keep = np.repeat(size > 1, size)
        label = mix(low.astype(np.uint64) + np.uint64(bucket << 32)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(label[keep]), pa.array(name[keep]), pa.array(np.repeat(name[heads], size)[keep]),
                                           pa.array(np.repeat(size, size)[keep].astype(np.int64))], names=["class", "print", "hub", "members"])

    for batch in batches:
        for k, low, steps, owners in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if lows and k != bucket:
                yield close()
                lows, names = [], []
            bucket = k
            lows.append(np.frombuffer(low, np.uint32))
            names.append(np.frombuffer(owners, np.int64)[np.cumsum(np.frombuffer(steps, np.uint8), dtype=np.int64)])
    if lows:
        yield close()


def _may_link(similarity: Fraction) -> Column:
    """False only for pairs whose sizes or sketches prove that they do not link."""
    top, bottom = similarity.numerator, similarity.denominator
    apart = F.expr("aggregate(zip_with(a_sketch, b_sketch, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    return ((F.least("a_n", "b_n") * bottom >= F.greatest("a_n", "b_n") * top)
            & (apart * (bottom + top) <= (F.col("a_n") + F.col("b_n")) * (bottom - top)))


def _verified(texts: DataFrame, pairs: DataFrame, similarity: Fraction) -> DataFrame:
    """Those of the ``a, b`` document pairs whose sets link, by comparing whole sets."""
    top, bottom = similarity.numerator, similarity.denominator

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [len(x) > 0 and bottom * (both := len(np.intersect1d(x, y, assume_unique=True))) >= top * (len(x) + len(y) - both)
                    for x, y in zip(shingle_sets(*text_buffer(batch.column(2))), shingle_sets(*text_buffer(batch.column(3))))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs.join(texts, pairs["a"] == texts["key"]).select("a", "b", F.col("text").alias("a_text"))
    both = left.join(texts, left["b"] == texts["key"]).select("a", "b", "a_text", F.col("text").alias("b_text"))
    return both.mapInArrow(compare, "a long, b long")


def _rest_of_classes(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs of the same class but different components that may link, compared block by block."""
    ratio = float((1 - similarity) / (1 + similarity))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in batch.column(0).to_pylist():
                ids, parts, sizes = (np.array([c[k] for c in cells]) for k in ("doc_id", "component", "n"))
                sketch, side = np.array([c["sketch"] for c in cells], np.int64).view(np.uint64), np.array([c["side"] for c in cells])
                left, right = [], []
                for i in range(len(ids)):
                    apart = np.bitwise_count(sketch[i] ^ sketch).sum(axis=1)
                    hit = (parts != parts[i]) & (ids > ids[i]) & (apart <= ratio * (sizes + sizes[i]) + 1e-6) & (
                        (side != side[i]) | (side.min() == side.max()))
                    hit &= np.minimum(sizes, sizes[i]) >= float(similarity) * np.maximum(sizes, sizes[i]) - 1e-6
                    left.append(ids[hit])
                    right.append(np.full(hit.sum(), ids[i]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left), pa.int64()), pa.array(np.concatenate(right), pa.int64())], names=["a", "b"])

    split = members.withColumn("parts", F.ceil(F.col("members") / CLASS_SETS)).withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    cells = (split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("class", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
             .agg(F.collect_list(F.struct("doc_id", "component", "n", "sketch", "side")).alias("cells")))
    return cells.select("cells").mapInArrow(compare, "a long, b long").distinct()


def linked_documents(spark: SparkSession, docs: DataFrame, similarity: Fraction = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``doc_id, text``.

    Documents link when the sets of their 4-word shingles have a Jaccard similarity of at least
    ``similarity``. Documents with equal sets are one node. Every node signs the segments of its set, and
    nodes that share a signature form a class. First every node is compared with the least node of each
    of its classes; then only nodes of a class that are still in different components, in blocks of
    bounded size. No pair is listed within a group of copies that is already connected, and none is left
    out. Sketches rule out pairs before whole texts are compared. Null texts, texts without words and rows
    without an id link with nothing.
    """
    docs = docs.select("doc_id", "text")
    profiles = checkpointed(spark, _profiles(docs), "set-profiles")
    groups = checkpointed(spark, profiles.where("n > 0 and doc_id is not null").groupBy("print", "check", "n").agg(
        F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch")), "sets")
    total = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("sets")).first()
    buckets = max(8, math.ceil(0.4 * total["n"] / BUCKET_SIGNATURES * 2))
    blocks = _signature_blocks(docs, SizeBands(similarity, total["sets"] / 40), buckets)
    shared = checkpointed(spark, blocks.repartition(F.col("bucket")).sortWithinPartitions("bucket")
                          .mapInArrow(_classes, "class long, print long, hub long, members long"), "set-classes")
    nodes = groups.select("print", F.col("first_id").alias("doc_id"), "n", "sketch")
    side = lambda s, key: nodes.select(F.col("print").alias(key), *(F.col(c).alias(f"{s}_{c}") for c in ("doc_id", "n", "sketch")))
    stars = (shared.where("print <> hub").select("print", "hub").distinct().join(side("a", "print"), "print").join(side("b", "hub"), "hub")
             .where(_may_link(similarity)).select(F.greatest("a_doc_id", "b_doc_id").alias("a"), F.least("a_doc_id", "b_doc_id").alias("b"))
             .where("a <> b").distinct())
    # The same shuffled copy of the texts serves every comparison.
    texts = docs.select(F.coalesce("doc_id", F.lit(-1).cast("long")).alias("key"), "text")
    first = checkpointed(spark, _verified(texts, stars, similarity), "set-links")
    parts = components(spark, first)
    # Classes with the same least set are compared as one, so that a pair is not found once for each class.
    joint = shared.where("members > 2").select(F.col("hub").alias("class"), "print").distinct()
    placed = (joint.join(joint.groupBy("class").agg(F.count(F.lit(1)).alias("members")), "class")
              .join(nodes, "print").join(parts, F.col("doc_id") == F.col("node"), "left")
              .select("class", "members", "doc_id", F.coalesce("component", "doc_id").alias("component"), "n", "sketch"))
    mixed = placed.groupBy("class").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("class")
    rest = checkpointed(spark, _rest_of_classes(placed.join(mixed, "class"), similarity), "set-pairs")
    second = checkpointed(spark, _verified(texts, rest.join(stars, ["a", "b"], "left_anti"), similarity), "set-links")
    whole = components(spark, first.union(second))
    heads = groups.join(whole, F.col("first_id") == F.col("node"), "left").select("print", "check", "n", F.coalesce("component", "first_id").alias("component_id"))
    return (profiles.join(heads, ["print", "check", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every group of linked documents.

    Rows without an id stay; all columns stay as they were.
    """
    gone = linked_documents(spark, docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def linked_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word sequences."""
    prepare(spark)
    return linked_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
