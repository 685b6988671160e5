"""Finds repeated lines in Arrow batches, with fewer links than lines however many near copies a line has.

The rules are those of ``lines.repeated_lines``, which needs no Python on the executors but makes a row for each
pair of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanehouse.llm.bytehash import mix
from lanehouse.llm.components import components
from lanehouse.llm.lines import MIN_SIMILARITY, OUTER_SPACE, SHINGLE_CHARS
from lanehouse.session import checkpointed

#: One least shingle is taken after flipping bits by each mask. Neighbouring ones (in a ring) form a band:
#: lines with a similarity of 0.8 share a band with more than 99.8 %.
MASKS = tuple(np.uint64(i * 0x9E3779B97F4A7C15 % 2**64) for i in range(10))
BANDS = [f"b{i}" for i in range(len(MASKS))]
#: 64-bit parts of the parity sketch that rules out pairs before their shingles are compared.
SKETCH_PARTS = 8
#: Characters that one task hashes at a time, and those of one block of a band's lines.
CHUNK_CHARS, BLOCK_CHARS = 1 << 20, 1 << 21
#: Fills lines up to one shingle. It is no character, so texts do not hold it.
FILLER = "\uffff"


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles from every place of each line, and where each line's begin and end."""
    size = np.array([max(len(line), SHINGLE_CHARS) for line in lines])
    codes = np.frombuffer("".join([line.ljust(SHINGLE_CHARS, FILLER) for line in lines]).encode("utf-32-le", "surrogatepass"), np.uint32)
    base = [np.uint64(pow(0x9E3779B97F4A7C15, n, 2**64)) for n in (1, 2, 4)]
    one = codes.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * base[0] + one[1:]
    four = two[:-2] * base[1] + two[2:]
    eight = four[:-4] * base[2] + four[4:]
    start = np.cumsum(size) - size
    return mix(eight[:-4] * base[2] + four[8:]), start, start + size - SHINGLE_CHARS + 1


def _signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, hash, length and bands of each line that is not blank, with its document's columns."""

    def close() -> pa.RecordBatch:
        found, start, end = shingles(held)
        ranges, found = np.column_stack([start, end]).ravel(), np.append(found, np.uint64(0))
        least = [np.minimum.reduceat(found ^ mask, ranges)[::2] for mask in MASKS]
        bands = [(mix(least[i] + mix(least[(i + 1) % len(MASKS)])) >> np.uint64(32)).astype(np.uint32).view(np.int32) for i in range(len(MASKS))]
        node = np.frombuffer(b"".join([blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest() for line in held]), np.int64)
        owner = pa.array(rows)
        return pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(numbers, pa.int32()), pa.array(node),
                                           pa.array([len(line) for line in held], pa.int32()), *map(pa.array, bands)],
                                          names=["doc_id", "print", "line", "node", "chars", *BANDS])

    for batch in batches:
        held, rows, numbers, chars = [], [], [], 0
        for row, text in enumerate(batch.column(2).to_pylist()):
            for number, line in enumerate(text.split("\n")):
                line = line.strip(OUTER_SPACE)
                if line:
                    held.append(line)
                    rows.append(row)
                    numbers.append(number)
                    chars += len(line) + SHINGLE_CHARS
            if chars >= CHUNK_CHARS:
                yield close()
                held, rows, numbers, chars = [], [], [], 0
        if held:
            yield close()


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``cell, node, words`` for the lines that each text is asked for."""
    for batch in batches:
        rows = []
        for text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            parts = text.split("\n")
            rows += [(w["cell"], w["node"], parts[w["line"]].strip(OUTER_SPACE)) for w in wanted]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.string()))],
                                         names=["cell", "node", "words"])


def linked_lines(cells: np.ndarray, lines: list[str], similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar lines that connect, within each run of equal ``cells``, all lines that similar ones connect.

    Lines already reached are not compared with each other, so there are fewer pairs than lines.
    """
    found, start, end = shingles(lines)
    count = end - start
    which = np.repeat(np.arange(len(lines), dtype=np.uint64), count)
    place = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
    # The line's number above 40 bits of the hash: one sort gives every line's distinct shingles in order.
    keys = np.sort((which << np.uint64(40)) | (found[place] >> np.uint64(24)))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    start = np.searchsorted(keys, np.arange(len(lines) + 1, dtype=np.uint64) << np.uint64(40))
    size, start = np.diff(start), start[:-1]
    grams = keys & np.uint64((1 << 40) - 1)
    bit, part = np.uint64(1) << (grams & np.uint64(63)), (grams >> np.uint64(6)) % np.uint64(SKETCH_PARTS)
    sketch = np.stack([np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), start) for i in range(SKETCH_PARTS)], axis=1)
    links = []
    edges = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
    for low, high in zip(edges[:-1], edges[1:]):
        left = np.arange(low, high)
        reached: list[int] = []
        while len(left) and (reached or len(left) > 1):
            if not reached:
                reached, left = [int(left[0])], left[1:]
            line = reached.pop()
            both = size[left] + size[line]
            # Two sets differ in at least as many shingles as their sketches in bits.
            apart = np.bitwise_count(sketch[left] ^ sketch[line]).sum(axis=1, dtype=np.int64)
            may = np.flatnonzero((np.minimum(size[left], size[line]) + 1e-6 >= similarity * np.maximum(size[left], size[line]))
                                 & (apart * (1 + similarity) <= both * (1 - similarity) + 1e-6))
            if not len(may):
                continue
            other, mine = left[may], grams[start[line]:start[line] + size[line]]
            first = np.cumsum(size[other]) - size[other]
            theirs = grams[np.arange(size[other].sum()) + np.repeat(start[other] - first, size[other])]
            shared = np.add.reduceat(mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs, first, dtype=np.int64)
            near = shared * (1 + similarity) + 1e-6 >= similarity * both[may]
            links += [(line, int(o)) for o in other[near]]
            reached += other[near].tolist()
            left = np.delete(left, may[near])
    return links


def _links(similarity: float):
    """Links between the lines of each cell; the rows come sorted by cell."""

    def close(held: list[tuple[int, int, str]]) -> pa.RecordBatch:
        cells, nodes, words = zip(*held)
        links = linked_lines(np.array(cells), list(words), similarity)
        return pa.RecordBatch.from_arrays([pa.array([nodes[x] for x, _ in links], pa.int64()), pa.array([nodes[y] for _, y in links], pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if chars >= CHUNK_CHARS and row[0] != held[-1][0]:
                    yield close(held)
                    held, chars = [], 0
                held.append(row)
                chars += len(row[2]) + SHINGLE_CHARS
        if held:
            yield close(held)

    return run


def _cells(seen: DataFrame) -> DataFrame:
    """``node, cell``: lines that share a cell are compared.

    A band is one cell, or, if its lines are long or many, one for each two of its blocks. Bands with the same lines count once.
    """
    bands = (seen.select("node", "chars", F.posexplode(F.array(*BANDS)).alias("ring", "low"))
             .select("node", "chars", (F.shiftleft(F.col("ring").cast("long"), 32) + F.col("low")).alias("band")))
    whole = Window.partitionBy("band")
    shared = (bands.select("node", "band", F.count(F.lit(1)).over(whole).alias("members"), F.bit_xor(F.xxhash64("node")).over(whole).alias("mark"),
                           F.sum(F.col("chars") + SHINGLE_CHARS).over(whole).alias("chars")).where("members > 1"))
    placed = (shared.groupBy("node", "members", "mark", "chars").agg(F.min("band").alias("band")).withColumn("blocks", F.ceil(F.col("chars") / BLOCK_CHARS))
              .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("mine")))
    return (placed.withColumn("other", F.explode(others))
            .select("node", F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell")))


def _keyed(docs: DataFrame) -> DataFrame:
    """Lower-case texts by a key that also tells rows without an id apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("print"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))


def repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``key, dropped``: for each document with repeated lines, their numbers, counted from 0.

    Equal lines (but for case and outer space) are one node. Lines that share a band of least shingles
    are compared by the Jaccard similarity of their whole shingle sets, unless similar lines of the band
    connect them already. Connected lines form a component. Its occurrence in the smallest ``doc_id``,
    and there the first, stays. Large bands are compared in blocks, so that a band that very many lines
    share is split over tasks. Blank lines never count as repeated.
    """
    texts = _keyed(docs)
    ints = [T.StructField(c, T.IntegerType()) for c in ("chars", *BANDS)]
    signed = texts.mapInArrow(_signed_lines, T.StructType([texts.schema["doc_id"], texts.schema["print"], T.StructField("line", T.IntegerType()),
                                                           T.StructField("node", T.LongType()), *ints]))
    places = checkpointed(spark, signed.select(F.struct("doc_id", "print").alias("key"), "line", "node", *(f.name for f in ints)), "line-places")
    cells = checkpointed(spark, _cells(places.groupBy("node").agg(*(F.min(f.name).alias(f.name) for f in ints))), "line-cells")
    seen = checkpointed(spark, places.groupBy("node").agg(F.min(F.struct("key", "line")).alias("at"), F.count(F.lit(1)).alias("copies")), "lines")
    wanted = cells.join(seen, "node").groupBy("at.key").agg(F.collect_list(F.struct("cell", "node", "at.line")).alias("wanted"))
    compared = (texts.select(F.struct("doc_id", "print").alias("key"), "text").join(wanted, "key").select("text", "wanted")
                .mapInArrow(_wanted_lines, "cell long, node long, words string"))
    links = compared.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(similarity), "a long, b long")
    parts = components(spark, links)
    groups = seen.join(parts, "node", "left").select("node", "at", "copies", F.coalesce("component", "node").alias("component"))
    firsts = groups.groupBy("component").agg(F.min("at").alias("kept"), F.sum("copies").alias("lines")).where("lines > 1")
    repeated = groups.join(firsts, "component").select("node", "kept")
    return (places.join(repeated, "node").where(F.struct("key", "line") != F.col("kept"))
            .groupBy("key").agg(F.collect_set("line").alias("dropped")))
