"""Near duplicates among labelled embedding vectors, by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.llm.components import components
from lanehouse.session import checkpointed, prepare

MIN_COSINE = 0.93
#: Principal dimensions that order and bound the vectors.
LEADING = 8
#: Vectors of one block, and of one part that is compared without further splitting.
BLOCK_ROWS, LEAF_ROWS = 1024, 128
#: Vectors that the principal dimensions are fitted on. They steer the order only, not the result.
FIT_ROWS = 5000


def principal_dimensions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading directions of unit vectors for each vector length, from a bounded sample."""
    rows = vectors.where(F.pmod(F.xxhash64("v"), F.lit(97)) < 60).select("v").limit(FIT_ROWS).collect()
    by_size: dict[int, list] = {}
    for r in rows:
        by_size.setdefault(len(r["v"]), []).append(r["v"])
    out = {}
    for size, found in by_size.items():
        x = np.array(found, dtype=np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        _, directions = np.linalg.eigh(np.cov(x, rowvar=False).reshape(size, size) if len(x) > 1 else np.eye(size))
        out[size] = directions[:, ::-1][:, :LEADING]
    return out


def _blocks(vectors: DataFrame, directions: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Vectors in grid order, cut into blocks with the bounds of their leading dimensions."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).to_numpy()
            spots: list = [None] * len(batch)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = np.array(batch.column(2).take(pa.array(at)).flatten(), dtype=np.float64).reshape(len(at), size)
                basis = directions.get(int(size), np.eye(int(size))[:, :LEADING])
                spot = x / np.linalg.norm(x, axis=1, keepdims=True) @ basis
                for i, s in zip(at, np.pad(spot, ((0, 0), (0, LEADING - spot.shape[1])))):
                    spots[i] = s
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spots, pa.list_(pa.float64()))],
                                             names=["vec_id", "label", "v", "size", "copies", "spot"])

    placed = vectors.mapInArrow(place, "vec_id long, label string, v array<double>, size int, copies long, spot array<double>")
    grid = [F.floor(F.col("spot")[i] / reach).cast("int") for i in range(LEADING)]
    ordered = placed.withColumn("grid", F.array(*grid))
    keys = ["label", "size", "grid", "vec_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def block() -> dict:
            spots = np.array([r["spot"] for r in held])
            return {"block": held[0]["vec_id"], "label": held[0]["label"], "size": held[0]["size"],
                    "low": spots.min(axis=0).tolist(), "high": spots.max(axis=0).tolist(),
                    "ids": np.array([r["vec_id"] for r in held], np.int64).tobytes(),
                    "copies": np.array([r["copies"] for r in held], np.int64).tobytes(),
                    "spots": spots.tobytes(), "vectors": np.array([r["v"] for r in held], np.float64).tobytes()}

        kinds = pa.schema([("block", pa.int64()), ("label", pa.string()), ("size", pa.int32()), ("low", pa.list_(pa.float64())),
                           ("high", pa.list_(pa.float64())), *((n, pa.binary()) for n in ("ids", "copies", "spots", "vectors"))])
        for batch in batches:
            for row in batch.select(["vec_id", "label", "v", "size", "copies", "spot"]).to_pylist():
                if held and (len(held) >= BLOCK_ROWS or (row["label"], row["size"]) != (held[0]["label"], held[0]["size"])):
                    yield pa.RecordBatch.from_pylist([block()], schema=kinds)
                    held = []
                held.append(row)
        if held:
            yield pa.RecordBatch.from_pylist([block()], schema=kinds)

    return ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        cut, "block long, label string, size int, low array<double>, high array<double>, ids binary, copies binary, spots binary, vectors binary")


def _linked(a: dict, b: dict, reach: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked vectors of two blocks, splitting both and leaving out parts too far apart."""
    left, right = [], []

    def join(i: int, j: int, k: int, m: int) -> None:
        p, q = a["spots"][i:j], b["spots"][k:m]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        if gap @ gap > reach * reach + 1e-9:
            return
        if j - i <= LEAF_ROWS and m - k <= LEAF_ROWS:
            x, y = np.nonzero(a["units"][i:j] @ b["units"][k:m].T >= least)
            left.append(x + i)
            right.append(y + k)
        elif j - i >= m - k:
            join(i, (i + j) // 2, k, m)
            join((i + j) // 2, j, k, m)
        else:
            join(i, j, k, (k + m) // 2)
            join(i, j, (k + m) // 2, m)

    join(0, len(a["ids"]), 0, len(b["ids"]))
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])


def _roots(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least id in each vector's part of the link graph."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        if np.array_equal(root, before):
            return root


def _join_blocks(batches: Iterator[pa.RecordBatch], reach: float, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sides = []
            for s in "ab":
                d = {n: np.frombuffer(row[f"{s}_{n}"], t) for n, t in (("ids", np.int64), ("copies", np.int64), ("spots", np.float64), ("vectors", np.float64))}
                v = d["vectors"].reshape(len(d["ids"]), -1)
                sides.append(d | {"spots": d["spots"].reshape(len(v), LEADING), "units": v / np.linalg.norm(v, axis=1, keepdims=True)})
            a, b = sides
            same = row["a_block"] == row["b_block"]
            x, y = _linked(a, b, reach, least)
            if same:
                x, y = x[x != y], y[x != y]
            ids = np.concatenate([a["ids"], b["ids"]])
            _, node = np.unique(ids, return_inverse=True)
            n = np.zeros(len(ids), np.int64)
            np.add.at(n, x, b["copies"][y])
            if not same:
                np.add.at(n, y + len(a["ids"]), a["copies"][x])
            root = _roots(np.unique(ids), node[x], node[y + len(a["ids"])])[node]
            keep = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(n[keep]), pa.array(root[keep])], names=["vec_id", "n", "root"])


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and their cosine reaches ``min_cosine``. Equal vectors are
    joined once, with their number of copies. The others are sorted by grid cells of their leading
    principal dimensions and cut into blocks; only blocks whose bounds are within reach meet, and inside
    a pair of blocks distant parts are skipped. Every pair within reach is compared exactly, in doubles.
    Null labels, and vectors that are null, empty, zero or hold a null or non-finite number link with
    nothing; neither do vectors of different lengths. A tie keeps the smallest id.
    """
    reach = float(np.sqrt(2 - 2 * min_cosine))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    sound = (F.col("label").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
             & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)))
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    groups = checkpointed(spark, usable.groupBy("label", "v").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    distinct = groups.select(F.col("first_id").alias("vec_id"), "label", "v", F.size("v").alias("size"), "copies")
    blocks = checkpointed(spark, _blocks(distinct, principal_dimensions(groups), reach), "vector-blocks")
    bounds = blocks.select("block", "label", "size", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low")[0] / reach), F.floor(F.col("high")[0] / reach))).alias("cell"))
    near = bounds.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    named = lambda df, s, drop=(): df.select(*(F.col(c).alias(f"{s}_{c}") for c in df.columns if c not in drop), *drop)
    gap = F.expr("""aggregate(arrays_zip(a_low, a_high, b_low, b_high), 0D, (s, d) ->
        s + power(greatest(0D, d.a_low - d.b_high, d.b_low - d.a_high), 2))""")
    pairs = (named(bounds, "a", ("label", "size", "cell")).join(named(near, "b", ("label", "size", "cell")), ["label", "size", "cell"])
             .where((F.col("a_block") <= F.col("b_block")) & (gap <= reach * reach + 1e-9)).select("a_block", "b_block").distinct())
    held = blocks.select("block", "ids", "copies", "spots", "vectors")
    full = pairs.join(named(held, "a"), "a_block").join(named(held, "b"), "b_block")
    found = checkpointed(spark, full.mapInArrow(lambda batches: _join_blocks(batches, reach, min_cosine), "vec_id long, n long, root long"), "vector-links")
    parts = components(spark, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    heads = (groups.join(counts, groups["first_id"] == counts["vec_id"], "left").drop("vec_id")
             .join(parts, F.col("first_id") == F.col("node"), "left")
             .select(F.col("label").alias("_label"), F.col("v").alias("_v"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    linked = usable.join(heads, (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v"))).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors that nearly repeat each other within a label, and which one to keep."""
    prepare(spark)
    return near_duplicate_vectors(spark, spark.read.parquet(f"{root}/embeddings.parquet"))
