"""Ranked search: the documents of a collection that match each of a set of texts best."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lanehouse.llm.bytehash import ASCII_LOWER, RangeHasher, row_chunks, text_buffer, words
from lanehouse.session import checkpointed, prepare

#: Characters of searched-for texts handled at once; more take further passes over the documents.
BLOCK_CHARS = 400_000
#: Cells of the table that finds a document's place in a term's list; it sets how many documents are ranked at once.
TABLE_CELLS = 1 << 24
#: Entries read from every list in the first round; each further round reads twice as many.
FIRST_READ = 32

IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[48:58] = IN_TERM[65:91] = IN_TERM[97:123] = IN_TERM[128:] = True


def term_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each term; only A-Z are lower-cased."""
    lowered = ASCII_LOWER[data]
    start, end, row = words(lowered, ends, IN_TERM)
    return RangeHasher(lowered).ranges(start, end), row


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of the documents with terms: how often each holds which of ``vocabulary``.

    ``vocabulary`` has sorted term hashes; ``terms`` are places in it.
    """
    size = max(len(vocabulary), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_buffer(batch.column(1))
            for a, b in row_chunks(ends):
                term, row = term_hashes(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
                at = np.minimum(np.searchsorted(vocabulary, term), size - 1)
                known = vocabulary[at] == term if len(vocabulary) else np.zeros(len(term), dtype=bool)
                pair, counts = np.unique(row[known] * size + at[known], return_counts=True)
                starts = np.searchsorted(pair, np.arange(b - a + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(starts, pa.array(v.astype(np.int32))) for v in (pair % size, counts)]
                n = np.bincount(row, minlength=b - a).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(n), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    lists = [StructField(c, ArrayType(IntegerType())) for c in ("terms", "counts")]
    schema = StructType([StructField("doc_id", LongType()), StructField("n_terms", LongType()), *lists])
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema).where("n_terms > 0")


class ImpactLists:
    """For each term the documents that hold it, by falling impact, and a table of every document's places."""

    def __init__(self, ids: np.ndarray, n_terms: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, n_docs: int, all_terms: int):
        doc, tf = np.repeat(np.arange(len(ids)), np.diff(starts)), counts.astype(np.int64)
        length = 10 + 90 * n_terms * n_docs // all_terms
        impact = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        order = np.lexsort((-impact, terms))
        self.ids, self.doc = ids, doc[order]
        #: An entry of no impact at the end stands for terms that a document lacks.
        self.impact = np.r_[impact[order], 0]
        self.ends = np.cumsum(np.bincount(terms, minlength=len(weights)))
        self.starts = np.r_[0, self.ends[:-1]]
        self.place = np.full((len(ids), len(weights)), len(order), dtype=np.int32)
        self.place[self.doc, terms[order]] = np.arange(len(order))

    def best(self, terms: np.ndarray, k: int, scores: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given scored documents and those of the lists.

        Reads the lists of ``terms`` side by side, and looks each new document up in all of them. Every
        place seen that way counts: what has not been seen scores no more than the first unseen entries
        of all lists together, and reading stops once that is below the ``k``-th score.
        """
        terms = terms[self.ends[terms] > self.starts[terms]]
        unseen, ends, depth, size = self.starts[terms], self.ends[terms], 0, FIRST_READ
        seen_doc, seen = np.zeros(len(self.ids), dtype=bool), np.zeros(len(self.impact), dtype=bool)
        while True:
            bound = self.impact[unseen[unseen < ends]].sum()
            if bound == 0 or (len(scores) == k and bound < scores[-1]):
                return scores, docs
            entry = np.concatenate([self.doc[a + depth:min(a + depth + size, b)] for a, b in zip(self.starts[terms], ends)])
            new = np.unique(entry[~seen_doc[entry]])
            depth, size = depth + size, size * 2
            seen_doc[new] = True
            place = self.place[np.ix_(new, terms)]
            seen[place] = True
            seen[-1] = False
            for i in np.flatnonzero(unseen < ends):
                ahead = seen[unseen[i]:ends[i]]
                unseen[i] += len(ahead) if ahead.all() else ahead.argmin()
            found = self.impact[place].sum(axis=1)
            good = found > 0 if len(scores) < k else found >= scores[-1]
            scores, docs = np.r_[scores, found[good]], np.r_[docs, self.ids[new[good]]]
            order = np.lexsort((docs, -scores))[:k]
            scores, docs = scores[order], docs[order]


def _best_of_parts(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of every task for each item, given as places in the vocabulary."""
    at_once = max(TABLE_CELLS // max(len(weights), 1), 64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for whole in batches:
            for a in range(0, len(whole), at_once):
                batch = whole.slice(a, at_once)
                terms, counts = batch.column(2), batch.column(3)
                starts = terms.offsets.to_numpy() - terms.offsets[0].as_py()
                lists = ImpactLists(batch.column(0).to_numpy(), batch.column(1).to_numpy(), starts, terms.flatten().to_numpy(),
                                    counts.flatten().to_numpy(), weights, n_docs, all_terms)
                best = [lists.best(t, k, *found) for t, found in zip(items, best)]
        item = np.repeat(np.arange(len(items), dtype=np.int32), [len(s) for s, _ in best])
        columns = [np.concatenate([b[i] for b in best]) for i in (1, 0)] if items else [np.zeros(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays([pa.array(item), *(pa.array(c) for c in columns)], names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item int, doc_id long, score long")


def _search_block(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = items.collect()
    term, row = term_hashes(*text_buffer(pa.array([r["text"] for r in rows], pa.large_string())))
    vocabulary = np.unique(term)
    counted = checkpointed(spark, term_counts(docs, vocabulary), "term-counts")
    n_docs, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    places = [np.unique(np.searchsorted(vocabulary, term[row == i])) for i in range(len(rows))]
    found = _best_of_parts(counted, places, weights, n_docs, all_terms, k)
    ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], StructType([StructField("item", IntegerType()), items.schema["item_id"]]))
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each row of ``items`` best.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``items`` has ``item_id`` and ``text``. Rare terms weigh
    more, and terms of short documents. Equal scores rank by ``doc_id``. Documents without an id are left
    out; items without a term in common with any document, such as null texts, have no rows.
    """
    items = items.select("item_id", "text").where("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS) or 1
    parts = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) for i in range(blocks)]
    return reduce(DataFrame.union, (_search_block(spark, docs, part, k) for part in parts))


def benchmark_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    prepare(spark)
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    return best_documents(spark, read("documents"), read("benchmark"))
