"""Turns a raw document collection into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it kept; ``sf_dir`` is the
folder of the collection's tables. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.llm import decontamination, jaccard_join, language, lines, mixing
from lanehouse.session import checkpointed, prepare

#: A document stays when at least this share of its words is in its main language.
MIN_LANGUAGE_SHARE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those in no one language for the most part."""
    model = language.fit_from(docs.select("doc_id", "text", "lang"))
    aside = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = language.identify(docs.withColumnsRenamed(aside), model)
    kept = found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SHARE)).drop("lang_pred", "score")
    return kept.withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of nearly equal lines; documents that lose every line go."""
    find = partial(lines.repeated_lines, masks=lines.MORE_MASKS)
    kept = lines.without_repeated_lines(spark, docs, find).where(r"_dropped = 0 or text rlike '\\S'").select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word sequences."""
    return jaccard_join.one_of_each_group(spark, docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixing.mix_to_targets(docs, mixing.standard_marginals())


STAGES = [
    ("known language", known_language),
    ("unique lines", unique_lines),
    ("unique documents", unique_documents),
    ("no benchmark passages", uncontaminated),
    ("target mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table; every stage's rows are written and read back."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
