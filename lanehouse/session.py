"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "lanehouse",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session for command-line runs and tests; clusters pass their own."""
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, as every date the jobs derive is a UTC calendar day, and let JSON objects
    repeat a key (the last one counts)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within the block, joins broadcast only what a shuffle has shown to be small.

    Landed pages and payloads, and what is read from them, are many times larger than their compressed
    files, so a plan made from file sizes would send them through the driver.
    """
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "2m"}
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that must cut lineage or stage versioned outputs write there, never to a machine-local
    temporary folder. The setting is read from the session; it must be set on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session: its own disk is the shared folder.
        base = tempfile.mkdtemp(prefix="lanehouse-shared-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpointed(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder in the shared checkpoint directory and read back.

    Cuts the lineage of iterative jobs, and a lost executor re-reads the files instead of
    recomputing every earlier round.
    """
    folder = shared_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
